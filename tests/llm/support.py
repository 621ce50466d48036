"""Test helpers and single-machine reference implementations."""

from collections import Counter

import pyarrow.parquet


def read_rows(folder, table):
    return pyarrow.parquet.read_table(f"{folder}/{table}.parquet").to_pylist()


def collect_multiset(df):
    return Counter(map(tuple, df.collect()))


def find_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
