"""Interpretable rules from labelled data: the best split per feature and a shallow decision tree."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, greatest, struct

from cardsift.frames import cached, create_local_df
from cardsift.functions.numbers import is_usable
from cardsift.operators.evaluation import with_label_counts
from cardsift.operators.features import feature_name, unpivot_features
from cardsift.operators.quantiles import (
    bucket_counts,
    exact_quantile_edges,
    value_counts,
)
from cardsift.schema import FEATURE_KEYS, FEATURE_COLUMNS

# Gains within GAIN_TIE of the best count as ties. A node is split only if its best gain exceeds MIN_GAIN.
GAIN_TIE = 1e-12
MIN_GAIN = 1e-9
_COUNTS = ("rows", "frauds")


def _gini_gain(left_rows: str, left_frauds: str) -> Column:
    """Compute a split's Gini gain from the left-side counts and the ``total_`` columns."""
    row_count = f"CAST({left_rows} AS DOUBLE)"
    fraud_count = f"CAST({left_frauds} AS DOUBLE)"
    excess_frauds = f"{fraud_count} - {row_count} * total_frauds / total_rows"
    return expr(
        f"coalesce(try_divide(2 * pow({excess_frauds}, 2), {row_count} * (total_rows - {row_count})), 0)"
    )


def best_splits(df: DataFrame) -> DataFrame:
    """Return the lowest threshold that maximises Gini gain over all values of each feature.

    The gain is convex in the left-side counts, so within a bucket it is bounded by sending only the
    bucket's fraud rows, or only its non-fraud rows, to the left. Buckets whose upper bound is below
    the best gain at any bucket edge are pruned.
    """
    values_df = unpivot_features(with_label_counts(df.filter(is_usable())), *_COUNTS)
    edge_gain = _gini_gain("before_rows + rows", "before_frauds + frauds")
    upper_bound = greatest(
        edge_gain,
        _gini_gain("before_rows", "before_frauds"),
        _gini_gain("before_rows + frauds", "before_frauds + frauds"),
        _gini_gain("before_rows + rows - frauds", "before_frauds"),
    )
    feature_window = Window.partitionBy("feature_no")
    candidate_buckets_df = (
        bucket_counts(values_df, _COUNTS)
        .withColumn("reached", F.max(edge_gain).over(feature_window))
        .filter(upper_bound >= col("reached") - 2 * GAIN_TIE)
    )
    candidate_splits_df = (
        value_counts(values_df, candidate_buckets_df, _COUNTS)
        .filter("before_rows + rows < total_rows")
        .select(
            "feature_no",
            col("value").alias("threshold"),
            edge_gain.alias("gain"),
            expr("before_rows + rows").alias("left_rows"),
            expr("before_frauds + frauds").alias("left_frauds"),
            expr("total_rows - before_rows - rows").alias("right_rows"),
            expr("total_frauds - before_frauds - frauds").alias("right_frauds"),
        )
    )
    best_gain_df = candidate_splits_df.groupBy("feature_no").agg(
        F.max("gain").alias("best")
    )
    return (
        candidate_splits_df.join(broadcast(best_gain_df), "feature_no")
        .filter(col("gain") >= col("best") - GAIN_TIE)
        .groupBy("feature_no")
        .agg(F.min(struct(*candidate_splits_df.columns[1:])).alias("split"))
        .select(feature_name(), "split.*")
    )


@dataclass
class _Node:
    rows: int
    frauds: int
    feature_no: int | None = None
    last_left_bin: int | None = None


def grow_tree(df: DataFrame, max_depth: int = 5, num_bins: int = 32) -> DataFrame:
    """Fit a Gini tree on exact quantile thresholds. Return one row per node; node i has children 2i and 2i + 1.

    Features are binned once. Each level then takes one pass to count rows and frauds per node,
    feature and bin. The size of this histogram is independent of the input size.
    """
    usable_df = df.filter(is_usable())
    edges = exact_quantile_edges(usable_df, num_bins)
    thresholds = [
        sorted({edge.value + 0.0 for edge in edges[feature_no]})
        for feature_no in sorted(edges)
    ]
    nodes = {1: _Node(0, 0)}
    if edges:
        with cached(_bin_features(usable_df, thresholds)) as binned_df:
            frontier = [1]
            for _ in range(max_depth):
                frontier = (
                    _split_level(binned_df, nodes, frontier, num_bins)
                    if frontier
                    else []
                )

    def describe_split(node: _Node) -> tuple:
        if node.feature_no is None:
            return None, None
        return (
            FEATURE_KEYS[node.feature_no],
            thresholds[node.feature_no][node.last_left_bin],
        )

    return create_local_df(
        df.sparkSession,
        [
            (node_id, node.rows, node.frauds, *describe_split(node))
            for node_id, node in sorted(nodes.items())
        ],
        "node_no int, row_count bigint, fraud_count bigint, feature_name string, threshold double",
    )


def _bin_features(df: DataFrame, thresholds: Sequence[Sequence[float]]) -> DataFrame:
    """Replace each feature value with its bin index, the number of thresholds strictly below it."""
    # Bucketizer's lower bounds are inclusive, so each bucket must start just above its threshold.
    splits = [
        [-math.inf, *(math.nextafter(t, math.inf) for t in cut_points), math.inf]
        for cut_points in thresholds
    ]
    output_columns = [f"bin_{column}" for column in FEATURE_COLUMNS]
    bucketizer = Bucketizer(
        splitsArray=splits, inputCols=list(FEATURE_COLUMNS), outputCols=output_columns
    )
    return bucketizer.transform(df).selectExpr(
        "tx_class",
        *(f"CAST(bin_{column} AS SMALLINT) AS {column}" for column in FEATURE_COLUMNS),
    )


def _split_level(
    binned_df: DataFrame, nodes: dict[int, _Node], frontier: list[int], num_bins: int
) -> list[int]:
    """Split the frontier nodes that have sufficient gain and return the ids of their impure children."""

    def build_routing_expr(node_id: int) -> str:
        node = nodes[node_id]
        if node.feature_no is None:
            return str(node_id)
        return f"if({FEATURE_COLUMNS[node.feature_no]} <= {node.last_left_bin}, {build_routing_expr(2 * node_id)}, {build_routing_expr(2 * node_id + 1)})"

    routed_df = binned_df.withColumn("node_no", expr(build_routing_expr(1))).filter(
        col("node_no").isin(frontier)
    )
    bin_stats = (
        unpivot_features(routed_df, "node_no", "tx_class")
        .groupBy("node_no", "feature_no", "value")
        .agg(count("*").alias("rows"), F.sum("tx_class").alias("frauds"))
        .toArrow()
    )
    node_ids, feature_indices, bin_indices, *counts = (
        column.to_numpy() for column in bin_stats.columns
    )
    children = []
    for node_id in frontier:
        mask = node_ids == node_id
        histogram = np.zeros((len(FEATURE_COLUMNS), num_bins, 2), dtype=np.int64)
        histogram[feature_indices[mask], bin_indices[mask]] = np.stack(counts, axis=1)[
            mask
        ]
        left_counts = histogram.cumsum(axis=1)
        total_counts = left_counts[0, -1]
        nodes[node_id] = _Node(*total_counts.tolist())
        if (best_split := _select_best_split(left_counts, total_counts)) is not None:
            nodes[node_id].feature_no, nodes[node_id].last_left_bin = best_split
            nodes[2 * node_id] = _Node(*left_counts[best_split].tolist())
            nodes[2 * node_id + 1] = _Node(
                *(total_counts - left_counts[best_split]).tolist()
            )
            children += [2 * node_id, 2 * node_id + 1]
    return [
        node_id
        for node_id in children
        if 0 < nodes[node_id].frauds < nodes[node_id].rows
    ]


def _select_best_split(
    left_counts: np.ndarray, total_counts: np.ndarray
) -> tuple[int, int] | None:
    """Return the first (feature, bin) tied for the best gain, or None if no gain exceeds ``MIN_GAIN``."""
    left_rows = left_counts[..., 0].astype(float)
    left_frauds = left_counts[..., 1]
    size_products = left_rows * (total_counts[0] - left_rows)
    excess_frauds = left_frauds - left_rows * total_counts[1] / total_counts[0]
    gains = np.divide(
        2 * excess_frauds**2,
        size_products,
        out=np.zeros_like(size_products),
        where=size_products > 0,
    )
    if gains.max() <= MIN_GAIN:
        return None
    return tuple(np.argwhere(gains >= gains.max() - GAIN_TIE)[0].tolist())
