"""Distributed connected components for graphs too large for a single machine."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from cardsift.frames import materialize


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add edges to a task-local union-find forest, where ``roots[i]`` is the lowest row index connected to row ``i``.

    This lets a task emit one edge per row instead of one per pair.
    """
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
    return roots


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the (``node``, ``other``) edge list to its ``root``, the smallest reachable node.

    Each iteration hooks a node's other neighbours to its smallest one and applies path halving, until every
    component is a star; a chain of n nodes takes about log n iterations. Both sides of every join are
    materialised, which truncates the lineage and lets Spark split joins skewed by high-degree nodes.
    """
    node = col("node")
    parent = col("parent")
    min_neighbour = col("lowest")
    edges = input_edges.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("parent")
    )
    edges = materialize(
        edges.filter(node != parent).distinct().withColumn("moved", lit(True)), "links"
    )
    while not edges.filter("moved").isEmpty():
        min_neighbours_df = materialize(
            edges.groupBy("node").agg(F.min("parent").alias("lowest")),
            "smallest-neighbours",
        )
        hooked_edges = edges.join(min_neighbours_df, "node").select(
            when(parent == min_neighbour, node).otherwise(parent).alias("node"),
            min_neighbour.alias("parent"),
            (parent != min_neighbour).alias("moved"),
        )
        compressed_edges = hooked_edges.join(
            min_neighbours_df.withColumnRenamed("node", "parent"), "parent", "left"
        ).select(
            node,
            coalesce(min_neighbour, parent).alias("parent"),
            (col("moved") | min_neighbour.isNotNull()).alias("moved"),
        )
        edges = materialize(
            compressed_edges.groupBy("node", "parent").agg(
                F.max("moved").alias("moved")
            ),
            "links",
        )
    roots = edges.select(parent.alias("node"), parent.alias("root")).distinct()
    return edges.select(node, parent.alias("root")).unionByName(roots)


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each node's ``root`` and ``component_id``, the minimum ``first_id`` in its connected component."""
    roots = connected_components(edges)
    component_ids = (
        roots.join(nodes, "node")
        .groupBy("root")
        .agg(F.min("first_id").alias("component_id"))
    )
    node_components = roots.join(materialize(component_ids, "component-ids"), "root")
    return nodes.join(node_components, "node", "left").withColumns(
        {
            "root": coalesce("root", "node"),
            "component_id": coalesce("component_id", "first_id"),
        }
    )
