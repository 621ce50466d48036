"""Near-duplicate embedding detection using learned binary codes, multi-index Hamming tables and cosine reranking.

Identical vectors are deduplicated first. Each distinct vector is indexed in every table by one segment of its
code, with a 16-byte sketch in place of the vector. Only entries with a similar sketch in their bucket are
joined back to their vectors for reranking. A pair is counted only in the first table where it collides, and tasks
emit a link count and one link per vector, so the pairs in a large near-duplicate cluster are never materialized.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    xxhash64,
)

from cardsift.frames import materialize, union_all
from cardsift.llm.buckets import (
    partition_by_tile,
    assign_tiles,
    tile_pairs,
    rebatch_by_key,
)
from cardsift.llm.components import union_components, with_components
from cardsift.llm.joins import join_lookup
from cardsift.llm.quantisation import Quantiser
from cardsift.llm.vectors import (
    l2_normalise,
    to_matrix,
    sample_vectors,
    is_valid_vector,
    distinct_dimensions,
)

_VALUES_PER_BATCH = 1 << 20
# Comparing vectors costs far more than shuffling them, so even moderately large buckets are split across tasks.
_FINE_BLOCKS = 8


def _with_codes(nodes: DataFrame, quantiser: Quantiser) -> DataFrame:
    @arrow_udf("struct<keys: array<int>, sketch_low: long, sketch_high: long>")
    def encode(vectors: pa.Array) -> pa.Array:
        keys, sketches = quantiser.encode(
            l2_normalise(to_matrix(vectors, len(quantiser.centre)))
        )
        key_lists = pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * quantiser.tables, keys.ravel()
        )
        return pa.StructArray.from_arrays(
            [key_lists, *sketches.T], ["keys", "sketch_low", "sketch_high"]
        )

    return nodes.withColumn("code", encode("vector")).select(
        "node", "scope", "copies", "vector", "code.*"
    )


def _retrieve_candidates(
    encoded: DataFrame, quantiser: Quantiser, block_rows: int
) -> DataFrame:
    """Return the index entries whose sketch is within the Hamming radius of another in the same bucket."""
    radius = quantiser.sketch_radius

    def filter_by_hamming_distance(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in rebatch_by_key(batches, "tile"):
            low, high = (
                tiles[name].to_numpy().view(np.uint64)
                for name in ("sketch_low", "sketch_high")
            )
            is_candidate = np.zeros(len(tiles), bool)
            for left, right in tile_pairs(tiles):
                close = (
                    np.bitwise_count(low[left] ^ low[right])
                    + np.bitwise_count(high[left] ^ high[right])
                    <= radius
                )
                is_candidate[left[close]] = is_candidate[right[close]] = True
            yield tiles.select(["tile", "side", "table", "node"]).filter(is_candidate)

    entries = encoded.select("*", posexplode("keys").alias("table", "key")).select(
        xxhash64("scope", "table", "key").alias("bucket"),
        "table",
        "node",
        "sketch_low",
        "sketch_high",
    )
    tiles = partition_by_tile(assign_tiles(entries, block_rows, _FINE_BLOCKS))
    return tiles.mapInArrow(
        filter_by_hamming_distance, "tile long, side tinyint, table int, node long"
    )


def _rerank(candidates: DataFrame, quantiser: Quantiser, threshold: float) -> DataFrame:
    """Verify candidate pairs by exact cosine similarity.

    For each linked ``node`` in a tile, return its local component root (``other``) and link count (``links``).
    """
    num_tables = quantiser.tables
    dimensions = len(quantiser.centre)
    batch_size = max(1, _VALUES_PER_BATCH // max(num_tables, dimensions))

    def link_similar_vectors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in rebatch_by_key(batches, "tile"):
            node, table, scope, copies = (
                tiles[name].to_numpy() for name in ("node", "table", "scope", "copies")
            )
            keys = tiles["keys"].flatten().to_numpy().reshape(-1, num_tables)
            unit_vectors = l2_normalise(to_matrix(tiles["vector"], dimensions))
            roots = np.arange(len(node))
            link_counts = np.zeros(len(node), np.int64)
            for left_rows, right_rows in tile_pairs(tiles):
                for start in range(0, len(left_rows), batch_size):
                    left = left_rows[start : start + batch_size]
                    right = right_rows[start : start + batch_size]
                    mask = (
                        (keys[left] == keys[right]).argmax(axis=1) == table[left]
                    ) & (scope[left] == scope[right])
                    left, right = left[mask], right[mask]
                    is_similar = (
                        np.einsum("ij,ij->i", unit_vectors[left], unit_vectors[right])
                        >= threshold
                    )
                    left, right = left[is_similar], right[is_similar]
                    np.add.at(link_counts, left, copies[right])
                    np.add.at(link_counts, right, copies[left])
                    roots = union_components(roots, left, right)
            yield pa.record_batch(
                [node, node[roots], link_counts], ["node", "other", "links"]
            ).filter(link_counts > 0)

    return partition_by_tile(candidates).mapInArrow(
        link_similar_vectors, "node long, other long, links long"
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    miss_rate: float = 1e-4,
    sample_rows: int = 5000,
    iterations: int = 30,
    block_rows: int = 1024,
    seed: int = 42,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Cluster near-duplicate vectors and return each row's id, ``n_links``, ``component_id`` and ``kept``.

    Rows are linked if their labels match (unless ``label_column`` is None) and their double-precision cosine
    similarity is at least ``threshold``. ``n_links`` counts directly linked rows, ``component_id`` is the smallest
    id in the connected component, and ``kept`` marks the row with that id. There are no false positives. A pair
    exactly at the threshold is missed with probability about ``miss_rate``, and more similar pairs far less often.
    The rotations are fitted on at most ``sample_rows`` vectors, but all rows are indexed.

    A row has no links if its label or vector is null, or if the vector is zero or contains a null or non-finite
    value. Each dimensionality is indexed separately, so vectors of different lengths are never linked. Identical
    vectors always match, so duplicate rows link to each other and each produces an output row. A row with a null
    id is never kept. Other columns are ignored, and empty input produces an empty result.
    """
    if not 0 < threshold <= 1 or not 0 < miss_rate < 1:
        raise ValueError("the threshold and the miss rate must lie between 0 and 1")
    label = embeddings[label_column] if label_column else lit(0)
    vector = embeddings[vector_column]
    rows = embeddings.select(
        embeddings[id_column].alias("id"), label.alias("label"), vector.alias("vector")
    )
    is_valid = col("label").isNotNull() & is_valid_vector(col("vector"))

    nodes = (
        rows.filter(is_valid)
        .groupBy("label", "vector")
        .agg(F.min("id").alias("first_id"), count("*").alias("copies"))
    )
    # Join rows back to their nodes on a 128-bit hash key so the vectors are shuffled only once.
    join_key = concat_ws(
        ":", *(xxhash64(lit(salt), "label", "vector") for salt in (0, 1))
    )
    nodes = nodes.withColumns(
        {
            "node": monotonically_increasing_id(),
            "name": join_key,
            "scope": xxhash64("label"),
        }
    )
    nodes = materialize(nodes, "distinct-vectors")

    def find_links(dimensions: int) -> DataFrame:
        indexed = nodes.filter(size("vector") == dimensions)
        # Scale the key width with the row count so that buckets hold at most about 100 entries, assuming no skew.
        key_bits = max(16, math.ceil(math.log2(indexed.count() + 1)) - 7)
        sample = l2_normalise(sample_vectors(indexed, dimensions, sample_rows, seed))
        quantiser = Quantiser.fit(
            sample, threshold, key_bits, miss_rate, iterations, seed
        )

        encoded = materialize(_with_codes(indexed, quantiser), "codes")
        candidates = _retrieve_candidates(encoded, quantiser, block_rows).join(
            encoded.drop("sketch_low", "sketch_high"), "node"
        )
        return materialize(_rerank(candidates, quantiser, threshold), "vector-links")

    links = union_all(map(find_links, distinct_dimensions(nodes)))
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = (
        with_components(nodes, links)
        .join(degrees, "node", "left")
        .select(
            "name",
            "copies",
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
            "component_id",
        )
    )

    valid_rows = rows.filter(is_valid).select("id", join_key.alias("name"))
    clustered_rows = join_lookup(
        valid_rows, materialize(components, "vector-groups"), "name", "copies"
    )
    invalid_rows = rows.filter(~is_valid).select("id", lit(0).cast("long"), "id")
    return (
        clustered_rows.select("id", "n_links", "component_id")
        .union(invalid_rows)
        .select(
            col("id").alias(id_column),
            "n_links",
            "component_id",
            coalesce(col("id") == col("component_id"), lit(False)).alias("kept"),
        )
    )
