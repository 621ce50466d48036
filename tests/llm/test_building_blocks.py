import random
from collections import Counter
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, xxhash64

from cardsift.llm.buckets import assign_tiles, tile_pairs, rebatch_by_key
from cardsift.llm.components import connected_components, union_components
from cardsift.llm.hash_filter import HashFilter
from cardsift.llm.ordering import with_exclusive_prefix_sum
from cardsift.llm.sampling import sample_by_hash
from cardsift.llm.texts import replace_spans
from tests.llm.support import find_connected_components


def test_connected_components_handles_chains_stars_and_self_loops(spark):
    shuffled = random.Random(1).sample(range(100, 160), 60)
    edges = [
        *zip(range(40), range(1, 41)),
        *zip(shuffled, shuffled[1:]),
        *((999, leaf) for leaf in range(200, 260)),
        (7, 7),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert (
        dict(
            connected_components(
                spark.createDataFrame(edges * 2, "node long, other long")
            ).collect()
        )
        == expected
    )


def test_union_components_merges_edges_across_batches():
    edges = np.random.default_rng(2).integers(0, 300, (250, 2))
    roots = np.arange(300)
    for batch in np.array_split(edges, 7):
        roots = union_components(roots, *batch.T)
    assert dict(enumerate(roots.tolist())) == find_connected_components(
        range(300), edges.tolist()
    )


def test_skewed_bucket_splits_into_small_tiles_covering_each_pair_once(spark):
    entries = [(0, node) for node in range(300)] + [
        (1 + node % 9, node) for node in range(300, 340)
    ]
    tiles = (
        assign_tiles(spark.createDataFrame(entries, "bucket long, node long"), 25)
        .sort("tile", "side")
        .toArrow()
    )
    pair_counts = Counter()
    for batch in rebatch_by_key(tiles.to_batches(max_chunksize=17), "tile"):
        nodes = batch["node"].to_numpy()
        for left, right in tile_pairs(batch):
            pair_counts.update(
                map(frozenset, zip(nodes[left].tolist(), nodes[right].tolist()))
            )
    assert pair_counts == Counter(
        frozenset((a, b))
        for (bucket_a, a), (bucket_b, b) in combinations(entries, 2)
        if bucket_a == bucket_b
    )
    assert max(Counter(tiles["tile"].to_pylist()).values()) < 90


def test_rebatch_by_key_does_not_split_groups():
    keys = [[1, 1], [1], [], [2, 2], [2, 3], [4]]
    batches = rebatch_by_key(
        (pa.record_batch({"key": pa.array(chunk, pa.int64())}) for chunk in keys), "key"
    )
    assert [batch["key"].to_pylist() for batch in batches] == [
        [1, 1, 1],
        [2, 2, 2],
        [3],
        [4],
    ]


def test_prefix_sum_carries_across_range_partitions(spark):
    df = spark.range(900).select(
        (col("id") % 10 == 0).cast("int").alias("part"),
        "id",
        (col("id") % 7).alias("amount"),
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        actual = (
            with_exclusive_prefix_sum(df, "part", ["id"], "amount", "before")
            .sort("id")
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for part in (0, 1):
        group_rows = [row for row in actual if row.part == part]
        assert [row.before for row in group_rows] == [
            0,
            *accumulate(row.amount for row in group_rows),
        ][:-1]


def test_hash_filter_has_no_false_negatives_and_few_false_positives(spark):
    terms = [f"wörd{number}" for number in range(2000)]
    bloom = HashFilter.of(
        spark.createDataFrame(zip(terms), "term string"), xxhash64("term")
    )
    assert bloom.passing(terms) == terms
    assert len(bloom.passing([f"other{number}" for number in range(2000)])) < 20


def test_sample_by_hash_selects_rows_with_smallest_hashes(spark):
    df, hash_col = spark.range(5000), xxhash64("id")
    assert (
        sample_by_hash(df, hash_col, 30).collect()
        == df.orderBy(hash_col).limit(30).collect()
    )
    assert sample_by_hash(df.limit(10), hash_col, 30).count() == 10


def test_replace_spans_merges_overlapping_spans():
    assert (
        replace_spans("0123456789", [(4, 7, "b"), (1, 5, "a"), (7, 8, "c")]) == "0ac89"
    )
