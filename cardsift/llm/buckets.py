"""Skew-tolerant pairwise comparison within hash buckets.

An oversized bucket is split into blocks, and each pair of blocks forms a *tile*. No tile is much
larger than two blocks, each pair of members is compared in exactly one tile, and a bucket's tiles are
distributed across the cluster. Pairs exist only as array indices inside a task, never as rows.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from cardsift.frames import materialize

_LOWER, _UPPER, _BOTH = 0, 1, 2
_PAIR_BATCH_SIZE = 1 << 17


def with_block_count(
    df: DataFrame, reference_df: DataFrame, block_size: int, split_factor: int = 1
) -> DataFrame:
    """Add ``blocks``, the number of ``block_size``-row blocks needed for the row's ``bucket`` in ``reference_df``.

    Buckets with fewer than ``split_factor`` blocks use smaller ones, down to ``block_size / split_factor`` rows.
    Only multi-block buckets are joined. They are materialised first so that Spark can broadcast them
    if they are small enough, and otherwise can split the skewed join.
    """
    size_in_blocks = col("count") / block_size
    block_count = ceil(
        greatest(
            size_in_blocks, least(size_in_blocks * split_factor, lit(split_factor))
        )
    )
    large_buckets = (
        reference_df.groupBy("bucket")
        .count()
        .select("bucket", block_count.alias("blocks"))
        .filter("blocks > 1")
    )
    return df.join(
        materialize(large_buckets, "crowded-buckets"), "bucket", "left"
    ).fillna(1, ["blocks"])


def assign_tiles(
    entries: DataFrame, block_size: int, split_factor: int = 1
) -> DataFrame:
    """Explode each entry into one row per tile its ``node`` is in, replacing ``bucket`` with ``tile`` and ``side``."""
    block = pmod(xxhash64("node"), col("blocks"))
    other_block = col("other_block")
    blocks_df = with_block_count(entries, entries, block_size, split_factor)
    blocks_df = blocks_df.withColumn(
        "other_block", explode(sequence(lit(0), col("blocks") - 1))
    )
    return blocks_df.select(
        xxhash64(
            "bucket", least(block, other_block), greatest(block, other_block)
        ).alias("tile"),
        when(block < other_block, _LOWER)
        .when(block > other_block, _UPPER)
        .otherwise(_BOTH)
        .cast("tinyint")
        .alias("side"),
        *(name for name in entries.columns if name != "bucket"),
    )


def partition_by_tile(members: DataFrame) -> DataFrame:
    """Repartition by tile and sort each partition in the order that ``tile_pairs`` expects."""
    return members.repartition("tile").sortWithinPartitions("tile", "side")


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no group spans multiple batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffered and buffered[0][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
    if buffered:
        yield pa.concat_batches(buffered)


def tile_pairs(tiles: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of candidate pairs in bounded batches. ``tiles`` must contain only complete tiles."""
    tile = tiles["tile"].to_numpy()
    side = tiles["side"].to_numpy()
    row_indices = np.arange(len(tile))
    tile_end = np.searchsorted(tile, tile, side="right")
    group_key = 3 * tile_end + side
    first_partner = np.where(
        side == _LOWER,
        np.searchsorted(group_key, group_key, side="right"),
        row_indices + 1,
    )
    pair_counts = np.where(side == _UPPER, 0, tile_end - first_partner)
    pair_offsets = np.cumsum(pair_counts) - pair_counts
    for batch in np.split(
        row_indices, np.flatnonzero(np.diff(pair_offsets // _PAIR_BATCH_SIZE)) + 1
    ):
        left = np.repeat(batch, pair_counts[batch])
        if len(left):
            yield left, first_partner[left] + np.arange(len(left)) - (
                pair_offsets[left] - pair_offsets[batch[0]]
            )
