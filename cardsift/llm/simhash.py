"""Near-duplicate detection with SimHash, pruning candidates by the pigeonring principle.

Split the 64 bits into a ring of m segments. If two fingerprints differ in at most d bits, there is a
segment from which every chain of l consecutive segments differs in at most l * d / m bits (Qin and
Xiao, 2018). With m = d + 1 the first segment of that chain is equal and the second differs in at most
one bit, which gives the join keys. The longer chains prune the candidate pairs that share a key.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    inline,
    lit,
    lower,
    lpad,
    struct,
    xxhash64,
)

from cardsift.frames import materialize
from cardsift.llm.buckets import (
    partition_by_tile,
    assign_tiles,
    tile_pairs,
    rebatch_by_key,
)
from cardsift.llm.components import union_components, with_components
from cardsift.llm.joins import join_lookup
from cardsift.llm.texts import utf8

HASH_SEED = 42
_HASH_BATCH_SIZE = 1 << 15


def shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the XXH64 of each word shingle after ASCII lowercasing. A text with too few words is one shingle."""
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    return np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute a signed 64-bit SimHash. Each bit is set if it is set in more than half of the shingle hashes."""

    def compute_simhash(content: bytes) -> bytes:
        hashes = shingle_hashes(content, shingle_words)
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _HASH_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).tobytes()

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(compute_simhash(content.as_py()) for content in texts), "<i8"
            )
        )

    return simhash_udf(utf8(text))


@dataclass(frozen=True)
class BlockingScheme:
    """Segments and blocking keys for finding all fingerprint pairs within Hamming distance ``max_distance``.

    A key is one segment plus the next, excluding one of the latter's ``key_parts`` parts. More parts give more
    and longer keys: more rows to shuffle but smaller buckets, which is worthwhile above a billion texts.
    """

    max_distance: int = 4
    key_parts: int = 2

    def __post_init__(self):
        if not 0 <= self.max_distance < 32 or self.key_parts < 1:
            raise ValueError(
                "max_distance must lie between 0 and 31, and key_parts must be positive"
            )

    @property
    def segments(self) -> list[np.ndarray]:
        return np.array_split(np.arange(64), self.max_distance + 1)

    def keys(self) -> list[tuple[int, int]]:
        """Return the chain's starting segment index and the bit mask for each blocking key."""
        segments = self.segments
        return [
            (start, _bit_mask(first) | _bit_mask(second) & ~_bit_mask(excluded_bits))
            for start, (first, second) in enumerate(
                zip(segments, segments[1:] + segments[:1])
            )
            for excluded_bits in np.array_split(second, self.key_parts)
        ]

    def near(self, pair_xors: np.ndarray, start_segments: np.ndarray) -> np.ndarray:
        """Return the indices of the XORed pairs that satisfy every chain bound and are within ``max_distance``."""
        segment_masks = np.array(
            [_bit_mask(segment) for segment in self.segments], np.uint64
        )
        chain_masks = np.zeros_like(segment_masks)
        candidates = np.arange(len(pair_xors))
        for length in range(1, len(segment_masks)):
            chain_masks |= np.roll(segment_masks, 1 - length)
            chain_distances = np.bitwise_count(
                pair_xors[candidates] & chain_masks[start_segments[candidates]]
            )
            candidates = candidates[
                chain_distances <= length * self.max_distance // len(segment_masks)
            ]
        return candidates[np.bitwise_count(pair_xors[candidates]) <= self.max_distance]


def _bit_mask(bits: np.ndarray) -> int:
    return sum(1 << int(bit) for bit in bits)


def build_fingerprint_edges(
    nodes: DataFrame, scheme: BlockingScheme, block_rows: int = 2048
) -> DataFrame:
    """Build (``node``, ``other``) edges between distinct fingerprints.

    The edges produce the same connected components as the full set of near-duplicate pairs.
    """
    blocking_keys = [
        struct(
            xxhash64(
                lit(key_index), col("node").bitwiseAND(mask - (mask >> 63 << 64))
            ).alias("bucket"),
            lit(start).cast("tinyint").alias("start"),
        )
        for key_index, (start, mask) in enumerate(scheme.keys())
    ]

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in rebatch_by_key(batches, "tile"):
            fingerprints = tiles["node"].to_numpy()
            start_segments = tiles["start"].to_numpy()
            roots = np.arange(len(fingerprints))
            for left, right in tile_pairs(tiles):
                matches = scheme.near(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64),
                    start_segments[left],
                )
                roots = union_components(roots, left[matches], right[matches])
            is_non_root = fingerprints != fingerprints[roots]
            yield pa.record_batch(
                [fingerprints[is_non_root], fingerprints[roots[is_non_root]]],
                ["node", "other"],
            )

    bucketed_nodes = nodes.select("node", inline(array(*blocking_keys)))
    return partition_by_tile(assign_tiles(bucketed_nodes, block_rows)).mapInArrow(
        generate_edges, "node long, other long"
    )


def _row_key(documents: DataFrame, id_column: str, text_column: str) -> Column:
    return struct(
        documents[id_column].alias("id"),
        xxhash64(utf8(documents[text_column])).alias("text_hash"),
    )


def _assign_duplicate_groups(
    documents: DataFrame,
    shingle_words: int,
    scheme: BlockingScheme,
    id_column: str,
    text_column: str,
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    fingerprints = documents.select(
        _row_key(documents, id_column, text_column).alias("key"),
        fingerprint(documents[text_column], shingle_words).alias("node"),
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    nodes = fingerprints.groupBy("node").agg(
        F.min("key.id").alias("first_id"), count("*").alias("copies")
    )
    nodes = materialize(nodes, "distinct-fingerprints")
    groups = with_components(nodes, build_fingerprint_edges(nodes, scheme)).drop(
        "first_id"
    )
    return join_lookup(
        fingerprints, materialize(groups, "fingerprint-groups"), "node", "copies"
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    scheme: BlockingScheme = BlockingScheme(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, hex ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    The search is exact and runs on deduplicated fingerprints. Null and blank texts have a zero fingerprint and
    are matched like any other. Long texts are not truncated. A tied majority vote leaves a bit unset. Duplicate
    rows are preserved, and ``component_id`` is null only if every id in the group is null.
    Other columns are ignored, and empty input gives an empty result.
    """
    return _assign_duplicate_groups(
        documents, shingle_words, scheme, id_column, text_column
    ).select(
        col("key.id").alias(id_column),
        lower(lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    scheme: BlockingScheme = BlockingScheme(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each of the ``near_duplicate_groups``, preserving all columns.

    If several rows share that id and text, only one is kept. The texts are shuffled once, by id.
    """
    candidates = _assign_duplicate_groups(
        documents, shingle_words, scheme, id_column, text_column
    )
    candidates = candidates.filter(col("key.id").eqNullSafe(col("component_id")))
    canonical_keys = (
        candidates.groupBy("root")
        .agg(F.min("key").alias("kept_key"))
        .select("kept_key")
    )
    keyed_docs = documents.select(
        _row_key(documents, id_column, text_column).alias("key"),
        struct("*").alias("row"),
    )
    # The join output is already partitioned by ``kept_key``, so deduplicating on it needs no extra shuffle.
    joined = keyed_docs.join(
        canonical_keys.hint("shuffle_hash"), col("key") == col("kept_key")
    )
    return joined.dropDuplicates(["kept_key"]).select("row.*")
