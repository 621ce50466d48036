"""Vectorised byte-level BPE encoding and decoding.

Each task groups its texts into shards, splits them into words, and deduplicates the words. An
inverted index maps each token pair to its positions in those words. Merges are then applied in rank
order, each to all of its positions in one step, and only the pairs adjacent to a merge are looked up
and reindexed. No text is shuffled, and the shard size bounds memory usage.
"""

import base64
import heapq
import os
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from cardsift.llm.memory import release_freed_memory
from cardsift.llm.texts import decode_texts, utf8

# Pre-tokenisation pattern used by published byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Cap the vocabulary size because it is sent to every task.
MAX_TOKENS = 1 << 20
SHARD_CHARS = 8_000_000

_NO_MERGE = _WORD_END = MAX_TOKENS
_TOMBSTONE = -1
_PAIR_BATCH_SIZE = 1 << 18
_TEXT_BATCH_SIZE = 256


class _MergeLookup:
    """Lookup from each token to its merge partners on one side and the ranks of those merges."""

    def __init__(
        self, tokens: np.ndarray, partners: np.ndarray, ranks: np.ndarray, size: int
    ):
        order = np.argsort(tokens)
        self._partners = partners[order]
        self._ranks = ranks[order]
        self._starts = np.searchsorted(tokens[order], np.arange(size + 1)).tolist()

    def merge_ranks(
        self, token: int, neighbours: np.ndarray, scratch: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank for each neighbour. ``scratch`` must be all ``_NO_MERGE`` and is reset after use."""
        token_slice = slice(self._starts[token], self._starts[token + 1])
        scratch[self._partners[token_slice]] = self._ranks[token_slice]
        ranks = scratch[neighbours]
        scratch[self._partners[token_slice]] = _NO_MERGE
        return ranks


class Vocabulary:
    """Byte-level BPE vocabulary. A token's rank is both its id and the priority of the merge that produces it."""

    def __init__(self, ranks: Mapping[bytes, int], split_pattern: str = SPLIT_PATTERN):
        tokens = {rank: token for token, rank in ranks.items()}
        if len(tokens) < len(ranks) or not all(
            0 <= rank < MAX_TOKENS for rank in tokens
        ):
            raise ValueError(f"ranks must be distinct and lie below {MAX_TOKENS}")
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.splitter = regex.compile(split_pattern)
        self.tokens = pa.array(
            map(tokens.get, range(max(tokens) + 1)), pa.large_binary()
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        self.to_the_right = _MergeLookup(left, right, merged, len(self.tokens))
        self.to_the_left = _MergeLookup(right, left, merged, len(self.tokens))
        pairs = (
            bytes([first, second]) for first in range(256) for second in range(256)
        )
        self.byte_pair_ranks = np.array(
            [ranks.get(pair, _NO_MERGE) for pair in pairs], np.int32
        ).reshape(256, 256)

    @classmethod
    def load(
        cls, name: str, directory: str | None = None, split_pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a file of Base64 tokens and ranks from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        lines = (
            Path(directory or os.environ["TOKENIZER_DIR"], name)
            .read_bytes()
            .splitlines()
        )
        fields = (line.split() for line in lines if line.strip())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in fields},
            split_pattern,
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if the list is null or contains a null or unknown id."""

        def decode_batch(batch: pa.ListArray) -> pa.Array:
            first = batch.offsets[0].as_py()
            last = batch.offsets[-1].as_py()
            values = batch.values.slice(first, last - first)
            valid_ids = pc.if_else(
                pc.and_(pc.greater_equal(values, 0), pc.less(values, len(self.tokens))),
                values,
                None,
            )
            offsets = pa.array(batch.offsets.to_numpy() - first)
            token_bytes = pa.ListArray.from_arrays(
                offsets, self.tokens.take(valid_ids), mask=batch.is_null()
            )
            return pc.binary_join(token_bytes, pa.scalar(b"", self.tokens.type)).cast(
                pa.binary()
            )

        return pa.concat_arrays(
            [
                decode_batch(ids.slice(start, 128))
                for start in range(0, len(ids) or 1, 128)
            ]
        )


class _PairIndex:
    """Inverted index from merge rank to pair positions. Entries made stale by a merge are skipped on iteration."""

    def __init__(self, size: int):
        self.rank_at = np.full(size, _NO_MERGE, np.int32)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._queue: list[int] = []

    def put(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        self.rank_at[positions] = ranks
        mergeable = ranks != _NO_MERGE
        entries = ranks[mergeable].astype(np.int64) << 32 | positions[mergeable]
        if len(entries):
            entries.sort()
            positions = entries.astype(np.int32)
            ranks = entries >> 32
            ends = [*((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist(), len(ranks)]
            starts = [0, *ends[:-1]]
            for rank, start, end in zip(ranks[starts].tolist(), starts, ends):
                if rank not in self._positions:
                    heapq.heappush(self._queue, rank)
                    self._positions[rank] = []
                self._positions[rank].append(positions[start:end])

    def __iter__(self) -> Iterator[tuple[int, np.ndarray]]:
        while self._queue:
            rank = heapq.heappop(self._queue)
            positions = np.concatenate(self._positions.pop(rank), dtype=np.intp)
            positions = positions[self.rank_at[positions] == rank]
            if len(positions):
                positions.sort()
                yield rank, positions


def _non_overlapping_pairs(positions: np.ndarray, partners: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (as in ``aaaa``), starting with the first."""
    overlaps = positions[1:] == partners[:-1]
    if not overlaps.any():
        return positions
    indices = np.arange(len(positions))
    run_start = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, indices))
    return positions[(indices - run_start) % 2 == 0]


def _apply_merges(
    vocabulary: Vocabulary, symbols: np.ndarray, pair_ranks: np.ndarray
) -> None:
    """Apply all merges to ``symbols`` in place. Each word must have a ``_WORD_END`` sentinel on both sides."""
    next_pos, prev_pos = (
        np.arange(step, len(symbols) + step, dtype=np.int32) for step in (1, -1)
    )
    word_ends = np.flatnonzero(symbols == _WORD_END)
    scratch = np.full(_WORD_END + 1, _NO_MERGE, np.int32)
    index = _PairIndex(len(symbols))
    for start in range(0, len(symbols), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        index.put(prev_pos[batch] + 1, pair_ranks[batch])
    for rank, candidates in index:
        positions = _non_overlapping_pairs(candidates, next_pos[candidates])
        partners = next_pos[positions].astype(np.intp)
        left_pos = prev_pos[positions].astype(np.intp)
        right_pos = next_pos[partners].astype(np.intp)
        # When two merges are adjacent, the left neighbour of the second is the result of the first.
        adjacent = (right_pos[:-1] == positions[1:]).nonzero()[0]
        left_symbols, left_pos[adjacent + 1] = symbols[left_pos], positions[adjacent]
        left_symbols[adjacent + 1] = rank
        left_ranks = vocabulary.to_the_left.merge_ranks(rank, left_symbols, scratch)
        right_ranks = vocabulary.to_the_right.merge_ranks(
            rank, symbols[right_pos], scratch
        )
        enables_lower_rank = np.minimum(left_ranks, right_ranks) < rank
        if enables_lower_rank.any():
            # Merges apply left to right within a word. In a custom vocabulary, a merge may enable a
            # lower-ranked one, in which case the merges to its right must be deferred.
            word_indices = np.searchsorted(word_ends, positions)
            prior_counts = np.cumsum(enables_lower_rank) - enables_lower_rank
            ready = (
                prior_counts
                == prior_counts[np.searchsorted(word_indices, word_indices)]
            )
            positions = positions[ready]
            partners = partners[ready]
            left_pos = left_pos[ready]
            right_pos = right_pos[ready]
            left_ranks = left_ranks[ready]
            right_ranks = right_ranks[ready]
            adjacent = (right_pos[:-1] == positions[1:]).nonzero()[0]
            index.put(candidates, index.rank_at[candidates])
        symbols[positions], symbols[partners], index.rank_at[partners] = (
            rank,
            _TOMBSTONE,
            _NO_MERGE,
        )
        next_pos[positions], prev_pos[right_pos] = right_pos, positions
        right_ranks[adjacent] = _NO_MERGE
        index.put(positions, right_ranks)
        index.put(left_pos, left_ranks)


def _words_to_symbols(
    vocabulary: Vocabulary, words: pa.LargeBinaryArray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten words into byte-level symbols and their pair ranks. Words already in the vocabulary are not split."""
    lengths = pc.binary_length(words).to_numpy()
    ends = np.cumsum(lengths)
    word_bytes = np.frombuffer(words.buffers()[2], np.uint8, lengths.sum())
    symbols = vocabulary.byte_ids[word_bytes]
    pair_ranks = vocabulary.byte_pair_ranks[word_bytes, np.roll(word_bytes, -1)]
    token_ids = pc.index_in(words, vocabulary.tokens).fill_null(-1).to_numpy()
    is_token = (token_ids >= 0) & (lengths > 0)
    in_token = np.repeat(is_token, lengths)
    symbols[in_token], pair_ranks[in_token], pair_ranks[ends[lengths > 0] - 1] = (
        _TOMBSTONE,
        _NO_MERGE,
        _NO_MERGE,
    )
    symbols[(ends - lengths)[is_token]] = token_ids[is_token]
    boundaries = np.append(0, ends)
    symbols = np.insert(symbols, boundaries, _WORD_END)
    pair_ranks = np.insert(pair_ranks, boundaries, _NO_MERGE)
    return symbols[symbols != _TOMBSTONE], pair_ranks[symbols != _TOMBSTONE]


def _encode_words(vocabulary: Vocabulary, words: pa.LargeBinaryArray) -> pa.ListArray:
    """Return the token ids of each word."""
    symbols, pair_ranks = _words_to_symbols(vocabulary, words)
    _apply_merges(vocabulary, symbols, pair_ranks)
    symbols = symbols[symbols != _TOMBSTONE]
    offsets = np.flatnonzero(symbols == _WORD_END) - np.arange(len(words) + 1)
    return pa.ListArray.from_arrays(offsets, symbols[symbols != _WORD_END])


def _read_shard(
    vocabulary: Vocabulary, texts: Iterator[str], shard_chars: int
) -> tuple[pa.Array, list[np.ndarray]]:
    """Consume texts until the shard is full, and return its distinct words and the word indices of each text."""
    word_to_index: dict[str, int] = defaultdict(count().__next__)
    shard, remaining_chars = [], shard_chars
    for text in texts:
        shard.append(
            np.fromiter(
                map(word_to_index.__getitem__, vocabulary.splitter.findall(text)),
                np.int32,
            )
        )
        if (remaining_chars := remaining_chars - len(text) - 64) <= 0:
            break
    return pa.array(list(word_to_index), pa.large_binary()), shard


def _assemble_token_ids(
    word_token_ids: pa.ListArray, shard: list[np.ndarray]
) -> Iterator[pa.ListArray]:
    """Yield the token ids of a shard's texts in batches, emptying ``shard`` in place."""
    while batch := shard[:_TEXT_BATCH_SIZE]:
        del shard[:_TEXT_BATCH_SIZE]
        encoded = word_token_ids.take(np.concatenate(batch))
        yield pa.ListArray.from_arrays(
            encoded.offsets.take(np.cumsum([0, *map(len, batch)])), encoded.values
        )


def encode_texts(
    vocabulary: Vocabulary, texts: Iterable[str], shard_chars: int
) -> Iterator[pa.ListArray]:
    """Yield the token ids of each text in small batches, preserving input order."""
    texts = iter(texts)
    while True:
        words, shard = _read_shard(vocabulary, texts, shard_chars)
        release_freed_memory()
        if not shard:
            return
        word_token_ids = _encode_words(vocabulary, words)
        release_freed_memory()
        yield from _assemble_token_ids(word_token_ids, shard)


def map_token_ids(
    func: Callable[[pa.ListArray], pa.Array],
    return_type: str,
    text: Column,
    vocabulary: Vocabulary,
    shard_chars: int = SHARD_CHARS,
) -> Column:
    """Encode ``text`` and apply ``func`` to each batch of token ids in the same Python worker."""

    @arrow_udf(return_type)
    def encode_and_apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        texts = (text for batch in batches for text in decode_texts(batch))
        yield from map(func, encode_texts(vocabulary, texts, shard_chars))

    return encode_and_apply.asNondeterministic()(utf8(text))


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    shard_chars: int = SHARD_CHARS,
) -> DataFrame:
    """Add a ``token_ids`` column with the encoding of each full text. Special tokens are treated as plain text.

    Ties between merges are resolved leftmost first. Null and empty texts produce no tokens. Texts are never
    split across shards, so sharding does not affect the result. Duplicate rows are preserved and empty input
    produces empty output. Other columns are kept, but an existing ``token_ids`` column is overwritten.
    """
    token_ids = map_token_ids(
        lambda ids: ids, "array<int>", documents[text_column], vocabulary, shard_chars
    )
    return documents.withColumn("token_ids", token_ids)


def decode_tokens(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode each array of ids to bytes, or to null if the array is null or contains a null or unknown id."""

    @arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids)

    return decode_ids(token_ids.cast("array<int>"))
