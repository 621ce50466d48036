"""A size-bounded Bloom filter for pruning non-matching rows before an exact join."""

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bit_or, col, expr

# Cap the size because the filter is sent to every task. Above about ten million keys the false positive
# rate rises, but there are never false negatives.
MAX_WORDS = 1 << 22
_SHIFTS = (40, 46, 52, 58)
_SPARK_HASH_SEED = 42


@dataclass(frozen=True)
class HashFilter:
    """A blocked Bloom filter in which each 64-bit hash sets four bits of a single word."""

    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, hashes: Column) -> "HashFilter":
        num_words = min(1 << df.count().bit_length(), MAX_WORDS)
        mask_expr = " | ".join(
            f"shiftleft(1L, int(shiftrightunsigned(hash, {shift}) & 63))"
            for shift in _SHIFTS
        )
        grouped = df.select(hashes.alias("hash")).groupBy(
            col("hash").bitwiseAND(num_words - 1).alias("place")
        )
        table = grouped.agg(bit_or(expr(mask_expr)).alias("word")).toArrow()
        bitset = np.zeros(num_words, np.int64)
        bitset[table["place"].to_numpy()] = table["word"].to_numpy()
        return cls(bitset)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        words = self.words[hashes & (len(self.words) - 1)]
        return np.bitwise_and.reduce(
            [words >> (hashes >> shift & 63) & 1 for shift in _SHIFTS]
        ).astype(bool)

    def holds(self, hash_value: int) -> bool:
        """Return whether the filter might contain a hash. Scalar version of ``passes``."""
        word = int(self.words[hash_value & (len(self.words) - 1)])
        return all(word >> (hash_value >> shift & 63) & 1 for shift in _SHIFTS)

    def holds_bytes(self, value: bytes) -> bool:
        """Return whether the value might be in a filter built from the ``xxhash64`` of a binary column."""
        return self.holds(xxhash.xxh64_intdigest(value, _SPARK_HASH_SEED))

    def passing(self, terms: Collection[str]) -> list[str]:
        """Return the strings that might be in a filter built from the ``xxhash64`` of a string column."""
        return list(compress(terms, self._each_passes(map(str.encode, terms))))

    def passing_bytes(self, values: Collection[bytes]) -> list[bytes]:
        """Return the values that might be in a filter built from the ``xxhash64`` of a binary column."""
        return list(compress(values, self._each_passes(values)))

    def _each_passes(self, values: Iterable[bytes]) -> list[bool]:
        hashes = map(xxhash.xxh64_intdigest, values, repeat(_SPARK_HASH_SEED))
        return self.passes(np.fromiter(hashes, np.uint64).view(np.int64)).tolist()

    def may_hold(self, hashes: Column) -> Column:
        @arrow_udf("boolean")
        def might_contain(values: pa.Array) -> pa.Array:
            return pa.array(self.passes(values.to_numpy()))

        return might_contain(hashes)

    def filter_strings(self, string_arrays: Column) -> Column:
        """Apply ``passing`` to each array of strings in a column."""

        @arrow_udf("array<string>")
        def filter_arrays(values: pa.Array) -> pa.Array:
            return pa.array(
                [self.passing(terms.as_py()) for terms in values], pa.list_(pa.string())
            )

        return filter_arrays(string_arrays)
