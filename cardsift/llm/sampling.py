"""Bounded-size sampling for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit


def sample_by_hash(df: DataFrame, sample_hash: Column, max_rows: int) -> DataFrame:
    """Return the ``max_rows`` rows with the smallest 64-bit ``sample_hash``, independent of partitioning.

    Hashes far above the expected cutoff are filtered out first. Otherwise each task would send its own
    ``max_rows`` rows to the single task that applies the global limit.
    """
    fraction = min((2 * max_rows + 100) / max(df.count(), 1), 1.0)
    cutoff = min(int(fraction * 2**64), 2**64 - 1) - 2**63
    return df.filter(sample_hash <= lit(cutoff)).orderBy(sample_hash).limit(max_rows)
