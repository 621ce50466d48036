"""Salted lookup joins for skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
)

HOT_KEY_THRESHOLD = 1_000
_MAX_HOT_KEYS = 2_000
_SALTS = 512


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, count_column: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a materialized ``lookup`` with one row per ``key`` and the key's row count in ``count_column``.

    Lookup rows for the hottest keys are replicated across all salts, and each input partition uses one
    salt. The choice of hot keys affects only how the work is distributed, never the result.
    """
    hot_keys = (
        lookup.filter(col(count_column) > HOT_KEY_THRESHOLD)
        .orderBy(desc(count_column))
        .limit(_MAX_HOT_KEYS)
    )
    is_hot_key = col(key).isin([value for (value,) in hot_keys.select(key).collect()])
    salted = df.withColumn(
        "salt", when(is_hot_key, spark_partition_id() % _SALTS).otherwise(0)
    )
    replicated = lookup.withColumn(
        "salt", explode(sequence(lit(0), when(is_hot_key, _SALTS - 1).otherwise(0)))
    )
    return salted.join(replicated, [key, "salt"], how).drop("salt")
