"""Exact-size stratified sampling.

Each row gets a seeded hash of its id, and the rows with the smallest hashes are sampled per class.
Hashes are uniform, so each class's cutoff hash is known in advance to within a narrow band. Only
that band is sorted, about 12 * sqrt(quota) rows (Meng, "Scalable simple random sampling and
stratified sampling", 2013). Drawing the sample is then a simple filter.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, struct, xxhash64

from cardsift.frames import collect_small, create_local_df
from cardsift.schema import SEED

_BAND_DEVIATIONS = 6


def class_quotas(class_sizes: Mapping[int, int], share: Fraction) -> dict[int, int]:
    """Allocate ``floor(share * total rows)`` across classes by largest remainder; ties go to the lower label."""
    total_rows = sum(class_sizes.values())
    sample_size = math.floor(share * total_rows)
    quotas = {
        label: sample_size * size // total_rows for label, size in class_sizes.items()
    }
    by_remainder = sorted(
        class_sizes,
        key=lambda label: (-(sample_size * class_sizes[label] % total_rows), label),
    )
    for label in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


class StratifiedSampler:
    """Selects the fraction ``share`` of labelled rows, preserving class proportions.

    Requires two passes over ``tx_class`` and the ids, which must be unique. The sample depends only
    on those columns and the seed, not on row order or partitioning.
    """

    def __init__(
        self,
        rows: DataFrame,
        share: Fraction,
        id_columns: Sequence[str],
        seed: int = SEED,
    ):
        if not 0 <= share <= 1:
            raise ValueError(f"a sample's share must lie between 0 and 1, got {share}")
        # Include the ids in the sort key to break ties on hash collisions.
        self._lot = struct(
            xxhash64(lit(seed).cast("bigint"), *id_columns).alias("hash"), *id_columns
        )
        sort_keys_df = rows.filter(col("tx_class").isNotNull()).select(
            "tx_class", self._lot.alias("lot")
        )
        class_sizes = dict(
            collect_small(sort_keys_df.groupBy("tx_class").count(), "classes")
        )
        quotas = {
            label: quota
            for label, quota in class_quotas(class_sizes, share).items()
            if quota
        }

        deviations, cutoffs = _BAND_DEVIATIONS, {}
        while len(cutoffs) < len(quotas):
            cutoffs = _last_lots(sort_keys_df, class_sizes, quotas, deviations)
            deviations = 2 * deviations + 1

        self.population = sum(class_sizes.values())
        self._highest_hash = max(
            (cutoff["hash"] for cutoff in cutoffs.values()), default=-(2**63)
        )
        self._last_lots = create_local_df(
            rows.sparkSession, cutoffs.items(), sort_keys_df.schema
        ).toDF("tx_class", "last_lot")

    def may_take(self) -> Column:
        """Return an id-only pre-filter that matches every sampled row, with few false positives."""
        return self._lot["hash"] <= self._highest_hash

    def take(self, rows: DataFrame) -> DataFrame:
        """Return the sampled rows."""
        joined_df = rows.join(broadcast(self._last_lots), "tx_class")
        return joined_df.filter(self._lot <= col("last_lot")).select(*rows.columns)


def stratified_sample(
    rows: DataFrame, share: Fraction, id_columns: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Sample exactly the fraction ``share`` of labelled rows, preserving class proportions."""
    if share == 1:
        return rows.filter(col("tx_class").isNotNull())
    return StratifiedSampler(rows, share, id_columns, seed).take(rows)


def _last_lots(
    sort_keys_df: DataFrame,
    class_sizes: Mapping[int, int],
    quotas: Mapping[int, int],
    deviations: int,
) -> dict[int, dict]:
    """Return the cutoff sort key for each class's quota, omitting classes whose cutoff is outside the band."""

    def expected_hash(rank: float, size: int) -> int:
        return min(max(int(rank / size * 2**64), 0), 2**64 - 1) - 2**63

    bands = []
    for label, quota in quotas.items():
        margin = deviations * (math.sqrt(quota) + deviations)
        bands.append(
            (
                label,
                quota,
                expected_hash(quota - margin, class_sizes[label]),
                expected_hash(quota + margin, class_sizes[label]),
            )
        )
    schema = "tx_class int, quota bigint, low bigint, high bigint"
    class_window = Window.partitionBy("tx_class").orderBy(col("lot").asc_nulls_first())
    cutoffs_df = (
        sort_keys_df.join(
            broadcast(create_local_df(sort_keys_df.sparkSession, bands, schema)),
            "tx_class",
        )
        .filter("lot.hash <= high")
        .groupBy(
            "tx_class", "quota", expr("if(lot.hash >= low, lot, NULL)").alias("lot")
        )
        .count()
        .withColumn("taken", F.sum("count").over(class_window))
        .filter("lot IS NOT NULL AND taken >= quota AND taken - count < quota")
    )
    return {row.tx_class: row.lot.asDict() for row in cutoffs_df.collect()}
