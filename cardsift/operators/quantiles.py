"""Approximate quantiles from mergeable sketches, and exact quantiles without a global sort.

Exact quantiles take two passes. The first builds a fine-grained histogram to locate the bucket
containing each target rank. The second sorts only the values in those buckets.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    explode,
    expr,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    sequence,
)

from cardsift.frames import broadcast_if_small, merge_salt
from cardsift.functions.numbers import is_finite, is_scorable
from cardsift.functions.records import decode
from cardsift.functions.times import format_day, ingest_day, seconds_since
from cardsift.operators.alerts import alert_detector
from cardsift.operators.features import feature_name, unpivot_features
from cardsift.operators.ordered import running_sums
from cardsift.schema import TIME_ORIGIN

# A KLL sketch of size k has a normalised rank error of about 1.2 / k (one standard deviation).
# At these sizes, rank errors of 0.05% and 0.1% respectively are about seven standard deviations.
FINE_SKETCH, COARSE_SKETCH = 16_384, 8_192
_BUCKETS_PER_DOUBLING = 64
# The smallest positive double is 2 ** -1074, so this offset keeps the bucket index of every magnitude above 0.
_DOUBLINGS_BELOW_ONE = 1100


def estimate_quantiles(
    df: DataFrame,
    group_keys: Sequence[str],
    value_column: str,
    steps: Sequence[int],
    denominator: int,
    sketch_size: int,
) -> DataFrame:
    """Return ``value_count`` and an ``estimate`` of the ``step / denominator`` quantile per group and ``step``.

    Each estimate is an actual value from the group, and is exact if all the group's values fit in the sketch.
    """
    estimates = kll_sketch_get_quantile_double(
        "sketch", lit([step / denominator for step in steps])
    )
    return (
        df.groupBy(*group_keys, merge_salt())
        .agg(
            count(value_column).alias("values"),
            kll_sketch_agg_double(value_column, sketch_size).alias("sketch"),
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("values").alias("value_count"),
            kll_merge_agg_double("sketch", sketch_size).alias("sketch"),
        )
        .withColumns({"step": lit(list(steps)), "estimate": estimates})
        .select(*group_keys, "value_count", inline(arrays_zip("step", "estimate")))
    )


def amount_quantiles(
    lake_df: DataFrame, per_mille: Sequence[int] = (500, 900, 950, 990, 999)
) -> DataFrame:
    """Estimate percentiles of the finite amounts per ingest day and class, for threshold tuning."""
    amounts_df = lake_df.filter(is_finite("amount")).select(
        ingest_day(), "tx_class", "amount"
    )
    estimates_df = estimate_quantiles(
        amounts_df, ["ingest_day", "tx_class"], "amount", per_mille, 1000, FINE_SKETCH
    )
    return estimates_df.selectExpr(
        "ingest_day",
        "tx_class",
        "step AS per_mille",
        "value_count",
        "estimate AS amount",
    )


def feature_bin_edges(df: DataFrame, num_bins: int = 32) -> DataFrame:
    """Estimate equal-frequency bin edges for each feature, which are a forest's candidate split thresholds."""
    values_df = unpivot_features(df.filter(is_scorable()))
    return estimate_quantiles(
        values_df, ["feature_no"], "value", range(1, num_bins), num_bins, COARSE_SKETCH
    ).select(
        feature_name(),
        col("step").alias("edge_no"),
        "value_count",
        col("estimate").alias("edge_value"),
    )


def alert_delay_quantiles(
    alerts_df: DataFrame, per_mille: Sequence[int] = (500, 950, 990)
) -> DataFrame:
    """Estimate percentiles of transaction-to-alert latency in seconds, per detector and day."""
    delays_df = (
        decode(alerts_df, ["Time"])
        .filter(is_finite("tx_time"))
        .select(
            alert_detector().alias("detector"),
            format_day("sent_at").alias("sent_day"),
            (
                seconds_since(TIME_ORIGIN, "sent_at").cast("double") - col("tx_time")
            ).alias("delay"),
        )
    )
    return estimate_quantiles(
        delays_df, ["detector", "sent_day"], "delay", per_mille, 1000, COARSE_SKETCH
    ).selectExpr(
        "detector",
        "sent_day",
        "step AS per_mille",
        "value_count AS alert_count",
        "estimate AS delay_seconds",
    )


def _bucket() -> Column:
    """Return a log-scale bucket index that is non-decreasing in ``value``. Each bucket spans about 1% of its magnitude."""
    magnitude = (
        f"floor((log2(abs(value)) + {_DOUBLINGS_BELOW_ONE}) * {_BUCKETS_PER_DOUBLING})"
    )
    return expr(f"CAST(if(value = 0, 0, signum(value) * {magnitude}) AS INT)").alias(
        "bucket"
    )


def bucket_counts(values_df: DataFrame, count_columns: Sequence[str]) -> DataFrame:
    """Sum ``count_columns`` per feature and bucket, adding ``before_`` prefix sums and per-feature ``total_`` sums.

    The range of a double bounds the number of buckets per feature, and therefore the window partition size.
    """
    feature_window = Window.partitionBy("feature_no")
    running_window = feature_window.orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, 0
    )
    full_window = feature_window.orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        values_df.groupBy("feature_no", _bucket())
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .withColumns(
            {
                f"before_{name}": F.sum(name).over(running_window) - col(name)
                for name in count_columns
            }
            | {f"total_{name}": F.sum(name).over(full_window) for name in count_columns}
        )
    )


def value_counts(
    values_df: DataFrame, buckets_df: DataFrame, count_columns: Sequence[str]
) -> DataFrame:
    """Compute the same sums as ``bucket_counts`` per distinct value, for the subset of its rows in ``buckets_df``."""
    bucket_keys = ["feature_no", "bucket"]
    sum_columns = [
        f"{prefix}_{name}" for name in count_columns for prefix in ("before", "total")
    ]
    distinct_df = (
        values_df.withColumn("bucket", _bucket())
        .join(
            broadcast_if_small(buckets_df.select(*bucket_keys, *sum_columns)),
            bucket_keys,
        )
        .groupBy(*bucket_keys, *sum_columns, "value")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )
    return running_sums(distinct_df, bucket_keys, col("value"), count_columns).select(
        "feature_no",
        "value",
        *count_columns,
        *(
            expr(f"before_{name} + running_{name} - {name}").alias(f"before_{name}")
            for name in count_columns
        ),
        *(f"total_{name}" for name in count_columns),
    )


@dataclass(frozen=True)
class QuantileEdge:
    """An exact quantile, with the count of values at or below it and the total count."""

    value: float
    rows_up_to: int
    rows: int


def exact_quantile_edges(df: DataFrame, num_bins: int) -> dict[int, list[QuantileEdge]]:
    """Map each feature number to its exact quantiles at ranks ``ceil(k * n / num_bins)``, for 0 < k < num_bins.

    All rows must be scorable. Empty input returns an empty dict.
    """
    # A bucket or distinct value covers rank ceil(k * n / num_bins) for each k from first_k to last_k.
    first_k = expr(f"before_rows * {num_bins} DIV total_rows + 1")
    last_k = expr(
        f"least((before_rows + rows) * {num_bins} DIV total_rows, {num_bins - 1})"
    )
    values_df = unpivot_features(df).withColumn("rows", lit(1))
    buckets_df = bucket_counts(values_df, ["rows"]).filter(first_k <= last_k)
    edges_df = (
        value_counts(values_df, buckets_df, ["rows"])
        .filter(first_k <= last_k)
        .select(
            "feature_no",
            explode(sequence(first_k, last_k)),
            "value",
            expr("before_rows + rows"),
            "total_rows",
        )
    )
    edges: dict[int, list[QuantileEdge]] = {}
    for feature_no, _, *edge in sorted(edges_df.collect()):
        edges.setdefault(feature_no, []).append(QuantileEdge(*edge))
    return edges
