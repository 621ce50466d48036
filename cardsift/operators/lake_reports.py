"""Volume, data quality, alert and drift reports on the data lake."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnan,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    when,
)

from cardsift.frames import create_local_df, merge_salt, union_all
from cardsift.functions.numbers import (
    finite_sql,
    sum_finite,
    finite_or_null,
    is_finite,
    is_fraud_label,
    is_labelled,
    is_scorable,
    label_at,
)
from cardsift.functions.times import format_hour, ingest_day, parse_hour
from cardsift.operators.alerts import meets_amount_rule
from cardsift.operators.features import feature_name, unpivot_features
from cardsift.operators.forest import Forest
from cardsift.operators.quantiles import QuantileEdge, exact_quantile_edges
from cardsift.operators.scoring import explain_alerts, with_probability
from cardsift.schema import (
    AMOUNT_THRESHOLD,
    COMPONENT_COLUMNS,
    FEATURE_COLUMNS,
    TRANSACTION_KEY_COLUMNS,
    MESSAGE_KEYS,
    TRANSACTION_COLUMNS,
)

DRIFT_BINS = 10
DRIFT_LIMIT = 0.2
# 2 ** 19 HLL registers give a standard error of 0.12%, keeping estimates well within 1%.
_SKETCH_BITS = 19


def row_hash(columns: tuple[str, ...]) -> Column:
    """Return a 64-bit hash of the columns that, unlike Spark's built-in hash, is sensitive to null positions."""
    return expr(
        f"xxhash64({', '.join(f'{column}, {column} IS NULL' for column in columns)})"
    )


def _count_cells(condition: str, columns: tuple[str, ...]) -> Column:
    return expr(
        " + ".join(f"if({condition.format(column)}, 1, 0)" for column in columns)
    )


def hourly_summary(
    lake_df: DataFrame, threshold: float = AMOUNT_THRESHOLD
) -> DataFrame:
    """Aggregate volume, amounts and fraud by ingest hour, including hours with no data."""
    hourly_df = lake_df.groupBy("ingest_hour").agg(
        count("*").alias("row_count"),
        count_if(is_fraud_label()).alias("fraud_count"),
        count_if(meets_amount_rule(threshold)).alias("large_count"),
        sum_finite("amount").alias("amount_total"),
        sum_finite("amount", is_fraud_label()).alias("fraud_amount"),
        F.max(finite_or_null("amount")).alias("amount_max"),
    )
    bounds_df = lake_df.agg(
        F.min("ingest_hour").alias("first"), F.max("ingest_hour").alias("last")
    )
    hour_starts = sequence(
        parse_hour("first"), parse_hour("last"), expr("INTERVAL 1 HOUR")
    )
    calendar_df = bounds_df.select(explode(hour_starts).alias("start")).select(
        format_hour("start").alias("ingest_hour")
    )
    return (
        calendar_df.join(hourly_df, "ingest_hour", "left")
        .withColumn("fraud_rate", col("fraud_count") / col("row_count"))
        .fillna(0, hourly_df.columns[1:-1])
    )


def hourly_cell_counts(lake_df: DataFrame) -> DataFrame:
    """Count rows, frauds, and null, NaN and infinite cells per hour, and sum the finite amounts."""
    return lake_df.groupBy("ingest_hour").agg(
        count("*").alias("row_count"),
        count_if(is_fraud_label()).alias("fraud_count"),
        F.sum(_count_cells("{} IS NULL", TRANSACTION_KEY_COLUMNS)).alias("null_cells"),
        F.sum(_count_cells("isnan({})", TRANSACTION_KEY_COLUMNS)).alias("nan_cells"),
        F.sum(_count_cells("abs({}) = double('inf')", TRANSACTION_KEY_COLUMNS)).alias(
            "infinite_cells"
        ),
        sum_finite("amount").alias("amount_total"),
    )


def quality_profile(lake_df: DataFrame) -> DataFrame:
    """Count null, NaN, infinite and finite values per day and column, plus rows where only that column is invalid."""
    is_invalid_label = ~coalesce(is_labelled(), lit(False))
    invalid_count = (
        len(FEATURE_COLUMNS)
        - _count_cells(finite_sql("{}"), FEATURE_COLUMNS)
        + is_invalid_label.cast("int")
    )
    flagged_df = lake_df.withColumns(
        {"one_fault": invalid_count == 1, "bad_class": is_invalid_label}
    )
    value = col("value")
    column_no = col("feature_no")
    is_invalid_value = (
        when(column_no == TRANSACTION_COLUMNS.index("tx_time"), False)
        .when(column_no == TRANSACTION_COLUMNS.index("tx_class"), col("bad_class"))
        .otherwise(~is_finite("value"))
    )
    profile_df = (
        unpivot_features(
            flagged_df,
            ingest_day(),
            "one_fault",
            "bad_class",
            columns=TRANSACTION_COLUMNS,
        )
        .groupBy("ingest_day", "feature_no")
        .agg(
            count_if(value.isNull()).alias("null_count"),
            count_if(isnan(value)).alias("nan_count"),
            count_if(F.abs(value) == float("inf")).alias("infinite_count"),
            count_if(is_finite("value")).alias("finite_count"),
            F.min(finite_or_null("value")).alias("min_value"),
            F.max(finite_or_null("value")).alias("max_value"),
            count_if(col("one_fault") & is_invalid_value).alias("sole_fault_count"),
        )
    )
    return profile_df.select(
        "ingest_day",
        label_at(MESSAGE_KEYS, "feature_no").alias("column_name"),
        *profile_df.columns[2:],
    )


def estimate_distinct_transactions(lake_df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct transactions per day and for ``all`` days, shuffling only HLL sketches."""
    salted_df = lake_df.groupBy(ingest_day(), merge_salt()).agg(
        count("*").alias("rows"),
        hll_sketch_agg(row_hash(TRANSACTION_KEY_COLUMNS), _SKETCH_BITS).alias("sketch"),
    )
    daily_df = salted_df.groupBy("ingest_day").agg(
        F.sum("rows").alias("rows"), hll_union_agg("sketch").alias("sketch")
    )
    rollup_df = daily_df.withColumn(
        "ingest_day", explode(array("ingest_day", lit("all")))
    )
    zero_total_df = create_local_df(
        lake_df.sparkSession, [("all", 0)], "ingest_day string, rows bigint"
    )
    return (
        union_all([rollup_df, zero_total_df])
        .groupBy("ingest_day")
        .agg(
            F.sum("rows").alias("row_count"),
            coalesce(hll_sketch_estimate(hll_union_agg("sketch")), lit(0)).alias(
                "distinct_estimate"
            ),
        )
    )


def review_queue(lake_df: DataFrame, forest: Forest, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` riskiest distinct transactions per hour, with their occurrence counts in that hour.

    A transaction in an hour's top N is also in the top N of every partition that contains it.
    Each partition therefore emits only its local top N, including duplicates, and the counts stay exact.
    """
    sort_keys = [
        desc("fraud_probability"),
        desc("amount"),
        asc_nulls_last("tx_time"),
        *COMPONENT_COLUMNS,
    ]
    scored_df = with_probability(
        lake_df.filter(is_scorable()).select("ingest_hour", *TRANSACTION_KEY_COLUMNS),
        forest,
    )
    return (
        scored_df.withColumn("task", spark_partition_id())
        .withColumn(
            "place",
            dense_rank().over(
                Window.partitionBy("ingest_hour", "task").orderBy(*sort_keys)
            ),
        )
        .filter(col("place") <= top_n)
        .groupBy(*scored_df.columns)
        .agg(count("*").alias("copy_count"))
        .withColumn(
            "queue_rank",
            row_number().over(Window.partitionBy("ingest_hour").orderBy(*sort_keys)),
        )
        .filter(col("queue_rank") <= top_n)
        .select(
            "ingest_hour",
            "queue_rank",
            "tx_time",
            "amount",
            "fraud_probability",
            "copy_count",
        )
    )


def alert_reason_trend(lake_df: DataFrame, forest: Forest) -> DataFrame:
    """Aggregate daily model alerts by top contributing feature. A new top feature may signal a new fraud pattern."""
    dated_df = lake_df.withColumn("ingest_day", ingest_day())
    return (
        explain_alerts(dated_df, forest, "ingest_day", "tx_class", reasons=1)
        .groupBy("ingest_day", "feature_name")
        .agg(
            count("*").alias("alert_count"),
            count_if(is_fraud_label()).alias("caught_frauds"),
            avg("contribution").alias("mean_contribution"),
        )
    )


def feature_drift(history_df: DataFrame, lake_df: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) per feature and ingest day, binned by historical deciles."""
    edges = exact_quantile_edges(history_df.filter(is_scorable()), DRIFT_BINS)
    default_edges = [QuantileEdge(float("inf"), 0, 0)] * (DRIFT_BINS - 1)
    baseline_rows = []
    for feature_no in range(len(FEATURE_COLUMNS)):
        deciles = edges.get(feature_no, default_edges)
        cum_counts = [0, *(edge.rows_up_to for edge in deciles), deciles[0].rows]
        baseline_rows.append(
            (
                feature_no,
                [edge.value for edge in deciles],
                np.diff(cum_counts).tolist(),
                cum_counts[-1],
            )
        )
    schema = "feature_no int, edges array<double>, history_bins array<bigint>, history_rows bigint"
    baseline_df = broadcast(
        create_local_df(history_df.sparkSession, baseline_rows, schema)
    )

    def smoothed_share_sql(bin_count: str, total_count: str) -> str:
        return f"(({bin_count}) + 0.5D) / ({total_count} + {DRIFT_BINS / 2}D)"

    psi_terms = []
    for bin_no in range(DRIFT_BINS):
        actual = smoothed_share_sql(
            f"up_to[{bin_no + 1}] - up_to[{bin_no}]", "row_count"
        )
        expected = smoothed_share_sql(f"history_bins[{bin_no}]", "history_rows")
        psi_terms.append(f"({actual} - {expected}) * ln({actual} / ({expected}))")
    cum_counts_sql = ", ".join(
        f"count_if(value <= edges[{i}])" for i in range(DRIFT_BINS - 1)
    )
    return (
        unpivot_features(lake_df.filter(is_scorable()), ingest_day())
        .join(baseline_df, "feature_no")
        .groupBy("ingest_day", "feature_no")
        .agg(
            count("*").alias("row_count"),
            expr(f"array(0L, {cum_counts_sql}, count(*))").alias("up_to"),
        )
        .join(baseline_df, "feature_no")
        .select(
            "ingest_day",
            feature_name(),
            "row_count",
            expr(" + ".join(psi_terms)).alias("psi"),
        )
        .withColumn("drifted", col("psi") > DRIFT_LIMIT)
    )
