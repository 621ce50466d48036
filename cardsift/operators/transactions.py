"""Operations on distinct transactions, which are keyed only by their time and features.

Grouping treats null as equal to null and NaN as equal to NaN, and partially aggregates duplicates
before the shuffle. Two inputs are therefore matched by grouping their union: a hot key reaches its
task as a few pre-aggregated rows, whereas a join would shuffle every duplicate.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    pmod,
    struct,
    when,
)

from cardsift.frames import union_all
from cardsift.functions.columns import comparable_expr, quoted
from cardsift.functions.numbers import (
    sum_finite,
    is_fraud_label,
    is_scorable,
    is_usable,
)
from cardsift.functions.records import decode
from cardsift.operators.alerts import alert_detector, meets_amount_rule
from cardsift.operators.lake_reports import row_hash
from cardsift.schema import AMOUNT_THRESHOLD, TRANSACTION_KEY_COLUMNS

_SECONDS_PER_DAY = 86_400
_DAY_BUCKETS = 4096


def day_bucket() -> Column:
    """Return a partition key based on the event-time day, so duplicates share a storage partition.

    New data is mostly recent, so a merge rewrites few partitions. Days wrap around and non-numeric
    times map to -1, which bounds the partition count even with bad timestamps.
    """
    day = (col("tx_time") / _SECONDS_PER_DAY).try_cast("bigint")
    return coalesce(pmod(day, lit(_DAY_BUCKETS)), lit(-1)).cast("int")


def deduplicate(lake_df: DataFrame) -> DataFrame:
    """Return one row per transaction with its earliest ingest hour and ``copy_count``, summing existing counts.

    The fraud label takes precedence, because unlabelled duplicates were archived as legitimate. All other columns
    come from a single record in that hour: the first when sorted by those columns in name order, nulls last.
    """
    core_columns = (*TRANSACTION_KEY_COLUMNS, "tx_class", "ingest_hour", "copy_count")
    extra_fields = sorted(
        (field for field in lake_df.schema if field.name not in core_columns),
        key=lambda field: field.name,
    )
    sort_keys = (
        F.expr(expr)
        for field in extra_fields
        for expr in (f"{quoted(field.name)} IS NULL", comparable_expr(field))
    )
    record = struct("ingest_hour", *(quoted(field.name) for field in extra_fields))
    copy_count = (
        coalesce("copy_count", lit(1)) if "copy_count" in lake_df.columns else lit(1)
    )
    transactions_df = lake_df.groupBy(*TRANSACTION_KEY_COLUMNS).agg(
        when(bool_or(is_fraud_label()), 1)
        .otherwise(F.max("tx_class"))
        .alias("tx_class"),
        min_by(record, struct("ingest_hour", *sort_keys)).alias("first"),
        F.sum(copy_count).alias("copy_count"),
    )
    return transactions_df.select(
        *TRANSACTION_KEY_COLUMNS, "tx_class", "first.*", "copy_count"
    )


def audit_training_rows(df: DataFrame) -> DataFrame:
    """Count rows, scorable rows, distinct transactions and rows with conflicting labels per class.

    The features are shuffled once. Label conflicts are then detected using a 128-bit hash of the
    transaction key, so the second shuffle carries only a few numbers per row.
    """
    copy_count = col("copies")
    transaction_window = Window.partitionBy("first_hash", "second_hash")
    counts_df = (
        df.groupBy(*TRANSACTION_KEY_COLUMNS, "tx_class")
        .agg(count("*").alias("copies"))
        .select(
            row_hash(TRANSACTION_KEY_COLUMNS).alias("first_hash"),
            row_hash(TRANSACTION_KEY_COLUMNS[::-1]).alias("second_hash"),
            "tx_class",
            copy_count,
            is_scorable().alias("scorable"),
        )
        .withColumn("conflicts", count("tx_class").over(transaction_window) > 1)
        .groupBy("tx_class")
        .agg(
            F.sum(copy_count).alias("row_count"),
            F.sum(when(col("scorable"), copy_count).otherwise(0)).alias(
                "scorable_rows"
            ),
            count("*").alias("transaction_count"),
            F.sum(when(col("conflicts"), copy_count).otherwise(0)).alias(
                "conflicting_rows"
            ),
        )
    )
    row_share = col("row_count") / df.agg(count("*")).scalar()
    return counts_df.select(
        "tx_class", "row_count", row_share.alias("row_share"), *counts_df.columns[2:]
    )


def typed_alerts(alert_messages_df: DataFrame) -> DataFrame:
    """Decode alert messages and return a single-alert case for each one containing a complete transaction."""
    is_model_alert = (alert_detector() == "model").cast("bigint")
    return (
        decode(alert_messages_df)
        .filter("is_typed")
        .select(
            *TRANSACTION_KEY_COLUMNS,
            (1 - is_model_alert).alias("rule_alerts"),
            is_model_alert.alias("model_alerts"),
            col("sent_at").alias("first_alert_at"),
            col("sent_at").alias("last_alert_at"),
        )
    )


def merge_cases(*cases: DataFrame) -> DataFrame:
    """Merge the inputs into one case per transaction, aggregating alert counts and timestamps."""
    return (
        union_all(cases)
        .groupBy(*TRANSACTION_KEY_COLUMNS)
        .agg(
            F.sum("rule_alerts").alias("rule_alerts"),
            F.sum("model_alerts").alias("model_alerts"),
            F.min("first_alert_at").alias("first_alert_at"),
            F.max("last_alert_at").alias("last_alert_at"),
        )
        .withColumn("tx_day", day_bucket())
    )


def missed_rule_alerts(
    lake_df: DataFrame,
    alert_messages_df: DataFrame,
    threshold: float = AMOUNT_THRESHOLD,
) -> DataFrame:
    """Return archived transactions that match the amount rule but have no rule alert."""
    rule_alerts_df = typed_alerts(alert_messages_df).filter(col("rule_alerts") > 0)
    input_dfs = [
        lake_df.select(*TRANSACTION_KEY_COLUMNS, "ingest_hour"),
        rule_alerts_df.select(*TRANSACTION_KEY_COLUMNS, "rule_alerts"),
    ]
    return (
        union_all(df.filter(meets_amount_rule(threshold)) for df in input_dfs)
        .groupBy(*TRANSACTION_KEY_COLUMNS)
        .agg(
            F.min("ingest_hour").alias("first_hour"),
            count("ingest_hour").alias("copy_count"),
            count("rule_alerts").alias("alerts"),
        )
        .filter(col("alerts") == 0)
        .drop("alerts")
    )


def summarise_alert_outcomes(
    lake_df: DataFrame, alert_messages_df: DataFrame
) -> DataFrame:
    """Aggregate transactions by the detectors that flagged them and by their label in the lake."""
    labels_df = lake_df.select(
        *TRANSACTION_KEY_COLUMNS,
        coalesce(is_fraud_label(), lit(False)).alias("is_fraud"),
    )
    transactions_df = (
        union_all([labels_df, typed_alerts(alert_messages_df)])
        .groupBy(*TRANSACTION_KEY_COLUMNS)
        .agg(
            bool_or("is_fraud").alias("is_fraud"),
            count_if(col("rule_alerts") > 0).alias("by_rule"),
            count_if(col("model_alerts") > 0).alias("by_model"),
        )
    )
    by_rule = col("by_rule") > 0
    by_model = col("by_model") > 0
    is_fraud = col("is_fraud")
    alerted_by = (
        when(by_rule & by_model, "both")
        .when(by_rule, "rule")
        .when(by_model, "model")
        .otherwise("none")
    )
    outcome = (
        when(is_fraud, "fraud").when(~is_fraud, "not_fraud").otherwise("not_in_lake")
    )
    return transactions_df.groupBy(
        alerted_by.alias("alerted_by"), outcome.alias("outcome")
    ).agg(
        count("*").alias("transaction_count"),
        F.sum(col("by_rule") + col("by_model")).alias("alert_count"),
        sum_finite("amount").alias("amount_total"),
    )


def training_examples(df: DataFrame, origin: str) -> DataFrame:
    """Project usable ``history`` or ``lake`` rows onto the training table schema."""
    last_hour = col("ingest_hour") if origin == "lake" else lit(None).cast("string")
    return df.filter(is_usable()).select(
        *TRANSACTION_KEY_COLUMNS,
        col("tx_class").try_cast("int"),
        lit(origin).alias("origin"),
        last_hour.alias("last_hour"),
    )


def merge_examples(*examples: DataFrame) -> DataFrame:
    """Merge the inputs into one training example per transaction. The merge is idempotent and order-independent."""
    min_origin = F.min("origin")
    return (
        union_all(examples)
        .groupBy(*TRANSACTION_KEY_COLUMNS)
        .agg(
            F.max("tx_class").alias("tx_class"),
            when(min_origin == F.max("origin"), min_origin)
            .otherwise("both")
            .alias("origin"),
            F.max("last_hour").alias("last_hour"),
        )
        .withColumn("tx_day", day_bucket())
    )


def unseen_transactions(labelled_df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Return the transactions in ``labelled_df`` that are not in ``seen_df``, with their row and fraud counts."""
    return (
        union_all(
            [
                labelled_df.select(*TRANSACTION_KEY_COLUMNS, "tx_class"),
                seen_df.select(*TRANSACTION_KEY_COLUMNS),
            ]
        )
        .groupBy(*TRANSACTION_KEY_COLUMNS)
        .agg(
            count_if(is_fraud_label()).alias("frauds"),
            count("tx_class").alias("rows"),
            count("*").alias("all_rows"),
        )
        .filter(col("rows") == col("all_rows"))
        .drop("all_rows")
    )
