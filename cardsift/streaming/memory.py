"""Read-only inspection of a job's state store via Spark's state data source. The job need not be running."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from cardsift.frames import collect_small, create_local_df, union_all
from cardsift.functions.headers import header
from cardsift.functions.records import decode
from cardsift.schema import TRANSACTION_KEY_COLUMNS, IDENTITY_SCHEMA, NUMERIC_KEYS
from cardsift.sources.storage import require
from cardsift.sources.topics import Topic
from cardsift.streaming.screening import FIRST_TIME_JOB


def read_dedup_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Return the transaction keys in the state of ``start_deduplicated_alerts``, as of its last committed batch."""
    checkpoint_path = require(spark, f"{checkpoint}/{FIRST_TIME_JOB}", "saved progress")
    if not checkpoint_path.glob("commits/[0-9]*"):
        return create_local_df(spark, [], IDENTITY_SCHEMA)
    operators_df = (
        spark.read.format("state-metadata")
        .load(checkpoint_path.location)
        .select("operatorId")
        .distinct()
    )
    for (operator_id,) in collect_small(operators_df, "stateful operators"):
        keys_df = (
            spark.read.format("statestore")
            .option("operatorId", operator_id)
            .load(checkpoint_path.location)
            .select("key.*")
        )
        if set(keys_df.columns) == set(TRANSACTION_KEY_COLUMNS):
            return keys_df.select(*TRANSACTION_KEY_COLUMNS)
    raise ValueError(f"{checkpoint_path.location} holds no state of transactions")


def audit_dedup_state(
    spark: SparkSession, checkpoint: str, alert_topic: Topic
) -> DataFrame:
    """Reconcile the deduplication state with the topic's rule alerts, returning one row per transaction in either.

    A consistent transaction is in state (``remembered``) and has an ``alert_count`` of 1. One in state without
    an alert is incorrectly suppressed; one with an alert but missing from state would be alerted again.
    """
    alerts_df = decode(
        alert_topic.read(spark).filter(header("detector") == "rule"), NUMERIC_KEYS
    ).select(*TRANSACTION_KEY_COLUMNS)
    state_df = read_dedup_state(spark, checkpoint).withColumn("held", lit(True))
    return (
        union_all([state_df, alerts_df])
        .groupBy(*TRANSACTION_KEY_COLUMNS)
        .agg(
            (count("held") > 0).alias("remembered"),
            count_if(col("held").isNull()).alias("alert_count"),
        )
    )
