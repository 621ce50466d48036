"""Streaming jobs that ingest the alert topic into tables."""

from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    create_map,
    first,
    is_valid_utf8,
    lit,
    when,
)

from cardsift.frames import cached, collect_small, create_local_df
from cardsift.functions.records import decode
from cardsift.operators.alerts import alert_detector
from cardsift.operators.delivery import current_commits
from cardsift.operators.transactions import merge_cases, typed_alerts
from cardsift.schema import (
    ALERTS_TOPIC,
    FRAUD_FLAG,
    IDENTITY_SCHEMA,
    POSITION_COLUMNS,
    POSITION_SCHEMA,
)
from cardsift.sources.folders import recover_interrupted_swap, remove_atomically
from cardsift.sources.storage import Path
from cardsift.sources.tables import (
    MicroBatch,
    BatchTable,
    read_table,
    replace_partitions,
)
from cardsift.sources.topics import Topic
from cardsift.streaming.groups import ReaderGroup
from cardsift.streaming.runtime import (
    ALERT_TRIGGER_INTERVAL,
    TABLE_TRIGGER_INTERVAL,
    Job,
    StreamSettings,
    for_each_batch,
    to_files,
)

FEED_SCHEMA = (
    f"{POSITION_SCHEMA}, sent_at timestamp_ntz, headers map<string, string>, status string, "
    f"tx_time double, amount double, tx_class double, {FRAUD_FLAG} boolean, alert string, "
    "alert_kind string, unreadable_payload binary"
)
RESUMED_FEED_SCHEMA = f"{FEED_SCHEMA}, resumed_from bigint"
CASE_SCHEMA = (
    f"{IDENTITY_SCHEMA}, rule_alerts bigint, model_alerts bigint, "
    "first_alert_at timestamp_ntz, last_alert_at timestamp_ntz"
)


def build_feed_rows(messages_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per message: the alert and its main fields, or the parse error status and raw bytes."""
    payload = col("payload")
    is_record = col("is_record")
    status = (
        when(is_record, "ok")
        .when(~is_valid_utf8(payload), "bad_encoding")
        .otherwise("bad_json")
    )
    return decode(messages_df, ["Time", "Amount", "Class"]).select(
        *POSITION_COLUMNS,
        "sent_at",
        "headers",
        status.alias("status"),
        "tx_time",
        "amount",
        col("class_number").alias("tx_class"),
        FRAUD_FLAG,
        when(is_record, payload).alias("alert"),
        when(is_record, alert_detector()).otherwise("unreadable").alias("alert_kind"),
        when(~is_record, payload.cast("binary")).alias("unreadable_payload"),
        *extra_columns,
    )


def start_alert_feed(
    spark: SparkSession, source: Topic, location: str, settings: StreamSettings
) -> Job:
    """Append every alert to a table partitioned by status. Malformed messages do not fail the job."""
    writer = to_files(build_feed_rows(source.stream(spark)), location).partitionBy(
        "status"
    )
    return settings.start(writer, "feed", ALERT_TRIGGER_INTERVAL)


def read_alert_feed(spark: SparkSession, location: str) -> DataFrame:
    """Read the table written by ``start_alert_feed``. Successfully parsed alerts have status ``ok``."""
    return spark.read.schema(FEED_SCHEMA).parquet(location)


def resumed_feed_table(spark: SparkSession, location: str) -> BatchTable:
    """Return the alert table written by ``start_resumed_feed``."""
    return BatchTable(spark, f"{location}/alerts", RESUMED_FEED_SCHEMA)


def resumed_feed_group(
    location: str, group_name: str = "feed", topic_name: str = ALERTS_TOPIC
) -> ReaderGroup:
    """Return the consumer group that tracks the offsets of ``start_resumed_feed``."""
    return ReaderGroup(group_name, f"{location}/commits", topic_name)


def start_resumed_feed(
    spark: SparkSession,
    source: Topic,
    commits_df: DataFrame,
    location: str,
    settings: StreamSettings,
    group_name: str = "feed",
    topic_name: str = ALERTS_TOPIC,
) -> Job:
    """Resume from another consumer's committed offsets, or the earliest offset for partitions without a commit.

    New offsets are committed in the same format, so lag reports can use them and messages are not
    reprocessed even if the checkpoint is lost.
    """
    alert_table = resumed_feed_table(spark, location)
    group = resumed_feed_group(location, group_name, topic_name)
    matches_group_and_topic = (col("group_name") == group_name) & (
        col("topic_name") == topic_name
    )
    current_commits_df = current_commits(
        commits_df.unionByName(group.commits(spark)).filter(matches_group_and_topic)
    )
    offsets = dict(
        collect_small(
            current_commits_df.select("partition_no", "next_offset"), "partitions"
        )
    )
    start_offsets_df = create_local_df(
        spark, offsets.items(), "partition_no bigint, resumed_from bigint"
    )
    unread_df = (
        source.seeking(spark, offsets)
        .stream(spark)
        .join(broadcast(start_offsets_df), "partition_no", "left")
        .filter(coalesce(col("offset_no") >= col("resumed_from"), lit(True)))
    )

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with cached(batch_df):
            alert_table.append(batch_df, batch)
            group.record(batch_df, batch)

    writer = for_each_batch(build_feed_rows(unread_df, "resumed_from"), write_batch)
    return settings.start(writer, "resumed-feed", ALERT_TRIGGER_INTERVAL)


def _case_changes_table(spark: SparkSession, location: str) -> BatchTable:
    return BatchTable(
        spark,
        f"{location}/changes",
        f"{CASE_SCHEMA}, tx_day int, writer string, batch_no bigint",
    )


def _read_merged_cases(spark: SparkSession, location: str) -> DataFrame:
    return read_table(
        spark,
        f"{location}/cases",
        f"{CASE_SCHEMA}, folded map<string, bigint>, tx_day int",
    )


def _filter_unmerged_changes(changes_df: DataFrame, cases_df: DataFrame) -> DataFrame:
    """Return the changes newer than the last merged batch for their day and writer."""
    merged_batches_df = cases_df.groupBy("tx_day").agg(first("folded").alias("folded"))
    return changes_df.join(merged_batches_df, "tx_day", "left").filter(
        "batch_no > coalesce(folded[writer], -1)"
    )


def _merge_case_changes(spark: SparkSession, location: str) -> None:
    recover_interrupted_swap(Path(spark, f"{location}/cases"))
    changes_df = _case_changes_table(spark, location).read()
    latest_rows = collect_small(
        changes_df.groupBy("tx_day", "writer").agg(F.max("batch_no").alias("last")),
        "days",
    )
    days = {row.tx_day for row in latest_rows}
    last_batches = dict(sorted((row.writer, row.last) for row in latest_rows))
    existing_df = _read_merged_cases(spark, location).filter(col("tx_day").isin(days))
    merged_batches = create_map(*map(lit, chain(*last_batches.items()))).cast(
        "map<string, bigint>"
    )
    merged_df = merge_cases(
        existing_df, _filter_unmerged_changes(changes_df, existing_df)
    ).withColumn("folded", merged_batches)
    replace_partitions(
        merged_df.hint("rebalance", "tx_day"),
        f"{location}/cases",
        "tx_day",
        lambda day: int(day) in days,
    )
    remove_atomically(Path(spark, location), "changes")


def start_case_table(
    spark: SparkSession,
    source: Topic,
    location: str,
    settings: StreamSettings,
    batches_per_merge: int | None = None,
) -> Job:
    """Maintain the ``cases`` table under ``location``: one case per alerted transaction, including late alerts.

    Each micro-batch appends to ``changes``. Every ``batches_per_merge`` batches, the changes are merged into the
    affected ``tx_day`` partitions: by default every six hours, or after every batch in drain mode.
    The ``folded`` column tracks each day's last merged batch per writer, so a restart never double-counts alerts.
    """
    batches_per_merge = batches_per_merge or (1 if settings.drain else 360)

    def write_batch(alerts_df: DataFrame, batch: MicroBatch) -> None:
        batch_metadata = {
            "writer": lit(batch.writer),
            "batch_no": lit(batch.number).cast("bigint"),
        }
        changes_df = (
            merge_cases(alerts_df).withColumns(batch_metadata).hint("rebalance")
        )
        _case_changes_table(alerts_df.sparkSession, location).append(changes_df, batch)
        if (batch.number + 1) % batches_per_merge == 0:
            _merge_case_changes(alerts_df.sparkSession, location)

    writer = for_each_batch(typed_alerts(source.stream(spark)), write_batch)
    return settings.start(writer, "cases", TABLE_TRIGGER_INTERVAL)


def read_cases(spark: SparkSession, location: str) -> DataFrame:
    """Read the cases written by ``start_case_table``, merging pending changes on read."""
    cases_df = _read_merged_cases(spark, location)
    return merge_cases(
        cases_df,
        _filter_unmerged_changes(_case_changes_table(spark, location).read(), cases_df),
    ).drop("tx_day")
