"""Message delivery reconciliation, partition statistics and consumer lag."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    octet_length,
    struct,
    when,
)

from cardsift.frames import broadcast_if_small, create_local_df, union_all
from cardsift.schema import POSITION_COLUMNS, POSITION_SCHEMA

DELIVERY_SCHEMA = f"reported_at timestamp_ntz, topic_name string, {POSITION_SCHEMA}, error_text string"
COMMIT_SCHEMA = (
    "group_name string, topic_name string, partition_no bigint, next_offset bigint, "
    "committed_at timestamp_ntz"
)


def summarise_deliveries(reports: DataFrame) -> DataFrame:
    """Deduplicate producer delivery reports and aggregate them by topic, partition and error.

    Each aggregation is coarser than the previous one, so for a skewed partition the final task receives
    only one row per upstream task.
    """
    group_keys = ["topic_name", "partition_no", "error_text"]
    return (
        reports.select(*group_keys, "offset_no", "reported_at")
        .distinct()
        .groupBy(*group_keys, "offset_no")
        .agg(
            count("*").alias("reports"),
            F.min("reported_at").alias("first"),
            F.max("reported_at").alias("last"),
        )
        .groupBy(*group_keys, col("error_text").isNull().alias("delivered"))
        .agg(
            F.sum("reports").alias("report_count"),
            count("offset_no").alias("offset_count"),
            F.min("offset_no").alias("first_offset"),
            F.max("offset_no").alias("last_offset"),
            F.min("first").alias("first_reported_at"),
            F.max("last").alias("last_reported_at"),
        )
    )


def reconcile_deliveries(
    reports: DataFrame, messages: DataFrame, topic_name: str
) -> DataFrame:
    """Return offsets that are acknowledged but missing (``lost``), or present but unacknowledged (``unreported``)."""
    acknowledged = (
        reports.filter((col("topic_name") == topic_name) & col("error_text").isNull())
        .dropna(subset=POSITION_COLUMNS)
        .select(*POSITION_COLUMNS, "reported_at")
    )
    reported_at = col("reported_at")
    sent_at = col("sent_at")
    return (
        union_all([acknowledged, messages.select(*POSITION_COLUMNS, "sent_at")])
        .groupBy(*POSITION_COLUMNS)
        .agg(F.min(reported_at).alias("reported_at"), F.min(sent_at).alias("sent_at"))
        .filter(reported_at.isNull() | sent_at.isNull())
        .select(
            *POSITION_COLUMNS,
            when(sent_at.isNull(), "lost").otherwise("unreported").alias("status"),
            coalesce(reported_at, sent_at).alias("seen_at"),
        )
    )


def _union_topics(topics: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        messages.withColumn("topic_name", lit(name))
        for name, messages in topics.items()
    )


def summarise_partitions(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Summarise the messages in each topic partition to reveal skew and offset gaps."""
    first_offset = F.min("offset_no")
    last_offset = F.max("offset_no")
    message_count = count("*")
    return (
        _union_topics(topics)
        .groupBy("topic_name", "partition_no")
        .agg(
            message_count.alias("message_count"),
            first_offset.alias("first_offset"),
            last_offset.alias("last_offset"),
            (last_offset - first_offset + 1 - message_count).alias("skipped_offsets"),
            coalesce(F.sum(octet_length("payload")), lit(0)).alias("payload_bytes"),
            F.max("sent_at").alias("last_sent_at"),
        )
    )


def current_commits(commits: DataFrame) -> DataFrame:
    """Return the latest committed offset per consumer group and partition, even if it is a rewind."""
    latest_commit = F.max(struct("committed_at", "next_offset"))
    return commits.groupBy("group_name", "topic_name", "partition_no").agg(
        latest_commit["next_offset"].alias("next_offset")
    )


def consumer_lag(
    commits: DataFrame,
    topics: Mapping[str, DataFrame],
    subscriptions: Iterable[tuple[str, str]] = (),
) -> DataFrame:
    """Count each consumer group's unconsumed messages in each partition of its topics.

    Offsets have gaps, so lag is a message count rather than an offset difference. One scan serves all groups:
    committed offsets split each partition into segments, and a group's lag sums the segments from its commit onwards.
    ``subscriptions`` lists (group, topic) pairs to report even if they have no commits.
    """
    partition_keys = ["topic_name", "partition_no"]
    latest_commits = current_commits(commits.filter(col("topic_name").isin(*topics)))
    boundaries = latest_commits.groupBy(*partition_keys).agg(
        collect_set("next_offset").alias("cuts")
    )
    segment_start = array_max(
        F.filter("cuts", lambda boundary: boundary <= col("offset_no"))
    )
    segments = (
        _union_topics(topics)
        .join(broadcast_if_small(boundaries), partition_keys, "left")
        .groupBy(*partition_keys, segment_start.alias("start"))
        .agg(
            count("*").alias("messages"),
            F.min("sent_at").alias("oldest"),
            F.max("offset_no").alias("last_offset"),
        )
    )
    is_pending = col("next_offset").isNull() | (col("start") >= col("next_offset"))
    subscriptions_df = create_local_df(
        commits.sparkSession, subscriptions, "group_name string, topic_name string"
    )
    return (
        segments.join(
            latest_commits.select(*subscriptions_df.columns)
            .union(subscriptions_df)
            .distinct(),
            "topic_name",
        )
        .join(latest_commits, ["group_name", *partition_keys], "left")
        .groupBy("group_name", *partition_keys, "next_offset")
        .agg(
            (F.max("last_offset") + 1).alias("end_offset"),
            F.sum(when(is_pending, col("messages")).otherwise(0)).alias(
                "pending_count"
            ),
            F.min(when(is_pending, col("oldest"))).alias("oldest_pending_at"),
        )
    )
