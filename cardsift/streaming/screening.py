"""Streaming jobs that screen the transactions topic and raise alerts."""

import logging
import time
from collections.abc import Callable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when
from pyspark.sql.streaming import DataStreamWriter

from cardsift.frames import cached
from cardsift.functions.records import decode
from cardsift.functions.times import truncate_to_hour
from cardsift.operators import alerts
from cardsift.operators.scoring import (
    Scorer,
    fraud_probability,
    is_flagged,
    score_with_custom,
)
from cardsift.schema import (
    AMOUNT_THRESHOLD,
    FEATURE_KEYS,
    TRANSACTION_KEY_COLUMNS,
    MESSAGE_KEYS,
    POSITION_COLUMNS,
    POSITION_SCHEMA,
)
from cardsift.sources.models import ModelSource, SavedModel
from cardsift.sources.tables import MicroBatch, BatchTable
from cardsift.sources.topics import Topic
from cardsift.streaming.groups import ReaderGroup
from cardsift.streaming.progress import ProgressLog
from cardsift.streaming.runtime import (
    ALERT_TRIGGER_INTERVAL,
    Job,
    StreamSettings,
    for_each_batch,
    publish_batch,
    to_files,
    to_topic,
)

log = logging.getLogger(__name__)

SCORE_SCHEMA = f"{POSITION_SCHEMA}, sent_at timestamp_ntz, fraud_probability double"
HOURLY_COUNTS_SCHEMA = (
    "hour_start timestamp_ntz, seen_count bigint, skipped_count bigint"
)
FIRST_TIME_JOB = "first-time"
_DEDUP_SALT_BUCKETS = 1024


def _build_alert_writer(
    messages_df: DataFrame,
    detect: Callable[[DataFrame], DataFrame],
    sink: Topic,
    group: ReaderGroup | None,
    progress: ProgressLog | None,
    echo: bool = False,
) -> DataStreamWriter:
    """Build a writer that publishes each micro-batch's alerts before committing offsets and logging progress."""
    if not (group or progress):
        return to_topic(detect(messages_df), sink, echo)
    sink.prepare(messages_df.sparkSession)
    run = progress and progress.start_run(messages_df.sparkSession)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        start_time = time.monotonic()
        with cached(batch_df), cached(detect(batch_df)) as alerts_df:
            publish_batch(alerts_df, sink, batch, echo)
            if group:
                group.record(batch_df, batch)
            if run:
                run.record(batch_df, alerts_df, batch, start_time)

    return for_each_batch(messages_df, process_batch)


def start_rule_alerts(
    spark: SparkSession,
    source: Topic,
    sink: Topic,
    settings: StreamSettings,
    threshold: float = AMOUNT_THRESHOLD,
    group: ReaderGroup | None = None,
    progress: ProgressLog | None = None,
) -> Job:
    """Raise an alert for every message whose amount is above the threshold."""
    writer = _build_alert_writer(
        source.stream(spark),
        partial(alerts.rule_alerts, threshold=threshold),
        sink,
        group,
        progress,
    )
    return settings.start(writer, "rule", ALERT_TRIGGER_INTERVAL)


def start_model_alerts(
    spark: SparkSession,
    source: Topic,
    sink: Topic,
    model: ModelSource,
    settings: StreamSettings,
    echo: bool = False,
    group: ReaderGroup | None = None,
    progress: ProgressLog | None = None,
) -> Job:
    """Raise an alert for every message that the model flags; with ``echo``, also print each alert.

    The model is loaded once at startup. Restart the job to pick up a newer version.
    """
    detect = partial(alerts.model_alerts, forest=model.load(spark))
    return settings.start(
        _build_alert_writer(source.stream(spark), detect, sink, group, progress, echo),
        "model",
        ALERT_TRIGGER_INTERVAL,
    )


def start_latest_model_alerts(
    spark: SparkSession,
    source: Topic,
    sink: Topic,
    model: SavedModel,
    settings: StreamSettings,
) -> Job:
    """Like ``start_model_alerts``, but hot-reload newly saved models between micro-batches.

    Each alert's ``model_version`` header identifies the model that raised it.
    """
    version, forest = model.load_with_version(spark)
    sink.prepare(spark)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        nonlocal version, forest
        if model.version(spark) != version:
            version, forest = model.load_with_version(spark)
            log.info("serving version %d of %s", version, model.location)
        scored_df = alerts.score_messages(batch_df, forest)
        sink.publish(
            alerts.as_model_alerts(scored_df, forest.name, model_version=lit(version)),
            batch,
        )

    return settings.start(
        for_each_batch(source.stream(spark), process_batch),
        "model",
        ALERT_TRIGGER_INTERVAL,
    )


def start_combined_alerts(
    spark: SparkSession,
    source: Topic,
    sink: Topic,
    model: ModelSource,
    settings: StreamSettings,
    threshold: float = AMOUNT_THRESHOLD,
) -> Job:
    """Run both detectors in one query, which reads and parses the topic only once."""
    alerts_df = alerts.rule_and_model_alerts(
        source.stream(spark), model.load(spark), threshold
    )
    return settings.start(to_topic(alerts_df, sink), "combined", ALERT_TRIGGER_INTERVAL)


def start_named_rule_alerts(
    spark: SparkSession,
    source: Topic,
    sink: Topic,
    rules: Mapping[str, Column],
    settings: StreamSettings,
) -> Job:
    """Evaluate ``rules`` against each record and raise one alert per matching rule."""
    alerts_df = alerts.named_rule_alerts(source.stream(spark), rules)
    return settings.start(
        to_topic(alerts_df, sink), "named-rules", ALERT_TRIGGER_INTERVAL
    )


def start_custom_scorer_alerts(
    spark: SparkSession,
    source: Topic,
    sink: Topic,
    scorer: Scorer,
    resource: Any,
    score_schema: str,
    alert_when: Column,
    settings: StreamSettings,
) -> Job:
    """Raise an alert when a custom scorer's output satisfies ``alert_when``, attaching the scores as headers."""
    records_df = decode(source.stream(spark), FEATURE_KEYS)
    scored_df = score_with_custom(records_df, scorer, resource, score_schema)
    score_headers = {
        name: name for name in scored_df.columns[len(records_df.columns) :]
    }
    alerts_df = scored_df.filter(alert_when).select(
        "payload", alerts.alert_headers(lit("custom"), **score_headers)
    )
    return settings.start(
        to_topic(alerts_df, sink), "custom-scorer", ALERT_TRIGGER_INTERVAL
    )


def start_deduplicated_alerts(
    spark: SparkSession,
    source: Topic,
    sink: Topic,
    settings: StreamSettings,
    threshold: float = AMOUNT_THRESHOLD,
) -> Job:
    """Raise the amount alert once per transaction, no matter how late its duplicates arrive.

    The state holds all transactions alerted so far. Deduplication runs in two stages, first on a
    salted key, so that a hot key does not overload a single task.
    """
    large_amounts_df = alerts.filter_large_amounts(
        source.stream(spark), threshold, MESSAGE_KEYS
    ).filter("is_typed")
    # State keys are compared as bytes; adding zero normalises -0.0 to 0.0.
    salted_df = large_amounts_df.selectExpr(
        *POSITION_COLUMNS,
        "sent_at",
        "payload",
        f"pmod(hash({', '.join(POSITION_COLUMNS)}), {_DEDUP_SALT_BUCKETS}) AS salt",
        *(f"{column} + 0 AS {column}" for column in TRANSACTION_KEY_COLUMNS),
    )
    deduplicated_df = salted_df.dropDuplicates(
        [*TRANSACTION_KEY_COLUMNS, "salt"]
    ).dropDuplicates(list(TRANSACTION_KEY_COLUMNS))
    return settings.start(
        to_topic(alerts.as_rule_alerts(deduplicated_df), sink),
        FIRST_TIME_JOB,
        ALERT_TRIGGER_INTERVAL,
    )


def start_shadow_comparison(
    spark: SparkSession,
    source: Topic,
    served_model: ModelSource,
    shadow_model: ModelSource,
    location: str,
    settings: StreamSettings,
) -> Job:
    """Score with the served and shadow models and store the messages that exactly one of them flags."""
    served_forest = served_model.load(spark)
    shadow_forest = shadow_model.load(spark)
    label = col("class_number")
    disagreements_df = (
        decode(source.stream(spark), (*FEATURE_KEYS, "Class"))
        .withColumns(
            {
                "served_probability": fraud_probability(served_forest),
                "shadow_probability": fraud_probability(shadow_forest),
            }
        )
        .filter(is_flagged("served_probability") != is_flagged("shadow_probability"))
        .select(
            *POSITION_COLUMNS,
            when(is_flagged("served_probability"), served_forest.name)
            .otherwise(shadow_forest.name)
            .alias("flagged_by"),
            "served_probability",
            "shadow_probability",
            "amount",
            when(label.isin(0, 1), label.cast("int")).alias("tx_class"),
        )
    )
    return settings.start(
        to_files(disagreements_df, location), "shadow", ALERT_TRIGGER_INTERVAL
    )


def read_shadow_comparison(spark: SparkSession, location: str) -> DataFrame:
    """Read the model disagreements written by ``start_shadow_comparison``."""
    return spark.read.schema(
        f"{POSITION_SCHEMA}, flagged_by string, served_probability double, "
        "shadow_probability double, amount double, tx_class int"
    ).parquet(location)


def start_scoring_with_metrics(
    spark: SparkSession,
    source: Topic,
    sink: Topic,
    model: ModelSource,
    scores_table: BatchTable,
    metrics_table: BatchTable,
    settings: StreamSettings,
) -> Job:
    """Score each message once and write three outputs: all scores, the alerts, and hourly counts.

    Each write is idempotent per micro-batch, so a failure between writes is safe. The counts
    also appear in the query's progress reports as observed metrics named ``tap``.
    """
    forest = model.load(spark)
    sink.prepare(spark)
    count_exprs = (
        count("*").alias("seen_count"),
        count_if(col("fraud_probability").isNull()).alias("skipped_count"),
    )
    scored_df = alerts.score_messages(source.stream(spark), forest).select(
        *POSITION_COLUMNS,
        "sent_at",
        "fraud_probability",
        when(is_flagged(), col("payload")).alias("payload"),
    )

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with cached(batch_df):
            scores_table.append(
                batch_df.filter(col("fraud_probability").isNotNull()).drop("payload"),
                batch,
            )
            sink.publish(alerts.as_model_alerts(batch_df, forest.name), batch)
            metrics_table.append(
                batch_df.groupBy(truncate_to_hour("sent_at").alias("hour_start")).agg(
                    *count_exprs
                ),
                batch,
            )

    writer = for_each_batch(scored_df.observe("tap", *count_exprs), write_batch)
    return settings.start(writer, "scoring", ALERT_TRIGGER_INTERVAL)
