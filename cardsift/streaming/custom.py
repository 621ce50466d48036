"""Streaming jobs that apply a user-supplied model, scorer, rule set or function to the transactions topic."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from cardsift.frames import broadcast_if_small, cached, materialize
from cardsift.functions.headers import header
from cardsift.functions.numbers import is_scorable
from cardsift.functions.records import decode
from cardsift.operators import alerts
from cardsift.operators.mapping import RecordMap, map_records, mapped_schema
from cardsift.operators.pipelines import Classifier
from cardsift.operators.quarantine import GuardedScorer, score_guarded
from cardsift.schema import FEATURE_KEYS, POSITION_COLUMNS, POSITION_SCHEMA
from cardsift.sources.pipelines import load_fitted_model
from cardsift.sources.tables import MicroBatch, BatchTable
from cardsift.sources.topics import Topic
from cardsift.streaming.runtime import (
    ALERT_TRIGGER_INTERVAL,
    TABLE_TRIGGER_INTERVAL,
    Job,
    StreamSettings,
    for_each_batch,
    to_topic,
)

_MESSAGE_SCHEMA = f"{POSITION_SCHEMA}, sent_at timestamp_ntz, status string"
_MESSAGE_COLUMNS = (*POSITION_COLUMNS, "sent_at", "status")
_SCORER_NAME = "custom"


def score_table(spark: SparkSession, location: str) -> BatchTable:
    """Return the table of scores written by ``start_classifier_alerts``."""
    schema = f"{POSITION_SCHEMA}, sent_at timestamp_ntz, amount double, fraud_probability double"
    return BatchTable(spark, location, schema)


def start_classifier_alerts(
    spark: SparkSession,
    source: Topic,
    sink: Topic,
    model_location: str,
    settings: StreamSettings,
    scores_location: str | None = None,
) -> Job:
    """Publish an alert for each record that the Spark ML model at ``model_location`` predicts as 1.

    The model can be of any type and is loaded and validated once at startup. Unscorable messages are skipped.
    If ``scores_location`` is set, the fraud probabilities of all scored messages are written there.
    """
    classifier = Classifier.of(spark, load_fitted_model(spark, model_location))
    scored_df = classifier.score(decode(source.stream(spark), FEATURE_KEYS))
    model_name = model_location.rstrip("/").rpartition("/")[2]
    is_flagged = col("prediction") == 1
    if not scores_location:
        alerts_df = alerts.as_model_alerts(scored_df, model_name, is_flagged)
        return settings.start(
            to_topic(alerts_df, sink), "classifier", ALERT_TRIGGER_INTERVAL
        )
    sink.prepare(spark)
    score_table_cols = (*POSITION_COLUMNS, "sent_at", "amount", "fraud_probability")

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with cached(batch_df):
            score_table(spark, scores_location).append(
                batch_df.select(*score_table_cols), batch
            )
            sink.publish(
                alerts.as_model_alerts(batch_df, model_name, is_flagged), batch
            )

    output_df = scored_df.select(
        *score_table_cols,
        "prediction",
        when(is_flagged, col("payload")).alias("payload"),
    )
    return settings.start(
        for_each_batch(output_df, write_batch), "classifier", ALERT_TRIGGER_INTERVAL
    )


@dataclass(frozen=True)
class Quarantine:
    """The rejects and cleared tables under ``location``. Together with the alerts, they account for every message."""

    location: str
    score_schema: str

    def rejects(self, spark: SparkSession) -> BatchTable:
        """Return the dead-letter table of ``unscorable`` and ``failed`` messages, with their raw payloads."""
        return BatchTable(
            spark,
            f"{self.location}/rejects",
            f"{_MESSAGE_SCHEMA}, error_text string, payload binary",
        )

    def cleared(self, spark: SparkSession) -> BatchTable:
        """Return the table of scores for messages with status ``clear``."""
        return BatchTable(
            spark, f"{self.location}/cleared", f"{_MESSAGE_SCHEMA}, {self.score_schema}"
        )

    def open_failures(self, spark: SparkSession, alert_topic: Topic) -> DataFrame:
        """Return the failed messages that have not yet been cleared or alerted on by a retry."""
        failed_df = self.rejects(spark).read().filter("status = 'failed'")
        alerted_df = (
            alert_topic.read(spark)
            .filter(header("detector") == _SCORER_NAME)
            .select(*alerts.alert_source_columns())
        )
        scored_df = (
            self.cleared(spark).read().select(*POSITION_COLUMNS).union(alerted_df)
        )
        resolved_df = scored_df.join(
            broadcast_if_small(failed_df.select(*POSITION_COLUMNS)),
            list(POSITION_COLUMNS),
            "left_semi",
        )
        return failed_df.join(resolved_df, list(POSITION_COLUMNS), "left_anti")


def _classify_messages(
    messages: DataFrame, scorer: GuardedScorer, alert_condition: Column
) -> DataFrame:
    """Return each message's ``status``, scores, ``error_text`` and payload. The payload is null for ``clear`` messages."""
    error_status = when(~is_scorable(), "unscorable").when(
        col("error_text").isNotNull(), "failed"
    )
    payload = when(col("status") != "clear", col("payload")).alias("payload")
    return (
        score_guarded(decode(messages, FEATURE_KEYS), scorer)
        .withColumn(
            "status", error_status.when(alert_condition, "alert").otherwise("clear")
        )
        .select(
            *_MESSAGE_COLUMNS,
            *StructType.fromDDL(scorer.schema).names,
            "error_text",
            payload,
        )
    )


def _write_scored_batch(
    classified_df: DataFrame, sink: Topic, quarantine: Quarantine, batch: MicroBatch
) -> None:
    score_cols = StructType.fromDDL(quarantine.score_schema).names
    headers = alerts.alert_headers(
        lit(_SCORER_NAME), **dict(zip(score_cols, score_cols))
    )
    sink.publish(
        classified_df.filter("status = 'alert'").select("payload", headers), batch
    )
    quarantine.cleared(classified_df.sparkSession).append(
        classified_df.filter("status = 'clear'").select(*_MESSAGE_COLUMNS, *score_cols),
        batch,
    )


def start_guarded_scorer_alerts(
    spark: SparkSession,
    source: Topic,
    sink: Topic,
    scorer: GuardedScorer,
    alert_condition: Column,
    location: str,
    settings: StreamSettings,
) -> Job:
    """Publish an alert for each record whose custom scores meet ``alert_condition``, tolerating scorer exceptions.

    If the scorer raises on a record, the record and its error are written to the ``Quarantine`` at ``location``.
    Each output commits a micro-batch only once, so the job can safely restart between writes.
    """
    sink.prepare(spark)
    quarantine = Quarantine(location, scorer.schema)

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with cached(batch_df):
            _write_scored_batch(batch_df, sink, quarantine, batch)
            rejects_df = batch_df.filter("status IN ('unscorable', 'failed')")
            rejects_df = rejects_df.select(
                *_MESSAGE_COLUMNS, "error_text", col("payload").cast("binary")
            )
            quarantine.rejects(spark).append(rejects_df, batch)

    classified_df = _classify_messages(source.stream(spark), scorer, alert_condition)
    return settings.start(
        for_each_batch(classified_df, write_batch),
        "guarded-scorer",
        ALERT_TRIGGER_INTERVAL,
    )


def retry_failures(
    spark: SparkSession,
    sink: Topic,
    scorer: GuardedScorer,
    alert_condition: Column,
    location: str,
) -> None:
    """Rescore a quarantine's ``open_failures`` with a corrected scorer, publishing late alerts without duplicates.

    The rejects table retains the original errors as an audit trail. A rerun processes only unresolved failures.
    """
    quarantine = Quarantine(location, scorer.schema)
    messages = quarantine.open_failures(spark, sink).select(
        *POSITION_COLUMNS, "sent_at", col("payload").cast("string")
    )
    classified_df = materialize(
        _classify_messages(messages, scorer, alert_condition), "retried"
    )
    _write_scored_batch(classified_df, sink, quarantine, MicroBatch(uuid.uuid4().hex))


def mapped_table(spark: SparkSession, location: str, output_schema: str) -> BatchTable:
    """Return the table written by ``start_record_map``."""
    return BatchTable(spark, location, mapped_schema(output_schema))


def start_record_map(
    spark: SparkSession,
    source: Topic,
    map_fn: RecordMap,
    output_schema: str,
    location: str,
    settings: StreamSettings,
) -> Job:
    """Apply ``map_fn`` to each record (see ``map_records``) and append the resulting rows exactly once."""
    mapped_df = map_records(source.stream(spark), map_fn, output_schema)
    return settings.start(
        for_each_batch(mapped_df, mapped_table(spark, location, output_schema).append),
        "map",
        TABLE_TRIGGER_INTERVAL,
    )


def start_field_rule_alerts(
    spark: SparkSession,
    source: Topic,
    sink: Topic,
    rules: Mapping[str, Column],
    settings: StreamSettings,
    details: Mapping[str, Column] | None = None,
) -> Job:
    """Evaluate ``rules`` against each record's ``Field`` values and publish one alert per matching rule."""
    alerts_df = alerts.field_rule_alerts(source.stream(spark), rules, details or {})
    return settings.start(
        to_topic(alerts_df, sink), "field-rules", ALERT_TRIGGER_INTERVAL
    )
