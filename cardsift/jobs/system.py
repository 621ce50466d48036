"""Orchestration of the training, publishing, screening and archive jobs."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from cardsift.frames import union_all
from cardsift.functions.headers import header
from cardsift.functions.numbers import is_fraud_label, is_scorable
from cardsift.functions.records import decode
from cardsift.functions.times import ingest_day
from cardsift.jobs.publish import PublishReport, publish_history
from cardsift.jobs.train import PromotionResult, retrain_and_promote, train_sampled
from cardsift.operators.alerts import alert_source_columns
from cardsift.operators.delivery import consumer_lag
from cardsift.operators.training import SAMPLED_CONFIG, TrainingConfig
from cardsift.schema import (
    AMOUNT_THRESHOLD,
    FEATURE_KEYS,
    FRAUD_FLAG,
    POSITION_COLUMNS,
    TRANSACTIONS_TOPIC,
)
from cardsift.sources.lake import read_lake
from cardsift.sources.models import ModelSource, SavedModel
from cardsift.sources.topics import Topic
from cardsift.streaming.archive import Archive, start_archive
from cardsift.streaming.feed import read_alert_feed, start_alert_feed
from cardsift.streaming.groups import ReaderGroup
from cardsift.streaming.progress import ProgressLog
from cardsift.streaming.runtime import Job, StreamSettings
from cardsift.streaming.screening import (
    start_latest_model_alerts,
    start_model_alerts,
    start_rule_alerts,
)

log = logging.getLogger(__name__)

SCREENING_JOBS = ("model", "rule", "archive")


@dataclass(frozen=True)
class Deployment:
    """Topics, archive and stream settings shared by the screening jobs.

    ``positions`` and ``progress_log`` are optional directories where each job commits its offsets and logs its
    micro-batches, respectively.
    """

    transactions: Topic
    alerts: Topic
    archive: Archive
    settings: StreamSettings
    positions: str | None = None
    progress_log: str | None = None

    def group(self, name: str) -> ReaderGroup | None:
        return ReaderGroup(name, self.positions) if self.positions else None

    def progress(self, name: str) -> ProgressLog | None:
        return ProgressLog(name, self.progress_log) if self.progress_log else None


def start_screening(
    spark: SparkSession,
    deployment: Deployment,
    model: ModelSource,
    threshold: float = AMOUNT_THRESHOLD,
    jobs: Sequence[str] = SCREENING_JOBS,
) -> Job:
    """Start the selected screening jobs. Each consumes every message and tracks its own progress."""
    source = deployment.transactions
    sink = deployment.alerts
    settings = deployment.settings
    starters = {
        "model": partial(start_model_alerts, spark, source, sink, model, settings),
        "rule": partial(start_rule_alerts, spark, source, sink, settings, threshold),
        "archive": partial(start_archive, spark, source, deployment.archive, settings),
    }
    return Job.of(
        *(
            partial(
                starters[name],
                group=deployment.group(name),
                progress=deployment.progress(name),
            )
            for name in jobs
        )
    )


def job_backlogs(spark: SparkSession, deployment: Deployment) -> DataFrame:
    """Return the committed offset, consumer lag and output row count per job and partition.

    The jobs need not be running. A job with no committed offsets lags by the entire topic.
    """
    if not deployment.positions:
        raise ValueError("the jobs of this deployment record no positions")
    commits = union_all(
        deployment.group(name).commits(spark) for name in SCREENING_JOBS
    )
    subscriptions = [(name, TRANSACTIONS_TOPIC) for name in SCREENING_JOBS]
    lag = consumer_lag(
        commits,
        {TRANSACTIONS_TOPIC: deployment.transactions.read(spark)},
        subscriptions,
    )
    archived = deployment.archive.rows(spark).select(
        "partition_no", lit("archive").alias("group_name")
    )
    alerts = deployment.alerts.read(spark).select(
        alert_source_columns()[0], header("detector").alias("group_name")
    )
    output_counts = (
        union_all([archived, alerts]).groupBy("group_name", "partition_no").count()
    )
    return lag.join(output_counts, ["group_name", "partition_no"], "left").select(
        "group_name",
        "partition_no",
        "next_offset",
        "pending_count",
        coalesce("count", lit(0)).alias("output_count"),
    )


def count_screened(spark: SparkSession, deployment: Deployment) -> DataFrame:
    """Count the output of the three jobs per partition. Every message is either archived or rejected."""
    archived = deployment.archive.rows(spark).select(
        "partition_no",
        lit("archived").alias("output"),
        is_fraud_label().alias("is_fraud"),
    )
    rejected = deployment.archive.rejects(spark).select(
        "partition_no", lit("rejected").alias("output")
    )
    alerts = deployment.alerts.read(spark).select(
        alert_source_columns()[0], header("detector").alias("output")
    )
    output = col("output")
    return (
        union_all([archived, rejected, alerts])
        .groupBy("partition_no")
        .agg(
            count_if(output.isin("archived", "rejected")).alias("message_count"),
            count_if(output == "rule").alias("rule_alerts"),
            count_if(output == "model").alias("model_alerts"),
            count_if(output == "archived").alias("archived_rows"),
            count_if("is_fraud").alias("archived_frauds"),
        )
    )


def train_publish_and_screen(
    spark: SparkSession,
    history: str | Sequence[str],
    deployment: Deployment,
    model: SavedModel,
    reports_dir: str,
) -> DataFrame:
    """Train on the history, publish it, score and archive the stream, and collect the alerts.

    Returns the outcome of each published line, based on the lake and the alert table.
    """
    source = deployment.transactions
    settings = replace(deployment.settings, drain=True)
    train_sampled(spark, history, model)
    publish_history(spark, history, source, PublishReport(f"{reports_dir}/publish"))
    with Job.of(
        lambda: start_model_alerts(spark, source, deployment.alerts, model, settings),
        lambda: start_archive(spark, source, deployment.archive, settings),
    ) as screening:
        screening.wait()
    start_alert_feed(spark, deployment.alerts, f"{reports_dir}/alerts", settings).wait()

    published = decode(source.read(spark), FEATURE_KEYS).select(
        *POSITION_COLUMNS,
        header("file_name"),
        header("line_no", "bigint"),
        is_scorable().alias("scorable"),
    )
    archived = deployment.archive.rows(spark).select(*POSITION_COLUMNS, "tx_class")
    alerted = (
        read_alert_feed(spark, f"{reports_dir}/alerts")
        .filter(FRAUD_FLAG)
        .select(*alert_source_columns(), FRAUD_FLAG)
    )
    return (
        published.join(archived, list(POSITION_COLUMNS), "left")
        .join(alerted.distinct(), list(POSITION_COLUMNS), "left")
        .select(
            "file_name",
            "line_no",
            col("tx_class").isNotNull().alias("archived"),
            "tx_class",
            "scorable",
            col(FRAUD_FLAG).isNotNull().alias("alerted"),
        )
    )


@dataclass(frozen=True)
class LearningService:
    """Screening service that archives and scores the topic while periodically retraining the model.

    Unlabelled messages are archived with a null class so that training does not treat them as
    legitimate. ``earlier_lakes`` provide training data in addition to the current archive.
    """

    deployment: Deployment
    model: SavedModel
    earlier_lakes: Sequence[str] = ()
    recipe: TrainingConfig = SAMPLED_CONFIG

    def start(self, spark: SparkSession) -> Job:
        """Start the archive job and a scoring job that uses the latest saved model."""
        source = self.deployment.transactions
        settings = self.deployment.settings
        return Job.of(
            lambda: start_latest_model_alerts(
                spark, source, self.deployment.alerts, self.model, settings
            ),
            lambda: start_archive(
                spark, source, self.deployment.archive, settings, unlabelled_class=None
            ),
        )

    def retrain(self, spark: SparkSession) -> PromotionResult | None:
        """Fit a challenger on the current lake data and promote it if it outperforms the served model."""
        lake_locations = [*self.earlier_lakes, self.deployment.archive.lake_location]
        lake_df = union_all(read_lake(spark, location) for location in lake_locations)
        return retrain_and_promote(lake_df, self.model, self.recipe)

    def daily_report(self, spark: SparkSession) -> DataFrame:
        """Count alerts, true positives, false positives and unarchived alerts per day and model version.

        An alert on a rejected message uses the reject's ingest day. The day is null until the archive job catches up.
        """
        alerts = self.deployment.alerts.read(spark).select(
            *alert_source_columns(),
            header("model_version", "int"),
            header("model_name"),
        )
        archive = self.deployment.archive
        archived = archive.rows(spark).select(
            *POSITION_COLUMNS, "ingest_hour", "tx_class", lit(True).alias("archived")
        )
        processed = union_all(
            [archived, archive.rejects(spark).select(*POSITION_COLUMNS, "ingest_hour")]
        )
        return (
            alerts.filter(col("model_version").isNotNull())
            .join(processed, list(POSITION_COLUMNS), "left")
            .groupBy(ingest_day(), "model_version", "model_name")
            .agg(
                count("*").alias("alert_count"),
                count_if(is_fraud_label()).alias("caught_frauds"),
                count_if(col("tx_class") == 0).alias("false_alarms"),
                count_if(col("archived").isNull()).alias("unarchived_alerts"),
            )
        )

    def run(self, spark: SparkSession, retrain_seconds: float) -> None:
        """Run until the streams terminate, retraining after each ``retrain_seconds`` wait and once more at the end.

        A failed retraining is logged and leaves the served model in place.
        """
        with self.start(spark) as job:
            terminated = False
            while not terminated:
                terminated = job.wait(retrain_seconds)
                try:
                    self.retrain(spark)
                except Exception:
                    log.exception("retraining failed; the served model stays")
