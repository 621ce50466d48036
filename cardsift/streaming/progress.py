"""A persistent log of each job's micro-batches, and throughput metrics derived from it.

Each batch writes its entry after its output and before Spark commits the checkpoint. A ``StreamingQueryListener``
is only notified after the commit, so it would permanently lose the last entry before a crash.
"""

import time
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, window

from cardsift.frames import create_local_df
from cardsift.sources.tables import MicroBatch, BatchTable

RUN_SCHEMA = "job_name string, run_no int, started_at timestamp_ntz"
PROGRESS_ENTRY_SCHEMA = (
    "job_name string, run_no int, batch_no bigint, message_count bigint, output_count bigint, "
    "first_sent_at timestamp_ntz, last_sent_at timestamp_ntz, duration_ms bigint, logged_at timestamp_ntz"
)


@dataclass(frozen=True)
class ProgressLog:
    """A job's ``runs`` and ``batches`` tables, stored under ``<location>/<job_name>``."""

    job_name: str
    location: str

    def runs(self, spark: SparkSession) -> BatchTable:
        """Return the table with one row per job run."""
        return BatchTable(spark, f"{self.location}/{self.job_name}/runs", RUN_SCHEMA)

    def batches(self, spark: SparkSession) -> BatchTable:
        """Return the table with one row per micro-batch. A replayed batch keeps its original entry."""
        return BatchTable(
            spark, f"{self.location}/{self.job_name}/batches", PROGRESS_ENTRY_SCHEMA
        )

    def start_run(self, spark: SparkSession) -> "Run":
        run_no = (self.runs(spark).read().agg(F.max("run_no")).first()[0] or 0) + 1
        run_df = create_local_df(
            spark, [(self.job_name, run_no, _utc_now())], RUN_SCHEMA
        )
        self.runs(spark).append(run_df, MicroBatch("start", run_no))
        return Run(self, run_no)


@dataclass(frozen=True)
class Run:
    """A single run of a job, numbered from 1."""

    log: ProgressLog
    number: int

    def record(
        self,
        messages_df: DataFrame,
        output: DataFrame,
        batch: MicroBatch,
        start_time: float,
    ) -> None:
        """Log a micro-batch after its output is written. ``start_time`` is a ``time.monotonic`` value."""
        spark = messages_df.sparkSession
        duration_ms = round(1000 * (time.monotonic() - start_time))
        count, first_sent_at, last_sent_at = messages_df.agg(
            F.count("*"), F.min("sent_at"), F.max("sent_at")
        ).first()
        entry = (
            self.log.job_name,
            self.number,
            batch.number,
            count,
            output.count(),
            first_sent_at,
            last_sent_at,
            duration_ms,
            _utc_now(),
        )
        self.log.batches(spark).append(
            create_local_df(spark, [entry], PROGRESS_ENTRY_SCHEMA), batch
        )


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def throughput(progress_df: DataFrame, period: str = "6 hours") -> DataFrame:
    """Compute throughput per job and period. Each batch is assigned to the period of its earliest message."""
    return (
        progress_df.filter(col("message_count") > 0)
        .groupBy(
            "job_name", window("first_sent_at", period).start.alias("period_start")
        )
        .agg(
            F.max("run_no").alias("run_no"),
            F.sum("message_count").alias("message_count"),
            F.sum("output_count").alias("output_count"),
            F.count("*").alias("batch_count"),
            F.min("batch_no").alias("first_batch"),
            F.max("batch_no").alias("last_batch"),
            F.sum("duration_ms").alias("duration_ms"),
        )
        .withColumn(
            "messages_per_second",
            try_divide(1000 * col("message_count"), "duration_ms"),
        )
    )
