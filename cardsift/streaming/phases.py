"""Spark's per-phase timings for any streaming job: offset lookup, planning, execution and commits.

Spark reports these to a ``StreamingQueryListener`` after each batch, so a crash can lose the last report.
Use ``progress`` when exact counts are required.
"""

import logging
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, try_divide
from pyspark.sql.streaming import StreamingQueryListener

from cardsift.frames import create_local_df
from cardsift.sources.storage import Path
from cardsift.sources.tables import MicroBatch, BatchTable

log = logging.getLogger(__name__)

PHASE_SCHEMA = "job_name string, batch_no bigint, input_rows bigint, state_rows bigint, durations map<string, bigint>"
_TOTAL_DURATION_KEY = "triggerExecution"
_LISTENER_TIMEOUT_SECONDS = 60


class _PhaseTimingListener(StreamingQueryListener):
    def __init__(self, spark: SparkSession, location: str):
        self._spark, self._location = spark, location
        self.ended: dict[object, threading.Event] = {}

    def onQueryStarted(self, event) -> None:
        self.ended[event.runId] = threading.Event()

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if progress.runId in self.ended and "addBatch" in progress.durationMs:
            job_name = (progress.name or "").rpartition("-")[0] or "unnamed"
            state_rows = sum(
                operator.numRowsTotal for operator in progress.stateOperators
            )
            entry = (
                job_name,
                progress.batchId,
                progress.numInputRows,
                state_rows,
                dict(progress.durationMs),
            )
            table = BatchTable(
                self._spark, f"{self._location}/{job_name}", PHASE_SCHEMA
            )
            table.append(
                create_local_df(self._spark, [entry], PHASE_SCHEMA),
                MicroBatch(str(progress.id), progress.batchId),
            )

    def onQueryTerminated(self, event) -> None:
        if event.runId in self.ended:
            self.ended[event.runId].set()


@contextmanager
def recorded_phases(spark: SparkSession, location: str) -> Iterator[None]:
    """Record per-batch progress metrics for jobs started within this context, in one table per job."""
    listener = _PhaseTimingListener(spark, location)
    spark.streams.addListener(listener)
    try:
        yield
    finally:
        if not all(
            terminated.wait(_LISTENER_TIMEOUT_SECONDS)
            for terminated in list(listener.ended.values())
        ):
            log.warning(
                "a job is still running, and its further batches are not recorded in %s",
                location,
            )
        spark.streams.removeListener(listener)


def summarise_phase_timings(spark: SparkSession, location: str) -> DataFrame:
    """Return the total duration, maximum batch duration and share of job time for each job and phase."""
    progress_df = create_local_df(spark, [], PHASE_SCHEMA)
    for job_name in Path(spark, location).glob("[^_.]*"):
        progress_df = progress_df.unionByName(
            BatchTable(spark, f"{location}/{job_name}", PHASE_SCHEMA).read()
        )
    phases_df = progress_df.select(
        "*", explode("durations").alias("phase", "spent")
    ).filter(col("phase") != _TOTAL_DURATION_KEY)
    return phases_df.groupBy("job_name", "phase").agg(
        count("*").alias("batch_count"),
        F.sum("input_rows").alias("input_rows"),
        F.max("state_rows").alias("state_rows"),
        F.sum("spent").alias("duration_ms"),
        F.max("spent").alias("longest_ms"),
        try_divide(F.sum("spent"), F.sum(col("durations")[_TOTAL_DURATION_KEY])).alias(
            "time_share"
        ),
    )
