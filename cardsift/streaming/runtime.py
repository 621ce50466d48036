"""Streaming query lifecycle management and shared sinks."""

import logging
import math
import time
import zlib
from collections.abc import Callable
from contextlib import ExitStack, nullcontext
from dataclasses import dataclass, replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cardsift.frames import cached
from cardsift.sources.tables import MicroBatch
from cardsift.sources.topics import Topic

log = logging.getLogger(__name__)

# Trigger intervals in seconds. Each micro-batch also checkpoints the job's progress.
ALERT_TRIGGER_INTERVAL = 5
TABLE_TRIGGER_INTERVAL = 60


@dataclass(frozen=True)
class Job:
    """A group of streaming queries that start together but terminate independently."""

    queries: tuple[StreamingQuery, ...]

    @classmethod
    def of(cls, *job_factories: Callable[[], "Job"]) -> "Job":
        """Start several jobs as one. If any fails to start, stop those already started."""
        with ExitStack() as stack:
            jobs = [stack.enter_context(start_job()) for start_job in job_factories]
            stack.pop_all()
        return cls(tuple(query for job in jobs for query in job.queries))

    def __enter__(self) -> "Job":
        return self

    def __exit__(self, *_) -> None:
        self.stop()

    def wait(self, timeout_seconds: float = math.inf) -> bool:
        """Wait for all queries to terminate and return whether they did so within the timeout.

        A query failure is logged immediately, but raised only after the other queries have terminated.
        """
        deadline = time.monotonic() + timeout_seconds
        running, failures = list(self.queries), []
        while running and time.monotonic() < deadline:
            query = running.pop(0)
            try:
                if not query.awaitTermination(1):
                    running.append(query)
            except StreamingQueryException as failure:
                log.error("%s failed: %s", query.name, failure)
                failures.append(failure)
        if failures and not running:
            raise failures[0]
        return not running

    def catch_up(self) -> None:
        """Block until all available data is processed; the job keeps running."""
        for query in self.queries:
            query.processAllAvailable()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint and trigger settings for streaming jobs.

    Each query uses its own subdirectory of ``checkpoint``. With ``drain``, it processes all
    available data and terminates. Otherwise it runs until stopped, triggering a micro-batch every
    ``interval`` seconds or at the job's default interval.
    """

    checkpoint: str
    drain: bool = False
    interval: float | None = None

    def within(self, name: str) -> "StreamSettings":
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def start(
        self, writer: DataStreamWriter, name: str, default_interval: float
    ) -> Job:
        if self.drain:
            writer = writer.trigger(availableNow=True)
        else:
            interval_seconds = (
                default_interval if self.interval is None else self.interval
            )
            writer = writer.trigger(
                processingTime=f"{int(interval_seconds * 1000)} milliseconds"
            )
        writer = writer.queryName(f"{name}-{zlib.crc32(self.checkpoint.encode()):08x}")
        return Job(
            (writer.option("checkpointLocation", f"{self.checkpoint}/{name}").start(),)
        )


def to_files(
    df: DataFrame, location: str, file_format: str = "parquet"
) -> DataStreamWriter:
    """Build a writer for Spark's file sink, whose metadata log gives readers exactly-once semantics."""
    return df.writeStream.format(file_format).option("path", location)


def for_each_batch(
    df: DataFrame, handler: Callable[[DataFrame, MicroBatch], None]
) -> DataStreamWriter:
    """Call ``handler`` on each micro-batch, passing the query and batch IDs so it can detect replays."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint: it is stable across restarts but changes with a new checkpoint.
        spark_context = batch_df.sparkSession.sparkContext
        handler(
            batch_df,
            MicroBatch(
                spark_context.getLocalProperty("sql.streaming.queryId"), batch_id
            ),
        )

    return df.writeStream.foreachBatch(process_batch)


def print_payloads(messages_df: DataFrame) -> None:
    """Print every message payload, fetching one partition at a time."""
    for (payload,) in messages_df.select(make_valid_utf8("payload")).toLocalIterator():
        print(payload)


def publish_batch(
    messages_df: DataFrame, topic: Topic, batch: MicroBatch, echo: bool = False
) -> None:
    """Publish one micro-batch; with ``echo``, also print its payloads."""
    with cached(messages_df) if echo else nullcontext():
        if not topic.publish(messages_df, batch):
            # Stateful operators only commit their state once their output is fully consumed.
            messages_df.write.format("noop").mode("append").save()
        if echo:
            print_payloads(messages_df)


def to_topic(
    messages_df: DataFrame, topic: Topic, echo: bool = False
) -> DataStreamWriter:
    """Build a writer that publishes a stream to ``topic``; with ``echo``, it also prints the payloads."""
    topic.prepare(messages_df.sparkSession)
    return for_each_batch(
        messages_df, lambda batch_df, batch: publish_batch(batch_df, topic, batch, echo)
    )
