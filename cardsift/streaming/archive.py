"""Streaming job that archives the transactions topic to a data lake partitioned by hour."""

import time
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from cardsift.frames import cached, concurrently
from cardsift.functions.fields import with_extra_fields
from cardsift.functions.records import decode
from cardsift.functions.times import format_hour
from cardsift.operators.messages import archive_rejects
from cardsift.schema import POSITION_COLUMNS, TRANSACTION_COLUMNS
from cardsift.sources import lake
from cardsift.sources.storage import Path
from cardsift.sources.tables import MicroBatch
from cardsift.sources.topics import Topic
from cardsift.streaming.groups import ReaderGroup
from cardsift.streaming.progress import ProgressLog
from cardsift.streaming.runtime import (
    TABLE_TRIGGER_INTERVAL,
    Job,
    StreamSettings,
    for_each_batch,
    print_payloads,
)


@dataclass(frozen=True)
class Archive:
    """A bucket or folder containing the data lake, in ``parquet`` or ``csv`` format, and its rejects table."""

    root: str
    file_format: str = "parquet"

    def __post_init__(self):
        if self.file_format not in lake.MAX_ROWS_PER_FILE:
            raise ValueError(
                f"a lake is stored as one of {sorted(lake.MAX_ROWS_PER_FILE)}"
            )

    @property
    def lake_location(self) -> str:
        return f"{self.root}/{lake.TRANSACTIONS_FOLDER}"

    @property
    def rejects_location(self) -> str:
        return f"{self.root}/{lake.REJECTS_FOLDER}"

    def rows(self, spark: SparkSession) -> DataFrame:
        read_fn = (
            lake.read_lake if self.file_format == "parquet" else lake.read_text_lake
        )
        return read_fn(spark, self.lake_location)

    def rejects(self, spark: SparkSession) -> DataFrame:
        return lake.read_rejects(spark, self.rejects_location)


def start_archive(
    spark: SparkSession,
    source: Topic,
    archive: Archive,
    settings: StreamSettings,
    unlabelled_class: int | None = 0,
    echo: bool = False,
    group: ReaderGroup | None = None,
    progress: ProgressLog | None = None,
    further: Mapping[str, Column] | None = None,
) -> Job:
    """Write correctly typed records to hourly partitions and all other messages to the rejects table.

    Each message is read and parsed once, and a restart neither loses nor duplicates rows. Each micro-batch
    (one minute by default) adds one file per hourly partition regardless of read parallelism, or more if that
    hour's data exceeds Spark's advisory partition size. Unlabelled messages are stored as legitimate; pass
    ``unlabelled_class=None`` to store null instead, which excludes them from training. ``echo`` prints every
    message, ``group`` records the job's offsets and ``progress`` logs its batches. Message counts appear in
    Spark's progress reports as observed metrics named ``archive``.

    ``further`` maps extra column names to ``Field`` values (Parquet only). These columns may change between runs,
    and new ones read as null for earlier rows. A type that conflicts with the lake's schema fails the job at startup.
    """
    if further and archive.file_format != "parquet":
        raise ValueError("only a Parquet lake can store further columns")
    for location in (archive.lake_location, archive.rejects_location):
        Path(spark, location).make_folder()
    is_typed = col("is_typed")
    position_cols = POSITION_COLUMNS if archive.file_format == "parquet" else ()
    decoded_df = with_extra_fields(
        decode(source.stream(spark), unlabelled_class=unlabelled_class), further or {}
    )
    if further:
        lake.validate_new_columns(
            spark, archive.lake_location, decoded_df.schema["further"].dataType
        )
    validation_cols = "is_typed", "is_record", "mistyped"
    decoded_df = (
        decoded_df.observe(
            "archive",
            count("*").alias("messages"),
            count_if(is_typed).alias("archived"),
        )
        .withColumns(
            {
                "ingest_hour": format_hour("sent_at"),
                "payload": when(~is_typed | lit(echo), col("payload")),
            }
        )
        .select(
            *POSITION_COLUMNS,
            "sent_at",
            "ingest_hour",
            *TRANSACTION_COLUMNS,
            "further",
            *validation_cols,
            "payload",
        )
    )
    run = progress and progress.start_run(spark)

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        start_time = time.monotonic()
        with cached(batch_df):
            # Populate the cache first, or the concurrent writes each parse the messages or block a core waiting.
            batch_df.select(is_typed).write.format("noop").mode("append").save()
            transactions = batch_df.filter(is_typed).select(
                *position_cols, *TRANSACTION_COLUMNS, "further.*", "ingest_hour"
            )
            write_args = [
                (transactions, archive.lake_location, batch, archive.file_format),
                (
                    archive_rejects(batch_df, "ingest_hour"),
                    archive.rejects_location,
                    batch,
                ),
            ]
            concurrently(
                batch_df.sparkSession, lambda args: lake.append_hours(*args), write_args
            )
            if echo:
                print_payloads(batch_df)
            if group:
                group.record(batch_df, batch)
            if run:
                run.record(batch_df, transactions, batch, start_time)

    return settings.start(
        for_each_batch(decoded_df, write_batch), "archive", TABLE_TRIGGER_INTERVAL
    )
