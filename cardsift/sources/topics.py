"""Message topics backed by Kafka or by a folder of Parquet files that emulates it.

Both are read with the same five columns: ``partition_no``, ``offset_no``, ``sent_at`` (UTC),
``payload`` and ``headers``. The payload contains the raw message bytes, which may not be valid UTF-8.
Both publish unkeyed messages from a DataFrame with ``payload`` and ``headers`` columns.
"""

import json
import uuid
import zlib
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    map_entries,
    monotonically_increasing_id,
    spark_partition_id,
)

from cardsift.functions.times import utc_timestamp
from cardsift.schema import POSITION_SCHEMA
from cardsift.sources.storage import Path, require
from cardsift.sources.tables import MicroBatch

MESSAGE_SCHEMA = f"{POSITION_SCHEMA}, sent_at timestamp_ntz, payload string, headers map<string, string>"


class Topic(Protocol):
    name: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic as a batch."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream. A new consumer starts at the earliest offset."""

    def seeking(self, spark: SparkSession, offsets: Mapping[int, int]) -> "Topic":
        """Return this topic configured for a new consumer that may skip messages below the per-partition ``offsets``."""

    def prepare(self, spark: SparkSession) -> None:
        """Initialize the topic so it can be read before anything is published."""

    def publish(self, messages: DataFrame, batch: MicroBatch | None = None) -> bool:
        """Append the messages. Return False without evaluating them if this batch was already published."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once delivery. Requires Spark's Kafka connector.

    ``options`` are passed to the connector, for example ``maxOffsetsPerTrigger`` to limit micro-batch size or
    ``minPartitions`` to split a hot partition across tasks.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            **self.options,
        }

    def writer_options(self) -> dict[str, str]:
        client_options = {
            key: value
            for key, value in self.options.items()
            if key.startswith("kafka.")
        }
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **client_options,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka(
            spark.read.format("kafka").options(**self.reader_options()).load()
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka(
            spark.readStream.format("kafka").options(**self.reader_options()).load()
        )

    def seeking(self, spark: SparkSession, offsets: Mapping[int, int]) -> "KafkaTopic":
        return self.starting_at(offsets, self.partitions(spark)) if offsets else self

    def starting_at(
        self, offsets: Mapping[int, int], partitions: Iterable[int]
    ) -> "KafkaTopic":
        """Return a copy starting at ``offsets``. The connector needs every partition, so missing ones get -2 (earliest)."""
        starting_offsets = {
            self.name: {
                str(partition): offsets.get(partition, -2) for partition in partitions
            }
        }
        return replace(
            self,
            options={**self.options, "startingOffsets": json.dumps(starting_offsets)},
        )

    def partitions(self, spark: SparkSession) -> list[int]:
        """Fetch the partition IDs using the Kafka admin client bundled with the connector."""
        properties = spark._jvm.java.util.Properties()
        for key, value in self.writer_options().items():
            if key.startswith("kafka."):
                properties.put(key.removeprefix("kafka."), value)
        admin = spark._jvm.org.apache.kafka.clients.admin.AdminClient.create(properties)
        try:
            topic_descriptions = admin.describeTopics([self.name]).allTopicNames().get()
            return [
                info.partition() for info in topic_descriptions[self.name].partitions()
            ]
        finally:
            admin.close()

    def prepare(self, spark: SparkSession) -> None:
        """Do nothing; Kafka topics are created by the broker's administrator."""

    def publish(self, messages: DataFrame, batch: MicroBatch | None = None) -> bool:
        to_kafka(messages).write.format("kafka").options(**self.writer_options()).save()
        return True


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message schema, keeping the last value of each duplicate header key."""
    deduplicated_headers = """filter(headers, (header, at) ->
        NOT array_contains(slice(headers.key, at + 2, size(headers)), header.key))"""
    return records.select(
        col("partition").cast("bigint").alias("partition_no"),
        col("offset").alias("offset_no"),
        utc_timestamp("timestamp").alias("sent_at"),
        col("value").cast("string").alias("payload"),
        expr(f"map_from_entries({deduplicated_headers})")
        .cast("map<string, string>")
        .alias("headers"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to the schema expected by the Kafka sink."""
    return messages.select(
        col("payload").cast("binary").alias("value"),
        map_entries(col("headers").cast("map<string, binary>")).alias("headers"),
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a folder of Parquet files, or by a single-file topic dump.

    Each batch is written to a hidden staging folder and then renamed into place, so multiple jobs can
    publish exactly once, provided the file system renames folders atomically. Each write task
    acts as a separate topic partition.
    """

    location: str
    files_per_batch: int | None = None

    @property
    def name(self) -> str:
        return self.location.rstrip("/").rpartition("/")[2]

    def read(self, spark: SparkSession) -> DataFrame:
        path = require(spark, self.location, "topic")
        reader = spark.read.schema(MESSAGE_SCHEMA).option("recursiveFileLookup", "true")
        return reader.parquet(path.location)

    def stream(self, spark: SparkSession) -> DataFrame:
        path = require(spark, self.location, "topic")
        reader = spark.readStream.schema(MESSAGE_SCHEMA).option(
            "recursiveFileLookup", "true"
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        source = path.location
        if path.is_file():
            # Spark's streaming file source accepts only folders and globs, so express the file path as a glob.
            source = f"{source[:-1]}[{source[-1]}]"
        return reader.parquet(source)

    def seeking(self, spark: SparkSession, offsets: Mapping[int, int]) -> "FolderTopic":
        """Return this topic unchanged. File sources cannot seek to an offset, so the consumer must filter."""
        return self

    def prepare(self, spark: SparkSession) -> None:
        Path(spark, self.location).make_folder()

    def publish(self, messages: DataFrame, batch: MicroBatch | None = None) -> bool:
        batch = batch or MicroBatch(uuid.uuid4().hex)
        root = Path(messages.sparkSession, self.location)
        target = root / batch.name
        if target.exists():
            return False
        staging_path = root / f"_drafts/{uuid.uuid4().hex}"
        # monotonically_increasing_id() puts the partition ID in the upper bits and the row number in the lower 33.
        messages.select(
            (
                spark_partition_id()
                + _bigint_literal(zlib.crc32(batch.writer.encode()) << 24)
            ).alias("partition_no"),
            (
                monotonically_increasing_id() % 2**33
                + _bigint_literal(batch.number << 33)
            ).alias("offset_no"),
            utc_timestamp("current_timestamp()").alias("sent_at"),
            "payload",
            "headers",
        ).write.parquet(staging_path.location)
        staging_path.move_to(target)
        return True


def open_topic(address: str) -> Topic:
    """Return the topic for a ``kafka://host:port[,host:port]/name[?option=value&...]`` URI or a folder path."""
    if not address.startswith("kafka://"):
        return FolderTopic(address)
    servers_and_topic, _, query = address.removeprefix("kafka://").partition("?")
    servers, _, name = servers_and_topic.partition("/")
    if not servers or not name:
        raise ValueError(f"expected kafka://host:port/topic, got {address}")
    return KafkaTopic(
        servers, name, dict(pair.split("=", 1) for pair in query.split("&") if pair)
    )


def _bigint_literal(value: int) -> Column:
    return lit(value).cast("bigint")
