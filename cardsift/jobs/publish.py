"""Jobs that publish stored transactions as messages or load them into typed tables."""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, when

from cardsift.frames import create_local_df, union_all
from cardsift.functions.encoding import encode_fields, encode_transaction
from cardsift.functions.headers import headers
from cardsift.functions.lines import is_valid_csv_line, parse_csv_lines
from cardsift.operators.delivery import DELIVERY_SCHEMA
from cardsift.operators.history import LINE_ID, good_rows
from cardsift.sources.csv_tables import CsvLayout, open_csv_table
from cardsift.sources.history import open_history
from cardsift.sources.lake import ALL_HOURS, Hours, read_lake
from cardsift.sources.storage import Path
from cardsift.sources.tables import (
    MicroBatch,
    BatchTable,
    read_table,
    replace_partitions,
    replace_table,
)
from cardsift.sources.topics import Topic

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishReport:
    """A report directory that records unpublished lines and failed deliveries."""

    location: str

    def unpublished_lines(self, spark: SparkSession) -> DataFrame:
        """Return the latest run's invalid lines, with their raw text and status."""
        return spark.read.parquet(f"{self.location}/unpublished")

    def replace_unpublished(self, lines: DataFrame) -> DataFrame:
        return replace_table(
            lines, Path(lines.sparkSession, self.location), "unpublished"
        )

    def failed_deliveries(self, spark: SparkSession) -> BatchTable:
        """Return the table of delivery reports, one for each run that failed to publish."""
        return BatchTable(spark, f"{self.location}/failed", DELIVERY_SCHEMA)


def publish_history(
    spark: SparkSession,
    locations: str | Sequence[str],
    topic: Topic,
    report: PublishReport,
) -> dict[str, int]:
    """Publish each valid line of the CSV history as one message, and report the invalid lines.

    Empty fields are sent as NaN, and message headers identify the source line. Raises before sending
    anything if the history is missing. Returns the ``published`` and ``unpublished`` line counts.
    """
    lines = open_history(spark, locations).lines
    payload = encode_transaction(missing="NaN").alias("payload")
    _send_messages(
        good_rows(lines).select(
            payload, headers(file_name="file_name", line_no="line_no")
        ),
        topic,
        report,
    )

    # Count lines in this pass, because the Kafka writer does not report observed metrics.
    observation = Observation()
    invalid_df = lines.observe(observation, count("*").alias("lines")).filter(
        ~is_valid_csv_line()
    )
    unpublished_count = report.replace_unpublished(
        parse_csv_lines(invalid_df).select(*LINE_ID, "status", "line")
    ).count()
    published_count = observation.get["lines"] - unpublished_count
    log.info(
        "%d lines published; %d left out, see %s",
        published_count,
        unpublished_count,
        report.location,
    )
    return {"published": published_count, "unpublished": unpublished_count}


def publish_export(
    spark: SparkSession,
    location: str,
    topic: Topic,
    report: PublishReport,
    multi_line: bool = True,
) -> None:
    """Publish each row of any CSV export as one message, using only its own file's header names as JSON keys.

    A column is encoded as numeric only if all its values across all files are numeric. Empty fields are sent as NaN,
    and rows with the wrong field count are reported. Raises before sending anything if the export is missing.
    """
    table = open_csv_table(spark, location, multi_line)

    def build_messages(layout: CsvLayout) -> DataFrame:
        payload = encode_fields(
            {name: table.kinds[name].name for name in layout.header}
        )
        return layout.good_rows().select(
            payload.alias("payload"), headers(file_name="file_name")
        )

    _send_messages(union_all(map(build_messages, table.layouts)), topic, report)
    unpublished_count = report.replace_unpublished(table.bad_rows()).count()
    log.info(
        "published %s; %d rows left out, see %s",
        location,
        unpublished_count,
        report.location,
    )


def republish_lake(
    spark: SparkSession,
    lake: str,
    topic: Topic,
    hours: Hours = ALL_HOURS,
    report: PublishReport | None = None,
) -> None:
    """Replay archived rows as messages so that new rules and models can process them."""
    rows = read_lake(spark, lake, hours)
    _send_messages(
        rows.select(
            encode_transaction().alias("payload"), headers(ingest_hour="ingest_hour")
        ),
        topic,
        report,
    )


def _send_messages(
    messages: DataFrame, topic: Topic, report: PublishReport | None
) -> None:
    """Publish messages. If Spark's retries are exhausted, report the failure and re-raise."""
    spark = messages.sparkSession
    try:
        topic.publish(messages)
    except Exception as error:
        log.error("delivery to %s failed: %s", topic.name, error)
        if report:
            now = datetime.now(timezone.utc).replace(tzinfo=None)
            failure_df = create_local_df(
                spark, [(now, topic.name, None, None, str(error))], DELIVERY_SCHEMA
            )
            report.failed_deliveries(spark).append(
                failure_df, MicroBatch(uuid.uuid4().hex)
            )
        raise


def load_history(
    spark: SparkSession, locations: str | Sequence[str], target: str
) -> DataFrame:
    """Load the CSV history into a typed table partitioned by status, and return that table.

    Valid lines have the status ``ok``. Invalid lines keep their raw text in ``bad_line``.
    """
    parsed_df = parse_csv_lines(open_history(spark, locations).lines)
    output_df = parsed_df.withColumn(
        "bad_line", when(col("status") != "ok", col("line"))
    ).drop("line")
    replace_partitions(output_df, target, "status")
    return read_table(spark, target, output_df.schema).select(*output_df.columns)
