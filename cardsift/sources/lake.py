"""The lake: typed transactions in one folder per ``ingest_hour`` (``yyyy-MM-dd--HH``)."""

import math
import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from itertools import accumulate

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    element_at,
    pmod,
    spark_partition_id,
    split,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from cardsift.frames import collect_small, create_local_df
from cardsift.schema import POSITION_SCHEMA, TRANSACTION_COLUMNS, TRANSACTION_SCHEMA
from cardsift.sources.folders import FILE_PREFIX, append_idempotent, list_data_files
from cardsift.sources.lines import LINE_SCHEMA, read_line_table, read_text_lines
from cardsift.sources.schemas import find_common_type, read_merged_schema
from cardsift.sources.storage import Path, require
from cardsift.sources.tables import MicroBatch, replace_partitions

# Archive output folders for transactions and rejected messages, relative to the bucket or root folder.
TRANSACTIONS_FOLDER = "raw/transactions"
REJECTS_FOLDER = "rejected/transactions"

LAKE_SCHEMA = f"{POSITION_SCHEMA}, {TRANSACTION_SCHEMA}, file_name string, previous_class int, ingest_hour string"
REJECT_SCHEMA = f"{POSITION_SCHEMA}, sent_at timestamp_ntz, reason string, field_name string, payload binary"

# Keeps files below 1 GiB even without compression: a row has 33 8-byte numbers in Parquet,
# or 31 numbers of at most 25 characters as text.
MAX_ROWS_PER_FILE = {"parquet": 3_000_000, "csv": 1_300_000}
# About 250 MB, which leaves headroom for skew below that limit.
ROWS_PER_FILE = 1_000_000
CSV_OPTIONS = {"nanValue": "NaN", "positiveInf": "Infinity", "negativeInf": "-Infinity"}


@dataclass(frozen=True)
class Hours:
    """An inclusive range of ingest hours. A missing bound leaves that end unbounded."""

    first: str | None = None
    last: str | None = None

    def __post_init__(self):
        for bound in filter(None, (self.first, self.last)):
            if not re.fullmatch(r"\d{4}-\d\d-\d\d--\d\d", bound):
                raise ValueError(f"expected an hour as yyyy-MM-dd--HH, got {bound}")

    @classmethod
    def of_day(cls, day: str) -> "Hours":
        return cls(f"{day}--00", f"{day}--23")

    def covers(self, hour: str) -> bool:
        return (self.first or hour) <= hour <= (self.last or hour)

    def select(self, rows: DataFrame) -> DataFrame:
        """Filter rows to this range. On a lake, the other partitions are pruned."""
        if self.first:
            rows = rows.filter(col("ingest_hour") >= self.first)
        return rows.filter(col("ingest_hour") <= self.last) if self.last else rows


ALL_HOURS = Hours()


def _list_hour_partitions(root: Path, hours: Hours) -> list[Path]:
    folders = root.glob("ingest_hour=*")
    # If no partition matches, fall back to any one so that the schema can still be read.
    selected_folders = [
        folder for folder in folders if hours.covers(folder.partition("=")[2])
    ] or folders[:1]
    return [root / folder for folder in selected_folders]


def _scan_hours(reader: DataFrameReader, root: Path, hours: Hours) -> DataFrame:
    """Read the rows for ``hours``. On a lake, files in other partitions are not even listed."""
    partitions = [] if hours == ALL_HOURS else _list_hour_partitions(root, hours)
    if partitions:
        reader = reader.option("basePath", root.location)
    return hours.select(
        reader.parquet(*(folder.location for folder in partitions or [root]))
    )


def read_lake(
    spark: SparkSession,
    location: str,
    hours: Hours = ALL_HOURS,
    name_files: bool = False,
    further: str = "",
) -> DataFrame:
    """Read the standard columns of a lake written by the archive or a maintenance job, or a compatible Parquet table.

    With ``name_files``, a null ``file_name`` is filled with the name of the row's source file.
    ``further`` is the DDL for columns beyond those of ``LAKE_SCHEMA``, e.g. ``copy_count bigint``.
    """
    schema = f"{further}, {LAKE_SCHEMA}" if further else LAKE_SCHEMA
    df = _scan_hours(spark.read.schema(schema), require(spark, location, "lake"), hours)
    return df.withColumn("file_name", file_name(df)) if name_files else df


def read_lake_merged_schema(
    spark: SparkSession, location: str, hours: Hours = ALL_HOURS
) -> DataFrame:
    """Read ``hours`` with the merged schema of all their files. Columns missing from a file are null.

    This requires a pass over the file footers. A column or nested field whose type was widened between files,
    e.g. from ``int`` to ``bigint``, is read with the wider type. Incompatible types raise an error.
    """
    root = require(spark, location, "lake")
    try:
        return _scan_hours(spark.read.option("mergeSchema", "true"), root, hours)
    except (AnalysisException, Py4JJavaError) as error:
        if "UNABLE_TO_INFER_SCHEMA" in str(error):
            return read_lake(spark, location, hours)
        if "CANNOT_MERGE" not in str(error) or not (
            partitions := _list_hour_partitions(root, hours)
        ):
            raise
    return _scan_hours(
        spark.read.schema(
            read_merged_schema(spark, partitions).add("ingest_hour", "string")
        ),
        root,
        hours,
    )


def validate_new_columns(
    spark: SparkSession, location: str, columns: StructType
) -> None:
    """Reject new columns that use reserved names or are incompatible with the lake's existing schema."""
    names = [
        name.lower()
        for name in (
            *StructType.fromDDL(LAKE_SCHEMA).names,
            "copy_count",
            *columns.names,
        )
    ]
    if conflicts := sorted({name for name in names if names.count(name) > 1}):
        raise ValueError(
            f"a lake has its own use for the column names {', '.join(conflicts)}"
        )
    find_common_type(
        read_lake_merged_schema(spark, location).schema,
        columns,
        f"the new rows of {location}",
    )


def file_name(rows: DataFrame) -> Column:
    """Return the stored ``file_name``, falling back to the name of the row's source file."""
    return coalesce(*{"file_name"} & {*rows.columns}, "_metadata.file_name").alias(
        "file_name"
    )


def list_files_by_hour(
    spark: SparkSession, location: str, hours: Iterable[str]
) -> dict[str, list[str]]:
    """List the data files in each hour's partition. Call this before reading rows for ``replace_hours`` to replace."""
    root = Path(spark, location)
    return {
        f"ingest_hour={hour}": list_data_files(root / f"ingest_hour={hour}")
        for hour in hours
    }


def count_rows_by_hour(rows: DataFrame) -> dict[str, int]:
    return dict(collect_small(rows.groupBy("ingest_hour").count(), "hours"))


def repartition_by_file_size(
    rows: DataFrame, row_counts: Mapping[str, int], rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Repartition rows so that each hour is written to no more files than its entry in ``row_counts`` requires.

    Output files are numbered and assigned to tasks round-robin, so a large hour is written in parallel. Each
    row's file is chosen by hashing its values and source partition ID, which also spreads duplicate rows and
    is deterministic across task retries.
    """
    spark = rows.sparkSession
    file_counts = [
        math.ceil(row_count / rows_per_file) for row_count in row_counts.values()
    ]
    plan_df = create_local_df(
        spark,
        zip(row_counts, file_counts, accumulate(file_counts)),
        "hour string, files int, files_so_far int",
    )
    max_partitions = max(
        spark.sparkContext.defaultParallelism,
        2 * math.ceil(sum(row_counts.values()) / rows_per_file),
    )
    return (
        rows.select(
            struct("*").alias("row"),
            xxhash64(spark_partition_id(), *TRANSACTION_COLUMNS).alias("lot"),
        )
        .join(broadcast(plan_df), col("row.ingest_hour").eqNullSafe(col("hour")))
        .repartitionById(
            max(min(sum(file_counts), max_partitions), 1),
            (col("files_so_far") - pmod("lot", "files")).cast("int"),
        )
        .select("row.*")
    )


def rebalance_by_hour(rows: DataFrame) -> DataFrame:
    """Rebalance rows by hour before writing. Spark splits a skewed hour across several tasks."""
    return rows.hint("rebalance", "ingest_hour")


def append_hours(
    rows: DataFrame, location: str, batch: MicroBatch, file_format: str = "parquet"
) -> None:
    """Append rows to their hourly partitions in a small number of files, exactly once per batch."""
    writer = (
        rebalance_by_hour(rows).write.format(file_format).partitionBy("ingest_hour")
    )
    writer = writer.option("maxRecordsPerFile", MAX_ROWS_PER_FILE[file_format])
    append_idempotent(Path(rows.sparkSession, location), batch.name, writer)


def replace_hours(
    rows: DataFrame,
    location: str,
    replaces: Callable[[str], bool] = ALL_HOURS.covers,
    audit: Callable[[DataFrame], None] | None = None,
    files_read: Mapping[str, list[str]] | None = None,
) -> None:
    """Overwrite the hourly partitions matching ``replaces`` with ``rows`` (see ``replace_partitions``).

    A job that rewrites its own input should pass the result of ``list_files_by_hour`` as ``files_read``,
    so that concurrently appended rows cannot be lost.
    """
    options = {
        "maxRecordsPerFile": MAX_ROWS_PER_FILE["parquet"],
        "mapreduce.output.basename": FILE_PREFIX,
    }
    replace_partitions(
        rows, location, "ingest_hour", replaces, audit, files_read, options
    )


def read_text_lake(spark: SparkSession, location: str) -> DataFrame:
    """Read an archive that was written as CSV."""
    reader = spark.read.schema(f"{TRANSACTION_SCHEMA}, ingest_hour string").options(
        **CSV_OPTIONS
    )
    return reader.option("mode", "FAILFAST").csv(
        require(spark, location, "lake").location
    )


def read_rejects(
    spark: SparkSession, location: str, hours: Hours = ALL_HOURS
) -> DataFrame:
    """Read the messages rejected by the archive, each with its rejection reason and raw payload."""
    path = require(spark, location, "reject table")
    return _scan_hours(
        spark.read.schema(f"{REJECT_SCHEMA}, ingest_hour string"), path, hours
    )


def read_old_lake_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read the lines of a legacy text lake's completed files, with ingest hour, file name and line number.

    The location is laid out as ``<hour>/<file>``; if its name ends in ``.parquet``, it is read as a table of
    those lines instead. Files whose names start with a dot are incomplete and are skipped.
    """
    path = require(spark, location, "old lake")
    if path.location.endswith(".parquet"):
        lines_df = read_line_table(spark, path, f"ingest_hour string, {LINE_SCHEMA}")
        return lines_df.filter(~col("file_name").startswith("."))
    path_parts = split("file_name", "/")
    return read_text_lines(spark, path).select(
        element_at(path_parts, -2).alias("ingest_hour"),
        element_at(path_parts, -1).alias("file_name"),
        "line_no",
        "line",
    )
