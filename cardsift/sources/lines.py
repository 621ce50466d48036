"""Read text files as numbered lines, so that an invalid line can be reported by file and line number."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    element_at,
    lit,
    min_by,
    monotonically_increasing_id,
    replace,
    split,
    url_decode,
    when,
)

from cardsift.frames import broadcast_if_small, cached
from cardsift.sources.storage import Path

LINE_SCHEMA = "file_name string, line_no bigint, line string"
# One small row per split: enough for 250 TB of text at the default split size.
SPLITS_TO_BROADCAST = 2_000_000


class HeaderMismatchError(ValueError):
    """A file does not start with the header that was asked for."""


def read_line_table(
    spark: SparkSession, path: Path, schema: str = LINE_SCHEMA
) -> DataFrame:
    """Read a Parquet table of lines that have already been numbered."""
    return spark.read.schema(schema).parquet(path.location)


def read_text_lines(
    spark: SparkSession, path: Path, header: str | None = None
) -> DataFrame:
    """Read text files as ``file_name`` (relative to ``path``), ``line_no`` (1-based) and ``line``.

    If ``header`` is given, validate that the input is not empty and that every file starts with it.
    """
    with numbered_lines(spark, path) as (lines_df, first_lines_df):
        if header:
            _validate_headers(first_lines_df, header)
        return lines_df


@contextmanager
def numbered_lines(
    spark: SparkSession, path: Path
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the numbered lines of text files and each file's first ``line``, which is cached within this context.

    Large files stay split across tasks. A first pass counts the lines in each split, and a line's
    number is its position in its split plus the line count of all preceding splits. Spark skips files
    whose names start with a dot or an underscore.
    """
    folder_depth = path.qualified().count("/") + (0 if path.is_file() else 1)
    path_parts = split("file", "/", folder_depth + 1)
    file_name = url_decode(
        replace(element_at(path_parts, -1), lit("+"), lit("%2B"))
    ).alias("file_name")
    lines_df = read_lines_with_splits(spark, path)
    splits_df = lines_df.groupBy("file", "split").agg(
        count("*").alias("lines"),
        F.max("row_id").alias("last_id"),
        min_by("line", "row_id").alias("line"),
        # A collection aggregate makes Spark use hash aggregation; otherwise it would sort all the lines.
        collect_set("split"),
    )
    line_offset = F.sum("lines").over(
        Window.partitionBy("file").orderBy("split")
    ) - col("last_id")
    with cached(splits_df):
        offsets_df = splits_df.select(
            "file", "split", file_name, line_offset.alias("shift")
        )
        joined_df = lines_df.join(
            broadcast_if_small(offsets_df, SPLITS_TO_BROADCAST), ["file", "split"]
        )
        numbered_df = joined_df.select(
            "file_name", (col("row_id") + col("shift")).alias("line_no"), "line"
        )
        yield numbered_df, splits_df.filter(col("split") == 0).select(file_name, "line")


def _matches_header(header: str) -> Column:
    """Return whether ``line`` matches ``header``, ignoring case, quotes, whitespace and byte order marks."""
    ignored = r"[^\w,]*+"
    return col("line").rlike(
        rf"(?i)\A{ignored}{ignored.join(map(re.escape, header))}{ignored}\z"
    )


def _validate_headers(first_lines_df: DataFrame, header: str) -> None:
    file_count, mismatched_file = first_lines_df.agg(
        count("*"), F.min(when(~_matches_header(header), col("file_name")))
    ).first()
    if not file_count:
        raise ValueError("it holds no lines")
    if mismatched_file is not None:
        raise HeaderMismatchError(
            f"{mismatched_file} does not start with the header {header}"
        )


def read_lines_with_splits(spark: SparkSession, path: Path) -> DataFrame:
    """Read each ``line`` with its ``file``, its ``split`` start offset, and a monotonically increasing ``row_id``."""
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
    scan = reader.text(path.location).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("row_id"),
        col("value").alias("line"),
    )
    return _with_fixed_splits(scan)


def _with_fixed_splits(scan: DataFrame) -> DataFrame:
    """Plan the scan once so that every pass uses the same split boundaries.

    Spark sizes splits by the number of cores available at planning time. If executors were added or removed
    between two passes, the files would otherwise be split differently.
    """
    spark = scan.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(scan._jdf.rdd(), scan._jdf.schema()), spark
    )
