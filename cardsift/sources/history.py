"""Read the labelled history: CSV files with a header and the 31 transaction fields."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardsift.functions.lines import CSV_HEADER
from cardsift.sources.lines import HeaderMismatchError, read_line_table, read_text_lines
from cardsift.sources.storage import require

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class History:
    """The data lines without headers, their source location, and the reasons earlier locations were skipped."""

    lines: DataFrame
    location: str
    passed_over: dict[str, str]


def open_history(spark: SparkSession, locations: str | Sequence[str]) -> History:
    """Open the first readable location. Data from different locations is never combined.

    A location is a CSV file or a folder of them. If its name ends in ``.parquet``, it is read as a table of
    CSV lines instead, with columns ``file_name``, ``line_no`` and ``line``.
    """
    skip_reasons = {}
    for location in [locations] if isinstance(locations, str) else locations:
        try:
            lines_df = _read_lines(spark, location)
        except (OSError, ValueError, PySparkException, Py4JError) as error:
            skip_reasons[location] = " ".join(str(error).splitlines()[:2])
            log.warning("passing over %s: %s", location, skip_reasons[location])
        else:
            log.info("reading the history from %s", location)
            return History(lines_df, location, skip_reasons)
    reasons = "; ".join(
        f"{location}: {reason}" for location, reason in skip_reasons.items()
    )
    raise FileNotFoundError(f"no history can be read ({reasons})")


def _read_lines(spark: SparkSession, location: str) -> DataFrame:
    path = require(spark, location, "CSV history")
    if path.location.endswith(".parquet"):
        lines_df = read_line_table(spark, path)
    else:
        # Fields are parsed by position, so every file must have the standard columns in the standard order.
        try:
            lines_df = read_text_lines(spark, path, CSV_HEADER)
        except HeaderMismatchError as error:
            raise ValueError(
                f"{error}; load-exports, load-inferred and publish-export take any columns"
            ) from None
    return lines_df.filter(col("line_no") > 1)
