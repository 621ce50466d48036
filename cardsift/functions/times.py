"""Hour, day and duration helpers for UTC ``TIMESTAMP_NTZ`` columns.

Spark's formatting and truncation functions convert through the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These helpers are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, expr, hour, lit, lpad, substring

UNIX_EPOCH = "1970-01-01 00:00:00"


def utc_timestamp(timestamp_expr: str) -> Column:
    """Convert a time-zone-aware timestamp expression to ``TIMESTAMP_NTZ`` in UTC."""
    elapsed = f"unix_micros({timestamp_expr}) * INTERVAL '0.000001' SECOND"
    return expr(f"TIMESTAMP_NTZ '{UNIX_EPOCH}' + {elapsed}")


def seconds_since(origin: str, column: str) -> Column:
    """Return the exact seconds elapsed from ``origin`` to a timestamp column, as a decimal."""
    return expr(f"CAST({column} - TIMESTAMP_NTZ '{origin}' AS DECIMAL(20, 6))")


def truncate_to_hour(column: str) -> Column:
    """Truncate a timestamp to the hour."""
    return expr(
        f"CAST(CAST({column} AS DATE) AS TIMESTAMP_NTZ) + hour({column}) * INTERVAL 1 HOUR"
    )


def format_day(column: str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd``."""
    return col(column).cast("date").cast("string")


def format_hour(column: str) -> Column:
    """A timestamp's hour as ``yyyy-MM-dd--HH``, the name of a lake folder."""
    return concat(
        format_day(column), lit("--"), lpad(hour(column).cast("string"), 2, "0")
    )


def parse_hour(column: str) -> Column:
    """The timestamp at which the hour named ``yyyy-MM-dd--HH`` starts."""
    return expr(
        f"CAST(concat(replace({column}, '--', ' '), ':00:00') AS TIMESTAMP_NTZ)"
    )


def ingest_day() -> Column:
    """Return the ingestion date of a lake row."""
    return substring("ingest_hour", 1, 10).alias("ingest_day")
