"""Message headers, which carry lineage metadata without modifying the payload."""

from pyspark.sql import Column
from pyspark.sql.functions import col, create_map, lit


def headers(**values: str | Column) -> Column:
    """Build the ``headers`` map column for outgoing messages from columns or column names."""
    entries = [
        (lit(key), col(v) if isinstance(v, str) else v) for key, v in values.items()
    ]
    map_args = [arg for key, value in entries for arg in (key, value.cast("string"))]
    return create_map(*map_args).alias("headers")


def header(key: str, data_type: str = "string") -> Column:
    """Extract a header from incoming messages, returning null if it is missing."""
    return col("headers")[key].try_cast(data_type).alias(key)
