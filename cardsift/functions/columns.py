"""Helpers for columns with arbitrary, data-dependent names and types."""

import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import AtomicType, StructField, VariantType


def quoted(name: str) -> str:
    """Quote a column or field name for SQL, so that dots and quotes in it are treated literally."""
    return f"`{name.replace('`', '``')}`"


def comparable_expr(field: StructField) -> str:
    """Return hashable, sortable SQL for the column, converting types such as maps to JSON."""
    is_comparable = isinstance(field.dataType, AtomicType) and not isinstance(
        field.dataType, VariantType
    )
    return (
        quoted(field.name) if is_comparable else f"to_json(array({quoted(field.name)}))"
    )


def content_hash(df: DataFrame) -> Column:
    """Hash each row's values with their column names and types. A null hashes the same as a missing column."""

    def field_hash_sql(field: StructField) -> str:
        field_checksum = zlib.crc32(field.simpleString().encode())
        return f"if({quoted(field.name)} IS NULL, NULL, xxhash64({field_checksum}L, {comparable_expr(field)}))"

    return expr(
        f"xxhash64({', '.join(map(field_hash_sql, sorted(df.schema, key=lambda field: field.name)))})"
    )
