"""Helpers for applying Python UDFs to text columns and for formatting and replacing text spans."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    concat_ws,
    lit,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def utf8(text: Column) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return coalesce(text.cast("string"), lit("")).cast("binary")


def decode_texts(texts: pa.Array) -> Iterator[str]:
    """Lazily decode the values produced by ``utf8``, replacing invalid bytes with U+FFFD."""
    return (text.as_py().decode(errors="replace") for text in texts)


def apply_text_udf(
    func: Callable[..., object], return_type: str, text: Column, *extra_columns: Column
) -> Column:
    """Apply ``func(text, *extra_columns)`` to every row in Arrow batches. ``return_type`` is a DDL string.

    The UDF is marked nondeterministic only to stop Spark from re-evaluating it in a downstream filter.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def apply_batch(*columns: pa.Array) -> pa.Array:
        values = map(
            func,
            decode_texts(columns[0]),
            *(column.to_pylist() for column in columns[1:])
        )
        return pa.array(list(values), arrow_type)

    return apply_batch.asNondeterministic()(utf8(text), *extra_columns)


def format_spans(spans: Column) -> Column:
    """Format an array of spans as ``kind:start:end,kind:start:end``."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def replace_spans(text: str, replacements: list[tuple[int, int, str]]) -> str:
    """Apply each ``(start, end, replacement)``. Overlapping spans are merged and use the first span's replacement."""
    parts, offset = [], 0
    for start, end, replacement in sorted(
        replacements, key=lambda span: (span[0], -span[1])
    ):
        if start >= offset:
            parts += (text[offset:start], replacement)
        offset = max(offset, end)
    return "".join([*parts, text[offset:]])
