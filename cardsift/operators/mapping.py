"""Apply user-defined Python functions to messages in Arrow batches."""

import json
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import islice
from numbers import Integral

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsift.functions.records import decode
from cardsift.schema import POSITION_COLUMNS, POSITION_SCHEMA

RecordMap = Callable[[dict], Iterable[Sequence | Mapping] | None]
Repair = Callable[[bytes | None], bytes | str | None]

_ROWS_PER_BATCH = 10_000


def parse_json(text: str) -> object:
    """Parse JSON of any nesting depth, reading all numbers as floats. Duplicate keys keep their last value."""
    decoder = json.JSONDecoder(parse_int=float)
    try:
        return decoder.decode(text)
    except RecursionError:
        decoder.scan_once, recursion_limit = (
            json.scanner.py_make_scanner(decoder),
            sys.getrecursionlimit(),
        )
    sys.setrecursionlimit(recursion_limit + 2 * len(text))
    try:
        return decoder.decode(text)
    finally:
        sys.setrecursionlimit(recursion_limit)


def mapped_schema(columns_ddl: str) -> str:
    """Return the output schema of ``map_records`` as a DDL string."""
    return f"{POSITION_SCHEMA}, item_no int, {columns_ddl}"


def _row_values(row: object, column_names: list[str]) -> Sequence:
    if isinstance(row, Mapping) and row.keys() == set(column_names):
        return [row[name] for name in column_names]
    if isinstance(row, tuple | list) and len(row) == len(column_names):
        return row
    raise ValueError(
        f"the row {row!r} does not fit the declared columns {', '.join(column_names)}"
    )


def _to_arrow_array(values: Sequence, field: pa.Field) -> pa.Array:
    try:
        # Arrow would silently truncate fractional values.
        if pa.types.is_integer(field.type) and not all(
            isinstance(value, Integral | None) for value in values
        ):
            raise TypeError("it is no integer")
        return pa.array(values, field.type)
    except (TypeError, ValueError, OverflowError) as error:
        raise ValueError(
            f"a value does not fit the declared column {field.name} ({field.type}): {error}"
        ) from None


def map_records(
    messages_df: DataFrame, map_fn: RecordMap, columns_ddl: str
) -> DataFrame:
    """Flat-map ``map_fn`` over the records, adding the message position and a 1-based ``item_no`` to each output row.

    The function receives the full record as a dict and returns or yields zero or more tuples or dicts. A row that
    does not match ``columns_ddl`` exactly fails the job. Messages that are not records are skipped.
    """
    schema = StructType.fromDDL(mapped_schema(columns_ddl))
    if len({name.lower() for name in schema.names}) < len(schema):
        raise ValueError(
            f"column names must differ, but they are {', '.join(schema.names)}"
        )
    arrow_schema = to_arrow_schema(schema)
    declared_columns = StructType.fromDDL(columns_ddl).names

    def generate_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        for *position, payload in zip(*batch.to_pydict().values()):
            for item_no, row in enumerate(map_fn(parse_json(payload)) or (), 1):
                yield *position, item_no, *_row_values(row, declared_columns)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in map(generate_rows, batches):
            while chunk := list(islice(rows, _ROWS_PER_BATCH)):
                yield pa.record_batch(
                    list(map(_to_arrow_array, zip(*chunk), arrow_schema)), arrow_schema
                )

    return (
        decode(messages_df, ["Amount"])
        .where("is_record")
        .select(*POSITION_COLUMNS, "payload")
        .mapInArrow(map_batches, schema)
    )


def repair_payload(payload: Column, repair_fn: Repair) -> Column:
    """Apply ``repair_fn`` to the payload bytes and return the result as a string column."""

    @arrow_udf("binary")
    def repair_batch(payloads: pa.Array) -> pa.Array:
        return pa.array(map(repair_fn, payloads.to_pylist()), pa.binary())

    return repair_batch.asNondeterministic()(payload.cast("binary")).cast("string")
