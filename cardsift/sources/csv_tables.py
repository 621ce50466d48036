"""Read CSV files (RFC 4180, UTF-8) of any schema, taking names from each header and inferring types from all rows.

Spark's schema inference applies one file's header to all files and treats values such as ``1d`` as numbers. Its
CSV parser is therefore only used to split fields, after ``csv_records`` has extracted the records in parallel.
"""

import csv
import io
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, from_csv, inline, lit

from cardsift.frames import union_all
from cardsift.sources.csv_records import read_csv_records
from cardsift.sources.storage import require

NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity"


@dataclass(frozen=True)
class ColumnType:
    """An inferred column type: its name, its Spark SQL type, and the pattern that all values must match."""

    name: str
    sql_type: str
    pattern: str


# Ordered from narrowest to widest. All-null columns and integers too long for a decimal are stored as strings.
COLUMN_TYPES = (
    ColumnType("string", "string", ""),
    ColumnType("integer", "bigint", r"[+-]?0*[0-8]?[0-9]{1,18}"),
    ColumnType("integer", "decimal(38,0)", r"[+-]?0*[0-9]{1,38}"),
    ColumnType("integer", "string", r"[+-]?[0-9]+"),
    ColumnType("double", "double", NUMBER_PATTERN),
    ColumnType("string", "string", r"(?s).*"),
)


def deduplicate_names(
    names: Sequence[str], normalize: Callable[[str], str] = str
) -> list[str]:
    """Make names unique by appending ``.1``, ``.2``, etc. to duplicates, compared after applying ``normalize``."""
    seen: dict[str, str] = {}
    for name in names:
        candidates = (
            f"{name}.{suffix}" if suffix else name for suffix in range(len(names))
        )
        unique_name = next(
            candidate for candidate in candidates if normalize(candidate) not in seen
        )
        seen[normalize(unique_name)] = unique_name
    return list(seen.values())


def _widen_type(type_index: int, values: pa.Array) -> int:
    while type_index < len(COLUMN_TYPES) - 1:
        if pc.all(
            pc.match_substring_regex(
                values, rf"\A(?:{COLUMN_TYPES[type_index].pattern})\z"
            ),
            min_count=0,
        ).as_py():
            break
        type_index += 1
    return type_index


def _infer_column_types(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the index of the widest type (``kind``) found at each column position (``place``) in a partition."""
    type_indices: dict[int, int] = {}
    for batch in batches:
        type_indices = {
            position: _widen_type(type_indices.get(position, 0), values)
            for position, values in enumerate(batch.columns)
        }
    yield pa.record_batch(
        {
            "place": pa.array(type_indices.keys(), pa.int32()),
            "kind": pa.array(type_indices.values(), pa.int32()),
        }
    )


@dataclass(frozen=True)
class CsvLayout:
    """The column names in one ``header``, and the ``records`` of all files that share it."""

    header: tuple[str, ...]
    records: DataFrame

    @property
    def _fields(self) -> list[str]:
        return [f"field_{position}" for position in range(len(self.header))]

    def _parsed(self) -> DataFrame:
        """Parse records into fields, with empty fields as null. ``misfit`` is set if the field count is wrong."""
        schema = ", ".join(f"{name} string" for name in [*self._fields, "misfit"])
        parsed = from_csv(
            "record", schema, {"escape": '"', "columnNameOfCorruptRecord": "misfit"}
        )
        return self.records.select("file_name", "record", inline(array(parsed)))

    def good_rows(self) -> DataFrame:
        """Return the ``file_name`` and ``fields`` of each record whose field count matches the header."""
        return (
            self._parsed()
            .filter("misfit IS NULL")
            .select("file_name", array(*self._fields).alias("fields"))
        )

    def bad_rows(self) -> DataFrame:
        return self._parsed().filter("misfit IS NOT NULL").select("file_name", "record")

    def profile(self) -> DataFrame:
        return (
            self._parsed()
            .filter("misfit IS NULL")
            .select(self._fields)
            .mapInArrow(_infer_column_types, "place int, kind int")
        )


@dataclass(frozen=True)
class CsvTable:
    """The ``layouts`` and column types (``kinds``) of a set of files, ordered by file name, then header position."""

    layouts: Sequence[CsvLayout]
    kinds: Mapping[str, ColumnType]

    def typed_rows(self) -> DataFrame:
        """Cast the valid rows of all files and union them by column name. Empty fields and missing columns are null.

        Names that differ only in case get a numeric suffix. Each column's metadata holds its ``inferred_type``.
        """
        output_names = deduplicate_names(
            [name or "unnamed" for name in self.kinds], str.lower
        )

        def cast_columns(layout: CsvLayout) -> Iterator[Column]:
            for (name, column_type), output_name in zip(
                self.kinds.items(), output_names
            ):
                field = (
                    col("fields")[layout.header.index(name)]
                    if name in layout.header
                    else lit(None)
                )
                yield field.cast(column_type.sql_type).alias(
                    output_name, metadata={"inferred_type": column_type.name}
                )

        return union_all(
            layout.good_rows().select(*cast_columns(layout)) for layout in self.layouts
        )

    def bad_rows(self) -> DataFrame:
        """Return ``file_name``, ``status`` and ``line`` for each record whose field count differs from its header."""
        malformed_df = union_all(layout.bad_rows() for layout in self.layouts)
        return malformed_df.selectExpr(
            "file_name", "'field_count' AS status", "record AS line"
        )


def _parse_header(header: str) -> tuple[str, ...]:
    names, *extra_lines = csv.reader(io.StringIO(header, newline=""))
    if any(extra_lines):
        raise ValueError(
            f"lines must end in LF or CRLF, but the header {','.join(names)} ends in a lone CR"
        )
    return tuple(deduplicate_names(names))


def open_csv_table(
    spark: SparkSession, location: str, multi_line: bool = True
) -> CsvTable:
    """Open a CSV file or folder and infer its schema. Blank lines are skipped.

    A column is ``integer`` if all its values are digits with an optional sign, else ``double`` if all are numbers,
    NaN or infinities, else ``string``. Large files are split across tasks, even if fields contain line breaks.
    With ``multi_line=False``, a line break ends a record even inside quotes.
    """
    records = read_csv_records(
        spark, require(spark, location, "CSV export"), multi_line
    )
    if not records.headers:
        raise FileNotFoundError(f"no CSV file with a header at {location}")
    layouts = [
        CsvLayout(
            _parse_header(header), records.rows.filter(col("header_no") == header_no)
        )
        for header_no, header in enumerate(records.headers)
    ]
    profiles_df = union_all(
        layout.profile().withColumn("number", lit(header_no))
        for header_no, layout in enumerate(layouts)
    )
    type_indices = {name: 0 for layout in layouts for name in layout.header}
    for header_no, position, type_index in (
        profiles_df.groupBy("number", "place").agg(F.max("kind")).collect()
    ):
        name = layouts[header_no].header[position]
        type_indices[name] = max(type_indices[name], type_index)
    return CsvTable(
        layouts,
        {name: COLUMN_TYPES[type_index] for name, type_index in type_indices.items()},
    )
