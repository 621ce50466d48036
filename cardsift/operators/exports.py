"""Parsing of CSV exports whose schema is defined by each file's header."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    col,
    lit,
    posexplode,
    regexp_replace,
    size,
    struct,
    transform,
)

from cardsift.frames import (
    SMALL_TABLE_ROWS,
    broadcast_if_small,
    collect_small,
    materialize,
)
from cardsift.functions.lines import csv_numbers, with_csv_fields
from cardsift.functions.once import expand_struct, let, struct_of

_MAX_COLUMNS = 2_000
_MAX_BROADCAST_POSITIONS = 8_000_000


def unquoted(field: Column) -> Column:
    return regexp_replace(field, r'(?s)\A"(.*)"\z', "$1")


@dataclass(frozen=True)
class Exports:
    """The numbered lines of a set of CSV files, each file's ``header``, and the union of their column names.

    Column names are case-sensitive and ordered by first occurrence: by file name, then by header position.
    """

    lines: DataFrame
    headers: DataFrame
    names: tuple[str, ...]

    @classmethod
    def of(cls, lines: DataFrame, header_lines: DataFrame) -> "Exports":
        header_lines = header_lines.withColumn(
            "line", regexp_replace("line", "\\A\ufeff", "")
        )
        headers = with_csv_fields(header_lines).select(
            "file_name", transform("fields", unquoted).alias("header")
        )
        headers = materialize(headers, "headers")
        positions = headers.select(
            "file_name", posexplode("header").alias("place", "name")
        )
        first_seen = positions.groupBy("name").agg(
            F.min(struct("file_name", "place")).alias("first")
        )
        columns = sorted(
            collect_small(first_seen, "different columns", _MAX_COLUMNS),
            key=lambda row: row.first,
        )
        return cls(lines, headers, tuple(row.name for row in columns))

    def parse(self, names: Sequence[str]) -> DataFrame:
        """Parse each data line, adding its ``status`` and the requested columns as ``numbers`` and ``fields`` arrays.

        A line is ``ok`` if it has as many fields as its header and each is empty or numeric; otherwise its
        status is ``field_count`` or ``bad_number`` and both arrays are null. Fields that are empty or missing
        from the header are null. For duplicate column names, the first occurrence is used.
        """
        positions = transform(
            lit(list(names)).cast("array<string>"),
            lambda name: array_position("header", name) - 1,
        )
        layouts = self.headers.select(
            "file_name",
            size("header").alias("width"),
            positions.cast("array<int>").alias("places"),
        )
        fields, field_count = csv_numbers()
        selected_fields = "if(size(texts) = width, transform(places, place -> nullif(get(texts, place), '')), NULL)"
        columns = {
            "status": f"""CASE WHEN size(texts) = width THEN 'ok'
                WHEN {field_count} = width THEN 'bad_number' ELSE 'field_count' END""",
            "fields": "named",
            # Cast inside the struct; otherwise filtering on each of n numbers would cast all n fields n times.
            "numbers": "CAST(named AS ARRAY<DOUBLE>)",
        }
        layouts = broadcast_if_small(
            layouts,
            min(SMALL_TABLE_ROWS, _MAX_BROADCAST_POSITIONS // max(len(names), 1)),
        )
        data_lines = self.lines.filter(col("line_no") > 1).join(layouts, "file_name")
        return data_lines.select(
            *self.lines.columns,
            expand_struct(
                let({"texts": fields, "named": selected_fields}, struct_of(columns))
            ),
        )

    def differences(self, expected: Sequence[str]) -> DataFrame:
        """Return each file's ``missing_columns`` and unexpected ``further_columns`` relative to ``expected``."""
        return self.headers.select(
            "file_name",
            array_except(lit(list(expected)), "header").alias("missing_columns"),
            array_except("header", lit(list(expected))).alias("further_columns"),
        )

    def require(self, names: Sequence[str]) -> None:
        """Raise ``ValueError`` for an empty export or for the first file that is missing a required column."""
        invalid_file = (
            self.differences(names)
            .filter(size("missing_columns") > 0)
            .orderBy("file_name")
            .first()
        )
        if invalid_file or not self.names:
            file_name, missing = (
                invalid_file[:2] if invalid_file else ("an empty export", names)
            )
            raise ValueError(f"{file_name} lacks the columns {', '.join(missing)}")
