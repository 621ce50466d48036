"""Parsers for transactions stored as text lines: CSV and the legacy lake's ``+I[...]`` format.

Each line is validated against a single regex and then split, because Spark's CSV reader and casts
accept loosely formatted values (`` 1``, ``inf``, ``1d``) that would mask a corrupt export.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from cardsift.functions.once import expand_struct, let, struct_of
from cardsift.schema import TRANSACTION_KEY_COLUMNS, MESSAGE_KEYS, TRANSACTION_COLUMNS

NUMBER_TEXT = (
    r"(?:[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+|NaN|-?Infinity)"
)
CSV_HEADER = ",".join(MESSAGE_KEYS)

_CSV_FIELD = f'(?:{NUMBER_TEXT}|"{NUMBER_TEXT}?+")?+'
_VALID_CSV_LINE = (
    rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD}){{{len(TRANSACTION_KEY_COLUMNS)}}}+\r?\z"
)
_UNQUOTED_CSV_LINE = """replace(replace(line, char(13)), '"')"""
_LEGACY_LAKE_LINE = rf"\A\+I\[(?:(?:{NUMBER_TEXT}|null), ){{{len(TRANSACTION_KEY_COLUMNS)}}}+-?[0-9]++\]\z"

# Split any CSV line on commas outside quotes. The fields keep their quotes.
_CSV_FIELDS = r"""regexp_extract_all(
    concat(',', regexp_replace(line, r'\r\z', '')), r',((?:[^",]++|"[^"]*+"?)*+)')"""


def with_csv_fields(lines_df: DataFrame) -> DataFrame:
    """Add a ``fields`` array by splitting each ``line`` on commas outside quotes."""
    return lines_df.select("*", expand_struct(struct_of({"fields": _CSV_FIELDS})))


def csv_numbers() -> tuple[str, str]:
    """Return SQL for the unquoted fields of ``line`` (null unless all are numeric or empty) and for the field count."""
    numeric_line_pattern = rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD})*+\r?\z"
    return (
        f"if(line RLIKE r'{numeric_line_pattern}', split({_UNQUOTED_CSV_LINE}, ','), NULL)",
        f"size({_CSV_FIELDS})",
    )


def infer_csv_field_type(field: Column) -> Column:
    """Classify a field as ``empty``, ``integer``, ``decimal`` or ``text``, ignoring one pair of enclosing quotes."""
    return (
        when(field.isin("", '""'), "empty")
        .when(field.rlike(r'\A("?)[+-]?+[0-9]++\1\z'), "integer")
        .when(field.rlike(rf'\A("?){NUMBER_TEXT}\1\z'), "decimal")
        .otherwise("text")
    )


def is_valid_csv_line() -> Column:
    """Check whether ``line`` has 31 fields, each empty or numeric."""
    return col("line").rlike(_VALID_CSV_LINE)


def parse_csv_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each ``line``, adding a ``status`` column and 31 double columns.

    The status is ``ok``, ``field_count`` or ``bad_number``; only ``ok`` lines have values.
    """
    status_sql = f"""CASE WHEN fields IS NOT NULL THEN 'ok'
        WHEN size({_CSV_FIELDS}) = {len(MESSAGE_KEYS)} THEN 'bad_number' ELSE 'field_count' END"""
    return _parse(
        lines_df,
        _VALID_CSV_LINE,
        _UNQUOTED_CSV_LINE,
        {"status": status_sql, **_double_casts(TRANSACTION_COLUMNS, missing="")},
    )


def parse_legacy_lake_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each ``+I[...]`` line into typed transaction columns; ``tx_class`` is null for malformed lines."""
    stripped_sql = "replace(replace(replace(line, '+I['), ']'), ' ')"
    label_sql = f"try_cast(fields[{len(TRANSACTION_KEY_COLUMNS)}] AS INT)"
    return _parse(
        lines_df,
        _LEGACY_LAKE_LINE,
        stripped_sql,
        {
            **_double_casts(TRANSACTION_KEY_COLUMNS, missing="null"),
            "tx_class": label_sql,
        },
    )


def _parse(
    lines_df: DataFrame, pattern: str, stripped_sql: str, columns: dict[str, str]
) -> DataFrame:
    """Add columns derived from ``fields``: the stripped line split on commas, or null if ``pattern`` does not match."""
    fields_sql = f"if(line RLIKE r'{pattern}', split({stripped_sql}, ','), NULL)"
    return lines_df.select(
        "*", expand_struct(let({"fields": fields_sql}, struct_of(columns)))
    )


def _double_casts(columns: tuple[str, ...], missing: str) -> dict[str, str]:
    return {
        column: f"CAST(if(fields[{index}] = '{missing}', NULL, fields[{index}]) AS DOUBLE)"
        for index, column in enumerate(columns)
    }
