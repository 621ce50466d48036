"""Typed field extraction at any JSON path, including keys not declared in a schema.

Each record is parsed once into a ``VARIANT``. That type does not support unquoted NaN or infinity, duplicate keys or
very deep nesting. These rare records fall back to a tokenized form (see ``records``) that is parsed one path segment
at a time, so unrelated values never affect the result of a lookup.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, struct

from cardsift.functions.columns import quoted
from cardsift.functions.once import expand_struct, let, struct_of
from cardsift.functions.records import (
    RECORD_TOKENS,
    STRICT_JSON,
    decode,
    token_number,
    token_type,
)

_VARIANT_TYPE = """CASE left(schema_of_variant(node), 4) WHEN 'OBJE' THEN 'object' WHEN 'ARRA' THEN 'array'
    WHEN 'STRI' THEN 'string' WHEN 'BOOL' THEN 'boolean' WHEN 'VOID' THEN 'null' ELSE 'number' END"""


def _parsed_record_columns(condition: str = "true") -> Column:
    struct_sql = struct_of(
        {
            "record": "parsed",
            "record_tokens": f"if({condition} AND parsed IS NULL, {RECORD_TOKENS}, NULL)",
        }
    )
    return expand_struct(
        let({"parsed": f"if({condition}, try_parse_json(payload), NULL)"}, struct_sql)
    )


def parse_records(messages_df: DataFrame) -> DataFrame:
    """Filter messages to JSON records and add the ``record`` and ``record_tokens`` columns that ``Field`` reads."""
    records_df = (
        decode(messages_df, ["Amount"]).filter("is_record").select(*messages_df.columns)
    )
    return records_df.select("*", _parsed_record_columns())


def with_extra_fields(decoded_df: DataFrame, fields: Mapping[str, Column]) -> DataFrame:
    """Add a ``further`` struct of ``Field`` values. Parses only typed records, and none if ``fields`` is empty."""
    extra_fields = struct(*(value.alias(name) for name, value in fields.items())).alias(
        "further"
    )
    parsed_df = (
        decoded_df.select("*", _parsed_record_columns("is_typed"))
        if fields
        else decoded_df
    )
    return parsed_df.select(*decoded_df.columns, extra_fields)


def _variant_step(step: str | int) -> str:
    if isinstance(step, int):
        return f"try_variant_get(parent, '$[{step}]')"
    return f"try_cast(parent AS STRUCT<{quoted(step)}: VARIANT>).{quoted(step)}"


def _token_step(step: str | int) -> str:
    if isinstance(step, int):
        return f"if(startswith(parent, '['), get(from_json(parent, 'array<string>', {STRICT_JSON}), {step}), NULL)"
    key = quoted(f":{step}")
    schema = f"{key} string".replace("\\", "\\\\").replace("'", "\\'")
    return rf"if(parent RLIKE r'\A\s*+\{{', from_json(parent, '{schema}', {STRICT_JSON}).{key}, NULL)"


class Field:
    """Accessor for the value at a path of keys and zero-based array indexes in a ``parse_records`` row.

    Keys must match exactly, and the last occurrence of a duplicate key is used. Each typed accessor returns null
    unless the value has that JSON type, so comparisons with missing, null or mistyped values are never true.
    """

    def __init__(self, *path: str | int):
        if not path or any(isinstance(step, int) and step < 0 for step in path):
            raise ValueError(
                f"a path has at least one key, and no negative position: {path}"
            )
        self._node = "record"
        self._token = "record_tokens"
        for step in path:
            self._node = let({"parent": self._node}, _variant_step(step))
            self._token = let({"parent": self._token}, _token_step(step))

    def _read(self, variant_sql: str, token_sql: str) -> Column:
        variant = let({"node": self._node}, variant_sql)
        token = let({"token": self._token}, token_sql)
        return expr(f"if(record IS NULL, {token}, {variant})")

    def _typed(self, json_type: str, sql_type: str, token_sql: str) -> Column:
        return self._read(
            f"if({_VARIANT_TYPE} = '{json_type}', CAST(node AS {sql_type}), NULL)",
            token_sql,
        )

    @property
    def json_type(self) -> Column:
        """The JSON type: ``object``, ``array``, ``string``, ``number``, ``boolean``, ``null`` or ``absent``; never null."""
        token_sql = f"replace({token_type('token')}, 'non_finite', 'number')"
        return coalesce(
            self._read(f"if(node IS NULL, NULL, {_VARIANT_TYPE})", token_sql),
            lit("absent"),
        )

    @property
    def number(self) -> Column:
        """The value as a double. NaN becomes null, since Spark would sort it above every number."""
        return self._typed("number", "DOUBLE", f"nanvl({token_number('token')}, NULL)")

    @property
    def text(self) -> Column:
        return self._typed(
            "string", "STRING", "if(startswith(token, ':'), substr(token, 2), NULL)"
        )

    @property
    def boolean(self) -> Column:
        return self._typed(
            "boolean",
            "BOOLEAN",
            "CASE token WHEN 'true:' THEN true WHEN 'false:' THEN false END",
        )
