"""Serialization of transactions to JSON messages.

``to_json`` quotes NaN and infinite values, which would turn them into strings. Casting a double to
a string gives a JSON number or an unquoted NaN, Infinity or -Infinity, and round-trips exactly.
"""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit, regexp_replace

from cardsift.schema import KEY_TO_COLUMN, FRAUD_FLAG


def encode_transaction(missing: str = "null") -> Column:
    """Serialize a typed row as a JSON object of 31 doubles, writing the ``missing`` literal for nulls."""
    parts = []
    for key, column in KEY_TO_COLUMN.items():
        prefix = ", " if parts else "{"
        value_sql = f"coalesce(CAST(CAST({column} AS DOUBLE) AS STRING), '{missing}')"
        parts.append(f"""'{prefix}"{key}": ', {value_sql}""")
    return expr(f"concat({', '.join(parts)}, '}}')")


def encode_fields(field_types: Mapping[str, str]) -> Column:
    """Serialize the ``fields`` string array as a JSON object with the given keys, in order. Nulls become unquoted NaN.

    An ``integer`` keeps all its digits, a ``double`` keeps its value, and a ``string`` keeps every character.
    """
    sql_templates = {
        "integer": r"regexp_replace({}, r'\A\+?(-?)0*(?=[0-9])', '$1')",
        "double": "CAST(CAST({} AS DOUBLE) AS STRING)",
        "string": "nvl2({0}, btrim(to_json(array({0})), '[]'), NULL)",
    }
    parts = []
    for index, (key, value_type) in enumerate(field_types.items()):
        value_sql = sql_templates[value_type].format(f"fields[{index}]")
        parts += lit(f"{', ' if index else '{'}{json.dumps(key)}: "), expr(
            f"coalesce({value_sql}, 'NaN')"
        )
    return concat(*parts, lit("}"))


def flag_as_fraud(record: Column) -> Column:
    """Append ``"is_fraud": true`` to a JSON record, which must have at least one key.

    The rest of the payload is unchanged, so unknown keys are preserved. The appended key takes
    precedence over any existing key of the same name.
    """
    return regexp_replace(record, r"\}\s*+\z", f', "{FRAUD_FLAG}": true}}')
