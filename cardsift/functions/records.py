"""Strict decoding of JSON payloads, without leaving the JVM.

A *record* is a payload that is valid UTF-8 and exactly one JSON object, in which bare ``NaN``,
``Infinity`` and ``-Infinity`` count as numbers. Keys are case-sensitive and the last of a repeated
key wins.

``from_json`` alone cannot decide this: it ignores trailing text, reads ``"NaN"`` in quotes as a
number, and gives null for an absent key, a null and a mistyped value alike. So there are two paths:

* Nearly every message is *plain*: one flat object that holds ordinary numbers in the wanted keys.
  A single ``from_json`` reads it, and two text searches rule out trailing text and nulls.
* In any other message, each key and scalar is first rewritten as a *token*, the JSON string
  ``"<bare text>:<quoted text>"``. The number ``1.5`` becomes ``"1.5:"`` and the string ``"1.5"``
  becomes ``":1.5"``, so a value's JSON type survives being read as a string.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from cardsift.functions.once import expand_struct, let, struct_of
from cardsift.schema import KEY_TO_COLUMN, FRAUD_FLAG, MESSAGE_KEYS

STRICT_JSON = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'maxNestingDepth', '2147483647', 'maxStringLen', '2147483647',
    'columnNameOfCorruptRecord', 'malformed')"""

# The first closing brace must end the text, but for a line break. Bytes are counted because that
# is several times faster than counting characters.
_IS_PLAIN = """plain.malformed IS NULL AND startswith(payload, '{') AND NOT contains(payload, 'null')
    AND octet_length(payload) - octet_length(substring_index(payload, '}', 1)) = CASE
        WHEN endswith(payload, '}') THEN 1
        WHEN endswith(CAST(payload AS BINARY), X'7D0A') THEN 2
        WHEN endswith(CAST(payload AS BINARY), X'7D0D0A') THEN 3 END
    AND is_valid_utf8(payload)"""

# Every quantifier is possessive, so long notes cost neither backtracking nor stack.
_QUOTED = r'"((?:[^"\\]++|\\.)*+)"?'
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_UNQUOTED_VALUE = rf"(?<![\w.+-])({_NUMBER}|true|false|null|NaN|-?Infinity)(?!\s*+:)"
# The JSON parser refuses keys of over 50,000 bytes, and no option lifts that. Such a key is none of
# ours, so ``decode`` cuts a valid one short.
_IS_SHORT = "octet_length(payload) < 40000"
_KEY_CHAR = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})'
_LONG_KEY = rf'("{_KEY_CHAR}{{8000}}+){_KEY_CHAR}*+("\s*+:)'
_TRUNCATE_KEYS_SQL = f"""if({_IS_SHORT}, payload,
    regexp_replace(payload, r'(?s){_LONG_KEY}|({_QUOTED})', '$1$2$3'))"""
# Values have no such limit, so ``"key": 1`` becomes ``"":"key","": 1`` where whole names are needed.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NEXT_KEY = rf'\G((?:[^"]++|{_STRING}(?!\s*+:))*+)({_STRING})\s*+:'
_KEYS_AS_VALUES = f"""regexp_replace(payload, r'(?s){_NEXT_KEY}', '$1"":$2,"":')"""
_INTEGER_STRING_TOKEN = r"\A: *+[+-]?[0-9]++ *+\z"


def decode(
    messages: DataFrame,
    keys: Sequence[str] = MESSAGE_KEYS,
    unlabelled_class: int | None = 0,
) -> DataFrame:
    """Add the decoded ``keys`` of ``payload`` to a table or stream of messages; no row is lost.

    Ask only for the keys that are needed, since converting numbers is most of the cost. The added
    columns are:

    * ``is_record``;
    * ``tx_time``, ``v1`` .. ``v28`` and ``amount``: the key's number, else null;
    * ``mistyped``: those of these keys that hold something other than a number or null;
    * ``is_fraud``: that key's boolean, else null.

    If ``Class`` is among the keys, there are also:

    * ``class_number``: its number, else null, and ``class_type``: its JSON type or ``absent``;
    * ``tx_class``: its conversion to an integer, ``unlabelled_class`` if it is absent;
    * ``is_typed``: whether nothing is mistyped and the class is absent or converts.
    """
    return messages.select("*", expand_struct(_decode_expr(keys, unlabelled_class)))


def may_exceed(key: str, threshold: float) -> Column:
    """A test of the raw ``payload`` that every record passes whose ``key`` is above ``threshold``.

    Searching costs a fraction of parsing. A message is ruled out if it has no escape that could
    hide the key, and the key is only ever followed by a negative number or one of too few digits.
    """
    if not 10 <= threshold < math.inf:
        return lit(True)
    too_small = (
        rf"-|[0-9]{{1,{len(str(int(threshold))) - 1}}}+(?:\.[0-9]++)?+(?![0-9eE])"
    )
    payload = col("payload")
    return payload.rlike(rf'"{key}"\s*+:\s*+(?!{too_small})') | payload.contains("\\")


def record_fields() -> Column:
    """The top-level fields of a record's ``payload`` in order, repeats included.

    Each has a ``field_name`` and a ``value_type``: its JSON type, but ``non_finite`` for NaN and
    the infinities. Names are whole, however long.
    """

    def entries(text: str) -> str:
        return f"map_entries(from_json({_tokenize(text)}, 'map<string, string>', {STRICT_JSON}))"

    def field(name: str, value: str) -> str:
        return struct_of(
            {"field_name": f"substr({name}, 2)", "value_type": token_type(value)}
        )

    short = (
        f"transform({entries('payload')}, entry -> {field('entry.key', 'entry.value')})"
    )
    long = let(
        {
            "parts": f"{entries(_KEYS_AS_VALUES)}.value",
            "names": "filter(parts, (part, at) -> at % 2 = 0)",
        },
        f"transform(names, (name, at) -> {field('name', 'parts[2 * at + 1]')})",
    )
    return expr(f"if({_IS_SHORT}, {short}, {long})")


def _tokenize(text: str) -> str:
    return f"""regexp_replace({text}, r'(?s){_QUOTED}|{_UNQUOTED_VALUE}', '"$2:$1"')"""


# SQL for the ``payload`` of a record with every key and scalar as a token.
RECORD_TOKENS = _tokenize(_TRUNCATE_KEYS_SQL)


def token_number(token: str) -> str:
    return f"try_cast(substring_index({token}, ':', 1) AS DOUBLE)"


def token_type(token: str) -> str:
    return f"""CASE substr({token}, 1, 1)
        WHEN ':' THEN 'string' WHEN '{{' THEN 'object' WHEN '[' THEN 'array' WHEN 'n' THEN 'null'
        WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE {_number_type(token_number(token))} END"""


def _number_type(number: str) -> str:
    return f"CASE {number} * 0 = 0 WHEN true THEN 'number' WHEN false THEN 'non_finite' END"


def _decode_expr(keys: Sequence[str], unlabelled_class: int | None) -> str:
    """SQL for a struct of the columns that ``decode`` adds."""

    def columns(
        is_record: str,
        mistyped: str,
        flag: str,
        numbers: Sequence[str],
        class_token: str,
    ) -> str:
        fields = {"is_record": is_record, "mistyped": mistyped, FRAUD_FLAG: flag}
        for key, number in zip(keys, numbers):
            if key == "Class":
                fields |= _class_fields(
                    number, class_token, is_record, mistyped, unlabelled_class
                )
            else:
                fields[KEY_TO_COLUMN[key]] = number
        return struct_of(fields)

    values = f"array({', '.join(f'tokens.`:{key}`' for key in keys)})"
    offender = f"if(key != 'Class' AND token != 'null:' AND {token_number('token')} IS NULL, key, NULL)"
    offenders = f"zip_with(array({', '.join(map(repr, keys))}), {values}, (key, token) -> {offender})"
    from_tokens = let(
        {
            "tokens": _tokens_expr(keys),
            "numbers": f"transform({values}, token -> {token_number('token')})",
            "offenders": f"filter({offenders}, key -> key IS NOT NULL)",
        },
        columns(
            is_record="tokens IS NOT NULL",
            mistyped="offenders",
            flag=f"CASE tokens.`:{FRAUD_FLAG}` WHEN 'true:' THEN true WHEN 'false:' THEN false END",
            numbers=[f"numbers[{index}]" for index in range(len(keys))],
            class_token="tokens.`:Class`",
        ),
    )
    from_plain = columns(
        is_record="true",
        mistyped="array()",
        flag=f"plain.{FRAUD_FLAG}",
        numbers=[f"plain.{key}" for key in keys],
        class_token="CAST(NULL AS STRING)",
    )
    schema = ", ".join(
        [
            *(f"{key} double" for key in keys),
            f"{FRAUD_FLAG} boolean",
            "malformed string",
        ]
    )
    plain = f"from_json(payload, '{schema}', {STRICT_JSON})"
    return let({"plain": plain}, f"if({_IS_PLAIN}, {from_plain}, {from_tokens})")


def _tokens_expr(keys: Sequence[str]) -> str:
    """SQL for the tokens of the keys' values, or null if the payload is no record.

    The payload is parsed as the first of two list items. Its own keys all gain a colon, so it cannot
    forge the ``end`` that the second item must have, and any text after its object is noticed.
    """
    fields = ", ".join(
        f"`:{key}` string" for key in sorted({*keys, "Class", FRAUD_FLAG})
    )
    text = f"""concat('{{"items":[', {RECORD_TOKENS}, ',{{"end":""}}]}}')"""
    schema = f"items array<struct<{fields}, `end` string>>, malformed string"
    return let(
        {
            "list": f"if(is_valid_utf8(payload), from_json({text}, '{schema}', {STRICT_JSON}), NULL)"
        },
        """if(list.malformed IS NULL AND size(list.items) = 2 AND get(list.items, 1).`end` IS NOT NULL,
            get(list.items, 0), NULL)""",
    )


def _class_fields(
    number: str, token: str, is_record: str, mistyped: str, unlabelled: int | None
) -> dict[str, str]:
    absent = f"{is_record} AND {number} IS NULL AND {token} IS NULL"
    converted = f"""CASE WHEN {number} IS NOT NULL THEN try_cast({number} AS INT)
        WHEN {token} = 'true:' THEN 1 WHEN {token} = 'false:' THEN 0
        WHEN {token} RLIKE r'{_INTEGER_STRING_TOKEN}' THEN try_cast(substr({token}, 2) AS INT) END"""
    return {
        "class_number": number,
        "class_type": f"if({absent}, 'absent', coalesce({_number_type(number)}, {token_type(token)}))",
        "tx_class": f"if({absent}, {'NULL' if unlabelled is None else int(unlabelled)}, {converted})",
        "is_typed": f"size({mistyped}) = 0 AND ({absent} OR {converted} IS NOT NULL)",
    }
