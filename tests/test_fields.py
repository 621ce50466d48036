"""Tests that compare field lookups in arbitrary JSON records with Python's parser, using synthetic messages."""

import json
import math
import random

import pytest

from cardsift.functions.fields import Field, parse_records
from cardsift.plans import custom
from tests.support import assert_same_rows, make_message_df

ABSENT = object()
KEYS = ["a", "A", "a.b", "it's \\ `odd`?", "é", ""]
SCALARS = [
    "1",
    "-0.25",
    "1e999",
    "12345678901234567890",
    "NaN",
    "-Infinity",
    "true",
    "null",
    '"2"',
    r'"é:{"',
]
JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def parse_record(payload):
    try:
        value = json.loads(payload or "", parse_int=float)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def get_at_path(value, *path):
    for key in path:
        children = (
            dict(enumerate(value))
            if isinstance(value, list)
            else value if isinstance(value, dict) else {}
        )
        value = children.get(key, ABSENT)
    return value


def typed(value, expected_type):
    return value if isinstance(value, expected_type) and value == value else None


def test_field_lookups_match_python_json_parser(spark):
    rng = random.Random(1)

    def make_json(depth):
        draw = rng.random() if depth else 0
        if draw < 0.35 and depth < 3:
            return (
                "{"
                + ", ".join(
                    f"{json.dumps(rng.choice(KEYS))}: {make_json(depth + 1)}"
                    for _ in range(3)
                )
                + "}"
            )
        return (
            f"[{make_json(depth + 1)}, {make_json(depth + 1)}]"
            if draw < 0.5 and depth < 3
            else rng.choice(SCALARS)
        )

    payloads = [f" {make_json(0)}\n" for _ in range(3000)]
    paths = [
        *((key,) for key in KEYS),
        ("a", "A"),
        ("a.b", 1),
        ("a", 0, "é"),
        ("a", "a", "a"),
        ("a", 2),
        (0,),
    ]
    lookups = [
        getattr(Field(*path), attr)
        for path in paths
        for attr in ("json_type", "number", "text", "boolean")
    ]
    records_df = parse_records(
        make_message_df(spark, [*payloads, None, "[]", '{"a": 1} x', b'{"a": "\xff"}'])
    )
    rows = records_df.select(
        "offset_no", records_df.record.isNull(), *lookups
    ).collect()
    assert len(rows) == len(payloads) and {row[1] for row in rows} == {True, False}
    for offset, _, *actual in rows:
        values = [get_at_path(parse_record(payloads[offset]), *path) for path in paths]
        expected = [
            (
                JSON_TYPES.get(type(v), "absent"),
                *(typed(v, t) for t in (float, str, bool)),
            )
            for v in values
        ]
        assert actual == [
            result for path_results in expected for result in path_results
        ], payloads[offset]


def test_values_unsupported_by_variant_do_not_affect_other_fields(spark):
    unsupported = [
        "NaN",
        "[" * 5000 + "]" * 5000,
        '{"x": 1, "x": 2}',
        json.dumps({"k" * 60_000: 1}),
    ]
    messages_df = make_message_df(
        spark,
        [
            f'{{"other": {value}, "device": {{"tags": [0, 7]}}}}'
            for value in unsupported
        ],
    )
    assert parse_records(messages_df).select(
        Field("device", "tags", 1).number
    ).collect() == [(7.0,)] * len(unsupported)
    with pytest.raises(ValueError, match="negative"):
        Field("tags", -1)


def test_nested_field_alerts_match_python_reference(spark, tables):
    expected = []
    for *position, payload in tables.rows(
        "SELECT partition_no, offset_no, payload FROM tx_messages"
    ):
        if (record := parse_record(payload)) is not None:
            amount, device_amount, tag = (
                (
                    value
                    if isinstance(value := get_at_path(record, *path), float)
                    else math.nan
                )
                for path in (["Amount"], ["device", "Amount"], ["device", "tags", 1])
            )
            rules = {
                "device_amount": device_amount > 100 * amount,
                "device_tag": tag == 2,
                "cafe_note": "café" in (typed(record.get("note"), str) or ""),
                "null_terminal": get_at_path(record, "pos.id") is None,
                "large_without_channel": "channel" not in record and amount > 2000,
            }
            expected += [
                (*position, name, typed(get_at_path(record, "device", "os"), str))
                for name in rules
                if rules[name]
            ]
    assert len({row[2] for row in expected}) == 5
    assert_same_rows(
        custom.nested_field_alerts(spark, tables.folder).collect(), expected
    )
