"""Tests for decoding and encoding, checked against Python's strict JSON parser. All payloads are synthetic."""

import json
import math
import random
import re
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cardsift.functions.encoding import encode_transaction, flag_as_fraud
from cardsift.functions.records import decode
from cardsift.operators.alerts import filter_large_amounts
from cardsift.operators.messages import (
    archive_rejects,
    profile_fields,
    label_conversions,
    rejected_messages,
)
from cardsift.schema import (
    TRANSACTION_KEY_COLUMNS,
    MESSAGE_KEYS,
    NUMERIC_KEYS,
    TRANSACTION_COLUMNS,
)
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    make_message_df,
    record,
    make_transaction_df,
)

EDGE_CASE_VALUES = r"""
    2000 2000.01 -2500 1e3 1E+400 -0 -0.0 0.1e-7 1.9 -1.9 2147483647.9 2147483648 -2147483648.5 3e10
    NaN Infinity -Infinity +Infinity INF +INF -INF nan -NaN 01 1. .5 +1 1e 0x10 1d - 1_0
    null true false True nul "2500" "NaN" "Infinity" "1" "+1" "-07" "1.0" "" ":" "1:" "null" "99999999999"
    "1" "\x" "\u12" '1' [] [1] [1,] ["1"] {} {"Amount":1} {"a":[{"b":null}]} {1:2} "١"
""".split()
EDGE_CASE_PAYLOADS = [
    *(
        f'{{"{key}": {value}}}'
        for key in ("Amount", "Class", "is_fraud", "other")
        for value in EDGE_CASE_VALUES
    ),
    *EDGE_CASE_VALUES,
    None,
    "",
    "  ",
    ' \t{"Amount": 2500}\r\n',
    '{"Class": " 1 "}',
    '{"Class": "\\t1"}',
    '{"Class": "1\\n"}',
    '{"Amount": 2500}\n',
    '{"Amount": 2500}\r\n',
    '{"Amount": 2500}\n\f',
    '{"amount": 2500, "Amount ": 1}',
    '{"\\u0041mount": 2500}',
    '{"Amount": 1, "Amount": 2500}',
    '{"Amount": "x", "Amount": 2500}',
    '{"Amount": 2500, "Amount": null}',
    '{"Class": 1, "Class": null}',
    '{"malformed": 1, "end": "", "items": [], ":Amount": 7, "Amount": 5}',
    '{"Amount": 2500',
    '{"Amount": 2500,}',
    '{"Amount": 2500} x',
    '{"Amount": 2500}}',
    '{"Amount": 2500}]',
    '{"Amount": 2500}{"Amount": 1}',
    '{"Amount": 2500},{"end":""}]}',
    '{"Amount": 2500},{"end":""}],"x":[{}',
    '{"Amount": 2500 /* note */}',
    '{"Amount": 2500, "note": "a\nb"}',
    '{"Amount": 2500, "note": "cut off',
    '{"Amount": 2500, "note": "ends in \\\\"}',
    '{"Amount": 2500, "note": "}"',
    "{Amount: 2500}",
    "{NaN: 1}",
    '[{"Amount": 2500}]',
    '﻿{"Amount": 2500}',
    '{"Amount": 2500}\x00',
    '{"Amount": 0.' + "3" * 2000 + "}",
    json.dumps({"note": 'say "ok" \\ 支払 💳 ' * 20_000, "Amount": 2500}),
    json.dumps({"Amount": 2500, "note": '"' * 100_000})[:-2],
    b'{"Amount": 2500, "note": "\xff"}',
    b'{"Amount": 2500, "note": "\xed\xa0\x80"}',
    record(V7=NAN, Amount=INF, Class=1.0),
    record(V3="x", V9=None, Time=..., Class=...),
]


def parse(payload) -> dict | None:
    try:
        text = payload.decode() if isinstance(payload, bytes) else payload
        parsed = json.loads(text, parse_int=float)
    except (TypeError, ValueError):
        return None
    return parsed if isinstance(parsed, dict) else None


def parse_class_label(fields: dict) -> int | None:
    value = fields.get("Class", 0.0)
    if isinstance(value, str) and re.fullmatch(r" *[+-]?[0-9]+ *", value):
        value = float(value)
    if not isinstance(value, float | bool) or not math.isfinite(value):
        return None
    return int(value) if -(2**31) <= int(value) < 2**31 else None


def build_expected_row(payload) -> tuple:
    fields = parse(payload)
    if fields is None:
        return False, False, [], None, None, *[None] * len(MESSAGE_KEYS)
    mistyped_keys = [
        key for key in NUMERIC_KEYS if not isinstance(fields.get(key), float | None)
    ]
    numeric_values = [
        fields[key] if isinstance(fields.get(key), float) else None
        for key in MESSAGE_KEYS
    ]
    is_fraud = fields["is_fraud"] if isinstance(fields.get("is_fraud"), bool) else None
    label = parse_class_label(fields)
    return (
        True,
        not mistyped_keys and label is not None,
        mistyped_keys,
        is_fraud,
        label,
        *numeric_values,
    )


def assert_decodes_like_python(spark, payloads):
    columns = [
        "offset_no",
        "is_record",
        "is_typed",
        "mistyped",
        "is_fraud",
        "tx_class",
        *TRANSACTION_KEY_COLUMNS,
        "class_number",
    ]
    for offset, *row in (
        decode(make_message_df(spark, payloads)).select(*columns).collect()
    ):
        try:
            assert_same_rows([row], [build_expected_row(payloads[offset])])
        except AssertionError as error:
            raise AssertionError(f"{payloads[offset]!r:.200}: {error}") from None


def test_decode_matches_python_on_edge_case_payloads(spark):
    assert_decodes_like_python(spark, EDGE_CASE_PAYLOADS)


def test_decode_matches_python_on_fuzzed_payloads(spark):
    rng = random.Random(7)
    seed_payloads = [
        '{"Time": 1.5e2, "Amount": -12.5, "Class": 1}',
        '{"V1": NaN, "n": {"a": [1, "x\\"y"], "b": null}, "Class": "1", "is_fraud": true}',
    ]
    payloads = []
    for _ in range(20_000):
        chars = list(rng.choice(seed_payloads))
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(chars))
            chars[index : index + rng.randint(0, 2)] = rng.choice(
                ["", *'{}[]",:\\ -+.e01nN\n', '"Amount":', "NaN"]
            )
        payloads.append("".join(chars))
    assert sum(parse(payload) is not None for payload in payloads) > 1000
    assert_decodes_like_python(spark, payloads)


json_values = st.recursive(
    st.none() | st.booleans() | st.floats() | st.integers() | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(), children, max_size=3),
    max_leaves=5,
)
json_objects = st.dictionaries(
    st.sampled_from(["Time", "V1", "Amount", "Class", "is_fraud"]) | st.text(),
    json_values,
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(json_objects, min_size=10, max_size=30), st.booleans())
def test_decode_matches_python_on_generated_objects(spark, objects, ascii_only):
    assert_decodes_like_python(
        spark, [json.dumps(fields, ensure_ascii=ascii_only) for fields in objects]
    )


def test_decoding_subset_of_keys_matches_full_decode(spark):
    messages_df = make_message_df(spark, EDGE_CASE_PAYLOADS)
    columns = ["offset_no", "is_record", "amount", "is_fraud"]
    assert_same_rows(
        decode(messages_df, ["Amount"]).select(columns).collect(),
        decode(messages_df).select(columns).collect(),
    )


@pytest.mark.parametrize("threshold", [-5, 0, 9.5, 10, 999.5, 1000, 2000, 1e20, INF])
def test_amount_prefilter_has_no_false_negatives(spark, threshold):
    amounts = "-1 0 9.9 10 10.5 99 999.9 999.99999999999999999 1000.1 2000.5 3e3 0.3E+4 25000e-1 1e21 Infinity".split()
    templates = [
        '{{"Amount":{}}}',
        '{{"Amount" \n:\t{} }}',
        '{{"Amount": 1, "a": {{"Amount": 1}}, "Amount": {}, "b": 1}}',
    ]
    payloads = [
        *EDGE_CASE_PAYLOADS,
        *(template.format(amount) for template in templates for amount in amounts),
    ]
    parsed_amounts = [(parse(payload) or {}).get("Amount") for payload in payloads]
    expected = {
        offset
        for offset, value in enumerate(parsed_amounts)
        if isinstance(value, float) and value > threshold
    }
    assert {
        row.offset_no
        for row in filter_large_amounts(
            make_message_df(spark, payloads), threshold
        ).collect()
    } == expected


def test_missing_label_can_decode_to_null(spark):
    decoded_df = decode(
        make_message_df(spark, ["{}", '{"Class": null}']), unlabelled_class=None
    )
    assert [
        (row.is_typed, row.tx_class) for row in decoded_df.sort("offset_no").collect()
    ] == [(True, None), (False, None)]


def test_doubles_round_trip_exactly(spark):
    rng = random.Random(3)
    doubles = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(3000)]
    doubles += [
        NAN,
        INF,
        -INF,
        None,
        5e-324,
        2e23,
        1e-4,
        1e7,
        1.7976931348623157e308,
        0.1,
    ] * 3
    rows = [
        dict(zip(TRANSACTION_KEY_COLUMNS, doubles[i : i + 30]), tx_class=i - 1)
        for i in range(0, len(doubles), 30)
    ]
    messages_df = make_transaction_df(spark, rows).select(
        encode_transaction().alias("payload")
    )
    decoded_rows = decode(messages_df).select("payload", *TRANSACTION_COLUMNS).collect()
    assert sorted(repr(tuple(row[1:])) for row in decoded_rows) == sorted(
        repr(tuple(row.values())) for row in rows
    )
    assert all(
        list(json.loads(row.payload)) == list(MESSAGE_KEYS) for row in decoded_rows
    )


def test_flag_as_fraud_preserves_keys_and_overrides_existing_flag(spark):
    payloads = ['{"a": {"b": "} "}} \n', '{"is_fraud": false}']
    flagged_rows = (
        make_message_df(spark, payloads)
        .sort("offset_no")
        .select(flag_as_fraud(col("payload")))
        .collect()
    )
    assert [json.loads(text) for (text,) in flagged_rows] == [
        {"a": {"b": "} "}, "is_fraud": True},
        {"is_fraud": True},
    ]


def test_rejection_reasons_are_reported_per_job(spark):
    payloads = [
        record(),
        None,
        record(Amount="1", V2=NAN),
        record(Time="noon", Class=None),
        record(Class="1.0"),
    ]
    rejected_df = rejected_messages(make_message_df(spark, payloads)).select(
        "offset_no", "job_name", "reason", "field_name"
    )
    assert_same_rows(
        rejected_df.collect(),
        [
            *((1, job, "not_a_record", None) for job in ("rule", "model", "archive")),
            (2, "rule", "bad_field", "Amount"),
            (2, "model", "bad_field", "V2"),
            (2, "archive", "bad_field", "Amount"),
            (3, "archive", "bad_field", "Time"),
            (4, "archive", "bad_field", "Class"),
        ],
    )


def test_archive_rejects_exactly_the_invalid_messages(spark):
    payloads = [
        *EDGE_CASE_PAYLOADS,
        *(f'{{"V9":\n {value}}}' for value in EDGE_CASE_VALUES),
    ]
    rejected_rows = archive_rejects(decode(make_message_df(spark, payloads))).collect()
    assert {row.offset_no for row in rejected_rows} == {
        offset
        for offset, payload in enumerate(payloads)
        if not build_expected_row(payload)[1]
    }


def test_field_profile_counts_match_python(spark):
    type_names = {
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "object",
        type(None): "null",
        type(...): "absent",
    }
    payloads = [
        *EDGE_CASE_PAYLOADS,
        record(),
        record(),
        record()[:-1] + ', "Class": 1, "": 1}',
    ]
    expected = {}
    for fields in (
        parse(payload) for payload in payloads if parse(payload) is not None
    ):
        for key, value in {**dict.fromkeys(MESSAGE_KEYS, ...), **fields}.items():
            value_type = type_names.get(type(value)) or (
                "number" if math.isfinite(value) else "non_finite"
            )
            expected[key, value_type] = expected.get((key, value_type), 0) + 1
    profile_rows = profile_fields(make_message_df(spark, payloads)).collect()
    assert {
        (row.field_name, row.value_type): row.message_count for row in profile_rows
    } == expected


def test_label_conversions_are_counted_by_input_type(spark):
    labels = [..., ..., None, True, "1", 1, 1.9, 3e10, NAN, [1]]
    audit_df = label_conversions(
        make_message_df(spark, [record(Class=label) for label in labels] + ["broken"])
    )
    assert_same_rows(
        audit_df.collect(),
        [
            ("absent", 0, 2, 0.2),
            *(
                (label_type, 1, 1, 0.1)
                for label_type in ("boolean", "string", "whole", "fraction")
            ),
            *(
                (label_type, None, 1, 0.1)
                for label_type in ("null", "whole", "non_finite", "nested")
            ),
        ],
    )


def test_amount_is_decoded_despite_oversized_or_deeply_nested_fields(spark):
    # Synthetic adversarial messages.
    valid_fields = [
        f'"{"k" * 60_000}": 1',
        f'"{"日" * 30_000}": {{"{"k" * 60_000}": []}}',
        f'"deep": {"[" * 5000}{"]" * 5000}',
    ]
    valid_fields += [
        '"deep": ' + '{"a":' * 3000 + "null" + "}" * 3000,
        f'"long": {"1" * 5000}',
    ]
    malformed_fields = [
        f'"{"k" * 60_000}\\q": 1',
        f'"deep": {"[" * 5000}{"]" * 4999}}}',
    ]
    payloads = [
        f'{{{field}, "Amount": 5000}}' for field in valid_fields + malformed_fields
    ]
    rows = (
        decode(make_message_df(spark, payloads))
        .sort("offset_no")
        .select("is_typed", "amount")
        .collect()
    )
    assert [(bool(is_typed), amount) for is_typed, amount in rows] == [
        (True, 5000.0)
    ] * len(valid_fields) + [(False, None)] * len(malformed_fields)


def test_field_profile_does_not_truncate_long_keys(spark):
    # Synthetic adversarial messages.
    long_key = "k" * 10_000
    multibyte_key = "日" * 60_000
    extra_fields = {
        "note": '": {\\' * 10_000,
        "list": ["a", {multibyte_key: "b"}],
        "inner": {"c": ":"},
        "": None,
    }
    messages = [
        {long_key: 1},
        {long_key: 2, **extra_fields},
        {f"{multibyte_key}a": True, f"{multibyte_key}b": NAN},
    ]
    payloads = [json.dumps(message, separators=(" , ", " : ")) for message in messages]
    profile_rows = (
        profile_fields(make_message_df(spark, payloads))
        .filter("NOT in_schema")
        .collect()
    )
    assert {
        (row.field_name, row.value_type): row.message_count for row in profile_rows
    } == {
        (long_key, "number"): 2,
        ("note", "string"): 1,
        ("list", "array"): 1,
        ("inner", "object"): 1,
        ("", "null"): 1,
        (f"{multibyte_key}a", "boolean"): 1,
        (f"{multibyte_key}b", "non_finite"): 1,
    }
