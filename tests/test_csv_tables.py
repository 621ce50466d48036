"""Tests for loading and publishing CSV files with arbitrary schemas, using synthetic files."""

import csv
import json
import random
from decimal import Decimal

import pytest

from cardsift.jobs.exports import load_inferred
from cardsift.jobs.publish import PublishReport, publish_export
from tests.support import INF, NAN, assert_same_rows


def test_types_widen_across_files_with_different_headers(spark, work, tmp_path):
    (tmp_path / "a [1].csv").write_bytes(
        '﻿"Ref",n,fee,till\r\n"x,""y""\nz",+1,2,007\r\n é ,,3,1\r\n'.encode()
    )
    (tmp_path / "b.csv").write_text(
        "till,fee,n,Ref\n1d,NaN,-2,\\\nshort,1\n\n1,2,too,long,3\n"
    )
    (tmp_path / "c%20.csv").write_text(
        f"fee,big,huge,none,FEE\n-Infinity,{10**30},{10**40},,1\n"
    )
    (tmp_path / "d.csv").write_text("")
    for _ in range(2):
        load_inferred(spark, str(tmp_path), work.output)
    df = spark.read.parquet(f"{work.output}/rows")
    assert [
        (field.name, field.dataType.simpleString(), field.metadata["inferred_type"])
        for field in df.schema
    ] == [
        ("Ref", "string", "string"),
        ("n", "bigint", "integer"),
        ("fee", "double", "double"),
        ("till", "string", "string"),
        ("big", "decimal(38,0)", "integer"),
        ("huge", "string", "integer"),
        ("none", "string", "string"),
        ("FEE.1", "bigint", "integer"),
    ]
    assert_same_rows(
        df.collect(),
        [
            ('x,"y"\nz', 1, 2.0, "007", None, None, None, None),
            (" é ", None, 3.0, "1", None, None, None, None),
            ("\\", -2, NAN, "1d", None, None, None, None),
            (None, None, -INF, None, Decimal(10**30), str(10**40), None, 1),
        ],
    )
    bad_lines = (
        spark.read.parquet(f"{work.output}/bad_lines")
        .filter("file_name = 'b.csv'")
        .collect()
    )
    assert sorted(row.line.strip() for row in bad_lines) == [
        "1,2,too,long,3",
        "short,1",
    ]


@pytest.mark.parametrize("multi_line", [True, False])
def test_schema_inference_includes_last_row_of_large_file(
    spark, work, tmp_path, multi_line
):
    (tmp_path / "long.csv").write_text("a,b,c\n" + "1,2,3\n" * 30_000 + "1,2.5,x\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        df = load_inferred(spark, str(tmp_path / "long.csv"), work.output, multi_line)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert (
        df.dtypes == [("a", "bigint"), ("b", "double"), ("c", "string")]
        and df.count() == 30_001
    )
    assert len(df.inputFiles()) > 1


def test_load_and_publish_preserve_arbitrary_text(spark, work, tmp_path):
    rng = random.Random(1)
    tokens = [
        '"',
        ",",
        "\n",
        "\r\n",
        " ",
        "\\",
        "é",
        "😀",
        "#",
        "[",
        "]",
        "a",
        "\t",
        "null",
    ]
    rows = [(i, "".join(rng.choices(tokens, k=rng.randint(1, 6)))) for i in range(2000)]
    with open(tmp_path / "notes.csv", "w", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows([("no", 'pos."note"'), *rows])
    assert (
        sorted(map(tuple, load_inferred(spark, str(tmp_path), work.output).collect()))
        == rows
    )
    publish_export(
        spark, str(tmp_path), work.transactions, PublishReport(work.location("report"))
    )
    messages = [
        json.loads(row.payload) for row in work.transactions.read(spark).collect()
    ]
    assert (
        sorted((message["no"], message['pos."note"']) for message in messages) == rows
    )


def test_each_row_is_published_with_its_source_file_columns(spark, work, tmp_path):
    (tmp_path / "a.csv").write_text(
        f"Row,Amount,Till\n+007,.5,1\n-0{10**40},7.,\n+007,.5,1\noops\n"
    )
    (tmp_path / "b.csv").write_text("Till,Amount\nweb,Infinity\n2,\n")
    report = PublishReport(work.output)
    publish_export(spark, str(tmp_path), work.transactions, report)
    assert sorted(row.payload for row in work.transactions.read(spark).collect()) == [
        f'{{"Row": -{10**40}, "Amount": 7.0, "Till": NaN}}',
        *['{"Row": 7, "Amount": 0.5, "Till": "1"}'] * 2,
        '{"Till": "2", "Amount": NaN}',
        '{"Till": "web", "Amount": Infinity}',
    ]
    assert report.unpublished_lines(spark).collect() == [
        ("a.csv", "field_count", "oops")
    ]


def test_rejects_cr_only_line_endings(spark, work, tmp_path):
    (tmp_path / "old.csv").write_bytes(b"a,b\r1,2\r")
    with pytest.raises(ValueError, match="LF or CRLF"):
        load_inferred(spark, str(tmp_path), work.output)


@pytest.mark.parametrize("name", ["absent", ""])
def test_missing_export_raises_and_publishes_nothing(spark, work, tmp_path, name):
    with pytest.raises(FileNotFoundError, match="no CSV"):
        publish_export(
            spark, str(tmp_path / name), work.transactions, PublishReport(work.output)
        )
    with pytest.raises(FileNotFoundError, match="no topic"):
        work.transactions.read(spark)
