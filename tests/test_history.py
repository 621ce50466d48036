"""Test reading and publishing CSV history files. The malformed lines are synthetic."""

import json
import math

import pytest
from pyspark.sql.functions import col

from cardsift.frames import create_local_df
from cardsift.functions.headers import header
from cardsift.functions.lines import CSV_HEADER, parse_csv_lines
from cardsift.functions.records import decode
from cardsift.jobs.publish import PublishReport, load_history, publish_history
from cardsift.operators.history import infer_column_types
from cardsift.plans import publishing
from cardsift.plans.shared_sql import CSV_ROWS_CTE
from cardsift.schema import MESSAGE_KEYS
from cardsift.sources.history import open_history
from cardsift.sources.lines import LINE_SCHEMA
from tests.support import INF, NAN, assert_same_rows


def line(amount: str = "1", label: str = "0") -> str:
    return ",".join(["0"] * 29 + [amount, label])


def make_lines_df(spark, lines):
    return create_local_df(
        spark,
        [("a.csv", line_no, text) for line_no, text in enumerate(lines, 2)],
        LINE_SCHEMA,
    )


def test_parses_status_and_value_of_edge_case_lines(spark):
    valid_amounts = {
        "-.5": -0.5,
        "7.": 7.0,
        "+1e+05": 1e5,
        '"1.0E-4"': 1e-4,
        "NaN": NAN,
        "-Infinity": -INF,
    }
    valid_amounts |= {"": None, '""': None}
    invalid_amounts = [
        " 1",
        "1 ",
        "inf",
        "nan",
        "+Infinity",
        "1d",
        "0x1",
        ".",
        "1e",
        "٣",
        '"2,450.00"',
        '""1""',
        '"1"x',
        "1\r",
    ]
    cases = [(line(text), "ok", value) for text, value in valid_amounts.items()]
    cases += [(line(text), "bad_number", None) for text in invalid_amounts]
    cases += [
        (line() + "\r", "ok", 1.0),
        (line(label='"1"') + "\r", "ok", 1.0),
        (line() + "\r\r", "bad_number", None),
        (line(label='"1,2'), "bad_number", None),
        (CSV_HEADER, "bad_number", None),
        ("," * 30, "ok", None),
        ("", "field_count", None),
        (line() + ",", "field_count", None),
        (line('"1'), "field_count", None),
        ("1," * 50_000, "field_count", None),
    ]
    parsed_df = parse_csv_lines(make_lines_df(spark, [text for text, *_ in cases]))
    assert_same_rows(parsed_df.select("line", "status", "amount").collect(), cases)


def test_single_non_numeric_value_infers_string_column(spark):
    lines = [
        line("1", ""),
        line('"2.5"', ""),
        line("1" * 40, '""'),
        "short",
        "x" + line(label=""),
    ]
    types = {
        row.column_name: tuple(row[2:])
        for row in infer_column_types(make_lines_df(spark, lines)).collect()
    }
    assert types["Time"] == (0, 3, 0, 1, "string")
    assert types["V1"] == (0, 4, 0, 0, "integer")
    assert types["Amount"] == (0, 3, 1, 0, "double")
    assert types["Class"] == (4, 0, 0, 0, "string")


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    line_counts = {"a b+.csv": 900, "deeper/b.csv": 3}
    (tmp_path / "deeper").mkdir()
    for name, count in line_counts.items():
        body = [
            line(str(line_no)) if line_no % 50 else ""
            for line_no in range(2, count + 2)
        ]
        (tmp_path / name).write_text("\r\n".join(["﻿" + CSV_HEADER, *body]))
    original_split_size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines_df = open_history(spark, str(tmp_path)).lines
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", original_split_size)
    # The split size has changed between the two passes, as it may when executors are lost.
    assert lines_df.rdd.getNumPartitions() > 10
    rows = parse_csv_lines(lines_df).select("file_name", "line_no", "amount").collect()
    expected = [
        (name, n, float(n) if n % 50 else None)
        for name, count in line_counts.items()
        for n in range(2, count + 2)
    ]
    assert_same_rows(rows, expected)


def test_uses_first_readable_location(spark, tmp_path):
    (tmp_path / "empty").mkdir()
    (tmp_path / "other.csv").write_text("Class,Amount\n0,1\n")
    for name in ("good.csv", "later.csv"):
        (tmp_path / name).write_text(f"{CSV_HEADER}\n{line()}\n")
    locations = [
        str(tmp_path / name)
        for name in ("missing", "empty", "other.csv", "good.csv", "later.csv")
    ]
    history = open_history(spark, locations)
    assert history.location == locations[3]
    assert [row.file_name for row in history.lines.collect()] == ["good.csv"]
    reasons = [history.passed_over[location] for location in locations[:3]]
    assert (
        "no CSV history" in reasons[0]
        and "no lines" in reasons[1]
        and "header" in reasons[2]
    )
    with pytest.raises(
        FileNotFoundError, match="no history can be read.*missing.*empty"
    ):
        open_history(spark, locations[:2])


def test_skips_unreachable_object_store(spark, csv_file, monkeypatch):
    # Use a fake endpoint and a nonexistent FileSystem class.
    monkeypatch.setenv("AWS_ENDPOINT_URL", "http://store.invalid")
    spark.conf.set("fs.s3a.impl", "no.such.FileSystem")
    try:
        history = open_history(spark, ["s3a://bucket/history.csv", csv_file])
    finally:
        spark.conf.unset("fs.s3a.impl")
    assert (
        history.location == csv_file
        and "no.such.FileSystem" in history.passed_over["s3a://bucket/history.csv"]
    )
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    assert (
        hadoop_conf.get("fs.s3a.endpoint"),
        hadoop_conf.get("fs.s3a.path.style.access"),
    ) == ("http://store.invalid", "true")


@pytest.fixture
def csv_file(tmp_path) -> str:
    path = tmp_path / "history.csv"
    path.write_text(
        "\n".join([CSV_HEADER, line("", "1"), "oops", line("2500"), line("2500")])
        + "\n"
    )
    return str(path)


def test_publish_sends_valid_lines_and_reports_invalid_lines(spark, work, csv_file):
    report = PublishReport(work.output)
    assert publish_history(spark, csv_file, work.transactions, report) == {
        "published": 3,
        "unpublished": 1,
    }
    payloads = dict(
        work.transactions.read(spark)
        .select(header("line_no", "int"), "payload")
        .collect()
    )
    assert sorted(payloads) == [2, 4, 5] and payloads[4] == payloads[5]
    assert payloads[2].endswith('"Amount": NaN, "Class": 1.0}')
    assert report.unpublished_lines(spark).collect() == [
        ("history.csv", 3, "field_count", "oops")
    ]


def test_publish_returns_counts_for_all_valid_and_header_only_files(
    spark, work, tmp_path
):
    for lines, expected_counts in [([line()], (1, 0)), ([], (0, 0))]:
        (tmp_path / "history.csv").write_text("\n".join([CSV_HEADER, *lines]))
        result = publish_history(
            spark,
            str(tmp_path / "history.csv"),
            work.transactions,
            PublishReport(work.output),
        )
        assert tuple(result.values()) == expected_counts


def test_missing_history_publishes_nothing(spark, work):
    with pytest.raises(FileNotFoundError):
        publish_history(
            spark,
            work.location("absent.csv"),
            work.transactions,
            PublishReport(work.output),
        )
    with pytest.raises(FileNotFoundError, match="no topic"):
        work.transactions.read(spark)


def test_failed_delivery_is_reported_and_fails_job(spark, work, csv_file):
    class FailingTopic:
        name = "transactions"

        def publish(self, messages, batch=None):
            raise ConnectionError("no broker answers")

    report = PublishReport(work.output)
    with pytest.raises(ConnectionError):
        publish_history(spark, csv_file, FailingTopic(), report)
    failures = (
        report.failed_deliveries(spark)
        .read()
        .select("topic_name", "error_text")
        .collect()
    )
    assert failures == [("transactions", "no broker answers")]


def test_load_preserves_raw_text_of_malformed_lines(spark, work, csv_file):
    history_df = load_history(spark, csv_file, work.output)
    assert history_df.filter(col("status") != "ok").select(
        "line_no", "bad_line"
    ).collect() == [(3, "oops")]
    assert history_df.filter(col("status") == "ok").count() == 3


def test_published_messages_match_valid_lines(spark, tables):
    messages_df = publishing.publish_history_job(spark, tables.folder)
    valid_rows = tables.rows(
        f"WITH {CSV_ROWS_CTE} SELECT * EXCLUDE (status) FROM csv_rows WHERE status = 'ok'"
    )
    expected = [
        tuple(math.nan if value is None else value for value in row)
        for row in valid_rows
    ]
    rows = messages_df.collect()
    assert all(list(json.loads(row.payload)) == list(MESSAGE_KEYS) for row in rows)
    assert_same_rows(
        [
            (row.file_name, row.line_no, *json.loads(row.payload).values())
            for row in rows
        ],
        expected,
    )
    assert_same_rows(
        [row[:2] + row[3:] for row in rows], [(*row[:3], *row[-2:]) for row in expected]
    )
    assert (
        decode(messages_df.select("payload"), ["Time"])
        .filter("NOT is_record")
        .isEmpty()
    )


def test_numbers_lines_and_validates_headers_in_one_scan(spark, tmp_path):
    def get_bytes_read():
        statistics = (
            spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
        )
        return statistics.get("file").getLong("bytesRead")

    quoted_header = ",".join(f'"{name.lower()}"' for name in CSV_HEADER.split(","))
    body = (",".join(["1.5"] * 31) + "\n") * 5000
    (tmp_path / "a.csv").write_text(f"{CSV_HEADER}\n{body}")
    (tmp_path / "b.csv").write_text(f"\ufeff{quoted_header}\r\n{body}")
    spark.read.text(str(tmp_path)).count()
    bytes_before = get_bytes_read()
    history = open_history(spark, str(tmp_path))
    assert 2 * len(body) <= get_bytes_read() - bytes_before < 3 * len(body)
    assert history.lines.count() == 10_000

    (tmp_path / "c.csv").write_text(f"{body}{CSV_HEADER}\n")
    with pytest.raises(FileNotFoundError, match="c.csv does not start with the header"):
        open_history(spark, str(tmp_path))
