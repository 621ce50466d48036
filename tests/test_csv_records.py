"""Tests for parsing CSV records across input splits, using synthetic files."""

import csv
import random

import pytest

from cardsift.jobs.exports import load_inferred
from cardsift.sources import csv_records
from cardsift.sources.csv_records import read_csv_records
from cardsift.sources.storage import Path


@pytest.fixture(autouse=True)
def small_splits_and_batches(spark):
    settings = {
        "spark.sql.files.maxPartitionBytes": "1000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def collect_records(spark, folder, **options):
    return sorted(
        row.record
        for row in read_csv_records(
            spark, Path(spark, str(folder)), **options
        ).rows.collect()
    )


@pytest.mark.parametrize("ending, splits_to_broadcast", [("\n", 1000), ("\r\n", 1)])
def test_preserves_quoted_newlines_across_splits(
    spark, work, tmp_path, monkeypatch, ending, splits_to_broadcast
):
    monkeypatch.setattr(csv_records, "SPLITS_TO_BROADCAST", splits_to_broadcast)
    rng = random.Random(ending)
    tokens = ['"', '","', ",", "\n", "\n\n", "\r\n", "é", "7,x,y\n"]
    rows = [
        (i, *("".join(rng.choices(tokens, k=rng.randint(1, 12))) for _ in "ab"))
        for i in range(300)
    ]
    rows[100] = (100, "8,looks like,a row\n" * 200, "\n" * 2500)
    with open(tmp_path / "notes.csv", "w", newline="") as file:
        csv.writer(file, lineterminator=ending).writerows(
            [("no", "first\nnote", "second"), *rows]
        )
    df = load_inferred(spark, str(tmp_path), work.output)
    assert (
        df.columns == ["no", "first\nnote", "second"]
        and sorted(map(tuple, df.collect())) == rows
    )


def test_mid_field_quote_does_not_start_quoted_field(spark, tmp_path):
    records = [
        f'{i},5" disk,"two\nlines"' if i % 7 else f'{i},"a"b",plain' for i in range(200)
    ]
    (tmp_path / "a+b [1].csv").write_text("\n\r\nno,item,note\n" + "\n\n".join(records))
    result = read_csv_records(spark, Path(spark, str(tmp_path)))
    assert result.headers == ["no,item,note"]
    assert sorted(result.rows.collect()) == sorted(
        ("a+b [1].csv", 0, record) for record in records
    )


def test_unclosed_quote_raises_only_in_multi_line_mode(spark, tmp_path):
    lines = ['0,"cut off', *(f"{i},fine" for i in range(1, 500))]
    (tmp_path / "cut.csv").write_text("\n".join(["no,note", *lines]))
    assert collect_records(spark, tmp_path, multi_line=False) == sorted(lines)
    with pytest.raises(ValueError, match="cut.csv ends within quotes"):
        collect_records(spark, tmp_path)


def test_record_exceeding_max_bytes_raises(spark, tmp_path):
    (tmp_path / "long.csv").write_text('no,note\n1,"' + "line\n" * 800 + '"\n')
    with pytest.raises(ValueError, match="long.csv exceeds 3000 bytes"):
        collect_records(spark, tmp_path, max_record_bytes=3000)


def test_header_beyond_first_split_raises_instead_of_dropping_rows(spark, tmp_path):
    (tmp_path / "late.csv").write_text("\n" * 1500 + "a,b\n1,2\n")
    with pytest.raises(
        ValueError, match="late.csv does not begin with a complete header"
    ):
        collect_records(spark, tmp_path)
