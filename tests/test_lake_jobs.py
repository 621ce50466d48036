"""Test maintenance jobs on small synthetic lakes: reruns, hourly partition ranges and verification."""

from pathlib import Path

import pytest
from pyspark.sql.functions import collect_set

from cardsift.jobs import lake as jobs
from cardsift.jobs import train
from cardsift.operators import transactions
from cardsift.plans import lake as plans
from cardsift.schema import FEATURE_COLUMNS, TRANSACTION_COLUMNS
from cardsift.sources.folders import ConcurrentModificationError
from cardsift.sources.lake import Hours, read_lake, read_lake_merged_schema
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    make_message_df,
    record,
    make_transaction_df,
    inject_move_failure,
    make_stump,
)

EARLY = "2025-03-07--00"
LATE = "2025-03-07--23"
NEXT_DAY = "2025-03-08--05"
ROWS = [
    *[{"ingest_hour": EARLY, "v1": 2.0, "tx_time": None}] * 3,
    {"ingest_hour": LATE, "v1": 2.0, "tx_time": None, "tx_class": 1},
    {"ingest_hour": LATE, "v2": NAN, "amount": INF, "tx_class": -1},
    {"ingest_hour": NEXT_DAY, "v2": NAN, "amount": INF, "tx_class": 2},
    {"ingest_hour": NEXT_DAY, "v1": 3.0},
]


def write_lake(spark, location: str, rows: list[dict], *extra_columns: str) -> str:
    df = (
        make_transaction_df(spark, rows)
        .drop("row_id", "file_name")
        .selectExpr("*", *extra_columns)
    )
    df.write.mode("append").partitionBy("ingest_hour").parquet(location)
    return location


def content(spark, location: str) -> list:
    """Return the rows visible to a plain Parquet reader."""
    df = spark.read.parquet(location)
    assert "run" not in df.columns
    return df.select("ingest_hour", *TRANSACTION_COLUMNS).collect()


def files(location: str) -> set[Path]:
    return set(Path(location.removeprefix("file:")).glob("ingest_hour=*/*.parquet"))


@pytest.fixture
def lake(spark, work) -> str:
    return write_lake(spark, work.location("lake"), ROWS)


def test_copy_rerun_rewrites_only_changed_partitions(spark, work, lake):
    copy_path = jobs.copy_lake(spark, lake, work.output)
    files_before = files(copy_path)
    jobs.copy_lake(spark, lake, work.output)
    assert copy_path.endswith("/raw/transactions") and files(copy_path) == files_before
    write_lake(spark, lake, [{"ingest_hour": LATE}])
    jobs.copy_lake(spark, lake, work.output, Hours.of_day("2025-03-07"))
    assert {file.parent.name for file in files_before ^ files(copy_path)} == {
        f"ingest_hour={LATE}"
    }
    assert_same_rows(content(spark, copy_path), content(spark, lake))


def test_copy_that_differs_from_source_is_not_committed(spark, work, lake, monkeypatch):
    replace_hours = jobs.replace_hours
    monkeypatch.setattr(
        jobs,
        "replace_hours",
        lambda df, *args, **kwargs: replace_hours(df.fillna(0.0), *args, **kwargs),
    )
    with pytest.raises(RuntimeError, match="differ"):
        jobs.copy_lake(spark, lake, work.output)
    assert not files(f"{work.output}/raw/transactions")


@pytest.mark.parametrize("move", [2, 3])
def test_failure_between_partition_moves_leaves_no_duplicates_and_rerun_recovers(
    spark, work, lake, monkeypatch, move
):
    jobs.compact_lake(spark, lake, work.output)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        inject_move_failure(patch, move)
        jobs.compact_lake(spark, lake, work.output)
    assert len(content(spark, work.output)) in (len(ROWS), len(ROWS) - 3)
    jobs.compact_lake(spark, lake, work.output)
    assert_same_rows(content(spark, work.output), content(spark, lake))


def test_label_correction_rewrites_only_affected_partitions_even_after_failure(
    spark, work, lake, monkeypatch
):
    labels = [{"v1": 2.0, "tx_time": None, "tx_class": label} for label in (0, 1)] + [
        {"v1": 3.0, "tx_class": 2},
        {"v1": 8.0},
    ]
    make_transaction_df(spark, labels).write.parquet(work.output)
    files_before = files(lake)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        inject_move_failure(patch, 2)
        jobs.correct_labels(spark, lake, work.output)
    assert [jobs.correct_labels(spark, lake, work.output) for _ in range(2)] == [
        {EARLY: 3},
        {},
    ]
    assert {file.parent.name for file in files_before ^ files(lake)} == {
        f"ingest_hour={EARLY}"
    }
    assert len(content(spark, lake)) == len(ROWS)
    assert (
        read_lake(spark, lake)
        .filter("previous_class = 0")
        .select("ingest_hour", "tx_class")
        .collect()
        == [(EARLY, 1)] * 3
    )


def test_compaction_preserves_rows_and_splits_large_partition(spark, work, lake):
    write_lake(spark, lake, [{"ingest_hour": EARLY}] * 400)
    for _ in range(2):
        jobs.compact_lake(spark, lake, work.output, rows_per_file=100)
    assert_same_rows(content(spark, work.output), content(spark, lake))
    compacted_df = read_lake(spark, work.output, name_files=True)
    files_by_hour = dict(
        compacted_df.groupBy("ingest_hour").agg(collect_set("file_name")).collect()
    )
    assert (
        1 < len(files_by_hour[EARLY]) <= 5
        and len(files_by_hour[LATE]) == len(files_by_hour[NEXT_DAY]) == 1
    )
    assert all(
        name.startswith("tx") and name.endswith(".parquet")
        for names in files_by_hour.values()
        for name in names
    )


def test_maintenance_preserves_values_across_partitions_with_different_schemas(
    spark, work
):
    lake, deduplicated_path, compacted_path = map(
        work.location, ("lake", "distinct", "compacted")
    )
    write_lake(spark, lake, [{"v1": 1.0}], "'b' AS `pos.id`", "7 AS row")
    write_lake(spark, lake, [{"v1": 1.0}], "'a' AS `pos.id`", "9 AS row")
    write_lake(spark, lake, [{"v1": 1.0}])
    write_lake(
        spark,
        lake,
        [{"ingest_hour": LATE, "v1": v1} for v1 in (1.0, NAN)],
        "map('k', v1) AS hash",
    )
    make_transaction_df(spark, [{"v1": NAN, "tx_class": 1}]).write.parquet(
        work.location("labels")
    )
    for _ in range(2):
        jobs.deduplicate_lake(spark, lake, deduplicated_path)
        assert jobs.correct_labels(
            spark, deduplicated_path, work.location("labels")
        ) == {LATE: 1}
        jobs.compact_lake(spark, deduplicated_path, compacted_path)
        copy_df = read_lake_merged_schema(
            spark, jobs.copy_lake(spark, compacted_path, work.output)
        )
    assert (
        dict(copy_df.dtypes).items()
        >= {"pos.id": "string", "row": "int", "hash": "map<string,double>"}.items()
    )
    assert_same_rows(
        copy_df.select(
            "ingest_hour",
            "tx_class",
            "previous_class",
            "copy_count",
            "`pos.id`",
            "row",
            "hash.k",
        ).collect(),
        [(EARLY, 0, None, 4, "a", 9, None), (LATE, 1, 0, 1, None, None, NAN)],
    )


def test_compaction_widens_compatible_types_and_rejects_incompatible_types(
    spark, work, lake
):
    write_lake(spark, lake, [{}], "7 AS till", "0.5D AS fee")
    write_lake(spark, lake, [{"ingest_hour": LATE}], f"{2**40} AS till", "1.5F AS fee")
    jobs.compact_lake(spark, lake, work.output)
    compacted_df = spark.read.parquet(work.output).select("till", "fee").dropna()
    assert compacted_df.dtypes == [("till", "bigint"), ("fee", "double")]
    assert sorted(compacted_df.collect()) == [(7, 0.5), (2**40, 1.5)]
    write_lake(spark, lake, [{"ingest_hour": NEXT_DAY}], "'web' AS till")
    with pytest.raises(ValueError, match=f"till is string in .*{NEXT_DAY}, but bigint"):
        jobs.compact_lake(spark, lake, work.output)


@pytest.mark.parametrize("job", [jobs.copy_lake, jobs.compact_lake])
def test_audits_detect_dropped_extra_column(spark, work, lake, monkeypatch, job):
    write_lake(spark, lake, [{}], "true AS refund")
    replace_hours = jobs.replace_hours
    monkeypatch.setattr(
        jobs,
        "replace_hours",
        lambda df, *args, **kwargs: replace_hours(df.drop("refund"), *args, **kwargs),
    )
    with pytest.raises(RuntimeError, match=f"1 hours .* differ .* {EARLY}"):
        job(spark, lake, work.output)


def test_label_correction_preserves_concurrently_appended_row(
    spark, work, lake, monkeypatch
):
    make_transaction_df(spark, [{"v1": 3.0, "tx_class": 1}]).write.parquet(work.output)
    replace_hours = jobs.replace_hours

    def append_then_replace(*args, **kwargs):
        write_lake(spark, lake, [{"ingest_hour": NEXT_DAY, "v1": 3.0}])
        replace_hours(*args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(ConcurrentModificationError):
        patch.setattr(jobs, "replace_hours", append_then_replace)
        jobs.correct_labels(spark, lake, work.output)
    assert len(content(spark, lake)) == len(ROWS) + 1
    assert jobs.correct_labels(spark, lake, work.output) == {NEXT_DAY: 2}


def test_hour_range_lists_only_matching_partitions(spark, lake):
    input_files = read_lake(spark, lake, Hours(LATE, LATE)).inputFiles()
    assert {Path(file).parent.name for file in input_files} == {f"ingest_hour={LATE}"}
    assert read_lake_merged_schema(spark, lake, Hours.of_day("2030-01-01")).isEmpty()


def test_rejects_overlapping_input_and_output_paths(spark, lake):
    for target in (lake, f"{lake}/compacted", lake.rpartition("/")[0]):
        with pytest.raises(ValueError, match="apart"):
            jobs.compact_lake(spark, lake, target)


def test_deduplication_prefers_fraud_label_and_overwrites_previous_output(
    spark, work, lake
):
    jobs.deduplicate_lake(spark, lake, work.output)
    write_lake(spark, lake, [{"ingest_hour": EARLY, "v1": 3.0, "v5": -0.0}])
    jobs.deduplicate_lake(spark, lake, work.output)
    assert_same_rows(
        spark.read.parquet(work.output)
        .select("v1", "tx_class", "ingest_hour", "copy_count")
        .collect(),
        [(2.0, 1, EARLY, 4), (0.0, 2, LATE, 2), (3.0, 0, EARLY, 2)],
    )


def test_backfill_overwrites_partitions_even_without_alerts(spark, work, lake):
    work.model.save(spark, make_stump(0))
    jobs.backfill_alerts(spark, lake, work.model, work.output)
    assert read_lake(spark, work.output).count() == 5
    work.model.save(spark, make_stump(5))
    jobs.backfill_alerts(
        spark, lake, work.model, work.output, Hours.of_day("2025-03-07")
    )
    assert spark.read.parquet(work.output).select("ingest_hour", "v1").collect() == [
        (NEXT_DAY, 3.0)
    ]
    jobs.backfill_alerts(spark, lake, work.model, work.output)
    assert read_lake(spark, work.output, name_files=True).isEmpty()


def test_migration_reads_text_files_with_parquet_extension(spark, work, tmp_path):
    def make_line(amount: str = "1.0E-4", label: str = "0") -> str:
        return f"+I[null, NaN, {'-Infinity, ' * 27}{amount}, {label}]"

    bad_lines = [
        "",
        make_line()[:-1],
        make_line() + make_line(),
        make_line() + " ",
        make_line("NULL"),
        make_line(label="1.0"),
        make_line(label="+1"),
    ]
    bad_lines += [
        make_line(label="2147483648"),
        make_line(label="null"),
        make_line().replace(", ", ",", 1),
        "é" + make_line(),
    ]
    hour_dir = tmp_path / EARLY
    hour_dir.mkdir()
    (hour_dir / "tx-0.parquet").write_text(
        "\n".join([make_line(), *bad_lines, make_line(label="-2147483648")])
    )
    (hour_dir / ".tx-1.parquet.inprogress").write_text(make_line())
    for _ in range(2):
        jobs.migrate_text_lake(
            spark, str(tmp_path), work.output, work.location("rejects")
        )
    assert_same_rows(
        spark.read.parquet(work.output)
        .select("ingest_hour", "file_name", "line_no", *TRANSACTION_COLUMNS)
        .drop(*FEATURE_COLUMNS[2:-1])
        .collect(),
        [
            (EARLY, "tx-0.parquet", line_no, None, NAN, -INF, 1e-4, label)
            for line_no, label in [(1, 0), (len(bad_lines) + 2, -(2**31))]
        ],
    )
    rejects_df = spark.read.parquet(work.location("rejects")).sort("line_no")
    assert rejects_df.select("line_no", "line").collect() == list(
        enumerate(bad_lines, 2)
    )
    assert sorted(path.name for path in Path(hour_dir).iterdir()) == [
        ".tx-1.parquet.inprogress",
        "tx-0.parquet",
    ]


def test_daily_merges_are_idempotent_and_order_independent(spark, work, lake):
    history_df = make_transaction_df(
        spark,
        [{"v1": 2.0, "tx_time": None}, {"v1": 9.0, "tx_time": 1e6}, {"tx_class": 2}],
    )
    train.create_training_table(history_df, work.output)
    for day in ("2025-03-08", "2025-03-07", "2025-03-08", "2025-03-09"):
        train.merge_into_training_table(spark, lake, work.output, Hours.of_day(day))
    assert_same_rows(
        train.read_training_table(spark, work.output)
        .select("v1", "tx_class", "origin", "last_hour")
        .collect(),
        [(2.0, 1, "both", LATE), (9.0, 0, "history", None), (3.0, 0, "lake", NEXT_DAY)],
    )


def test_alerts_match_transactions_with_nulls_and_nans(spark):
    rows = [
        {"tx_time": None, "v1": NAN, "amount": amount, "tx_class": 1}
        for amount in (2500.0, 2600.0, 2600.0, INF)
    ]
    alerts = [
        record(Time=..., V1=NAN, Amount=2500),
        record(Time=None, V1=NAN, Amount=2600, is_fraud=True),
        record(Amount=7),
    ]
    lake_df = make_transaction_df(spark, rows)
    messages_df = make_message_df(spark, alerts)
    missed_df = transactions.missed_rule_alerts(lake_df, messages_df).select(
        "amount", "copy_count"
    )
    assert_same_rows(missed_df.collect(), [(2600.0, 2), (INF, 1)])
    assert_same_rows(
        transactions.summarise_alert_outcomes(lake_df, messages_df).collect(),
        [
            ("rule", "fraud", 1, 1, 2500.0),
            ("model", "fraud", 1, 1, 2600.0),
            ("none", "fraud", 1, 0, 0.0),
            ("rule", "not_in_lake", 1, 1, 7.0),
        ],
    )


def test_republished_messages_decode_to_lake_rows(spark, tables):
    decoded = plans.lake_republish(spark, tables.folder).drop("payload").collect()
    archived = tables.rows("SELECT * EXCLUDE (file_name) FROM lake_rows")
    assert sorted(repr(tuple(row)) for row in decoded) == sorted(map(repr, archived))
