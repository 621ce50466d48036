"""Tests for streaming jobs across micro-batches, failures and restarts, using synthetic messages."""

import json
import time
from collections import Counter
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from cardsift.frames import create_local_df
from cardsift.functions.headers import header
from cardsift.functions.records import decode
from cardsift.jobs.system import (
    Deployment,
    LearningService,
    count_screened,
    job_backlogs,
    start_screening,
)
from cardsift.operators.alerts import alert_source_columns
from cardsift.operators.delivery import COMMIT_SCHEMA
from cardsift.operators.training import FULL_CONFIG
from cardsift.plans import monitoring
from cardsift.plans.shared_sql import TRANSACTIONS_CTE
from cardsift.schema import FEATURE_KEYS, FEATURE_COLUMNS
from cardsift.sources.tables import BatchTable
from cardsift.streaming import feed, monitors, screening
from cardsift.streaming.archive import start_archive
from tests.support import (
    INF,
    NAN,
    NOON,
    assert_same_rows,
    make_random_rows,
    record,
    send_messages,
    inject_move_failure,
    make_stump,
)


def alerted(spark, work, *columns) -> list:
    rows = work.alerts.read(spark).select(alert_source_columns()[1], *columns).collect()
    return sorted(map(tuple, rows)) if columns else sorted(offset for (offset,) in rows)


def remove_last_checkpoint_commit(work) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the last micro-batch's writes."""
    for commits_dir in Path(work.settings.checkpoint.removeprefix("file:")).glob(
        "*/commits"
    ):
        last_commit = max(
            commits_dir.glob("[0-9]*"), key=lambda commit: int(commit.name)
        )
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def run_with_replay_and_restart(
    work, start_job, first_batch: dict, second_batch: dict
) -> None:
    """Run a job on ``first_batch``, then restart it to replay its last micro-batch and process ``second_batch``."""
    send_messages(work.transactions, **first_batch)
    start_job().wait()
    remove_last_checkpoint_commit(work)
    send_messages(
        work.transactions,
        **{"first_offset": len(first_batch["payloads"]), **second_batch},
    )
    start_job().wait()
    start_job().wait()


@pytest.fixture
def model(spark, work):
    work.model.save(spark, make_stump())
    return work.model


def test_rule_alerts_preserve_payload_and_are_emitted_exactly_once(spark, work):
    first_batch = [
        '{"Amount": 2000.01, "V1": "x", "extra": {"a": 1}}',
        None,
        record(Amount=2000),
        record(Amount=NAN),
        "42",
    ]
    second_batch = [record(Amount="2500"), record(Amount=INF), first_batch[0]]
    run_with_replay_and_restart(
        work,
        lambda: screening.start_rule_alerts(
            spark, work.transactions, work.alerts, work.settings
        ),
        {"payloads": first_batch},
        {"payloads": second_batch},
    )
    assert alerted(spark, work, "payload") == [
        (0, first_batch[0]),
        (6, second_batch[1]),
        (7, first_batch[0]),
    ]


def test_new_checkpoint_is_not_treated_as_replay(spark, work):
    send_messages(work.transactions, [record(Amount=20)])
    for name in ("one", "two"):
        screening.start_rule_alerts(
            spark, work.transactions, work.alerts, work.settings.within(name), 10
        ).wait()
    assert alerted(spark, work) == [0, 0]


def test_model_alerts_require_saved_model_and_finite_features(spark, work, capsys):
    payloads = [
        record(V1=2, Time=..., Class="?", is_fraud=False),
        record(),
        record(V1=2, V7=...),
        record(V1=2, V7="1"),
    ]
    send_messages(work.transactions, payloads)
    with pytest.raises(FileNotFoundError):
        screening.start_model_alerts(
            spark, work.transactions, work.alerts, work.model, work.settings
        )
    work.model.save(spark, make_stump())
    screening.start_model_alerts(
        spark, work.transactions, work.alerts, work.model, work.settings, echo=True
    ).wait()
    [(offset, alert)] = alerted(spark, work, "payload")
    assert offset == 0 and json.loads(alert) == {
        **json.loads(payloads[0]),
        "is_fraud": True,
    }
    assert alert in capsys.readouterr().out


def test_job_reloads_model_only_on_restart(spark, work, model):
    def start_job(settings):
        return screening.start_model_alerts(
            spark, work.transactions, work.alerts, model, settings
        )

    work.transactions.prepare(spark)
    with start_job(replace(work.settings, drain=False, interval=0)) as job:
        model.save(spark, make_stump(1, "second"))
        send_messages(work.transactions, [record(V1=2), record(V2=2)])
        job.catch_up()
    send_messages(work.transactions, [record(V1=2), record(V2=2)], first_offset=2)
    start_job(work.settings).wait()
    assert alerted(spark, work, header("model_name")) == [(0, "stump"), (3, "second")]


def test_named_rules_never_match_nan_or_mistyped_fields(spark, work):
    rules = {"large": col("amount") > 5, "odd": F.abs("v1") > 1}
    payloads = [
        record(Amount=9, V1=-INF),
        record(Amount=NAN, V1="7"),
        '{"V1": 2}',
        "[]",
    ]
    send_messages(work.transactions, payloads)
    screening.start_named_rule_alerts(
        spark, work.transactions, work.alerts, rules, work.settings
    ).wait()
    assert alerted(spark, work, header("detector")) == [
        (0, "large"),
        (0, "odd"),
        (2, "odd"),
    ]


def test_deduplicates_alerts_across_restarts_regardless_of_json_formatting(spark, work):
    first_batch = ['{"Amount": 2500, "V1": 0.0, "V2": NaN}'] * 50
    second_batch = [
        '{"V2": NaN, "V1": -0.0, "Amount": 2.5e3, "V3": null, "Class": 1}',
        '{"Amount": 2500, "V1": 0}',
    ]
    run_with_replay_and_restart(
        work,
        lambda: screening.start_deduplicated_alerts(
            spark, work.transactions, work.alerts, work.settings
        ),
        {"payloads": first_batch},
        {"payloads": second_batch},
    )
    assert sorted(payload for _, payload in alerted(spark, work, "payload")) == sorted(
        [first_batch[0], second_batch[1]]
    )


def test_retry_after_failure_between_sink_writes_is_idempotent(spark, work, model):
    class FailOnceTopic:
        failed = False

        def prepare(self, session):
            work.alerts.prepare(session)

        def publish(self, messages, batch):
            if not self.failed:
                self.failed = True
                raise ConnectionError("stopped between two writes")
            return work.alerts.publish(messages, batch)

    scores_table = BatchTable(spark, work.location("scores"), screening.SCORE_SCHEMA)
    metrics_table = BatchTable(
        spark, work.location("tap"), screening.HOURLY_COUNTS_SCHEMA
    )
    args = (
        spark,
        work.transactions,
        FailOnceTopic(),
        model,
        scores_table,
        metrics_table,
        work.settings,
    )
    send_messages(work.transactions, [record(V1=2), record(), None])
    with pytest.raises(StreamingQueryException):
        screening.start_scoring_with_metrics(*args).wait()
    job = screening.start_scoring_with_metrics(*args)
    job.wait()
    assert sorted(
        scores_table.read().select("offset_no", "fraud_probability").collect()
    ) == [(0, 1.0), (1, 0.0)]
    assert alerted(spark, work) == [0]
    assert metrics_table.read().collect() == [(NOON, 3, 1)]
    assert job.queries[0].lastProgress.observedMetrics["tap"] == (3, 1)


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_archive_processes_each_message_exactly_once(spark, work, file_format):
    archive = replace(work.archive, file_format=file_format)
    first_batch = [
        "{}",
        record(Time=NAN, V1=None, V2=-INF, V3=5e-324, Amount=INF, Class="1"),
        b"\xff",
        record(Class=None),
    ]
    run_with_replay_and_restart(
        work,
        lambda: start_archive(spark, work.transactions, archive, work.settings),
        {"payloads": first_batch},
        {"payloads": ["{}", None], "times": [3600, 0]},
    )
    archived_df = archive.rows(spark)
    assert_same_rows(
        archived_df.select(
            "ingest_hour", "tx_time", "v1", "v2", "amount", "tx_class", expr("v3 > 0")
        ).collect(),
        [
            ("2025-03-12--12", None, None, None, None, 0, None),
            ("2025-03-12--12", NAN, None, -INF, INF, 1, True),
            ("2025-03-12--13", None, None, None, None, 0, None),
        ],
    )
    assert archive.rejects(spark).sort("offset_no").select(
        "reason", "field_name", "payload"
    ).collect() == [
        ("not_a_record", None, b"\xff"),
        ("bad_field", "Class", first_batch[3].encode()),
        ("not_a_record", None, None),
    ]
    files = Path(archive.lake_location.removeprefix("file:")).glob("ingest_hour=*/tx*")
    assert {file.suffix for file in files} == {f".{file_format}"}


def test_archive_reads_source_once_and_writes_one_file_per_hour(spark, work, capsys):
    for partition in range(6):
        send_messages(
            work.transactions,
            [record(), record(), "broken"],
            partition_no=partition,
            times=[0, 3600, 0],
        )
    job = start_archive(
        spark, work.transactions, work.archive, work.settings, echo=True
    )
    job.wait()
    [query] = job.queries
    assert sum(progress.numInputRows for progress in query.recentProgress) == 18
    assert len(capsys.readouterr().out.splitlines()) == 18
    assert (
        len(
            list(
                Path(work.archive.lake_location.removeprefix("file:")).glob(
                    "ingest_hour=*/tx*.parquet"
                )
            )
        )
        == 2
    )


def test_archive_recovers_from_partial_write_without_duplicates(
    spark, work, monkeypatch
):
    send_messages(work.transactions, [record(), record(), "broken"], times=[0, 3600, 0])
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        inject_move_failure(patch, 3, within=work.archive.lake_location)
        start_archive(spark, work.transactions, work.archive, work.settings).wait()
    assert spark.read.parquet(work.archive.lake_location).count() == 1
    start_archive(spark, work.transactions, work.archive, work.settings).wait()
    assert (
        spark.read.parquet(work.archive.lake_location).count(),
        work.archive.rejects(spark).count(),
    ) == (2, 1)


def test_echo_prints_every_alert(spark, work, model, capsys):
    send_messages(work.transactions, [record(V1=2 + i) for i in range(100)])
    screening.start_model_alerts(
        spark, work.transactions, work.alerts, model, work.settings, echo=True
    ).wait()
    assert len(set(capsys.readouterr().out.splitlines())) == 100


def test_backlog_of_unstarted_job_covers_entire_topic(spark, work, model):
    deployment = Deployment(
        work.transactions,
        work.alerts,
        work.archive,
        work.settings,
        work.location("positions"),
    )
    send_messages(work.transactions, [record(V1=2, Amount=2500), None], first_offset=7)
    start_screening(spark, deployment, model, jobs=["rule", "archive"]).wait()
    assert_same_rows(
        job_backlogs(spark, deployment).collect(),
        [("rule", 0, 9, 0, 1), ("archive", 0, 9, 0, 1), ("model", 0, None, 2, 0)],
    )


def test_alerts_on_rejected_messages_are_reported_separately(spark, work):
    work.model.save(spark, make_stump())
    send_messages(
        work.transactions, [record(V1=2, Class=1), record(V1=2, Class=None), record()]
    )
    service = LearningService(
        Deployment(work.transactions, work.alerts, work.archive, work.settings),
        work.model,
    )
    service.start(spark).wait()
    assert service.daily_report(spark).collect() == [
        ("2025-03-12", 1, "stump", 2, 1, 0, 1)
    ]


def test_archive_is_empty_when_all_messages_are_rejected(spark, work):
    send_messages(work.transactions, ["broken"])
    job = start_archive(spark, work.transactions, work.archive, work.settings)
    job.wait()
    assert job.queries[0].lastProgress.observedMetrics["archive"] == (1, 0)
    assert (work.archive.rows(spark).count(), work.archive.rejects(spark).count()) == (
        0,
        1,
    )


def test_stopped_job_does_not_block_others_and_catches_up_on_restart(
    spark, work, model
):
    deployment = Deployment(
        work.transactions,
        work.alerts,
        work.archive,
        replace(work.settings, drain=False, interval=0),
    )
    work.transactions.prepare(spark)
    with start_screening(spark, deployment, model) as jobs:
        model_query, *other_queries = jobs.queries
        model_query.stop()
        send_messages(work.transactions, [record(V1=2, Amount=2500, Class=1), None])
        for query in other_queries:
            query.processAllAvailable()
        assert count_screened(spark, deployment).collect() == [(0, 2, 1, 0, 1, 1)]
    start_screening(spark, replace(deployment, settings=work.settings), model).wait()
    assert count_screened(spark, deployment).collect() == [(0, 2, 1, 1, 1, 1)]


def test_learning_service_promotes_better_model_while_running(spark, work):
    def send_daily_messages(day: int) -> None:
        rows = make_random_rows(500, seed=day)
        payloads = [
            record(
                **{
                    key: row[column]
                    for key, column in zip(FEATURE_KEYS, FEATURE_COLUMNS)
                },
                Class=row["tx_class"],
            )
            for row in rows
        ]
        send_messages(
            work.transactions,
            [*payloads, record(Class=...)],
            1000 * day,
            times=[86_400 * day] * 501,
        )

    work.model.save(spark, make_stump(9))
    deployment = Deployment(
        work.transactions,
        work.alerts,
        work.archive,
        replace(work.settings, drain=False, interval=0),
    )
    service = LearningService(deployment, work.model, recipe=FULL_CONFIG)
    send_daily_messages(0)
    with service.start(spark) as job:
        job.catch_up()
        assert not service.retrain(spark).promoted
        send_daily_messages(1)
        job.catch_up()
        promotion = service.retrain(spark)
        send_daily_messages(2)
        job.catch_up()
    assert (promotion.promoted, promotion.training_rows, promotion.test_rows) == (
        True,
        500,
        500,
    )
    report = service.daily_report(spark).sort("ingest_day").collect()
    assert [row.model_version for row in report] == [1, 1, 2]
    assert (
        report[2].caught_frauds > report[2].false_alarms
        and report[1].caught_frauds < report[1].false_alarms
    )


def test_alert_feed_retains_malformed_messages(spark, work):
    run_with_replay_and_restart(
        work,
        lambda: feed.start_alert_feed(
            spark, work.transactions, work.output, work.settings
        ),
        {"payloads": ['{"Amount": "1", "Class": 1.5, "is_fraud": true}', b"\xff{}"]},
        {"payloads": ["", None]},
    )
    feed_df = feed.read_alert_feed(spark, work.output).sort("offset_no")
    assert feed_df.select(
        "status", "amount", "tx_class", "is_fraud", "unreadable_payload"
    ).collect() == [
        ("ok", None, 1.5, True, None),
        ("bad_encoding", None, None, None, b"\xff{}"),
        ("bad_json", None, None, None, b""),
        ("bad_json", None, None, None, None),
    ]


def test_resumed_feed_honors_offset_rewind_without_duplicates(spark, work):
    commits = [
        ("feed", "fraud_alerts", 0, 3, NOON),
        ("feed", "fraud_alerts", 0, 2, NOON + timedelta(1)),
        ("other", "fraud_alerts", 1, 9, NOON),
    ]
    send_messages(work.alerts, ["{}"] * 4)
    send_messages(work.alerts, ["{}"], partition_no=1)
    commits_df = create_local_df(spark, commits, COMMIT_SCHEMA)
    for settings in (work.settings, work.settings, work.settings.within("lost")):
        feed.start_resumed_feed(
            spark, work.alerts, commits_df, work.output, settings
        ).wait()
    feed_table = feed.resumed_feed_table(spark, work.output)
    consumer_group = feed.resumed_feed_group(work.output)
    rows = (
        feed_table.read().select("partition_no", "offset_no", "resumed_from").collect()
    )
    assert_same_rows(rows, [(0, 2, 2), (0, 3, 2), (1, 0, None)])
    assert_same_rows(
        consumer_group.commits(spark).select("partition_no", "next_offset").collect(),
        [(0, 4), (1, 1)],
    )


@pytest.mark.parametrize("batches_per_fold", [1, 360])
def test_cases_are_upserted_without_double_counting(spark, work, batches_per_fold):
    first_case = {"Time": None, "V1": NAN}
    second_case = {"Time": 1e300}
    run_with_replay_and_restart(
        work,
        lambda: feed.start_case_table(
            spark, work.transactions, work.output, work.settings, batches_per_fold
        ),
        {
            "payloads": [record(**first_case), record(**second_case), "broken"],
            "times": [10, 10, 10],
        },
        {
            "payloads": [
                record(**first_case, is_fraud=True, Class=1),
                record(Time=86_400.0 * 3),
            ],
            "times": [0, 20],
        },
    )
    times = [NOON + timedelta(seconds=seconds) for seconds in (0, 10, 20)]
    assert_same_rows(
        feed.read_cases(spark, work.output).drop(*FEATURE_COLUMNS).collect(),
        [
            (None, 1, 1, times[0], times[1]),
            (1e300, 1, 0, times[1], times[1]),
            (259_200.0, 1, 0, times[2], times[2]),
        ],
    )
    rewritten_partitions = list(
        Path(work.output.removeprefix("file:")).glob("cases/tx_day=*")
    )
    assert bool(rewritten_partitions) == (batches_per_fold == 1)


@pytest.mark.parametrize("move", [5, 7, 11])
def test_interrupted_case_merge_does_not_double_count_alerts(
    spark, work, monkeypatch, move
):
    def run_job():
        feed.start_case_table(
            spark, work.transactions, work.output, work.settings
        ).wait()

    two_day_payloads = [record(), record(Time=86_400.0)]
    send_messages(work.transactions, two_day_payloads)
    run_job()
    send_messages(work.transactions, two_day_payloads, first_offset=2)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        inject_move_failure(patch, move)
        run_job()
    assert feed.read_cases(spark, work.output).select("rule_alerts").collect() == [
        (2,),
        (2,),
    ]
    run_job()
    assert spark.read.parquet(f"{work.output}/cases").select(
        "rule_alerts"
    ).collect() == [(2,), (2,)]


def test_window_counts_persist_across_restarts_and_include_late_messages(
    spark, work, model
):
    run_with_replay_and_restart(
        work,
        lambda: monitors.start_alert_rate(
            spark, work.transactions, model, work.output, work.settings
        ),
        {
            "payloads": [record(V1=2, Amount=2500), None, record()],
            "times": [0, 899, 86_400 * 30],
        },
        {"payloads": [record(), '{"Amount": 2500}', record()], "times": [1, 2, 900]},
    )
    assert monitors.read_monitor(spark, work.output).sort("window_start").collect() == [
        (NOON, 4, 3, 2, 1, 0.5),
        (NOON + timedelta(minutes=15), 1, 1, 0, 0, 0.0),
        (NOON + timedelta(days=30), 1, 1, 0, 0, 0.0),
    ]
    assert spark.read.parquet(work.output).count() == 3


def test_model_quality_and_feature_shift_metrics_persist_across_restarts(
    spark, work, model
):
    def start_monitors():
        quality_job = monitors.start_model_quality(
            spark, work.transactions, model, work.location("q"), work.settings
        )
        quality_job.wait()
        return monitors.start_feature_shift(
            spark,
            work.transactions,
            make_stump().scaler,
            work.location("s"),
            work.settings,
        )

    first_batch = [record(V1=5, Class=1), record(V1=3, Class="1")]
    run_with_replay_and_restart(
        work,
        start_monitors,
        {"payloads": first_batch},
        {"payloads": [record(V1=1, Class=1), record(V1=NAN)]},
    )
    quality_rows = monitors.read_monitor(spark, work.location("q")).collect()
    assert_same_rows(
        quality_rows,
        [
            (NOON - timedelta(hours=hours_ago), 2, 1, 0, 1, 1.0, 0.5)
            for hours_ago in range(6)
        ],
    )
    shift_rows = (
        monitors.read_monitor(spark, work.location("s"))
        .filter("feature_name = 'V1'")
        .collect()
    )
    assert_same_rows(shift_rows, [(NOON, "V1", 3, 3.0, (35 / 3) ** 0.5, 1)])


def test_late_alert_merges_adjacent_bursts(spark, work):
    first_batch = ['{"Amount": 1}', '{"Amount": Infinity}', "{}", '{"is_fraud": true}']
    run_with_replay_and_restart(
        work,
        lambda: monitors.start_alert_bursts(
            spark, work.transactions, work.output, work.settings
        ),
        {"payloads": first_batch, "times": [0, 120, 180.000001, 30]},
        {"payloads": ['{"Amount": 7}'], "times": [60]},
    )
    times = [NOON + timedelta(seconds=seconds) for seconds in (0, 120, 180.000001, 30)]
    assert_same_rows(
        monitors.read_alert_bursts(spark, work.output).collect(),
        [
            ("rule", times[0], times[1], 3, 7.0),
            ("rule", times[2], times[2], 1, None),
            ("model", times[3], times[3], 1, None),
        ],
    )


def test_high_watermarks_persist_across_offset_ranges_batches_and_restarts(spark, work):
    def start_job():
        return monitors.start_late_messages(
            spark, work.transactions, work.output, work.settings
        )

    def make_payloads(*event_times):
        return [record(Time=event_time) for event_time in event_times]

    send_messages(work.transactions, make_payloads(0.0), partition_no=1)
    run_with_replay_and_restart(
        work,
        start_job,
        {
            "payloads": make_payloads(10_000.0, INF, 6400.0, 6399.0),
            "first_offset": 2**20 - 2,
        },
        {"payloads": make_payloads(5.0, 20_000.0, 10_000.0), "first_offset": 2**33},
    )
    assert monitors.late_message_table(spark, work.output).read().sort(
        "offset_no"
    ).collect() == [
        (0, 2**20 + 1, 6399.0, 3601.0),
        (0, 2**33, 5.0, 9995.0),
        (0, 2**33 + 2, 10_000.0, 10_000.0),
    ]
    send_messages(work.transactions, make_payloads(1.0), first_offset=7)
    with pytest.raises(StreamingQueryException, match="out of order"):
        start_job().wait()
    assert (
        not monitors.late_message_table(spark, work.output)
        .read()
        .filter("offset_no = 7")
        .count()
    )


def assert_frequent_items_within_bounds(rows, exact_counts: Counter) -> None:
    total = sum(exact_counts.values())
    estimates = {row.amount: row.count_estimate for row in rows}
    assert len(estimates) == len(rows) and {row.total_count for row in rows} == {total}
    assert {
        amount for amount, count in exact_counts.items() if count >= 0.005 * total
    } <= set(estimates)
    for amount, estimate in estimates.items():
        assert (
            exact_counts[amount] >= 0.004 * total
            and abs(estimate - exact_counts[amount]) <= 0.001 * total
        )


def test_frequent_amounts_when_cardinality_exceeds_sketch_capacity(spark, work):
    rng = np.random.default_rng(2)
    exact_counts = Counter()
    for batch_id in range(3):
        frequent_amounts = [1] * 65 + [2] * 45 + [-0.0, 0] * 40 + [3] * 100 * batch_id
        amounts = rng.integers(10, 9000, 12_000).tolist() + frequent_amounts
        exact_counts.update(map(float, amounts))
        send_messages(
            work.transactions,
            [json.dumps({"Amount": amount}) for amount in [*amounts, NAN]],
            20_000 * batch_id,
        )
        time.sleep(0.01)
    throttled_topic = replace(work.transactions, files_per_batch=1)
    monitors.start_frequent_amounts(
        spark, throttled_topic, work.output, work.settings
    ).wait()
    remove_last_checkpoint_commit(work)
    monitors.start_frequent_amounts(
        spark, throttled_topic, work.output, work.settings
    ).wait()
    rows = monitors.read_frequent_amounts(spark, work.output).collect()
    assert {row.amount for row in rows} == {0.0, 1.0, 3.0}
    assert_frequent_items_within_bounds(rows, exact_counts)


def test_frequent_amounts_in_transactions_topic_are_within_error_bounds(spark, tables):
    amounts = tables.rows(
        f"WITH {TRANSACTIONS_CTE} SELECT amount FROM messages WHERE isfinite(amount)"
    )
    rows = monitoring.frequent_amounts(spark, tables.folder).collect()
    assert_frequent_items_within_bounds(rows, Counter(amount for (amount,) in amounts))


def test_combined_query_emits_one_alert_per_matching_detector(spark, work, model):
    send_messages(work.transactions, [record(V1=2, Amount=2500)])
    screening.start_combined_alerts(
        spark, work.transactions, work.alerts, model, work.settings
    ).wait()
    alerts_df = decode(work.alerts.read(spark), ["Amount"]).select(
        header("detector"), "is_fraud"
    )
    assert_same_rows(alerts_df.collect(), [("rule", None), ("model", True)])
