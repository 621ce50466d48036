"""Test the progress logs and deduplication state of streaming jobs using synthetic messages."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cardsift.jobs.system import SCREENING_JOBS, Deployment, start_screening
from cardsift.plans.screening import stream_phase_timings
from cardsift.sources.topics import FolderTopic
from cardsift.streaming import progress, screening
from cardsift.streaming.memory import audit_dedup_state
from cardsift.streaming.phases import summarise_phase_timings, recorded_phases
from tests.support import NAN, NOON, assert_same_rows, record, send_messages, make_stump
from tests.test_streaming import run_with_replay_and_restart


def test_each_job_logs_each_batch_once_despite_replay(spark, work):
    work.model.save(spark, make_stump())
    deployment = Deployment(
        work.transactions,
        work.alerts,
        work.archive,
        work.settings,
        progress_log=work.output,
    )
    run_with_replay_and_restart(
        work,
        lambda: start_screening(spark, deployment, work.model),
        {"payloads": [record(V1=2, Amount=2500), record(Amount=2500), record(), None]},
        {"payloads": [record(V1=2), "oops"], "times": [6 * 3600] * 2},
    )
    for name, output_counts in zip(SCREENING_JOBS, [(1, 1), (2, 0), (3, 1)]):
        log = deployment.progress(name)
        report = (
            progress.throughput(log.batches(spark).read())
            .sort("period_start")
            .collect()
        )
        assert [row[:8] for row in report] == [
            (name, NOON, 1, 4, output_counts[0], 1, 0, 0),
            (name, NOON + timedelta(hours=6), 2, 2, output_counts[1], 1, 1, 1),
        ]
        assert (
            all(row.duration_ms > 0 for row in report)
            and log.runs(spark).read().count() == 3
        )


def test_batch_that_fails_before_logging_is_logged_after_restart(
    spark, work, monkeypatch
):
    def raise_error(*_):
        raise OSError("stopped")

    log = progress.ProgressLog("rule", work.output)
    send_messages(work.transactions, [record(Amount=2500), record()])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(progress.Run, "record", raise_error)
        screening.start_rule_alerts(
            spark, work.transactions, work.alerts, work.settings, progress=log
        ).wait()
    screening.start_rule_alerts(
        spark, work.transactions, work.alerts, work.settings, progress=log
    ).wait()
    assert [row[:5] for row in log.batches(spark).read().collect()] == [
        ("rule", 2, 0, 2, 1)
    ]
    assert work.alerts.read(spark).count() == 1


def test_spark_query_progress_is_stored_once_for_replayed_batch(spark, work):
    with recorded_phases(spark, work.output):
        run_with_replay_and_restart(
            work,
            lambda: screening.start_deduplicated_alerts(
                spark, work.transactions, work.alerts, work.settings
            ),
            {"payloads": [record(Amount=2500)] * 3},
            {"payloads": [record(Amount=2600), record()]},
        )
    timings = summarise_phase_timings(spark, work.output).collect()
    assert {(row.job_name, row.batch_count, row.input_rows) for row in timings} == {
        ("first-time", 2, 5)
    }
    assert (
        max(timings, key=lambda row: row.duration_ms).phase == "addBatch"
        and timings[0].state_rows > 0
    )


def test_phase_timings_cover_entire_topic(spark, tables):
    [(message_count,)] = tables.rows("SELECT count(*) FROM tx_messages")
    job_totals = (
        stream_phase_timings(spark, tables.folder)
        .groupBy("job_name", "input_rows")
        .sum("time_share")
        .collect()
    )
    assert sorted(row[:2] for row in job_totals) == [
        (name, message_count) for name in sorted(SCREENING_JOBS)
    ]
    assert all(0 < share < 1.05 for _, _, share in job_totals)


def test_dedup_state_audit_reads_checkpoint_without_modifying_it(spark, work):
    def run_audit(alerts):
        audit_df = audit_dedup_state(spark, work.settings.checkpoint, alerts)
        return audit_df.select(
            "tx_time", "v1", "amount", "remembered", "alert_count"
        ).collect()

    def snapshot_checkpoint():
        files = Path(work.settings.checkpoint.removeprefix("file:")).rglob("*")
        return {file: file.read_bytes() for file in files if file.is_file()}

    with pytest.raises(FileNotFoundError):
        run_audit(work.alerts)
    send_messages(
        work.transactions, [record(Time=None, V1=NAN, Amount=2500)] * 3 + [record()]
    )
    screening.start_deduplicated_alerts(
        spark, work.transactions, work.alerts, work.settings
    ).wait()
    checkpoint_before = snapshot_checkpoint()
    assert_same_rows(run_audit(work.alerts), [(None, NAN, 2500.0, True, 1)])
    assert snapshot_checkpoint() == checkpoint_before

    other_topic = FolderTopic(work.location("other"))
    other_alerts = FolderTopic(work.output)
    send_messages(other_topic, [record(Amount=3000)] * 2)
    screening.start_rule_alerts(spark, other_topic, other_alerts, work.settings).wait()
    assert_same_rows(
        run_audit(other_alerts),
        [(None, NAN, 2500.0, True, 0), (0.0, 0.0, 3000.0, False, 2)],
    )
