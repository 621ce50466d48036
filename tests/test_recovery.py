"""Tests for recovering messages rejected by the archive job. All messages are synthetic."""

import json

import pytest

from cardsift.functions.headers import header
from cardsift.jobs.recovery import LateScreening, recover_rejects, unquote_numbers
from cardsift.streaming.archive import start_archive
from tests.support import record, send_messages, inject_move_failure, make_stump

NOON_HOUR = "2025-03-12--12"
NEXT_HOUR = "2025-03-12--13"
UNRECOVERABLE_PAYLOADS = [
    record(Amount="12,50").encode(),
    record(Class="3e10").encode(),
    b"\xff",
    None,
]


@pytest.fixture
def archive(spark, work):
    recoverable_payloads = [
        record(Amount="2500"),
        record(Amount="2500"),
        record(Amount="-.5e1", Class="1.0"),
    ]
    send_messages(
        work.transactions,
        [record(Amount=1), *UNRECOVERABLE_PAYLOADS, *recoverable_payloads],
        times=[0] * 7 + [3600],
    )
    start_archive(spark, work.transactions, work.archive, work.settings).wait()
    return work.archive


@pytest.mark.parametrize("move", [3, 6, 9])
def test_messages_are_recovered_exactly_once_after_interruption(
    spark, archive, monkeypatch, move
):
    recovery_args = (
        spark,
        archive.rejects_location,
        archive.lake_location,
        unquote_numbers,
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        inject_move_failure(patch, move)
        recover_rejects(*recovery_args)
    assert (
        recover_rejects(*recovery_args)[NEXT_HOUR] == 1
        and recover_rejects(*recovery_args) == {}
    )
    lake_df = spark.read.parquet(archive.lake_location).select(
        "offset_no", "ingest_hour", "amount", "tx_class"
    )
    assert sorted(lake_df.collect()) == [
        (0, NOON_HOUR, 1.0, 0),
        (5, NOON_HOUR, 2500.0, 0),
        (6, NOON_HOUR, 2500.0, 0),
        (7, NEXT_HOUR, -5.0, 1),
    ]
    rejected_rows = (
        spark.read.parquet(archive.rejects_location)
        .sort("offset_no")
        .select("payload", "reason")
        .collect()
    )
    assert rejected_rows == list(
        zip(
            UNRECOVERABLE_PAYLOADS,
            ["bad_field", "bad_field", "not_a_record", "not_a_record"],
        )
    )


def test_repair_function_receives_all_rejects_and_output_is_validated(spark, archive):
    def repair(payload):
        return {None: "{}", b"\xff": b'{"note": "\xff"}'}.get(payload, "[]")

    recovered_counts = recover_rejects(
        spark,
        archive.rejects_location,
        archive.lake_location,
        repair,
        unlabelled_class=None,
    )
    assert recovered_counts == {NOON_HOUR: 1} and archive.rejects(spark).count() == 6
    assert archive.rows(spark).filter("tx_class IS NULL").select(
        "offset_no"
    ).collect() == [(4,)]


@pytest.mark.parametrize("stopped_in", ["alerts", "lake"])
def test_missed_alerts_are_emitted_exactly_once_with_full_payload(
    spark, work, monkeypatch, stopped_in
):
    missed_payloads = [
        record(Amount="2500", till="web"),
        record(V1="7"),
        record(Amount="2500", V1=7),
    ]
    already_alerted_payloads = [
        record(Amount=2500, V1=7, Class="1.0"),
        record(Amount=2500, V2="1"),
    ]
    send_messages(
        work.transactions,
        [
            *missed_payloads,
            *already_alerted_payloads,
            record(Amount="2500", V1="lots"),
            record(Amount="5"),
        ],
    )
    start_archive(spark, work.transactions, work.archive, work.settings).wait()
    work.model.save(spark, make_stump())

    def run_recovery():
        locations = work.archive.rejects_location, work.archive.lake_location
        return recover_rejects(
            spark,
            *locations,
            unquote_numbers,
            screening=LateScreening(work.alerts, work.model)
        )

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        inject_move_failure(
            patch,
            1,
            {"alerts": work.alerts.location, "lake": work.archive.lake_location}[
                stopped_in
            ],
        )
        run_recovery()
    assert run_recovery() == {NOON_HOUR: 6}
    alerts = (
        work.alerts.read(spark)
        .select(header("source_offset", "bigint"), header("detector"), "payload")
        .collect()
    )
    assert sorted(alert[:2] for alert in alerts) == [
        (0, "rule"),
        (1, "model"),
        (2, "model"),
        (2, "rule"),
    ]
    assert json.loads(min(alerts).payload) == json.loads(
        record(Amount=2500, till="web")
    )
