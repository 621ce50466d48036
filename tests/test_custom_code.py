"""Tests for streams that run user-defined scorers and map functions, using synthetic messages."""

import gc
import math
import weakref

import pandas as pd
import pytest
from pyspark.errors import PythonException, StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from cardsift.operators.mapping import map_records, parse_json
from cardsift.operators.quarantine import GuardedScorer, score_guarded
from cardsift.plans.custom import exposure_score, mended_exposure_score
from cardsift.schema import FEATURE_KEYS
from cardsift.streaming import custom
from tests.support import (
    NAN,
    assert_same_rows,
    make_message_df,
    record,
    make_transaction_df,
    send_messages,
    inject_move_failure,
)
from tests.test_streaming import alerted, run_with_replay_and_restart

EXPOSURE_SCORER = GuardedScorer(exposure_score, "score double")


def start_screening(spark, work, scorer=EXPOSURE_SCORER):
    return custom.start_guarded_scorer_alerts(
        spark,
        work.transactions,
        work.alerts,
        scorer,
        col("score") > 15,
        work.output,
        work.settings,
    )


def test_isolates_failing_records_in_logarithmic_scorer_calls(spark):
    def scorer(features, calls):
        calls.append(len(features))
        if (bad_values := features["V1"][features["V1"] % 400 == 7]).any():
            raise ValueError(f"bad {bad_values.iloc[0]:.0f}")
        return pd.DataFrame(
            {"calls": len(calls), "name": features["V1"].map("{:.0f}".format)}
        )

    df = make_transaction_df(
        spark, [{"v1": float(i)} for i in range(1000)] + [{"v1": NAN}]
    ).coalesce(1)
    scored = (
        score_guarded(df, GuardedScorer(scorer, "name string, calls int", resource=[]))
        .sort("row_id")
        .collect()
    )
    expected = [
        (None, f"bad {i}") if i % 400 == 7 else (str(i), None) for i in range(1000)
    ]
    assert [(row.name, row.error_text) for row in scored] == [*expected, (None, None)]
    assert max(row.calls or 0 for row in scored) <= 3 * 2 * math.log2(1000)


def make_retained_batch_scorer(scorer):
    """Wrap a scorer so that its score is the number of previous batches still in memory."""

    def count_retained_batches(features, batch_refs):
        retained_count = sum(ref() is not None for ref in batch_refs)
        batch_refs.append(weakref.ref(features))
        # Garbage collection is triggered by object count, not size, so batches must be freed without it.
        gc.disable()
        scores = scorer(features, None).assign(score=float(retained_count))
        if features["V1"].iloc[-1] < 0:
            gc.enable()
        return scores

    return GuardedScorer(count_retained_batches, "score double", resource=[])


def test_failed_batches_are_freed_immediately(spark):
    df = make_transaction_df(
        spark,
        [{"amount": float(i % 20)} for i in range(200)] + [{"amount": 1.0, "v1": -1.0}],
    )
    scored_df = score_guarded(
        df.coalesce(1), make_retained_batch_scorer(exposure_score)
    )
    assert scored_df.agg(count("error_text"), F.max("score")).first() == (10, 0)


def test_writes_exactly_once_after_failure_between_sinks(spark, work, monkeypatch):
    failing_payload = record(Amount=-1, shop="x")
    send_messages(
        work.transactions,
        [record(V13=9, Amount=100), failing_payload, record(Amount=1), b"\xff"],
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        inject_move_failure(patch, 3)
        start_screening(spark, work).wait()
    start_screening(spark, work).wait()
    quarantine = custom.Quarantine(work.output, EXPOSURE_SCORER.schema)
    assert alerted(spark, work) == [0]
    assert quarantine.cleared(spark).read().select("offset_no", "score").collect() == [
        (2, 0.0)
    ]
    assert sorted(
        quarantine.rejects(spark)
        .read()
        .select("offset_no", "status", "error_text", "payload")
        .collect()
    ) == [
        (1, "failed", "amount not positive", failing_payload.encode()),
        (3, "unscorable", None, b"\xff"),
    ]


def test_retry_is_idempotent_after_interruption(spark, work, monkeypatch):
    send_messages(
        work.transactions,
        [
            record(V13=9, Amount=-100),
            record(Amount=-1),
            record(Amount=0),
            record(Amount=1),
        ],
    )
    start_screening(spark, work).wait()
    retry_args = (
        spark,
        work.alerts,
        GuardedScorer(mended_exposure_score, "score double"),
        col("score") > 15,
        work.output,
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        inject_move_failure(patch, 3)
        custom.retry_failures(*retry_args)
    for _ in range(2):
        custom.retry_failures(*retry_args)
    quarantine = custom.Quarantine(work.output, EXPOSURE_SCORER.schema)
    assert alerted(spark, work) == [0]
    assert sorted(quarantine.cleared(spark).read().select("offset_no").collect()) == [
        (1,),
        (3,),
    ]
    assert quarantine.open_failures(spark, work.alerts).select(
        "offset_no"
    ).collect() == [(2,)]


def test_retry_frees_batches_that_fail_again(spark, work):
    send_messages(
        work.transactions,
        [record(Amount=-(i % 10)) for i in range(50)] + [record(Amount=-1, V1=-1)],
    )
    start_screening(spark, work).wait()
    fixed_scorer = make_retained_batch_scorer(mended_exposure_score)
    custom.retry_failures(spark, work.alerts, fixed_scorer, lit(False), work.output)
    cleared_df = (
        custom.Quarantine(work.output, EXPOSURE_SCORER.schema).cleared(spark).read()
    )
    assert cleared_df.agg(count("*"), F.max("score")).first() == (46, 0)


def test_batch_of_only_bad_records_is_quarantined_without_failing_job(spark, work):
    send_messages(work.transactions, [record(Amount=0)] * 5)
    start_screening(spark, work).wait()
    assert (
        custom.Quarantine(work.output, EXPOSURE_SCORER.schema)
        .rejects(spark)
        .read()
        .count()
        == 5
    )


@pytest.mark.parametrize(
    "scorer, complaint",
    [
        (
            GuardedScorer(
                lambda features, _: features["no such column"], "score double"
            ),
            "probe",
        ),
        (
            GuardedScorer(
                exposure_score, "score double", probe=dict.fromkeys(FEATURE_KEYS, 0.0)
            ),
            "probe",
        ),
        (
            GuardedScorer(
                lambda features, _: pd.DataFrame({"score": [1.0]}), "score double"
            ),
            "a row for each",
        ),
    ],
)
def test_broken_scorer_fails_job_without_quarantining_records(
    spark, work, scorer, complaint
):
    send_messages(work.transactions, [record(Amount=5), record()])
    with pytest.raises(StreamingQueryException, match=complaint):
        start_screening(spark, work, scorer).wait()
    assert custom.Quarantine(work.output, scorer.schema).rejects(spark).read().isEmpty()


def test_record_map_emits_zero_or_more_rows_exactly_once_across_restarts(spark, work):
    def explode_items(message):
        return (
            [{"size": len(message), "item": item} for item in message["items"]]
            if "items" in message
            else None
        )

    schema = "item string, size int"
    first_batch = [
        '{"items": ["a", "b"], "x": NaN}',
        "{}",
        None,
        '{"items": ["lost"]} x',
    ]
    second_batch = [
        '{"items": [], "items": ["c"], "deep": %s}' % ("[" * 50_000 + "]" * 50_000),
        '["items"]',
    ]
    run_with_replay_and_restart(
        work,
        lambda: custom.start_record_map(
            spark, work.transactions, explode_items, schema, work.output, work.settings
        ),
        {"payloads": first_batch},
        {"payloads": second_batch},
    )
    expected = [(0, 0, 1, "a", 2), (0, 0, 2, "b", 2), (0, 4, 1, "c", 2)]
    assert_same_rows(
        custom.mapped_table(spark, work.output, schema).read().collect(), expected
    )
    assert_same_rows(
        map_records(
            make_message_df(spark, first_batch + second_batch), explode_items, schema
        ).collect(),
        expected,
    )


def test_single_record_can_emit_more_rows_than_batch_size(spark):
    mapped_df = map_records(
        make_message_df(spark, ["{}"]),
        lambda _: ((n,) for n in range(25_000)),
        "n bigint",
    )
    assert mapped_df.where("item_no = n + 1").count() == 25_000


@pytest.mark.parametrize(
    "row",
    [(1,), (1, "a", 2), {"n": 1, "other": "a"}, (1.5, "a"), (2**31, "a"), (1, 2), "ab"],
)
def test_schema_mismatch_raises_descriptive_error(spark, row):
    with pytest.raises(PythonException, match="does not fit the declared column"):
        map_records(
            make_message_df(spark, ["{}"]), lambda _: [row], "n int, name string"
        ).collect()


def test_declared_columns_cannot_shadow_offset_column(spark):
    assert parse_json('{"n": 1}') == {"n": 1.0}
    with pytest.raises(ValueError, match="must differ"):
        map_records(make_message_df(spark, []), list, "Offset_No int")
