"""Tests for delivery reports and consumer offsets, using small synthetic datasets."""

from datetime import timedelta

from cardsift.frames import create_local_df
from cardsift.operators import delivery
from tests.support import NOON, assert_same_rows, make_message_df

LATER = NOON + timedelta(seconds=1)


def make_delivery_reports(spark, *rows):
    return create_local_df(spark, rows, delivery.DELIVERY_SCHEMA)


def test_summary_deduplicates_reports_and_treats_empty_error_as_failure(spark):
    reports_df = make_delivery_reports(
        spark,
        *[(NOON, "t", 0, 5, None)] * 2,
        (LATER, "t", 0, 5, None),
        *[(NOON, "t", None, None, "")] * 2,
    )
    assert_same_rows(
        delivery.summarise_deliveries(reports_df).collect(),
        [
            ("t", 0, None, True, 2, 1, 5, 5, NOON, LATER),
            ("t", None, "", False, 1, 0, None, None, NOON, NOON),
        ],
    )


def test_only_successful_reports_for_same_topic_acknowledge_offset(spark):
    reports_df = make_delivery_reports(
        spark,
        (NOON, "t", 0, 0, None),
        (NOON, "t", 0, 1, "timed out"),
        (NOON, "other", 0, 2, None),
        (LATER, "t", 0, 9, None),
        (NOON, "t", 0, 9, None),
        (NOON, "t", None, 7, None),
    )
    assert_same_rows(
        delivery.reconcile_deliveries(
            reports_df, make_message_df(spark, [None] * 3, [1, 1, 1]), "t"
        ).collect(),
        [
            (0, 1, "unreported", LATER),
            (0, 2, "unreported", LATER),
            (0, 9, "lost", NOON),
        ],
    )


def test_consumer_lag_uses_latest_commit_per_group(spark):
    commits = [
        ("rewound", "t", 0, 4, NOON),
        ("rewound", "t", 0, 1, LATER),
        ("tied", "t", 0, 2, NOON),
        ("tied", "t", 0, 3, NOON),
        ("ahead", "t", 0, 99, NOON),
        ("elsewhere", "t", 5, 1, NOON),
        ("unrelated", "other", 0, 1, NOON),
    ]
    messages_df = make_message_df(spark, [None] * 4, [0, 3, 1, 2])
    lag_df = delivery.consumer_lag(
        create_local_df(spark, commits, delivery.COMMIT_SCHEMA), {"t": messages_df}
    )
    assert_same_rows(
        lag_df.drop("topic_name", "partition_no").collect(),
        [
            ("rewound", 1, 4, 3, LATER),
            ("tied", 3, 4, 1, NOON + timedelta(seconds=2)),
            ("ahead", 99, 4, 0, None),
            ("elsewhere", None, 4, 4, NOON),
        ],
    )
