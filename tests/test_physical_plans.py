"""Test the physical plan and execution properties that determine cost at scale."""

import re

import pytest

from cardsift.frames import concurrently
from cardsift.functions.numbers import is_scorable
from cardsift.functions.records import decode
from cardsift.jobs import exports
from cardsift.operators import (
    alerts,
    evaluation,
    history,
    lake_reports,
    messages,
    transactions,
)
from cardsift.operators.training import in_fixed_order
from cardsift.plans.custom import example_field_rules
from cardsift.plans.dataset import Dataset
from cardsift.schema import FEATURE_COLUMNS
from cardsift.sources import lines as text_lines
from cardsift.sources.lake import Hours, read_lake
from cardsift.sources.lines import LINE_SCHEMA
from cardsift.streaming.archive import start_archive
from tests.support import record, make_transaction_df, send_messages, make_stump

JIT_LIMIT_BYTES = 8000


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_codegen_method_size(df) -> int:
    debug = df.sparkSession._jvm.org.apache.spark.sql.execution.debug.package
    code = debug.codegenString(df._jdf.queryExecution().executedPlan())
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))


@pytest.fixture
def topic(spark, large_tables):
    return Dataset(spark, large_tables.folder).transactions.read(spark)


@pytest.fixture
def lake(spark, work) -> str:
    df = make_transaction_df(
        spark, [{"ingest_hour": "2025-03-07--00"}, {"ingest_hour": "2025-03-08--00"}]
    )
    df.write.partitionBy("ingest_hour").parquet(work.output)
    return work.output


def test_rule_alerts_run_in_jvm_and_convert_only_amount(topic):
    plan = get_physical_plan(alerts.rule_alerts(topic))
    assert "Exchange" not in plan and "Python" not in plan and "V1" not in plan


def test_messages_are_parsed_and_scored_once_without_shuffle(topic):
    plan = get_physical_plan(alerts.rule_and_model_alerts(topic, make_stump()))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert sum("from_json" in node for node in plan.splitlines()) == 1


def test_hot_path_codegen_stays_below_jit_limit(spark, topic):
    lines_df = spark.read.schema(LINE_SCHEMA).parquet(topic.inputFiles()[0])
    for df in (
        decode(topic).filter("is_typed").filter(is_scorable()),
        alerts.rule_alerts(topic),
        alerts.model_alerts(topic, make_stump()),
        messages.archive_rejects(decode(topic)),
        history.filter_usable_rows(history.good_rows(lines_df)),
        alerts.field_rule_alerts(topic, example_field_rules(), {}),
    ):
        assert get_max_codegen_method_size(df) < JIT_LIMIT_BYTES


def test_hour_range_prunes_partitions(spark, lake):
    plan = get_physical_plan(read_lake(spark, lake, Hours(first="2025-03-08--00")))
    assert re.search(r"PartitionFilters: \[[^]]*ingest_hour", plan)


def test_threshold_sweep_prunes_columns_and_pushes_down_filter(spark, lake):
    plan = get_physical_plan(evaluation.sweep_amount_threshold(read_lake(spark, lake)))
    assert (
        "ReadSchema: struct<amount:double,tx_class:int>" in plan
        and "PushedFilters: [In(tx_class" in plan
    )


def test_review_queue_applies_window_group_limit_before_first_shuffle(spark, lake):
    plan_nodes = get_physical_plan(
        lake_reports.review_queue(read_lake(spark, lake), make_stump())
    ).splitlines()
    first_shuffle = max(
        index for index, node in enumerate(plan_nodes) if "Exchange" in node
    )
    assert "WindowGroupLimit" in plan_nodes[first_shuffle + 1]


def test_missed_rule_alerts_uses_one_shuffle_with_partial_aggregation(
    spark, lake, topic
):
    plan = get_physical_plan(
        transactions.missed_rule_alerts(read_lake(spark, lake), topic)
    )
    assert (
        "Join" not in plan and plan.count("Exchange") == 1 and "partial_count" in plan
    )


def test_training_audit_shuffles_features_once(spark, lake):
    shuffles = [
        node
        for node in get_physical_plan(
            transactions.audit_training_rows(read_lake(spark, lake))
        ).splitlines()
        if "Exchange" in node
    ]
    assert sum("v1#" in node for node in shuffles) == 1


def test_training_rows_are_shuffled_once_by_hash_only(spark, lake):
    plan = get_physical_plan(
        in_fixed_order(read_lake(spark, lake).select(*FEATURE_COLUMNS), 10**7)
    )
    assert plan.count("Exchange") == 1 and re.search(
        r"hashpartitioning\(lot#\d+L, 71\)", plan
    )


def test_load_exports_scans_input_twice(spark, work, tmp_path, monkeypatch):
    lines_read = spark.sparkContext.accumulator(0)
    with_fixed_splits = text_lines._with_fixed_splits

    def count_lines(batches):
        for batch in batches:
            lines_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        text_lines,
        "_with_fixed_splits",
        lambda df: with_fixed_splits(df.mapInArrow(count_lines, df.schema)),
    )
    (tmp_path / "made-up.csv").write_text("Time,Amount\n1,2\noops\n")
    exports.load_exports(spark, str(tmp_path), exports.LoadedExports(work.output))
    assert lines_read.value == 2 * 3


def test_archive_does_not_collect_counts_to_driver_before_writing(
    spark, work, monkeypatch
):
    send_messages(work.transactions, [record(), None])
    with monkeypatch.context() as patch:
        for action in ("collect", "count", "toArrow"):
            patch.setattr(type(spark.range(0)), action, None)
        start_archive(spark, work.transactions, work.archive, work.settings).wait()
    assert work.archive.rows(spark).count() == work.archive.rejects(spark).count() == 1


def test_archive_materialises_parsed_batch_before_concurrent_writes(
    spark, work, monkeypatch
):
    def get_cached_rdd_ids():
        return {
            rdd_info.id()
            for rdd_info in spark.sparkContext._jsc.sc().getRDDStorageInfo()
        }

    def concurrently_spy(*args):
        newly_cached_counts.append(len(get_cached_rdd_ids() - initial_rdd_ids))
        return concurrently(*args)

    initial_rdd_ids = get_cached_rdd_ids()
    newly_cached_counts = []
    monkeypatch.setattr("cardsift.streaming.archive.concurrently", concurrently_spy)
    send_messages(work.transactions, [record(), None])
    start_archive(spark, work.transactions, work.archive, work.settings).wait()
    assert newly_cached_counts == [1]
