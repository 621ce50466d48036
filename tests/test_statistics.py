"""Tests for sampling, quantiles, splits and metrics, checked against brute force on small and edge-case inputs."""

import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, expr

from cardsift.frames import create_local_df
from cardsift.operators import (
    evaluation,
    features,
    lake_reports,
    quantiles,
    sampling,
    splits,
)
from cardsift.operators.ordered import running_sums
from cardsift.plans import alerts as alert_plans
from cardsift.plans import features as feature_plans
from cardsift.plans import lake as lake_plans
from cardsift.plans.shared_sql import (
    ALERTS_CTE,
    KEY_COLUMNS_SQL,
    IS_SCORABLE,
    build_feature_unpivot_sql,
)
from cardsift.schema import FEATURE_KEYS, FEATURE_COLUMNS
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    forest,
    leaf,
    make_random_rows,
    roc_area,
    make_transaction_df,
    make_stump,
    make_tree,
)

FIVE_PERCENT = Fraction(1, 20)


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so small test datasets stay in multiple partitions."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


def generate_edge_case_rows(count: int = 600) -> list[dict]:
    """Generate random rows with constant, mostly constant, very large, very small and tightly clustered features."""
    rows = make_random_rows(count, digits=2)
    for index, row in enumerate(rows):
        row.update(
            v3=0.1,
            v4=1.0 if index % 3 else row["v4"],
            v5=row["v1"] * 1e150,
            v6=row["v2"] * 1e-300,
        )
        row.update(v7=1e6 + row["v1"] / 1000, v8=[-0.0, 0.0, 1.0][index % 3])
    return rows


def test_class_quotas_use_largest_remainder_and_break_ties_by_lowest_label():
    assert sampling.class_quotas({0: 975, 1: 25}, FIVE_PERCENT) == {0: 49, 1: 1}
    assert sampling.class_quotas({2: 10, -1: 10}, FIVE_PERCENT) == {2: 0, -1: 1}
    assert sampling.class_quotas({0: 19}, FIVE_PERCENT) == {0: 0}
    assert sampling.class_quotas({}, FIVE_PERCENT) == {}


@pytest.mark.parametrize("deviations", [6, 0])
def test_stratified_sample_selects_smallest_hashes_per_class(
    spark, monkeypatch, deviations
):
    """A zero-width hash band misses the class quota, which forces the sampler to widen it."""
    monkeypatch.setattr(sampling, "_BAND_DEVIATIONS", deviations)
    label_col = expr(
        "CASE WHEN id % 1000 = 0 THEN NULL WHEN id % 997 = 0 THEN 2 WHEN id % 25 = 1 THEN 1 ELSE 0 END"
    )
    df = spark.range(50_000).select(
        col("id").alias("row_id"), label_col.alias("tx_class")
    )
    hashed_rows = sorted(
        df.dropna().select(expr("xxhash64(42L, row_id)"), "*").collect()
    )
    quotas = sampling.class_quotas(
        Counter(row.tx_class for row in hashed_rows), FIVE_PERCENT
    )
    expected = [
        row[1:]
        for label, quota in quotas.items()
        for row in [r for r in hashed_rows if r.tx_class == label][:quota]
    ]
    for input_df in (df, df.repartition(5).sortWithinPartitions(desc("row_id"))):
        assert_same_rows(
            sampling.stratified_sample(input_df, FIVE_PERCENT, ["row_id"]).collect(),
            expected,
        )
    assert sampling.stratified_sample(df.limit(0), FIVE_PERCENT, ["row_id"]).isEmpty()


def test_history_sample_matches_quotas_and_is_uniform(spark, large_tables):
    ids_by_class = dict(
        large_tables.rows(
            "SELECT tx_class, list(row_id ORDER BY row_id) FROM card_history GROUP BY ALL"
        )
    )
    ids_by_class.pop(None, None)
    quotas = sampling.class_quotas(
        {label: len(ids) for label, ids in ids_by_class.items()}, FIVE_PERCENT
    )
    sample = feature_plans.stratified_sample(spark, large_tables.folder).collect()
    for label, quota in quotas.items():
        sampled_ids = {row.row_id for row in sample if row.tx_class == label}
        assert len(sampled_ids) == quota and sampled_ids <= set(ids_by_class[label])
        if quota >= 30:
            lower_half_ids = sampled_ids & set(
                ids_by_class[label][: len(ids_by_class[label]) // 2]
            )
            assert abs(len(lower_half_ids) / quota - 0.5) <= 2.5 / math.sqrt(quota)


def test_running_sums_accumulate_across_partitions(spark, many_slices):
    df = spark.range(1000).selectExpr(
        "if(id < 900, 'hot', CAST(id % 3 AS STRING)) AS key", "id", "id % 7 AS n"
    )
    totals, expected = Counter(), []
    for key, row_id, n in sorted(df.collect(), key=lambda row: -row.id):
        totals[key] += n
        expected.append((key, row_id, n, totals[key]))
    assert_same_rows(running_sums(df, ["key"], desc("id"), ["n"]).collect(), expected)


@pytest.mark.parametrize("count", [0, 1, 7, 600])
def test_exact_quantile_edges_match_brute_force(spark, many_slices, count):
    rows = generate_edge_case_rows(count)
    expected = {}
    for index, column in enumerate(FEATURE_COLUMNS if rows else []):
        values = sorted(row[column] for row in rows)
        edges = [values[math.ceil(Fraction(k * count, 10)) - 1] for k in range(1, 10)]
        expected[index] = [
            quantiles.QuantileEdge(edge, sum(value <= edge for value in values), count)
            for edge in edges
        ]
    assert (
        quantiles.exact_quantile_edges(make_transaction_df(spark, rows), 10) == expected
    )


def compute_impurity_gain(labels: np.ndarray, left_mask: np.ndarray) -> float:
    def weighted_impurity(node_labels: np.ndarray) -> float:
        return (
            2
            * node_labels.mean()
            * (1 - node_labels.mean())
            * len(node_labels)
            / len(labels)
        )

    return (
        weighted_impurity(labels)
        - weighted_impurity(labels[left_mask])
        - weighted_impurity(labels[~left_mask])
    )


@pytest.mark.parametrize("with_frauds", [True, False])
def test_best_splits_match_brute_force(spark, many_slices, with_frauds):
    rows = [
        {**row, "tx_class": row["tx_class"] * with_frauds}
        for row in generate_edge_case_rows()
    ]
    labels = np.array([row["tx_class"] for row in rows])
    expected = []
    for key, column in zip(FEATURE_KEYS, FEATURE_COLUMNS):
        values = np.array([row[column] for row in rows])
        if gains := {
            threshold: compute_impurity_gain(labels, values <= threshold)
            for threshold in sorted(set(values.tolist()))[:-1]
        }:
            threshold = next(
                threshold
                for threshold in gains
                if gains[threshold] >= max(gains.values()) - 1e-12
            )
            child_labels = (labels[values <= threshold], labels[values > threshold])
            expected.append(
                (
                    key,
                    threshold,
                    float(gains[threshold]),
                    *(
                        int(n)
                        for child in child_labels
                        for n in (len(child), child.sum())
                    ),
                )
            )
    invalid_rows = [{"v1": NAN, "tx_class": 1}, {"tx_class": 2}, {"tx_class": None}]
    assert_same_rows(
        splits.best_splits(make_transaction_df(spark, rows + invalid_rows)).collect(),
        expected,
    )


def test_tree_breaks_ties_by_feature_order_and_stops_at_pure_nodes(spark):
    rows = [{"v2": float(n), "v5": float(n), "tx_class": int(n >= 3)} for n in range(4)]
    assert splits.grow_tree(make_transaction_df(spark, rows)).collect() == [
        (1, 4, 1, "V2", 2.0),
        (2, 3, 0, None, None),
        (3, 1, 1, None, None),
    ]
    assert splits.grow_tree(make_transaction_df(spark, [])).collect() == [
        (1, 0, 0, None, None)
    ]


def test_feature_scaling_with_and_without_centring(spark):
    df = make_transaction_df(
        spark,
        [{"v1": float(n), "v2": 0.1} for n in (1, 2, 3)] + [{"v1": 99.0, "v9": INF}],
    ).repartition(5)
    unit_variance_rows = (
        features.scale_features(df, centred=False).select("v1", "v2").collect()
    )
    assert_same_rows(unit_variance_rows, [(1.0, 0.0), (2.0, 0.0), (3.0, 0.0)])
    z_score_rows = (
        features.scale_features(df, centred=True).select("v1", "v2").collect()
    )
    assert_same_rows(z_score_rows, [(-(1.5**0.5), 0.0), (0.0, 0.0), (1.5**0.5, 0.0)])
    assert features.scale_features(
        make_transaction_df(spark, [{"v1": 5.0}]), centred=False
    ).collect() == [(0.0,) * 29]


def test_feature_moments_with_zero_or_one_valid_row(spark):
    assert_same_rows(
        features.feature_moments(make_transaction_df(spark, [{"v1": None}])).collect(),
        [(key, 0, None, None, None, None, None) for key in FEATURE_KEYS],
    )
    moments_df = features.feature_moments(
        make_transaction_df(spark, [{"v1": 5.0}])
    ).filter("feature_name = 'V1'")
    assert moments_df.collect() == [("V1", 1, 5.0, 0.0, None, 5.0, 5.0)]


@pytest.mark.parametrize("count", [0, 1, 300])
def test_feature_correlations_match_numpy(spark, count):
    rows = [{**row, "v6": row["v2"] * 1e-9} for row in generate_edge_case_rows(count)]
    column_by_key = dict(zip((*FEATURE_KEYS, "Class"), (*FEATURE_COLUMNS, "tx_class")))
    pairs = features.feature_correlations(make_transaction_df(spark, rows)).collect()
    assert len(pairs) == 435
    for first_key, second_key, row_count, correlation in pairs:
        column_values = [
            [row[column_by_key[key]] for row in rows] for key in (first_key, second_key)
        ]
        has_variance = all(len(set(values)) > 1 for values in column_values)
        expected = (
            pytest.approx(np.corrcoef(column_values)[0, 1], abs=1e-6)
            if has_variance
            else None
        )
        assert (row_count, correlation) == (count, expected)


def test_ranking_metrics_with_tied_scores(spark, many_slices):
    rng = np.random.default_rng(4)
    labels = (rng.random(500) < 0.2).astype(int)
    scores = np.minimum((rng.random(500) + 0.3 * labels).round(1), 1.0)
    rows = [("mixed", *pair) for pair in zip(scores.tolist(), labels.tolist())] + [
        ("clean", 0.1, 0),
        ("fraud", 0.1, 1),
    ]
    scored_df = evaluation.with_label_counts(
        create_local_df(
            spark, rows, "name string, fraud_probability double, tx_class int"
        )
    )
    average_precision = np.mean(
        [labels[scores >= score].mean() for score in scores[labels == 1]]
    )
    f1 = 2 * labels[scores > 0.5].sum() / ((scores > 0.5).sum() + labels.sum())
    assert_same_rows(
        evaluation.ranking_quality(scored_df, ["name"]).collect(),
        [
            (
                "mixed",
                500,
                int(labels.sum()),
                roc_area(scores, labels),
                float(average_precision),
                float(f1),
            ),
            ("clean", 1, 0, None, None, None),
            ("fraud", 1, 1, None, 1.0, 0.0),
        ],
    )


def test_cutoffs_are_exclusive_and_calibration_bins_include_lower_bound(spark):
    models = [
        forest(*(make_tree(leaf(float(n < k))) for n in range(100)), name=f"{k:03d}")
        for k in (0, 7, 29, 30, 57, 100)
    ]
    df = make_transaction_df(spark, [{}])
    alert_counts = (
        evaluation.sweep_cutoff(df, models)
        .groupBy("model_name")
        .sum("alert_count")
        .collect()
    )
    assert all(int(name) == alert_count for name, alert_count in alert_counts)
    bins = (
        evaluation.calibration(df, models).sort("model_name").select("bin_no").collect()
    )
    assert [bin_no for (bin_no,) in bins] == [0, 0, 2, 3, 5, 9]


def test_amount_threshold_sweep_matches_rule_on_edge_case_amounts(spark):
    amounts = [
        None,
        NAN,
        -INF,
        0.0,
        5e-324,
        100.0,
        math.nextafter(100, INF),
        9999.0,
        10_000.0,
        1e300,
        INF,
    ]
    sweep_df = evaluation.sweep_amount_threshold(
        make_transaction_df(spark, [{"amount": a, "tx_class": 1} for a in amounts])
    )
    expected_counts = {
        t: sum(amount is not None and amount > t for amount in amounts)
        for t in range(0, 10_001, 100)
    }
    assert_same_rows(
        sweep_df.collect(),
        [(t, n, n, 1.0, n / len(amounts)) for t, n in expected_counts.items()],
    )


def test_reports_return_fixed_rows_for_empty_input(spark):
    empty_df = make_transaction_df(spark, [])
    assert (
        evaluation.sweep_amount_threshold(empty_df).filter("alert_count = 0").count()
        == 101
    )
    assert (
        evaluation.sweep_cutoff(empty_df, [make_stump()])
        .filter("recall_rate IS NULL")
        .count()
        == 100
    )
    assert (
        evaluation.feature_ablation(empty_df, make_stump())
        .filter("alert_count = 0")
        .count()
        == 29
    )
    confusion_rows = (
        evaluation.compare_rule_and_model(empty_df, make_stump())
        .drop("detector")
        .collect()
    )
    assert confusion_rows == [(0, 0, 0, 0, None, None, None, 0.0)] * 4
    assert lake_reports.estimate_distinct_transactions(empty_df).collect() == [
        ("all", 0, 0)
    ]
    assert (
        lake_reports.hourly_summary(empty_df).isEmpty()
        and quantiles.feature_bin_edges(empty_df).isEmpty()
    )
    assert (
        lake_reports.feature_drift(empty_df, make_transaction_df(spark, [{}])).count()
        == 29
    )


def test_review_queue_counts_duplicates_across_partitions(spark):
    rows = [{"amount": float(n)} for n in range(8)] + [
        {"amount": 8.0, "tx_time": time} for time in (None, NAN, 3.0)
    ]
    rows += [{"v1": 2.0, "tx_class": n % 2} for n in range(40)]
    queue_df = lake_reports.review_queue(
        make_transaction_df(spark, rows).repartition(7), make_stump()
    ).drop("ingest_hour")
    top_rows = [
        (1, 0.0, 0.0, 1.0, 40),
        (2, 3.0, 8.0, 0.0, 1),
        (3, NAN, 8.0, 0.0, 1),
        (4, None, 8.0, 0.0, 1),
    ]
    assert_same_rows(
        queue_df.collect(),
        top_rows + [(rank, 0.0, 12.0 - rank, 0.0, 1) for rank in range(5, 11)],
    )


def test_approx_distinct_count_distinguishes_nulls_in_different_columns(spark):
    rows = [{column: None} for column in FEATURE_COLUMNS] + [
        {"v1": -0.0},
        {},
        {"v1": NAN},
        {"v1": NAN},
    ]
    assert lake_reports.estimate_distinct_transactions(
        make_transaction_df(spark, rows)
    ).sort("ingest_day").collect() == [
        ("2025-03-07", 33, 31),
        ("all", 33, 31),
    ]


def test_lake_approx_distinct_counts_are_within_tolerance(spark, large_tables):
    exact_counts = large_tables.rows(
        f"""SELECT coalesce(ingest_hour[:10], 'all'), count(*), count(DISTINCT [{KEY_COLUMNS_SQL}])
        FROM lake_rows GROUP BY ROLLUP (ingest_hour[:10]) ORDER BY 1"""
    )
    estimates = sorted(
        lake_plans.distinct_transactions_estimate(spark, large_tables.folder).collect()
    )
    assert estimates == [
        (day, row_count, pytest.approx(distinct_count, rel=0.01, abs=2))
        for day, row_count, distinct_count in exact_counts
    ]


def assert_quantiles(
    estimates,
    values_by_group: dict,
    steps,
    denominator: int,
    rank_error: float,
    value_error: float = 0,
) -> None:
    """Assert that quantile estimates are complete, non-decreasing and within the error tolerances.

    Each estimate is ``(*group, step, count, value)``. ``values_by_group`` maps each group to its sorted values.
    """
    assert sorted(row[:-2] for row in estimates) == sorted(
        (*group, step) for group in values_by_group for step in steps
    )
    previous_estimates = {}
    for *group, step, count, estimate in sorted(estimates):
        values = values_by_group[tuple(group)]
        min_rank = np.searchsorted(values, estimate - value_error, "left") + 1
        max_rank = np.searchsorted(values, estimate + value_error, "right")
        target_rank = step / denominator * count
        tolerance = rank_error * count + 1
        assert (
            count == len(values)
            and min_rank <= max_rank
            and min_rank - tolerance <= target_rank <= max_rank + tolerance
        )
        assert estimate >= previous_estimates.get(tuple(group), -INF)
        previous_estimates[tuple(group)] = estimate


def get_sorted_values_by_group(
    tables, group_keys: str, value_expr: str, source: str, with_clause: str = ""
) -> dict:
    rows = tables.rows(
        f"{with_clause} SELECT {group_keys}, list({value_expr} ORDER BY {value_expr}) FROM {source} GROUP BY ALL"
    )
    return {row[:-1]: row[-1] for row in rows}


def test_quantile_sketches_merge_across_partitions_within_tolerance(spark):
    count = 2_000_000
    values_df = spark.range(count, numPartitions=40).selectExpr(
        "0 AS one", f"CAST(id * 7919 % {count} AS DOUBLE) AS x"
    )
    estimates_df = quantiles.estimate_quantiles(
        values_df, ["one"], "x", range(1, 100), 100, quantiles.FINE_SKETCH
    )
    rows = estimates_df.select("one", "step", "value_count", "estimate").collect()
    assert_quantiles(rows, {(0,): np.arange(count)}, range(1, 100), 100, 0.0005)


def test_amount_quantiles_are_within_tolerance(spark, large_tables):
    values_by_group = get_sorted_values_by_group(
        large_tables,
        "ingest_hour[:10], tx_class",
        "amount",
        "lake_rows WHERE isfinite(amount)",
    )
    estimates = lake_plans.amount_quantiles(spark, large_tables.folder).collect()
    assert_quantiles(
        estimates, values_by_group, (500, 900, 950, 990, 999), 1000, 0.0005
    )


def test_feature_bin_edges_are_within_tolerance(spark, large_tables):
    source = f"({build_feature_unpivot_sql('card_history')} WHERE {IS_SCORABLE})"
    estimates = feature_plans.feature_bin_edges(spark, large_tables.folder).collect()
    assert_quantiles(
        estimates,
        get_sorted_values_by_group(large_tables, "feature_name", "value", source),
        range(1, 32),
        32,
        0.001,
    )


def test_alert_delay_quantiles_are_within_tolerance(spark, large_tables):
    delay_expr = (
        "date_diff('microsecond', TIMESTAMP '2025-03-01', sent_at) / 1e6 - tx_time"
    )
    group_keys = "detector, strftime(sent_at, '%Y-%m-%d')"
    source = "messages WHERE isfinite(tx_time)"
    values_by_group = get_sorted_values_by_group(
        large_tables, group_keys, delay_expr, source, f"WITH {ALERTS_CTE}"
    )
    estimates = alert_plans.alert_delay_quantiles(spark, large_tables.folder).collect()
    assert_quantiles(estimates, values_by_group, (500, 950, 990), 1000, 0.002, 0.001)
