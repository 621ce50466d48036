"""Test model training, with evaluation on held-out data and against the amount-threshold baseline rule."""

from dataclasses import replace
from fractions import Fraction

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql.functions import spark_partition_id

from cardsift.functions.lines import CSV_HEADER
from cardsift.jobs import train
from cardsift.jobs.system import Deployment, train_publish_and_screen
from cardsift.operators import experiments, patterns
from cardsift.operators.evaluation import with_label_counts
from cardsift.operators.forest import LEAF
from cardsift.operators.training import (
    FULL_CONFIG,
    SAMPLED_CONFIG,
    fit_forest,
    in_fixed_order,
)
from cardsift.plans import features as feature_plans
from cardsift.plans import screening as screening_plans
from cardsift.plans import training as plans
from cardsift.plans.shared_sql import (
    CSV_ROWS_CTE,
    KEY_COLUMNS_SQL,
    IS_SCORABLE,
    IS_TRAINABLE,
)
from cardsift.schema import COMPONENT_COLUMNS, FEATURE_KEYS, FEATURE_COLUMNS
from cardsift.sources.lake import Hours
from cardsift.sources.mllib_export import export_pipeline
from cardsift.sources.models import MllibPipeline
from tests.support import (
    NAN,
    f1,
    make_random_rows,
    roc_area,
    make_transaction_df,
    make_stump,
)


def build_feature_matrix(rows) -> np.ndarray:
    return np.array([[row[column] for column in FEATURE_COLUMNS] for row in rows])


def depth(tree, node: int = 0) -> int:
    if tree.split_features[node] == LEAF:
        return 0
    return 1 + max(
        depth(tree, tree.left_nodes[node]), depth(tree, tree.right_nodes[node])
    )


def compute_baseline_rule_f1(
    tables, table_name: str = "card_history", with_clause: str = ""
) -> float:
    return f1(
        *zip(
            *tables.rows(
                f"{with_clause} SELECT amount > 2000, tx_class FROM {table_name} WHERE {IS_TRAINABLE}"
            )
        )
    )


def assert_outperforms_baseline_rule(
    tables, scored_pdf, probability_col: str = "fraud_probability"
) -> None:
    labelled_pdf = scored_pdf[scored_pdf.tx_class.isin([0, 1])]
    assert scored_pdf[probability_col].between(0, 1).all()
    assert roc_area(labelled_pdf[probability_col], labelled_pdf.tx_class) >= 0.85
    assert f1(
        labelled_pdf[probability_col] > 0.5, labelled_pdf.tx_class
    ) > compute_baseline_rule_f1(tables)


@pytest.mark.parametrize("centred", [False, True])
def test_imported_pipeline_matches_mllib_scores(spark, work, centred):
    rows = [
        {**row, "v1": 5 + 3 * row["v1"], "v3": 7.0} for row in make_random_rows(800)
    ]
    df = make_transaction_df(spark, rows).withColumnsRenamed(
        dict(zip(FEATURE_COLUMNS, FEATURE_KEYS))
    )
    stages = [
        VectorAssembler(inputCols=list(FEATURE_KEYS), outputCol="values"),
        StandardScaler(inputCol="values", outputCol="features", withMean=centred),
        RandomForestClassifier(labelCol="tx_class", numTrees=7, maxDepth=8, seed=1),
    ]
    pipeline = Pipeline(stages=stages).fit(df)
    pipeline.save(work.output)
    expected = [
        row.probability[1] for row in pipeline.transform(df).sort("row_id").collect()
    ]
    imported_model = MllibPipeline(work.output).load(spark)
    assert imported_model.probabilities(build_feature_matrix(rows)) == pytest.approx(
        expected, abs=1e-12
    )


def test_full_and_sampled_configs_differ_in_scaling_and_forest_size(spark):
    rows = [
        {**row, "amount": 100 + row["amount"], "v3": 7.0}
        for row in make_random_rows(500)
    ]
    features = build_feature_matrix(rows)
    df = make_transaction_df(spark, rows)
    shallow, deep, deep_refit = (
        fit_forest(df, config).forest
        for config in (FULL_CONFIG, SAMPLED_CONFIG, SAMPLED_CONFIG)
    )
    assert len(shallow.trees) == 20 and max(map(depth, shallow.trees)) == 5
    assert len(deep.trees) == 100 and max(map(depth, deep.trees)) > 5
    assert not shallow.scaler.centers.any() and shallow.scaler.scales[
        -1
    ] == pytest.approx(features[:, -1].std(ddof=1))
    assert deep.scaler.centers == pytest.approx(features.mean(axis=0))
    assert deep.scaler.scales[-1] == pytest.approx(features[:, -1].std())
    assert (deep.probabilities(features) == deep_refit.probabilities(features)).all()


def test_deep_forest_grows_single_row_leaves_on_large_dataset(spark):
    # The only fraud row has a unique feature combination, and every split value is frequent enough to be a candidate.
    column_exprs = (
        "double(id % 2) AS v1",
        "double(id % 2 = 0 OR id = 1) AS v2",
        "int(id = 1) AS tx_class",
    )
    fit = fit_forest(
        spark.range(120_000).selectExpr(*column_exprs),
        replace(SAMPLED_CONFIG, features_per_split="all"),
        {"V1": "v1", "V2": "v2"},
    )
    assert (fit.rows, fit.frauds) == (120_000, 1)
    assert sum(tree.fraud_shares.max() == 1 for tree in fit.forest.trees) > 50


def test_forest_exceeding_node_limit_fails_unless_rows_are_capped(spark, monkeypatch):
    monkeypatch.setattr("cardsift.operators.forest.MAX_NODES", 600)
    noise_df = make_transaction_df(
        spark,
        [{**row, "tx_class": i % 2} for i, row in enumerate(make_random_rows(2000))],
    )
    with pytest.raises(ValueError, match="the fitted forest"):
        fit_forest(noise_df, replace(SAMPLED_CONFIG, tree_count=4))
    assert (
        150
        < fit_forest(noise_df, replace(SAMPLED_CONFIG, tree_count=4, max_rows=200)).rows
        < 250
    )


def test_fit_is_independent_of_input_partitioning(spark):
    rows = make_random_rows(3000)
    df = make_transaction_df(spark, rows + rows[:1] * 2500)
    coalesced, repartitioned = (
        fit_forest(input_df, FULL_CONFIG)
        for input_df in (df.coalesce(1), df.repartition(8))
    )
    assert coalesced.rows == repartitioned.rows == 5500
    assert (
        coalesced.forest.probabilities(build_feature_matrix(rows))
        == repartitioned.forest.probabilities(build_feature_matrix(rows))
    ).all()


def test_duplicate_rows_are_partitioned_deterministically_without_skew(spark):
    rows = make_random_rows(600)
    df = make_transaction_df(spark, rows + rows[:1] * 1400).select(
        *FEATURE_COLUMNS, "tx_class"
    )
    coalesced, repartitioned = (
        in_fixed_order(input_df, 2000, rows_per_task=250)
        .withColumn("task", spark_partition_id())
        .collect()
        for input_df in (df.coalesce(1), df.repartition(8))
    )
    assert coalesced == repartitioned and sorted(
        row[:-1] for row in coalesced
    ) == sorted(map(tuple, df.collect()))
    assert max(np.bincount([row.task for row in coalesced])) < 350


def test_fit_scans_input_twice_and_leaves_nothing_cached(spark):
    df = make_transaction_df(spark, make_random_rows(300))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = df.mapInArrow(count_rows_read, df.schema)
    assert fit_forest(instrumented_df, replace(FULL_CONFIG, tree_count=2)).rows == 300
    assert rows_read.value == 600
    fit_forest(instrumented_df, replace(FULL_CONFIG, tree_count=2))
    assert rows_read.value == 1200


def test_saved_best_model_matches_reported_average_precision(spark, work):
    train_df, validation_df = (
        make_transaction_df(spark, make_random_rows(400, seed)) for seed in (1, 2)
    )
    comparison_df, best_model = experiments.tune_forest(
        train_df, validation_df, tree_counts=(3, 6), depths=(2, 6)
    )
    work.model.save(spark, best_model)
    [reported], [recomputed] = comparison_df.where(
        "chosen"
    ).collect(), experiments.evaluate_forests(
        with_label_counts(validation_df), [work.model.load(spark)]
    )
    assert len(
        best_model.trees
    ) == reported.tree_count and recomputed.average_precision == pytest.approx(
        reported.average_precision
    )


def test_exported_pipeline_matches_model_scores_and_overwrites_previous_export(
    spark, work
):
    rows = [{**row, "v1": 5 + 3 * row["v1"]} for row in make_random_rows(600)]
    df = make_transaction_df(spark, rows)
    forest = fit_forest(df, replace(SAMPLED_CONFIG, tree_count=6)).forest
    for model in (make_stump(), forest):
        export_pipeline(spark, model, work.output)
    scored_df = PipelineModel.load(work.output).transform(
        df.withColumnsRenamed(dict(zip(FEATURE_COLUMNS, FEATURE_KEYS)))
    )
    expected = forest.probabilities(build_feature_matrix(rows))
    assert [
        row.probability[1] for row in scored_df.sort("row_id").collect()
    ] == pytest.approx(expected, abs=1e-12)
    assert MllibPipeline(work.output).load(spark).probabilities(
        build_feature_matrix(rows)
    ) == pytest.approx(expected, abs=1e-12)


@pytest.mark.parametrize(
    "labels, probability", [([0, 0], 0.0), ([1, 1], 1.0), ([], 0.0)]
)
def test_single_class_fit_predicts_that_class(spark, labels, probability):
    fit = fit_forest(
        make_transaction_df(
            spark,
            [{"v1": float(i), "tx_class": label} for i, label in enumerate(labels)],
        ),
        FULL_CONFIG,
    )
    assert (fit.rows, fit.frauds) == (len(labels), sum(labels))
    assert fit.forest.probabilities(np.ones((1, 29))).tolist() == [probability]


def test_training_uses_fallback_path_and_counts_unusable_rows(spark, work, tmp_path):
    lines = [CSV_HEADER, "0," * 30 + "0", "0," * 30 + "2", "," * 30, "oops"]
    (tmp_path / "history.csv").write_text("\n".join(lines))
    result = train.train_full(
        spark, [str(tmp_path / "absent.csv"), str(tmp_path / "history.csv")], work.model
    )
    assert (result.fit.rows, result.unusable_rows, work.model.version(spark)) == (
        1,
        3,
        1,
    )


def test_sampling_excludes_unusable_rows(spark, work, tmp_path):
    line_suffixes = (
        ["1,0"] * 30 + ["1,1"] * 10 + ["1,NaN", "1,3e10", "Infinity,1", "oops,1"] * 5
    )
    (tmp_path / "history.csv").write_text(
        "\n".join([CSV_HEADER, *("0," * 29 + suffix for suffix in line_suffixes)])
    )
    result = train.train_sampled(
        spark, str(tmp_path / "history.csv"), work.model, Fraction(1, 2), FULL_CONFIG
    )
    assert (result.fit.rows, result.fit.frauds, result.unusable_rows) == (20, 5, 20)


def test_no_model_is_saved_without_usable_input(spark, work, tmp_path):
    (tmp_path / "empty.csv").write_text(CSV_HEADER)
    with pytest.raises(FileNotFoundError):
        train.train_sampled(spark, str(tmp_path / "absent.csv"), work.model)
    with pytest.raises(ValueError, match="usable"):
        train.train_sampled(spark, str(tmp_path / "empty.csv"), work.model)
    assert work.model.version(spark) == 0


def test_retraining_reads_only_requested_hourly_partitions(spark, work):
    rows = [{"ingest_hour": f"2025-03-07--0{hour}"} for hour in range(4)]
    rows.append({"ingest_hour": "2025-03-07--01", "v1": NAN})
    make_transaction_df(spark, rows).write.partitionBy("ingest_hour").parquet(
        work.output
    )
    result = train.retrain_from_lake(
        spark, work.output, work.model, Hours("2025-03-07--01", "2025-03-07--02")
    )
    assert (result.fit.rows, result.unusable_rows) == (2, 1)


@pytest.mark.parametrize(
    "plan, source, divisor",
    [
        (plans.train_full_job, "csv_rows", 1),
        (plans.train_sampled_job, "csv_rows", 20),
        (plans.retrain_from_lake_job, "lake_rows", 1),
    ],
)
def test_trained_models_outperform_baseline_rule(
    spark, large_tables, plan, source, divisor
):
    scored_pdf = plan(spark, large_tables.folder).toPandas()
    [(trainable_count,)] = large_tables.rows(
        f"WITH {CSV_ROWS_CTE} SELECT count(*) FROM {source} WHERE {IS_TRAINABLE}"
    )
    scorable_rows = large_tables.rows(
        f"SELECT row_id FROM card_history WHERE {IS_SCORABLE} ORDER BY 1"
    )
    assert sorted(scored_pdf.row_id) == [row_id for (row_id,) in scorable_rows]
    assert set(scored_pdf.training_rows) == {trainable_count // divisor}
    assert (scored_pdf.prediction == (scored_pdf.fraud_probability > 0.5)).all()
    assert_outperforms_baseline_rule(large_tables, scored_pdf)


def test_end_to_end_job_accounts_for_every_line(spark, large_tables):
    results = (
        screening_plans.train_publish_screen_job(spark, large_tables.folder)
        .sort("file_name", "line_no")
        .collect()
    )
    expected = large_tables.rows(
        f"""WITH {CSV_ROWS_CTE} SELECT file_name, line_no, TRY_CAST(trunc(tx_class) AS INTEGER), {IS_SCORABLE}, {IS_TRAINABLE}
        FROM csv_rows WHERE status = 'ok' ORDER BY 1, 2"""
    )
    assert [row[:5] for row in results] == [
        (file_name, line_no, label is not None, label, is_scorable)
        for file_name, line_no, label, is_scorable, _ in expected
    ]
    assert not any(row.alerted and not row.scorable for row in results)
    predictions_and_labels = [
        (row.alerted, row.tx_class)
        for row, (*_, is_trainable) in zip(results, expected)
        if is_trainable
    ]
    assert f1(*zip(*predictions_and_labels)) > compute_baseline_rule_f1(
        large_tables, "csv_rows", f"WITH {CSV_ROWS_CTE}"
    )


def test_end_to_end_job_handles_missing_and_invalid_values(spark, work, tmp_path):
    line_suffixes = ["1,0"] * 20 + [",1.9", "1,", "1,3e10", "1,oops"]
    (tmp_path / "history.csv").write_text(
        "\n".join([CSV_HEADER, *("0," * 29 + suffix for suffix in line_suffixes)])
    )
    deployment = Deployment(work.transactions, work.alerts, work.archive, work.settings)
    result_df = train_publish_and_screen(
        spark, str(tmp_path / "history.csv"), deployment, work.model, work.output
    )
    assert result_df.sort("line_no").drop("file_name").collect() == [
        *((line_no, True, 0, True, False) for line_no in range(2, 22)),
        (22, True, 1, False, False),
        (23, False, None, True, False),
        (24, False, None, True, False),
    ]


def test_cross_validation(spark, large_tables):
    scored_pdf = plans.forest_cross_validation(spark, large_tables.folder).toPandas()
    assert (
        scored_pdf.fold_no.value_counts(normalize=True).between(0.15, 0.25).sum() == 5
    )
    assert_outperforms_baseline_rule(large_tables, scored_pdf)


def test_cross_validation_does_not_leak_duplicates_across_folds(spark):
    noise_rows = [
        {**row, "tx_class": i % 2} for i, row in enumerate(make_random_rows(150))
    ]
    scored_pdf = experiments.cross_validate(
        make_transaction_df(spark, noise_rows * 3), "tx_time", "tx_class"
    ).toPandas()
    assert (
        scored_pdf.groupby("tx_time")[["fold_no", "fraud_probability"]].nunique() == 1
    ).all(axis=None)
    assert roc_area(scored_pdf.fraud_probability, scored_pdf.tx_class) < 0.7


def test_tuning_validates_on_unseen_transactions(spark, large_tables):
    results = plans.forest_tuning(spark, large_tables.folder).collect()
    [expected_counts] = large_tables.rows(f"""SELECT count(*), sum(tx_class)
        FROM (SELECT [{KEY_COLUMNS_SQL}] AS key, tx_class FROM lake_rows WHERE {IS_TRAINABLE}) l
        ANTI JOIN (SELECT [{KEY_COLUMNS_SQL}] AS key FROM card_history WHERE {IS_TRAINABLE}) h
        ON l.key IS NOT DISTINCT FROM h.key""")
    assert [row[:2] for row in results] == [(20, 5), (20, 30), (100, 5), (100, 30)]
    assert {(row.validation_rows, row.validation_frauds) for row in results} == {
        expected_counts
    }
    assert all(row.roc_area >= 0.75 and row.average_precision >= 0.4 for row in results)
    assert [row for row in results if row.chosen] == [
        max(results, key=lambda row: row.average_precision)
    ]


def test_tuning_without_validation_rows_selects_smallest_forest(spark):
    df = make_transaction_df(spark, make_random_rows(60))
    comparison_df, best_model = experiments.tune_forest(df, df, (2, 3), (1, 2))
    expected = [(0, None, i == 0) for i in range(4)]
    assert (
        comparison_df.select("validation_rows", "roc_area", "chosen").collect()
        == expected
    )
    assert len(best_model.trees) == 2 and max(map(depth, best_model.trees)) == 1


def test_class_weighting_improves_fraud_recall(spark, large_tables):
    scored_pdf = plans.balanced_forest(spark, large_tables.folder).toPandas()
    [(expected_weight,)] = large_tables.rows(
        f"SELECT count(*) / (2 * sum(tx_class)) FROM lake_rows WHERE {IS_TRAINABLE}"
    )
    labelled_pdf = scored_pdf[scored_pdf.tx_class.isin([0, 1])]
    fraud_pdf = scored_pdf[scored_pdf.tx_class == 1]
    assert set(scored_pdf.fraud_weight) == {expected_weight}
    assert all(
        roc_area(labelled_pdf[f"{variant}_probability"], labelled_pdf.tx_class) >= 0.85
        for variant in ("plain", "weighted")
    )
    assert (fraud_pdf.weighted_probability > 0.5).sum() > (
        fraud_pdf.plain_probability > 0.5
    ).sum()


def test_training_without_frauds_yields_null_weight_and_no_alerts(spark):
    train_df = make_transaction_df(
        spark, [{"v1": 1.0}, {"v1": 2.0}, {"v1": NAN, "tx_class": 1}]
    )
    test_df = make_transaction_df(
        spark, [{"tx_class": 1}, {"tx_class": 0}, {"v2": None}]
    )
    comparison_df = experiments.compare_class_weights(train_df, test_df, "row_id")
    assert sorted(comparison_df.collect()) == [(0, None, 0.0, 0.0), (1, None, 0.0, 0.0)]
    curve_df = experiments.learning_curve(
        train_df.where("row_id < 2"), ["row_id"], test_df, (5, 50)
    )
    assert curve_df.collect() == [(5, 0, 0, 2, 0.5, 0.0), (50, 1, 0, 2, 0.5, 0.0)]


def test_backtest_scores_each_day_with_model_trained_on_prior_days(spark):
    def make_day_rows(date: str, fraud_value: float) -> list[dict]:
        """Build one day of class-balanced rows separable on every feature, plus two unusable rows."""
        rows = [
            {
                **dict.fromkeys(FEATURE_COLUMNS, fraud_value * (2 * label - 1)),
                "tx_class": label,
            }
            for label in [0, 1] * 20
        ]
        return [
            {**row, "ingest_hour": f"{date}--23"}
            for row in [*rows, {"v1": NAN}, {"tx_class": 2}]
        ]

    lake_df = make_transaction_df(
        spark,
        make_day_rows("2025-03-07", 1.0)
        + make_day_rows("2025-03-08", 1.0)
        + make_day_rows("2025-03-10", -1.0) * 9,
    )
    assert experiments.backtest_daily_retraining(lake_df).collect() == [
        ("2025-03-08", 40, 40, 20, 0, 0, 20, 20),
        ("2025-03-10", 80, 360, 180, 0, 0, 180, 0),
    ]


def test_learning_curve(spark, large_tables):
    [(trainable_count,)] = large_tables.rows(
        f"WITH {CSV_ROWS_CTE} SELECT count(*) FROM csv_rows WHERE {IS_TRAINABLE}"
    )
    curve = plans.sample_size_curve(spark, large_tables.folder).collect()
    assert [row[:2] for row in curve] == [
        (percent, trainable_count * percent // 100) for percent in (5, 20, 50, 100)
    ]
    assert all(
        row.roc_area >= 0.85 and row.f1 > compute_baseline_rule_f1(large_tables)
        for row in curve
        if row.training_frauds >= 50
    )


def test_daily_retraining_outperforms_baseline_rule(spark, large_tables):
    daily_results = plans.daily_retrain_backtest(spark, large_tables.folder).collect()
    expected = large_tables.rows(
        f"""SELECT ingest_hour[:10] AS day, sum(count(*)) OVER (ORDER BY day) - count(*), count(*), sum(tx_class),
            count_if(amount > 2000), count_if(amount > 2000 AND tx_class = 1)
        FROM lake_rows WHERE {IS_TRAINABLE} GROUP BY day ORDER BY day OFFSET 1"""
    )
    assert [day[:6] for day in daily_results] == expected
    for day in daily_results:
        assert day.model_caught <= min(day.model_alerts, day.test_frauds)
        baseline_score = day.rule_caught / (day.rule_alerts + day.test_frauds)
        assert day.model_caught / (day.model_alerts + day.test_frauds) > baseline_score


def test_challenger_is_evaluated_on_last_day(spark, large_tables):
    [promotion] = plans.retrain_and_promote(spark, large_tables.folder).collect()
    daily_counts = large_tables.rows(
        f"SELECT ingest_hour[:10], count(*), sum(tx_class) FROM lake_rows WHERE {IS_TRAINABLE} GROUP BY 1 ORDER BY 1"
    )
    assert promotion[:4] == (
        daily_counts[-1][0],
        sum(row_count for _, row_count, _ in daily_counts[:-1]),
        *daily_counts[-1][1:],
    )
    assert 0.5 <= promotion.challenger_quality <= 1
    assert promotion.promoted == (
        promotion.challenger_quality > promotion.champion_quality
    )


def test_challenger_is_not_promoted_without_improvement(spark, work):
    holdout_rows = [
        {"ingest_hour": "2025-03-08--00", "v1": 2.0 * label, "tx_class": label}
        for label in (0, 1)
    ]
    work.model.save(spark, make_stump())
    promotion = train.retrain_and_promote(
        make_transaction_df(spark, make_random_rows(200) + holdout_rows),
        work.model,
        FULL_CONFIG,
    )
    assert (
        promotion.champion_quality,
        promotion.promoted,
        work.model.version(spark),
    ) == (1.0, False, 1)
    assert train.retrain_and_promote(make_transaction_df(spark, []), work.model) is None


def test_logistic_baseline_matches_newton_method_solution(spark, tables):
    rows = np.array(
        tables.rows(
            f"SELECT {', '.join(FEATURE_COLUMNS)}, tx_class FROM card_history WHERE {IS_TRAINABLE}"
        )
    )
    features, labels = rows[:, :-1], rows[:, -1]
    z = np.column_stack(
        [(features - features.mean(axis=0)) / features.std(axis=0), np.ones(len(rows))]
    )
    weights = np.zeros(30)
    penalty = np.diag([0.01] * 29 + [0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-z @ weights))
        gradient = z.T @ (p - labels) / len(z) + penalty @ weights
        weights -= np.linalg.solve((z.T * p * (1 - p)) @ z / len(z) + penalty, gradient)
    terms = feature_plans.logistic_baseline(spark, tables.folder).collect()
    assert [term.odds_ratio for term in terms] == pytest.approx(
        np.exp(weights), rel=1e-6
    )
    assert {term.row_count for term in terms} == {len(rows)} and terms[
        -1
    ].term_name == "intercept"


def test_logistic_baseline_requires_both_classes_and_ignores_constant_feature(spark):
    assert patterns.logistic_baseline(
        make_transaction_df(spark, [{}, {"v1": 1.0}])
    ).isEmpty()
    terms_df = patterns.logistic_baseline(
        make_transaction_df(
            spark, [{**row, "v3": 0.1} for row in make_random_rows(100)]
        )
    )
    assert terms_df.where("term_name = 'V3'").first().odds_ratio == 1.0


def test_fraud_clusters_converge_to_good_local_optimum(spark, tables):
    fraud_source_sql = f"card_history WHERE tx_class = 1 AND {IS_SCORABLE}"
    points = np.array(
        tables.rows(
            f"SELECT {', '.join(COMPONENT_COLUMNS)} FROM {fraud_source_sql} ORDER BY row_id"
        )
    )
    assignments_pdf = (
        feature_plans.fraud_pattern_clusters(spark, tables.folder)
        .sort("row_id")
        .toPandas()
    )
    assert assignments_pdf.cluster_no.unique().tolist() == [0, 1, 2, 3]
    centroids = np.array(
        [
            points[assignments_pdf.cluster_no == cluster_no].mean(axis=0)
            for cluster_no in range(4)
        ]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == assignments_pdf.cluster_no).all()
    assert assignments_pdf.squared_distance.to_numpy() == pytest.approx(
        squared_distances.min(axis=1)
    )
    assert (
        assignments_pdf.squared_distance.sum()
        <= 0.65 * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize(
    "values, clusters",
    [([], 0), ([0.1] * 5, 1), ([1, 1, 2, 3], 3), ([0] * 300 + [1, 2, 3, 1e6], 4)],
)
def test_cluster_count_matches_distinct_points_up_to_k(spark, values, clusters):
    assignments = patterns.fraud_clusters(
        make_transaction_df(spark, [{"v1": float(v), "tx_class": 1} for v in values])
    ).collect()
    assert len(assignments) == len(values) and {
        row.cluster_no for row in assignments
    } == set(range(clusters))
