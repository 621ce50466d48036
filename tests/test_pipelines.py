"""Tests for fitting, saving and serving MLlib pipelines with arbitrary stages."""

import json

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LinearSVC
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import (
    MaxAbsScaler,
    QuantileDiscretizer,
    SQLTransformer,
    VectorAssembler,
)
from pyspark.ml.tuning import TrainValidationSplit

from cardsift.functions.records import decode
from cardsift.jobs.train import train_pipeline
from cardsift.operators.forest import InvalidModelError
from cardsift.operators.pipelines import Classifier, added_features, as_examples
from cardsift.operators.stages import Oddness
from cardsift.plans import custom
from cardsift.plans.shared_sql import (
    FEATURE_VALUES,
    IS_SCORABLE,
    TRANSACTIONS_CTE,
    IS_TRAINABLE,
)
from cardsift.schema import FEATURE_KEYS
from cardsift.sources.mllib_export import export_pipeline
from cardsift.sources.pipelines import load_fitted_model, save_pipeline
from cardsift.streaming.custom import start_classifier_alerts
from tests.support import (
    NAN,
    make_message_df,
    make_random_rows,
    record,
    roc_area,
    make_transaction_df,
    send_messages,
    inject_move_failure,
    make_stump,
)
from tests.test_streaming import alerted, run_with_replay_and_restart


def history(tables):
    features, labels = zip(
        *tables.rows(
            f"SELECT {FEATURE_VALUES}, tx_class FROM card_history WHERE {IS_TRAINABLE}"
        )
    )
    return np.array(features), np.array(labels)


def load_scorable_messages(tables):
    columns = f"partition_no, offset_no, {FEATURE_VALUES}, class_number, payload"
    rows = tables.rows(
        f"WITH {TRANSACTIONS_CTE} SELECT {columns} FROM messages WHERE {IS_SCORABLE} ORDER BY 1, 2"
    )
    return (
        [row[:2] for row in rows],
        np.array([row[2] for row in rows]),
        [row[3:] for row in rows],
    )


def test_served_logistic_regression_matches_newtons_method(spark, tables):
    features, labels = history(tables)

    def build_design_matrix(values):
        return np.column_stack(
            [
                (values - features.mean(axis=0)) / features.std(axis=0),
                np.ones(len(values)),
            ]
        )

    inputs = build_design_matrix(features)
    weights = np.zeros(30)
    penalty = np.diag([0.01] * 29 + [0])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-inputs @ weights))
        hessian = inputs.T * (probs * (1 - probs)) @ inputs / len(inputs) + penalty
        weights -= np.linalg.solve(
            hessian, inputs.T @ (probs - labels) / len(inputs) + penalty @ weights
        )
    partition_offsets, values, labels_and_payloads = load_scorable_messages(tables)
    rows = (
        custom.any_model_alert_job(spark, tables.folder)
        .sort("partition_no", "offset_no")
        .collect()
    )
    assert [row[:2] for row in rows] == partition_offsets
    assert [row.fraud_probability for row in rows] == pytest.approx(
        1 / (1 + np.exp(-build_design_matrix(values) @ weights)), 1e-4
    )
    for row, (_, payload) in zip(rows, labels_and_payloads):
        expected_alert = (
            json.loads(payload) | {"is_fraud": True}
            if row.fraud_probability > 0.5
            else None
        )
        assert json.loads(row.alert or "null") == expected_alert


def test_fitted_custom_stage_is_saved_with_forest(spark, large_tables):
    features, labels = history(large_tables)
    non_fraud_features, (partition_offsets, values, labels_and_payloads) = features[
        labels == 0
    ], load_scorable_messages(large_tables)
    rows = (
        custom.train_custom_stages_job(spark, large_tables.folder)
        .sort("partition_no", "offset_no")
        .collect()
    )
    assert [row[:3] for row in rows] == [
        (*partition_offset, len(labels)) for partition_offset in partition_offsets
    ]
    expected_anomaly_scores = (
        ((values - non_fraud_features.mean(axis=0)) / non_fraud_features.std(axis=0))
        ** 2
    ).mean(axis=1)
    assert np.allclose(
        [row.oddness for row in rows], expected_anomaly_scores, rtol=1e-10, atol=0
    )
    scores_and_labels = [
        (row.fraud_probability, label)
        for row, (label, _) in zip(rows, labels_and_payloads)
        if label in (0, 1)
    ]
    assert roc_area(*zip(*scores_and_labels)) > 0.9 and all(
        row.prediction == (row.fraud_probability > 0.5) for row in rows
    )


def test_refitted_pipeline_of_transformers_and_estimators_scores_identically_after_reload(
    spark, work
):
    stages = [
        SQLTransformer(statement="SELECT *, V1 - V2 AS gap FROM __THIS__"),
        QuantileDiscretizer(numBuckets=8, inputCol="gap", outputCol="band"),
        Oddness(inputCols=["V1", "V3"], outputCol="odd"),
    ]
    for seed in (1, 2):
        df = make_transaction_df(
            spark, [*make_random_rows(300, seed), {"v1": NAN}, {"tx_class": 2}]
        )
        df.write.parquet(work.location(str(seed)))
        result = train_pipeline(spark, work.location(str(seed)), work.output, stages)
    assert (result.rows, result.unusable_rows, result.model.stages[-1].numFeatures) == (
        300,
        2,
        31,
    )
    fitted_scores, loaded_scores = (
        Classifier.of(spark, model).score(df, "band", "odd").sort("row_id").collect()
        for model in (result.model, PipelineModel.load(work.output))
    )
    assert fitted_scores == loaded_scores and len(loaded_scores) == 301


def test_single_class_training_predicts_that_class_and_empty_input_preserves_model(
    spark, work
):
    fraud_df = make_transaction_df(
        spark, [{"v1": float(i), "tx_class": 1} for i in range(3)]
    )
    fraud_df.write.parquet(work.location("frauds"))
    fraud_df.limit(0).write.parquet(work.location("nothing"))
    train_pipeline(spark, work.location("frauds"), work.output, [Oddness()])
    with pytest.raises(ValueError, match="none of the 0 rows"):
        train_pipeline(spark, work.location("nothing"), work.output, [])
    scored_df = Classifier.of(spark, load_fitted_model(spark, work.output)).score(
        fraud_df, "oddness"
    )
    assert scored_df.select(
        "oddness", "fraud_probability", "prediction"
    ).distinct().collect() == [(0.0, 1.0, 1.0)]


def test_added_features_excludes_intermediate_stage_outputs(spark):
    stages = [
        VectorAssembler(inputCols=["V1"], outputCol="raw"),
        MaxAbsScaler(inputCol="raw", outputCol="tamed"),
    ]
    assert added_features([Pipeline(stages=stages), Oddness()]) == ["tamed", "oddness"]


@pytest.mark.parametrize(
    "kind", ["bare machine", "tuned on vectors", "renamed tree", "exported forest"]
)
def test_each_model_type_scores_in_jvm_and_alerts_exactly_once_across_restarts(
    spark, work, kind
):
    training_df = as_examples(
        make_transaction_df(
            spark, [{"v1": 4.0 * (n % 2) - 1, "tx_class": n % 2} for n in range(8)]
        )
    )
    assembled_df = (
        VectorAssembler(inputCols=list(FEATURE_KEYS), outputCol="x")
        .transform(training_df)
        .coalesce(1)
    )
    if kind == "bare machine":
        LinearSVC(featuresCol="x", maxIter=5).fit(assembled_df).save(work.output)
    elif kind == "tuned on vectors":
        pipeline = Pipeline(
            stages=[
                MaxAbsScaler(inputCol="x", outputCol="features"),
                DecisionTreeClassifier(),
            ]
        )
        tuner = TrainValidationSplit(
            estimator=pipeline, estimatorParamMaps=[{}], evaluator=RegressionEvaluator()
        )
        tuner.setSeed(1).fit(assembled_df.union(assembled_df).union(assembled_df)).save(
            work.output
        )
    elif kind == "renamed tree":
        tree = DecisionTreeClassifier(
            featuresCol="payload", predictionCol="guess", probabilityCol="odds"
        )
        Pipeline(
            stages=[VectorAssembler(inputCols=["V1"], outputCol="payload"), tree]
        ).fit(training_df).save(work.output)
    else:
        export_pipeline(spark, make_stump(), work.output)
    first_batch = [record(V1=5, shop="x"), record(V1=-5), record(V1=5, V2=NAN), None]
    second_batch = [record(V1=5), "{}"]
    run_with_replay_and_restart(
        work,
        lambda: start_classifier_alerts(
            spark, work.transactions, work.alerts, work.output, work.settings
        ),
        {"payloads": first_batch},
        {"payloads": second_batch},
    )
    expected_alerts = record(V1=5, shop="x", is_fraud=True), record(V1=5, is_fraud=True)
    assert alerted(spark, work, "payload") == list(zip((0, 4), expected_alerts))
    scored_df = Classifier.of(spark, load_fitted_model(spark, work.output)).score(
        decode(make_message_df(spark, first_batch + second_batch))
    )
    assert sorted(scored_df.select("offset_no", "prediction").collect()) == [
        (0, 1),
        (1, 0),
        (4, 1),
    ]
    plan = scored_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


def test_missing_unfitted_or_incompatible_model_fails_at_job_startup(
    spark, work, tmp_path
):
    send_messages(work.transactions, [record()])
    LinearSVC().save(f"{tmp_path}/unfitted")
    PipelineModel([VectorAssembler(inputCols=["Shop"], outputCol="features")]).save(
        f"{tmp_path}/unfit"
    )
    (tmp_path / "empty").mkdir()
    expected_errors = {
        "absent": FileNotFoundError,
        "unfitted": InvalidModelError,
        "unfit": InvalidModelError,
        "empty": InvalidModelError,
    }
    for name, error_type in expected_errors.items():
        with pytest.raises(error_type):
            start_classifier_alerts(
                spark,
                work.transactions,
                work.alerts,
                f"{tmp_path}/{name}",
                work.settings,
            )


@pytest.mark.parametrize("move", [1, 2, 3, 4])
def test_interrupted_save_leaves_complete_pipeline(spark, work, monkeypatch, move):
    def save_with_output_col(output_col):
        save_pipeline(
            spark,
            PipelineModel([VectorAssembler(inputCols=["V1"], outputCol=output_col)]),
            work.output,
        )

    def load_output_col():
        return PipelineModel.load(work.output).stages[0].getOutputCol()

    save_with_output_col("old")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        inject_move_failure(patch, move)
        save_with_output_col("new")
    assert load_output_col() in ("old", "new")
    save_with_output_col("newest")
    assert load_output_col() == "newest"
