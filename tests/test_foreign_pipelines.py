"""Tests for user-defined ML pipelines with indexed labels, formulas, and stages that cannot process every row."""

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import (
    IndexToString,
    PolynomialExpansion,
    RFormula,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import Observation
from pyspark.sql.functions import count

from cardsift.jobs.train import PromotionResult, promote_pipeline, train_pipeline
from cardsift.operators.pipelines import Classifier, as_examples
from cardsift.schema import FEATURE_KEYS
from cardsift.sources.pipelines import load_fitted_model, save_pipeline
from cardsift.streaming.custom import start_classifier_alerts
from tests.support import record, make_transaction_df, send_messages
from tests.test_streaming import alerted


def make_fraud_majority_rows(spark):
    """Build rows with fraud as the majority class, so that ``StringIndexer`` assigns it index 0."""
    rows = [{"v1": 5.0, "amount": 9.0, "tx_class": 1}] * 5 + [
        {"v1": -5.0, "amount": 2.0, "tx_class": 0}
    ] * 3
    return make_transaction_df(spark, rows).coalesce(1)


@pytest.mark.parametrize(
    "kind",
    [
        "indexer first",
        "indexer on vectors",
        "indexer last",
        "formula",
        "indexing formula",
    ],
)
def test_predictions_use_original_class_regardless_of_label_indexing(spark, kind):
    df = make_fraud_majority_rows(spark)
    assembler = VectorAssembler(inputCols=list(FEATURE_KEYS), outputCol="features")
    train_df = as_examples(df).selectExpr(*FEATURE_KEYS, "CAST(label AS INT) AS Class")
    indexer = StringIndexer(inputCol="Class", outputCol="label")
    tree = DecisionTreeClassifier()
    label_converter = IndexToString(
        inputCol="prediction", outputCol="name", labels=["1", "0"]
    )
    stages = {
        "indexer first": [indexer, assembler, tree, label_converter],
        "indexer on vectors": [indexer, tree],
        "indexer last": [assembler, indexer, tree],
        "formula": [RFormula(formula="Class ~ V1 + Amount"), tree],
        "indexing formula": [
            RFormula(formula="Class ~ V1 + Amount", forceIndexLabel=True),
            tree,
        ],
    }[kind]
    model = Pipeline(stages=stages).fit(
        assembler.transform(train_df) if kind == "indexer on vectors" else train_df
    )
    scored_df = (
        Classifier.of(spark, model)
        .score(df)
        .select("tx_class", "prediction", "fraud_probability")
    )
    assert sorted(scored_df.collect()) == [(0, 0, 0)] * 3 + [(1, 1, 1)] * 5


def test_invalid_stage_input_does_not_fail_stream(spark, work):
    stages = [
        SQLTransformer(statement="SELECT *, ln(Amount) AS size FROM __THIS__"),
        VectorAssembler(inputCols=["V1", "size"], outputCol="features"),
        DecisionTreeClassifier(),
    ]
    Pipeline(stages=stages).fit(as_examples(make_fraud_majority_rows(spark))).save(
        work.output
    )
    send_messages(
        work.transactions, [record(V1=5, Amount=amount) for amount in (9, 0, 9)]
    )
    start_classifier_alerts(
        spark, work.transactions, work.alerts, work.output, work.settings
    ).wait()
    assert alerted(spark, work) == [0, 2]


def test_forest_trains_on_undeclared_stage_output_columns(spark, work):
    amounts = [float(i) for i in range(-1, 200)]
    df = make_transaction_df(
        spark, [{"amount": amount, "tx_class": int(amount % 2)} for amount in amounts]
    )
    df.write.parquet(work.location("history"))
    derived_columns = (
        "Amount % 2 = 1 AS uneven, ln(Amount) AS `ln.amount`, 'x' AS remark"
    )
    stage = SQLTransformer(
        statement=f"SELECT *, {derived_columns}, pow(Amount - 7, -2) AS pole FROM __THIS__"
    )
    result = train_pipeline(spark, work.location("history"), work.output, [stage])
    assert (result.rows, result.frauds, result.unusable_rows) == (198, 99, 3)
    forest = result.model.stages[-1]
    assert (forest.numFeatures, forest.featureImportances.toArray().argmax()) == (
        32,
        29,
    )
    scored_df = Classifier.of(spark, load_fitted_model(spark, work.output)).score(df)
    assert sorted(row.amount for row in scored_df.collect()) == [
        amount for amount in amounts if amount not in (-1, 0, 7)
    ]


def test_streaming_supports_vector_output_without_size_metadata(spark, work):
    make_fraud_majority_rows(spark).write.parquet(work.location("history"))
    stages = [
        VectorAssembler(inputCols=["V1", "Amount"], outputCol="pair"),
        PolynomialExpansion(inputCol="pair"),
    ]
    assert (
        train_pipeline(spark, work.location("history"), work.output, stages)
        .model.stages[-1]
        .numFeatures
        == 34
    )
    send_messages(work.transactions, [record(V1=-5, Amount=2), record(V1=5, Amount=9)])
    start_classifier_alerts(
        spark, work.transactions, work.alerts, work.output, work.settings
    ).wait()
    assert alerted(spark, work) == [1]


def test_challenger_is_promoted_over_model_that_drops_fraud_rows_but_not_on_tie(
    spark, work
):
    stages = [
        SQLTransformer(statement="SELECT * FROM __THIS__ WHERE Amount > 0"),
        VectorAssembler(inputCols=["V1"], outputCol="features"),
        DecisionTreeClassifier(),
    ]
    save_pipeline(
        spark,
        Pipeline(stages=stages).fit(as_examples(make_fraud_majority_rows(spark))),
        work.output,
    )
    fraud_row = {**dict.fromkeys(map(str.lower, FEATURE_KEYS), 5.0), "tx_class": 1}
    daily_rows = [
        fraud_row,
        fraud_row | {"amount": 0.0},
        {"amount": 2.0},
        {"amount": 3.0},
    ] * 10
    lake_df = make_transaction_df(
        spark,
        daily_rows + [row | {"ingest_hour": "2025-03-08--00"} for row in daily_rows],
    ).coalesce(1)
    first_result, second_result = (
        promote_pipeline(lake_df, work.output, []) for _ in range(2)
    )
    # The original model ranks half of the fraud rows first; the half that it drops rank last.
    assert first_result == PromotionResult("2025-03-08", 40, 40, 20, 0.75, 1.0, True)
    assert second_result == PromotionResult("2025-03-08", 40, 40, 20, 1.0, 1.0, False)


def test_challenger_is_evaluated_in_session_with_observed_metrics(spark, work):
    spark.range(1).observe(Observation(), count("*")).collect()
    stages = [
        VectorAssembler(inputCols=["V1"], outputCol="features"),
        DecisionTreeClassifier(),
    ]
    save_pipeline(
        spark,
        Pipeline(stages=stages).fit(as_examples(make_fraud_majority_rows(spark))),
        work.output,
    )
    daily_rows = [
        {**dict.fromkeys(map(str.lower, FEATURE_KEYS), 5.0), "tx_class": 1},
        {"amount": 2.0},
    ] * 10
    lake_df = make_transaction_df(
        spark,
        daily_rows + [row | {"ingest_hour": "2025-03-08--00"} for row in daily_rows],
    ).coalesce(1)
    assert promote_pipeline(lake_df, work.output, []) == PromotionResult(
        "2025-03-08", 20, 20, 10, 1.0, 1.0, False
    )
