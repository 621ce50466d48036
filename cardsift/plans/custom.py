"""Screening plans with user-supplied models, pipeline stages, scorers, map functions and field rules."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cardsift.frames import union_all
from cardsift.functions.fields import Field
from cardsift.functions.headers import header
from cardsift.functions.numbers import is_usable
from cardsift.functions.records import decode
from cardsift.jobs.train import (
    promote_pipeline,
    promotions_to_df,
    train_baseline,
    train_pipeline,
)
from cardsift.operators.alerts import alert_source_columns
from cardsift.operators.pipelines import Classifier
from cardsift.operators.quarantine import GuardedScorer
from cardsift.operators.scoring import is_flagged
from cardsift.operators.stages import Oddness
from cardsift.plans.dataset import Dataset, Workspace
from cardsift.schema import (
    AMOUNT_THRESHOLD,
    COMPONENT_KEYS,
    FEATURE_KEYS,
    POSITION_COLUMNS,
)
from cardsift.sources.pipelines import load_fitted_model
from cardsift.streaming import custom

OUTLIER_COLUMNS = "feature_name string, feature_value double, key_count int"
EXPOSURE_LIMIT = 15


def outlying_components(record: dict) -> Iterator[tuple[str, float, int]]:
    """Example flat-map function that yields a row for each finite component with an absolute value above 4."""
    for key in COMPONENT_KEYS:
        if isinstance(value := record.get(key), float) and 4 < abs(value) < math.inf:
            yield key, value, len(record)


def exposure_score(features: pd.DataFrame, _: None) -> pd.DataFrame:
    """Example scorer that fails the batch on a non-positive amount without identifying the invalid record."""
    amounts = features["Amount"].to_numpy()
    if (amounts <= 0).any():
        raise ValueError("amount not positive")
    return pd.DataFrame({"score": np.abs(features["V13"].to_numpy()) * np.log(amounts)})


def mended_exposure_score(features: pd.DataFrame, resource: None) -> pd.DataFrame:
    """Apply the example scorer to absolute amounts to support refunds. Zero amounts still raise."""
    return exposure_score(features.assign(Amount=features["Amount"].abs()), resource)


def example_field_rules() -> dict[str, Column]:
    """Return example analyst-defined rules on optional fields that only some producers send."""
    amount = Field("Amount").number
    return {
        "device_amount": Field("device", "Amount").number > 100 * amount,
        "device_tag": Field("device", "tags", 1).number == 2,
        "cafe_note": Field("note").text.contains("café"),
        "null_terminal": Field("pos.id").json_type == "null",
        "large_without_channel": (amount > AMOUNT_THRESHOLD)
        & (Field("channel").json_type == "absent"),
    }


def any_model_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the topic with a saved logistic regression and return each score with its alert, if any."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "any-model")
    workspace.alerts.prepare(spark)
    if (
        dataset.typed_history().where(is_usable()).select("tx_class").distinct().count()
        == 2
    ):
        model_path = workspace.location("baseline")
        train_baseline(spark, dataset.confirmed_labels, model_path)
        custom.start_classifier_alerts(
            spark,
            dataset.transactions,
            workspace.alerts,
            model_path,
            workspace.settings,
            workspace.output,
        ).wait()
    scores_df = custom.score_table(spark, workspace.output).read()
    alerts_df = workspace.alerts.read(spark).select(
        *alert_source_columns(), col("payload").alias("alert")
    )
    return scores_df.join(alerts_df, list(POSITION_COLUMNS), "left").select(
        *POSITION_COLUMNS, "amount", "fraud_probability", "alert"
    )


def train_custom_stages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a pipeline with a custom estimator before the scaler and forest, then reload it and score the topic."""
    dataset = Dataset(spark, data_dir)
    model_path = Workspace(spark, "custom-stages").output
    training_result = train_pipeline(
        spark, dataset.confirmed_labels, model_path, [Oddness()]
    )
    classifier = Classifier.of(spark, load_fitted_model(spark, model_path))
    return classifier.score(
        decode(dataset.transactions.read(spark), FEATURE_KEYS), "oddness"
    ).select(
        *POSITION_COLUMNS,
        lit(training_result.rows).cast("bigint").alias("training_rows"),
        "oddness",
        "fraud_probability",
        is_flagged().cast("int").alias("prediction"),
    )


def pipeline_promotion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote a pipeline with a custom estimator if it outperforms the served baseline on the lake's latest day."""
    dataset = Dataset(spark, data_dir)
    model_path = Workspace(spark, "pipeline-promotion").output
    train_baseline(spark, dataset.confirmed_labels, model_path)
    promotion = promote_pipeline(dataset.lake_rows(), model_path, [Oddness()])
    return promotions_to_df(spark, [promotion] if promotion else [])


def _read_scored_messages(
    spark: SparkSession, work: Workspace, tables: custom.Quarantine
) -> DataFrame:
    alerts_df = work.alerts.read(spark).select(
        *alert_source_columns(), lit("alert").alias("status"), header("score", "double")
    )
    return union_all([alerts_df, tables.cleared(spark).read()])


def scorer_failure_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the topic, quarantine records on which the scorer raises, and return each message's status."""
    topic = Dataset(spark, data_dir).transactions
    workspace = Workspace(spark, "quarantine")
    scorer = GuardedScorer(exposure_score, "score double")
    alert_condition = col("score") > EXPOSURE_LIMIT
    custom.start_guarded_scorer_alerts(
        spark,
        topic,
        workspace.alerts,
        scorer,
        alert_condition,
        workspace.output,
        workspace.settings,
    ).wait()
    quarantine = custom.Quarantine(workspace.output, scorer.schema)
    messages_df = union_all(
        [
            _read_scored_messages(spark, workspace, quarantine),
            quarantine.rejects(spark).read(),
        ]
    )
    return messages_df.select(*POSITION_COLUMNS, "status", "score", "error_text")


def quarantine_retry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry the example scorer's failed messages with the corrected scorer and return their final statuses."""
    topic = Dataset(spark, data_dir).transactions
    workspace = Workspace(spark, "quarantine-retry")
    initial_scorer, retry_scorer = (
        GuardedScorer(score_fn, "score double")
        for score_fn in (exposure_score, mended_exposure_score)
    )
    alert_condition = col("score") > EXPOSURE_LIMIT
    quarantine = custom.Quarantine(workspace.output, initial_scorer.schema)
    custom.start_guarded_scorer_alerts(
        spark,
        topic,
        workspace.alerts,
        initial_scorer,
        alert_condition,
        workspace.output,
        workspace.settings,
    ).wait()
    custom.retry_failures(
        spark, workspace.alerts, retry_scorer, alert_condition, workspace.output
    )
    failed_df = quarantine.rejects(spark).read().where("status = 'failed'")
    retried_df = _read_scored_messages(spark, workspace, quarantine).join(
        failed_df, list(POSITION_COLUMNS), "left_semi"
    )
    return union_all(
        [retried_df, quarantine.open_failures(spark, workspace.alerts)]
    ).select(*POSITION_COLUMNS, "status", "score")


def custom_map_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the example flat-map function to each record in the topic and return the output rows."""
    topic = Dataset(spark, data_dir).transactions
    workspace = Workspace(spark, "map")
    custom.start_record_map(
        spark,
        topic,
        outlying_components,
        OUTLIER_COLUMNS,
        workspace.output,
        workspace.settings,
    ).wait()
    return custom.mapped_table(spark, workspace.output, OUTLIER_COLUMNS).read()


def nested_field_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the topic with the example rules on undeclared fields, nested objects and array elements."""
    topic = Dataset(spark, data_dir).transactions
    workspace = Workspace(spark, "field-rules")
    extra_headers = {"device_os": Field("device", "os").text}
    custom.start_field_rule_alerts(
        spark,
        topic,
        workspace.alerts,
        example_field_rules(),
        workspace.settings,
        extra_headers,
    ).wait()
    return workspace.alerts.read(spark).select(
        *alert_source_columns(),
        header("detector").alias("rule_name"),
        header("device_os"),
    )
