"""Plans that stream the transactions topic through rules and models."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from cardsift.frames import union_all
from cardsift.functions.headers import header
from cardsift.functions.records import decode
from cardsift.functions.times import truncate_to_hour
from cardsift.jobs.system import (
    Deployment,
    count_screened,
    start_screening,
    train_publish_and_screen,
)
from cardsift.operators.alerts import alert_source_columns
from cardsift.operators.forest import Scaler
from cardsift.plans.dataset import SERVED_MODEL, SHADOW_MODEL, Dataset, Workspace
from cardsift.schema import (
    COMPONENT_COLUMNS,
    FRAUD_FLAG,
    TRANSACTION_KEY_COLUMNS,
    NUMERIC_KEYS,
)
from cardsift.sources.tables import BatchTable
from cardsift.streaming import screening
from cardsift.streaming.phases import summarise_phase_timings, recorded_phases

DEVIATION_SCHEMA = "score double, top_feature string"
DEVIATION_THRESHOLD = 4


def build_example_rules() -> dict[str, Column]:
    """Build example analyst-defined rules for card testing, large refunds and outlier component values."""
    amount = col("amount")
    max_abs_component = expr(
        f"greatest({', '.join(f'abs({column})' for column in COMPONENT_COLUMNS)})"
    )
    return {
        "small_probe": (amount > 0) & (amount <= 1) & (col("v13") < -1.5),
        "large_refund": amount < -1000,
        "extreme_feature": max_abs_component > 12,
    }


def deviation_score(features: pd.DataFrame, scaler: Scaler) -> pd.DataFrame:
    """Example scorer: return each row's mean squared z-score and the feature with the largest absolute z-score."""
    feature_names = np.array(scaler.feature_names)
    z = scaler.apply(features[feature_names].to_numpy())
    return pd.DataFrame(
        {
            "score": (z * z).mean(axis=0),
            "top_feature": feature_names[abs(z).argmax(axis=0)],
        }
    )


def rule_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the amount rule to the topic and return the published alerts."""
    workspace = Workspace(spark, "rule")
    screening.start_rule_alerts(
        spark,
        Dataset(spark, data_dir).transactions,
        workspace.alerts,
        workspace.settings,
    ).wait()
    alerts_df = decode(workspace.alerts.read(spark), ["Amount"])
    return alerts_df.select(
        *alert_source_columns(), "amount", col("payload").alias("alert")
    )


def model_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the topic with the served model and return the published alerts."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, "model")
    screening.start_model_alerts(
        spark,
        data.transactions,
        workspace.alerts,
        data.served_model,
        workspace.settings,
    ).wait()
    alerts_df = decode(workspace.alerts.read(spark), ["Amount"])
    return alerts_df.select(
        *alert_source_columns(), "amount", FRAUD_FLAG, col("payload").alias("alert")
    )


def alerts_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both detectors' alerts to one topic; a message flagged by both appears twice."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, "combined")
    screening.start_combined_alerts(
        spark,
        data.transactions,
        workspace.alerts,
        data.served_model,
        workspace.settings,
    ).wait()
    return decode(workspace.alerts.read(spark), ["Time", "Amount"]).select(
        *alert_source_columns(), header("detector"), "amount", "tx_time", FRAUD_FLAG
    )


def custom_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the topic with the example rules instead of the amount rule."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, "named-rules")
    screening.start_named_rule_alerts(
        spark,
        data.transactions,
        workspace.alerts,
        build_example_rules(),
        workspace.settings,
    ).wait()
    return decode(workspace.alerts.read(spark), ["Amount"]).select(
        *alert_source_columns(), header("detector").alias("rule_name"), "amount"
    )


def custom_scorer_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the topic with the example scorer, passing the served model's scaler as its resource."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, "custom-scorer")
    screening.start_custom_scorer_alerts(
        spark,
        data.transactions,
        workspace.alerts,
        scorer=deviation_score,
        resource=data.served_model.load_scaler(spark),
        score_schema=DEVIATION_SCHEMA,
        alert_when=col("score") > DEVIATION_THRESHOLD,
        settings=workspace.settings,
    ).wait()
    return workspace.alerts.read(spark).select(
        *alert_source_columns(), header("score", "double"), header("top_feature")
    )


def stream_alert_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish amount alerts deduplicated by transaction key and return the flagged transactions."""
    workspace = Workspace(spark, "first-time")
    screening.start_deduplicated_alerts(
        spark,
        Dataset(spark, data_dir).transactions,
        workspace.alerts,
        workspace.settings,
    ).wait()
    return decode(workspace.alerts.read(spark), NUMERIC_KEYS).select(
        *TRANSACTION_KEY_COLUMNS
    )


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the small model in shadow mode alongside the served model and return messages flagged by only one."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, "shadow")
    screening.start_shadow_comparison(
        spark,
        data.transactions,
        data.served_model,
        data.models[SHADOW_MODEL],
        workspace.output,
        workspace.settings,
    ).wait()
    return screening.read_shadow_comparison(spark, workspace.output).withColumnsRenamed(
        {
            "served_probability": f"{SERVED_MODEL}_probability",
            "shadow_probability": f"{SHADOW_MODEL}_probability",
        }
    )


def scored_stream_multi_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the topic once, write to the score, alert and metrics sinks, and summarise all three by hour."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, "scoring")
    scores_table = BatchTable(
        spark, workspace.location("scores"), screening.SCORE_SCHEMA
    )
    metrics_table = BatchTable(
        spark, workspace.location("tap"), screening.HOURLY_COUNTS_SCHEMA
    )
    screening.start_scoring_with_metrics(
        spark,
        data.transactions,
        workspace.alerts,
        data.served_model,
        scores_table,
        metrics_table,
        workspace.settings,
    ).wait()
    sent_at = header("source_sent_at", "timestamp_ntz").alias("sent_at")
    alerts_df = workspace.alerts.read(spark).select(sent_at, header("detector"))
    events_df = union_all([scores_table.read(), alerts_df]).withColumn(
        "hour_start", truncate_to_hour("sent_at")
    )
    return (
        union_all([metrics_table.read(), events_df])
        .groupBy("hour_start")
        .agg(
            F.sum("seen_count").alias("seen_count"),
            F.sum("skipped_count").alias("skipped_count"),
            count("fraud_probability").alias("scored_count"),
            avg("fraud_probability").alias("mean_probability"),
            count("detector").alias("alert_count"),
        )
    )


def screening_fanout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rule, model and archive jobs concurrently and count their outputs per partition."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, "screening")
    deployment = Deployment(
        data.transactions, workspace.alerts, workspace.archive, workspace.settings
    )
    with start_screening(spark, deployment, data.served_model) as jobs:
        jobs.wait()
    return count_screened(spark, deployment)


def stream_phase_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rule, model and archive jobs concurrently and return each job's time per micro-batch phase."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, "phases")
    deployment = Deployment(
        data.transactions, workspace.alerts, workspace.archive, workspace.settings
    )
    with recorded_phases(spark, workspace.output), start_screening(
        spark, deployment, data.served_model
    ) as jobs:
        jobs.wait()
    return summarise_phase_timings(spark, workspace.output)


def train_publish_screen_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on the CSV history and return the outcome of each published line."""
    workspace = Workspace(spark, "system")
    deployment = Deployment(
        workspace.transactions, workspace.alerts, workspace.archive, workspace.settings
    )
    return train_publish_and_screen(
        spark,
        Dataset(spark, data_dir).history_lines,
        deployment,
        workspace.model,
        workspace.output,
    )
