"""Plans for batch scoring and for evaluating the saved models and the amount rule."""

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cardsift.frames import union_all
from cardsift.functions.numbers import is_scorable
from cardsift.operators import evaluation, lake_reports, scoring
from cardsift.plans.dataset import Dataset, Workspace
from cardsift.schema import FEATURE_KEYS, FEATURE_COLUMNS
from cardsift.sources.mllib_export import export_pipeline

REVIEW_COST = 10.0


def model_batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's probability and prediction per row, or nulls for unscorable rows."""
    dataset = Dataset(spark, data_dir)
    scored_df = scoring.score_with_models(
        dataset.typed_history(), dataset.models.load_all(spark), "row_id"
    )
    return scored_df.withColumn("prediction", scoring.is_flagged().cast("int"))


def rule_vs_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare classification metrics for the served model, the amount rule and their combinations."""
    dataset = Dataset(spark, data_dir)
    return evaluation.compare_rule_and_model(
        dataset.typed_history(), dataset.served_model.load(spark)
    )


def amount_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount rule's alert count, precision and recall on the lake at thresholds from 0 to 10,000."""
    return evaluation.sweep_amount_threshold(Dataset(spark, data_dir).lake_rows())


def model_cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's alert count, precision and recall at cutoffs in 1% steps."""
    dataset = Dataset(spark, data_dir)
    return evaluation.sweep_cutoff(
        dataset.typed_history(), dataset.models.load_all(spark)
    )


def cutoff_cost_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total cost per saved model and cutoff on the lake, assuming each review costs 10."""
    dataset = Dataset(spark, data_dir)
    return evaluation.cutoff_costs(
        dataset.lake_rows(), dataset.models.load_all(spark), REVIEW_COST
    )


def model_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily ROC AUC and average precision for each saved model and a raw-amount baseline."""
    dataset = Dataset(spark, data_dir)
    return evaluation.daily_ranking_quality(
        dataset.lake_rows(), dataset.models.load_all(spark)
    )


def model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved models' predicted probabilities with the fraud rates observed in the lake."""
    dataset = Dataset(spark, data_dir)
    return evaluation.calibration(dataset.lake_rows(), dataset.models.load_all(spark))


def alert_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three contributing features for each row flagged by the served model."""
    dataset = Dataset(spark, data_dir)
    return scoring.explain_alerts(
        dataset.typed_history(), dataset.served_model.load(spark), "row_id"
    )


def alert_reason_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the served model's alerts on the lake by day and top contributing feature."""
    dataset = Dataset(spark, data_dir)
    return lake_reports.alert_reason_trend(
        dataset.lake_rows(), dataset.served_model.load(spark)
    )


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how ablating each feature changes the served model's alerts."""
    dataset = Dataset(spark, data_dir)
    return evaluation.feature_ablation(
        dataset.typed_history(), dataset.served_model.load(spark)
    )


def model_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each saved model as an MLlib pipeline, and score the typed history with the reloaded exports."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "export")
    features_df = (
        dataset.typed_history()
        .filter(is_scorable())
        .select("row_id", *FEATURE_COLUMNS)
        .toDF("row_id", *FEATURE_KEYS)
    )
    scored_dfs = []
    for index, forest in enumerate(dataset.models.load_all(spark)):
        export_path = workspace.location(f"model-{index}")
        export_pipeline(spark, forest, export_path)
        scored_dfs.append(
            PipelineModel.load(export_path)
            .transform(features_df)
            .withColumn("model_name", lit(forest.name))
        )
    return union_all(scored_dfs).select(
        "row_id",
        "model_name",
        vector_to_array("probability")[1].alias("fraud_probability"),
        col("prediction").cast("int"),
    )
