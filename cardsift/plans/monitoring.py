"""Plans that run the streaming monitors on a topic and read their output tables."""

from pyspark.sql import DataFrame, SparkSession

from cardsift.plans.dataset import Dataset, Workspace
from cardsift.streaming import monitors


def stream_alert_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message counts and the combined alert rate of both detectors per 15-minute window."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, "alert-rate")
    monitors.start_alert_rate(
        spark,
        data.transactions,
        data.served_model,
        workspace.output,
        workspace.settings,
    ).wait()
    return monitors.read_monitor(spark, workspace.output)


def stream_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the served model's precision and recall over sliding six-hour windows."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, "quality")
    monitors.start_model_quality(
        spark,
        data.transactions,
        data.served_model,
        workspace.output,
        workspace.settings,
    ).wait()
    return monitors.read_monitor(spark, workspace.output)


def stream_feature_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's hourly drift from the served scaler's training statistics."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, "feature-shift")
    scaler = data.served_model.load_scaler(spark)
    monitors.start_feature_shift(
        spark, data.transactions, scaler, workspace.output, workspace.settings
    ).wait()
    return monitors.read_monitor(spark, workspace.output)


def stream_alert_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each detector's alerts into bursts, so an attack or a replay produces one row."""
    workspace = Workspace(spark, "bursts")
    monitors.start_alert_bursts(
        spark, Dataset(spark, data_dir).alerts, workspace.output, workspace.settings
    ).wait()
    return monitors.read_alert_bursts(spark, workspace.output)


def stream_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages whose event time is over an hour behind an earlier message in the same partition."""
    workspace = Workspace(spark, "late")
    monitors.start_late_messages(
        spark,
        Dataset(spark, data_dir).transactions,
        workspace.output,
        workspace.settings,
    ).wait()
    return monitors.late_message_table(spark, workspace.output).read()


def frequent_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return amounts that make up at least 0.5% of the stream, such as card-testing charges."""
    workspace = Workspace(spark, "amounts")
    monitors.start_frequent_amounts(
        spark,
        Dataset(spark, data_dir).transactions,
        workspace.output,
        workspace.settings,
    ).wait()
    return monitors.read_frequent_amounts(spark, workspace.output)
