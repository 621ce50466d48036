"""Plans that consume the alert topic and reconcile its alerts with the lake."""

from pyspark.sql import DataFrame, SparkSession

from cardsift.operators import quantiles, transactions
from cardsift.plans.dataset import Dataset, Workspace
from cardsift.schema import FRAUD_FLAG, POSITION_COLUMNS
from cardsift.streaming import feed


def alert_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the alert topic into a table, retaining malformed messages with an error status."""
    workspace = Workspace(spark, "feed")
    feed.start_alert_feed(
        spark, Dataset(spark, data_dir).alerts, workspace.output, workspace.settings
    ).wait()
    return feed.read_alert_feed(spark, workspace.output).select(
        *POSITION_COLUMNS,
        "status",
        "tx_time",
        "amount",
        "tx_class",
        FRAUD_FLAG,
        "alert"
    )


def alert_feed_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the alert consumer from its committed offsets and return the remaining messages."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "resumed-feed")
    feed.start_resumed_feed(
        spark,
        dataset.alerts,
        dataset.offset_commits(),
        workspace.output,
        workspace.settings,
    ).wait()
    return (
        feed.resumed_feed_table(spark, workspace.output)
        .read()
        .select(*POSITION_COLUMNS, "resumed_from", "alert_kind")
    )


def alert_case_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert alerts from the topic into a table with one case per transaction."""
    workspace = Workspace(spark, "cases")
    feed.start_case_table(
        spark, Dataset(spark, data_dir).alerts, workspace.output, workspace.settings
    ).wait()
    return feed.read_cases(spark, workspace.output)


def missed_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived transactions that match the amount rule but have no rule alert."""
    dataset = Dataset(spark, data_dir)
    return transactions.missed_rule_alerts(
        dataset.lake_rows(), dataset.alerts.read(spark)
    )


def alert_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alert outcomes per detector, using the lake's labels as ground truth."""
    dataset = Dataset(spark, data_dir)
    return transactions.summarise_alert_outcomes(
        dataset.lake_rows(), dataset.alerts.read(spark)
    )


def alert_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of transaction-to-alert latency per detector and day."""
    return quantiles.alert_delay_quantiles(Dataset(spark, data_dir).alerts.read(spark))
