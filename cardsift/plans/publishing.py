"""Plans that publish CSV exports to the transactions topic and audit the resulting messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardsift.functions.headers import header
from cardsift.functions.records import decode
from cardsift.jobs.publish import PublishReport, load_history, publish_history
from cardsift.operators import delivery, history, messages
from cardsift.plans.dataset import Dataset, Workspace
from cardsift.schema import TRANSACTION_COLUMNS, TRANSACTIONS_TOPIC
from cardsift.sources.history import open_history
from cardsift.sources.storage import Path
from cardsift.sources.tables import replace_table


def publish_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the CSV history and return each message with its source file and line number."""
    workspace = Workspace(spark, "publish")
    publish_history(
        spark,
        Dataset(spark, data_dir).history_lines,
        workspace.transactions,
        PublishReport(workspace.output),
    )
    return decode(
        workspace.transactions.read(spark), ["Time", "Amount", "Class"]
    ).select(
        header("file_name"),
        header("line_no", "bigint"),
        "payload",
        "tx_time",
        "amount",
        col("class_number").alias("tx_class"),
    )


def history_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV history into a typed table, with a status column that flags malformed lines."""
    history_df = load_history(
        spark,
        Dataset(spark, data_dir).history_lines,
        Workspace(spark, "history").output,
    )
    return history_df.select(*history.LINE_ID, "status", *TRANSACTION_COLUMNS)


def history_csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type and the value counts by type for each CSV file and column."""
    return history.infer_column_types(
        open_history(spark, Dataset(spark, data_dir).history_lines).lines
    )


def publish_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the publisher's delivery reports by topic, partition and error."""
    return delivery.summarise_deliveries(Dataset(spark, data_dir).delivery_reports())


def publish_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return acknowledged messages missing from the topic, and topic messages with no acknowledgement."""
    data = Dataset(spark, data_dir)
    return delivery.reconcile_deliveries(
        data.delivery_reports(), data.transactions.read(spark), TRANSACTIONS_TOPIC
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer group's lag, in messages, per partition of both topics."""
    data = Dataset(spark, data_dir)
    return delivery.consumer_lag(data.offset_commits(), data.both_topics())


def topic_partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message count, offset range and payload bytes per partition of both topics."""
    return delivery.summarise_partitions(Dataset(spark, data_dir).both_topics())


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the messages rejected by each of the rule, model and archive jobs."""
    rejected_df = messages.rejected_messages(
        Dataset(spark, data_dir).transactions.read(spark)
    )
    return replace_table(
        rejected_df, Path(spark, Workspace(spark, "rejects").output), "rejects"
    )


def message_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the topic's keys and JSON types to detect new, missing and mistyped fields."""
    return messages.profile_fields(Dataset(spark, data_dir).transactions.read(spark))


def label_conversion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by raw label format and the class the archive converts it to."""
    return messages.label_conversions(Dataset(spark, data_dir).transactions.read(spark))
