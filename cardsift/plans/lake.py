"""Plans for lake ingestion, maintenance and profiling."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, count, count_if, lit

from cardsift.frames import create_local_df, materialize, union_all
from cardsift.functions.fields import Field
from cardsift.functions.headers import header
from cardsift.functions.numbers import sum_finite, is_fraud_label, is_usable
from cardsift.functions.records import decode
from cardsift.functions.times import ingest_day
from cardsift.jobs import lake as lake_jobs
from cardsift.jobs.publish import republish_lake
from cardsift.jobs.recovery import LateScreening, recover_rejects, unquote_numbers
from cardsift.operators import lake_reports, quantiles
from cardsift.operators.alerts import alert_source_columns
from cardsift.plans.dataset import Dataset, Workspace
from cardsift.schema import POSITION_COLUMNS, TRANSACTION_COLUMNS
from cardsift.sources.lake import Hours, read_lake
from cardsift.streaming.archive import start_archive


def archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic as Parquet, and read the lake back."""
    workspace = Workspace(spark, "archive")
    start_archive(
        spark,
        Dataset(spark, data_dir).transactions,
        workspace.archive,
        workspace.settings,
    ).wait()
    return workspace.archive.rows(spark).select(
        *POSITION_COLUMNS, "ingest_hour", *TRANSACTION_COLUMNS
    )


def unlabelled_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic with a null class for unlabelled messages, and flag the rows usable for retraining."""
    workspace = Workspace(spark, "unlabelled-archive")
    topic = Dataset(spark, data_dir).transactions
    start_archive(
        spark, topic, workspace.archive, workspace.settings, unlabelled_class=None
    ).wait()
    usable_flag = coalesce(is_usable(), lit(False)).alias("usable")
    return workspace.archive.rows(spark).select(
        *POSITION_COLUMNS, "ingest_hour", *TRANSACTION_COLUMNS, usable_flag
    )


def archive_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic with three optional payload fields as extra lake columns."""
    workspace = Workspace(spark, "field-archive")
    topic = Dataset(spark, data_dir).transactions
    extra_columns = {
        "channel": Field("channel").text,
        "device_os": Field("device", "os").text,
        "device_amount": Field("device", "Amount").number,
    }
    start_archive(
        spark, topic, workspace.archive, workspace.settings, further=extra_columns
    ).wait()
    extra_schema = "channel string, device_os string, device_amount double"
    lake_df = read_lake(spark, workspace.archive.lake_location, further=extra_schema)
    return lake_df.select(
        *POSITION_COLUMNS, "ingest_hour", *TRANSACTION_COLUMNS, *extra_columns
    )


def archive_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic as CSV lines, and parse them back losslessly."""
    workspace = Workspace(spark, "text-archive")
    archive = replace(workspace.archive, file_format="csv")
    start_archive(
        spark, Dataset(spark, data_dir).transactions, archive, workspace.settings
    ).wait()
    return archive.rows(spark).select("ingest_hour", *TRANSACTION_COLUMNS)


def rejected_messages_recovery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic, recover messages rejected only for quoted numbers, and return each reject's final status."""
    workspace = Workspace(spark, "recovery")
    archive = workspace.archive
    start_archive(
        spark, Dataset(spark, data_dir).transactions, archive, workspace.settings
    ).wait()
    initial_rejects_df = materialize(
        archive.rejects(spark).select(*POSITION_COLUMNS), "first-rejected"
    )
    recover_rejects(
        spark, archive.rejects_location, archive.lake_location, unquote_numbers
    )
    recovered_df = archive.rows(spark).join(
        initial_rejects_df, list(POSITION_COLUMNS), "left_semi"
    )
    dfs_by_status = {
        "recovered": recovered_df,
        "rejected": archive.rejects(spark).select(*POSITION_COLUMNS),
    }
    messages_df = union_all(
        df.withColumn("status", lit(status)) for status, df in dfs_by_status.items()
    )
    return messages_df.select(
        *POSITION_COLUMNS, "status", "ingest_hour", *TRANSACTION_COLUMNS
    )


def recovered_message_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover and screen messages rejected for quoted numbers, and count the new alerts per message."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "late-alerts")
    archive = workspace.archive
    screening = LateScreening(workspace.alerts, dataset.served_model)
    start_archive(spark, dataset.transactions, archive, workspace.settings).wait()
    initial_rejects_df = materialize(
        archive.rejects(spark).select(*POSITION_COLUMNS), "first-rejected"
    )
    workspace.alerts.prepare(spark)
    recover_rejects(
        spark,
        archive.rejects_location,
        archive.lake_location,
        unquote_numbers,
        screening=screening,
    )
    count_exprs = {
        f"{detector}_alerts": count_if(header("detector") == detector)
        for detector in ("rule", "model")
    }
    alert_counts_df = (
        workspace.alerts.read(spark)
        .groupBy(alert_source_columns())
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    recovered_df = (
        archive.rows(spark)
        .join(initial_rejects_df, list(POSITION_COLUMNS), "left_semi")
        .select(*POSITION_COLUMNS, "amount")
    )
    return recovered_df.join(alert_counts_df, list(POSITION_COLUMNS), "full").fillna(
        0, list(count_exprs)
    )


def object_store_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the lake to a directory that simulates a bucket, and profile each hourly partition of the copy."""
    copy_path = lake_jobs.copy_lake(
        spark, Dataset(spark, data_dir).lake, Workspace(spark, "copy").output
    )
    return lake_reports.hourly_cell_counts(read_lake(spark, copy_path))


def lake_text_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the legacy text lake to Parquet, and read the new lake back."""
    workspace = Workspace(spark, "migration")
    lake_jobs.migrate_text_lake(
        spark,
        Dataset(spark, data_dir).old_lake,
        workspace.output,
        workspace.location("rejects"),
    )
    migrated_df = read_lake(spark, workspace.output, further="line_no bigint")
    return migrated_df.select(
        "ingest_hour", "file_name", "line_no", *TRANSACTION_COLUMNS
    )


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the lake and return each hourly partition's before and after file counts and post-compaction totals."""
    output_path = Workspace(spark, "compaction").output
    file_counts_before = lake_jobs.compact_lake(
        spark, Dataset(spark, data_dir).lake, output_path
    )
    grouped_by_file = read_lake(spark, output_path).groupBy(
        "ingest_hour", "_metadata.file_name"
    )
    return (
        grouped_by_file.agg(
            count("*").alias("rows"),
            count_if(is_fraud_label()).alias("frauds"),
            sum_finite("amount").alias("amount"),
        )
        .join(
            broadcast(
                create_local_df(
                    spark,
                    file_counts_before.items(),
                    "ingest_hour string, files_before bigint",
                )
            ),
            "ingest_hour",
        )
        .groupBy("ingest_hour", "files_before")
        .agg(
            count("*").alias("files_after"),
            F.sum("rows").alias("row_count"),
            F.sum("frauds").alias("fraud_count"),
            F.sum("amount").alias("amount_total"),
        )
    )


def lake_label_correction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the lake, update the copy with the typed history's confirmed labels, and read it back."""
    dataset = Dataset(spark, data_dir)
    copy_path = lake_jobs.copy_lake(
        spark, dataset.lake, Workspace(spark, "correction").output
    )
    lake_jobs.correct_labels(spark, copy_path, dataset.confirmed_labels)
    return read_lake(spark, copy_path).select(
        "ingest_hour", *TRANSACTION_COLUMNS, "previous_class"
    )


def lake_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate retried and replayed transactions into a new lake, and read it back."""
    output_path = Workspace(spark, "deduplication").output
    lake_jobs.deduplicate_lake(spark, Dataset(spark, data_dir).lake, output_path)
    return read_lake(spark, output_path, further="copy_count bigint").select(
        *TRANSACTION_COLUMNS, "ingest_hour", "copy_count"
    )


def lake_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the lake to a topic, and decode the published messages."""
    topic = Workspace(spark, "republish").transactions
    republish_lake(spark, Dataset(spark, data_dir).lake, topic)
    return decode(topic.read(spark)).select(
        header("ingest_hour"), "payload", *TRANSACTION_COLUMNS
    )


def lake_rescore_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the served model's alerts for the whole lake, rerun the latest day, and return the alerts."""
    dataset = Dataset(spark, data_dir)
    output_path = Workspace(spark, "backfill").output
    lake_jobs.backfill_alerts(spark, dataset.lake, dataset.served_model, output_path)
    if latest_day := dataset.lake_rows().agg(F.max(ingest_day())).first()[0]:
        lake_jobs.backfill_alerts(
            spark,
            dataset.lake,
            dataset.served_model,
            output_path,
            Hours.of_day(latest_day),
        )
    alerts_df = read_lake(spark, output_path, further="fraud_probability double")
    return alerts_df.select(
        "ingest_hour", "file_name", "tx_time", "amount", "tx_class", "fraud_probability"
    )


def lake_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise volume, amounts and fraud per hour, including hours with no data."""
    return lake_reports.hourly_summary(Dataset(spark, data_dir).lake_rows())


def lake_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and non-finite values per day and column, and the training rows excluded as a result."""
    return lake_reports.quality_profile(Dataset(spark, data_dir).lake_rows())


def distinct_transactions_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate duplication cheaply by comparing row counts with approximate distinct transaction counts."""
    return lake_reports.estimate_distinct_transactions(
        Dataset(spark, data_dir).lake_rows()
    )


def amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles per day and class."""
    return quantiles.amount_quantiles(Dataset(spark, data_dir).lake_rows())


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-risk transactions per ingest hour for manual review."""
    dataset = Dataset(spark, data_dir)
    return lake_reports.review_queue(
        dataset.lake_rows(), dataset.served_model.load(spark)
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift per feature and ingest day, using the history as the baseline."""
    dataset = Dataset(spark, data_dir)
    return lake_reports.feature_drift(dataset.typed_history(), dataset.lake_rows())
