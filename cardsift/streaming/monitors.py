"""Streaming jobs that monitor topics and maintain small summary tables.

None of them uses a Spark watermark, so late messages are never dropped. State size depends on the
number of time windows, the number of partitions or a fixed limit, never on message volume.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    explode,
    lag,
    lit,
    nth_value,
    posexplode,
    raise_error,
    sqrt,
    to_date,
    try_divide,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from cardsift.frames import cached, collect_small, create_local_df, union_all
from cardsift.functions.numbers import finite_or_null, is_finite, is_scorable, label_at
from cardsift.functions.records import decode
from cardsift.functions.times import (
    UNIX_EPOCH,
    format_day,
    truncate_to_hour,
    seconds_since,
)
from cardsift.operators.alerts import alert_detector, meets_amount_rule, score_messages
from cardsift.operators.forest import Scaler
from cardsift.operators.ordered import with_preceding_max
from cardsift.operators.scoring import is_flagged, scaled_features
from cardsift.schema import (
    AMOUNT_THRESHOLD,
    FEATURE_KEYS,
    POSITION_COLUMNS,
    POSITION_SCHEMA,
)
from cardsift.sources.models import ModelSource
from cardsift.sources.storage import Path, require
from cardsift.sources.tables import (
    MicroBatch,
    BatchTable,
    update_summary,
    merge_partitions,
    read_table,
    replace_table,
)
from cardsift.sources.topics import Topic
from cardsift.streaming.runtime import (
    TABLE_TRIGGER_INTERVAL,
    Job,
    StreamSettings,
    for_each_batch,
)

OUTLIER_Z_THRESHOLD = 4
BURST_GAP_SECONDS = 60
LATE_THRESHOLD_SECONDS = 3600
MAX_AMOUNT_COUNTERS = 2000
MIN_SUPPORT = 0.005

_LATE_MESSAGE_SCHEMA = f"{POSITION_SCHEMA}, tx_time double, seconds_late double"
_WATERMARK_SCHEMA = "partition_no bigint, offset_no bigint, tx_time double"
_COUNTER_SCHEMA = "amount double, messages bigint"
# The null-day partition holds an empty file so readers can infer the schema before the first message arrives.
_NULL_DAY_PARTITION = "day=__HIVE_DEFAULT_PARTITION__"


def read_monitor(spark: SparkSession, location: str) -> DataFrame:
    """Read the day-partitioned table written by a windowed monitor."""
    schema = spark.read.parquet(
        (require(spark, location, "monitor") / _NULL_DAY_PARTITION).location
    ).schema
    return read_table(spark, location, schema.add("day", "string")).drop("day")


def start_alert_rate(
    spark: SparkSession,
    source: Topic,
    model: ModelSource,
    location: str,
    settings: StreamSettings,
    threshold: float = AMOUNT_THRESHOLD,
) -> Job:
    """Count messages, parsed records, rule alerts and model alerts per 15-minute window."""
    matches_rule = meets_amount_rule(threshold)
    rates_df = (
        score_messages(source.stream(spark), model.load(spark))
        .groupBy(window("sent_at", "15 minutes"))
        .agg(
            F.count("*").alias("message_count"),
            count_if("is_record").alias("record_count"),
            count_if(matches_rule).alias("rule_alerts"),
            count_if(is_flagged()).alias("model_alerts"),
            (count_if(matches_rule | is_flagged()) / F.count("*")).alias("alert_rate"),
        )
    )
    return _start_aggregate_upsert(
        _flatten_window_start(rates_df),
        ["window_start"],
        location,
        settings,
        "alert-rate",
    )


def start_model_quality(
    spark: SparkSession,
    source: Topic,
    model: ModelSource,
    location: str,
    settings: StreamSettings,
) -> Job:
    """Track precision and recall on labelled messages over six-hour windows that slide hourly."""
    is_fraud = col("class_number") == 1
    true_positives = count_if(is_flagged() & is_fraud)
    quality_df = (
        score_messages(
            source.stream(spark), model.load(spark), (*FEATURE_KEYS, "Class")
        )
        .filter(col("class_number").isin(0, 1) & col("fraud_probability").isNotNull())
        .groupBy(window("sent_at", "6 hours", "1 hour"))
        .agg(
            F.count("*").alias("labelled_count"),
            true_positives.alias("true_positives"),
            count_if(is_flagged() & ~is_fraud).alias("false_positives"),
            count_if(~is_flagged() & is_fraud).alias("false_negatives"),
            try_divide(true_positives, count_if(is_flagged())).alias("precision_rate"),
            try_divide(true_positives, count_if(is_fraud)).alias("recall_rate"),
        )
    )
    return _start_aggregate_upsert(
        _flatten_window_start(quality_df),
        ["window_start"],
        location,
        settings,
        "quality",
    )


def start_feature_shift(
    spark: SparkSession,
    source: Topic,
    scaler: Scaler,
    location: str,
    settings: StreamSettings,
) -> Job:
    """Track hourly feature drift as z-scores against the center and scale of a model's fitted scaler."""
    z_score = col("z")
    drift_df = (
        decode(source.stream(spark), FEATURE_KEYS)
        .filter(is_scorable())
        .select(
            truncate_to_hour("sent_at").alias("hour_start"),
            scaled_features(scaler).alias("scaled"),
        )
        .select("hour_start", posexplode("scaled").alias("feature_no", "z"))
        .groupBy("hour_start", "feature_no")
        .agg(
            F.count("*").alias("message_count"),
            avg(z_score).alias("mean_shift"),
            sqrt(avg(z_score * z_score)).alias("rms"),
            count_if(F.abs(z_score) > OUTLIER_Z_THRESHOLD).alias("outlier_count"),
        )
        .withColumn("feature_no", label_at(scaler.feature_names, "feature_no"))
        .withColumnRenamed("feature_no", "feature_name")
    )
    return _start_aggregate_upsert(
        drift_df, ["hour_start", "feature_name"], location, settings, "feature-shift"
    )


def start_alert_bursts(
    spark: SparkSession, source: Topic, location: str, settings: StreamSettings
) -> Job:
    """Pre-aggregate each detector's alerts so ``read_alert_bursts`` can sessionize them into bursts.

    Session windows would shuffle all of a detector's alerts to one task. Alerts in a tumbling window of
    ``BURST_GAP_SECONDS`` always share a burst, so the state holds one aggregate per detector and window.
    """
    windows_df = (
        decode(source.stream(spark), ["Amount"])
        .filter("is_record")
        .groupBy(
            window("sent_at", f"{BURST_GAP_SECONDS} seconds"),
            alert_detector().alias("detector"),
        )
        .agg(
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
            F.count("*").alias("alert_count"),
            F.max(finite_or_null("amount")).alias("amount_max"),
        )
    )
    return _start_aggregate_upsert(
        _flatten_window_start(windows_df),
        ["window_start", "detector"],
        location,
        settings,
        "bursts",
    )


def _merge_bursts(
    partial_bursts_df: DataFrame, *partition_columns: Column
) -> DataFrame:
    """Merge each detector's consecutive partial bursts that are at most ``BURST_GAP_SECONDS`` apart."""
    window_spec = Window.partitionBy("detector", *partition_columns).orderBy(
        "first_sent_at"
    )
    previous_end = lag(seconds_since(UNIX_EPOCH, "last_sent_at")).over(window_spec)
    gap_seconds = seconds_since(UNIX_EPOCH, "first_sent_at") - previous_end
    return (
        partial_bursts_df.withColumn("starts_burst", gap_seconds > BURST_GAP_SECONDS)
        .withColumn("burst_no", count_if("starts_burst").over(window_spec))
        .groupBy("detector", *partition_columns, "burst_no")
        .agg(
            F.min("first_sent_at").alias("first_sent_at"),
            F.max("last_sent_at").alias("last_sent_at"),
            F.sum("alert_count").alias("alert_count"),
            F.max("amount_max").alias("amount_max"),
        )
    )


def read_alert_bursts(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per burst of alerts with no gap above ``BURST_GAP_SECONDS``. The last may still be open.

    Windows are merged within each day first. Only a day's first and last bursts can cross a day boundary,
    so the second merge handles at most two rows per detector and day, regardless of volume.
    """
    day = col("day")
    bursts_df = _merge_bursts(
        read_monitor(spark, location).withColumn("day", to_date("window_start")), day
    )
    is_boundary_burst = (col("burst_no") == 0) | (
        col("burst_no") == F.max("burst_no").over(Window.partitionBy("detector", day))
    )
    bursts_df = bursts_df.withColumn("at_edge", is_boundary_burst)
    merged_df = _merge_bursts(bursts_df.filter("at_edge")).drop("burst_no")
    return merged_df.unionByName(
        bursts_df.filter("NOT at_edge").select(*merged_df.columns)
    )


def late_message_table(spark: SparkSession, location: str) -> BatchTable:
    """Return the table of late messages written by ``start_late_messages``."""
    return BatchTable(spark, f"{location}/late", _LATE_MESSAGE_SCHEMA)


def start_late_messages(
    spark: SparkSession,
    source: Topic,
    location: str,
    settings: StreamSettings,
    late_seconds: float = LATE_THRESHOLD_SECONDS,
) -> Job:
    """Store messages more than ``late_seconds`` behind their partition's watermark (its maximum event time so far).

    Each partition's watermark is stored with its highest offset and unioned into the next micro-batch
    as an extra row. Micro-batches must arrive in offset order, as they do on Kafka.
    """
    events_df = (
        decode(source.stream(spark), ["Time"])
        .filter(is_finite("tx_time"))
        .select(*POSITION_COLUMNS, "tx_time")
    )

    def process_batch(
        batch_df: DataFrame, batch: MicroBatch, watermarks_df: DataFrame
    ) -> DataFrame:
        session = batch_df.sparkSession
        with cached(
            union_all([batch_df.withColumn("is_new", lit(True)), watermarks_df])
        ) as combined_df:
            late_df = (
                with_preceding_max(combined_df, "tx_time", "mark")
                .withColumn("seconds_late", col("mark") - col("tx_time"))
                .filter(col("is_new") & (col("seconds_late") > late_seconds))
            )
            # Advance the watermarks first to validate offset order before anything is written.
            new_watermarks_df = create_local_df(
                session,
                collect_small(_advance_watermarks(combined_df), "partitions"),
                _WATERMARK_SCHEMA,
            )
            late_message_table(session, location).append(
                late_df.select(*POSITION_COLUMNS, "tx_time", "seconds_late"), batch
            )
        return new_watermarks_df.coalesce(1)

    return settings.start(
        _build_summary_writer(
            events_df, location, "marks", _WATERMARK_SCHEMA, process_batch
        ),
        "late",
        TABLE_TRIGGER_INTERVAL,
    )


def _advance_watermarks(df: DataFrame) -> DataFrame:
    offset = col("offset_no")
    is_new = col("is_new").isNotNull()
    is_out_of_order = F.min(when(is_new, offset)) <= F.max(when(~is_new, offset))
    max_offset = when(
        is_out_of_order, raise_error("a partition's offsets arrived out of order")
    ).otherwise(F.max(offset))
    return df.groupBy("partition_no").agg(
        max_offset.alias("offset_no"), F.max("tx_time").alias("tx_time")
    )


def start_frequent_amounts(
    spark: SparkSession, source: Topic, location: str, settings: StreamSettings
) -> Job:
    """Count the most frequent amounts with a fixed number of counters (a Misra-Gries summary).

    Each micro-batch is counted exactly and merged into the counters; the largest evicted count is then
    subtracted from them all. The undercount is therefore at most one per ``MAX_AMOUNT_COUNTERS``
    messages, regardless of arrival order. The counter with a null amount holds the total.
    """
    amounts_df = decode(source.stream(spark), ["Amount"]).filter(is_finite("amount"))
    amount, count = col("amount"), col("messages")
    sort_order = [amount.isNotNull(), count.desc(), amount]

    def update_counters(
        batch_df: DataFrame, _: MicroBatch, counters_df: DataFrame
    ) -> DataFrame:
        increments_df = batch_df.select(
            explode(array(amount + 0, lit(None))).alias("amount"),
            lit(1).alias("messages"),
        )
        top_df = (
            union_all([increments_df, counters_df])
            .groupBy("amount")
            .agg(F.sum(count).alias("messages"))
            .orderBy(*sort_order)
            .limit(MAX_AMOUNT_COUNTERS + 2)
        )
        # The limit bounds this unpartitioned window to the total, the retained counters and the first evicted one.
        global_window = Window.orderBy(*sort_order).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        decrement = coalesce(
            nth_value(count, MAX_AMOUNT_COUNTERS + 2).over(global_window), lit(0)
        )
        decremented_df = top_df.withColumn(
            "messages", when(amount.isNull(), count).otherwise(count - decrement)
        )
        return decremented_df.filter(count > 0)

    writer = _build_summary_writer(
        amounts_df.select("amount"),
        location,
        "counters",
        _COUNTER_SCHEMA,
        update_counters,
    )
    return settings.start(writer, "amounts", TABLE_TRIGGER_INTERVAL)


def read_frequent_amounts(
    spark: SparkSession, location: str, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Return every amount with a relative frequency of at least ``min_support``; slightly rarer ones may be included."""
    amount, count = col("amount"), col("messages")
    counters_df = read_table(
        spark,
        (require(spark, location, "monitor") / "counters").location,
        _COUNTER_SCHEMA,
    )
    total = counters_df.filter(amount.isNull()).agg(F.max(count)).scalar()
    return (
        counters_df.filter(amount.isNotNull())
        .select(amount, count.alias("count_estimate"), total.alias("total_count"))
        .filter(
            col("count_estimate")
            >= (min_support - 1 / MAX_AMOUNT_COUNTERS) * col("total_count")
        )
    )


def _build_summary_writer(
    messages_df: DataFrame,
    location: str,
    table_name: str,
    schema: str,
    update_fn: Callable[..., DataFrame],
) -> DataStreamWriter:
    """Build a writer that overwrites a summary table with ``update_fn(batch_df, batch, summary_df)`` once per batch."""

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        spark = batch_df.sparkSession
        update_summary(
            spark,
            Path(spark, location),
            table_name,
            schema,
            batch,
            partial(update_fn, batch_df, batch),
        )

    return for_each_batch(messages_df, process_batch)


def _flatten_window_start(windows_df: DataFrame) -> DataFrame:
    return windows_df.select(
        col("window.start").alias("window_start"), *windows_df.columns[1:]
    )


def _start_aggregate_upsert(
    aggregates_df: DataFrame,
    keys: Sequence[str],
    location: str,
    settings: StreamSettings,
    name: str,
) -> Job:
    """Upsert changed aggregates on ``keys``. The first key is a timestamp that determines the day partition."""

    def upsert(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return existing_df.join(changes_df, list(keys), "left_anti").unionByName(
            changes_df
        )

    def write_batch(changes_df: DataFrame, _: MicroBatch) -> None:
        # The upsert is idempotent, so a replayed micro-batch needs no special handling.
        merge_partitions(changes_df, location, "day", upsert)

    root = Path(aggregates_df.sparkSession, location)
    if not (root / _NULL_DAY_PARTITION).exists():
        replace_table(
            create_local_df(aggregates_df.sparkSession, [], aggregates_df.schema),
            root,
            _NULL_DAY_PARTITION,
        )
    writer = for_each_batch(
        aggregates_df.withColumn("day", format_day(keys[0])), write_batch
    )
    return settings.start(writer.outputMode("update"), name, TABLE_TRIGGER_INTERVAL)
