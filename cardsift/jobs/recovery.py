"""Repair and reprocess messages rejected by the archive job."""

import json
import logging
import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from cardsift.frames import broadcast_if_small, materialize
from cardsift.functions.fields import with_extra_fields
from cardsift.functions.headers import header
from cardsift.functions.records import decode
from cardsift.operators.alerts import alert_source_columns, rule_and_model_alerts
from cardsift.operators.mapping import Repair, parse_json, repair_payload
from cardsift.schema import (
    AMOUNT_THRESHOLD,
    MESSAGE_KEYS,
    POSITION_COLUMNS,
    TRANSACTION_COLUMNS,
)
from cardsift.sources.csv_tables import NUMBER_PATTERN
from cardsift.sources.folders import recover_interrupted_swap
from cardsift.sources.lake import (
    ALL_HOURS,
    Hours,
    append_hours,
    rebalance_by_hour,
    list_files_by_hour,
    count_rows_by_hour,
    read_lake,
    read_rejects,
    replace_hours,
    validate_new_columns,
)
from cardsift.sources.models import ModelSource
from cardsift.sources.storage import require
from cardsift.sources.tables import MicroBatch
from cardsift.sources.topics import Topic

log = logging.getLogger(__name__)

_MESSAGE_KEY_COLUMNS = ["ingest_hour", *POSITION_COLUMNS]
_ALERT_KEY_COLUMNS = [*POSITION_COLUMNS, "detector"]


def unquote_numbers(payload: bytes | None) -> bytes | str | None:
    """Repair payloads from producers that quote numbers: ``"2500"`` becomes 2500 in a record's known keys.

    The numbers are appended as duplicate keys, which override the quoted values. All other text is unchanged.
    """
    try:
        text = (payload or b"").decode()
        record = parse_json(text)
    except ValueError:
        return payload
    if not isinstance(record, dict):
        return payload
    string_fields = {
        key: record[key] for key in MESSAGE_KEYS if isinstance(record.get(key), str)
    }
    numeric_fields = {
        key: float(value)
        for key, value in string_fields.items()
        if re.fullmatch(NUMBER_PATTERN, value)
    }
    return (
        f"{text.rstrip()[:-1]}, {json.dumps(numeric_fields)[1:]}"
        if numeric_fields
        else payload
    )


@dataclass(frozen=True)
class LateScreening:
    """Applies the amount rule and the model to messages they could not evaluate before repair."""

    sink: Topic
    model: ModelSource
    threshold: float = AMOUNT_THRESHOLD

    def raise_alerts(self, repaired_df: DataFrame) -> None:
        """Publish the alerts triggered by each repaired ``payload``, skipping those already in the topic.

        Alerts that the ``original`` payload also triggers are left to the streaming job, regardless of its lag.
        """
        spark = repaired_df.sparkSession
        forest = self.model.load(spark)
        key_columns = [*alert_source_columns(), header("detector").alias("detector")]

        def build_alerts(payload_col: str) -> DataFrame:
            messages = repaired_df.select(
                *POSITION_COLUMNS,
                "sent_at",
                col(payload_col).cast("string").alias("payload"),
            )
            return rule_and_model_alerts(messages, forest, self.threshold).select(
                "*", *key_columns
            )

        candidates_df = materialize(
            build_alerts("payload").join(
                build_alerts("original").select(_ALERT_KEY_COLUMNS),
                _ALERT_KEY_COLUMNS,
                "left_anti",
            ),
            "due",
        )
        self.sink.prepare(spark)
        published_df = (
            self.sink.read(spark)
            .select(key_columns)
            .join(
                broadcast_if_small(candidates_df.select(_ALERT_KEY_COLUMNS)),
                _ALERT_KEY_COLUMNS,
                "left_semi",
            )
        )
        self.sink.publish(
            candidates_df.join(published_df, _ALERT_KEY_COLUMNS, "left_anti").select(
                "payload", "headers"
            )
        )


def _find_archived_rejects(
    spark: SparkSession, lake: str, rejects_df: DataFrame
) -> DataFrame:
    """Return the keys of rejects that an interrupted run already appended to the lake."""
    hours = sorted(count_rows_by_hour(rejects_df))
    lake_df = read_lake(spark, lake, Hours(*hours[:1], *hours[-1:])).filter(
        col("ingest_hour").isin(hours)
    )
    return lake_df.select(_MESSAGE_KEY_COLUMNS).join(
        broadcast_if_small(rejects_df.select(_MESSAGE_KEY_COLUMNS)),
        _MESSAGE_KEY_COLUMNS,
        "left_semi",
    )


def recover_rejects(
    spark: SparkSession,
    rejects: str,
    lake: str,
    repair: Repair,
    hours: Hours = ALL_HOURS,
    unlabelled_class: int | None = 0,
    screening: LateScreening | None = None,
    further: Mapping[str, Column] | None = None,
) -> dict[str, int]:
    """Move rejects that pass type validation after ``repair`` to their Parquet lake partitions; return counts per hour.

    ``repair`` takes the raw payload bytes and returns the payload to retry. Remaining rejects keep their original
    bytes and rejection reason. If ``screening`` is given, alerts missed because of the invalid payloads are published.
    ``further`` specifies the ``Field`` values that the archive stores as extra columns.

    Alerts are published first, then rows are appended, and rejects are deleted last. Each step is idempotent,
    so the job can be interrupted and rerun at any point.
    """
    for location, description in ((rejects, "reject table"), (lake, "lake")):
        recover_interrupted_swap(require(spark, location, description))
    rejects_df = read_rejects(spark, rejects, hours)
    archived_keys = materialize(
        _find_archived_rejects(spark, lake, rejects_df), "recovered-earlier"
    )
    retry_df = rejects_df.join(
        archived_keys, _MESSAGE_KEY_COLUMNS, "left_anti"
    ).withColumnRenamed("payload", "original")
    retry_df = retry_df.withColumn("payload", repair_payload(col("original"), repair))
    repaired_df = decode(retry_df, unlabelled_class=unlabelled_class).filter("is_typed")
    repaired_df = with_extra_fields(repaired_df, further or {})
    if further:
        validate_new_columns(spark, lake, repaired_df.schema["further"].dataType)
    row = struct(
        *POSITION_COLUMNS, *TRANSACTION_COLUMNS, "further.*", "ingest_hour"
    ).alias("row")
    repaired_df = materialize(
        repaired_df.select(
            *_MESSAGE_KEY_COLUMNS, row, "sent_at", "original", "payload"
        ),
        "recovered",
    )
    recovered_keys = archived_keys.union(repaired_df.select(_MESSAGE_KEY_COLUMNS))
    if counts := count_rows_by_hour(recovered_keys):
        if screening:
            screening.raise_alerts(repaired_df)
        append_hours(repaired_df.select("row.*"), lake, MicroBatch(uuid.uuid4().hex))
        files_by_hour = list_files_by_hour(spark, rejects, counts)
        affected_df = read_rejects(spark, rejects, hours).filter(
            col("ingest_hour").isin(list(counts))
        )
        remaining_df = rebalance_by_hour(
            affected_df.join(recovered_keys, _MESSAGE_KEY_COLUMNS, "left_anti")
        )
        replace_hours(
            remaining_df, rejects, counts.__contains__, files_read=files_by_hour
        )
    log.info(
        "recovered %d messages in %d hours of %s",
        sum(counts.values()),
        len(counts),
        lake,
    )
    return counts
