"""Validate a topic's messages and profile their schema variations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    expr,
    get,
    inline,
    lit,
    octet_length,
    replace,
    rint,
    struct,
    when,
)

from cardsift.functions.numbers import finite_sql, is_finite, is_scorable
from cardsift.functions.once import let, struct_of
from cardsift.functions.records import decode, record_fields
from cardsift.schema import (
    KEY_TO_COLUMN,
    FEATURE_KEYS,
    TRANSACTION_KEY_COLUMNS,
    MESSAGE_KEYS,
    POSITION_COLUMNS,
)


def _reject_reason() -> Column:
    """Return the rejection reason for a decoded message that is already known to be invalid."""
    return when(col("is_record"), "bad_field").otherwise("not_a_record")


def _first_invalid_archive_key() -> Column:
    """Return the first key that prevents a decoded record from being archived, or null."""
    return when(
        col("is_record") & ~col("is_typed"), coalesce(get("mistyped", 0), lit("Class"))
    )


def archive_rejects(decoded_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return decoded messages that are not correctly typed records, with the rejection reason and raw payload."""
    return decoded_df.filter(~col("is_typed")).select(
        *POSITION_COLUMNS,
        "sent_at",
        _reject_reason().alias("reason"),
        _first_invalid_archive_key().alias("field_name"),
        col("payload").cast("binary"),
        *extra_columns,
    )


def rejected_messages(messages_df: DataFrame) -> DataFrame:
    """Return one row per message and job that rejects it, with the first invalid key.

    The rule job rejects only a mistyped amount, the model job any feature that is not a finite number,
    and the archive job any mistyped number or a non-integer class.
    """
    unscorable_cases = " ".join(
        f"WHEN NOT {finite_sql(KEY_TO_COLUMN[key])} THEN '{key}'"
        for key in FEATURE_KEYS
    )
    invalid_key_by_job = {
        "rule": when(array_contains("mistyped", "Amount"), "Amount"),
        "model": when(col("is_record"), expr(f"CASE {unscorable_cases} END")),
        "archive": _first_invalid_archive_key(),
    }
    validation_results = [
        struct(lit(job).alias("job_name"), invalid_key.alias("field_name"))
        for job, invalid_key in invalid_key_by_job.items()
    ]
    return (
        decode(messages_df)
        .filter(~(col("is_typed") & is_scorable()))
        .select(
            *POSITION_COLUMNS,
            "payload",
            "is_record",
            inline(array(*validation_results)),
        )
        .filter(~col("is_record") | col("field_name").isNotNull())
        .select(
            "job_name",
            *POSITION_COLUMNS,
            _reject_reason().alias("reason"),
            "field_name",
            "payload",
        )
    )


def profile_fields(messages_df: DataFrame) -> DataFrame:
    """Count records per top-level key and JSON type, with their first and last send times.

    Records with exactly the 31 expected keys, all finite numbers, are aggregated under a null key
    and expanded afterwards. Only the remaining records are exploded by key before aggregation.
    """
    colon_count = octet_length("payload") - octet_length(replace("payload", lit(":")))
    matches_schema = is_finite(*TRANSACTION_KEY_COLUMNS, "class_number") & (
        colon_count == len(MESSAGE_KEYS)
    )
    expected_keys = f"array({', '.join(map(repr, MESSAGE_KEYS))})"

    # Deduplicate keys: sort by key and position, then keep the last occurrence of each key.
    sorted_fields = "sort_array(transform(fields, (field, at) -> struct(field.field_name, at, field.value_type)))"
    deduped_fields = "filter(sorted, (field, at) -> NOT (get(sorted, at + 1).field_name <=> field.field_name))"
    present_fields = let(
        {"sorted": sorted_fields},
        f"transform({deduped_fields}, field -> {_field_type_struct('field.field_name', 'field.value_type')})",
    )
    missing_fields = f"transform(array_except({expected_keys}, fields.field_name), key -> {_field_type_struct('key', repr('absent'))})"
    placeholder = f"array({_field_type_struct('NULL', repr('number'))})"
    return (
        decode(messages_df)
        .filter("is_record")
        .select("sent_at", when(~matches_schema, record_fields()).alias("fields"))
        .selectExpr(
            "sent_at",
            f"inline(if(fields IS NULL, {placeholder}, concat({present_fields}, {missing_fields})))",
        )
        .groupBy("field_name", "value_type")
        .agg(
            count("*").alias("records"),
            F.min("sent_at").alias("first"),
            F.max("sent_at").alias("last"),
        )
        .withColumn(
            "field_name",
            expr(
                f"explode(if(field_name IS NULL, {expected_keys}, array(field_name)))"
            ),
        )
        .groupBy(
            "field_name",
            "value_type",
            col("field_name").isin(*MESSAGE_KEYS).alias("in_schema"),
        )
        .agg(
            F.sum("records").alias("message_count"),
            F.min("first").alias("first_sent_at"),
            F.max("last").alias("last_sent_at"),
        )
    )


def _field_type_struct(name: str, value_type: str) -> str:
    return struct_of({"field_name": name, "value_type": value_type})


def label_conversions(messages_df: DataFrame) -> DataFrame:
    """Count records by the raw format of ``Class`` and the label the archive converts it to.

    This shows how many unlabelled messages are stored as legitimate.
    """
    json_type = col("class_type")
    class_number = col("class_number")
    class_form = (
        when(
            json_type == "number",
            when(rint(class_number) == class_number, "whole").otherwise("fraction"),
        )
        .when(json_type.isin("array", "object"), "nested")
        .otherwise(json_type)
    )
    counts_df = (
        decode(messages_df, ["Class"])
        .filter("is_record")
        .groupBy(class_form.alias("class_form"), "tx_class")
        .agg(count("*").alias("message_count"))
    )
    total_records = counts_df.agg(F.sum("message_count")).scalar()
    return counts_df.withColumn("message_share", col("message_count") / total_records)
