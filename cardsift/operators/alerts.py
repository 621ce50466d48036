"""Stateless detectors that turn a table or stream of messages into alerts.

An alert carries the original message, so keys unknown to the detectors pass through to downstream consumers.
Each detector returns ``payload`` and ``headers``, ready to publish; the headers identify the detector
and the source message.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, when

from cardsift.functions.encoding import flag_as_fraud
from cardsift.functions.fields import parse_records
from cardsift.functions.headers import header, headers
from cardsift.functions.numbers import exceeds
from cardsift.functions.records import decode, may_exceed
from cardsift.operators.forest import Forest
from cardsift.operators.scoring import is_flagged, with_probability
from cardsift.schema import (
    AMOUNT_THRESHOLD,
    FEATURE_KEYS,
    FRAUD_FLAG,
    TRANSACTION_KEY_COLUMNS,
    NUMERIC_KEYS,
)


def meets_amount_rule(threshold: float = AMOUNT_THRESHOLD) -> Column:
    """Return whether the amount is strictly above the threshold. Infinity matches; NaN and null do not."""
    return exceeds("amount", threshold)


def alert_detector() -> Column:
    """Return ``model`` if a decoded alert's fraud flag is JSON true, otherwise ``rule``."""
    return when(col(FRAUD_FLAG), "model").otherwise("rule")


def alert_headers(detector: Column, **extra_headers: str | Column) -> Column:
    """Build the headers that trace an alert to its detector and source message."""
    return headers(
        detector=detector,
        source_partition="partition_no",
        source_offset="offset_no",
        source_sent_at="sent_at",
        **extra_headers,
    )


def alert_source_columns() -> list[Column]:
    """Return the source message's partition and offset for alerts read from a topic."""
    return [
        header("source_partition", "bigint").alias("partition_no"),
        header("source_offset", "bigint").alias("offset_no"),
    ]


def as_rule_alerts(messages: DataFrame) -> DataFrame:
    """Format messages that already matched the amount rule as alerts."""
    return messages.select("payload", alert_headers(lit("rule")))


def as_model_alerts(
    scored_df: DataFrame,
    model_name: str,
    condition: Column | None = None,
    **extra_headers: str | Column,
) -> DataFrame:
    """Format scored messages matching ``condition`` (default: flagged by probability) as alerts with ``is_fraud`` set."""
    return scored_df.filter(is_flagged() if condition is None else condition).select(
        flag_as_fraud(col("payload")).alias("payload"),
        alert_headers(
            lit("model"),
            model_name=lit(model_name),
            fraud_probability="fraud_probability",
            **extra_headers,
        ),
    )


def filter_large_amounts(
    messages: DataFrame, threshold: float, keys: Sequence[str] = ("Amount",)
) -> DataFrame:
    """Return decoded messages that match the amount rule. A prefilter drops most others without parsing them."""
    return decode(messages.filter(may_exceed("Amount", threshold)), keys).filter(
        meets_amount_rule(threshold)
    )


def rule_alerts(messages: DataFrame, threshold: float = AMOUNT_THRESHOLD) -> DataFrame:
    """Return alerts for large amounts. Other keys are not checked, so an invalid one cannot suppress an alert."""
    return as_rule_alerts(filter_large_amounts(messages, threshold))


def score_messages(
    messages: DataFrame, forest: Forest, keys: Sequence[str] = FEATURE_KEYS
) -> DataFrame:
    """Decode and score messages; ``fraud_probability`` is null for those that cannot be scored."""
    return with_probability(decode(messages, keys), forest)


def model_alerts(messages: DataFrame, forest: Forest) -> DataFrame:
    """Return alerts for the messages that the model flags."""
    return as_model_alerts(score_messages(messages, forest), forest.name)


def rule_and_model_alerts(
    messages: DataFrame, forest: Forest, threshold: float = AMOUNT_THRESHOLD
) -> DataFrame:
    """Run both detectors, parsing each message once. A message that matches both produces two alerts."""
    payload = col("payload")
    detector = col("detector")
    conditions = {"rule": meets_amount_rule(threshold), "model": is_flagged()}
    return _explode_rule_matches(score_messages(messages, forest), conditions).select(
        when(detector == "model", flag_as_fraud(payload))
        .otherwise(payload)
        .alias("payload"),
        alert_headers(detector),
    )


def named_rule_alerts(messages: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return one alert per record and matching rule.

    A rule is a boolean column over ``tx_time``, ``v1`` .. ``v28`` and ``amount``. These are null
    unless the key holds a number other than NaN, so comparisons on missing or invalid values never match.
    """
    records_df = decode(messages, NUMERIC_KEYS).filter("is_record")
    cleaned_df = records_df.selectExpr(
        *messages.columns,
        *(f"nanvl({column}, NULL) AS {column}" for column in TRANSACTION_KEY_COLUMNS),
    )
    return _explode_rule_matches(cleaned_df, rules).select(
        "payload", alert_headers(col("detector"))
    )


def field_rule_alerts(
    messages: DataFrame, rules: Mapping[str, Column], details: Mapping[str, Column]
) -> DataFrame:
    """Return one alert per record and matching rule, with ``details`` as extra headers.

    Rules and details are columns over ``Field`` values, which may reference any key at any depth. A rule may
    reference a detail by name.
    """
    matches_df = _explode_rule_matches(
        parse_records(messages).withColumns(dict(details)), rules
    )
    return matches_df.select("payload", alert_headers(col("detector"), **details))


def _explode_rule_matches(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    if not conditions:
        raise ValueError("give at least one rule")
    matched_names = array(
        *(when(condition, name) for name, condition in conditions.items())
    )
    return df.withColumn("detector", explode(matched_names)).filter(
        col("detector").isNotNull()
    )
