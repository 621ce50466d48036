"""Evaluation metrics for detectors and models on labelled data."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    least,
    lit,
    rint,
    sequence,
    struct,
    try_divide,
    when,
)

from cardsift.frames import create_local_df, union_all
from cardsift.functions.numbers import (
    array_of,
    exceeds,
    sum_finite,
    is_fraud_label,
    is_labelled,
    is_usable,
    label_at,
)
from cardsift.functions.times import ingest_day
from cardsift.operators.alerts import meets_amount_rule
from cardsift.operators.forest import Forest
from cardsift.operators.ordered import running_sums
from cardsift.operators.scoring import (
    as_matrix,
    feature_columns,
    is_flagged,
    score_with_models,
    with_probability,
)
from cardsift.schema import AMOUNT_THRESHOLD, FRAUD_THRESHOLD

_CUTOFFS = 100
_CALIBRATION_BINS = 10
_RATES = ("precision_rate", "recall_rate")


def _sum_where(condition: Column, column: str = "rows") -> Column:
    return coalesce(F.sum(when(condition, col(column))), lit(0))


def compare_rule_and_model(
    df: DataFrame, forest: Forest, threshold: float = AMOUNT_THRESHOLD
) -> DataFrame:
    """Compute confusion matrices for the rule, the model, and their OR and AND combinations in one scan."""
    flags = {
        "by_rule": meets_amount_rule(threshold),
        "by_model": is_flagged(),
        "is_fraud": is_fraud_label(),
    }
    counts = (
        with_probability(df.filter(is_usable()), forest)
        .groupBy(*(flag.alias(name) for name, flag in flags.items()))
        .agg(count("*").alias("rows"), F.sum("amount").alias("amount"))
    )
    placeholder_df = create_local_df(df.sparkSession, [(0,)], "rows bigint")
    rule, model, is_fraud, is_alert = map(col, (*flags, "alerts"))
    detectors = {
        "rule": rule,
        "model": model,
        "either": rule | model,
        "both": rule & model,
    }
    predictions = array(
        *(
            struct(lit(n).alias("detector"), v.alias("alerts"))
            for n, v in detectors.items()
        )
    )
    true_positives = _sum_where(is_alert & is_fraud)
    alerts = _sum_where(is_alert)
    frauds = _sum_where(is_fraud)
    return (
        union_all([counts, placeholder_df])
        .select("*", inline(predictions))
        .groupBy("detector")
        .agg(
            true_positives.alias("true_positives"),
            (alerts - true_positives).alias("false_positives"),
            (frauds - true_positives).alias("false_negatives"),
            _sum_where(~is_alert & ~is_fraud).alias("true_negatives"),
            try_divide(true_positives, alerts).alias("precision_rate"),
            try_divide(true_positives, frauds).alias("recall_rate"),
            try_divide(2 * true_positives, alerts + frauds).alias("f1"),
            _sum_where(~is_alert & is_fraud, "amount").alias("missed_amount"),
        )
    )


def _sweep_thresholds(
    df: DataFrame, placeholder_df: DataFrame, num_steps: int
) -> DataFrame:
    """Compute alert metrics at steps 0 .. ``num_steps - 1``; each row alerts at the first ``passed`` steps.

    Rows are pre-aggregated by ``passed``, so only a few counts are exploded across the steps.
    ``placeholder_df`` has one row for each group that must appear even if it has no input rows.
    """
    group_keys = placeholder_df.drop("rows").columns
    counts = df.groupBy(*group_keys, "passed", is_fraud_label().alias("is_fraud")).agg(
        count("*").alias("rows"), sum_finite("amount").alias("amount")
    )
    is_alert = col("step") < col("passed")
    is_fraud = col("is_fraud")
    true_positives = _sum_where(is_alert & is_fraud)
    return (
        union_all([counts, placeholder_df])
        .withColumn("step", explode(sequence(lit(0), lit(num_steps - 1))))
        .groupBy(*group_keys, "step")
        .agg(
            _sum_where(is_alert).alias("alert_count"),
            true_positives.alias("caught_frauds"),
            try_divide(true_positives, _sum_where(is_alert)).alias("precision_rate"),
            try_divide(true_positives, _sum_where(is_fraud)).alias("recall_rate"),
            try_divide(_sum_where(is_alert & ~is_fraud), _sum_where(~is_fraud)).alias(
                "false_alarm_rate"
            ),
            _sum_where(~is_alert & is_fraud, "amount").alias("missed_amount"),
        )
    )


def sweep_amount_threshold(
    df: DataFrame, step: int = 100, max_amount: int = 10_000
) -> DataFrame:
    """Compute the amount rule's alert counts, precision and recall at each threshold from 0 to ``max_amount``."""
    amount = col("amount")
    nearest_step = rint(least(amount, lit(float(max_amount))) / step).cast("int")
    num_exceeded = when(
        exceeds("amount", 0), nearest_step + (amount > nearest_step * step).cast("int")
    ).otherwise(0)
    placeholder_df = create_local_df(df.sparkSession, [(0,)], "rows bigint")
    metrics = _sweep_thresholds(
        df.filter(is_labelled()).withColumn("passed", num_exceeded),
        placeholder_df,
        max_amount // step + 1,
    )
    return metrics.select(
        (col("step") * step).alias("threshold"), "alert_count", "caught_frauds", *_RATES
    )


def sweep_cutoff(df: DataFrame, forests: Sequence[Forest]) -> DataFrame:
    """Compute each model's alert counts, precision, recall and false alarm rate at each whole-percent cutoff."""
    return _sweep_models(df, forests).drop("missed_amount")


def cutoff_costs(
    df: DataFrame, forests: Sequence[Forest], review_cost: float
) -> DataFrame:
    """Compute the total cost per model and cutoff: the missed fraud amount plus ``review_cost`` per alert."""
    cost = col("missed_amount") + col("alert_count") * review_cost
    return _sweep_models(df, forests).select(
        "model_name",
        "cutoff_percent",
        "alert_count",
        "missed_amount",
        cost.alias("total_cost"),
    )


def _sweep_models(df: DataFrame, forests: Sequence[Forest]) -> DataFrame:
    probability = col("fraud_probability")
    # Multiplication can introduce floating-point error, so compare against the nearest cutoff directly.
    nearest_step = rint(probability * _CUTOFFS).cast("int")
    num_exceeded = nearest_step + (probability > nearest_step / _CUTOFFS).cast("int")
    scored = score_with_models(
        df.filter(is_usable()), forests, "tx_class", "amount"
    ).withColumn("passed", num_exceeded)
    placeholder_df = create_local_df(
        df.sparkSession,
        [(f.name, 0) for f in forests],
        "model_name string, rows bigint",
    )
    return _sweep_thresholds(scored, placeholder_df, _CUTOFFS).withColumnRenamed(
        "step", "cutoff_percent"
    )


def calibration(df: DataFrame, forests: Sequence[Forest]) -> DataFrame:
    """Compare each model's predicted and observed fraud rates across ten probability bins."""
    probability = col("fraud_probability")
    edge_no = rint(probability * _CALIBRATION_BINS).cast("int")
    bin_no = least(
        edge_no - (probability < edge_no / _CALIBRATION_BINS).cast("int"),
        lit(_CALIBRATION_BINS - 1),
    )
    return (
        score_with_models(df.filter(is_usable()), forests, "tx_class")
        .groupBy("model_name", bin_no.alias("bin_no"))
        .agg(
            count("*").alias("row_count"),
            count_if(is_fraud_label()).alias("fraud_count"),
            avg(probability).alias("mean_probability"),
            avg("tx_class").alias("fraud_rate"),
            avg(F.pow(probability - col("tx_class"), 2)).alias("squared_error"),
        )
    )


def with_label_counts(labelled_df: DataFrame) -> DataFrame:
    """Add the ``rows`` and ``frauds`` count columns that ``ranking_quality`` aggregates."""
    return labelled_df.withColumns({"rows": lit(1), "frauds": col("tx_class")})


def ranking_quality(
    scored: DataFrame, group_keys: Sequence[str], score_col: str = "fraud_probability"
) -> DataFrame:
    """Compute exact ROC AUC, average precision and F1 at the alert cutoff for each group.

    The input must have ``rows`` and ``frauds`` count columns. Tied scores are aggregated before sorting,
    so a heavily skewed score contributes only one row.
    """
    counts = scored.groupBy(*group_keys, score_col).agg(
        F.sum("rows").alias("rows"), F.sum("frauds").alias("frauds")
    )
    ranked = running_sums(counts, group_keys, col(score_col).desc(), ["rows", "frauds"])
    positives = col("frauds").cast("double")
    negatives = expr("rows - frauds")
    negatives_above = expr("running_rows - running_frauds") - negatives / 2
    precision = col("running_frauds") / col("running_rows")
    pair_count = F.sum(positives) * F.sum(negatives)
    true_positives = _sum_where(is_flagged(score_col), "frauds")
    alerts = _sum_where(is_flagged(score_col))
    return ranked.groupBy(*group_keys).agg(
        F.sum("rows").alias("row_count"),
        F.sum("frauds").alias("fraud_count"),
        (1 - try_divide(F.sum(positives * negatives_above), pair_count)).alias(
            "roc_area"
        ),
        try_divide(F.sum(positives * precision), F.sum(positives)).alias(
            "average_precision"
        ),
        try_divide(2 * true_positives, alerts + F.sum("frauds")).alias("f1"),
    )


def daily_ranking_quality(lake_df: DataFrame, forests: Sequence[Forest]) -> DataFrame:
    """Compute ranking metrics per ingest day for each model and for a baseline that scores by amount."""
    labelled_df = with_label_counts(lake_df.filter(is_usable())).withColumn(
        "ingest_day", ingest_day()
    )
    keep_cols = ["ingest_day", "rows", "frauds"]
    model_scores = score_with_models(
        labelled_df, forests, *keep_cols, also={"amount": col("amount")}
    )
    scored = model_scores.toDF(*keep_cols, "scorer", "score")
    return ranking_quality(scored, ["scorer", "ingest_day"], "score").drop("f1")


def feature_ablation(df: DataFrame, forest: Forest) -> DataFrame:
    """Measure how the model's alerts change when each feature in turn is set to its scaler center.

    Tasks emit one row of counts per feature and batch instead of 29 rescored copies of each input row.
    """
    names = forest.scaler.feature_names
    count_cols = ["alert_count", "caught_frauds", "lost_alerts", "new_alerts"]
    schema = ", ".join(
        [
            "feature_no bigint",
            *(f"{n} bigint" for n in count_cols),
            "change double, rows bigint",
        ]
    )

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = as_matrix(batch["features"], len(names))
            is_fraud = batch["tx_class"].to_numpy()[:, None] == 1
            baseline, ablated = forest.probabilities(values)[
                :, None
            ], forest.neutral_probabilities(values)
            was_alert, is_alert = baseline > FRAUD_THRESHOLD, ablated > FRAUD_THRESHOLD
            sums = [
                x.sum(axis=0)
                for x in (
                    is_alert,
                    is_alert & is_fraud,
                    was_alert & ~is_alert,
                    is_alert & ~was_alert,
                    abs(ablated - baseline),
                )
            ]
            columns = [np.arange(len(names)), *sums, np.full(len(names), len(values))]
            yield pa.record_batch(
                columns, ["feature_no", *count_cols, "change", "rows"]
            )

    placeholder_df = create_local_df(
        df.sparkSession, [(i, 0, 0, 0, 0, 0.0, 0) for i in range(len(names))], schema
    )
    return (
        df.filter(is_usable())
        .select(array_of(feature_columns(forest.scaler)).alias("features"), "tx_class")
        .mapInArrow(aggregate_batches, schema)
        .unionByName(placeholder_df)
        .groupBy(label_at(names, "feature_no").alias("feature_name"))
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            try_divide(F.sum("change"), F.sum("rows")).alias("mean_change"),
        )
    )
