"""Experiments that train multiple forests and evaluate them on held-out data."""

import math
from collections.abc import Sequence
from dataclasses import replace
from fractions import Fraction
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    lit,
    struct,
)

from cardsift.frames import (
    collect_small,
    concurrently,
    create_local_df,
    materialize,
    union_all,
)
from cardsift.functions.numbers import is_fraud_label, is_scorable, is_usable
from cardsift.functions.times import ingest_day
from cardsift.operators.alerts import meets_amount_rule
from cardsift.operators.evaluation import with_label_counts, ranking_quality
from cardsift.operators.forest import Forest
from cardsift.operators.pipelines import Classifier
from cardsift.operators.sampling import stratified_sample
from cardsift.operators.scoring import (
    fraud_probability,
    fraud_probability_by,
    is_flagged,
    score_with_models,
    with_probability,
)
from cardsift.operators.training import (
    FULL_CONFIG,
    TrainingConfig,
    balanced_class_weight,
    fit_forest,
    fit_forests,
    cache_for_training,
)
from cardsift.operators.transactions import unseen_transactions
from cardsift.schema import FEATURE_COLUMNS

_EMPTY_METRICS = Row(
    row_count=0, fraud_count=0, roc_area=None, average_precision=None, f1=None
)


def evaluate_forests(label_counts: DataFrame, forests: Sequence[Forest]) -> list[Row]:
    """Compute ranking metrics for each forest in a single scan of the input."""
    indexed_forests = [replace(forest, name=str(i)) for i, forest in enumerate(forests)]
    scored = score_with_models(label_counts, indexed_forests, "rows", "frauds")
    results = {
        row.model_name: row for row in ranking_quality(scored, ["model_name"]).collect()
    }
    return [results.get(forest.name, _EMPTY_METRICS) for forest in indexed_forests]


def evaluate_classifiers(
    usable_df: DataFrame, classifiers: Sequence[Classifier]
) -> list[Row]:
    """Compute ranking metrics for each classifier on the same rows, using predictions if it has no probabilities.

    Rows that a model skips are ranked last, so it cannot improve its metrics by dropping hard examples.
    """
    min_score = lit(-math.inf)

    def build_count_delta(score: Column, sign: int) -> Column:
        frauds = (sign * col("tx_class")).alias("frauds")
        return struct(score.alias("fraud_probability"), lit(sign).alias("rows"), frauds)

    def build_model_deltas(model_no: int) -> DataFrame:
        # To avoid a join, count every row at the minimum score, then move each scored row to its actual score.
        deltas = array(
            build_count_delta(min_score, -1),
            build_count_delta(coalesce("fraud_probability", "prediction"), 1),
        )
        deltas_df = (
            classifiers[model_no]
            .score(usable_df.select(*FEATURE_COLUMNS, "tx_class"))
            .select(inline(deltas))
        )
        return (
            usable_df.select(inline(array(build_count_delta(min_score, 1))))
            .union(deltas_df)
            .withColumn("model_no", lit(model_no))
        )

    counts = union_all(map(build_model_deltas, range(len(classifiers)))).groupBy(
        "model_no", "fraud_probability"
    )
    counts = materialize(
        counts.agg(*(F.sum(name).alias(name) for name in ("rows", "frauds"))), "tallies"
    )
    results = {
        row.model_no: row
        for row in ranking_quality(counts.filter("rows > 0"), ["model_no"]).collect()
    }
    return [
        results.get(model_no, _EMPTY_METRICS) for model_no in range(len(classifiers))
    ]


def cross_validate(
    df: DataFrame,
    *keep_cols: str,
    num_folds: int = 5,
    config: TrainingConfig = FULL_CONFIG,
) -> DataFrame:
    """Score each usable row with a scaler and forest fitted on the other folds.

    Folds are assigned by hashing the features, so duplicate transactions cannot leak across folds.
    """
    fold_expr = expr(
        f"CAST(pmod(xxhash64({config.seed}L, {', '.join(FEATURE_COLUMNS)}), {num_folds}) AS INT)"
    )
    folds_df = df.filter(is_usable()).withColumn("fold_no", fold_expr)
    with cache_for_training(folds_df, "fold_no") as cached_df:
        forests = concurrently(
            df.sparkSession,
            lambda fold_no: fit_forest(
                cached_df.filter(col("fold_no") != fold_no), config
            ).forest,
            range(num_folds),
        )
    return folds_df.select(
        *keep_cols,
        "fold_no",
        fraud_probability_by("fold_no", forests).alias("fraud_probability"),
    ).withColumn("prediction", is_flagged().cast("int"))


def tune_forest(
    train_df: DataFrame,
    validation_df: DataFrame,
    tree_counts: Sequence[int] = (20, 100),
    depths: Sequence[int] = (5, 30),
) -> tuple[DataFrame, Forest]:
    """Grid-search tree count and depth on unseen transactions; return the comparison and the best forest.

    All forests are fitted concurrently on one cached DataFrame. The forest with the highest average precision
    is selected, with ties going to the smaller forest.
    """
    train_df = train_df.filter(is_usable())
    param_grid = list(product(sorted(tree_counts), sorted(depths)))
    with cache_for_training(train_df) as cached_df:
        fits = fit_forests(
            cached_df, [TrainingConfig("tuned", *params) for params in param_grid]
        )
    forests = [fit.forest for fit in fits]
    results = evaluate_forests(
        unseen_transactions(validation_df.filter(is_usable()), train_df), forests
    )
    avg_precisions = [
        None if result.roc_area is None else result.average_precision
        for result in results
    ]
    best_index = max(range(len(param_grid)), key=lambda i: avg_precisions[i] or 0)
    comparison = create_local_df(
        train_df.sparkSession,
        [
            (
                *params,
                fits[i].rows,
                result.row_count,
                result.fraud_count,
                result.roc_area,
                avg_precisions[i],
                i == best_index,
            )
            for i, (params, result) in enumerate(zip(param_grid, results))
        ],
        "tree_count int, max_depth int, training_rows bigint, validation_rows bigint, "
        "validation_frauds bigint, roc_area double, average_precision double, chosen boolean",
    )
    return comparison, forests[best_index]


def compare_class_weights(
    train_df: DataFrame, test_df: DataFrame, *keep_cols: str, min_leaf_rows: int = 1
) -> DataFrame:
    """Score the scorable rows of ``test_df`` with an unweighted forest and one with balanced class weights.

    Weights only affect the prediction of a leaf that contains both classes, so they matter more with larger leaves.
    """
    base_config = TrainingConfig("plain", least_leaf_rows=min_leaf_rows)
    configs = [base_config, replace(base_config, name="balanced", balanced=True)]
    with cache_for_training(train_df.filter(is_usable())) as cached_df:
        unweighted, weighted = fit_forests(cached_df, configs)
    fraud_weight = (
        balanced_class_weight(unweighted.rows, unweighted.frauds)
        if unweighted.frauds
        else None
    )
    return test_df.filter(is_scorable()).select(
        *keep_cols,
        lit(fraud_weight).cast("double").alias("fraud_weight"),
        fraud_probability(unweighted.forest).alias("plain_probability"),
        fraud_probability(weighted.forest).alias("weighted_probability"),
    )


def learning_curve(
    usable_df: DataFrame,
    id_columns: Sequence[str],
    test_df: DataFrame,
    percents: Sequence[int] = (5, 20, 50, 100),
) -> DataFrame:
    """Evaluate forests fitted on increasingly large stratified samples of the training data."""
    spark = test_df.sparkSession
    with cache_for_training(usable_df, *id_columns) as cached_df:
        fits = concurrently(
            spark,
            lambda percent: fit_forest(
                stratified_sample(cached_df, Fraction(percent, 100), id_columns),
                FULL_CONFIG,
            ),
            percents,
        )
    results = evaluate_forests(
        with_label_counts(test_df.filter(is_usable())), [fit.forest for fit in fits]
    )
    return create_local_df(
        spark,
        [
            (
                percent,
                fit.rows,
                fit.frauds,
                result.row_count,
                result.roc_area,
                result.f1,
            )
            for percent, fit, result in zip(percents, fits, results)
        ],
        "sample_percent int, training_rows bigint, training_frauds bigint, test_rows bigint, "
        "roc_area double, f1 double",
    )


def archived_days(usable_lake_df: DataFrame) -> list[str]:
    """Return the distinct ingest days in ascending order."""
    return list(rows_per_day(usable_lake_df))


def rows_per_day(usable_lake_df: DataFrame) -> dict[str, int]:
    """Return the row count for each ingest day, ordered by day."""
    return dict(
        sorted(collect_small(usable_lake_df.groupBy(ingest_day()).count(), "days"))
    )


def backtest_daily_retraining(
    lake_df: DataFrame, config: TrainingConfig = FULL_CONFIG
) -> DataFrame:
    """For each day after the first, compare the amount rule with a model fitted on all earlier days."""
    is_rule_alert = meets_amount_rule()
    is_model_alert = is_flagged()
    is_fraud = is_fraud_label()
    conditions = {
        "test_rows": lit(True),
        "test_frauds": is_fraud,
        "rule_alerts": is_rule_alert,
        "rule_caught": is_rule_alert & is_fraud,
        "model_alerts": is_model_alert,
        "model_caught": is_model_alert & is_fraud,
    }

    def backtest_day(usable_df: DataFrame, day: str) -> tuple:
        fit = fit_forest(usable_df.filter(col("ingest_hour") < day), config)
        scored = with_probability(
            usable_df.filter(col("ingest_hour").startswith(day)), fit.forest
        )
        return day, fit.rows, *scored.agg(*map(count_if, conditions.values())).first()

    schema = ", ".join(
        [
            "ingest_day string",
            *(f"{name} bigint" for name in ("training_rows", *conditions)),
        ]
    )
    spark = lake_df.sparkSession
    with cache_for_training(lake_df.filter(is_usable()), "ingest_hour") as cached_df:
        return create_local_df(
            spark,
            concurrently(
                spark, partial(backtest_day, cached_df), archived_days(cached_df)[1:]
            ),
            schema,
        )
