"""Jobs that fit a model and save it for the model alert job to load.

Inputs and models may be in an object store, whose endpoint and credentials are read from the environment.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass, replace
from fractions import Fraction

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from cardsift.frames import cached, create_local_df
from cardsift.functions.lines import parse_csv_lines
from cardsift.functions.numbers import is_usable
from cardsift.operators.evaluation import with_label_counts
from cardsift.operators.experiments import (
    archived_days,
    evaluate_forests,
    evaluate_classifiers,
    rows_per_day,
)
from cardsift.operators.history import LINE_ID, good_rows, filter_usable_rows
from cardsift.operators.pipelines import (
    Classifier,
    Stage,
    as_examples,
    fit_flat_pipeline,
    forest_pipeline,
    logistic_pipeline,
)
from cardsift.operators.sampling import StratifiedSampler
from cardsift.operators.training import (
    FULL_CONFIG,
    SAMPLED_CONFIG,
    FitResult,
    TrainingConfig,
    fit_forest,
    in_fixed_order,
)
from cardsift.operators.transactions import merge_examples, training_examples
from cardsift.schema import FEATURE_COLUMNS, TRANSACTION_SCHEMA
from cardsift.sources.history import open_history
from cardsift.sources.lake import ALL_HOURS, Hours, read_lake
from cardsift.sources.models import SavedModel
from cardsift.sources.pipelines import load_fitted_model, save_pipeline
from cardsift.sources.storage import require
from cardsift.sources.tables import merge_partitions, read_table, replace_partitions

log = logging.getLogger(__name__)

SAMPLE_FRACTION = Fraction(5, 100)


@dataclass(frozen=True)
class TrainingResult:
    """The fit result of a training job and the number of unusable input rows."""

    fit: FitResult
    unusable_rows: int


def train_full(
    spark: SparkSession, locations: str | Sequence[str], model: SavedModel
) -> TrainingResult:
    """Fit the small random forest on every usable line of the first readable CSV history."""
    lines = open_history(spark, locations).lines
    line_count = lines.count()
    fit = fit_forest(
        filter_usable_rows(good_rows(lines)), FULL_CONFIG, at_most=line_count
    )
    return save_fitted_model(spark, fit, line_count, fit.rows, model)


def train_sampled(
    spark: SparkSession,
    locations: str | Sequence[str],
    model: SavedModel,
    fraction: Fraction = SAMPLE_FRACTION,
    config: TrainingConfig = SAMPLED_CONFIG,
) -> TrainingResult:
    """Fit the deep random forest on a stratified sample of the usable lines."""
    lines = open_history(spark, locations).lines
    label = when(is_usable(), col("tx_class").cast("int")).alias("tx_class")
    with cached(parse_csv_lines(lines).select(*LINE_ID, label)) as labels:
        sampler = StratifiedSampler(labels, fraction, LINE_ID, config.seed)
        line_count = labels.count()
    # Pre-filter so that only candidate lines for the sample are parsed a second time.
    sample = sampler.take(
        filter_usable_rows(good_rows(lines.filter(sampler.may_take())))
    )
    fit = fit_forest(sample, config, at_most=int(fraction * sampler.population))
    return save_fitted_model(spark, fit, line_count, sampler.population, model)


def retrain_from_lake(
    spark: SparkSession, lake: str, model: SavedModel, hours: Hours = ALL_HOURS
) -> TrainingResult:
    """Fit the small random forest on every usable row archived in ``hours``."""
    lake_df = read_lake(spark, lake, hours)
    row_count = lake_df.count()
    fit = fit_forest(filter_usable_rows(lake_df), FULL_CONFIG, at_most=row_count)
    return save_fitted_model(spark, fit, row_count, fit.rows, model)


def save_fitted_model(
    spark: SparkSession,
    fit: FitResult,
    row_count: int,
    usable_count: int,
    model: SavedModel,
) -> TrainingResult:
    """Save the fitted model, or raise ``ValueError`` if no input rows were usable."""
    if not usable_count:
        raise ValueError(
            f"none of the {row_count} rows is usable; {model.location} is left as it was"
        )
    if not fit.has_both_classes:
        log.warning(
            "the training rows lack a class, so the model always predicts the other"
        )
    model.save(spark, fit.forest)
    log.info(
        "saved a model of %d rows (%d frauds); %d were not usable",
        fit.rows,
        fit.frauds,
        row_count - usable_count,
    )
    return TrainingResult(fit, row_count - usable_count)


@dataclass(frozen=True)
class PipelineTrainingResult:
    """A fitted pipeline with its counts of training rows, frauds and unusable rows."""

    model: PipelineModel
    rows: int
    frauds: int
    unusable_rows: int


def _fit_pipeline(
    df: DataFrame, build_pipeline: Callable[[int], Pipeline]
) -> PipelineTrainingResult:
    usable_count, row_count = df.agg(count_if(is_usable()), count("*")).first()
    if not usable_count:
        raise ValueError(
            f"none of the {row_count} rows is usable; the saved model is left as it was"
        )
    with cached(
        in_fixed_order(
            filter_usable_rows(df).select(*FEATURE_COLUMNS, "tx_class"), usable_count
        )
    ) as ordered_df:
        examples = as_examples(ordered_df)
        model = fit_flat_pipeline(build_pipeline(usable_count), examples)
        train_count, fraud_count = (
            model.transform(examples)
            .agg(count("*"), count_if(col("label") == 1))
            .first()
        )
    return PipelineTrainingResult(
        model, train_count, fraud_count, row_count - train_count
    )


def _fit_and_save(
    df: DataFrame, location: str, build_pipeline: Callable[[int], Pipeline]
) -> PipelineTrainingResult:
    fit = _fit_pipeline(df, build_pipeline)
    save_pipeline(df.sparkSession, fit.model, location)
    log.info(
        "saved a pipeline of %d rows (%d frauds); %d were not usable",
        fit.rows,
        fit.frauds,
        fit.unusable_rows,
    )
    return fit


def train_pipeline(
    spark: SparkSession,
    table: str,
    location: str,
    stages: Sequence[Stage],
    features: Sequence[str] | None = None,
    config: TrainingConfig = FULL_CONFIG,
    hours: Hours = ALL_HOURS,
) -> PipelineTrainingResult:
    """Fit and save a pipeline of ``stages`` (estimators or transformers), a scaler and a random forest.

    ``table`` is a lake or any Parquet table of typed transactions; training uses every usable row in ``hours``.
    ``features`` defaults to the standard features plus the numeric, boolean and vector columns added by the
    stages. Rows with a null or non-finite feature value are counted as unusable.
    """
    if config.balanced or config.max_rows:
        raise ValueError("a pipeline learns from all rows, with equal weights")
    return _fit_and_save(
        read_lake(spark, table, hours),
        location,
        lambda _: forest_pipeline(stages, config, features),
    )


def train_baseline(
    spark: SparkSession, table: str, location: str
) -> PipelineTrainingResult:
    """Fit and save a pipeline of z-score scaling and logistic regression on a table's usable rows."""
    return _fit_and_save(read_lake(spark, table), location, logistic_pipeline)


@dataclass(frozen=True)
class PromotionResult:
    """Result of a champion/challenger comparison by average precision on the last day."""

    test_day: str
    training_rows: int
    test_rows: int
    test_frauds: int
    champion_quality: float | None
    challenger_quality: float | None
    promoted: bool


def promotions_to_df(
    spark: SparkSession, promotions: Sequence[PromotionResult]
) -> DataFrame:
    return create_local_df(
        spark,
        map(astuple, promotions),
        "test_day string, training_rows bigint, test_rows bigint, test_frauds bigint, "
        "champion_quality double, challenger_quality double, promoted boolean",
    )


def retrain_and_promote(
    lake_df: DataFrame,
    served_model: SavedModel,
    config: TrainingConfig = SAMPLED_CONFIG,
) -> PromotionResult | None:
    """Fit a challenger with the last day held out, and promote it if it outperforms the champion on that day.

    Saving is the last step and swaps the model atomically, so a failed run changes nothing.
    Returns None if there are no usable rows.
    """
    spark = lake_df.sparkSession
    usable_df = lake_df.filter(is_usable())
    champion = served_model.load(spark)
    daily_counts = rows_per_day(usable_df)
    if not (days := list(daily_counts)):
        return None
    is_train = col("ingest_hour") < days[-1]
    config = replace(config, name=f"retrained-before-{days[-1]}")
    fit = fit_forest(
        usable_df.filter(is_train),
        config,
        at_most=sum(daily_counts[day] for day in days[:-1]),
    )
    champion_metrics, challenger_metrics = evaluate_forests(
        with_label_counts(usable_df.filter(~is_train)), [champion, fit.forest]
    )
    score = challenger_metrics.average_precision if fit.has_both_classes else None
    promoted = score is not None and score > champion_metrics.average_precision
    if promoted:
        served_model.save(spark, fit.forest)
    promotion = PromotionResult(
        days[-1],
        fit.rows,
        champion_metrics.row_count,
        champion_metrics.fraud_count,
        champion_metrics.average_precision,
        score,
        promoted,
    )
    log.info("%s", promotion)
    return promotion


def promote_pipeline(
    lake_df: DataFrame, location: str, stages: Sequence[Stage]
) -> PromotionResult | None:
    """Like ``retrain_and_promote``, but for a challenger with custom stages and a champion of any model type.

    The last day is held out from all stages. If the training data lacks a class, no challenger is fitted or promoted.
    """
    spark = lake_df.sparkSession
    usable_df = lake_df.filter(is_usable())
    models = [load_fitted_model(spark, location)]
    days = archived_days(usable_df)
    if not days:
        return None
    is_train = col("ingest_hour") < days[-1]
    train_count, class_count = (
        usable_df.filter(is_train).agg(count("*"), count_distinct("tx_class")).first()
    )
    if class_count == 2:
        fit = _fit_pipeline(
            usable_df.filter(is_train), lambda _: forest_pipeline(stages, FULL_CONFIG)
        )
        # Copying drops the forest's training summary, which references the session and is not always serialisable.
        models, train_count = [*models, fit.model.copy()], fit.rows
    champion_metrics, *challenger_metrics = evaluate_classifiers(
        usable_df.filter(~is_train), [Classifier.of(spark, model) for model in models]
    )
    score = challenger_metrics[0].average_precision if challenger_metrics else None
    promoted = score is not None and score > champion_metrics.average_precision
    if promoted:
        save_pipeline(spark, models[-1], location)
    test_counts = champion_metrics.row_count, champion_metrics.fraud_count
    promotion = PromotionResult(
        days[-1],
        train_count,
        *test_counts,
        champion_metrics.average_precision,
        score,
        promoted,
    )
    log.info("%s", promotion)
    return promotion


def create_training_table(history: DataFrame, location: str) -> None:
    """Create a training table with one labelled row per transaction from the typed history."""
    examples = merge_examples(training_examples(history, "history"))
    replace_partitions(examples.hint("rebalance", "tx_day"), location, "tx_day")


def merge_into_training_table(
    spark: SparkSession, lake: str, location: str, hours: Hours = ALL_HOURS
) -> None:
    """Upsert the transactions archived in ``hours`` into the training table.

    The merge is idempotent and hours may be merged in any order. If it is interrupted, each day partition is
    either unchanged or fully merged, and a rerun completes the rest.
    """
    changes = merge_examples(training_examples(read_lake(spark, lake, hours), "lake"))
    merge_partitions(changes, location, "tx_day", merge_examples)


def read_training_table(spark: SparkSession, location: str) -> DataFrame:
    schema = f"{TRANSACTION_SCHEMA}, origin string, last_hour string, tx_day int"
    return read_table(
        spark, require(spark, location, "training table").location, schema
    ).drop("tx_day")
