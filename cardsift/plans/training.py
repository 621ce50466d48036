"""Plans for model training and training experiments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cardsift.functions.numbers import is_scorable
from cardsift.jobs import train
from cardsift.operators import experiments, history
from cardsift.operators.scoring import with_prediction
from cardsift.plans.dataset import Dataset, Workspace
from cardsift.sources.history import open_history
from cardsift.sources.models import SavedModel


def _score_history(
    spark: SparkSession, data: Dataset, model: SavedModel, **counts: int
) -> DataFrame:
    """Reload the saved model and score the typed history, which is held out from its training data."""
    return with_prediction(
        data.typed_history().filter(is_scorable()), model.load(spark)
    ).select(
        "row_id",
        "tx_class",
        *(lit(count).cast("bigint").alias(name) for name, count in counts.items()),
        "fraud_probability",
        "prediction",
    )


def train_full_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the small forest on the full CSV history, save it, and score the typed history."""
    data = Dataset(spark, data_dir)
    model = Workspace(spark, "train-full").model
    fit_result = train.train_full(spark, data.history_lines, model).fit
    return _score_history(spark, data, model, training_rows=fit_result.rows)


def train_sampled_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the deep forest on 5% of the CSV history, save it, and score the typed history."""
    data = Dataset(spark, data_dir)
    model = Workspace(spark, "train-sampled").model
    fit_result = train.train_sampled(spark, data.history_lines, model).fit
    return _score_history(
        spark,
        data,
        model,
        training_rows=fit_result.rows,
        training_frauds=fit_result.frauds,
    )


def retrain_from_lake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the small forest on the lake, save it, and score the typed history."""
    data = Dataset(spark, data_dir)
    model = Workspace(spark, "retrain").model
    fit_result = train.retrain_from_lake(spark, data.lake, model).fit
    return _score_history(spark, data, model, training_rows=fit_result.rows)


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a challenger on the lake, compare it with the served model, and return the promotion decision."""
    data = Dataset(spark, data_dir)
    served_model = Workspace(spark, "promotion").model
    served_model.save(spark, data.served_model.load(spark))
    promotion = train.retrain_and_promote(data.lake_rows(), served_model)
    return train.promotions_to_df(spark, [promotion] if promotion else [])


def forest_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the forest and return an out-of-fold score for each labelled row."""
    return experiments.cross_validate(
        Dataset(spark, data_dir).typed_history(), "row_id", "tx_class"
    )


def forest_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate four hyperparameter combinations on the lake's later transactions and save the best forest."""
    data = Dataset(spark, data_dir)
    comparison_df, best_model = experiments.tune_forest(
        data.typed_history(), data.lake_rows()
    )
    Workspace(spark, "tuning").model.save(spark, best_model)
    return comparison_df


def balanced_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the lake with and without class weights, and score the typed history with both models."""
    data = Dataset(spark, data_dir)
    return experiments.compare_class_weights(
        data.lake_rows(), data.typed_history(), "row_id", "tx_class"
    )


def sample_size_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the learning curve for training samples from 5% to 100% of the CSV history."""
    data = Dataset(spark, data_dir)
    train_df = history.filter_usable_rows(
        history.good_rows(open_history(spark, data.history_lines).lines)
    )
    return experiments.learning_curve(train_df, history.LINE_ID, data.typed_history())


def daily_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest daily retraining on the lake, comparing each day's model with the amount rule."""
    return experiments.backtest_daily_retraining(Dataset(spark, data_dir).lake_rows())
