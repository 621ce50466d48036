"""Plans for feature preparation and exploratory analysis of the typed history before training."""

from pyspark.sql import DataFrame, SparkSession

from cardsift.jobs import train
from cardsift.operators import (
    features,
    patterns,
    quantiles,
    sampling,
    splits,
    transactions,
)
from cardsift.plans.dataset import Dataset, Workspace


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of exactly 5%, stratified by class."""
    history_df = (
        Dataset(spark, data_dir)
        .typed_history()
        .select("row_id", "tx_time", "amount", "tx_class")
    )
    return sampling.stratified_sample(history_df, train.SAMPLE_FRACTION, ["row_id"])


def training_set_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each class for unscorable rows, duplicates and conflicting labels."""
    return transactions.audit_training_rows(Dataset(spark, data_dir).typed_history())


def training_set_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the training table from the history, merge the lake into it, and read it back."""
    dataset = Dataset(spark, data_dir)
    table_path = Workspace(spark, "training-table").output
    train.create_training_table(dataset.typed_history(), table_path)
    train.merge_into_training_table(spark, dataset.lake, table_path)
    return train.read_training_table(spark, table_path)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each row to an ordered feature vector and a numeric label."""
    return features.assemble_features(Dataset(spark, data_dir).typed_history())


def feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's scaling statistics: mean, standard deviations and range."""
    return features.feature_moments(Dataset(spark, data_dir).typed_history())


def scale_unit_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each feature by its sample standard deviation, matching the small forest's preprocessing."""
    return features.scale_features(
        Dataset(spark, data_dir).typed_history(), "row_id", centred=False
    )


def scale_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise features to zero mean and unit variance, matching the deep forest's preprocessing."""
    return features.scale_features(
        Dataset(spark, data_dir).typed_history(), "row_id", centred=True
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations across all features and the label."""
    return features.feature_correlations(Dataset(spark, data_dir).typed_history())


def feature_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the edges of 32 equal-frequency bins for each feature."""
    return quantiles.feature_bin_edges(Dataset(spark, data_dir).typed_history())


def best_split_per_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feature's best split threshold by Gini gain, as a candidate static rule."""
    return splits.best_splits(Dataset(spark, data_dir).typed_history())


def gini_tree_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decision tree of depth 5 on all rows, interpretable as a set of rules."""
    return splits.grow_tree(Dataset(spark, data_dir).typed_history())


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's effect on the odds of fraud with logistic regression."""
    return patterns.logistic_baseline(Dataset(spark, data_dir).typed_history())


def fraud_pattern_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group known fraudulent transactions into four clusters for fraud pattern analysis."""
    return patterns.fraud_clusters(Dataset(spark, data_dir).typed_history())
