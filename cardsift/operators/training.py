"""Fit a scaler and a random forest as one model. Uses MLlib, except for deep trees on large datasets."""

import math
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from cardsift.frames import cached, concurrently, create_local_df
from cardsift.operators.deep_trees import TreeParams, grow_deep_trees
from cardsift.operators.features import Moments
from cardsift.operators.forest import LEAF, Forest, Tree, check_node_limit
from cardsift.operators.scoring import scaled_features
from cardsift.schema import FEATURE_KEYS, FEATURE_COLUMNS, SEED
from cardsift.session import new_scratch_path

# Declaring the number of classes in the label metadata saves MLlib a pass over the data.
BINARY_LABEL = {"ml_attr": {"type": "nominal", "num_vals": 2}}
TRANSACTION_FEATURES = dict(zip(FEATURE_KEYS, FEATURE_COLUMNS))

_MIN_ROWS_PER_TASK = 2_000
_ROWS_PER_TASK = 500_000
_MAX_HEAVY_HITTERS = 1_000
# Above both limits, MLlib tasks spend most of their time on statistics for nodes that hold few of their rows.
_MLLIB_MAX_DEPTH = 8
_MLLIB_MAX_ROWS = 50_000


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. All forests use Gini impurity and bootstrap sampling.

    A deep forest grows with the training set, and fitting fails if it becomes too large to send to a task. In that
    case, set ``max_rows`` to train on a seeded sample of about that many rows. All rows are used by default.
    """

    name: str
    tree_count: int = 20
    max_depth: int = 5
    bins: int = 32
    least_leaf_rows: int = 1
    features_per_split: str = "sqrt"
    centred: bool = False
    balanced: bool = False
    seed: int = SEED
    max_rows: int | None = None


# A small forest on unit-variance features, and a deep one on z-scores (30 is MLlib's maximum depth).
FULL_CONFIG = TrainingConfig("full")
SAMPLED_CONFIG = TrainingConfig(
    "sampled", tree_count=100, max_depth=30, features_per_split="5", centred=True
)


@dataclass(frozen=True)
class FitResult:
    """A fitted model with the row and fraud counts of its training set."""

    forest: Forest
    rows: int
    frauds: int

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.frauds < self.rows


def balanced_class_weight(rows: int, class_size: int) -> float:
    """Return the per-row weight that gives a class half of the total weight."""
    return rows / (2 * class_size)


def cache_for_training(
    rows: DataFrame, *also: str
) -> AbstractContextManager[DataFrame]:
    """Cache the training columns. Use for inputs that are expensive to compute or shared by several fits."""
    return cached(rows.select(*FEATURE_COLUMNS, "tx_class", *also))


def fit_forest(
    usable_df: DataFrame,
    recipe: TrainingConfig,
    features: Mapping[str, str] = TRANSACTION_FEATURES,
    at_most: int | None = None,
) -> FitResult:
    """Fit a scaler and a forest. All rows must be usable. ``features`` maps model feature names to columns.

    Single-class input gives a model that always predicts that class; empty input gives one that never alerts.
    The same data and arguments produce the same trees, regardless of partitioning or cluster. The input is
    shuffled and cached once. It is counted first, unless ``at_most`` provides an upper bound on the row count.
    """
    train_df = _select_features_and_label(usable_df, features)
    at_most = train_df.count() if at_most is None or recipe.max_rows else at_most
    if recipe.max_rows and at_most > recipe.max_rows:
        train_df = train_df.filter(
            pmod(xxhash64(lit(recipe.seed), *train_df.columns), at_most)
            < recipe.max_rows
        )
        at_most = train_df.count()
    # MLlib plans its input four times; without caching, each plan would rerun the shuffle.
    with cached(in_fixed_order(train_df, at_most)) as ordered_df:
        return _fit_ordered(
            ordered_df, Moments(ordered_df, ordered_df.columns), recipe, features
        )


def fit_forests(
    usable_df: DataFrame, recipes: Sequence[TrainingConfig]
) -> list[FitResult]:
    """Fit each config concurrently, shuffling and caching the input once. Results match ``fit_forest``.

    Separate fits would implicitly share the cache, and the first to finish would unpersist it for the others.
    """
    if any(recipe.max_rows for recipe in recipes):
        raise ValueError("forests that are fitted side by side learn from all rows")
    train_df = _select_features_and_label(usable_df, TRANSACTION_FEATURES)
    with cached(in_fixed_order(train_df, train_df.count())) as ordered_df:
        moments = Moments(ordered_df, ordered_df.columns)
        return concurrently(
            train_df.sparkSession,
            lambda recipe: _fit_ordered(
                ordered_df, moments, recipe, TRANSACTION_FEATURES
            ),
            recipes,
        )


def _select_features_and_label(
    usable_df: DataFrame, features: Mapping[str, str]
) -> DataFrame:
    return usable_df.selectExpr(*features.values(), "CAST(tx_class AS DOUBLE) AS label")


def _fit_ordered(
    ordered_df: DataFrame,
    moments: Moments,
    recipe: TrainingConfig,
    features: Mapping[str, str],
) -> FitResult:
    columns = list(features.values())
    scaler = moments.scaler(recipe.centred, list(features))
    row_count = moments.row_count
    fraud_count = int(np.rint(moments.means[-1] * moments.row_count))
    if fraud_count in (0, row_count):
        return FitResult(
            Forest(recipe.name, scaler, (_constant_tree(1.0 if fraud_count else 0.0),)),
            row_count,
            fraud_count,
        )
    scaled = scaled_features(scaler, columns)
    weights = (1.0, 1.0)
    if recipe.balanced:
        weights = balanced_class_weight(
            row_count, row_count - fraud_count
        ), balanced_class_weight(row_count, fraud_count)
    if recipe.max_depth > _MLLIB_MAX_DEPTH and row_count > _MLLIB_MAX_ROWS:
        train_df = ordered_df.select(scaled.alias("features"), "label")
        trees = grow_deep_trees(
            train_df, row_count, to_tree_params(recipe, len(columns), weights)
        )
    else:
        trees = _grow_trees(
            ordered_df,
            scaled,
            when(col("label") == 1, weights[1]).otherwise(weights[0]),
            recipe,
        )
    return FitResult(Forest(recipe.name, scaler, trees), row_count, fraud_count)


def in_fixed_order(
    rows: DataFrame, at_most: int, rows_per_task: int = _ROWS_PER_TASK
) -> DataFrame:
    """Partition and sort rows deterministically by value, since MLlib samples by row position.

    A single shuffle partitions and sorts by row hash. Rows with enough duplicates to fill a task are first
    salted with a sequence number, which spreads them across all tasks and avoids skew.
    """
    row_hash = xxhash64(*rows.columns)
    hashed_df = rows.withColumn("lot", row_hash)
    if heavy_hitters := _find_heavy_hitters(
        rows, at_most, max(rows_per_task, at_most // _MAX_HEAVY_HITTERS)
    ):
        heavy_hitters_df = create_local_df(
            rows.sparkSession,
            heavy_hitters,
            StructType(rows.schema.fields[:]).add("copies", "long"),
        )
        chunks_df = heavy_hitters_df.withColumn(
            "run", explode(sequence(lit(0), col("copies") - 1, lit(rows_per_task)))
        )
        salts = sequence("run", least(col("run") + rows_per_task, "copies") - 1)
        salted_df = chunks_df.repartition("run").withColumn("copy", explode(salts))
        unsalted_df = hashed_df.join(
            broadcast(heavy_hitters_df), rows.columns, "left_anti"
        )
        hashed_df = unsalted_df.unionByName(
            salted_df.select(*rows.columns, xxhash64(row_hash, "copy").alias("lot"))
        )
    num_partitions = math.ceil(
        max(math.sqrt(at_most / _MIN_ROWS_PER_TASK), at_most / rows_per_task, 1)
    )
    return (
        hashed_df.repartition(num_partitions, "lot")
        .sortWithinPartitions("lot", rows.columns[0])
        .drop("lot")
    )


def _find_heavy_hitters(
    rows: DataFrame, at_most: int, count_threshold: int
) -> list[Row]:
    """Return all rows occurring over ``count_threshold`` times, with exact counts. A top-k sketch finds candidates."""
    if at_most <= count_threshold:
        return []
    hashed_df = rows.withColumn("lot", xxhash64(*rows.columns))
    [top_k] = hashed_df.agg(
        expr(f"approx_top_k(lot, {2 * _MAX_HEAVY_HITTERS}, {10 * _MAX_HEAVY_HITTERS})")
    ).first()
    candidate_hashes = [
        row_hash for row_hash, estimate in top_k or () if 2 * estimate > count_threshold
    ]
    counts_df = (
        hashed_df.filter(col("lot").isin(candidate_hashes))
        .groupBy(*rows.columns)
        .count()
    )
    return (
        counts_df.filter(col("count") > count_threshold).collect()
        if candidate_hashes
        else []
    )


def _constant_tree(fraud_rate: float) -> Tree:
    leaf = np.array([LEAF], dtype=np.int32)
    return Tree(leaf, np.zeros(1), leaf, leaf, np.array([fraud_rate]))


def random_forest(recipe: TrainingConfig) -> RandomForestClassifier:
    """Build the MLlib estimator for a training config. It expects ``label`` and a ``features`` vector column."""
    return RandomForestClassifier(
        numTrees=recipe.tree_count,
        maxDepth=recipe.max_depth,
        maxBins=recipe.bins,
        featureSubsetStrategy=recipe.features_per_split,
        impurity="gini",
        bootstrap=True,
        minInstancesPerNode=recipe.least_leaf_rows,
        cacheNodeIds=recipe.max_depth > FULL_CONFIG.max_depth,
        seed=recipe.seed,
    )


def to_tree_params(
    recipe: TrainingConfig,
    feature_count: int,
    class_weights: tuple[float, float] = (1.0, 1.0),
) -> TreeParams:
    """Convert a training config to ``grow_deep_trees`` params. ``features_per_split`` follows MLlib semantics."""
    if min(recipe.tree_count, recipe.least_leaf_rows, recipe.bins - 1) < 1:
        raise ValueError(
            "a forest needs at least one tree, one row in each leaf and two bins"
        )
    strategy = recipe.features_per_split.lower()
    sqrt_features = math.sqrt(feature_count)
    size_by_strategy = {
        "auto": sqrt_features if recipe.tree_count > 1 else feature_count,
        "all": feature_count,
        "sqrt": sqrt_features,
        "log2": max(math.log2(feature_count), 1),
        "onethird": feature_count / 3,
    }
    subset_size = size_by_strategy.get(strategy) or (
        int(strategy) if strategy.isdigit() else float(strategy) * feature_count
    )
    if subset_size <= 0:
        raise ValueError("a split needs at least one feature to choose from")
    base_params = (
        recipe.tree_count,
        recipe.max_depth,
        recipe.bins,
        recipe.least_leaf_rows,
    )
    return TreeParams(
        *base_params,
        feature_count,
        min(math.ceil(subset_size), feature_count),
        class_weights,
        recipe.seed,
    )


def _grow_trees(
    rows: DataFrame, features: Column, weight: Column, recipe: TrainingConfig
) -> tuple[Tree, ...]:
    classifier = random_forest(recipe).setWeightCol("weight")
    train_df = rows.select(
        array_to_vector(features).alias("features"),
        col("label").alias("label", metadata=BINARY_LABEL),
        weight.alias("weight"),
    )
    return export_trees(rows.sparkSession, classifier.fit(train_df))


def export_trees(
    spark: SparkSession, model: RandomForestClassificationModel
) -> tuple[Tree, ...]:
    """Export an MLlib forest's trees as arrays. Per-node class counts are only exposed in the saved model data."""
    check_node_limit(model.totalNumNodes, "the fitted forest")
    model_path = new_scratch_path(spark, "forest")
    model.write().session(spark).save(model_path)
    node_schema = """treeID int, nodeData struct<id int, impurityStats array<double>, leftChild int,
        rightChild int, split struct<featureIndex int, leftCategoriesOrThreshold array<double>>>"""
    nodes: pa.Table = (
        spark.read.schema(node_schema)
        .parquet(f"{model_path}/data")
        .select("treeID", "nodeData.*")
        .selectExpr(
            "treeID",
            "id",
            "split.featureIndex",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), 0D)",
            "leftChild",
            "rightChild",
            "coalesce(try_divide(impurityStats[1], impurityStats[0] + impurityStats[1]), 0D)",
        )
        .toArrow()
        .sort_by([("treeID", "ascending"), ("id", "ascending")])
    )
    _, node_ids, *arrays = (column.to_numpy() for column in nodes.columns)
    tree_boundaries = np.flatnonzero(node_ids == 0)[1:]
    return tuple(
        Tree(*tree)
        for tree in zip(*(np.split(array, tree_boundaries) for array in arrays))
    )
