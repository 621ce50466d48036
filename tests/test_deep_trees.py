"""Tests for deep random forests on large synthetic datasets."""

import pickle
from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql.functions import expr, lit, randn

from cardsift.jobs.train import retrain_and_promote
from cardsift.operators import deep_trees, training
from cardsift.operators.deep_trees import grow_deep_trees
from cardsift.operators.evaluation import with_label_counts
from cardsift.operators.experiments import evaluate_forests, tune_forest
from cardsift.operators.forest import LEAF, Forest, Scaler, Tree
from cardsift.operators.training import (
    SAMPLED_CONFIG,
    TrainingConfig,
    fit_forest,
    to_tree_params,
)
from cardsift.schema import FEATURE_COLUMNS
from cardsift.sources import models
from tests.support import roc_area


def make_training_rows(spark, num_rows: int):
    """Generate training rows whose fraud label is a noisy function of ``v1`` and ``v2``."""
    df = spark.range(num_rows, numPartitions=4).select(
        *(randn(100 * i).alias(name) for i, name in enumerate(FEATURE_COLUMNS))
    )
    return df.withColumn(
        "tx_class", expr("CAST(v1 - v2 + 0.3 * randn(9000) > 1.5 AS INT)")
    )


@pytest.fixture
def without_mllib(monkeypatch):
    def fail_on_fit(*_):
        raise AssertionError("MLlib would have every task count every open node")

    monkeypatch.setattr(RandomForestClassifier, "fit", fail_on_fit)


def test_deep_forest_trains_on_all_rows_independent_of_partitioning(
    spark, without_mllib
):
    df = make_training_rows(spark, 60_000)
    config = replace(SAMPLED_CONFIG, tree_count=10)
    fit, repartitioned_fit = (
        fit_forest(train_df, config) for train_df in (df, df.repartition(3))
    )
    test_features = np.random.default_rng(0).normal(size=(2_000, len(FEATURE_COLUMNS)))
    probabilities = fit.forest.probabilities(test_features)
    assert (fit.rows, fit.frauds, len(fit.forest.trees)) == (
        60_000,
        df.filter("tx_class = 1").count(),
        10,
    )
    assert (
        roc_area(
            probabilities, (test_features[:, 0] - test_features[:, 1] > 1.5).astype(int)
        )
        > 0.97
    )
    assert probabilities == pytest.approx(
        repartitioned_fit.forest.probabilities(test_features)
    )


@pytest.mark.parametrize("branch_rows", [300, 10_000])
def test_learns_exact_decision_boundary_regardless_of_subtree_row_limit(
    spark, branch_rows
):
    grid_df = spark.range(4_000, numPartitions=3).selectExpr(
        "id % 20 * 1D AS x", "id DIV 20 % 20 * 1D AS y"
    )
    train_df = grid_df.selectExpr(
        "array(x, y) AS features", "CAST(x + y > 25 AS DOUBLE) AS label"
    )
    params = to_tree_params(TrainingConfig("deep", 3, 30, features_per_split="all"), 2)
    trees = grow_deep_trees(train_df, 4_000, params, branch_rows)
    points = np.indices((20, 20)).reshape(2, -1).T.astype(float)
    forest = Forest("deep", Scaler(("x", "y"), np.zeros(2), np.ones(2)), trees)
    assert (forest.probabilities(points) == (points.sum(axis=1) > 25)).all()
    for tree in grow_deep_trees(
        train_df, 4_000, replace(params, max_depth=2), branch_rows
    ):
        assert (
            len(list(tree.steps(points.T))) == 2
            and 0 < tree.fraud_shares[tree.split_features == LEAF].max() < 1
        )


def test_large_challenger_is_saved_to_multiple_files_and_fully_reloaded(
    spark, work, monkeypatch, without_mllib
):
    monkeypatch.setattr(models, "_NODES_PER_TASK", 5_000)
    ingest_hour = expr("if(v28 > 2, '2025-03-08--00', '2025-03-07--00')")
    lake_df = make_training_rows(spark, 60_000).withColumn("ingest_hour", ingest_hour)
    work.model.save(
        spark,
        fit_forest(lake_df.filter("tx_class = 0").limit(10), SAMPLED_CONFIG).forest,
    )
    promotion = retrain_and_promote(
        lake_df, work.model, replace(SAMPLED_CONFIG, tree_count=10)
    )
    loaded_forest = work.model.load(spark)
    [metrics] = evaluate_forests(
        with_label_counts(lake_df.filter("v28 > 2")), [loaded_forest]
    )
    assert (
        promotion.promoted and promotion.training_rows + promotion.test_rows == 60_000
    )
    assert len(
        loaded_forest.trees
    ) == 10 and metrics.average_precision == pytest.approx(promotion.challenger_quality)
    assert len(spark.read.parquet(f"{work.model.location}/version=2").inputFiles()) > 1


def test_tuning_sorts_once_and_uses_mllib_only_for_shallow_forests(spark, monkeypatch):
    mllib_depths = []
    original_fit = RandomForestClassifier.fit
    ordering_spy = Mock(wraps=training.in_fixed_order)

    def fit_spy(classifier, train_df):
        mllib_depths.append(classifier.getMaxDepth())
        return original_fit(classifier, train_df)

    monkeypatch.setattr(RandomForestClassifier, "fit", fit_spy)
    monkeypatch.setattr(training, "in_fixed_order", ordering_spy)
    df = make_training_rows(spark, 60_000).withColumn("tx_time", lit(0.0))
    comparison_df, best_forest = tune_forest(df.filter("v28 < 2"), df, tree_counts=[4])
    shallow, deep = comparison_df.sort("max_depth").collect()
    assert ordering_spy.call_count == 1
    assert (
        mllib_depths == [5]
        and len(best_forest.trees) == 4
        and shallow.chosen != deep.chosen
    )
    assert deep.training_rows + deep.validation_rows == 60_000 and deep.roc_area > 0.9


def test_large_node_and_mask_optimizations_preserve_subtree_and_leaf_assignments(
    monkeypatch,
):
    rng = np.random.default_rng(0)
    params = to_tree_params(TrainingConfig("deep", 1, 30, features_per_split="3"), 6)
    bins = rng.integers(32, size=(20_000, 6))
    labels = bins[:, 0] - bins[:, 1] + rng.normal(0, 4, len(bins)) > 15
    samples = np.column_stack([bins, labels, rng.integers(1, 4, len(bins))]).astype(
        np.uint8
    )
    results = []
    for row_threshold, density_threshold in (10**9, 2), (2_000, 1 / 32), (1, 0):
        monkeypatch.setattr(deep_trees, "_ROWS_WORTH_A_PASS", row_threshold)
        monkeypatch.setattr(deep_trees, "_DENSE_SHARE", density_threshold)
        nodes = deep_trees._grow_subtree(
            samples, deep_trees._NodeArrays(params, 1), params.random(0)
        )
        leaves = np.flatnonzero(nodes.features == LEAF)
        leaf_assignments = [
            (index, rows.tolist())
            for index, rows, _ in nodes.rows_at(leaves, 0, samples.T[:-1])
        ]
        results.append(
            (
                nodes.features.tolist(),
                nodes.cuts.tolist(),
                nodes.counts.tolist(),
                leaf_assignments,
            )
        )
    assert results[0] == results[1] == results[2] and len(leaves) > 500
    assert nodes.counts[:, leaves].sum() == samples[:, -1].sum()


def make_shuffled_tree(
    rng: np.random.Generator, num_splits: int, thresholds: np.ndarray
) -> Tree:
    """Build a randomly shaped tree over three features with shuffled node indices."""
    num_nodes, leaves = 2 * num_splits + 1, [0]
    features, left_children, right_children = np.full((3, num_nodes), LEAF, np.int32)
    for children in rng.permutation(np.arange(1, num_nodes)).reshape(-1, 2):
        node = leaves.pop(rng.integers(len(leaves)))
        features[node], (left_children[node], right_children[node]) = (
            rng.integers(3),
            children,
        )
        leaves += list(children)
    return Tree(
        features,
        rng.choice(thresholds, num_nodes),
        left_children,
        right_children,
        rng.random(num_nodes),
    )


@pytest.mark.parametrize("rows", [0, 1, 20_000])
def test_packed_forest_reduces_serialized_size_and_preserves_predictions(rows):
    rng = np.random.default_rng(1)
    thresholds = np.append(rng.normal(size=300), [0.0, -0.0, np.inf, -np.inf])
    trees = tuple(
        make_shuffled_tree(rng, num_splits, thresholds)
        for num_splits in (0, 1, 40, 5_000)
    )
    forest = Forest("deep", Scaler(("x", "y", "z"), np.zeros(3), np.ones(3)), trees)
    features = rng.choice(thresholds, (rows, 3))
    packed_bytes = pickle.dumps(forest.packed)
    expected = sum(tree.leaf_shares(features.T) for tree in trees) / len(trees)
    assert (
        pickle.loads(packed_bytes).probabilities(features).tolist() == expected.tolist()
    )
    assert (
        len(packed_bytes)
        < 18 * forest.node_count
        < len(pickle.dumps(forest))
        < 30 * forest.node_count
    )
