"""Test forest scoring against a row-by-row tree traversal reference implementation."""

import numpy as np
import pytest

from cardsift.operators import scoring
from cardsift.operators.forest import InvalidModelError, Forest, Scaler
from cardsift.plans.dataset import Dataset
from cardsift.sources.models import SavedModel
from tests.support import (
    INF,
    NAN,
    forest,
    leaf,
    make_transaction_df,
    make_stump,
    make_tree,
)


def make_random_tree(rng, depth: int):
    nodes = []

    def build_subtree(remaining_depth: int) -> int:
        node_index = len(nodes)
        fraud_share = rng.integers(65537) / 65536
        nodes.append(leaf(fraud_share))
        if remaining_depth and (node_index == 0 or rng.random() < 0.85):
            split = rng.integers(6), rng.integers(-8, 9) / 4
            nodes[node_index] = (
                *split,
                build_subtree(remaining_depth - 1),
                build_subtree(remaining_depth - 1),
                fraud_share,
            )
        return node_index

    build_subtree(depth)
    return make_tree(*nodes)


def trace_decision_path(tree, scaled) -> list[int]:
    nodes = [0]
    while (feature := tree.split_features[nodes[-1]]) >= 0:
        goes_left = scaled[feature] <= tree.thresholds[nodes[-1]]
        nodes.append((tree.left_nodes if goes_left else tree.right_nodes)[nodes[-1]])
    return nodes


def reference_fraud_probability(trees, scaled) -> float:
    return sum(t.fraud_shares[trace_decision_path(t, scaled)[-1]] for t in trees) / len(
        trees
    )


@pytest.fixture(scope="module")
def case():
    """Build trees ranging from one leaf to hundreds, with feature values that often equal a split threshold."""
    rng = np.random.default_rng(5)
    scaler = Scaler(
        make_stump().scaler.feature_names, np.arange(29.0), np.full(29, 2.0)
    )
    model = Forest(
        "random",
        scaler,
        tuple(make_random_tree(rng, depth) for depth in (0, 1, 3, 6, 7, 12, 12)),
    )
    scaled = rng.integers(-10, 11, size=(1000, 29)) / 4
    return model, scaled * scaler.scales + scaler.centers, scaled


def test_probabilities_match_reference(case):
    model, values, scaled = case
    assert model.probabilities(values).tolist() == [
        reference_fraud_probability(model.trees, row) for row in scaled
    ]
    assert model.probabilities(values[:0]).shape == (0,)


def test_contributions_follow_decision_path_and_sum_to_probability(case):
    model, values, scaled = case
    expected = np.zeros(values.shape)
    for row_index, row in enumerate(scaled):
        for t in model.trees:
            for parent, child in zip(nodes := trace_decision_path(t, row), nodes[1:]):
                expected[row_index, t.split_features[parent]] += (
                    t.fraud_shares[child] - t.fraud_shares[parent]
                )
    contributions = model.contributions(values)
    assert (contributions == expected / len(model.trees)).all()
    base_rate = np.mean([t.fraud_shares[0] for t in model.trees])
    assert contributions.sum(axis=1) + base_rate == pytest.approx(
        model.probabilities(values)
    )


def test_neutral_probabilities_match_rescoring_with_feature_at_center(case):
    model, values, _ = case
    neutral = model.neutral_probabilities(values)
    for feature in range(29):
        ablated = values.copy()
        ablated[:, feature] = model.scaler.centers[feature]
        assert (neutral[:, feature] == model.probabilities(ablated)).all()


@pytest.mark.parametrize(
    "nodes",
    [
        [(0, 0.0, 0, 1, 0.5), leaf(0.0)],
        [(0, 0.0, 1, 2, 0.5), (0, 0.0, 1, 2, 0.5), leaf(0.0)],
        [(0, 0.0, 1, 5, 0.5), leaf(0.0)],
        [(0, NAN, 1, 2, 0.5), leaf(0.0), leaf(1.0)],
        [(29, 0.0, 1, 2, 0.5), leaf(0.0), leaf(1.0)],
        [leaf(1.5)],
    ],
)
def test_rejects_invalid_trees(nodes):
    with pytest.raises(InvalidModelError):
        forest(make_tree(*nodes))


def test_rejects_invalid_scalers_and_empty_forests():
    with pytest.raises(InvalidModelError):
        Scaler(("V1",), np.zeros(1), np.zeros(1))
    with pytest.raises(InvalidModelError):
        forest()


def test_unscorable_rows_get_null_and_ties_predict_non_fraud(spark):
    model = forest(*make_stump(0).trees, *make_stump(1).trees)
    rows = [
        {"v1": 1.0},
        {"v1": 2.0},
        {"v1": 2.0, "v2": 2.0},
        {"v9": None},
        {"v9": NAN},
        {"amount": -INF},
    ]
    scored_df = scoring.with_prediction(make_transaction_df(spark, rows), model).sort(
        "row_id"
    )
    expected = [(0.0, 0), (0.5, 0), (1.0, 1), *[(None, None)] * 3]
    assert scored_df.select("fraud_probability", "prediction").collect() == expected


def test_scoring_uses_model_feature_order(spark):
    model = Forest(
        "two", Scaler(("Amount", "V1"), np.zeros(2), np.ones(2)), make_stump(0).trees
    )
    scored_df = scoring.with_probability(
        make_transaction_df(spark, [{"amount": 2.0}, {"v1": 2.0}]), model
    ).sort("row_id")
    assert [row.fraud_probability for row in scored_df.collect()] == [1.0, 0.0]


def test_explanations_break_ties_by_feature_order(spark):
    reasons_df = scoring.explain_alerts(
        make_transaction_df(spark, [{"v5": 3.0}, {}]), make_stump(4), "row_id"
    ).sort("reason_rank")
    assert reasons_df.collect() == [
        (0, 1, "V5", 3.0, 0.5, 1.0),
        (0, 2, "V1", 0.0, 0.0, 1.0),
        (0, 3, "V2", 0.0, 0.0, 1.0),
    ]


def test_save_fully_overwrites_model_and_preserves_probabilities(spark, tmp_path, case):
    model, values, _ = case
    saved = SavedModel(str(tmp_path))
    with pytest.raises(FileNotFoundError, match="no model"):
        saved.load(spark)
    saved.save(spark, model)
    assert (
        saved.load(spark).probabilities(values) == model.probabilities(values)
    ).all()
    saved.save(spark, make_stump())
    loaded = saved.load(spark)
    assert (loaded.name, len(loaded.trees), saved.version(spark)) == ("stump", 1, 2)


def test_loading_model_missing_from_catalog_raises(spark, data_root):
    with pytest.raises(FileNotFoundError, match="no model other"):
        Dataset(spark, str(data_root / "sf0.001")).models["other"].load(spark)
