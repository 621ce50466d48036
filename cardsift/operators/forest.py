"""Array representation of a fitted scaler and forest, which tasks apply to one Arrow batch at a time.

Trained and imported models share this representation, so a single scorer handles both.
Spark expressions are not an option: a deep forest has far more branches than Spark can compile.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Each task receives the whole model: 16 bytes per node for scoring and 28 for explanations.
MAX_NODES = 8_000_000
LEAF = -1
_MIN_ROWS_TO_SPLIT = 128
# Rows per traversal batch (sized to fit the CPU cache) and tree levels descended between leaf checks.
_TRAVERSAL_BATCH_SIZE = 8_192
_TRAVERSAL_STRIDE = 4


class InvalidModelError(ValueError):
    """Raised for a model that cannot be applied. Scoring with it would silently report no fraud."""


def check_node_limit(node_count: int, description: str) -> None:
    """Raise if ``node_count`` exceeds ``MAX_NODES``. Call before collecting nodes or sending them to tasks."""
    if node_count > MAX_NODES:
        raise InvalidModelError(
            f"{description}: {node_count} nodes are too many for a task, which takes {MAX_NODES}; train on fewer rows"
        )


@dataclass(frozen=True, eq=False)
class Scaler:
    """Maps feature ``i`` to ``(value - centers[i]) / scales[i]``."""

    feature_names: tuple[str, ...]
    centers: np.ndarray
    scales: np.ndarray

    def __post_init__(self):
        if not 0 < len(self.feature_names) == len(self.centers) == len(self.scales):
            raise InvalidModelError(
                "the scaler needs one center and one scale for each feature"
            )
        if not (
            np.isfinite([self.centers, self.scales]).all() and (self.scales > 0).all()
        ):
            raise InvalidModelError(
                "centers and scales must be finite, and scales positive"
            )

    def apply(self, values: np.ndarray) -> np.ndarray:
        """Scale a (transactions, features) matrix and return it *transposed*, with one row per feature."""
        with np.errstate(over="ignore"):
            return np.ascontiguousarray(((values - self.centers) / self.scales).T)


@dataclass(frozen=True, eq=False)
class Tree:
    """A decision tree as parallel arrays indexed by node, root first. Values at or below the threshold go left."""

    split_features: np.ndarray
    thresholds: np.ndarray
    left_nodes: np.ndarray
    right_nodes: np.ndarray
    fraud_shares: np.ndarray

    def __post_init__(self):
        node_count = len(self.split_features)
        if not node_count or any(
            len(values) != node_count for values in vars(self).values()
        ):
            raise InvalidModelError(
                "a tree needs a root, and five values for each node"
            )
        is_internal = self.split_features != LEAF
        children = np.concatenate(
            [self.left_nodes[is_internal], self.right_nodes[is_internal]]
        )
        # Traversal always terminates if the root has no parent and every other node has at most one.
        if not ((children > 0) & (children < node_count)).all() or len(
            np.unique(children)
        ) < len(children):
            raise InvalidModelError("the nodes of a tree do not form a tree")
        shares_in_range = (self.fraud_shares >= 0) & (self.fraud_shares <= 1)
        if not shares_in_range.all() or np.isnan(self.thresholds[is_internal]).any():
            raise InvalidModelError(
                "fraud shares must lie in [0, 1], and thresholds be numbers"
            )

    def child(self, nodes: np.ndarray, values: np.ndarray | float) -> np.ndarray:
        return np.where(
            values <= self.thresholds[nodes],
            self.left_nodes[nodes],
            self.right_nodes[nodes],
        )

    def steps(
        self, scaled: np.ndarray, start_nodes: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Traverse the tree for all transactions at once, from the root or from per-row ``start_nodes``.

        Yields ``(rows, nodes, features, children)`` at each level for the rows that have not yet reached a leaf.
        """
        rows = np.arange(scaled.shape[1])
        nodes = np.zeros_like(rows) if start_nodes is None else start_nodes
        while (is_internal := self.split_features[nodes] != LEAF).any():
            rows = rows[is_internal]
            nodes = nodes[is_internal]
            features = self.split_features[nodes]
            children = self.child(nodes, scaled[features, rows])
            yield rows, nodes, features, children
            nodes = children

    def leaf_shares(self, scaled: np.ndarray) -> np.ndarray:
        """Return the fraud share of the leaf that each transaction reaches.

        Large groups of rows are partitioned node by node, which takes half as many lookups as ``steps``.
        The remaining small groups then finish together in a single ``steps`` traversal.
        """
        current_nodes = np.empty(scaled.shape[1], dtype=int)
        stack = [(0, np.arange(len(current_nodes)))]
        while stack:
            node, rows = stack.pop()
            feature = self.split_features[node]
            if feature == LEAF or len(rows) < _MIN_ROWS_TO_SPLIT:
                current_nodes[rows] = node
            else:
                goes_left = scaled[feature].take(rows) <= self.thresholds[node]
                stack += (self.left_nodes[node], rows[goes_left]), (
                    self.right_nodes[node],
                    rows[~goes_left],
                )
        for rows, _, _, children in self.steps(scaled, current_nodes):
            current_nodes[rows] = children
        return self.fraud_shares[current_nodes]


class PackedForest:
    """A bit-packed forest for scoring, using 16 bytes per node and two lookups per tree level.

    Each value is replaced by its *rank*, the number of that feature's thresholds below it. Each node is one integer
    holding, from high to low bits: the left child index (the right child is the next index), the complement of the
    threshold's rank, and the feature index. Adding a rank greater than the threshold's carries into the child index,
    selecting the right child. A leaf is its own left child.
    """

    def __init__(self, scaler: Scaler, trees: tuple[Tree, ...]):
        self._scaler = scaler
        features = range(len(scaler.feature_names))
        tree_thresholds = [
            [np.unique(tree.thresholds[tree.split_features == i]) for i in features]
            for tree in trees
        ]
        self._edges = [
            np.unique(np.concatenate(thresholds))
            for thresholds in zip(*tree_thresholds)
        ]
        self._feature_bits = len(features).bit_length()
        self._child_shift = self._feature_bits + max(map(len, self._edges)).bit_length()
        self._trees = list(map(self._packed, trees))

    def _packed(self, tree: Tree) -> tuple[np.ndarray, np.ndarray]:
        internal_nodes = np.flatnonzero(tree.split_features != LEAF)
        order = np.append(
            0,
            np.stack(
                [tree.left_nodes[internal_nodes], tree.right_nodes[internal_nodes]],
                axis=1,
            ),
        )
        features = tree.split_features[order]
        thresholds = tree.thresholds[order]
        packed_nodes = np.arange(len(order)) << self._child_shift
        for feature, edges in enumerate(self._edges):
            nodes = np.flatnonzero(features == feature)
            right_nodes = 2 * np.searchsorted(internal_nodes, order[nodes]) + 2
            min_right_ranks = np.searchsorted(edges, thresholds[nodes]) + 1
            packed_nodes[nodes] = (
                (right_nodes << self._child_shift)
                - (min_right_ranks << self._feature_bits)
                + feature
            )
        return packed_nodes, tree.fraud_shares[order]

    def _leaves(self, packed_nodes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        rows = np.arange(len(ranks))
        feature_mask = (1 << self._feature_bits) - 1
        leaves = np.empty_like(rows)
        nodes = np.zeros_like(rows)
        row_offsets = rows * ranks.shape[1]
        while len(rows):
            for _ in range(_TRAVERSAL_STRIDE):
                previous_nodes = nodes
                nodes = packed_nodes.take(nodes, mode="wrap")
                flat_idx = nodes & feature_mask
                flat_idx += row_offsets
                nodes += ranks.take(flat_idx, mode="wrap")
                nodes >>= self._child_shift
            leaves[rows] = nodes
            active_idx = np.flatnonzero(nodes != previous_nodes)
            rows = rows.take(active_idx)
            nodes = nodes.take(active_idx)
            row_offsets = row_offsets.take(active_idx)
        return leaves

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Return each transaction's fraud probability: its leaf fraud share averaged over all trees."""
        totals = np.zeros(len(values))
        num_batches = max(round(len(values) / _TRAVERSAL_BATCH_SIZE), 1)
        for batch, batch_totals in zip(
            np.array_split(values, num_batches), np.array_split(totals, num_batches)
        ):
            ranks = np.stack(
                [*map(np.searchsorted, self._edges, self._scaler.apply(batch))], axis=1
            )
            ranks = (ranks << self._feature_bits).astype(
                np.min_scalar_type(-(1 << self._child_shift))
            )
            for packed_nodes, shares in self._trees:
                batch_totals += shares.take(self._leaves(packed_nodes, ranks))
        return totals / len(self._trees)


@dataclass(frozen=True, eq=False)
class Forest:
    """A fitted scaler and its decision trees. Methods take finite, unscaled values with one row per transaction."""

    name: str
    scaler: Scaler
    trees: tuple[Tree, ...]

    def __post_init__(self):
        if not self.trees:
            raise InvalidModelError(f"model {self.name} has no trees")
        check_node_limit(self.node_count, f"model {self.name}")
        features = np.concatenate([tree.split_features for tree in self.trees])
        if features.min() < LEAF or features.max() >= len(self.scaler.feature_names):
            raise InvalidModelError(
                f"model {self.name} splits on a feature that its scaler lacks"
            )

    @property
    def node_count(self) -> int:
        return sum(len(tree.thresholds) for tree in self.trees)

    @cached_property
    def packed(self) -> PackedForest:
        return PackedForest(self.scaler, self.trees)

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "packed"}

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Return each transaction's fraud probability: its leaf fraud share averaged over all trees."""
        return self.packed.probabilities(values)

    def contributions(self, values: np.ndarray) -> np.ndarray:
        """Return per-transaction feature contributions: the change in fraud share at the splits on each feature."""
        scaled = self.scaler.apply(values)
        totals = np.zeros(values.shape)
        for tree in self.trees:
            for rows, nodes, features, children in tree.steps(scaled):
                totals[rows, features] += (
                    tree.fraud_shares[children] - tree.fraud_shares[nodes]
                )
        return totals / len(self.trees)

    def neutral_probabilities(self, values: np.ndarray) -> np.ndarray:
        """Return the fraud probability for each transaction and feature, with that feature set to its center.

        Each tree is re-traversed only from the first split where the change alters the decision path.
        """
        scaled = self.scaler.apply(values)
        totals = np.zeros(values.shape)
        for tree in self.trees:
            shares = np.repeat(
                tree.leaf_shares(scaled)[:, None], values.shape[1], axis=1
            )
            rows, features, nodes = _find_path_divergences(tree, scaled)
            while len(rows):
                shares[rows, features] = tree.fraud_shares[nodes]
                is_internal = tree.split_features[nodes] != LEAF
                rows = rows[is_internal]
                features = features[is_internal]
                nodes = nodes[is_internal]
                split_features = tree.split_features[nodes]
                nodes = tree.child(
                    nodes,
                    np.where(
                        split_features == features, 0.0, scaled[split_features, rows]
                    ),
                )
            totals += shares
        return totals / len(self.trees)


def _find_path_divergences(tree: Tree, scaled: np.ndarray) -> np.ndarray:
    """Return the rows, features and child nodes where a decision path first diverges if that scaled feature is 0."""
    has_diverged = np.zeros(scaled.shape, dtype=bool)
    divergences = [np.empty((3, 0), dtype=int)]
    for rows, nodes, features, children in tree.steps(scaled):
        ablated_children = tree.child(nodes, 0.0)
        newly_diverged = (ablated_children != children) & ~has_diverged[features, rows]
        has_diverged[features[newly_diverged], rows[newly_diverged]] = True
        divergences.append(
            np.stack(
                [
                    rows[newly_diverged],
                    features[newly_diverged],
                    ablated_children[newly_diverged],
                ]
            )
        )
    return np.concatenate(divergences, axis=1)
