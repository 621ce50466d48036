"""Distributed training of deep decision trees on large datasets.

In MLlib every task builds histograms for every open node, so the cost is nodes times tasks, and both grow with the
row count. Here only the few large nodes are split that way, level by level. The rows of each remaining node are then
shuffled to one task, which grows its whole subtree. Training follows MLlib: Poisson bootstrap counts, binned features,
per-node feature sampling, the best Gini gain, and pruning of splits whose leaves all predict the same class.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from cardsift.frames import cached
from cardsift.operators.forest import LEAF, Tree, check_node_limit
from cardsift.operators.scoring import as_matrix

# Nodes with more bootstrap rows than this use distributed splits, which caps the rows a task holds for a subtree.
MAX_SUBTREE_ROWS = 500_000
_BINNING_SAMPLE_ROWS = 10_000
# In a subtree, a node with at least this many rows gets its own histogram pass; smaller ones are batched per level.
_ROWS_WORTH_A_PASS = 2_000
# For nodes with at least this fraction of a tree's rows, masking a whole column is cheaper than gathering by index.
_DENSE_SHARE = 1 / 32
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
_POISSON_COUNTS = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)
_BOOTSTRAP, _TOP, _BRANCH = range(3)


@dataclass(frozen=True)
class TreeParams:
    """Training hyperparameters. ``candidates`` is the number of features considered at each node."""

    tree_count: int
    max_depth: int
    bins: int
    least_leaf_rows: int
    feature_count: int
    candidates: int
    class_weights: tuple[float, float]
    seed: int

    @property
    def bin_type(self) -> np.dtype:
        return np.min_scalar_type(self.bins - 1)

    def random(self, stream_id: int, *place: int) -> np.random.Generator:
        return np.random.default_rng([self.seed % 2**64, stream_id, *place])

    def draw_candidates(self, rng: np.random.Generator, num_nodes: int) -> np.ndarray:
        """Sample candidate features for each node, as an array of shape (candidates, num_nodes)."""
        return (
            rng.random((num_nodes, self.feature_count))
            .argsort(axis=1)[:, : self.candidates]
            .T.copy()
        )

    def weight(self, counts: np.ndarray) -> np.ndarray:
        return counts[0] * self.class_weights[0] + counts[1] * self.class_weights[1]


class _NodeArrays:
    """Node storage for trees under construction.

    Bins up to and including a node's cut go to its left child. The right child is stored directly after the left.
    """

    def __init__(self, params: TreeParams, num_roots: int, depth: int = 0):
        self.rules = params
        self.features, self.cuts, self.lefts, self.parents = np.full(
            (4, num_roots), LEAF
        )
        self.depths = np.full(num_roots, depth)
        self.counts = np.zeros((2, num_roots))

    def split(
        self,
        nodes: np.ndarray,
        candidates: np.ndarray,
        histograms: Iterable[np.ndarray],
    ) -> np.ndarray:
        """Split the nodes with positive gain and return the children that can be split further.

        Each candidate feature has a histogram of row counts by class, node and bin.
        """
        params = self.rules
        positions = np.arange(len(nodes))
        best_gains = np.zeros(len(nodes))
        left_counts = np.zeros((2, len(nodes)))
        for features, histogram in zip(candidates, histograms):
            left = histogram.cumsum(axis=2)
            right = left[:, :, -1:] - left
            is_valid = (
                np.minimum(left[0] + left[1], right[0] + right[1])
                >= params.least_leaf_rows
            )
            # For two classes this equals the Gini gain, up to a factor that is constant per node.
            contrast = left[1] * right[0] - left[0] * right[1]
            sizes = params.weight(left) * params.weight(right)
            gains = np.divide(
                contrast**2, sizes, out=np.zeros(sizes.shape), where=is_valid
            )
            cuts = gains.argmax(axis=1)
            better = np.flatnonzero(gains[positions, cuts] > best_gains)
            best_gains[better], left_counts[:, better] = (
                gains[better, cuts[better]],
                left[:, better, cuts[better]],
            )
            self.features[nodes[better]], self.cuts[nodes[better]] = (
                features[better],
                cuts[better],
            )
            self.counts[:, nodes] = left[:, :, -1]
        parents = nodes[best_gains > 0]
        left_counts = left_counts[:, best_gains > 0]
        counts = np.stack(
            [left_counts, self.counts[:, parents] - left_counts], axis=2
        ).reshape(2, -1)
        children = len(self.features) + np.arange(2 * len(parents))
        self.lefts[parents] = children[::2]
        self.features, self.cuts, self.lefts = (
            np.append(values, np.full(len(children), LEAF))
            for values in (self.features, self.cuts, self.lefts)
        )
        self.parents = np.append(self.parents, parents.repeat(2))
        self.depths = np.append(self.depths, self.depths[parents].repeat(2) + 1)
        self.counts = np.append(self.counts, counts, axis=1)
        return children[counts.all(axis=0) & (self.depths[children] < params.max_depth)]

    def fraud_shares(self) -> np.ndarray:
        weights = self.rules.weight(self.counts)
        fraud_weights = self.counts[1] * self.rules.class_weights[1]
        return np.divide(
            fraud_weights, weights, out=np.zeros(len(weights)), where=weights > 0
        )

    def rows_at(
        self, nodes: np.ndarray, block_no: int, block: np.ndarray
    ) -> Iterator[tuple]:
        """Yield each node's position in ``nodes``, the block's rows that reach it, and its tree's bootstrap counts."""
        positions = {node: pos for pos, node in enumerate(nodes)}
        on_path = np.zeros(len(self.features), bool)
        while len(nodes):
            on_path[nodes] = True
            nodes = np.setdiff1d(self.parents[nodes], [LEAF])
        for root in np.flatnonzero(on_path[: self.rules.tree_count]):
            draws = self.rules.random(_BOOTSTRAP, root, block_no).integers(
                2**16, size=block.shape[1], dtype=np.uint16
            )
            bag_counts = _POISSON_COUNTS.take(draws)
            stack = [(root, bag_counts > 0)]
            dense_threshold = self.counts[:, root].sum() * _DENSE_SHARE
            while stack:
                node, rows = stack.pop()
                if rows.dtype == bool and (
                    node in positions or self.counts[:, node].sum() < dense_threshold
                ):
                    rows = np.flatnonzero(rows)
                if node in positions:
                    yield positions[node], rows, bag_counts
                    continue
                is_mask = rows.dtype == bool
                column = block[self.features[node]]
                left = self.lefts[node]
                goes_left = (column if is_mask else column.take(rows)) <= int(
                    self.cuts[node]
                )
                for child, mask in (left, goes_left), (left + 1, ~goes_left):
                    if on_path[child]:
                        stack.append(
                            (child, rows & mask if is_mask else rows.compress(mask))
                        )


def grow_deep_trees(
    train_df: DataFrame,
    count: int,
    params: TreeParams,
    max_subtree_rows: int = MAX_SUBTREE_ROWS,
) -> tuple[Tree, ...]:
    """Train a forest on all ``count`` rows, using the ``features`` array and ``label`` columns.

    Bootstrap sampling is positional, so row order must be deterministic. Each partition must fit in a task's memory
    at one byte per value.
    """
    edges = _bin_edges(train_df, count, params)
    top = _NodeArrays(params, params.tree_count)
    rng = params.random(_TOP)
    large_nodes = np.arange(params.tree_count)
    subtree_roots = np.arange(0)
    with cached(_binned_blocks(train_df, edges, params)) as blocks_df:
        while len(large_nodes):
            candidates = params.draw_candidates(rng, len(large_nodes))
            children = top.split(
                large_nodes,
                candidates,
                _histograms(blocks_df, top, large_nodes, candidates),
            )
            fits_in_task = top.counts[:, children].sum(axis=0) <= max_subtree_rows
            large_nodes, subtree_roots = children[~fits_in_task], np.append(
                subtree_roots, children[fits_in_task]
            )
        with cached(_grow_subtrees(blocks_df, top, subtree_roots)) as subtrees_df:
            num_descendants = (
                subtrees_df.agg(F.sum(F.size("features") - 1)).first()[0] or 0
            )
            check_node_limit(len(top.features) + num_descendants, "the fitted forest")
            return _attach_subtrees(top, subtrees_df.toArrow(), edges)


def _bin_edges(train_df: DataFrame, count: int, params: TreeParams) -> np.ndarray:
    """Compute equal-frequency bin edges for each feature. As in MLlib, they are estimated from a sample."""
    fraction = min(1.0, max(params.bins**2, _BINNING_SAMPLE_ROWS) / count)
    sample = (
        train_df.sample(fraction, params.seed).toArrow()["features"].combine_chunks()
    )
    edges = np.full((params.feature_count, params.bins - 1), np.inf)
    for feature, column in enumerate(as_matrix(sample, params.feature_count).T):
        values, counts = np.unique(column, return_counts=True)
        split_indices = np.arange(len(values) - 1)
        if len(values) > params.bins:
            ranks = np.arange(1, params.bins) * len(column) / params.bins
            split_indices = np.unique(
                np.searchsorted(counts.cumsum(), ranks).clip(max=split_indices[-1])
            )
        edges[feature, : len(split_indices)] = (
            values[split_indices] / 2 + values[split_indices + 1] / 2
        )
    return edges


def _binned_blocks(
    train_df: DataFrame, edges: np.ndarray, params: TreeParams
) -> DataFrame:
    """Pack each partition into one matrix, with a row of bin indices per feature and a final row of labels."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = []
        for batch in batches:
            bins = map(
                np.searchsorted,
                edges,
                as_matrix(batch["features"], params.feature_count).T,
            )
            chunks.append(np.array([*bins, batch["label"].to_numpy()], params.bin_type))
            block_no = batch["block_no"][:1]
        if chunks:
            yield pa.record_batch(
                {"block_no": block_no, "bins": [np.hstack(chunks).tobytes()]}
            )

    numbered_df = train_df.select(
        "features", "label", spark_partition_id().alias("block_no")
    )
    return numbered_df.mapInArrow(pack_partition, "block_no int, bins binary")


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch], params: TreeParams
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for block_no, bins in zip(batch["block_no"].to_pylist(), batch["bins"]):
            yield block_no, np.frombuffer(bins.as_buffer(), params.bin_type).reshape(
                params.feature_count + 1, -1
            )


def _node_histograms(
    columns: list[np.ndarray], labels: np.ndarray, bag_counts: np.ndarray, bins: int
) -> np.ndarray:
    """Count one node's bootstrap rows by column, class and bin.

    Two columns share a pass when there are enough rows to fill their joint histogram.
    """
    columns_per_pass = 2 if 2 * bins**2 <= len(labels) else 1
    labels = labels.astype(np.min_scalar_type(2 * bins**columns_per_pass))
    weights = bag_counts.astype(float)
    histograms = []
    for start in range(0, len(columns), columns_per_pass):
        flat_indices = labels
        group = columns[start : start + columns_per_pass]
        for column in group:
            flat_indices = flat_indices * bins + column
        counts = np.bincount(flat_indices, weights, 2 * bins ** len(group)).reshape(
            2, bins, -1
        )
        histograms += [counts.sum(axis=2), counts.sum(axis=1)][: len(group)]
    return np.array(histograms, float)


def _histograms(
    blocks_df: DataFrame, top: _NodeArrays, nodes: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Aggregate bootstrap row counts across all blocks by candidate feature, class, node and bin."""
    params = top.rules
    schema = "place long, counts binary"

    def count_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_no, block in _unpack_blocks(batches, params):
            positions, partials = [], []
            for pos, rows, bag_counts in top.rows_at(nodes, block_no, block):
                columns = [block[feature].take(rows) for feature in candidates[:, pos]]
                positions.append(pos)
                partials.append(
                    _node_histograms(
                        columns,
                        block[-1].take(rows),
                        bag_counts.take(rows),
                        params.bins,
                    ).tobytes()
                )
            yield pa.record_batch({"place": positions, "counts": partials})

    def sum_counts(partials: pa.Table) -> pa.Table:
        counts = sum(
            np.frombuffer(partial.as_buffer()) for partial in partials["counts"]
        )
        return pa.table({"place": partials["place"][:1], "counts": [counts.tobytes()]})

    totals = (
        blocks_df.mapInArrow(count_bins, schema)
        .groupBy("place")
        .applyInArrow(sum_counts, schema)
        .toArrow()
        .sort_by("place")
    )
    counts = np.frombuffer(b"".join(totals["counts"].to_pylist()))
    return counts.reshape(len(nodes), params.candidates, 2, params.bins).transpose(
        1, 2, 0, 3
    )


def _grow_subtrees(
    blocks_df: DataFrame, top: _NodeArrays, subtree_roots: np.ndarray
) -> DataFrame:
    """Grow and prune a subtree from each of ``subtree_roots``, the nodes of ``top`` whose rows fit in one task."""
    params = top.rules
    width = top.rules.feature_count + 2

    def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_no, block in _unpack_blocks(batches, params):
            table = np.zeros((block.shape[1], width), params.bin_type)
            table[:, :-1] = block.T
            for pos, rows, bag_counts in top.rows_at(subtree_roots, block_no, block):
                if len(rows):
                    chunk = table.take(rows, axis=0)
                    chunk[:, -1] = bag_counts.take(rows)
                    # Spark's default codec does not shrink bin indices; zstd compresses away their unused bits.
                    compressed = pa.compress(chunk.tobytes(), "zstd", asbytes=True)
                    yield pa.record_batch(
                        {
                            "stem": [subtree_roots[pos]],
                            "size": [chunk.nbytes],
                            "rows": [compressed],
                        }
                    )

    def fit_subtree(chunks: pa.Table) -> pa.Table:
        root = chunks["stem"][0].as_py()
        sizes = chunks["size"].to_pylist()
        decompressed = (
            pa.decompress(rows.as_buffer(), size, "zstd")
            for rows, size in zip(chunks["rows"], sizes)
        )
        table = np.frombuffer(b"".join(decompressed), params.bin_type).reshape(
            -1, width
        )
        nodes = _grow_subtree(
            table,
            _NodeArrays(params, 1, top.depths[root]),
            params.random(_BRANCH, root),
        )
        features, cuts, shares = _prune_tree(
            0, nodes.features, nodes.cuts, nodes.lefts, nodes.fraud_shares()
        )
        return pa.table(
            {"stem": [root], "features": [features], "cuts": [cuts], "shares": [shares]}
        )

    parallelism = blocks_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        2 * parallelism,
        math.ceil(top.counts[:, subtree_roots].sum() / (4 * MAX_SUBTREE_ROWS)),
    )
    chunks_df = blocks_df.mapInArrow(
        route_rows, "stem long, size long, rows binary"
    ).repartition(num_partitions, "stem")
    schema = "stem long, features array<int>, cuts array<int>, shares array<double>"
    return chunks_df.groupBy("stem").applyInArrow(fit_subtree, schema)


def _grow_subtree(
    table: np.ndarray, nodes: _NodeArrays, rng: np.random.Generator
) -> _NodeArrays:
    """Grow one subtree level by level. Each row of ``table`` holds bin indices, a label and a bootstrap count.

    Most rows fall in a few ``large_nodes``, each with its own array of row indices. The remaining ``rows`` share one
    array, and ``positions`` maps each of them to its node in the current level.
    """
    bins = nodes.rules.bins
    columns = _transpose(table)
    cells = table.ravel()
    labels = columns[-2]
    bag_counts = columns[-1]
    level, large_nodes, rows, positions = (
        np.arange(1),
        {0: np.arange(len(table))},
        np.arange(0),
        np.arange(0),
    )
    while len(level):
        candidates, class_stride = (
            nodes.rules.draw_candidates(rng, len(level)),
            len(level) * bins,
        )
        starts = rows * table.shape[1]
        weights = bag_counts.take(rows).astype(float)
        offsets = labels.take(rows).astype(int) * class_stride + positions * bins
        histograms = np.empty((len(candidates), 2, len(level), bins))
        for histogram, features in zip(histograms, candidates):
            flat_indices = offsets + cells.take(starts + features.take(positions))
            histogram[:] = np.bincount(flat_indices, weights, 2 * class_stride).reshape(
                histogram.shape
            )
        candidate_columns = {}
        for pos, indices in large_nodes.items():
            candidate_columns[pos] = {
                feature: columns[feature].take(indices)
                for feature in candidates[:, pos]
            }
            node_columns = list(candidate_columns[pos].values())
            histograms[:, :, pos] = _node_histograms(
                node_columns, labels.take(indices), bag_counts.take(indices), bins
            )
        children = nodes.split(level, candidates, histograms)
        features = nodes.features[level]
        cuts = nodes.cuts[level]
        next_positions = np.full(2 * len(level), LEAF)
        parents = nodes.parents[children]
        next_positions[
            2 * np.searchsorted(level, parents) + children - nodes.lefts[parents]
        ] = np.arange(len(children))
        positions = next_positions.take(
            2 * positions
            + (cells.take(starts + features.take(positions)) > cuts.take(positions))
        )
        active, child_rows = np.flatnonzero(positions != LEAF), {}
        for pos, indices in large_nodes.items():
            if features[pos] != LEAF:
                goes_left = candidate_columns[pos][features[pos]] <= int(cuts[pos])
                child_masks = zip(next_positions[2 * pos :], (goes_left, ~goes_left))
                child_rows |= {
                    child: indices.compress(mask)
                    for child, mask in child_masks
                    if child != LEAF
                }
        level, large_nodes = children, {
            pos: indices
            for pos, indices in child_rows.items()
            if len(indices) >= _ROWS_WORTH_A_PASS
        }
        small_nodes = {
            pos: indices
            for pos, indices in child_rows.items()
            if pos not in large_nodes
        }
        rows = np.concatenate([rows.take(active), *small_nodes.values()])
        positions = np.concatenate(
            [
                positions.take(active),
                *(np.full(len(indices), pos) for pos, indices in small_nodes.items()),
            ]
        )
    return nodes


def _transpose(table: np.ndarray) -> np.ndarray:
    """Transpose the table, copying it in slices that fit in the CPU cache."""
    columns = np.empty(table.shape[::-1], table.dtype)
    for start in range(0, len(table), _ROWS_WORTH_A_PASS):
        columns[:, start : start + _ROWS_WORTH_A_PASS] = table[
            start : start + _ROWS_WORTH_A_PASS
        ].T
    return columns


def _nodes_by_level(
    root: int, features: np.ndarray, lefts: np.ndarray
) -> list[np.ndarray]:
    levels = [np.array([root])]
    while len(internal_nodes := levels[-1][features[levels[-1]] != LEAF]):
        levels.append((lefts[internal_nodes, None] + [0, 1]).ravel())
    return levels


def _prune_tree(
    root: int,
    features: np.ndarray,
    cuts: np.ndarray,
    lefts: np.ndarray,
    shares: np.ndarray,
) -> tuple:
    """Collapse splits that do not change the prediction, and return features, cuts and fraud shares in level order."""
    for level in reversed(_nodes_by_level(root, features, lefts)):
        internal_nodes = level[features[level] != LEAF]
        left = lefts[internal_nodes]
        right = lefts[internal_nodes] + 1
        are_leaves = (features[left] == LEAF) & (features[right] == LEAF)
        features[
            internal_nodes[are_leaves & ((shares[left] > 0.5) == (shares[right] > 0.5))]
        ] = LEAF
    order = np.concatenate(_nodes_by_level(root, features, lefts))
    return features[order].astype(np.int32), cuts[order].astype(np.int32), shares[order]


def _left_children(features: np.ndarray) -> np.ndarray:
    """Return the index of each node's left child for a tree stored in level order."""
    return np.where(features == LEAF, LEAF, 2 * np.cumsum(features != LEAF) - 1).astype(
        np.int32
    )


def _attach_subtrees(
    top: _NodeArrays, subtrees: pa.Table, edges: np.ndarray
) -> tuple[Tree, ...]:
    """Attach the subtrees to ``top`` and return the complete trees, with bin cuts converted to thresholds."""
    top_arrays = (
        top.features.astype(np.int32),
        top.cuts.astype(np.int32),
        top.lefts.astype(np.int32),
        top.fraud_shares(),
    )
    chunks, offset = [top_arrays], len(top.features)
    for subtree_root, *fields in zip(
        subtrees["stem"].to_pylist(), *subtrees.drop_columns("stem").columns
    ):
        features, cuts, shares = (field.values.to_numpy() for field in fields)
        chunks.append(
            (features, cuts, _left_children(features) + np.int32(offset), shares)
        )
        for top_array, subtree_array in zip(top_arrays, chunks[-1]):
            top_array[subtree_root] = subtree_array[0]
        offset += len(features)
    nodes = [np.concatenate(arrays) for arrays in zip(*chunks)]
    trees = []
    for root in range(top.rules.tree_count):
        features, cuts, shares = _prune_tree(root, *nodes)
        is_internal = features != LEAF
        lefts = _left_children(features)
        trees.append(
            Tree(
                features,
                np.where(is_internal, edges[features, cuts], 0.0),
                lefts,
                lefts + is_internal,
                shares,
            )
        )
    return tuple(trees)
