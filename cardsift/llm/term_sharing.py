"""A graph of term sets shared between queries, so that each partial score is computed only once.

Each leaf groups the terms used by exactly the same queries. The pair of nodes shared by the most queries is
then merged repeatedly, until no two queries have two nodes in common. A query's score is the sum of a few
nodes that partition its terms.
"""

import heapq
from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np

# Pair each node with at most this many of a query's next most used nodes, which keeps mining linear in the
# query length. A missed pair costs an extra addition but does not affect any score.
_MAX_PAIR_CANDIDATES = 16


def _build_shared_pair_heap(
    inputs: list[set[int]], query_masks: list[int]
) -> list[tuple[int, int, int]]:
    """Build a heap of the node pairs shared by multiple queries, with the most shared pair first."""
    pairs = set()
    for nodes in inputs:
        ranked = sorted(
            (-query_count, node)
            for node in nodes
            if (query_count := query_masks[node].bit_count()) > 1
        )
        for rank, (_, first) in enumerate(ranked, 1):
            pairs.update(
                (first, second)
                for _, second in ranked[rank : rank + _MAX_PAIR_CANDIDATES]
            )
    entries = (
        (-(query_masks[first] & query_masks[second]).bit_count(), first, second)
        for first, second in pairs
    )
    return sorted(entry for entry in entries if entry[0] < -1)


@dataclass(frozen=True)
class SharingGraph:
    """Computation graph of the partial scores shared between queries.

    Node ids cover the ``leaves`` first, then the ``unions``, each of which merges two earlier nodes.
    ``inputs`` lists the nodes to sum for each query.
    """

    terms: list[bytes]
    leaf_of_term: np.ndarray
    leaves: int
    unions: list[tuple[int, int]]
    inputs: list[list[int]]

    @classmethod
    def mine(cls, queries: Sequence[Collection[bytes]]) -> "SharingGraph":
        mask_by_term: dict[bytes, int] = {}
        for query_index, terms in enumerate(queries):
            for term in terms:
                mask_by_term[term] = mask_by_term.get(term, 0) | 1 << query_index
        # One bit mask per node, with a bit set for each query that uses the node as a direct input.
        query_masks = sorted(set(mask_by_term.values()))
        leaf_by_mask = {mask: leaf for leaf, mask in enumerate(query_masks)}
        inputs = [
            {leaf_by_mask[mask_by_term[term]] for term in terms} for terms in queries
        ]
        unions = []
        while pair_heap := _build_shared_pair_heap(inputs, query_masks):
            while pair_heap:
                negated_count, first, second = heapq.heappop(pair_heap)
                shared_mask = query_masks[first] & query_masks[second]
                if shared_mask.bit_count() == -negated_count:
                    for query_index in range(shared_mask.bit_length()):
                        if shared_mask >> query_index & 1:
                            inputs[query_index] ^= {first, second, len(query_masks)}
                    query_masks[first] ^= shared_mask
                    query_masks[second] ^= shared_mask
                    query_masks.append(shared_mask)
                    unions.append((first, second))
                elif shared_mask.bit_count() > 1:
                    heapq.heappush(pair_heap, (-shared_mask.bit_count(), first, second))
        leaf_of_term = np.array(
            [leaf_by_mask[mask] for mask in mask_by_term.values()], np.int64
        )
        return cls(
            list(mask_by_term),
            leaf_of_term,
            len(leaf_by_mask),
            unions,
            [sorted(nodes) for nodes in inputs],
        )

    @property
    def size(self) -> int:
        """The number of accumulators needed per document."""
        return self.leaves + len(self.unions) + len(self.inputs)

    def scores(
        self,
        term_indices: np.ndarray,
        doc_indices: np.ndarray,
        impacts: np.ndarray,
        num_docs: int,
    ) -> np.ndarray:
        """Compute a score matrix from postings, with one row per query and ``num_docs`` columns."""
        partial_scores = np.zeros((self.leaves + len(self.unions), num_docs), np.int64)
        np.add.at(
            partial_scores.reshape(-1),
            self.leaf_of_term[term_indices] * num_docs + doc_indices,
            impacts,
        )
        for node, (first, second) in enumerate(self.unions, self.leaves):
            np.add(
                partial_scores[first], partial_scores[second], out=partial_scores[node]
            )
        return np.stack([partial_scores[nodes].sum(axis=0) for nodes in self.inputs])
