"""Binary linear-chain conditional random field (CRF) with gradient-based training and Viterbi decoding."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

# One position in a chain: its state features, whose weights score label 1, and its transition
# feature, whose weight scores having the same label as the previous position.
Step = tuple[Sequence[str], str]


@dataclass(frozen=True)
class ChainModel:
    """CRF weights for state and transition features. Unknown features have zero weight."""

    weights: Mapping[str, float]

    def decode(self, steps: Iterable[Step]) -> list[bool]:
        """Return the most likely labels. Ties resolve to the next position's label, or to 0 at the last position."""
        get_weight = self.weights.get
        neg = pos = 0.0
        backpointers = []
        for features, transition in steps:
            stay = get_weight(transition, 0.0)
            backpointers.append((pos > neg + stay, pos + stay >= neg))
            neg, pos = max(neg + stay, pos), max(pos + stay, neg) + sum(
                [get_weight(name, 0.0) for name in features]
            )
        labels, label = [], pos > neg
        for prev_labels in reversed(backpointers):
            labels.append(label)
            label = prev_labels[int(label)]
        return labels[::-1]


def marginals(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probabilities of label 1 and of repeating the previous label, shaped (position, chain).

    Forward and backward messages are log odds. Padding positions (zero state and transition scores) have no effect.
    """

    def propagate(log_odds: np.ndarray, transition: np.ndarray) -> np.ndarray:
        return np.logaddexp(log_odds + transition, 0) - np.logaddexp(
            log_odds, transition
        )

    forward, backward = scores.copy(), scores.copy()
    for position in range(1, len(scores)):
        forward[position] += propagate(forward[position - 1], transitions[position])
        backward[-position - 1] += propagate(
            backward[-position], transitions[-position]
        )
    same = np.zeros_like(scores)
    same[1:] = (
        transitions[1:]
        + np.logaddexp(forward[:-1] + backward[1:], 0)
        - np.logaddexp(forward[:-1], backward[1:])
    )
    return 0.5 + 0.5 * np.tanh((forward + backward - scores) / 2), 0.5 + 0.5 * np.tanh(
        same / 2
    )


def fit_chains(
    chains: Sequence[tuple[Sequence[Step], Sequence[bool]]],
    prior: Mapping[str, float],
    prior_strength: float = 0.002,
    iterations: int = 150,
) -> ChainModel:
    """Fit CRF weights by maximum likelihood, with L2 regularisation toward ``prior``.

    The penalty is relative to the mean log-likelihood per position. Features absent from the training data keep
    their prior weights. If ``chains`` is empty, the model equals the prior.
    """
    if not chains:
        return ChainModel(dict(prior))
    shape = max(len(steps) for steps, _ in chains), len(chains)
    feature_ids = {name: index for index, name in enumerate(prior)}
    labels, state_entries, transition_entries = np.zeros(shape), [], []
    for chain_index, (steps, chain_labels) in enumerate(chains):
        labels[: len(chain_labels), chain_index] = chain_labels
        for position, (features, transition) in enumerate(steps):
            cell = position * len(chains) + chain_index
            state_entries += [
                (cell, feature_ids.setdefault(name, len(feature_ids)))
                for name in features
            ]
            transition_entries += [
                (cell, feature_ids.setdefault(transition, len(feature_ids)))
            ] * (position > 0)
    (state_cells, state_ids), (transition_cells, transition_ids) = (
        np.array(pairs, np.int64).reshape(-1, 2).T
        for pairs in (state_entries, transition_entries)
    )
    same_label = labels == np.roll(labels, 1, axis=0)
    num_positions = sum(len(chain_labels) for _, chain_labels in chains)
    prior_weights = np.array([prior.get(name, 0.0) for name in feature_ids])

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        scores = np.bincount(state_cells, weights[state_ids], labels.size).reshape(
            shape
        )
        transitions = np.bincount(
            transition_cells, weights[transition_ids], labels.size
        ).reshape(shape)
        p_positive, p_same = marginals(scores.astype(float), transitions)
        errors = np.bincount(
            state_ids, (p_positive - labels).ravel()[state_cells], len(weights)
        )
        errors = errors + np.bincount(
            transition_ids,
            (p_same - same_label).ravel()[transition_cells],
            len(weights),
        )
        return errors / num_positions + prior_strength * (weights - prior_weights)

    # Rprop (resilient propagation): each weight has its own step size, which grows while its gradient keeps its sign.
    weights, steps, prev_grad = (
        prior_weights.copy(),
        np.full(len(prior_weights), 0.05),
        np.zeros(len(prior_weights)),
    )
    for _ in range(iterations):
        grad = compute_gradient(weights)
        if np.abs(grad).max() < 1e-5:
            break
        sign_agreement = np.sign(grad * prev_grad)
        steps = np.minimum(
            steps
            * np.select([sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1.0),
            0.5,
        )
        prev_grad = np.where(sign_agreement < 0, 0, grad)
        weights -= steps * np.sign(prev_grad)
    return ChainModel(dict(zip(feature_ids, weights.tolist())))
