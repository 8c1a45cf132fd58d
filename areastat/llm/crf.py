"""A linear-chain conditional random field (CRF), vectorised over a batch of sequences.

Sequences are concatenated into one feature matrix with a row per item; ``lengths`` gives the length of each sequence.
"""

from dataclasses import dataclass

import numpy as np

from areastat.llm.training import Adam
from areastat.llm.words import concat_ranges


@dataclass(frozen=True)
class LinearChainCrf:
    """A CRF with feature-to-label emission weights and label-to-label transition weights."""

    weights: np.ndarray
    transitions: np.ndarray

    def viterbi(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the most likely labelling of each sequence, breaking ties in favour of the lower label."""
        best_scores = features @ self.weights
        backpointers = np.zeros(best_scores.shape, np.intp)
        steps = _steps(lengths)
        for indices in steps:
            candidate_scores = best_scores[indices - 1, :, None] + self.transitions
            backpointers[indices] = candidate_scores.argmax(axis=1)
            best_scores[indices] += candidate_scores.max(axis=1)
        labels = best_scores.argmax(axis=1)
        for indices in reversed(steps):
            labels[indices - 1] = backpointers[indices, labels[indices]]
        return labels

    def expectations(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-item label marginals and expected transition counts with the forward-backward algorithm."""
        scores = features @ self.weights
        forward = scores.copy()
        backward = np.zeros_like(scores)
        steps = _steps(lengths)
        for indices in steps:
            forward[indices] += np.logaddexp.reduce(
                forward[indices - 1, :, None] + self.transitions, axis=1
            )
        for indices in reversed(steps):
            suffix_scores = (scores[indices] + backward[indices])[:, None, :]
            backward[indices - 1] = np.logaddexp.reduce(
                self.transitions + suffix_scores, axis=2
            )
        non_initial = _non_initial_indices(lengths)
        pair_scores = (
            forward[non_initial - 1, :, None]
            + self.transitions
            + (scores + backward)[non_initial, None, :]
        )
        return _softmax(forward + backward, (1,)), _softmax(pair_scores, (1, 2)).sum(
            axis=0
        )


def fit_linear_chain_crf(
    features: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
    num_iterations: int = 80,
    l2_penalty: float = 0.3,
) -> LinearChainCrf:
    """Fit a CRF to 0/1 labels by L2-regularised maximum likelihood. Empty input gives all-zero weights."""
    model = LinearChainCrf(np.zeros((features.shape[1], 2)), np.zeros((2, 2)))
    observed = np.eye(2)[labels]
    non_initial = _non_initial_indices(lengths)
    observed_transitions = observed[non_initial - 1].T @ observed[non_initial]
    optimiser = Adam([model.weights, model.transitions], rate=0.2)
    for _ in range(num_iterations):
        expected, expected_transitions = model.expectations(features, lengths)
        optimiser.step(
            [
                features.T @ (expected - observed) + l2_penalty * model.weights,
                expected_transitions
                - observed_transitions
                + l2_penalty * model.transitions,
            ]
        )
    return model


def _non_initial_indices(lengths: np.ndarray) -> np.ndarray:
    return np.flatnonzero(concat_ranges(np.zeros_like(lengths), lengths))


def _steps(lengths: np.ndarray) -> list[np.ndarray]:
    """Group row indices by time step across all sequences, starting at the second step."""
    positions = concat_ranges(np.zeros_like(lengths), lengths)
    return np.split(
        np.argsort(positions, kind="stable"), np.cumsum(np.bincount(positions))
    )[1:-1]


def _softmax(scores: np.ndarray, axes: tuple[int, ...]) -> np.ndarray:
    weights = np.exp(scores - scores.max(axis=axes, keepdims=True))
    return weights / weights.sum(axis=axes, keepdims=True)
