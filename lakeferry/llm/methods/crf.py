"""A linear-chain conditional random field with two labels (Lafferty et al., 2001)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from lakeferry.llm.common.training import minimize_with_adam

TRAINING_STEPS = 150
WEIGHT_VARIANCE = 25.0


@dataclass(frozen=True)
class ChainCrf:
    """A binary linear-chain CRF.

    A label sequence's score is the sum of ``features @ weights`` at each position labelled 1 and
    the transition scores between adjacent labels.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def indifferent(cls, feature_count: int) -> ChainCrf:
        """Create a zero-initialized model that scores all label sequences equally."""
        return cls(np.zeros(feature_count), np.zeros((2, 2)))

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> ChainCrf:
        """Fit equal-length sequences by maximizing the likelihood under a Gaussian prior."""
        model = cls.indifferent(features.shape[2])
        parameters = [model.weights, model.transitions]

        def compute_regularized_gradients() -> list[np.ndarray]:
            pairs = zip(model.gradients(features, labels), parameters, strict=True)
            return [gradient + param / WEIGHT_VARIANCE for gradient, param in pairs]

        minimize_with_adam(
            parameters, compute_regularized_gradients, TRAINING_STEPS, rate=0.5
        )
        return model

    def gradients(self, features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute negative log-likelihood gradients with the forward-backward algorithm.

        Each gradient is the expected counts minus the observed counts. ``features`` has shape
        (position, sequence, feature) and ``labels`` has shape (position, sequence).
        """
        emissions = self._emissions(features)
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for pos in range(1, len(emissions)):
            forward[pos] += _log_matmul(forward[pos - 1], self.transitions)
            next_scores = emissions[-pos] + backward[-pos]
            backward[-pos - 1] = _log_matmul(next_scores, self.transitions.T)
        log_z = np.logaddexp(forward[-1, :, 0], forward[-1, :, 1])
        marginals = np.exp(forward[..., 1] + backward[..., 1] - log_z)
        left = forward[:-1] - log_z[:, None]
        right = (emissions + backward)[1:]
        expected = np.exp(left[..., None] + self.transitions + right[..., None, :]).sum(
            axis=(0, 1)
        )
        observed = np.bincount(
            (2 * labels[:-1] + labels[1:]).ravel(), minlength=4
        ).reshape(2, 2)
        return [np.tensordot(marginals - labels, features, 2), expected - observed]

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Decode concatenated sequences with the Viterbi algorithm. Ties resolve to label 1.

        All sequences are processed as one batch, sorted by descending length, so the loops run
        once per position in the longest sequence.
        """
        scores = self._emissions(features)
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths)
        starts = offsets[longest_first]
        batch_sizes = np.searchsorted(
            -lengths[longest_first], -np.arange(lengths.max(initial=0))
        )
        backpointers = np.zeros(scores.shape, bool)
        for pos in range(1, len(batch_sizes)):
            rows = starts[: batch_sizes[pos]] + pos
            path_scores = scores[rows - 1, :, None] + self.transitions
            backpointers[rows] = path_scores[:, 1] >= path_scores[:, 0]
            scores[rows] += np.maximum(path_scores[:, 0], path_scores[:, 1])
        labels = (scores[:, 1] >= scores[:, 0]).astype(np.int64)
        for pos in range(len(batch_sizes) - 1, 0, -1):
            rows = starts[: batch_sizes[pos]] + pos
            labels[rows - 1] = backpointers[rows, labels[rows]]
        return labels.astype(bool)

    def _emissions(self, features: np.ndarray) -> np.ndarray:
        return (features @ self.weights)[..., None] * np.array([0.0, 1.0])


def _log_matmul(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    return np.logaddexp(scores[:, :1] + transitions[0], scores[:, 1:] + transitions[1])
