"""A linear-chain conditional random field with two labels (Lafferty et al., ICML 2001)."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

_STEPS = 60


@dataclass(frozen=True)
class ChainField:
    """Binary CRF whose score sums ``transitions`` and the weighted features of items labelled 1."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Run Viterbi decoding on each sequence delimited by ``offsets``."""
        emissions = (features @ self.weights).tolist()
        transitions = self.transitions.tolist()
        labels = np.zeros(len(emissions), bool)
        for start, end in pairwise(offsets.tolist()):
            if start < end:
                labels[start:end] = _viterbi(emissions[start:end], transitions)
        return labels

    def marginals(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return per-item label 1 and per-step transition marginals for equal-length sequences."""
        emissions = (features @ self.weights)[..., None] * np.arange(2)
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for t in range(1, features.shape[1]):
            forward[:, t] += np.logaddexp.reduce(
                forward[:, t - 1, :, None] + self.transitions, 1
            )
            next_scores = (emissions[:, -t] + backward[:, -t])[:, None]
            backward[:, -t - 1] = np.logaddexp.reduce(self.transitions + next_scores, 2)
        forward -= np.logaddexp.reduce(forward[:, -1], 1)[:, None, None]
        pair_log_probs = (
            forward[:, :-1, :, None]
            + self.transitions
            + (emissions + backward)[:, 1:, None]
        )
        return np.exp(forward + backward)[..., 1], np.exp(pair_log_probs)

    def refined(
        self, features: np.ndarray, labels: np.ndarray, l2_penalty: float
    ) -> "ChainField":
        """Fit a MAP estimate on equal-length sequences, with a Gaussian prior centred on this model.

        Gradients come from the forward-backward algorithm. Newton steps use a Hessian approximation
        that assumes independent items, and are damped because adjacent items are correlated.
        """
        flat_features = features.reshape(-1, len(self.weights))
        flat_labels = labels.ravel()
        observed = np.bincount(
            (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
        )
        model = self
        for _ in range(_STEPS):
            probs, pair_probs = model.marginals(features)
            probs = probs.ravel()
            expected = pair_probs.sum((0, 1))
            gradient = flat_features.T @ (flat_labels - probs) - l2_penalty * (
                model.weights - self.weights
            )
            variance = np.maximum(probs * (1 - probs), np.abs(flat_labels - probs) / 4)
            hessian = (
                flat_features.T * variance
            ) @ flat_features + l2_penalty * np.eye(len(gradient))
            transition_gradient = observed.reshape(2, 2) - expected
            transition_gradient -= l2_penalty * (model.transitions - self.transitions)
            model = ChainField(
                model.weights + np.linalg.solve(hessian, gradient) / 2,
                model.transitions
                + transition_gradient / (4 * variance.sum() + l2_penalty) / 2,
            )
        return model


def _viterbi(emissions: list[float], transitions: list[list[float]]) -> list[bool]:
    """Return the most likely labels for one sequence, breaking ties in favour of label 1."""
    (trans_00, trans_01), (trans_10, trans_11) = transitions
    score_0 = 0.0
    score_1 = emissions[0]
    backpointers = []
    for emission in emissions[1:]:
        backpointers.append(
            (
                score_1 + trans_10 >= score_0 + trans_00,
                score_1 + trans_11 >= score_0 + trans_01,
            )
        )
        score_0, score_1 = (
            max(score_0 + trans_00, score_1 + trans_10),
            max(score_0 + trans_01, score_1 + trans_11) + emission,
        )
    labels = [score_1 >= score_0]
    for backpointer in reversed(backpointers):
        labels.append(backpointer[labels[-1]])
    return labels[::-1]
