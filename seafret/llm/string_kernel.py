"""A gap-weighted subsequence kernel for words (Lodhi et al., JMLR 2002) and an SVM that uses it.

A word's features are its character subsequences of length three and five, counting the start and
end markers as characters. Each skipped character multiplies a subsequence's weight by ``DECAY``,
which makes the kernel robust to character insertions. Feature vectors are L2-normalised as if no
subsequence occurred twice.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seafret.llm.words import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    offsets_to_positions,
    segment_sums,
    mix64,
)

DECAY = 0.7
# Maximum number of skipped characters for each subsequence length.
MAX_SKIPPED = {3: 2, 5: 1}

# (character positions relative to the start of the subsequence, weight) for each gap pattern.
_SUBSEQUENCE_PATTERNS = [
    ((0, *positions), DECAY ** (positions[-1] + 1 - length))
    for length, skipped in MAX_SKIPPED.items()
    for positions in combinations(range(1, length + skipped), length - 1)
]
_FEATURE_BITS = 21
_WORD_BATCH_SIZE = 2048
_KERNEL_ROWS = 256
_NEWTON_STEPS = 30


def encode_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each word in boundary markers and return the flat code points and the word offsets."""
    delimited = pc.binary_join_element_wise("^", words, "$", "")
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(delimited)], delimited), ""
    )[0].as_py()
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    return code_points, sizes_to_offsets(pc.utf8_length(delimited).to_numpy())


class Subsequences:
    """Hashed subsequence features for a batch of words."""

    def __init__(self, words: pa.Array):
        code_points, self.offsets = encode_code_points(words)
        sizes = np.diff(self.offsets)
        self._room = np.repeat(sizes, sizes) - offsets_to_positions(self.offsets)
        hashes = mix64(
            np.pad(
                code_points,
                (0, max(positions[-1] for positions, _ in _SUBSEQUENCE_PATTERNS)),
            )
        )
        mask = np.uint32((1 << _FEATURE_BITS) - 1)
        shifts = np.arange(max(MAX_SKIPPED), dtype=np.uint64) * np.uint64(10)
        self._as_nth_letter = [
            (hashes >> shift).astype(np.uint32) & mask for shift in shifts
        ]
        squared_norms = sum(
            weight**2 * np.maximum(sizes - positions[-1], 0)
            for positions, weight in _SUBSEQUENCE_PATTERNS
        )
        self._scales = 1 / np.sqrt(np.maximum(squared_norms, 1))

    def dot(self, coefficients: np.ndarray) -> np.ndarray:
        """Return the dot product of each word's features with the dense vector ``coefficients``."""
        total = sum(
            coefficients.take(features) * weights
            for features, weights in self._shapes()
        )
        return segment_sums(total, self.offsets) * self._scales

    def matrix(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of the features that occur and the word-by-feature weight matrix."""
        features, weights = map(np.array, zip(*self._shapes()))
        word_ids = np.broadcast_to(
            offsets_to_segment_ids(self.offsets), features.shape
        )[weights > 0]
        feature_ids, columns = np.unique(features[weights > 0], return_inverse=True)
        rows = np.zeros((len(self._scales), len(feature_ids)), np.float32)
        np.add.at(
            rows, (word_ids, columns), weights[weights > 0] * self._scales[word_ids]
        )
        return feature_ids, rows

    def _shapes(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each gap pattern, yield the feature id and weight at every start position."""
        n = len(self._room)
        for positions, weight in _SUBSEQUENCE_PATTERNS:
            features = np.zeros(n, np.uint32)
            for hashes, position in zip(self._as_nth_letter, positions):
                features ^= hashes[position : position + n]
            yield features, (self._room > positions[-1]) * np.float32(weight)


@dataclass(frozen=True)
class WordClassifier:
    """A kernel expansion reduced to one weight per subsequence, which makes scoring linear.

    The bias is fixed at -1, so a word that shares no features with any landmark scores negative.
    """

    features: np.ndarray
    weights: np.ndarray

    def margins(self, words: pa.Array) -> np.ndarray:
        """Return the decision function value for each word."""
        coefficients = np.zeros(1 << _FEATURE_BITS, np.float32)
        coefficients[self.features] = self.weights
        margins = np.full(len(words), -1.0)
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch = slice(start, start + _WORD_BATCH_SIZE)
            margins[batch] += Subsequences(words[batch]).dot(coefficients)
        return margins


class Nystroem:
    """Nystroem kernel approximation using landmark words (Williams and Seeger, NIPS 2000)."""

    def __init__(self, landmarks: pa.Array):
        self._features, rows = Subsequences(landmarks).matrix()
        self._landmarks = np.ascontiguousarray(rows.T)
        eigenvalues, eigenvectors = np.linalg.eigh((rows @ rows.T).astype(np.float64))
        is_stable = eigenvalues > 1e-5 * eigenvalues[-1]
        self._whitening = eigenvectors[:, is_stable] / np.sqrt(eigenvalues[is_stable])

    def coordinates(self, words: pa.Array) -> np.ndarray:
        """Return one embedding per word, such that their inner products approximate the kernel."""
        kernel = np.empty((len(words), len(self._whitening)))
        for start in range(0, len(words), _KERNEL_ROWS):
            feature_ids, rows = Subsequences(words.slice(start, _KERNEL_ROWS)).matrix()
            _, batch_idx, landmark_idx = np.intersect1d(
                feature_ids, self._features, True, return_indices=True
            )
            kernel[start : start + _KERNEL_ROWS] = (
                rows[:, batch_idx] @ self._landmarks[landmark_idx]
            )
        return kernel @ self._whitening

    def classifier(self, weights: np.ndarray) -> WordClassifier:
        """Build the classifier whose margins are ``coordinates @ weights - 1``."""
        return WordClassifier(
            self._features, self._landmarks @ (self._whitening @ weights)
        )


def fit_svm(features: np.ndarray, labels: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss by Newton's method.

    Minimise ``|w|^2 / 2 + sum(cost * max(0, 1 - y * (x @ w - 1))^2)``, where ``x`` is a row of
    ``features`` and ``y`` is its label, -1 or +1.
    """

    def slack(weights: np.ndarray) -> np.ndarray:
        return np.maximum(0, 1 - labels * (features @ weights - 1))

    def objective(weights: np.ndarray) -> float:
        return weights @ weights / 2 + costs @ slack(weights) ** 2

    weights, support = np.zeros(features.shape[1]), np.ones(len(features), bool)
    for _ in range(_NEWTON_STEPS):
        weighted_features = 2 * costs[support, None] * features[support]
        hessian = np.eye(len(weights)) + weighted_features.T @ features[support]
        step = (
            np.linalg.solve(hessian, weighted_features.T @ (labels[support] + 1))
            - weights
        )
        weights = min((weights + step / 2**n for n in range(5)), key=objective)
        support, previous_support = slack(weights) > 0, support
        if np.array_equal(support, previous_support):
            break
    return weights
