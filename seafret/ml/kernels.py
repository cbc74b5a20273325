"""NumPy kernels that run on Arrow batches inside Spark tasks.

The module is pickled along with the tasks, so executors need not have this package installed.
"""

import math
import sys
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_ITERATIONS = 500
TREE_COLUMNS = ("split_feature", "threshold", "left_child", "right_child", "fog_share")

# The solver converges when a step's predicted relative decrease in the objective is at most this.
_TOLERANCE = 1e-8
_SHAP_BATCH_SIZE = 2000


def as_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per non-null list."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def compute_loss_and_derivatives(
    z: np.ndarray, labels: np.ndarray, params: np.ndarray
) -> np.ndarray:
    """Return log loss, gradient and Hessian at ``params`` (weights, intercept) as one flat array.

    All entries are sums over rows, so results can be added across batches.
    """
    design = np.column_stack([z, np.ones(len(z))])
    margin = design @ params
    softplus = np.logaddexp(0, margin)
    probability = np.exp(margin - softplus)
    curvature = np.exp(margin - 2 * softplus)
    gradient = design.T @ (probability - labels)
    hessian = design.T @ (design * curvature[:, None])
    return np.concatenate(
        [[np.sum(softplus - labels * margin)], gradient, hessian.ravel()]
    )


class NewtonSolver:
    """Minimises ``strength`` times the log loss plus an L2 penalty of half the squared weights.

    Call ``advance`` with the result of ``compute_loss_and_derivatives`` at ``point`` until ``done``.
    """

    def __init__(self, start: np.ndarray, strength: float):
        self.point = start
        self.done = False
        self._strength = strength
        self._penalised = np.append(np.ones(len(start) - 1), 0.0)
        self._best_point, self._best_value = start, np.inf
        self._iterations = 0

    def advance(self, loss_and_derivatives: np.ndarray) -> None:
        """Take a Newton step, or backtrack by half if the last step increased the objective."""
        size = len(self.point)
        loss, gradient, hessian = np.split(
            self._strength * loss_and_derivatives, [1, 1 + size]
        )
        weights = self._penalised * self.point
        objective = loss[0] + weights @ weights / 2
        self._iterations += 1
        self.done = self._iterations >= MAX_ITERATIONS
        if objective > self._best_value:
            self.point = (self.point + self._best_point) / 2
            return
        objective_grad = gradient + weights
        step = np.linalg.solve(
            hessian.reshape(size, size) + np.diag(self._penalised), objective_grad
        )
        self._best_point, self._best_value = self.point, objective
        self.point = self.point - step
        self.done |= bool(objective_grad @ step / 2 <= _TOLERANCE * objective)


def solve_logistic(
    z: np.ndarray, labels: np.ndarray, strength: float = 1.0
) -> np.ndarray:
    """Fit logistic regression within a single task and return the weights, then the intercept."""
    solver = NewtonSolver(np.zeros(z.shape[1] + 1), strength)
    while not solver.done:
        solver.advance(compute_loss_and_derivatives(z, labels, solver.point))
    return solver.point


def predict_forest_proba(
    z: np.ndarray, trees: Iterable[pa.RecordBatch], depth: int | None = None
) -> np.ndarray:
    """Average the fog probability of each row's leaf, or its node at ``depth``, over all trees."""
    z = np.ascontiguousarray(z)
    total, n_trees = np.zeros(len(z)), 0
    for batch in trees:
        for tree in zip(*(batch[name] for name in TREE_COLUMNS)):
            feature, threshold, left, right, proba = (
                nodes.values.to_numpy() for nodes in tree
            )
            total += proba[
                _traverse_tree(
                    z, feature, threshold, np.column_stack([left, right]), depth
                )
            ]
            n_trees += 1
    return total / n_trees


def mean_shapley_values(z: np.ndarray, trees: Iterable[pa.RecordBatch]) -> np.ndarray:
    """Compute exact Shapley values of ``predict_forest_proba`` against an all-zero baseline.

    A leaf is reached if a set of ``a`` features keeps the row's values and ``b`` others are zero.
    By symmetry, each of the former gains (a-1)! b! / (a+b)! of the leaf value, and each of the
    latter loses (b-1)! a! / (a+b)! of it.
    """
    sizes = range(z.shape[1] + 1)
    weights = np.array(
        [[a and 1 / (a * math.comb(a + b, a)) for b in sizes] for a in sizes]
    )
    total, n_trees = np.zeros(z.shape), 0
    for batch in trees:
        for tree in zip(*(batch[name] for name in TREE_COLUMNS)):
            _add_shapley_values(
                total, z, weights, *(nodes.values.to_numpy() for nodes in tree)
            )
            n_trees += 1
    return total / n_trees


def _add_shapley_values(
    total: np.ndarray, z: np.ndarray, weights: np.ndarray, *tree: np.ndarray
) -> None:
    feature, threshold, left, right, proba = tree

    def traverse(
        rows: np.ndarray, nodes: np.ndarray, included: np.ndarray, excluded: np.ndarray
    ) -> np.ndarray:
        """Sum the positive and negative contributions of each path's subtree.

        A path forks once per feature that sends the row and the baseline to different children.
        """
        a = np.bitwise_count(included)
        b = np.bitwise_count(excluded)
        is_split = feature[nodes] >= 0
        sums = proba[nodes] * np.array([weights[a, b], weights[b, a]])
        if is_split.any():
            rows = rows[is_split]
            nodes = nodes[is_split]
            included = included[is_split]
            excluded = excluded[is_split]
            column = feature[nodes].astype(np.int64)
            split_value = threshold[nodes]
            row_child = np.where(
                z[rows, column] > split_value, right[nodes], left[nodes]
            )
            baseline_child = np.where(split_value < 0, right[nodes], left[nodes])
            forks = (row_child != baseline_child) & (
                (included | excluded) >> column & 1 == 0
            )
            child_sums = traverse(
                np.append(rows, rows[forks]),
                np.append(
                    np.where(excluded >> column & 1, baseline_child, row_child),
                    baseline_child[forks],
                ),
                np.append(included | forks << column, included[forks]),
                np.append(excluded, (excluded | 1 << column)[forks]),
            )
            path_sums, baseline_sums = np.hsplit(child_sums, [len(rows)])
            np.add.at(
                total,
                (rows[forks], column[forks]),
                path_sums[0, forks] - baseline_sums[1],
            )
            path_sums[:, forks] += baseline_sums
            sums[:, is_split] = path_sums
        return sums

    for rows in np.array_split(np.arange(len(z)), len(z) // _SHAP_BATCH_SIZE + 1):
        traverse(rows, *np.zeros((3, len(rows)), np.int64))


def _traverse_tree(
    z: np.ndarray,
    feature: np.ndarray,
    threshold: np.ndarray,
    children: np.ndarray,
    depth: int | None,
) -> np.ndarray:
    """Traverse one tree level by level for all rows at once. Leaves point to themselves."""
    is_split = feature >= 0
    next_node = np.where(
        is_split[:, None], children, np.arange(len(feature))[:, None]
    ).ravel()
    column = np.where(is_split, feature, 0).astype(np.intp)
    row_starts = np.arange(len(z)) * z.shape[1]
    node = np.zeros(len(z), dtype=np.intp)
    for _ in range(len(feature) if depth is None else depth):
        if not is_split.take(node).any():
            break
        goes_right = z.take(row_starts + column.take(node)) > threshold.take(node)
        node = next_node.take(2 * node + goes_right)
    return node
