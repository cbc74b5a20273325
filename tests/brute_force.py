"""In-memory reference implementations used to verify the models and their metrics."""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from seafret.schemas import EVENING_KEY, FEATURES, LABEL
from tests.comparison import run_sql


def to_sorted_pandas(result, keys: Sequence[str] = EVENING_KEY) -> pd.DataFrame:
    """Convert a Spark or Arrow result to a pandas DataFrame sorted by ``keys``."""
    table = result.toArrow() if hasattr(result, "toArrow") else result
    return table.to_pandas().sort_values(list(keys), ignore_index=True)


def load_complete_evenings(data_dir, sql: str = "FROM evening_archive") -> pd.DataFrame:
    """Run ``sql``, drop rows with nulls, sort by date and station, and add a ``label`` column."""
    rows = to_sorted_pandas(run_sql(data_dir, sql).drop_null())
    return rows.assign(label=rows[LABEL].astype(int))


def compute_scaling_stats(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return column means and population standard deviations, scaling constant columns by 1."""
    return values.mean(axis=0), np.where(
        np.ptp(values, axis=0) == 0, 1.0, values.std(axis=0)
    )


def pairwise_auc(labels, scores) -> float:
    """Return the fraction of correctly ranked positive/negative pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    pair_signs = np.sign(scores[labels == 1][:, None] - scores[labels == 0])
    return float((pair_signs + 1).mean() / 2)


class ReferenceLogisticRegression:
    """L2-regularised logistic regression, fitted to convergence with damped IRLS."""

    def __init__(
        self,
        rows: pd.DataFrame,
        features: Sequence[str] = FEATURES,
        strength: float = 1.0,
        scaled_on: pd.DataFrame | None = None,
    ):
        self.features = list(features)
        self._strength = strength
        scaling_df = rows if scaled_on is None else scaled_on
        self.means, self.scales = compute_scaling_stats(
            scaling_df[self.features].to_numpy(float)
        )
        self._x = self._design(rows)
        self._y = rows.label.to_numpy()
        ridge = np.diag([1.0] * len(features) + [0.0]) / strength
        self.point = np.zeros(len(ridge))
        for _ in range(80):
            p = self.probability(rows)
            gradient = self._x.T @ (p - self._y) + ridge @ self.point
            self.point -= (
                np.linalg.solve((self._x.T * p * (1 - p)) @ self._x + ridge, gradient)
                / 2
            )
        assert np.abs(gradient).max() < 1e-6

    def probability(self, rows: pd.DataFrame) -> np.ndarray:
        """Predict the probability of fog for each row."""
        return (1 + np.tanh(self._design(rows) @ self.point / 2)) / 2

    def excess(self, coefficients, intercept: float) -> float:
        """Return the relative gap between another fit's objective and the minimum."""
        return (
            self._objective(np.append(coefficients, intercept))
            / self._objective(self.point)
            - 1
        )

    def _objective(self, weights: np.ndarray) -> float:
        loss = np.logaddexp(0, (1 - 2 * self._y) * (self._x @ weights)).sum()
        return self._strength * loss + weights[:-1] @ weights[:-1] / 2

    def _design(self, rows: pd.DataFrame) -> np.ndarray:
        z = (rows[self.features].to_numpy(float) - self.means) / self.scales
        return np.column_stack([z, np.ones(len(z))])
