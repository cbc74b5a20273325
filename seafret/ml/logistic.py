"""L2-regularised logistic regression for a single model, a batch of models, or one per station.

Several features are differences or means of others. On such collinear data Spark ML's quasi-Newton
solver needs well over a hundred passes to converge, and it fits one model at a time. With two dozen
features the exact Hessian is a small aggregate, so each pass here sums it per partition. Newton's
method converges in a few passes, which are shared by all folds or quarters of an experiment.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    exp,
    expr,
    get,
    lit,
    struct,
    transform,
    zip_with,
)

from seafret.functions.expressions import nested_literal
from seafret.ml import kernels
from seafret.ml.dataset import feature_array
from seafret.ml.scaler import Scaler, compute_feature_statistics, pooled
from seafret.schemas import FEATURES
from seafret.session import cached

MIN_STATION_ROWS = 30

# Approximate number of rows per partition used to estimate the initial parameters.
_WARM_START_ROWS = 30_000


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression with coefficients on the standardised features."""

    scaler: Scaler
    coefficients: tuple[float, ...]
    intercept: float

    def probability(self, array_column: str | None = None) -> Column:
        """Return the fog probability from the feature columns, or ``array_column`` if given."""
        names, means, scales = astuple(self.scaler)
        values = [
            f"{array_column}[{i}]" if array_column else f"double(`{name}`)"
            for i, name in enumerate(names)
        ]
        terms = zip(self.coefficients, values, means, scales, strict=True)
        # A SQL string needs one JVM call, whereas building the sum from Columns needs thousands.
        margin = " + ".join(
            f"{w / scale}D * ({x} - {mean}D)" for w, x, mean, scale in terms
        )
        return _sigmoid(self.intercept + expr(margin))

    def explanation(self) -> Column:
        """Return a struct of ``unit``, ``base_value`` and exact Shapley ``contributions``."""
        weights = nested_literal(self.coefficients, "array<double>")
        contributions = zip_with(
            weights, self.scaler.standardise(), lambda weight, z: weight * z
        )
        return struct(
            lit("log_odds").alias("unit"),
            lit(self.intercept).alias("base_value"),
            contributions.alias("contributions"),
        )


@dataclass(frozen=True)
class FitSpec:
    """Settings for one fit: ``where`` filters the rows and ``strength`` multiplies the log loss."""

    where: Column | None = None
    features: Sequence[str] = FEATURES
    strength: float = 1.0


def fit_logistic(
    rows: DataFrame,
    fits: Sequence[FitSpec] = (FitSpec(),),
    scaler: Scaler | None = None,
) -> list[LogisticModel | None]:
    """Fit a model for each spec in ``fits``, returning None for any whose rows lack a class.

    Each model is standardised on its own rows unless a ``scaler`` is given. ``rows`` is read once,
    and its features are cached across passes.
    """
    if not fits:
        return []
    names = list(dict.fromkeys(name for fit in fits for name in fit.features))
    membership_flags = (
        lit(True) if fit.where is None else fit.where.eqNullSafe(True) for fit in fits
    )
    columns = [f"`{name}`" for name in dict.fromkeys([*names, "label"])]
    with cached(
        rows.select(*columns, array(*membership_flags).alias("_member_of"))
    ) as training_df:
        statistics_by_fit = _collect_trainable_fit_statistics(
            training_df, [] if scaler else names
        )
        scalers = {
            fit_index: scaler
            or Scaler.from_statistics(statistics, fits[fit_index].features)
            for fit_index, statistics in statistics_by_fit.items()
        }
        params_by_fit = (
            _MultiFitPassRunner(training_df, fits, names, scalers).minimise()
            if scalers
            else {}
        )
    return [
        (
            LogisticModel(
                scalers[i],
                tuple(params_by_fit[i][:-1].tolist()),
                float(params_by_fit[i][-1]),
            )
            if i in params_by_fit
            else None
        )
        for i in range(len(fits))
    ]


def predict_by_model_index(
    models: Sequence[LogisticModel | None], model_index: Column
) -> Column:
    """Return each row's probability from ``models[model_index]``, or null if there is no model.

    The weights are looked up in a literal, so the plan does not grow with the number of models.
    """
    terms = [
        m and list(zip(m.coefficients, m.scaler.means, m.scaler.scales)) for m in models
    ]
    intercepts = nested_literal([m and m.intercept for m in models], "array<double>")
    products = zip_with(
        feature_array(),
        get(nested_literal(terms, "array<array<array<double>>>"), model_index),
        lambda value, term: term[0] * ((value - term[1]) / term[2]),
    )
    return _sigmoid(
        aggregate(products, get(intercepts, model_index), lambda acc, x: acc + x)
    )


def fit_per_station(rows: DataFrame, min_rows: int = MIN_STATION_ROWS) -> DataFrame:
    """Fit a model and scaler for each station with at least ``min_rows`` rows and both classes.

    A station has at most one row per date, so the date range bounds the memory used by each fit.
    """
    n_features = len(FEATURES)
    schema = (
        "station_id string, n_rows bigint, n_foggy bigint, means array<double>, "
        "scales array<double>, coefficients array<double>, intercept double"
    )

    def fit_station(station_table: pa.Table) -> pa.Table:
        values = kernels.as_matrix(station_table["values"].combine_chunks(), n_features)
        labels = station_table["label"].to_numpy()
        is_constant = values.min(axis=0) == values.max(axis=0)
        means = np.where(is_constant, values[0], values.mean(axis=0))
        scales = np.where(is_constant, 1.0, values.std(axis=0))
        params = kernels.solve_logistic((values - means) / scales, labels)
        return pa.table(
            {
                "station_id": station_table["station_id"][:1],
                "n_rows": [len(labels)],
                "n_foggy": [int(labels.sum())],
                "means": [means],
                "scales": [scales],
                "coefficients": [params[:-1]],
                "intercept": [params[-1]],
            }
        )

    station_window = Window.partitionBy("station_id")
    n_rows = count("*").over(station_window)
    n_foggy = F.sum("label").over(station_window)
    is_trainable = (n_rows >= min_rows) & (n_foggy > 0) & (n_foggy < n_rows)
    return (
        rows.select("station_id", "label", feature_array().alias("values"))
        .withColumn("fittable", is_trainable)
        .filter("fittable")
        .groupBy("station_id")
        .applyInArrow(fit_station, schema)
    )


def predict_with_station_model() -> Column:
    """Return each row's probability using its joined ``fit_per_station`` model columns."""
    means, scales, weights = map(col, ("means", "scales", "coefficients"))
    terms = transform(
        feature_array(), lambda x, i: weights[i] * ((x - means[i]) / scales[i])
    )
    return _sigmoid(aggregate(terms, col("intercept"), lambda acc, x: acc + x))


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + exp(-margin))


def _collect_trainable_fit_statistics(
    rows: DataFrame, names: Sequence[str]
) -> dict[int, Iterable[Row]]:
    """Collect feature statistics for the fits whose rows have both classes, keyed by fit index.

    Rows that belong to the same fits are aggregated once, and each fit pools those groups.
    """
    groups_by_fit = defaultdict(lambda: defaultdict(list))
    for row in sorted(
        compute_feature_statistics(rows, [*names, "label"], ["_member_of"]).collect()
    ):
        for fit_index in np.flatnonzero(row["_member_of"]).tolist():
            groups_by_fit[fit_index][row.feature].append(row)
    trainable = {
        i: groups
        for i, groups in groups_by_fit.items()
        if pooled(groups["label"]).std > 0
    }
    return {i: list(map(pooled, groups.values())) for i, groups in trainable.items()}


class _MultiFitPassRunner:
    """Runs shared passes over the training data, each updating all unfinished fits."""

    def __init__(
        self,
        rows: DataFrame,
        fits: Sequence[FitSpec],
        names: list[str],
        scalers: dict[int, Scaler],
    ):
        self._rows = rows.select(
            feature_array(names).alias("values"), "label", "_member_of"
        )
        self._strengths = {fit_index: fits[fit_index].strength for fit_index in scalers}
        self._sizes = {
            fit_index: len(scaler.features) + 1 for fit_index, scaler in scalers.items()
        }
        preprocessing_by_fit = {
            fit_index: (
                [names.index(name) for name in scaler.features],
                *scaler.as_arrays(),
            )
            for fit_index, scaler in scalers.items()
        }
        n_features, n_fits = len(names), len(fits)

        def prepare_batch(
            batch: pa.RecordBatch, fit_index: int
        ) -> tuple[np.ndarray, np.ndarray]:
            column_indices, means, scales = preprocessing_by_fit[fit_index]
            row_mask = kernels.as_matrix(batch["_member_of"], n_fits)[:, fit_index]
            values = kernels.as_matrix(batch["values"], n_features)[row_mask][
                :, column_indices
            ]
            return (values - means) / scales, batch["label"].to_numpy()[row_mask]

        self._rows_of = prepare_batch

    def minimise(self) -> dict[int, np.ndarray]:
        """Run Newton's method and return each fit's weights followed by its intercept."""
        solvers = {
            fit_index: kernels.NewtonSolver(initial_params, self._strengths[fit_index])
            for fit_index, initial_params in self._starting_points().items()
        }
        while params_by_fit := {
            i: solver.point for i, solver in solvers.items() if not solver.done
        }:
            for fit_index, sums in self._loss_sums(params_by_fit).items():
                solvers[fit_index].advance(sums)
        return {fit_index: solver.point for fit_index, solver in solvers.items()}

    def _starting_points(self) -> dict[int, np.ndarray]:
        """Average small per-partition fits as a warm start, to reach the same optimum sooner."""
        prepare_batch = self._rows_of
        strengths = self._strengths

        def fit_partition_sample(
            batches: Iterator[pa.RecordBatch],
        ) -> dict[int, np.ndarray]:
            sample_batches = []
            n_sampled = 0
            weighted_params = {}
            for batch in batches:
                if n_sampled < _WARM_START_ROWS:
                    sample_batches.append(batch)
                    n_sampled += len(batch)
            for fit_index, strength in strengths.items() if sample_batches else ():
                scaled_features, labels = prepare_batch(
                    pa.concat_batches(sample_batches), fit_index
                )
                if 0 < labels.sum() < len(labels):
                    params = kernels.solve_logistic(scaled_features, labels, strength)
                    weighted_params[fit_index] = len(labels) * np.append(params, 1.0)
            return weighted_params

        sums = self._add_up(fit_partition_sample)
        return {
            i: sums[i][:-1] / sums[i][-1] if i in sums else np.zeros(n_params)
            for i, n_params in self._sizes.items()
        }

    def _loss_sums(self, params_by_fit: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
        prepare_batch = self._rows_of

        def sum_partition_loss(
            batches: Iterator[pa.RecordBatch],
        ) -> dict[int, np.ndarray]:
            sums = defaultdict(float)
            for batch in batches:
                for fit_index, params in params_by_fit.items():
                    sums[fit_index] += kernels.compute_loss_and_derivatives(
                        *prepare_batch(batch, fit_index), params
                    )
            return sums

        return self._add_up(sum_partition_loss)

    def _add_up(
        self, partition_fn: Callable[[Iterator[pa.RecordBatch]], dict[int, np.ndarray]]
    ) -> dict[int, np.ndarray]:
        """Sum the per-partition arrays element-wise with a shuffle and collect only the totals."""

        def emit_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for fit_index, values in partition_fn(batches).items():
                fit_indices = np.full(len(values), fit_index)
                positions = np.arange(len(values))
                yield pa.record_batch(
                    {"fit": fit_indices, "slot": positions, "v": values}
                )

        totals = (
            self._rows.mapInArrow(
                emit_partial_sums, "fit bigint, slot bigint, v double"
            )
            .groupBy("fit", "slot")
            .agg(F.sum("v").alias("v"))
            .toArrow()
            .sort_by("slot")
        )
        fit_indices = totals["fit"].to_numpy()
        values = totals["v"].to_numpy()
        return {int(i): values[fit_indices == i] for i in np.unique(fit_indices)}
