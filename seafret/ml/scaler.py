"""Feature standardisation using the mean and population standard deviation.

Spark ML's scaler divides by the sample standard deviation, which would change the regularised fits.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    get,
    posexplode,
    stddev_pop,
    transform,
    when,
)

from seafret.functions.expressions import nested_literal
from seafret.ml.dataset import feature_array
from seafret.schemas import FEATURES
from seafret.session import create_local_dataframe


@dataclass(frozen=True)
class Scaler:
    """The mean and scale used to standardise each feature."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str] = FEATURES) -> "Scaler":
        """Fit on ``df`` in one pass. Empty input produces an identity scaler."""
        return cls.from_statistics(
            compute_feature_statistics(df, features).collect(), features
        )

    @classmethod
    def from_statistics(
        cls, statistics: Iterable[Row], features: Sequence[str]
    ) -> "Scaler":
        """Build a scaler for ``features`` from collected ``compute_feature_statistics`` rows."""
        scaling_by_feature = {row.feature: (row.mean, row.scale) for row in statistics}
        means, scales = zip(
            *(scaling_by_feature.get(name, (0.0, 1.0)) for name in features)
        )
        return cls(tuple(features), means, scales)

    def standardise(self, values: Column | None = None) -> Column:
        """Standardise the array ``values``, which defaults to an array of the feature columns."""
        values = feature_array(self.features) if values is None else values
        return transform(values, self.standardise_value)

    def standardise_value(self, value: Column, index: Column) -> Column:
        """Standardise one value of the feature at the zero-based ``index``."""
        means, scales = (
            nested_literal(a, "array<double>") for a in (self.means, self.scales)
        )
        return (value - get(means, index)) / get(scales, index)

    def as_arrays(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the means and scales as NumPy arrays for use on executors."""
        return np.array(self.means), np.array(self.scales)


def compute_feature_statistics(
    df: DataFrame, features: Sequence[str] = FEATURES, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, mean, standard deviation and scale per ``keys`` and feature.

    A constant feature is detected by min == max, since rounding error can leave its variance just
    above zero. Its mean is then exact and its scale is 1, so it standardises to exactly 0.
    """
    is_constant = F.min("value") == F.max("value")
    std = when(is_constant, 0.0).otherwise(stddev_pop("value"))
    return (
        df.select(*keys, posexplode(feature_array(features)).alias("index", "value"))
        .groupBy(*keys, "index")
        .agg(
            get(nested_literal(features, "array<string>"), "index").alias("feature"),
            count("*").alias("n_rows"),
            when(is_constant, F.min("value")).otherwise(avg("value")).alias("mean"),
            std.alias("std"),
            when(std == 0, 1.0).otherwise(std).alias("scale"),
        )
        .drop("index")
    )


def pooled(groups: Sequence[Row]) -> Row:
    """Merge one feature's per-group ``compute_feature_statistics`` rows into overall statistics."""
    counts, means, stds = np.array(
        [(row.n_rows, row.mean, row.std) for row in groups]
    ).T
    # Average the offsets from the first mean, so that equal means pool to exactly that value.
    mean = means[0] + np.average(means - means[0], weights=counts)
    std = np.sqrt(np.average(stds**2 + (means - mean) ** 2, weights=counts))
    return Row(
        feature=groups[0].feature,
        mean=float(mean),
        std=float(std),
        scale=float(std or 1),
    )


def build_statistics_table(df: DataFrame) -> DataFrame:
    """Return the statistics and position of all 24 features, even if ``df`` is empty."""
    positions = [(name, position) for position, name in enumerate(FEATURES, start=1)]
    positions_df = create_local_dataframe(
        df.sparkSession, positions, "feature string, position int"
    )
    return positions_df.join(compute_feature_statistics(df), "feature", "left").fillna(
        0, ["n_rows"]
    )
