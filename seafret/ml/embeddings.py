"""Low-dimensional embeddings of the local hour, learned from daily fog patterns."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    get,
    map_from_entries,
    posexplode,
    struct,
    transform,
)

from seafret.functions.clock import pacific_clock
from seafret.functions.expressions import nested_literal
from seafret.operators.climatology import HOURS, count_fog_by_hour
from seafret.session import create_local_dataframe

DIMENSIONS = 4

# Pseudo-count of readings at the baseline fog rate, which shrinks each hour's anomaly towards zero.
_PRIOR_READINGS = 5

_SCHEMA = (
    "local_hour int, n_readings bigint, foggy_share double, embedding array<double>, "
    "explained_share double"
)


def learn_hour_embeddings(
    readings: DataFrame, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Learn one embedding per Pacific hour. Hours with correlated fog get similar vectors.

    Each station and calendar month gives a daily profile of anomalies: each hour's fog rate minus
    the overall rate for that station and month. Spark sums the products of these anomalies for all
    pairs of hours, and the leading eigenvectors of that 24 by 24 matrix form the embedding. The dot
    product of two hours' vectors therefore approximates their mean anomaly product, and
    ``explained_share`` is the fraction of an hour's variance that its vector explains.
    """
    hour = col("hour")
    n = col("n")
    n_foggy = col("n_foggy")
    profiles = (
        count_fog_by_hour(readings)
        .groupBy("station_id", "month")
        .agg(
            map_from_entries(collect_list(struct(hour, struct(n, n_foggy)))).alias(
                "day"
            ),
            (F.sum(n_foggy) / F.sum(n)).alias("usual"),
        )
    )

    def compute_anomaly(counts: Column) -> Column:
        return (counts["n_foggy"] - counts["n"] * col("usual")) / (
            counts["n"] + _PRIOR_READINGS
        )

    anomalies = transform(
        nested_literal(list(HOURS), "array<int>"),
        lambda h: compute_anomaly(col("day")[h]),
    )
    hour_anomaly = compute_anomaly(col("cell"))
    hourly_stats = (
        profiles.withColumn("anomalies", anomalies)
        .select("*", posexplode("day").alias("entry", "hour", "cell"))
        .groupBy(hour)
        .agg(
            count_if(col("entry") == 0).alias("n_profiles"),
            F.sum("cell.n").alias("n_readings"),
            (F.sum("cell.n_foggy") / F.sum("cell.n")).alias("foggy_share"),
            array(*(F.sum(hour_anomaly * col("anomalies")[h]) for h in HOURS)).alias(
                "products"
            ),
        )
        .collect()
    )

    covariance = np.zeros((len(HOURS), len(HOURS)))
    reading_stats = dict.fromkeys(HOURS, (0, None))
    for row in hourly_stats:
        covariance[row.hour] = [value or 0.0 for value in row.products]
        reading_stats[row.hour] = (row.n_readings, row.foggy_share)
    covariance /= sum(row.n_profiles for row in hourly_stats) or 1
    vectors = _compute_top_factors(covariance, dimensions)
    rows = [
        (
            h,
            *reading_stats[h],
            vectors[h].tolist(),
            vectors[h] @ vectors[h] / variance if variance else None,
        )
        for h, variance in zip(HOURS, covariance.diagonal())
    ]
    return create_local_dataframe(readings.sparkSession, rows, _SCHEMA)


def collect_hour_vectors(embeddings: DataFrame) -> list[list[float]]:
    """Collect the ``learn_hour_embeddings`` vectors in hour order, for saving with a model."""
    return [row.embedding for row in embeddings.orderBy("local_hour").take(len(HOURS))]


def with_hour_embedding(readings: DataFrame, vectors: list[list[float]]) -> DataFrame:
    """Add ``hour_embedding`` from ``collect_hour_vectors`` output; null if the time is missing."""
    lookup = nested_literal(vectors, "array<array<double>>")
    return readings.withColumn("hour_embedding", get(lookup, pacific_clock().hour))


def _compute_top_factors(covariance: np.ndarray, dimensions: int) -> np.ndarray:
    """Return scaled leading eigenvectors, each with its largest-magnitude entry made positive."""
    values, vectors = np.linalg.eigh(covariance)
    values = values[::-1][:dimensions]
    vectors = vectors[:, ::-1][:, :dimensions]
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(dimensions)])
    return vectors * signs * np.sqrt(values.clip(min=0))
