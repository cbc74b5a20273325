"""Per-station time series features and summaries."""

from pyspark.sql import DataFrame, SparkSession

from seafret.ml import embeddings
from seafret.operators import timelines, trends
from seafret.sources.inputs import read_table
from seafret.sources.tables import Workspace


def pressure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's pressure change over the last one and three readings."""
    return trends.compute_pressure_changes(read_table(spark, data_dir, "readings"))


def fog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each reading, compute the fog rate of prior readings and the time since the last fog."""
    return trends.compute_fog_history(read_table(spark, data_dir, "readings"))


def long_range_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 6- and 12-hour temperature, humidity and visibility deltas for each reading."""
    return trends.compute_time_window_deltas(read_table(spark, data_dir, "readings"))


def clock_hour_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags by elapsed hours for each reading, independent of the reporting frequency."""
    return trends.compute_time_based_lags(read_table(spark, data_dir, "readings"))


def row_lag_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise per station how many hours the features table's row-based lags actually span."""
    return trends.summarize_lag_spans(read_table(spark, data_dir, "readings"))


def time_of_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each reading's Pacific time of day as categorical and cyclical features."""
    return trends.encode_time_of_day(read_table(spark, data_dir, "readings"))


def time_of_day_embeddings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    dimensions: int = embeddings.DIMENSIONS,
) -> DataFrame:
    """Learn and write an embedding per Pacific hour; similar fog patterns give nearby vectors."""
    embeddings_df = embeddings.learn_hour_embeddings(
        read_table(spark, data_dir, "readings"), dimensions
    )
    return (
        Workspace(spark, out_dir)
        .table("hour_embeddings")
        .replace(embeddings_df.coalesce(1))
    )


def hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the readings to hourly means, interpolating gaps of up to three hours."""
    return timelines.resample_hourly(read_table(spark, data_dir, "readings"))


def fog_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive foggy readings into episodes with onset, end and minimum visibility."""
    return timelines.find_fog_episodes(read_table(spark, data_dir, "readings"))
