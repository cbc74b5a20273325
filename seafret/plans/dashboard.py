"""Jobs that build the tables for the fog dashboard's charts and dropdowns."""

from pyspark.sql import DataFrame, SparkSession

from seafret.operators import climatology, coverage, neighbours
from seafret.plans import labels
from seafret.sources.inputs import read_table


def monthly_fog_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count foggy evenings and find the longest streak per station and month."""
    return climatology.aggregate_fog_by_month(
        labels.evening_fog_labels(spark, data_dir)
    )


def station_fog_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each station's monthly fog frequency."""
    return climatology.compute_fog_trend(labels.evening_fog_labels(spark, data_dir))


def fog_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute evening fog prevalence across stations per date, with a seven-day rolling rate."""
    return climatology.build_daily_calendar(labels.evening_fog_labels(spark, data_dir))


def nearby_station_agreement(
    spark: SparkSession, data_dir: str, max_km: float = 25.0
) -> DataFrame:
    """Measure fog label agreement between nearby stations, to assess how far a label applies."""
    stations = read_table(spark, data_dir, "stations")
    return neighbours.compute_label_agreement(
        labels.evening_fog_labels(spark, data_dir), stations, max_km
    )


def humidity_fog_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between humidity and fog, per station and overall."""
    return climatology.compute_humidity_correlation(
        read_table(spark, data_dir, "readings")
    )


def seasonality_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each station's fog frequency by month of the year and Pacific hour."""
    return climatology.pivot_fog_by_month_and_hour(
        read_table(spark, data_dir, "readings")
    )


def fog_by_humidity_and_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fog frequency by humidity band and wind sector."""
    return climatology.aggregate_fog_by_humidity_and_wind(
        read_table(spark, data_dir, "readings")
    )


def station_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each reporting station's name, latest location and time range covered."""
    return coverage.catalog(
        read_table(spark, data_dir, "readings"), read_table(spark, data_dir, "stations")
    )


def network_season_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the archived evenings by network and season, with subtotals."""
    return climatology.aggregate_by_network_and_season(
        read_table(spark, data_dir, "evening_archive"),
        read_table(spark, data_dir, "stations"),
    )
