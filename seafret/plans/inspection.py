"""Data profiling and data quality jobs."""

from pyspark.sql import DataFrame, SparkSession

from seafret.operators import coverage, profiling, quality, timelines
from seafret.schemas import NUMERIC_COLUMNS, RAW_COLUMNS
from seafret.sources.inputs import read_table

_FORM_MEASURES = (
    "temp_f",
    "dewpoint_f",
    "humidity_percent",
    "wind_speed_kt",
    "altimeter_inhg",
    "visibility_miles",
)


def preview_readings(
    spark: SparkSession, data_dir: str, head: int = 100, tail: int = 5
) -> DataFrame:
    """Return the first and last readings ordered by station and timestamp, to check an upload."""
    return profiling.get_head_and_tail(
        read_table(spark, data_dir, "readings"), head, tail
    )


def sample_readings(
    spark: SparkSession, data_dir: str, size: int = 5, seed: int = 42
) -> DataFrame:
    """Draw a deterministic sample of each station's readings for spot checks."""
    return profiling.sample_per_station(
        read_table(spark, data_dir, "readings"), size, seed
    )


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank, missing and distinct values per raw column, to identify the usable columns."""
    return profiling.profile_text_columns(
        read_table(spark, data_dir, "raw_reports"), RAW_COLUMNS
    )


def describe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation, min, max and exact quartiles of each numeric column."""
    return profiling.profile_numeric_columns(
        read_table(spark, data_dir, "readings"), NUMERIC_COLUMNS
    )


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-station quantiles of six measures in one pass, for form defaults and limits."""
    return profiling.estimate_station_quantiles(
        read_table(spark, data_dir, "readings"), _FORM_MEASURES
    )


def profile_by_weather_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each column's non-null values, grouped by weather code string."""
    return profiling.count_non_null_by(
        read_table(spark, data_dir, "readings"), "weather_codes"
    )


def sensor_range_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List physically impossible readings, with one row per rule violation."""
    return quality.find_physical_rule_violations(
        read_table(spark, data_dir, "readings")
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each station's reporting gaps over two hours, which make row-based lags misleading."""
    return timelines.find_reporting_gaps(read_table(spark, data_dir, "readings"))


def approx_monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's distinct stations, station-days and reports without deduplicating."""
    return coverage.estimate_monthly_coverage(read_table(spark, data_dir, "readings"))


def training_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's archived evenings that are dropped from training because of nulls."""
    return quality.count_dropped_training_rows(
        read_table(spark, data_dir, "evening_archive")
    )
