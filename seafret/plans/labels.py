"""Jobs that build the evening fog labels and labelling diagnostics."""

from pyspark.sql import DataFrame, SparkSession

from seafret.operators import climatology, evenings
from seafret.sources.inputs import read_table

_CEILING_GRID_FT = (500, 1000, 1500, 2000)
_FOG_PERCENT_GRID = (50, 70, 90)


def evening_fog_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each station's evenings from its readings between 18:30 and 21:00.

    An evening is foggy if at least 70% of the readings with a known fog flag are foggy.
    """
    return evenings.label_evenings(read_table(spark, data_dir, "readings"))


def station_zone_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label evenings using each station's local time zone instead of Pacific time."""
    return evenings.label_by_station_zone(
        read_table(spark, data_dir, "readings"), read_table(spark, data_dir, "stations")
    )


def evening_candidates_view(
    spark: SparkSession, data_dir: str, view: str = "evening_candidates"
) -> DataFrame:
    """Register a temp view that ranks each evening's candidates for the 7 pm reading."""
    evenings.rank_candidates(
        read_table(spark, data_dir, "readings")
    ).createOrReplaceTempView(view)
    return spark.table(view)


def evenings_without_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the evenings excluded from training because every reading lacks a core measure."""
    return evenings.find_evenings_without_candidates(
        read_table(spark, data_dir, "readings")
    )


def fog_rule_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's readings by the fog rule branch that classifies them."""
    return climatology.count_fog_rule_branches(read_table(spark, data_dir, "readings"))


def label_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count label changes under alternative ceiling and fog percentage thresholds, in one pass."""
    readings = read_table(spark, data_dir, "readings")
    return evenings.compute_label_sensitivity(
        readings, _CEILING_GRID_FT, _FOG_PERCENT_GRID
    )


def weather_code_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each weather code with the fog flag, to show what matching only 'FG' misses."""
    return climatology.summarize_weather_codes(read_table(spark, data_dir, "readings"))
