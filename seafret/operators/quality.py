"""Data quality checks that report failures without failing the job."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from seafret.functions.logic import all_not_null, any_of
from seafret.schemas import LABEL, TRAINING_COLUMNS

# Staging columns that must not be null.
REQUIRED_COLUMNS = ("timestamp", "temp_f")


def find_null_failures(
    df: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return each row once per null in ``columns``, with the failing column in ``column_name``."""
    null_columns = array(*(when(isnull(name), name) for name in columns))
    return (
        df.filter(~all_not_null(columns))
        .withColumn("column_name", explode(null_columns))
        .filter(isnotnull("column_name"))
    )


def build_null_test_report(
    failures: DataFrame, rows_checked: int, columns: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Summarize the output of ``find_null_failures`` as one row per tested column."""
    station_counts = failures.groupBy("column_name", "station_id").agg(
        count("*").alias("n")
    )
    results = []
    for name in columns:
        matches_column = col("column_name") == name
        n_failures = coalesce(F.sum(when(matches_column, col("n"))), lit(0))
        results.append(
            struct(
                lit(name).alias("column_name"),
                lit(rows_checked).cast("bigint").alias("rows_checked"),
                n_failures.alias("failures"),
                count_if(matches_column).alias("stations_affected"),
                (n_failures == 0).alias("passed"),
            )
        )
    return station_counts.agg(array(*results).alias("results")).select(
        inline("results")
    )


def find_physical_rule_violations(readings: DataFrame) -> DataFrame:
    """Return one row per reading and violated physical rule, with the offending value."""
    rules = _get_physical_rules()
    violations = [
        when(condition, struct(lit(name).alias("check_name"), value.alias("bad_value")))
        for name, (condition, value) in rules.items()
    ]
    return (
        readings.filter(any_of(condition for condition, _ in rules.values()))
        .select("reading_id", "station_id", "timestamp", inline(array(*violations)))
        .filter(isnotnull("check_name"))
    )


def count_dropped_training_rows(daily_features: DataFrame) -> DataFrame:
    """Count each station's training rows dropped for nulls, by reason, and the rows retained."""
    has_label = isnotnull(LABEL)
    has_both_labels = has_label & isnotnull("is_foggy_at_7pm_yesterday")
    is_complete = all_not_null(TRAINING_COLUMNS)
    return daily_features.groupBy("station_id").agg(
        count("*").alias("n_rows"),
        count_if(~has_label).alias("n_unlabelled"),
        count_if(has_label & ~has_both_labels).alias("n_no_yesterday"),
        count_if(has_both_labels & ~is_complete).alias("n_other_null"),
        count_if(is_complete).alias("n_complete"),
        count_if(is_complete & col(LABEL)).alias("n_complete_foggy"),
        (count_if(is_complete) / count("*")).alias("kept_share"),
    )


def summarize_table(
    df: DataFrame, table_name: str, flag_column: str | None = None
) -> DataFrame:
    """Summarize a table in one row: row and station counts, date range and fog flag counts."""
    null_bigint = lit(None).cast("bigint")
    return df.agg(
        lit(table_name).alias("table_name"),
        count("*").alias("n_rows"),
        count_distinct("station_id").alias("n_stations"),
        F.min("local_date").alias("first_date"),
        F.max("local_date").alias("last_date"),
        (count_if(flag_column) if flag_column else null_bigint).alias("n_foggy"),
        (count_if(isnull(flag_column)) if flag_column else null_bigint).alias(
            "n_unknown"
        ),
    )


def _get_physical_rules() -> dict[str, tuple[Column, Column]]:
    """Map each rule name to (violation condition, value to report)."""
    humidity = col("humidity_percent")
    direction = col("wind_direction_deg")
    visibility, dewpoint, gust = map(
        col, ("visibility_miles", "dewpoint_f", "wind_gust_kt")
    )
    return {
        "humidity_range": (~humidity.between(0, 100), humidity),
        "direction_range": (~direction.between(0, 360), direction),
        "negative_visibility": (visibility < 0, visibility),
        "dewpoint_above_temp": (dewpoint > col("temp_f"), dewpoint),
        "gust_below_wind": (gust < col("wind_speed_kt"), gust),
        "future_time": (col("timestamp") > col("loaded_at"), lit(None).cast("double")),
    }
