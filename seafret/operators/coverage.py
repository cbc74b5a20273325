"""Station and date coverage of the warehouse, including missing date ranges."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    isnotnull,
    lag,
    lit,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    trunc,
    when,
    xxhash64,
)

from seafret.functions.cells import to_utc_timestamp
from seafret.functions.clock import WallClock, pacific_clock, in_date_range
from seafret.functions.logic import all_not_null
from seafret.operators.corrections import drop_null_timestamps
from seafret.schemas import RAW_COLUMNS, READING_ORDER

# Default UTC date range to download; the end date is exclusive.
STUDY_START = dt.date(2023, 8, 1)
STUDY_END = dt.date(2024, 9, 1)

# Sketches of 2**14 hashes: exact up to that many values, a standard error of 0.8% beyond.
_SKETCH_LG_NOM_ENTRIES = 14


def filter_reports_by_date(
    reports: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Return the 32 raw columns of the reports in the UTC date range [``start``, ``end``)."""
    return reports.filter(
        in_date_range(to_utc_timestamp(col("valid")), start, end)
    ).select(*RAW_COLUMNS)


def filter_tracked_stations(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the rows whose ``station`` is tracked for download."""
    return df.join(
        _get_tracked_station_ids(stations).toDF("station"), "station", "left_semi"
    )


def summarize_report_coverage(reports: DataFrame) -> DataFrame:
    """Summarize raw reports per station: row count, distinct timestamp count and time range."""
    timestamp_counts = reports.groupBy(
        "station", to_utc_timestamp(col("valid")).alias("time")
    ).count()
    return timestamp_counts.groupBy("station").agg(
        F.sum("count").alias("n_rows"),
        count("time").alias("n_times"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def find_missing_ranges(
    readings: DataFrame, stations: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Find each tracked station's UTC date ranges in [``start``, ``end``) that have no readings.

    Each range is a gap between two covered dates. ``end`` is appended as a sentinel that closes
    each station's last gap, which avoids building a date spine.
    """
    tracked_ids = _get_tracked_station_ids(stations)
    covered_dates = (
        readings.filter(in_date_range(col("timestamp"), start, end))
        .select("station_id", WallClock("timestamp").date.alias("range_end"))
        .distinct()
        .join(tracked_ids, "station_id", "left_semi")
    )
    previous_date = lag("range_end").over(
        Window.partitionBy("station_id").orderBy("range_end")
    )
    gap_start = coalesce(date_add(previous_date, 1), lit(start))
    return (
        covered_dates.unionByName(tracked_ids.withColumn("range_end", lit(end)))
        .select("station_id", gap_start.alias("range_start"), "range_end")
        .withColumn("n_days", datediff("range_end", "range_start"))
        .filter(col("n_days") > 0)
    )


def catalog(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each reporting station's metadata, reading statistics and latest coordinates."""
    has_time_and_position = all_not_null(["timestamp", "longitude", "latitude"])
    position = when(
        has_time_and_position, struct(*READING_ORDER, "longitude", "latitude")
    )
    station_stats = readings.groupBy("station_id").agg(
        count("*").alias("n_readings"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        count_distinct(pacific_clock().date).alias("n_days"),
        F.max(position).alias("position"),
    )
    metadata = stations.select(
        "station_id", struct("station_name", "network").alias("listing")
    )
    return station_stats.join(metadata, "station_id", "left").select(
        "station_id",
        isnotnull("listing").alias("listed"),
        "listing.*",
        "n_readings",
        "first_time",
        "last_time",
        "n_days",
        "position.longitude",
        "position.latitude",
    )


def estimate_monthly_coverage(readings: DataFrame) -> DataFrame:
    """Count readings and estimate distinct stations, station-days and reports per UTC month.

    Theta sketches depend only on the set of values, so duplicate loads do not affect the estimates.
    """

    def estimate_distinct(*columns: Column | str) -> Column:
        return theta_sketch_estimate(
            theta_sketch_agg(xxhash64(*columns), _SKETCH_LG_NOM_ENTRIES)
        )

    date = WallClock("timestamp").date
    return (
        drop_null_timestamps(readings)
        .groupBy(trunc(date, "month").alias("month_start"))
        .agg(
            count("*").alias("n_readings"),
            estimate_distinct("station_id").alias("n_stations"),
            estimate_distinct("station_id", date).alias("n_station_days"),
            estimate_distinct("station_id", "timestamp").alias("n_reports"),
        )
    )


def _get_tracked_station_ids(stations: DataFrame) -> DataFrame:
    return stations.filter("tracked").select("station_id")
