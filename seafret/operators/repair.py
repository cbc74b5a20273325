"""Find the station-days that must be recomputed after new readings arrive.

Row-based windows look back a fixed number of rows, which may span any length of time. Reading
counts per station and day convert that lookback to days, so only those are read and recomputed.
A null ``local_date`` groups a station's readings with null timestamps, which sort first.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    isnull,
    lit,
    trunc,
    when,
)

from seafret.functions.clock import to_epoch_day, pacific_clock, in_date_range
from seafret.functions.logic import any_of

STATION_DAY_KEY = ("station_id", "local_date")

_MAX_TIME_RANGES = 48


def count_by_day(readings: DataFrame) -> DataFrame:
    """Count readings per station and Pacific date as ``n_readings``."""
    days = readings.select("station_id", pacific_clock().date.alias("local_date"))
    return days.groupBy(*STATION_DAY_KEY).agg(count("*").alias("n_readings"))


def add_up_counts(counts: DataFrame) -> DataFrame:
    """Sum partial ``count_by_day`` results into one row per station-day."""
    return counts.groupBy(*STATION_DAY_KEY).agg(F.sum("n_readings").alias("n_readings"))


def days_around(counts: DataFrame, touched: DataFrame, reach: int) -> DataFrame:
    """Return the station-days within ``reach`` rows of those with new readings (``touched``).

    ``is_stale`` flags the days on or after a touched day. The others only supply lookback rows.
    If ``counts`` omits some new readings, the result can gain days but never lose any.
    """
    touched = touched.select(*STATION_DAY_KEY, lit(True).alias("touched"))
    days = (
        counts.join(touched.select("station_id").distinct(), "station_id", "left_semi")
        .unionByName(touched, allowMissingColumns=True)
        .repartition("station_id")
        .groupBy(*STATION_DAY_KEY)
        .agg(F.sum("n_readings").alias("n"), bool_or("touched").alias("touched"))
        .fillna({"n": 0})
    )
    window = Window.partitionBy("station_id")
    asc_window = window.orderBy("local_date")
    desc_window = window.orderBy(desc("local_date"))
    end = col("end")
    start = col("end") - col("n")
    is_touched = col("touched")
    rows_since = start - F.max(when(is_touched, end)).over(asc_window)
    rows_until = F.min(when(is_touched, start)).over(desc_window) - end
    return (
        days.withColumn("end", F.sum("n").over(asc_window))
        .withColumns(
            {"is_stale": (rows_since < reach).eqNullSafe(True), "until": rows_until}
        )
        .filter(col("is_stale") | (col("until") < reach))
        .select(*STATION_DAY_KEY, "is_stale")
    )


def find_days_exceeding_margin(
    counts: DataFrame, touched: DataFrame, reach: int, margin: int, last_day: int | None
) -> DataFrame:
    """Return the ``touched`` station-days whose ``reach`` rows extend beyond ``margin`` days."""
    day = to_epoch_day("local_date")
    day_window = Window.partitionBy("station_id").orderBy(day)
    too_few_before, too_few_after = (
        coalesce(F.sum("n_readings").over(day_window.rangeBetween(*bounds)), lit(0))
        < reach
        for bounds in ((-margin, -1), (1, margin))
    )
    return (
        counts.join(touched, "station_id", "left_semi")
        .unionByName(touched.select(*STATION_DAY_KEY), allowMissingColumns=True)
        .withColumn(
            "is_short", too_few_before | too_few_after & (day + margin < lit(last_day))
        )
        .filter(isnull("n_readings") & col("is_short"))
        .select(*STATION_DAY_KEY)
    )


def filter_by_station_days(
    rows: DataFrame, days: DataFrame, date: Column | str = "local_date"
) -> DataFrame:
    """Keep the rows whose station and ``date`` appear in ``days``."""
    keys_df = days.select("station_id", to_epoch_day("local_date").alias("_day"))
    matched = rows.withColumn("_day", to_epoch_day(date)).join(
        keys_df, keys_df.columns, "left_semi"
    )
    return matched.select(*rows.columns)


def filter_readings_by_station_days(readings: DataFrame, days: DataFrame) -> DataFrame:
    """Apply ``filter_by_station_days`` to raw readings, with time filters for file skipping."""
    by_month = days.groupBy(trunc("local_date", "month").alias("month"))
    date_ranges = by_month.agg(F.min("local_date"), F.max("local_date")).take(
        _MAX_TIME_RANGES + 1
    )
    if len(date_ranges) <= _MAX_TIME_RANGES:
        ts = col("timestamp")
        # A Pacific date ends during the following UTC date.
        readings = readings.filter(
            any_of(
                (
                    in_date_range(ts, first, last + dt.timedelta(days=2))
                    if first
                    else ts.isNull()
                )
                for _, first, last in date_ranges
            )
        )
    return filter_by_station_days(readings, days, pacific_clock().date)
