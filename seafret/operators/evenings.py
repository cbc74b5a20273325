"""Evenings: their fog labels and which readings can stand for them."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    from_utc_timestamp,
    inline,
    isnull,
    lit,
    octet_length,
    struct,
    try_divide,
    when,
)

from seafret import settings
from seafret.functions import fog
from seafret.functions.clock import (
    MINUTE,
    PACIFIC_TZ,
    WallClock,
    is_valid_timezone,
    pacific_clock,
    floor_timestamp,
    utc_midnight,
)
from seafret.functions.logic import all_not_null
from seafret.operators.slices import Slices
from seafret.schemas import EVENING_KEY, LABEL, READING_ORDER

POINT_COUNT_COLUMNS = ("total_valid_points", "foggy_points")
CORE_SENSORS = {
    "temp": "temp_f",
    "humidity": "humidity_percent",
    "visibility": "visibility_miles",
}

_MICROS_PER_SECOND = 1_000_000
_QUARTER_HOUR_OFFSETS_SINCE = dt.date(1980, 1, 1)
_BROADCAST_BYTES_PER_ROW = 64


def filter_evening_readings(
    readings: DataFrame, clock: WallClock | None = None
) -> DataFrame:
    """The readings inside the evening window with their ``local_date``; Pacific by default."""
    clock = clock or pacific_clock()
    return readings.filter(fog.in_evening_window(clock)).withColumn(
        "local_date", clock.date
    )


def label_evenings(readings: DataFrame) -> DataFrame:
    """One row per station and evening with a reading: its counts, foggy share and label."""
    counts = filter_evening_readings(readings).groupBy(*EVENING_KEY)
    return with_label(
        counts.agg(count("*").alias("n_readings"), *count_points(fog.is_foggy()))
    )


def count_points(is_foggy: Column) -> list[Column]:
    """Aggregates for a group's known and foggy readings."""
    return [
        count(is_foggy).alias(POINT_COUNT_COLUMNS[0]),
        count_if(is_foggy).alias(POINT_COUNT_COLUMNS[1]),
    ]


def with_label(counts: DataFrame) -> DataFrame:
    """Add the foggy share and the label that follow from an evening's point counts."""
    known, foggy = map(col, POINT_COUNT_COLUMNS)
    return counts.withColumns(
        {
            "fog_fraction": try_divide(foggy, known),
            LABEL: fog.evening_label(foggy, known),
        }
    )


def add_up_points(counts: DataFrame, keys: Sequence[str] = EVENING_KEY) -> DataFrame:
    """Combine partial point counts of the same evening and label the totals."""
    return with_label(
        counts.groupBy(*keys).agg(*(F.sum(n).alias(n) for n in POINT_COUNT_COLUMNS))
    )


def label_by_station_zone(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Evening labels by each station's own clock, Pacific where the list names no valid zone."""
    zone = col("time_zone")
    zones = stations.filter((zone != PACIFIC_TZ) & is_valid_timezone(zone)).select(
        "station_id", zone
    )
    row_bytes = (
        octet_length("station_id") + octet_length(zone) + _BROADCAST_BYTES_PER_ROW
    )
    (zone_bytes,) = zones.agg(F.sum(row_bytes)).first()

    foggy = fog.is_foggy()
    if (zone_bytes or 0) <= settings.BROADCAST_BYTES.of(stations.sparkSession):
        zones = broadcast(zones)
        points = readings.withColumns(
            {
                "total_valid_points": foggy.isNotNull().cast("int"),
                "foggy_points": foggy.eqNullSafe(True).cast("int"),
            }
        )
    else:
        # Zone offsets are whole seconds, and since 1980 whole quarters of an hour like the bounds
        # of the evening. Counting per such period loses nothing and leaves a station 96 rows a day.
        is_modern = col("timestamp") >= utc_midnight(_QUARTER_HOUR_OFFSETS_SINCE)
        quarter = when(is_modern, floor_timestamp("timestamp", 15 * MINUTE))
        period = quarter.otherwise(
            floor_timestamp("timestamp", _MICROS_PER_SECOND)
        ).alias("timestamp")
        points = readings.groupBy("station_id", period).agg(*count_points(foggy))

    zoned = points.join(zones, "station_id", "left")
    zoned = zoned.withColumn("zone_used", coalesce(zone, lit(PACIFIC_TZ)))
    # A zone from a column is looked up for every row, a constant one only once.
    pacific_time = when(zone.isNull(), from_utc_timestamp("timestamp", PACIFIC_TZ))
    local_time = pacific_time.otherwise(from_utc_timestamp("timestamp", zone))
    evenings = filter_evening_readings(zoned, WallClock(local_time))
    return add_up_points(evenings, [*EVENING_KEY, "zone_used"]).drop("fog_fraction")


def rank_candidates(readings: DataFrame) -> DataFrame:
    """Every evening reading with its rank for standing for 7 pm; null if a core sensor is out."""
    clock = pacific_clock()
    rows = filter_evening_readings(readings).select(
        *READING_ORDER,
        *EVENING_KEY,
        fog.hours_from_target(clock).alias("hour_diff"),
        all_not_null(CORE_SENSORS.values()).alias("is_candidate"),
    )
    slices = Slices.plan(rows, EVENING_KEY, ["hour_diff", *READING_ORDER])
    return slices.running_sums(rows, {"rank": col("is_candidate").cast("int")}).select(
        "reading_id",
        *EVENING_KEY,
        clock.datetime.alias("timestamp_local"),
        "hour_diff",
        when(col("is_candidate"), col("rank").cast("int")).alias("candidate_rank"),
    )


def find_evenings_without_candidates(readings: DataFrame) -> DataFrame:
    """The evenings in which every reading lacks a core sensor, with how often each was out."""
    outages = [
        count_if(isnull(c)).alias(f"n_no_{name}") for name, c in CORE_SENSORS.items()
    ]
    return (
        filter_evening_readings(readings)
        .groupBy(*EVENING_KEY)
        .agg(
            bool_or(all_not_null(CORE_SENSORS.values())).alias("has_candidate"),
            count("*").alias("total_points"),
            *outages,
        )
        .filter(~col("has_candidate"))
        .drop("has_candidate")
    )


def compute_label_sensitivity(
    readings: DataFrame, ceilings_ft: Sequence[int], percents: Sequence[int]
) -> DataFrame:
    """For each ceiling and foggy share, how many evenings get which label and how many change."""
    counts = []
    for ceiling in {*ceilings_ft, fog.CEILING_FT}:
        foggy = fog.is_foggy(ceiling)
        counts.append(count_if(foggy).alias(f"foggy_{ceiling}"))
        counts.append(count(foggy).alias(f"n_{ceiling}"))

    def label(ceiling: int, percent: int) -> Column:
        return fog.evening_label(col(f"foggy_{ceiling}"), col(f"n_{ceiling}"), percent)

    usual = label(fog.CEILING_FT, fog.FOGGY_PERCENT)

    def summary(ceiling: int, percent: int) -> Column:
        outcome = label(ceiling, percent)
        return struct(
            lit(ceiling).alias("ceiling_ft"),
            lit(percent).alias("min_percent"),
            count(outcome).alias("n_labelled"),
            count_if(outcome).alias("n_foggy"),
            count_if(~outcome.eqNullSafe(usual)).alias("n_changed"),
        )

    grid = array(
        *(summary(ceiling, percent) for ceiling in ceilings_ft for percent in percents)
    )
    evenings = filter_evening_readings(readings).groupBy(*EVENING_KEY).agg(*counts)
    return evenings.agg(grid.alias("grid")).select(inline("grid"))
