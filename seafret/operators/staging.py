"""The staging model: readings with calendar fields and metric units."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, dayofweek

from seafret.functions.clock import WallClock, pacific_clock
from seafret.functions.numbers import (
    fahrenheit_to_celsius,
    miles_to_km,
    knots_to_mps,
    round_to_bigint,
)
from seafret.schemas import ALTITUDE_COLUMNS, STAGED_COLUMNS

DESCRIPTION = (
    "One typed row per reading, with UTC and Pacific calendar fields and metric units."
)

_COLUMN_COMMENTS = {
    "timestamp": "Timestamp of the reading",
    "temp_f": "Temperature in Fahrenheit",
}

# Measures used for trend features, mapped to the prefix of their derived columns.
CORE_MEASURES = {
    "temp_c": "temp",
    "humidity_percent": "humidity",
    "visibility_km": "visibility",
}


def metric_unit_columns() -> dict[str, Column]:
    """Return column expressions that convert a reading's measures to metric units."""
    return {
        "wind_speed_mps": knots_to_mps(col("wind_speed_kt")),
        "wind_gust_mps": knots_to_mps(col("wind_gust_kt")),
        "temp_c": fahrenheit_to_celsius(col("temp_f")),
        "dewpoint_c": fahrenheit_to_celsius(col("dewpoint_f")),
        "visibility_km": miles_to_km(col("visibility_miles")),
    }


def stage_readings(
    readings: DataFrame, carry: Sequence[str] = ("reading_id",)
) -> DataFrame:
    """Stage each reading, rounding altitudes to whole feet. Implausible values are not filtered."""
    utc = WallClock("timestamp")
    local = pacific_clock()
    columns = {name: col(name) for name in STAGED_COLUMNS}
    columns |= {name: round_to_bigint(col(name)) for name in ALTITUDE_COLUMNS}
    columns |= {
        "timestamp_dt": utc.datetime,
        "date": utc.date,
        "hour_of_day": utc.hour,
        "day_of_week": dayofweek(utc.date),
        "timestamp_local": local.datetime,
        "local_date": local.date,
        "local_hour_of_day": local.hour,
        "local_day_of_week": dayofweek(local.date),
        **metric_unit_columns(),
    }
    return readings.select(
        *carry, *(_alias_column(name, expr) for name, expr in columns.items())
    )


def _alias_column(name: str, expr: Column) -> Column:
    if name in _COLUMN_COMMENTS:
        return expr.alias(name, metadata={"comment": _COLUMN_COMMENTS[name]})
    return expr.alias(name)
