"""Additional per-reading features: pressure trend, fog history, time-based lags and time of day."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    cos,
    count,
    floor,
    get,
    inline,
    isnotnull,
    lit,
    sin,
    struct,
    try_divide,
    when,
)

from seafret.functions import fog
from seafret.functions.clock import (
    HOUR,
    MINUTE,
    MINUTES_PER_DAY,
    elapsed,
    pacific_clock,
)
from seafret.operators import as_of, features, training
from seafret.operators.corrections import drop_null_timestamps
from seafret.operators.slices import Slices
from seafret.operators.staging import CORE_MEASURES, metric_unit_columns, stage_readings
from seafret.schemas import READING_ORDER

PRESSURE_STEPS = (1, 3)
FOG_HISTORY_ROWS = (3, 24)
DELTA_HOURS = (6, 12)
TIME_OF_DAY_BINS = ("night", "morning", "afternoon", "evening")

# Features the extended model uses in addition to the base features.
TREND_FEATURES = (
    "pressure_delta_3",
    "foggy_share_24",
    *(
        f"{prefix}_delta_{hours}h"
        for hours in DELTA_HOURS
        for prefix in CORE_MEASURES.values()
    ),
)

_ID_COLUMNS = ("reading_id", "station_id", "timestamp")


def compute_pressure_changes(readings: DataFrame) -> DataFrame:
    """Compute 1- and 3-row pressure deltas, hourly rate and tendency per timestamped reading."""
    df = drop_null_timestamps(readings)
    max_lag = max(PRESSURE_STEPS)
    lagged_timestamp = F.lag("timestamp", max_lag)
    slices = Slices.plan(df, ["station_id"], READING_ORDER, reach=max_lag)
    df = slices.look_back(
        df,
        lambda series: _pressure_deltas(series)
        | {"since": lagged_timestamp.over(series)},
    )
    delta = col(f"pressure_delta_{max_lag}")
    tendency = (
        when(delta > 0, "rising").when(delta < 0, "falling").when(delta == 0, "steady")
    )
    return df.select(
        *_ID_COLUMNS,
        "altimeter_inhg",
        *(f"pressure_delta_{lag}" for lag in PRESSURE_STEPS),
        try_divide(delta, elapsed("since", "timestamp", HOUR)).alias("inhg_per_hour"),
        tendency.alias("tendency"),
    )


def compute_fog_history(readings: DataFrame) -> DataFrame:
    """Compute preceding-row fog fractions and time since the last fog per timestamped reading."""
    df = drop_null_timestamps(readings).select(
        *_ID_COLUMNS, fog.is_foggy().alias("is_foggy")
    )
    slices = Slices.plan(df, ["station_id"], READING_ORDER, reach=max(FOG_HISTORY_ROWS))
    fog_timestamp = when(col("is_foggy"), col("timestamp"))
    df = slices.look_back(df, _rolling_fog_fractions)
    return slices.running_maxima(df, {"last_fog": fog_timestamp}, own_row=False).select(
        *_ID_COLUMNS,
        "is_foggy",
        *(f"foggy_share_{n}" for n in FOG_HISTORY_ROWS),
        elapsed("last_fog", "timestamp", MINUTE).alias("minutes_since_fog"),
    )


def compute_time_window_deltas(
    readings: DataFrame, hours: Sequence[int] = DELTA_HOURS
) -> DataFrame:
    """Diff each timestamped reading's core measures against the oldest reading within ``hours``."""
    df = as_of.join_as_of(
        _select_core_measures(readings), _build_baseline_lookup(hours)
    )
    return df.select(*_ID_COLUMNS, *_deltas_from_baselines(hours))


def compute_time_based_lags(
    readings: DataFrame, hours: Sequence[int] = features.LAG_STEPS
) -> DataFrame:
    """Get the latest measures aged K to K+1 hours, per timestamped reading and K in ``hours``."""
    offsets = {f"match_{lag}": lag * HOUR for lag in hours}
    df = as_of.join_as_of(
        _select_core_measures(readings),
        as_of.last_at_or_before(_timestamped_measures_struct(), offsets),
    )
    matches_by_lag = {
        lag: when(elapsed(match["timestamp"], "timestamp", HOUR) < lag + 1, match)
        for lag, match in zip(hours, map(col, offsets))
    }
    return df.select(
        *_ID_COLUMNS,
        *(
            matches_by_lag[lag][measure].alias(
                f"{features.LAG_PREFIXES[measure]}_lag_{lag}h"
            )
            for measure in CORE_MEASURES
            for lag in hours
        ),
    )


def summarize_lag_spans(readings: DataFrame) -> DataFrame:
    """Summarize per station the hours each K-row lag spans and how often that rounds to K."""
    df = drop_null_timestamps(readings).select(*_ID_COLUMNS)

    def build_span_columns(series: WindowSpec) -> dict[str, Column]:
        return {
            f"span_{lag}": elapsed(
                F.lag("timestamp", lag).over(series), "timestamp", HOUR
            )
            for lag in features.LAG_STEPS
        }

    def summarize_lag(lag: int) -> Column:
        hours = col(f"span_{lag}")
        return struct(
            lit(lag).alias("lag_rows"),
            count(hours).alias("n_lags"),
            F.min(hours).alias("min_hours"),
            avg(hours).alias("mean_hours"),
            F.max(hours).alias("max_hours"),
            avg((F.abs(hours - lag) < 0.5).cast("double")).alias("true_to_name_share"),
        )

    return (
        Slices.plan(df, ["station_id"], READING_ORDER, reach=features.MAX_LAG)
        .look_back(df, build_span_columns)
        .groupBy("station_id")
        .agg(array(*map(summarize_lag, features.LAG_STEPS)).alias("summaries"))
        .select("station_id", inline("summaries"))
        .filter(col("n_lags") > 0)
    )


def encode_time_of_day(readings: DataFrame) -> DataFrame:
    """Encode each reading's Pacific time as minute of day, six-hour bin and sine/cosine pair."""
    minute = col("minute_of_day")
    angle = 2 * math.pi * minute / MINUTES_PER_DAY
    bin_index = floor(minute * len(TIME_OF_DAY_BINS) / MINUTES_PER_DAY).cast("int")
    return readings.select(
        *_ID_COLUMNS, pacific_clock().minute_of_day.alias("minute_of_day")
    ).select(
        "*",
        get(lit(list(TIME_OF_DAY_BINS)), bin_index).alias("day_bin"),
        sin(angle).alias("time_sin"),
        cos(angle).alias("time_cos"),
    )


def build_extended_training_rows(readings: DataFrame) -> DataFrame:
    """Build the training table with the ``TREND_FEATURES`` of each evening's selected reading."""
    # Trends ignore rows with null timestamps. They sort first, so nulling values acts as a filter.
    has_timestamp = isnotnull("timestamp")
    df = stage_readings(readings).withColumns(
        {
            "is_foggy": when(has_timestamp, fog.is_foggy()),
            "altimeter_inhg": when(has_timestamp, col("altimeter_inhg")),
        }
    )

    def build_window_columns(series: WindowSpec) -> dict[str, Column]:
        base_columns = features.row_windows(series, lag_steps=[1])
        return base_columns | _pressure_deltas(series) | _rolling_fog_fractions(series)

    df = as_of.join_as_of(
        df,
        _build_baseline_lookup(DELTA_HOURS),
        build_window_columns,
        reach=max(FOG_HISTORY_ROWS),
    )
    df = features.add_calendar_features(
        df.select("*", *_deltas_from_baselines(DELTA_HOURS))
    )
    return training.build_from_features(df, extra=TREND_FEATURES)


def with_all_trends(readings: DataFrame) -> DataFrame:
    """Stage timestamped readings and add pressure trend, fog history and long-range deltas."""
    max_lag = max(PRESSURE_STEPS)

    def build_window_columns(series: WindowSpec) -> dict[str, Column]:
        lagged_timestamp = F.lag("timestamp", max_lag).over(series)
        return (
            _pressure_deltas(series)
            | _rolling_fog_fractions(series)
            | {"since": lagged_timestamp}
        )

    df = stage_readings(drop_null_timestamps(readings)).withColumn(
        "is_foggy", fog.is_foggy()
    )
    df = as_of.join_as_of(
        df,
        _build_baseline_lookup(DELTA_HOURS),
        build_window_columns,
        reach=max(FOG_HISTORY_ROWS),
    )
    rate = try_divide(f"pressure_delta_{max_lag}", elapsed("since", "timestamp", HOUR))
    df = df.select(
        "*", rate.alias("inhg_per_hour"), *_deltas_from_baselines(DELTA_HOURS)
    )
    return df.join(
        compute_fog_history(readings).select("reading_id", "minutes_since_fog"),
        "reading_id",
    )


def _build_baseline_lookup(hours: Sequence[int]) -> as_of.AsOfLookup:
    return as_of.first_at_or_after(
        _timestamped_measures_struct(), {f"base_{h}": h * HOUR for h in hours}
    )


def _deltas_from_baselines(hours: Sequence[int]) -> list[Column]:
    columns = []
    for span in hours:
        baseline = col(f"base_{span}")
        for measure, prefix in CORE_MEASURES.items():
            columns.append(
                (col(measure) - baseline[measure]).alias(f"{prefix}_delta_{span}h")
            )
        minutes = elapsed(baseline["timestamp"], "timestamp", MINUTE)
        columns.append(minutes.alias(f"span_{span}h_minutes"))
    return columns


def _pressure_deltas(series: WindowSpec) -> dict[str, Column]:
    pressure = col("altimeter_inhg")
    return {
        f"pressure_delta_{lag}": pressure - F.lag(pressure, lag).over(series)
        for lag in PRESSURE_STEPS
    }


def _rolling_fog_fractions(series: WindowSpec) -> dict[str, Column]:
    fraction = avg(col("is_foggy").cast("double"))
    return {
        f"foggy_share_{n}": fraction.over(series.rowsBetween(-n, -1))
        for n in FOG_HISTORY_ROWS
    }


def _select_core_measures(readings: DataFrame) -> DataFrame:
    return (
        drop_null_timestamps(readings)
        .withColumns(metric_unit_columns())
        .select(*_ID_COLUMNS, *CORE_MEASURES)
    )


def _timestamped_measures_struct() -> Column:
    return struct("timestamp", *CORE_MEASURES)
