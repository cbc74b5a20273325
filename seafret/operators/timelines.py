"""Per-station time series: hourly resampling, reporting gaps, fog episodes and latest conditions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from seafret.functions.clock import HOUR, MINUTE, elapsed, floor_timestamp
from seafret.functions.fog import is_foggy
from seafret.functions.numbers import floor_div
from seafret.operators.corrections import drop_null_timestamps
from seafret.operators.slices import Slices
from seafret.operators.staging import CORE_MEASURES, metric_unit_columns
from seafret.schemas import READING_ORDER

MAX_INTERPOLATED_HOURS = 3
MAX_GAP_HOURS = 2

_LATEST_CONDITION_COLUMNS = ("reading_id", "timestamp", *CORE_MEASURES, "is_foggy")


def resample_hourly(
    readings: DataFrame, max_fill_hours: int = MAX_INTERPOLATED_HOURS
) -> DataFrame:
    """Average the core measures per hour, interpolating gaps of up to ``max_fill_hours``.

    The window runs over hourly aggregates, so its size is bounded at any reporting rate.
    """
    hour, next_row = col("hour"), col("following")
    hour_window = Window.partitionBy("station_id").orderBy(hour)
    hours_to_next = next_row["hour"] - hour
    n_interpolated = when(
        hours_to_next <= max_fill_hours + 1, hours_to_next - 1
    ).otherwise(0)
    step = col("step")
    measure_cols = [
        when(step == 0, col(measure))
        .otherwise(
            col(measure) + (next_row[measure] - col(measure)) * step / hours_to_next
        )
        .alias(measure)
        for measure in CORE_MEASURES
    ]
    return (
        drop_null_timestamps(readings)
        .withColumns(metric_unit_columns())
        .groupBy("station_id", floor_div(unix_micros("timestamp"), HOUR).alias("hour"))
        .agg(
            count("*").alias("n"),
            *(avg(measure).alias(measure) for measure in CORE_MEASURES),
        )
        .withColumn("following", lead(struct(hour, *CORE_MEASURES)).over(hour_window))
        .withColumn("step", explode(sequence(lit(0), n_interpolated)))
        .select(
            "station_id",
            timestamp_micros((hour + step) * HOUR).alias("hour_start"),
            when(step == 0, col("n")).otherwise(0).alias("n_readings"),
            *measure_cols,
        )
    )


def find_reporting_gaps(
    readings: DataFrame, threshold_hours: int = MAX_GAP_HOURS
) -> DataFrame:
    """Find each station's gaps longer than ``threshold_hours``, ranked longest first.

    No such gap fits inside a time bucket of the threshold's length, so each bucket is first reduced
    to its first and last timestamp and only those are sorted.
    """
    threshold = threshold_hours * HOUR
    window = Window.partitionBy("station_id")
    gap_micros = unix_micros("gap_end") - unix_micros("gap_start")
    return (
        drop_null_timestamps(readings)
        .groupBy("station_id", floor_timestamp("timestamp", threshold))
        .agg(F.min("timestamp").alias("gap_end"), F.max("timestamp").alias("last"))
        .withColumn("gap_start", lag("last").over(window.orderBy("last")))
        .filter(gap_micros > threshold)
        .select(
            "station_id",
            "gap_start",
            "gap_end",
            (gap_micros / MINUTE).alias("gap_minutes"),
            row_number()
            .over(window.orderBy(gap_micros.desc(), "gap_start"))
            .alias("gap_rank"),
        )
    )


def find_fog_episodes(
    readings: DataFrame, max_gap_hours: int = MAX_GAP_HOURS
) -> DataFrame:
    """Sessionise consecutive foggy readings into episodes.

    A clear reading or a gap longer than ``max_gap_hours`` ends an episode. Readings with a null
    ``is_foggy`` are ignored.
    """
    df = drop_null_timestamps(readings).withColumns(
        metric_unit_columns() | {"is_foggy": is_foggy()}
    )
    df = df.filter(isnotnull("is_foggy"))
    slices = Slices.plan(df, ["station_id"], READING_ORDER)
    lagged = slices.look_back(
        df, lambda window: {"fog_before": lag(_fog_timestamp()).over(window)}
    )
    continues_episode = elapsed("fog_before", "timestamp", HOUR) <= max_gap_hours
    onset = when(continues_episode, None).otherwise(struct(*READING_ORDER))
    return (
        slices.running_maxima(lagged.filter("is_foggy"), {"first": onset})
        .groupBy(col("first.reading_id").alias("first_reading_id"), "station_id")
        .agg(
            F.min("timestamp").alias("onset"),
            F.max("timestamp").alias("last_seen"),
            elapsed(F.min("timestamp"), F.max("timestamp"), MINUTE).alias(
                "duration_minutes"
            ),
            count("*").alias("n_readings"),
            F.min("visibility_km").alias("min_visibility_km"),
        )
    )


def get_latest_conditions(readings: DataFrame) -> DataFrame:
    """Return each station's latest timestamped conditions and the time it last reported fog."""
    latest = max_by(struct(*_LATEST_CONDITION_COLUMNS), struct(*READING_ORDER))
    return (
        drop_null_timestamps(readings)
        .withColumns(metric_unit_columns() | {"is_foggy": is_foggy()})
        .groupBy("station_id")
        .agg(latest.alias("newest"), F.max(_fog_timestamp()).alias("last_foggy_at"))
        .select("station_id", "newest.*", "last_foggy_at")
    )


def _fog_timestamp() -> Column:
    return when(col("is_foggy"), col("timestamp"))
