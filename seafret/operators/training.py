"""Build the training table: one labelled row per station and evening."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    desc,
    isnotnull,
    lag,
    min_by,
    row_number,
    struct,
    when,
)

from seafret.functions import fog
from seafret.functions.clock import pacific_clock
from seafret.functions.logic import all_not_null
from seafret.operators import evenings, features
from seafret.operators.slices import Slices
from seafret.operators.staging import CORE_MEASURES, stage_readings
from seafret.schemas import (
    EVENING_CONDITIONS,
    EVENING_KEY,
    LABEL,
    READING_ORDER,
    TRAINING_COLUMNS,
    YESTERDAY_FEATURES,
)

DESCRIPTION = (
    "Per station and evening: the 7 pm conditions, the fog label and the day before."
)

# Number of preceding rows needed for the selected reading's lag and rolling mean features.
LOOKBACK_ROWS = features.ROLLING_MEAN_ROWS - 1

_READINGS_PER_EVENING_READING = 8
_YESTERDAY_SOURCES = (
    "temp_c",
    "dewpoint_c",
    "humidity_percent",
    "visibility_km",
    LABEL,
)


def build_from_readings(readings: DataFrame) -> DataFrame:
    """Build the training table directly from readings, without materialising intermediate tables.

    Only the evening readings and their lookback rows are shuffled, which is 10-20% of the input.
    """
    evening_df = readings.filter(fog.in_evening_window(pacific_clock()))
    input_df = evening_df.unionByName(
        _get_lookback_readings(readings), allowMissingColumns=True
    )
    flagged = stage_readings(input_df).withColumn("is_foggy", fog.is_foggy())
    # Estimate from the total count, which only reads file footers; a filtered count needs a scan.
    expected_rows = readings.count() // _READINGS_PER_EVENING_READING
    slices = Slices.plan(
        evening_df, ["station_id"], READING_ORDER, LOOKBACK_ROWS, 0, expected_rows
    )
    lagged = slices.look_back(flagged, partial(features.row_windows, lag_steps=[1]))
    return build_from_features(features.add_calendar_features(lagged))


def build_from_features(
    features_df: DataFrame,
    order: Sequence[str] = READING_ORDER,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Build the training table, adding the ``extra`` columns of each evening's selected reading.

    The selected reading is the first in hour 19 with all core measures, falling back to the
    evening's first such reading. A single aggregation selects it and counts the data points for the
    label, avoiding a join.
    """
    clock = pacific_clock()
    payload = struct(*EVENING_CONDITIONS, *extra)
    sort_key = when(
        all_not_null(CORE_MEASURES), struct(fog.hours_from_target(clock), *order)
    )
    point_counts = evenings.count_points(col("is_foggy"))
    selected_df = (
        features_df.filter(fog.in_evening_window(clock))
        .groupBy(*EVENING_KEY)
        .agg(min_by(payload, sort_key).alias("chosen"), *point_counts)
        .filter(isnotnull("chosen"))
        .select("*", "chosen.*")
    )
    return with_yesterday_features(evenings.with_label(selected_df)).select(
        *TRAINING_COLUMNS, *extra
    )


def with_yesterday_features(df: DataFrame) -> DataFrame:
    """Set the yesterday features from the station's previous-day row, if that row is labelled.

    A station has at most one row per date, so each window partition is bounded by the date range.
    """
    window = Window.partitionBy("station_id").orderBy("local_date")
    previous = col("_before")
    is_valid = (previous["local_date"] == date_sub("local_date", 1)) & previous[
        LABEL
    ].isNotNull()
    column_pairs = zip(YESTERDAY_FEATURES, _YESTERDAY_SOURCES, strict=True)
    return (
        df.withColumn(
            "_before", lag(struct("local_date", *_YESTERDAY_SOURCES)).over(window)
        )
        .withColumns(
            {name: when(is_valid, previous[source]) for name, source in column_pairs}
        )
        .drop("_before")
    )


def _get_lookback_readings(readings: DataFrame) -> DataFrame:
    """Return the core sensor values of the last ``LOOKBACK_ROWS`` readings between two evenings.

    Any row directly preceding an evening reading is either one of these or another evening reading.
    Spark applies the rank limit before the shuffle. Readings with null timestamps form their own
    window partition.
    """
    clock = pacific_clock()
    is_after_evening = clock.minute_of_day > fog.EVENING_MINUTES[1]
    latest_first = Window.partitionBy("station_id", "leads_to").orderBy(
        *map(desc, READING_ORDER)
    )
    return (
        readings.filter(~fog.in_evening_window(clock).eqNullSafe(True))
        .withColumn("leads_to", date_add(clock.date, is_after_evening.cast("int")))
        .withColumn("rank", row_number().over(latest_first))
        .filter(col("rank") <= LOOKBACK_ROWS)
        .select("station_id", *READING_ORDER, *evenings.CORE_SENSORS.values())
    )
