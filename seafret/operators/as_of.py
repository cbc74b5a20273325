"""As-of self-joins that look up a station's readings by time offset rather than row offset."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    first,
    posexplode,
    struct,
    unix_micros,
    when,
)

from seafret.operators.slices import Slices
from seafret.schemas import READING_ORDER

_SERIES_KEY = "station_id"


@dataclass(frozen=True)
class AsOfLookup:
    """Looks up ``value`` for the greatest (time, tie) at or before the row's time plus a shift."""

    time: Column
    tie: Column
    value: Column
    shifts: Mapping[str, int]

    @property
    def entry(self) -> Column:
        """The reading's (time, tie, value) struct used for matching, or null if time is null."""
        candidate = struct(self.time, self.tie, self.value.alias("value"))
        return when(self.time.isNotNull(), candidate)


def last_at_or_before(value: Column, ages: Mapping[str, int]) -> AsOfLookup:
    """Look up ``value`` in the last reading at least as old as each age, in microseconds."""
    shifts = {name: -age for name, age in ages.items()}
    return AsOfLookup(unix_micros("timestamp"), col("reading_id"), value, shifts)


def first_at_or_after(value: Column, ages: Mapping[str, int]) -> AsOfLookup:
    """Look up ``value`` in the first reading at most as old as each age, in microseconds.

    This is ``last_at_or_before`` with the sort order reversed.
    """
    return AsOfLookup(-unix_micros("timestamp"), bitwise_not("reading_id"), value, ages)


def join_as_of(
    readings: DataFrame,
    lookup: AsOfLookup,
    row_windows: Callable[[WindowSpec], Mapping[str, Column]] | None = None,
    reach: int = 1,
) -> DataFrame:
    """Add a column with the as-of value for each time offset in ``lookup``.

    ``row_windows`` that look back at most ``reach`` rows can be computed in the same shuffle.
    """
    max_shift = max(map(abs, lookup.shifts.values()))
    slices = Slices.plan(readings, [_SERIES_KEY], READING_ORDER, reach, max_shift)

    def build_window_columns(series_window: WindowSpec) -> dict[str, Column]:
        # Unlike a sliding frame, an expanding frame costs the same at any reporting rate.
        time_window = series_window.orderBy("_time")
        max_entry = F.max("_entry")
        as_of_columns = {
            name: max_entry.over(
                time_window.rangeBetween(Window.unboundedPreceding, shift)
            )["value"]
            for name, shift in lookup.shifts.items()
        }
        return (
            {**row_windows(series_window), **as_of_columns}
            if row_windows
            else as_of_columns
        )

    # Project the entry up front so that it is shuffled once instead of once per offset.
    temp_columns = {"_time": lookup.time, "_entry": lookup.entry}
    regular_df = readings.filter(~slices.in_crowded_series).withColumns(temp_columns)
    regular_df = slices.finish(slices.look_back(regular_df, build_window_columns)).drop(
        *temp_columns
    )
    if not slices.crowded_series:
        return regular_df
    dense_df = readings.filter(slices.in_crowded_series)
    if row_windows:
        dense_df = slices.finish(slices.look_back(dense_df, row_windows))
    return regular_df.unionByName(_join_as_of_with_probes(dense_df, lookup))


def _join_as_of_with_probes(df: DataFrame, lookup: AsOfLookup) -> DataFrame:
    """Run the as-of join for dense series, where the match may be any number of slices away.

    Each row generates one probe row per shift at the target time. Probes are sorted with the source
    rows, forward-filled with the latest entry, and then grouped back onto their source row.
    """
    is_source_row = col("_probe") == 0
    event_times = array(
        *(lookup.time + shift for shift in (0, *lookup.shifts.values()))
    )
    events_df = df.select("*", posexplode(event_times).alias("_probe", "_at")).select(
        _SERIES_KEY,
        "_at",
        "_probe",
        lookup.tie.alias("_tie"),
        when(is_source_row, lookup.entry).alias("_entry"),
        when(is_source_row, struct(*df.columns)).alias("_row"),
    )
    slices = Slices.plan(events_df, [_SERIES_KEY], ["_at", "_probe", "_tie"])
    matched_value = col("_found.value")
    as_of_columns = [
        first(
            when(col("_probe") == probe_index, matched_value), ignorenulls=True
        ).alias(name)
        for probe_index, name in enumerate(lookup.shifts, start=1)
    ]
    return (
        slices.running_maxima(events_df, {"_found": col("_entry")})
        .groupBy("_tie", _SERIES_KEY)
        .agg(first("_row", ignorenulls=True).alias("_row"), *as_of_columns)
        .select("_row.*", *lookup.shifts)
    )
