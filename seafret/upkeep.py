"""Incremental feature and training tables that recompute only rows affected by new readings."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_add, date_sub, datediff, explode, lit

from seafret.functions.fog import is_foggy
from seafret.functions.logic import all_not_null
from seafret.operators import features, repair, training
from seafret.operators.slices import Slices
from seafret.operators.staging import CORE_MEASURES, stage_readings
from seafret.schemas import EVENING_KEY, READING_ORDER
from seafret.session import cached, checkpointed
from seafret.sources.incremental import IncrementalTable, get_station_day_table
from seafret.sources.tables import Workspace

# Initial search range, in days either side of an update, for the rows its windows span.
MARGIN_DAYS = 32


class IncrementalFeatureTable:
    """Stores one row of window features per reading, including late-arriving readings."""

    # Stored with the features so that they can be recomputed without reading another table.
    _HELPERS = ("local_date", *features.LAG_PREFIXES)
    _INPUTS = ("reading_id", "station_id", "timestamp", "is_foggy", *_HELPERS)

    def __init__(self, workspace: Workspace):
        self.table = get_station_day_table(workspace, "live_features")
        self._counts = get_station_day_table(workspace, "live_features_day_counts")

    def add(self, readings: DataFrame, progress: int) -> None:
        """Store the new ``readings`` and recompute the rows whose windows include them."""
        if self.table.has_reached(progress):
            return
        _update_day_counts(readings, self._counts, progress)
        new_df = (
            stage_readings(readings)
            .withColumn("is_foggy", is_foggy())
            .select(*self._INPUTS)
        )
        if not self.table.exists():
            self.table.append(features.add_row_windows(new_df), progress)
            return
        days = checkpointed(
            _find_surrounding_days(self._counts, readings, features.MAX_LAG)
        )
        existing_df = repair.filter_by_station_days(
            self.table.read_near(days).select(*self._INPUTS), days
        )
        combined_df = new_df.withColumn("is_new", lit(True)).unionByName(
            existing_df, allowMissingColumns=True
        )
        self.table.upsert(
            _recompute_affected_features(combined_df), ["reading_id"], progress
        )

    def read(self) -> DataFrame:
        """Return the current features without the helper columns."""
        return self.table.read().drop(*self._HELPERS)


class IncrementalTrainingTable:
    """A persisted training table that tracks a high-water mark of applied source loads."""

    def __init__(self, workspace: Workspace, name: str = "live_training"):
        self.table = get_station_day_table(workspace, name)
        self._counts = get_station_day_table(workspace, f"{name}_day_counts")

    def apply_loads(
        self, readings: DataFrame, loaded_before: Callable[[int], Column], until: int
    ) -> None:
        """Update the table with the ``readings`` that satisfy ``loaded_before(until)``.

        Load numbers can be any monotonically increasing value, such as load time in microseconds.
        """
        if self._counts.has_reached(until):
            until = self._counts.progress
        if self.table.has_reached(until):
            return
        loaded_df = readings.filter(loaded_before(until))

        def get_readings_since(progress: int | None) -> DataFrame:
            return (
                loaded_df
                if progress is None
                else loaded_df.filter(~loaded_before(progress))
            )

        _update_day_counts(
            get_readings_since(self._counts.progress), self._counts, until
        )
        if self.table.exists():
            changed = self._changed_rows(
                loaded_df, get_readings_since(self.table.progress)
            )
        else:
            changed = training.build_from_readings(loaded_df)
        self.table.upsert(changed, EVENING_KEY, until, existing_evenings)

    @property
    def counted_until(self) -> int | None:
        """The load number up to which readings have been counted by day."""
        return self._counts.progress

    def reconcile(
        self, readings: DataFrame, loaded_before: Callable[[int], Column], until: int
    ) -> None:
        """Update the table like ``apply_loads``, including readings added to already applied loads.

        Finding the affected days requires a full scan of the station and time of ``readings``.
        """
        loaded_df = readings.filter(loaded_before(until))
        counts = repair.count_by_day(loaded_df)
        mismatched_counts = checkpointed(
            counts.subtract(self._counts.read().select(*counts.columns))
        )
        unapplied_df = loaded_df.filter(~loaded_before(self.table.progress))
        new_readings = repair.filter_readings_by_station_days(
            loaded_df, mismatched_counts
        ).unionByName(unapplied_df)
        changed = self._changed_rows(loaded_df, new_readings)
        self.table.upsert(changed, EVENING_KEY, until, existing_evenings)
        # Write the counts last so that a retry after a failure finds the same mismatched days.
        self._counts.upsert(mismatched_counts, repair.STATION_DAY_KEY, until)

    def corrected_rows(
        self, readings: DataFrame, new_readings: DataFrame, progress: int
    ) -> DataFrame:
        """Update the day counts and return the rows to ``upsert``.

        ``new_readings`` are the inserts and updates already applied to ``readings``.
        """
        if not self.table.exists():
            self._counts.append(repair.count_by_day(readings), progress)
            return training.build_from_readings(readings)
        affected_df = repair.filter_readings_by_station_days(
            readings, checkpointed(repair.count_by_day(new_readings))
        )
        self._counts.upsert(
            repair.count_by_day(affected_df), repair.STATION_DAY_KEY, progress
        )
        return self._changed_rows(readings, new_readings)

    def _changed_rows(self, readings: DataFrame, new_readings: DataFrame) -> DataFrame:
        """Recompute the evenings that ``new_readings`` can affect, and the day after each.

        A day that has no evening, or no longer has one, is returned as a row of nulls.
        """
        days = checkpointed(
            _find_surrounding_days(self._counts, new_readings, training.LOOKBACK_ROWS)
        )
        with cached(
            repair.filter_readings_by_station_days(readings, days)
        ) as affected_df:
            rebuilt_df = training.build_from_readings(affected_df)
            stale_keys = days.filter("is_stale").select(*EVENING_KEY).dropna()
            refreshed_df = checkpointed(
                stale_keys.join(rebuilt_df, list(EVENING_KEY), "left")
            )

        adjacent_date = explode(
            array(date_sub("local_date", 1), date_add("local_date", 1))
        )
        adjacent_keys = refreshed_df.select(
            "station_id", adjacent_date.alias("local_date")
        )
        adjacent_keys = adjacent_keys.join(refreshed_df, list(EVENING_KEY), "left_anti")
        existing_df = repair.filter_by_station_days(
            self.table.read_near(adjacent_keys), adjacent_keys
        )

        date_window = Window.partitionBy("station_id").orderBy("local_date")
        combined_df = refreshed_df.withColumn(
            "fresh_date", col("local_date")
        ).unionByName(existing_df, allowMissingColumns=True)
        return (
            training.with_yesterday_features(combined_df)
            .withColumn("fresh_date", F.max("fresh_date").over(date_window))
            .filter(datediff("local_date", "fresh_date") <= 1)
            .drop("fresh_date")
        )


def existing_evenings(changed: DataFrame) -> DataFrame:
    """Return the changed training rows, excluding null placeholders for days with no evening."""
    return changed.filter(all_not_null(CORE_MEASURES))


def _recompute_affected_features(rows: DataFrame) -> DataFrame:
    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        has_new_reading = F.max("is_new").over(window.rowsBetween(-features.MAX_LAG, 0))
        return features.row_windows(window) | {"sees_news": has_new_reading}

    slices = Slices.plan(rows, ["station_id"], READING_ORDER, features.MAX_LAG)
    changed = slices.look_back(rows, build_window_columns).filter("sees_news")
    return slices.finish(changed).drop("is_new", "sees_news")


def _find_surrounding_days(
    day_counts: IncrementalTable, new_readings: DataFrame, reach: int
) -> DataFrame:
    """Run ``repair.days_around``, reading beyond ``MARGIN_DAYS`` only for sparse stations."""
    affected_days = checkpointed(repair.count_by_day(new_readings))
    counts = day_counts.read_near(affected_days, MARGIN_DAYS)
    sparse_days = checkpointed(
        repair.find_days_exceeding_margin(
            counts, affected_days, reach, MARGIN_DAYS, day_counts.last_day
        )
    )
    if not sparse_days.isEmpty():
        full_history = day_counts.read_near(sparse_days, None).join(
            sparse_days, "station_id", "left_semi"
        )
        counts = counts.join(sparse_days, "station_id", "left_anti").unionByName(
            full_history
        )
    return repair.days_around(counts, affected_days, reach)


def _update_day_counts(
    readings: DataFrame, day_counts: IncrementalTable, progress: int
) -> None:
    counts = repair.count_by_day(readings)
    day_counts.merge(counts, repair.STATION_DAY_KEY, repair.add_up_counts, progress)
