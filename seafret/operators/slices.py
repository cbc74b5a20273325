"""Ordered window functions that stay parallel when the partition keys are skewed.

``Window.partitionBy(station)`` sends a station's whole history to one task. This module samples the
sort keys to find oversized series and choose slice boundaries within them. Boundaries use the full
sort key, so even a large group of rows with the same timestamp can be split. Windows then run per
slice, and two mechanisms keep the results exact:

* Each slice gets a copy of the rows just before its boundary. This overlap starts ``reach`` sampled
  rows earlier, so it is guaranteed to contain at least ``reach`` input rows.
* Running sums and maxima start from a summary of the preceding slices, one row per slice.

Planning costs a count and a sample of the key columns. The rows themselves are shuffled once, as
for a plain window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    from_json,
    get,
    greatest,
    lag,
    least,
    lit,
    shiftright,
    struct,
    to_json,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from seafret import settings
from seafret.session import compute_task_count

# Caps the sample, the collected boundaries and the broadcast summaries, regardless of table size.
MAX_SLICES = 32_768

_SLICES_PER_PARTITION = 4
_MIN_SAMPLES_PER_SLICE = 128
# Samples per slice for each lookback row: one row in this many is copied to the next slice.
_SAMPLES_PER_LOOKBACK_ROW = 32

_SLICE_COLUMN = "_slice"
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class Slices:
    """A plan that range-partitions each series, one per value of ``keys``, by ``order``.

    ``marks`` lists JSON-encoded sort keys in ascending order, alternating between the start of an
    overlap and its slice boundary. Series are identified by a hash of their keys; a collision only
    sends a short series down the slower path. Results include a helper column ``_slice`` so that
    subsequent windows reuse the shuffle; ``finish`` drops it. ``n_tasks`` is set when the data
    needs more tasks than the session has shuffle partitions.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    marks: tuple[str, ...] = ()
    cut_series: frozenset[int] = frozenset()
    crowded_series: frozenset[int] = frozenset()
    n_tasks: int | None = None

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        reach: int = 1,
        span: int = 0,
        expected_rows: int | None = None,
    ) -> "Slices":
        """Choose slice boundaries for windows that look back at most ``reach`` rows.

        ``order`` must be unique within a series. If it starts with a timestamp, windows may also
        look back ``span`` microseconds, except where ``in_crowded_series`` is true. The plan is
        valid for any DataFrame containing these rows, so it can be built from a cheap source and
        applied later. ``expected_rows`` skips the count and only affects slice size.
        """
        spark = df.sparkSession
        keys, order = tuple(keys), tuple(order)
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        n_rows = df.count() if expected_rows is None else expected_rows
        n_tasks = max(n_partitions, compute_task_count(spark, n_rows))
        rows_per_slice = max(
            settings.MIN_SLICE_ROWS.of(spark),
            n_rows // min(n_tasks * _SLICES_PER_PARTITION, MAX_SLICES) + 1,
            reach + 1,
        )
        if n_rows <= rows_per_slice:
            return cls(keys, order)

        step = min(
            rows_per_slice,
            max(_MIN_SAMPLES_PER_SLICE, reach * _SAMPLES_PER_LOOKBACK_ROW),
        )
        sample = df.select(*keys, *order).sample(fraction=step / rows_per_slice, seed=0)
        boundaries = _cuts(sample, keys, order, step, reach, span).collect()
        return cls(
            keys,
            order,
            marks=tuple(
                sort_key for row in boundaries for sort_key in (row.start, row.position)
            ),
            cut_series=frozenset(row.series for row in boundaries),
            crowded_series=frozenset(
                row.series for row in boundaries if row.is_crowded
            ),
            n_tasks=n_tasks if n_tasks > n_partitions else None,
        )

    @property
    def in_cut_series(self) -> Column:
        """Whether the row's series is large enough to be split into slices."""
        return xxhash64(*self.keys).isin(*self.cut_series)

    @property
    def in_crowded_series(self) -> Column:
        """Whether the row's series is so dense that the planned time span can cover a full slice."""
        return xxhash64(*self.keys).isin(*self.crowded_series)

    def look_back(
        self, df: DataFrame, build_columns: Callable[[WindowSpec], Mapping[str, Column]]
    ) -> DataFrame:
        """Add ``build_columns(window)``: lags and trailing frames within the planned lookback."""
        if not self.marks:
            return self._dealt_out(df).withColumns(dict(build_columns(self._window)))
        n_marks = col("_passed")
        index = shiftright(n_marks, 1)
        slice_ids = when(n_marks % 2 == 1, array(index, index + 1)).otherwise(
            array(index)
        )
        return (
            self._with_marks_passed(df)
            .withColumn(_SLICE_COLUMN, explode(slice_ids))
            .transform(self._dealt_out)
            .withColumns(dict(build_columns(self._window)))
            .filter(col(_SLICE_COLUMN) == index)
            .drop("_passed")
        )

    def running_sums(
        self,
        df: DataFrame,
        so_far: Mapping[str, Column],
        totals: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add running sums of ``so_far`` and per-series sums of ``totals``, ignoring nulls."""
        return self._accumulate(
            df, F.sum, _null_safe_add, so_far, totals or {}, Window.currentRow
        )

    def running_maxima(
        self, df: DataFrame, so_far: Mapping[str, Column], own_row: bool = True
    ) -> DataFrame:
        """Add the running maximum of each expression in ``so_far``, ignoring nulls."""
        frame_end = Window.currentRow if own_row else -1
        return self._accumulate(df, F.max, greatest, so_far, {}, frame_end)

    @staticmethod
    def finish(df: DataFrame) -> DataFrame:
        """Drop the ``_slice`` helper column."""
        return df.drop(_SLICE_COLUMN)

    @property
    def _groups(self) -> tuple[str, ...]:
        return (*self.keys, _SLICE_COLUMN) if self.marks else self.keys

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._groups).orderBy(*self.order)

    def _dealt_out(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.n_tasks, *self._groups) if self.n_tasks else df

    def _with_marks_passed(self, df: DataFrame) -> DataFrame:
        """Count the ``marks`` at or before each row by binary search, one projection per step.

        Rows of unsplit series propagate a null through the search, which skips the comparisons.
        """
        sort_key = struct(*self.keys, *self.order)
        schema = ArrayType(df.select(sort_key).schema[0].dataType)
        n_marks = col("_passed")
        df = df.withColumn("_passed", when(self.in_cut_series, 0))
        for level in reversed(range(len(self.marks).bit_length())):
            stride = 1 << level
            pivots_json = "[" + ",".join(self.marks[stride - 1 :: 2 * stride]) + "]"
            pivot = get(
                from_json(lit(pivots_json), schema, _LOSSLESS_JSON_OPTIONS), n_marks
            )
            at_or_after_pivot = when(pivot <= sort_key, 1).otherwise(0)
            df = df.withColumn("_passed", n_marks * 2 + at_or_after_pivot)
        return df.fillna(0, ["_passed"])

    def _accumulate(
        self,
        df: DataFrame,
        aggregate: Callable[[Column | str], Column],
        combine: Callable[[Column, Column], Column],
        so_far: Mapping[str, Column],
        totals: Mapping[str, Column],
        frame_end: int,
    ) -> DataFrame:
        first = Window.unboundedPreceding
        last = Window.unboundedFollowing
        exprs = {**so_far, **totals}
        running, unbounded = (
            self._window.rowsBetween(first, end) for end in (frame_end, last)
        )
        slice_aggs = {
            name: aggregate(expr).over(unbounded if name in totals else running)
            for name, expr in exprs.items()
        }
        if not self.marks:
            return df.withColumns(slice_aggs)
        if _SLICE_COLUMN not in df.columns:
            df = self._with_marks_passed(df)
            df = df.withColumn(_SLICE_COLUMN, shiftright("_passed", 1)).drop("_passed")

        summary_window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        slice_id = struct(*self.keys, _SLICE_COLUMN)
        summary_cols = {name: f"_carried_{name}" for name in exprs}
        summaries = (
            df.filter(self.in_cut_series)
            .groupBy(*self.keys, _SLICE_COLUMN)
            .agg(*(aggregate(expr).alias(name) for name, expr in exprs.items()))
            .select(
                slice_id.alias("_slice_id"),
                *(
                    aggregate(name)
                    .over(
                        summary_window.rowsBetween(
                            first, last if name in totals else -1
                        )
                    )
                    .alias(summary_cols[name])
                    for name in exprs
                ),
            )
        )
        return (
            df.withColumns(slice_aggs)
            .join(broadcast(summaries), slice_id == col("_slice_id"), "left")
            .withColumns(
                {name: combine(col(name), col(summary_cols[name])) for name in so_far}
                | {name: coalesce(summary_cols[name], name) for name in totals}
            )
            .drop("_slice_id", *summary_cols.values())
        )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add column ``name`` with the 1-based row number within each series, sorted by ``order``."""
    slices = Slices.plan(df, keys, order)
    return slices.finish(slices.running_sums(df, {name: lit(1)}))


def _cuts(
    sample: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    step: int,
    reach: int,
    span: int,
) -> DataFrame:
    """Select every ``step``-th sampled row per series as a boundary, with its overlap ``start``.

    Results do not depend on the boundaries, so neither sampling nor the limit loses any rows.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    sort_key = struct(*keys, *order)
    row_number = F.row_number().over(window)
    start = lag(sort_key, reach).over(window)
    is_dense = lit(False)
    if span:
        time_window = window.orderBy(unix_micros(order[0]))
        before_lookback = time_window.rangeBetween(Window.unboundedPreceding, -span - 1)
        is_dense = count("*").over(before_lookback) <= row_number - step
        start = least(start, when(~is_dense, F.max(sort_key).over(before_lookback)))
    return (
        sample.select(xxhash64(*keys), start, sort_key, is_dense, row_number)
        .toDF("series", "start", "position", "is_crowded", "number")
        .filter(col("number") % step == 0)
        .orderBy("position")
        .limit(MAX_SLICES)
        .withColumns(
            {
                name: to_json(name, _LOSSLESS_JSON_OPTIONS)
                for name in ("start", "position")
            }
        )
    )


def _null_safe_add(within: Column, earlier: Column) -> Column:
    return coalesce(within + earlier, within, earlier)
