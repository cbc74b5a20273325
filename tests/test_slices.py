"""Tests that sliced windows match unsliced windows exactly and split skewed series."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lag, lit, spark_partition_id, when

from seafret import settings
from seafret.functions.clock import HOUR
from seafret.operators import as_of
from seafret.operators.slices import Slices
from seafret.schemas import READING_ORDER
from tests.comparison import assert_same_rows
from tests.rows import make_dataframe, reading, utc, with_ids

KEYS = ["station_id"]
SLICE_ROWS = 400


def unsliced_window():
    return Window.partitionBy(*KEYS).orderBy(*READING_ORDER)


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set(settings.MIN_SLICE_ROWS.key, SLICE_ROWS)
    return session


@pytest.fixture(scope="module")
def readings():
    """Return readings with skewed station keys.

    Includes a long series, one dominated by a single timestamp, one with only null timestamps,
    and several short series.
    """
    rng = random.Random(3)

    def timestamp_at(minutes: int) -> dt.datetime:
        return utc("2024-01-01 00:00:00.000001") + dt.timedelta(minutes=minutes)

    keys = [("LONG", timestamp_at(30 * rng.randrange(3000))) for _ in range(2500)]
    keys += [
        ("FLOOD", timestamp_at(minutes))
        for minutes in [600] * 2000 + list(range(0, 1500, 20))
    ]
    keys += [("UNTIMED", None)] * 1000
    keys += [(f"S{n % 20}", timestamp_at(rng.randrange(3000))) for n in range(600)]
    rng.shuffle(keys)
    temperatures = (rng.choice((None, rng.random())) for _ in keys)
    rows = (reading(t, station_id=s, temp_f=f) for (s, t), f in zip(keys, temperatures))
    return with_ids(rows, "reading_id")


@pytest.fixture(scope="module")
def rows(session, readings):
    return make_dataframe(session, "readings", readings).select(
        *KEYS, *READING_ORDER, "temp_f"
    )


def test_slices_do_not_greatly_exceed_target_size(rows):
    sliced_df = Slices.plan(rows, KEYS, READING_ORDER).running_sums(rows, {"n": lit(1)})
    sizes = sliced_df.groupBy(*KEYS, "_slice").count().toPandas()
    assert sizes["count"].max() < 1.5 * SLICE_ROWS
    assert set(sizes.station_id[sizes.station_id.duplicated()]) == {
        "LONG",
        "FLOOD",
        "UNTIMED",
    }


@pytest.mark.parametrize("reach", [1, 3, 24])
def test_lags_and_trailing_frames_span_slice_boundaries(rows, reach):
    def build_columns(window):
        mean = avg("temp_f").over(window.rowsBetween(-reach, 0))
        return {"lag": lag("reading_id", reach).over(window), "mean": mean}

    slices = Slices.plan(rows, KEYS, READING_ORDER, reach)
    assert slices.marks
    sliced_df = slices.finish(slices.look_back(rows, build_columns))
    assert_same_rows(sliced_df, rows.withColumns(build_columns(unsliced_window())))


def test_running_aggregates_carry_across_boundaries_and_all_null_slices(rows):
    sparse_col = when(col("temp_f") > 0.995, col("temp_f"))
    slices = Slices.plan(rows, KEYS, READING_ORDER)
    summed_df = slices.running_sums(rows, {"sum": sparse_col}, {"total": sparse_col})
    expected = {
        "sum": F.sum(sparse_col).over(unsliced_window()),
        "total": F.sum(sparse_col).over(Window.partitionBy(*KEYS)),
        "max": F.max(sparse_col).over(unsliced_window()),
    }
    assert_same_rows(
        slices.finish(slices.running_maxima(summed_df, {"max": sparse_col})),
        rows.withColumns(expected),
    )


def test_only_series_too_dense_for_time_span_are_flagged(rows):
    timestamped_df = rows.dropna(subset="timestamp")
    slices = Slices.plan(timestamped_df, KEYS, READING_ORDER, span=3 * HOUR)
    assert len(slices.cut_series) == 2
    assert timestamped_df.where(slices.in_crowded_series).select(
        *KEYS
    ).distinct().collect() == [("FLOOD",)]


@pytest.mark.parametrize(
    ("lookup", "qualifies", "pick"),
    [
        (as_of.last_at_or_before, lambda time, cutoff: time <= cutoff, max),
        (as_of.first_at_or_after, lambda time, cutoff: time >= cutoff, min),
    ],
)
def test_as_of_join_matches_brute_force_search(rows, readings, lookup, qualifies, pick):
    series_by_station = {}
    for row in readings:
        if row["timestamp"]:
            series_by_station.setdefault(row["station_id"], []).append(
                (row["timestamp"], row["reading_id"])
            )

    def find_reading_id(entries: list, cutoff: dt.datetime) -> int | None:
        return pick(
            (e for e in entries if qualifies(e[0], cutoff)), default=(None, None)
        )[1]

    expected = {
        (
            reading_id,
            *(find_reading_id(entries, time - dt.timedelta(hours=n)) for n in (1, 3)),
        )
        for entries in series_by_station.values()
        for time, reading_id in entries
    }
    offsets = {"one": HOUR, "three": 3 * HOUR}
    joined_df = as_of.join_as_of(
        rows.dropna(subset="timestamp"), lookup(col("reading_id"), offsets)
    )
    assert sorted(joined_df.select("reading_id", *offsets).collect()) == sorted(
        expected
    )


@pytest.mark.parametrize("n_stations", [1, 1000])
def test_large_table_uses_more_tasks_than_configured_shuffle_partitions(
    spark, n_stations
):
    session = spark.newSession()
    session.conf.set(settings.MIN_SLICE_ROWS.key, 10)
    session.conf.set(settings.TASK_ROWS.key, 500)
    df = session.range(20_000).withColumn("station_id", col("id") % n_stations)
    slices = Slices.plan(df, KEYS, ["id"])
    lagged_df = slices.look_back(df, lambda window: {"before": lag("id").over(window)})
    result = lagged_df.withColumn("task", spark_partition_id()).toArrow().to_pandas()
    assert result.task.value_counts().max() < 2000
    assert (result.id - result.before).dropna().tolist() == [n_stations] * (
        20_000 - n_stations
    )
