"""Incremental table updates match a full rebuild regardless of when readings arrive."""

import datetime as dt
import random

import pytest
from pyspark.sql.functions import col

from seafret import upkeep as upkeep_module
from seafret.operators import repair
from seafret.plans import warehouse
from seafret.sources.inputs import read_table
from seafret.sources.tables import Workspace
from seafret.upkeep import IncrementalFeatureTable, IncrementalTrainingTable
from tests.comparison import assert_matches_sql
from tests.faults import stopped_before_publishing
from tests.rows import append_input_file, parse_pacific_time, reading, utc

LOAD_FRACTIONS = (0.9, 0.07, 0.03)


@pytest.fixture(scope="module")
def sparse_dir(tmp_path_factory):
    """Write sparse readings for hundreds of stations and return the data directory.

    A few consecutive rows can span days, and each station acts as a separate test case.
    A reading's load number is its ID modulo the number of loads.
    """
    rng = random.Random(8)
    rows = []
    for station in range(300):
        for _ in range(rng.choice((2, 8, 30, 90))):
            offset = dt.timedelta(
                days=rng.randrange(30), hours=rng.choice((3, 18.5, 19, 20, 23))
            )
            ts = (
                parse_pacific_time("2024-02-20") + offset
                if rng.random() < 0.97
                else None
            )
            sky_cover = rng.choice(("OVC", "CLR", "<NA>"))
            temperature = rng.choice((None, *rng.sample(range(40, 70), 5)))
            overrides = {
                "temp_f": temperature,
                "sky_cover_1": sky_cover,
                "sky_altitude_1_ft": 100,
            }
            rows.append(reading(ts, station_id=f"S{station}", **overrides))
    load_numbers = rng.choices(range(len(LOAD_FRACTIONS)), LOAD_FRACTIONS, k=len(rows))
    reading_ids = (
        index * len(LOAD_FRACTIONS) + load for index, load in enumerate(load_numbers)
    )
    data_dir = str(tmp_path_factory.mktemp("sparse"))
    append_input_file(
        data_dir,
        "readings",
        [row | {"reading_id": id_} for row, id_ in zip(rows, reading_ids)],
    )
    return data_dir


def load_number():
    return col("reading_id") % len(LOAD_FRACTIONS)


def test_incremental_features_match_full_rebuild(
    spark, sparse_dir, out_dir, monkeypatch
):
    monkeypatch.setattr(upkeep_module, "MARGIN_DAYS", 9)
    readings_df = read_table(spark, sparse_dir, "readings")
    feature_table = IncrementalFeatureTable(Workspace(spark, out_dir))
    for load in range(len(LOAD_FRACTIONS)):
        feature_table.add(readings_df.filter(load_number() == load), load)
    assert_matches_sql(feature_table.read(), sparse_dir, "stream_features")


def test_incremental_training_table_matches_full_rebuild(
    cramped_spark, sparse_dir, out_dir, monkeypatch
):
    monkeypatch.setattr(upkeep_module, "MARGIN_DAYS", 2)
    readings_df = read_table(cramped_spark, sparse_dir, "readings")
    training_table = IncrementalTrainingTable(Workspace(cramped_spark, out_dir))
    for load in range(len(LOAD_FRACTIONS)):
        training_table.apply_loads(
            readings_df, lambda n_loads: load_number() < n_loads, load + 1
        )
    assert_matches_sql(training_table.table.read(), sparse_dir, "training_table")


def test_load_split_across_files_is_fully_applied_reading_only_nearby_day_counts(
    spark, data_dir, out_dir, monkeypatch
):
    timestamps = [
        parse_pacific_time("2020-01-01 19:00") + dt.timedelta(days=n)
        for n in range(0, 1500, 3)
    ]
    rows = [
        reading(ts, reading_id=n, loaded_at=utc("2024-03-01"))
        for n, ts in enumerate(timestamps)
    ]
    append_input_file(data_dir, "readings", rows[:-1])
    warehouse.refresh_training_table(spark, data_dir, out_dir)

    input_row_counts = []
    original_days_around = repair.days_around

    def days_around_spy(counts_df, *args):
        input_row_counts.append(counts_df.count())
        return original_days_around(counts_df, *args)

    monkeypatch.setattr(repair, "days_around", days_around_spy)
    append_input_file(data_dir, "readings", rows[-1:])
    refreshed_df = warehouse.refresh_training_table(spark, data_dir, out_dir)
    assert_matches_sql(
        refreshed_df.drop("in_first_build", "first_label"), data_dir, "training_table"
    )
    assert 0 < sum(input_row_counts) < len(rows) / 10


@pytest.mark.parametrize("stopped_at", ["live_training", "live_training_day_counts"])
def test_refresh_handles_out_of_order_files_within_a_load(
    spark, data_dir, out_dir, stopped_at
):
    timestamps = [
        parse_pacific_time("2024-01-01 19:00") + dt.timedelta(days=n) for n in range(20)
    ]
    rows = [
        reading(ts, reading_id=n, temp_f=40 + n, loaded_at=utc("2024-03-01"))
        for n, ts in enumerate([None, *timestamps])
    ]
    append_input_file(data_dir, "readings", rows[1:5] + rows[7:-1])
    warehouse.refresh_training_table(spark, data_dir, out_dir)

    append_input_file(data_dir, "readings", [rows[0], *rows[5:7]])
    with stopped_before_publishing(stopped_at):
        warehouse.refresh_training_table(spark, data_dir, out_dir)
    append_input_file(data_dir, "readings", rows[-1:])
    refreshed_df = warehouse.refresh_training_table(spark, data_dir, out_dir)
    assert_matches_sql(
        refreshed_df.drop("in_first_build", "first_label"), data_dir, "training_table"
    )
