"""Tests for warehouse build outputs, failure recovery and idempotent reruns."""

import datetime as dt
import logging
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from seafret.operators import staging
from seafret.plans import warehouse
from seafret.sources.tables import Table, Workspace
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.faults import stopped_before_publishing
from tests.odd_tables import odd_tables
from tests.rows import (
    append_input_file,
    foggy_reading,
    parse_pacific_time,
    reading,
    make_report,
    utc,
)


@pytest.fixture(scope="module")
def built(spark, odd_dir, tmp_path_factory):
    """Return a workspace with all models built from edge-case readings, each in multiple files."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    workspace = Workspace(session, str(tmp_path_factory.mktemp("built")))
    warehouse.build_all_models(session, odd_dir, workspace.root)
    return workspace


def read_in_file_order(table: Table, columns: list[str]) -> pa.Table:
    (table_dir,) = table.folders()
    files = sorted(Path(table_dir).glob("*.parquet"))
    assert len(files) > 1
    return pa.concat_tables(pq.read_table(file, columns=columns) for file in files)


@pytest.mark.parametrize("name", ["staging", "features", "training"])
def test_build_materializes_each_model(built, odd_dir, name):
    assert_matches_sql(built.table(name).read(), odd_dir, f"{name}_table")


@pytest.mark.parametrize(
    ("name", "order"),
    [
        ("staging", ["station_id", "timestamp"]),
        ("training", ["local_date", "station_id"]),
    ],
)
def test_rows_are_written_in_sort_order(built, name, order):
    stored_rows = read_in_file_order(built.table(name), order)
    sort_keys = [(column, "ascending") for column in order]
    assert stored_rows.equals(stored_rows.sort_by(sort_keys, null_placement="at_start"))


def test_staging_preserves_table_description_and_column_comments(built):
    table = built.table("staging")
    assert table.description == staging.DESCRIPTION
    commented_columns = [
        field.name for field in table.read().schema if field.metadata.get("comment")
    ]
    assert commented_columns == ["timestamp", "temp_f"]


def test_failing_rows_are_stored_for_each_not_null_check(built, odd_dir):
    failures = (
        built.table("test_failures")
        .read()
        .select("column_name", "reading_id")
        .collect()
    )
    assert set(failures) == {
        (column, row["reading_id"])
        for row in odd_tables()["readings"]
        for column in ("timestamp", "temp_f")
        if row[column] is None
    }
    assert_matches_sql(built.table("test_results").read(), odd_dir, "not_null_tests")


def test_failed_step_preserves_existing_table_and_skips_downstream_steps(
    spark, data_dir, out_dir
):
    def get_row_counts():
        workspace = Workspace(spark, out_dir)
        return [
            workspace.table(name).read().count()
            for name in ("staging", "features", "training")
        ]

    append_input_file(
        data_dir, "readings", [reading(parse_pacific_time("2024-01-01 19:00"))]
    )
    warehouse.build_all_models(spark, data_dir, out_dir)
    append_input_file(
        data_dir,
        "readings",
        [reading(parse_pacific_time("2024-01-02 19:00"), reading_id=2)],
    )
    with stopped_before_publishing("features"):
        warehouse.build_all_models(spark, data_dir, out_dir)
    assert get_row_counts() == [2, 1, 1]
    warehouse.build_all_models(spark, data_dir, out_dir)
    assert get_row_counts() == [2, 2, 2]


def test_restarted_build_from_reports_is_idempotent_and_logs_row_counts(
    spark, data_dir, out_dir, caplog
):
    evening_report = make_report(
        report_id=1, valid="2024-01-02 03:00", relh="90", vsby="5"
    )
    append_input_file(
        data_dir,
        "raw_reports",
        [evening_report, evening_report, make_report(report_id=2, p01i="T")],
    )
    with stopped_before_publishing("training"):
        warehouse.build_from_raw_reports(spark, data_dir, out_dir)
    with caplog.at_level(logging.INFO, "seafret"):
        assert warehouse.build_from_raw_reports(spark, data_dir, out_dir).count() == 1
    expected_counts = {"raw_reports": 3, "rejected_reports": 1, "clean_reports": 2}
    expected_counts |= {"staging": 2, "features": 2, "training": 1}
    assert caplog.messages == [
        f"{name}: {n} rows" for name, n in expected_counts.items()
    ]


@pytest.fixture
def year_of_evenings(spark, data_dir, out_dir):
    """Return the training table after its initial build, with a late-arriving load pending."""
    timestamps = [
        parse_pacific_time("2023-06-01 19:30") + dt.timedelta(days=n)
        for n in range(360)
    ]
    append_input_file(
        data_dir,
        "readings",
        [foggy_reading(ts, temp_f=n) for n, ts in enumerate(timestamps)],
    )
    warehouse.refresh_training_table(spark, data_dir, out_dir)
    late_reading = reading(
        parse_pacific_time("2023-10-05 19:05"),
        reading_id=999,
        loaded_at=utc("2024-10-01"),
    )
    append_input_file(data_dir, "readings", [late_reading])
    return Workspace(spark, out_dir).table("live_training")


def test_late_load_rewrites_only_affected_partition(
    spark, data_dir, out_dir, year_of_evenings
):
    dirs_before = set(year_of_evenings.folders())
    result_df = warehouse.refresh_training_table(spark, data_dir, out_dir)
    assert_matches_sql(result_df, data_dir, "refresh_training_table")
    assert result_df.filter("is_foggy_at_7pm != first_label").count() == 1
    dirs_after = set(year_of_evenings.folders())
    assert len(dirs_after - dirs_before) == 1 < len(dirs_after)

    assert_same_rows(
        warehouse.refresh_training_table(spark, data_dir, out_dir), result_df
    )
    assert set(year_of_evenings.folders()) == dirs_after


def test_interrupted_refresh_preserves_previous_build(
    spark, data_dir, out_dir, year_of_evenings
):
    rows_before = year_of_evenings.read().toArrow()
    with stopped_before_publishing("live_training"):
        warehouse.refresh_training_table(spark, data_dir, out_dir)
    assert_same_rows(year_of_evenings.read(), rows_before)
    append_input_file(
        data_dir,
        "readings",
        [reading(None, reading_id=1000, loaded_at=utc("2024-10-02"))],
    )
    result_df = warehouse.refresh_training_table(spark, data_dir, out_dir)
    assert_matches_sql(result_df, data_dir, "refresh_training_table")
