"""Streaming results match batch results regardless of arrival order, batch size or failures."""

import datetime as dt
import os
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pyarrow.compute as pc
import pytest

from seafret.jobs import get_all_jobs, build_sql_statement
from seafret.ml.store import ModelStore
from seafret.sources.tables import Workspace
from seafret.streaming import readings, reports, service
from tests.comparison import assert_matches_sql, run_sql
from tests.faults import run_with_failure_after_each_publish, stopped_before_publishing
from tests.odd_tables import odd_tables
from tests.rows import (
    append_input_file,
    foggy_reading,
    parse_pacific_time,
    reading,
    make_report,
    make_report_line,
    make_request_body,
    make_station_file,
)

SOURCES = {
    "stream_ingest_files": "downloads",
    "stream_warehouse_upsert": "raw_reports",
    "stream_features": "readings",
    "stream_evening_labels": "readings",
    "stream_station_nowcast": "readings",
    "stream_score_requests": "score_requests",
    "stream_request_monitor": "score_requests",
}


@pytest.mark.parametrize(("name", "source"), SOURCES.items())
def test_restarts_do_not_lose_or_duplicate_rows(spark, data_dir, out_dir, name, source):
    tables = odd_tables()
    for model_table in ("saved_models", "saved_trees"):
        append_input_file(data_dir, model_table, tables[model_table])
    midpoint = len(tables[source]) // 2
    job = partial(get_all_jobs()[name], spark, data_dir, out_dir)

    append_input_file(data_dir, source, tables[source][midpoint:])
    job()
    append_input_file(data_dir, source, tables[source][:midpoint])
    assert_matches_sql(run_with_failure_after_each_publish(job), data_dir, name)


def test_batch_replay_is_idempotent(spark, data_dir, out_dir):
    append_input_file(
        data_dir, "readings", [foggy_reading(parse_pacific_time("2024-01-01 19:00"))]
    )
    readings.stream_evening_labels(spark, data_dir, out_dir)
    # Clear the checkpoint commit log so Spark treats the batch as incomplete and replays it.
    for commit_file in Path(out_dir, "live_labels", "checkpoint", "commits").iterdir():
        commit_file.unlink()
    (evening,) = readings.stream_evening_labels(spark, data_dir, out_dir).collect()
    assert evening.foggy_points == 1


def test_late_file_with_old_mtime_updates_evening_label(spark, data_dir, out_dir):
    append_input_file(
        data_dir, "readings", [foggy_reading(parse_pacific_time("2024-01-01 19:00"))]
    )
    assert (
        readings.stream_evening_labels(spark, data_dir, out_dir).first().is_foggy_at_7pm
    )
    late_file = append_input_file(
        data_dir,
        "readings",
        [reading(parse_pacific_time("2024-01-01 18:45"), reading_id=2)],
    )
    os.utime(late_file, (10**9, 10**9))
    with stopped_before_publishing("live_labels"):
        readings.stream_evening_labels(spark, data_dir, out_dir)
    (evening,) = readings.stream_evening_labels(spark, data_dir, out_dir).collect()
    assert (evening.fog_fraction, evening.is_foggy_at_7pm) == (0.5, False)


def test_late_reading_recomputes_subsequent_rows_across_long_gaps(
    cramped_spark, data_dir, out_dir
):
    monthly_dates = [
        f"{year}-{month:02d}-10" for year in range(2018, 2024) for month in range(1, 13)
    ]
    append_input_file(
        data_dir,
        "readings",
        [
            reading(parse_pacific_time(date), temp_f=n)
            for n, date in enumerate(monthly_dates)
        ],
    )
    readings.stream_features(cramped_spark, data_dir, out_dir)
    table = Workspace(cramped_spark, out_dir).table("live_features")
    dirs_before = set(table.folders())

    append_input_file(
        data_dir,
        "readings",
        [reading(parse_pacific_time("2020-12-20"), reading_id=900, temp_f=-5.0)],
    )
    result_df = readings.stream_features(cramped_spark, data_dir, out_dir)
    assert_matches_sql(result_df, data_dir, "stream_features")
    assert len(dirs_before & set(table.folders())) > len(dirs_before) / 2


def test_out_of_order_reading_updates_only_last_foggy_at(spark, data_dir, out_dir):
    append_input_file(
        data_dir, "readings", [reading(parse_pacific_time("2024-01-02 12:00"))]
    )
    readings.stream_station_nowcast(spark, data_dir, out_dir)
    append_input_file(
        data_dir,
        "readings",
        [foggy_reading(parse_pacific_time("2024-01-01 06:00"), reading_id=2)],
    )
    (nowcast,) = (
        readings.stream_station_nowcast(spark, data_dir, out_dir).toArrow().to_pylist()
    )
    assert (nowcast["reading_id"], nowcast["is_foggy"]) == (1, False)
    assert nowcast["last_foggy_at"] == parse_pacific_time("2024-01-01 06:00")


def test_stale_and_rejected_versions_do_not_overwrite_latest_report(
    spark, data_dir, out_dir
):
    append_input_file(data_dir, "raw_reports", [make_report(report_id=5, tmpf="55")])
    reports.stream_warehouse_upsert(spark, data_dir, out_dir)
    second_batch = [
        make_report(report_id=4),
        make_report(report_id=6, tmpf="T"),
        make_report(report_id=7, valid=""),
    ]
    append_input_file(data_dir, "raw_reports", second_batch)
    (latest_report,) = reports.stream_warehouse_upsert(
        spark, data_dir, out_dir
    ).collect()
    assert (latest_report.report_id, latest_report.temp_f) == (5, 55.0)
    quarantine_df = Workspace(spark, out_dir).table("report_quarantine").read()
    assert dict(quarantine_df.select("report_id", "reason").collect()) == {
        6: "rejected",
        7: "untimed",
    }


def test_landing_files_are_ingested_exactly_once(spark, tmp_path, data_dir, out_dir):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = partial(
        reports.stream_ingest_files,
        spark,
        data_dir,
        out_dir,
        landing_dir=str(landing_dir),
    )
    (landing_dir / "a.csv").write_text(
        make_station_file([make_report_line(tmpf="1"), "cut,off"])
    )
    (landing_dir / "b.csv").write_text("ERROR: made up for the test")
    assert job().count() == 1
    (landing_dir / "c.csv").write_text(
        make_station_file([make_report_line(tmpf="1.0"), make_report_line(tmpf="2")])
    )
    assert sorted(row.temp_f for row in job().collect()) == [1.0, 2.0]
    quarantine_df = Workspace(spark, out_dir).table("ingest_quarantine").read()
    assert sorted(
        quarantine_df.select("file_name", "reason", "line_number").collect()
    ) == [
        ("a.csv", "field_count", 8),
        ("b.csv", "error_answer", None),
    ]


def test_polling_stream_ingests_new_files_while_running(spark, data_dir, out_dir):
    table = Workspace(spark, out_dir).table("current_conditions")
    deadline = time.monotonic() + 300
    append_input_file(data_dir, "readings", [])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            readings.stream_station_nowcast, spark, data_dir, out_dir, "1 second"
        )
        try:
            for n_stations, station in enumerate("AB", start=1):
                append_input_file(
                    data_dir,
                    "readings",
                    [reading(parse_pacific_time("2024-01-01"), station_id=station)],
                )
                while not (table.exists() and table.read().count() == n_stations):
                    assert not future.done() and time.monotonic() < deadline
                    time.sleep(0.5)
        finally:
            for query in spark.streams.active:
                query.stop()
        assert future.result().count() == 2


def test_retraining_saves_versions_and_scores_with_serving_model(
    spark, sample_dir, data_dir, out_dir
):
    history = run_sql(sample_dir, "FROM readings")
    is_before_cutoff = pc.field("loaded_at") < parse_pacific_time("2024-04-01")
    requests = sorted(odd_tables()["score_requests"], key=lambda row: row["request_id"])
    workspace = Workspace(spark, out_dir)

    append_input_file(
        data_dir, "readings", history.filter(is_before_cutoff).to_pylist()
    )
    append_input_file(data_dir, "score_requests", requests[:80])
    initial_responses = service.stream_model_retraining(
        spark, data_dir, out_dir
    ).collect()
    initial_versions = workspace.table("model_versions").read().collect()
    best_model = max(initial_versions, key=lambda version: version.auc)
    assert {response.model_version for response in initial_responses} == {
        best_model.version
    }

    append_input_file(
        data_dir, "readings", history.filter(~is_before_cutoff).to_pylist()
    )
    append_input_file(data_dir, "score_requests", requests[60:])
    responses = service.stream_model_retraining(spark, data_dir, out_dir).collect()
    versions = sorted(workspace.table("model_versions").read().collect())
    (serving_model,) = (version for version in versions if version.is_serving)
    assert [version.model_name for version in versions] == [
        "logistic",
        "random_forest",
    ] * 2
    assert min(version.auc for version in versions) > 0.8
    assert set(initial_responses) < set(responses)
    assert {r.model_version for r in set(responses) - set(initial_responses)} == {
        serving_model.version
    }
    assert len(responses) == len({row["request_id"] for row in requests})
    assert all(
        (r.probability_of_fog is None) == (r.error is not None) for r in responses
    )

    expected_training = run_sql(sample_dir, build_sql_statement("training_table"))
    assert versions[-1].n_evenings == expected_training.drop_null().num_rows
    assert_matches_sql(
        workspace.table("retraining_evenings").read(), data_dir, "training_table"
    )
    model_metadata = ModelStore(spark, workspace.path("retrained_models")).details(
        serving_model.version
    )
    assert model_metadata[serving_model.model_name]["auc"] == serving_model.auc


def test_request_is_pending_until_model_exists_and_correction_triggers_retraining(
    spark, data_dir, out_dir
):
    sensor_columns = (
        "dewpoint_f",
        "wind_speed_kt",
        "wind_direction_deg",
        "altimeter_inhg",
        "precip_1hr_in",
    )
    timestamps = [
        parse_pacific_time("2024-04-01 19:00") + dt.timedelta(days=n) for n in range(60)
    ]
    history = [
        (foggy_reading if n % 3 else reading)(
            ts, **dict.fromkeys(sensor_columns, float(n % 3))
        )
        for n, ts in enumerate(timestamps)
    ]
    job = partial(service.stream_model_retraining, spark, data_dir, out_dir)
    versions_table = Workspace(spark, out_dir).table("model_versions")
    append_input_file(data_dir, "readings", [])
    append_input_file(
        data_dir,
        "score_requests",
        [{"received_at": timestamps[0], "body": make_request_body()}],
    )
    assert job().select("probability_of_fog", "error_kind").collect() == [
        (None, "pending")
    ]

    append_input_file(data_dir, "readings", history)
    (response,) = run_with_failure_after_each_publish(job).collect()
    assert response.error_kind is None and 0 <= response.probability_of_fog <= 1
    assert sorted(row.version for row in versions_table.read().collect()) == [1, 2]

    append_input_file(
        data_dir,
        "readings",
        [reading(timestamps[31] + dt.timedelta(minutes=5), reading_id=99)],
    )
    assert job().collect() == [response]
    assert sorted(row.version for row in versions_table.read().collect()) == [
        1,
        2,
        3,
        4,
    ]


def test_reports_insert_update_and_delete_forecasts_across_restarts(
    spark, data_dir, out_dir
):
    for model_table in ("saved_models", "saved_trees"):
        append_input_file(data_dir, model_table, odd_tables()[model_table])
    append_input_file(
        data_dir,
        "readings",
        [reading(parse_pacific_time(f"2024-01-0{day} 19:00")) for day in (1, 2)],
    )
    defaults = dict.fromkeys(
        ("dwpf", "relh", "drct", "sknt", "p01i", "alti", "vsby"), "30"
    )

    def make_evening_report(report_id, day, **overrides):
        return make_report(
            report_id=report_id,
            valid=f"2024-01-0{day + 1} 03:00",
            **defaults | overrides,
        )

    job = partial(reports.stream_reports_to_forecasts, spark, data_dir, out_dir)
    append_input_file(
        data_dir,
        "raw_reports",
        [make_evening_report(10 + day, day) for day in (2, 3, 4, 5, 7, 8)],
    )
    assert job().filter("is_latest").first().local_date.day == 8
    corrections = [
        make_evening_report(20, 3, relh="M"),
        make_evening_report(21, 8, relh="M"),
        make_evening_report(22, 6, tmpf="32"),
    ]
    append_input_file(
        data_dir,
        "raw_reports",
        [
            *corrections,
            make_evening_report(1, 5, relh="M"),
            make_evening_report(23, 5, tmpf="T"),
        ],
    )
    forecasts_df = run_with_failure_after_each_publish(job)
    assert_matches_sql(forecasts_df, data_dir, "stream_reports_to_forecasts")
    is_scored_by_day = {
        row.local_date.day: row.failed_field is None for row in forecasts_df.collect()
    }
    assert is_scored_by_day == {1: False, 2: False, 4: False, 5: True, 6: True, 7: True}
    quarantine_df = Workspace(spark, out_dir).table("forecast_quarantine").read()
    assert quarantine_df.select("report_id").collect() == [(23,)]
