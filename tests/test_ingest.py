"""Tests for the ingest jobs' output files, quarantine tables and behaviour on reruns."""

import csv
import datetime as dt
import hashlib
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from seafret.plans import ingest, warehouse
from seafret.schemas import RAW_COLUMNS
from seafret.sources.tables import Workspace
from seafret.streaming.reports import stream_warehouse_upsert
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.faults import stopped_before_publishing
from tests.odd_tables import odd_tables
from tests.rows import (
    make_arrow_table,
    append_input_file,
    download,
    reading,
    make_report,
    make_report_line,
    make_station_file,
    utc,
)


def read_landed_files(out_dir: str) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in Path(out_dir, "landing").iterdir()}


def test_lands_one_file_per_request_and_overwrites_on_rerun(spark, data_dir, out_dir):
    attempts = [
        download(None),
        download("ERROR"),
        download("brûme\r\n"),
        download("too late"),
    ]
    append_input_file(
        data_dir, "downloads", [*attempts, download("ERROR", station="B")]
    )
    manifest_row = (
        ingest.land_downloads(spark, data_dir, out_dir).filter("station = 'A'").first()
    )
    file_a, file_b = (f"{station}_202401010000_202401020000.csv" for station in "AB")
    assert read_landed_files(out_dir) == {file_a: "brûme\r\n".encode(), file_b: b""}
    assert (manifest_row.accepted_id, manifest_row.attempts, manifest_row.n_bytes) == (
        3,
        3,
        8,
    )
    assert (
        manifest_row.content_md5
        == hashlib.md5(read_landed_files(out_dir)[file_a]).hexdigest()
    )

    append_input_file(
        data_dir, "downloads", [download("at last", station="B", attempt_id=9)]
    )
    ingest.land_downloads(spark, data_dir, out_dir)
    assert read_landed_files(out_dir) == {
        file_a: "brûme\r\n".encode(),
        file_b: b"at last",
    }


def test_escapes_station_names_to_prevent_path_traversal(spark, data_dir, out_dir):
    append_input_file(
        data_dir,
        "downloads",
        [download("text", station=name) for name in ("../A", "_A")],
    )
    ingest.land_downloads(spark, data_dir, out_dir)
    assert sorted(name.split("_")[0] for name in read_landed_files(out_dir)) == [
        "%2E.%2FA",
        "%5FA",
    ]


def test_preserves_safe_characters_in_file_names(spark, data_dir, out_dir):
    append_input_file(
        data_dir,
        "downloads",
        [download("text", station=s) for s in ("A+B", "MÜN", "A #1")],
    )
    manifest_rows = ingest.land_downloads(spark, data_dir, out_dir).collect()
    assert read_landed_files(out_dir).keys() == {row.file_name for row in manifest_rows}


@pytest.mark.parametrize("from_folder", [False, True])
def test_latest_download_takes_precedence(
    cramped_spark, tmp_path, data_dir, out_dir, from_folder
):
    evening_fields = {
        "station": "MÜ N+",
        "valid": "2024-01-04 03:00",
        "relh": "90",
        "vsby": "1",
    }
    corrected_line = make_report_line(
        **evening_fields, tmpf="41", skyc1="OVC", skyl1="200"
    )
    # The newer file sorts first by name and is large enough to span multiple input splits.
    lines_by_start_day = {
        3: [make_report_line(**evening_fields)],
        1: [make_report_line()] * 50 + [corrected_line, make_report_line(valid="")],
    }
    attempts = [
        download(
            make_station_file(lines),
            station="MÜ N+",
            range_start=dt.date(2024, 1, start_day),
        )
        for start_day, lines in lines_by_start_day.items()
    ]
    append_input_file(data_dir, "downloads", attempts)
    landing_path = tmp_path / "landed files"
    landing_path.mkdir()
    for index, attempt in enumerate(attempts):
        (path := landing_path / f"MÜ N+{attempt['range_start']}.csv").write_text(
            attempt["body"]
        )
        os.utime(path, (10**9 + index,) * 2)

    landing_dir = str(landing_path) if from_folder else None
    (row,) = warehouse.build_from_downloads(
        cramped_spark, data_dir, out_dir, landing_dir
    ).collect()
    assert (row.temp_c, row.is_foggy_at_7pm) == (5.0, True)
    quarantine_df = Workspace(cramped_spark, out_dir).table("file_quarantine").read()
    assert quarantine_df.select("reason", "line_number").collect() == [("untimed", 58)]


def test_quarantines_invalid_files_and_lines_with_reasons(spark, data_dir, out_dir):
    lines = [make_report_line(), "", "cut,off", make_report_line(p01i="T")]
    bodies = [None, "", "ERROR: busy", "<html>", make_station_file(lines, "\r\n")]
    append_input_file(data_dir, "downloads", map(download, bodies))
    ingest.ingest_station_files(spark, data_dir, out_dir)
    assert ingest.ingest_station_files(spark, data_dir, out_dir).count() == 1
    quarantine_df = Workspace(spark, out_dir).table("file_quarantine").read()
    assert sorted(
        quarantine_df.select("file_name", "line_number", "reason", "line").collect()
    ) == [
        ("1.csv", None, "empty", None),
        ("2.csv", None, "empty", None),
        ("3.csv", None, "error_answer", None),
        ("4.csv", None, "bad_header", None),
        ("5.csv", 9, "field_count", lines[2]),
        ("5.csv", 10, "bad_cell", lines[3]),
    ]


def test_quarantines_all_rejected_reports_unmodified(spark, odd_dir, out_dir):
    valid_ids = {
        row.report_id for row in ingest.clean_reports(spark, odd_dir, out_dir).collect()
    }
    rejected_rows = [
        row for row in odd_tables()["raw_reports"] if row["report_id"] not in valid_ids
    ]
    quarantine_df = Workspace(spark, out_dir).table("rejected_reports").read()
    assert_same_rows(quarantine_df, make_arrow_table("raw_reports", rejected_rows))


def test_missing_column_fails_validation_even_if_unused(spark, tmp_path):
    incomplete_table = make_arrow_table("raw_reports", [make_report()]).drop_columns(
        "snowdepth"
    )
    pq.write_table(incomplete_table, tmp_path / "raw_reports.parquet")
    with pytest.raises(ValueError, match="lacks the columns snowdepth"):
        ingest.clean_reports(spark, str(tmp_path))


@pytest.mark.parametrize("job", [ingest.clean_reports, stream_warehouse_upsert])
def test_error_identifies_appended_file_with_missing_columns(spark, data_dir, job):
    append_input_file(data_dir, "raw_reports", [make_report()])
    appended_file = append_input_file(data_dir, "raw_reports", [make_report()])
    pq.write_table(
        pq.read_table(appended_file).drop_columns(["tmpf", "skyc1"]), appended_file
    )
    with pytest.raises(
        Exception, match=f"{appended_file.name} lacks the columns tmpf, skyc1"
    ):
        job(spark, data_dir)


def test_merge_recovers_from_interruption_and_is_idempotent(spark, odd_dir, out_dir):
    with stopped_before_publishing("unmerged_reports"):
        ingest.merge_reports_into_warehouse(spark, odd_dir, out_dir)
    for _ in range(2):
        merged_df = ingest.merge_reports_into_warehouse(spark, odd_dir, out_dir)
        assert_matches_sql(merged_df, odd_dir, "merge_reports_into_warehouse")


def test_upsert_replaces_entire_reading_even_with_lower_report_id(
    spark, data_dir, out_dir
):
    append_input_file(
        data_dir, "readings", [reading(utc("2024-01-01 12:00"), reading_id=50)]
    )
    append_input_file(
        data_dir,
        "raw_reports",
        [make_report(), make_report(valid=""), make_report(tmpf="T")],
    )
    (row,) = ingest.merge_reports_into_warehouse(spark, data_dir, out_dir).collect()
    assert (row.source_id, row.action, row.humidity_percent) == (1, "updated", None)
    quarantine_df = Workspace(spark, out_dir).table("unmerged_reports").read()
    assert dict(quarantine_df.select("report_id", "reason").collect()) == {
        2: "untimed",
        3: "rejected",
    }


def test_extract_writes_last_requested_range_as_csv_partitioned_by_station(
    spark, data_dir, out_dir
):
    append_input_file(
        data_dir,
        "stations",
        [{"station_id": name, "tracked": name != "C"} for name in "ABC"],
    )
    times = ("2024-01-01 00:00", "2024-01-02 00:00")
    reports = [
        make_report(station=s, valid=t, metar='a, "b"') for s in "ABC" for t in times
    ]
    append_input_file(data_dir, "raw_reports", reports)
    ingest.station_range_extract(spark, data_dir, out_dir)
    ingest.station_range_extract(
        spark, data_dir, out_dir, dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    )

    (extract_dir,) = Workspace(spark, out_dir).table("station_extract").folders()
    rows_by_partition = {
        path.parent.name: list(csv.reader(path.read_text().splitlines()))
        for path in Path(extract_dir).glob("*/*.csv")
    }
    assert rows_by_partition == {
        f"station_id={row['station']}": [list(RAW_COLUMNS), list(row.values())]
        for row in (reports[0], reports[2])
    }
