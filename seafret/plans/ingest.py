"""Jobs that ingest weather service reports into the warehouse."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from seafret.operators import cleaning, corrections, coverage, station_files
from seafret.operators.coverage import STUDY_END, STUDY_START
from seafret.schemas import CLEAN_COLUMNS, OBSERVATION_KEY
from seafret.session import run_concurrently
from seafret.sources.incremental import get_time_partitioned_table
from seafret.sources.inputs import read_table
from seafret.sources.landing import land_files, read_in_chunks
from seafret.sources.tables import Workspace


def land_downloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one CSV file per requested station and date range to ``landing``.

    Each file contains the first successful, non-error response among six attempts, or is empty if
    there was none. Returns the stored receipts: file name, attempt, size and checksum.
    """
    workspace = Workspace(spark, out_dir)
    files = station_files.select_accepted_downloads(
        read_table(spark, data_dir, "downloads")
    )
    receipts = land_files(files, workspace.path("landing"))
    return workspace.table("landing_receipts").replace(receipts).drop("file_uri")


def ingest_station_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land every download as a file, validate the files and write their clean rows as CSV.

    Rejected files and lines are written to ``file_quarantine`` with a rejection reason.
    """
    workspace = Workspace(spark, out_dir)
    landing_dir = workspace.new_folder("landed_attempts")
    attempts = station_files.attempts_to_files(read_table(spark, data_dir, "downloads"))
    receipts = workspace.table("landed_attempt_receipts").replace(
        land_files(attempts, landing_dir)
    )
    files = read_in_chunks(receipts, station_files.HEAD_LINES)
    attempt_id = col("fetch_order").alias("attempt_id")
    clean_df = station_files.parse_clean_rows(files).select(attempt_id, *CLEAN_COLUMNS)
    rejected_df = station_files.find_rejected_files_and_lines(files)
    stored_df, _ = run_concurrently(
        spark,
        [
            partial(
                workspace.table("clean_file_rows").replace, clean_df, file_format="csv"
            ),
            partial(
                workspace.table("file_quarantine").store,
                rejected_df,
                folder_by=["kind"],
            ),
        ],
    )
    return stored_df


def clean_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the raw reports that pass strict casting as CSV with 21 typed columns.

    A report with any invalid number or timestamp is written unchanged to ``rejected_reports``
    instead. Returns the clean rows as read back from the CSV files.
    """
    workspace = Workspace(spark, out_dir)
    reports = read_table(spark, data_dir, "raw_reports")
    clean_df = cleaning.clean(reports)
    stored_df, _ = run_concurrently(
        spark,
        [
            partial(
                workspace.table("clean_reports").replace, clean_df, file_format="csv"
            ),
            partial(
                workspace.table("rejected_reports").store,
                cleaning.get_rejected_reports(reports),
            ),
        ],
    )
    return stored_df


def clean_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every raw value that fails a strict cast, so that the feed can be corrected."""
    cast_failures = cleaning.get_cast_failures(
        read_table(spark, data_dir, "raw_reports")
    )
    return Workspace(spark, out_dir).table("rejected_cells").replace(cast_failures)


def lenient_report_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all raw reports without dropping rows; invalid values are set to null and counted."""
    return cleaning.cast_leniently(read_table(spark, data_dir, "raw_reports"))


def merge_reports_into_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the clean reports into ``observations``, keyed by station and timestamp.

    The first run seeds the table from the readings. The merge is idempotent and rewrites only the
    affected partitions. Rejected reports and reports without a timestamp are quarantined.
    """
    workspace = Workspace(spark, out_dir)
    target = get_time_partitioned_table(workspace, "observations")
    if not target.exists():
        readings = read_table(spark, data_dir, "readings")
        seed_df = corrections.to_warehouse_rows(
            readings, "reading_id", corrections.KEPT
        )
        target.seed(seed_df, corrections.TIME_FIRST_KEY, corrections.prefer_reports)
    reports = read_table(spark, data_dir, "raw_reports")
    workspace.table("unmerged_reports").store(cleaning.get_unmergeable_reports(reports))
    updates_df = corrections.to_warehouse_rows(
        cleaning.clean(reports), "report_id", corrections.INSERTED
    )
    target.merge(updates_df, OBSERVATION_KEY, corrections.prefer_reports)
    return target.read()


def dedupe_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the latest reading per station and timestamp, flagging conflicting duplicates."""
    deduplicated_df = corrections.deduplicate(read_table(spark, data_dir, "readings"))
    return (
        Workspace(spark, out_dir)
        .table("deduplicated_readings")
        .replace(deduplicated_df)
    )


def station_range_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: dt.date = STUDY_START,
    end: dt.date = STUDY_END,
) -> DataFrame:
    """Export the tracked stations' raw reports for a UTC date range as CSV, partitioned by station.

    Returns the row and timestamp counts of each station's export.
    """
    raw_reports, stations = (
        read_table(spark, data_dir, name) for name in ("raw_reports", "stations")
    )
    in_range_df = coverage.filter_reports_by_date(raw_reports, start, end)
    reports = coverage.filter_tracked_stations(in_range_df, stations)
    # Partition by a copy of the column, because Spark omits partition columns from data files.
    # Rebalancing writes one file for a small station and splits a large one across tasks.
    export_df = reports.withColumn("station_id", col("station")).hint(
        "rebalance", "station_id"
    )
    Workspace(spark, out_dir).table("station_extract").store(
        export_df, "csv", ["station_id"]
    )
    # Join last: skewed partitions are not split when an aggregate reuses the join's partitioning.
    return coverage.filter_tracked_stations(
        coverage.summarize_report_coverage(in_range_df), stations
    )


def download_backfill_plan(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = STUDY_START,
    end: dt.date = STUDY_END,
) -> DataFrame:
    """List the missing date ranges to backfill for each tracked station."""
    return coverage.find_missing_ranges(
        read_table(spark, data_dir, "readings"),
        read_table(spark, data_dir, "stations"),
        start,
        end,
    )
