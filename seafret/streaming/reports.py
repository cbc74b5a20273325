"""Streaming jobs that ingest station files and raw reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from seafret.ml.store import load_models
from seafret.operators import cleaning, corrections, scoring, station_files
from seafret.schemas import (
    CLEAN_COLUMNS,
    EVENING_KEY,
    FOREST,
    LOGISTIC,
    OBSERVATION_KEY,
)
from seafret.session import cached, checkpointed
from seafret.sources.incremental import (
    Quarantine,
    get_station_day_table,
    get_time_partitioned_table,
)
from seafret.sources.inputs import read_table, stream_table
from seafret.sources.landing import read_in_chunks, stream_landed
from seafret.sources.tables import Workspace
from seafret.streaming.runner import StreamingJob, run_streaming_jobs
from seafret.upkeep import IncrementalTrainingTable, existing_evenings


def stream_ingest_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Append deduplicated clean reports from incoming station files to ``ingested_reports``.

    Files come from ``landing_dir`` if it is set, otherwise from the bodies in ``downloads``.
    Rejected files and lines are appended to ``ingest_quarantine``.
    """
    workspace = Workspace(spark, out_dir)
    reports = get_time_partitioned_table(workspace, "ingested_reports")
    quarantine = Quarantine(workspace, "ingest_quarantine")

    def ingest_batch(files: DataFrame, batch_id: int) -> None:
        if landing_dir:
            files = read_in_chunks(files, station_files.HEAD_LINES)
        quarantine.append(station_files.find_rejected_files_and_lines(files), batch_id)
        with cached(
            station_files.parse_clean_rows(files).select(*CLEAN_COLUMNS)
        ) as clean_df:
            reports.append(reports.unseen(clean_df, CLEAN_COLUMNS), batch_id)

    if landing_dir:
        files = stream_landed(spark, landing_dir)
    else:
        files = station_files.attempts_to_files(
            stream_table(spark, data_dir, "downloads")
        )
    run_streaming_jobs(StreamingJob(files, reports, ingest_batch), every=every)
    return reports.read()


def stream_warehouse_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest clean report for each station and timestamp into ``current_reports``.

    The latest report is the one with the highest id, regardless of arrival order. Rejected reports
    and reports without a timestamp are appended to ``report_quarantine``.
    """
    workspace = Workspace(spark, out_dir)
    current_reports = get_time_partitioned_table(workspace, "current_reports")
    quarantine = Quarantine(workspace, "report_quarantine")

    def upsert_batch(reports: DataFrame, batch_id: int) -> None:
        quarantine.append(cleaning.get_unmergeable_reports(reports), batch_id)
        keep_latest = partial(corrections.newest_versions, id_column="report_id")
        current_reports.merge(
            cleaning.clean(reports), OBSERVATION_KEY, keep_latest, batch_id
        )

    run_streaming_jobs(
        StreamingJob(
            stream_table(spark, data_dir, "raw_reports"), current_reports, upsert_batch
        ),
        every=every,
    )
    return current_reports.read()


def stream_reports_to_forecasts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    model_dir: str | None = None,
    version: int | None = None,
) -> DataFrame:
    """Merge incoming reports into ``observations`` and keep each evening's forecast up to date.

    The warehouse is seeded from the readings. A report can add, change or remove evenings, and only
    those are rebuilt in ``observed_training`` and rescored in ``evening_forecasts``. Rejected
    reports and reports without a timestamp are appended to ``forecast_quarantine``.
    """
    workspace = Workspace(spark, out_dir)
    models = load_models(spark, model_dir or data_dir, version, [LOGISTIC, FOREST])
    warehouse = get_time_partitioned_table(workspace, "observations")
    training = IncrementalTrainingTable(workspace, "observed_training")
    forecasts = get_station_day_table(workspace, "evening_forecasts")
    quarantine = Quarantine(workspace, "forecast_quarantine")
    if not warehouse.exists():
        seed_df = corrections.to_warehouse_rows(
            read_table(spark, data_dir, "readings"), "reading_id", corrections.KEPT
        )
        warehouse.seed(seed_df, corrections.TIME_FIRST_KEY, corrections.prefer_reports)

    def score_evenings(changed_df: DataFrame) -> DataFrame:
        return scoring.forecast_evenings(existing_evenings(changed_df), models)

    def process_batch(reports: DataFrame, batch_id: int) -> None:
        quarantine.append(cleaning.get_unmergeable_reports(reports), batch_id)
        updates_df = corrections.to_warehouse_rows(
            cleaning.clean(reports), "report_id", corrections.INSERTED
        )
        warehouse.merge(
            updates_df, OBSERVATION_KEY, corrections.prefer_reports, batch_id
        )
        readings = warehouse.read().withColumnRenamed("source_id", "reading_id")
        changed_df = checkpointed(
            training.corrected_rows(readings, updates_df, batch_id)
        )
        # Commit the training table last, so that a replay derives the same changes from it.
        forecasts.upsert(changed_df, EVENING_KEY, batch_id, score_evenings)
        training.table.upsert(changed_df, EVENING_KEY, batch_id, existing_evenings)

    run_streaming_jobs(
        StreamingJob(
            stream_table(spark, data_dir, "raw_reports"), training.table, process_batch
        ),
        every=every,
    )
    last_date = F.max("local_date").over(Window.partitionBy("station_id"))
    return forecasts.read().withColumn("is_latest", col("local_date") == last_date)
