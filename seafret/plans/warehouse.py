"""Jobs that build the warehouse models: staging, then features, then the daily training table."""

import datetime as dt
import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    timestamp_micros,
)

from seafret.operators import features, quality, staging, station_files, training
from seafret.plans import ingest
from seafret.schemas import EVENING_KEY, LABEL, READING_ORDER
from seafret.sources import catalog
from seafret.sources.inputs import read_table
from seafret.sources.landing import list_landed, read_in_chunks
from seafret.sources.loads import LoadMark, is_covered
from seafret.sources.tables import Workspace
from seafret.upkeep import IncrementalTrainingTable

log = logging.getLogger(__name__)

INITIAL_BUILD_CUTOFF = dt.datetime(2024, 9, 1, 3, tzinfo=dt.UTC)

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.UTC)
_FOG_FLAG_COLUMNS = {"staging": None, "features": "is_foggy", "training": LABEL}


def staging_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite ``staging``: readings with UTC and Pacific calendar fields and metric units."""
    readings = read_table(spark, data_dir, "readings")
    return _write_staging(Workspace(spark, out_dir), readings, READING_ORDER)


def features_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite ``features``: staged readings with their fog flag, lags, deltas and means."""
    staged_df = staging.stage_readings(read_table(spark, data_dir, "readings"))
    return _write_features(Workspace(spark, out_dir), staged_df, READING_ORDER)


def training_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite ``training``: 7 pm conditions, label and prior-day values per station and date."""
    training_df = training.build_from_readings(read_table(spark, data_dir, "readings"))
    return _write_training(Workspace(spark, out_dir), training_df)


def not_null_tests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run not-null tests on the staged timestamp and temperature, and write the failing rows."""
    staged_df = staging.stage_readings(read_table(spark, data_dir, "readings"))
    return _run_staging_null_tests(Workspace(spark, out_dir), staged_df)


def build_all_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build staging, features and training, each from its stored upstream table, then test staging.

    A failed step aborts the run and leaves its previous table readable; the next run needs no
    clean-up. Returns one summary row per table.
    """
    workspace = Workspace(spark, out_dir)
    tables = _build_tables(
        workspace, read_table(spark, data_dir, "readings"), READING_ORDER
    )
    results_df = workspace.table("test_results").replace(
        _run_staging_null_tests(workspace, tables["staging"])
    )
    for result in results_df.collect():
        level = logging.INFO if result.passed else logging.WARNING
        log.log(
            level, "not_null %s: %d failing rows", result.column_name, result.failures
        )
    summaries = (
        quality.summarize_table(tables[name], name, flag)
        for name, flag in _FOG_FLAG_COLUMNS.items()
    )
    return reduce(DataFrame.unionByName, summaries)


def publish_catalog_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Build staging, features and training, and publish them under these names in the catalog.

    ``source`` is a Parquet path if it contains a slash, otherwise a catalog table. The catalog is
    updated only after all three are built. Returns a data dictionary of the published tables.
    """
    if source is None:
        readings = read_table(spark, data_dir, "readings")
    else:
        readings = spark.read.parquet(source) if "/" in source else spark.table(source)
    workspace = Workspace(spark, out_dir)
    tables = _build_tables(workspace, readings, READING_ORDER)
    qualified_names = {
        name: catalog.qualify_table_name(spark, database, name) for name in tables
    }
    for name, qualified_name in qualified_names.items():
        catalog.publish(workspace.table(name), qualified_name)
    return reduce(
        DataFrame.union,
        (catalog.dictionary(spark, name) for name in qualified_names.values()),
    )


def build_from_raw_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the training table from raw reports via the clean CSV, staging and features.

    Rows are not deduplicated. Every stage overwrites its table, so reruns are idempotent.
    """
    workspace = Workspace(spark, out_dir)
    clean_df = ingest.clean_reports(spark, data_dir, workspace.root)
    _log_row_count("raw_reports", read_table(spark, data_dir, "raw_reports"))
    _log_row_count("rejected_reports", workspace.table("rejected_reports").read())
    _log_row_count("clean_reports", clean_df)
    # Duplicate deliveries of a report share its id. A unique tiebreaker lets any number of them be
    # split across tasks and makes only the first eligible to represent an evening.
    readings = clean_df.withColumnRenamed("report_id", "reading_id")
    readings = readings.withColumn("delivery", monotonically_increasing_id())
    return _build_tables(workspace, readings, (*READING_ORDER, "delivery"))["training"]


def build_from_downloads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Build the training table from downloaded station files, deduplicating overlapping reports.

    Reads the files accepted by ``land_downloads``, or those in ``landing_dir`` if given. The most
    recently fetched duplicate is kept, using file modification time for ``landing_dir``.
    Rejected files, rejected lines and lines without a timestamp go to ``file_quarantine``.
    """
    workspace = Workspace(spark, out_dir)
    if landing_dir is None:
        ingest.land_downloads(spark, data_dir, workspace.root)
        receipts_df = workspace.table("landing_receipts").read()
        manifest_df = receipts_df.withColumn(
            "fetch_order", coalesce("accepted_id", lit(0))
        )
    else:
        manifest_df = list_landed(spark, landing_dir)
    files_df = read_in_chunks(manifest_df, station_files.HEAD_LINES)
    rejected_df = station_files.find_rejected_files_and_lines(files_df, needs_time=True)
    workspace.table("file_quarantine").store(rejected_df, folder_by=["kind"])
    readings = workspace.table("downloaded_readings").replace(
        station_files.to_deduplicated_readings(files_df)
    )
    return _build_tables(workspace, readings, READING_ORDER)["training"]


def refresh_training_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_build_until: dt.datetime = INITIAL_BUILD_CUTOFF,
) -> DataFrame:
    """Incrementally apply new loads to ``live_training``, recomputing only the affected days.

    A reading is new if its load time or id exceeds the high-water mark. If the source has grown by
    more than those rows, the rest are found by reconciling daily counts, so a load may arrive in
    parts and out of order. If the table does not exist, it is first built from the loads before
    ``first_build_until``. Returns the updated rows, each with a flag for whether it was in the
    initial build and its label in that build.
    """
    workspace = Workspace(spark, out_dir)
    readings = read_table(spark, data_dir, "readings")
    incremental = IncrementalTrainingTable(workspace)
    initial_labels = workspace.table("first_build_labels")
    if not incremental.table.exists():
        cutoff_micros = (first_build_until - _EPOCH) // dt.timedelta(microseconds=1)
        initial_readings = readings.filter(
            col("loaded_at") < timestamp_micros(lit(cutoff_micros))
        )
        incremental.apply_loads(
            readings,
            is_covered,
            LoadMark(cutoff_micros - 1).including(initial_readings).number,
        )
    if not initial_labels.exists():
        initial_labels.store(incremental.table.read().select(*EVENING_KEY, LABEL))

    last_watermark = incremental.counted_until
    n_readings = readings.count()
    watermark = LoadMark.of(last_watermark).including(
        readings.filter(~is_covered(last_watermark))
    )
    update = (
        incremental.reconcile
        if watermark.n_readings < n_readings
        else incremental.apply_loads
    )
    update(readings, is_covered, watermark._replace(n_readings=n_readings).number)

    initial_build_df = initial_labels.read().select(
        *EVENING_KEY, lit(True).alias("in_first_build"), col(LABEL).alias("first_label")
    )
    current_df = incremental.table.read()
    return current_df.join(initial_build_df, list(EVENING_KEY), "left").fillna(
        False, ["in_first_build"]
    )


def _build_tables(
    workspace: Workspace, readings: DataFrame, order: Sequence[str]
) -> dict[str, DataFrame]:
    tables = {"staging": _write_staging(workspace, readings, order)}
    tables["features"] = _write_features(workspace, tables["staging"], order)
    training_df = training.build_from_features(tables["features"], order)
    tables["training"] = _write_training(workspace, training_df)
    for name, df in tables.items():
        _log_row_count(name, df)
    return tables


def _log_row_count(table_name: str, rows: DataFrame) -> None:
    if log.isEnabledFor(logging.INFO):
        log.info("%s: %d rows", table_name, rows.count())


def _write_staging(
    workspace: Workspace, readings: DataFrame, order: Sequence[str]
) -> DataFrame:
    # Sort first to keep the thirteen derived columns out of the shuffle.
    id_columns = [name for name in order if name != "timestamp"]
    staged_df = staging.stage_readings(
        readings.orderBy("station_id", *order), carry=id_columns
    )
    return workspace.table("staging").replace(
        staged_df, description=staging.DESCRIPTION
    )


def _write_features(
    workspace: Workspace, staged_df: DataFrame, order: Sequence[str]
) -> DataFrame:
    # Window functions leave each file sorted by station and time, so no second shuffle is needed.
    features_df = features.add_features(staged_df, order)
    return workspace.table("features").replace(
        features_df, description=features.DESCRIPTION
    )


def _write_training(workspace: Workspace, rows: DataFrame) -> DataFrame:
    sorted_df = rows.orderBy(*EVENING_KEY)
    return workspace.table("training").replace(
        sorted_df, description=training.DESCRIPTION
    )


def _run_staging_null_tests(workspace: Workspace, staged_df: DataFrame) -> DataFrame:
    failures_df = quality.find_null_failures(staged_df)
    stored_df = workspace.table("test_failures").replace(
        failures_df, folder_by=["column_name"]
    )
    return quality.build_null_test_report(stored_df, staged_df.count())
