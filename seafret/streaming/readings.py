"""Streaming jobs that derive features, labels and current conditions from incoming readings."""

from pyspark.sql import DataFrame, SparkSession

from seafret.operators import evenings, timelines
from seafret.schemas import EVENING_KEY
from seafret.session import cached
from seafret.sources.incremental import get_station_day_table
from seafret.sources.inputs import stream_table
from seafret.sources.tables import Workspace
from seafret.streaming.runner import StreamingJob, run_streaming_jobs
from seafret.upkeep import IncrementalFeatureTable


def stream_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain lags, deltas and means in ``live_features``.

    Rows that follow a late-arriving reading are recomputed.
    """
    features = IncrementalFeatureTable(Workspace(spark, out_dir))
    readings = stream_table(spark, data_dir, "readings")
    run_streaming_jobs(
        StreamingJob(readings, features.table, features.add), every=every
    )
    return features.read()


def stream_evening_labels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each evening's counts and label in ``live_labels``, updating them on late data."""
    labels = get_station_day_table(Workspace(spark, out_dir), "live_labels")

    def merge_counts(readings: DataFrame, batch_id: int) -> None:
        with cached(evenings.label_evenings(readings).drop("n_readings")) as counts:
            labels.merge(counts, EVENING_KEY, evenings.add_up_points, batch_id)

    run_streaming_jobs(
        StreamingJob(stream_table(spark, data_dir, "readings"), labels, merge_counts),
        every=every,
    )
    return labels.read()


def stream_station_nowcast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each station's latest conditions and most recent fog in ``current_conditions``.

    The table has one row per station and most change in every batch, so it is fully overwritten.
    """
    table = Workspace(spark, out_dir).table("current_conditions")
    conditions = timelines.get_latest_conditions(
        stream_table(spark, data_dir, "readings")
    )
    run_streaming_jobs(
        StreamingJob(
            conditions, table, lambda batch_df, _: table.store(batch_df), "complete"
        ),
        every=every,
    )
    return table.read()
