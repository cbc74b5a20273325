"""Streaming jobs that emulate the online scoring service and monitor its traffic."""

import threading
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from seafret.ml.store import load_models
from seafret.operators import requests, scoring
from seafret.schemas import FOREST, LOGISTIC
from seafret.session import cached
from seafret.sources.incremental import (
    IncrementalTable,
    get_request_table,
    get_time_partitioned_table,
)
from seafret.sources.inputs import stream_table
from seafret.sources.tables import Workspace
from seafret.streaming.retraining import PENDING, Retrainer
from seafret.streaming.runner import BatchHandler, StreamingJob, run_streaming_jobs


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    model_dir: str | None = None,
    version: int | None = None,
) -> DataFrame:
    """Append one score or error per request to ``live_answers``, deduplicating redeliveries."""
    models = load_models(spark, model_dir or data_dir, version, [LOGISTIC, FOREST])
    responses = get_request_table(Workspace(spark, out_dir), "live_answers")
    score_fn = partial(scoring.answer_requests, models=models, carry=["received_at"])
    request_stream = stream_table(spark, data_dir, "score_requests")
    run_streaming_jobs(
        StreamingJob(
            request_stream, responses, _make_idempotent_handler(responses, score_fn)
        ),
        every=every,
    )
    return responses.read().drop("received_at")


def stream_request_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain counts of requests, errors by kind and forest model calls in ``hourly_traffic``."""
    workspace = Workspace(spark, out_dir)
    hourly = get_time_partitioned_table(workspace, "hourly_traffic", "hour_start")
    counted = get_request_table(workspace, "counted_requests")

    def sum_by_hour(df: DataFrame) -> DataFrame:
        count_columns = [name for name in df.columns if name != "hour_start"]
        return df.groupBy("hour_start").agg(
            *(F.sum(name).alias(name) for name in count_columns)
        )

    def count_requests(batch: DataFrame, batch_id: int) -> None:
        validated_df = requests.validate_requests(batch).drop(
            "features", "failed_field", "error"
        )
        with cached(validated_df), cached(
            counted.unseen(validated_df, ["request_id"])
        ) as new_df:
            # Merge the counts first: if that fails, a replay must still treat the requests as new.
            hourly.merge(
                requests.aggregate_hourly_traffic(new_df),
                ["hour_start"],
                sum_by_hour,
                batch_id,
            )
            counted.append(new_df.select("request_id", "received_at"), batch_id)

    run_streaming_jobs(
        StreamingJob(
            stream_table(spark, data_dir, "score_requests"), hourly, count_requests
        ),
        every=every,
    )
    return hourly.read()


def stream_model_retraining(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Retrain both classifiers as labelled evenings arrive, and score requests with the best model.

    Every version is saved and listed in ``model_versions`` with its AUC and date. Returns one
    response per request, with the name, version and AUC of the model that was serving at the time.
    Valid requests that arrive before the first model is trained are buffered in
    ``pending_requests`` until it is available.
    """
    workspace = Workspace(spark, out_dir)
    trainer = Retrainer(workspace)
    responses, pending = (
        get_request_table(workspace, n)
        for n in ("best_model_answers", "pending_requests")
    )
    score_batch = _make_idempotent_handler(responses, trainer.answer)
    scoring_lock = threading.Lock()

    def process_readings(batch: DataFrame, batch_id: int) -> None:
        trainer.add_readings(batch, batch_id)
        with scoring_lock:
            if trainer.versions.exists() and pending.exists() and pending.folders():
                pending_df = pending.read()
                if (
                    not responses.read_near(pending_df)
                    .filter(col("error_kind") == PENDING)
                    .isEmpty()
                ):
                    responses.upsert(trainer.answer(pending_df), ["request_id"])
                pending.upsert(
                    pending_df, ["request_id"], as_stored=lambda df: df.limit(0)
                )

    def process_requests(batch: DataFrame, batch_id: int) -> None:
        with scoring_lock:
            if not trainer.versions.exists():
                valid_df = requests.validate_requests(batch).filter(
                    isnull("error_kind")
                )
                pending.append(pending.unseen(valid_df, ["request_id"]), batch_id)
            score_batch(batch, batch_id)

    reading_stream, request_stream = (
        stream_table(spark, data_dir, n) for n in ("readings", "score_requests")
    )
    run_streaming_jobs(
        StreamingJob(reading_stream, trainer.history, process_readings),
        StreamingJob(request_stream, responses, process_requests),
        every=every,
    )
    return responses.read().drop("received_at")


def _make_idempotent_handler(
    responses: IncrementalTable, score_fn: Callable[[DataFrame], DataFrame]
) -> BatchHandler:
    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(score_fn(requests.validate_requests(batch))) as scored_df:
            responses.append(responses.unseen(scored_df, ["request_id"]), batch_id)

    return process_batch
