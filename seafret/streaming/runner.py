"""Helpers for running streaming queries with ``foreachBatch`` handlers."""

import itertools
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from seafret.sources.tables import Table

BatchHandler = Callable[[DataFrame, int], object]

_BEFORE_FIRST_BATCH = -1
_POLL_INTERVAL_SECONDS = 1


@dataclass(frozen=True)
class StreamingJob:
    """A stream that passes each micro-batch and its id to ``handle`` to update ``target``."""

    stream: DataFrame
    target: Table
    handle: BatchHandler
    output_mode: str = "append"

    def start(self, **trigger: object) -> StreamingQuery:
        """Start the query, checkpointing under the target's root to keep the two together."""
        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            self.handle
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.target.root}/checkpoint"
        )


def run_streaming_jobs(*jobs: StreamingJob, every: str | None = None) -> None:
    """Process each job's available input in turn, creating its target even if there is no input.

    If ``every`` is set, the jobs then run concurrently at that trigger interval until one of them
    fails or is stopped.
    """
    for job in jobs:
        _run_until_any_terminates([job], availableNow=True)
        if not job.target.exists():
            empty_df = job.stream.sparkSession.createDataFrame([], job.stream.schema)
            job.handle(empty_df, _BEFORE_FIRST_BATCH)
    if every:
        _run_until_any_terminates(list(jobs), processingTime=every)


def _run_until_any_terminates(jobs: list[StreamingJob], **trigger: object) -> None:
    queries = []
    try:
        for job in jobs:
            queries.append(job.start(**trigger))
        for query in itertools.cycle(queries):
            if query.awaitTermination(_POLL_INTERVAL_SECONDS):
                return
    finally:
        for query in queries:
            query.stop()
