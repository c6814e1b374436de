"""Helpers for starting and stopping streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wallglean.scratch import cached
from wallglean.sources.tables import KeyedTable

# Takes a micro-batch DataFrame and its batch ID. A replayed batch has the same ID.
BatchHandler = Callable[[DataFrame, str], object]


@dataclass(frozen=True)
class Schedule:
    """Trigger and timeout settings for a streaming query.

    By default the query triggers every `interval_seconds` until it is interrupted. With `drain` it processes all
    available input and stops. In both modes it stops after `time_limit_seconds`, if set.
    """

    interval_seconds: float = 30
    time_limit_seconds: float | None = None
    drain: bool = False


DRAIN = Schedule(drain=True)


def run_stream(
    df: DataFrame, handler: BatchHandler, name: str, checkpoint: str, schedule: Schedule
) -> None:
    """Call `handler` on each micro-batch of `df` until the schedule ends, saving progress in `checkpoint`."""
    sc = df.sparkSession.sparkContext

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        # The query ID is stored in the checkpoint. Include it so batch 0 of a new checkpoint isn't treated as a replay.
        handler(
            batch_df,
            f"{sc.getLocalProperty('sql.streaming.queryId')}-{batch_number:09d}",
        )

    interval = f"{round(schedule.interval_seconds * 1000)} milliseconds"
    trigger = {"availableNow": True} if schedule.drain else {"processingTime": interval}
    query = (
        df.writeStream.queryName(f"{name} at {checkpoint}")
        .option("checkpointLocation", checkpoint)
        .outputMode("update")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
    try:
        query.awaitTermination(schedule.time_limit_seconds)
    finally:
        query.stop()


def make_upsert_handler(table: KeyedTable) -> BatchHandler:
    """Return a batch handler that upserts a stateful stream's updated rows into `table`."""

    def upsert_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df):
            # Spark commits a batch's state only once all its rows are computed, so force evaluation even on replay.
            if batch_df.count():
                table.upsert(batch_df, batch_id)

    return upsert_batch
