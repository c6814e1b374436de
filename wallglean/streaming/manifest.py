"""Streaming decoder that reads change records and writes manifest files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from wallglean.jobs.decode import ManifestOutput
from wallglean.operators.events import CREATE
from wallglean.operators.manifest import validate_inserts
from wallglean.schemas import INT, LONG, STRING, struct_of
from wallglean.scratch import cached
from wallglean.sources.tables import Table
from wallglean.streaming.runner import Schedule, run_stream

CONSUMED_OFFSETS_SCHEMA = struct_of(
    topic=STRING, log_partition=INT, first_offset=LONG, last_offset=LONG, n_records=LONG
)


def stream_manifest(
    records_df: DataFrame,
    output: ManifestOutput,
    checkpoint: str,
    schedule: Schedule = Schedule(),
    operations: Sequence[str] = (CREATE,),
    consumed: Table | None = None,
) -> None:
    """Append photos from newly inserted posts to the manifest and quarantine invalid records.

    Each event is parsed with its own schema, so the source table's schema can evolve mid-stream. Subscriptions
    silently skip lost offsets. To count them, pass a table with `CONSUMED_OFFSETS_SCHEMA` as `consumed`.
    """

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        with cached(
            validate_inserts(batch_df, output.topic, operations)
        ) as validated_df:
            output.write(validated_df, batch_name)
        if consumed:
            consumed.append(_compute_offset_ranges(batch_df), batch_name)

    run_stream(records_df, write_batch, "manifest", checkpoint, schedule)


def _compute_offset_ranges(records_df: DataFrame) -> DataFrame:
    return records_df.groupBy("topic", "log_partition").agg(
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
        count_distinct("log_offset").alias("n_records"),
    )


def summarize_consumed_offsets(consumed: DataFrame) -> DataFrame:
    """Return the consumed offset range, record count and lost offset count for each log partition.

    Relies on the broker's guarantee that no offset is delivered in two different batches.
    """
    ranges_df = consumed.groupBy("topic", "log_partition").agg(
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.sum("n_records").alias("n_records"),
    )
    return ranges_df.withColumn(
        "n_lost", col("last_offset") - col("first_offset") + 1 - col("n_records")
    )
