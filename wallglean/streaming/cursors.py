"""Tracks each group's current cursor as streaming state."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from wallglean.operators.groups import latest_cursor_aggregates
from wallglean.operators.keyed import latest
from wallglean.schemas import GROUPS_SCHEMA, LONG, TIMESTAMP, pick, struct_of
from wallglean.sources.tables import KeyedTable, Table
from wallglean.streaming.runner import Schedule, make_upsert_handler, run_stream

_CURSORS_SCHEMA = struct_of(
    pick(GROUPS_SCHEMA, "domain", "saved_offset", "last_post_timestamp"),
    n_updates=LONG,
    last_update_id=LONG,
    last_issued_at=TIMESTAMP,
)


class CurrentCursors:
    """A table of current cursors. Each micro-batch upserts the cursors it changed."""

    def __init__(self, spark: SparkSession, path: str):
        self.cursors = KeyedTable(
            Table(spark, path, _CURSORS_SCHEMA),
            partial(latest, keys=["domain"], order=["n_updates"]),
        )

    def follow(
        self, updates_df: DataFrame, checkpoint: str, schedule: Schedule = Schedule()
    ) -> None:
        """Deduplicate and apply a stream of cursor updates. An out-of-order update never overwrites a newer one."""
        state_df = (
            updates_df.dropDuplicates(["update_id", "issued_at"])
            .groupBy("domain")
            .agg(
                *latest_cursor_aggregates(),
                count("*").alias("n_updates"),
                F.max("update_id").alias("last_update_id"),
                F.max("issued_at").alias("last_issued_at"),
            )
        )
        run_stream(
            state_df,
            make_upsert_handler(self.cursors),
            "current_cursors",
            checkpoint,
            schedule,
        )

    def read(self) -> DataFrame:
        """Return each domain's cursor, distinct update count, and maximum update ID and timestamp."""
        return self.cursors.read()
