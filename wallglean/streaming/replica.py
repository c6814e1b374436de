"""A streaming change data capture (CDC) replica of the posts table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wallglean.functions.topics import POSTS_TOPIC
from wallglean.operators.changes import (
    validate_changes,
    last_changes,
    filter_valid_changes,
)
from wallglean.operators.events import DELETE, REJECTED_RECORDS_SCHEMA, rejected_records
from wallglean.operators.keyed import union_by_name
from wallglean.schemas import INT, LONG, POSTS_SCHEMA, STRING, struct_of
from wallglean.scratch import cached
from wallglean.sources.tables import KeyedTable, Table, create_empty_df
from wallglean.streaming.runner import Schedule, run_stream

_REPLICA_SCHEMA = struct_of(
    POSTS_SCHEMA, op=STRING, lsn=LONG, log_partition=INT, log_offset=LONG
)


class PostsReplica:
    """Stores each post with the log sequence number (LSN) of its latest change.

    Rows are soft-deleted so that an older, late-arriving event cannot reinsert them. Snapshot rows have no LSN, so
    any change event supersedes them.
    """

    def __init__(self, spark: SparkSession, root: str, topic: str = POSTS_TOPIC):
        self.spark = spark
        self.topic = topic
        self.rows = KeyedTable(
            Table(spark, f"{root}/rows", _REPLICA_SCHEMA), last_changes
        )
        self.rejects = Table(spark, f"{root}/rejected_records", REJECTED_RECORDS_SCHEMA)

    def load_snapshot(self, posts: DataFrame) -> None:
        """Initialise the replica from `posts`, unless it already exists."""
        self.rows.table.create(
            union_by_name(create_empty_df(self.spark, _REPLICA_SCHEMA), posts)
        )

    def follow(
        self, records: DataFrame, checkpoint: str, schedule: Schedule = Schedule()
    ) -> None:
        """Upsert a stream of change records. Fields are matched by name to allow schema evolution."""
        run_stream(records, self._merge, "posts_replica", checkpoint, schedule)

    def read(self) -> DataFrame:
        """Return all rows with `deleted`, `last_op` and `last_lsn`. Deleted posts retain only their primary key."""
        return self.rows.read().select(
            *POSTS_SCHEMA.names,
            col("op").eqNullSafe(DELETE).alias("deleted"),
            col("op").alias("last_op"),
            col("lsn").alias("last_lsn"),
        )

    def _merge(self, records: DataFrame, batch_id: str) -> None:
        with cached(validate_changes(records, topic=self.topic)) as validated_df:
            self.rejects.append(rejected_records(validated_df), batch_id)
            self.rows.upsert(last_changes(filter_valid_changes(validated_df)), batch_id)
