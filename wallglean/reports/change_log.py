"""CDC log health reports: record counts, offset gaps, duplicate events and publish lag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, min_by, struct

from wallglean.functions.topics import (
    CDC_TOPIC_PREFIX,
    GROUPS_TOPIC,
    POSTS_TOPIC,
    topic_table,
)
from wallglean.functions.values import is_true, to_utc_date
from wallglean.operators.events import (
    CREATE,
    DELETE,
    OPERATIONS,
    SNAPSHOT_READ,
    SOURCE_SCHEMA,
    UPDATE,
    filter_by_topic,
    read_events,
    with_operation,
)
from wallglean.operators.keyed import latest
from wallglean.operators.ordering import Lag, scan_in_order
from wallglean.operators.quantiles import approx_percentiles
from wallglean.schemas import LOG_POSITION_COLUMNS, LONG, STRING, struct_of
from wallglean.scratch import stage

_OPERATION_COUNTS = {
    CREATE: "n_creates",
    UPDATE: "n_updates",
    DELETE: "n_deletes",
    SNAPSHOT_READ: "n_reads",
}


def _count_operations(*operations: str) -> list[Column]:
    return [count_if(col("op") == op).alias(_OPERATION_COUNTS[op]) for op in operations]


def summarize_topics(
    records: DataFrame, prefix: str = CDC_TOPIC_PREFIX, target_topic: str = POSTS_TOPIC
) -> DataFrame:
    """Return each topic's table, its distinct record counts by type, and whether the decoder subscribes and uses it."""
    distinct_records = (
        with_operation(records)
        .groupBy(*LOG_POSITION_COLUMNS, "is_tombstone", "op")
        .count()
    )
    topic = col("topic")
    return distinct_records.groupBy("topic").agg(
        topic_table(topic).alias("table_name"),
        topic.startswith(prefix).alias("subscribed"),
        (topic == target_topic).alias("wanted"),
        F.sum("count").alias("n_rows"),
        count("*").alias("n_records"),
        count_if("is_tombstone").alias("n_tombstones"),
        *_count_operations(*OPERATIONS),
        count_if(~col("is_tombstone") & ~is_true(col("op").isin(*OPERATIONS))).alias(
            "n_other"
        ),
    )


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Return the missing offset ranges in each log partition, with the timestamps of the adjacent records."""
    # Duplicates sort next to each other and never produce a gap, so no deduplication shuffle is needed.
    with_previous = scan_in_order(
        records.select(*LOG_POSITION_COLUMNS, "produced_at"),
        ["topic", "log_partition"],
        ["log_offset"],
        lower=Lag(struct("log_offset", "produced_at")),
    )
    n_missing = col("log_offset") - col("lower.log_offset") - 1
    return with_previous.filter(n_missing > 0).select(
        "topic",
        "log_partition",
        (col("lower.log_offset") + 1).alias("first_missing"),
        (col("log_offset") - 1).alias("last_missing"),
        n_missing.alias("n_missing"),
        col("lower.produced_at").alias("before_at"),
        col("produced_at").alias("after_at"),
    )


def summarize_transactions(records: DataFrame) -> DataFrame:
    """Summarize each database transaction's changes and count the events resent at a different offset."""
    events = read_events(records, struct_of(source=SOURCE_SCHEMA, op=STRING))
    distinct_events = (
        events.select(*LOG_POSITION_COLUMNS, "op", "source.*")
        .dropna(subset=["txId", "lsn"])
        .distinct()
    )
    changes = (
        distinct_events.groupBy(col("txId").alias("tx_id"), "topic", "lsn")
        .agg(
            min_by(struct("op", "ts_ms"), struct("log_partition", "log_offset")).alias(
                "first"
            ),
            (count("*") - 1).alias("n_resent"),
        )
        .select("tx_id", "topic", "lsn", "n_resent", "first.*")
    )
    return changes.groupBy("tx_id").agg(
        count("*").alias("n_changes"),
        F.sum("n_resent").alias("n_resent"),
        count_distinct("topic").alias("n_topics"),
        *_count_operations(CREATE, UPDATE, DELETE),
        F.min("lsn").alias("first_lsn"),
        F.max("lsn").alias("last_lsn"),
        F.max("ts_ms").alias("commit_ms"),
    )


def build_cursor_history(records: DataFrame, topic: str = GROUPS_TOPIC) -> DataFrame:
    """Return each group's cursor after every captured commit, with the delta from the previous commit."""
    after_schema = struct_of(domain=STRING, offset=LONG, last_post_timestamp=LONG)
    cursor_events = (
        read_events(
            filter_by_topic(records, topic),
            struct_of(after=after_schema, source=SOURCE_SCHEMA),
        )
        .select("log_partition", "log_offset", "source.lsn", "after.*")
        .dropna(subset=["domain", "lsn"])
    )
    commits = stage(
        latest(cursor_events, ["domain", "lsn"], ["log_partition", "log_offset"])
    )
    with_previous = scan_in_order(
        commits,
        ["domain"],
        ["lsn"],
        earlier=Lag(struct("offset", "last_post_timestamp")),
    )
    offset_delta = col("offset") - col("earlier.offset")
    timestamp_delta = col("last_post_timestamp") - col("earlier.last_post_timestamp")
    return with_previous.select(
        "domain",
        "lsn",
        col("offset").alias("saved_offset"),
        "last_post_timestamp",
        offset_delta.alias("offset_step"),
        timestamp_delta.alias("timestamp_step"),
        is_true((offset_delta < 0) | (timestamp_delta < 0)).alias("went_back"),
    )


def compute_publish_lag(records: DataFrame) -> DataFrame:
    """Compute commit-to-publish lag in ms per topic and day: exact count and maximum, approximate percentiles."""
    lag_ms = col("ts_ms") - col("source.ts_ms")
    event_lags = (
        read_events(records, struct_of(source=SOURCE_SCHEMA, ts_ms=LONG))
        .select(
            *LOG_POSITION_COLUMNS,
            to_utc_date("produced_at").alias("day"),
            lag_ms.alias("lag"),
        )
        .filter(col("lag").isNotNull())
        .distinct()
    )
    return event_lags.groupBy("topic", "day").agg(
        count("*").alias("n"),
        F.max("lag").alias("max_ms"),
        *approx_percentiles("lag", p50_ms=0.5, p99_ms=0.99),
    )
