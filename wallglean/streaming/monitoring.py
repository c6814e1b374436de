"""Streaming monitors for change log throughput and photo fetch latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    length,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    window,
)

from wallglean.functions.values import zero_if_null
from wallglean.operators.events import CREATE, with_operation
from wallglean.operators.keyed import union_by_name, within
from wallglean.operators.ordering import PrecedingMin, scan_in_order
from wallglean.schemas import (
    LOG_POSITION_COLUMNS,
    IMAGE_RESPONSES_SCHEMA,
    LONG,
    MANIFEST_ROWS_SCHEMA,
    STRING,
    TIMESTAMP,
    pick,
    struct_of,
)
from wallglean.scratch import cached
from wallglean.sources.hosts import is_success
from wallglean.sources.tables import KeyedTable, Table
from wallglean.streaming.runner import Schedule, make_upsert_handler, run_stream
from wallglean.streaming.sightings import deduplicate_by_sequence

_WINDOW_SCHEMA = struct_of(topic=STRING, window_start=TIMESTAMP, window_end=TIMESTAMP)
_COUNTS_SCHEMA = struct_of(
    n_records=LONG, n_tombstones=LONG, n_creates=LONG, n_bytes=LONG
)

_REQUESTS_SCHEMA = pick(
    MANIFEST_ROWS_SCHEMA, "id_increment", "id", "link", "written_at"
)
_MATCHES_SCHEMA = struct_of(_REQUESTS_SCHEMA, fetched_at=TIMESTAMP)
_RESPONSES_SCHEMA = pick(IMAGE_RESPONSES_SCHEMA, "link", "requested_at")

# A queued photo counts as fetched in time if its link is downloaded within an hour.
DEADLINE_MICROS = 3_600_000_000


def _sum_window_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(_WINDOW_SCHEMA.names).agg(
        *(F.sum(name).alias(name) for name in _COUNTS_SCHEMA.names)
    )


class TopicThroughput:
    """Record, tombstone, create and byte counts per topic, in one-hour windows that slide every 15 minutes.

    Each micro-batch adds its counts to a table. The only streaming state is the offset ranges used for deduplication.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.counts = KeyedTable(
            Table(spark, path, struct_of(_WINDOW_SCHEMA, _COUNTS_SCHEMA)),
            _sum_window_counts,
        )

    def follow(
        self, records: DataFrame, checkpoint: str, schedule: Schedule = Schedule()
    ) -> None:
        """Deduplicate a stream of change records and aggregate them by `produced_at`, without dropping late data."""
        metrics = {
            "n_records": lit(1),
            "n_tombstones": col("is_tombstone"),
            "n_creates": col("op") == CREATE,
            "n_bytes": length("value"),
        }
        metrics_df = with_operation(records).select(
            *LOG_POSITION_COLUMNS,
            unix_micros("produced_at").alias("micros"),
            *(
                zero_if_null(metric.cast(LONG)).alias(name)
                for name, metric in metrics.items()
            ),
        )
        deduplicated_df = deduplicate_by_sequence(
            metrics_df, ["topic", "log_partition"], "log_offset"
        )
        run_stream(deduplicated_df, self._add, "topic_throughput", checkpoint, schedule)

    def read(self) -> DataFrame:
        """Return the counts for each topic and window."""
        return self.counts.read()

    def _add(self, metrics_df: DataFrame, batch_id: str) -> None:
        windowed_df = metrics_df.withColumn(
            "window", window(timestamp_micros("micros"), "1 hour", "15 minutes")
        )
        window_bounds = {
            "window_start": col("window.start"),
            "window_end": col("window.end"),
        }
        make_upsert_handler(self.counts)(
            _sum_window_counts(windowed_df.withColumns(window_bounds)), batch_id
        )


def _build_timeline(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Union requests and responses, adding each row's event time as `micros`."""
    return union_by_name(
        requests.withColumn("micros", unix_micros("written_at")),
        responses.withColumn("micros", unix_micros("requested_at")),
    )


def _match_responses(timeline: DataFrame) -> DataFrame:
    """Match each request to the first response for its link at or after the request time.

    `fetched_at` is null if no response meets the deadline. Scanning each link's timeline in reverse propagates the
    nearest response to every request. This avoids a join, which would pair every request for a popular link with
    every response for it.
    """
    is_request = col("written_at").isNotNull()
    reverse_order = [-col("micros"), is_request]
    scanned_df = scan_in_order(
        timeline, ["link"], reverse_order, answer=PrecedingMin(col("requested_at"))
    )
    in_time = unix_micros("answer") - col("micros") <= DEADLINE_MICROS
    return scanned_df.filter(is_request).select(
        *_REQUESTS_SCHEMA.names, when(in_time, col("answer")).alias("fetched_at")
    )


def _get_earliest_fetch(matches: DataFrame) -> DataFrame:
    return matches.groupBy(_REQUESTS_SCHEMA.names).agg(
        F.min("fetched_at").alias("fetched_at")
    )


class FetchLatency:
    """Tracks each photo request and its fetch time, if it was fetched within the deadline.

    Requests and responses are stored in tables rather than watermarked state, so either may arrive arbitrarily late.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.requests = KeyedTable(
            Table(spark, f"{root}/requests", _MATCHES_SCHEMA), _get_earliest_fetch
        )
        self.answers = Table(spark, f"{root}/answers", _RESPONSES_SCHEMA)

    def follow(
        self,
        manifest: DataFrame,
        responses: DataFrame,
        checkpoint: str,
        schedule: Schedule = Schedule(),
    ) -> None:
        """Match a stream of written manifest rows against a stream of image host responses."""
        requests = manifest.filter(col("link").isNotNull()).select(
            _REQUESTS_SCHEMA.names
        )
        timeline = _build_timeline(
            requests, responses.filter(is_success()).select(_RESPONSES_SCHEMA.names)
        )
        run_stream(timeline, self._match, "fetch_latency", checkpoint, schedule)

    def read(self) -> DataFrame:
        """Return each request with `fetched_at`, `latency_ms` and `in_time`."""
        latency_micros = unix_micros("fetched_at") - unix_micros("written_at")
        return self.requests.read().withColumns(
            {
                "latency_ms": floor(latency_micros / 1000),
                "in_time": latency_micros.isNotNull(),
            }
        )

    def _match(self, batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df):
            min_micros, max_micros = batch_df.agg(
                F.min("micros"), F.max("micros")
            ).first()
            if min_micros is None:
                return
            # Only stored rows near the batch's time range can match, so Parquet predicate pushdown can skip the rest.
            bounds = timestamp_micros(
                lit(min_micros - DEADLINE_MICROS)
            ), timestamp_micros(lit(max_micros + DEADLINE_MICROS))
            stored_df = _build_timeline(
                self.requests.table.read()
                .filter(col("written_at").between(*bounds))
                .select(_REQUESTS_SCHEMA.names),
                self.answers.read().filter(col("requested_at").between(*bounds)),
            )
            with cached(
                union_by_name(
                    batch_df, within(stored_df, batch_df, ["link"])
                ).distinct()
            ) as timeline:
                self.requests.upsert(_match_responses(timeline), batch_id)
            self.answers.append(
                batch_df.filter(col("requested_at").isNotNull()), batch_id
            )
