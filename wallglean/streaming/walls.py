"""Streaming queries over wall pages. State is kept in the output table, so late pages are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    make_interval,
    session_window,
    unix_micros,
    unix_seconds,
)

from wallglean.operators.groups import with_labels
from wallglean.operators.keyed import latest
from wallglean.operators.normalise import flatten_posts, original_first, with_photo_text
from wallglean.operators.pages import (
    REJECTED_PAGES_SCHEMA,
    classify_pages,
    is_valid_page,
    explode_page_items,
    parse_pages,
    rejected_pages,
    drop_valid_page_bodies,
)
from wallglean.schemas import (
    BOOLEAN,
    INT,
    LONG,
    POST_KEY,
    POSTS_SCHEMA,
    STRING,
    TIMESTAMP,
    pick,
    struct_of,
)
from wallglean.scratch import cached
from wallglean.sources.tables import KeyedTable, Table
from wallglean.streaming.runner import Schedule, run_stream

_OBSERVED_POSTS_SCHEMA = struct_of(
    pick(POSTS_SCHEMA, *POSTS_SCHEMA.names[1:]),
    request_id=LONG,
    item_index=INT,
    is_original=BOOLEAN,
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
    n_sightings=LONG,
)

_CRAWL_SESSIONS_SCHEMA = struct_of(
    domain=STRING,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    n_requests=LONG,
    n_items=LONG,
    n_failed=LONG,
    max_offset=LONG,
)

# A request more than this long after a group's previous one starts a new session.
SESSION_GAP_SECONDS = 300


def merge_sightings(sightings: DataFrame) -> DataFrame:
    """Return the latest observation of each post, with its first-seen time and total observation count."""
    order = ["last_seen", "request_id", "item_index", original_first()]
    return latest(
        sightings,
        POST_KEY,
        order,
        first_seen=F.min("first_seen"),
        n_sightings=F.sum("n_sightings"),
    )


class CurrentPosts:
    """Maintains the latest row for each post in the allowed groups, including reposted originals."""

    def __init__(self, spark: SparkSession, root: str):
        self.posts = KeyedTable(
            Table(spark, f"{root}/posts", _OBSERVED_POSTS_SCHEMA), merge_sightings
        )
        self.rejects = Table(spark, f"{root}/rejected_pages", REJECTED_PAGES_SCHEMA)

    def follow(
        self,
        pages: DataFrame,
        groups: DataFrame,
        checkpoint: str,
        schedule: Schedule = Schedule(),
    ) -> None:
        """Upsert posts from a stream of pages, which may overlap. Error and malformed pages are quarantined."""
        parsed_df = drop_valid_page_bodies(parse_pages(with_labels(pages, groups)))
        run_stream(parsed_df, self._merge, "current_posts", checkpoint, schedule)

    def read(self) -> DataFrame:
        """Return the latest version of each post, with `first_seen`, `last_seen` and `n_sightings`."""
        return self.posts.read()

    def _merge(self, parsed_df: DataFrame, batch_id: str) -> None:
        with cached(parsed_df):
            self.rejects.append(rejected_pages(parsed_df), batch_id)
            tracking_cols = {
                "first_seen": col("fetched_at"),
                "last_seen": col("fetched_at"),
                "n_sightings": lit(1),
            }
            posts = with_photo_text(
                flatten_posts(explode_page_items(parsed_df))
            ).filter(col("id").isNotNull())
            self.posts.upsert(
                merge_sightings(
                    posts.withColumns(tracking_cols).select(
                        _OBSERVED_POSTS_SCHEMA.names
                    )
                ),
                batch_id,
            )


def merge_visits(visits: DataFrame) -> DataFrame:
    """Merge each group's crawl sessions that overlap or are within `SESSION_GAP_SECONDS` of each other.

    Sessions that start in the same gap-sized time bucket always merge. Pre-aggregating by bucket limits the session
    window's input to a few hundred rows per group per day, regardless of request volume.
    """
    aggregations = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *(F.sum(name).alias(name) for name in ("n_requests", "n_items", "n_failed")),
        F.max("max_offset").alias("max_offset"),
    ]
    bucketed_df = visits.groupBy(
        "domain", floor(unix_seconds("started_at") / SESSION_GAP_SECONDS)
    ).agg(*aggregations)
    duration_seconds = (unix_micros("ended_at") - unix_micros("started_at")).cast(
        "decimal(18,0)"
    ) / 1_000_000
    gap_duration = make_interval(secs=duration_seconds + SESSION_GAP_SECONDS)
    return (
        bucketed_df.groupBy("domain", session_window("started_at", gap_duration))
        .agg(*aggregations)
        .select(_CRAWL_SESSIONS_SCHEMA.names)
    )


class CrawlSessions:
    """Aggregates crawler requests into sessions per group, with item and failure counts for each session."""

    def __init__(self, spark: SparkSession, path: str):
        self.visits = KeyedTable(
            Table(spark, path, _CRAWL_SESSIONS_SCHEMA), merge_visits
        )

    def follow(
        self, pages: DataFrame, checkpoint: str, schedule: Schedule = Schedule()
    ) -> None:
        """Upsert sessions from a stream of pages. A late request may extend a stored session or merge two."""
        requests = classify_pages(pages).select(
            "domain",
            col("fetched_at").alias("started_at"),
            col("fetched_at").alias("ended_at"),
            lit(1).alias("n_requests"),
            "n_items",
            (~is_valid_page()).cast("int").alias("n_failed"),
            col("page_offset").alias("max_offset"),
        )
        run_stream(requests, self._merge, "crawl_visits", checkpoint, schedule)

    def read(self) -> DataFrame:
        """Return all sessions, including those that may still be open."""
        return self.visits.read()

    def _merge(self, requests: DataFrame, batch_id: str) -> None:
        self.visits.upsert(merge_visits(requests), batch_id)
