"""Streaming queries over exported tables. Each table is replayed in batches, and the stream restarts for each batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wallglean.jobs.decode import ManifestOutput
from wallglean.jobs.image_collection import ImageCollection
from wallglean.operators.stored_posts import REFRESHED_COLUMNS
from wallglean.schemas import LOG_POSITION_COLUMNS, IMAGE_KEY, POST_KEY
from wallglean.scratch import scratch_path
from wallglean.sources.broker import Subscription
from wallglean.sources.hosts import RecordedHosts
from wallglean.sources.inputs import load, read_input_stream
from wallglean.sources.manifest_folder import ManifestFolder
from wallglean.sources.tables import Table
from wallglean.streaming.cursors import CurrentCursors
from wallglean.streaming.images import stream_images
from wallglean.streaming.manifest import (
    CONSUMED_OFFSETS_SCHEMA,
    summarize_consumed_offsets,
    stream_manifest,
)
from wallglean.streaming.monitoring import FetchLatency, TopicThroughput
from wallglean.streaming.replay import deliveries
from wallglean.streaming.replica import PostsReplica
from wallglean.streaming.runner import DRAIN
from wallglean.streaming.walls import CrawlSessions, CurrentPosts


def cdc_manifest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the manifest incrementally from the CDC stream."""
    root = scratch_path(spark, "decoder")
    output = ManifestOutput(spark, root)
    for input_dir in deliveries(load(spark, data_dir, "change_records")):
        stream_manifest(
            Subscription().from_folder(spark, input_dir),
            output,
            f"{root}/checkpoint",
            DRAIN,
        )
    return output.manifest.read()


def cdc_broker_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the manifest from a subscription and report consumed and lost records per log partition.

    The exported log replaces the broker here; use `Subscription.from_broker` to run the same job against a live one.
    """
    root = scratch_path(spark, "consumer")
    output = ManifestOutput(spark, root)
    offsets = Table(spark, f"{root}/consumed_offsets", CONSUMED_OFFSETS_SCHEMA)
    for input_dir in deliveries(
        load(spark, data_dir, "change_records"), together=LOG_POSITION_COLUMNS
    ):
        records = Subscription(start="earliest").from_folder(spark, input_dir)
        stream_manifest(records, output, f"{root}/checkpoint", DRAIN, consumed=offsets)
    return summarize_consumed_offsets(offsets.read())


def image_fetch_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the image store incrementally from a watched manifest folder."""
    root = scratch_path(spark, "downloader")
    collection = ImageCollection(spark, root)
    fetcher = RecordedHosts(load(spark, data_dir, "image_responses"))
    for input_dir in deliveries(load(spark, data_dir, "manifest_rows")):
        stream_images(
            ManifestFolder(spark, input_dir).watch(),
            fetcher,
            collection,
            f"{root}/checkpoint",
            DRAIN,
        )
    return collection.stored_images().select("path", *IMAGE_KEY, "n_bytes", "md5")


def stream_cdc_to_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the image store from the CDC stream, using two streams chained through the manifest folder."""
    root = scratch_path(spark, "collector")
    output = ManifestOutput(spark, f"{root}/manifest")
    collection = ImageCollection(spark, root)
    fetcher = RecordedHosts(load(spark, data_dir, "image_responses"))
    for input_dir in deliveries(load(spark, data_dir, "change_records")):
        stream_manifest(
            Subscription().from_folder(spark, input_dir),
            output,
            f"{root}/checkpoints/manifest",
            DRAIN,
        )
        stream_images(
            output.manifest.watch(),
            fetcher,
            collection,
            f"{root}/checkpoints/images",
            DRAIN,
        )
    return collection.stored_images().select(*IMAGE_KEY, "link", "path", "md5")


def stream_posts_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the posts table from its snapshot and the CDC stream."""
    root = scratch_path(spark, "replica")
    replica = PostsReplica(spark, root)
    replica.load_snapshot(load(spark, data_dir, "posts"))
    for input_dir in deliveries(load(spark, data_dir, "change_records")):
        replica.follow(
            Subscription().from_folder(spark, input_dir), f"{root}/checkpoint", DRAIN
        )
    return replica.read().select(
        "id_increment",
        "deleted",
        "last_op",
        "last_lsn",
        "target",
        "domain",
        "id",
        "text",
        "likes_count",
        "views_count",
    )


def stream_wall_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each post from a stream of overlapping wall pages."""
    root = scratch_path(spark, "current-posts")
    posts = CurrentPosts(spark, root)
    groups = load(spark, data_dir, "wall_groups")
    for input_dir in deliveries(load(spark, data_dir, "wall_pages")):
        posts.follow(
            read_input_stream(spark, input_dir, "wall_pages"),
            groups,
            f"{root}/checkpoint",
            DRAIN,
        )
    return posts.read().select(
        *POST_KEY,
        "target",
        "date",
        *REFRESHED_COLUMNS,
        "first_seen",
        "last_seen",
        "n_sightings",
    )


def stream_crawl_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise the crawler's request stream by group."""
    root = scratch_path(spark, "visits")
    sessions = CrawlSessions(spark, f"{root}/visits")
    for input_dir in deliveries(load(spark, data_dir, "wall_pages")):
        sessions.follow(
            read_input_stream(spark, input_dir, "wall_pages"),
            f"{root}/checkpoint",
            DRAIN,
        )
    return sessions.read()


def stream_cursor_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's current cursor from the stream of cursor updates."""
    root = scratch_path(spark, "cursors")
    cursors = CurrentCursors(spark, f"{root}/cursors")
    for input_dir in deliveries(load(spark, data_dir, "cursor_updates")):
        cursors.follow(
            read_input_stream(spark, input_dir, "cursor_updates"),
            f"{root}/checkpoint",
            DRAIN,
        )
    return cursors.read()


def stream_topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CDC throughput per topic over sliding event-time windows."""
    root = scratch_path(spark, "throughput")
    throughput = TopicThroughput(spark, f"{root}/counts")
    for input_dir in deliveries(load(spark, data_dir, "change_records")):
        throughput.follow(
            read_input_stream(spark, input_dir, "change_records"),
            f"{root}/checkpoint",
            DRAIN,
        )
    return throughput.read()


def stream_fetch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the manifest and download response streams to report which queued photos were fetched within an hour."""
    root = scratch_path(spark, "latency")
    latency = FetchLatency(spark, root)
    table_names = ("manifest_rows", "image_responses")
    for input_dirs in zip(
        *(deliveries(load(spark, data_dir, name)) for name in table_names)
    ):
        manifest, responses = (
            read_input_stream(spark, path, name)
            for path, name in zip(input_dirs, table_names)
        )
        latency.follow(manifest, responses, f"{root}/checkpoint", DRAIN)
    return latency.read()
