"""Subcommands that incrementally update a table from streaming file sources."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from wallglean.cli.options import (
    GROUPS_OPTION,
    OUTPUT_OPTION,
    SCHEDULE_OPTIONS,
    Command,
    get_checkpoint_path,
    required_option,
    build_schedule,
)
from wallglean.sources.inputs import read_input, read_input_stream
from wallglean.sources.manifest_folder import with_write_times
from wallglean.streaming.cursors import CurrentCursors
from wallglean.streaming.monitoring import FetchLatency, TopicThroughput
from wallglean.streaming.walls import CrawlSessions, CurrentPosts

PAGES_OPTION = required_option("--pages", "folder in which wall pages appear")


def track_posts(spark: SparkSession, arguments: Namespace) -> None:
    """Maintain the latest row per post from a stream of overlapping wall pages."""
    pages_df = read_input_stream(
        spark, arguments.pages, "wall_pages", arguments.files_per_batch
    )
    groups_df = read_input(spark, arguments.groups, "wall_groups")
    CurrentPosts(spark, arguments.output).follow(
        pages_df, groups_df, get_checkpoint_path(arguments), build_schedule(arguments)
    )


def track_visits(spark: SparkSession, arguments: Namespace) -> None:
    """Sessionize the crawler's requests and summarize each session's results and failures."""
    pages_df = read_input_stream(
        spark, arguments.pages, "wall_pages", arguments.files_per_batch
    )
    CrawlSessions(spark, arguments.output).follow(
        pages_df, get_checkpoint_path(arguments), build_schedule(arguments)
    )


def track_cursors(spark: SparkSession, arguments: Namespace) -> None:
    """Maintain each group's current cursor from a stream of cursor updates."""
    updates_df = read_input_stream(
        spark, arguments.writes, "cursor_updates", arguments.files_per_batch
    )
    cursors = CurrentCursors(spark, arguments.output)
    cursors.follow(
        updates_df, get_checkpoint_path(arguments), build_schedule(arguments)
    )


def track_throughput(spark: SparkSession, arguments: Namespace) -> None:
    """Count the change log's records and bytes per topic, in sliding windows."""
    records_df = read_input_stream(
        spark, arguments.log, "change_records", arguments.files_per_batch
    )
    throughput = TopicThroughput(spark, arguments.output)
    throughput.follow(
        records_df, get_checkpoint_path(arguments), build_schedule(arguments)
    )


def track_latency(spark: SparkSession, arguments: Namespace) -> None:
    """Record which queued photos are fetched within an hour."""
    manifest_df = read_input_stream(
        spark, arguments.manifest, "manifest_rows", arguments.files_per_batch
    )
    responses_df = read_input_stream(
        spark, arguments.responses, "image_responses", arguments.files_per_batch
    )
    latency = FetchLatency(spark, arguments.output)
    latency.follow(
        with_write_times(manifest_df),
        responses_df,
        get_checkpoint_path(arguments),
        build_schedule(arguments),
    )


COMMANDS = [
    Command(
        track_posts, [PAGES_OPTION, GROUPS_OPTION, OUTPUT_OPTION, *SCHEDULE_OPTIONS]
    ),
    Command(track_visits, [PAGES_OPTION, OUTPUT_OPTION, *SCHEDULE_OPTIONS]),
    Command(
        track_cursors,
        [
            required_option("--writes", "folder of cursor writes"),
            OUTPUT_OPTION,
            *SCHEDULE_OPTIONS,
        ],
    ),
    Command(
        track_throughput,
        [
            required_option("--log", "folder of change records"),
            OUTPUT_OPTION,
            *SCHEDULE_OPTIONS,
        ],
    ),
    Command(
        track_latency,
        [
            required_option("--manifest", "the manifest folder"),
            required_option("--responses", "the downloader's archive of answers"),
            OUTPUT_OPTION,
            *SCHEDULE_OPTIONS,
        ],
    ),
]
