"""Subcommands that write and read the change data capture (CDC) log."""

from __future__ import annotations

from argparse import Namespace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from wallglean.cli.options import (
    OUTPUT_OPTION,
    SCHEDULE_OPTIONS,
    STORE_OPTION,
    Command,
    get_checkpoint_path,
    mutually_exclusive_options,
    option,
    required_option,
    build_schedule,
)
from wallglean.functions.topics import POSTS_TOPIC
from wallglean.jobs.decode import ManifestOutput, build_manifest, route_tables
from wallglean.jobs.publish import publish_table
from wallglean.operators.events import CREATE, SNAPSHOT_READ, UPDATE
from wallglean.schemas import CHANGE_RECORDS_SCHEMA
from wallglean.sources.broker import Subscription
from wallglean.sources.inputs import read_input
from wallglean.sources.store import Store
from wallglean.sources.tables import Table
from wallglean.streaming.manifest import stream_manifest
from wallglean.streaming.replica import PostsReplica


def _parse_start_position(text: str) -> str | datetime:
    if text in ("earliest", "latest"):
        return text
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


LOG_OPTION = required_option("--log", "the change log")
TOPIC_OPTION = option("--topic", "topic of the posts table", default=POSTS_TOPIC)
OPERATIONS_OPTION = option(
    "--operations",
    "which events queue photos",
    nargs="+",
    choices=[CREATE, SNAPSHOT_READ, UPDATE],
    default=[CREATE],
)
SUBSCRIPTION_OPTIONS = [
    mutually_exclusive_options(
        option("--broker", "Kafka servers, as host:port"),
        option("--log", "folder in which change records appear"),
    ),
    option(
        "--pattern",
        "regular expression of the topics to read",
        default=Subscription.pattern,
    ),
    option(
        "--start",
        "first position: earliest, latest or an ISO time",
        type=_parse_start_position,
        default="earliest",
    ),
    option(
        "--records-per-batch",
        "most records that one batch takes from the broker",
        type=int,
    ),
]


def _subscribe(spark: SparkSession, arguments: Namespace) -> DataFrame:
    subscription = Subscription(arguments.pattern, arguments.start)
    if arguments.broker:
        return subscription.from_broker(
            spark, arguments.broker, arguments.records_per_batch
        )
    return subscription.from_folder(spark, arguments.log, arguments.files_per_batch)


def publish(spark: SparkSession, arguments: Namespace) -> None:
    """Append an event to the change log for each post row inserted, updated or deleted since the last run."""
    publish_table(
        Store(spark, arguments.store).posts,
        Table(spark, arguments.log, CHANGE_RECORDS_SCHEMA),
    )


def manifest(spark: SparkSession, arguments: Namespace) -> None:
    """Write the download manifest for the posts inserted in a static change log."""
    build_manifest(
        spark, arguments.log, arguments.output, arguments.topic, arguments.operations
    )


def decode(spark: SparkSession, arguments: Namespace) -> None:
    """Continuously append to the download manifest from the change stream."""
    records_df = _subscribe(spark, arguments)
    output = ManifestOutput(spark, arguments.output, arguments.topic)
    stream_manifest(
        records_df,
        output,
        get_checkpoint_path(arguments),
        build_schedule(arguments),
        arguments.operations,
    )


def route(spark: SparkSession, arguments: Namespace) -> None:
    """Write one typed table for each source table in a change log."""
    route_tables(read_input(spark, arguments.log, "change_records"), arguments.output)


def replicate(spark: SparkSession, arguments: Namespace) -> None:
    """Maintain a live replica of the posts table from the change stream."""
    replica = PostsReplica(spark, arguments.output, arguments.topic)
    if arguments.snapshot:
        replica.load_snapshot(read_input(spark, arguments.snapshot, "posts"))
    replica.follow(
        _subscribe(spark, arguments),
        get_checkpoint_path(arguments),
        build_schedule(arguments),
    )


COMMANDS = [
    Command(publish, [STORE_OPTION, LOG_OPTION]),
    Command(manifest, [LOG_OPTION, OUTPUT_OPTION, TOPIC_OPTION, OPERATIONS_OPTION]),
    Command(
        decode,
        [
            *SUBSCRIPTION_OPTIONS,
            OUTPUT_OPTION,
            TOPIC_OPTION,
            OPERATIONS_OPTION,
            *SCHEDULE_OPTIONS,
        ],
    ),
    Command(route, [LOG_OPTION, OUTPUT_OPTION]),
    Command(
        replicate,
        [
            *SUBSCRIPTION_OPTIONS,
            OUTPUT_OPTION,
            option("--snapshot", "the posts to start from"),
            TOPIC_OPTION,
            *SCHEDULE_OPTIONS,
        ],
    ),
]
