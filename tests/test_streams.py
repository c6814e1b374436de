"""Tests for streaming crash recovery, restarts and batch replay. The malformed records are synthetic."""

import itertools
import os
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests.builders import (
    POST_FIELDS,
    START,
    at,
    make_change_event,
    read_files_recursively,
    create_dataframe,
    make_group,
    inserted,
    make_jpeg,
    link,
    page,
    post,
    queued,
    make_change_record,
    response,
    stored,
    values,
    write_file,
)
from wallglean.jobs.decode import ManifestOutput
from wallglean.jobs.image_collection import ImageCollection
from wallglean.schemas import CHANGE_RECORDS_SCHEMA
from wallglean.sources.broker import Subscription, to_change_records
from wallglean.sources.hosts import RecordedHosts
from wallglean.sources.inputs import read_input_stream
from wallglean.sources.manifest_folder import ManifestFolder
from wallglean.streaming import sightings
from wallglean.streaming.cursors import CurrentCursors
from wallglean.streaming.images import stream_images
from wallglean.streaming.manifest import stream_manifest
from wallglean.streaming.monitoring import FetchLatency, TopicThroughput
from wallglean.streaming.replica import PostsReplica
from wallglean.streaming.runner import DRAIN, Schedule, run_stream
from wallglean.streaming.walls import CrawlSessions, CurrentPosts


class FileStreamSource:
    """An input directory that tests write files to, and the streaming DataFrame that reads it."""

    def __init__(self, spark, root, kind: str):
        self.folder = root / kind
        self.kind = kind
        self.numbers = itertools.count()
        self.folder.mkdir()
        self.stream = read_input_stream(spark, str(self.folder), kind)

    def deliver(self, *rows: dict) -> str:
        return write_file(
            self.folder / f"part-{next(self.numbers)}.parquet", self.kind, rows
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return lambda kind: FileStreamSource(spark, tmp_path, kind)


@pytest.fixture
def output(tmp_path):
    return f"{tmp_path}/output"


@pytest.fixture
def checkpoint(tmp_path):
    return f"{tmp_path}/checkpoint"


@pytest.fixture
def replayed(monkeypatch):
    """Return a helper that crashes a stream between the batch write and the checkpoint commit, then restarts it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def crashing_foreach_batch(writer, process_batch):
        def process_and_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("crash staged by the test")

        return original_foreach_batch(writer, process_and_crash)

    def crash_and_restart(run) -> None:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crash staged by the test"
        ):
            patch.setattr(DataStreamWriter, "foreachBatch", crashing_foreach_batch)
            run()
        run()

    return crash_and_restart


def test_manifest_stream_handles_replay_and_schema_evolution(
    spark, inbox, output, checkpoint, replayed
):
    log = inbox("change_records")
    destination = ManifestOutput(spark, output)
    old_fields = {
        name: field_type for name, field_type in POST_FIELDS.items() if name != "target"
    } | {"id_increment": "int32"}
    log.deliver(
        make_change_record(
            1, make_change_event("c", stored(1, 10, 11), fields=old_fields)
        ),
        make_change_record(2, "{"),
    )
    replayed(lambda: stream_manifest(log.stream, destination, checkpoint, DRAIN))
    for batch in ([make_change_record(3, None)], [inserted(4, 12, id_increment=2**40)]):
        log.deliver(*batch)
        stream_manifest(log.stream, destination, checkpoint, DRAIN)
    rows = values(destination.manifest.read(), "id_increment", "target", "id")
    assert rows == [(1, None, 10), (1, None, 11), (2**40, "photo", 12)]
    assert values(destination.rejects.read(), "log_offset") == [2]


def test_stream_stops_at_time_limit(spark, inbox, output, checkpoint):
    start_time = time.monotonic()
    schedule = Schedule(interval_seconds=0.1, time_limit_seconds=1)
    stream_manifest(
        inbox("change_records").stream,
        ManifestOutput(spark, output),
        checkpoint,
        schedule,
    )
    assert time.monotonic() - start_time >= 1
    assert not spark.streams.active


def test_subscription_filters_by_topic_and_start_time(spark, inbox, output, checkpoint):
    log = inbox("change_records")
    destination = ManifestOutput(spark, output)
    log.deliver(inserted(1, 10), inserted(5, 11))
    for subscription, name in [
        (Subscription("dbserver1"), "no topic"),
        (Subscription(start=at(5)), "late"),
    ]:
        stream_manifest(
            subscription.from_folder(spark, str(log.folder)),
            destination,
            f"{checkpoint}/{name}",
            DRAIN,
        )
    assert values(destination.manifest.read(), "id") == [11]


def test_broker_options_and_columns(spark):
    options = Subscription(start=START).broker_options(
        "broker.example:9092", records_per_batch=50
    )
    assert options["subscribePattern"] == r"dbserver1\.public\..*"
    assert (options["failOnDataLoss"], options["maxOffsetsPerTrigger"]) == (
        "false",
        "50",
    )
    assert options["startingTimestamp"] == "1702942200000"
    assert (
        Subscription(start="latest").broker_options("broker.example:9092")[
            "startingOffsets"
        ]
        == "latest"
    )
    kafka_schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, headers int"
    assert (
        to_change_records(spark.createDataFrame([], kafka_schema)).schema
        == CHANGE_RECORDS_SCHEMA
    )


def test_image_comes_from_latest_post_regardless_of_arrival_order(
    spark, inbox, output, checkpoint, replayed, tmp_path
):
    manifest = inbox("manifest_rows")
    collection = ImageCollection(spark, output)
    responses = [
        response(url)
        for url in (link(1), link(1, "old"), link(2), link(2, "new"), link(9))
    ]
    fetcher = RecordedHosts(create_dataframe(spark, "image_responses", responses))
    stream = ManifestFolder(spark, str(manifest.folder)).watch()
    for ignored_path in (
        "notes.parquet",
        "nested/part-0.parquet",
        "part-0.parquet.tmp",
    ):
        write_file(manifest.folder / ignored_path, "manifest_rows", [queued(9, 9)])

    manifest.deliver(queued(5, 1), queued(5, 2), queued(5, 3, "../photo"))
    replayed(lambda: stream_images(stream, fetcher, collection, checkpoint, DRAIN))
    manifest.deliver(
        queued(1, 1, link=link(1, "old")),
        queued(9, 1, link="dead"),
        queued(6, 2, link=link(2, "new")),
    )
    stream_images(stream, fetcher, collection, checkpoint, DRAIN)

    expected = {
        "photo_2/img_1.jpg": make_jpeg(link(1)),
        "photo_2/img_2.jpg": make_jpeg(link(2, "new")),
    }
    assert read_files_recursively(tmp_path / "output" / "images") == expected
    assert values(collection.failures.read(), "id", "status") == [
        (1, "failed"),
        (3, "rejected"),
    ]
    assert len(read_files_recursively(manifest.folder)) == 5


def test_manifest_files_are_processed_oldest_first(spark, inbox, checkpoint):
    manifest = inbox("manifest_rows")
    processed_ids = []
    for photo_id in (2, 3, 1):
        os.utime(
            manifest.deliver(queued(1, photo_id)), (0, time.time() - 100 + photo_id)
        )
    stream = ManifestFolder(spark, str(manifest.folder)).watch(files_per_batch=1)
    run_stream(
        stream,
        lambda df, batch: processed_ids.extend(values(df, "id")),
        "order",
        checkpoint,
        DRAIN,
    )
    assert processed_ids == [1, 2, 3]


def test_consumed_manifest_files_can_be_archived(
    spark, inbox, checkpoint, tmp_path, configure
):
    configure({"spark.sql.streaming.fileSource.cleaner.numThreads": "0"})
    manifest = inbox("manifest_rows")
    stream = ManifestFolder(spark, str(manifest.folder)).watch(
        files_per_batch=1, archive_to=f"{tmp_path}/archive"
    )
    for photo_id in (1, 2, 3):
        manifest.deliver(queued(1, photo_id))
    run_stream(stream, lambda df, batch: None, "archiving", checkpoint, DRAIN)
    archived = read_files_recursively(tmp_path / "archive")
    assert (
        archived and len(archived) + len(read_files_recursively(manifest.folder)) == 3
    )


def test_late_event_does_not_restore_deleted_row(
    spark, inbox, output, checkpoint, replayed
):
    log = inbox("change_records")
    replica = PostsReplica(spark, output)
    replica.load_snapshot(
        create_dataframe(
            spark, "posts", [stored(row_id, text="snapshot") for row_id in (1, 2, 3)]
        )
    )
    log.deliver(
        make_change_record(0, make_change_event("d", None, stored(1), lsn=9)),
        make_change_record(1, make_change_event("u", stored(2, text="new"), lsn=8)),
    )
    replayed(lambda: replica.follow(log.stream, checkpoint, DRAIN))
    replica.load_snapshot(create_dataframe(spark, "posts", [stored(4)]))
    log.deliver(
        *(
            make_change_record(
                1 + row_id,
                make_change_event("u", stored(row_id, text="late"), lsn=row_id),
            )
            for row_id in (1, 2)
        )
    )
    replica.follow(log.stream, checkpoint, DRAIN)
    rows = values(replica.read(), "id_increment", "deleted", "text")
    assert rows == [(1, True, None), (2, False, "new"), (3, False, "snapshot")]


def test_replayed_page_is_counted_once(spark, inbox, output, checkpoint, replayed):
    pages = inbox("wall_pages")
    posts = CurrentPosts(spark, output)
    groups = create_dataframe(spark, "wall_groups", [make_group("a")])
    pages.deliver(page(9, "a", [post(1, text="new")]), page(8, "a", "<html>"))
    replayed(lambda: posts.follow(pages.stream, groups, checkpoint, DRAIN))
    pages.deliver(page(1, "a", [post(1, text="late")]))
    posts.follow(pages.stream, groups, checkpoint, DRAIN)
    assert values(posts.read(), "text", "n_sightings") == [("new", 2)]
    assert values(posts.rejects.read(), "request_id") == [8]


def test_late_request_merges_two_sessions(spark, inbox, output, checkpoint, replayed):
    pages = inbox("wall_pages")
    sessions = CrawlSessions(spark, output)
    pages.deliver(
        page(0, "a", []),
        page(600, "a", None),
        page(900, "a", [], fetched_at=at(900.000001)),
    )
    replayed(lambda: sessions.follow(pages.stream, checkpoint, DRAIN))
    assert values(sessions.read(), "n_requests") == [1, 1, 1]
    pages.deliver(page(300, "a", [post(1), post(2)]))
    sessions.follow(pages.stream, checkpoint, DRAIN)
    assert values(sessions.read(), "n_requests", "n_items", "n_failed") == [
        (1, 0, 0),
        (3, 2, 1),
    ]


def test_cursor_state_is_recovered_after_crash(
    spark, inbox, output, checkpoint, replayed
):
    updates = inbox("cursor_updates")
    cursors = CurrentCursors(spark, output)
    latest_update = {"update_id": 5, "domain": "a", "new_offset": 3, "issued_at": at(5)}
    updates.deliver(latest_update)
    replayed(lambda: cursors.follow(updates.stream, checkpoint, DRAIN))
    updates.deliver(
        latest_update,
        {
            "update_id": 1,
            "domain": "a",
            "new_offset": 50,
            "new_timestamp": 7,
            "issued_at": at(-1e8),
        },
    )
    cursors.follow(updates.stream, checkpoint, DRAIN)
    assert values(
        cursors.read(), "saved_offset", "last_post_timestamp", "n_updates"
    ) == [(3, 7, 2)]


def test_throughput_counts_late_records_and_ignores_duplicates(
    spark, inbox, output, checkpoint, replayed
):
    log = inbox("change_records")
    throughput = TopicThroughput(spark, output)
    log.deliver(inserted(1), inserted(1))
    replayed(lambda: throughput.follow(log.stream, checkpoint, DRAIN))
    log.deliver(
        inserted(1), inserted(2), make_change_record(3, None, produced_at=at(-1e6))
    )
    throughput.follow(log.stream, checkpoint, DRAIN)
    assert values(throughput.read(), "n_records") == [1] * 4 + [2] * 4


def test_throughput_state_scales_with_offset_gaps_not_record_count(
    spark, inbox, output, checkpoint, monkeypatch
):
    monkeypatch.setattr(sightings, "STRIPE_BITS", 3)
    monkeypatch.setattr(sightings, "LANE_BITS", 1)
    log = inbox("change_records")
    throughput = TopicThroughput(spark, output)
    for offsets in (range(0, 2000, 2), set(range(2000)) - {1001}):
        log.deliver(
            *(make_change_record(offset, None, produced_at=START) for offset in offsets)
        )
        throughput.follow(log.stream, checkpoint, DRAIN)
    assert values(throughput.read(), "n_records") == [1999] * 4
    state = (
        spark.read.format("statestore")
        .load(checkpoint)
        .selectExpr("size(value.groupState.firsts) AS n_ranges")
    )
    assert values(state, "n_ranges") == [1, 2]


def test_requests_and_responses_join_regardless_of_arrival_order(
    spark, inbox, output, checkpoint, replayed
):
    manifest = inbox("manifest_rows")
    responses = inbox("image_responses")
    latency = FetchLatency(spark, output)
    manifest.deliver(queued(1, 1), queued(1, 3))
    responses.deliver(
        response(link(1), 2, requested_at=at(9)),
        response(link(2), requested_at=at(3600)),
    )
    replayed(
        lambda: latency.follow(manifest.stream, responses.stream, checkpoint, DRAIN)
    )
    manifest.deliver(queued(1, 2))
    responses.deliver(
        response(link(1), requested_at=at(0.0019)),
        response(link(3), requested_at=at(3600.001)),
    )
    latency.follow(manifest.stream, responses.stream, checkpoint, DRAIN)
    rows = values(latency.read(), "id", "latency_ms", "in_time")
    assert rows == [(1, 1, True), (2, 3_600_000, True), (3, None, False)]
