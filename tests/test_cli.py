"""Tests for the CLI commands of each pipeline stage. The corrupt file used here is synthetic."""

import json
import os

import pytest

from tests.builders import (
    at,
    read_files_recursively,
    create_dataframe,
    make_image_file,
    make_jpeg,
    link,
    page,
    photo,
    post,
    queued,
    make_change_record,
    response,
    stored,
    values,
    write_file,
    write_tables,
)
from wallglean.cli import COMMANDS, build_parser, main
from wallglean.sources.image_store import ImageStore
from wallglean.sources.inputs import load
from wallglean.sources.manifest_folder import ManifestFolder
from wallglean.sources.tables import Table
from wallglean.streaming.cursors import CurrentCursors
from wallglean.streaming.monitoring import FetchLatency, TopicThroughput
from wallglean.streaming.replica import PostsReplica
from wallglean.streaming.walls import CrawlSessions, CurrentPosts

WALL = [post(2, attachments=[photo(20, (604, 1100))]), post(1, attachments=[photo(10)])]
IMAGES = {
    "photo_2/img_10.jpg": make_jpeg(link(10)),
    "photo_2/img_20.jpg": make_jpeg(link(20)),
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands `@` to a temporary directory containing small test inputs."""
    write_tables(
        tmp_path,
        wall_pages=[page(1, "a", WALL)],
        wall_posts=[{**item, "domain": "a"} for item in WALL],
        posts=[stored(9)],
        image_responses=[response(url) for url in (link(10), link(20), link(20, 1100))],
    )
    (tmp_path / "groups.jsonl").write_text(
        json.dumps({"domain": "a", "type": "photo", "allow": True})
    )
    return lambda command_line: main(
        [arg.replace("@", str(tmp_path)) for arg in command_line.split()]
    )


def test_streaming_pipeline_end_to_end(spark, run, tmp_path):
    run("init --store @/store --groups @/groups.jsonl")
    run("ingest --store @/store --pages @/wall_pages.parquet")
    run("publish --store @/store --log @/log")
    run("decode --log @/log --output @/manifest --drain")
    run(
        "download --manifest @/manifest/posts --output @/out --recorded @/image_responses.parquet --drain"
    )
    assert read_files_recursively(tmp_path / "out" / "images") == IMAGES
    run("replicate --log @/log --snapshot @/posts.parquet --output @/replica --drain")
    assert values(
        PostsReplica(spark, f"{tmp_path}/replica").read(), "id_increment"
    ) == [1, 2, 9]


def test_batch_pipeline_end_to_end(spark, run, tmp_path):
    run("init --store @/store --groups @/groups.jsonl")
    run("sync --store @/store --walls @/wall_posts.parquet --page-size 1")
    run("backfill --store @/store --walls @/wall_posts.parquet")
    run("publish --store @/store --log @/log")
    run("route --log @/log --output @/tables")
    assert values(Table(spark, f"{tmp_path}/tables/posts").read(), "id") == [1, 2]
    run("manifest --log @/log --output @/manifest")
    run(
        "fetch --manifest @/manifest/posts --output @/out --recorded @/image_responses.parquet"
    )
    (tmp_path / "out" / "images" / "photo_2" / "img_10.jpg").write_bytes(b"<html>")
    run(
        "repair --manifest @/manifest/posts --output @/out --recorded @/image_responses.parquet"
    )
    assert read_files_recursively(tmp_path / "out" / "images") == IMAGES


def test_maintenance_commands_on_single_mode_collection(spark, run, tmp_path):
    run("init --store @/store --groups @/groups.jsonl")
    run(
        "ingest --store @/store --pages @/wall_pages.parquet --images @/single --recorded @/image_responses.parquet"
    )
    run("merge-images --images @/single --output @/out")
    assert read_files_recursively(tmp_path / "out" / "images") == IMAGES
    for _ in range(2):
        run("reconcile --store @/store --manifest @/manifest")
    assert values(ManifestFolder(spark, f"{tmp_path}/manifest").read(), "id") == [
        10,
        20,
    ]
    run("audit --images @/out/images --manifest @/manifest --output @/audit")
    assert (
        values(Table(spark, f"{tmp_path}/audit").read(), "verdict", "queued")
        == [("sound", True)] * 2
    )
    run(
        "catalogue --images @/out/images --manifest @/manifest --store @/store --output @/catalogue"
    )
    assert (
        dict(values(Table(spark, f"{tmp_path}/catalogue").read(), "path", "content"))
        == IMAGES
    )


def test_crawl_of_unreachable_endpoint_is_archived_and_tracked(spark, run, tmp_path):
    (tmp_path / "token").write_text("made-up-for-the-test")
    run("set-groups --store @/store --groups @/groups.jsonl")
    run("crawl --store @/store --endpoint nowhere --token-file @/token --attempts 1")
    run("track-visits --pages @/store/wall_pages --output @/visits --drain")
    assert values(
        CrawlSessions(spark, f"{tmp_path}/visits").read(),
        "domain",
        "n_requests",
        "n_failed",
    ) == [("a", 1, 1)]


@pytest.mark.parametrize(
    ("line", "kind", "row", "tracked", "n_rows"),
    [
        (
            "track-posts --groups @/groups.jsonl --pages",
            "wall_pages",
            page(1, "a", WALL),
            CurrentPosts,
            2,
        ),
        (
            "track-cursors --writes",
            "cursor_updates",
            {"update_id": 1, "domain": "a"},
            CurrentCursors,
            1,
        ),
        (
            "track-throughput --log",
            "change_records",
            make_change_record(1, None),
            TopicThroughput,
            4,
        ),
    ],
    ids=["posts", "cursors", "throughput"],
)
def test_track_commands_write_expected_row_counts(
    spark, run, tmp_path, line, kind, row, tracked, n_rows
):
    write_file(tmp_path / "inbox" / "part-0.parquet", kind, [row])
    run(f"{line} @/inbox --output @/tracked --drain")
    assert tracked(spark, f"{tmp_path}/tracked").read().count() == n_rows


def test_training_on_image_store_writes_report(spark, run, data_root, tmp_path):
    files_df = load(spark, str(data_root / "sf0.001"), "image_files")
    ImageStore(spark, f"{tmp_path}/images").save(
        files_df.filter("path RLIKE '^(painting|photo)_2/'")
    )
    run("train images --input @/images --output @/model")
    assert not Table(spark, f"{tmp_path}/model/report").read().isEmpty()


def test_training_on_manifest_skips_directory_listing(
    spark, run, tmp_path, monkeypatch
):
    # These files are synthetic stubs, not real images.
    paths = ["photo_2/img_10.jpg", "photo_2/img_15.jpg", "photo_2/img_20.jpg"]
    ImageStore(spark, f"{tmp_path}/images").save(
        create_dataframe(
            spark, "image_files", (make_image_file(p, make_jpeg(p)) for p in paths)
        )
    )
    manifest_df = create_dataframe(
        spark,
        "manifest_rows",
        [{"target": "photo", "id": photo_id} for photo_id in (10, 10, 15, 20, 25)],
    )
    Table(spark, f"{tmp_path}/ledger").replace(manifest_df)
    monkeypatch.delattr(ImageStore, "_listing")
    monkeypatch.setattr("wallglean.cli.analysis.FILES_PER_PART", 2)
    run("train images --input @/images --manifest @/ledger --output @/model")
    assert values(Table(spark, f"{tmp_path}/model/predictions").read(), "path") == paths


def test_latency_is_measured_from_manifest_file_mtime(spark, run, tmp_path):
    manifest_path = write_file(
        tmp_path / "manifest" / "part-0.parquet",
        "manifest_rows",
        [queued(1, 10, written_at=None)],
    )
    os.utime(manifest_path, (0, at(-2).timestamp()))
    write_file(
        tmp_path / "responses" / "part-0.parquet",
        "image_responses",
        [response(link(10))],
    )
    run(
        "track-latency --manifest @/manifest --responses @/responses --output @/latency --drain"
    )
    assert values(FetchLatency(spark, f"{tmp_path}/latency").read(), "latency_ms") == [
        2000
    ]


def test_dataset_command_runs_all_stages_with_legacy_size_policy(run, tmp_path):
    input_args = "--pages @/wall_pages.parquet --groups @/groups.jsonl --recorded @/image_responses.parquet"
    run(f"dataset {input_args} --output @/out --size-policy sequential")
    assert read_files_recursively(tmp_path / "out" / "images") == IMAGES | {
        "photo_2/img_20.jpg": make_jpeg(link(20, 1100))
    }


def test_query_command_writes_full_result(spark, run, tmp_path):
    run("query wall_scan --data @ --output @/result")
    assert values(spark.read.parquet(f"{tmp_path}/result"), "pos", "id") == [
        (0, 2),
        (1, 1),
    ]


@pytest.mark.parametrize("command", COMMANDS, ids=lambda command: command.name)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([command.name, "--help"])
    assert command.run.__doc__.split()[0] in capsys.readouterr().out
