"""Tests for ingesting archived pages into posts and fetching their images. The malformed pages are synthetic."""

import json

import pytest

from tests.builders import (
    read_files_recursively,
    create_dataframe,
    make_group,
    make_jpeg,
    link,
    page,
    photo,
    post,
    response,
    values,
)
from wallglean.jobs import dataset
from wallglean.jobs.decode import ManifestOutput
from wallglean.jobs.image_collection import ImageCollection
from wallglean.jobs.ingest import ingest_archive, ingest_with_images
from wallglean.sources.hosts import RecordedHosts

ORIGINAL_POST = post(7, owner_id=-900, from_id=-900, attachments=[photo(70)])
PAGES = [
    page(
        1,
        "a",
        [
            post(3, copy_history=[ORIGINAL_POST, post(8)]),
            post(2, attachments=[photo(21), photo(20)]),
        ],
    ),
    page(2, "a", '{"error": {"error_msg": "access_token has expired"}}'),
    page(3, "a", '{"response": {"items": [{"id": 5}, {'),
    page(4, "paused", [post(9)]),
    page(
        5,
        "a",
        [post(2, attachments=[photo(22)]), post(1, attachments=[], copy_history=[])],
        offset=1,
    ),
]


@pytest.fixture
def groups(spark):
    return create_dataframe(
        spark, "wall_groups", [make_group("a"), make_group("paused", allow=False)]
    )


@pytest.fixture
def pages(spark):
    return create_dataframe(spark, "wall_pages", PAGES)


def make_recorded_hosts(spark, *photo_ids: int) -> RecordedHosts:
    return RecordedHosts(
        create_dataframe(
            spark,
            "image_responses",
            (response(link(photo_id)) for photo_id in photo_ids),
        )
    )


def test_dataset_job_is_restartable_after_each_stage(
    spark, groups, pages, tmp_path, crashing_at
):
    output = dataset.Dataset(spark, str(tmp_path))
    fetcher = make_recorded_hosts(spark, 20, 21, 70)
    for patch_target, attr_name in [
        (dataset, "publish_posts"),
        (ManifestOutput, "write"),
        (ImageCollection, "add"),
    ]:
        with crashing_at(patch_target, attr_name):
            dataset.build_dataset(output, pages, groups, fetcher)
    assert values(dataset.build_dataset(output, pages, groups, fetcher), "id") == [
        20,
        21,
        70,
    ]
    assert output.store.posts.read().count() == output.log.read().count() == 5
    assert values(output.decoded.manifest.read(), "id") == [20, 21, 22, 70]
    assert values(output.collection.failures.read(), "id", "status") == [(22, "failed")]
    assert read_files_recursively(tmp_path / "images") == {
        f"photo_2/img_{n}.jpg": make_jpeg(link(n)) for n in (20, 21, 70)
    }
