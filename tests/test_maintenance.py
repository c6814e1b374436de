"""Tests for maintenance jobs on the posts table and its database copy. Every job must be idempotent."""

import json

import pytest

from tests.builders import create_dataframe, make_group, link, post, stored, values
from wallglean.jobs import maintenance
from wallglean.operators.groups import get_group_labels
from wallglean.schemas import GROUPS_SCHEMA, POSTS_SCHEMA
from wallglean.sources.tables import Table

# The truncated attachments list is synthetic test data.
ROWS = [
    stored(1, 5, 0, text="old"),
    stored(4, id=1),
    stored(6, attachments="[{'id'"),
    stored(9, id=None),
]


@pytest.fixture
def posts(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/posts", POSTS_SCHEMA)
    table.create(create_dataframe(spark, "posts", ROWS))
    return table


@pytest.fixture
def walls(spark):
    rows = [post(1, text="edited"), post(2, is_pinned=True), post(3)]
    return create_dataframe(
        spark, "wall_posts", ({**row, "domain": "a"} for row in rows)
    )


def test_append_missing_posts_continues_id_sequence_in_wall_order(posts, walls):
    appended = maintenance.append_missing_posts(posts, walls)
    assert values(appended, "id_increment", "id", "target") == [
        (10, 2, "photo"),
        (11, 3, "photo"),
    ]
    assert maintenance.append_missing_posts(posts, walls).isEmpty()
    assert len(posts.batches()) == 2


def test_upsert(posts, walls):
    first_result = maintenance.upsert_posts(posts.read(), walls, posts)
    expected_actions = {
        1: "updated",
        4: "updated",
        6: "kept",
        9: "kept",
        10: "inserted",
        11: "inserted",
    }
    assert dict(values(first_result, "id_increment", "action")) == expected_actions
    assert values(posts.read().filter("id = 1"), "text") == ["edited", "edited"]
    assert set(
        values(maintenance.upsert_posts(posts.read(), walls, posts), "action")
    ) == {"kept", "unchanged"}


def test_compact(posts):
    for expected_counts in ([(4, 2), (6, 1), (9, 1)], [(4, 1), (6, 1), (9, 1)]):
        assert (
            values(
                maintenance.compact_posts(posts.read(), posts),
                "id_increment",
                "n_copies",
            )
            == expected_counts
        )


def test_relabel(spark, posts):
    labels = get_group_labels(
        create_dataframe(
            spark,
            "wall_groups",
            [make_group("a", "painting"), make_group("a", "Photo", allow=False)],
        )
    )
    assert maintenance.relabel_posts(posts.read(), labels, posts).count() == len(ROWS)
    assert maintenance.relabel_posts(posts.read(), labels, posts).isEmpty()
    assert values(posts.read(), "target") == ["painting"] * len(ROWS)


def test_migrate(spark, posts, tmp_path):
    rejects = Table(spark, f"{tmp_path}/rejects")
    for _ in range(2):
        maintenance.migrate_attachments(posts.read(), posts, rejects)
        attachments_by_id = dict(values(posts.read(), "id_increment", "attachments"))
        assert json.loads(attachments_by_id[1]) == [
            {"id": 5, "date": None, "link": link(5), "path": "photo_2/img_5.jpg"}
        ]
        assert values(rejects.read(), "id_increment", "attachments") == [
            (6, attachments_by_id[6])
        ]
