"""Tests for cursor-based incremental wall reads, in single and repeated syncs."""

import pytest
from pyspark.sql.functions import lit

from tests.builders import create_dataframe, make_group, post, values, make_wall
from wallglean.jobs.sync import backfill_walls, follow_walls, rewind_cursors, sync_walls
from wallglean.operators.groups import get_active_groups
from wallglean.operators.walls import (
    select_posts_near_cursors,
    find_new_post_prefix,
    filter_newer_than_cursor,
    inspect_wall_heads,
)

CURSOR_COLUMNS = ("saved_offset", "last_post_timestamp")

# Post dates in wall order, top first. Every group's cursor timestamp is 100.
DATES = {
    "plain": [130, 120, 100, 90],
    "pinned": [50, 130, 120, 100],
    "quiet": [100, 90],
    "tied": [120, 120, 100],
    "backdated": [130, 90, 120],
    "all new": [130, 120],
    "lone": [130],
}


@pytest.fixture
def walls(spark):
    return create_dataframe(
        spark,
        "wall_posts",
        (row for domain, dates in DATES.items() for row in make_wall(domain, dates)),
    )


@pytest.fixture
def cursors(spark):
    return get_active_groups(
        create_dataframe(
            spark,
            "wall_groups",
            (make_group(domain, offset=10, timestamp=100) for domain in DATES),
        )
    )


def create_wall_df(spark, n_posts: int):
    """Create wall 'a' with `n_posts` posts. Every third post is a repost of the same original."""
    copy_history = {0: [post(1, owner_id=-900)]}
    posts = (
        post(post_id, domain="a", copy_history=copy_history.get(post_id % 3))
        for post_id in range(1, n_posts + 1)
    )
    return create_dataframe(spark, "wall_posts", posts)


def test_inspect_wall_heads(walls, cursors):
    heads = {
        row["domain"]: (row["start_offset"], row["head_date"])
        for row in inspect_wall_heads(walls, cursors).collect()
    }
    unpinned = dict.fromkeys(["plain", "backdated", "all new"], (0, 130))
    assert heads == {
        **unpinned,
        "pinned": (1, 130),
        "quiet": (-1, -1),
        "tied": (0, 120),
    }


def test_new_post_prefix_ends_at_first_known_post(walls, cursors):
    assert values(
        find_new_post_prefix(walls, cursors),
        "domain",
        "pos",
        "reached_known",
        "shifted_offset",
    ) == [
        ("all new", 0, False, 12),
        ("all new", 1, False, 12),
        ("backdated", 0, True, 11),
        ("pinned", 1, True, 12),
        ("pinned", 2, True, 12),
        ("plain", 0, True, 12),
        ("plain", 1, True, 12),
        ("tied", 0, True, 12),
        ("tied", 1, True, 12),
    ]


def test_date_filter_does_not_stop_at_known_posts(walls, cursors):
    assert values(
        filter_newer_than_cursor(walls, cursors).filter("domain = 'backdated'"), "date"
    ) == [120, 130]


def test_only_posts_near_wall_head_and_saved_offset_are_ranked(spark):
    posts = create_wall_df(spark, 20_000).union(
        create_wall_df(spark, 500).withColumn("domain", lit("paused"))
    )
    cursors = get_active_groups(
        create_dataframe(
            spark, "wall_groups", [make_group("a", offset=9000, timestamp=199_000)]
        )
    )
    ranked = dict(
        values(
            select_posts_near_cursors(posts, cursors, 5, catching_up=True), "pos", "id"
        )
    )
    assert {*range(102), *range(9000, 9106)} <= set(ranked) and len(ranked) < 500
    assert all(post_id == 20_000 - pos for pos, post_id in ranked.items())
