"""Tests for the physical plan properties that queries need to scale."""

import re

import pytest

from tests.builders import create_dataframe, make_group, stored, values, make_wall
from wallglean.functions.photos import nearest_size
from wallglean.operators import changes, manifest, normalise, pages, sync, walls
from wallglean.operators.groups import get_active_groups, with_labels
from wallglean.reports.engagement import get_top_photo_posts
from wallglean.scratch import stage
from wallglean.sources.hosts import RecordedHosts
from wallglean.sources.inputs import load


@pytest.fixture
def table(spark, data_root):
    return lambda name: load(spark, str(data_root / "sf0.001"), name)


@pytest.fixture
def explain(capsys):
    def get_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


def extract_read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (.*)", plan)


def test_change_log_uses_filter_pushdown_and_is_parsed_once_on_jvm(table, explain):
    plan = explain(manifest.validate_inserts(table("change_records")))
    assert "EqualTo(topic,dbserver1.public.posts)" in plan
    assert plan.count("(allowSingleQuotes,False)") == 1, "the envelope"
    assert (
        plan.count("(allowSingleQuotes,True)") == 2
    ), "the photo list, and again only if the first reading complains"
    assert not re.search("Exchange|Python|Arrow", plan)


def test_pages_are_flattened_to_posts_without_shuffle(table, explain):
    plan = explain(
        normalise.flatten_posts(
            pages.explode_page_items(pages.parse_pages(table("wall_pages")))
        )
    )
    assert plan.count("from_json(") == 1
    assert not re.search("Exchange|Python|Arrow", plan)


def test_unused_columns_are_pruned(table, explain):
    (read_schema,) = extract_read_schemas(
        explain(normalise.select_photo_sizes(table("wall_posts"), nearest_size))
    )
    assert not re.search("text|copy_history", read_schema)
    cursors_plan = explain(
        walls.compute_initial_cursors(
            table("wall_posts"), get_active_groups(table("wall_groups"))
        )
    )
    assert not re.search(
        "text|attachments", " ".join(extract_read_schemas(cursors_plan))
    )
    assert "EqualTo(allow,true)" in cursors_plan


def test_unrequested_response_bodies_are_not_shuffled(table, explain, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    links = table("manifest_rows").filter("id % 5 = 0").select("link")
    responses = RecordedHosts(table("image_responses")).answers(links)
    exchange_inputs = re.findall(r"Exchange\nInput .*", explain(responses))
    assert exchange_inputs and not any("body" in columns for columns in exchange_inputs)
    assert (
        not responses.isEmpty() and responses.select("link").subtract(links).isEmpty()
    )


def test_groups_are_broadcast_only_below_threshold(table, explain, configure):
    assert "BroadcastHashJoin" in explain(
        with_labels(table("wall_posts"), table("wall_groups"))
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    assert "Broadcast" not in explain(
        with_labels(table("wall_posts"), table("wall_groups"))
    )


def test_sync_does_not_broadcast_posts_even_when_files_are_small(spark, explain):
    posts = stage(
        create_dataframe(spark, "wall_posts", make_wall("a", [40, 30, 20, 10]))
    )
    cursors = stage(
        get_active_groups(
            create_dataframe(
                spark, "wall_groups", [make_group("a", offset=1, timestamp=30)]
            )
        )
    )
    existing_posts = stage(create_dataframe(spark, "posts", [stored(3)]))
    posts_near_cursors = walls.select_posts_near_cursors(
        sync.select_post_metadata(posts, "is_pinned"), cursors, 1, catching_up=True
    )
    ranked = stage(posts_near_cursors)
    sync_plan = sync.plan_sync(ranked, cursors, existing_posts)
    candidates = sync.find_insert_candidates(
        sync.select_posts_to_sync(ranked, stage(sync_plan), 1), existing_posts
    )
    new_posts = sync.with_post_content(stage(candidates), posts)
    for df in (posts_near_cursors, sync_plan, candidates, new_posts):
        broadcast_inputs = " ".join(
            re.findall(r"BroadcastExchange\nInput .*", explain(df))
        )
        assert broadcast_inputs and not re.search(r"(id|block)#", broadcast_inputs)
    assert values(new_posts, "pos", "id") == [(0, 4), (2, 2)]


def test_rank_limits_apply_before_shuffle(table, explain):
    heads = walls.inspect_wall_heads(
        table("wall_posts"), get_active_groups(table("wall_groups"))
    )
    assert "row_number(), 2, Partial" in explain(heads)
    assert "row_number(), 10, Partial" in explain(get_top_photo_posts(table("posts")))


def test_last_changes_uses_partial_aggregation_before_shuffle(table, explain):
    plan = explain(
        changes.last_changes(
            changes.filter_valid_changes(
                changes.validate_changes(table("change_records"))
            )
        )
    )
    assert "partial_max_by" in plan and "Window" not in plan
