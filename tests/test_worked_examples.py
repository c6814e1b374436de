"""Test queries on small inputs against hand-computed results. The malformed records are synthetic."""

from datetime import date

import pytest

from tests.builders import (
    at,
    make_embedded_schema,
    envelope,
    make_change_event,
    make_group,
    make_image_file,
    make_jpeg,
    link,
    page,
    post,
    queued,
    make_change_record,
    response,
    stored,
    make_wall,
    write_tables,
)
from wallglean.functions.topics import POSTS_TOPIC
from wallglean.plans.catalogue import discover_queries


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a named query on the given tables and returns its rows, sorted with nulls first."""

    def run_query(name: str, **tables: list[dict]) -> list[tuple]:
        result = (
            discover_queries()[name](spark, str(write_tables(tmp_path, **tables)))
            .toArrow()
            .to_pylist()
        )
        return sorted(
            (tuple(row.values()) for row in result),
            key=lambda row: [(v is not None, v) for v in row],
        )

    return run_query


def make_change_log(*values: str | None, table: str = "posts") -> list[dict]:
    return [
        make_change_record(offset, value, table) for offset, value in enumerate(values)
    ]


def test_topics(run):
    records = [
        *make_change_log(*(make_change_event(op, {}) for op in "cudrC"), "null", "{"),
        make_change_record(0, make_change_event("c", {})),
    ]
    assert run(
        "cdc_topics",
        change_records=[*records, make_change_record(0, None, topic="heartbeat.a")],
    ) == [
        (POSTS_TOPIC, "posts", True, True, 8, 7, 1, 1, 1, 1, 1, 2),
        ("heartbeat.a", None, False, False, 1, 1, 1, 0, 0, 0, 0, 0),
    ]


def test_schemas(run):
    old_fields, new_fields = (
        {"after": {"n": field_type, "u": "uuid"}, "source": {"lsn": "int64"}}
        for field_type in ("int16", "int64")
    )
    keyed_record = make_change_record(
        1,
        envelope(make_embedded_schema(new_fields), {}),
        key=envelope(make_embedded_schema({"source": "float32"}), {}),
    )
    assert run(
        "cdc_schemas",
        change_records=[
            make_change_record(0, envelope(make_embedded_schema(old_fields), {})),
            keyed_record,
            keyed_record,
        ],
    ) == [
        (POSTS_TOPIC, "key", "source", "float32", "float", 1, at(1), at(1)),
        (POSTS_TOPIC, "value", "after.n", "int16", "smallint", 1, at(0), at(0)),
        (POSTS_TOPIC, "value", "after.n", "int64", "bigint", 1, at(1), at(1)),
        (POSTS_TOPIC, "value", "after.u", "uuid", "string", 2, at(0), at(1)),
    ]


def test_keys(run):
    typed_key = envelope(
        make_embedded_schema({"n": "int32", "s": "string", "f": "double"}),
        {"s": "7", "n": 8, "f": 1.5},
    )
    records = [
        make_change_record(offset, make_change_event("u", {}), key=key)
        for offset, key in enumerate([typed_key, envelope(None, "text"), "plain"])
    ]
    assert [row[2:] for row in run("cdc_decode_keyed", change_records=records)] == [
        (0, 0, True, "n", "int32", 8, None, "u"),
        (0, 1, True, "s", "string", None, "7", "u"),
        (0, 2, True, "f", "double", None, None, "u"),
        (1, 0, False, None, None, None, "text", "u"),
        (2, 0, False, None, None, None, None, "u"),
    ]


def test_changed_columns(run):
    before = stored(5, likes_count=1, views_count=3)
    after = stored(5, likes_count=2, views_count=3.0, text="")
    records = make_change_log(
        make_change_event("u", after, before),
        make_change_event("u", after, after),
        make_change_event("u", after),
        make_change_event("c", after, before),
    )
    assert run("cdc_changed_columns", change_records=records + records) == [
        (0, 0, "likes_count", 5, None, None, 1, 2),
        (0, 0, "text", 5, None, "", None, None),
    ]


def test_post_history(run):
    records = make_change_log(
        make_change_event("c", stored(1, likes_count=9), lsn=40, ts_ms=4),
        make_change_event("c", stored(1, target="resent"), lsn=10, ts_ms=1),
        make_change_event("c", stored(1), lsn=10, ts_ms=1),
        make_change_event("d", None, stored(1), lsn=30, ts_ms=3),
        make_change_event("u", stored(1)),
    )
    assert run("cdc_post_history", change_records=records) == [
        (1, 1, "c", 10, 30, 1, 3, False, "d", "photo", None, None),
        (1, 2, "c", 40, None, 4, None, True, None, "photo", 9, None),
    ]


def test_schema_drift(run):
    versions = [
        {"a": "int32", "b": "string"},
        {"a": "int64", "c": "double"},
        {"b": "string", "a": "int32"},
    ]
    assert run(
        "cdc_schema_drift",
        change_records=make_change_log(
            *(make_change_event("c", {}, fields=fields) for fields in versions)
        ),
    ) == [
        (POSTS_TOPIC, 1, "a", "added", None, "int32", at(0)),
        (POSTS_TOPIC, 1, "b", "added", None, "string", at(0)),
        (POSTS_TOPIC, 2, "a", "retyped", "int32", "int64", at(1)),
        (POSTS_TOPIC, 2, "b", "removed", "string", None, at(1)),
        (POSTS_TOPIC, 2, "c", "added", None, "double", at(1)),
    ]


def test_missing_offsets(run):
    records = [
        *(make_change_record(offset, None) for offset in (9, 3, 4, 4)),
        make_change_record(6, "{", log_partition=1),
    ]
    assert run("cdc_offset_gaps", change_records=records) == [
        (POSTS_TOPIC, 0, 5, 8, 4, at(4), at(9))
    ]
    consumed = run(
        "cdc_broker_consume",
        change_records=[*records, make_change_record(0, None, topic="heartbeat.a")],
    )
    assert consumed == [(POSTS_TOPIC, 0, 3, 9, 3, 4), (POSTS_TOPIC, 1, 6, 6, 1, 0)]


def test_transactions(run):
    original = make_change_event("c", {}, txId=7, lsn=1, ts_ms=50)
    redelivered = make_change_event("u", {}, txId=7, lsn=1, ts_ms=99)
    posts = make_change_log(original, redelivered, make_change_event("c", {}, txId=7))
    groups = make_change_log(
        make_change_event("u", {}, txId=7, lsn=1),
        make_change_event("d", None, txId=7, lsn=4, ts_ms=60),
        table="groups",
    )
    assert run("cdc_transactions", change_records=posts + groups + groups) == [
        (7, 3, 1, 2, 1, 1, 1, 1, 4, 60)
    ]


def test_cursor_history(run):
    cursors = [(3, 4, 70), (1, 10, None), (2, 99, 99), (2, 15, 50)]
    events = (
        make_change_event(
            "u",
            {"domain": "a", "offset": offset, "last_post_timestamp": timestamp},
            lsn=lsn,
        )
        for lsn, offset, timestamp in cursors
    )
    assert run(
        "cdc_cursor_history", change_records=make_change_log(*events, table="groups")
    ) == [
        ("a", 1, 10, None, None, None, False),
        ("a", 2, 15, 50, 5, None, False),
        ("a", 3, 4, 70, -11, 20, True),
    ]


def test_current_manifest(run):
    records = make_change_log(
        make_change_event("u", stored(1, 0, 12, target="painting"), lsn=5),
        make_change_event("c", stored(1, 11), lsn=1),
        make_change_event("r", stored(2, 21), lsn=2),
        make_change_event("d", None, {"id_increment": 2}, lsn=3),
    )
    assert run("cdc_manifest_current", change_records=records) == [
        (1, 1, "painting", "a", 10, 12, link(12))
    ]


def test_cursor_merge(run):
    update_rows = [(2, "a", 3, None), (1, "a", 50, 60), (3, "A", 9, 9)]
    updates = [
        dict(zip(["update_id", "domain", "new_offset", "new_timestamp"], row))
        for row in update_rows
    ]
    groups = [
        make_group("a", offset=8),
        make_group("a", allow=False),
        make_group("b", offset=None, timestamp=4),
    ]
    assert run("cursor_merge", wall_groups=groups, cursor_updates=updates) == [
        ("a", None, None, 3, "photo", False, 60),
        ("a", None, None, 3, "photo", True, 60),
        ("b", None, None, None, "photo", True, 4),
    ]


def test_labels(run):
    groups = [
        make_group("a"),
        make_group("a"),
        make_group("a", None),
        make_group("b", allow=None),
        make_group("C"),
    ]
    labelled = run(
        "label_posts",
        wall_groups=groups,
        wall_posts=[post(1, domain=domain) for domain in "abc"],
    )
    assert labelled == [("a", 1, -1, 10, target) for target in (None, "photo", "photo")]


def test_distinct_images(run):
    rows = [
        queued(1, 5, link="z"),
        queued(2, 5, link="b"),
        queued(2, 5, link="a"),
        queued(2, 5, link=None),
    ]
    assert run(
        "distinct_images", manifest_rows=[*rows, queued(1, 5, "..", link=None)]
    ) == [
        ("..", 5, 1, None, 1, 0, None, None),
        ("photo", 5, 2, "b", 4, 3, "photo_2/img_5.jpg", "photo/img_5.jpg"),
    ]


def test_compact_manifest(run):
    duplicates = [
        queued(1, 5, link=None, batch_id=batch_id, written_at=at(seconds))
        for batch_id, seconds in [(4, 1), (3, 2), (3, 2)]
    ]
    assert run(
        "manifest_compact", manifest_rows=[*duplicates, queued(1, 5, link="")]
    ) == [
        (1, "photo", "a", None, 5, None, 3, 2, 3, at(1)),
        (1, "photo", "a", None, 5, "", 1, 1, 0, at(0)),
    ]


def test_label_conflicts(run):
    photo_rows = [
        queued(1, 5, timestamp=9),
        queued(1, 5),
        queued(2, 5, timestamp=7),
        queued(3, 5, domain="b"),
    ]
    other_rows = [queued(4, 5, "Photo"), queued(5, 6), queued(6, 6, None)]
    assert run("image_label_conflicts", manifest_rows=photo_rows + other_rows) == [
        (5, "Photo", 1, 1, 2, None, 0.25),
        (5, "photo", 3, 2, 2, 7, 0.75),
    ]


def test_host_health(run):
    attempts = [(1, None, 30), (2, 503, 10), (3, 200, 20)]
    responses = [
        response("x://h/1", attempt, status, body=b"abc", elapsed_ms=ms)
        for attempt, status, ms in attempts
    ]
    responses += [
        response("x://h?2", status=404),
        response("junk", body=b"", requested_at=at(1800)),
    ]
    assert run("fetch_host_health", image_responses=responses) == [
        ("", date(2023, 12, 19), 1, 1, 0, 0, 0, 0, 0, 0, None),
        ("h", date(2023, 12, 18), 4, 2, 1, 1, 1, 1, 1, 3, 30),
    ]


def test_funnel(run):
    assert run(
        "collection_funnel",
        wall_groups=[make_group("a"), make_group("b", allow=False)],
        wall_posts=make_wall("a", [4, 3, 2, 1]),
        posts=[stored(1), stored(7, id=1), stored(2, owner_id=-9)],
        manifest_rows=[queued(1, 5), queued(7, 5), queued(1, 6), queued(1, 6, None)],
        image_files=[
            make_image_file("photo_2/img_5.jpg", make_jpeg(5)),
            make_image_file("photo_2/img_6.jpg", b"<html>"),
        ],
    ) == [("a", True, 4, 1, 3, 3, 1, 6, 0.25), ("b", False, 0, 0, 0, 0, 0, 0, None)]


def test_missing_post_ranges(run):
    walls = [*make_wall("a", [60, 50, 30, 40, 20, 10]), *make_wall("b", range(101))]
    assert run(
        "wall_missing_runs",
        wall_posts=walls,
        posts=[stored(5), stored(2), stored(9, id=2)],
    ) == [
        ("a", 0, 0, 1, 60, 60, "head", 1),
        ("a", 2, 3, 2, 30, 40, "hole", 1),
        ("a", 5, 5, 1, 10, 10, "tail", 1),
        ("b", 0, 100, 101, 0, 100, "whole", 2),
    ]


def test_crawl_offset_gaps(run):
    pages = [
        page(20 + offset, "a", [post(1)] * size, offset)
        for offset, size in [(0, 5), (3, 1), (4, 2), (9, 1)]
    ]
    gaps = run(
        "crawl_offset_gaps",
        wall_pages=[*pages, page(8, "a", [], 50), page(9, "a", "{", 7)],
    )
    assert gaps == [("a", 3, 4, 2, "repeated"), ("a", 6, 8, 0, "skipped")]


def test_posts_removed_from_wall(run):
    posts = [stored(1), stored(2), stored(7, id=2, target=None), stored(3, owner_id=-9)]
    manifest = [queued(2, 5), queued(7, 5), queued(7, 6), queued(1, 8)]
    removed_posts = run(
        "posts_gone_from_wall",
        posts=posts,
        wall_posts=make_wall("a", [10]),
        manifest_rows=manifest,
    )
    assert removed_posts == [("a", -1, 2, 2, 7, None, 70, 2)]


def test_counter_growth(run):
    def make_page(
        request_id: int, seconds: float, likes: int | None, views: int
    ) -> dict:
        items = [
            post(1, likes={"count": likes}, views={"count": views}),
            post(1, views={"count": 0}),
        ]
        return page(request_id, "a", items, fetched_at=at(seconds))

    pages = [
        make_page(9, 0, 5, 10),
        make_page(1, 1800, 4, 40),
        make_page(2, 1800, None, 41),
    ]
    growth = run("post_counter_growth", wall_pages=pages)
    assert growth == [("a", 1, 1, 1800, -1, 30, 60), ("a", 1, 2, 0, None, 1, None)]


def test_engagement_rollup(run):
    january_post = stored(
        2, id=1, likes_count=3, views_count=12, reposts_count=1, marked_as_ads="1"
    )
    undated_post = stored(
        3, date=None, likes_count=3, views_count=float("inf"), repost_post_id_from="7-9"
    )
    totals = (2, 1, 1, 6, 12, 1, 0.5)
    assert run(
        "label_engagement_rollup",
        posts=[
            stored(1, likes_count=99),
            january_post,
            undated_post,
            stored(4, id=None),
        ],
    ) == [
        (0, None, None, None, *totals),
        (1, "photo", None, None, *totals),
        (2, "photo", "a", None, *totals),
        (3, "photo", "a", None, 1, 1, 0, 3, 0, 0, None),
        (3, "photo", "a", "1970-01", 1, 0, 1, 3, 12, 1, 0.25),
    ]


def test_repost_sources(run):
    reposts = [
        ("a", 100, -9, 90),
        ("b", 130, -9, 90),
        ("a", 50, -1, 45),
        ("a", 60, -8, 70),
    ]
    posts = [
        post(
            post_id,
            repost_ts,
            domain=domain,
            copy_history=[
                post(7, original_ts, owner_id=owner_id),
                post(8, owner_id=-5),
            ],
        )
        for post_id, (domain, repost_ts, owner_id, original_ts) in enumerate(reposts)
    ]
    assert run("repost_sources", wall_posts=posts) == [
        (-9, 2, 1, 2, 100, 130, 10, False, 1),
        (-8, 1, 1, 1, 60, 60, -10, False, 2),
        (-1, 1, 1, 1, 50, 50, 5, True, 2),
    ]
