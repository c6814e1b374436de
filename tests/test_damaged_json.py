"""Fuzz tests for parsing change records, pages and photo lists, using Python's JSON parser as the oracle.

The corrupted inputs are synthetic and generated from a fixed seed.
"""

import json
from random import Random

from tests.builders import (
    make_change_event,
    create_dataframe,
    page,
    photo,
    post,
    make_change_record,
    stored,
    values,
)
from wallglean.operators.manifest import validate_inserts, build_manifest_from_inserts
from wallglean.operators.pages import parse_pages
from wallglean.operators.stored_posts import decode_attachments

JUNK_FRAGMENTS = [*'{}[],:"\\ \n-.0eё', "null", "NaN", "/**/", "\\u12", "]}", ""]
# Suffixes that would close a JSON array or object wrapped around the text.
CLOSING_FRAGMENTS = [
    '],"x":[1',
    '],"x":[',
    '],"complete":true} junk',
    ",{}]}",
    ",[{}]]}",
    ',{"a":[1',
    "]}",
]
UNEXPECTED_VALUES = [
    None,
    True,
    0,
    1.5,
    10**30,
    "",
    "{",
    "c",
    [],
    [None],
    [[]],
    [1],
    {},
    {"id": {}},
]


def inject_unexpected_value(rng: Random, document: object) -> object:
    if not isinstance(document, (dict, list)) or not document or rng.random() < 0.2:
        return rng.choice(UNEXPECTED_VALUES)
    key = rng.choice(
        list(document) if isinstance(document, dict) else range(len(document))
    )
    document[key] = inject_unexpected_value(rng, document[key])
    return document


def damaged(text: str, n_rounds: int = 700) -> list[str]:
    """Return mutations of `text`: suffixed, truncated, partly overwritten, or valid JSON with one value replaced."""
    rng = Random(5)
    mutations = [text + suffix for suffix in CLOSING_FRAGMENTS]
    for _ in range(n_rounds):
        pos = rng.randrange(len(text) + 1)
        overwritten = (
            text[:pos] + rng.choice(JUNK_FRAGMENTS) + text[pos + rng.randrange(3) :]
        )
        substituted = json.dumps(
            inject_unexpected_value(rng, json.loads(text)),
            separators=(",", ":"),
            ensure_ascii=False,
        )
        mutations += [text[:pos], overwritten, substituted]
    return mutations


def read(text: str) -> object:
    try:
        return json.loads(text, parse_constant=int)
    except ValueError:
        return None


def get_nested_value(document: object, *path: str) -> object:
    for key in path:
        document = document.get(key) if isinstance(document, dict) else None
    return document


def list_state(text: str) -> str:
    photos = read(text)
    if not isinstance(photos, list) or not all(
        isinstance(item, dict) for item in photos
    ):
        return "unreadable" if text else "absent"
    return "ok" if photos else "empty"


def page_status(body: str) -> tuple[str, int]:
    items = get_nested_value(read(body), "response", "items")
    return (
        ("items" if items else "exhausted", len(items))
        if isinstance(items, list)
        else ("malformed", 0)
    )


def reject_reason(value: str) -> str | None:
    document = read(value)
    required_paths = {
        "not_json": (),
        "no_schema": ("schema",),
        "no_payload": ("payload",),
    }
    for reason, path in required_paths.items():
        if not isinstance(get_nested_value(document, *path), dict):
            return None if value == "null" else reason
    if get_nested_value(document, "payload", "op") != "c":
        return "bad_op"
    after_image = get_nested_value(document, "payload", "after")
    if not isinstance(after_image, dict):
        return "no_image"
    photos = after_image.get("attachments")
    text = photos if isinstance(photos, str) else json.dumps(photos)
    return (
        "bad_attachments"
        if photos is not None and list_state(text) == "unreadable"
        else None
    )


def assert_matches_oracle(texts: list[str], actual: dict, oracle) -> None:
    assert [
        (text, actual.get(i))
        for i, text in enumerate(texts)
        if actual.get(i) != oracle(text)
    ] == []


def test_photo_list_state_matches_oracle(spark):
    texts = damaged(
        json.dumps(
            [{"id": 1, "date": 2, "link": "a", "extra": [3]}, {"id": 4, "path": "b"}]
        )
    )
    posts_df = create_dataframe(
        spark, "posts", (stored(i, attachments=text) for i, text in enumerate(texts))
    )
    assert_matches_oracle(
        texts,
        dict(values(decode_attachments(posts_df), "id_increment", "state")),
        list_state,
    )


def test_page_status_matches_oracle(spark):
    items = [
        post(
            1,
            attachments=[photo(2)],
            likes={"count": 3},
            copy_history=[post(4)],
            extra=[{}],
        ),
        post(5, text="a"),
    ]
    bodies = damaged(page(0, "a", items)["body"])
    parsed_df = parse_pages(
        create_dataframe(
            spark,
            "wall_pages",
            (page(request_id, "a", body) for request_id, body in enumerate(bodies)),
        )
    )
    actual = {
        row[0]: row[1:] for row in values(parsed_df, "request_id", "status", "n_items")
    }
    assert_matches_oracle(bodies, actual, page_status)


def test_change_record_rejection_reason_matches_oracle(spark):
    fields = {"id_increment": "int32", "attachments": "string"}
    texts = damaged(
        make_change_event(
            "c", {"id_increment": 1, "attachments": '[{"id":2}]'}, fields=fields, lsn=3
        )
    )
    records_df = create_dataframe(
        spark,
        "change_records",
        (make_change_record(offset, text) for offset, text in enumerate(texts)),
    )
    validated_df = validate_inserts(records_df)
    assert_matches_oracle(
        texts, dict(values(validated_df, "log_offset", "reason")), reject_reason
    )
    assert 2 in values(build_manifest_from_inserts(validated_df), "id")
