"""Small edge-case tables with nulls at every nesting level, ties, duplicates, cycles and one hot key each.

All data, including the malformed strings, is synthetic and generated from a fixed seed.
"""

import json
from random import Random

from tests.builders import (
    POST_FIELDS,
    at,
    make_embedded_schema,
    envelope,
    make_change_event,
    make_group,
    make_image_file,
    make_jpeg,
    link,
    page,
    make_photo_list,
    queued,
    make_change_record,
    response,
)

POST_COUNTS_BY_DOMAIN = {
    "hot": 130,
    "Hot": 9,
    "twice": 14,
    "paused": 3,
    "unnamed": 6,
    "escape": 4,
    "стена": 12,
    "single": 1,
}
POST_COUNTS_BY_DOMAIN |= {"fresh": 7, "beyond": 5, "negative": 8, "unlisted": 4}
DOMAINS = list(POST_COUNTS_BY_DOMAIN)
LABELS = [
    "painting",
    "painting",
    "photo",
    "photo",
    "Photo",
    " photo",
    "живопись",
    "50% a:b",
    "",
    "../photo",
    None,
]
TEXTS = [
    None,
    "",
    " ",
    "plain words",
    'it\'s "quoted" \\ \n\t',
    "картина маслом 🎨",
    "null",
    "{}",
    "long " * 900,
]
COUNTS = [None, 0, 1, 7, 7, 250, 2**33]
PHOTO_IDS = [1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 2**40, -9]
EDGE_LENGTHS = [0, 75, 600, 608, 1207, 1208]

GROUPS = [
    make_group("hot", "painting", 40, 1200),
    make_group("Hot", "photo", 2, 0),
    make_group("hot ", "photo", 1, 10),
    make_group("twice", "photo", 6, 110, name="один"),
    make_group("twice", "painting", 3, None),
    make_group("twice", "painting", 3, None),
    make_group("twice", "a paused listing", 1, 1, allow=False),
    make_group("paused", allow=False),
    make_group("paused", allow=None),
    make_group("unnamed", None, None, None),
    make_group("escape", "../photo", 1, 20),
    make_group("стена", "живопись", 1, 10**12),
    make_group("single", "", 1, 5),
    make_group("fresh", "photo", 0, 500),
    make_group("beyond", "photo", 1000, None),
    make_group("negative", " photo", -3, 30),
]

BAD_BODIES = [
    None,
    "",
    "null",
    "[]",
    "<html>Bad gateway</html>",
    '{"response":{"items":[{"id":1},{"id":',
    '{"response":{"items":[{"id":1}]}} and more',
    "{'response':{'items':[{'id':1}]}}",
    '{"response":{"count":3}}',
    '{"response":{"items":{"id":1}}}',
    '{"response":{"items":[]},"error":{"error_msg":"beside a good page"}}',
    '{"error":{"error_code":5,"error_msg":"User authorization failed: access_token has expired."}}',
    '{"error":{"error_msg":"Access_token has expired"}}',
    '{"error":{}}',
    '{"error":"access_token has expired"}',
]

PHOTO_LISTS = [
    None,
    "",
    "[]",
    " ",
    "None",
    "[1, 2]",
    "[null]",
    '{"id": 1}',
    make_photo_list(1, 2)[:-9],
    make_photo_list(0),
    make_photo_list(3, 3),
    """[{'id': 4, 'link': "https://img.example/it's"}, {}, {'link': 'no id'}, {'id': 5, 'date': 9, 'path': 'p'}]""",
    json.dumps([{"id": 6, "link": link(6, 600), "path": None, "extra": [1]}]),
]

BAD_VALUES = [
    None,
    "null",
    "",
    " null",
    "reset",
    "[]",
    "{}",
    envelope(None, {"op": "c"}),
    envelope({}, "text"),
]
BAD_VALUES += [
    envelope("{}", {"op": "c", "after": {"id_increment": 2}}),
    envelope({}, {"op": "d", "before": {}}),
]
KEYS = [
    None,
    "plain",
    envelope(None, "text"),
    envelope(None, 7),
    envelope(make_embedded_schema({}), "no fields"),
    envelope(make_embedded_schema({"id": "int64"}), {"id": 2**40}),
    envelope(
        make_embedded_schema({"day": "int16", "domain": "string", "tag": "uuid"}),
        {"domain": "стена", "tag": "x"},
    ),
]

POST_SCHEMA_VERSIONS = [
    {
        name: "int32" if name == "id_increment" else field_type
        for name, field_type in POST_FIELDS.items()
        if name != "target"
    },
    dict(reversed({**POST_FIELDS, "id_increment": "int32"}.items())),
    {**POST_FIELDS, "comments_count": "int32"},
]


def _owner_id(domain: str) -> int:
    return -1 - DOMAINS.index(domain.lower())


def _random_attachment(rng: Random) -> dict | None:
    photo_id = rng.choice([*PHOTO_IDS, 0, None])
    sizes = [
        {
            "height": rng.choice([edge_length, edge_length // 2, None]),
            "width": rng.choice([edge_length, edge_length, None]),
            "url": rng.choice([link(photo_id, edge_length)] * 6 + ["", None]),
        }
        for edge_length in rng.choices(EDGE_LENGTHS, k=rng.randrange(5))
    ]
    photo = {
        "id": photo_id,
        "date": rng.choice([None, 5]),
        "sizes": rng.choice([sizes] * 9 + [None, [None]]),
    }
    attachment = {"type": rng.choice(["photo"] * 9 + ["Photo", None]), "photo": photo}
    return rng.choice([attachment] * 12 + [{"type": "photo"}, None])


def _random_post(
    rng: Random, owner_id: int | None, post_id: int | None, date: int | None
) -> dict:
    return {
        "id": post_id,
        "from_id": rng.choice([owner_id, 345, None]),
        "owner_id": rng.choice([owner_id] * 9 + [None]),
        "date": date,
        "marked_as_ads": rng.choice([None, 0, 1]),
        "is_favorite": rng.choice([None, True, False]),
        "post_type": rng.choice([None, "post"]),
        "text": rng.choice(TEXTS),
        "attachments": rng.choice(
            [None] + [[_random_attachment(rng) for _ in range(rng.randrange(4))]] * 3
        ),
        "post_source": rng.choice([None, '{"type":"api"}']),
        **{
            name: rng.choice([None, {"count": rng.choice(COUNTS)}])
            for name in ("likes", "views", "reposts")
        },
    }


def _random_wall(rng: Random, domain: str) -> list[dict]:
    posts = []
    for post_id in range(POST_COUNTS_BY_DOMAIN[domain], 0, -1):
        date = rng.choice(
            [post_id * 10] * 12 + [post_id * 10 + 10, 5, -(10**12), 10**12]
        )
        source_owner_id = rng.choice([-1, -1, -1, -3, -7, 99])
        original = _random_post(
            rng,
            source_owner_id,
            rng.choice([1, 1, 2, 3, 4, 5, 6, None]),
            rng.choice([None, 3, 2000]),
        )
        copy_history = rng.choice(
            [
                None,
                None,
                [],
                [None],
                [original],
                [original],
                [original, _random_post(rng, 8, 8, 8)],
            ]
        )
        wall_fields = {
            "domain": domain,
            "is_pinned": rng.choice([None] * 15 + [False, True]),
            "copy_history": copy_history,
        }
        posts.append(
            {**_random_post(rng, _owner_id(domain), post_id, date), **wall_fields}
        )
    return posts


def _to_api_format(value: object) -> object:
    if isinstance(value, list):
        return [_to_api_format(element) for element in value]
    if not isinstance(value, dict):
        return value
    non_null = {
        name: _to_api_format(field)
        for name, field in value.items()
        if field is not None
    }
    return (
        {**non_null, "post_source": json.loads(non_null["post_source"])}
        if "post_source" in non_null
        else non_null
    )


def _random_pages(rng: Random, walls: dict[str, list[dict]]) -> list[dict]:
    responses = [(rng.choice(DOMAINS), 3, body) for body in BAD_BODIES]
    responses.append(
        (
            "twice",
            20,
            [
                {"id": 1, "views": {"count": 5}},
                {"id": 1, "views": {"count": 9}},
                {"text": "?"},
            ],
        )
    )
    for domain in rng.choices(
        DOMAINS, [post_count + 9 for post_count in POST_COUNTS_BY_DOMAIN.values()], k=70
    ):
        offset = rng.randrange(POST_COUNTS_BY_DOMAIN[domain] + 1)
        items = [
            {**item, "views": {"count": rng.choice(COUNTS)}}
            for item in walls[domain][offset : offset + 5]
        ]
        responses.append((domain, offset, _to_api_format(items)))
    return [
        page(
            3 * index,
            domain,
            content,
            offset,
            fetched_at=at(rng.randrange(40) * 300 + rng.choice([0, 0, 0.5])),
        )
        for index, (domain, offset, content) in enumerate(responses)
    ]


def _random_stored_post(rng: Random, id_increment: int | None) -> dict:
    domain = rng.choice([*DOMAINS, "hot", "hot", "hot", "twice"])
    valid_attachments = make_photo_list(*rng.choices(PHOTO_IDS, k=rng.randrange(1, 4)))
    return {
        **dict.fromkeys(POST_FIELDS),
        "id_increment": id_increment,
        "target": rng.choice(LABELS),
        "domain": domain,
        "id": rng.choice(
            [POST_COUNTS_BY_DOMAIN[domain] + 2 - rng.randrange(14)] * 9 + [None]
        ),
        "owner_id": rng.choice([_owner_id(domain)] * 6 + [99, None]),
        "date": rng.choice([None, -1, 0, 1_700_000_000, 10**12]),
        "marked_as_ads": rng.choice(["0", "1", "", None]),
        "text": rng.choice(TEXTS),
        "attachments": rng.choice([valid_attachments, rng.choice(PHOTO_LISTS)]),
        "repost_post_id_from": rng.choice(["", "7-900", None]),
        **{
            f"{name}_count": rng.choice(COUNTS)
            for name in ("likes", "views", "reposts")
        },
    }


def _random_post_event(rng: Random) -> str:
    fields = rng.choice(POST_SCHEMA_VERSIONS)
    id_increment = rng.choice([2, 2, rng.randrange(300, 340), None])
    row_images = [
        {
            name: {**_random_stored_post(rng, id_increment), "comments_count": 3}[name]
            for name in fields
        }
        for _ in range(2)
    ]
    op = rng.choice(["c", "c", "c", "c", "u", "u", "u", "d", "r", "C", None])
    after = None if op == "d" else rng.choice([row_images[0]] * 12 + [None])
    before = (
        rng.choice([*row_images, None, {"id_increment": id_increment}])
        if op in ("u", "d")
        else None
    )
    source = {
        name: rng.choice([rng.randrange(25)] * 6 + [None])
        for name in ("lsn", "txId", "ts_ms")
    }
    value = make_change_event(op, after, before, fields, **source)
    return rng.choice(
        [value] * 14
        + [value[:-1], value + "}", json.dumps(json.loads(value), sort_keys=True)]
    )


def _random_change_records(rng: Random) -> list[dict]:
    cursor_fields = {
        "domain": "string",
        "offset": "int32",
        "last_post_timestamp": "int32",
        "allow": "boolean",
    }
    messages = [("posts", value) for value in BAD_VALUES] + [
        ("posts", _random_post_event(rng)) for _ in range(170)
    ]
    for _ in range(25):
        after = {
            "domain": rng.choice(["hot", "hot", "Hot", None]),
            "offset": rng.choice([None, 0, 5, 9]),
        }
        messages.append(
            (
                "groups",
                make_change_event(
                    "u",
                    {**after, "last_post_timestamp": 7},
                    None,
                    cursor_fields,
                    lsn=rng.randrange(12),
                ),
            )
        )
    for int_type in ("int16", "int64"):
        fields = {
            "n": int_type,
            "rate": "float32",
            "tag": "uuid",
            "by": {"day": {"views": int_type}, "share": "float64"},
        }
        messages.append(
            (
                "stats",
                make_change_event(
                    "c",
                    {"n": 3, "rate": 0.1, "by": {"day": {"views": 9}}},
                    None,
                    fields,
                    lsn=1,
                ),
            )
        )
    messages += [
        (table, make_change_event("c", _random_stored_post(rng, 1)))
        for table in ("Posts", "posts.old", "posts\n", "таблица")
    ]
    rng.shuffle(messages)
    records = [
        make_change_record(
            offset + offset // 9,
            value,
            table,
            rng.choice(KEYS),
            log_partition=rng.choice([0, 0, 0, 1]),
        )
        | {"produced_at": at(rng.randrange(12) * 450)}
        for offset, (table, value) in enumerate(messages)
    ]
    return [
        *records,
        *rng.choices(records, k=25),
        make_change_record(0, "{}", topic="heartbeat"),
    ]


def _random_manifest_rows(rng: Random) -> list[dict]:
    rows = [
        queued(
            2 * rng.randrange(170),
            photo_id,
            rng.choice(LABELS),
            domain=rng.choice(DOMAINS),
        )
        | {
            "link": rng.choice(
                [link(photo_id, edge_length) for edge_length in (75, 600, 604, 604)]
                + ["", "junk", None]
            )
        }
        | {
            "timestamp": rng.choice([None, 1, 2]),
            "written_at": at(rng.choice([0, 0.0005, 3600, 90_000])),
        }
        for photo_id in rng.choices(PHOTO_IDS, k=150)
    ]
    return [*rows, *({**row, "batch_id": 1} for row in rng.choices(rows, k=30))]


def _random_image_responses(rng: Random) -> list[dict]:
    urls = [
        link(photo_id, edge_length)
        for photo_id in sorted(set(PHOTO_IDS))
        for edge_length in (75, 600, 604, 608)
    ]
    return [
        response(
            url,
            attempt,
            rng.choice([200, 200, 200, 404, 503, None]),
            elapsed_ms=rng.choice([None, 5, 80]),
        )
        | {
            "body": rng.choice(
                [make_jpeg((url, attempt))] * 4
                + [b"", b"<html>", b"\xff\xd8\xff", None]
            )
        }
        | {"requested_at": at(rng.choice([-1, 0, 0.0025, 3600, 3600.001, 7200]))}
        for url in [*urls, "junk", "https://other.example?a=://b"]
        for attempt in rng.sample(range(1, 6), rng.randrange(4))
    ]


def _random_image_files(rng: Random) -> list[dict]:
    directories = [
        "painting_2",
        "painting",
        "photo_2",
        "photo",
        "живопись_2",
        "photo_2_2",
        "_2",
        "a..b",
        "a\\b_2",
    ]
    filenames = [
        f"img_{photo_id}.jpg" for photo_id in (1, "01", 2, 3, 5, 2**40, -9, "9" * 19)
    ]
    paths = [
        f"{directory}/{filename}"
        for directory in directories
        for filename in filenames
        if rng.random() < 0.8
    ]
    paths += [
        "img_1.jpg",
        "a/b/img_1.jpg",
        "photo_2/img_1.JPG",
        "photo_2/img_1.jpg\n",
        "photo_2/.img_1.jpg.tmp",
    ]
    invalid_contents = [b"", b"<html>", b"\xff\xd8\xff\x00", b"\xff\xd8", b"GIF8"]
    return [
        make_image_file(
            path,
            rng.choice([make_jpeg(path)] * 10 + invalid_contents),
            rng.randrange(2),
        )
        for path in paths
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    walls = {domain: _random_wall(rng, domain) for domain in DOMAINS}
    posts = [_random_stored_post(rng, 2 * index) for index in range(160)]
    for row, likes_count in zip(posts, [float("nan"), float("inf"), float("-inf")]):
        row["likes_count"] = likes_count
    cursor_updates = [
        {
            "update_id": update_id,
            "domain": rng.choice(["hot", "hot", "hot ", "twice", "paused", "unknown"]),
        }
        | {
            "new_offset": rng.choice([None, None, 0, 9]),
            "new_timestamp": rng.choice([None, None, 3]),
        }
        | {"issued_at": at(rng.randrange(100))}
        for update_id in range(30)
    ]
    return {
        "wall_groups": GROUPS,
        "wall_posts": [post for wall in walls.values() for post in wall],
        "wall_pages": _random_pages(rng, walls),
        "posts": posts,
        "cursor_updates": cursor_updates + rng.choices(cursor_updates, k=10),
        "change_records": _random_change_records(rng),
        "manifest_rows": _random_manifest_rows(rng),
        "image_responses": _random_image_responses(rng),
        "image_files": _random_image_files(rng),
    }
