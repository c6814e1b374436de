"""Tests for the column expressions, using hand-written inputs."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat_ws
from pyspark.sql.types import ArrayType

from tests.builders import create_dataframe, make_jpeg, link, photo
from wallglean.functions.files import (
    content_verdict,
    parse_image_path,
    is_safe_label,
    link_host,
)
from wallglean.functions.json_text import parse_json
from wallglean.functions.photos import (
    kept_photos,
    nearest_size,
    parse_photo_list,
    photo_list_text,
    sequential_size,
)
from wallglean.functions.topics import topic_table
from wallglean.functions.values import (
    MIN_EPOCH_SECONDS,
    MAX_EPOCH_SECONDS,
    epoch_day,
    epoch_month,
    finite,
)
from wallglean.schemas import (
    ATTACHMENT_SCHEMA,
    BINARY,
    DOUBLE,
    LONG,
    PHOTO_SIZE_SCHEMA,
    STORED_PHOTO_SCHEMA,
    STRING,
    struct_of,
)


def evaluate(spark, column_fn, inputs, data_type=STRING) -> list:
    input_df = create_dataframe(
        spark, struct_of(input=data_type), ({"input": value} for value in inputs)
    )
    return (
        input_df.select(column_fn(col("input")).alias("result"))
        .toArrow()["result"]
        .to_pylist()
    )


def assert_outputs(spark, column_fn, expected: dict, data_type=STRING) -> None:
    assert (
        dict(zip(expected, evaluate(spark, column_fn, expected, data_type))) == expected
    )


def test_parse_json_returns_null_for_malformed_input(spark):
    # The malformed inputs are synthetic.
    malformed = [
        '{"a": 1, "b": "x',
        '{"a": 1} tail',
        '{"a": 1}, {"a": 2}',
        "{'a': 1}",
        '{"a": NaN}',
        "[]",
        "1",
        "",
        None,
    ]
    well_formed = {
        ' {"a": 1, "other": [{}]} ': {"a": 1, "b": None},
        '{"a": "no number", "b": "x"}': {"a": None, "b": "x"},
    }
    assert_outputs(
        spark,
        lambda text: parse_json(text, struct_of(a=LONG, b=STRING)),
        dict.fromkeys(malformed) | well_formed,
    )


@pytest.mark.parametrize(
    ("policy", "picks"),
    [
        (nearest_size, [604, 130, 600, 807, 807, 1207, None, None, None]),
        (sequential_size, [1280, 75, 608, 1280, 807, 1207, None, None, None]),
    ],
)
def test_size_policies(spark, policy, picks):
    available_edges = [
        (75, 130, 604, 807, 1280),
        (75, 130),
        (600, 608),
        (807, 1280),
        (1280, 807),
        (1207,),
        (1208,),
        (0,),
        (),
    ]
    sizes = [photo(1, edges)["photo"]["sizes"] for edges in available_edges]
    assert (
        evaluate(
            spark,
            lambda column: policy(column)["edge"],
            sizes,
            ArrayType(PHOTO_SIZE_SCHEMA),
        )
        == picks
    )


def test_keeps_only_photos_with_id_and_url(spark):
    photo_missing_best_url = photo(3, (604, 600))
    photo_missing_best_url["photo"]["sizes"][0]["url"] = ""
    attachments = [
        {**photo(1), "type": "video"},
        photo(None),
        photo(2),
        photo_missing_best_url,
        None,
        photo(2, (75,)),
    ]
    (valid_photos,) = evaluate(
        spark, kept_photos, [attachments], ArrayType(ATTACHMENT_SCHEMA)
    )
    assert [(item["att_index"], item["link"]) for item in valid_photos] == [
        (2, link(2)),
        (5, link(2, 75)),
    ]


def test_parse_photo_list_accepts_single_and_double_quotes(spark):
    # The malformed lists are synthetic.
    malformed = [
        None,
        "",
        "[{'link': 'a'}, {'li",
        "[1]",
        "[null]",
        "{'link': 'a'}",
        "[{'link': Nothing}]",
    ]
    well_formed = {
        "[]": [],
        '[{"link": "a"}, {}]': ["a", None],
        """[{'link': "it's"}, {'link': 'b'}]""": ["it's", "b"],
    }
    assert_outputs(
        spark,
        lambda text: parse_photo_list(text)["link"],
        dict.fromkeys(malformed) | well_formed,
    )


def test_parse_photo_list_accepts_python_repr(spark):
    urls = ["a\xa0b", None, "None", "it's None", "\\x41", "\\\x7f"]
    assert_outputs(
        spark,
        lambda text: parse_photo_list(text)["link"],
        {repr([{"link": url} for url in urls]): urls},
    )


def test_field_type_mismatch_yields_null_in_either_quote_style(spark):
    inputs = ['[{"id": "x"}, {"id": 2}]', "[{'id': 'x'}, {'id': 2}]"]
    assert_outputs(
        spark,
        lambda text: parse_photo_list(text)["id"],
        dict.fromkeys(inputs, [None, 2]),
    )


NUMBERS = st.none() | st.integers(-(2**63), 2**63 - 1)
TEXTS = st.none() | st.text()
PHOTOS = st.fixed_dictionaries(
    {"id": NUMBERS, "date": NUMBERS, "link": TEXTS, "path": TEXTS}
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(lists=st.lists(st.lists(PHOTOS, max_size=3), min_size=10, max_size=10))
def test_photo_list_serialization_round_trips(spark, lists):
    serialized = evaluate(spark, photo_list_text, lists, ArrayType(STORED_PHOTO_SCHEMA))
    assert evaluate(spark, parse_photo_list, serialized) == lists


def test_labels_allowing_path_traversal_are_unsafe(spark):
    safe = ["photo", " photo", "живопись", "a.b"]
    unsafe = [None, "", "../photo", "a/b", "a\\b", "a..b"]
    assert_outputs(
        spark, is_safe_label, dict.fromkeys(safe, True) | dict.fromkeys(unsafe, False)
    )


def test_parses_image_path_components(spark):
    expected = {
        "photo_2/img_7.jpg": "main photo 7",
        "photo_2_2/img_007.jpg": "main photo_2 7",
        "photo/img_7.jpg": "single photo 7",
        **dict.fromkeys(
            [
                "img_7.jpg",
                "a/b/img_7.jpg",
                "a/img_-7.jpg",
                "a/img_7.JPG",
                "a/img_7.jpg\n",
            ],
            "stray",
        ),
    }
    assert_outputs(
        spark, lambda path: concat_ws(" ", *parse_image_path(path).values()), expected
    )


def test_classifies_file_contents(spark):
    expected = {
        b"": "empty",
        make_jpeg(1): "sound",
        make_jpeg(1)[:-1]: "cut_off",
        b"<html>": "markup",
        b"\xff\xd8": "other",
    }
    assert_outputs(spark, content_verdict, expected, BINARY)


def test_extracts_host_from_url_and_table_from_topic(spark):
    assert_outputs(
        spark,
        link_host,
        {"https://A.example:8/x": "A.example:8", "x://h?u=y://z": "h", "junk": ""},
    )
    assert_outputs(
        spark,
        topic_table,
        {"server.public.posts": "posts", "a.b.c.d": "c", "heartbeat.server": None},
    )


def test_epoch_conversion_uses_utc_and_returns_null_out_of_range(spark, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    assert_outputs(
        spark,
        epoch_day,
        {-1: date(1969, 12, 31), 86_399: date(1970, 1, 1), MAX_EPOCH_SECONDS + 1: None},
        LONG,
    )
    assert_outputs(
        spark,
        epoch_month,
        {
            MIN_EPOCH_SECONDS: "0001-01",
            MAX_EPOCH_SECONDS: "9999-12",
            MIN_EPOCH_SECONDS - 1: None,
        },
        LONG,
    )


def test_non_finite_numbers_become_null(spark):
    numbers = [-1.5, float("nan"), float("inf"), float("-inf")]
    assert evaluate(spark, finite, numbers, DOUBLE) == [-1.5, None, None, None]
