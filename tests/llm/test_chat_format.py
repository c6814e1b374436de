"""Test that rendered conversations parse back to their original turns. All turns are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wallglean.llm.chat_format import audit_conversations, format_conversations
from wallglean.llm.chat_template import CLOSE, OPEN, TemplateError, parse, render

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from(
        [OPEN, CLOSE, "</turn", "#", "\\", " ", ">", ":", "\n", "user", "😀"]
    )
).map("".join)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(max_examples=500)
@given(st.lists(st.tuples(ADVERSARIAL_TEXTS, ADVERSARIAL_TEXTS), max_size=4))
def test_render_prevents_delimiter_injection(turns):
    rendered = "".join(render(*turn)[0] for turn in turns)
    assert [(turn.role, turn.text) for turn in parse(rendered)] == turns
    assert rendered.count(OPEN) == rendered.count(CLOSE) == len(turns)


@pytest.mark.parametrize(
    ("text", "written"),
    [
        (r"\frac{1}{2}: #1", r"\frac{1}{2}: #1"),
        (r"\### x </turn>", r"\###\ x </turn\>"),
        (r"a\\b\ c", r"a\\\\b\\ c"),
    ],
)
def test_render_escapes_only_when_required(text, written):
    assert render("user", text) == (f"### user: {written}</turn>\n", text != written)


@pytest.mark.parametrize(
    "broken",
    ["text", "### user: cut off", "### user</turn>\n", "### a: ### b: c</turn>\n"],
)
def test_parse_rejects_malformed_input(broken):
    with pytest.raises(TemplateError):
        parse(broken)


def test_loss_spans_cover_only_assistant_text(spark):
    rows = [(1, 1, "assistant", "😀 </turn>"), (1, 0, "user", "Hi 😀")]
    (formatted,) = format_conversations(
        spark.createDataFrame(rows, TURNS_SCHEMA)
    ).collect()
    assert (
        formatted.text == "### user: Hi 😀</turn>\n### assistant: 😀 </turn\\></turn>\n"
    )
    assert [formatted.text[start:end] for start, end in formatted.loss_spans] == [
        "😀 </turn\\>"
    ]
    assert formatted.n_escaped == 1


@pytest.mark.parametrize("max_turns", [1024, 3])
def test_edge_case_rows_and_long_conversations_round_trip_in_order(spark, max_turns):
    ordered_turns = [
        (-4, "system", None),
        *[(0, "assistant", "again")] * 7,
        (0, "user", "a tie"),
        (1, None, "no role"),
        *((turn, "assistant", f"\\### {turn} " * 20_000) for turn in range(2, 12)),
        (None, "assistant", "no number"),
    ]
    rows = [
        (conv_id, *turn) for conv_id in (None, 7) for turn in reversed(ordered_turns)
    ]
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA).selectExpr(
        "*", "1 AS section", "2 AS part", "3 AS n_turns"
    )
    formatted_df = format_conversations(turns_df, max_turns=max_turns)
    parts = formatted_df.filter("conv_id = 7").collect()
    assert max(len(parse(part.text)) for part in parts) <= max_turns
    transcript = "".join(
        f"{role or ''}\n{text or ''}\n" for _, role, text in ordered_turns
    )
    assistant_text = "".join(
        text for _, role, text in ordered_turns if role == "assistant"
    )
    expected = (
        len(ordered_turns),
        sha256(transcript),
        len(assistant_text),
        sha256(assistant_text),
        sum(len(part.text) for part in parts),
    )
    assert audit_conversations(formatted_df).orderBy("conv_id").collect() == [
        (None, *expected),
        (7, *expected),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_conversations(
            format_conversations(spark.createDataFrame([], TURNS_SCHEMA))
        ).collect()
        == []
    )
