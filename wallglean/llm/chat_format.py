"""Format chat turns as training texts with a loss mask, and audit the output by parsing it back."""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, make_valid_utf8
from pyspark.sql.types import ArrayType

from wallglean.functions.values import empty_if_null, alias_columns
from wallglean.llm.batches import rows_to_batch, iter_rows, split_batches
from wallglean.llm.chat_template import TemplateError, parse, render, unescape
from wallglean.schemas import LONG, STRING, struct_of

ROWS_PER_BATCH = 256

_FORMATTED_SCHEMA = struct_of(
    conv_id=LONG,
    section=LONG,
    part=LONG,
    text=STRING,
    loss_spans=ArrayType(struct_of(start=LONG, end=LONG)),
    n_escaped=LONG,
)
_AUDIT_SCHEMA = struct_of(
    conv_id=LONG,
    n_turns=LONG,
    turns_sha256=STRING,
    loss_chars=LONG,
    loss_sha256=STRING,
    formatted_chars=LONG,
)


def format_conversations(
    turns: DataFrame,
    trained_roles: Collection[str] = ("assistant",),
    max_turns: int = 1024,
) -> DataFrame:
    """Render (`conv_id`, `turn`, `role`, `text`) rows using the template in `chat_template`.

    Returns `conv_id`, the rendered `text`, `loss_spans` (code point ranges of the text from `trained_roles`) and the
    number of turns that needed escaping. Each conversation produces one row unless it is very long: it is partitioned
    into a `section` per `max_turns` turn numbers, and each section starts a new `part` every `max_turns` rows.
    Concatenating the texts in (`section`, `part`) order gives the full conversation.

    Null roles and texts are treated as empty, and texts are never truncated. Turns with a null number come last, ties
    are broken by role and text, and duplicate rows are kept as separate turns. Rows with a null `conv_id` form one
    conversation. Other columns are ignored, and an empty input produces no rows.
    """

    def sanitize_string(name: str) -> Column:
        return make_valid_utf8(empty_if_null(name))

    partition_keys = alias_columns(
        conv_id=col("conv_id").cast("bigint"),
        section=(col("turn") / max_turns).cast("bigint"),
    )
    return (
        turns.select(
            *partition_keys,
            *alias_columns(role=sanitize_string("role"), text=sanitize_string("text")),
            "turn",
        )
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .drop("turn")
        .mapInArrow(
            partial(_format_batches, frozenset(trained_roles), max_turns),
            _FORMATTED_SCHEMA,
        )
    )


def audit_conversations(formatted: DataFrame) -> DataFrame:
    """Parse the output of `format_conversations` and compute digests per `conv_id` to reconcile with the source.

    `turns_sha256` covers each turn's role and text, each followed by a newline. `loss_chars` and `loss_sha256` cover
    the unescaped text in the loss spans. Digests are updated incrementally, one part at a time.
    """
    return (
        formatted.repartition("conv_id")
        .sortWithinPartitions("conv_id", asc_nulls_last("section"), "part")
        .select("conv_id", "text", "loss_spans")
        .mapInArrow(_audit_batches, _AUDIT_SCHEMA)
    )


def _format_batches(
    trained_roles: Collection[str], max_turns: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    parts = (
        (
            *section_key,
            part_index,
            *_render_part([row[2:] for row in part], trained_roles),
        )
        for section_key, rows in groupby(
            iter_rows(split_batches(batches)), itemgetter(0, 1)
        )
        for part_index, part in enumerate(batched(rows, max_turns))
    )
    return (
        rows_to_batch(rows, _FORMATTED_SCHEMA)
        for rows in batched(parts, ROWS_PER_BATCH)
    )


def _render_part(
    turns: list[tuple[str, str]], trained_roles: Collection[str]
) -> tuple[str, list[tuple], int]:
    rendered, was_escaped = zip(*(render(*turn) for turn in turns))
    text = "".join(rendered)
    parsed_turns = parse(text)
    if [(turn.role, turn.text) for turn in parsed_turns] != turns:
        raise TemplateError("turns that read back singly do not read back together")
    return (
        text,
        [(turn.start, turn.end) for turn in parsed_turns if turn.role in trained_roles],
        sum(was_escaped),
    )


def _audit_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    audits = (
        (conv_id, *_compute_digests(parts))
        for conv_id, parts in groupby(iter_rows(split_batches(batches)), itemgetter(0))
    )
    return (
        rows_to_batch(rows, _AUDIT_SCHEMA) for rows in batched(audits, ROWS_PER_BATCH)
    )


def _compute_digests(parts: Iterable[tuple]) -> tuple[int, str, int, str, int]:
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for _, text, loss_spans in parts:
        turns = parse(text)
        loss_text = "".join(
            unescape(text[span["start"] : span["end"]]) for span in loss_spans
        )
        turns_digest.update(
            "".join(f"{turn.role}\n{turn.text}\n" for turn in turns).encode()
        )
        loss_digest.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(text)
    return (
        n_turns,
        turns_digest.hexdigest(),
        loss_chars,
        loss_digest.hexdigest(),
        formatted_chars,
    )
