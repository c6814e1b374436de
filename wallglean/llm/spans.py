"""Utilities for half-open `[start, end)` spans within a document."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct

from wallglean.llm.frames import TEXT_KEY
from wallglean.schemas import LONG, struct_of

SPANS_SCHEMA = struct_of(doc_id=LONG, text_hash=LONG, start=LONG, end=LONG)


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent `spans`, which must be sorted by start position."""
    merged_spans = []
    for start, end in spans:
        if not merged_spans or start > merged_spans[-1][1]:
            merged_spans.append((start, end))
        elif end > merged_spans[-1][1]:
            merged_spans[-1] = (merged_spans[-1][0], end)
    return merged_spans


def outside[Items: Sequence](
    items: Items, spans: Sequence[tuple[int, int]]
) -> Iterator[Items]:
    """Yield the slices of `items` before, between and after the sorted, non-overlapping `spans`."""
    position = 0
    for start, end in spans:
        yield items[position:start]
        position = end
    yield items[position:]


def group_spans_by_document(spans: DataFrame) -> DataFrame:
    """Return one row per `TEXT_KEY`, with its `spans` collected into a sorted array."""
    return spans.groupBy(*TEXT_KEY).agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def runs_of(spans: pa.ListScalar) -> list[tuple[int, int]]:
    """Merge one document's spans from `group_spans_by_document`. Return an empty list if `spans` is null."""
    return (
        merged(zip(*(field.to_numpy().tolist() for field in spans.values.flatten())))
        if spans.is_valid
        else []
    )
