"""Apply Python functions to documents in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from wallglean.llm.arrays import sizes_to_offsets, run_bounds
from wallglean.llm.frames import TEXT_KEY, column, join_findings

# Target text bytes per batch; intermediate arrays can use up to 100x as much. An oversized text ends its batch.
BATCH_BYTES = 1 << 20


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert each text to bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def split_batches(
    batches: Iterable[pa.RecordBatch], text: str | int = "text"
) -> Iterator[pa.RecordBatch]:
    """Split `batches` so that each holds about `BATCH_BYTES` of the `text` column."""
    for batch in batches:
        starts = sizes_to_offsets(byte_lengths(batch.column(text)))[:-1]
        for start, end in pairwise(run_bounds(starts // BATCH_BYTES)):
            yield batch.slice(start, end - start)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each row as a tuple of Python values."""
    for batch in batches:
        yield from zip(*(values.to_pylist() for values in batch.columns))


def rows_to_batch(rows: Sequence[tuple], schema: StructType) -> pa.RecordBatch:
    """Convert row tuples to a record batch; the inverse of `iter_rows`."""
    arrow_schema = to_arrow_schema(schema)
    return pa.record_batch(
        [
            _to_arrow_array([row[i] for row in rows], field.type)
            for i, field in enumerate(arrow_schema)
        ],
        arrow_schema,
    )


def _to_arrow_array(values: list, kind: pa.DataType) -> pa.Array:
    # Spark strings may contain invalid UTF-8, so build them as binary to bypass Arrow's validation.
    return (
        pa.array(values, pa.binary()).view(kind)
        if kind == pa.string()
        else pa.array(values, kind)
    )


def with_computed_columns(
    documents: DataFrame,
    compute: Callable[..., pa.RecordBatch],
    output_schema: StructType,
    findings: DataFrame | None = None,
    *,
    carry_text: bool = True,
) -> DataFrame:
    """Add the columns in `output_schema` by applying `compute` to Arrow arrays of texts.

    `findings` must have at most one row per `TEXT_KEY` and a single value column. If given, that column is passed to
    `compute` as a second array, with null for unmatched documents. If `carry_text` is false, the texts are not sent
    back from Python.
    """
    dropped_cols = (
        {*output_schema.names} if carry_text else {*output_schema.names, "text"}
    )
    passthrough_cols = [
        name for name in documents.columns if name.lower() not in dropped_cols
    ]
    arguments = [column("text")]
    if findings is not None:
        documents, joined_findings = join_findings(documents, findings)
        arguments += [
            joined_findings[name] for name in findings.columns if name not in TEXT_KEY
        ]
    n_passthrough = len(passthrough_cols)
    # Pass columns to Python by position to avoid name collisions.
    selected_cols = [*map(column, passthrough_cols), *arguments]
    input_df = documents.select(
        *(col.alias(f"_{index}") for index, col in enumerate(selected_cols))
    )
    schema = StructType(
        [
            StructField(field.name, field.dataType)
            for field in [*input_df.schema[:n_passthrough], *output_schema]
        ]
    )

    def append_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, n_passthrough):
            computed = compute(*batch.columns[n_passthrough:])
            yield pa.record_batch(
                [*batch.columns[:n_passthrough], *computed.columns], schema.names
            )

    return input_df.mapInArrow(append_columns, schema).toDF(
        *passthrough_cols, *output_schema.names
    )


class WorkerSingleton[Built]:
    """Lazily call `build(*arguments)` once per Python worker and reuse it across tasks. `arguments` are broadcast."""

    def __init__(
        self, spark: SparkSession, build: Callable[..., Built], *arguments: object
    ):
        self._build = build
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Built:
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]


def evict_if_full(cache: dict, capacity: int) -> None:
    """Evict the newest half of a full cache. The oldest entries are kept because frequent keys tend to appear early."""
    if len(cache) >= capacity:
        for _ in range(len(cache) - capacity // 2):
            cache.popitem()
