"""Store a corpus as bit-packed token files (see `bit_packing`), written and read by the executors.

A store is a directory of token files plus a Parquet `manifest`, which records each file's document range and the
corpus-wide offset of its first token. Each task attempt writes to unique file names. The manifest is committed last and
lists only the files from successful attempts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, IntegerType
from tokenizers import Tokenizer

from wallglean.folders import Folder, open_file_system
from wallglean.llm.arrays import run_bounds
from wallglean.llm.batches import (
    WorkerSingleton,
    rows_to_batch,
    iter_rows,
    split_batches,
)
from wallglean.llm.bit_packing import TokenFile, TokenFileWriter, required_bit_width
from wallglean.llm.frames import materialize
from wallglean.llm.word_encoder import TextEncoder, WordEncoder
from wallglean.operators.ordering import PrecedingSum, scan_in_order
from wallglean.schemas import BINARY, LONG, STRING, struct_of
from wallglean.session import get_shuffle_partitions

IDS_PER_READ = 1 << 20

_MANIFEST = "manifest"
_FILES_SCHEMA = struct_of(
    name=STRING, first_doc_id=LONG, last_doc_id=LONG, n_documents=LONG, n_tokens=LONG
)


@dataclass(frozen=True)
class PackingConfig:
    """Settings for tokenizing texts and packing them into files.

    `tokenizer_file` is a `tokenizers` model that only needs to be readable on the driver. `end_id` is appended to every
    document. Set `by_word` if the model drops whitespace and never merges across it, so each worker can cache token ids
    per word. The writer rolls over to a new file after reaching `file_ids` tokens.
    """

    tokenizer_file: str
    end_id: int
    by_word: bool = False
    block_ids: int = 1 << 16
    file_ids: int = 1 << 27


class TokenStore:
    """Token files stored under `root`, on any file system shared by all executors."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)

    def write(self, documents: DataFrame, packing: PackingConfig) -> None:
        """Tokenize and write `documents` in ascending order of `doc_id`. A store can only be written once.

        A null or empty text produces only the end token. Texts are never truncated and rows are not deduplicated. Rows
        with a null `doc_id` sort first, and ties are broken by text. Other columns are ignored. Empty input produces a
        store with no token files.
        """
        if self.folder.has(_MANIFEST):
            raise FileExistsError(f"{self.folder.uri} already holds tokens")
        model_json = Path(packing.tokenizer_file).read_text(encoding="utf-8")
        bits = required_bit_width(
            max(packing.end_id, *Tokenizer.from_str(model_json).get_vocab().values())
            + 1
        )
        encoder = WorkerSingleton(
            self.spark, WordEncoder if packing.by_word else TextEncoder, model_json
        )
        self.folder.make()
        files = materialize(
            documents.select(col("doc_id").cast("bigint"), "text")
            .toDF("doc_id", "text")
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id", "text")
            .mapInArrow(
                partial(_write_files, self.folder.uri, packing, bits, encoder),
                _FILES_SCHEMA,
            )
        )
        self.folder.publish(
            scan_in_order(files, [], ["name"], start=PrecedingSum(col("n_tokens"))),
            _MANIFEST,
        )

    def manifest(self) -> DataFrame:
        """Read the manifest, which has one row per token file."""
        return self.spark.read.parquet((self.folder / _MANIFEST).uri)

    def read(self, doc_ids: range | None = None, *, raw: bool = False) -> DataFrame:
        """Return one row per document with `doc_id`, `start` (corpus-wide token offset), `n_tokens` and `ids`.

        Given a contiguous range of `doc_ids`, only the files and blocks containing them are read. If `raw` is set,
        `ids` is a binary column of little-endian 32-bit integers instead of an array.
        """
        files = self.manifest()
        if doc_ids is not None:
            starts_before_stop = col("first_doc_id").isNull() | (
                col("first_doc_id") < doc_ids.stop
            )
            files = files.filter(
                starts_before_stop & (col("last_doc_id") >= doc_ids.start)
            )
        schema = struct_of(
            doc_id=LONG,
            start=LONG,
            n_tokens=LONG,
            ids=BINARY if raw else ArrayType(IntegerType()),
        )
        # Manifest rows are tiny compared with their files, so AQE must not coalesce these partitions by size.
        repartitioned = files.select("name", "start").repartition(
            get_shuffle_partitions(self.spark), "name"
        )
        return repartitioned.mapInArrow(
            partial(_read_files, self.folder.uri, doc_ids, raw), schema
        )


def _write_files(
    uri: str,
    packing: PackingConfig,
    bits: int,
    encoder: WorkerSingleton,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, root = open_file_system(uri)
    remaining = split_batches(batches)
    for file_index, first_batch in enumerate(remaining):
        name = f"{TaskContext.get().partitionId():07d}-{file_index:05d}-{uuid.uuid4().hex}.tokens"
        with fs.open_output_stream(f"{root}/{name}", compression=None) as stream:
            writer = TokenFileWriter(stream, bits, packing.block_ids)
            for batch in chain([first_batch], remaining):
                ids, sizes = encoder.get().encode(batch["text"])
                writer.add(
                    batch["doc_id"],
                    np.insert(ids, np.cumsum(sizes), packing.end_id),
                    sizes + 1,
                )
                if writer.n_ids >= packing.file_ids:
                    break
            writer.finish()
        doc_id_bounds = first_batch["doc_id"][0].as_py(), batch["doc_id"][-1].as_py()
        yield rows_to_batch(
            [(name, *doc_id_bounds, writer.n_documents, writer.n_ids)], _FILES_SCHEMA
        )


def _read_files(
    uri: str, doc_ids: range | None, raw: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = open_file_system(uri)
    for name, file_start in iter_rows(batches):
        with fs.open_input_file(f"{root}/{name}") as source:
            yield from _read_documents(TokenFile(source), file_start, doc_ids, raw)


def _read_documents(
    file: TokenFile, file_start: int, doc_ids: range | None, raw: bool
) -> Iterator[pa.RecordBatch]:
    def count_before(doc_id: int) -> int:
        return pc.less(file.doc_ids, doc_id).fill_null(True).true_count

    low, high = (
        (0, len(file.doc_ids))
        if doc_ids is None
        else (count_before(doc_ids.start), count_before(doc_ids.stop))
    )
    for start, end in pairwise(low + run_bounds(file.bounds[low:high] // IDS_PER_READ)):
        bounds = file.bounds[start : end + 1]
        ids = _split_ids_by_document(
            file.ids(bounds[0], bounds[-1]), bounds - bounds[0], raw
        )
        span_columns = {"start": file_start + bounds[:-1], "n_tokens": np.diff(bounds)}
        yield pa.record_batch(
            {"doc_id": file.doc_ids[start:end], **span_columns, "ids": ids}
        )


def _split_ids_by_document(ids: np.ndarray, bounds: np.ndarray, raw: bool) -> pa.Array:
    if raw:
        return pa.array(
            [ids[start:end].tobytes() for start, end in pairwise(bounds)], pa.binary()
        )
    return pa.ListArray.from_arrays(bounds, ids.view(np.int32))
