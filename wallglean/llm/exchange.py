"""Hash-partitioned shuffle and reduce for small NumPy records.

With one Spark row per text window, the row overhead would exceed the payload. Records are therefore shuffled in
blocks, one row per bucket and task, and each bucket is reduced with vectorised array operations.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wallglean.llm.arrays import mix_bits, run_bounds
from wallglean.llm.batches import rows_to_batch, split_batches
from wallglean.schemas import BINARY, LONG, struct_of
from wallglean.session import get_shuffle_partitions

# Bytes of records that a task buffers at a time, on both the map and reduce sides of the shuffle.
MAX_BUFFER_BYTES = 16 << 20

# Use several buckets per partition to keep partition sizes balanced.
BUCKETS_PER_PARTITION = 4

_BLOCKS_SCHEMA = struct_of(bucket=LONG, block=BINARY)


def reduce_by_hash(
    texts: DataFrame,
    map_fn: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    reduce_fn: Callable[[np.ndarray], dict[str, np.ndarray]],
    *,
    layout: np.dtype,
    expected_records: int,
    schema: StructType,
) -> DataFrame:
    """Apply `reduce_fn` to the records in each hash bucket and return its output columns as a DataFrame.

    `map_fn` converts a batch of `texts` into hashes and records of dtype `layout`. Records with equal hashes share a
    bucket. The bucket count scales with `expected_records`, so bucket size does not grow with the corpus.
    """
    n_buckets = max(
        math.ceil(expected_records * layout.itemsize / MAX_BUFFER_BYTES),
        BUCKETS_PER_PARTITION * get_shuffle_partitions(texts.sparkSession),
    )

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in split_batches(batches):
            buffer.append(map_fn(batch))
            if sum(records.nbytes for _, records in buffer) >= MAX_BUFFER_BYTES:
                yield _blocks(buffer, n_buckets)
                buffer = []
        if buffer:
            yield _blocks(buffer, n_buckets)

    def reduce_bucket(bucket: pa.Table) -> pa.Table:
        byte_planes = np.hstack(
            [
                _decompress_byte_planes(block, layout)
                for block in bucket["block"].to_pylist()
            ]
        )
        return pa.table(
            reduce_fn(byte_planes.T.copy().view(layout).ravel()),
            to_arrow_schema(schema),
        )

    return (
        texts.mapInArrow(map_partition, _BLOCKS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(reduce_bucket, schema)
    )


def _blocks(
    buffer: list[tuple[np.ndarray, np.ndarray]], n_buckets: int
) -> pa.RecordBatch:
    """Compress records into one block per bucket, transposed into byte planes so that numeric data compresses well."""
    buckets = np.concatenate(
        [mix_bits(hashes) % n_buckets for hashes, _ in buffer]
    ).astype(np.min_scalar_type(n_buckets))
    record_bytes = np.concatenate(
        [records.view(np.uint8).reshape(-1, records.itemsize) for _, records in buffer]
    )
    order = np.argsort(buckets, kind="stable")
    compressor = zstandard.ZstdCompressor(level=1)
    blocks = [
        (
            int(buckets[order[start]]),
            compressor.compress(record_bytes.take(order[start:end], axis=0).T.copy()),
        )
        for start, end in pairwise(run_bounds(buckets[order]))
    ]
    return rows_to_batch(blocks, _BLOCKS_SCHEMA)


def _decompress_byte_planes(block: bytes, layout: np.dtype) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(block), np.uint8).reshape(
        layout.itemsize, -1
    )
