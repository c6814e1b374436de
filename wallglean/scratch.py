"""Scratch space on the cluster's shared storage, for intermediate results that must survive executor loss."""

from __future__ import annotations

import atexit
import math
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from wallglean.folders import StagingFolder, Folder
from wallglean.session import is_single_process

_app_scratch_dirs: dict[str, str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session gets a temporary one instead."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_process(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="wallglean-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def _get_app_scratch_dir(spark: SparkSession) -> str:
    scratch_root = get_scratch_root(spark)
    if scratch_root not in _app_scratch_dirs:
        _app_scratch_dirs[scratch_root] = Folder(
            spark, scratch_root
        ).make_temporary_child("wallglean")
    return _app_scratch_dirs[scratch_root]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's scratch directory, which is deleted when the application exits."""
    return f"{_scope.get() or _get_app_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything this thread staged inside the `with` block, e.g. after each loop iteration."""
    with create_scratch_dir(spark) as scratch_dir:
        token = _scope.set(scratch_dir.uri)
        try:
            yield
        finally:
            _scope.reset(token)


def stage(
    rows: DataFrame,
    partition_by: Sequence[str] = (),
    *,
    read_in: SparkSession | None = None,
) -> DataFrame:
    """Materialize `rows` to a scratch table and read it back in the same session, or in `read_in` if given.

    This truncates the lineage and survives executor loss. Unlike with a cache or `checkpoint()`, downstream reads
    benefit from column pruning, and the planner knows the actual size when it chooses a join strategy.
    """
    return _materialize_to_parquet(
        rows, scratch_path(rows.sparkSession, "stage"), partition_by, read_in
    )


def create_scratch_dir(spark: SparkSession) -> StagingFolder:
    """Create a scratch directory. The caller should remove it as soon as it is no longer needed."""
    return Folder(spark, _get_app_scratch_dir(spark)).draft()


@contextmanager
def staged(rows: DataFrame, partition_by: Sequence[str] = ()) -> Iterator[DataFrame]:
    """Like `stage`, but delete the table on exit so that long-running streams do not fill up scratch space."""
    with create_scratch_dir(rows.sparkSession) as scratch_dir:
        yield _materialize_to_parquet(rows, f"{scratch_dir.uri}/stage", partition_by)


class IterationCheckpointer:
    """Stages the state of an iterative algorithm, deleting each table as soon as the next one is fully written."""

    def __init__(self) -> None:
        self._current: StagingFolder | None = None

    def stage(self, rows: DataFrame) -> DataFrame:
        previous_dir, self._current = self._current, create_scratch_dir(
            rows.sparkSession
        )
        staged_df = _materialize_to_parquet(rows, f"{self._current.uri}/stage")
        if previous_dir:
            previous_dir.remove()
        return staged_df


def iter_chunks(rows: DataFrame, chunk_size: int) -> Iterator[DataFrame]:
    """Yield independently readable chunks of about `chunk_size` rows. They are only valid until iteration ends."""
    with staged(rows) as staged_df:
        n_chunks = math.ceil(staged_df.count() / chunk_size)
        if n_chunks <= 1:
            yield from [staged_df] * n_chunks
            return
        hash_bucket = pmod(xxhash64(*rows.columns), lit(n_chunks))
        with staged(
            staged_df.withColumn("part", hash_bucket).hint("rebalance", "part"),
            ["part"],
        ) as partitioned_df:
            for chunk_id in range(n_chunks):
                yield partitioned_df.filter(col("part") == chunk_id).drop("part")


def _materialize_to_parquet(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    read_in: SparkSession | None = None,
) -> DataFrame:
    rows.write.parquet(path, partitionBy=list(partition_by))
    return (read_in or rows.sparkSession).read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` to executor memory and disk for the duration of a `with` block; lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
