"""The image store: plain files in one folder per label, written and read by the executors."""

from __future__ import annotations

import errno
import hashlib
import os
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial
from itertools import batched

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from wallglean.folders import Folder, open_file_system
from wallglean.functions.files import image_path, is_safe_label
from wallglean.schemas import BINARY, IMAGE_FILES_SCHEMA, LONG, STRING, pick, struct_of
from wallglean.scratch import iter_chunks, stage
from wallglean.session import get_shuffle_partitions

# Maximum files per output Arrow batch, to bound worker memory usage.
FILES_PER_BATCH = 256

_LISTING_SCHEMA = pick(IMAGE_FILES_SCHEMA, "path", "modified_at")
_FILE_METADATA_SCHEMA = struct_of(n_bytes=LONG, md5=STRING)


class ImageStore:
    """Stores image files under `root`, which can be on a mounted disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.uri = self.folder.uri

    def check_writable(self) -> None:
        """Create the root folder and raise if it is not writable. Call this before downloading anything."""
        _check_writable(self.uri)

    def write(self, images_df: DataFrame) -> DataFrame:
        """Write each row's `content` to its `path` when the result is evaluated. Paths must be distinct.

        Each file is written to a hidden temporary path and renamed over any existing file, so readers never see
        partial writes and task retries are idempotent. The result replaces `content` with `n_bytes` and `md5`,
        computed by reading the file back. Both are null if the file system rejects the parent folder's name.
        """
        return images_df.mapInArrow(
            partial(_write_files_with_metadata, self.uri),
            struct_of(images_df.drop("content").schema, _FILE_METADATA_SCHEMA),
        )

    def save(self, images_df: DataFrame) -> None:
        """Write the files eagerly without reading them back, for callers that do not need file metadata."""
        write_df = images_df.select("path", "content").mapInArrow(
            partial(_write_files, self.uri), _FILE_METADATA_SCHEMA
        )
        write_df.write.format("noop").mode("append").save()

    def describe(self, paths_df: DataFrame) -> DataFrame:
        """Add `n_bytes` and `md5` for the file at each `path`, without listing any folders."""
        return _repartition_by_path(paths_df).mapInArrow(
            partial(_read_file_metadata, self.uri),
            struct_of(paths_df.schema, _FILE_METADATA_SCHEMA),
        )

    def files_of(self, manifest_df: DataFrame) -> DataFrame:
        """Return `path` and `content` for the manifest images that exist in the store, without listing any folders."""
        return self._with_content(_get_image_paths(manifest_df))

    def files_of_in_parts(
        self, manifest_df: DataFrame, files_per_chunk: int
    ) -> Iterator[DataFrame]:
        """Return the result of `files_of` in chunks, each of which reads only its own files."""
        return map(
            self._with_content,
            iter_chunks(_get_image_paths(manifest_df), files_per_chunk),
        )

    def read(self) -> DataFrame:
        """Read all files as `path`, `modified_at` and `content`, including the empty and hidden files that Spark skips.

        A folder listing cannot be split, so each label's files are listed by a single task. For a very large store,
        prefer `files_of`.
        """
        return self._with_content(stage(self._listing()))

    def read_in_parts(self, files_per_chunk: int) -> Iterator[DataFrame]:
        """Return the result of `read` in chunks, each of which reads only its own files."""
        return map(self._with_content, iter_chunks(self._listing(), files_per_chunk))

    def _listing(self) -> DataFrame:
        fs, root = open_file_system(self.uri)
        names = [
            (entry.base_name,)
            for entry in fs.get_file_info(arrow_fs.FileSelector(root))
        ]
        top_level_df = self.spark.createDataFrame(
            names, pick(IMAGE_FILES_SCHEMA, "path")
        )
        return top_level_df.mapInArrow(partial(_list_files, self.uri), _LISTING_SCHEMA)

    def _with_content(self, paths_df: DataFrame) -> DataFrame:
        schema = struct_of(paths_df.schema, content=BINARY)
        return (
            _repartition_by_path(paths_df)
            .mapInArrow(partial(_read_files, self.uri), schema)
            .dropna(subset="content")
        )


def is_written() -> Column:
    """Check whether a row returned by `ImageStore.write` was written successfully."""
    return col("md5").isNotNull()


def _get_image_paths(manifest_df: DataFrame) -> DataFrame:
    path = image_path(col("target"), col("id")).alias("path")
    return manifest_df.where(is_safe_label(col("target"))).select(path).distinct()


def _repartition_by_path(paths_df: DataFrame) -> DataFrame:
    # Paths are tiny compared to their files, so these partitions must not be coalesced by size. Partition by a hash,
    # because Spark would drop a shuffle on the path itself in favour of an earlier one that it may coalesce.
    return paths_df.repartition(
        get_shuffle_partitions(paths_df.sparkSession), xxhash64("path")
    )


def _check_writable(uri: str) -> None:
    fs, root = open_file_system(uri)
    probe_path = f"{root}/.probe-{uuid.uuid4().hex}"
    try:
        fs.create_dir(root)
        fs.open_output_stream(probe_path).close()
        fs.delete_file(probe_path)
    except OSError as error:
        raise OSError(f"cannot write images to {uri}: {error}") from error


def _resolve_path(root: str, path: str) -> str:
    if path.startswith("/") or ".." in path.split("/"):
        raise ValueError(f"{path!r} lies outside the image store")
    return posixpath.normpath(f"{root}/{path}")


def _make_file_writer(uri: str) -> Callable[[str, pa.BinaryScalar], str | None]:
    """Build a file writer that returns the path, or None if the store is writable but the folder cannot be created."""
    fs, root = open_file_system(uri)

    @cache
    def try_create_folder(folder: str) -> bool:
        try:
            fs.create_dir(folder)
        except (OSError, pa.ArrowInvalid):
            _check_writable(uri)
            return False
        return True

    def write_file(path: str, content: pa.BinaryScalar) -> str | None:
        destination = _resolve_path(root, path)
        folder = posixpath.dirname(destination)
        if not try_create_folder(folder):
            return None
        temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content.as_buffer())
        fs.move(temp_path, destination)
        return path

    return write_file


def _write_files_with_metadata(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    write_file = _make_file_writer(uri)
    for batch in batches:
        yield _append_file_metadata(
            uri,
            batch.drop_columns("content"),
            map(write_file, batch["path"].to_pylist(), batch["content"]),
        )


def _write_files(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    write_file = _make_file_writer(uri)
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            if write_file(path, content) is None:
                raise OSError(f"cannot make the folder of {path!r} in {uri}")
    return iter(())


def _read_file_metadata(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (
        _append_file_metadata(uri, batch, batch["path"].to_pylist())
        for batch in batches
    )


def _read_file_bytes(fs: arrow_fs.FileSystem, root: str, path: str) -> bytes:
    with fs.open_input_file(_resolve_path(root, path)) as stream:
        return stream.read()


def _walk_directory(
    fs: arrow_fs.FileSystem, folder: str
) -> Iterator[arrow_fs.FileInfo]:
    """List `folder` recursively. Arrow loads a whole listing into memory, so local disks are walked lazily instead."""
    if not isinstance(fs, arrow_fs.LocalFileSystem):
        yield from fs.get_file_info(arrow_fs.FileSelector(folder, recursive=True))
        return
    with os.scandir(folder) as entries:
        for entry in entries:
            yield from (
                _walk_directory(fs, entry.path)
                if entry.is_dir()
                else [fs.get_file_info(entry.path)]
            )


def _list_files(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = open_file_system(uri)
    for name in (name for batch in batches for name in batch["path"].to_pylist()):
        top_level_entry = fs.get_file_info(_resolve_path(root, name))
        entries = (
            [top_level_entry]
            if top_level_entry.is_file
            else _walk_directory(fs, top_level_entry.path)
        )
        rows = (
            {"path": entry.path[len(root) + 1 :], "modified_at": entry.mtime}
            for entry in entries
            if entry.is_file
        )
        for chunk in batched(rows, FILES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(chunk, to_arrow_schema(_LISTING_SCHEMA))


def _read_files(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = open_file_system(uri)

    def read_if_exists(path: str) -> bytes | None:
        try:
            return _read_file_bytes(fs, root, path)
        except pa.ArrowInvalid:
            return None
        except OSError as error:
            if error.errno in (errno.ENOENT, errno.ENAMETOOLONG):
                return None
            raise

    for batch in batches:
        for start in range(0, batch.num_rows, FILES_PER_BATCH):
            chunk = batch.slice(start, FILES_PER_BATCH)
            yield chunk.append_column(
                "content",
                pa.array(map(read_if_exists, chunk["path"].to_pylist()), pa.binary()),
            )


def _append_file_metadata(
    uri: str, batch: pa.RecordBatch, paths: Iterable[str | None]
) -> pa.RecordBatch:
    fs, root = open_file_system(uri)
    sizes, digests = [], []
    for path in paths:
        content = _read_file_bytes(fs, root, path) if path else None
        sizes.append(len(content) if path else None)
        digests.append(
            hashlib.md5(content, usedforsecurity=False).hexdigest() if path else None
        )
    batch_with_sizes = batch.append_column("n_bytes", pa.array(sizes, pa.int64()))
    return batch_with_sizes.append_column("md5", pa.array(digests, pa.string()))
