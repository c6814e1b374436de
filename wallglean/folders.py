"""Folder operations on any Hadoop-compatible file system."""

from __future__ import annotations

import logging
import uuid
from urllib.parse import quote

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

logger = logging.getLogger(__name__)

# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def open_file_system(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a `Folder.uri` to an Arrow file system and path for Python workers, which cannot use the Hadoop API."""
    scheme, _, location = uri.partition(":")
    return arrow_fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, safe='/:@')}"
    )


class Folder:
    """A path on a Hadoop file system. Paths without a scheme resolve to the cluster's default file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        unqualified_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = unqualified_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(unqualified_path)
        self.uri: str = self._path.toString()

    def _child(self, name: str):
        return self._path.suffix(f"/{name}")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.uri}/{name}")

    def make(self) -> None:
        if not self._fs.mkdirs(self._path):
            raise OSError(f"cannot create the folder {self.uri}")

    def size(self) -> int:
        """Return the total size in bytes of this path and everything under it."""
        return self._fs.getContentSummary(self._path).getLength()

    def draft(self) -> StagingFolder:
        """Return a new, hidden staging subfolder."""
        return StagingFolder(self)

    def make_temporary_child(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        child = self._child(name)
        self._fs.mkdirs(child)
        self._fs.deleteOnExit(child)
        return f"{self.uri}/{name}"

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob. As in Spark, names starting with `_` or `.` are ignored."""
        entry_names = (
            status.getPath().getName()
            for status in self._fs.globStatus(self._child(pattern)) or []
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def move(self, name: str, destination: Folder, new_name: str) -> None:
        """Move an entry into `destination` by renaming it; fail if the target already exists."""
        if destination.has(new_name) or not self._fs.rename(
            self._child(name), destination._child(new_name)
        ):
            raise OSError(
                f"cannot move {self.uri}/{name} to {destination.uri}/{new_name}"
            )

    def publish(
        self, df: DataFrame, name: str, *, inside: str = "", keep_empty: bool = True
    ) -> bool:
        """Atomically write `df` as Parquet to the new subfolder `name` (or to `name/inside`).

        Files are written to a hidden staging folder and committed with a rename. Returns False and discards the
        staged files if `df` is empty and `keep_empty` is False.
        """
        with self.draft() as staging:
            staging_path = f"{staging.uri}/{name}/{inside}"
            df.write.parquet(staging_path)
            if (
                not keep_empty
                and self.spark.read.schema(df.schema).parquet(staging_path).isEmpty()
            ):
                return False
            staging.move(name, self, name)
        logger.info("committed %s/%s", self.uri, name)
        return True


class StagingFolder(Folder):
    """A uniquely named subfolder, deleted on exit from a `with` block. Only staging folders support deletion."""

    def __init__(self, parent: Folder):
        super().__init__(parent.spark, f"{parent.uri}/_draft-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def __enter__(self) -> StagingFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()
