"""The folder of manifest files written by the decoder and consumed by the downloader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from wallglean.folders import Folder
from wallglean.functions.topics import POSTS_TOPIC
from wallglean.schemas import MANIFEST_SCHEMA
from wallglean.sources.tables import new_batch_name

MANIFEST_FILE_GLOB = "part*.parquet"


class ManifestFolder:
    """A flat folder of `part*.parquet` files. Other files and subfolders are not part of the manifest.

    A batch is first committed under the hidden `_batches` and its files are then moved up one by one. The emptied
    batch folder stays as a receipt: writing the same batch again only moves the files that a failure left behind.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    @classmethod
    def of_topic(
        cls, spark: SparkSession, root: str, topic: str = POSTS_TOPIC
    ) -> ManifestFolder:
        """Return the manifest folder at `<root>/<table>` for a `<server>.<schema>.<table>` topic."""
        return cls(spark, f"{root}/{topic.rpartition('.')[2]}")

    def has_batch(self, batch_name: str) -> bool:
        return self.folder.has(f"_batches/{batch_name}")

    def append(self, df: DataFrame, batch_name: str) -> None:
        """Append `df`, unless it is empty or `batch_name` was already committed."""
        self.folder.make()
        if not self.has_batch(batch_name):
            (self.folder / "_batches").publish(
                df.select(MANIFEST_SCHEMA.names).to(MANIFEST_SCHEMA),
                batch_name,
                keep_empty=False,
            )
        batch_folder = self.folder / f"_batches/{batch_name}"
        for file_name in batch_folder.names(MANIFEST_FILE_GLOB):
            batch_folder.move(file_name, self.folder, file_name)

    def top_up(self, df: DataFrame) -> None:
        """Append the rows of `df` that are missing from the manifest, preserving duplicates (EXCEPT ALL)."""
        self.append(
            df.exceptAll(self.read()) if self.folder.has("_batches") else df,
            new_batch_name(),
        )

    def read(self) -> DataFrame:
        """Read the current manifest, which is empty until the first batch is written."""
        self.folder.make()
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(
            self.folder.uri, pathGlobFilter=MANIFEST_FILE_GLOB
        )

    def watch(
        self, files_per_batch: int | None = None, archive_to: str | None = None
    ) -> DataFrame:
        """Read the manifest as a stream, processing new files oldest first.

        Consumed files are moved to `archive_to` if it is set, and otherwise left in place.
        """
        self.folder.make()
        reader = self.spark.readStream.schema(MANIFEST_SCHEMA).option(
            "pathGlobFilter", MANIFEST_FILE_GLOB
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if archive_to:
            reader = reader.options(cleanSource="archive", sourceArchiveDir=archive_to)
        return reader.parquet(f"{self.folder.uri}/{MANIFEST_FILE_GLOB}")


def with_write_times(manifest_df: DataFrame) -> DataFrame:
    """Fill null `written_at` values in a manifest file scan or stream with the file's modification time."""
    return manifest_df.withColumn(
        "written_at", coalesce("written_at", "_metadata.file_modification_time")
    )
