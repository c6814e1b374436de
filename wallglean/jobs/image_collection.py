"""An image store that is loaded incrementally, one manifest batch at a time."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from wallglean.operators.downloads import (
    PRECEDENCE,
    build_download_requests,
    filter_downloadable,
    failure_status,
    is_file_available,
    select_image_files,
    with_download_outcomes,
)
from wallglean.operators.keyed import latest, join_lookup, sift, union_by_name
from wallglean.schemas import IMAGE_KEY, MANIFEST_SCHEMA, STRING, struct_of
from wallglean.scratch import staged
from wallglean.sources.hosts import Hosts, downloaded
from wallglean.sources.image_store import ImageStore, is_written
from wallglean.sources.tables import KeyedTable, Table


class ImageCollection:
    """Image files in `<root>/images`, with a ledger that records each file's source manifest row.

    The ledger makes the files independent of batch order: a row is downloaded only if it takes precedence over the
    stored file's source row. Failed and rejected rows are written to `<root>/failed_downloads`.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.images = ImageStore(spark, f"{root}/images")
        self.failures = Table(
            spark, f"{root}/failed_downloads", struct_of(MANIFEST_SCHEMA, status=STRING)
        )
        self.ledger = KeyedTable(
            Table(
                spark, f"{root}/stored_images", struct_of(MANIFEST_SCHEMA, path=STRING)
            ),
            partial(latest, keys=IMAGE_KEY, order=PRECEDENCE),
        )

    def has_batch(self, batch: str) -> bool:
        """Return whether `batch` is in the ledger. A batch that stored no files is not recorded, so it is retried."""
        return bool(self.ledger.table.committed_batches(batch))

    def add(self, manifest: DataFrame, fetcher: Hosts, batch: str) -> None:
        """Download and store the new or higher-precedence images in one manifest batch.

        Files are written before the ledger is updated, so a batch that fails in between rewrites them on retry.
        """
        if self.has_batch(batch):
            return
        with (
            staged(self._ahead_of_ledger(manifest)) as requests,
            downloaded(fetcher, filter_downloadable(requests)) as successes,
            staged(with_download_outcomes(requests, successes)) as outcomes,
            staged(self.images.write(select_image_files(outcomes, successes))) as files,
        ):
            failed = union_by_name(
                outcomes.filter(~is_file_available()), files.filter(~is_written())
            )
            self.failures.append(failed.withColumn("status", failure_status()), batch)
            self.ledger.upsert(
                files.filter(is_written()).sortWithinPartitions("id"), batch
            )

    def stored_images(self) -> DataFrame:
        """Return the ledger with each file's current `n_bytes` and `md5`."""
        return self.images.describe(self.ledger.read())

    def _ahead_of_ledger(self, manifest: DataFrame) -> DataFrame:
        """Return download requests for images that are not stored, or were stored from a lower-precedence row."""
        precedence = struct(*PRECEDENCE)
        entries = self.ledger.table.read()
        if self.ledger.table.exists():
            # Photo ids increase over time, so a range filter lets Parquet predicate pushdown skip most of the ledger.
            entries = entries.filter(
                col("id").between(*manifest.agg(F.min("id"), F.max("id")).first())
            )
        stored = (
            sift(entries, manifest, IMAGE_KEY)
            .groupBy(*IMAGE_KEY)
            .agg(F.max(precedence).alias("stored"))
        )
        return (
            join_lookup(build_download_requests(manifest), stored, IMAGE_KEY, "left")
            .filter(col("stored").isNull() | (precedence > col("stored")))
            .drop("stored")
        )
