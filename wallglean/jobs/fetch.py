"""Batch jobs that populate an image store. They never modify the manifest, and reruns produce the same files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, md5, when

from wallglean.functions.files import (
    SINGLE_MODE_SUFFIX,
    image_path,
    is_safe_label,
    is_sound,
)
from wallglean.operators.downloads import (
    build_download_requests,
    filter_downloadable,
    failure_status,
    is_file_available,
    select_image_files,
    with_download_outcomes,
)
from wallglean.operators.images import (
    inspect_files,
    get_latest_valid_files,
    with_main_path,
)
from wallglean.operators.keyed import join_lookup
from wallglean.schemas import IMAGE_KEY, MANIFEST_SCHEMA
from wallglean.scratch import stage
from wallglean.session import get_shuffle_partitions
from wallglean.sources.hosts import Hosts, downloaded
from wallglean.sources.image_store import ImageStore, is_written
from wallglean.sources.tables import Table


@dataclass(frozen=True)
class SingleMode:
    """The fetcher and image store used to download photos into `<label>` folders while their posts are loaded."""

    hosts: Hosts
    images: ImageStore

    def download(self, photos: DataFrame, order: Sequence[Column | str]) -> DataFrame:
        """Download `photos` and write the last by `order` for each file. Add `path` and `n_bytes` on success."""
        with downloaded(self.hosts, photos) as successes:
            outcomes = stage(with_download_outcomes(photos, successes))
            write_results = self.images.write(
                select_image_files(
                    outcomes, successes, [*order, "link"], SINGLE_MODE_SUFFIX
                )
            )
            rejected_labels = stage(
                write_results.filter(~is_written())
                .select("target", lit(True).alias("is_refused"))
                .distinct()
            )
        has_file = is_file_available() & col("is_refused").isNull()
        file_columns = {
            "path": image_path(col("target"), col("id"), SINGLE_MODE_SUFFIX),
            "n_bytes": col("size"),
        }
        flagged = join_lookup(outcomes, rejected_labels, ["target"], "left")
        return flagged.withColumns(
            {name: when(has_file, value) for name, value in file_columns.items()}
        ).drop("is_refused")


def _download_and_write(
    requests: DataFrame, fetcher: Hosts, images: ImageStore, sound_only: bool = False
) -> DataFrame:
    images.check_writable()
    with downloaded(fetcher, filter_downloadable(requests), sound_only) as successes:
        files = select_image_files(
            stage(with_download_outcomes(requests, successes)), successes
        )
        return stage(images.write(files).filter(is_written()))


def fetch_images(
    manifest: DataFrame, fetcher: Hosts, images: ImageStore, statuses: Table
) -> DataFrame:
    """Download the images in a manifest, then commit and return a status for each: 'stored', 'failed' or 'rejected'.

    An image is rejected if its label could cause path traversal. It fails if none of its links can be downloaded, or
    if the file system rejects its label. Stored images include the `id_increment`, `domain` and `link` of the source
    row, and the `path`, `n_bytes` and `md5` of the file.
    """
    written = _download_and_write(build_download_requests(manifest), fetcher, images)
    status = when(col("path").isNull(), failure_status()).otherwise("stored")
    requested_images = manifest.select(*IMAGE_KEY).distinct()
    return statuses.replace(
        join_lookup(requested_images, written, IMAGE_KEY, "left").withColumn(
            "status", status
        )
    )


def resume_fetch(
    manifest: DataFrame,
    stored_files: DataFrame,
    fetcher: Hosts,
    images: ImageStore,
    retries: Table,
) -> DataFrame:
    """Download only the images that are missing or corrupt in `stored_files`, accepting only complete JPEG files.

    Returns each image's `action` ('skipped', 'fetched', 'repaired' or 'failed') and the `md5` of its valid file.
    The failed images' manifest rows, one per link, are committed as the next version of `retries`.
    """
    valid_md5 = when(is_sound(col("content")), md5("content"))
    existing_files = stored_files.select(
        "path", lit(True).alias("existed"), valid_md5.alias("old_md5")
    )
    requested_images = with_main_path(
        manifest.filter(is_safe_label(col("target"))).select(*IMAGE_KEY).distinct()
    )
    initial_state = stage(requested_images.join(existing_files, "path", "left"))

    keys_to_fetch = initial_state.filter(col("old_md5").isNull()).select(*IMAGE_KEY)
    requests = stage(
        join_lookup(build_download_requests(manifest), keys_to_fetch, IMAGE_KEY)
    )
    written = _download_and_write(requests, fetcher, images, sound_only=True)
    action = (
        when(col("old_md5").isNotNull(), "skipped")
        .when(col("md5").isNull(), "failed")
        .when(col("existed"), "repaired")
        .otherwise("fetched")
    )
    outcomes = stage(
        initial_state.join(written.select("path", "md5"), "path", "left").select(
            *IMAGE_KEY,
            "path",
            action.alias("action"),
            coalesce("old_md5", "md5").alias("md5"),
        )
    )
    failed = outcomes.filter(col("action") == "failed").select(*IMAGE_KEY)
    retries.replace(
        join_lookup(requests, failed, IMAGE_KEY).select(MANIFEST_SCHEMA.names)
    )
    return outcomes


def merge_layouts(
    stored_files: DataFrame, images: ImageStore, skipped_files: Table
) -> DataFrame:
    """Copy the latest valid file for each image, from either layout, into one folder per label in `images`.

    Returns the copied images. All other files are recorded in `skipped_files` with a reason.
    """
    images.check_writable()
    inspected = stage(inspect_files(stored_files))
    latest_files = get_latest_valid_files(inspected)
    contents = stored_files.select(col("path").alias("source_path"), "content")
    repartitioned = contents.repartition(
        get_shuffle_partitions(images.spark), "source_path"
    )
    write_results = stage(
        images.write(with_main_path(latest_files.join(repartitioned, "source_path")))
    )
    reason = (
        when(col("layout") == "stray", "stray")
        .when(col("verdict") != "sound", col("verdict"))
        .when(~is_safe_label(col("target")), "unsafe_label")
        .when(col("n_sources").isNotNull(), "refused_label")
        .otherwise("superseded")
    )
    outcomes = write_results.select(
        col("source_path").alias("path"), "n_sources", "md5"
    )
    not_copied = inspected.join(outcomes, "path", "left").filter(~is_written())
    skipped_files.replace(not_copied.select("path", reason.alias("reason")))
    return write_results.filter(is_written())
