"""Streaming downloader that reads manifest files and writes image files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wallglean.jobs.image_collection import ImageCollection
from wallglean.sources.hosts import Hosts
from wallglean.streaming.runner import Schedule, run_stream


def stream_images(
    manifest_df: DataFrame,
    fetcher: Hosts,
    collection: ImageCollection,
    checkpoint: str,
    schedule: Schedule = Schedule(),
) -> None:
    """Download the images in a manifest stream, such as `ManifestFolder.watch`, into `collection`.

    The checkpoint tracks processed files, so they do not need to be locked or deleted. This stream runs
    independently of the decoder, so slow hosts never block change log processing.
    """
    collection.images.check_writable()
    run_stream(
        manifest_df,
        lambda batch_df, batch_name: collection.add(batch_df, fetcher, batch_name),
        "images",
        checkpoint,
        schedule,
    )
