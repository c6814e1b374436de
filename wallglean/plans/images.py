"""Queries over the manifest and the image store. Downloads are replayed from the table of recorded responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wallglean.jobs import dataset, decode, fetch, ingest
from wallglean.operators import images, manifest
from wallglean.schemas import IMAGE_KEY, MANIFEST_SCHEMA
from wallglean.scratch import scratch_path
from wallglean.sources.hosts import RecordedHosts
from wallglean.sources.image_store import ImageStore
from wallglean.sources.inputs import load
from wallglean.sources.manifest_folder import ManifestFolder
from wallglean.sources.store import Store
from wallglean.sources.tables import Table


def _load_recorded_hosts(spark: SparkSession, data_dir: str) -> RecordedHosts:
    return RecordedHosts(load(spark, data_dir, "image_responses"))


def _create_image_store(spark: SparkSession) -> ImageStore:
    return ImageStore(spark, scratch_path(spark, "images"))


def distinct_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the manifest to one download per label and photo."""
    return manifest.distinct_images(load(spark, data_dir, "manifest_rows"))


def manifest_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated manifest to a new directory and read it back."""
    compacted_table = Table(
        spark, scratch_path(spark, "manifest"), manifest.COMPACT_MANIFEST_SCHEMA
    )
    return compacted_table.replace(
        manifest.compact_manifest(load(spark, data_dir, "manifest_rows"))
    )


def manifest_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between the manifest and the posts table, and write missing photos to a backfill manifest."""
    backfill_manifest = ManifestFolder(spark, scratch_path(spark, "manifest"))
    return decode.queue_missed_photos(
        load(spark, data_dir, "posts"),
        load(spark, data_dir, "manifest_rows"),
        backfill_manifest,
    )


def image_fetch_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download the manifest's images into one directory per label and return each image's status."""
    statuses_df = fetch.fetch_images(
        load(spark, data_dir, "manifest_rows"),
        _load_recorded_hosts(spark, data_dir),
        _create_image_store(spark),
        Table(spark, scratch_path(spark, "statuses")),
    )
    return statuses_df.select(*IMAGE_KEY, "status", "link", "path", "n_bytes", "md5")


def image_fetch_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download images whose files are missing or corrupt and return the action taken for each image."""
    return fetch.resume_fetch(
        load(spark, data_dir, "manifest_rows"),
        load(spark, data_dir, "image_files"),
        _load_recorded_hosts(spark, data_dir),
        _create_image_store(spark),
        Table(spark, scratch_path(spark, "retries"), MANIFEST_SCHEMA),
    )


def image_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each stored file's name and content, and check whether it appears in the manifest."""
    return images.audit_files(
        load(spark, data_dir, "image_files"), load(spark, data_dir, "manifest_rows")
    )


def image_store_merge_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the single-mode and downloader file layouts into a new store with one directory per label."""
    skipped_table = Table(spark, scratch_path(spark, "left-behind"))
    copied_df = fetch.merge_layouts(
        load(spark, data_dir, "image_files"), _create_image_store(spark), skipped_table
    )
    return copied_df.select(*IMAGE_KEY, "path", "source_path", "n_sources", "md5")


def image_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a catalogue of images, labels and source posts, and return it without the binary content."""
    catalogue_df = images.catalogue(
        *(
            load(spark, data_dir, name)
            for name in ("image_files", "manifest_rows", "posts")
        )
    )
    return (
        Table(spark, scratch_path(spark, "catalogue"))
        .replace(catalogue_df)
        .drop("content")
    )


def wall_ingest_single_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest archived pages and download their photos in one job, returning each photo's download result."""
    return ingest.ingest_with_images(
        Store(spark, scratch_path(spark, "store")),
        load(spark, data_dir, "wall_pages"),
        load(spark, data_dir, "wall_groups"),
        _load_recorded_hosts(spark, data_dir),
        _create_image_store(spark),
    )


def wall_to_image_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from archived pages to a labelled image dataset and return the stored images."""
    stored_images_df = dataset.build_dataset(
        dataset.Dataset(spark, scratch_path(spark, "dataset")),
        load(spark, data_dir, "wall_pages"),
        load(spark, data_dir, "wall_groups"),
        _load_recorded_hosts(spark, data_dir),
    )
    return stored_images_df.select(*IMAGE_KEY, "domain", "link", "path", "md5")
