"""Subcommands that populate and maintain the image store. Images are written to `images` under `--output`."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from wallglean.cli.options import (
    GROUPS_OPTION,
    HOST_OPTIONS,
    OUTPUT_OPTION,
    SCHEDULE_OPTIONS,
    SIZE_POLICY_OPTION,
    STORE_OPTION,
    Command,
    get_checkpoint_path,
    build_hosts,
    option,
    required_option,
    build_schedule,
)
from wallglean.functions.photos import SIZE_POLICIES
from wallglean.jobs.dataset import Dataset, build_dataset
from wallglean.jobs.decode import queue_missed_photos
from wallglean.jobs.fetch import fetch_images, merge_layouts, resume_fetch
from wallglean.jobs.image_collection import ImageCollection
from wallglean.operators import images as image_files
from wallglean.schemas import MANIFEST_SCHEMA
from wallglean.sources.image_store import ImageStore
from wallglean.sources.inputs import read_input
from wallglean.sources.manifest_folder import ManifestFolder
from wallglean.sources.store import Store
from wallglean.sources.tables import Table
from wallglean.streaming.images import stream_images

MANIFEST_OPTION = required_option("--manifest", "the download manifest")
IMAGES_OPTION = required_option("--images", "an image store")


def fetch(spark: SparkSession, arguments: Namespace) -> None:
    """Download a manifest's images into one folder per label, and record a status for each."""
    root = arguments.output
    manifest_df = read_input(spark, arguments.manifest, "manifest_rows")
    image_store = ImageStore(spark, f"{root}/images")
    status_table = Table(spark, f"{root}/statuses")
    fetch_images(
        manifest_df, build_hosts(spark, arguments, root), image_store, status_table
    ).groupBy("status").count().show()


def repair(spark: SparkSession, arguments: Namespace) -> None:
    """Download the images in a manifest that are missing or corrupt in the store."""
    root = arguments.output
    manifest_df = read_input(spark, arguments.manifest, "manifest_rows")
    image_store = ImageStore(spark, f"{root}/images")
    retry_table = Table(spark, f"{root}/retries", MANIFEST_SCHEMA)
    result_df = resume_fetch(
        manifest_df,
        image_store.files_of(manifest_df),
        build_hosts(spark, arguments, root),
        image_store,
        retry_table,
    )
    result_df.groupBy("action").count().show()


def download(spark: SparkSession, arguments: Namespace) -> None:
    """Watch a manifest folder and download the images listed in each new file."""
    root = arguments.output
    manifest_df = ManifestFolder(spark, arguments.manifest).watch(
        arguments.files_per_batch, arguments.archive_to
    )
    fetcher = build_hosts(spark, arguments, root)
    collection = ImageCollection(spark, root)
    stream_images(
        manifest_df,
        fetcher,
        collection,
        get_checkpoint_path(arguments),
        build_schedule(arguments),
    )


def dataset(spark: SparkSession, arguments: Namespace) -> None:
    """Run the full pipeline, from archived wall pages to labelled images."""
    build_dataset(
        Dataset(spark, arguments.output),
        read_input(spark, arguments.pages, "wall_pages"),
        read_input(spark, arguments.groups, "wall_groups"),
        build_hosts(spark, arguments, arguments.output),
        SIZE_POLICIES[arguments.size_policy],
    )


def reconcile(spark: SparkSession, arguments: Namespace) -> None:
    """Queue the stored posts' photos that are missing from the manifest, and count the other discrepancies."""
    manifest_folder = ManifestFolder(spark, arguments.manifest)
    posts_df = Store(spark, arguments.store).posts.read()
    queue_missed_photos(posts_df, manifest_folder.read(), manifest_folder).groupBy(
        "problem"
    ).count().show()


def audit(spark: SparkSession, arguments: Namespace) -> None:
    """Validate the name and content of every stored file and write the results."""
    files_df = ImageStore(spark, arguments.images).read()
    manifest_df = read_input(spark, arguments.manifest, "manifest_rows")
    audit_df = Table(spark, arguments.output).replace(
        image_files.audit_files(files_df, manifest_df)
    )
    audit_df.groupBy("layout", "verdict", "queued").count().show()


def merge_images(spark: SparkSession, arguments: Namespace) -> None:
    """Copy files from the single-mode and downloader layouts into a new store with one folder per label."""
    root = arguments.output
    files_df = ImageStore(spark, arguments.images).read()
    merge_layouts(
        files_df,
        ImageStore(spark, f"{root}/images"),
        Table(spark, f"{root}/left_behind"),
    )


def catalogue(spark: SparkSession, arguments: Namespace) -> None:
    """Write the dataset as one table of images, labels and source posts."""
    manifest_df = read_input(spark, arguments.manifest, "manifest_rows")
    files_df = ImageStore(spark, arguments.images).files_of(manifest_df)
    posts_df = Store(spark, arguments.store).posts.read()
    Table(spark, arguments.output).replace(
        image_files.catalogue(files_df, manifest_df, posts_df)
    )


COMMANDS = [
    Command(fetch, [MANIFEST_OPTION, OUTPUT_OPTION, *HOST_OPTIONS]),
    Command(repair, [MANIFEST_OPTION, OUTPUT_OPTION, *HOST_OPTIONS]),
    Command(
        download,
        [
            MANIFEST_OPTION,
            OUTPUT_OPTION,
            option("--archive-to", "move consumed files here"),
            *HOST_OPTIONS,
            *SCHEDULE_OPTIONS,
        ],
    ),
    Command(
        dataset,
        [
            required_option("--pages", "archive of wall pages"),
            GROUPS_OPTION,
            OUTPUT_OPTION,
            SIZE_POLICY_OPTION,
            *HOST_OPTIONS,
        ],
    ),
    Command(reconcile, [STORE_OPTION, MANIFEST_OPTION]),
    Command(audit, [IMAGES_OPTION, MANIFEST_OPTION, OUTPUT_OPTION]),
    Command(merge_images, [IMAGES_OPTION, OUTPUT_OPTION]),
    Command(catalogue, [IMAGES_OPTION, MANIFEST_OPTION, STORE_OPTION, OUTPUT_OPTION]),
]
