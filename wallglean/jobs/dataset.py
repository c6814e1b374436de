"""End-to-end pipeline: wall pages to posts, posts to change events and manifest, manifest to images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wallglean.functions.photos import SizePolicy, nearest_size
from wallglean.jobs.decode import ManifestOutput
from wallglean.jobs.image_collection import ImageCollection
from wallglean.jobs.ingest import ingest_archive
from wallglean.jobs.publish import publish_posts
from wallglean.operators.manifest import validate_inserts
from wallglean.schemas import CHANGE_RECORDS_SCHEMA
from wallglean.scratch import staged
from wallglean.sources.hosts import Hosts
from wallglean.sources.inputs import repartition_change_log
from wallglean.sources.store import Store
from wallglean.sources.tables import Table


class Dataset:
    """The output of every stage, under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = Store(spark, f"{root}/store")
        self.log = Table(spark, f"{root}/change_log", CHANGE_RECORDS_SCHEMA)
        self.decoded = ManifestOutput(spark, f"{root}/manifest")
        self.collection = ImageCollection(spark, root)


def build_dataset(
    dataset: Dataset,
    pages: DataFrame,
    groups: DataFrame,
    fetcher: Hosts,
    size_policy: SizePolicy = nearest_size,
) -> DataFrame:
    """Process pages that have not been loaded yet into labelled images, and return all stored images.

    Each stage processes only committed upstream data that it has not already handled, so the job is safe to rerun
    after a failure in any stage, or after pages are added to the archive.
    """
    dataset.collection.images.check_writable()
    ingest_archive(dataset.store, pages, groups, size_policy)
    publish_posts(dataset.store.posts.read(), dataset.log)
    for batch in dataset.log.batches():
        if not dataset.collection.has_batch(batch):
            with staged(
                validate_inserts(repartition_change_log(dataset.log.read([batch])))
            ) as validated:
                dataset.collection.add(
                    dataset.decoded.write(validated, batch), fetcher, batch
                )
    return dataset.collection.stored_images()
