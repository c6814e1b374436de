"""Select the download to use for each image file.

A photo is often queued by several posts, sometimes with different links. Among the links that download successfully,
the newest post's link is used. Selection uses only keys, so each image's bytes cross the network at most once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from wallglean.functions.files import MAIN_SUFFIX, byte_count, image_path, is_safe_label
from wallglean.operators.keyed import latest, join_lookup
from wallglean.schemas import IMAGE_KEY, MANIFEST_SCHEMA
from wallglean.session import get_shuffle_partitions

# Ordering columns for deduplicating an image's manifest rows; the greatest row is used for the file.
PRECEDENCE = ("id_increment", "link")

# Skewed links are salted: the response body is replicated so that each copy serves about this many files.
FILES_PER_COPY = 16
MAX_COPIES_PER_TASK = 8

# Salt only this many of the most frequent links, to bound the size of the broadcast table.
MAX_COPIED_LINKS = 50_000


def build_download_requests(manifest: DataFrame) -> DataFrame:
    """Deduplicate the manifest by image and link, keeping the newest post's row since no other could be selected."""
    return latest(
        manifest.select(MANIFEST_SCHEMA.names),
        [*IMAGE_KEY, "link"],
        ["id_increment", "domain", "timestamp"],
    )


def filter_downloadable(requests: DataFrame) -> DataFrame:
    """Return requests that have a link and a label that is safe to use as a directory name."""
    return requests.filter(is_safe_label(col("target")) & col("link").isNotNull())


def with_download_outcomes(requests: DataFrame, successes: DataFrame) -> DataFrame:
    """Add the first successful `attempt` for each request's link, if any, and the `size` of its response body."""
    first_successes = successes.groupBy("link").agg(
        F.min("attempt").alias("attempt"),
        min_by(byte_count(col("body")), "attempt").alias("size"),
    )
    return join_lookup(requests, first_successes, ["link"], "left")


def is_file_available() -> Column:
    """Check whether a row from `with_download_outcomes` has a safe label and a successful download."""
    return is_safe_label(col("target")) & col("attempt").isNotNull()


def failure_status() -> Column:
    """Return the status of an image or request with no file: 'rejected' (unsafe label) or 'failed' (no download)."""
    return when(is_safe_label(col("target")), "failed").otherwise("rejected")


def select_image_files(
    outcomes: DataFrame,
    successes: DataFrame,
    precedence: Sequence[Column | str] = PRECEDENCE,
    suffix: str = MAIN_SUFFIX,
) -> DataFrame:
    """Return the highest-precedence successful request for each image, with its file's `path` and `content`.

    Salting distributes the files evenly across tasks, even if most share one link. Stage `outcomes` first.
    """
    selected_requests = latest(
        outcomes.filter(is_file_available()), IMAGE_KEY, precedence
    )
    contents = successes.select("link", "attempt", col("body").alias("content"))
    n_partitions = get_shuffle_partitions(outcomes.sparkSession)
    skewed_links = broadcast(_find_skewed_links(outcomes, n_partitions))
    n_copies = coalesce("n_copies", lit(1))

    def repartition_with_salt(df: DataFrame, salt: Column) -> DataFrame:
        salted = (
            df.join(skewed_links, "link", "left")
            .withColumn("copy", salt)
            .drop("n_copies")
        )
        return salted.repartition(n_partitions, "link", "attempt", "copy")

    return (
        repartition_with_salt(selected_requests, pmod(xxhash64(*IMAGE_KEY), n_copies))
        .join(
            repartition_with_salt(contents, explode(sequence(lit(0), n_copies - 1))),
            ["link", "attempt", "copy"],
        )
        .withColumn("path", image_path(col("target"), col("id"), suffix))
        .drop("attempt", "size", "copy")
    )


def _find_skewed_links(outcomes: DataFrame, n_partitions: int) -> DataFrame:
    link_counts = (
        outcomes.filter(is_file_available())
        .groupBy("link")
        .count()
        .filter(col("count") > FILES_PER_COPY)
    )
    n_copies = least(
        ceil(col("count") / FILES_PER_COPY), lit(MAX_COPIES_PER_TASK * n_partitions)
    )
    return (
        link_counts.orderBy(desc("count"), "link")
        .limit(MAX_COPIED_LINKS)
        .select("link", n_copies.alias("n_copies"))
    )
