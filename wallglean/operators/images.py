"""Validate the paths and contents of stored image files and audit them against the manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, md5

from wallglean.functions.files import (
    byte_count,
    content_verdict,
    image_path,
    parse_image_path,
    is_safe_label,
    is_sound,
)
from wallglean.functions.values import alias_columns
from wallglean.operators.keyed import latest, join_lookup
from wallglean.schemas import IMAGE_KEY


def filter_valid_jpegs(files: DataFrame) -> DataFrame:
    """Return the files that contain a complete JPEG, adding `n_bytes` and `md5`."""
    content = col("content")
    return files.filter(is_sound(content)).withColumns(
        {"n_bytes": byte_count(content), "md5": md5(content)}
    )


def with_main_path(images: DataFrame) -> DataFrame:
    """Add the `path` at which the downloader stores each (`target`, `id`)."""
    return images.withColumn("path", image_path(col("target"), col("id")))


def inspect_files(files: DataFrame) -> DataFrame:
    """Parse `layout`, `target` and `id` from each path; replace `content` with its validation `verdict` and `n_bytes`."""
    content = col("content")
    content_metadata = {
        "verdict": content_verdict(content),
        "n_bytes": byte_count(content),
    }
    return files.withColumns(
        {**parse_image_path(col("path")), **content_metadata}
    ).drop("content")


def audit_files(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Run `inspect_files` and add a `queued` flag indicating whether each file's image is in the manifest."""
    queued = (
        manifest.select(*IMAGE_KEY).dropna().distinct().withColumn("queued", lit(True))
    )
    inspected = inspect_files(files).drop("modified_at")
    return join_lookup(inspected, queued, IMAGE_KEY, "left").withColumn(
        "queued", col("queued").isNotNull()
    )


def get_latest_valid_files(inspected: DataFrame) -> DataFrame:
    """Return the `source_path` of each image's latest valid file in either layout, and its valid file count."""
    valid_files = inspected.filter(
        (col("verdict") == "sound") & is_safe_label(col("target"))
    )
    candidates = valid_files.select(
        *IMAGE_KEY, "modified_at", col("path").alias("source_path")
    )
    return latest(
        candidates, IMAGE_KEY, ["modified_at", "source_path"], n_sources=count("*")
    ).drop("modified_at")


def catalogue(files: DataFrame, manifest: DataFrame, posts: DataFrame) -> DataFrame:
    """Return each valid, queued image with its `content`, its label and the newest post that queued it."""
    queued = (
        manifest.filter(col("target").isNotNull())
        .groupBy(*IMAGE_KEY)
        .agg(
            count_distinct("id_increment").alias("n_posts"),
            count_distinct("domain").alias("n_domains"),
            F.max("id_increment").alias("id_increment"),
        )
    )
    source_posts = posts.select(
        "id_increment",
        *alias_columns(post_id=col("id"), post_date=col("date")),
        "text",
        "likes_count",
    )
    # Join the files last so that their bytes are shuffled only once.
    image_metadata = with_main_path(
        join_lookup(queued, source_posts, ["id_increment"], "left")
    )
    return (
        filter_valid_jpegs(files)
        .join(image_metadata, "path")
        .select(
            "path",
            *IMAGE_KEY,
            "n_bytes",
            "md5",
            "n_posts",
            "n_domains",
            *source_posts.columns,
            "content",
        )
    )
