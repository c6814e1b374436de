"""Transformations for numbering, merging, compacting and repairing rows in the posts table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    lit,
    max_by,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from wallglean.functions.photos import (
    is_photo_list_missing,
    parse_photo_list,
    photo_list_text,
    filter_valid_photos,
    with_paths,
)
from wallglean.functions.values import join_with_spaces, zero_if_null
from wallglean.operators.keyed import with_column_no_pushdown, latest, join_lookup
from wallglean.operators.normalise import flatten_scalars
from wallglean.schemas import POST_KEY

# Columns that can change after a post is published.
REFRESHED_COLUMNS = ("text", "likes_count", "views_count", "reposts_count")


def latest_posts(stored: DataFrame, *columns: str) -> DataFrame:
    """Return the key, `id_increment` and `columns` from the latest row of each post with a non-null id."""
    posts = stored.filter(col("id").isNotNull()).select(
        *POST_KEY, "id_increment", *columns
    )
    return latest(posts, POST_KEY, ["id_increment"])


def get_stored_labels(stored: DataFrame) -> DataFrame:
    """Return the most recently stored non-null label (`target`) for each `domain`."""
    return stored.groupBy("domain").agg(
        max_by("target", when(col("target").isNotNull(), col("id_increment"))).alias(
            "target"
        )
    )


def count_post_copies(stored: DataFrame) -> DataFrame:
    """Return the latest `id_increment`, `n_copies` and `first_id_increment` for each post.

    Each row with a null id counts as a separate post.
    """
    surrogate_key = when(col("id").isNull(), col("id_increment"))
    return (
        stored.groupBy(*POST_KEY, surrogate_key.alias("unidentified"))
        .agg(
            F.max("id_increment").alias("id_increment"),
            count("*").alias("n_copies"),
            F.min("id_increment").alias("first_id_increment"),
        )
        .drop(*POST_KEY, "unidentified")
    )


def relabel(stored: DataFrame, labels: DataFrame) -> DataFrame:
    """Apply each domain's current label, keeping the previous one in `old_target`. Unlabelled domains are unchanged."""
    joined = join_lookup(
        stored.withColumnRenamed("target", "old_target"), labels, ["domain"], "left"
    )
    return joined.withColumn("target", coalesce("target", "old_target"))


def refresh_posts(stored: DataFrame, wall_posts: DataFrame) -> DataFrame:
    """Update text and counters from `wall_posts` and add `action`: 'updated', 'unchanged' or 'kept' (no match)."""
    current = flatten_scalars(wall_posts).select(
        *POST_KEY, struct(*REFRESHED_COLUMNS).alias("current")
    )
    is_on_wall = col("current").isNotNull()
    is_unchanged = col("current") == struct(*REFRESHED_COLUMNS)
    action = (
        when(~is_on_wall, "kept").when(is_unchanged, "unchanged").otherwise("updated")
    )
    updates = {
        name: when(is_on_wall, col("current")[name]).otherwise(col(name))
        for name in REFRESHED_COLUMNS
    }
    return (
        join_lookup(stored, current, POST_KEY, "left")
        .withColumns({"action": action, **updates})
        .drop("current")
    )


def _with_photo_list(stored: DataFrame) -> DataFrame:
    return with_column_no_pushdown(
        stored, "photos", parse_photo_list(col("attachments"))
    )


def _photo_list_status(success_status: Column) -> Column:
    return (
        when(is_photo_list_missing(col("attachments")), "absent")
        .when(col("photos").isNull(), "unreadable")
        .otherwise(success_status)
    )


def decode_attachments(stored: DataFrame) -> DataFrame:
    """Explode each post's photo list. A post without photos produces one row with `att_index` -1."""
    state = _photo_list_status(when(size("photos") == 0, "empty").otherwise("ok"))
    return (
        _with_photo_list(stored)
        .withColumn("state", state)
        .select(
            "id_increment",
            "state",
            posexplode_outer("photos").alias("att_index", "photo"),
        )
        .select(
            "id_increment",
            coalesce("att_index", lit(-1)).alias("att_index"),
            "state",
            "photo.*",
        )
    )


def migrate_attachments(stored: DataFrame) -> DataFrame:
    """Rewrite every parseable photo list as strict JSON and add audit columns describing the changes.

    Older runs stored placeholders, photo ids in the date field, and paths to files that never existed. This drops
    the placeholders, sets those dates to null and rebuilds the paths. Unparseable text is left unchanged.
    """

    def has_id_as_date(photo: Column) -> Column:
        return photo["date"] == photo["id"]

    def count_photos(photos: Column) -> Column:
        return zero_if_null(array_size(photos))

    valid, repaired = col("kept"), col("repaired")
    cleaned = transform(
        valid,
        lambda photo: photo.withField(
            "date", when(~has_id_as_date(photo), photo["date"])
        ),
    )
    return (
        _with_photo_list(stored)
        .withColumn("kept", filter_valid_photos(col("photos")))
        .withColumns(
            {
                "repaired": with_paths(cleaned, col("target")),
                "state": _photo_list_status(lit("rewritten")),
            }
        )
        .withColumns(
            {
                "attachments": when(valid.isNull(), col("attachments")).otherwise(
                    photo_list_text(repaired)
                ),
                "n_photos": count_photos(valid),
                "n_dropped": count_photos(col("photos")) - count_photos(valid),
                "n_dates_cleared": count_photos(F.filter(valid, has_id_as_date)),
                "paths": join_with_spaces(repaired["path"]),
            }
        )
        .drop("photos", "kept", "repaired")
    )
