"""Flatten nested posts from the wall service into rows for the posts table. None of these transformations shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    explode,
    get,
    lit,
    posexplode,
    size,
    when,
)

from wallglean.functions.files import MAIN_SUFFIX
from wallglean.functions.photos import (
    SizePolicy,
    kept_photos,
    nearest_size,
    photo_list_text,
    with_paths,
)
from wallglean.functions.values import empty_if_null, join_with_spaces, zero_if_null
from wallglean.schemas import COUNTERS, ORIGINAL_POST_SCHEMA, STORED_PHOTO_SCHEMA

# Fields stored as strings in the posts table, defaulting to '' when missing.
TEXT_FIELDS = ("marked_as_ads", "is_favorite", "post_type", "text", "post_source")

_PHOTO_COLUMNS = ("domain", "post_id", "att_index", "photo_id")


def original_field(name: str) -> Column:
    """Return a field of a repost's original post, or null for non-reposts. Only that field is read from storage."""
    return get(col("copy_history")[name], 0)


def repost_key() -> Column:
    """Concatenate the original post's id and author id, or return ''.

    Different pairs can produce the same string, so never use it as a join key.
    """
    return empty_if_null(
        concat(
            original_field("id").cast("string"),
            original_field("from_id").cast("string"),
        )
    )


def expand_reposts(posts: DataFrame) -> DataFrame:
    """Add a second row for each repost, flagged `is_original`, containing the original post's fields.

    Non-post columns, such as the domain or label, keep the repost's values on both rows. The repost's own row gets
    `repost_post_id_from`. Older entries of `copy_history` are ignored.
    """
    is_original_flags = when(
        get("copy_history", 0).isNotNull(), lit([True, False])
    ).otherwise(lit([False]))
    return resolve_repost_fields(
        posts.withColumn("is_original", explode(is_original_flags))
    )


def resolve_repost_fields(posts: DataFrame) -> DataFrame:
    """Populate rows flagged `is_original` with the original post's fields, and set the repost key on other rows."""
    is_original = col("is_original")
    fields = {
        name: when(is_original, original_field(name)).otherwise(col(name))
        for name in ORIGINAL_POST_SCHEMA.names
        if name in posts.columns
    }
    key = when(is_original, "").otherwise(repost_key())
    return posts.withColumns({**fields, "repost_post_id_from": key}).drop(
        "copy_history"
    )


def original_first() -> Column:
    """Return a sort key that orders an original before its repost in the output of `expand_reposts`."""
    return ~col("is_original")


def flatten_scalars(posts: DataFrame) -> DataFrame:
    """Cast flags to strings and flatten counter structs to `<name>_count`, defaulting nulls to '' and 0."""
    text_columns = {
        name: empty_if_null(col(name).cast("string"))
        for name in TEXT_FIELDS
        if name in posts.columns
    }
    count_columns = {
        f"{name}_count": zero_if_null(col(name)["count"]).cast("double")
        for name in COUNTERS
    }
    return posts.withColumns({**text_columns, **count_columns}).drop(*COUNTERS)


def choose_photos(
    posts: DataFrame, size_policy: SizePolicy = nearest_size
) -> DataFrame:
    """Replace `attachments` with `photos`: the valid photo attachments, or null if the post has no attachments."""
    return posts.withColumn(
        "photos", kept_photos(col("attachments"), size_policy)
    ).drop("attachments")


def with_photo_text(posts: DataFrame, suffix: str = MAIN_SUFFIX) -> DataFrame:
    """Serialise `photos` into an `attachments` column, including each photo's path under the post's `target`."""
    return posts.withColumn(
        "attachments", photo_list_text(with_paths(col("photos"), col("target"), suffix))
    )


def flatten_posts(
    posts: DataFrame, size_policy: SizePolicy = nearest_size
) -> DataFrame:
    """Flatten nested posts and their originals into rows with `photos`, ready for `with_photo_text`."""
    return choose_photos(flatten_scalars(expand_reposts(posts)), size_policy)


def _explode_photo_attachments(posts: DataFrame) -> DataFrame:
    attachments = posts.select(
        "domain",
        col("id").alias("post_id"),
        posexplode("attachments").alias("att_index", "attachment"),
    )
    photos = attachments.filter(col("attachment.type") == "photo")
    return photos.withColumns(
        {"photo_id": col("attachment.photo.id"), "sizes": col("attachment.photo.sizes")}
    )


def select_photo_sizes(posts: DataFrame, size_policy: SizePolicy) -> DataFrame:
    """Return one row per photo attachment, with the `edge` and `link` selected by `size_policy`."""
    selected_sizes = _explode_photo_attachments(posts).withColumn(
        "pick", size_policy(col("sizes"))
    )
    return selected_sizes.select(*_PHOTO_COLUMNS, "pick.edge", "pick.link")


def compare_size_policies(
    posts: DataFrame, old_policy: SizePolicy, new_policy: SizePolicy
) -> DataFrame:
    """Return photo attachments for which the two policies select different links, with each policy's edge and link."""
    policies = {"old": old_policy, "new": new_policy}
    comparison_columns = (
        col(version)[name].alias(f"{version}_{name}")
        for version in policies
        for name in ("edge", "link")
    )
    return (
        _explode_photo_attachments(posts)
        .withColumns(
            {version: policy(col("sizes")) for version, policy in policies.items()}
        )
        .select(*_PHOTO_COLUMNS, *comparison_columns)
        .filter(~col("old_link").eqNullSafe(col("new_link")))
    )


def build_photo_lists(
    posts: DataFrame, size_policy: SizePolicy = nearest_size
) -> DataFrame:
    """Return each labelled post's serialised attachments, plus one space-separated column per photo field."""
    photos = col("photos")
    posts_with_photos = choose_photos(posts, size_policy).withColumn(
        "photos", with_paths(photos, col("target"))
    )
    field_aliases = dict(
        zip(STORED_PHOTO_SCHEMA.names, ["photo_ids", "dates", "links", "paths"])
    )
    return posts_with_photos.select(
        "domain",
        "id",
        when(photos.isNull(), "absent")
        .when(size(photos) == 0, "empty")
        .otherwise("photos")
        .alias("state"),
        zero_if_null(array_size(photos)).alias("n_photos"),
        *(
            join_with_spaces(photos[field]).alias(name)
            for field, name in field_aliases.items()
        ),
        photo_list_text(photos).alias("attachments"),
    )
