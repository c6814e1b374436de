"""The download manifest: one labelled row per photo of a post."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    posexplode_outer,
    size,
    struct,
    when,
)

from wallglean.functions.files import SINGLE_MODE_SUFFIX, image_path, is_safe_label
from wallglean.functions.photos import (
    is_photo_list_missing,
    is_real_photo,
    parse_photo_list,
)
from wallglean.functions.topics import POSTS_TOPIC
from wallglean.operators.changes import (
    validate_changes,
    get_latest_live_rows,
    filter_valid_changes,
)
from wallglean.operators.decoding import decode_columns
from wallglean.operators.events import (
    CREATE,
    ENVELOPE_FIELDS_SCHEMA,
    get_after_fields,
    drop_tombstones,
    envelope_rejection_reason,
    filter_by_topic,
    keep_raw_columns_if,
    with_envelope,
)
from wallglean.operators.keyed import with_column_no_pushdown
from wallglean.schemas import (
    EMPTY_STRUCT,
    CHANGE_RECORDS_SCHEMA,
    IMAGE_KEY,
    LONG,
    MANIFEST_SCHEMA,
    POSTS_SCHEMA,
    STRING,
    TIMESTAMP,
    pick,
    struct_of,
)

# The post columns needed to build manifest rows.
_POST_METADATA_SCHEMA = pick(POSTS_SCHEMA, "id_increment", "target", "domain", "date")
QUEUED_POST_SCHEMA = struct_of(_POST_METADATA_SCHEMA, attachments=STRING)

COMPACT_MANIFEST_SCHEMA = struct_of(
    MANIFEST_SCHEMA,
    n_copies=LONG,
    n_writes=LONG,
    first_batch_id=LONG,
    first_written_at=TIMESTAMP,
)


def _explode_photos(posts: DataFrame) -> DataFrame:
    """Explode each post's parsed `photos` array into manifest rows with `att_index`."""
    post_columns = ["id_increment", "target", "domain", col("date").alias("timestamp")]
    return (
        posts.select(
            *post_columns, posexplode_outer("photos").alias("att_index", "photo")
        )
        .filter(is_real_photo(col("photo")))
        .select(
            "id_increment",
            "att_index",
            "target",
            "domain",
            "timestamp",
            "photo.id",
            "photo.link",
        )
    )


def build_manifest_from_posts(posts: DataFrame) -> DataFrame:
    """Build manifest rows, with `att_index`, from stored posts."""
    return _explode_photos(
        posts.withColumn("photos", parse_photo_list(col("attachments")))
    )


def validate_inserts(
    records: DataFrame, topic: str = POSTS_TOPIC, operations: Sequence[str] = (CREATE,)
) -> DataFrame:
    """Parse and validate change records for the manifest in a single pass; `records` may be a stream.

    Events matching `operations` are projected to `photos` and `post`, which is decoded using the event's embedded
    schema. Invalid records from `topic` are also returned, with their raw columns and a rejection `reason`.
    """
    raw_post_schema = struct_of(**dict.fromkeys(QUEUED_POST_SCHEMA.names, STRING))
    payload_type = struct_of(before=EMPTY_STRUCT, after=raw_post_schema, op=STRING)
    parsed = with_envelope(
        drop_tombstones(filter_by_topic(records, topic)),
        payload_type,
        struct_of(fields=ENVELOPE_FIELDS_SCHEMA),
    )
    post_columns = decode_columns(
        col("envelope.payload.after"), col("declared"), _POST_METADATA_SCHEMA
    )
    matches_operation = col("envelope.payload.op").isin(*operations)
    attachments_text = when(
        matches_operation, col("envelope.payload.after.attachments")
    )
    attachments_error = when(
        ~is_photo_list_missing(attachments_text) & col("photos").isNull(),
        "bad_attachments",
    )
    is_rejected = col("reason").isNotNull()
    return (
        with_column_no_pushdown(parsed, "photos", parse_photo_list(attachments_text))
        .withColumn("reason", coalesce(envelope_rejection_reason(), attachments_error))
        .filter(is_rejected | (size("photos") > 0))
        .withColumns(
            {
                **keep_raw_columns_if(is_rejected),
                "declared": get_after_fields(col("envelope.schema.fields")),
            }
        )
        .select(
            *CHANGE_RECORDS_SCHEMA.names,
            "reason",
            struct(*post_columns).alias("post"),
            "photos",
        )
    )


def build_manifest_from_inserts(validated: DataFrame) -> DataFrame:
    """Build the manifest from the valid rows returned by `validate_inserts`."""
    return _explode_photos(
        validated.filter(col("reason").isNull()).select("post.*", "photos")
    ).select(MANIFEST_SCHEMA.names)


def build_current_manifest(records: DataFrame, topic: str = POSTS_TOPIC) -> DataFrame:
    """Build the manifest from each post's current state, after all snapshot reads, updates and deletes in the log."""
    return build_manifest_from_posts(
        get_latest_live_rows(
            filter_valid_changes(validate_changes(records, QUEUED_POST_SCHEMA, topic))
        )
    )


def distinct_images(manifest: DataFrame) -> DataFrame:
    """Return one row per label and photo, with the newest post's link and the file path for each layout."""
    link_stats = manifest.groupBy(*IMAGE_KEY, "link").agg(
        F.max("id_increment").alias("id_increment"), count("*").alias("n_rows")
    )
    images = link_stats.groupBy(*IMAGE_KEY).agg(
        F.max(struct("id_increment", "link")).alias("newest"),
        F.sum("n_rows").alias("n_rows"),
        count("link").alias("n_links"),
    )
    safe_label = when(is_safe_label(col("target")), col("target"))
    return images.select(
        *IMAGE_KEY,
        "newest.*",
        "n_rows",
        "n_links",
        image_path(safe_label, col("id")).alias("path"),
        image_path(safe_label, col("id"), SINGLE_MODE_SUFFIX).alias("single_mode_path"),
    )


def compact_manifest(manifest: DataFrame) -> DataFrame:
    """Deduplicate manifest rows, recording each row's copy and write counts and its first batch and write time."""
    return manifest.groupBy(MANIFEST_SCHEMA.names).agg(
        count("*").alias("n_copies"),
        count_distinct("written_at").alias("n_writes"),
        F.min("batch_id").alias("first_batch_id"),
        F.min("written_at").alias("first_written_at"),
    )


def reconcile(posts: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return (post row, photo) pairs that differ between posts and manifest, with the `problem` and both sides' values.

    The post's `domain` and `timestamp` are kept so that missing pairs can be queued.
    """

    def aggregate_pairs(df: DataFrame, side: str, *extra_columns: str) -> DataFrame:
        return df.groupBy("id_increment", "id").agg(
            lit(True).alias(f"is_{side}"),
            *(F.max(name).alias(f"{side}_{name}") for name in ("target", "link")),
            *(F.max(name).alias(name) for name in extra_columns),
        )

    expected = aggregate_pairs(
        build_manifest_from_posts(posts), "expected", "domain", "timestamp"
    )
    mismatch_type = (
        when(col("is_queued").isNull(), "missing")
        .when(col("is_expected").isNull(), "orphan")
        .when(~col("expected_target").eqNullSafe(col("queued_target")), "label_differs")
        .when(~col("expected_link").eqNullSafe(col("queued_link")), "link_differs")
    )
    comparison_columns = [
        "expected_target",
        "expected_link",
        "queued_target",
        "queued_link",
    ]
    return (
        expected.join(
            aggregate_pairs(manifest, "queued"), ["id_increment", "id"], "full"
        )
        .select(
            "id_increment",
            "id",
            mismatch_type.alias("problem"),
            *comparison_columns,
            "domain",
            "timestamp",
        )
        .filter(col("problem").isNotNull())
    )


def build_catch_up_manifest(mismatches: DataFrame) -> DataFrame:
    """Build manifest rows for the pairs that `reconcile` reported as missing."""
    missing = mismatches.filter(col("problem") == "missing")
    return missing.withColumnsRenamed(
        {"expected_target": "target", "expected_link": "link"}
    ).select(MANIFEST_SCHEMA.names)
