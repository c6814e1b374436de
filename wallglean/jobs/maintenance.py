"""Maintenance jobs for the posts table.

Each rewrite reads `stored`, usually `posts.read()`, and commits the next version of `posts`. If a rewrite fails, the
previous version remains readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from wallglean.operators import stored_posts
from wallglean.operators.keyed import join_lookup, union_by_name
from wallglean.operators.normalise import with_photo_text
from wallglean.operators.ordering import assign_sequential_ids
from wallglean.operators.sync import with_post_content
from wallglean.operators.walls import find_unstored_posts, wall_order
from wallglean.schemas import POST_KEY, POSTS_SCHEMA
from wallglean.scratch import stage
from wallglean.sources.tables import Table

MIGRATION_AUDIT_COLUMNS = ("state", "n_photos", "n_dropped", "n_dates_cleared", "paths")


def _build_missing_rows(
    stored: DataFrame, wall_posts: DataFrame, labels: DataFrame | None
) -> DataFrame:
    """Build rows for wall posts missing from `stored`, continuing its id sequence in domain and wall order."""
    missing = find_unstored_posts(wall_posts.select(*POST_KEY, "is_pinned"), stored)
    labels = stored_posts.get_stored_labels(stored) if labels is None else labels
    labelled = stage(join_lookup(missing, labels, ["domain"], "left"))
    with_ids = stage(
        assign_sequential_ids(
            labelled, ["domain", *wall_order()], stored, "id_increment"
        )
    )
    candidates = with_ids.drop("is_pinned").withColumns(
        {"wall_id": col("id"), "is_original": lit(False)}
    )
    return with_photo_text(with_post_content(candidates, wall_posts)).select(
        POSTS_SCHEMA.names
    )


def append_missing_posts(
    posts: Table, wall_posts: DataFrame, labels: DataFrame | None = None
) -> DataFrame:
    """Append the wall posts missing from `posts`, and return the rows as stored.

    `labels` maps each domain to its `target`. It defaults to the label of the domain's most recently stored posts.
    """
    return posts.append_and_read(_build_missing_rows(posts.read(), wall_posts, labels))


def upsert_posts(
    stored: DataFrame,
    wall_posts: DataFrame,
    posts: Table,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Update stored posts from `wall_posts` and insert missing ones, labelled as in `append_missing_posts`.

    Returns the committed version, with each row's `action` and, for existing rows, its `old_id_increment`.
    """
    inserted = _build_missing_rows(stored, wall_posts, labels).withColumn(
        "action", lit("inserted")
    )
    merged = posts.replace(
        union_by_name(stored_posts.refresh_posts(stored, wall_posts), inserted),
        notes=["action"],
    )
    return merged.withColumn(
        "old_id_increment", when(col("action") != "inserted", col("id_increment"))
    )


def compact_posts(stored: DataFrame, posts: Table) -> DataFrame:
    """Deduplicate to one row per post. Returns the committed version, with `n_copies` and `first_id_increment`."""
    deduplicated = stored.join(stored_posts.count_post_copies(stored), "id_increment")
    return posts.replace(deduplicated, notes=["n_copies", "first_id_increment"])


def relabel_posts(stored: DataFrame, labels: DataFrame, posts: Table) -> DataFrame:
    """Update stored posts to their domain's current `target`. Returns the changed rows, with old and new labels."""
    relabelled = posts.replace(
        stored_posts.relabel(stored, labels), notes=["old_target"]
    )
    changed = relabelled.filter(~col("target").eqNullSafe(col("old_target")))
    return changed.select(
        "id_increment", "domain", "old_target", col("target").alias("new_target")
    )


def migrate_attachments(stored: DataFrame, posts: Table, rejects: Table) -> DataFrame:
    """Rewrite the stored photo lists as strict JSON and record the unparseable ones in `rejects`.

    Returns the committed version, including the `MIGRATION_AUDIT_COLUMNS`.
    """
    migrated = posts.replace(
        stored_posts.migrate_attachments(stored), notes=MIGRATION_AUDIT_COLUMNS
    )
    rejects.replace(
        migrated.filter(col("state") == "unreadable").select(
            "id_increment", "attachments"
        )
    )
    return migrated
