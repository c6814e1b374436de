"""Manage the control table, which tracks the groups to ingest, their labels and their ingestion progress.

A group's *cursor* consists of `saved_offset`, the wall offset at which backfill resumes, and
`last_post_timestamp`, the date of the newest post loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    max_by,
    raise_error,
    struct,
    when,
)

from wallglean.operators.keyed import join_lookup
from wallglean.schemas import LONG

# Maps each cursor field to the column that sets it in a cursor update.
CURSOR_UPDATE_COLUMNS = {
    "saved_offset": "new_offset",
    "last_post_timestamp": "new_timestamp",
}


def filter_allowed(groups: DataFrame) -> DataFrame:
    """Return the rows where `allow` is true."""
    return groups.filter(col("allow"))


def get_active_groups(groups: DataFrame) -> DataFrame:
    """Return one row per allowed domain, with `target`, `saved_offset` and `last_post_timestamp`.

    The table has no primary key. Conflicts between a domain's rows resolve to the minimum value, so a cursor errs on
    the side of rereading posts rather than skipping them.
    """
    return (
        filter_allowed(groups)
        .groupBy("domain")
        .agg(
            F.min("type").alias("target"),
            greatest(F.min("saved_offset"), lit(0)).alias("saved_offset"),
            F.min("last_post_timestamp").alias("last_post_timestamp"),
        )
    )


def get_group_labels(groups: DataFrame) -> DataFrame:
    """Return the `domain` and `target` of each allowed domain."""
    return get_active_groups(groups).select("domain", "target")


def with_labels(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Filter `df` to allowed domains and add each domain's `target` without duplicating rows."""
    return join_lookup(df, get_group_labels(groups), ["domain"])


def has_started() -> Column:
    """Check whether a group from `get_active_groups` has loaded posts before, and so needs an incremental load."""
    return (col("saved_offset") > 0) & col("last_post_timestamp").isNotNull()


def label_by_listing(posts: DataFrame, groups: DataFrame) -> DataFrame:
    """Join each post to every allowed `groups` row for its domain, using that row's `type` as `target`."""
    return posts.join(
        filter_allowed(groups).select("domain", col("type").alias("target")), "domain"
    )


def reset_cursors(groups: DataFrame) -> DataFrame:
    """Reset each group's cursor to its initial state, with no posts loaded."""
    return groups.withColumns(
        {"saved_offset": lit(0).cast(LONG), "last_post_timestamp": lit(None).cast(LONG)}
    )


def initialise_groups(seed: DataFrame) -> DataFrame:
    """Prepare groups for insertion: default `allow` to true and reset cursors. A null domain fails the job."""
    domain = coalesce("domain", raise_error("a group must have a domain"))
    return reset_cursors(seed).withColumns(
        {"domain": domain, "allow": coalesce("allow", lit(True))}
    )


def latest_cursor_aggregates() -> list[Column]:
    """Return aggregate expressions that select each cursor field's latest non-null update."""
    return [
        max_by(
            update_column, when(col(update_column).isNotNull(), col("update_id"))
        ).alias(field)
        for field, update_column in CURSOR_UPDATE_COLUMNS.items()
    ]


def update_cursors(groups: DataFrame, cursors: DataFrame) -> DataFrame:
    """Apply the cursor fields in `cursors`, which has one row per domain, to every matching row of `groups`.

    Null values leave the field unchanged, and unknown domains are not inserted.
    """
    update_columns = {
        field: update_column
        for field, update_column in CURSOR_UPDATE_COLUMNS.items()
        if field in cursors.columns
    }
    return (
        join_lookup(
            groups,
            cursors.select("domain", *update_columns).withColumnsRenamed(
                update_columns
            ),
            ["domain"],
            "left",
        )
        .withColumns(
            {
                field: coalesce(update_column, field)
                for field, update_column in update_columns.items()
            }
        )
        .select(groups.columns)
    )


def replace_listings(groups: DataFrame, new_groups: DataFrame) -> DataFrame:
    """Replace `groups` with `new_groups`.

    Existing domains keep their cursors, even while paused. New domains start with the initial cursor.
    """
    cursors = groups.groupBy("domain").agg(
        *(F.min(field).alias(field) for field in CURSOR_UPDATE_COLUMNS)
    )
    return update_cursors(initialise_groups(new_groups), cursors)


def get_latest_cursors(updates: DataFrame) -> DataFrame:
    """Return each domain's latest cursor from an update log, applying last-write-wins to each field independently."""
    return updates.groupBy("domain").agg(*latest_cursor_aggregates())


def diff_cursors(old_groups: DataFrame, new_groups: DataFrame) -> DataFrame:
    """Return the cursor changes from `old_groups` to `new_groups`, as input for `update_cursors`.

    An update applies to every row of a domain, so a field with conflicting values in `new_groups` was never updated.
    """

    def unique_value_or_null(field: str) -> Column:
        return when(F.min(struct(field)) == F.max(struct(field)), F.min(field)).alias(
            field
        )

    old_cursors, new_cursors = (
        groups.groupBy("domain").agg(*map(unique_value_or_null, CURSOR_UPDATE_COLUMNS))
        for groups in (old_groups, new_groups)
    )
    return new_cursors.join(old_cursors, "domain", "left_semi").subtract(old_cursors)
