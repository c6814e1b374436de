"""Incremental sync steps, applied to all groups at once.

A started group first runs *catch-up*: it reads the top post regardless of date, since it may be pinned, and then the
following posts up to the first one older than its cursor. Posts with the same timestamp as the cursor are included
and deduplicated against the posts table. Each new post shifts the older ones down one position, so the saved offset
advances by the number of new posts before *backfill* reads older posts from there.

`walls` holds the output of `select_post_metadata`, including `pos`, for posts near the cursors or on crawled pages.
All sync decisions use this lightweight metadata; text and photos are joined in once, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from wallglean.functions.photos import SizePolicy, nearest_size
from wallglean.functions.values import zero_if_null
from wallglean.operators.groups import has_started
from wallglean.operators.keyed import (
    latest,
    join_lookup,
    hint_sort_merge_join,
    sift,
    union_by_name,
)
from wallglean.operators.normalise import (
    choose_photos,
    flatten_scalars,
    original_field,
    resolve_repost_fields,
)
from wallglean.operators.walls import newest_date, is_on_page, find_unstored_posts
from wallglean.schemas import POST_KEY
from wallglean.scratch import stage


def select_post_metadata(posts: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the keys and dates needed to sync each nested post and its original, plus `extra_columns`."""
    return posts.select(
        *POST_KEY,
        *extra_columns,
        "date",
        newest_date().alias("newest_date"),
        original_field("owner_id").alias("original_owner_id"),
        original_field("id").alias("original_id"),
    )


def prefilter_stored_keys(stored: DataFrame, walls: DataFrame) -> DataFrame:
    """Prefilter stored keys to those referenced by `walls` without shuffling `stored`. May keep false positives."""
    originals = walls.select(
        "domain", *(col(f"original_{name}").alias(name) for name in ("owner_id", "id"))
    )
    return sift(
        stored.select(*POST_KEY),
        union_by_name(walls.select(*POST_KEY), originals),
        POST_KEY,
    )


def ends_catch_up(pos: Column, date: Column) -> Column:
    """Return whether catch-up stops at a post. The post must be joined to its group's cursor."""
    return (pos > 0) & (date < col("last_post_timestamp"))


def _is_in_catch_up_range() -> Column:
    return has_started() & (
        col("catch_up_end").isNull() | (col("pos") < col("catch_up_end"))
    )


def plan_sync(walls: DataFrame, cursors: DataFrame, stored: DataFrame) -> DataFrame:
    """Add each wall's catch-up results to `cursors`.

    `catch_up_end` is the stop position (null at the wall's end), `new_posts` counts the catch-up posts not yet stored,
    `head_date` is the later date of the top two posts, and `backfill_from` is the adjusted offset.
    """
    started = cursors.filter(has_started())
    bounds = stage(
        join_lookup(walls, started, ["domain"])
        .groupBy(*cursors.columns)
        .agg(
            F.min(when(ends_catch_up(col("pos"), col("date")), col("pos"))).alias(
                "catch_up_end"
            ),
            F.max(when(col("pos") <= 1, col("date"))).alias("head_date"),
        )
    )
    catch_up_keys = (
        join_lookup(walls, bounds, ["domain"])
        .filter(_is_in_catch_up_range())
        .select(*POST_KEY)
        .distinct()
    )
    new_counts = (
        find_unstored_posts(catch_up_keys, stored)
        .groupBy("domain")
        .agg(count("*").alias("new_posts"))
    )
    return (
        cursors.join(
            hint_sort_merge_join(bounds.select("domain", "catch_up_end", "head_date")),
            "domain",
            "left",
        )
        .join(hint_sort_merge_join(new_counts), "domain", "left")
        .withColumn("new_posts", zero_if_null("new_posts"))
        .withColumn("backfill_from", col("saved_offset") + col("new_posts"))
    )


def select_posts_to_sync(
    walls: DataFrame, plan: DataFrame, backfill_size: int | None
) -> DataFrame:
    """Select catch-up posts and up to `backfill_size` backfill posts (None: all), with `target` and `is_backfilled`."""
    return (
        join_lookup(walls, plan, ["domain"])
        .withColumn("is_backfilled", is_on_page(col("backfill_from"), backfill_size))
        .filter(_is_in_catch_up_range() | col("is_backfilled"))
        .select(*walls.columns, "target", "is_backfilled")
    )


def find_insert_candidates(selected: DataFrame, stored: DataFrame) -> DataFrame:
    """Return post keys in `selected` but not in `stored`, with their source `wall_id`, `pos` and `is_original`.

    Both a post and its original are candidates. Deduplication keeps the lowest `pos`, preferring the original on ties.
    """

    def build_candidate(is_original: bool, prefix: str) -> Column:
        key_columns = (col(prefix + name).alias(name) for name in ("owner_id", "id"))
        return struct(lit(is_original).alias("is_original"), *key_columns)

    post_and_original = inline(
        array(build_candidate(False, ""), build_candidate(True, "original_"))
    )
    candidates = selected.select(
        "domain", "target", "pos", col("id").alias("wall_id"), post_and_original
    )
    return find_unstored_posts(
        latest(candidates.dropna(subset="id"), POST_KEY, [-col("pos"), "is_original"]),
        stored,
    )


def with_post_content(
    candidates: DataFrame, wall_posts: DataFrame, size_policy: SizePolicy = nearest_size
) -> DataFrame:
    """Join flat post content and `photos` to staged `candidates`. Only candidate posts are shuffled and flattened."""
    lookup = candidates.drop("owner_id", "id").withColumnRenamed("wall_id", "id")
    matched = sift(wall_posts, lookup, ["domain", "id"]).join(
        hint_sort_merge_join(lookup), ["domain", "id"]
    )
    return choose_photos(flatten_scalars(resolve_repost_fields(matched)), size_policy)


def compute_next_cursors(
    selected: DataFrame, plan: DataFrame, added: DataFrame
) -> DataFrame:
    """Return each planned group's next cursor and its `new_posts`, `backfilled` and `rows_added` counts."""
    sync_stats = (
        union_by_name(
            selected.filter(col("is_backfilled")),
            added.select("domain", lit(True).alias("is_added")),
        )
        .groupBy("domain")
        .agg(
            count("is_backfilled").alias("backfilled"),
            count("is_added").alias("rows_added"),
            F.max("newest_date").alias("backfill_date"),
        )
    )
    cursor_ts = col("last_post_timestamp")
    next_ts = when(has_started(), greatest(cursor_ts, "head_date")).otherwise(
        coalesce("backfill_date", cursor_ts)
    )
    return plan.join(hint_sort_merge_join(sync_stats), "domain", "left").select(
        "domain",
        "new_posts",
        *(zero_if_null(name).alias(name) for name in ("backfilled", "rows_added")),
        (col("backfill_from") + zero_if_null("backfilled")).alias("saved_offset"),
        next_ts.alias("last_post_timestamp"),
    )


def summarise_progress_by_page(
    selected: DataFrame, candidates: DataFrame, page_size: int
) -> DataFrame:
    """Return the counts of posts read and rows added, and the next offset, per domain and page (numbered from 1)."""
    pos = col("pos")
    read = selected.select("domain", "pos", lit(True).alias("is_read"))
    added = candidates.select("domain", "pos", lit(True).alias("is_added"))
    return (
        union_by_name(read, added)
        .groupBy("domain", (floor(pos / page_size) + 1).alias("round_no"))
        .agg(
            count("is_read").alias("posts_read"),
            count("is_added").alias("rows_added"),
            (F.max(pos) + 1).alias("saved_offset"),
        )
    )


def rewound_cursors(walls: DataFrame, plan: DataFrame, stored: DataFrame) -> DataFrame:
    """Return groups with unstored posts that both catch-up and backfill would skip, with their count as `n_skipped`.

    `saved_offset` replaces `old_offset` so that, after catch-up, backfill starts at the first skipped post.
    """
    skipped = join_lookup(walls, plan, ["domain"]).filter(
        ~_is_in_catch_up_range() & (col("pos") < col("backfill_from"))
    )
    return (
        find_unstored_posts(skipped, stored)
        .groupBy("domain")
        .agg(
            count("*").alias("n_skipped"),
            F.min("saved_offset").alias("old_offset"),
            F.min(col("pos") - col("new_posts")).alias("saved_offset"),
        )
    )
