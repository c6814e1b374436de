"""Select wall posts relative to each group's cursor.

*Wall order* is pinned posts first, then id descending; `pos` is zero-based. `cursors` is always the output of
`groups.get_active_groups`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_or,
    ceil,
    col,
    count,
    greatest,
    lit,
    min_by,
    row_number,
    shiftright,
    struct,
    when,
)

from wallglean.functions.values import alias_columns, zero_if_null
from wallglean.operators.groups import has_started
from wallglean.operators.keyed import join_lookup, hint_sort_merge_join, sift, anti_join
from wallglean.operators.normalise import original_field
from wallglean.operators.ordering import Lead, PrecedingSum, position, scan_in_order
from wallglean.operators.pages import (
    DEFAULT_PAGE_SIZE,
    MAX_PAGE_SIZE,
    validate_page_size,
)
from wallglean.schemas import POST_KEY
from wallglean.scratch import stage

# A wall is indexed in blocks of 2 ** BLOCK_BITS consecutive ids.
BLOCK_BITS = 6
_BLOCK_KEY = ("is_unpinned", "block")


def wall_order() -> list[Column]:
    """Return the ascending sort keys for wall order."""
    return [
        (~col("is_pinned").eqNullSafe(True)).alias("is_unpinned"),
        bitwise_not("id").alias("id_reversed"),
    ]


def with_positions(wall_posts: DataFrame) -> DataFrame:
    """Add the wall position `pos`, distributing large walls across tasks."""
    return scan_in_order(wall_posts, ["domain"], wall_order(), pos=position())


def is_on_page(offset: Column, size: int | None) -> Column:
    """Return whether `pos` is in [`offset`, `offset + size`). There is no upper bound if `size` is None."""
    return (
        col("pos") >= offset
        if size is None
        else (col("pos") - offset).between(0, size - 1)
    )


def select_posts_near_cursors(
    posts: DataFrame, cursors: DataFrame, size: int | None, *, catching_up: bool = False
) -> DataFrame:
    """Select `size` posts (None: all) from each group's saved offset, with `pos`. May include nearby posts.

    With `catching_up`, also include each started group's posts up to the first one older than its cursor, and those
    the offset may have shifted to. Block positions are derived from post counts per id block, aggregated map-side,
    so only the posts in the required blocks are shuffled and sorted.
    """
    is_unpinned, id_reversed = wall_order()
    posts_with_block = posts.select(
        "*", is_unpinned, shiftright(bitwise_not("id"), BLOCK_BITS).alias("block")
    )
    aggregates = alias_columns(
        n_posts=count("*"), oldest=F.min("date"), newest=F.max("date")
    )
    blocks = stage(
        join_lookup(
            posts_with_block.groupBy("domain", *_BLOCK_KEY).agg(*aggregates),
            cursors,
            ["domain"],
        )
    )
    required_blocks = stage(
        _select_required_blocks(blocks, size, has_started() & lit(catching_up))
    )
    rank = row_number().over(
        Window.partitionBy("domain", *_BLOCK_KEY).orderBy(id_reversed)
    )
    return (
        sift(posts_with_block, required_blocks, ["domain", *_BLOCK_KEY])
        .join(hint_sort_merge_join(required_blocks), ["domain", *_BLOCK_KEY])
        .select(*posts.columns, (col("first_pos") + rank - 1).alias("pos"))
    )


def _select_required_blocks(
    blocks: DataFrame, size: int | None, needs_catch_up: Column
) -> DataFrame:
    first_pos, n_posts, offset, cursor_ts = map(
        col, ("first_pos", "n_posts", "saved_offset", "last_post_timestamp")
    )
    scans = {
        "first_pos": PrecedingSum(n_posts),
        "maybe_new_above": PrecedingSum(when(col("newest") >= cursor_ts, n_posts)),
        "old_blocks_above": PrecedingSum(when(col("oldest") < cursor_ts, 1)),
    }
    # Catch-up always includes the top post, so allow for one preceding block with an old post and one extra new post.
    is_catch_up_block = needs_catch_up & (col("old_blocks_above") <= 1)
    max_shift = when(needs_catch_up, col("maybe_new_above") + 1).otherwise(0)
    starts_before_page_end = (
        lit(True) if size is None else first_pos - offset < max_shift + size
    )
    return (
        scan_in_order(blocks, ["domain"], _BLOCK_KEY, **scans)
        .filter(
            is_catch_up_block
            | ((first_pos + n_posts > offset) & starts_before_page_end)
        )
        .select("domain", *_BLOCK_KEY, "first_pos")
    )


def filter_newer_than_cursor(wall_posts: DataFrame, cursors: DataFrame) -> DataFrame:
    """Return posts newer than their group's cursor timestamp. A null or zero timestamp keeps all posts."""
    cursor_ts = col("last_post_timestamp")
    return join_lookup(wall_posts, cursors, ["domain"]).filter(
        (zero_if_null(cursor_ts) == 0) | (col("date") > cursor_ts)
    )


def inspect_wall_heads(wall_posts: DataFrame, cursors: DataFrame) -> DataFrame:
    """Identify the head of each started group's wall from its first two posts, keeping the cursor columns.

    If the second post is newer than the first, `looks_pinned` is true and the second is the head. `start_offset` and
    `head_date` are the head's position and date if it is newer than the cursor, otherwise -1. `head_key` is its sort
    key in wall order.
    """
    # Spark applies the rank limit before the shuffle, so each task shuffles at most two posts per wall.
    rank = row_number().over(Window.partitionBy("domain").orderBy(*wall_order()))
    post = struct("date", struct(*wall_order()).alias("key"))
    first_two = (
        wall_posts.withColumn("rank", rank)
        .filter(col("rank") <= 2)
        .groupBy("domain")
        .agg(
            min_by(post, "rank").alias("first"),
            F.max(when(col("rank") == 2, post)).alias("second"),
        )
        .filter(col("second").isNotNull())
    )
    looks_pinned = col("second.date") > col("first.date")
    head = when(looks_pinned, col("second")).otherwise(col("first"))
    is_new = head["date"] > col("last_post_timestamp")
    return (
        cursors.filter(has_started())
        .join(first_two, "domain")
        .select(
            *cursors.columns,
            looks_pinned.alias("looks_pinned"),
            when(is_new, looks_pinned.cast("int")).otherwise(-1).alias("start_offset"),
            when(is_new, head["date"]).otherwise(-1).alias("head_date"),
            head["key"].alias("head_key"),
        )
    )


def find_new_post_prefix(wall_posts: DataFrame, cursors: DataFrame) -> DataFrame:
    """Return the consecutive posts newer than the cursor, starting at each wall's head.

    `reached_known` indicates whether an older post ended the prefix, and `shifted_offset` is the backfill offset
    adjusted for the new posts. The bounds are found by aggregation, so only the prefix itself is sorted.
    """
    sort_key = struct(*wall_order())
    heads = stage(
        inspect_wall_heads(wall_posts, cursors).filter(col("start_offset") >= 0)
    )
    first_known = (
        join_lookup(wall_posts, heads, ["domain"])
        .filter(
            (sort_key >= col("head_key")) & (col("date") <= col("last_post_timestamp"))
        )
        .groupBy("domain")
        .agg(F.min(sort_key).alias("known_key"))
    )
    new_posts = stage(
        join_lookup(wall_posts, heads.join(first_known, "domain", "left"), ["domain"])
        .withColumn("reached_known", col("known_key").isNotNull())
        .filter(
            (sort_key >= col("head_key"))
            & (~col("reached_known") | (sort_key < col("known_key")))
        )
        .select(
            "domain",
            "is_pinned",
            "id",
            "date",
            "reached_known",
            "start_offset",
            "saved_offset",
        )
    )
    return join_lookup(
        with_positions(new_posts), shift_offsets(new_posts), ["domain"]
    ).select(
        "domain",
        (col("start_offset") + col("pos")).alias("pos"),
        "id",
        "date",
        "reached_known",
        "shifted_offset",
    )


def shift_offsets(new_posts: DataFrame) -> DataFrame:
    """Advance each domain's `saved_offset` by its new post count. A repost occupies one position, like any post."""
    return new_posts.groupBy("domain").agg(
        (F.min("saved_offset") + count("*")).alias("shifted_offset")
    )


def select_backfill_page(
    wall_posts: DataFrame, cursors: DataFrame, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return the page of posts at each group's saved offset, with `pos` and the page's `next_offset`."""
    validate_page_size(page_size)
    nearby_posts = join_lookup(
        select_posts_near_cursors(wall_posts, cursors, page_size), cursors, ["domain"]
    )
    page = nearby_posts.filter(is_on_page(col("saved_offset"), page_size))
    # Each window partition holds only one page of posts.
    return page.withColumn(
        "next_offset", F.max("pos").over(Window.partitionBy("domain")) + 1
    )


def newest_date() -> Column:
    """Return the later of a post's date and its original's date."""
    return greatest("date", original_field("date"))


def compute_initial_cursors(
    wall_posts: DataFrame, cursors: DataFrame, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Compute the cursor after the first page for each group that has not started syncing."""
    post_dates = wall_posts.select(
        "domain", "is_pinned", "id", "date", newest_date().alias("newest_date")
    )
    return (
        select_backfill_page(post_dates, cursors.filter(~has_started()), page_size)
        .groupBy("domain")
        .agg(
            F.max("newest_date").alias("last_post_timestamp"),
            F.max("next_offset").alias("saved_offset"),
        )
    )


def find_unstored_posts(posts: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the `posts` whose key is not in the posts table."""
    return anti_join(posts, hint_sort_merge_join(stored), POST_KEY)


def find_missing_ranges(wall_posts: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each wall's maximal contiguous ranges of unstored posts and the number of full-size pages to fetch."""
    stored_keys = stored.select(*POST_KEY).distinct().withColumn("is_stored", lit(1))
    flagged = stage(
        join_lookup(
            wall_posts.select(*POST_KEY, "is_pinned", "date"),
            stored_keys,
            POST_KEY,
            "left",
        )
    )
    # Gaps and islands: posts in the same gap have the same number of preceding stored posts.
    gap_id = PrecedingSum(col("is_stored"))
    ordered = scan_in_order(
        flagged,
        ["domain"],
        wall_order(),
        pos=position(),
        run=gap_id,
        next_id=Lead(col("id")),
    )
    at_head = F.min("pos") == 0
    at_end = bool_or(col("next_id").isNull())
    kind = (
        when(at_head & at_end, "whole")
        .when(at_head, "head")
        .when(at_end, "tail")
        .otherwise("hole")
    )
    return (
        ordered.filter(col("is_stored").isNull())
        .groupBy("domain", "run")
        .agg(
            F.min("pos").alias("first_pos"),
            F.max("pos").alias("last_pos"),
            count("*").alias("n_posts"),
            F.min("date").alias("oldest_date"),
            F.max("date").alias("newest_date"),
            kind.alias("kind"),
            ceil(count("*") / MAX_PAGE_SIZE).alias("n_requests"),
        )
        .drop("run")
    )
