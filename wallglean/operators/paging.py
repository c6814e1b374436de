"""Paginate many walls in parallel, in rounds.

The number of pages needed for a wall is not known in advance. Each round requests the next pages of every unfinished
wall, and the responses determine which walls continue. Rounds grow in size, so even long walls need only a few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from wallglean.functions.values import is_true
from wallglean.operators.keyed import latest, join_lookup
from wallglean.operators.pages import is_valid_page, parse_pages
from wallglean.operators.sync import ends_catch_up
from wallglean.schemas import LONG, RAW_POST_SCHEMA, STRING, pick, struct_of

# Pagination state for one wall: all positions in [`start`, `reached`) have been fetched. Pagination stops at the end
# of the wall, at `until` if set, or at a post that ends catch-up if `last_post_timestamp` is set.
PAGINATION_STATE_SCHEMA = struct_of(
    domain=STRING,
    start=LONG,
    until=LONG,
    last_post_timestamp=LONG,
    reached=LONG,
    wall_length=LONG,
)

# Per-wall limit; any remaining pages are fetched in later rounds.
MAX_PAGES_PER_ROUND = 100_000

# While the end offset is unknown, each round fetches this multiple of the total fetched so far.
ROUND_GROWTH_FACTOR = 3


def plan_next_requests(states: DataFrame, page_size: int) -> DataFrame:
    """Return the page requests for the next round."""
    reached = col("reached")
    probe_end = reached + greatest(
        (reached - col("start")) * ROUND_GROWTH_FACTOR, lit(page_size)
    )
    may_end_early = col("last_post_timestamp").isNotNull() | col("wall_length").isNull()
    end = least(
        "until",
        "wall_length",
        when(may_end_early, probe_end),
        reached + page_size * MAX_PAGES_PER_ROUND,
    )
    offsets = when(end > reached, sequence(reached, end - 1, lit(page_size).cast(LONG)))
    return states.select(
        "domain",
        explode(offsets).alias("page_offset"),
        lit(page_size).alias("page_size"),
    )


def advance_pagination(states: DataFrame, pages: DataFrame) -> DataFrame:
    """Update `states` from a round's archived `pages`, adding `is_finished` and any terminating `failure`."""
    offset = col("page_offset")
    stop_positions = transform(
        "items.date", lambda date, i: when(ends_catch_up(offset + i, date), offset + i)
    )
    failure = when(~is_valid_page(), col("status")).alias("failure")
    state_cols = ["domain", "start", "until", "last_post_timestamp"]
    attempts = join_lookup(
        parse_pages(pages, pick(RAW_POST_SCHEMA, "date")),
        states.select(*state_cols),
        ["domain"],
    ).select(
        *state_cols,
        "request_id",
        "page_offset",
        "wall_length",
        array_min(stop_positions).alias("stop"),
        (col("n_items") < col("page_size")).alias("is_short"),
        struct("page_offset", "next_offset", "n_items", failure).alias("page"),
    )
    # Advance only as far as the first failed or partial page, since there may be a gap in positions after it.
    last_page = coalesce(F.min(when(col("is_short"), col("page"))), F.max("page"))
    round_results = (
        latest(attempts, ["domain", "page_offset"], ["request_id"])
        .groupBy(*state_cols)
        .agg(
            last_page.alias("last"),
            F.max("wall_length").alias("wall_length"),
            F.min("stop").alias("stop"),
        )
        .withColumn("reached", col("last.next_offset"))
    )
    is_caught_up = is_true(col("stop") < col("reached"))
    is_at_end = (col("last.n_items") == 0) | is_true(
        col("reached") >= least("until", "wall_length")
    )
    return round_results.select(
        *PAGINATION_STATE_SCHEMA.names,
        (is_caught_up | is_at_end).alias("is_finished"),
        when(~is_caught_up, col("last.failure")).alias("failure"),
    )
