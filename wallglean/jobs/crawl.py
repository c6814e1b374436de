"""Sync with the live wall service. Every response is archived before it is parsed."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from wallglean.functions.photos import SizePolicy, nearest_size
from wallglean.functions.values import zero_if_null
from wallglean.jobs.fetch import SingleMode
from wallglean.jobs.sync import commit_sync, get_groups_to_sync
from wallglean.operators.groups import has_started
from wallglean.operators.keyed import latest, join_lookup, union_by_name
from wallglean.operators.pages import (
    DEFAULT_PAGE_SIZE,
    MAX_PAGE_SIZE,
    validate_page_size,
    explode_page_items,
    parse_pages,
)
from wallglean.operators.paging import (
    PAGINATION_STATE_SCHEMA,
    advance_pagination,
    plan_next_requests,
)
from wallglean.operators.sync import (
    find_insert_candidates,
    select_post_metadata,
    plan_sync,
    prefilter_stored_keys,
    select_posts_to_sync,
    with_post_content,
)
from wallglean.schemas import LONG, STRING, WALL_POSTS_SCHEMA, struct_of
from wallglean.scratch import iter_chunks, stage
from wallglean.sources.store import Store
from wallglean.sources.tables import create_empty_df
from wallglean.sources.wall_service import WallService

_FETCHED_POSTS_SCHEMA = struct_of(WALL_POSTS_SCHEMA, request_id=LONG, pos=LONG)
_FAILURES_SCHEMA = struct_of(domain=STRING, failure=STRING)


@dataclass(frozen=True)
class _FetchResult:
    """The contiguous range of posts fetched from each wall, and the walls with a failed request."""

    posts: DataFrame
    failures: DataFrame

    @property
    def walls(self) -> DataFrame:
        return select_post_metadata(self.posts, "pos")


def crawl_walls(
    store: Store,
    service: WallService,
    page_size: int = DEFAULT_PAGE_SIZE,
    backfill_pages: int | None = 1,
    size_policy: SizePolicy = nearest_size,
    single_mode: SingleMode | None = None,
) -> DataFrame:
    """Load new posts from every allowed wall and backfill `backfill_pages` pages (all remaining pages if None).

    Failures are isolated per group: a catch-up failure leaves the group's cursor unchanged, and a backfill failure
    leaves it at the failed page. `single_mode` works as in `sync_walls`. Returns one row per group with its `status`
    ('ok', the failed page's status or 'download_failed'), counts and cursor.
    """
    validate_page_size(page_size)
    store.complete_sync()
    cursors = get_groups_to_sync(store, single_mode)
    stored = store.posts.read()
    catch_up_ranges = cursors.filter(has_started()).select(
        "domain", lit(0).alias("start"), "last_post_timestamp"
    )
    # Most walls have few new posts. The rest continue at the maximum page size, which has the same rate-limit cost.
    catch_up = _fetch(
        store, service, catch_up_ranges, chain([page_size], repeat(MAX_PAGE_SIZE))
    )
    caught_up_cursors = cursors.join(catch_up.failures, "domain", "left_anti")
    plan = stage(
        plan_sync(
            catch_up.walls,
            caught_up_cursors,
            prefilter_stored_keys(stored, catch_up.walls),
        )
    )

    backfill_size = None if backfill_pages is None else page_size * backfill_pages
    start = col("backfill_from")
    backfill_ranges = plan.select(
        "domain", start.alias("start"), (start + lit(backfill_size)).alias("until")
    )
    backfill = _fetch(store, service, backfill_ranges, repeat(page_size))

    selected = stage(
        union_by_name(
            select_posts_to_sync(catch_up.walls, plan, 0),
            select_posts_to_sync(backfill.walls, plan, backfill_size),
        )
    )
    fetched = latest(
        union_by_name(catch_up.posts, backfill.posts),
        ["domain", "id"],
        ["request_id", "pos"],
    ).drop("pos")
    posts = with_post_content(
        stage(
            find_insert_candidates(selected, prefilter_stored_keys(stored, selected))
        ),
        fetched,
        size_policy,
    )
    synced = commit_sync(store, plan, selected, posts, single_mode).cursors
    unsynced = cursors.join(synced, "domain", "left_anti").withColumn(
        "held_up", lit("download_failed")
    )
    return (
        union_by_name(synced, unsynced)
        .join(union_by_name(catch_up.failures, backfill.failures), "domain", "left")
        .select(
            "domain",
            coalesce("failure", "held_up", lit("ok")).alias("status"),
            *(zero_if_null(name).alias(name) for name in ("new_posts", "backfilled")),
            "saved_offset",
            "last_post_timestamp",
        )
    )


def _fetch(
    store: Store, service: WallService, ranges: DataFrame, page_sizes: Iterator[int]
) -> _FetchResult:
    """Fetch pages in rounds, using the next of `page_sizes` for each round, until all `ranges` are complete.

    `ranges` has a subset of the `PAGINATION_STATE_SCHEMA` columns.
    """
    spark = store.spark
    pending = union_by_name(
        create_empty_df(spark, PAGINATION_STATE_SCHEMA), ranges
    ).withColumn("reached", col("start"))
    posts = create_empty_df(spark, _FETCHED_POSTS_SCHEMA)
    failures = create_empty_df(spark, _FAILURES_SCHEMA)
    while not pending.isEmpty():
        request_chunks = iter_chunks(
            plan_next_requests(pending, next(page_sizes)), service.requests_per_commit
        )
        pages = store.archive_answers(map(service.fetch, request_chunks))
        progress = stage(advance_pagination(pending, pages))
        items = join_lookup(
            explode_page_items(parse_pages(pages)),
            progress.select("domain", "reached"),
            ["domain"],
        )
        posts = posts.unionByName(
            items.filter(col("pos") < col("reached")).select(
                _FETCHED_POSTS_SCHEMA.names
            )
        )
        failures = failures.unionByName(
            progress.select(_FAILURES_SCHEMA.names).dropna()
        )
        pending = progress.filter(~col("is_finished"))
    return _FetchResult(stage(posts), failures)
