"""Load posts from wall snapshots: one page at a time, in repeated rounds, or as a full backfill.

A sync logs its outcome, appends its posts and saves its cursors, in that order and under one batch name. If it fails
after appending the posts, the next job saves the logged cursors, giving the same state as an uninterrupted sync.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, substring_index, when

from wallglean.functions.files import MAIN_SUFFIX, SINGLE_MODE_SUFFIX, is_safe_label
from wallglean.functions.photos import SizePolicy, nearest_size
from wallglean.jobs.fetch import SingleMode
from wallglean.operators.groups import get_active_groups, has_started
from wallglean.operators.keyed import join_lookup, anti_join
from wallglean.operators.normalise import original_first, with_photo_text
from wallglean.operators.pages import (
    DEFAULT_PAGE_SIZE,
    MAX_PAGE_SIZE,
    validate_page_size,
)
from wallglean.operators.sync import (
    find_insert_candidates,
    compute_next_cursors,
    select_post_metadata,
    plan_sync,
    summarise_progress_by_page,
    rewound_cursors,
    prefilter_stored_keys,
    select_posts_to_sync,
    with_post_content,
)
from wallglean.operators.walls import (
    select_posts_near_cursors,
    is_on_page,
    with_positions,
)
from wallglean.schemas import POST_KEY
from wallglean.scratch import scratch_scope, stage
from wallglean.sources.store import Store
from wallglean.sources.tables import new_batch_name

DEFAULT_ROUNDS = 100


@dataclass(frozen=True)
class SyncResult:
    """Each synced group's counts and cursor, and the flattened rows that were appended, with `pos` and `is_original`.

    In single mode, `photos` holds each group's photos and links, the `path` of each successful download, and whether
    the group was `committed`.
    """

    cursors: DataFrame
    posts: DataFrame
    photos: DataFrame | None = None


def _wall_order() -> list[Column | str]:
    return ["domain", "pos", original_first()]


def get_groups_to_sync(store: Store, single_mode: SingleMode | None) -> DataFrame:
    """Return the allowed groups with their cursors. Single mode skips groups whose label is not a safe folder name."""
    cursors = get_active_groups(store.groups.read())
    if single_mode:
        single_mode.images.check_writable()
        return cursors.filter(is_safe_label(col("target")))
    return cursors


def _download(
    store: Store, posts: DataFrame, single_mode: SingleMode
) -> tuple[DataFrame, DataFrame]:
    """Download the photos of flattened `posts`. Returns `SyncResult.photos` and the domains with a failed download."""
    requests = posts.select("domain", "target", "pos", "is_original", inline("photos"))
    outcomes = single_mode.download(requests, _wall_order())
    photos = outcomes.select(
        "domain", col("id").alias("photo_id"), "link", "target", "path"
    ).distinct()
    failed_photos = stage(photos.filter(col("path").isNull()))
    store.failed_downloads.append_missing(failed_photos, ["domain", "photo_id", "link"])
    failed_domains = failed_photos.select(
        "domain", lit(False).alias("committed")
    ).distinct()
    return (
        join_lookup(photos, failed_domains, ["domain"], "left").fillna(
            {"committed": True}
        ),
        failed_domains,
    )


def _append(
    store: Store,
    posts: DataFrame,
    single_mode: SingleMode | None,
    batch: str | None = None,
) -> DataFrame:
    suffix = SINGLE_MODE_SUFFIX if single_mode else MAIN_SUFFIX
    return store.posts.append_and_read(
        with_photo_text(store.number_posts(posts, _wall_order()), suffix), batch
    )


def commit_sync(
    store: Store,
    plan: DataFrame,
    selected: DataFrame,
    posts: DataFrame,
    single_mode: SingleMode | None = None,
    name: str = "sync",
) -> SyncResult:
    """Append the new flattened `posts`, then save the cursors of all groups in `plan`.

    `selected` holds the metadata of every post selected for this sync, including those already stored.
    """
    posts = stage(posts)
    photos = None
    batch = f"{name}-{new_batch_name()}"
    if single_mode:
        photos, failed_domains = _download(store, posts, single_mode)
        posts = anti_join(posts, failed_domains, ["domain"])
        plan = anti_join(plan, failed_domains, ["domain"])
    cursors = store.sync_log.append_and_read(
        compute_next_cursors(selected, plan, posts).withColumn("sync", lit(name)), batch
    )
    appended = _append(store, posts, single_mode, batch)
    store.save_cursors(cursors, batch)
    positions = posts.select(*POST_KEY, "pos", "is_original")
    return SyncResult(cursors, join_lookup(appended, positions, POST_KEY), photos)


def sync_walls(
    store: Store,
    wall_posts: DataFrame,
    page_size: int = DEFAULT_PAGE_SIZE,
    size_policy: SizePolicy = nearest_size,
    single_mode: SingleMode | None = None,
    name: str = "sync",
) -> SyncResult:
    """Load new posts and backfill one page of older posts for every allowed group.

    In `single_mode`, the new posts' photos are downloaded first. A group with a failed download is recorded in
    `failed_downloads` and left unchanged. If the previous sync was interrupted after appending its posts, this call
    only completes that sync.
    """
    validate_page_size(page_size)
    if interrupted_batch := store.complete_sync():
        return SyncResult(
            store.sync_log.read([interrupted_batch]), store.posts.read([])
        )
    cursors = get_groups_to_sync(store, single_mode)
    walls = stage(
        select_posts_near_cursors(
            select_post_metadata(wall_posts, "is_pinned"),
            cursors,
            page_size,
            catching_up=True,
        )
    )
    stored_keys = stage(prefilter_stored_keys(store.posts.read(), walls))
    plan = stage(plan_sync(walls, cursors, stored_keys))
    selected = select_posts_to_sync(walls, plan, page_size)
    posts = with_post_content(
        stage(find_insert_candidates(selected, stored_keys)), wall_posts, size_policy
    )
    return commit_sync(store, plan, selected, posts, single_mode, name)


def follow_walls(
    store: Store,
    read_walls: Callable[[int], DataFrame],
    rounds: int = DEFAULT_ROUNDS,
    page_size: int = DEFAULT_PAGE_SIZE,
    size_policy: SizePolicy = nearest_size,
    single_mode: SingleMode | None = None,
    run: str = "follow",
) -> DataFrame:
    """Sync in repeated rounds, each using the stored groups and the snapshot returned by `read_walls(round_no)`.

    Restarting with the same `run` name resumes from the first incomplete round. Returns the counts and cursors for
    every round.
    """
    if not run.isidentifier():
        raise ValueError(f"a run's name must be a word, not {run!r}")
    store.complete_sync()
    prefix = f"round-{run}-"
    for round_no in range(
        len(store.groups.committed_batches(f"{prefix}*")) + 1, rounds + 1
    ):
        with scratch_scope(store.spark):
            sync_walls(
                store,
                read_walls(round_no),
                page_size,
                size_policy,
                single_mode,
                f"{prefix}{round_no}",
            )
    completed_batches = store.groups.committed_batches(f"{prefix}*").intersection(
        store.sync_log.batches()
    )
    round_no = substring_index("sync", "-", -1).cast("bigint")
    return (
        store.sync_log.read(sorted(completed_batches))
        .withColumn("sync", round_no)
        .withColumnRenamed("sync", "round_no")
    )


def backfill_walls(
    store: Store,
    wall_posts: DataFrame,
    page_size: int = MAX_PAGE_SIZE,
    max_pages: int | None = None,
    size_policy: SizePolicy = nearest_size,
    single_mode: SingleMode | None = None,
) -> DataFrame:
    """Load each allowed wall from its saved offset to the end, or up to `max_pages` pages. Returns the progress log.

    A post's page is derived from its position, so all pages are loaded in a single pass rather than sequentially.
    The log has one row per domain and page. It is append-only and written first, so its counts stay correct if a
    later step fails and the job is rerun. `single_mode` works as in `sync_walls`.
    """
    validate_page_size(page_size)
    store.complete_sync()
    offset = col("saved_offset")
    backfill_size = None if max_pages is None else page_size * max_pages
    cursors = get_groups_to_sync(store, single_mode)
    walls = select_posts_near_cursors(
        select_post_metadata(wall_posts, "is_pinned"), cursors, backfill_size
    )
    selected = stage(
        join_lookup(walls, cursors, ["domain"]).filter(
            is_on_page(offset, backfill_size)
        )
    )
    candidates = stage(
        find_insert_candidates(
            selected, prefilter_stored_keys(store.posts.read(), selected)
        )
    )
    posts = stage(with_post_content(candidates, wall_posts, size_policy))
    if single_mode:
        _, failed_domains = _download(store, posts, single_mode)
        posts = anti_join(posts, failed_domains, ["domain"])
        selected = anti_join(selected, failed_domains, ["domain"])

    store.backfill_log.append_missing(
        summarise_progress_by_page(selected, posts, page_size),
        ["domain", "saved_offset"],
    )
    _append(store, posts, single_mode)
    first_page_date = when(
        ~has_started() & is_on_page(offset, page_size), col("newest_date")
    )
    store.save_cursors(
        selected.groupBy("domain").agg(
            (F.max("pos") + 1).alias("saved_offset"),
            F.max(first_page_date).alias("last_post_timestamp"),
        )
    )
    return store.backfill_log.read()


def rewind_cursors(store: Store, wall_posts: DataFrame) -> DataFrame:
    """Rewind each saved offset to the first skipped post, and return the affected groups.

    Offset pagination skips posts when posts before the offset are deleted. After the rewind, later syncs load the
    skipped posts without creating duplicates.
    """
    store.complete_sync()
    cursors = get_active_groups(store.groups.read())
    stored = store.posts.read()
    walls = stage(
        with_positions(
            join_lookup(
                select_post_metadata(wall_posts, "is_pinned"),
                cursors,
                ["domain"],
                "left_semi",
            )
        )
    )
    rewound = stage(
        rewound_cursors(walls, stage(plan_sync(walls, cursors, stored)), stored)
    )
    store.save_cursors(rewound)
    return rewound
