"""Queries over walls, archived pages and the control table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wallglean.functions.photos import nearest_size, sequential_size
from wallglean.functions.values import epoch_to_timestamp
from wallglean.jobs import bootstrap, sync
from wallglean.jobs.fetch import SingleMode
from wallglean.operators import groups, normalise, pages, walls
from wallglean.scratch import scratch_path
from wallglean.sources.hosts import RecordedHosts
from wallglean.sources.image_store import ImageStore
from wallglean.sources.inputs import load
from wallglean.sources.store import Store

# Cutoff per sync round in epoch seconds: midnight UTC on 22 and 27 December 2023, then no cutoff.
_FOLLOWED_UNTIL = (1_703_203_200, 1_703_635_200, None)


def active_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups to collect, one row per domain, with label and cursor."""
    return groups.get_active_groups(load(spark, data_dir, "wall_groups"))


def store_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a new store twice to simulate a collector restart, and return its groups."""
    store_path = scratch_path(spark, "store")
    seed_groups = load(spark, data_dir, "wall_groups")
    bootstrap.bootstrap(spark, store_path, seed_groups)
    return bootstrap.bootstrap(spark, store_path, seed_groups).groups.read()


def cursor_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest cursor updates into the control table and return the result."""
    store = bootstrap.import_tables(
        spark, scratch_path(spark, "store"), groups=load(spark, data_dir, "wall_groups")
    )
    return store.save_cursors(
        groups.get_latest_cursors(load(spark, data_dir, "cursor_updates"))
    )


def response_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response status and next pagination offset for each wall request."""
    classified_pages = pages.classify_pages(load(spark, data_dir, "wall_pages"))
    return classified_pages.select(
        "request_id", "domain", "status", "n_items", "next_offset", "error_msg"
    )


def wall_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every post in the archived pages, with its position on the wall."""
    return pages.summarise_page_posts(load(spark, data_dir, "wall_pages"))


def post_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten wall posts to the scalar columns of the posts table and add a `posted_at` timestamp."""
    return normalise.flatten_scalars(load(spark, data_dir, "wall_posts")).select(
        "domain",
        "id",
        "from_id",
        "owner_id",
        "date",
        *normalise.TEXT_FIELDS,
        "likes_count",
        "views_count",
        "reposts_count",
        epoch_to_timestamp(col("date")).alias("posted_at"),
    )


def repost_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wall posts and their reposted originals, with each original assigned to the reposting group."""
    posts = load(spark, data_dir, "wall_posts").withColumn("wall_id", col("id"))
    return normalise.flatten_scalars(normalise.expand_reposts(posts)).select(
        "domain",
        "wall_id",
        "is_original",
        "id",
        "owner_id",
        "date",
        "text",
        "repost_post_id_from",
    )


def best_image_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the rendition nearest the preferred size for each photo."""
    return normalise.select_photo_sizes(
        load(spark, data_dir, "wall_posts"), nearest_size
    )


def best_image_size_sequential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each photo's rendition using the order-dependent policy of older collections."""
    return normalise.select_photo_sizes(
        load(spark, data_dir, "wall_posts"), sequential_size
    )


def size_policy_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return photos whose rendition changes when switching from the sequential to the nearest-size policy."""
    return normalise.compare_size_policies(
        load(spark, data_dir, "wall_posts"), sequential_size, nearest_size
    )


def post_photo_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the serialised attachment list stored with each post of an allowed group."""
    labelled_posts = groups.with_labels(
        load(spark, data_dir, "wall_posts"), load(spark, data_dir, "wall_groups")
    )
    return normalise.build_photo_lists(labelled_posts)


def label_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label wall posts, returning one row per post and allowed control table entry for its group."""
    labelled_posts = groups.label_by_listing(
        load(spark, data_dir, "wall_posts"), load(spark, data_dir, "wall_groups")
    )
    return labelled_posts.select("domain", "id", "owner_id", "date", "target")


def newer_than_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wall posts newer than their group's cursor timestamp, regardless of wall position."""
    new_posts = walls.filter_newer_than_cursor(
        load(spark, data_dir, "wall_posts"), active_groups(spark, data_dir)
    )
    return new_posts.select(
        "domain", "id", "date", col("last_post_timestamp").alias("cursor_time")
    )


def wall_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspect the first two posts of each wall to detect a pinned post and any new posts."""
    heads = walls.inspect_wall_heads(
        load(spark, data_dir, "wall_posts"), active_groups(spark, data_dir)
    )
    return heads.select("domain", "looks_pinned", "start_offset", "head_date")


def new_post_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wall's contiguous prefix of new posts, with the backfill offset shifted by their count."""
    return walls.find_new_post_prefix(
        load(spark, data_dir, "wall_posts"), active_groups(spark, data_dir)
    )


def backfill_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next page of older posts to backfill for each allowed group."""
    page = walls.select_backfill_page(
        load(spark, data_dir, "wall_posts"), active_groups(spark, data_dir)
    )
    return page.select("domain", "pos", "id", "date", "next_offset")


def initial_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the initial cursor for groups that have not started syncing."""
    return walls.compute_initial_cursors(
        load(spark, data_dir, "wall_posts"), active_groups(spark, data_dir)
    )


def wall_missing_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contiguous ranges of each wall that are missing from the posts table."""
    return walls.find_missing_ranges(
        load(spark, data_dir, "wall_posts"), load(spark, data_dir, "posts")
    )


def _create_scratch_store(spark: SparkSession, data_dir: str) -> Store:
    return bootstrap.import_tables(
        spark,
        scratch_path(spark, "store"),
        load(spark, data_dir, "wall_groups"),
        load(spark, data_dir, "posts"),
    )


def wall_sync_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a copy of the store once, and return the posts that were appended."""
    appended = sync.sync_walls(
        _create_scratch_store(spark, data_dir), load(spark, data_dir, "wall_posts")
    ).posts
    return appended.select(
        "domain",
        "owner_id",
        "id",
        "target",
        "pos",
        "is_original",
        "date",
        "text",
        "likes_count",
    )


def wall_sync_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a copy of the store once, and return the cursors that were committed."""
    cursors = sync.sync_walls(
        _create_scratch_store(spark, data_dir), load(spark, data_dir, "wall_posts")
    ).cursors
    return cursors.drop("sync", "rows_added")


def wall_sync_single_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a copy of the store, download the new posts' photos inline, and return each photo's download result."""
    fetcher = RecordedHosts(load(spark, data_dir, "image_responses"))
    single_mode = SingleMode(fetcher, ImageStore(spark, scratch_path(spark, "images")))
    wall_posts = load(spark, data_dir, "wall_posts")
    return sync.sync_walls(
        _create_scratch_store(spark, data_dir), wall_posts, single_mode=single_mode
    ).photos


def wall_follow_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a copy of the store with two historical wall snapshots and the current one, and return per-round results."""

    def load_wall_snapshot(round_no: int) -> DataFrame:
        cutoff = _FOLLOWED_UNTIL[round_no - 1]
        wall_posts = load(spark, data_dir, "wall_posts")
        return wall_posts.filter(col("date") < cutoff) if cutoff else wall_posts

    return sync.follow_walls(
        _create_scratch_store(spark, data_dir),
        load_wall_snapshot,
        rounds=len(_FOLLOWED_UNTIL),
    )


def wall_cursor_rewind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewind cursors in a copy of the store to posts skipped by pagination, and return the cursors that changed."""
    return sync.rewind_cursors(
        _create_scratch_store(spark, data_dir), load(spark, data_dir, "wall_posts")
    )


def wall_backfill_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full backfill of every allowed wall from scratch, and return per-page progress."""
    reset_groups = groups.reset_cursors(load(spark, data_dir, "wall_groups"))
    store = bootstrap.import_tables(spark, scratch_path(spark, "store"), reset_groups)
    return sync.backfill_walls(store, load(spark, data_dir, "wall_posts"))
