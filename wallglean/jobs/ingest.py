"""Load archived wall pages into the posts table.

Each run records its pages in `loaded_pages`, then appends their posts under the same batch name. Pages count as loaded
only once the posts table has committed that batch, so each page is loaded exactly once regardless of where a run fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline, lit

from wallglean.functions.files import MAIN_SUFFIX, SINGLE_MODE_SUFFIX, is_safe_label
from wallglean.functions.photos import SizePolicy, nearest_size
from wallglean.functions.values import zero_if_null
from wallglean.jobs.fetch import SingleMode
from wallglean.operators.groups import get_group_labels
from wallglean.operators.keyed import join_lookup, union_by_name, anti_join
from wallglean.operators.normalise import flatten_posts, original_first, with_photo_text
from wallglean.operators.pages import (
    REJECTED_PAGES_SCHEMA,
    is_valid_page,
    explode_page_items,
    parse_pages,
    rejected_pages,
    drop_valid_page_bodies,
)
from wallglean.scratch import stage
from wallglean.sources.hosts import Hosts
from wallglean.sources.image_store import ImageStore
from wallglean.sources.store import Store
from wallglean.sources.tables import new_batch_name

# Columns that identify a post's position in the archive.
POSITION_COLUMNS = ("request_id", "item_index", "is_original")


def _archive_order() -> list[Column | str]:
    return ["request_id", "item_index", original_first()]


def _read_new_pages(
    store: Store, pages: DataFrame, labels: DataFrame, size_policy: SizePolicy
) -> tuple[DataFrame, DataFrame]:
    """Return the labelled domains' pages not yet loaded, and their flattened posts. Parses the JSON once for both."""
    committed = store.posts.committed_batches()
    loaded = store.loaded_pages.read(
        [batch for batch in store.loaded_pages.batches() if batch in committed]
    )
    parsed = parse_pages(
        join_lookup(pages.join(loaded, "request_id", "left_anti"), labels, ["domain"])
    )
    items = explode_page_items(drop_valid_page_bodies(parsed), keep_empty=True)
    rows = stage(flatten_posts(items, size_policy))
    is_first_on_page = (zero_if_null("item_index") == 0) & ~col("is_original")
    return rows.filter(is_first_on_page), rows.filter(col("item_index").isNotNull())


def _commit(store: Store, pages: DataFrame, posts: DataFrame, suffix: str) -> DataFrame:
    batch = new_batch_name()
    store.loaded_pages.append(pages, batch)
    return store.posts.append_and_read(
        with_photo_text(store.number_posts(posts, _archive_order()), suffix), batch
    )


def ingest_archive(
    store: Store,
    pages: DataFrame,
    groups: DataFrame,
    size_policy: SizePolicy = nearest_size,
) -> DataFrame:
    """Append posts from the allowed groups' valid pages that are not loaded yet, and return the rows as stored.

    Rows get sequential ids in archive order, each original before its repost. Posts are not deduplicated across
    pages. Error and malformed pages are written to `rejected_pages`.
    """
    parsed, posts = _read_new_pages(store, pages, get_group_labels(groups), size_policy)
    store.rejected_pages.append_missing(rejected_pages(parsed), ["request_id"])
    return _commit(store, parsed.filter(is_valid_page()), posts, MAIN_SUFFIX)


def ingest_with_images(
    store: Store,
    pages: DataFrame,
    groups: DataFrame,
    fetcher: Hosts,
    images: ImageStore,
    size_policy: SizePolicy = nearest_size,
) -> DataFrame:
    """Ingest in single mode: like `ingest_archive`, but download the photos to `<label>/img_<id>.jpg` first.

    A page's posts are appended only if all its downloads succeed, so every stored path points to an existing file.
    Other pages are recorded in `rejected_pages` and retried on the next run. Groups whose label is not a safe folder
    name are skipped. Returns one row per photo, with `page_stored` and, if downloaded, its `path` and `n_bytes`.
    """
    images.check_writable()
    labels = get_group_labels(groups).filter(is_safe_label(col("target")))
    parsed, posts = _read_new_pages(store, pages, labels, size_policy)
    requests = posts.select(*POSITION_COLUMNS, "target", inline("photos")).drop("date")
    photos = SingleMode(fetcher, images).download(requests, _archive_order())
    failed_photos = photos.filter(col("path").isNull())
    failed_pages = failed_photos.select(
        "request_id", lit("download_failed").alias("reason")
    ).distinct()

    incomplete_pages = parsed.join(failed_pages, "request_id").select(
        REJECTED_PAGES_SCHEMA.names
    )
    store.rejected_pages.append_missing(
        union_by_name(rejected_pages(parsed), incomplete_pages), ["request_id"]
    )
    complete_pages = anti_join(
        parsed.filter(is_valid_page()), failed_pages, ["request_id"]
    )
    _commit(
        store,
        complete_pages,
        anti_join(posts, failed_pages, ["request_id"]),
        SINGLE_MODE_SUFFIX,
    )
    return photos.join(failed_pages, "request_id", "left").select(
        *POSITION_COLUMNS,
        "att_index",
        "target",
        col("id").alias("photo_id"),
        "link",
        "path",
        "n_bytes",
        col("reason").isNull().alias("page_stored"),
    )
