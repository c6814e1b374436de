"""Subcommands that populate and maintain the store of groups and posts."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from wallglean.cli import options
from wallglean.cli.options import (
    PAGE_SIZE_OPTION,
    SIZE_POLICY_OPTION,
    STORE_OPTION,
    Command,
    option,
    required_option,
)
from wallglean.functions.photos import SIZE_POLICIES
from wallglean.jobs import maintenance
from wallglean.jobs.bootstrap import bootstrap, import_tables, replace_groups
from wallglean.jobs.crawl import crawl_walls
from wallglean.jobs.fetch import SingleMode
from wallglean.jobs.ingest import ingest_archive, ingest_with_images
from wallglean.jobs.publish import export_store
from wallglean.jobs.sync import (
    DEFAULT_ROUNDS,
    backfill_walls,
    follow_walls,
    rewind_cursors,
    sync_walls,
)
from wallglean.operators.groups import get_group_labels
from wallglean.schemas import IMAGE_RESPONSES_SCHEMA
from wallglean.sources.hosts import LiveHosts
from wallglean.sources.image_store import ImageStore
from wallglean.sources.inputs import read_input
from wallglean.sources.store import Store
from wallglean.sources.tables import Table
from wallglean.sources.wall_service import (
    DEFAULT_REQUEST_POLICY,
    LiveWallService,
    TokenFile,
)

WALLS_OPTION = required_option("--walls", "snapshot of the walls' posts")
IMAGES_OPTION = option(
    "--images", "single mode: download the posts' photos into this folder first"
)
SINGLE_MODE_OPTIONS = [IMAGES_OPTION, *options.HOST_OPTIONS]


def _build_single_mode(spark: SparkSession, arguments: Namespace) -> SingleMode | None:
    if not arguments.images:
        return None
    return SingleMode(
        options.build_hosts(spark, arguments, arguments.store),
        ImageStore(spark, arguments.images),
    )


def _build_photo_settings(spark: SparkSession, arguments: Namespace) -> dict:
    return {
        "size_policy": SIZE_POLICIES[arguments.size_policy],
        "single_mode": _build_single_mode(spark, arguments),
    }


def init(spark: SparkSession, arguments: Namespace) -> None:
    """Create the groups and posts tables if they do not exist."""
    bootstrap(
        spark, arguments.store, read_input(spark, arguments.groups, "wall_groups")
    )


def set_groups(spark: SparkSession, arguments: Namespace) -> None:
    """Replace the list of groups, preserving the cursors of retained groups."""
    replace_groups(
        Store(spark, arguments.store),
        read_input(spark, arguments.groups, "wall_groups"),
    )


def import_database(spark: SparkSession, arguments: Namespace) -> None:
    """Initialize a store from a database's groups and posts, preserving cursors and row numbers."""
    database = options.build_database(arguments)
    import_tables(
        spark, arguments.store, database.read_groups(spark), database.read_posts(spark)
    )


def export_database(spark: SparkSession, arguments: Namespace) -> None:
    """Insert missing posts and groups into a database and update its cursors, creating tables as needed."""
    export_store(Store(spark, arguments.store), options.build_database(arguments))


def crawl(spark: SparkSession, arguments: Namespace) -> None:
    """Load every allowed group's new posts from the wall service, and backfill some older ones."""
    request_params = options.parse_properties(arguments.parameter or [])
    token_file = TokenFile(arguments.token_file)
    service = LiveWallService(
        arguments.endpoint,
        token_file,
        request_params,
        options.build_request_policy(arguments),
    )
    backfill_pages = None if arguments.to_end else arguments.backfill_pages
    store = Store(spark, arguments.store)
    size_policy = SIZE_POLICIES[arguments.size_policy]
    # The request policy options apply to the wall service here, so the image fetcher uses the default policy.
    fetcher = LiveHosts(
        Table(spark, f"{arguments.store}/image_responses", IMAGE_RESPONSES_SCHEMA)
    )
    single_mode = (
        SingleMode(fetcher, ImageStore(spark, arguments.images))
        if arguments.images
        else None
    )
    crawl_walls(
        store, service, arguments.page_size, backfill_pages, size_policy, single_mode
    ).groupBy("status").count().show()


def ingest(spark: SparkSession, arguments: Namespace) -> None:
    """Load archived wall pages into the posts table."""
    store = Store(spark, arguments.store)
    size_policy = SIZE_POLICIES[arguments.size_policy]
    pages_df = read_input(spark, arguments.pages, "wall_pages")
    if single_mode := _build_single_mode(spark, arguments):
        ingest_with_images(
            store,
            pages_df,
            store.groups.read(),
            single_mode.hosts,
            single_mode.images,
            size_policy,
        )
    else:
        ingest_archive(store, pages_df, store.groups.read(), size_policy)


def sync(spark: SparkSession, arguments: Namespace) -> None:
    """Load every allowed group's new posts and one page of older ones from a snapshot of the walls."""
    wall_posts_df = read_input(spark, arguments.walls, "wall_posts")
    sync_walls(
        Store(spark, arguments.store),
        wall_posts_df,
        arguments.page_size,
        **_build_photo_settings(spark, arguments),
    )


def follow(spark: SparkSession, arguments: Namespace) -> None:
    """Run multiple sync rounds, reloading the groups and the snapshot of the walls each round."""
    follow_walls(
        Store(spark, arguments.store),
        lambda round_no: read_input(spark, arguments.walls, "wall_posts"),
        arguments.rounds,
        arguments.page_size,
        run=arguments.name,
        **_build_photo_settings(spark, arguments),
    )


def backfill(spark: SparkSession, arguments: Namespace) -> None:
    """Backfill every allowed wall in a snapshot from its saved offset to its end."""
    wall_posts_df = read_input(spark, arguments.walls, "wall_posts")
    backfill_walls(
        Store(spark, arguments.store),
        wall_posts_df,
        **_build_photo_settings(spark, arguments),
    )


def rewind(spark: SparkSession, arguments: Namespace) -> None:
    """Rewind each cursor to the first post it skipped in a snapshot."""
    rewind_cursors(
        Store(spark, arguments.store), read_input(spark, arguments.walls, "wall_posts")
    ).show()


def refresh(spark: SparkSession, arguments: Namespace) -> None:
    """Upsert posts from a snapshot of the walls, updating the text and counters of existing posts."""
    store = Store(spark, arguments.store)
    wall_posts_df = read_input(spark, arguments.walls, "wall_posts")
    maintenance.upsert_posts(
        store.posts.read(),
        wall_posts_df,
        store.posts,
        get_group_labels(store.groups.read()),
    )


def compact(spark: SparkSession, arguments: Namespace) -> None:
    """Deduplicate the posts table, rewriting it with one row per post."""
    posts_table = Store(spark, arguments.store).posts
    maintenance.compact_posts(posts_table.read(), posts_table)


def relabel(spark: SparkSession, arguments: Namespace) -> None:
    """Update each stored post with its group's current label."""
    store = Store(spark, arguments.store)
    maintenance.relabel_posts(
        store.posts.read(), get_group_labels(store.groups.read()), store.posts
    )


def migrate(spark: SparkSession, arguments: Namespace) -> None:
    """Rewrite legacy photo lists as strict JSON with corrected dates and paths."""
    store = Store(spark, arguments.store)
    maintenance.migrate_attachments(
        store.posts.read(), store.posts, store.unreadable_lists
    )


COMMANDS = [
    Command(init, [STORE_OPTION, required_option("--groups", "the starting groups")]),
    Command(
        set_groups,
        [STORE_OPTION, required_option("--groups", "the whole new list of groups")],
    ),
    Command(import_database, [STORE_OPTION, *options.DATABASE_OPTIONS]),
    Command(export_database, [STORE_OPTION, *options.DATABASE_OPTIONS]),
    Command(
        crawl,
        [
            STORE_OPTION,
            required_option("--endpoint", "URL that serves wall pages"),
            required_option(
                "--token-file",
                "file with the access token, at this path on every executor",
            ),
            option(
                "--parameter",
                "key=value to add to every request; may be repeated",
                action="append",
            ),
            option(
                "--backfill-pages",
                "pages of older posts per group",
                type=int,
                default=1,
            ),
            option("--to-end", "backfill every wall to its end", action="store_true"),
            PAGE_SIZE_OPTION,
            SIZE_POLICY_OPTION,
            IMAGES_OPTION,
            *options.request_policy_options(DEFAULT_REQUEST_POLICY),
        ],
    ),
    Command(
        ingest,
        [
            STORE_OPTION,
            required_option("--pages", "archive of wall pages"),
            SIZE_POLICY_OPTION,
            *SINGLE_MODE_OPTIONS,
        ],
    ),
    Command(
        sync,
        [
            STORE_OPTION,
            WALLS_OPTION,
            PAGE_SIZE_OPTION,
            SIZE_POLICY_OPTION,
            *SINGLE_MODE_OPTIONS,
        ],
    ),
    Command(
        follow,
        [
            STORE_OPTION,
            WALLS_OPTION,
            option("--rounds", "number of rounds", type=int, default=DEFAULT_ROUNDS),
            option(
                "--name",
                "name of this run; a restart under the same name goes on with it",
                default="follow",
            ),
            PAGE_SIZE_OPTION,
            SIZE_POLICY_OPTION,
            *SINGLE_MODE_OPTIONS,
        ],
    ),
    Command(
        backfill, [STORE_OPTION, WALLS_OPTION, SIZE_POLICY_OPTION, *SINGLE_MODE_OPTIONS]
    ),
    Command(rewind, [STORE_OPTION, WALLS_OPTION]),
    Command(refresh, [STORE_OPTION, WALLS_OPTION]),
    Command(compact, [STORE_OPTION]),
    Command(relabel, [STORE_OPTION]),
    Command(migrate, [STORE_OPTION]),
]
