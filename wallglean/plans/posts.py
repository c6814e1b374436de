"""Queries that populate and maintain the posts table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from wallglean.functions.photos import parse_photo_list
from wallglean.functions.values import alias_columns, join_with_spaces
from wallglean.jobs import bootstrap, ingest, maintenance, publish
from wallglean.operators import stored_posts
from wallglean.operators.groups import get_group_labels, get_latest_cursors
from wallglean.schemas import POST_KEY, POSTS_SCHEMA
from wallglean.scratch import scratch_path
from wallglean.sources.database import Database
from wallglean.sources.inputs import load
from wallglean.sources.store import Store
from wallglean.sources.tables import Table

# Config key for the target database's JDBC URL. If unset, queries use a new embedded database.
DATABASE_SETTING = "spark.wallglean.database.url"


def _create_posts_table(spark: SparkSession) -> Table:
    return Table(spark, scratch_path(spark, "posts"), POSTS_SCHEMA)


def _get_database(spark: SparkSession) -> Database:
    url = spark.conf.get(DATABASE_SETTING, None)
    return Database(url) if url else Database.embedded(spark)


def wall_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived pages into a new posts table, and return it with each row's photo links."""
    store = Store(spark, scratch_path(spark, "store"))
    posts_df = ingest.ingest_archive(
        store, load(spark, data_dir, "wall_pages"), load(spark, data_dir, "wall_groups")
    )
    return posts_df.withColumn(
        "links", join_with_spaces(parse_photo_list(col("attachments"))["link"])
    )


def posts_database_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the posts into a relational database and read them back in parallel."""
    database = _get_database(spark)
    publish.export_posts(load(spark, data_dir, "posts"), database)
    return database.read_posts(spark)


def database_write_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the store, update its cursors and re-export it, then return the database's groups with post counts."""
    groups_df = load(spark, data_dir, "wall_groups")
    posts_df = load(spark, data_dir, "posts")
    store = bootstrap.import_tables(
        spark, scratch_path(spark, "store"), groups_df, posts_df
    )
    database = _get_database(spark)
    publish.export_store(store, database)
    store.save_cursors(get_latest_cursors(load(spark, data_dir, "cursor_updates")))
    publish.export_store(store, database)
    agg_exprs = alias_columns(
        n_posts=count("*"), last_id_increment=F.max("id_increment")
    )
    post_stats_df = database.read_posts(spark).groupBy("domain").agg(*agg_exprs)
    return (
        database.read_groups(spark)
        .join(post_stats_df, "domain", "left")
        .fillna({"n_posts": 0})
    )


def posts_append_numbered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append missing wall posts to a copy of the posts table, continuing its `id_increment` sequence."""
    posts_table = _create_posts_table(spark)
    posts_table.create(load(spark, data_dir, "posts"))
    appended_df = maintenance.append_missing_posts(
        posts_table, load(spark, data_dir, "wall_posts")
    )
    return appended_df.select("id_increment", *POST_KEY, "date")


def posts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert current wall post text and engagement counts into the posts table and return the action for each row."""
    existing_df = load(spark, data_dir, "posts")
    wall_posts_df = load(spark, data_dir, "wall_posts")
    merged_df = maintenance.upsert_posts(
        existing_df, wall_posts_df, _create_posts_table(spark)
    )
    return merged_df.select(
        "old_id_increment", *POST_KEY, "action", *stored_posts.REFRESHED_COLUMNS
    )


def posts_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the posts table, rewriting it with one row per post."""
    return maintenance.compact_posts(
        load(spark, data_dir, "posts"), _create_posts_table(spark)
    )


def posts_relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the current group labels to the posts table and return the changed rows."""
    labels_df = get_group_labels(load(spark, data_dir, "wall_groups"))
    return maintenance.relabel_posts(
        load(spark, data_dir, "posts"), labels_df, _create_posts_table(spark)
    )


def attachments_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each post's serialized attachments into typed photo rows."""
    return stored_posts.decode_attachments(load(spark, data_dir, "posts"))


def attachments_migrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the posts table's attachments to strict JSON with corrected dates and paths."""
    rejects_table = Table(spark, scratch_path(spark, "unreadable-lists"))
    migrated_df = maintenance.migrate_attachments(
        load(spark, data_dir, "posts"), _create_posts_table(spark), rejects_table
    )
    return migrated_df.select(
        "id_increment",
        "state",
        "attachments",
        "n_photos",
        "n_dropped",
        "n_dates_cleared",
        "paths",
    )
