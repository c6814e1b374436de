"""Reports on data collection, post engagement and reposts between walls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wallglean.reports import collection, engagement, photos, reposts
from wallglean.scratch import scratch_path
from wallglean.sources.inputs import load
from wallglean.sources.tables import Table


def collection_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per group at each pipeline stage, from wall posts to valid image files."""
    table_names = ("wall_groups", "wall_posts", "posts", "manifest_rows", "image_files")
    return collection.build_collection_funnel(
        *(load(spark, data_dir, name) for name in table_names)
    )


def crawl_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find wall offsets that were skipped or read more than once during pagination."""
    return collection.find_pagination_gaps(load(spark, data_dir, "wall_pages"))


def posts_gone_from_wall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored posts that have since been removed from their group's wall."""
    return collection.find_removed_posts(
        *(
            load(spark, data_dir, name)
            for name in ("posts", "wall_posts", "manifest_rows")
        )
    )


def fetch_host_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failures, retries and latency per image host and day."""
    return collection.summarize_host_health(load(spark, data_dir, "image_responses"))


def post_counter_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in likes and views between successive snapshots of each post."""
    return engagement.compute_engagement_deltas(load(spark, data_dir, "wall_pages"))


def label_engagement_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up post counts and engagement by label, group and month, with subtotals."""
    return engagement.build_label_rollup(load(spark, data_dir, "posts"))


def top_posts_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's top ten photo posts by likes."""
    return engagement.get_top_photo_posts(load(spark, data_dir, "posts"))


def approx_engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of likes, views and reposts for each label."""
    return engagement.compute_label_quantiles(load(spark, data_dir, "posts"))


def image_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find photos assigned to more than one label."""
    return photos.find_label_conflicts(load(spark, data_dir, "manifest_rows"))


def approx_distinct_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches of distinct photos and estimate dataset growth from the stored sketches."""
    sketches_table = Table(
        spark, scratch_path(spark, "daily-sketches"), photos.DAILY_SKETCHES
    )
    sketches_table.append(photos.daily_sketches(load(spark, data_dir, "manifest_rows")))
    return photos.estimate_photo_growth(sketches_table.read())


def approx_frequent_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find photos that appear frequently in the manifest."""
    return photos.find_frequent_photos(load(spark, data_dir, "manifest_rows"))


def repost_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the walls that groups repost from and flag those already being collected."""
    return reposts.summarize_repost_sources(load(spark, data_dir, "wall_posts"))


def repost_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each repost to the earliest known post in its repost chain."""
    return reposts.chain_roots(load(spark, data_dir, "wall_posts"))


def repost_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group walls into connected components of the repost graph."""
    return reposts.find_communities(load(spark, data_dir, "wall_posts"))


def repost_source_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wall's PageRank in the repost graph."""
    return reposts.compute_source_pagerank(load(spark, data_dir, "wall_posts"))
