"""Engagement reports on likes, views and reposts. Stored posts are deduplicated to the latest row per post."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    bit_count,
    col,
    count,
    count_if,
    desc,
    get,
    grouping_id,
    lit,
    row_number,
    struct,
    try_divide,
    unix_micros,
)

from wallglean.functions.photos import parse_photo_list, filter_valid_photos
from wallglean.functions.values import epoch_month, finite, let, zero_if_null
from wallglean.operators.keyed import union_by_name
from wallglean.operators.ordering import Lag, scan_in_order
from wallglean.operators.pages import explode_page_items, parse_pages
from wallglean.operators.quantiles import approx_percentiles
from wallglean.operators.stored_posts import latest_posts
from wallglean.schemas import COUNTERS, RAW_POST_SCHEMA, pick
from wallglean.scratch import stage

_COUNT_COLUMNS = [f"{name}_count" for name in COUNTERS]


def _finite_or_zero(col_name: str) -> Column:
    return zero_if_null(finite(col(col_name)))


def build_label_rollup(stored_posts: DataFrame) -> DataFrame:
    """Roll up post counts and engagement from label, group and month (`level` 3) to the grand total (`level` 0)."""
    keys = ["target", "domain", "month"]
    measures = {
        "n_posts": count("*"),
        "n_reposts": count_if(col("repost_post_id_from") != ""),
        "n_ads": count_if(col("marked_as_ads") == "1"),
        "likes": F.sum(_finite_or_zero("likes_count")),
        "views": F.sum(_finite_or_zero("views_count")),
        "shares": F.sum(_finite_or_zero("reposts_count")),
    }
    # Pre-aggregate by month, because a rollup replicates each input row once per level.
    monthly_totals = (
        latest_posts(
            stored_posts,
            "target",
            "date",
            "repost_post_id_from",
            "marked_as_ads",
            *_COUNT_COLUMNS,
        )
        .withColumn("month", epoch_month(col("date")))
        .groupBy(*keys)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    # Add a row of zeros so that empty input still produces a grand total.
    zero_row = stored_posts.sparkSession.range(1).select(
        *(lit(0).alias(name) for name in measures)
    )
    level = (len(keys) - bit_count(grouping_id())).alias("level")
    return (
        union_by_name(monthly_totals, zero_row)
        .rollup(*keys)
        .agg(level, *(F.sum(name).alias(name) for name in measures))
        .filter((col("n_posts") > 0) | (col("level") == 0))
        .select(
            "level", *keys, *measures, try_divide("likes", "views").alias("like_rate")
        )
    )


def get_top_photo_posts(stored_posts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each group's `top_n` most liked posts that have a photo, with the first photo's link."""
    photo_summary = let(
        filter_valid_photos(parse_photo_list(col("attachments"))),
        lambda photos: struct(
            array_size(photos).alias("n_photos"), get(photos, 0)["link"].alias("link")
        ),
    )
    posts = latest_posts(
        stored_posts.withColumn("photos", photo_summary),
        "target",
        "likes_count",
        "photos",
    )
    # Spark applies the rank limit in each task before the shuffle, so a large group shuffles `top_n` rows per task.
    rank_window = Window.partitionBy("domain").orderBy(
        desc("likes"), desc("id_increment")
    )
    return (
        posts.filter(col("photos.n_photos") > 0)
        .withColumn("likes", _finite_or_zero("likes_count"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("domain", "place", "id_increment", "id", "target", "likes", "photos.*")
    )


def compute_label_quantiles(stored_posts: DataFrame) -> DataFrame:
    """Compute the exact count and maximum and the approximate p50, p90 and p99 per label and engagement metric."""
    metrics = latest_posts(stored_posts, "target", *_COUNT_COLUMNS).select(
        "target", *(finite(col(f"{name}_count")).alias(name) for name in COUNTERS)
    )
    percentile_exprs = approx_percentiles("value", p50=0.5, p90=0.9, p99=0.99)
    return (
        metrics.unpivot("target", list(COUNTERS), "metric", "value")
        .filter(col("value").isNotNull())
        .groupBy("target", "metric")
        .agg(
            count("*").alias("n"), F.max("value").alias("max_value"), *percentile_exprs
        )
    )


def compute_engagement_deltas(pages: DataFrame) -> DataFrame:
    """Compute the change in likes and views between consecutive archived snapshots of each post."""
    parsed_pages = parse_pages(pages, pick(RAW_POST_SCHEMA, "id", "likes", "views"))
    deduped_items = F.filter(
        "items",
        lambda item, index: array_position(col("items.id"), item["id"]) == index + 1,
    )
    snapshots = stage(
        explode_page_items(parsed_pages.withColumn("items", deduped_items)).select(
            "domain",
            "id",
            "request_id",
            unix_micros("fetched_at").alias("micros"),
            col("likes.count").alias("likes"),
            col("views.count").alias("views"),
        )
    )
    with_previous = scan_in_order(
        snapshots,
        ["domain", "id"],
        ["micros", "request_id"],
        earlier=Lag(struct("micros", "likes", "views")),
    )

    def delta(col_name: str) -> Column:
        return col(col_name) - col("earlier")[col_name]

    elapsed_seconds = delta("micros") / 1_000_000
    return with_previous.filter(col("earlier").isNotNull()).select(
        "domain",
        "id",
        "request_id",
        elapsed_seconds.alias("elapsed_seconds"),
        delta("likes").alias("likes_gain"),
        delta("views").alias("views_gain"),
        try_divide(delta("views") * 3600.0, elapsed_seconds).alias("views_per_hour"),
    )
