"""Collection completeness reports: per-stage counts, pagination gaps and download failures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    length,
    lit,
    try_divide,
    when,
)

from wallglean.functions.files import link_host
from wallglean.functions.values import is_true, to_utc_date, zero_if_null
from wallglean.operators.images import filter_valid_jpegs, with_main_path
from wallglean.operators.keyed import (
    latest,
    join_lookup,
    union_by_name,
    within,
    anti_join,
)
from wallglean.operators.ordering import Lead, PrecedingSum, scan_in_order
from wallglean.operators.pages import classify_pages
from wallglean.operators.quantiles import exact_percentile
from wallglean.schemas import IMAGE_KEY, POST_KEY
from wallglean.scratch import stage
from wallglean.sources.hosts import is_success


def build_collection_funnel(
    groups: DataFrame,
    wall_posts: DataFrame,
    stored_posts: DataFrame,
    manifest: DataFrame,
    files: DataFrame,
) -> DataFrame:
    """Count the records at each pipeline stage per domain: wall posts, stored posts, queued images and valid files."""
    one = lit(1)
    queued = with_main_path(manifest.select("domain", *IMAGE_KEY).distinct())
    images = join_lookup(
        queued,
        filter_valid_jpegs(files).select("path", one.alias("n_images"), "n_bytes"),
        ["path"],
        "left",
    )
    stage_counts = union_by_name(
        groups.select("domain", "allow"),
        wall_posts.select("domain", one.alias("n_wall")),
        within(wall_posts, stored_posts, POST_KEY).select(
            "domain", one.alias("n_wall_stored")
        ),
        stored_posts.select("domain", one.alias("n_post_rows")),
        images.select(
            "domain",
            one.alias("n_queued"),
            "n_images",
            col("n_bytes").alias("image_bytes"),
        ),
    )
    sum_exprs = (
        zero_if_null(F.sum(name)).alias(name)
        for name in stage_counts.drop("domain", "allow").columns
    )
    return (
        stage_counts.groupBy("domain")
        .agg(is_true(bool_or("allow")).alias("active"), *sum_exprs)
        .withColumn("coverage", try_divide("n_wall_stored", "n_wall"))
    )


def find_pagination_gaps(pages: DataFrame) -> DataFrame:
    """Return the offset ranges of each wall that the archived pages skipped or read more than once.

    Uses a sweep line: each page contributes +1 at its first offset and -1 after its last. The running sum gives the
    read count without exploding pages into individual offsets.
    """
    boundary_deltas = create_map("page_offset", lit(1), "next_offset", lit(-1))
    net_deltas = stage(
        classify_pages(pages)
        .filter(col("n_items") > 0)
        .select("domain", explode(boundary_deltas).alias("first_offset", "step"))
        .groupBy("domain", "first_offset")
        .agg(F.sum("step").alias("step"))
        .filter(col("step") != 0)
    )
    ranges = scan_in_order(
        net_deltas,
        ["domain"],
        ["first_offset"],
        reads_before=PrecedingSum(col("step")),
        end=Lead(col("first_offset")),
    )
    n_reads = col("reads_before") + col("step")
    return ranges.filter(col("end").isNotNull() & (n_reads != 1)).select(
        "domain",
        "first_offset",
        (col("end") - 1).alias("last_offset"),
        n_reads.alias("n_reads"),
        when(n_reads == 0, "skipped").otherwise("repeated").alias("kind"),
    )


def find_removed_posts(
    stored_posts: DataFrame, wall_posts: DataFrame, manifest: DataFrame
) -> DataFrame:
    """Return the stored posts that are no longer on their own wall, with each post's queued photo count."""
    posts = stored_posts.select(*POST_KEY, "id_increment", "target", "date").dropna(
        subset=["owner_id", "id"]
    )
    removed_posts = stage(
        within(
            anti_join(posts, wall_posts, ["domain", "id"]),
            wall_posts,
            ["domain", "owner_id"],
        )
    )
    photo_counts = (
        join_lookup(
            manifest.select("id_increment", col("id").alias("photo_id")),
            removed_posts,
            ["id_increment"],
        )
        .groupBy(*POST_KEY)
        .agg(count_distinct("photo_id").alias("n_images"))
    )
    return (
        latest(removed_posts, POST_KEY, ["id_increment"], n_rows=count("*"))
        .join(photo_counts, list(POST_KEY), "left")
        .select(
            *POST_KEY,
            "n_rows",
            "id_increment",
            "target",
            "date",
            zero_if_null("n_images").alias("n_images"),
        )
    )


def summarize_host_health(responses: DataFrame) -> DataFrame:
    """Summarize download failures, successful retries and p95 latency per image host and day."""
    keys = ["host", "day"]
    attempts = responses.withColumns(
        {"host": link_host(col("link")), "day": to_utc_date("requested_at")}
    )
    status = col("status")
    counts = attempts.groupBy(*keys).agg(
        count("*").alias("n_attempts"),
        count_distinct("link").alias("n_links"),
        count_if(is_success()).alias("n_ok"),
        count_if(is_success() & (col("attempt") > 1)).alias("n_ok_on_retry"),
        count_if(status.isNull()).alias("n_unreachable"),
        count_if(status.between(400, 499)).alias("n_client_errors"),
        count_if(status.between(500, 599)).alias("n_server_errors"),
        zero_if_null(F.sum(when(is_success(), length("body")))).alias("ok_bytes"),
    )
    return counts.join(
        exact_percentile(attempts, keys, "elapsed_ms", 95, "p95_ms"), keys, "left"
    )
