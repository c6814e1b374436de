"""Photo manifest reports: growth over time, frequent photos and label conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
)

from wallglean.functions.values import to_utc_date
from wallglean.schemas import BINARY, DATE, LONG, STRING, struct_of

DAILY_SKETCHES = struct_of(target=STRING, day=DATE, n_rows=LONG, sketch=BINARY)

# A HyperLogLog sketch with 2**14 registers has a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14

# A frequent-items sketch of this size has an error below 0.04% of the total row count, regardless of row order.
MAX_TRACKED_PHOTOS = 10_000

# Per-task frequent-items sketches are merged in this many buckets, so that no single task merges them all.
SKETCH_MERGE_BUCKETS = 64


def find_label_conflicts(manifest: DataFrame) -> DataFrame:
    """Return one row per label for each photo with multiple labels, with that label's share of the photo's posts."""
    label_stats = (
        manifest.filter(col("target").isNotNull())
        .groupBy("id", "target")
        .agg(
            count_distinct("id_increment").alias("n_posts"),
            count_distinct("domain").alias("n_domains"),
            F.min("timestamp").alias("first_posted"),
        )
    )
    # Window partitions stay small: one row per label.
    photo_window = Window.partitionBy("id")
    return label_stats.select(
        "id",
        "target",
        "n_posts",
        "n_domains",
        count("*").over(photo_window).alias("n_labels"),
        "first_posted",
        (col("n_posts") / F.sum("n_posts").over(photo_window)).alias("share"),
    ).filter(col("n_labels") > 1)


def daily_sketches(manifest_rows: DataFrame) -> DataFrame:
    """Compute `n_rows` and a HyperLogLog `sketch` of the photo ids per label and write date.

    Store the result and append sketches of new rows incrementally; `estimate_photo_growth` merges them without
    rereading the manifest.
    """
    return manifest_rows.groupBy("target", to_utc_date("written_at").alias("day")).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg("id", HLL_LG_CONFIG_K).alias("sketch"),
    )


def estimate_photo_growth(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct photo counts per label. A day may have any number of sketches."""
    merged_sketches = sketches.groupBy("target", "day").agg(
        F.sum("n_rows").alias("n_rows"), hll_union_agg("sketch").alias("sketch")
    )
    # Window partitions stay small: one row per day.
    cumulative_window = (
        Window.partitionBy("target")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return merged_sketches.select(
        "target",
        "day",
        "n_rows",
        hll_sketch_estimate("sketch").alias("photos_today"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "photos_so_far"
        ),
    )


def find_frequent_photos(manifest: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the photos estimated to make up at least `min_share` of all manifest rows.

    Fixed-size sketches are built in a single pass, so the raw photo ids are never shuffled. The combined error across
    buckets stays within the bound of a single sketch: with the default `min_share`, every photo at 0.2% or more is
    reported, and none below 0.1%.
    """
    max_tracked = lit(MAX_TRACKED_PHOTOS)
    estimates = (
        manifest.groupBy(spark_partition_id() % SKETCH_MERGE_BUCKETS)
        .agg(
            call_function("approx_top_k", col("id"), max_tracked, max_tracked).alias(
                "frequent"
            )
        )
        .select(inline("frequent").alias("id", "count"))
        .groupBy("id")
        .agg(F.sum("count").alias("est_rows"))
    )
    with_total = estimates.withColumn("total_rows", manifest.agg(count("*")).scalar())
    return with_total.filter(col("est_rows") >= min_share * col("total_rows"))
