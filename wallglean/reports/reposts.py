"""Repost graph reports. Only a post's first `copy_history` entry is used, since that is its direct source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    min_by,
    struct,
    when,
)

from wallglean.functions.values import alias_columns
from wallglean.operators.graphs import find_chain_roots, connected_components, page_rank
from wallglean.operators.keyed import join_lookup, union_by_name, within
from wallglean.operators.normalise import original_field
from wallglean.operators.ordering import PrecedingSum, scan_in_order
from wallglean.operators.quantiles import exact_percentile
from wallglean.scratch import stage


def summarize_repost_sources(wall_posts: DataFrame) -> DataFrame:
    """Return each source wall's repost count, reach, median repost delay and rank, and whether it is collected."""
    source_key = "source_owner_id"
    reposts = wall_posts.select(
        original_field("owner_id").alias(source_key),
        original_field("id").alias("original_id"),
        "domain",
        "date",
        (col("date") - original_field("date")).alias("delay"),
    ).filter(col(source_key).isNotNull())
    totals = stage(
        reposts.groupBy(source_key).agg(
            count("*").alias("n_reposts"),
            count_distinct("original_id").alias("n_originals"),
            count_distinct("domain").alias("n_domains"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    collected_walls = wall_posts.select(
        col("owner_id").alias(source_key), lit(True).alias("has_wall")
    ).distinct()
    tie_counts = totals.groupBy("n_reposts").count()
    ranks = scan_in_order(
        tie_counts, [], [-col("n_reposts")], n_ahead=PrecedingSum(col("count"))
    )
    source_stats = (
        totals.join(
            exact_percentile(reposts, [source_key], "delay", 50, "median_delay"),
            source_key,
            "left",
        )
        .join(collected_walls, source_key, "left")
        .withColumn("has_wall", col("has_wall").isNotNull())
    )
    return join_lookup(
        source_stats,
        ranks.select("n_reposts", (col("n_ahead") + 1).alias("place")),
        ["n_reposts"],
    )


def chain_roots(wall_posts: DataFrame) -> DataFrame:
    """Return each repost's root (its earliest known original) and chain depth. Both are null for a cycle."""
    owner_id = original_field("owner_id")
    post_id = original_field("id")
    posts = wall_posts.select(
        "domain",
        "id",
        struct("owner_id", "id").alias("node"),
        when(
            owner_id.isNotNull() & post_id.isNotNull(),
            struct(owner_id.alias("owner_id"), post_id.alias("id")),
        ).alias("end"),
    )
    reposts = posts.filter(col("end").isNotNull()).select(
        "domain", "id", col("end").alias("node")
    )
    # Only reposted posts can be ancestors in a chain. If a post appears on several walls, use the minimum domain.
    parents = stage(
        within(posts, reposts, ["node"])
        .groupBy("node")
        .agg(F.min("domain").alias("root_domain"), min_by("end", "domain").alias("end"))
    )
    is_repost = col("end").isNotNull()
    node = col("node")
    chains = union_by_name(
        find_chain_roots(parents.filter(is_repost)),
        parents.filter(~is_repost).select(node, *_zero_depth_chain_columns(node)),
    )
    parent_roots = join_lookup(
        chains, parents.select(node.alias("end"), "root_domain"), ["end"], "left"
    )
    repost_roots = join_lookup(
        reposts,
        parent_roots.withColumn("chain", struct("end", "depth")),
        ["node"],
        "left",
    )
    chain = coalesce("chain", struct(*_zero_depth_chain_columns(node)))
    root_cols = alias_columns(
        root_owner_id=chain["end"]["owner_id"], root_id=chain["end"]["id"]
    )
    return repost_roots.select(
        "domain", "id", *root_cols, "root_domain", (chain["depth"] + 1).alias("depth")
    )


def _zero_depth_chain_columns(node: Column) -> list[Column]:
    return alias_columns(end=node, depth=lit(0).cast("bigint"))


def _build_repost_graph(wall_posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return wall owners as nodes, and reposter-to-source edges weighted by repost count, excluding self-loops."""
    owner_pairs = stage(
        wall_posts.groupBy(
            col("owner_id").alias("source"),
            original_field("owner_id").alias("destination"),
        ).agg(count("*").alias("weight"))
    )
    nodes = (
        owner_pairs.select(explode(array("source", "destination")).alias("node"))
        .dropna()
        .distinct()
    )
    return nodes, owner_pairs.filter(col("source") != col("destination"))


def find_communities(wall_posts: DataFrame) -> DataFrame:
    """Assign each wall owner to its connected component in the repost graph."""
    return connected_components(*_build_repost_graph(wall_posts)).toDF(
        "owner_id", "community_id", "community_size"
    )


def compute_source_pagerank(wall_posts: DataFrame) -> DataFrame:
    """Compute each wall owner's PageRank, which measures how much it is reposted, directly or through other walls."""
    return page_rank(*_build_repost_graph(wall_posts)).withColumnRenamed(
        "node", "owner_id"
    )
