"""Iterative graph algorithms.

Each iteration is checkpointed to shared storage, so losing an executor requires recomputing at most one iteration.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from wallglean.functions.values import alias_columns, zero_if_null
from wallglean.operators.keyed import join_lookup, union_by_name
from wallglean.scratch import IterationCheckpointer, stage


def find_chain_roots(pointers: DataFrame) -> DataFrame:
    """Find the root of each node by following `pointers`, which has one (`node`, `end`) row per node.

    Returns `node`, its root as `end` and the number of hops as `depth`; both are null if the chain reaches a cycle.
    Uses pointer jumping, so a chain of length n takes about log n iterations.
    """
    resolved = []
    checkpointer = IterationCheckpointer()
    pending = checkpointer.stage(
        pointers.select(
            "node", "end", *alias_columns(depth=lit(1).cast("bigint"), done=lit(False))
        )
    )
    while True:
        successors = union_by_name(pending, *resolved).select(
            *alias_columns(end=col("node"), next=struct("end", "depth", "done"))
        )
        updated = checkpointer.stage(
            join_lookup(pending, successors, ["end"], "left").select(
                "node",
                coalesce("next.end", "end").alias("end"),
                (col("depth") + zero_if_null("next.depth")).alias("depth"),
                coalesce("next.done", lit(True)).alias("done"),
            )
        )
        is_done = col("done")
        resolved.append(stage(updated.filter(is_done)))
        pending = updated.filter(~is_done)
        # Each iteration resolves the pending node closest to a root, so no progress means only cycles remain.
        if not all(updated.agg(count_if(is_done), count_if(~is_done)).first()):
            return union_by_name(*resolved, pending.select("node")).drop("done")


def _relabel(edges: DataFrame, labels: DataFrame, endpoint: str) -> DataFrame:
    joined = join_lookup(edges, labels.withColumnRenamed("node", endpoint), [endpoint])
    return joined.withColumn(endpoint, col("label")).drop("label")


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoints = least("source", "destination").alias("source"), greatest(
        "source", "destination"
    ).alias("destination")
    return (
        edges.filter(col("source") != col("destination")).select(*endpoints).distinct()
    )


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Set the `label` of each `node` to the node with the smallest hash among itself and its neighbours."""
    endpoints = [col("source"), col("destination")]
    ranked = (
        struct(*alias_columns(rank=xxhash64(endpoint, lit(seed)), node=endpoint))
        for endpoint in endpoints
    )
    return (
        edges.select(
            explode(array(*endpoints)).alias("node"), least(*ranked).alias("best")
        )
        .groupBy("node")
        .agg(min_by("best.node", "best.rank").alias("label"))
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component`, identified by its smallest node, and the component's `size`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the neighbour with the
    smallest hash, which shrinks the graph by a constant factor per iteration regardless of its diameter.
    """
    label_mappings = []
    checkpointer = IterationCheckpointer()
    remaining_edges = checkpointer.stage(_to_undirected(edges))
    for iteration in count():
        if remaining_edges.isEmpty():
            break
        labels = stage(_find_min_hash_neighbours(remaining_edges, seed=iteration))
        label_mappings.append(labels)
        remaining_edges = checkpointer.stage(
            _to_undirected(
                _relabel(
                    _relabel(remaining_edges, labels, "source"), labels, "destination"
                )
            )
        )

    # Compose the label mappings in reverse, starting from the smallest graph, to keep all but the last joins small.
    *earlier_mappings, labelled = [
        nodes.select("node", col("node").alias("label")),
        *label_mappings,
    ]
    for labels in reversed(earlier_mappings):
        final_labels = labelled.select(
            col("node").alias("label"), col("label").alias("final")
        )
        labelled = join_lookup(labels, final_labels, ["label"], "left").select(
            "node", coalesce("final", "label").alias("label")
        )
    labelled = stage(labelled)
    components = labelled.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_lookup(labelled, components, ["label"]).drop("label")


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the weighted PageRank `score`, `in_weight` and `out_weight` of each `node`.

    `edges` has one (`source`, `destination`, `weight`) row per pair. A dangling node distributes its score uniformly
    across all nodes, so its contribution is derived from the residual needed to make the scores sum to 1.
    """
    weight = col("weight")
    node_weights = union_by_name(
        nodes,
        edges.select(col("destination").alias("node"), weight.alias("in_weight")),
        edges.select(col("source").alias("node"), weight.alias("out_weight")),
    )
    weight_sums = (
        zero_if_null(F.sum(name)).alias(name) for name in ("in_weight", "out_weight")
    )
    degrees = stage(node_weights.groupBy("node").agg(*weight_sums))
    n_nodes = max(degrees.count(), 1)
    outgoing = join_lookup(edges.withColumnRenamed("source", "node"), degrees, ["node"])
    # Add zero-weight self-loops so that nodes with no incoming edges are not dropped.
    transitions = stage(
        union_by_name(
            outgoing.select(
                "node",
                "destination",
                (damping * weight / col("out_weight")).alias("share"),
            ),
            degrees.select(
                "node", col("node").alias("destination"), lit(0.0).alias("share")
            ),
        )
    )
    scores = degrees.select("node", lit(1 / n_nodes).alias("score"))
    checkpointer = IterationCheckpointer()
    for _ in range(iterations):
        contributions = checkpointer.stage(
            join_lookup(transitions, scores, ["node"])
            .groupBy(col("destination").alias("node"))
            .agg(F.sum(col("score") * col("share")).alias("received"))
        )
        residual = 1 - contributions.agg(F.sum("received")).scalar()
        scores = contributions.select(
            "node", (col("received") + residual / n_nodes).alias("score")
        )
    return scores.join(degrees, "node")
