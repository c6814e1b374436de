"""Tests comparing the graph algorithms with brute-force reference implementations."""

from random import Random

import numpy as np
import pytest

from tests.awkward_tables import generate_edge_case_tables
from tests.builders import create_dataframe, values
from wallglean.operators.graphs import find_chain_roots, connected_components
from wallglean.plans.reports import repost_source_rank
from wallglean.schemas import LONG, struct_of


def test_find_chain_roots_handles_long_chains_and_cycles(spark):
    parents = {node: node + 1 for node in range(70)} | {
        100: 101,
        101: 102,
        102: 100,
        103: 100,
        104: 104,
        105: 68,
    }

    def find_root(node: int) -> tuple:
        current = node
        for depth in range(len(parents) + 1):
            if current not in parents:
                return node, current, depth
            current = parents[current]
        return node, None, None

    edges_df = create_dataframe(
        spark,
        struct_of(node=LONG, end=LONG),
        ({"node": node, "end": parent} for node, parent in parents.items()),
    )
    assert values(find_chain_roots(edges_df), "node", "end", "depth") == [
        find_root(node) for node in sorted(parents)
    ]


def test_connected_components_on_path_star_and_sparse_graphs(spark):
    rng, nodes = Random(3), range(-300, 300)
    edges = [(node, node + 1) for node in range(-300, -101)] + [
        (0, node) for node in range(-100, 100)
    ]
    edges += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(100)]
    components = {node: {node} for node in nodes}
    for source, destination in edges:
        merged = components[source] | components[destination]
        components.update(dict.fromkeys(merged, merged))

    schema = struct_of(source=LONG, destination=LONG)
    components_df = connected_components(
        spark.range(nodes.start, nodes.stop).toDF("node"),
        create_dataframe(
            spark, schema, (dict(zip(schema.names, edge)) for edge in edges)
        ),
    )
    expected = [
        (node, min(members), len(members)) for node, members in components.items()
    ]
    assert values(components_df, "node", "component", "size") == expected


def test_repost_source_rank_matches_pagerank_power_iteration(spark, awkward_dir):
    edges = [
        (post["owner_id"], ((post["copy_history"] or [None])[0] or {}).get("owner_id"))
        for post in generate_edge_case_tables()["wall_posts"]
    ]
    nodes = sorted({owner for edge in edges for owner in edge} - {None})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, destination in edges:
        if None not in (source, destination) and source != destination:
            weights[nodes.index(source), nodes.index(destination)] += 1
    transition_matrix = np.array(
        [
            row / row.sum() if row.any() else np.full(len(nodes), 1 / len(nodes))
            for row in weights
        ]
    )
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(20):
        scores = 0.15 / len(nodes) + 0.85 * scores @ transition_matrix

    actual = values(
        repost_source_rank(spark, str(awkward_dir)),
        "owner_id",
        "score",
        "in_weight",
        "out_weight",
    )
    assert np.array(actual) == pytest.approx(
        np.column_stack([nodes, scores, weights.sum(0), weights.sum(1)]), rel=1e-12
    )
