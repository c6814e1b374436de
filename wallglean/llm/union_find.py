"""Find connected components using union-find within tasks and pointer jumping across them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, coalesce, col, count, posexplode

from wallglean.llm.batches import rows_to_batch, iter_rows
from wallglean.llm.frames import materialize
from wallglean.operators.keyed import join_lookup
from wallglean.schemas import LONG, struct_of

# Each edge points from the larger id to the smaller.
LINKS = struct_of(node=LONG, parent=LONG)

# A task flushes its forest at this size and starts a new one; the next iteration merges them.
NODES_PER_FOREST = 500_000


class UnionFind:
    """Disjoint sets of ids, each represented by its smallest member."""

    def __init__(self) -> None:
        self.parents: dict[int, int] = {}

    def find(self, node: int) -> int:
        root = node
        while root in self.parents:
            root = self.parents[root]
        while node != root:
            self.parents[node], node = root, self.parents[node]
        return root

    def unite(self, first: int, second: int) -> None:
        min_root, max_root = sorted((self.find(first), self.find(second)))
        if min_root != max_root:
            self.parents[max_root] = min_root

    def links(self) -> pa.RecordBatch:
        """Return an edge from each non-root node to its root."""
        return rows_to_batch([(node, self.find(node)) for node in self.parents], LINKS)


def link_to_roots(edges: DataFrame) -> DataFrame:
    """Return one row per non-root `node`, with the smallest id in its connected component as `parent`.

    Edges are partitioned by their larger endpoint to avoid skew on the root of a large component.
    Each iteration is materialized to shared storage and halves all path lengths.
    """
    while True:
        forest = materialize(
            edges.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_contract_edges, LINKS)
        )
        if _is_flat(forest):
            return forest
        grandparents = (
            forest.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        joined = join_lookup(forest, grandparents, ["parent"], "left")
        edges = joined.select("node", coalesce("grandparent", "parent").alias("parent"))


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    forest, previous = UnionFind(), None
    for node, parent in iter_rows(batches):
        if node != previous and len(forest.parents) >= NODES_PER_FOREST:
            yield forest.links()
            forest = UnionFind()
        forest.unite(node, parent)
        previous = node
    yield forest.links()


def _is_flat(forest: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    nodes = forest.select(posexplode(array("node", "parent")).alias("side", "id"))
    counts = nodes.groupBy("id").agg(
        bool_or(col("side") == 0).alias("has_parent"), count("*").alias("n_uses")
    )
    return counts.filter(col("has_parent") & (col("n_uses") > 1)).count() == 0
