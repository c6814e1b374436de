"""Grouping near duplicates: SuperMinHash signatures, banding, verification on whole shingle sets, and union-find.

Equal texts are first reduced to one. Texts that agree in a band of their signatures share a bucket, and the groups
come out as if every pair in every bucket had been verified, though no such pairs are ever listed:

1. Each member is verified against its bucket's first. That joins up even a huge family of copies in linear time.
2. Boilerplate draws unrelated texts into crowded buckets. A text leaves those if too few of its shingles occur in any
   other group there, which takes one count per shingle and can lose no link.
3. In the buckets that still span several groups, those outside the largest group are verified against all others.
   A family meets in many bands, so its buckets are pooled where that moves fewer texts.

Verification cuts a large bucket into tiles of bounded size, and a tile returns only enough links to span its groups.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from dataclasses import dataclass, replace
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bool_or,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from wallglean.functions.values import alias_columns
from wallglean.llm.arrays import sizes_to_offsets, is_run_start, window_hashes
from wallglean.llm.batches import as_bytes, with_computed_columns
from wallglean.llm.frames import select_non_null_texts, materialize, join_findings
from wallglean.llm.superminhash import compute_band_keys, compute_signatures
from wallglean.llm.union_find import LINKS, UnionFind, link_to_roots
from wallglean.llm.words import split_words
from wallglean.operators.keyed import latest, join_lookup, union_by_name, within
from wallglean.schemas import BINARY, LONG, struct_of

# When verifying against a bucket's first member, each extra tile replicates only that text, so tiles can be small.
TEXTS_PER_FIRST = 32

_SKETCH = struct_of(n_shingles=LONG, digest=BINARY, buckets=ArrayType(LONG))
_SHINGLES = struct_of(n_shingles=LONG, shingles=ArrayType(LONG))


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are near duplicates if their `shingle_words`-word shingle sets have Jaccard similarity of `percent` or more.

    Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer words forms a single shingle. With
    the default banding, the false negative probability is 0.000005 for a pair at exactly 80 percent similarity and
    0.000000006 at 85 percent.

    The remaining fields only control how work is partitioned. A bucket with more than `crowded_from` members is hot,
    and each side of a tile holds up to about `block_texts` texts and `block_shingles` shingles.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_length: int = 6
    crowded_from: int = 32
    block_texts: int = 128
    block_shingles: int = 200_000


def group_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each document.

    `component_id` is the lowest id in the document's connected component, and the document with that id is kept.
    A text that is null or has no words has no shingles and matches nothing. Texts are never truncated. Duplicate rows
    get the same result. A row with a null `doc_id` matches nothing, has a null `component_id` and is kept. Only
    `doc_id` and `text` are read from `documents`; no other columns are passed through.
    """
    texts = documents.select(col("doc_id").cast("bigint").alias("doc_id"), "text")
    sketches = materialize(
        with_computed_columns(
            texts, partial(_sketch, similarity), _SKETCH, carry_text=False
        )
    )
    is_comparable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    unique_sketches = (
        sketches.filter(is_comparable)
        .groupBy("digest")
        .agg(
            *alias_columns(
                doc_id=F.min("doc_id"),
                n_shingles=first("n_shingles"),
                buckets=first("buckets"),
            )
        )
    )
    roots = _verify_candidate_groups(
        materialize(_bucket_members(unique_sketches)),
        select_non_null_texts(documents),
        similarity,
    )
    components = _with_components(unique_sketches, roots).select("digest", "component")
    component = when(is_comparable, col("component")).otherwise(col("doc_id"))
    result_columns = alias_columns(
        component_id=component, kept=component.eqNullSafe(col("doc_id"))
    )
    return join_lookup(sketches, components, ["digest"], "left").select(
        "doc_id", "n_shingles", *result_columns
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of `documents` whose `doc_id` is kept by `group_near_duplicates`, unchanged."""
    keep_flags = (
        group_near_duplicates(documents, similarity)
        .groupBy("doc_id")
        .agg(bool_or("kept").alias("kept"))
    )
    joined, duplicate_col = join_findings(
        documents, materialize(keep_flags.filter(~col("kept")).select("doc_id"))
    )
    return joined.filter(duplicate_col.isNull()).drop(duplicate_col)


def _hash_shingles(
    similarity: SimilarityConfig, lowercased_texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated into one array, and the shingle count per text."""
    words = split_words(lowercased_texts)
    hashes, shingle_sets = words.hashes(), []
    for start, end in pairwise(words.bounds.tolist()):
        shingles = np.sort(
            window_hashes(
                hashes[start:end], min(similarity.shingle_words, end - start) or 1
            )
        )
        shingle_sets.append(shingles[is_run_start(shingles)])
    return np.concatenate(shingle_sets), np.array(
        [len(shingles) for shingles in shingle_sets]
    )


def _list_shingles(similarity: SimilarityConfig, texts: pa.Array) -> pa.RecordBatch:
    shingles, sizes = _hash_shingles(similarity, pc.ascii_lower(texts))
    shingle_lists = pa.ListArray.from_arrays(
        sizes_to_offsets(sizes), shingles.view(np.int64)
    )
    return pa.record_batch([sizes, shingle_lists], _SHINGLES.names)


def _sketch(similarity: SimilarityConfig, texts: pa.Array) -> pa.RecordBatch:
    texts = pc.ascii_lower(texts)
    shingles, sizes = _hash_shingles(similarity, texts)
    signatures = compute_signatures(
        shingles, sizes, similarity.bands * similarity.band_length
    )
    buckets = pa.array(list(compute_band_keys(signatures, similarity.bands)))
    return pa.record_batch(
        [sizes, [hashlib.sha256(text).digest() for text in as_bytes(texts)], buckets],
        _SKETCH.names,
    )


def _bucket_members(unique_sketches: DataFrame) -> DataFrame:
    """Return the members of each `bucket` that has more than one, with the bucket's lowest id as `first`."""
    entries = unique_sketches.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        *alias_columns(first=F.min("doc_id"), size=F.count("*"))
    )
    return join_lookup(
        entries, buckets.filter(col("size") > 1).drop("size"), ["bucket"]
    )


def _with_components(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = join_lookup(df, roots.toDF("doc_id", "component"), ["doc_id"], "left")
    return joined.withColumn("component", coalesce("component", "doc_id"))


def _verify_candidate_groups(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    texts = materialize(
        texts.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    is_first = col("doc_id") == col("first")
    members_by_first = members.select(
        "doc_id",
        "n_shingles",
        *alias_columns(bucket=col("first"), component=col("doc_id"), is_probe=is_first),
    )
    roots = link_to_roots(
        _verify(
            materialize(members_by_first.distinct()),
            texts,
            replace(similarity, block_texts=TEXTS_PER_FIRST),
        )
    )
    unresolved = materialize(
        _find_unresolved_members(_with_components(members.filter(~is_first), roots))
    )
    if unresolved.isEmpty():
        return roots
    new_edges = _verify(
        _merge_buckets_by_component(
            _prune_hot_buckets(unresolved, texts, similarity), similarity
        ),
        texts,
        similarity,
    )
    return roots if new_edges.isEmpty() else link_to_roots(roots.union(new_edges))


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members and `size` of multi-component buckets, flagging those outside the `largest` as probes."""
    largest_component = F.max(struct("count", "component"))["component"]
    unresolved_buckets = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            *alias_columns(
                largest=largest_component,
                size=F.sum("count"),
                n_components=F.count("*"),
            )
        )
        .filter(col("n_components") > 1)
    )
    joined = join_lookup(
        members.select("doc_id", "n_shingles", "bucket", "component"),
        unresolved_buckets,
        ["bucket"],
    )
    return joined.withColumn("is_probe", col("component") != col("largest")).drop(
        "n_components"
    )


def _prune_hot_buckets(
    unresolved: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop hot-bucket members from `unresolved` if they share too few shingles with other components in hot buckets.

    Near duplicates share at least `percent` of each text's shingles. Hash collisions can only retain extra members.
    """
    is_hot = col("size") > similarity.crowded_from
    hot_members = unresolved.filter(is_hot)
    if hot_members.isEmpty():
        return unresolved
    hot_texts = texts.join(
        materialize(hot_members.select("doc_id", "component").distinct()), "doc_id"
    )
    shingle_lists = materialize(
        with_computed_columns(
            hot_texts, partial(_list_shingles, similarity), _SHINGLES, carry_text=False
        )
    )
    shingles = shingle_lists.select(
        "doc_id", "n_shingles", "component", explode("shingles").alias("shingle")
    )
    shared_flags = shingles.groupBy("shingle").agg(
        (F.min("component") != F.max("component")).alias("are_several")
    )
    candidates = (
        join_lookup(
            shingles, shared_flags.filter("are_several"), ["shingle"], "left_semi"
        )
        .groupBy("doc_id", "n_shingles")
        .count()
        .filter(100 * col("count") >= similarity.percent * col("n_shingles"))
    )
    remaining = unresolved.filter(~is_hot).union(
        within(hot_members, materialize(candidates), ["doc_id"])
    )
    return materialize(_find_unresolved_members(remaining))


def _merge_buckets_by_component(
    unresolved: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Merge buckets with the same largest component, unless that increases the total number of texts across tiles."""
    unmerged = unresolved.drop("size").withColumn("is_pooled", lit(False))
    layouts = union_by_name(
        unmerged,
        unmerged.withColumns(
            {"bucket": col("largest"), "is_pooled": lit(True)}
        ).distinct(),
    )
    n_texts = F.count("*") * ceil(count_if("is_probe") / similarity.block_texts)
    costs = (
        layouts.groupBy("largest", "is_pooled", "bucket")
        .agg(n_texts.alias("n_texts"))
        .groupBy("largest", "is_pooled")
        .agg(F.sum("n_texts").alias("n_texts"))
    )
    cheapest_layouts = latest(costs, ["largest"], [-col("n_texts"), "is_pooled"])
    return materialize(
        join_lookup(layouts, cheapest_layouts, ["largest", "is_pooled"], "left_semi")
    )


def _verify(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each probe with the rest of its bucket and return edges connecting the components of similar pairs."""
    is_probe = col("is_probe")

    def count_blocks(condition: Column) -> Column:
        blocks_by_shingles = (
            F.sum(when(condition, col("n_shingles"))) / similarity.block_shingles
        )
        return ceil(
            greatest(
                blocks_by_shingles, count_if(condition) / similarity.block_texts, lit(1)
            )
        )

    block_counts = members.groupBy("bucket").agg(
        *alias_columns(
            n_probing=count_blocks(is_probe), n_other=count_blocks(~is_probe)
        )
    )
    n_probe_blocks = col("n_probing")
    n_other_blocks = col("n_other")
    id_hash = xxhash64("doc_id")
    block_id = when(is_probe, pmod(id_hash, n_probe_blocks)).otherwise(
        n_probe_blocks + pmod(id_hash, n_other_blocks)
    )
    last_partner_block = (
        when(is_probe, n_probe_blocks + n_other_blocks).otherwise(n_probe_blocks) - 1
    )
    tiles = (
        join_lookup(members, block_counts, ["bucket"])
        .join(texts, "doc_id")
        .withColumn(
            "partner",
            explode(array_remove(sequence(lit(0), last_partner_block), block_id)),
        )
        .withColumns(
            {"low": least(block_id, "partner"), "high": greatest(block_id, "partner")}
        )
        .select("bucket", "low", "high", "component", "is_probe", "text")
    )

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(similarity, tile)

    return materialize(
        tiles.groupBy("bucket", "low", "high").applyInArrow(find_edges, LINKS)
    )


def _find_tile_edges(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    tile = tile.sort_by([("is_probe", "descending")])
    members = list(
        zip(
            tile["component"].to_pylist(),
            _build_shingle_bitsets(as_bytes(tile["text"]), similarity.shingle_words),
        )
    )
    union_find = UnionFind()
    for index, (component, (size, bits)) in enumerate(
        members[: sum(tile["is_probe"].to_pylist())]
    ):
        for other_component, (other_size, other_bits) in members[index + 1 :]:
            if union_find.find(component) != union_find.find(other_component):
                n_common = (bits & other_bits).bit_count()
                if 100 * n_common >= similarity.percent * (
                    size + other_size - n_common
                ):
                    union_find.unite(component, other_component)
    return pa.table(union_find.links())


def _build_shingle_bitsets(
    texts: list[bytes], shingle_words: int
) -> list[tuple[int, int]]:
    """Return each text's shingle count and a bitset of its shared shingles, compared by words rather than hashes."""
    shingle_ids = defaultdict(count().__next__)
    shingle_sets = []
    for text in texts:
        words = text.lower().split()
        shingles = set(
            map(
                b" ".join,
                zip(
                    *(words[start:] for start in range(min(shingle_words, len(words))))
                ),
            )
        )
        shingle_sets.append(
            np.fromiter(map(shingle_ids.__getitem__, shingles), np.int64)
        )
    is_shared = np.bincount(np.concatenate(shingle_sets)) > 1
    bit_positions = np.cumsum(is_shared)

    def to_bitset(shingles: np.ndarray) -> int:
        flags = np.bincount(bit_positions[shingles[is_shared[shingles]]]) > 0
        return int.from_bytes(np.packbits(flags, bitorder="little"), "little")

    return [(len(shingles), to_bitset(shingles)) for shingles in shingle_sets]
