"""SuperMinHash, union-find and the groups of near duplicates, against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    generate_corpus_with_duplicates,
    edited,
    create_documents_df,
    generate_text,
)
from wallglean.llm import near_dedup, superminhash, union_find
from wallglean.llm.arrays import GOLDEN_GAMMA, mix_bits
from wallglean.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from wallglean.llm.superminhash import compute_signatures
from wallglean.llm.union_find import LINKS, link_to_roots


def find_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def brute_force(rows, shingle_size):
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
            if words
        }
    pairs = combinations([doc_id for doc_id in shingles if shingles[doc_id]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    component_ids = find_connected_components(shingles, edges)
    return {
        doc_id: (
            len(shingles[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in shingles
    }


def signature_without_early_stop(elements, length):
    signature = [2**64 - 1] * length
    for seed in mix_bits(elements):
        slots = list(range(length))
        for rank, random_bits in enumerate(
            mix_bits(
                seed + np.arange(1, length + 1, dtype=np.uint64) * GOLDEN_GAMMA
            ).tolist()
        ):
            swap_index = rank + (random_bits % 2**24 * (length - rank) >> 24)
            slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
            signature[slots[rank]] = min(
                signature[slots[rank]], rank << 40 | random_bits >> 24
            )
    return signature


@pytest.fixture
def verified_ids(monkeypatch):
    """Record the `doc_id` of every input bucket member, with one list per verification pass."""
    ids_per_pass = []
    original_verify = near_dedup._verify

    def verify_spy(members_df, *args):
        ids_per_pass.append([row.doc_id for row in members_df.collect()])
        return original_verify(members_df, *args)

    monkeypatch.setattr(near_dedup, "_verify", verify_spy)
    return ids_per_pass


def test_early_stopping_does_not_change_signatures(monkeypatch):
    monkeypatch.setattr(superminhash, "ELEMENTS_PER_PASS", 100)
    sets = [np.arange(size, 2 * size, dtype=np.uint64) for size in (1, 0, 7, 300, 40)]
    signatures = compute_signatures(
        np.concatenate(sets), np.array([len(elements) for elements in sets]), 24
    )
    assert signatures.tolist() == [
        signature_without_early_stop(elements, 24) for elements in sets
    ]


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    trials, length, jaccard = 600, 128, 0.5
    starts = 1000 * np.arange(trials)[:, None]
    left, right = (
        compute_signatures(
            (starts + np.arange(offset, offset + 30)).ravel(),
            np.full(trials, 30),
            length,
        )
        for offset in (0, 10)
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(jaccard, abs=0.005)
    assert estimates.var() < 0.7 * jaccard * (1 - jaccard) / length


def test_union_find_merges_path_and_star_graphs_across_partitions(
    spark, configure, monkeypatch
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    monkeypatch.setattr(union_find, "NODES_PER_FOREST", 30)
    path = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(200, 300)),
        (-5, 900),
        (-5, 900),
    ]
    expected_roots = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    roots_df = link_to_roots(
        spark.createDataFrame([(max(edge), min(edge)) for edge in edges], LINKS)
    )
    assert sorted(roots_df.collect()) == sorted(
        (node, root) for node, root in expected_roots.items() if node != root
    )


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(2),
        SimilarityConfig(5, block_shingles=2000),
        SimilarityConfig(3, crowded_from=3, block_texts=2),
    ],
    ids=["whole buckets", "few shingles per tile", "few texts per tile"],
)
def test_matches_brute_force(spark, similarity):
    near_duplicates = [
        edited(generate_text(7, 150), seed, 1 + seed % 9) for seed in range(60)
    ]
    sliding_windows = [
        " ".join(generate_text(8, 400).split()[start : start + 100])
        for start in range(0, 200, 9)
    ]
    short_texts = ["One", " ONE ", "Éa", "éa", "a b c d", "A  b\nc d", *EDGE_CASE_TEXTS]
    extra_texts = [*near_duplicates, *sliding_windows, *short_texts]
    rows = [
        *generate_corpus_with_duplicates(),
        *zip(random.Random(1).sample(range(1000, 2000), len(extra_texts)), extra_texts),
    ]
    result_df = group_near_duplicates(create_documents_df(spark, rows), similarity)
    assert collect_by_doc_id(
        result_df, "n_shingles", "component_id", "kept"
    ) == brute_force(rows, similarity.shingle_words)


def test_finds_duplicate_pair_when_first_member_of_each_bucket_matches_neither(spark):
    words = [f"w{i}" for i in range(100)]
    near_misses = [
        " ".join([*words, *(f"d{seed}x{i}" for i in range(30))]) for seed in range(25)
    ]
    rows = [
        *enumerate(near_misses),
        (100, " ".join(words)),
        (101, " ".join(words[:80])),
        (102, " ".join(words[21:])),
    ]
    components = collect_by_doc_id(
        group_near_duplicates(
            create_documents_df(spark, rows), SimilarityConfig(shingle_words=1)
        ),
        "component_id",
    )
    assert components == {
        doc_id: 100 if doc_id == 101 else doc_id for doc_id, _ in rows
    }


def test_skips_comparisons_between_texts_sharing_only_boilerplate(spark, verified_ids):
    boilerplate = [f"w{i}" for i in range(78)]
    texts = [
        " ".join([*boilerplate, *(f"own{seed}x{i}" for i in range(22))])
        for seed in range(300)
    ]
    rows = [
        *enumerate(texts),
        (1000, " ".join(boilerplate)),
        (1001, " ".join(boilerplate[1:])),
    ]
    result_df = group_near_duplicates(
        create_documents_df(spark, rows),
        SimilarityConfig(shingle_words=1, crowded_from=1),
    )
    assert collect_by_doc_id(
        result_df, "n_shingles", "component_id", "kept"
    ) == brute_force(rows, 1)
    assert set(verified_ids[1]) == {1000, 1001}


def test_cluster_colliding_in_multiple_bands_is_verified_once(spark, verified_ids):
    words = [f"w{i}" for i in range(100)]
    near_miss_rows = [(100, " ".join(words[:79])), (101, " ".join(words[21:]))]
    rows = [
        *enumerate(" ".join([*words, f"own{seed}"]) for seed in range(50)),
        *near_miss_rows,
    ]
    result_df = group_near_duplicates(
        create_documents_df(spark, rows), SimilarityConfig(shingle_words=1)
    )
    assert collect_by_doc_id(
        result_df, "n_shingles", "component_id", "kept"
    ) == brute_force(rows, 1)
    assert 100 in verified_ids[1] and len(verified_ids[1]) == len(set(verified_ids[1]))


def test_drop_near_duplicates_keeps_min_id_and_unmatched_rows(spark):
    text = generate_text(1, 200)
    rows = [
        (None, text),
        (1, text),
        (1, text),
        (2, edited(text, 0, 1)),
        (3, None),
        (4, None),
        (5, text.upper()[:50]),
    ]
    assert drop_near_duplicates(create_documents_df(spark, rows)).orderBy(
        "doc_id"
    ).collect() == [*rows[:3], *rows[4:]]
