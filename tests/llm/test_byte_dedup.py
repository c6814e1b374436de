"""Test hash-based suffix sorting and byte-level deduplication against brute-force implementations."""

from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    collect_by_doc_id,
    generate_corpus_with_duplicates,
    create_documents_df,
)
from wallglean.llm import byte_dedup, stretches
from wallglean.llm.arrays import GOLDEN_GAMMA, sizes_to_offsets
from wallglean.llm.byte_dedup import remove_repeated_bytes
from wallglean.llm.suffix_sort import HashedSuffixes, sort_suffixes

SUFFIX = st.lists(st.integers(0, 2), min_size=5, max_size=5)
GROUPS = st.lists(st.lists(SUFFIX, min_size=1, max_size=20), min_size=1, max_size=4)


def brute_force(rows, min_bytes):
    seen, expected = set(), {}
    for doc_id, text in sorted(rows):
        content, removed = (text or "").encode(), set()
        for start in range(len(content) - min_bytes + 1):
            if (window := content[start : start + min_bytes]) in seen:
                removed.update(range(start, start + min_bytes))
            seen.add(window)
        kept_bytes = bytes(
            byte for offset, byte in enumerate(content) if offset not in removed
        )
        expected[doc_id] = (
            kept_bytes,
            len(content),
            len(removed),
            sum(offset - 1 not in removed for offset in removed),
        )
    return expected


@settings(deadline=None)
@given(GROUPS, st.sampled_from([GOLDEN_GAMMA, 1, 0]))
def test_sorts_each_group_despite_hash_collisions(groups, hash_base):
    rows = [row for group in groups for row in group]
    group_offsets = sizes_to_offsets([len(group) for group in groups])
    order, lcp = sort_suffixes(np.array(rows, np.uint8), group_offsets, hash_base)
    for start, end in pairwise(group_offsets):
        expected_order = sorted(range(start, end), key=rows.__getitem__)
        assert order[start:end].tolist() == expected_order
        expected_lcp = (
            len(commonprefix([rows[a], rows[b]])) for a, b in pairwise(expected_order)
        )
        assert lcp[start:end].tolist() == [-1, *expected_lcp]


def test_weak_hash_base_causes_collision():
    suffixes = np.array([[1, 2], [2, 1]], np.uint8)
    first = np.array([0])
    second = np.array([1])
    assert HashedSuffixes(suffixes, 1).common_extensions(first, second) == 2
    assert HashedSuffixes(suffixes, GOLDEN_GAMMA).common_extensions(first, second) == 0


@pytest.mark.parametrize(
    ("min_bytes", "crowded_from"), [(100, 1024), (100, 2), (17, 3), (2, 1024)]
)
def test_matches_brute_force(spark, monkeypatch, min_bytes, crowded_from):
    monkeypatch.setattr(byte_dedup, "SEGMENT_BYTES", 512)
    monkeypatch.setattr(stretches, "STRETCHES_PER_SORT", 200)
    rows = generate_corpus_with_duplicates(seed=min_bytes)
    result_df = remove_repeated_bytes(
        create_documents_df(spark, rows), min_bytes, crowded_from
    )
    assert collect_by_doc_id(
        result_df, "kept_bytes", "n_bytes", "n_removed", "n_spans"
    ) == brute_force(rows, min_bytes)


def test_identical_rows_are_not_deduplicated_against_each_other(spark):
    rows = [
        (1, "abcdefgh"),
        (1, "abcdefgh"),
        (2, "--cdefg--"),
        (None, "abcdefgh"),
        (3, None),
    ]
    result_df = remove_repeated_bytes(
        create_documents_df(spark, rows), min_bytes=5
    ).orderBy("doc_id")
    assert [row.kept_bytes for row in result_df.collect()] == [b"abcdefgh"] * 3 + [
        b"----",
        b"",
    ]


def test_removes_duplicate_spans_per_text_when_doc_id_is_shared(spark):
    rows = [(1, "abcde"), (2, "abcde123"), (2, "456abcde"), (2, "stuvwxyz")]
    result_df = remove_repeated_bytes(create_documents_df(spark, rows), min_bytes=5)
    assert sorted(row.kept_bytes for row in result_df.collect()) == [
        b"123",
        b"456",
        b"abcde",
        b"stuvwxyz",
    ]
