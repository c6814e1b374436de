"""Tests for suffix automata and passage deduplication against brute-force references."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    collect_by_doc_id,
    generate_corpus_with_duplicates,
    create_documents_df,
    generate_text,
)
from wallglean.llm import passage_dedup
from wallglean.llm.passage_dedup import remove_repeated_passages
from wallglean.llm.suffix_automaton import SuffixAutomaton

WORDS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=14)


def brute_force(rows, min_words):
    seen, expected = set(), {}
    for doc_id, text in sorted(rows):
        words = (text or "").encode().split()
        windows = [
            tuple(words[start : start + min_words])
            for start in range(len(words) - min_words + 1)
        ]
        removed_positions = {
            start + i
            for start, window in enumerate(windows)
            if window in seen
            for i in range(min_words)
        }
        retained_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        expected[doc_id] = (
            retained_words,
            len(words),
            len(removed_positions),
            sum(pos - 1 not in removed_positions for pos in removed_positions),
        )
        seen.update(windows)
    return expected


def collect_results(result_df):
    rows_by_id = collect_by_doc_id(result_df, "text", "n_words", "n_removed", "n_spans")
    return {
        doc_id: ((text or "").encode().split(), *counts)
        for doc_id, (text, *counts) in rows_by_id.items()
    }


@given(st.lists(WORDS, max_size=5), WORDS, st.integers(0, 5))
def test_matching_statistics_count_only_earlier_documents(passages, words, doc_id):
    automaton = SuffixAutomaton()
    for source_id, passage in enumerate(passages):
        automaton.add(passage, source_id)
    earlier_text = b"|".join(map(b"".join, passages[:doc_id]))
    ends = range(1, len(words) + 1)
    expected = [
        max(n for n in range(end + 1) if b"".join(words[end - n : end]) in earlier_text)
        for end in ends
    ]
    assert (
        list(
            SuffixAutomaton.from_bytes(automaton.to_bytes()).matching_statistics(
                words, doc_id
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    ("min_words", "shard_words", "broadcast_words"),
    [(13, 100_000, 200_000), (13, 200, 0), (4, 200, 700)],
    ids=["all broadcast", "none broadcast", "some broadcast"],
)
def test_matches_brute_force(spark, min_words, shard_words, broadcast_words):
    rows = generate_corpus_with_duplicates()
    result_df = remove_repeated_passages(
        create_documents_df(spark, rows), min_words, shard_words, broadcast_words
    )
    assert collect_results(result_df) == brute_force(rows, min_words)


def test_limits_fan_out_per_source_for_heavily_duplicated_text(spark, monkeypatch):
    monkeypatch.setattr(passage_dedup, "READERS_PER_HOLDER", 4)
    rows = [(doc_id, generate_text(1, 30)) for doc_id in range(90)]
    candidate_pairs_df = passage_dedup._find_candidate_chunk_pairs(
        create_documents_df(spark, rows), 13
    )
    assert (
        max(
            row["count"]
            for row in candidate_pairs_df.groupBy("source_id").count().collect()
        )
        <= 8
    )
    assert collect_results(
        remove_repeated_passages(create_documents_df(spark, rows))
    ) == brute_force(rows, 13)


def test_preserves_whitespace_and_deduplicates_only_across_doc_ids(spark):
    rows = [
        (1, "a b c a b c"),
        (1, "a b c a b c"),
        (2, " x\ty\n\na  b c z\n"),
        (None, "a b c"),
        (3, None),
    ]
    result_df = remove_repeated_passages(
        create_documents_df(spark, rows), min_words=3
    ).orderBy("doc_id")
    assert [row.text for row in result_df.collect()] == [
        "a b c",
        "a b c a b c",
        "a b c a b c",
        " x\ty\n\nz\n",
        None,
    ]


def test_texts_sharing_a_doc_id_are_deduplicated_independently(spark):
    rows = [(1, "a b c"), (2, "a b c d e"), (2, "v w a b c"), (2, "v w x y z")]
    result_df = remove_repeated_passages(create_documents_df(spark, rows), min_words=3)
    assert sorted(row.text for row in result_df.collect()) == [
        "a b c",
        "d e",
        "v w ",
        "v w x y z",
    ]
