"""Test benchmark overlap detection against a brute-force implementation. The benchmark items are synthetic."""

import re

import pytest

from tests.llm.corpora import (
    collect_by_doc_id,
    generate_corpus_with_duplicates,
    create_documents_df,
    generate_text,
)
from wallglean.llm import decontamination
from wallglean.llm.decontamination import (
    ContaminationRule,
    remove_benchmark_spans,
    drop_contaminated,
    measure_contamination,
)

BENCHMARK_ITEMS = [
    (10, generate_text(2, 30)),
    *[(9, generate_text(2, 14))] * 2,
    (3, "Kamilo, TRE!"),
    (4, None),
    (5, "?"),
    (None, "one"),
]
METRIC_COLUMNS = "n_words", "n_hit", "item_ids", "contaminated"


def benchmark(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id bigint, text string")


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(text):
    words = tokenize_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item_text))
        for item_id, item_text in BENCHMARK_ITEMS
        if tokenize_words(item_text)
    ):
        ngram_size = min(len(item_words), 13)
        ngrams = [
            item_words[start : start + ngram_size]
            for start in range(len(item_words) - ngram_size + 1)
        ]
        for start in (
            start
            for start in range(len(words))
            if words[start : start + ngram_size] in ngrams
        ):
            hit_positions.update(range(start, start + ngram_size))
            item_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, item_ids - {None})),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 0])
def test_matches_brute_force_with_and_without_broadcast_join(
    spark, configure, max_broadcast_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    boundary_texts = [
        f"KAMILO-tre {'w ' * 38}",
        f"kamilo tre {'w ' * 39}",
        "kamilo tre kamilo tre",
        generate_text(2, 12),
    ]
    rows = [
        *generate_corpus_with_duplicates(),
        *enumerate([*boundary_texts, generate_text(2, 30).upper()], 2000),
    ]
    rule = ContaminationRule(max_broadcast_bytes=max_broadcast_bytes)
    result_df = measure_contamination(
        create_documents_df(spark, rows), benchmark(spark), rule
    )
    assert collect_by_doc_id(result_df, *METRIC_COLUMNS) == {
        doc_id: brute_force(text) for doc_id, text in rows
    }
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert ("BroadcastHashJoin" in plan) == bool(max_broadcast_bytes)
    assert not re.search("EvalPython|InArrow|InPandas", plan)


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    monkeypatch.setattr(
        decontamination.F,
        "xxhash64",
        lambda *columns: decontamination.F.hash(*columns) % 2,
    )
    rows = [(1, generate_text(2, 20)), (2, generate_text(3, 20))]
    result_df = measure_contamination(
        create_documents_df(spark, rows), benchmark(spark)
    )
    assert collect_by_doc_id(result_df, *METRIC_COLUMNS) == {
        doc_id: brute_force(text) for doc_id, text in rows
    }


def test_removes_contaminated_documents_or_spans(spark):
    rows = [
        (1, "Keep THIS: Kamilo, tre; and\nthis. One"),
        (2, f"{'w ' * 50}kamilo tre"),
        (3, "Clean."),
        (4, None),
    ]
    documents_df = create_documents_df(spark, rows)
    assert (
        sorted(drop_contaminated(documents_df, benchmark(spark)).collect()) == rows[1:]
    )
    cleaned_texts = collect_by_doc_id(
        remove_benchmark_spans(documents_df, benchmark(spark)), "text"
    )
    assert cleaned_texts == {
        1: "Keep THIS: and\nthis. ",
        2: "w " * 50,
        3: "Clean.",
        4: None,
    }


def test_empty_benchmark_produces_no_matches(spark):
    result_df = measure_contamination(
        create_documents_df(spark, [(1, "some words")]), benchmark(spark, [])
    )
    assert collect_by_doc_id(result_df, *METRIC_COLUMNS) == {1: (2, 0, [], False)}


def test_rows_with_duplicate_or_null_ids_are_evaluated_independently(spark):
    rows = [
        (doc_id, text)
        for doc_id in (1, None)
        for text in ("kamilo tre", "kamilo tre", "quite clean")
    ]
    metric_rows = (
        measure_contamination(create_documents_df(spark, rows), benchmark(spark))
        .select("text", *METRIC_COLUMNS)
        .collect()
    )
    assert sorted(metric_rows) == sorted((text, *brute_force(text)) for _, text in rows)
    clean_rows = (
        drop_contaminated(create_documents_df(spark, rows), benchmark(spark))
        .orderBy("doc_id")
        .collect()
    )
    assert clean_rows == [(None, "quite clean"), (1, "quite clean")]
