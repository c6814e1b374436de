"""Tests for word counts against a brute-force reference, and for compression ratio thresholds on synthetic bad texts."""

import base64
import random
import re
import textwrap

import pytest

from corpus_pipeline import keep_prose
from tests.llm.corpora import (
    collect_by_doc_id,
    generate_corpus_with_duplicates,
    create_documents_df,
    generate_text,
)
from wallglean.llm.inputs import load
from wallglean.llm.quality_rules import QualityRules, drop_low_quality, measure_quality
from wallglean.llm.queries import quality_measures

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def brute_force(text):
    words = re.findall(WORD_PATTERN, text)
    lines = text.split("\n")
    trigrams = [words[start : start + 3] for start in range(len(words) - 2)]
    n_repeated = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if trigrams.count(trigram) > 1
            for i in range(3)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(
            bool(re.search(WORD_PATTERN, line)) and line in lines[:line_index]
            for line_index, line in enumerate(lines)
        ),
        n_repeated,
        len(words) < 50 or 2 * n_repeated > len(words),
    )


def generate_noise_text(n_bytes):
    return " ".join(
        textwrap.wrap(
            base64.b85encode(random.Random(0).randbytes(n_bytes)).decode(), 30
        )
    )


def test_counts_match_brute_force(spark):
    rows = [
        *generate_corpus_with_duplicates(),
        (-100, "a\n\n \n \na\na \n<b>#*|\r\na"),
        (-101, "a a a a"),
        (-102, generate_text(5, 50)),
    ]
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert collect_by_doc_id(
        measure_quality(create_documents_df(spark, rows)), *columns
    ) == {doc_id: brute_force(text or "") for doc_id, text in rows}


def test_each_failed_rule_reports_its_rejection_reason(spark):
    templated_text = " ".join(
        f"https://example.com/catalogue/items/page?number={i}" for i in range(200)
    )
    cases = [
        *((generate_text(length, length), None) for length in (50, 200, 2000, 20_000)),
        (None, "too_short"),
        (generate_text(1, 49), "too_short"),
        (f"{generate_text(1, 30)} " * 2, "repeated_words"),
        (templated_text, "repetitive"),
        (generate_noise_text(4000), "incompressible"),
        (f"{templated_text} {generate_noise_text(8000)}", "odd_chunks"),
    ]
    documents_df = create_documents_df(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    )
    expected = {
        doc_id: (reason, reason is None) for doc_id, (_, reason) in enumerate(cases)
    }
    assert (
        collect_by_doc_id(measure_quality(documents_df), "reason", "kept") == expected
    )
    assert collect_by_doc_id(drop_low_quality(documents_df), "text") == {
        doc_id: cases[doc_id][0] for doc_id in range(4)
    }


def test_compression_thresholds_depend_on_text_length():
    rules = QualityRules()
    assert [rules.fault(length, 0.85) for length in (200, 20_000)] == [
        None,
        "incompressible",
    ]
    assert [rules.fault(length, 0.25) for length in (200, 20_000)] == [
        "repetitive",
        None,
    ]


def test_compression_rules_reject_most_junk_missed_by_word_counts_without_false_positives(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    metrics_df = quality_measures(spark, data_dir)
    rows = (
        metrics_df.filter("NOT base_failed")
        .join(load(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    low_quality_reasons, high_quality_reasons = (
        [row.reason for row in rows if row.quality == quality] for quality in (0, 1)
    )
    assert low_quality_reasons.count("repetitive") > len(low_quality_reasons) / 2
    assert set(high_quality_reasons) == {None}
    filtered_df = keep_prose(spark, load(spark, data_dir, "documents"), data_dir)
    assert set(collect_by_doc_id(filtered_df, "text")) == set(
        collect_by_doc_id(metrics_df.filter("kept"), "kept")
    )


@pytest.mark.parametrize(
    ("quality", "languages"),
    [
        (1, "en"),
        (1, "de en es fr"),
        (0, "en"),
        pytest.param(
            0,
            "de en es fr",
            marks=pytest.mark.xfail(reason="has the ratio of clean prose", strict=True),
        ),
    ],
)
def test_filters_very_long_texts_by_quality(spark, data_root, quality, languages):
    data_dir = str(data_root / "sf0.01")
    labelled_df = load(spark, data_dir, "documents").join(
        load(spark, data_dir, "labels"), "doc_id"
    )
    subset_df = labelled_df.filter(
        (labelled_df.quality == quality) & labelled_df.lang.isin(languages.split())
    )
    rows = (
        measure_quality(subset_df).filter("NOT base_failed").orderBy("doc_id").collect()
    )
    # Build a synthetic long text by concatenating the selected documents, which all share one label.
    text = "\n".join(dict.fromkeys(row.text for row in rows))
    assert len(text) > (300_000 if quality else 20_000)
    assert (
        keep_prose(spark, create_documents_df(spark, [(1, text)]), data_dir).count()
        == quality
    )
