"""Tests for the corpus queries and pipeline, run on the exported tables."""

import duckdb
import pytest

from corpus_pipeline import run
from tests.llm import test_byte_dedup, test_near_dedup
from tests.llm.corpora import collect_by_doc_id
from wallglean.llm import queries, queries_sql
from wallglean.llm.byte_bpe import decode_documents
from wallglean.llm.inputs import load_byte_vocabulary, load


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
    ],
    ids=["passages", "benchmark", "near duplicates"],
)
def test_query_matches_duckdb_sql(spark, data_root, query, statement):
    data_dir = data_root / "sf0.01"
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.read_parquet(
                str(data_dir / f"{table_name}.parquet")
            ).create_view(table_name)
        expected = connection.sql(statement).to_arrow_table().sort_by("doc_id")
    actual = query(spark, str(data_dir)).toArrow().sort_by("doc_id")
    assert actual.schema.types == expected.schema.types
    assert actual.to_pylist() == expected.to_pylist()


def test_repeated_bytes_match_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = test_byte_dedup.brute_force(
        collect_by_doc_id(load(spark, data_dir, "documents"), "text").items(), 100
    )
    actual = collect_by_doc_id(
        queries.repeated_bytes(spark, data_dir), "n_bytes", "n_removed", "n_spans"
    )
    assert actual == {
        doc_id: tuple(counts) for doc_id, (_, *counts) in expected.items()
    }


def test_pipeline_applies_every_stage(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = collect_by_doc_id(load(spark, data_dir, "documents"), "text")
    high_quality_ids = {
        doc_id
        for doc_id, is_kept in collect_by_doc_id(
            queries.quality_measures(spark, data_dir), "kept"
        ).items()
        if is_kept
    }
    groups = test_near_dedup.brute_force(
        [(doc_id, texts[doc_id]) for doc_id in high_quality_ids], 5
    )
    deduplicated_ids = {doc_id for doc_id, (_, _, is_kept) in groups.items() if is_kept}
    decontaminated_ids = deduplicated_ids - set(
        collect_by_doc_id(
            queries.benchmark_overlap(spark, data_dir).filter("contaminated"), "n_hit"
        )
    )
    assert (
        len(texts)
        > len(high_quality_ids)
        > len(deduplicated_ids)
        > len(decontaminated_ids)
        > 0.7 * len(texts)
    )

    pseudonymised = collect_by_doc_id(
        queries.pseudonymised_texts(spark, data_dir), "text"
    )
    assert any(pseudonymised[doc_id] != texts[doc_id] for doc_id in decontaminated_ids)
    decoded = collect_by_doc_id(
        decode_documents(run(spark, data_dir), load_byte_vocabulary()), "decoded"
    )
    assert decoded == {
        doc_id: pseudonymised[doc_id].encode() for doc_id in decontaminated_ids
    }
