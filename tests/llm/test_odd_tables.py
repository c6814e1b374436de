"""Edge-case tests for every operator and stage: empty tables, nulls, duplicates, long texts and column name conflicts."""

import pytest
from pyspark.sql.functions import lit

from corpus_pipeline import STAGES
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text
from wallglean.llm.byte_bpe import encode_documents
from wallglean.llm.byte_dedup import remove_repeated_bytes
from wallglean.llm.co_training import CoTrainingConfig, score_quality
from wallglean.llm.decontamination import measure_contamination
from wallglean.llm.inputs import load_byte_vocabulary, tokenizer_file
from wallglean.llm.near_dedup import group_near_duplicates
from wallglean.llm.passage_dedup import remove_repeated_passages
from wallglean.llm.pseudonyms import pseudonymise
from wallglean.llm.quality_rules import measure_quality
from wallglean.llm.token_store import PackingConfig, TokenStore
from wallglean.scratch import scratch_path

LONG_ID, LONG_WORDS = 50, 250_000

# The email address is synthetic.
SHARED_SUFFIX = f"{generate_text(2, 60)} someone@example.com"

CONFLICTING_COLUMNS = (
    "found _found kept _kept matches replaced _0 _1 a.b n_words n_removed n_shingles ids spans start hash words "
    "digest bucket component component_id label content score offset contaminated reason text_hash _text_hash"
).split()


def stored_tokens(documents):
    store = TokenStore(
        documents.sparkSession, scratch_path(documents.sparkSession, "tokens")
    )
    store.write(
        documents,
        PackingConfig(tokenizer_file("word_bpe_49k.json"), end_id=2, by_word=True),
    )
    return store.read()


def scored(documents):
    labels_df = documents.sparkSession.createDataFrame(
        [(0, 0), (1, 0), (10, 1), (11, None)], "doc_id bigint, quality int"
    )
    return score_quality(documents, labels_df, CoTrainingConfig(rounds=1))


def decontaminated(documents):
    benchmark_schema = "item_id int, text string, doc_id int, words int"
    return measure_contamination(
        documents,
        documents.sparkSession.createDataFrame(
            [(1, SHARED_SUFFIX, 0, 0)], benchmark_schema
        ),
    )


# Each operator is paired with a predicate checking that it processed the entire long text.
OPERATORS = {
    "pseudonyms": (
        lambda documents: pseudonymise(documents, "test secret"),
        lambda row: row.replaced == ["email"],
    ),
    "co-training": (scored, lambda row: 0 <= row.score <= 1),
    "passages": (
        remove_repeated_passages,
        lambda row: (row.n_words, row.n_removed) == (LONG_WORDS + 61, 61),
    ),
    "token files": (stored_tokens, lambda row: len(row.ids) > LONG_WORDS),
    "bytes": (
        remove_repeated_bytes,
        lambda row: row.n_removed == len(SHARED_SUFFIX.encode()),
    ),
    "rules": (measure_quality, lambda row: row.n_words == LONG_WORDS + 61),
    "benchmark": (
        decontaminated,
        lambda row: (row.n_hit, row.contaminated) == (63, False),
    ),
    "near duplicates": (
        group_near_duplicates,
        lambda row: row.n_shingles > 0.9 * LONG_WORDS and row.kept,
    ),
    "byte tokens": (
        lambda documents: encode_documents(documents, load_byte_vocabulary()),
        lambda row: row.ids[-1] == 785,
    ),
}


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    rows = [
        *(
            (doc_id, text, None, None, None)
            for doc_id, text in enumerate(EDGE_CASE_TEXTS)
        ),
        *[(10, SHARED_SUFFIX, "en", "a", 1)] * 2,
        (11, SHARED_SUFFIX, "en", "a", 1),
        (None, SHARED_SUFFIX, "en", None, 1),
        (
            LONG_ID,
            f"{generate_text(1, LONG_WORDS, vocabulary=10**6)} {SHARED_SUFFIX}",
            "en",
            "b",
            -1,
        ),
    ]
    documents = spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string, n_chars bigint"
    )
    invalid_utf8_df = spark.sql(
        "SELECT 12L, CAST(X'61FF20C3' AS STRING), NULL, NULL, NULL"
    )
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    extra_columns = (lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
    documents.union(invalid_utf8_df).select("*", *extra_columns).coalesce(
        2
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize(
    ("operator", "read_to_the_end"), OPERATORS.values(), ids=OPERATORS
)
def test_operator_returns_one_row_per_input_row(odd, operator, read_to_the_end):
    result_df = operator(odd)
    rows = result_df.drop("text").orderBy("doc_id").collect()
    assert [row.doc_id for row in rows] == [
        None,
        *range(len(EDGE_CASE_TEXTS)),
        10,
        10,
        11,
        12,
        LONG_ID,
    ]
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert read_to_the_end(rows[-1])
    empty_df = operator(odd.filter("doc_id < 0"))
    assert (empty_df.dtypes, empty_df.collect()) == (result_df.dtypes, [])


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("quality_rules", [None, 10, 10, 11, LONG_ID]),
        ("near_dedup", [None, 0, 1, 2, 3, 4, 10, 10, 12, LONG_ID]),
        *(
            (name, [None, 0, 1, 2, 3, 4, 10, 10, 11, 12, LONG_ID])
            for name, _ in STAGES[2:]
        ),
    ],
)
def test_stage_preserves_passthrough_columns(spark, data_root, odd, name, kept_ids):
    apply_stage = dict(STAGES)[name]
    data_dir = str(data_root / "sf0.001")
    result_df = apply_stage(spark, odd, data_dir)
    rows = result_df.drop("text", "ids").orderBy("doc_id").collect()
    assert [row.doc_id for row in rows] == kept_ids
    assert {
        row[column] for row in rows for column in CONFLICTING_COLUMNS if column != "ids"
    } == {"mine"}
    assert result_df.dtypes == odd.dtypes or name == STAGES[-1][0]
    assert apply_stage(spark, odd.filter("doc_id < 0"), data_dir).collect() == []
