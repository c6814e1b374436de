"""Queries that run each corpus operator on a directory of tables, as `(spark, data_dir) -> DataFrame`.

Where an operator returns full texts or token IDs, its query reports their digests so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    regexp_replace,
    sha2,
    size,
    trim,
)

from wallglean.functions.values import empty_if_null, alias_columns, join_with_spaces
from wallglean.llm.byte_bpe import encode_documents
from wallglean.llm.byte_dedup import remove_repeated_bytes
from wallglean.llm.co_training import score_quality
from wallglean.llm.decontamination import measure_contamination
from wallglean.llm.inputs import (
    load_byte_vocabulary,
    load,
    get_pseudonym_secret,
    tokenizer_file,
)
from wallglean.llm.near_dedup import SimilarityConfig, group_near_duplicates
from wallglean.llm.passage_dedup import remove_repeated_passages
from wallglean.llm.pseudonyms import pseudonymise
from wallglean.llm.quality_rules import CORPUS_RULES, measure_quality
from wallglean.llm.token_store import PackingConfig, TokenStore
from wallglean.scratch import scratch_path


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "documents").select("doc_id", "text")


def _sha256(content: Column | str) -> Column:
    return sha2(content, 256)


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its PII pseudonymised, and the number of replacements."""
    pseudonymised = pseudonymise(
        _load_texts(spark, data_dir), get_pseudonym_secret(spark)
    )
    return pseudonymised.select(
        "doc_id", "text", size("replaced").cast("bigint").alias("n_replaced")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on `labels` and the unlabelled documents."""
    return score_quality(
        load(spark, data_dir, "documents"), load(spark, data_dir, "labels")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13 or more words found in earlier documents, returning counts and a digest per document."""
    normalised_text = trim(
        regexp_replace(empty_if_null("text"), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    deduped = remove_repeated_passages(_load_texts(spark, data_dir))
    return deduped.select(
        "doc_id", "n_words", "n_removed", _sha256(normalised_text).alias("kept_sha256")
    )


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bit-packed token files and read them back, returning each document's offset, token count and checksum."""
    store = TokenStore(spark, scratch_path(spark, "tokens"))
    store.write(
        _load_texts(spark, data_dir),
        PackingConfig(tokenizer_file("word_bpe_49k.json"), end_id=2, by_word=True),
    )
    return store.read(raw=True).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen substrings of 100 or more bytes, returning counts and a digest per document."""
    deduped = remove_repeated_bytes(_load_texts(spark, data_dir))
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        _sha256("kept_bytes").alias("kept_sha256"),
    )


def quality_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts and compression ratio, and whether it passes the quality rules."""
    return measure_quality(_load_texts(spark, data_dir), CORPUS_RULES).drop("text")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with `benchmark`, with a count and digest of the matching items."""
    contamination = measure_contamination(
        _load_texts(spark, data_dir), load(spark, data_dir, "benchmark")
    )
    item_cols = alias_columns(
        n_items=size("item_ids").cast("bigint"),
        items_sha256=_sha256(array_join("item_ids", ",")),
    )
    return contamination.select(
        "doc_id", "n_words", "n_hit", *item_cols, "contaminated"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates, judged by pairs of neighbouring words."""
    return group_near_duplicates(
        _load_texts(spark, data_dir), SimilarityConfig(shingle_words=2)
    )


def byte_token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level token count, and digests of its token IDs and decoded bytes."""
    encoded = encode_documents(
        _load_texts(spark, data_dir), load_byte_vocabulary(), round_trip=True
    )
    digests = alias_columns(
        ids_sha256=_sha256(join_with_spaces(col("ids"))),
        decoded_sha256=_sha256("decoded"),
    )
    return encoded.select(
        "doc_id", size("ids").cast("bigint").alias("n_tokens"), *digests
    )
