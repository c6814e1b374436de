"""Convert raw documents to token ids: filter, deduplicate, decontaminate, pseudonymise and encode.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the corpus tables. All but the last
return the same columns as `docs`. Every stage processes texts of any length without truncation, passes extra columns
through regardless of their names or null values, and returns an empty DataFrame for empty input.

    spark-submit --conf spark.wallglean.pseudonyms.secret=... corpus_pipeline.py <corpus folder> <output folder>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from wallglean.llm.byte_bpe import encode_documents
from wallglean.llm.decontamination import drop_contaminated
from wallglean.llm.frames import materialize
from wallglean.llm.inputs import load_byte_vocabulary, load, get_pseudonym_secret
from wallglean.llm.near_dedup import drop_near_duplicates
from wallglean.llm.pseudonyms import pseudonymise
from wallglean.llm.quality_rules import CORPUS_RULES, drop_low_quality
from wallglean.session import build_session


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, empty, too short, repetitive or incompressible. Duplicate rows get the same result."""
    return drop_low_quality(docs, CORPUS_RULES)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% similarity on five-word shingles), keeping the lowest `doc_id` in each cluster.

    Rows with null text, no words or a null `doc_id` are always kept. Rows sharing a `doc_id` are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of the text overlaps with the `benchmark` table.

    Null and empty texts are kept. Each row is evaluated on its own text, even if its `doc_id` is duplicated or null.
    """
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms. Text length is preserved, so stored lengths remain valid.

    Null and empty texts are unchanged, and duplicate rows produce identical output.
    """
    return pseudonymise(docs, get_pseudonym_secret(spark), report=False)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its byte-level BPE token `ids`, overwriting any existing `ids` column.

    Null and empty texts produce no tokens, and duplicate rows produce identical ids.
    """
    return encode_documents(docs, load_byte_vocabulary())


STAGES = [
    ("quality_rules", keep_prose),
    ("near_dedup", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("pseudonyms", replace_personal_data),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result to the shared directory for the next stage."""
    docs = load(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = materialize(apply_stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a folder of documents into token ids."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the result")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.corpus).write.parquet(
        arguments.output
    )
