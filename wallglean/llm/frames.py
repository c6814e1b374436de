"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, struct, xxhash64

from wallglean.functions.values import zero_if_null
from wallglean.operators.keyed import with_column_no_pushdown
from wallglean.scratch import stage
from wallglean.session import setting

# Composite join key for per-text findings, so that rows sharing a `doc_id` each match the findings for their own text.
TEXT_KEY = ("doc_id", "text_hash")


def column(name: str) -> Column:
    """Return the column with this exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def select_non_null_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, dropping rows where either is null because they cannot be matched."""
    return (
        documents.select(col("doc_id").cast("bigint"), "text")
        .dropna()
        .toDF("doc_id", "text")
    )


def with_text_hash(texts: DataFrame, name: str = "text_hash") -> DataFrame:
    """Add a hash of the full text, used as the second part of `TEXT_KEY`."""
    return with_column_no_pushdown(texts, name, xxhash64("text"))


def total_bytes(documents: DataFrame) -> int:
    """Return the total size of the `text` column in bytes."""
    return documents.agg(zero_if_null(F.sum(octet_length("text")))).first()[0]


def join_findings(
    documents: DataFrame, findings: DataFrame
) -> tuple[DataFrame, Column]:
    """Left join `findings` as a single struct column, and return the joined DataFrame and that column.

    `findings` must have at most one row per join key, which is either `TEXT_KEY` or `doc_id`.
    """
    name = unique_column_name(documents, "found")
    hash_col_name = unique_column_name(documents, "text_hash")
    struct_df = findings.select(struct(*findings.columns).alias(name))
    findings_col = col(name)
    key_pairs = zip(TEXT_KEY, ("doc_id", hash_col_name))
    join_conditions = [
        col(left_key).eqNullSafe(findings_col[right_key])
        for right_key, left_key in key_pairs
        if right_key in findings.columns
    ]
    return (
        with_text_hash(documents, hash_col_name)
        .join(struct_df, join_conditions, "left")
        .drop(hash_col_name),
        findings_col,
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the shared scratch directory and clean up its upstream shuffle files, which are no longer needed."""
    with setting(
        df.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        return stage(df)
