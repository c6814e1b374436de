"""Feature extraction for two disjoint views of a document: text content and page metadata."""

from __future__ import annotations

import string
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_insert,
    array_repeat,
    concat,
    flatten,
    lit,
    pmod,
    transform,
)
from pyspark.sql.types import ArrayType, FloatType

from wallglean.llm.arrays import run_bounds
from wallglean.llm.batches import as_bytes, with_computed_columns
from wallglean.llm.frames import column
from wallglean.llm.words import split_words
from wallglean.schemas import struct_of

VIEWS = ("content", "metadata")

# Word lengths are clipped to this many bytes.
MAX_WORD_LENGTH = 16

# Number of hash buckets used to one-hot encode each categorical column.
CATEGORY_BUCKETS = 32

# Character classes for the byte histogram. Control characters are counted in one extra group.
_BYTE_GROUPS = (
    *(
        group.encode()
        for group in (
            string.ascii_lowercase,
            string.ascii_uppercase,
            string.digits,
            string.whitespace,
        )
    ),
    *(char.encode() for char in string.punctuation),
    bytes(range(128, 256)),
)
_BYTE_TO_GROUP = np.array(
    [
        next(
            (i for i, group in enumerate(_BYTE_GROUPS) if byte in group),
            len(_BYTE_GROUPS),
        )
        for byte in range(256)
    ]
)

_FEATURES_SCHEMA = struct_of(**dict.fromkeys(VIEWS, ArrayType(FloatType())))


def extract_view_features(
    documents: DataFrame, categorical_cols: Sequence[str]
) -> DataFrame:
    """Return the `doc_id` and two feature vectors for each document.

    `content` covers character class and word length frequencies, and lexical diversity. `metadata` covers page size,
    line layout and the encoded values of `categorical_cols`, such as source and language.
    """
    values = array(*(column(name).cast("string") for name in categorical_cols)).cast(
        "array<string>"
    )
    inputs = documents.select("doc_id", "text", values.alias("categories"))
    one_hot = flatten(transform("categories", _one_hot_encode))
    features = with_computed_columns(
        inputs, _extract_batch_features, _FEATURES_SCHEMA, carry_text=False
    )
    return features.select(
        "doc_id", "content", concat("metadata", one_hot).alias("metadata")
    )


def _one_hot_encode(value: Column) -> Column:
    bucket = pmod(F.hash(value), lit(CATEGORY_BUCKETS))
    return array_insert(array_repeat(lit(0), CATEGORY_BUCKETS - 1), bucket + 1, 1).cast(
        "array<float>"
    )


def _extract_batch_features(texts: pa.Array) -> pa.RecordBatch:
    words = split_words(texts)
    binary_texts = as_bytes(texts)
    lengths = np.minimum(
        np.fromiter(map(len, words.vocabulary), np.int64), MAX_WORD_LENGTH
    )
    word_ids = (
        words.codes[start:end].astype(np.int64) for start, end in pairwise(words.bounds)
    )
    views = [
        _extract_content_features(text, ids, lengths[ids])
        for text, ids in zip(binary_texts, word_ids)
    ], list(map(_extract_layout_features, binary_texts))
    return pa.record_batch(
        [pa.array(list(np.array(view, np.float32))) for view in views], VIEWS
    )


def _extract_content_features(
    text: bytes, word_ids: np.ndarray, word_lengths: np.ndarray
) -> np.ndarray:
    """Return relative frequency features, square-root transformed to stabilise their variance."""
    group_counts = np.bincount(
        _BYTE_TO_GROUP, np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    )
    word_counts = np.diff(run_bounds(np.sort(word_ids)))
    bigram_counts = np.diff(run_bounds(np.sort(word_ids[:-1] << 32 | word_ids[1:])))
    diversity = [
        len(word_counts),
        word_counts.max(initial=0),
        (word_counts == 1).sum(),
        (bigram_counts - 1).sum(),
    ]
    word_features = np.append(
        np.bincount(word_lengths - 1, minlength=MAX_WORD_LENGTH), diversity
    )
    return np.sqrt(
        np.append(
            group_counts / max(len(text), 1), word_features / max(len(word_ids), 1)
        )
    )


def _extract_layout_features(text: bytes) -> np.ndarray:
    lines = text.split(b"\n")
    line_lengths = sorted(map(len, lines))
    sizes = [
        len(text),
        len(lines),
        line_lengths[0],
        line_lengths[len(line_lengths) // 2],
        line_lengths[-1],
    ]
    return np.append(
        np.log1p(sizes),
        [line_lengths.count(0) / len(lines), 1 - len(set(lines)) / len(lines)],
    )
