"""Quality filters for short, repetitive and incompressible text, based on word counts and zstandard compression ratio.

The compression ratio of prose falls within length-dependent bounds. Templated and looping text falls below them;
encoded data and noise fall above. Fixed-size chunks are also checked, since a mix can have a normal overall ratio.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wallglean.llm.batches import as_bytes, rows_to_batch, with_computed_columns
from wallglean.llm.frames import unique_column_name
from wallglean.schemas import BOOLEAN, DOUBLE, LONG, STRING, struct_of

COMPRESSION_LEVEL = 3
REPEAT_WINDOW_WORDS = 3

# The characters counted as markup symbols.
SYMBOLS = b"#*$%&|<>"

# (length in bytes, min ratio, max ratio) of compressed to uncompressed size. The minimum is about half the ratio of
# prose; the maximum is just below that of Base64 noise. Very short texts grow when compressed.
PROSE_COMPRESSION_BOUNDS = (
    (1, 0.35, 20.0),
    (128, 0.35, 1.10),
    (256, 0.30, 0.92),
    (512, 0.28, 0.83),
    (1024, 0.25, 0.78),
    (2048, 0.23, 0.74),
    (4096, 0.20, 0.72),
    (16384, 0.17, 0.70),
)

# (length in bytes, min ratio) for a whole text, set just below the lowest ratios measured on the corpus's clean prose.
# Symbol-padded text compresses only slightly better than prose, so it falls well within the bounds above.
CORPUS_MIN_COMPRESSION_RATIOS = (
    (128, 0.35),
    (256, 0.50),
    (512, 0.50),
    (1024, 0.48),
    (2048, 0.45),
    (4096, 0.425),
    (16384, 0.385),
    (131072, 0.365),
    (524288, 0.34),
    (2097152, 0.30),
)

_METRICS_SCHEMA = struct_of(
    n_words=LONG,
    word_chars=LONG,
    n_symbols=LONG,
    n_dup_lines=LONG,
    n_repeat_words=LONG,
    base_failed=BOOLEAN,
    kept=BOOLEAN,
    ratio=DOUBLE,
    odd_share=DOUBLE,
    reason=STRING,
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. `bands` (ratio bounds) apply to texts and chunks, `floors` (min ratios) to whole texts only.

    Thresholds between the listed lengths are interpolated on a log scale.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: tuple[tuple[int, float, float], ...] = PROSE_COMPRESSION_BOUNDS
    chunk_bytes: int = 2048
    max_odd_share: float = 0.4
    floors: tuple[tuple[int, float], ...] = ()

    @cached_property
    def _curves(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lengths, min_ratios, max_ratios = np.array(self.bands).T
        return np.log(lengths), min_ratios, max_ratios

    @cached_property
    def _floor_curve(self) -> tuple[np.ndarray, np.ndarray]:
        lengths, min_ratios = np.array(self.floors).T
        return np.log(lengths), min_ratios

    def fault(self, n_bytes: int, ratio: float) -> str | None:
        """Return the rejection reason if `ratio` is out of bounds for prose of this length, otherwise None."""
        log_lengths, min_ratios, max_ratios = self._curves
        if ratio < np.interp(math.log(n_bytes), log_lengths, min_ratios):
            return "repetitive"
        return (
            "incompressible"
            if ratio > np.interp(math.log(n_bytes), log_lengths, max_ratios)
            else None
        )

    def whole_text_fault(self, n_bytes: int, ratio: float) -> str | None:
        """Like `fault`, but also enforce the whole-text minimum ratio from `floors`."""
        if self.floors and ratio < np.interp(math.log(n_bytes), *self._floor_curve):
            return "repetitive"
        return self.fault(n_bytes, ratio)


# Minimum ratios only suit the kind of prose they were calibrated on: licences and manuals fall below these.
CORPUS_RULES = QualityRules(floors=CORPUS_MIN_COMPRESSION_RATIOS)


def measure_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and a pass/fail result for each text. Words are split on ASCII whitespace.

    - `n_words`, `word_chars` (code points in words) and `n_symbols`;
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words covered by a trigram that occurs more than once;
    - `base_failed`: too few words, or too many repeated words;
    - `ratio` of compressed to uncompressed size, and `odd_share`: the fraction of bytes in out-of-bounds chunks;
    - `kept`: whether all checks pass, and `reason`: the first rejection reason, if any.

    Null text is treated as empty: its counts are 0, its ratios are null, and it is rejected as too short. Texts are
    never truncated. Rows are evaluated independently, so duplicates get identical results and `doc_id` is not required.
    """
    return with_computed_columns(
        documents, partial(_compute_batch_metrics, rules), _METRICS_SCHEMA
    )


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of `documents` that pass the `measure_quality` checks, unchanged."""
    flag_col = unique_column_name(documents, "kept")
    flag_schema = struct_of(**{flag_col: BOOLEAN})
    flagged = with_computed_columns(
        documents,
        lambda texts: _compute_batch_metrics(rules, texts).select(["kept"]),
        flag_schema,
    )
    return flagged.filter(col(flag_col)).drop(flag_col)


def _compute_batch_metrics(rules: QualityRules, texts: pa.Array) -> pa.RecordBatch:
    compressor = zstandard.ZstdCompressor(level=COMPRESSION_LEVEL)
    return rows_to_batch(
        [_compute_text_metrics(rules, compressor, text) for text in as_bytes(texts)],
        _METRICS_SCHEMA,
    )


def _compute_text_metrics(
    rules: QualityRules, compressor: zstandard.ZstdCompressor, text: bytes
) -> tuple:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_repeat_words = _count_repeat_words(words)
    counts = (
        len(words),
        len(b"".join(words).decode(errors="replace")),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
    base_reason = None
    if len(words) < rules.min_words:
        base_reason = "too_short"
    elif 100 * n_repeat_words > rules.max_repeat_percent * len(words):
        base_reason = "repeated_words"
    ratio, outlier_fraction, compression_reason = (
        _check_compression(rules, compressor, text) if text else (None, None, None)
    )
    reason = base_reason or compression_reason
    return (
        *counts,
        base_reason is not None,
        reason is None,
        ratio,
        outlier_fraction,
        reason,
    )


def _count_repeat_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[start:] for start in range(REPEAT_WINDOW_WORDS))))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    starts = [start for start, count in enumerate(map(counts.get, ngrams)) if count > 1]
    return len(
        {start + offset for start in starts for offset in range(REPEAT_WINDOW_WORDS)}
    )


def _check_compression(
    rules: QualityRules, compressor: zstandard.ZstdCompressor, text: bytes
) -> tuple[float, float, str | None]:
    def compute_ratio(data: bytes) -> float:
        return len(compressor.compress(data)) / len(data)

    ratio = compute_ratio(text)
    chunks = (
        text[start : start + rules.chunk_bytes]
        for start in range(0, len(text), rules.chunk_bytes)
    )
    outlier_fraction = sum(
        len(chunk) for chunk in chunks if rules.fault(len(chunk), compute_ratio(chunk))
    ) / len(text)
    chunk_reason = "odd_chunks" if outlier_fraction > rules.max_odd_share else None
    return (
        ratio,
        outlier_fraction,
        rules.whole_text_fault(len(text), ratio) or chunk_reason,
    )
