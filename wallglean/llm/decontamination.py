"""Detect and remove benchmark contamination in training documents using only built-in Spark functions.

The benchmark's normalised word n-grams are indexed by hash and broadcast. Every document n-gram is hashed and looked
up map-side, and each match is verified on its words to rule out hash collisions. Only matches are shuffled.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    map_from_entries,
    octet_length,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    translate,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from wallglean.functions.values import let, alias_columns, zero_if_null
from wallglean.llm.frames import TEXT_KEY, materialize, join_findings, with_text_hash
from wallglean.operators.keyed import join_lookup

# Every non-alphanumeric ASCII character is a word separator. They are listed individually because Java's regex engine
# uses a lookup table for such a character class, but tests ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
_WORD_WITH_SEPARATORS_PATTERN = f"[{_SEPARATORS}]*+{_WORD_PATTERN}[{_SEPARATORS}]*"

# Estimated broadcast overhead per index entry (excluding its words and ids) and per id (excluding its digits).
_ENTRY_BYTES = 128
_ID_BYTES = 16


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if at least `percent` of its words are covered by benchmark n-grams.

    An n-gram is `window_words` consecutive words of an item, or the whole item if shorter, with A to Z lowercased.
    An n-gram index larger than `max_broadcast_bytes` falls back to a shuffle join, with the same result.
    """

    window_words: int = 13
    percent: int = 5
    max_broadcast_bytes: int = 128 << 20


def measure_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Add `n_words`, `n_hit` (matched word count), the matched `item_ids` as sorted strings, and a `contaminated` flag.

    `benchmark` has `item_id` and `text`. Null or empty text in either input has no words. An item with a null id can
    match but is not listed. Texts are never truncated. Duplicate items count once. Each row is evaluated on its own
    text, even if its `doc_id` is duplicated or null.
    """
    with_word_counts = documents.withColumn(
        "n_words", zero_if_null(regexp_count("text", lit(_WORD_PATTERN))).cast("bigint")
    )
    joined, match_col = join_findings(
        with_word_counts, _find_benchmark_matches(documents, benchmark, rule)
    )
    result_columns = {
        "n_hit": zero_if_null(match_col["n_hit"]),
        "item_ids": coalesce(match_col["item_ids"], array()),
        "contaminated": coalesce(match_col["contaminated"], lit(False)),
    }
    return joined.withColumns(result_columns).drop(match_col)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop the rows that `measure_contamination` flags as contaminated, leaving the rest unchanged."""
    contaminated = (
        _find_benchmark_matches(documents, benchmark, rule)
        .filter("contaminated")
        .select(*TEXT_KEY)
    )
    joined, match_col = join_findings(documents, materialize(contaminated))
    return joined.filter(match_col.isNull()).drop(match_col)


def remove_benchmark_spans(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Remove the words matched by `measure_contamination` from `text`, keeping all rows of `documents`.

    Separators following a matched word are also removed. The remaining text keeps its case and punctuation.
    """
    joined, match_col = join_findings(
        documents,
        materialize(
            _find_benchmark_matches(documents, benchmark, rule).select(
                *TEXT_KEY, "spans"
            )
        ),
    )

    def concat_unmatched_words(words: Column) -> Column:
        starts = array_prepend(match_col["spans"]["end"], 0)
        ends = array_append(match_col["spans"]["start"], size(words))
        parts = zip_with(
            starts,
            ends,
            lambda start, end: F.slice(words, start + 1, greatest(start, end) - start),
        )
        return array_join(flatten(parts), "")

    cleaned_text = let(
        regexp_extract_all("text", lit(_WORD_WITH_SEPARATORS_PATTERN), 0),
        concat_unmatched_words,
    )
    return joined.withColumn(
        "text", when(match_col.isNull(), col("text")).otherwise(cleaned_text)
    ).drop(match_col)


def _tokenize_words() -> Column:
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0).alias("words")


def _explode_ngrams(df: DataFrame, lengths: Column) -> DataFrame:
    """Explode `words` into one row per n-gram of the given `lengths`, with `start`, `length`, `hash` and `phrase`."""
    length = col("length")
    last_start = size("words") - length
    ngram = F.slice("words", col("start") + 1, length)
    return (
        df.withColumn("length", explode(lengths))
        .withColumn(
            "start",
            explode(
                when((length > 0) & (last_start >= 0), sequence(lit(0), last_start))
            ),
        )
        .withColumns({"hash": xxhash64(ngram), "phrase": array_join(ngram, " ")})
    )


def _build_ngram_index(
    benchmark: DataFrame, rule: ContaminationRule
) -> tuple[DataFrame, list[int]]:
    """Return an index with an `items` map (phrase to item ids) per `hash`, and the distinct n-gram lengths."""
    items = benchmark.select(
        col("item_id").cast("string").alias("item_id"), _tokenize_words()
    )
    ngrams = materialize(
        _explode_ngrams(items, array(least(size("words"), lit(rule.window_words))))
        .groupBy("hash", "phrase", "length")
        .agg(collect_set("item_id").alias("item_ids"))
    )
    entry_size = (
        octet_length(concat_ws("", "phrase", "item_ids"))
        + _ID_BYTES * size("item_ids")
        + _ENTRY_BYTES
    )
    n_bytes, lengths = ngrams.agg(
        zero_if_null(F.sum(entry_size)), collect_set("length")
    ).first()
    items_by_phrase = map_from_entries(collect_list(struct("phrase", "item_ids")))
    ngram_index = ngrams.groupBy("hash").agg(items_by_phrase.alias("items"))
    return (
        broadcast(ngram_index) if n_bytes <= rule.max_broadcast_bytes else ngram_index
    ), sorted(lengths)


def _find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return the disjoint matched `spans`, `n_hit`, `item_ids` and `contaminated` flag per `TEXT_KEY` with a match."""
    ngram_index, lengths = _build_ngram_index(benchmark, rule)
    texts = with_text_hash(documents.select("doc_id", "text").toDF("doc_id", "text"))
    doc_ngrams = _explode_ngrams(
        texts.select(*TEXT_KEY, _tokenize_words()), lit(lengths).cast("array<int>")
    )
    span = struct("start", (col("start") + col("length")).alias("end"))
    probes = doc_ngrams.select(
        *TEXT_KEY, "hash", "phrase", *alias_columns(span=span, n_words=size("words"))
    )
    candidates = join_lookup(probes, ngram_index, ["hash"])
    matches = candidates.withColumn(
        "item_ids", try_element_at("items", "phrase")
    ).dropna(subset="item_ids")
    n_hit = aggregate(
        "spans",
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return (
        matches.groupBy(*TEXT_KEY)
        .agg(
            F.max("n_words").cast("bigint").alias("n_words"),
            _merge_spans(collect_set("span")).alias("spans"),
            array_sort(array_distinct(flatten(collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
        .withColumn("n_hit", n_hit)
        .withColumn("contaminated", 100 * col("n_hit") >= rule.percent * col("n_words"))
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent `spans`.

    Starts and ends are sorted independently; an end less than the next start marks a gap.
    """

    def merge_sorted_bounds(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts,
            lambda start, index: coalesce(start > get(ends, index - 1), lit(True)),
        )
        merged_ends = F.filter(
            ends, lambda end, index: coalesce(end < get(starts, index + 1), lit(True))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: struct(*alias_columns(start=start, end=end)),
        )

    return let(
        struct(
            *alias_columns(
                starts=sort_array(spans["start"]), ends=sort_array(spans["end"])
            )
        ),
        merge_sorted_bounds,
    )
