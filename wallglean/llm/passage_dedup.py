"""Passage-level deduplication against earlier documents, using suffix automata built over reference shards.

Matching every document against the automaton of every shard would take quadratic time, so documents are routed:

1. Documents are split into overlapping chunks (the `piece` column). Window fingerprints pair each query chunk with
   earlier candidate chunks that may share a window with it. Those earlier chunks form the reference set.
2. The reference set is partitioned into shards of bounded size, and executors build one suffix automaton per shard.
3. Automata for the hottest chunks, such as boilerplate and heavily duplicated texts, are broadcast up to a fixed
   size. Each remaining automaton is built in the task that its query chunks are shuffled to.
4. Query chunks are streamed through their automata. The matching statistics alone decide what is removed.

Automata compare the actual words, so fingerprint collisions cannot cause false positives. A duplicate could be missed
only if two different windows in the same bucket (about a million windows) collided on all 64 bits.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    desc,
    floor,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wallglean.functions.values import alias_columns
from wallglean.llm.arrays import (
    FIRST_MULTIPLIER,
    combine,
    is_duplicated,
    segment_positions,
    build_record_array,
    is_run_start,
    window_hashes,
)
from wallglean.llm.batches import (
    WorkerSingleton,
    as_bytes,
    rows_to_batch,
    iter_rows,
    split_batches,
    with_computed_columns,
)
from wallglean.llm.exchange import reduce_by_hash
from wallglean.llm.frames import (
    select_non_null_texts,
    materialize,
    total_bytes,
    with_text_hash,
)
from wallglean.llm.spans import (
    SPANS_SCHEMA,
    merged,
    outside,
    runs_of,
    group_spans_by_document,
)
from wallglean.llm.suffix_automaton import SuffixAutomaton
from wallglean.llm.words import split_words
from wallglean.schemas import BINARY, BOOLEAN, LONG, STRING, struct_of

WINDOWS_PER_PIECE = 64

# Co-locate this many consecutive chunks of a document in one shard, so a copy of it needs only a few excerpts.
ADJACENT_PIECES = 16

# Any earlier document containing a window is a valid reference, so switch references after this many query documents.
READERS_PER_HOLDER = 1024

# Approximate size of a word plus its separator. Only used to size the fingerprint buckets.
BYTES_PER_WORD = 6

_SIGHTING = np.dtype([("fingerprint", "u8"), ("doc_id", "i8"), ("piece", "u4")])
_LINKS = struct_of(doc_id=LONG, piece=LONG, source_id=LONG, source_piece=LONG)
_EXCERPTS = struct_of(
    shard=LONG,
    is_reference=BOOLEAN,
    doc_id=LONG,
    text_hash=LONG,
    start=LONG,
    text=BINARY,
)
_AUTOMATA = struct_of(shard=LONG, automaton=BINARY)
_RESULT = struct_of(text=STRING, n_words=LONG, n_removed=LONG, n_spans=LONG)
_WORD_WITH_SPACE = re.compile(rb"\s*\S+\s*")


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = 13,
    shard_words: int = 100_000,
    broadcast_words: int = 200_000,
) -> DataFrame:
    """Remove passages of at least `min_words` words from `text` if they occur in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared exactly, always in the original texts. Retained words keep their
    trailing whitespace. Adds `n_words` (before removal), `n_removed` and `n_spans` (number of maximal removed spans).
    `shard_words` sizes each automaton and `broadcast_words` caps the total broadcast size; neither affects the result.

    Null text stays null and, like empty text, has no words. Texts are never truncated. Repeats within a single document
    are retained. Rows with the same `doc_id` are not deduplicated against each other, and each loses only the passages
    matched in its own text. Rows with a null `doc_id` are left unchanged and are never used as references.
    """
    texts = select_non_null_texts(documents)
    chunk_pairs = materialize(_find_candidate_chunk_pairs(texts, min_words))
    chunk_words = WINDOWS_PER_PIECE + min_words - 1
    sharded_pairs = _assign_shards(
        chunk_pairs, max(shard_words // chunk_words, 1), broadcast_words // chunk_words
    )
    excerpts = materialize(_extract_excerpts(texts, sharded_pairs, min_words))
    spans = materialize(
        group_spans_by_document(_find_matching_spans(excerpts, min_words))
    )
    return with_computed_columns(documents, _remove_spans, _RESULT, spans)


def _find_candidate_chunk_pairs(texts: DataFrame, min_words: int) -> DataFrame:
    return reduce_by_hash(
        texts,
        partial(_extract_window_occurrences, min_words),
        _build_chunk_pairs,
        layout=_SIGHTING,
        expected_records=total_bytes(texts) // BYTES_PER_WORD,
        schema=_LINKS,
    ).distinct()


def _match_to_earlier_occurrences(
    sightings: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of window occurrences also found in an earlier document, and of one earlier match for each."""
    dup_indices = np.flatnonzero(is_duplicated(sightings["fingerprint"]))
    dup_indices = dup_indices[
        np.lexsort([sightings[name][dup_indices] for name in reversed(_SIGHTING.names)])
    ]
    fingerprints = sightings["fingerprint"][dup_indices]
    is_doc_start = is_run_start(fingerprints, sightings["doc_id"][dup_indices])
    doc_rank = np.cumsum(is_doc_start) - 1
    first_rank = np.maximum.accumulate(doc_rank * is_run_start(fingerprints))
    is_later = doc_rank > first_rank
    ref_rank = (
        first_rank
        + (doc_rank - first_rank - 1) // READERS_PER_HOLDER * READERS_PER_HOLDER
    )
    return dup_indices[is_later], dup_indices[is_doc_start][ref_rank[is_later]]


def _deduplicate_chunk_pairs(
    queries: np.ndarray, refs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, query occurrence and reference occurrence of each distinct chunk pair."""
    hashes = combine(queries["doc_id"], queries["piece"], refs["doc_id"], refs["piece"])
    hashes, unique_indices = np.unique(hashes, return_index=True)
    return hashes, queries[unique_indices], refs[unique_indices]


def _extract_window_occurrences(
    min_words: int, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(batch["text"])
    hashes = words.hashes()
    n_windows = np.maximum(np.diff(words.bounds) - min_words + 1, 0)
    positions = segment_positions(n_windows)
    window_starts = np.repeat(words.bounds[:-1], n_windows) + positions
    occurrences = build_record_array(
        _SIGHTING,
        fingerprint=window_hashes(hashes, min_words)[window_starts],
        doc_id=np.repeat(batch["doc_id"].to_numpy(), n_windows),
        piece=positions // WINDOWS_PER_PIECE,
    )
    # Emit each window only for the earliest document in the batch that contains it, so frequent windows don't skew a
    # bucket. Each pair found within the batch is emitted as two occurrences with the pair's hash as their fingerprint.
    later, earlier = _match_to_earlier_occurrences(occurrences)
    pair_keys, queries, refs = _deduplicate_chunk_pairs(
        occurrences.take(later), occurrences.take(earlier)
    )
    queries["fingerprint"] = refs["fingerprint"] = pair_keys
    emitted = np.delete(np.arange(len(occurrences)), later)
    shuffle_keys = window_hashes(hashes, min_words, FIRST_MULTIPLIER)[
        window_starts[emitted]
    ]
    return np.concatenate([shuffle_keys, pair_keys, pair_keys]), np.concatenate(
        [occurrences.take(emitted), queries, refs]
    )


def _build_chunk_pairs(sightings: np.ndarray) -> dict[str, np.ndarray]:
    _, queries, refs = _deduplicate_chunk_pairs(
        *map(sightings.take, _match_to_earlier_occurrences(sightings))
    )
    return dict(
        zip(
            _LINKS.names,
            (
                side[name].copy()
                for side in (queries, refs)
                for name in ("doc_id", "piece")
            ),
        )
    )


def _assign_shards(
    chunk_pairs: DataFrame, chunks_per_shard: int, max_broadcast_chunks: int
) -> DataFrame:
    """Add the `shard` of each pair's reference chunk. Broadcast shards have negative IDs."""
    source_keys = ["source_id", "source_piece"]
    hot_chunks = (
        chunk_pairs.groupBy(*source_keys)
        .count()
        .orderBy(desc("count"), *source_keys)
        .limit(max_broadcast_chunks)
    )
    shard_hash = xxhash64("source_id", floor(col("source_piece") / ADJACENT_PIECES))
    shuffled_shard, broadcast_shard = (
        pmod(shard_hash, lit(max(math.ceil(n_chunks / chunks_per_shard), 1)))
        for n_chunks in (chunk_pairs.count(), max_broadcast_chunks)
    )
    shard = when(col("count").isNull(), shuffled_shard).otherwise(-1 - broadcast_shard)
    return chunk_pairs.join(broadcast(hot_chunks), source_keys, "left").withColumn(
        "shard", shard
    )


def _extract_excerpts(
    texts: DataFrame, sharded_pairs: DataFrame, min_words: int
) -> DataFrame:
    """Extract the text of each run of consecutive reference or query chunks, per shard."""
    pair_sides = (
        struct(
            *alias_columns(
                doc_id=col(id_col), is_reference=lit(is_reference), piece=col(chunk_col)
            )
        )
        for id_col, chunk_col, is_reference in [
            ("doc_id", "piece", False),
            ("source_id", "source_piece", True),
        ]
    )
    chunks_by_doc = (
        sharded_pairs.select("shard", inline(array(*pair_sides)))
        .groupBy("doc_id")
        .agg(
            sort_array(collect_set(struct("shard", "is_reference", "piece"))).alias(
                "pieces"
            )
        )
    )

    def iter_excerpts(
        doc_id: int, text: bytes, text_hash: int, chunks: list[dict]
    ) -> Iterator[tuple]:
        words = text.split()
        for group_key, entries in groupby(chunks, itemgetter("shard", "is_reference")):
            for start_chunk, end_chunk in merged(
                (entry["piece"], entry["piece"] + 1) for entry in entries
            ):
                start = start_chunk * WINDOWS_PER_PIECE
                end = end_chunk * WINDOWS_PER_PIECE + min_words - 1
                yield *group_key, doc_id, text_hash, start, b" ".join(words[start:end])

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield rows_to_batch(
                [
                    excerpt
                    for row in iter_rows([batch])
                    for excerpt in iter_excerpts(*row)
                ],
                _EXCERPTS,
            )

    binary_texts = with_text_hash(texts).withColumn("text", col("text").cast("binary"))
    return binary_texts.join(chunks_by_doc, "doc_id").mapInArrow(extract, _EXCERPTS)


def _find_matching_spans(excerpts: DataFrame, min_words: int) -> DataFrame:
    is_broadcast = col("shard") < 0
    is_reference = col("is_reference")
    automata_df = (
        excerpts.filter(is_broadcast & is_reference)
        .groupBy("shard")
        .applyInArrow(_build, _AUTOMATA)
    )
    automata = WorkerSingleton(
        excerpts.sparkSession, _deserialise_automata, dict(automata_df.collect())
    )
    map_side_df = excerpts.filter(is_broadcast & ~is_reference)
    shuffled_df = (
        excerpts.filter(~is_broadcast)
        .repartition("shard")
        .sortWithinPartitions("shard", ~is_reference, "doc_id")
    )
    return map_side_df.mapInArrow(
        partial(_match_broadcast_shards, automata, min_words), SPANS_SCHEMA
    ).union(
        shuffled_df.mapInArrow(partial(_match_shuffled_shards, min_words), SPANS_SCHEMA)
    )


def _build(reference: pa.Table) -> pa.Table:
    automaton = SuffixAutomaton()
    for _, _, doc_id, *_, text in iter_rows(reference.sort_by("doc_id").to_batches()):
        automaton.add(text.split(), doc_id)
    return pa.table(
        rows_to_batch(
            [(reference["shard"][0].as_py(), automaton.to_bytes())], _AUTOMATA
        )
    )


def _deserialise_automata(automata: dict[int, bytes]) -> dict[int, SuffixAutomaton]:
    return {
        shard: SuffixAutomaton.from_bytes(serialised)
        for shard, serialised in automata.items()
    }


def _find_maximal_spans(
    automaton: SuffixAutomaton,
    min_words: int,
    doc_id: int,
    text_hash: int,
    start: int,
    text: bytes,
) -> list[tuple]:
    match_lengths = enumerate(
        automaton.matching_statistics(text.split(), doc_id), start + 1
    )
    spans = merged(
        (end - length, end) for end, length in match_lengths if length >= min_words
    )
    return [(doc_id, text_hash, *span) for span in spans]


def _match_broadcast_shards(
    automata: WorkerSingleton, min_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        spans = []
        for shard, _, *excerpt in iter_rows([batch]):
            spans += _find_maximal_spans(automata.get()[shard], min_words, *excerpt)
        yield rows_to_batch(spans, SPANS_SCHEMA)


def _match_shuffled_shards(
    min_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Match query excerpts, holding one automaton at a time. Input must be sorted by shard, reference rows first."""
    current_shard, automaton = None, SuffixAutomaton()
    for batch in split_batches(batches):
        spans = []
        for shard, is_reference, doc_id, text_hash, start, text in iter_rows([batch]):
            if shard != current_shard:
                current_shard = shard
                automaton = SuffixAutomaton()
            if is_reference:
                automaton.add(text.split(), doc_id)
            else:
                spans += _find_maximal_spans(
                    automaton, min_words, doc_id, text_hash, start, text
                )
        yield rows_to_batch(spans, SPANS_SCHEMA)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.RecordBatch:
    rows = []
    for text, is_null, doc_spans in zip(
        as_bytes(texts), texts.is_null().to_pylist(), map(runs_of, spans)
    ):
        deduped = (
            b"".join(map(b"".join, outside(_WORD_WITH_SPACE.findall(text), doc_spans)))
            if doc_spans
            else text
        )
        n_words = len(text.split())
        rows.append(
            (
                None if is_null else deduped,
                n_words,
                n_words - len(deduped.split()) if doc_spans else 0,
                len(doc_spans),
            )
        )
    return rows_to_batch(rows, _RESULT)
