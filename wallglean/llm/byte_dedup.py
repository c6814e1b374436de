"""Exact byte-level substring deduplication, using a partitioned sparse suffix array.

1. Split each text into byte ranges around anchors (see `stretches`). Count the anchor fingerprints and skip ranges
   whose anchor is unique, so most of the corpus is never sorted.
2. Sort the remaining ranges within each batch to resolve local duplicates before the shuffle.
3. Shuffle the unresolved ranges by anchor and sort again (see `suffix_sort`). To avoid skew, hot anchors (those with
   very many distinct contexts, such as at the edge of boilerplate) have their windows shuffled individually instead.

Hashes are only used to select candidates. Every match is verified byte for byte, so the result is exact.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    octet_length,
    sequence,
    substring,
)

from wallglean.functions.values import zero_if_null
from wallglean.llm.arrays import combine, build_record_array, run_bounds, is_run_start
from wallglean.llm.batches import as_bytes, rows_to_batch, with_computed_columns
from wallglean.llm.exchange import reduce_by_hash
from wallglean.llm.frames import (
    TEXT_KEY,
    select_non_null_texts,
    materialize,
    total_bytes,
    with_text_hash,
)
from wallglean.llm.spans import SPANS_SCHEMA, outside, runs_of, group_spans_by_document
from wallglean.llm.stretches import AnchoredBatch, Windows
from wallglean.schemas import BINARY, LONG, struct_of

# Longer texts are split into overlapping segments to keep batch sizes bounded.
SEGMENT_BYTES = 1 << 18

# Caps the broadcast list of hot anchors (eight bytes each).
MAX_CROWDED_ANCHORS = 1 << 22

# An anchor occurrence. `load` counts the distinct ranges it represents; `shared` means the anchor repeats in its batch.
_SIGHTING = np.dtype(
    [
        ("fingerprint", "u8"),
        ("doc_id", "i8"),
        ("start", "i4"),
        ("load", "i4"),
        ("shared", "?"),
    ]
)
_SHARED_ANCHORS = struct_of(doc_id=LONG, start=LONG, fingerprint=LONG, load=LONG)
_RESULT = struct_of(kept_bytes=BINARY, n_bytes=LONG, n_removed=LONG, n_spans=LONG)


def remove_repeated_bytes(
    documents: DataFrame, min_bytes: int = 100, crowded_from: int = 1024
) -> DataFrame:
    """Add `kept_bytes`: the UTF-8 text without any `min_bytes`-byte substring that also starts at an earlier position.

    Positions are ordered by `doc_id`, then by byte offset, and overlapping occurrences count. Substrings are matched
    in the original texts and never cross documents. A removal may split a multi-byte character. Also adds `n_bytes`
    (the original length), `n_removed` and `n_spans` (the number of maximal removed spans). An anchor with more than
    `crowded_from` distinct ranges is split to avoid skew, which does not change the result.

    Null texts are treated as empty, and texts are never truncated. Rows sharing a `doc_id` are ordered by offset alone,
    so identical rows are not deduplicated against each other and each loses only the repeats within its own text. A row
    with a null `doc_id` keeps all its bytes and does not affect other rows.
    """
    if not 2 <= min_bytes <= 1000:
        raise ValueError(f"min_bytes must be from 2 to 1000, not {min_bytes}")
    windows = Windows(min_bytes)
    texts = select_non_null_texts(documents)
    segments = _split_into_segments(with_text_hash(texts), min_bytes)
    shared_anchors = materialize(
        reduce_by_hash(
            segments,
            partial(_emit_anchor_occurrences, windows),
            partial(_find_shared_anchors, crowded_from),
            layout=_SIGHTING,
            expected_records=2 * total_bytes(texts) // (windows.reach + 2),
            schema=_SHARED_ANCHORS,
        )
    )
    offset = col("start") - col("start") % SEGMENT_BYTES
    candidate_starts = shared_anchors.groupBy("doc_id", offset.alias("offset")).agg(
        collect_list("start").alias("starts")
    )
    hot_anchors = documents.sparkSession.sparkContext.broadcast(
        _find_hot_anchors(shared_anchors)
    )
    spans = reduce_by_hash(
        segments.join(candidate_starts, ["doc_id", "offset"]),
        partial(_emit_unresolved_ranges, windows, hot_anchors),
        partial(_find_duplicate_spans, windows),
        layout=windows.layout,
        expected_records=shared_anchors.count(),
        schema=SPANS_SCHEMA,
    )
    return with_computed_columns(
        documents, _remove_spans, _RESULT, materialize(group_spans_by_document(spans))
    )


def _split_into_segments(texts: DataFrame, min_bytes: int) -> DataFrame:
    last_start = octet_length("text").cast("bigint") - min_bytes
    offsets = sequence(lit(0), last_start, lit(SEGMENT_BYTES))
    segment = substring(
        col("text").cast("binary"),
        col("offset").cast("int") + 1,
        SEGMENT_BYTES + min_bytes - 1,
    )
    return (
        texts.filter(last_start >= 0)
        .withColumn("offset", explode(offsets))
        .withColumn("text", segment)
    )


def _emit_anchor_occurrences(
    windows: Windows, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Emit one occurrence per range. To avoid bucket skew, only an anchor's first in a batch has its fingerprint."""
    anchored = AnchoredBatch(windows, batch)
    content_hashes = anchored.content_hashes()
    order = np.lexsort([content_hashes, anchored.fingerprints])
    fingerprints = anchored.fingerprints[order]
    bounds = run_bounds(fingerprints)
    first_indices = order[bounds[:-1]]
    occurrences = build_record_array(
        _SIGHTING, doc_id=anchored.doc_ids, start=anchored.starts, shared=True
    )
    occurrences["fingerprint"][first_indices] = fingerprints[bounds[:-1]]
    occurrences["load"][first_indices] = np.add.reduceat(
        is_run_start(fingerprints, content_hashes[order]), bounds[:-1]
    )
    occurrences["shared"][first_indices] = np.diff(bounds) > 1
    return (
        np.where(
            occurrences["load"] > 0,
            occurrences["fingerprint"],
            combine(anchored.doc_ids),
        ),
        occurrences,
    )


def _find_shared_anchors(
    crowded_from: int, sightings: np.ndarray
) -> dict[str, np.ndarray]:
    """Return the ranges whose anchor occurs more than once. One row per hot anchor has its fingerprint and load."""
    _, first_indices, anchor_indices = np.unique(
        sightings["fingerprint"], return_index=True, return_inverse=True
    )
    totals = np.bincount(anchor_indices, sightings["load"]).astype(np.int64)
    loads = np.zeros(len(sightings), np.int64)
    loads[first_indices] = totals * (totals > crowded_from)
    is_shared = sightings["shared"] | (totals[anchor_indices] > 1)
    return {
        "doc_id": sightings["doc_id"][is_shared],
        "start": sightings["start"][is_shared],
        "fingerprint": (sightings["fingerprint"].astype(np.int64) * (loads > 0))[
            is_shared
        ],
        "load": loads[is_shared],
    }


def _find_hot_anchors(shared: DataFrame) -> np.ndarray:
    """Collect the sorted fingerprints of hot anchors with more than 1 / `MAX_CROWDED_ANCHORS` of the total load.

    Fewer than `MAX_CROWDED_ANCHORS` anchors can exceed that share, which bounds the result size.
    """
    hot_anchors = shared.filter(col("load") > 0)
    (total_load,) = hot_anchors.agg(zero_if_null(F.sum("load"))).first()
    heavy_hitters = hot_anchors.filter(
        col("load") > total_load // MAX_CROWDED_ANCHORS
    ).select("fingerprint")
    return np.sort(heavy_hitters.toArrow()["fingerprint"].to_numpy().astype(np.uint64))


def _emit_unresolved_ranges(
    windows: Windows, crowded: Broadcast, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    anchored = AnchoredBatch(windows, batch)
    starts = batch["starts"]
    row_indices = np.repeat(np.arange(len(batch)), starts.value_lengths())
    candidate_keys = row_indices << 32 | starts.flatten().to_numpy()
    ranges = anchored.stretches(
        _isin_sorted(anchored.rows << 32 | anchored.starts, np.sort(candidate_keys))
    )
    is_duplicate = windows.repeats_in(ranges)
    is_unresolved = windows.held_by(ranges) & ~is_duplicate
    is_hot = _isin_sorted(ranges["fingerprint"], crowded.value)
    records = np.concatenate(
        [
            windows.known_runs(ranges, is_duplicate),
            ranges.compress(is_unresolved.any(axis=1) & ~is_hot),
            windows.singly(ranges, is_unresolved & is_hot[:, None]),
        ]
    )
    return records["fingerprint"], records


def _isin_sorted(values: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_keys, values, side="left") < np.searchsorted(
        sorted_keys, values, side="right"
    )


def _find_duplicate_spans(
    windows: Windows, stretches: np.ndarray
) -> dict[str, np.ndarray]:
    new_runs = windows.known_runs(stretches, windows.repeats_in(stretches))
    runs = np.concatenate([stretches.compress(stretches["known"]), new_runs])
    return {
        **{name: runs[name].copy() for name in TEXT_KEY},
        "start": runs["position"] - runs["farthest"],
        "end": runs["position"] - runs["nearest"] + windows.length,
    }


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.RecordBatch:
    rows = []
    for text, runs in zip(as_bytes(texts), map(runs_of, spans)):
        deduplicated = b"".join(outside(text, runs))
        rows.append((deduplicated, len(text), len(text) - len(deduplicated), len(runs)))
    return rows_to_batch(rows, _RESULT)
