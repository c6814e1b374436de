"""Group sliding byte windows by their minimizers.

A window's anchor is its minimizer (Roberts et al., 2004): the substring, one third of the window length, with the
smallest hash. Identical windows have identical anchors at the same offset. Consecutive windows usually share an anchor,
and such a run is called a stretch (a super-k-mer). Only suffixes that start at anchors therefore need sorting, and only
within groups that share an anchor.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from wallglean.llm.arrays import (
    FIRST_MULTIPLIER,
    sizes_to_offsets,
    combine,
    is_duplicated,
    mix_bits,
    build_record_array,
    run_bounds,
    is_run_start,
    window_hashes,
)
from wallglean.llm.batches import as_bytes, byte_lengths
from wallglean.llm.suffix_sort import sort_suffixes

# Approximate number of stretches per sort, which limits the size of the prefix hash table. Groups are never split.
STRETCHES_PER_SORT = 16_384

# During anchor selection, these low bits of each hash store its position within the batch.
_POSITION_MASK = (1 << 24) - 1


@dataclass(frozen=True)
class Windows:
    """Stretch record layout and duplicate detection for sliding windows of `length` bytes."""

    length: int

    @property
    def anchor_length(self) -> int:
        return max(self.length // 3, 1)

    @property
    def reach(self) -> int:
        """Maximum distance from the start of a window to its anchor."""
        return self.length - self.anchor_length

    @property
    def layout(self) -> np.dtype:
        """Record dtype of a stretch, whose windows start `nearest` to `farthest` bytes before the anchor's `position`.

        `context` holds the window bytes, with the anchor at index `reach`, unless all windows are `known` duplicates.
        """
        location = [
            ("doc_id", "i8"),
            ("text_hash", "i8"),
            ("position", "i4"),
            ("nearest", "i2"),
            ("farthest", "i2"),
        ]
        return np.dtype(
            [
                ("fingerprint", "u8"),
                *location,
                ("known", "?"),
                ("context", "u1", self.reach + self.length),
            ]
        )

    def held_by(self, stretches: np.ndarray) -> np.ndarray:
        """Return a mask of window starts, indexed by stretch and distance before the anchor."""
        distances = np.arange(self.reach + 1, dtype=np.int16)
        return (stretches["nearest"][:, None] <= distances) & (
            distances <= stretches["farthest"][:, None]
        )

    def clear_margins(self, stretches: np.ndarray) -> None:
        """Zero the `context` bytes outside each stretch's windows, in place."""
        offsets = np.arange(-self.reach, self.length, dtype=np.int16)
        starts = -stretches["farthest"][:, None]
        ends = self.length - stretches["nearest"][:, None]
        stretches["context"] *= (starts <= offsets) & (offsets < ends)

    def repeats_in(self, stretches: np.ndarray) -> np.ndarray:
        """Return the `held_by` mask restricted to windows that also occur at an earlier position in `stretches`."""
        repeats = np.zeros((len(stretches), self.reach + 1), bool)
        indices = np.flatnonzero(~stretches["known"])
        indices = indices[is_duplicated(stretches["fingerprint"][indices])]
        indices = indices[
            np.lexsort(
                [
                    stretches[name][indices]
                    for name in ("position", "doc_id", "fingerprint")
                ]
            )
        ]
        group_bounds = run_bounds(stretches["fingerprint"][indices])
        for start, end in pairwise(
            group_bounds[run_bounds(group_bounds[:-1] // STRETCHES_PER_SORT)]
        ):
            repeats[indices[start:end]] = self._repeats_in_order(
                stretches.take(indices[start:end])
            )
        return repeats

    def _repeats_in_order(self, stretches: np.ndarray) -> np.ndarray:
        """Flag repeated windows in sorted `stretches`.

        Two windows are equal if both their suffixes and their reversed prefixes fall in the same LCP interval.
        """
        group_bounds = run_bounds(stretches["fingerprint"])
        forward, forward_lcp = sort_suffixes(
            stretches["context"][:, self.reach :].copy(), group_bounds
        )
        backward, backward_lcp = sort_suffixes(
            stretches["context"][:, self.reach :: -1].copy(), group_bounds
        )
        forward_ranks = np.argsort(forward)
        backward_ranks = np.argsort(backward)
        position_ranks = np.cumsum(
            is_run_start(stretches["doc_id"], stretches["position"])
        )
        repeats = self.held_by(stretches).T.copy()
        for distance, has_window in enumerate(repeats):
            rows = np.flatnonzero(has_window)
            suffix_ids = np.cumsum(forward_lcp < self.length - distance)[
                forward_ranks[rows]
            ]
            prefix_ids = np.cumsum(backward_lcp <= distance)[backward_ranks[rows]]
            _, first, inverse = np.unique(
                suffix_ids << 32 | prefix_ids, return_index=True, return_inverse=True
            )
            repeats[distance, rows] = (
                position_ranks[rows] > position_ranks[rows[first]][inverse]
            )
        return repeats.T

    def known_runs(self, stretches: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        """Convert each run of consecutive `repeats` to a stretch flagged as `known`."""
        rows, edges = np.nonzero(np.diff(repeats, axis=1, prepend=False, append=False))
        doc_ids = stretches["doc_id"][rows[::2]]
        positions = stretches["position"][rows[::2]]
        return build_record_array(
            self.layout,
            fingerprint=mix_bits(doc_ids),
            doc_id=doc_ids,
            text_hash=stretches["text_hash"][rows[::2]],
            position=positions,
            nearest=edges[::2],
            farthest=edges[1::2] - 1,
            known=True,
        )

    def singly(self, stretches: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Return a single-window stretch for each window in `mask`, fingerprinted over all its bytes."""
        rows, distances = np.nonzero(mask)
        singletons = stretches.take(rows)
        singletons["nearest"] = singletons["farthest"] = distances
        self.clear_margins(singletons)
        weights = mix_bits(np.arange(self.reach + self.length) + 1)
        singletons["fingerprint"] = np.einsum("ij,j->i", singletons["context"], weights)
        return singletons


class AnchoredBatch:
    """Stretches of a (`doc_id`, `text_hash`, `offset`, `text`) batch. Each text must be at least one window long."""

    def __init__(self, windows: Windows, batch: pa.RecordBatch):
        self._windows = windows
        self._bytes = np.frombuffer(b"".join(as_bytes(batch["text"])), np.uint8)
        self._hashes = window_hashes(self._bytes, windows.anchor_length)
        bounds = sizes_to_offsets(byte_lengths(batch["text"]))
        anchors = self._anchors_of_windows()
        for end in bounds[1:-1]:
            anchors[end - windows.length + 1 : end] = -1
        runs = run_bounds(anchors)
        is_within_text = anchors[runs[:-1]] >= 0
        self._first = runs[:-1][is_within_text]
        self._last = runs[1:][is_within_text] - 1
        self._anchors = anchors[self._first]
        self.rows = np.searchsorted(bounds, self._anchors, side="right") - 1
        self.fingerprints = self._hashes[self._anchors]
        self.doc_ids = batch["doc_id"].to_numpy()[self.rows]
        self._text_hashes = batch["text_hash"].to_numpy()
        self.starts = (
            self._first + (batch["offset"].to_numpy() - bounds[:-1])[self.rows]
        )

    def _anchors_of_windows(self) -> np.ndarray:
        min_hashes = self._hashes * FIRST_MULTIPLIER & ~np.uint64(_POSITION_MASK)
        min_hashes |= np.arange(len(min_hashes), dtype=np.uint64)
        covered = 1
        while step := min(covered, self._windows.reach + 1 - covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered += step
        return (min_hashes & _POSITION_MASK).view(np.int64)

    def content_hashes(self) -> np.ndarray:
        """Hash the full content of each stretch."""
        reach = self._windows.reach
        step = self._windows.anchor_length
        starts = (
            np.minimum(self._first + offset, self._last + reach)
            for offset in range(0, 2 * reach + step, step)
        )
        return combine(*(self._hashes[start] for start in starts))

    def stretches(self, selected: np.ndarray) -> np.ndarray:
        """Build the records for the `selected` stretches."""
        windows = self._windows
        anchors = self._anchors[selected]
        padded = np.pad(self._bytes, (windows.reach, windows.length))
        stretches = build_record_array(
            windows.layout,
            fingerprint=self.fingerprints[selected],
            doc_id=self.doc_ids[selected],
            text_hash=self._text_hashes[self.rows[selected]],
            position=self.starts[selected] + anchors - self._first[selected],
            nearest=anchors - self._last[selected],
            farthest=anchors - self._first[selected],
            context=sliding_window_view(padded, windows.reach + windows.length)[
                anchors
            ],
        )
        windows.clear_margins(stretches)
        return stretches
