"""Merge sort for suffixes, using polynomial prefix hashes for comparisons.

Two suffixes are compared by binary searching their hashes for the longest common prefix (LCP), then comparing the next
byte. All comparisons in a merge step are vectorized.
"""

from __future__ import annotations

import numpy as np

from wallglean.llm.arrays import GOLDEN_GAMMA


class HashedSuffixes:
    """Suffixes stored as rows of a byte matrix, with precomputed prefix hashes."""

    def __init__(self, suffixes: np.ndarray, base: int):
        self.suffixes = suffixes
        self.depth = suffixes.shape[1]
        powers = np.cumprod(np.full(self.depth, base, np.uint64))
        self._hashes = np.cumulative_sum(
            suffixes * powers, axis=1, include_initial=True
        ).ravel()

    def common_extensions(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair of rows. Hash collisions can inflate the result."""
        left = left * (self.depth + 1)
        right = right * (self.depth + 1)
        lengths = np.zeros(len(left), np.int64)
        for bit in reversed(range(self.depth.bit_length())):
            candidates = np.minimum(lengths + (1 << bit), self.depth)
            lengths = np.where(
                self._hashes[left + candidates] == self._hashes[right + candidates],
                candidates,
                lengths,
            )
        return lengths

    def precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return _suffix_less_than(
            self.suffixes, left, right, self.common_extensions(left, right)
        )


def sort_suffixes(
    suffixes: np.ndarray, bounds: np.ndarray, base: int = GOLDEN_GAMMA
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array for the groups of rows delimited by `bounds`.

    The suffix array lists each group's rows in sorted order, with ties broken by index. The LCP array holds the number
    of leading bytes each entry shares with the previous one, or -1 for the first in a group. Adjacent entries are
    verified byte by byte; if a hash collision produced the wrong order, the sort is retried with another `base`.
    """
    non_first = np.delete(np.arange(len(suffixes)), bounds[:-1])
    while True:
        order = _merge_sort(HashedSuffixes(suffixes, base), bounds)
        left = order[non_first - 1]
        right = order[non_first]
        differs = suffixes.take(left, axis=0) != suffixes.take(right, axis=0)
        lcp = np.full(len(order), -1)
        lcp[non_first] = np.where(
            differs.any(axis=1), differs.argmax(axis=1), suffixes.shape[1]
        )
        if _suffix_less_than(suffixes, left, right, lcp[non_first]).all():
            return order, lcp
        base = (base + GOLDEN_GAMMA) % (1 << 64) | 1


def _suffix_less_than(
    suffixes: np.ndarray, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
) -> np.ndarray:
    offsets = np.minimum(lcp, suffixes.shape[1] - 1)
    left_bytes = suffixes[left, offsets]
    right_bytes = suffixes[right, offsets]
    return np.where(left_bytes == right_bytes, left < right, left_bytes < right_bytes)


def _merge_sort(hashed: HashedSuffixes, bounds: np.ndarray) -> np.ndarray:
    """Merge sort each group bottom-up. An entry's merged position is its run offset plus its rank in the other run."""
    sizes = np.diff(bounds)
    group_starts = np.repeat(bounds[:-1], sizes)
    group_sizes = np.repeat(sizes, sizes)
    order = np.arange(bounds[-1])
    run_length = 1
    while len(indices := np.flatnonzero(group_sizes > run_length)):
        starts = group_starts[indices]
        entries = order[indices]
        run_index, run_offset = np.divmod(indices - starts, run_length)
        other_start = starts + (run_index ^ 1) * run_length
        low = other_start.copy()
        high = np.minimum(other_start + run_length, starts + group_sizes[indices])
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_before = hashed.precedes(order[middle], entries[active])
            low[active[is_before]] = middle[is_before] + 1
            high[active[~is_before]] = middle[~is_before]
        order[
            starts + (run_index & ~1) * run_length + run_offset + low - other_start
        ] = entries
        run_length *= 2
    return order
