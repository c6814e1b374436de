"""NumPy helpers for runs, ragged arrays and 64-bit hashes."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator. All are odd, so they also serve as hash bases.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
SECOND_MULTIPLIER = 0x94D049BB133111EB


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every output bit depends on all input bits."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> 30)) * FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * SECOND_MULTIPLIER
    return values ^ (values >> 31)


def combine(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Combine integer columns into one hash per row."""
    hashes = mix_bits(first)
    for column in others:
        hashes = mix_bits(hashes + GOLDEN_GAMMA + column.astype(np.uint64))
    return hashes


def window_hashes(
    symbols: np.ndarray, width: int, base: int = GOLDEN_GAMMA
) -> np.ndarray:
    """Compute the polynomial hash of each sliding window of `width` symbols, in O(log `width`) passes."""
    symbols = symbols.astype(np.uint64, copy=False)
    if len(symbols) < width:
        return symbols[:0]
    hashes, current_width = symbols, 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-current_width] * pow(base, current_width, 1 << 64)
            + hashes[current_width:]
        )
        current_width *= 2
        if bit == "1":
            hashes = hashes[:-1] * base + symbols[current_width:]
            current_width += 1
    return hashes


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)


def segment_positions(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its segment, given the segment `sizes`."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any of `columns`."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the end offset of the last run."""
    return np.append(np.flatnonzero(is_run_start(*columns)), len(columns[0]))


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once."""
    order = np.argsort(values)
    run_lengths = np.diff(run_bounds(values[order]))
    mask = np.empty(len(values), bool)
    mask[order] = np.repeat(run_lengths > 1, run_lengths)
    return mask


def build_record_array(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from `fields`, zero-filling any other fields of `dtype`."""
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records
