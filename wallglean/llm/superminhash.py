"""SuperMinHash signatures (Ertl, 2017), vectorized over many sets.

Each element generates a random permutation of the signature slots and a candidate value between j and j + 1 for the
slot at rank j. An element that supplies the minimum for one slot is therefore unlikely to do so for others, which gives
lower variance than MinHash. Candidates increase with rank, so a set can stop early once all its slots hold values below
the next rank.
"""

from __future__ import annotations

import numpy as np

from wallglean.llm.arrays import GOLDEN_GAMMA, combine, mix_bits

# Limits the size of the permutation table, regardless of set size.
ELEMENTS_PER_PASS = 1 << 17

# The low bits of a random draw select the swap index; the remaining bits form the fraction added to the rank.
_SWAP_BITS = 24
_FRACTION_BITS = 64 - _SWAP_BITS


def compute_signatures(
    elements: np.ndarray, sizes: np.ndarray, length: int
) -> np.ndarray:
    """Return one signature of `length` values per set.

    `elements` holds the concatenated 64-bit element hashes of all sets, and `sizes` holds the size of each set.
    """
    signatures = np.full((len(sizes), length), np.iinfo(np.uint64).max)
    set_ids = np.repeat(np.arange(len(sizes)), sizes)
    for start in range(0, len(elements), ELEMENTS_PER_PASS):
        chunk = slice(start, start + ELEMENTS_PER_PASS)
        _update_signatures(signatures, mix_bits(elements[chunk]), set_ids[chunk])
    return signatures


def _update_signatures(
    signatures: np.ndarray, seeds: np.ndarray, set_ids: np.ndarray
) -> None:
    """Update `signatures` in place, advancing the Fisher-Yates shuffles of all elements one rank at a time."""
    length = signatures.shape[1]
    permutations = np.tile(
        np.arange(length, dtype=np.min_scalar_type(length)), len(seeds)
    )
    rows = np.arange(len(seeds)) * length
    is_active = np.bincount(set_ids, minlength=len(signatures)) > 0
    for rank in range(length):
        seeds = seeds + GOLDEN_GAMMA
        draws = mix_bits(seeds)
        swaps = (
            rows
            + rank
            + ((draws & ((1 << _SWAP_BITS) - 1)) * (length - rank) >> _SWAP_BITS).view(
                np.int64
            )
        )
        slots = permutations[swaps]
        permutations[swaps] = permutations[rows + rank]
        np.minimum.at(
            signatures.ravel(),
            set_ids * length + slots,
            (draws >> _SWAP_BITS) | (rank << _FRACTION_BITS),
        )
        is_active[is_active] = (
            signatures[is_active].max(axis=1) >> _FRACTION_BITS > rank
        )
        remaining = np.flatnonzero(is_active[set_ids])
        if not len(remaining):
            break
        seeds = seeds[remaining]
        set_ids = set_ids[remaining]
        rows = rows[remaining]


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into `n_bands` equal LSH bands and hash each band to a signed 64-bit key."""
    bands = signatures.reshape(len(signatures), n_bands, -1)
    return combine(*np.moveaxis(bands, 2, 0), np.arange(n_bands)).view(np.int64)
