"""Split a batch of texts on ASCII whitespace, creating only one Python object per distinct word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wallglean.llm.arrays import sizes_to_offsets


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words. `codes[bounds[i]:bounds[i + 1]]` holds the `vocabulary` indices for text `i`."""

    vocabulary: list[bytes]
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit word hash for each entry in `codes`. Hashes are stable across batches."""
        return np.fromiter(map(xxhash.xxh3_64_intdigest, self.vocabulary), np.uint64)[
            self.codes
        ]


def split_words(texts: pa.Array) -> EncodedWords:
    """Split `texts` into dictionary-encoded words, treating nulls as empty texts."""
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    parts = lists.flatten().cast(pa.large_binary())
    is_word = pc.binary_length(parts).to_numpy() > 0
    encoded = parts.filter(pa.array(is_word)).dictionary_encode()
    bounds = sizes_to_offsets(is_word)[
        sizes_to_offsets(lists.value_lengths().to_numpy())
    ]
    return EncodedWords(
        encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
        encoded.indices.to_numpy(),
        bounds,
    )
