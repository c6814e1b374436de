"""Tokenize batches of texts with a `tokenizers` model."""

from __future__ import annotations

from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wallglean.llm.batches import as_bytes, byte_lengths, evict_if_full
from wallglean.llm.words import split_words

# Limits for the per-worker cache of token ids. Words over the byte limit are not cached.
MAX_CACHED_WORDS = 1_000_000
MAX_CACHED_WORD_BYTES = 64

# Tokenizer call overhead is as costly as encoding a word, so this many uncached words are joined into one text.
WORDS_PER_CALL = 256

# Delimits the joined words so that the token ids can be split by word afterwards.
_SEPARATOR = "\x01"

_ID = np.dtype(np.uint32)


class TextEncoder:
    """Encoder that passes each full text to the tokenizer."""

    def __init__(self, model_json: str):
        self._tokenizer = Tokenizer.from_str(model_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def _ids(self, text: bytes) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoding.ids, _ID)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and the token count of each text."""
        encoded = [self._ids(text) for text in as_bytes(texts)]
        return np.concatenate(encoded), np.array([len(ids) for ids in encoded])


class WordEncoder(TextEncoder):
    """Encoder that tokenizes each distinct word once and caches the result.

    The output matches full-text tokenization if the model drops whitespace and never merges across it, as with
    WordPiece and BPE models that use end-of-word markers.
    """

    def __init__(self, model_json: str):
        super().__init__(model_json)
        self._known: dict[bytes, bytes] = {}
        self._divider = self._ids(_SEPARATOR.encode())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        encoded = pa.array(self._look_up(words.vocabulary), pa.binary()).take(
            words.codes
        )
        joined = pc.binary_join(pa.ListArray.from_arrays(words.bounds, encoded), b"")
        return (
            np.frombuffer(b"".join(as_bytes(joined)), _ID),
            byte_lengths(joined) // _ID.itemsize,
        )

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        encoded = list(map(self._known.get, words))
        evict_if_full(self._known, MAX_CACHED_WORDS)
        for indices in batched(
            [index for index, ids in enumerate(encoded) if ids is None], WORDS_PER_CALL
        ):
            uncached_words = [words[index] for index in indices]
            for index, word, ids in zip(
                indices, uncached_words, self._encode_words(uncached_words)
            ):
                encoded[index] = ids
                if len(word) <= MAX_CACHED_WORD_BYTES:
                    self._known[word] = ids
        return encoded

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        ids = self._ids(f" {_SEPARATOR} ".encode().join(words))
        sep_indices = (
            np.flatnonzero(ids == self._divider[0]).tolist()
            if len(self._divider) == 1
            else []
        )
        if len(sep_indices) != len(words) - 1:
            return [self._ids(word).tobytes() for word in words]
        packed, width = ids.tobytes(), _ID.itemsize
        return [
            packed[(prev_sep + 1) * width : end * width]
            for prev_sep, end in pairwise([-1, *sep_indices, len(ids)])
        ]
