"""Linear-time byte-level BPE, using backtracking over the matches of an Aho-Corasick automaton.

A token sequence is the BPE encoding of its bytes if and only if each adjacent pair is the BPE encoding of that pair's
bytes. Each pre-tokenised piece is therefore encoded right to left: take the longest token compatible with the one after
it, and backtrack to a shorter one at a dead end. Each suffix has a unique encoding, so no position is visited twice.

Bytes are represented as Latin-1 characters because the automaton operates on strings.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Hashable
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType

from wallglean.llm.arrays import sizes_to_offsets
from wallglean.llm.batches import (
    WorkerSingleton,
    as_bytes,
    evict_if_full,
    with_computed_columns,
)
from wallglean.schemas import BINARY, struct_of

# Pre-tokenisation pattern of the common 50,000-token vocabularies: contractions, words, numbers, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Limits for each worker's piece and token-pair caches. Long pieces are not cached.
MEMO_ENTRIES = 600_000
MAX_MEMO_KEY_LENGTH = 64


@dataclass(frozen=True)
class Vocabulary:
    """A token-to-id mapping, where each id is also the token's merge rank, and a pre-tokenisation pattern."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a file with one Base64 token and its rank per line. The file only needs to exist on the driver."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )


class _BoundedCache(dict):
    def __init__(self, compute: Callable):
        super().__init__()
        self._compute = compute

    def __missing__(self, key: Hashable) -> object:
        value = self._compute(key)
        if len(key) <= MAX_MEMO_KEY_LENGTH:
            evict_if_full(self, MEMO_ENTRIES)
            self[key] = value
        return value


class Codec:
    """Encodes and decodes batches within one worker."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._pattern = regex.compile(pattern)
        self._automaton = ahocorasick.Automaton()
        for token in self._ranks:
            self._automaton.add_word(token, token)
        self._automaton.make_automaton()
        self._compatible = _BoundedCache(self._survives_merging)
        self._pieces = _BoundedCache(self._encode_piece)
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )

    def _survives_merging(self, pair: tuple[str, str]) -> bool:
        parts, ranks = list("".join(pair)), self._ranks
        while merges := [
            (ranks[a + b], index)
            for index, (a, b) in enumerate(pairwise(parts))
            if a + b in ranks
        ]:
            _, index = min(merges)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return tuple(parts) == pair

    def _backtrack(self, piece: str) -> list[str]:
        # The automaton yields the matches for each end position from longest to shortest.
        matches_by_end = [[] for _ in range(len(piece) + 1)]
        for last_index, token in self._automaton.iter(piece):
            matches_by_end[last_index + 1].append(token)
        end = len(piece)
        tokens = []
        candidate_stack = [iter(matches_by_end[-1])]
        while end:
            for token in candidate_stack[-1]:
                if not tokens or self._compatible[token, tokens[-1]]:
                    tokens.append(token)
                    end -= len(token)
                    candidate_stack.append(iter(matches_by_end[end]))
                    break
            else:
                candidate_stack.pop()
                end += len(tokens.pop())
        return tokens[::-1]

    def _encode_piece(self, text: str) -> bytes:
        piece = text.encode().decode("latin-1")
        return array(
            "i",
            map(
                self._ranks.get,
                [piece] if piece in self._ranks else self._backtrack(piece),
            ),
        ).tobytes()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        pieces_per_text = (
            self._pattern.findall(text.decode(errors="replace"), concurrent=False)
            for text in as_bytes(texts)
        )
        encoded = [
            np.frombuffer(b"".join(map(self._pieces.__getitem__, pieces)), np.int32)
            for pieces in pieces_per_text
        ]
        return pa.ListArray.from_arrays(
            sizes_to_offsets([len(ids) for ids in encoded]), np.concatenate(encoded)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, or null if it contains an out-of-vocabulary id."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b"")


def encode_documents(
    documents: DataFrame, vocabulary: Vocabulary, *, round_trip: bool = False
) -> DataFrame:
    """Replace `text` with its token `ids`. If `round_trip` is set, also decode the ids into a `decoded` column.

    No special tokens are used. Null and empty texts produce no ids, and invalid UTF-8 is replaced with U+FFFD. Texts
    and pieces are never truncated. Rows are encoded independently, so duplicate rows get identical results and `doc_id`
    is not required.
    """
    codec = WorkerSingleton(
        documents.sparkSession, Codec, vocabulary.ranks, vocabulary.pattern
    )
    output_schema = struct_of(
        ids=ArrayType(IntegerType()), **({"decoded": BINARY} if round_trip else {})
    )

    def encode(texts: pa.Array) -> pa.RecordBatch:
        ids = codec.get().encode(texts)
        return pa.record_batch(
            [ids, codec.get().decode(ids)] if round_trip else [ids], output_schema.names
        )

    return with_computed_columns(documents, encode, output_schema, carry_text=False)


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `ids` into a binary `decoded` column: empty for a null or empty list, null if an id is null or unknown."""
    codec = WorkerSingleton(
        encoded.sparkSession, Codec, vocabulary.ranks, vocabulary.pattern
    )

    @arrow_udf(BINARY)
    def decode(ids: pa.Array) -> pa.Array:
        return codec.get().decode(ids)

    return encoded.withColumn("decoded", decode("ids"))
