"""A bit-packed file format for token ids, using the minimum bit width for the vocabulary.

All numbers are little-endian. The file layout is:

- data blocks of `block_ids` ids, packed least significant bit first and padded to a multiple of 64 ids;
- a block index with each block's end offset and CRC-32;
- a document index with each document's id and cumulative token count;
- a footer with the sizes of these sections.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa

from wallglean.llm.arrays import build_record_array

MAGIC = b"WGTOKEN1"

_BLOCK_DTYPE = np.dtype([("end", "<i8"), ("crc32", "<u4")])
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("lacks_id", "?"), ("end", "<i8")])

# Bits per id, ids per block, number of blocks, number of documents, and the magic bytes.
_FOOTER_FORMAT = "<IIQQ8s"

# A group of this many ids ends on a 64-bit word boundary at any bit width.
_LANES = 64


def required_bit_width(vocabulary_size: int) -> int:
    """Return the number of bits needed to store any id below `vocabulary_size`."""
    return max((vocabulary_size - 1).bit_length(), 1)


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack `ids` using `bits` bits per id."""
    lanes = (
        np.pad(ids, (0, -len(ids) % _LANES))
        .reshape(-1, _LANES)
        .T.astype(np.uint64, order="C")
    )
    if int(lanes.max(initial=0)) >> bits:
        raise ValueError(f"an id does not fit {bits} bits")
    words = np.zeros((bits, lanes.shape[1]), "<u8")
    for lane_index, lane in enumerate(lanes):
        word_index, shift = divmod(lane_index * bits, 64)
        words[word_index] |= lane << shift
        if shift + bits > 64:
            words[word_index + 1] |= lane >> (64 - shift)
    return words.T.tobytes()


def unpack(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Unpack the ids in `[start, stop)`, extracting each from the 64-bit word that starts at its first byte."""
    words = np.ndarray(len(packed), "<u8", packed + bytes(8), strides=(1,))
    bit_offsets = np.arange(start * bits, stop * bits, bits)
    return (
        (words[bit_offsets >> 3] >> (bit_offsets & 7).view(np.uint64))
        & ((1 << bits) - 1)
    ).astype("<u4")


class TokenFileWriter:
    """Appends documents to a stream, buffering less than one block of ids between calls."""

    def __init__(self, stream: pa.NativeFile, bits: int, block_ids: int):
        self._stream = stream
        self._bits = bits
        self._block_ids = block_ids
        self._waiting = np.empty(0, np.uint32)
        self._blocks: list[tuple[int, int]] = []
        self._documents: list[np.ndarray] = []
        self.n_documents = self.n_ids = 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray) -> None:
        """Append documents, given their concatenated token `ids` and their token counts in `sizes`."""
        ends = self.n_ids + np.cumsum(sizes)
        self._documents.append(
            build_record_array(
                _DOCUMENT_DTYPE,
                doc_id=doc_ids.fill_null(0),
                lacks_id=doc_ids.is_null(),
                end=ends,
            )
        )
        self.n_documents += len(sizes)
        self.n_ids += len(ids)
        self._waiting = np.concatenate([self._waiting, ids])
        while len(self._waiting) >= self._block_ids:
            self._write_block()

    def _write_block(self) -> None:
        block, self._waiting = np.split(self._waiting, [self._block_ids])
        packed = pack(block, self._bits)
        self._stream.write(packed)
        self._blocks.append((self._stream.tell(), zlib.crc32(packed)))

    def finish(self) -> None:
        """Flush the last block, then write both indexes and the footer."""
        if len(self._waiting):
            self._write_block()
        for index in (np.array(self._blocks, _BLOCK_DTYPE), *self._documents):
            self._stream.write(index.tobytes())
        footer_fields = self._bits, self._block_ids, len(self._blocks), self.n_documents
        self._stream.write(struct.pack(_FOOTER_FORMAT, *footer_fields, MAGIC))


class TokenFile:
    """Random-access token file reader. Document `doc_ids[i]` spans the token offsets `[bounds[i], bounds[i + 1])`."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        footer_start = source.size() - struct.calcsize(_FOOTER_FORMAT)
        footer = (
            source.read_at(struct.calcsize(_FOOTER_FORMAT), footer_start)
            if footer_start >= 0
            else b""
        )
        if not footer.endswith(MAGIC):
            raise ValueError("not a complete token file")
        self.bits, self._block_ids, n_blocks, n_documents, _ = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        index_size = (
            n_blocks * _BLOCK_DTYPE.itemsize + n_documents * _DOCUMENT_DTYPE.itemsize
        )
        index = source.read_at(index_size, footer_start - index_size)
        self._blocks = np.frombuffer(index, _BLOCK_DTYPE, n_blocks)
        documents = np.frombuffer(
            index, _DOCUMENT_DTYPE, n_documents, self._blocks.nbytes
        )
        self.doc_ids = pa.array(
            documents["doc_id"].copy(), mask=documents["lacks_id"].copy()
        )
        self.bounds = np.append(0, documents["end"])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the ids at offsets `[start, stop)`, reading only the blocks that contain them."""
        if not 0 <= start <= stop <= self.bounds[-1]:
            raise IndexError(f"the file has no ids from {start} to {stop}")
        block_size = self._block_ids
        chunks = [np.empty(0, "<u4")]
        for offset in range(start - start % block_size, stop, block_size):
            chunks.append(
                unpack(
                    self._block(offset // block_size),
                    self.bits,
                    max(start - offset, 0),
                    min(stop - offset, block_size),
                )
            )
        return np.concatenate(chunks)

    def _block(self, block_index: int) -> bytes:
        offset = self._blocks["end"][block_index - 1] if block_index else 0
        packed = self._source.read_at(self._blocks["end"][block_index] - offset, offset)
        if zlib.crc32(packed) != self._blocks["crc32"][block_index]:
            raise ValueError(f"block {block_index} of a token file is damaged")
        return packed
