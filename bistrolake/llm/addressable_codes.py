"""A file format for token ids: directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

A file is a sequence of self-contained *segments*. In each, ids are replaced by their frequency rank
and split into bytes. Level 0 holds the lowest byte of every code, level 1 the next byte of those
that have one, and so on. A bitmap holds each code's continuation bit, and the number of set bits
before a position (its rank) is its position on the next level. A directory stores that rank every
512 bits, so any token can be looked up in a few small reads, without decoding its neighbours.

All numbers are little-endian. Segment layout:

    header      "DAC1", then uint64 counts: documents, distinct ids, codes on each of four levels
    doc_ids     int64 per document
    lacks_id    uint8 per document: null mask for doc_ids
    ends        int64 per document: exclusive end offset, in tokens
    ids         uint32 per distinct id, most frequent first
    per level   chunks (uint8 per code); unless it is the last level, also the bitmap
                (64 bytes per 512 codes) and the directory (int64 per 512 codes)
"""

import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_MAGIC = b"DAC1"
_N_LEVELS = 4
_HEADER = f"<4s{2 + _N_LEVELS}Q"
_HEADER_BYTES = struct.calcsize(_HEADER)
_BLOCK_BITS = 512
_BLOCK = np.dtype(("<u8", _BLOCK_BITS // 64))
_PAGE_BYTES = 4096


def encode_segment(
    doc_ids: pa.Array, end_offsets: np.ndarray, tokens: np.ndarray
) -> bytes:
    """Serialize documents into a segment, given their concatenated tokens and end offsets."""
    encoded = pa.array(tokens).dictionary_encode()
    ids = encoded.dictionary.to_numpy()
    indices = encoded.indices.to_numpy()
    frequency_order = np.lexsort((ids, -np.bincount(indices)))
    codes = np.argsort(frequency_order).astype(np.uint32)[indices]
    sections = [
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        np.asarray(doc_ids.is_null()).astype("u1"),
        end_offsets.astype("<i8"),
        ids[frequency_order].astype("<u4"),
    ]
    sizes = []
    for _ in range(_N_LEVELS):
        sizes.append(len(codes))
        sections.append(codes.astype("u1"))
        has_next = codes > 0xFF
        codes = codes[has_next] >> 8
        if len(codes):
            padded = np.pad(has_next, (0, -len(has_next) % _BLOCK_BITS))
            bitmap = np.frombuffer(np.packbits(padded, bitorder="little"), _BLOCK)
            popcounts = np.bitwise_count(bitmap).sum(axis=1, dtype=np.int64)
            sections += [bitmap, (np.cumsum(popcounts) - popcounts).astype("<i8")]
    header = struct.pack(_HEADER, _MAGIC, len(doc_ids), len(ids), *sizes)
    return b"".join([header, *(section.tobytes() for section in sections)])


@dataclass(frozen=True)
class _FileArray:
    """A file-backed array that is read on demand."""

    file: pa.NativeFile
    offset: int
    dtype: np.dtype
    length: int

    def read(self, start: int = 0, end: int | None = None) -> np.ndarray:
        end = self.length if end is None else min(end, self.length)
        width = self.dtype.itemsize
        data = self.file.read_at((end - start) * width, self.offset + start * width)
        return np.frombuffer(data, self.dtype, end - start)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the elements at `positions`, reading only the pages that contain them."""
        if not len(positions):
            return self.read(0, 0)
        per_page = _PAGE_BYTES // self.dtype.itemsize
        pages, page_indices = np.unique(positions // per_page, return_inverse=True)
        runs = np.split(pages, np.flatnonzero(np.diff(pages) > 1) + 1)
        loaded = [
            self.read(int(run[0]) * per_page, int(run[-1] + 1) * per_page)
            for run in runs
        ]
        return np.concatenate(loaded)[page_indices * per_page + positions % per_page]


class Segment:
    """Reader for the segment at `offset` in an open file. Only the header is read eagerly."""

    def __init__(self, file: pa.NativeFile, offset: int) -> None:
        magic, n_docs, n_ids, *sizes = struct.unpack(
            _HEADER, file.read_at(_HEADER_BYTES, offset)
        )
        if magic != _MAGIC:
            raise ValueError(f"No segment of token ids starts at byte {offset}.")
        self.end = offset + _HEADER_BYTES

        def next_array(dtype: str | np.dtype, length: int) -> _FileArray:
            array = _FileArray(file, self.end, np.dtype(dtype), length)
            self.end += length * array.dtype.itemsize
            return array

        self._doc_ids = next_array("<i8", n_docs)
        self._lacks_id = next_array("u1", n_docs)
        self._ends = next_array("<i8", n_docs)
        self._ids = next_array("<u4", n_ids)
        self._levels = []
        for size, next_size in zip(sizes, [*sizes[1:], 0], strict=True):
            n_blocks = -(-size // _BLOCK_BITS) if next_size else 0
            if size:
                level = (
                    next_array("u1", size),
                    next_array(_BLOCK, n_blocks),
                    next_array("<i8", n_blocks),
                )
                self._levels.append(level)

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document ids and each document's end offset in tokens."""
        return (
            pa.array(self._doc_ids.read(), mask=self._lacks_id.read() > 0),
            self._ends.read(),
        )

    def tokens(self) -> np.ndarray:
        """Decode all token ids in order."""
        high_bits = np.zeros(0, np.uint32)
        for chunks, bitmap, _ in reversed(self._levels):
            codes = chunks.read().astype(np.uint32)
            if len(high_bits):
                mask = np.unpackbits(
                    bitmap.read().view("u1"), count=len(codes), bitorder="little"
                )
                codes[mask.view(bool)] |= high_bits << 8
            high_bits = codes
        return self._ids.read()[high_bits]

    def tokens_at(self, positions: np.ndarray) -> np.ndarray:
        """Decode the token ids at the given positions in the segment."""
        codes = np.zeros(len(positions), np.int64)
        pending = np.arange(len(positions))
        for level, (chunks, bitmap, directory) in enumerate(self._levels):
            codes[pending] |= chunks.at(positions).astype(np.int64) << (8 * level)
            if not bitmap.length:
                break
            blocks, bit_idx = np.divmod(positions, _BLOCK_BITS)
            words = bitmap.at(blocks)
            rank, next_rank = (
                _count_set_bits(words, n_bits) for n_bits in (bit_idx, bit_idx + 1)
            )
            has_next = next_rank > rank
            positions = directory.at(blocks[has_next]) + rank[has_next]
            pending = pending[has_next]
        return self._ids.at(codes)


def _count_set_bits(blocks: np.ndarray, n_bits: np.ndarray) -> np.ndarray:
    """Count the set bits among the first `n_bits` of each block."""
    bits_per_word = np.clip(n_bits[:, None] - np.arange(0, _BLOCK_BITS, 64), 0, 64)
    low_bit_masks = np.array([2**n - 1 for n in range(65)], np.uint64)
    return np.bitwise_count(blocks & low_bit_masks[bits_per_word]).sum(
        axis=1, dtype=np.int64
    )
