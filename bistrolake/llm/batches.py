"""Arrow helpers for processing texts in small slices and each distinct word only once."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text to process at a time. Kept small because intermediate data is many times larger.
SLICE_BYTES = 2 * 2**20

# `WordTokenCache` limits: its size (about 1.5 million words) and chunk count before compaction.
_MEMO_BYTES = 64 * 2**20
_CACHE_CHUNKS = 64


def spans(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose size, excluding the last row, is under `limit`."""
    span_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    starts = np.flatnonzero(np.diff(span_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def text_spans(texts: pa.Array) -> Iterator[slice]:
    """Return slices of about `SLICE_BYTES` each, without splitting any text."""
    return spans(pc.binary_length(texts).fill_null(0).to_numpy(), SLICE_BYTES)


def text_slices(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Yield the texts of all batches in order, sliced by `text_spans`.

    Workers are reused across tasks, so unused memory in Arrow's pool is released at the end.
    """
    yield from (texts[span] for texts in batches for span in text_spans(texts))
    pa.default_memory_pool().release_unused()


def sizes_to_offsets(sizes: np.ndarray | pa.Array) -> np.ndarray:
    """Convert consecutive sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(np.asarray(sizes), dtype=np.int64)])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of non-null string or binary values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a list; several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: text `n` is `distinct[codes[offsets[n]:offsets[n + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        """Build from a flat array of words and per-text offsets."""
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def of_lists(
        cls, token_lists: pa.Array, is_word: Callable[[pa.Array], pa.Array]
    ) -> "Words":
        """Build from one token list per text, keeping the tokens that satisfy `is_word`."""
        tokens = token_lists.flatten()
        mask = is_word(tokens)
        bounds = sizes_to_offsets(pc.list_value_length(token_lists).fill_null(0))
        return cls.of(tokens.filter(mask), sizes_to_offsets(mask)[bounds])

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Split on runs of space, tab, line feed, vertical tab, form feed and carriage return."""
        return cls.of_lists(
            pc.ascii_split_whitespace(texts), lambda token: pc.not_equal(token, "")
        )

    def owners(self) -> np.ndarray:
        """Return the text index for each entry in `codes`."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Aggregate each row of per-distinct-word values into a row of per-text sums."""
        text_idx = self.owners()
        n_texts = len(self.offsets) - 1
        return np.array(
            [np.bincount(text_idx, row[self.codes], n_texts) for row in values], float
        )


class WordTokenCache:
    """Per-worker cache of token ids by word, which avoids most encoding work."""

    def __init__(self, max_bytes: int | None = None) -> None:
        self._max_bytes = max_bytes
        self._known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()

    def ids(self, words: Words, encode: Callable[[pa.Array], pa.Array]) -> pa.ListArray:
        """Return each text's token ids. `encode` maps uncached words to binaries of 32-bit ids."""
        distinct = words.distinct.cast(pa.string())
        codes = pc.index_in(self._known["word"], value_set=distinct)
        hits = codes.drop_null().to_numpy()
        hit_ids = self._known["ids"].filter(codes.is_valid())
        misses = np.delete(np.arange(len(distinct)), hits)
        new_rows = pa.table(
            {"word": distinct.take(misses), "ids": encode(distinct.take(misses))}
        )
        self._known = pa.concat_tables([self._known, new_rows])
        while self._known.nbytes > (self._max_bytes or _MEMO_BYTES):
            # Evict the newer half, since frequent words tend to be cached early.
            self._known = self._known.take(np.arange(len(self._known) // 2))
        if self._known["word"].num_chunks > _CACHE_CHUNKS:
            self._known = self._known.combine_chunks()

        encoded = pa.concat_arrays([*hit_ids.chunks, *new_rows["ids"].chunks])
        data, bounds = flatten_bytes(
            encoded.take(np.argsort(np.append(hits, misses))).take(words.codes)
        )
        return pa.ListArray.from_arrays(bounds[words.offsets] // 4, data.view(np.int32))
