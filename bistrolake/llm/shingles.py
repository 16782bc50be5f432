"""Word shingle sets: circulant MinHash, similarity upper bounds and exact Jaccard verification."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from bistrolake.llm.batches import Words, as_list

# Number of hash slots for shingles. Collisions tend to inflate the estimated similarity.
_SLOTS = 2**20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIN_SKETCH_BITS = 2048


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Text is split into words on ASCII whitespace, with A-Z lowercased. Each run of `shingle_words`
    words is a shingle; a shorter text is a single shingle. Two documents are near duplicates if
    the Jaccard similarity of their shingle sets is at least `percent`. The number of LSH bands,
    each with `band_rows` rows, is chosen so that the false negative probability for a pair exactly
    at the threshold is at most `miss_chance`.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 6
    miss_chance: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.band_rows) < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Need positive shingle_words and band_rows, and 0 < percent <= 100."
            )

    @property
    def n_bands(self) -> int:
        band_miss_prob = 1 - (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_chance, band_miss_prob))
            if band_miss_prob
            else 1
        )

    def hashed_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's shingle set as sorted, distinct 64-bit hashes."""
        words = Words.between_spaces(pc.ascii_lower(texts))
        distinct_words = as_list(words.distinct.cast(pa.binary()))
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)[
            words.codes
        ]
        for word_hashes in np.split(hashes, words.offsets[1:-1]):
            n_shingles = max(len(word_hashes) - self.shingle_words + 1, 1)
            shingles = word_hashes[:n_shingles]
            for i in range(1, min(self.shingle_words, len(word_hashes))):
                shingles = shingles * _MULTIPLIER + word_hashes[i : i + n_shingles]
            shingles = np.sort(shingles)
            yield np.concatenate(
                [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
            )

    def links(self, text_a: bytes, text_b: bytes) -> bool:
        """Return whether the exact Jaccard similarity of two texts meets the threshold.

        Compares the words rather than their hashes. Both texts must contain at least one word.
        """
        a = self._exact_set(text_a)
        b = self._exact_set(text_b)
        return self._allows(len(a) + len(b), len(a ^ b))

    def closeness(self, a: "Sketch", b: "Sketch") -> float:
        """Return a similarity score for two sketches, or 0 if they cannot meet the threshold."""
        total_size = a.size + b.size
        if not self._allows(total_size, abs(a.size - b.size)):
            return 0.0
        min_diff = a.least_difference(b)
        return 1 - min_diff / total_size if self._allows(total_size, min_diff) else 0.0

    def likely_pairs(
        self, sketches: list["Sketch"], mask: np.ndarray
    ) -> list[tuple[int, int]]:
        """Return the pairs in the boolean matrix `mask` with nonzero `closeness`, highest first."""
        sizes = np.array([sketch.size for sketch in sketches])
        bitmaps = np.array([sketch.coarse for sketch in sketches])
        scored_pairs = []
        for i in np.flatnonzero(mask.any(axis=1)).tolist():
            candidates = np.flatnonzero(mask[i])
            distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[i]).sum(
                axis=1, dtype=int
            )
            for j in candidates[
                self._allows(sizes[candidates] + sizes[i], distances)
            ].tolist():
                if score := self.closeness(sketches[i], sketches[j]):
                    scored_pairs.append((-score, i, j))
        return [(i, j) for _, i, j in sorted(scored_pairs)]

    def _allows(
        self, n_total: int | np.ndarray, n_diff: int | np.ndarray
    ) -> bool | np.ndarray:
        return 100 * (n_total - n_diff) >= self.percent * (n_total + n_diff)

    def _exact_set(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[i:] for i in range(min(self.shingle_words, len(words)))))
        )


class CirculantMinHash:
    """C-MinHash (Li and Li, ICML 2022), which needs only two permutations for any signature length.

    The first permutation maps shingles to slots. Signature element k is the minimum, over those
    slots, of the second permutation circularly shifted by k. A shingle's values for all signature
    elements are therefore contiguous in memory.
    """

    _SHINGLES_AT_ONCE = 512

    def __init__(self, similarity: Similarity) -> None:
        rng = np.random.default_rng(similarity.seed)
        self._n_bands = similarity.n_bands
        self._scatter, permutation = (
            rng.permutation(_SLOTS).astype(np.int32) for _ in range(2)
        )
        n_hashes = similarity.n_bands * similarity.band_rows
        wrapped = np.concatenate([permutation, permutation[: n_hashes - 1]])
        self._rotations = np.lib.stride_tricks.sliding_window_view(wrapped, n_hashes)
        self._factors = rng.integers(
            2**64, size=n_hashes, dtype=np.uint64
        ) | np.uint64(1)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature of a non-empty set of shingle hashes."""
        slots = self._scatter[shingles % _SLOTS]
        chunk_size = self._SHINGLES_AT_ONCE
        chunks = (slots[i : i + chunk_size] for i in range(0, len(slots), chunk_size))
        return np.min([self._rotations[chunk].min(axis=0) for chunk in chunks], axis=0)

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return a 64-bit LSH bucket key for each band of the signature."""
        terms = (self.signature(shingles) + 1).astype(np.uint64) * self._factors
        return terms.reshape(self._n_bands, -1).sum(axis=1).view(np.int64)


class Sketch:
    """A shingle set's `size` and a parity bitmap in which each shingle toggles one bit.

    Shared shingles cancel out under XOR, so the Hamming distance between two bitmaps is a lower
    bound on the size of the sets' symmetric difference.
    """

    def __init__(self, size: int, bitmap: bytes) -> None:
        self.size = size
        self._width = 8 * len(bitmap)
        self._bits = int.from_bytes(bitmap, "little")
        self._bitmap = bitmap

    @property
    def coarse(self) -> np.ndarray:
        """The bitmap XOR-folded to the minimum sketch width, as 64-bit words."""
        words = np.frombuffer(self._bitmap, np.uint64)
        return np.bitwise_xor.reduce(words.reshape(-1, _MIN_SKETCH_BITS // 64))

    @staticmethod
    def bitmap(shingles: np.ndarray) -> bytes:
        """Build a parity bitmap with at least two bits per shingle.

        The width is a power of two so that bitmaps can be XOR-folded to a common width.
        """
        width = max(_MIN_SKETCH_BITS, 2 << len(shingles).bit_length())
        counts = np.bincount((shingles % width).astype(np.int64), minlength=width)
        return np.packbits(counts & 1, bitorder="little").tobytes()

    def least_difference(self, other: "Sketch") -> int:
        """Return a lower bound on the size of the two sets' symmetric difference."""
        bits = self._bits ^ other._bits
        width = max(self._width, other._width)
        while width > min(self._width, other._width):
            width //= 2
            bits = (bits >> width) ^ (bits & ((1 << width) - 1))
        return bits.bit_count()
