"""Word shingles and their min-max hash signatures (Ji et al., 2013).

Under a random permutation, the probability that two sets have the same minimum equals their Jaccard
similarity, and the same holds for the maximum. Keeping both gives two signature values per
permutation. The two are sampled without replacement, so the estimate also has lower variance than
MinHash with twice as many permutations.

Texts are passed as bytes, so ``lower`` and ``split`` handle only A-Z and ASCII whitespace.
"""

from __future__ import annotations

import numpy as np
import xxhash

_SHINGLE_BATCH_SIZE = 2048
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: bytes, length: int) -> set[tuple[bytes, ...]]:
    """Return the distinct shingles of ``length`` words. A shorter text forms a single shingle."""
    words = text.lower().split()
    return set(zip(*(words[start:] for start in range(min(length, len(words))))))


def shingle_hashes(text: bytes, length: int) -> np.ndarray:
    """Return a 64-bit hash of each of the :func:`shingles`, in ascending order."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    if not len(word_hashes):
        return word_hashes
    length = min(length, len(word_hashes))
    hashes = np.zeros(len(word_hashes) - length + 1, np.uint64)
    for start in range(length):
        hashes = (hashes ^ word_hashes[start : start + len(hashes)]) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    hashes.sort()
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


class MinMaxHasher:
    """Computes signatures of ``bands * rows`` values using half as many permutations."""

    def __init__(self, bands: int, rows: int, seed: int = 0):
        if bands < 2 or bands % 2 or rows < 1:
            raise ValueError(
                "need an even, positive number of bands, and at least one row"
            )
        rng = np.random.default_rng(seed)
        # Multiplying by an odd number permutes the 32-bit integers.
        self._permutations = (
            rng.integers(0, 2**32, (bands * rows // 2, 1), np.uint32) | 1
        )
        self._band_hash = rng.integers(2**64, size=(bands, rows), dtype=np.uint64) | 1

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Return the minimum of a set under each permutation, followed by the maxima."""
        values = (hashes >> np.uint64(32)).astype(np.uint32)
        minima = np.full(len(self._permutations), 2**32 - 1, np.uint32)
        maxima = np.zeros_like(minima)
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            permuted = self._permutations * values[start : start + _SHINGLE_BATCH_SIZE]
            minima = np.minimum(minima, permuted.min(axis=1))
            maxima = np.maximum(maxima, permuted.max(axis=1))
        return np.concatenate([minima, maxima])

    def buckets(self, hashes: np.ndarray) -> np.ndarray:
        """Return one LSH bucket per band.

        The rows in a band are independent because each comes from a different permutation.
        """
        bands = self.signature(hashes).reshape(self._band_hash.shape)
        return (bands * self._band_hash).sum(axis=1).view(np.int64)
