"""Word shingles and their circulant MinHash signatures (Li and Li, 2022)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millwatch.llm.batches import hash_strings, split_words

# Shingles are hashed to this many bits before they are permuted. Collisions can produce false
# positive candidates, which verification filters out.
_UNIVERSE_BITS = 22
_SHINGLE_BATCH_SIZE = 2048
# 2^64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct ``width``-word shingles.

    Texts are split on ASCII whitespace, with A-Z lower-cased. A text with fewer than ``width``
    words has one shingle, and a text without words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = hash_strings(words.vocabulary)[words.codes]
    shingles = _window_hashes(hashes, width)
    for start, stop in pairwise(words.offsets.tolist()):
        if stop - start >= width:
            sorted_hashes = np.sort(shingles[start : stop - width + 1])
            yield sorted_hashes[
                np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
            ]
        else:
            yield _window_hashes(hashes[start:stop], max(stop - start, 1))


class CirculantMinHash:
    """Computes LSH band keys from two permutations, where plain MinHash needs one per coordinate.

    The first permutes the shingles. Coordinate k is their minimum under the second, circularly
    shifted by k, so a shingle's values for all coordinates are contiguous in memory.
    """

    def __init__(self, bands: int, band_rows: int, seed: int) -> None:
        rng = np.random.RandomState(seed)
        universe = np.arange(1 << _UNIVERSE_BITS, dtype=np.uint32)
        self._scatter = rng.permutation(universe)
        circulant_perm = rng.permutation(universe)
        signature_length = bands * band_rows
        wrapped = np.concatenate(
            [circulant_perm, circulant_perm[: signature_length - 1]]
        )
        self._shifts = np.lib.stride_tricks.sliding_window_view(
            wrapped, signature_length
        )
        self._band_weights = rng.randint(
            0, 2**64, (bands, band_rows), np.uint64
        ) | np.uint64(1)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the signature. Each coordinate's match probability is the Jaccard similarity."""
        indices = self._scatter[shingles >> np.uint64(64 - _UNIVERSE_BITS)]
        min_hashes = np.full(self._shifts.shape[1], 1 << _UNIVERSE_BITS, np.uint32)
        for start in range(0, len(indices), _SHINGLE_BATCH_SIZE):
            values = self._shifts[indices[start : start + _SHINGLE_BATCH_SIZE]]
            np.minimum(min_hashes, values.min(axis=0), out=min_hashes)
        return min_hashes

    def band_keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return one 64-bit key per signature band, using a separate hash function for each."""
        rows = self.signature(shingles).reshape(self._band_weights.shape) + np.uint64(1)
        return (rows * self._band_weights).sum(axis=1).view(np.int64)


def _window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    windows = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for shift in range(width):
        windows ^= windows >> np.uint64(29)
        windows += hashes[shift : shift + len(windows)]
        windows *= _MULTIPLIER
    return windows
