"""Longest common subsequence (LCS) in linear memory (Hirschberg, 1975)."""

from __future__ import annotations

from functools import lru_cache

import numpy as np


def common_subsequence(left: np.ndarray, right: np.ndarray) -> list[int]:
    """Return the indices in ``left`` of a longest common subsequence with ``right``."""
    indices = np.flatnonzero(np.isin(left, right))
    if not len(indices):
        return []
    left, right = left[indices], right[np.isin(right, left)]
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    left, right = (
        left[prefix_len : len(left) - suffix_len],
        right[prefix_len : len(right) - suffix_len],
    )
    middle = []
    if len(left) == 1:
        middle = [prefix_len] if left[0] in right else []
    elif len(left) and len(right):
        half = len(left) // 2
        forward = _lengths(left[:half], right)
        backward = _lengths(left[half:][::-1], right[::-1])
        split = int(np.argmax(forward + backward[::-1]))
        middle += [
            prefix_len + i for i in common_subsequence(left[:half], right[:split])
        ]
        middle += [
            prefix_len + half + i
            for i in common_subsequence(left[half:], right[split:])
        ]
    return indices[
        [*range(prefix_len), *middle, *range(len(indices) - suffix_len, len(indices))]
    ].tolist()


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_len = min(len(left), len(right))
    return int(np.append(left[:min_len] != right[:min_len], True).argmax())


def _lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``.

    Each row of the dynamic programming table is stored as one integer, with a zero bit wherever
    the length increases (Hyyrö, 2004).
    """

    @lru_cache(256)
    def get_match_mask(value: int) -> int:
        return int.from_bytes(np.packbits(right == value, bitorder="little"), "little")

    row = all_ones = (1 << len(right)) - 1
    for value in left.tolist():
        matches = row & get_match_mask(value)
        row = ((row + matches) | (row - matches)) & all_ones
    packed = np.frombuffer(
        (row ^ all_ones).to_bytes(len(right) // 8 + 1, "little"), np.uint8
    )
    increments = np.unpackbits(packed, count=len(right), bitorder="little")
    return np.append(0, increments.cumsum(dtype=int))
