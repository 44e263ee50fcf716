"""NumPy representation of a series' open window, used by the stateful tasks.

This is the array counterpart of `millwatch.functions.moments`. Each column of ``parts`` is a partial
aggregate of count, mean, m2, min and max. Partials are only merged, never subtracted, which avoids
floating-point drift and gives identical values a variance of exactly zero.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from millwatch.settings import LONG_MAX

OPEN_WINDOW_SCHEMA = "clocks BINARY, parts BINARY"


class OpenWindow(NamedTuple):
    """A series' partial aggregates (``parts``) in arrival order, and its running max event time (``clocks``)."""

    clocks: np.ndarray = np.empty(0, "<i8")
    parts: np.ndarray = np.empty((5, 0))

    @classmethod
    def from_stored(cls, clocks: bytes, parts: bytes) -> OpenWindow:
        """Deserialize a window from the output of `stored`."""
        timestamps = np.frombuffer(clocks, "<i8")
        rows = np.frombuffer(parts, "<f8").reshape(-1, len(timestamps))
        return cls(
            timestamps, _moments_from_values(rows[0]) if len(rows) == 1 else rows
        )

    def stored(self) -> tuple[bytes, bytes]:
        """Serialize to an `OPEN_WINDOW_SCHEMA` row. If every partial has one reading, store only the values."""
        count, mean, *_ = self.parts
        return (
            self.clocks.tobytes(),
            (mean if count.max() == 1 else self.parts).tobytes(),
        )

    def extended(self, ts: np.ndarray, values: np.ndarray) -> OpenWindow:
        """Return a copy with one partial appended per reading. Late readings do not advance the clock."""
        clocks = np.maximum.accumulate(np.concatenate([self.clocks, ts]))
        return OpenWindow(clocks, np.hstack([self.parts, _moments_from_values(values)]))

    def trailing(self, last_n: int, window_millis: int) -> np.ndarray:
        """Return the count, mean and m2 of the window ending at each of the ``last_n`` partials.

        Blocks of 1, 2, 4, ... partials are built by merging blocks of half their size. Each window
        combines one block for every set bit in its length.
        """
        starts = self._openings(self.clocks[-last_n:], window_millis)
        lengths = np.arange(len(self.clocks) - last_n, len(self.clocks)) - starts + 1
        blocks = self.parts[:3]
        windows = np.zeros((3, last_n))
        for bit in range(int(lengths.max()).bit_length()):
            block_size = 1 << bit
            indices = np.flatnonzero(lengths & block_size)
            windows[:, indices] = _merge_moments(
                windows[:, indices], blocks[:, starts[indices]]
            )
            starts[indices] += block_size
            blocks = _merge_moments(blocks[:, :-block_size], blocks[:, block_size:])
        return windows

    def still_open(self, window_millis: int) -> OpenWindow:
        """Return a copy with expired partials evicted and the rest merged to one per millisecond."""
        (first_idx,) = self._openings(self.clocks[-1:], window_millis)
        clocks, starts = np.unique(self.clocks[first_idx:], return_index=True)
        return OpenWindow(clocks, _aggregate_moments(self.parts[:, first_idx:], starts))

    def summary(self) -> tuple[int, float, float, float, float]:
        """Return the count, mean, m2, min and max over all partials."""
        count, *stats = _aggregate_moments(self.parts, np.array([0]))[:, 0].tolist()
        return int(count), *stats

    def _openings(self, end_times: np.ndarray, window_millis: int) -> np.ndarray:
        start_times = (
            np.maximum(end_times, window_millis - LONG_MAX - 1) - window_millis
        )
        return np.searchsorted(self.clocks, start_times)


def _moments_from_values(values: np.ndarray) -> np.ndarray:
    return np.array(
        [np.ones(len(values)), values, np.zeros(len(values)), values, values]
    )


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    count = left[0] + right[0]
    delta = right[1] - left[1]
    mean_shift = delta * (right[0] / count)
    return np.array(
        [count, left[1] + mean_shift, left[2] + right[2] + delta * left[0] * mean_shift]
    )


def _aggregate_moments(partials: np.ndarray, starts: np.ndarray) -> np.ndarray:
    counts, means, m2s, mins, maxs = partials
    count = np.add.reduceat(counts, starts)
    group_min = np.minimum.reduceat(mins, starts)
    group_max = np.maximum.reduceat(maxs, starts)
    mean = np.clip(
        np.add.reduceat(counts * means, starts) / count, group_min, group_max
    )
    deltas = means - np.repeat(mean, np.diff(starts, append=len(means)))
    return np.array(
        [
            count,
            mean,
            np.add.reduceat(m2s + counts * deltas * deltas, starts),
            group_min,
            group_max,
        ]
    )
