"""A single island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing is an array that maps each item to a bin ID, numbered consecutively from 0. Genes are
whole bins, so that offspring can inherit well-filled bins intact.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np

_INJECTED_BINS = 3
_MUTATED_BINS = 3
# Relative noise applied to item lengths when sorting for best fit, to diversify the population.
_JITTER = 0.1


class Island:
    """Evolves packings for items with the given ``lengths``, which must not exceed ``capacity``."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: list[int]) -> None:
        self._lengths = lengths.astype(np.int64)
        self._capacity = capacity
        self._random = np.random.default_rng(seed)
        self._fewest_bins = bin_count_lower_bound(self._lengths, capacity)

    def fitness(self, packing: np.ndarray) -> tuple[int, float]:
        """Score a packing, preferring fewer bins, then uneven loads (closer to emptying a bin)."""
        loads = self._loads(packing)
        return -len(loads), float(np.square(loads).sum())

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population: best-fit decreasing, plus variants unless it is optimal."""
        unassigned = np.full(len(self._lengths), -1)
        baseline = self._best_fit(unassigned, jitter=0.0)
        if self._is_optimal(baseline):
            return [baseline]
        return [
            baseline,
            *(self._best_fit(unassigned, _JITTER) for _ in range(population_size - 1)),
        ]

    def evolve(
        self, population: list[np.ndarray], size: int, n_offspring: int
    ) -> list[np.ndarray]:
        """Evolve the population and return the ``size`` fittest packings, best first.

        Stops after ``n_offspring`` crossovers, or earlier if an optimal packing is found.
        """
        by_fitness = {
            self.fitness(packing): packing
            for packing in sorted(population, key=np.ndarray.tobytes)
        }
        for _ in range(n_offspring):
            top_scores = sorted(by_fitness, reverse=True)[:size]
            by_fitness = {fitness: by_fitness[fitness] for fitness in top_scores}
            if self._is_optimal(by_fitness[top_scores[0]]):
                break
            receiver_idx, donor_idx = sorted(
                self._random.choice(len(top_scores), 2, replace=len(top_scores) < 2)
            )
            child = self.cross(
                by_fitness[top_scores[receiver_idx]], by_fitness[top_scores[donor_idx]]
            )
            by_fitness[self.fitness(child)] = child
        return [
            by_fitness[fitness] for fitness in sorted(by_fitness, reverse=True)[:size]
        ]

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Create a child packing by crossover and mutation.

        Crossover injects a few donor bins that are fuller than their items' bins in the receiver,
        and removes the receiver bins that would duplicate those items. Mutation removes a few more
        bins, favouring those with the most free capacity. Displaced items are repacked by best fit.
        """
        loads = self._loads(receiver)
        gains = np.maximum(self._loads(donor)[donor] - loads[receiver], 0)
        is_injected = np.isin(donor, donor[self._draw(gains, _INJECTED_BINS)])
        is_removed = np.zeros(len(loads), bool)
        is_removed[receiver[is_injected]] = True
        is_removed[self._draw(self._capacity - loads, _MUTATED_BINS)] = True
        child = np.where(is_removed[receiver], -1, receiver)
        child[is_injected] = len(loads) + donor[is_injected]
        return self._best_fit(child, _JITTER)

    def _best_fit(self, partial_packing: np.ndarray, jitter: float) -> np.ndarray:
        """Place each unassigned item (bin -1), longest first, in the tightest bin that fits it."""
        is_assigned = partial_packing >= 0
        packing = partial_packing.astype(np.int32)
        packing[is_assigned] = (np.cumsum(np.bincount(packing[is_assigned]) > 0) - 1)[
            packing[is_assigned]
        ]
        residuals = self._capacity - np.bincount(
            packing[is_assigned], self._lengths[is_assigned]
        ).astype(int)
        items = np.flatnonzero(~is_assigned)
        noisy_lengths = self._lengths[items] * self._random.lognormal(
            0, jitter, len(items)
        )
        items = items[np.argsort(-noisy_lengths, kind="stable")]

        # Encode each open bin as residual * stride + bin_id, so bins sort by residual capacity.
        stride, n_bins = len(packing), len(residuals)
        open_bins = np.sort(
            (residuals * stride + np.arange(n_bins))[residuals > 0]
        ).tolist()
        assignments = []
        for length in self._lengths[items].tolist():
            idx = bisect_left(open_bins, length * stride)
            if idx < len(open_bins):
                residual, bin_id = divmod(open_bins.pop(idx), stride)
            else:
                residual = self._capacity
                bin_id = n_bins
                n_bins = n_bins + 1
            if residual > length:
                insort(open_bins, (residual - length) * stride + bin_id)
            assignments.append(bin_id)
        packing[items] = assignments
        return packing

    def _draw(self, weights: np.ndarray, max_samples: int) -> np.ndarray:
        """Sample 1 to ``max_samples`` indices by weight, or none if all weights are zero."""
        cum_weights = np.cumsum(weights)
        n_samples = (
            self._random.integers(1, max_samples + 1) if cum_weights[-1] > 0 else 0
        )
        return np.searchsorted(
            cum_weights, self._random.random(n_samples) * cum_weights[-1], side="right"
        )

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self._lengths)

    def _is_optimal(self, packing: np.ndarray) -> bool:
        return packing.max() < self._fewest_bins


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins in any packing (Martello and Toth, 1990).

    For any threshold k up to half the capacity, an item that leaves less than k free counts as a
    whole bin, and the remaining items of size k or more need enough bins for their total length.
    """
    sorted_lengths = np.sort(lengths)
    prefix_sums = np.concatenate([[0], np.cumsum(sorted_lengths)])
    thresholds = np.concatenate([[0], sorted_lengths[2 * sorted_lengths <= capacity]])
    medium_start = np.searchsorted(sorted_lengths, thresholds)
    large_start = np.searchsorted(sorted_lengths, capacity - thresholds, side="right")
    bounds = (
        len(sorted_lengths)
        - large_start
        - (prefix_sums[medium_start] - prefix_sums[large_start]) // capacity
    )
    return max(int(bounds.max()), int((2 * sorted_lengths > capacity).sum()), 1)
