"""A grouping genetic algorithm for bin packing that evolves one island between migrations.

A packing maps each item to a bin index, numbered consecutively from 0. Genes are whole bins, so
crossover preserves groups of items that fit well together.
"""

from bisect import bisect_left, insort

import numpy as np

_BIN_BITS = 32
_MAX_INJECTED_BINS = 12
_MAX_REMOVED_BINS = 6


class Island:
    """A population of packings of the same items. Deterministic for a given seed."""

    def __init__(self, sizes: np.ndarray, capacity: int, seed: list[int]):
        self._sizes = sizes.astype(np.int64)
        self._capacity = capacity
        self._random = np.random.default_rng(seed)

    def founder(self, disorder: float) -> np.ndarray:
        """Build an initial best-fit decreasing packing; ``disorder`` adds noise to the order."""
        return self._best_fit(np.full(len(self._sizes), -1), disorder)

    def evolve(
        self, packings: list[np.ndarray], population_size: int, generations: int
    ) -> list[np.ndarray]:
        """Evolve with elitism and return the top ``population_size`` packings, best first."""
        lower_bound = bin_count_lower_bound(self._sizes, self._capacity)
        population = sorted(packings, key=self.cost)[:population_size]
        for _ in range(generations):
            if self.cost(population[0])[0] == lower_bound:
                break
            # Binary tournament selection: the population is sorted, so the lower index wins.
            parents = self._random.integers(
                len(population), size=(population_size, 2, 2)
            ).min(axis=2)
            children = [
                self.mutate(self.cross(population[a], population[b]))
                for a, b in parents
            ]
            by_cost = {self.cost(packing): packing for packing in population + children}
            population = [by_cost[cost] for cost in sorted(by_cost)[:population_size]]
        return population

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a cost favouring fewer bins, then uneven loads (closer to emptying a bin)."""
        loads = self._loads(packing)
        return len(loads), -int(loads @ loads)

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject some of the donor's fuller bins, drop conflicting bins and repack their items."""
        loads = self._loads(donor)
        is_injected = np.isin(
            donor, self._some(loads >= np.median(loads), _MAX_INJECTED_BINS)
        )
        child = np.where(np.isin(receiver, receiver[is_injected]), -1, receiver)
        child[is_injected] = donor[is_injected] + receiver.max() + 1
        return self._best_fit(child)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Remove a few random bins, weighted by free space, and repack their items."""
        free_space = self._capacity - self._loads(packing)
        removed_bins = self._some(free_space + 1 / len(free_space), _MAX_REMOVED_BINS)
        return self._best_fit(
            np.where(np.isin(packing, removed_bins), -1, packing), disorder=0.2
        )

    def _some(self, weights: np.ndarray, max_count: int) -> np.ndarray:
        count = self._random.integers(1, max_count, endpoint=True)
        return self._random.choice(len(weights), count, p=weights / weights.sum())

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self._sizes)[1:].astype(np.int64)

    def _best_fit(self, packing: np.ndarray, disorder: float = 0.0) -> np.ndarray:
        """Place each unassigned item, marked -1, in the fullest bin with enough free space."""
        loads = self._loads(packing)
        open_bins = np.flatnonzero((loads > 0) & (loads < self._capacity))
        # Pack free space and bin index into one integer so binary search finds the best fit.
        bin_keys = np.sort(
            self._capacity - loads[open_bins] << _BIN_BITS | open_bins
        ).tolist()
        unassigned = np.flatnonzero(packing < 0)
        noisy_sizes = self._sizes[unassigned] * self._random.lognormal(
            0, disorder, len(unassigned)
        )
        unassigned = unassigned[np.argsort(-noisy_sizes, kind="stable")]

        n_bins, assignments = len(loads), []
        for size_key in (self._sizes[unassigned] << _BIN_BITS).tolist():
            best_index = bisect_left(bin_keys, size_key)
            if best_index == len(bin_keys):
                bin_keys.append(self._capacity << _BIN_BITS | n_bins)
                n_bins += 1
            updated_key = bin_keys.pop(best_index) - size_key
            assignments.append(updated_key & (1 << _BIN_BITS) - 1)
            if updated_key >> _BIN_BITS:
                insort(bin_keys, updated_key)
        packing[unassigned] = assignments
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]


def bin_count_lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins required.

    For any threshold, an item larger than ``capacity - threshold`` cannot share a bin with an
    item of at least the threshold size.
    """
    sizes = np.sort(sizes)
    prefix_sums = np.cumulative_sum(sizes, include_initial=True)
    thresholds = np.unique(np.append(sizes[2 * sizes <= capacity], 0))
    low = np.searchsorted(sizes, thresholds)
    high = np.searchsorted(sizes, capacity - thresholds, "right")
    volume_bounds = (
        len(sizes) - high - (prefix_sums[low] - prefix_sums[high]) // capacity
    )
    return int(max(volume_bounds.max(), np.count_nonzero(2 * sizes > capacity)))
