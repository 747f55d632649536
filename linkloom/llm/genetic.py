"""A single island of an island-model grouping genetic algorithm for bin packing.

Genes are whole bins rather than items, so a child inherits its parents' well-packed bins. See
Falkenauer, "A Hybrid Grouping Genetic Algorithm for Bin Packing" (1996). A genome is an array that
maps each item to its bin index. Bin indices are contiguous and start at 0.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Sequence

import numpy as np

POPULATION_SIZE = 4
# Number of bins injected per crossover and removed per mutation.
INJECTED_BINS, DISSOLVED_BINS = 2, 4

_DISPLACED = -1


class Island:
    """A small population of packings of the same items, ordered from best to worst."""

    def __init__(self, sizes: np.ndarray, capacity: int, seed: Sequence[int]) -> None:
        self._sizes, self._capacity = sizes, capacity
        self._chance = np.random.default_rng(seed)
        self._fewest_bins = max(
            -(-sizes.sum() // capacity), np.count_nonzero(2 * sizes > capacity)
        )
        self._ranked: list[tuple[tuple[int, int], np.ndarray]] = []

    @property
    def genomes(self) -> list[np.ndarray]:
        """The population, with the fittest genome first."""
        return [genome for _, genome in self._ranked]

    def admit(self, genomes: Iterable[np.ndarray]) -> None:
        """Add ``genomes`` and keep the fittest, deduplicating by cost in favour of the earliest."""
        by_cost = dict(self._ranked)
        for genome in genomes:
            by_cost.setdefault(packing_cost(genome, self._sizes), genome)
        self._ranked = sorted(by_cost.items(), key=lambda entry: entry[0])[
            :POPULATION_SIZE
        ]

    def found(self) -> None:
        """Seed the population by best-fit decreasing, with and without a greedy exact-fill pass."""
        unassigned = np.full(len(self._sizes), _DISPLACED)
        self.admit(
            [
                self._best_fit(unassigned.copy()),
                self._best_fit(self._fill_exactly(unassigned)),
            ]
        )

    def evolve(self, n_generations: int) -> None:
        """Breed one child per generation, stopping early at the lower bound on the bin count."""
        for _ in range(n_generations):
            if self._ranked[0][0][0] <= self._fewest_bins:
                return
            fitter_index, other_index = sorted(
                self._chance.integers(len(self._ranked), size=2)
            )
            child = self.crossover(
                self.genomes[fitter_index], self.genomes[other_index]
            )
            self.admit([self._best_fit(self._fill_exactly(self._mutate(child)))])

    def crossover(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject some of the donor's fullest bins, removing recipient bins that overlap them."""
        loads = np.bincount(donor, self._sizes)
        sampled_bins = self._chance.integers(len(loads), size=4 * INJECTED_BINS)
        is_injected = np.isin(
            donor,
            sampled_bins[np.argsort(-loads[sampled_bins], stable=True)[:INJECTED_BINS]],
        )
        child = np.where(
            np.isin(recipient, recipient[is_injected]), _DISPLACED, recipient
        )
        child[is_injected] = recipient.max() + 1 + donor[is_injected]
        return child

    def _mutate(self, genome: np.ndarray) -> np.ndarray:
        """Unassign the items of a few random bins, sampled with weights by unused capacity."""
        loads = self._loads(genome)
        waste = np.where(loads > 0, self._capacity - loads, 0) + 1 / len(loads)
        removed_bins = self._chance.choice(
            len(loads), DISSOLVED_BINS, p=waste / waste.sum()
        )
        return np.where(np.isin(genome, removed_bins), _DISPLACED, genome)

    def _fill_exactly(self, genome: np.ndarray) -> np.ndarray:
        """Match unassigned items, largest first, with up to two others to fill new bins exactly."""
        items = self._displaced(genome)
        items_by_size: dict[int, list[int]] = {}
        for item, size in zip(items.tolist(), self._sizes[items].tolist()):
            items_by_size.setdefault(size, []).append(item)
        size_counts = np.bincount(self._sizes[items], minlength=self._capacity + 1)
        new_bin = genome.max() + 1
        for size, same_size_items in items_by_size.items():
            while same_size_items:
                size_counts[size] -= 1
                complement_sizes = self._complement(size_counts, self._capacity - size)
                if complement_sizes is None:
                    size_counts[size] += 1
                    break
                np.subtract.at(size_counts, complement_sizes, 1)
                genome[
                    [
                        items_by_size[item_size].pop()
                        for item_size in (size, *complement_sizes)
                    ]
                ] = new_bin
                new_bin += 1
        return genome

    def _complement(self, size_counts: np.ndarray, target: int) -> list[int] | None:
        """Pick up to two available sizes that sum to ``target``, favouring frequent sizes."""
        if target == 0:
            return []
        if size_counts[target]:
            return [target]
        half = target // 2
        pair_counts = (
            size_counts[1 : half + 1] * size_counts[target - 1 : target - half - 1 : -1]
        )
        if target % 2 == 0:
            pair_counts[-1] -= size_counts[half]
        cum_weights = np.cumsum(pair_counts * np.arange(1, half + 1))
        if not half or not cum_weights[-1]:
            return None
        smaller = 1 + int(
            np.searchsorted(
                cum_weights, self._chance.random() * cum_weights[-1], side="right"
            )
        )
        return [smaller, target - smaller]

    def _best_fit(self, genome: np.ndarray) -> np.ndarray:
        """Place each unassigned item, largest first, in the fullest bin that can hold it."""
        loads = self._loads(genome)
        open_bins = np.flatnonzero((loads > 0) & (loads < self._capacity))
        bins_by_space = sorted(
            zip((self._capacity - loads[open_bins]).tolist(), open_bins.tolist())
        )
        new_bin = len(loads)
        items = self._displaced(genome)
        for item, size in zip(items.tolist(), self._sizes[items].tolist()):
            index = bisect_left(bins_by_space, (size, 0))
            if index == len(bins_by_space):
                bins_by_space.append((self._capacity, new_bin))
                new_bin += 1
            free_space, genome[item] = best_bin = bins_by_space.pop(index)
            if free_space > size:
                insort(bins_by_space, (free_space - size, best_bin[1]))
        return (np.cumsum(np.bincount(genome) > 0) - 1)[genome]

    def _displaced(self, genome: np.ndarray) -> np.ndarray:
        items = np.flatnonzero(genome == _DISPLACED)
        return items[np.argsort(-self._sizes[items], stable=True)]

    def _loads(self, genome: np.ndarray) -> np.ndarray:
        return np.bincount(genome + 1, self._sizes)[1:].astype(np.int64)


def packing_cost(genome: np.ndarray, sizes: np.ndarray) -> tuple[int, int]:
    """Return the bin count and the negated sum of squared loads; lower is better.

    Ties favour uneven loads, which bring a bin closer to being eliminated.
    """
    loads = np.bincount(genome, sizes).astype(np.int64)
    return len(loads), -int(loads @ loads)
