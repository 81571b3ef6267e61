"""A grouping genetic algorithm for bin packing (after Falkenauer, 1996), for a single island.

A packing is an array mapping each item to its bin. Genes are whole bins, so that offspring can
inherit well-filled bins.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

_MAX_INJECTED_BINS = 12
_MAX_REMOVED_BINS = 24


@dataclass(frozen=True)
class Island:
    """Evolves packings of items with the given `lengths` into bins of size `capacity`."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def evolve(
        self, packings: list[np.ndarray], size: int, n_children: int
    ) -> list[np.ndarray]:
        """Return the `size` fittest packings, best first, after up to `n_children` crossovers.

        If `packings` is empty, the population is seeded with best-fit decreasing and randomized
        variants. The best packing is always kept (elitism), and the search stops early once it
        reaches the lower bound.
        """
        unassigned = np.full(len(self.lengths), -1, np.int32)
        initial = packings or [
            self.best_fit(unassigned, noise=0.05 * i) for i in range(size)
        ]
        # Deduplicate by cost so that copies of one packing cannot dominate the population.
        population = {self.cost(packing): packing for packing in initial}
        min_bins = self.lower_bound()
        for _ in range(n_children):
            ranking = sorted(population)[:size]
            population = {cost: population[cost] for cost in ranking}
            if ranking[0][0] == min_bins:
                break
            *tournament, donor = self.random.integers(len(ranking), size=4)
            child = self.cross(
                population[ranking[min(tournament)]], population[ranking[donor]]
            )
            mutant = self.mutate(child)
            population.update({self.cost(child): child, self.cost(mutant): mutant})
        return [population[cost] for cost in sorted(population)[:size]]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return the bin count and a tie-breaker that prefers slack concentrated in few bins."""
        loads = self._loads(packing)
        return len(loads), -int(loads @ loads)

    def lower_bound(self) -> int:
        """Return a lower bound on the bin count, from total length and items over half capacity."""
        length_bound = -(-int(self.lengths.sum()) // self.capacity)
        return max(length_bound, int((2 * self.lengths > self.capacity).sum()))

    def cross(self, host: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Perform crossover by injecting some of the donor's well-filled bins intact into the host.

        Host bins containing an injected item are removed and their other items are reinserted.
        Donor bins whose items are in the host's emptiest bins are preferred.
        """
        loads = self._loads(donor)
        host_slack = self.capacity - self._loads(host)
        gain = np.bincount(donor, host_slack[host]) / np.bincount(donor) - (
            self.capacity - loads
        )
        scores = (
            (gain + 1) * self.random.random(len(loads)) * (loads >= np.median(loads))
        )
        injected = np.isin(donor, self._some_of_the_top(scores, _MAX_INJECTED_BINS))
        child = np.where(np.isin(host, host[injected]), -1, host)
        child[injected] = len(host_slack) + donor[injected]
        return self.best_fit(child)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Remove a few random bins, weighted toward emptier ones, and reinsert their items."""
        slack = self.capacity - self._loads(packing)
        scores = (slack + 0.1) / self.random.exponential(size=len(slack))
        removed = np.isin(packing, self._some_of_the_top(scores, _MAX_REMOVED_BINS))
        return self.best_fit(
            np.where(removed, -1, packing), noise=0.3 * self.random.random()
        )

    def best_fit(self, partial: np.ndarray, noise: float = 0.0) -> np.ndarray:
        """Pack unassigned items (bin -1) by best-fit decreasing. `noise` perturbs their order."""
        assigned = partial >= 0
        pending = np.flatnonzero(partial < 0)
        loads = np.bincount(partial[assigned], self.lengths[assigned]).astype(np.int64)
        packing = partial.copy()
        packing[assigned] = (np.cumsum(loads > 0) - 1)[partial[assigned]]
        slack = self.capacity - loads[loads > 0]

        # Encode each open bin as the integer slack * stride + bin, so that bins sort by slack.
        stride, n_bins = len(self.lengths), len(slack)
        open_bins = np.sort((slack * stride + np.arange(n_bins))[slack > 0]).tolist()
        sort_keys = self.lengths[pending] * np.exp(
            noise * self.random.normal(size=len(pending))
        )
        pending = pending[np.argsort(-sort_keys, kind="stable")]
        bin_ids = []
        for length in self.lengths[pending].tolist():
            best_idx = bisect_left(open_bins, length * stride)
            if best_idx == len(open_bins):
                open_bins.append(self.capacity * stride + n_bins)
                n_bins += 1
            updated_bin = open_bins.pop(best_idx) - length * stride
            bin_ids.append(updated_bin % stride)
            if updated_bin >= stride:
                insort(open_bins, updated_bin)
        packing[pending] = bin_ids
        return packing

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self.lengths).astype(np.int64)

    def _some_of_the_top(self, scores: np.ndarray, max_k: int) -> np.ndarray:
        return np.argsort(-scores, kind="stable")[: self.random.integers(1, max_k + 1)]
