"""A single island of a grouping genetic algorithm for bin packing (Falkenauer, Journal of Heuristics 1996).

Each gene is a whole bin. Crossover injects well-filled bins from one parent into the other, removes the original
bins that now contain a duplicate item, and reinserts the displaced items using best fit.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from dataclasses import dataclass, field

import numpy as np

_UNASSIGNED = -1
_MOST_INJECTED_BINS = 6
_MOST_MUTATED_BINS = 4


@dataclass(frozen=True, order=True)
class Packing:
    """An item-to-bin assignment. Fitter packings sort first: fewer bins, then more concentrated free capacity."""

    bin_count: int
    evenness: int
    bins: np.ndarray = field(compare=False)
    fills: np.ndarray = field(compare=False)


class Island:
    """Evolves packings for items of the given ``lengths``. Results are deterministic for a given seed."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: tuple[int, ...]):
        self._lengths = lengths.astype(np.int64)
        self._capacity = capacity
        self._random = np.random.default_rng(seed)
        self.fewest_bins = max(
            -(-int(lengths.sum()) // capacity),
            int((2 * self._lengths > capacity).sum()),
        )

    def packing(self, bins: np.ndarray) -> Packing:
        """Renumber an assignment's bins consecutively from zero and compute its fitness."""
        bins = (np.cumsum(np.bincount(bins) > 0) - 1)[bins]
        bin_loads = np.bincount(bins, self._lengths).astype(np.int64)
        return Packing(len(bin_loads), -int((bin_loads**2).sum()), bins, bin_loads)

    def founders(self, population_size: int) -> list[Packing]:
        """Build the initial population with best-fit decreasing, adding more noise to each successive sort order."""
        population = []
        for noise in np.linspace(0, 0.2, population_size):
            order = np.argsort(
                -self._lengths
                * self._random.uniform(1 - noise, 1 + noise, len(self._lengths))
            )
            population.append(
                self._best_fit(
                    np.full(len(order), _UNASSIGNED), np.zeros(0, np.int64), order
                )
            )
        return population

    def evolve(self, population: list[Packing], offspring_count: int) -> list[Packing]:
        """Generate offspring that may each replace the least fit packing, and return the population, fittest first."""
        population = sorted(population)
        for _ in range(offspring_count):
            receiver_idx, donor_idx = self._random.integers(
                len(population), size=(2, 2)
            ).min(axis=1)
            child = self.cross(population[receiver_idx], population[donor_idx])
            if child not in population:
                insort(population, child)
                population.pop()
        return population

    def cross(self, receiver: Packing, donor: Packing) -> Packing:
        """Inject donor bins into the receiver, and mutate it by removing a few of its underfilled bins."""
        well_filled = np.flatnonzero(donor.fills >= np.median(donor.fills))
        selected = np.zeros(donor.bin_count, bool)
        selected[
            self._random.choice(
                well_filled, self._random.integers(1, _MOST_INJECTED_BINS + 1)
            )
        ] = True
        injected = selected[donor.bins]

        removed = np.zeros(receiver.bin_count, bool)
        removed[receiver.bins[injected]] = True
        mutation_scores = (self._capacity - receiver.fills) * self._random.random(
            receiver.bin_count
        ) ** 2
        removed[
            np.argsort(-mutation_scores)[
                : self._random.integers(1, _MOST_MUTATED_BINS + 1)
            ]
        ] = True

        bins = np.where(removed[receiver.bins], _UNASSIGNED, receiver.bins)
        bins[injected] = receiver.bin_count + donor.bins[injected]
        # Removed and unselected bins get zero slack, as does the trailing sentinel that unassigned items index.
        slack = np.r_[
            (self._capacity - receiver.fills) * ~removed,
            (self._capacity - donor.fills) * selected,
            0,
        ]
        self._trade_up(bins, slack)
        return self._best_fit(bins, slack, self._displaced(bins))

    def _displaced(self, bins: np.ndarray) -> np.ndarray:
        items = np.flatnonzero(bins == _UNASSIGNED)
        return items[np.argsort(-self._lengths[items], kind="stable")]

    def _trade_up(self, bins: np.ndarray, slack: np.ndarray) -> None:
        """Try to swap each displaced item with a shorter, easier-to-place one, minimizing the bin's remaining slack."""
        candidates = np.flatnonzero(slack[bins] > 0)
        for item in self._random.permutation(self._displaced(bins)):
            gains = self._lengths[item] - self._lengths[candidates]
            new_slack = slack[bins[candidates]] - gains
            if len(feasible := np.flatnonzero((gains > 0) & (new_slack >= 0))):
                best = feasible[new_slack[feasible].argmin()]
                bins[item], bins[candidates[best]] = bins[candidates[best]], _UNASSIGNED
                slack[bins[item]], candidates[best] = new_slack[best], item

    def _best_fit(
        self, bins: np.ndarray, slack: np.ndarray, items: np.ndarray
    ) -> Packing:
        """Assign each item to the fullest bin it fits, or a new one. Open bins are encoded as ``slack << 32 | bin``."""
        open_bins = np.sort((slack << 32 | np.arange(len(slack)))[slack > 0]).tolist()
        next_bin = len(slack)
        assigned = []
        for encoded_length in (self._lengths[items] << 32).tolist():
            if (idx := bisect_left(open_bins, encoded_length)) < len(open_bins):
                entry = open_bins.pop(idx) - encoded_length
            else:
                entry = (self._capacity << 32 | next_bin) - encoded_length
                next_bin = next_bin + 1
            assigned.append(entry)
            if entry >> 32:
                insort(open_bins, entry)
        bins[items] = np.array(assigned, np.int64) & 0xFFFFFFFF
        return self.packing(bins)
