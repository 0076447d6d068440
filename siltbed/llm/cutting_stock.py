"""Cutting stock solver: minimize the number of bins, given the item count for each length.

A *configuration* is a multiset of lengths that fits in one bin. The LP relaxation minimizes the
fractional number of bins needed to cover all items. It has too many columns to enumerate, so it is
solved by multiplicative weights: each length has a price that decays exponentially as its demand
is covered, and a knapsack subproblem finds the highest-value configurations at those prices.
Running time depends on the capacity, not on the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Mapping
from math import exp

import numpy as np

type Configuration = tuple[int, ...]

_PRICE_DECAY = 6.0
_STEP_SIZE = 0.025
_TOLERANCE = 0.04


def plan_bins(demand: Mapping[int, int], capacity: int) -> Counter[Configuration]:
    """Return the number of bins per configuration, packing every item exactly once."""
    if any(not 0 < length <= capacity for length in demand):
        raise ValueError(f"lengths must lie between 1 and the capacity of {capacity}")
    return round_to_bins(solve_lp_relaxation(demand, capacity), demand, capacity)


def solve_lp_relaxation(
    demand: Mapping[int, int], capacity: int
) -> dict[Configuration, float]:
    """Return a near-optimal solution to the LP relaxation."""
    uncovered = {
        length: float(count) for length, count in sorted(demand.items()) if count
    }
    prices = [
        float(length) if length in uncovered else 0.0 for length in range(capacity + 1)
    ]
    bins: dict[Configuration, float] = defaultdict(float)
    while uncovered:
        best_values, best_configs = _solve_knapsack(np.array(prices))
        candidates = sorted(
            ((prices[n] + best_values[capacity - n], n) for n in uncovered),
            reverse=True,
        )
        threshold = (1 - _TOLERANCE) * candidates[0][0]
        for _, length in candidates:
            configuration = (length, *best_configs[capacity - length])
            if sum(prices[n] for n in configuration) < threshold or not all(
                prices[n] for n in configuration
            ):
                continue
            length_counts = Counter(configuration)
            step = min(
                min(_STEP_SIZE * demand[n], uncovered[n]) / per_bin
                for n, per_bin in length_counts.items()
            )
            bins[tuple(sorted(configuration, reverse=True))] += step
            for n, per_bin in length_counts.items():
                uncovered[n] -= step * per_bin
                prices[n] *= exp(-_PRICE_DECAY * step * per_bin / demand[n])
                if uncovered[n] <= 1e-9 * demand[n]:
                    prices[n] = 0.0
                    del uncovered[n]
    return bins


def _solve_knapsack(prices: np.ndarray) -> tuple[list[float], list[Configuration]]:
    """Solve the unbounded knapsack, returning the best value and configuration per capacity."""
    best_values = np.zeros(len(prices))
    best_configs = [()]
    for capacity in range(1, len(prices)):
        candidates = best_values[:capacity] + prices[capacity:0:-1]
        rest = int(candidates.argmax())
        best_values[capacity] = candidates[rest]
        best_configs.append(
            (capacity - rest, *best_configs[rest])
            if prices[capacity - rest]
            else best_configs[rest]
        )
    return best_values.tolist(), best_configs


def round_to_bins(
    lp_solution: Mapping[Configuration, float], demand: Mapping[int, int], capacity: int
) -> Counter[Configuration]:
    """Round the LP solution down, then pack the remaining items using best-fit decreasing."""
    remaining = Counter(demand)
    bins = _BinPool(capacity)
    for configuration, fractional_bins in lp_solution.items():
        length_counts = Counter(configuration)
        n_bins = min(
            int(fractional_bins + 1e-6),
            *(
                remaining[length] // per_bin
                for length, per_bin in length_counts.items()
            ),
        )
        bins.add(configuration, n_bins)
        remaining.subtract(
            {length: n_bins * per_bin for length, per_bin in length_counts.items()}
        )
    for length in sorted(remaining, reverse=True):
        bins.fit_best(length, remaining[length])
    return bins.counts()


class _BinPool:
    """Groups of identical bins, sorted by remaining capacity."""

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._heaps: list[tuple[int, Configuration, int]] = []

    def add(self, configuration: Configuration, n_bins: int) -> None:
        if n_bins:
            insort(
                self._heaps,
                (self._capacity - sum(configuration), configuration, n_bins),
            )

    def fit_best(self, length: int, count: int) -> None:
        while count:
            idx = bisect_left(self._heaps, (length,))
            fits_open_bin = idx < len(self._heaps)
            new_bins = self._capacity, (), count
            free_space, configuration, n_bins = (
                self._heaps.pop(idx) if fits_open_bin else new_bins
            )
            per_bin = min(free_space // length, count)
            n_filled = min(n_bins, count // per_bin)
            self.add(configuration + (length,) * per_bin, n_filled)
            if fits_open_bin:
                self.add(configuration, n_bins - n_filled)
            count -= per_bin * n_filled

    def counts(self) -> Counter[Configuration]:
        counts: Counter[Configuration] = Counter()
        for _, configuration, n_bins in self._heaps:
            counts[tuple(sorted(configuration, reverse=True))] += n_bins
        return counts
