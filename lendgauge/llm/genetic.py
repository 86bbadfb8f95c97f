"""One island of a grouping genetic algorithm for bin packing, based on Falkenauer (1996).

A packing is an array that maps each item to its bin. Genes are whole bins, not individual items.
"""

from bisect import bisect_left, insort

import numpy as np

UNASSIGNED = -1
MAX_INJECTED_BINS = 24
MAX_EMPTIED_BINS = 48


class Island:
    """Evolves packings of items with the given ``sizes`` into bins of equal ``capacity``."""

    def __init__(self, sizes: np.ndarray, capacity: int, seed: tuple[int, ...]):
        self.sizes = sizes.astype(np.int64)
        self.capacity = capacity
        self.random = np.random.default_rng(seed)

    def founders(self, count: int) -> list[np.ndarray]:
        """Build the initial population by best-fit decreasing with increasingly noisy item orders."""
        empty_packing = np.full(len(self.sizes), UNASSIGNED)
        noise = (
            self.random.normal(size=(count, len(self.sizes)))
            * np.arange(count)[:, None]
            / 50
        )
        orders = np.argsort(-self.sizes * np.exp(noise), axis=1, kind="stable")
        return [self.best_fit(empty_packing, order) for order in orders]

    def evolve(
        self, population: list[np.ndarray], population_size: int, num_offspring: int
    ) -> list[np.ndarray]:
        """Generate up to ``num_offspring`` packings and return the top ``population_size``, best first."""
        min_bins = max(
            -(-self.sizes.sum() // self.capacity),
            np.count_nonzero(2 * self.sizes > self.capacity),
        )
        # Treat packings of equal cost as duplicates and keep only one.
        by_cost = {self.cost(packing): packing for packing in population}
        for _ in range(num_offspring):
            costs = sorted(by_cost)[:population_size]
            if costs[0][0] == min_bins:
                break
            receiver_cost = costs[self.random.integers(len(costs), size=3).min()]
            donor_cost = costs[self.random.integers(len(costs))]
            recombined = self.crossover(by_cost[receiver_cost], by_cost[donor_cost])
            child = self.mutate(min(recombined, by_cost[receiver_cost], key=self.cost))
            by_cost = {cost: by_cost[cost] for cost in costs} | {
                self.cost(child): child
            }
        return [by_cost[cost] for cost in sorted(by_cost)[:population_size]]

    def fills(self, packing: np.ndarray) -> np.ndarray:
        """Return the load (total item size) of each bin."""
        return np.bincount(packing + 1, self.sizes)[1:].astype(np.int64)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a cost favouring fewer bins, then uneven loads, which are closer to freeing a bin."""
        loads = self.fills(packing)
        return len(loads), -int(loads @ loads)

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled ``donor`` bins and repack the ``receiver`` bins that held their items."""
        loads = self.fills(donor)
        injected_bins = self._some(
            np.flatnonzero(loads >= loads.mean()), MAX_INJECTED_BINS
        )
        is_injected = np.isin(donor, injected_bins)
        child = np.where(np.isin(receiver, receiver[is_injected]), UNASSIGNED, receiver)
        child[is_injected] = donor[is_injected] + receiver.max() + 1
        return self.best_fit(child, self._loose_by_size(child))

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Empty random bins, weighted by slack, and repack their items, preferring exact fits."""
        slack = self.capacity - self.fills(packing)
        priority = (slack + slack.mean() + 1e-9) / self.random.exponential(
            size=len(slack)
        )
        emptied_bins = np.argsort(-priority)[
            : self.random.integers(2, MAX_EMPTIED_BINS + 1)
        ]
        child = np.where(np.isin(packing, emptied_bins), UNASSIGNED, packing)
        unassigned = self._loose_by_size(child)
        sizes = self.sizes.tolist()
        next_bin = len(slack)
        remaining = {
            item: sizes[item] for item in self.random.permutation(unassigned).tolist()
        }
        for item in unassigned.tolist():
            if remaining.pop(item, None) and (
                subset := _solve_subset_sum(remaining, self.capacity - sizes[item])
            ):
                child[[item, *subset]], next_bin = next_bin, next_bin + 1
                for packed_item in subset:
                    del remaining[packed_item]
        return self.best_fit(child, self._loose_by_size(child))

    def best_fit(self, packing: np.ndarray, unassigned: np.ndarray) -> np.ndarray:
        """Place each ``unassigned`` item, in order, in the fullest bin that fits it or a new bin."""
        loads = self.fills(packing)
        partial_bins = np.flatnonzero((loads > 0) & (loads < self.capacity))
        bins_by_slack = sorted(
            zip((self.capacity - loads[partial_bins]).tolist(), partial_bins.tolist())
        )
        assignments, next_bin = [], len(loads)
        for size in self.sizes[unassigned].tolist():
            index = bisect_left(bins_by_slack, (size, 0))
            if index < len(bins_by_slack):
                slack, bin_id = bins_by_slack.pop(index)
            else:
                slack = self.capacity
                bin_id = next_bin
                next_bin = next_bin + 1
            if slack > size:
                insort(bins_by_slack, (slack - size, bin_id))
            assignments.append(bin_id)
        new_packing = packing.astype(np.int64)
        new_packing[unassigned] = assignments
        return (np.cumsum(np.bincount(new_packing) > 0) - 1)[new_packing]

    def _loose_by_size(self, packing: np.ndarray) -> np.ndarray:
        unassigned = np.flatnonzero(packing == UNASSIGNED)
        return unassigned[np.argsort(-self.sizes[unassigned], kind="stable")]

    def _some(self, values: np.ndarray, max_count: int) -> np.ndarray:
        count = self.random.integers(1, min(max_count, len(values)) + 1)
        return self.random.choice(values, count, replace=False)


def _solve_subset_sum(sizes: dict[int, int], target: int) -> list[int]:
    """Return items whose ``sizes`` sum to ``target``, or an empty list if there is no such subset.

    Reachable sums are tracked in a bitset, where bit ``s`` is set if some subset sums to ``s``.
    """
    history = []
    reachable = 1
    target_bit = 1 << target
    for item, size in sizes.items():
        if size <= target:
            history.append((item, reachable))
            reachable = (reachable | reachable << size) & (2 * target_bit - 1)
            if reachable & target_bit:
                break
    else:
        return []
    items = []
    for item, reachable_before in reversed(history):
        if not reachable_before >> target & 1:
            items.append(item)
            target -= sizes[item]
    return items
