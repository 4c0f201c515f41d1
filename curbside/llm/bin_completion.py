"""Bin packing by branch and bound, after Korf, "A New Algorithm for Optimal Bin Packing" (2002).

The search fills one bin at a time. It takes the largest remaining item and branches over the
undominated completions of its bin, fullest first. A branch is pruned once it wastes too much
space to beat the incumbent. Best-fit decreasing provides the initial incumbent. If the step budget
runs out, it also completes the deepest partial solution to produce another candidate.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

Bin = tuple[int, ...]


def complete_bins(sizes: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Pack all `sizes`, each from 1 to `capacity`, into as few bins as the search can find.

    The result is never worse than best-fit decreasing, and is optimal unless `max_steps` is hit.
    """
    return _BinCompletionSearch(sizes, capacity, max_steps).run()


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Put each item, largest first, into the fullest bin with enough free space."""
    bins: list[list[int]] = []
    free_spaces = _SizeMultiset(())
    bins_by_free_space = defaultdict(list)
    for size in sorted(sizes, reverse=True):
        if free_space := free_spaces.least_from(size):
            free_spaces.take((free_space,))
            target_bin = bins_by_free_space[free_space].pop()
        else:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(size)
        free_spaces.put((free_space - size,))
        bins_by_free_space[free_space - size].append(target_bin)
    return list(map(tuple, bins))


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the number of bins.

    Space left next to large items counts as waste unless small items can fill it.
    """
    counts = np.bincount(sizes, minlength=capacity + 1)
    small_sizes = np.arange((capacity + 1) // 2)
    waste = np.cumsum(
        small_sizes * (counts[capacity - small_sizes] - counts[small_sizes])
    ).max()
    return -(-(sum(sizes) + int(waste)) // capacity)


class _SizeMultiset:
    """A multiset of sizes. Treating equal sizes as interchangeable avoids symmetric branches."""

    def __init__(self, sizes: Iterable[int]):
        self.counts = Counter(sizes)
        self.sizes = sorted(self.counts)

    def take(self, sizes: Iterable[int]) -> None:
        for size in sizes:
            self.counts[size] -= 1
            if not self.counts[size]:
                del self.sizes[bisect_left(self.sizes, size)]

    def put(self, sizes: Iterable[int]) -> None:
        for size in sizes:
            if not self.counts[size]:
                insort(self.sizes, size)
            self.counts[size] += 1

    def least_from(self, min_size: int) -> int | None:
        index = bisect_left(self.sizes, min_size)
        return self.sizes[index] if index < len(self.sizes) else None


class _BinCompletionSearch:
    """A depth-first search that uses an explicit stack, since its depth equals the bin count."""

    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int):
        self._sizes = sizes
        self._capacity = capacity
        self._steps_left = max_steps
        self._total = sum(sizes)
        self._stock = _SizeMultiset(sizes)
        self._incumbent = best_fit_decreasing(sizes, capacity)
        self._path: list[Bin] = []
        self._deepest: list[Bin] = []
        self._waste = 0

    def run(self) -> list[Bin]:
        lower_bound = (
            bin_count_lower_bound(self._sizes, self._capacity) if self._sizes else 0
        )
        stack = [self._completions()]
        while stack and len(self._incumbent) > lower_bound:
            completed_bin = next(stack[-1], None)
            if completed_bin is None:
                stack.pop()
                self._retreat()
            else:
                self._advance(completed_bin)
                stack.append(self._completions())
        if self._steps_left <= 0:
            remaining = Counter(self._sizes) - Counter(
                size for bin_ in self._deepest for size in bin_
            )
            candidate = self._deepest + best_fit_decreasing(
                remaining.elements(), self._capacity
            )
            return min(self._incumbent, candidate, key=len)
        return self._incumbent

    def _advance(self, completed_bin: Bin) -> None:
        self._path.append(completed_bin)
        self._stock.take(completed_bin)
        self._waste += self._capacity - sum(completed_bin)
        if not self._stock.sizes:
            self._incumbent = list(self._path)

    def _retreat(self) -> None:
        if len(self._path) > len(self._deepest):
            self._deepest = list(self._path)
        if self._path:
            removed_bin = self._path.pop()
            self._stock.put(removed_bin)
            self._waste -= self._capacity - sum(removed_bin)

    def _may_waste(self, extra_waste: int) -> bool:
        max_waste = (len(self._incumbent) - 1) * self._capacity - self._total
        return self._steps_left > 0 and self._waste + extra_waste <= max_waste

    def _completions(self) -> Iterator[Bin]:
        """Yield undominated bins that contain the largest item and stay within the waste budget."""
        if not self._stock.sizes or not self._may_waste(0):
            return
        largest = self._stock.sizes[-1]
        free_space = self._capacity - largest
        if self._stock.counts[free_space] > (free_space == largest):
            yield largest, free_space
            return
        num_sizes = bisect_right(self._stock.sizes, free_space)
        subset_sums = self._reachable_sums(largest, num_sizes)
        for waste in range(free_space + 1):
            if not self._may_waste(waste):
                return
            if subset_sums[-1] >> free_space - waste & 1:
                for subset in self._fillings(
                    largest, free_space - waste, num_sizes, subset_sums
                ):
                    if self._may_waste(waste) and not self._is_dominated(
                        largest, subset, waste
                    ):
                        yield largest, *subset

    def _reachable_sums(self, largest: int, num_sizes: int) -> list[int]:
        """Return bitsets where entry k holds the subset sums of the k smallest sizes.

        The last entry also applies to every larger k.
        """
        free_space = self._capacity - largest
        all_sums_mask = (2 << free_space) - 1
        subset_sums = [1]
        for index in range(num_sizes):
            size = self._stock.sizes[index]
            reachable = subset_sums[-1]
            if reachable >> size == all_sums_mask >> size:
                break
            for _ in range(
                min(self._stock.counts[size] - (size == largest), free_space // size)
            ):
                reachable |= reachable << size & all_sums_mask
            subset_sums.append(reachable)
        self._steps_left -= len(subset_sums)
        return subset_sums

    def _fillings(
        self, largest: int, target: int, num_sizes: int, subset_sums: list[int]
    ) -> Iterator[Bin]:
        """Yield all ways to sum to `target` using the `num_sizes` smallest sizes, largest first."""
        if not target:
            yield ()
            return
        sizes = self._stock.sizes
        counts = self._stock.counts
        last_index = len(subset_sums) - 1
        for index in reversed(range(bisect_right(sizes, target, hi=num_sizes))):
            self._steps_left -= 1
            if (
                self._steps_left <= 0
                or not subset_sums[min(index + 1, last_index)] >> target & 1
            ):
                return
            size = sizes[index]
            for copies in range(
                min(counts[size] - (size == largest), target // size), 0, -1
            ):
                if subset_sums[min(index, last_index)] >> target - copies * size & 1:
                    for rest in self._fillings(
                        largest, target - copies * size, index, subset_sums
                    ):
                        yield (size,) * copies + rest

    def _is_dominated(self, largest: int, subset: Bin, waste: int) -> bool:
        """Check if an excluded item could be added, or replace a smaller item or several items."""
        single_sizes, multi_item_sums = set(), set()
        for size in subset:
            multi_item_sums |= {
                size + other for other in single_sizes | multi_item_sums
            }
            single_sizes.add(size)
        ranges = [(size + 1, size + waste) for size in (0, *single_sizes)]
        ranges += [(total, total + waste) for total in multi_item_sums]
        self._steps_left -= len(ranges)
        self._stock.take((largest, *subset))
        sizes = self._stock.sizes
        dominated = any(
            bisect_left(sizes, low) < bisect_right(sizes, high) for low, high in ranges
        )
        self._stock.put((largest, *subset))
        return dominated
