"""Bin packing by bin completion (Korf, 2002): a branch-and-bound search that fills one whole bin at a time.

A bin is a tuple of item sizes. Items of equal size are interchangeable, so the search works on their counts.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

Bin = tuple[int, ...]

# Per-item penalties added to a bin's waste when ordering candidates, to conserve the small items needed to fill gaps.
# No single value suits all inputs, so the search restarts with each one.
_DUAL_ITEM_COSTS = (1, 2, 4)


class PackingResult(NamedTuple):
    bins: list[Bin]
    optimal: bool


def pack_sizes(sizes: Sequence[int], capacity: int, max_steps: int) -> PackingResult:
    """Pack items of size 1 to ``capacity`` into the fewest bins found within ``max_steps`` search steps.

    Best-fit decreasing gives the initial incumbent. The search then looks for a packing with fewer bins. The result
    is ``optimal`` if the incumbent reaches the lower bound or the search proves that no better packing exists.
    """
    incumbent = best_fit_decreasing(sizes, capacity)
    min_bins = lower_bound(sizes, capacity)
    for item_cost in _DUAL_ITEM_COSTS:
        steps = max_steps // len(_DUAL_ITEM_COSTS)
        while len(incumbent) > min_bins and steps > 0:
            search = _BinCompletionSearch(sizes, capacity, item_cost, steps)
            solution = search.packing(
                allowed_waste=(len(incumbent) - 1) * capacity - sum(sizes)
            )
            steps = search.steps_left
            if solution is not None:
                incumbent = solution
            elif steps > 0:
                min_bins = len(incumbent)
    return PackingResult(incumbent, optimal=len(incumbent) == min_bins)


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each item, largest first, to the fullest bin with enough free space."""
    bins, open_bins = [], []
    for size in sorted(sizes, reverse=True):
        best_fit = bisect_left(open_bins, (size, 0))
        if best_fit < len(open_bins):
            free_space, bin_index = open_bins.pop(best_fit)
        else:
            free_space, bin_index = capacity, len(bins)
            bins.append([])
        bins[bin_index].append(size)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_index))
    return [tuple(items) for items in bins]


def lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the number of bins, from the total item size plus unavoidable waste.

    Each item over half the capacity needs its own bin. Only items that fit in that bin's free space can fill it,
    even though the bound allows them to be split across bins.
    """
    small_sizes = sorted(size for size in sizes if 2 * size <= capacity)
    waste = carry = start = 0
    for free_space in sorted(capacity - size for size in sizes if 2 * size > capacity):
        stop = bisect_right(small_sizes, free_space)
        carry = carry + sum(small_sizes[start:stop])
        start = stop
        waste = waste + max(0, free_space - carry)
        carry = max(0, carry - free_space)
    return -(-(sum(sizes) + waste) // capacity)


class _BinCompletionSearch:
    """Depth-first search that fills one bin per level, starting each bin with the largest remaining item."""

    def __init__(self, sizes: Sequence[int], capacity: int, item_cost: int, steps: int):
        self.capacity = capacity
        self.item_cost = item_cost
        self.steps_left = steps
        self.counts = Counter(sizes)
        self.sizes_left = sorted(self.counts)

    def packing(self, allowed_waste: int) -> list[Bin] | None:
        """Return a packing that wastes at most ``allowed_waste``, or None if none exists or the steps run out."""
        bins = []
        stack = [self._completions(allowed_waste)]
        while stack and self.steps_left > 0:
            completion = next(stack[-1], None)
            if completion is not None:
                self._change(completion, -1)
                bins.append(completion)
                if not self.sizes_left:
                    return bins
                allowed_waste -= self.capacity - sum(completion)
                stack.append(self._completions(allowed_waste))
            else:
                stack.pop()
                if bins:
                    allowed_waste += self.capacity - sum(bins[-1])
                    self._change(bins.pop(), +1)
        return None

    def _change(self, items: Bin, delta: int) -> None:
        for size in items:
            if not self.counts[size]:
                insort(self.sizes_left, size)
            self.counts[size] += delta
            if not self.counts[size]:
                del self.sizes_left[bisect_left(self.sizes_left, size)]

    def _completions(self, allowed_waste: int) -> Iterator[Bin]:
        """Yield the largest item's undominated bins within ``allowed_waste``, ordered by waste plus item penalties."""
        largest = self.sizes_left[-1]
        free_space = self.capacity - largest
        max_waste = min(free_space, allowed_waste)
        max_items = free_space // self.sizes_left[0]
        for cost in range(max_waste + self.item_cost * max_items + 1):
            min_items = max(0, -(-(cost - max_waste) // self.item_cost))
            for count in range(min_items, min(max_items, cost // self.item_cost) + 1):
                if self.steps_left <= 0:
                    return
                waste = cost - self.item_cost * count
                candidates = self._fillings(
                    (largest,), count, free_space - waste, largest
                )
                yield from (
                    items
                    for items in candidates
                    if not self._is_dominated(items, waste)
                )

    def _fillings(
        self, items: Bin, count: int, target: int, max_size: int
    ) -> Iterator[Bin]:
        """Yield all ways to add ``count`` items of at most ``max_size`` that sum to ``target``, largest items first."""
        self.steps_left -= 1
        if not count:
            if not target:
                yield items
            return
        # The largest added item must be at least the mean size and leave enough space for the others.
        low = -(-target // count)
        high = min(max_size, target - (count - 1) * self.sizes_left[0])
        for index in reversed(
            range(
                bisect_left(self.sizes_left, low), bisect_right(self.sizes_left, high)
            )
        ):
            size = self.sizes_left[index]
            for copies in range(
                min(self.counts[size] - items.count(size), count, target // size), 0, -1
            ):
                if self.steps_left <= 0:
                    return
                yield from self._fillings(
                    items + (size,) * copies,
                    count - copies,
                    target - size * copies,
                    size - 1,
                )

    def _is_dominated(self, items: Bin, waste: int) -> bool:
        """Check whether an unused item could be added, or could replace added items whose total size is no larger.

        The resulting bin dominates this one: it is at least as full, and the remaining items are no harder to pack.
        """
        item_sizes, subset_sums = set(), set()
        for size in items[1:]:
            subset_sums |= {total + size for total in item_sizes | subset_sums}
            item_sizes.add(size)
        size_ranges = [(s + 1, s + waste) for s in (0, *item_sizes)] + [
            (s, s + waste) for s in subset_sums
        ]
        return any(
            self.counts[size] > items.count(size)
            for low, high in size_ranges
            for size in self.sizes_left[
                bisect_left(self.sizes_left, low) : bisect_right(self.sizes_left, high)
            ]
        )
