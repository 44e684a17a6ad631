"""Bin packing by bin completion: branch and bound over whole bins (Korf, IJCAI 2003).

Each search node takes the largest remaining item and branches over the undominated completions of its bin,
fullest first. A branch is pruned when its total waste is too high to beat the incumbent. The initial incumbent
is the best-fit-decreasing packing, so stopping the search at any time still gives a complete packing.

Sets of sizes or sums are stored as bitsets: Python integers with bit `n` set if the set contains `n`.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

Bin = tuple[int, ...]


def _members(bits: int) -> Iterator[int]:
    """Yield the members of a bitset in ascending order."""
    while bits:
        lowest_bit = bits & -bits
        yield lowest_bit.bit_length() - 1
        bits ^= lowest_bit


def _bitmask_up_to(limit: int) -> int:
    return (2 << limit) - 1


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Put each item, largest first, into the fullest bin that has room for it."""
    bins_by_space: dict[int, list[list[int]]] = defaultdict(list)
    space_bitset = 0
    for size in sorted(sizes, reverse=True):
        free_space = next(_members(space_bitset & ~_bitmask_up_to(size - 1)), capacity)
        items = bins_by_space[free_space].pop() if free_space < capacity else []
        if not bins_by_space[free_space]:
            space_bitset &= ~(1 << free_space)
        items.append(size)
        bins_by_space[free_space - size].append(items)
        space_bitset |= 1 << (free_space - size)
    return [tuple(items) for bins in bins_by_space.values() for items in bins]


def lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count, from the total size plus the unavoidable waste beside large items."""
    free_spaces = sorted(capacity - size for size in sizes if 2 * size > capacity)
    small_sizes = sorted((size for size in sizes if 2 * size <= capacity), reverse=True)
    waste = available = 0
    for free_space in free_spaces:
        while small_sizes and small_sizes[-1] <= free_space:
            available += small_sizes.pop()
        waste += max(free_space - available, 0)
        available = max(available - free_space, 0)
    return -(-(sum(sizes) + waste) // capacity)


class _RemainingItems:
    """Multiset of the item sizes that are not packed yet."""

    def __init__(self, sizes: Iterable[int], capacity: int) -> None:
        self.capacity = capacity
        self.counts = [0] * (capacity + 1)
        self.sizes = self.mirrored_sizes = 0
        self.change(sizes, +1)

    def change(self, items: Iterable[int], delta: int) -> None:
        for size in items:
            was_present = self.counts[size] > 0
            self.counts[size] += delta
            if was_present != (self.counts[size] > 0):
                self.sizes ^= 1 << size
                self.mirrored_sizes ^= 1 << (self.capacity - size)

    def fillings(self, free_space: int) -> Iterator[Bin]:
        """Yield every subset that fits in `free_space`, fullest first. Undo any item changes before resuming.

        Exact fits of one or two items come first: they are cheap to find and save the small items for later bins.
        """
        if self.counts[free_space]:
            yield (free_space,)
        complements = self.sizes & (self.mirrored_sizes >> (self.capacity - free_space))
        for larger in _members(
            complements & ~_bitmask_up_to((free_space - 1) // 2) if free_space else 0
        ):
            if 2 * larger > free_space or self.counts[larger] > 1:
                yield larger, free_space - larger

        fit_mask = _bitmask_up_to(free_space)
        sizes = list(_members(self.sizes & fit_mask))
        sums = [1]
        for size in sizes:
            reachable = sums[-1]
            for _ in range(min(self.counts[size], free_space // size)):
                reachable |= (reachable << size) & fit_mask
            sums.append(sums[-1] if reachable == sums[-1] else reachable)
        for total in range(sums[-1].bit_length() - 1, -1, -1):
            for items in self._adding_up_to(total, sizes, sums, len(sizes)):
                if total < free_space or len(items) not in (1, 2):
                    yield items

    def _adding_up_to(
        self, total: int, sizes: list[int], sums: list[int], n: int
    ) -> Iterator[Bin]:
        """Yield subsets of the first `n` sizes summing to `total`. `sums[i]` holds the subset sums of the first `i`."""
        if total == 0:
            yield ()
            return
        while n and (sums[n] >> total) & 1:
            n -= 1
            size = sizes[n]
            for count in range(min(self.counts[size], total // size), 0, -1):
                for rest in self._adding_up_to(total - count * size, sizes, sums, n):
                    yield (size,) * count + rest

    def dominates(self, completion: Bin, slack: int) -> bool:
        """Return whether a remaining item could extend `completion`, or replace a subset of it that is no larger."""
        subset_sums, multi_item_sums = 1, 0
        for size in completion:
            multi_item_sums |= (subset_sums ^ 1) << size
            subset_sums |= subset_sums << size
        larger_sizes = subset_sums << 1 if slack else 0
        covered_slack = 1
        while covered_slack < slack:
            shift = min(covered_slack, slack - covered_slack)
            larger_sizes = larger_sizes | (larger_sizes << shift)
            covered_slack = covered_slack + shift
        return bool(self.sizes & (multi_item_sums | larger_sizes))


def pack(sizes: Sequence[int], capacity: int, steps: int) -> list[Bin]:
    """Pack items of size 1 to `capacity`. The result is optimal if the search ends within `steps` completions."""
    best, min_bins, total_size = (
        best_fit_decreasing(sizes, capacity),
        lower_bound(sizes, capacity),
        sum(sizes),
    )
    remaining = _RemainingItems(sizes, capacity)

    def iter_branches(waste: int) -> Iterator[tuple[Bin, int]]:
        """Yield `(bin, cumulative waste)`. The bin's items stay out of `remaining` until the generator resumes."""
        nonlocal steps
        largest = remaining.sizes.bit_length() - 1
        remaining.change([largest], -1)
        for completion in remaining.fillings(capacity - largest):
            slack, steps = capacity - largest - sum(completion), steps - 1
            if steps < 0 or waste + slack > (len(best) - 1) * capacity - total_size:
                break
            remaining.change(completion, -1)
            if not remaining.dominates(completion, slack):
                yield (largest, *completion), waste + slack
            remaining.change(completion, +1)
        remaining.change([largest], +1)

    stack, bins = [iter_branches(0)], []
    while stack and steps > 0 and len(best) > min_bins:
        branch = next(stack[-1], None)
        if branch is None:
            stack.pop()
            continue
        bins[len(stack) - 1 :] = [branch[0]]
        if remaining.sizes:
            stack.append(iter_branches(branch[1]))
        else:
            best = list(bins)
    return best
