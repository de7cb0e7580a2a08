"""Bin packing on a histogram of item sizes.

Items of the same size are interchangeable, so the reduction and best-fit steps both process
identical bins as a group. Runtime and output size scale with the capacity, not the item count.

The reduction follows Martello and Toth, "Lower bounds and reduction procedures for the bin
packing problem" (1990).
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple


class BinGroup(NamedTuple):
    """A group of `copies` identical bins, each holding the (item size, count) pairs in `runs`."""

    runs: tuple[tuple[int, int], ...]
    copies: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Pack all items: fix bins known to be in an optimal packing, then best-fit the remainder."""
    if not all(size is not None and 0 < size <= capacity for size in histogram):
        raise ValueError(f"Every length must be between 1 and {capacity}")
    fixed_bins, remaining = fix_dominant_sets(histogram, capacity)
    return fixed_bins + best_fit_decreasing(remaining, capacity)


def fix_dominant_sets(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinGroup], Counter]:
    """Fix dominant sets of up to three items as bins; return those bins and the remaining items.

    A set dominates another if the other's items can be partitioned into groups that each fit in
    place of one of its own items. If a set dominates every set containing a given item, any optimal
    packing can be rearranged by swaps to include that bin. Removing items only removes competing
    sets, so the bin is repeated until its items run out. The search stops when no more are found.
    """
    remaining, fixed_bins = +Counter(histogram), []
    # Four items per size suffice: a dominance check considers one item and at most three others.
    items = sorted(
        size for size, count in remaining.items() for _ in range(min(count, 4))
    )
    changed = True
    while changed:
        changed = False
        for size in sorted(+remaining, reverse=True):
            while remaining[size]:
                index = bisect_left(items, size)
                others = items[:index] + items[index + 1 :]
                completion = _find_dominant_completion(others, capacity - size)
                if completion is None:
                    break
                members = Counter([size, *completion])
                copies = min(
                    remaining[member] // count for member, count in members.items()
                )
                fixed_bins.append(BinGroup(tuple(members.items()), copies))
                for member, count in members.items():
                    remaining[member] -= count * copies
                    equal_range = slice(
                        bisect_left(items, member), bisect_right(items, member)
                    )
                    items[equal_range] = [member] * min(remaining[member], 4)
                changed = True
    return fixed_bins, +remaining


def _find_dominant_completion(
    sorted_sizes: list[int], free_space: int
) -> tuple[int, ...] | None:
    """Return a dominant set of items for `free_space`, or None if dominance can't be proven."""
    candidates = sorted_sizes[: bisect_right(sorted_sizes, free_space)]
    if not candidates:
        return ()
    largest = candidates[-1]
    if largest == free_space:
        return (largest,)
    if len(candidates) >= 3 and sum(candidates[:3]) <= free_space:
        return None

    best_pair_sum = _max_pair_sum(candidates, free_space)
    if largest >= best_pair_sum:
        return (largest,)
    rest = candidates[:-1]
    second = best_pair_sum - largest
    above_second = rest[bisect_right(rest, second) :]
    if second in rest and not _max_pair_sum(above_second[:2], free_space):
        return largest, second
    return None


def _max_pair_sum(sorted_sizes: list[int], free_space: int) -> int:
    """Return the largest sum of two items that fits in `free_space`, or 0 if no pair fits."""
    best, low, high = 0, 0, len(sorted_sizes) - 1
    while low < high:
        total = sorted_sizes[low] + sorted_sizes[high]
        if total > free_space:
            high -= 1
        else:
            best, low = max(best, total), low + 1
    return best


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Put each item, largest first, into the fullest bin that has room for it."""
    groups = [(capacity, BinGroup((), sum(histogram.values())))]
    for size, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            space, bins = groups.pop(
                bisect_left(groups, size, key=lambda entry: entry[0])
            )
            # The chosen bin remains the best fit as long as another item of this size fits.
            per_bin = min(space // size, remaining)
            copies = min(bins.copies, remaining // per_bin)
            remaining -= per_bin * copies
            insort(
                groups,
                (
                    space - per_bin * size,
                    BinGroup((*bins.runs, (size, per_bin)), copies),
                ),
            )
            if copies < bins.copies:
                insort(groups, (space, BinGroup(bins.runs, bins.copies - copies)))
    return [bins for _, bins in groups if bins.runs]
