"""Bin packing for one pool of items: Martello-Toth reduction (1990), then best-fit decreasing.

A set of items dominates another if the other can be partitioned into subsets that each fit in the
space of one of its items. A bin that dominates every other bin with the same first item is part of
some optimal packing, so it can be fixed permanently. Size lists are kept in ascending order.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable


def pack(sizes: Iterable[int], capacity: int) -> list[list[int]]:
    """Pack all ``sizes`` into bins. Each size must be between 1 and ``capacity``, inclusive."""
    fixed_bins, remaining = fix_dominant_bins(sizes, capacity)
    return fixed_bins + best_fit_decreasing(remaining, capacity)


def fix_dominant_bins(
    sizes: Iterable[int], capacity: int
) -> tuple[list[list[int]], list[int]]:
    """Repeatedly fix dominant bins of up to three items. Return them and the remaining sizes."""
    remaining, fixed_bins = sorted(sizes), []
    if remaining and not 0 < remaining[0] <= remaining[-1] <= capacity:
        raise ValueError(f"sizes must be from 1 to {capacity}")
    while bins := _reduction_pass(remaining, capacity):
        fixed_bins += bins
    return fixed_bins, remaining


def _reduction_pass(remaining: list[int], capacity: int) -> list[list[int]]:
    """Find dominant bins, largest size first, and remove their items from ``remaining``."""
    fixed_bins, max_size = [], capacity
    while index := bisect_right(remaining, max_size):
        size = remaining.pop(index - 1)
        dominant_items = _find_dominant_items(remaining, capacity - size)
        if dominant_items is None:
            remaining.insert(index - 1, size)
            max_size = size - 1
            continue
        for item in dominant_items:
            del remaining[bisect_right(remaining, item) - 1]
        fixed_bins.append([size, *dominant_items])
    return fixed_bins


def _find_dominant_items(sizes: list[int], free_space: int) -> list[int] | None:
    """Return the dominant set of items that fits in ``free_space``, or None if none is found."""
    num_feasible = bisect_right(sizes, free_space)
    if not num_feasible:
        return []
    largest = sizes[num_feasible - 1]
    if largest == free_space:
        return [largest]
    if num_feasible >= 3 and sum(sizes[:3]) <= free_space:
        return None
    num_pairable = bisect_right(sizes, free_space - largest, hi=num_feasible - 1)
    second = sizes[num_pairable - 1] if num_pairable else 0
    # At most two items fit. A pair is non-dominated only if its smaller item exceeds `second`
    # and its total size exceeds `largest`.
    index = bisect_right(sizes, second)
    while index + 1 < num_feasible and sizes[index] + sizes[index + 1] <= free_space:
        smaller = sizes[index]
        if smaller + sizes[bisect_right(sizes, free_space - smaller) - 1] > largest:
            return None
        index = bisect_right(sizes, smaller)
    return [largest, second] if second else [largest]


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[list[int]]:
    """Assign each item, largest first, to the fullest bin with enough free space."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        index = bisect_left(open_bins, (size, 0))
        if index == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_id = open_bins.pop(index)
        bins[bin_id].append(size)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return bins
