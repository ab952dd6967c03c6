"""Bin packing on a histogram of item sizes. Running time depends on the bin capacity, not the number of items.

A plan maps each *pattern*, a tuple of item sizes, to the number of bins packed with it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

import numpy as np

Pattern = tuple[int, ...]


def plan_bins(histogram: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Fix the bins known to belong to an optimal packing, then pack the remainder with best-fit decreasing."""
    fixed_bins, remainder = reduce_by_dominance(histogram, capacity)
    return fixed_bins + best_fit_decreasing(remainder, capacity)


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[Counter[Pattern], dict[int, int]]:
    """Apply the Martello and Toth (1990) reduction. Return the fixed bins and a histogram of the remaining items.

    Removing items only eliminates alternatives, so a dominant set stays dominant while its sizes remain available.
    """
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    fixed_bins, changed = Counter(), True
    while changed:
        changed = False
        for size in np.flatnonzero(counts)[::-1].tolist():
            while (
                counts[size]
                and (completion := _find_dominant_completion(size, counts, capacity))
                is not None
            ):
                pattern = (size, *completion)
                num_bins = int(
                    min(
                        counts[item_size] // pattern.count(item_size)
                        for item_size in pattern
                    )
                )
                np.subtract.at(counts, list(pattern), num_bins)
                fixed_bins[pattern] += num_bins
                changed = True
    return fixed_bins, {
        size: int(counts[size]) for size in np.flatnonzero(counts).tolist()
    }


def _find_dominant_completion(
    size: int, counts: np.ndarray, capacity: int
) -> Pattern | None:
    """Return up to two sizes that dominate every other completion of this item's bin, or None if unproven."""
    free_space = capacity - size
    sizes = np.arange(free_space + 1)
    items = np.repeat(sizes, np.minimum(counts[: free_space + 1] - (sizes == size), 3))
    if not len(items):
        return ()
    largest = int(items[-1])
    max_items = np.count_nonzero(np.cumsum(items[:3]) <= free_space)
    if largest == free_space or max_items == 1:
        return (largest,)
    if max_items > 2:
        return None

    # For each item, find the largest preceding item that fits with it, or 0 if there is none.
    pair_indices = (
        np.minimum(
            np.searchsorted(items, free_space - items, side="right"),
            np.arange(len(items)),
        )
        - 1
    )
    paired_sizes = np.where(pair_indices >= 0, items[pair_indices], 0)
    if largest >= (items + paired_sizes).max():
        return (largest,)
    return (
        (largest, int(paired_sizes[-1]))
        if paired_sizes[-1] == paired_sizes.max()
        else None
    )


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> Counter[Pattern]:
    """Place each item, largest first, in the fullest bin that fits it. Identical bins are filled in one step."""
    bins_by_free_space: list[list[tuple[Pattern, int]]] = [
        [] for _ in range(capacity + 1)
    ]
    for size, num_items in sorted(histogram.items(), reverse=True):
        while num_items:
            free_space = next(
                (space for space in range(size, capacity) if bins_by_free_space[space]),
                capacity,
            )
            pattern, num_bins = (
                bins_by_free_space[free_space].pop()
                if free_space < capacity
                else ((), num_items)
            )
            # A bin that just received an item remains the best fit until another item of this size no longer fits.
            items_per_bin = min(free_space // size, num_items)
            num_filled = min(num_bins, num_items // items_per_bin)
            bins_by_free_space[free_space - items_per_bin * size].append(
                (pattern + (size,) * items_per_bin, num_filled)
            )
            if pattern and num_bins > num_filled:
                bins_by_free_space[free_space].append((pattern, num_bins - num_filled))
            num_items -= num_filled * items_per_bin
    plan = Counter()
    for pattern, num_bins in (
        group for groups in bins_by_free_space for group in groups
    ):
        plan[pattern] += num_bins
    return plan
