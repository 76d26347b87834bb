"""Per-partition bin packing: best-fit decreasing, and lower bounds for checking how close it is to optimal."""

from bisect import bisect_left, insort

import numpy as np

_ROUNDING_STEPS = range(1, 21)


def pack_best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack items in order using best fit; return each item's bin ID (the index of the bin's first item) and offset."""
    free_capacities, bins_by_free_capacity = [], {}
    bin_ids, offsets = [], []
    for item_idx, length in enumerate(lengths.tolist()):
        position = bisect_left(free_capacities, length)
        if position == len(free_capacities):
            bin_id, free_capacity = item_idx, capacity
        else:
            free_capacity = free_capacities[position]
            bin_id = bins_by_free_capacity[free_capacity].pop()
            if not bins_by_free_capacity[free_capacity]:
                del free_capacities[position], bins_by_free_capacity[free_capacity]
        bin_ids.append(bin_id)
        offsets.append(capacity - free_capacity)
        if free_capacity - length not in bins_by_free_capacity:
            insort(free_capacities, free_capacity - length)
        bins_by_free_capacity.setdefault(free_capacity - length, []).append(bin_id)
    return np.array(bin_ids, np.int64), np.array(offsets, np.int64)


def lower_bound(counts: np.ndarray) -> int:
    """Return a lower bound on the bins needed for ``counts[length]`` items of each length, from 0 to the capacity.

    A dual-feasible function resizes items so that any feasible bin stays feasible, so the resized total gives a
    bound. This takes the best bound from two families (Fekete and Schepers, 2001): one drops items below a threshold
    and rounds those within that threshold of the capacity up to a full bin; the other rounds down to discrete steps.
    """
    capacity = len(counts) - 1
    sizes = np.arange(capacity + 1)
    cum_items = np.cumsum(counts)
    cum_tokens = np.cumsum(counts * sizes)
    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    totals = (
        (cum_items[-1] - cum_items[capacity - thresholds]) * capacity
        + cum_tokens[capacity - thresholds]
        - cum_tokens[thresholds - 1]
    )
    bounds = [min(cum_items[-1], 1), -(-totals.max() // capacity)]
    for steps in _ROUNDING_STEPS:
        quotient, remainder = np.divmod(sizes * (steps + 1), capacity)
        bounds.append(
            -(
                -(counts @ np.where(remainder == 0, sizes * steps, quotient * capacity))
                // (steps * capacity)
            )
        )
    return int(max(bounds))
