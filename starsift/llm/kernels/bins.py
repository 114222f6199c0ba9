"""Bin packing within one partition: a best-fit heuristic and a lower bound on the bin count."""

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np

# Maximum number of steps in the staircase functions used for the lower bound.
_MAX_STEPS = 20


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items, longest first, into the fullest bin that fits; return their bins and offsets.

    Items of equal length are placed in input order.
    """
    order = np.argsort(-lengths, kind="stable")
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    free_spaces: list[int] = []
    placements, num_bins = [], 0
    for length in lengths[order].tolist():
        index = bisect_left(free_spaces, length)
        if index == len(free_spaces):
            bin_id, free_space = num_bins, capacity
            num_bins += 1
        else:
            free_space = free_spaces[index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[index]
        placements.append((bin_id, capacity - free_space))
        if remaining := free_space - length:
            if not bins_by_free_space[remaining]:
                insort(free_spaces, remaining)
            bins_by_free_space[remaining].append(bin_id)

    result = np.empty((2, len(lengths)), np.int64)
    result[:, order] = np.array(placements, np.int64).reshape(-1, 2).T
    return result[0], result[1]


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins that any packing needs.

    A dual feasible function rescales items so that any combination that fit in a bin still fits;
    the rescaled total therefore bounds the bin count. This uses the functions of Fekete and
    Schepers (2001): for each threshold, drop the items below it, round up to full capacity those
    that leave less free space than it, then apply the identity or a staircase function.
    """
    sizes, counts = np.unique(lengths.astype(np.int64), return_counts=True)
    thresholds = np.append(0, sizes[2 * sizes <= capacity])
    medium_start = np.searchsorted(sizes, thresholds)
    large_start = np.searchsorted(sizes, capacity - thresholds, "right")
    num_large = len(lengths) - np.append(0, np.cumsum(counts))[large_start]

    def compute_bound(scaled_sizes: np.ndarray, scaled_capacity: int) -> int:
        prefix_sums = np.append(0, np.cumsum(scaled_sizes * counts))
        medium_total = prefix_sums[large_start] - prefix_sums[medium_start]
        return int((num_large - (-medium_total // scaled_capacity)).max())

    best_bound = compute_bound(sizes, capacity)
    for num_steps in range(1, _MAX_STEPS + 1):
        step, remainder = np.divmod((num_steps + 1) * sizes, capacity)
        staircase = np.where(remainder == 0, num_steps * sizes, step * capacity)
        best_bound = max(best_bound, compute_bound(staircase, num_steps * capacity))
    return best_bound
