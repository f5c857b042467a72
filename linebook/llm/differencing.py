"""Karmarkar-Karp largest differencing method for partitioning numbers into subsets with nearly equal sums."""

from heapq import heapify, heappop, heappush

import numpy as np


def pack_into_windows(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Bin-pack positive lengths of at most `capacity` and return a dense, zero-based window id for each.

    The search starts from a lower bound on the window count. Whenever a balanced partition overflows a window, the
    count grows by enough to hold the overflow, with larger steps after repeated failures.
    """
    window_ids = np.zeros(len(lengths), np.int64)
    is_full = lengths == capacity
    window_ids[is_full] = np.arange(is_full.sum())
    remaining = lengths[~is_full]
    num_windows = max(
        -(-remaining.sum() // capacity), (2 * remaining > capacity).sum(), 1
    )
    failures = 0
    while True:
        assignments = differencing_partition(remaining, int(num_windows))
        overflow = int(
            np.maximum(np.bincount(assignments, remaining) - capacity, 0).sum()
        )
        if not overflow:
            window_ids[~is_full] = assignments + is_full.sum()
            return window_ids
        failures += 1
        num_windows += max(-(-overflow // capacity), failures * num_windows // 1000)


def differencing_partition(lengths: np.ndarray, num_windows: int) -> np.ndarray:
    """Partition lengths into at most `num_windows` windows of nearly equal load and return a window id for each.

    Each length starts as a partial partition with one non-empty window. The two partitions with the largest spread
    between maximum and minimum load are merged, pairing the heaviest windows of one with the lightest of the other,
    until one remains. Empty windows are implicit, so merge cost scales with the smaller side's non-empty windows.
    """
    # A window is (load, representative item); a partition is (negated spread, max load, heap of windows).
    partitions = [
        (-length, length, [(length, item)])
        for item, length in enumerate(lengths.tolist())
    ]
    heapify(partitions)
    merges = []
    while len(partitions) > 1:
        (_, max_load, larger), (_, other_max_load, smaller) = heappop(
            partitions
        ), heappop(partitions)
        if len(larger) < len(smaller):
            larger, smaller = smaller, larger
        smaller.sort(reverse=True)
        max_load = max(max_load, other_max_load)
        num_empty = num_windows - len(larger)
        merged = smaller[:num_empty]
        for load, item in smaller[num_empty:]:
            target_load, target_item = heappop(larger)
            merges.append((item, target_item))
            merged.append((load + target_load, target_item))
            max_load = max(max_load, load + target_load)
        for window in merged:
            heappush(larger, window)
        heappush(
            partitions,
            (
                (larger[0][0] if len(larger) == num_windows else 0) - max_load,
                max_load,
                larger,
            ),
        )

    representatives = list(range(len(lengths)))
    for item, parent in reversed(merges):
        representatives[item] = representatives[parent]
    return np.unique(np.array(representatives, np.int64), return_inverse=True)[1]
