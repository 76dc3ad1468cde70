"""Multiway number partitioning by the largest differencing method (Karmarkar and Karp 1982)."""

from __future__ import annotations

import heapq
from collections.abc import Sequence

# A subset's sum and the indices of its elements.
Subset = tuple[int, list[int]]


def partition_balanced(numbers: Sequence[int], count: int) -> list[Subset]:
    """Partition positive numbers into at most ``count`` subsets with nearly equal sums.

    Each number starts in its own partition, with all but one subset empty. The two partitions with the widest spread
    of subset sums are merged, pairing large sums with small ones, until one partition remains. Empty subsets are not
    stored and the smaller partition is merged into the larger, so the cost is nearly independent of ``count``.
    """
    queue = [
        (-number, index, number, [(number, [index])])
        for index, number in enumerate(numbers)
    ]
    heapq.heapify(queue)
    while len(queue) > 1:
        _, index, max_sum, subsets = heapq.heappop(queue)
        _, _, other_max_sum, other_subsets = heapq.heappop(queue)
        if len(subsets) < len(other_subsets):
            subsets, other_subsets = other_subsets, subsets
        max_sum = max(
            max_sum, other_max_sum, _merge_subsets(subsets, other_subsets, count)
        )
        min_sum = subsets[0][0] if len(subsets) == count else 0
        heapq.heappush(queue, (min_sum - max_sum, index, max_sum, subsets))
    return queue[0][-1] if queue else []


def _merge_subsets(heap: list[Subset], other_subsets: list[Subset], count: int) -> int:
    """Merge ``other_subsets`` into ``heap`` in place and return the largest merged sum.

    Incoming subsets, in descending order of sum, fill the empty subsets first and then pair with the smallest sums.
    """
    other_subsets = sorted(other_subsets, reverse=True)
    num_empty = min(count - len(heap), len(other_subsets))
    targets = [(0, []) for _ in range(num_empty)] + [
        heapq.heappop(heap) for _ in other_subsets[num_empty:]
    ]
    max_sum = 0
    for (subset_sum, indices), (other_sum, other_indices) in zip(
        targets, other_subsets
    ):
        indices += other_indices
        heapq.heappush(heap, (subset_sum + other_sum, indices))
        max_sum = max(max_sum, subset_sum + other_sum)
    return max_sum
