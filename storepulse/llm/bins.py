"""Bin packing on a histogram of lengths.

A plan is a list of (pattern, bin count) pairs. Each pattern is repeated as often as the item counts
allow, so the running time and plan size depend on the bin capacity rather than on the number of
items.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping

import numpy as np

# Maximum number of items combined to fill a gap exactly.
MAX_COMBINATION_SIZE = 3

# (pattern, bin count) pairs, where a pattern maps each item length to its count per bin.
PackingPlan = list[tuple[Counter, int]]


class SubsetSumIndex:
    """Track the available items and the subset sums reachable with one, two or three of them."""

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.counts = np.zeros(capacity + 1, np.int64)
        #: Indexed directly by sum: ways[n, s] is positive if some n available items sum to s.
        self.ways = np.zeros((MAX_COMBINATION_SIZE + 1, capacity + 1), np.int64)
        self.ways[0, 0] = 1
        for length, count in counts.items():
            self.change(length, count)

    def change(self, length: int, delta: int) -> None:
        """Adjust a length's count by ``delta``. At most ``MAX_COMBINATION_SIZE`` items per length affect the sums."""
        old_capped_count = min(self.counts[length], MAX_COMBINATION_SIZE)
        self.counts[length] += delta
        capped_delta = min(self.counts[length], MAX_COMBINATION_SIZE) - old_capped_count
        sizes = (
            range(MAX_COMBINATION_SIZE, 0, -1)
            if capped_delta > 0
            else range(1, MAX_COMBINATION_SIZE + 1)
        )
        for size in list(sizes) * abs(capped_delta):
            self.ways[size, length:] += (
                np.sign(capped_delta) * self.ways[size - 1, :-length]
            )

    def longest(self, limit: int) -> int:
        """Return the longest available length up to ``limit``, or 0 if there is none."""
        return int(np.flatnonzero(self.counts[: limit + 1]).max(initial=0))

    def take_exactly(self, gap: int) -> list[int]:
        """Remove and return the fewest items that sum to ``gap``, or an empty list if no subset of up to three does.

        Frequent lengths with frequent complements are preferred, which saves rare lengths for
        gaps that nothing else can fill.
        """
        selected = []
        for size in range(int(np.argmax(self.ways[:, gap] > 0)), 0, -1):
            candidate_counts = self.counts[: gap + 1]
            feasible_counts = (
                np.minimum(candidate_counts, candidate_counts[::-1])
                if size == 2
                else candidate_counts
            ) * (self.ways[size - 1, gap::-1] > 0)
            scores = feasible_counts * np.minimum(np.arange(gap + 1), gap // size)
            # The remaining sum may depend on the selected item itself, so recheck it with that item removed.
            while True:
                length = int(scores.argmax())
                self.change(length, -1)
                if self.ways[size - 1, gap - length]:
                    break
                self.change(length, 1)
                scores[length] = 0
            selected.append(length)
            gap -= length
        return selected


def pack_exact_bins(
    counts: Mapping[int, int], capacity: int
) -> tuple[PackingPlan, Counter]:
    """Fill bins using the subset-sum index, and return the plan and the counts of unpacked items.

    Each bin starts with the longest item and adds long items until the index can fill the gap exactly.
    An item over half the capacity needs its own bin anyway, so that bin is kept even if a gap remains.
    """
    index = SubsetSumIndex(counts, capacity)
    plan = []
    residual = Counter()
    while index.longest(capacity):
        pattern, gap = Counter(), capacity
        while gap and (length := index.longest(gap)):
            # The index cannot find an exact fit while the gap exceeds three times the longest length.
            count = int(
                min(max(gap // length - MAX_COMBINATION_SIZE, 1), index.counts[length])
            )
            index.change(length, -count)
            exact_fit = index.take_exactly(gap - length * count)
            pattern.update([length] * count + exact_fit)
            gap -= length * count + sum(exact_fit)
        for length, count in pattern.items():
            index.change(length, count)
        if gap and 2 * max(pattern) <= capacity:
            residual[max(pattern)] = int(index.counts[max(pattern)])
            index.change(max(pattern), -residual[max(pattern)])
            continue
        num_bins = int(
            min(index.counts[length] // count for length, count in pattern.items())
        )
        plan.append((pattern, num_bins))
        for length, count in pattern.items():
            index.change(length, -count * num_bins)
    return plan, residual


def best_fit(counts: Mapping[int, int], capacity: int) -> PackingPlan:
    """Pack with best-fit decreasing: place each item, longest first, in the fullest bin that has room."""
    bins_by_gap: dict[int, PackingPlan] = defaultdict(list)
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            gap = next(
                (gap for gap in range(length, capacity) if bins_by_gap.get(gap)),
                capacity,
            )
            pattern, num_bins = (
                bins_by_gap[gap].pop() if gap < capacity else (Counter(), remaining)
            )
            # The chosen bin remains the best fit for this length until it runs out of room.
            items_per_bin = min(gap // length, remaining)
            bins_used = min(num_bins, remaining // items_per_bin)
            bins_by_gap[gap - items_per_bin * length].append(
                (pattern + Counter({length: items_per_bin}), bins_used)
            )
            if pattern and bins_used < num_bins:
                bins_by_gap[gap].append((pattern, num_bins - bins_used))
            remaining -= bins_used * items_per_bin
    return [group for groups in bins_by_gap.values() for group in groups]


def plan_bins(counts: Mapping[int, int], capacity: int) -> PackingPlan:
    """Pack a histogram of lengths from 1 to ``capacity``: exact fits first, then best fit for the rest."""
    plan, residual = pack_exact_bins(counts, capacity)
    return plan + best_fit(residual, capacity)
