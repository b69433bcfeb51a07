"""Minimum bin slack packing over a histogram of item lengths.

Implements the heuristic from Gupta and Ho, "A New Heuristic Algorithm for the One-Dimensional
Bin-Packing Problem" (1999), using a bitset subset-sum search to find the best fill for each bin.
The cost depends on the bin capacity, not on the number of items.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class BinPattern(NamedTuple):
    """A packing pattern: the item count per length in one bin, and the number of bins using it."""

    counts: dict[int, int]
    bins: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> Iterator[BinPattern]:
    """Yield patterns that pack each item exactly once. Lengths must not exceed ``capacity``.

    Each bin starts with the longest remaining item and is filled to minimize slack. A pattern
    stays optimal while enough of its items remain, so it is repeated as many times as possible.
    """
    remaining = {
        length: histogram[length] for length in sorted(histogram, reverse=True)
    }
    while remaining := {length: count for length, count in remaining.items() if count}:
        longest = next(iter(remaining))
        available = {**remaining, longest: remaining[longest] - 1}
        counts = Counter({longest: 1}) + find_best_subset_sum(
            available, capacity - longest
        )
        num_bins = min(remaining[length] // count for length, count in counts.items())
        for length, count in counts.items():
            remaining[length] -= num_bins * count
        yield BinPattern(dict(counts), num_bins)


def find_best_subset_sum(available: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the multiset of available lengths with the largest sum not exceeding ``capacity``.

    Lengths are tried in the given order until an exact fit is found, so listing long items first
    saves the short ones, which are easier to place, for later bins.
    """
    capacity_mask = (1 << capacity + 1) - 1
    reachable, history = 1, []
    for length, count in available.items():
        # Binary decomposition: groups of 1, 2, 4, ... items can represent any count.
        count = min(count, capacity // length)
        group_size = 1
        while count:
            group_size = min(group_size, count)
            history.append((length, group_size, reachable))
            reachable |= reachable << length * group_size & capacity_mask
            count = count - group_size
            group_size = group_size * 2
        if reachable >> capacity:
            break

    total = reachable.bit_length() - 1
    selected = Counter()
    for length, group_size, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected
