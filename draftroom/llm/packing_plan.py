"""Bin packing computed from a histogram of item lengths.

Items of the same length are interchangeable, as are bins with the same contents. The planner
therefore assigns them in bulk, with the same result as assigning items one at a time. Plan size and
running time depend only on the capacity, not on the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from typing import NamedTuple


class Slots(NamedTuple):
    """Slots for `per_bin` items of `length` from `offset`, in each of `n_bins` consecutive bins."""

    length: int
    first_bin: int
    n_bins: int
    per_bin: int
    offset: int


class _BinRange(NamedTuple):
    """Consecutive bins with the same remaining capacity (`gap`)."""

    gap: int
    first: int
    count: int


def plan_packing(counts: Mapping[int, int], capacity: int) -> list[Slots]:
    """Return slots for `counts[length]` items of each length, sorted by length.

    A bin holds at most two items larger than a third of its capacity. These are paired greedily,
    matching the longest item with the longest other item that fits. Smaller items are then packed
    with best-fit decreasing, opening a new bin when none has room.
    """
    if not all(0 < length <= capacity for length in counts):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    planner = _PackingPlanner(capacity)
    large_counts = {
        length: count
        for length, count in counts.items()
        if 3 * length > capacity and count
    }
    planner.match(large_counts)
    for length in sorted(counts.keys() - large_counts.keys(), reverse=True):
        planner.best_fit(length, counts[length])
    return sorted(planner.slots)


class _PackingPlanner:
    def __init__(self, capacity: int):
        self.slots: list[Slots] = []
        self._capacity = capacity
        self._open: list[_BinRange] = []
        self._n_bins = 0

    def match(self, counts: Mapping[int, int]) -> None:
        remaining, lengths = dict(counts), sorted(counts)
        while lengths:
            longest = lengths[-1]
            n_candidates = len(lengths) - (remaining[longest] == 1)
            n_fitting = bisect_right(lengths, self._capacity - longest, hi=n_candidates)
            bin_items = [longest, lengths[n_fitting - 1]] if n_fitting else [longest]
            bins = self._new_bins(
                min(remaining[item] // bin_items.count(item) for item in bin_items)
            )
            for length in bin_items:
                bins = self._fill(bins, length, 1)
                remaining[length] -= bins.count
                if not remaining[length]:
                    del lengths[bisect_left(lengths, length)]
            self._reopen(bins)

    def best_fit(self, length: int, count: int) -> None:
        # A bin that just received an item remains the best fit for as long as another one fits.
        while count:
            best_index = bisect_left(self._open, (length,))
            if best_index < len(self._open):
                bins = self._open.pop(best_index)
            else:
                bins = self._new_bins(max(1, count // (self._capacity // length)))
            per_bin = min(count, bins.gap // length)
            n_used = min(bins.count, count // per_bin)
            self._reopen(self._fill(bins._replace(count=n_used), length, per_bin))
            self._reopen(_BinRange(bins.gap, bins.first + n_used, bins.count - n_used))
            count -= n_used * per_bin

    def _new_bins(self, count: int) -> _BinRange:
        self._n_bins += count
        return _BinRange(self._capacity, self._n_bins - count, count)

    def _fill(self, bins: _BinRange, length: int, per_bin: int) -> _BinRange:
        self.slots.append(
            Slots(length, bins.first, bins.count, per_bin, self._capacity - bins.gap)
        )
        return bins._replace(gap=bins.gap - per_bin * length)

    def _reopen(self, bins: _BinRange) -> None:
        if bins.gap and bins.count:
            insort(self._open, bins)
