"""Best-fit decreasing bin packing, computed from a histogram of item lengths.

Items of the same length are interchangeable, as are bins that received the same lengths. Placing items in bulk gives
exactly the same bins as the item-by-item algorithm, with time and memory that depend only on the capacity.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple


class BinRange(NamedTuple):
    """A range of ``count`` consecutive bins starting at index ``first``, each with remaining capacity ``room``."""

    first: int
    count: int
    room: int


class Placement(NamedTuple):
    """Assigns items of ``length`` ranked ``first_rank`` to ``last_rank`` to consecutive bins, ``per_bin`` in each."""

    length: int
    first_rank: int
    last_rank: int
    first_bin: int
    per_bin: int
    first_offset: int


class OpenBins:
    """Open bins indexed by remaining capacity, with a max segment tree for best-fit lookups."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._with_room: list[list[BinRange]] = [[] for _ in range(capacity + 1)]

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._with_room[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )

    def add(self, bins: BinRange) -> None:
        """Make bins available to later items, ignoring empty ranges and full bins."""
        if bins.count and bins.room:
            self._with_room[bins.room].append(bins)
            self._refresh(bins.room)

    def take_tightest(self, length: int) -> BinRange | None:
        """Pop the best-fit bin range for ``length`` in logarithmic time, or return None if no bin has enough space."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        bins = self._with_room[node - self._leaves].pop()
        self._refresh(bins.room)
        return bins


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Yield placements for the given item ``counts`` by length. Bin indices and per-length ranks are zero-based."""
    if not all(0 < length <= capacity for length in counts):
        raise ValueError(f"Lengths must be between 1 and {capacity}.")
    open_bins, n_bins = OpenBins(capacity), 0
    for length, count in sorted(counts.items(), reverse=True):
        placed = 0
        while remaining := count - placed:
            best_fit = open_bins.take_tightest(length)
            bins = best_fit or BinRange(n_bins, remaining, capacity)
            # Adding an item makes a bin an even better fit, so each bin is filled before the next one is used.
            per_bin = min(bins.room // length, remaining)
            n_used = min(bins.count, remaining // per_bin)
            yield Placement(
                length,
                placed,
                placed + n_used * per_bin - 1,
                bins.first,
                per_bin,
                capacity - bins.room,
            )
            placed += n_used * per_bin
            open_bins.add(BinRange(bins.first, n_used, bins.room - per_bin * length))
            if best_fit:
                open_bins.add(
                    BinRange(bins.first + n_used, bins.count - n_used, bins.room)
                )
            else:
                n_bins += n_used
