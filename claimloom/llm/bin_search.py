"""Bin packing for one bounded group of items: best-fit decreasing, then a local search that exchanges items between bins."""

from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations_with_replacement

Bin = list[int]
"""The sizes of the items in a bin. Items of the same size are interchangeable."""


class _BucketQueue:
    """Bin indexes bucketed by small integer keys, with a bitset for finding the nearest non-empty bucket."""

    def __init__(self) -> None:
        self._bins: dict[int, dict[int, None]] = defaultdict(dict)
        self._in_use = 0

    def __contains__(self, key: int) -> bool:
        return bool(self._bins.get(key))

    def add(self, key: int, index: int) -> None:
        self._bins[key][index] = None
        self._in_use |= 1 << key

    def remove(self, key: int, index: int) -> None:
        del self._bins[key][index]
        if not self._bins[key]:
            self._in_use ^= 1 << key

    def newest(self, key: int) -> int:
        index, _ = self._bins[key].popitem()
        self._bins[key][index] = None
        return index

    def at_most(self, limit: int) -> int:
        """Return the largest key <= `limit` with a non-empty bucket, or -1 if there is none."""
        return (self._in_use & (2 << limit) - 1).bit_length() - 1

    def at_least(self, limit: int) -> int:
        """Return the smallest key >= `limit` with a non-empty bucket, or -1 if there is none."""
        upper_bits = self._in_use >> limit << limit
        return (upper_bits & -upper_bits).bit_length() - 1


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[Bin]:
    bins: list[Bin] = []
    bins_by_free_space = _BucketQueue()
    for size in sorted(sizes, reverse=True):
        if (free_space := bins_by_free_space.at_least(size)) < 0:
            free_space, index = capacity, len(bins)
            bins.append([])
        else:
            bins_by_free_space.remove(
                free_space, index := bins_by_free_space.newest(free_space)
            )
        bins[index].append(size)
        bins_by_free_space.add(free_space - size, index)
    return bins


def improve_by_exchanges(bins: list[Bin], capacity: int) -> list[Bin]:
    """Increase the sum of squared bin loads until no exchange improves it, and return the non-empty bins.

    An exchange moves one item, swaps one for one, or swaps two for one in either direction, and always increases
    the load of the fuller bin. This gradually empties the least loaded bins. When no exchange remains, full bins
    swap two items for one of the same total size, because smaller items enable new exchanges among underfull bins.
    """
    bins = [list(items) for items in bins]
    underfull = bins
    while True:
        underfull = sorted(
            (items for items in underfull if 0 < sum(items) < capacity),
            key=sum,
            reverse=True,
        )
        if not _ExchangePass(underfull, capacity).run() and not _ExchangePass(
            underfull, capacity
        ).make_change(bins):
            return [items for items in bins if items]


class _ExchangePass:
    """One local search pass that fills each bin, from fullest to emptiest, by exchanging items with later bins."""

    def __init__(self, bins: list[Bin], capacity: int):
        self._bins, self._capacity = bins, capacity
        self._offers = {1: _BucketQueue(), 2: _BucketQueue()}
        self._offered: dict[int, dict[tuple[int, int], tuple[int, ...]]] = {}
        for index in range(len(bins)):
            self._offer(index)

    def run(self) -> bool:
        changed = False
        for index, target in enumerate(self._bins):
            self._withdraw(index)
            while target and self._top_up(target):
                changed = True
        return changed

    def make_change(self, bins: list[Bin]) -> bool:
        """Swap two items of each full bin in `bins` for one item of the same total size, where possible."""
        changed = False
        for full_bin in (
            items for items in bins if len(items) > 2 and sum(items) == self._capacity
        ):
            if pair := next(
                (
                    pair
                    for pair in _item_pairs(full_bin)
                    if sum(pair) in self._offers[1]
                ),
                None,
            ):
                self._exchange(full_bin, pair, 1, sum(pair))
                changed = True
        return changed

    def _top_up(self, target: Bin) -> bool:
        """Apply the exchange that increases the load of `target` the most, and return whether one was found."""
        free_space = self._capacity - sum(target)
        gain, count, outgoing = max(
            (
                self._offers[count].at_most(sum(candidate) + free_space)
                - sum(candidate),
                -count,
                candidate,
            )
            for candidate in [(), *_exchange_candidates(target).values()]
            for count in ((1, 2) if len(candidate) == 1 else (1,))
        )
        if gain > 0:
            self._exchange(target, outgoing, -count, sum(outgoing) + gain)
        return gain > 0

    def _exchange(
        self, target: Bin, outgoing: tuple[int, ...], count: int, total_size: int
    ) -> None:
        """Swap the `outgoing` items of `target` for `count` items of another bin that sum to `total_size`."""
        index = self._offers[count].newest(total_size)
        incoming = self._withdraw(index)[count, total_size]
        _move_items(incoming, self._bins[index], target)
        _move_items(outgoing, target, self._bins[index])
        self._offer(index)

    def _offer(self, index: int) -> None:
        self._offered[index] = _exchange_candidates(self._bins[index])
        for count, total_size in self._offered[index]:
            self._offers[count].add(total_size, index)

    def _withdraw(self, index: int) -> dict[tuple[int, int], tuple[int, ...]]:
        for count, total_size in self._offered[index]:
            self._offers[count].remove(total_size, index)
        return self._offered.pop(index)


def _exchange_candidates(items: Bin) -> dict[tuple[int, int], tuple[int, ...]]:
    """Map each (item count, total size) available in the bin to one matching selection of one or two items."""
    return {(1, size): (size,) for size in items} | {
        (2, sum(pair)): pair for pair in _item_pairs(items)
    }


def _item_pairs(items: Bin) -> Iterator[tuple[int, int]]:
    pairs = combinations_with_replacement(dict.fromkeys(items), 2)
    return (
        (first, second)
        for first, second in pairs
        if first != second or items.count(first) > 1
    )


def _move_items(sizes: tuple[int, ...], source: Bin, target: Bin) -> None:
    for size in sizes:
        source.remove(size)
        target.append(size)
