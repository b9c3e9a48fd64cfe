"""A static double-array trie (Aoe, 1989) over sequences of dense symbol ids, built and traversed level by level."""

from collections.abc import Iterator

import numpy as np

ROOT = 0
NO_NODE = -1

_BASE_SEARCH_BATCH_SIZE = 64


class DoubleArrayTrie:
    """A trie whose nodes are array slots. The child for `symbol` is `slot = base[node] + symbol` if `check[slot] == node`.

    Sequences are passed as a flat array with n + 1 offsets in `bounds`. The arrays are most compact when siblings
    have adjacent ids. `levels` lists the nodes at each depth, starting with the root.
    """

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray):
        self.base = np.zeros(1, np.int64)
        self.check = np.full(1, NO_NODE)
        self.levels = [np.array([ROOT])]
        self._next_fit = self._first_free = ROOT + 1
        nodes = np.full(len(bounds) - 1, ROOT)
        for sequence_ids, positions in _iter_by_depth(bounds):
            edges = np.unique(nodes[sequence_ids] << 32 | symbols[positions])
            self.levels.append(self._pack(edges >> 32, edges & 0xFFFFFFFF))
            nodes[sequence_ids] = self.base[nodes[sequence_ids]] + symbols[positions]

    def walk(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the node reached after each symbol of each sequence, or `NO_NODE` from the first mismatch onward."""
        visited = np.empty(len(symbols), np.int64)
        nodes = np.full(len(bounds) - 1, ROOT)
        for sequence_ids, positions in _iter_by_depth(bounds):
            parents = nodes[sequence_ids]
            slots = self.base[parents] + symbols[positions]
            valid = (
                (parents != NO_NODE)
                & (slots < len(self.check))
                & (self.check.take(slots, mode="clip") == parents)
            )
            visited[positions] = nodes[sequence_ids] = np.where(valid, slots, NO_NODE)
        return visited

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, indexed by slot, over each node and its descendants."""
        sums = values.astype(np.int64)
        for level in self.levels[:0:-1]:
            np.add.at(sums, self.check[level], sums[level])
        return sums

    def _pack(self, parents: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Allocate slots for one level's sorted edges. Sibling groups are placed first; single children fill the gaps."""
        _, group_starts, fan_outs = np.unique(
            parents, return_index=True, return_counts=True
        )
        for start, fan_out in zip(group_starts[fan_outs > 1], fan_outs[fan_outs > 1]):
            siblings = symbols[start : start + fan_out]
            slots = self._fit(siblings - siblings[0])
            self.base[parents[start]], self.check[slots] = (
                slots[0] - siblings[0],
                parents[start],
            )
        singletons = group_starts[fan_outs == 1]
        slots = self._gaps(len(singletons))
        self.base[parents[singletons]], self.check[slots] = (
            slots - symbols[singletons],
            parents[singletons],
        )
        return self.base[parents] + symbols

    def _fit(self, offsets: np.ndarray) -> np.ndarray:
        """Find free slots at the given offsets from the first slot, resuming where the previous search ended (next fit)."""
        while True:
            candidates = (
                np.arange(self._next_fit, self._next_fit + _BASE_SEARCH_BATCH_SIZE)[
                    :, None
                ]
                + offsets
            )
            self._reserve(candidates[-1, -1] + 1)
            free = np.flatnonzero((self.check[candidates] == NO_NODE).all(axis=1))
            self._next_fit += free[0] if len(free) else _BASE_SEARCH_BATCH_SIZE
            if len(free):
                return candidates[free[0]]

    def _gaps(self, count: int) -> np.ndarray:
        """Return the lowest `count` free slots."""
        window_size = count
        while True:
            self._reserve(self._first_free + window_size)
            free = np.flatnonzero(
                self.check[self._first_free : self._first_free + window_size] == NO_NODE
            )
            if len(free) >= count:
                slots = self._first_free + free[:count]
                self._first_free = slots.max(initial=self._first_free - 1) + 1
                return slots
            window_size *= 2

    def _reserve(self, size: int) -> None:
        if size > len(self.check):
            padding = max(size, 2 * len(self.check)) - len(self.check)
            self.base, self.check = np.pad(self.base, (0, padding)), np.pad(
                self.check, (0, padding), constant_values=NO_NODE
            )


def _iter_by_depth(bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each depth, yield the ids of the sequences that reach it and the flat positions of their symbols."""
    sequence_ids = np.arange(len(bounds) - 1)
    positions = bounds[:-1]
    while (active := positions < bounds[sequence_ids + 1]).any():
        sequence_ids = sequence_ids[active]
        positions = positions[active]
        yield sequence_ids, positions
        positions = positions + 1
