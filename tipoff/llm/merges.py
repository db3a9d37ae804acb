"""Byte-pair merges on many equally long words at once, and a memory of encoded words."""

from __future__ import annotations

import heapq
from collections.abc import Callable

import numpy as np

#: Longer words are merged one by one.
TOGETHER = 48
_NEVER = np.iinfo(np.int64).max


class Merges:
    """Pairs of symbols, each with the symbol it becomes and its rank (lower merges first)."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray, merged: np.ndarray) -> None:
        keys = (left.astype(np.int64) << 32) | right.astype(np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.rank, self.merged = keys[order], rank[order].astype(np.int64), merged[order].astype(np.int64)

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = (left << 32) | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = (self.keys[at] == keys) & (left >= 0) & (right >= 0)
        return np.where(known, self.rank[at], _NEVER), self.merged[at]

    def run(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merged symbols of every row of ``symbols``, one after the other, and each row's count.

        All rows take their next merge together: the lowest rank, leftmost on ties.
        """
        if symbols.shape[1] > TOGETHER:
            rows = [self._one(row.tolist()) for row in symbols]
            return np.array([s for row in rows for s in row], np.int64), np.array([len(row) for row in rows])
        done = np.full(symbols.shape, -1, np.int64)
        rows, now = np.arange(len(symbols)), symbols.astype(np.int64)
        rank, merged = self._look_up(now[:, :-1], now[:, 1:])
        while len(rows) and now.shape[1] > 1:
            at = rank.argmin(1)
            on = rank[np.arange(len(rows)), at] < _NEVER
            done[rows[~on], : now.shape[1]] = now[~on]
            rows, now, rank, merged, at = rows[on], now[on], rank[on], merged[on], at[on]
            each, columns = np.arange(len(rows)), np.arange(now.shape[1] - 1)
            now[each, at] = merged[each, at]
            now = np.take_along_axis(now, columns + (columns > at[:, None]), 1)
            # Only the pairs on either side of the new symbol change.
            stay = columns[:-1] + (columns[:-1] >= at[:, None])
            rank, merged = np.take_along_axis(rank, stay, 1), np.take_along_axis(merged, stay, 1)
            for side in (at - 1, at):
                some = np.flatnonzero((side >= 0) & (side < now.shape[1] - 1))
                side = side[some]
                rank[some, side], merged[some, side] = self._look_up(now[some, side], now[some, side + 1])
        done[rows, : now.shape[1]] = now
        return done[done >= 0], (done >= 0).sum(1)

    def _one(self, symbols: list[int]) -> list[int]:
        """The same for one long word, with a heap of possible merges."""
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        heap: list[tuple[int, int, int, int, int]] = []

        def offer(lefts: list[int]) -> None:
            lefts = [i for i in lefts if i >= 0 and after[i] < len(symbols)]
            if lefts:
                a, b = (np.array([symbols[j] for j in side], np.int64) for side in (lefts, [after[i] for i in lefts]))
                for i, x, y, rank, merged in zip(lefts, a.tolist(), b.tolist(), *(c.tolist() for c in self._look_up(a, b))):
                    if rank < _NEVER:
                        heapq.heappush(heap, (rank, i, x, y, merged))

        offer(list(range(len(symbols) - 1)))
        while heap:
            _, i, x, y, merged = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != x or j >= len(symbols) or symbols[j] != y:
                continue
            symbols[i], symbols[j], after[i] = merged, -1, after[j]
            if after[j] < len(symbols):
                before[after[j]] = i
            offer([before[i], i])
        return [s for s in symbols if s >= 0]


class Remembered:
    """Ids of words met before, by a 64-bit hash of the word; starts anew beyond ``limit`` words."""

    def __init__(self, limit: int = 1_000_000) -> None:
        self.limit = limit
        self._forget()

    def _forget(self) -> None:
        self.keys, self.starts, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0

    def ids_of(self, hashes: np.ndarray, learn: Callable) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and where each word's begin (the end last).

        ``learn(words)`` is asked once for the numbers of words not yet known;
        it gives their ids and, for each, how many.
        """
        if len(self.keys) > self.limit:
            self._forget()
        keys, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != keys[inside]
        if new.any():
            ids, sizes = learn(first[new])
            end = self.used + len(ids)
            if end > len(self.ids):
                self.ids = np.append(self.ids[: self.used], np.zeros(2 * end - self.used, np.uint32))
            self.ids[self.used : end] = ids
            starts = self.used + np.cumsum(sizes) - sizes
            self.keys, self.starts, self.sizes = (np.insert(old, at[new], more) for old, more in (
                (self.keys, keys[new]), (self.starts, starts), (self.sizes, sizes)))
            self.used = end
            at = np.searchsorted(self.keys, keys)
        starts, sizes = self.starts[at][which], self.sizes[at][which]
        begins = np.append(0, np.cumsum(sizes))
        return self.ids[np.arange(begins[-1]) + np.repeat(starts - begins[:-1], sizes)], begins


def in_order(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]], count: int) -> tuple[np.ndarray, np.ndarray]:
    """Joins parts of (word numbers, their ids one after the other, ids per word) in the order of the words."""
    sizes = np.zeros(count, np.int64)
    for words, _, each in parts:
        sizes[words] = each
    starts = np.cumsum(sizes) - sizes
    ids = np.zeros(sizes.sum(), np.uint32)
    for words, own, each in parts:
        ids[np.arange(len(own)) + np.repeat(starts[words] - (np.cumsum(each) - each), each)] = own
    return ids, sizes
