"""K2-treap: a compressed quadtree over a grid of terms and documents in which every cell knows its greatest impact.

The grid's rows are a shard's terms, its columns the shard's documents. Each level splits a cell into four; only cells
that hold an occurrence exist, and four bits a cell tell which of its parts do. The cells are numbered from the root,
level by level, so a part's number is the count of set bits before its own.
"""

from __future__ import annotations

import numpy as np

#: Impacts above the last level are kept in one byte, rounded up.
STEP = 4096


def _spread(x: np.ndarray) -> np.ndarray:
    """Moves bit i of 32-bit numbers to bit 2i."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | (x << np.uint64(shift))) & np.uint64(mask)
    return x


def build(rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """The tree over distinct cells: number of levels, bits (packed), maxima above the last level, and the cells' order."""
    depth = max(int(max(rows.max(), columns.max())).bit_length(), 1)
    codes = (_spread(rows) << np.uint64(1)) | _spread(columns)
    order = np.argsort(codes)
    codes, highest = codes[order], -(-impacts[order] // STEP)
    parts, maxima = [], []
    for _ in range(depth):
        above = codes >> np.uint64(2)
        first = np.flatnonzero(np.concatenate([[True], above[1:] != above[:-1]]))
        parent = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(codes))))
        bits = np.zeros(4 * len(first), np.uint8)
        bits[4 * parent + (codes & np.uint64(3)).astype(np.int64)] = 1
        codes, highest = above[first], np.maximum.reduceat(highest, first)
        parts.append(bits)
        maxima.append(highest.astype(np.uint8))
    return depth, np.packbits(np.concatenate(parts[::-1]), bitorder="little"), np.concatenate(maxima[::-1]), order


class Treap:
    """Reads a tree built by :func:`build`; ``impacts`` are those of the last level in the tree's order."""

    def __init__(self, depth: int, bits: bytes, maxima: bytes, impacts: np.ndarray):
        self.depth, self._impacts = depth, impacts
        self._maxima = np.frombuffer(maxima, np.uint8)
        self._words = np.frombuffer(bits + bytes(-len(bits) % 8), np.uint64)
        self._before = np.zeros(len(self._words) + 1, np.int64)
        np.cumsum(np.bitwise_count(self._words), out=self._before[1:])

    def _parts(self, cells: np.ndarray, quarters: np.ndarray) -> np.ndarray:
        """Number of the given quarter of each cell; -1 if it is empty or the cell is."""
        places = 4 * np.maximum(cells, 0) + quarters
        words, bit = self._words[places >> 6], (places & 63).astype(np.uint64)
        there = (cells >= 0) & ((words >> bit) & np.uint64(1)).astype(bool)
        before = np.bitwise_count(words & ((np.uint64(1) << bit) - np.uint64(1)))
        return np.where(there, self._before[places >> 6] + before + 1, -1)

    def _impact(self, cells: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Greatest impact within each cell, exact for those of the last level; 0 for empty cells."""
        exact = self._impacts[np.maximum(cells - len(self._maxima), 0)]
        rounded = self._maxima[np.clip(cells, 0, len(self._maxima) - 1)].astype(np.int64) * STEP
        return np.where(cells < 0, 0, np.where(last[:, None], exact, rounded))

    def best(self, rows: np.ndarray, weights: np.ndarray, wanted: int, least: int, together: int = 512):
        """Columns with the greatest sums of weight times impact over the rows, and the sums.

        All columns among the ``wanted`` greatest sums are returned, further ones with equal sums too, none below
        ``least`` (1 or more). The rows' paths go down together; the most promising ranges of columns come first, and
        ranges that can't reach the sums found so far are left out.
        """
        bounds, levels = np.array([np.iinfo(np.int64).max]), np.array([self.depth])
        columns, cells = np.zeros(1, np.int64), np.zeros((1, len(rows)), np.int64)
        found, sums = np.empty(0, np.int64), np.empty(0, np.int64)
        while len(bounds):
            if len(bounds) > together:
                order = np.argpartition(-bounds, together)
                now, later = order[:together], order[together:]
            else:
                now, later = np.arange(len(bounds)), np.empty(0, np.int64)
            level = np.repeat(levels[now] - 1, 2)
            column = np.repeat(2 * columns[now], 2)
            column[1::2] += 1
            quarters = 2 * ((rows[None, :] >> level[:, None]) & 1) + (column & 1)[:, None]
            parts = self._parts(np.repeat(cells[now], 2, axis=0), quarters)
            last = level == 0
            reach = self._impact(parts, last) @ weights
            done = last & (reach >= least)
            if done.any():
                found, sums = np.concatenate([found, column[done]]), np.concatenate([sums, reach[done]])
                if len(sums) >= wanted:
                    least = max(least, int(np.partition(sums, len(sums) - wanted)[len(sums) - wanted]))
                    found, sums = found[sums >= least], sums[sums >= least]
            on, wait = ~last & (reach >= least), later[bounds[later] >= least]
            bounds = np.concatenate([bounds[wait], reach[on]])
            levels = np.concatenate([levels[wait], level[on]])
            columns = np.concatenate([columns[wait], column[on]])
            cells = np.concatenate([cells[wait], parts[on]])
        return found, sums
