"""A full-text index over stored sequences of numbers, through which other sequences are streamed backwards."""

from __future__ import annotations

import numpy as np
import pandas as pd


class WaveletMatrix:
    """Counts how often a symbol occurs before a position, from one bit vector per bit of the symbols."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.bits = bits
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit) & 1
            padded = np.zeros((len(ones) // 64 + 1) * 64, dtype=np.uint8)
            padded[: len(ones)] = ones
            words = np.packbits(padded, bitorder="little").view("<u8")
            before = np.append(0, np.cumsum(np.bitwise_count(words), dtype=np.int64))[:-1]
            self.levels.append((words, before, len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where ``at`` arrives for each symbol; the difference of two arrivals is the count between them."""
        for level, (words, before, zeros) in enumerate(self.levels):
            block = at >> 6
            mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[block] + np.bitwise_count(words[block] & mask)
            at = np.where((symbols >> (self.bits - 1 - level)) & 1, zeros + ones, at - ones)
        return at


class PassageIndex:
    """FM-index of stored sequences that gives the matching statistics of others.

    The sequences lie end to end in ``symbols`` (numbers from 1 to ``highest``) with
    lengths ``lengths``; ``owners`` holds one number per sequence.  Neither the text
    nor the suffix order is kept: what stays is the Burrows-Wheeler transform as bit
    vectors, how much neighbouring suffixes share, and the least owner of every run of
    ``size`` symbols.
    """

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray, owners: np.ndarray, size: int, highest: int):
        self.size = size
        # Each sequence is followed by the symbol 0, which no streamed sequence contains.
        ends = np.cumsum(lengths + 1) - 1
        text = np.zeros(int(ends[-1]) + 1, dtype=np.int32)
        inside = np.ones(len(text), dtype=bool)
        inside[ends] = False
        text[inside] = symbols
        order, shared = _sorted_suffixes(text, size)

        self.rows = len(text)
        self.matrix = WaveletMatrix(text[order - 1], highest.bit_length())
        counts = np.bincount(text, minlength=highest + 1)
        self.known = counts > 0
        every = np.arange(highest + 1)
        self.shift = np.cumsum(counts) - counts - self.matrix.descend(every, np.zeros(len(every), dtype=np.int64))

        # Row i shares its first shared[i] symbols with row i - 1.
        self.shared = shared
        self.above, self.below = _nearest_smaller(shared, -1), _nearest_smaller(shared, 1)
        fresh = shared[:-1] < size
        self.passage = (np.cumsum(fresh) - 1).astype(np.int32)
        starts = np.flatnonzero(fresh)
        self.bounds = np.append(starts, self.rows)
        self.least_owner = np.minimum.reduceat(np.repeat(owners, lengths + 1)[order], starts)

    def _extended(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows that start with ``symbol`` and go on like rows ``low`` to ``high``."""
        return self.shift[symbol] + self.matrix.descend(symbol, low), self.shift[symbol] + self.matrix.descend(symbol, high)

    def matches(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Matching statistics of the sequences laid end to end in ``symbols``.

        For every position: how many symbols from there on stand somewhere in the
        index (``size`` at most), and the least owner of a match of full size (else the
        largest number).  All sequences are read together from their ends.  A match
        that cannot be extended loses symbols at its far end until it can.
        """
        length = np.zeros(len(symbols), dtype=np.int64)
        owner = np.full(len(symbols), np.iinfo(np.int64).max)
        order = np.argsort(-lengths, kind="stable")
        lengths, ends = lengths[order], np.cumsum(lengths)[order]
        low, high, depth = np.zeros(len(order), dtype=np.int64), np.full(len(order), self.rows), np.zeros(len(order), dtype=np.int64)
        for step in range(1, int(lengths[0]) + 1):
            n = int(np.searchsorted(-lengths, -step, side="right"))
            low, high, depth = low[:n], high[:n], depth[:n]
            at = ends[:n] - step
            symbol = symbols[at]
            unknown = ~self.known[symbol]
            low[unknown], high[unknown], depth[unknown] = 0, self.rows, -1
            todo = np.flatnonzero(~unknown)
            while len(todo):
                a, b = self._extended(symbol[todo], low[todo], high[todo])
                found = a < b
                low[todo[found]], high[todo[found]] = a[found], b[found]
                todo = todo[~found]
                a, b = low[todo], high[todo]
                keep = np.maximum(self.shared[a], self.shared[b])
                low[todo] = np.where(self.shared[a] == keep, self.above[a], a)
                high[todo] = np.where(self.shared[b] == keep, self.below[b], b)
                depth[todo] = keep
            depth += 1
            full = np.flatnonzero(depth >= self.size)
            passage = self.passage[low[full]]
            owner[at[full]] = self.least_owner[passage]
            low[full], high[full], depth[full] = self.bounds[passage], self.bounds[passage + 1], self.size
            length[at] = depth
        return length, owner


def _sorted_suffixes(text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in order of what follows them (more than ``size`` symbols), and how many symbols neighbours share.

    The second has an entry more than the first, -1 at both ends and ``size`` at most.
    """
    ranks, reach = [text], 1
    while reach <= size:
        rank = ranks[-1]
        key = rank.astype(np.int64) * (int(rank.max()) + 1) + _ahead(rank, reach)
        order = np.argsort(key)
        ordered = key[order]
        rank = np.empty_like(text)
        rank[order] = np.cumsum(np.append(0, ordered[1:] != ordered[:-1]))
        ranks.append(rank)
        reach *= 2
    same = np.zeros(len(text) - 1, dtype=np.int32)
    last = len(text) - 1
    for rank in reversed(ranks):
        equal = rank[np.minimum(order[:-1] + same, last)] == rank[np.minimum(order[1:] + same, last)]
        same[equal] += reach
        reach //= 2
    return order, np.concatenate([[-1], np.minimum(same, size), [-1]]).astype(np.int32)


def _nearest_smaller(values: np.ndarray, step: int) -> np.ndarray:
    """For every inner position the nearest one with a smaller value, before it (``step`` -1) or after it (1)."""
    at = np.clip(np.arange(len(values)) + step, 0, len(values) - 1).astype(np.int32)
    todo = np.arange(1, len(values) - 1)
    while len(todo):
        todo = todo[values[at[todo]] >= values[todo]]
        at[todo] = at[at[todo]]
    return at


def _ahead(values: np.ndarray, by: int) -> np.ndarray:
    """Values ``by`` positions further on, 0 past the end."""
    out = np.zeros_like(values)
    out[: max(len(values) - by, 0)] = values[by:]
    return out
