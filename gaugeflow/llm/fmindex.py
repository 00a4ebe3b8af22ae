"""An FM-index over short sequences of symbols, searched for many patterns at once."""

from __future__ import annotations

import numpy as np


class BitVector:
    """Bits packed in 64-bit words, with the number of set bits before each word."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(len(bits) // 64 * 64 + 64, np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.words[:-1]), dtype=np.int64)).astype(np.uint32)

    def rank(self, i: np.ndarray) -> np.ndarray:
        """Set bits among the first ``i``."""
        word, bit = i >> 6, (i & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))


class WaveletTree:
    """Counts how often a symbol occurs before a place, one bit vector per bit of the symbols."""

    def __init__(self, symbols: np.ndarray, size: int):
        self.levels = []
        for level in reversed(range(max(1, int(size - 1).bit_length()))):
            bit = (symbols >> level & 1).astype(bool)
            self.levels.append((level, BitVector(bit), int(len(bit) - bit.sum())))
            symbols = np.concatenate([symbols[~bit], symbols[bit]])
        self.origin = self.descend(np.arange(size), np.zeros(size, np.int64))

    def descend(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        for level, bits, zeros in self.levels:
            ones = bits.rank(place).astype(np.int64)
            place = np.where(symbol >> level & 1, zeros + ones, place - ones)
        return place

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        return self.descend(symbol, place) - self.origin[symbol]


class FMIndex:
    """Index of sequences for patterns of up to ``depth`` symbols.

    ``symbols`` holds all sequences, each followed by 0; other symbols are
    below ``size``.  Suffixes are sorted by their first ``depth`` + 1 symbols
    only, which is as far as a search looks.
    """

    def __init__(self, symbols: np.ndarray, size: int, depth: int):
        n, rank = len(symbols), symbols.astype(np.int64)
        known = max(1, min(62 // int(size).bit_length(), depth))  # as many symbols as fit into one number
        self.depth = depth

        def ahead(x: np.ndarray, by: int) -> np.ndarray:
            return np.concatenate([x[by:], np.zeros(min(by, n), x.dtype)])

        for by in range(1, known):
            rank = rank * size + ahead(symbols, by)
        while True:
            order = np.argsort(rank)
            rank_of = np.empty(n, np.int64)
            rank_of[order] = np.append(0, np.cumsum(np.diff(rank[order]) != 0)) if n else 0
            if known == depth + 1:
                break
            if known <= depth < 2 * known:  # equal up to ``depth``
                same = rank_of * (n + 1) + ahead(rank_of, depth - known)
            by = min(known, depth + 1 - known)
            rank, known = rank_of * (n + 1) + ahead(rank_of, by), known + by
        self.order, self.symbols, self.cuts = order, symbols, {}
        new = np.append(True, np.diff(same[order]) != 0)  # suffixes that differ within ``depth`` symbols from the one before
        self.group = np.cumsum(new) - 1
        self.first = np.append(np.flatnonzero(new), n)
        self.smaller = np.append(0, np.cumsum(np.bincount(symbols, minlength=size)))
        self.tree = WaveletTree(symbols[order - 1].astype(np.int64), size)

    def alike(self, place: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that share their first ``depth`` symbols with the one at each ``place`` of the order."""
        low, high = np.zeros(len(place), np.int64), np.full(len(place), len(self.order), np.int64)
        for k in np.unique(depth[depth > 0]):
            if k not in self.cuts:
                padded = np.append(self.symbols, np.zeros(k, self.symbols.dtype))
                new = np.zeros(len(self.order), bool)
                new[0] = True
                for i in range(k):
                    new[1:] |= np.diff(padded[self.order + i]) != 0
                self.cuts[k] = np.append(np.flatnonzero(new), len(self.order))
            some = np.flatnonzero(depth == k)
            at = np.searchsorted(self.cuts[k], place[some], "right")
            low[some], high[some] = self.cuts[k][at - 1], self.cuts[k][at]
        return low, high

    def extended(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.smaller[symbol] + self.tree.rank(symbol, low), self.smaller[symbol] + self.tree.rank(symbol, high)

    def search(self, symbols: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """For every place in the patterns' ``symbols``, the group of suffixes equal to the ``depth`` symbols from there, or -1.

        Matches are extended to the left one symbol at a time.  Where the index
        lacks the longer match, it is cut back on the right until it occurs, so
        parts of foreign texts are found too.  All patterns advance together.
        """
        found = np.full(len(symbols), -1, np.int64)
        order = np.argsort(-size, kind="stable")
        start, size = start[order], size[order]
        low, high, depth = np.zeros(len(size), np.int64), np.full(len(size), len(self.order), np.int64), np.zeros(len(size), np.int64)
        for step in range(int(size.max(initial=0))):
            n = np.searchsorted(-size, -step, "left")  # patterns longer than ``step``
            low, high, depth = low[:n], high[:n], depth[:n]
            at = start[:n] + size[:n] - 1 - step
            symbol = symbols[at]
            before = low
            low, high = self.extended(symbol, low, high)
            lost = np.flatnonzero((low >= high) & (depth > 0))
            while len(lost):
                depth[lost] = np.minimum(depth[lost], self.depth) - 1
                low[lost], high[lost] = self.extended(symbol[lost], *self.alike(before[lost], depth[lost]))
                lost = lost[(low[lost] >= high[lost]) & (depth[lost] > 0)]
            lost = low >= high  # the index lacks the symbol itself
            depth = np.where(lost, 0, depth + 1)
            full = depth >= self.depth
            group = self.group[low[full]]
            found[at[full]] = group
            low[full], high[full] = self.first[group], self.first[group + 1]
            low[lost], high[lost] = 0, len(self.order)
        return found
