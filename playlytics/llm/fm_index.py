"""A full-text index of a sequence of word numbers: wavelet-tree ranks and sampled positions."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length.

    The last symbol must be smaller than all others and occur once.
    """
    _, rank = np.unique(symbols, return_inverse=True)
    n, width = len(symbols), 1
    while True:
        ahead = np.zeros(n, np.int64)
        ahead[:-width] = rank[width:] + 1
        key = rank.astype(np.int64) * (n + 1) + ahead
        order = np.argsort(key, kind="stable")
        fresh = np.ones(n, bool)
        fresh[1:] = key[order[1:]] != key[order[:-1]]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(fresh) - 1
        if fresh.all() or 2 * width >= n:
            return order
        width *= 2


class FmIndex:
    """Counts and locates phrases in ``symbols`` (whole numbers from 1) by backward search.

    All phrases of a search advance together, one symbol a step, so the work is a few array
    operations per symbol and bit. ``every`` is the distance between stored text positions.
    """

    def __init__(self, symbols: np.ndarray, every: int = 8):
        text = np.append(np.asarray(symbols, np.int64), 0)
        order = suffix_order(text)
        last = text[order - 1]  # the symbol before each suffix
        self.size = len(text)
        self.bits = max(1, int(text.max()).bit_length())
        counts = np.bincount(text, minlength=(1 << self.bits) + 1)
        self.first = np.concatenate([[0], np.cumsum(counts)])  # where suffixes of a symbol begin
        self.ones, self.zeros, self.plain = [], [], last
        level = last
        for bit in range(self.bits - 1, -1, -1):
            set_ = (level >> bit) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(set_)]))
            self.zeros.append(len(level) - int(set_.sum()))
            level = np.concatenate([level[set_ == 0], level[set_ == 1]])
        sampled = (order % every == 0)
        self.sampled, self.stored = sampled, order[sampled]
        self.before = np.concatenate([[0], np.cumsum(sampled)])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each place of the transformed text."""
        start, end = np.zeros_like(at), at
        for level, bit in enumerate(range(self.bits - 1, -1, -1)):
            ones, zeros = self.ones[level], self.zeros[level]
            up = ((symbol >> bit) & 1).astype(bool)
            start = np.where(up, zeros + ones[start], start - ones[start])
            end = np.where(up, zeros + ones[end], end - ones[end])
        return end - start

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges [low, high) of the suffixes that begin with each row of ``phrases``."""
        low = np.zeros(len(phrases), np.int64)
        # A symbol beyond the text's largest has no place in the tables and occurs nowhere.
        alive = np.flatnonzero((phrases < 1 << self.bits).all(axis=1))
        high = np.zeros(len(phrases), np.int64)
        high[alive] = self.size
        for column in range(phrases.shape[1] - 1, -1, -1):
            symbol = phrases[alive, column]
            start = self.first[symbol]
            low[alive] = start + self.rank(symbol, low[alive])
            high[alive] = start + self.rank(symbol, high[alive])
            alive = alive[high[alive] > low[alive]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix ``rows``: step back until a stored position is met."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        open_ = np.flatnonzero(~self.sampled[rows])
        while len(open_):
            symbol = self.plain[rows[open_]]
            rows[open_] = self.first[symbol] + self.rank(symbol, rows[open_])
            steps[open_] += 1
            open_ = open_[~self.sampled[rows[open_]]]
        return self.stored[self.before[rows]] + steps
