"""An FM-index over a sequence of symbols, searched for many phrases at once.

The sequence is cut into runs; phrases never cross from one run into the next.
Symbols are whole numbers from 1 on. All steps work on numpy arrays: counting a
phrase takes one backward step per symbol, each a pair of ranks in a wavelet
matrix, and places of occurrences are found by walking back to sampled ones.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def suffix_order(symbols: np.ndarray, run_ends: np.ndarray) -> np.ndarray:
    """Positions in the order of their suffixes, by doubling the compared length.

    Each run's end sorts as a symbol of its own, so no comparison passes it.
    """
    rank = symbols.astype(np.int64) + len(run_ends)
    rank[run_ends] = np.arange(len(run_ends))
    order, length = np.argsort(rank, kind="stable"), 1
    while True:
        ordered = rank[order]
        new = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        rank = np.empty_like(rank)
        rank[order] = new
        if len(new) == 0 or new[-1] == len(new) - 1:
            return order
        ahead = np.zeros_like(rank)
        ahead[:-length] = rank[length:] + 1
        rank = rank * (len(rank) + 1) + ahead
        order, length = np.argsort(rank, kind="stable"), 2 * length


class WaveletMatrix:
    """Counts of a symbol before a place, for many symbols and places at once."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.levels = []
        for bit in reversed(range(max(1, int(largest).bit_length()))):
            ones = (symbols >> bit) & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]).astype(np.int32), int((ones == 0).sum())))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        start = np.zeros_like(place)
        for bit, ones, zeros in self.levels:
            set_bit = ((symbol >> bit) & 1).astype(bool)
            start = np.where(set_bit, zeros + ones[start], start - ones[start])
            place = np.where(set_bit, zeros + ones[place], place - ones[place])
        return place - start


class FmIndex:
    """Finds where phrases occur in ``runs`` of symbols."""

    def __init__(self, symbols: np.ndarray, run_lengths: np.ndarray):
        ends = np.cumsum(run_lengths + 1) - 1
        text = np.zeros(len(symbols) + len(run_lengths), np.int64)
        inside = np.ones(len(text), bool)
        inside[ends] = False
        text[inside] = symbols
        self.largest = int(text.max(initial=0))
        order = suffix_order(text, ends)
        self.last = text[order - 1]
        self.tree = WaveletMatrix(self.last, self.largest)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=self.largest + 1))])
        sampled = (order % SAMPLE_EVERY == 0) | (self.last == 0)
        self.sampled = np.where(sampled, order, -1)
        self.to_symbol = np.cumsum(inside) - 1

    def count(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each phrase; phrases are rows, padded at the end."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last))
        for k in reversed(range(phrases.shape[1])):
            on = np.flatnonzero((k < lengths) & (low < high))
            symbol = phrases[on, k]
            known = symbol <= self.largest
            high[on[~known]] = low[on[~known]]
            on, symbol = on[known], symbol[known]
            low[on] = self.before[symbol] + self.tree.rank(symbol, low[on])
            high[on] = self.before[symbol] + self.tree.rank(symbol, high[on])
        return low, high

    def locate(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence, as the phrase's row and the position of its first symbol."""
        low, high = self.count(phrases, lengths)
        found = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(phrases)), found)
        row = np.repeat(low - np.cumsum(found) + found, found) + np.arange(found.sum())
        place, steps, walking = np.full(len(row), -1), np.zeros(len(row), np.int64), np.arange(len(row))
        while len(walking):
            place[walking] = self.sampled[row[walking]]
            walking = walking[place[walking] < 0]
            symbol = self.last[row[walking]]
            row[walking] = self.before[symbol] + self.tree.rank(symbol, row[walking])
            steps[walking] += 1
        return phrase, self.to_symbol[place + steps]
