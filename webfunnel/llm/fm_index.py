"""FM-index over a sequence of symbols, built and searched with numpy.

Symbols are positive; 0 separates stretches of text and ends the sequence. The
Burrows-Wheeler transform lies in a wavelet tree whose levels keep running
counts of ones, so the rank of a symbol takes one step per bit of the alphabet.
Every eighth suffix position is sampled, and every first one of a stretch, so
that locating an occurrence never has to cross a separator. All searches of a
call advance together.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 8


def _order(first: np.ndarray, second: np.ndarray, limit: int) -> np.ndarray:
    """Positions sorted by the two keys, each below ``limit``."""
    bits, index_bits = int(limit).bit_length(), int(len(first)).bit_length()
    key = (first.astype(np.int64) << bits) | second
    if 2 * bits + index_bits <= 63:  # the position fits beside the keys: sorting values is faster
        return np.sort((key << index_bits) | np.arange(len(first))) & ((1 << index_bits) - 1)
    return np.argsort(key, kind="stable")


def suffix_ranks(symbols: np.ndarray) -> np.ndarray:
    """Rank of every suffix, by prefix doubling over those not yet told apart.
    Separators differ from one another, in the order of their positions."""
    n = len(symbols)
    keys = symbols.astype(np.int64)
    counts = np.bincount(keys)
    rank = (np.cumsum(counts) - counts)[keys]
    apart = np.flatnonzero(keys == 0)
    rank[apart] = np.arange(len(apart))
    active, step = np.flatnonzero((keys > 0) & (counts[keys] > 1)), 1
    while len(active):
        second = rank[np.minimum(active + step, n - 1)]
        order = _order(rank[active], second, n)
        at, second = active[order], second[order]
        old = rank[at]
        place = np.arange(len(at))
        group = np.concatenate([[True], old[1:] != old[:-1]])
        part = group | np.concatenate([[True], second[1:] != second[:-1]])
        rank[at] = old + np.maximum.accumulate(np.where(part, place, 0)) - np.maximum.accumulate(np.where(group, place, 0))
        active = at[~(part & np.append(part[1:], True))]
        step *= 2
    return rank


class FMIndex:
    def __init__(self, symbols: np.ndarray, alphabet: int):
        """``symbols`` must end with 0 and lie below ``alphabet``."""
        n = len(symbols)
        rank = suffix_ranks(symbols)
        suffix = np.empty(n, np.int64)
        suffix[rank] = np.arange(n)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=alphabet))])
        self.levels: list[tuple[int, np.ndarray, int]] = []
        row = symbols[suffix - 1]  # the symbol before each suffix, in suffix order
        sampled = (suffix % SAMPLE == 0) | (row == 0)
        self.marks = np.concatenate([[0], np.cumsum(sampled, dtype=np.int32)])
        self.samples = suffix[sampled]
        for bit in reversed(range(max(1, int(alphabet - 1).bit_length()))):
            ones = (row >> bit & 1).astype(bool)
            counts = np.concatenate([[0], np.cumsum(ones, dtype=np.int32)])
            self.levels.append((bit, counts, n - int(counts[-1])))
            row = np.concatenate([row[~ones], row[ones]])
        self.start = self._down(np.arange(alphabet), np.zeros(alphabet, np.int64))

    def _down(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        for bit, ones, zeros in self.levels:
            count = ones[place]
            place = np.where(symbol >> bit & 1, zeros + count, place - count)
        return place

    def _step(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Suffixes below the one at ``place`` once ``symbol`` is put before it."""
        return self.before[symbol] + self._down(symbol, place) - self.start[symbol]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that begin with each row of ``phrases``, found
        from its last symbol to its first."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.before[-1])
        for symbol in phrases.T[::-1]:
            low, high = self._step(symbol, low), self._step(symbol, high)
        return low, np.maximum(low, high)

    def locate(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of all suffixes in the ranges, the range's number and the position."""
        size = high - low
        owner = np.repeat(np.arange(len(low)), size)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size) + low[owner]
        position, waiting, walked = np.empty(len(owner), np.int64), np.arange(len(owner)), 0
        while len(waiting):
            known = self.marks[place + 1] > self.marks[place]
            position[waiting[known]] = self.samples[self.marks[place[known]]] + walked
            waiting, place = waiting[~known], place[~known]
            symbol, inner = np.zeros(len(place), np.int64), place
            for bit, ones, zeros in self.levels:
                count = ones[inner]
                one = ones[inner + 1] > count
                symbol |= one.astype(np.int64) << bit
                inner = np.where(one, zeros + count, inner - count)
            place = self.before[symbol] + inner - self.start[symbol]
            walked += 1
        return owner, position
