"""A compressed full-text index over numbers: backward search on a wavelet matrix.

The text's last column (each suffix's preceding symbol, in suffix order) is
stored as one bit vector for each bit of a symbol, with a running count for
each 64 bits. That answers how often a symbol occurs before a place, and with
it a pattern's matches are found from its last symbol to its first. All
patterns take each step together, as numpy arrays.
"""

from __future__ import annotations

import numpy as np

_64 = np.uint64(63)


class BitVector:
    """Bits packed by 64 with the number of ones before each word."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        ones = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(ones) - ones
        self.zeros = len(bits) - int(ones.sum())

    def rank(self, place: np.ndarray) -> np.ndarray:
        """Ones before each place."""
        word = place >> 6
        low = (np.uint64(1) << (place.astype(np.uint64) & _64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & low)


class FmIndex:
    """An index of ``text`` (numbers from 0) for patterns of up to ``depth`` (a power of two) symbols."""

    def __init__(self, text: np.ndarray, depth: int):
        order = text.astype(np.int64)
        step = 1
        while step < depth:
            # Rank suffixes by twice as many symbols as before.
            after = np.concatenate([order[step:] + 1, np.zeros(min(step, len(order)), np.int64)])
            _, order = np.unique(order * (int(order.max(initial=0)) + 2) + after, return_inverse=True)
            step *= 2
        self.suffixes = np.argsort(order, kind="stable")
        symbols = np.asarray(text, np.int64)[self.suffixes - 1]
        counts = np.bincount(text, minlength=int(text.max(initial=0)) + 1)
        self.begins = np.concatenate([[0], np.cumsum(counts)])
        self.levels = []
        for bit in reversed(range(max(1, int(text.max(initial=0)).bit_length()))):
            ones = (symbols >> bit) & 1
            self.levels.append((bit, BitVector(ones.astype(np.uint8))))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def _occurrences(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often ``symbol`` occurs in the last column before ``low`` and before ``high``."""
        start = np.zeros(len(symbol), np.int64)
        for bit, vector in self.levels:
            one = (symbol >> bit) & 1 == 1
            ranks = [vector.rank(p) for p in (start, low, high)]
            start, low, high = (np.where(one, vector.zeros + r, p - r)
                                for p, r in zip((start, low, high), ranks, strict=True))
        return low - start, high - start

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The interval of suffixes that begin with each row of ``patterns``."""
        last = patterns[:, -1]
        low, high = self.begins[last], self.begins[last + 1]
        for column in reversed(range(patterns.shape[1] - 1)):
            symbol = patterns[:, column]
            before, upto = self._occurrences(symbol, low, high)
            low, high = self.begins[symbol] + before, self.begins[symbol] + upto
        return low, high
