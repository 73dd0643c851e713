"""A wavelet matrix over small symbols, for counting symbols in any stretch of a sequence.

The sequence is stored bit by bit, highest bit first; after each level the
symbols with a 0 there move before those with a 1.  How often a symbol occurs
before a position then takes one bit count per level, and a bit count is a
lookup per 64 positions plus the bits of one machine word.  All queries take
arrays and answer them together.
"""

from __future__ import annotations

import numpy as np


class _Bits:
    """Bits packed in words, with the number of ones before each word."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, "<u8")
        self.words.view(np.uint8)[: len(packed)] = packed
        ones = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(ones) - ones
        self.zeros = len(bits) - int(ones.sum())

    def ones_before(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletMatrix:
    """Rank queries over an array of symbols below ``2 ** levels``."""

    def __init__(self, symbols: np.ndarray, levels: int) -> None:
        self.levels: list[_Bits] = []
        for level in reversed(range(levels)):
            ones = (symbols >> level & 1).astype(bool)
            self.levels.append(_Bits(ones))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))

    def rank(self, symbol: int, at: np.ndarray) -> np.ndarray:
        """How often ``symbol`` stands before each position of ``at``."""
        start, stop = np.zeros_like(at), at
        for level, bits in zip(reversed(range(len(self.levels))), self.levels):
            first, last = bits.ones_before(start), bits.ones_before(stop)
            one = symbol >> level & 1
            start, stop = (bits.zeros + first, bits.zeros + last) if one else (start - first, stop - last)
        return stop - start

    def ranks(self, symbols: tuple[int, ...], at: np.ndarray) -> np.ndarray:
        """How many of ``symbols`` stand before each position of ``at``."""
        return sum((self.rank(s, at) for s in symbols), np.zeros_like(at))

    def select(self, symbols: tuple[int, ...], k: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The position in ``[low, high)`` of the ``k``-th (from 0) of ``symbols`` counted from the
        start of the sequence, or ``high`` if it stands later; by bisection on ranks."""
        low, high = low.copy(), high.copy()
        while (open_ := low < high).any():
            middle = (low + high) >> 1
            right = open_ & (self.ranks(symbols, np.minimum(middle + 1, high)) <= k)
            low, high = np.where(right, middle + 1, low), np.where(open_ & ~right, middle, high)
        return low
