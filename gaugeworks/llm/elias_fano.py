"""Sorted integers in little memory, with vectorised search (Elias-Fano coding).

The low bits of every value are packed side by side. The high bits are a string of
a one for each value and a zero after each bucket of equal high bits, with the zeros
before each 64-bit word as pointers into it. All parts are plain arrays, so that
they can be memory-mapped.
"""

from __future__ import annotations

import numpy as np


def encode(values: np.ndarray, universe: int) -> dict[str, np.ndarray]:
    """Parts of a sequence of rising 64-bit values below ``universe``."""
    n = max(len(values), 1)
    low = min(56, max(0, (universe // n).bit_length() - 1))
    high = (values >> np.uint64(low)).astype(np.int64) if low < 64 else np.zeros(len(values), np.int64)
    size = len(values) + int(universe >> low) + 1
    ones = np.zeros(size + (-size) % 64, np.uint8)
    ones[high + np.arange(len(values))] = 1
    words = np.packbits(ones, bitorder="little").view(np.uint64)
    zeros = np.concatenate([[0], np.cumsum(64 - np.bitwise_count(words).astype(np.int64))])
    packed = np.zeros(len(values) * low // 8 + 16, np.uint8)
    if low:
        rest = values & np.uint64((1 << low) - 1)
        for first in range(0, len(values), 1 << 16):      # whole bytes: 65,536 * low bits
            part = rest[first:first + (1 << 16)]
            bits = ((part[:, None] >> np.arange(low, dtype=np.uint64)) & np.uint64(1)).astype(np.uint8)
            some = np.packbits(bits.ravel(), bitorder="little")
            packed[first * low // 8:first * low // 8 + len(some)] = some
    return {"size": np.array([len(values), low]), "high": words, "zeros": zeros, "low": packed}


class Sequence:
    """Search in the parts that :func:`encode` made."""

    def __init__(self, parts: dict[str, np.ndarray]):
        self.size, self._bits = map(int, parts["size"])
        self._high, self._zeros = parts["high"], parts["zeros"]
        low = parts["low"]
        self._low = np.ndarray((len(low) - 7,), "<u8", low, strides=(1,))   # at every byte
        self._mask = np.uint64((1 << self._bits) - 1)

    def _low_bits(self, at: np.ndarray) -> np.ndarray:
        bit = at * self._bits
        # Up to 57 low bits fit behind any bit offset of a byte.
        return (self._low[bit >> 3] >> (bit & 7).astype(np.uint64)) & self._mask

    def _zero(self, k: np.ndarray) -> np.ndarray:
        """Place of the ``k``-th zero in the high part."""
        word = np.searchsorted(self._zeros, k, "right") - 1
        left, bits = k - self._zeros[word], ~self._high[word]
        at = np.zeros(len(k), np.int64)
        for step in (32, 16, 8, 4, 2, 1):
            n = np.bitwise_count(bits & np.uint64((1 << step) - 1)).astype(np.int64)
            beyond = left >= n
            left, at = left - np.where(beyond, n, 0), at + np.where(beyond, step, 0)
            bits = np.where(beyond, bits >> np.uint64(step), bits)
        return word * 64 + at

    def find(self, values: np.ndarray) -> np.ndarray:
        """Rank of the first element not below each value within its bucket, or -1
        if that element is another one."""
        if not self.size or not len(values):
            return np.full(len(values), -1)
        high = (values >> np.uint64(self._bits)).astype(np.int64)
        low, end = np.where(high > 0, self._zero(np.maximum(high - 1, 0)) - high + 1, 0), self._zero(high) - high
        stop, wanted = end.copy(), values & self._mask
        while (open_ := low < end).any():
            middle = (low + end) >> 1
            below = open_ & (self._low_bits(np.minimum(middle, self.size - 1)) < wanted)
            low, end = np.where(below, middle + 1, low), np.where(open_ & ~below, middle, end)
        hit = (low < stop) & (self._low_bits(np.minimum(low, self.size - 1)) == wanted)
        return np.where(hit, low, -1)
