"""Words of text batches as 64-bit hashes, computed with numpy over whole batches.

A word is a maximal run of characters other than space and ``\\x09-\\x0D``, with
A-Z lower-cased. Hashes are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2_000_000
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 2 ** 64)


def _random_table(seed: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(seed)).integers(0, 2 ** 64, 256, np.uint64)


_bytes = np.arange(256, dtype=np.uint8)
_lower = np.where((_bytes >= 65) & (_bytes <= 90), _bytes + 32, _bytes)
_BYTE_VALUE = _random_table(20251)[_lower]
_IS_SPACE = (_bytes == 32) | ((_bytes >= 9) & (_bytes <= 13))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


@lru_cache(maxsize=2)
def _powers(size: int, base: int) -> np.ndarray:
    out = np.empty(size, np.uint64)
    out[0] = 1
    n = 1
    while n < size:
        step = np.uint64(pow(base, n, 2 ** 64))
        m = min(n, size - n)
        out[n:n + m] = out[:m] * step
        n += m
    return out


@dataclass
class Words:
    """The words of some texts: ``data`` is the joined text, one row per word elsewhere."""

    data: np.ndarray      # bytes of all texts, each followed by one line break
    start: np.ndarray     # first byte of each word
    end: np.ndarray       # byte after each word
    hash: np.ndarray      # 64-bit hash of each lower-cased word
    bounds: np.ndarray    # words of text i are bounds[i]:bounds[i + 1]
    prefix: np.ndarray    # running sums from which any substring's hash follows

    def substring_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of byte ranges; equal to ``hash`` for a range that is a word."""
        inverse = _powers(_room(len(self.data)), _BASE_INVERSE)
        return mix((self.prefix[end] - self.prefix[start]) * inverse[start])


def _room(n: int) -> int:
    return 1 << max(BLOCK_BYTES + 1, n).bit_length()


def split_words(texts: list[bytes | None]) -> Words:
    """The words of each text; null has none."""
    texts = [t or b"" for t in texts]
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    space = _IS_SPACE[data]
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    if not space[0]:
        edge = np.concatenate([[0], edge])
    start, end = edge[0::2], edge[1::2]
    value = _BYTE_VALUE[data]
    value *= _powers(_room(len(data)), _BASE)[:len(data)]
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(value, out=prefix[1:])
    text_end = np.cumsum([len(t) + 1 for t in texts])
    bounds = np.concatenate([[0], np.searchsorted(start, text_end)])
    out = Words(data, start, end, None, bounds, prefix)
    out.hash = out.substring_hash(start, end)
    return out


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Cut record batches into runs of rows of about ``limit`` text bytes, each
    with its texts as UTF-8. A text is never divided."""
    for batch in batches:
        texts = batch.column(column).cast(pa.large_binary())
        sizes = np.cumsum([len(x) if x is not None else 0 for x in map(lambda s: s.as_buffer(), texts)]
                          ) if len(texts) else np.zeros(0)
        first = 0
        while first < len(texts):
            before = sizes[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(sizes, before + limit, "right")))
            yield batch.slice(first, last - first), texts.slice(first, last - first).to_pylist()
            first = last
