"""Polynomial prefix hashes: the hash of any stretch of a sequence in constant time.

Hashes are taken modulo 2^64 with an odd base, so a stretch's hash doesn't
depend on where it stands. Sequences are bytes (replaced by random numbers
first) or hashes of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, up to 2^bits."""
    out = []
    for base in (BASE, INVERSE):
        steps = np.full(1 << bits, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread hashes over all 64 bits."""
    x = hashes ^ (hashes >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


class PrefixHash:
    """Hashes of stretches ``[start, end)`` of a sequence of 64-bit numbers."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        power, self.inverse = _powers(max(10, int(n).bit_length()))
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * power[:n], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.inverse[start]

    def grams(self, length: int) -> np.ndarray:
        """The hash of every stretch of ``length`` values, by its start."""
        n = max(0, len(self.sums) - length)
        return (self.sums[length:length + n] - self.sums[:n]) * self.inverse[:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and the offsets of its rows; nulls have no bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    kind = np.int64 if large else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def row_ranges(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Cut rows into ranges of about ``size`` bytes; a longer row stands alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(n, max(first + 1, last))
        yield first, last
        first = last


def word_edges(data: np.ndarray, starts: np.ndarray, part_of_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First bytes and ends of all words; ``starts`` has the offsets of rows, which no word crosses."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = part_of_word[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[starts] = True
    return (np.flatnonzero(inside[1:] & (~inside[:-1] | cut)), np.flatnonzero(inside[:-1] & (~inside[1:] | cut)))
