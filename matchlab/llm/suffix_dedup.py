"""Byte passages that an earlier document already has, found by sorting suffixes.

Where pieces of text share an anchor, the suffixes that start their windows are
sorted. Polynomial prefix hashes give the hash of any stretch at once, so a
binary search finds how far two suffixes agree, and a comparison takes a number
of steps that is logarithmic in the window's length. Suffixes are merged from
short sorted runs to longer ones, all runs of a pass at once. Neighbours in the
sorted order that agree over a whole window hold the same passage; their bytes
are compared before this counts.

Every byte that such a window covers is removed from the later document. A null
text counts as empty, and texts shorter than a window stay as they are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlab.llm.corpus import read_documents
from matchlab.llm.repeats import WIDE_PIECES, Repeats, mark_repeats, read_bytes
from matchlab.llm.rolling import BASE, BYTE_VALUES, PrefixHash, mix

WINDOW, ANCHOR = 50, 16
#: First bytes by which suffixes are grouped before they are sorted.
HEAD = 8


class Suffixes:
    """Compares suffixes of a text over ``window`` bytes by their common extension."""

    def __init__(self, data: np.ndarray, window: int):
        self.data, self.window = data, window
        self.hash = PrefixHash(BYTE_VALUES[data])

    def same(self, a: np.ndarray, b: np.ndarray, size) -> np.ndarray:
        return self.hash(a, a + size) == self.hash(b, b + size)

    def before(self, a: np.ndarray, b: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """Whether suffix a sorts before suffix b; ``ties`` is the answer for equal windows."""
        out = ties.copy()
        apart = np.flatnonzero(~self.same(a, b, self.window))
        a, b = a[apart], b[apart]
        common, step = np.zeros(len(a), np.int64), 1 << (self.window - 1).bit_length() - 1
        while step:
            longer = common + step
            fits = longer < self.window
            grown = fits & self.same(a, b, np.where(fits, longer, 0))
            common = np.where(grown, longer, common)
            step >>= 1
        out[apart] = self.data[a + common] < self.data[b + common]
        return out

    def sort(self, suffix: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Sort suffixes within groups by merging; ``suffix`` is ordered by group on entry."""
        n = len(suffix)
        first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))[:n]
        size = np.diff(first, append=n)
        begin, length = np.repeat(first, size), np.repeat(size, size)
        width = 1
        while n and width < size.max():
            # Each suffix moves on by the number of suffixes of the neighbouring run that precede it.
            rows = np.flatnonzero(length > width)
            place = rows - begin[rows]
            left = place // width % 2 == 0
            other = np.where(left, place // width + 1, place // width - 1) * width
            low = begin[rows] + np.minimum(other, length[rows])
            high = begin[rows] + np.minimum(other + width, length[rows])
            start = low.copy()
            while (open_ := np.flatnonzero(low < high)).size:
                middle = (low[open_] + high[open_]) // 2
                less = self.before(suffix[middle], suffix[rows[open_]], ~left[open_])
                low[open_] = np.where(less, middle + 1, low[open_])
                high[open_] = np.where(less, high[open_], middle)
            run = place // (2 * width) * 2 * width
            moved = suffix.copy()
            moved[begin[rows] + run + place % width + low - start] = suffix[rows]
            suffix, width = moved, 2 * width
        return suffix


def match_suffixes(data: np.ndarray, starts: np.ndarray, key: np.ndarray, doc: np.ndarray, window: int) -> np.ndarray:
    """For each byte, whether the window from it also occurs in a piece of an earlier document."""
    earlier = np.zeros(len(data), bool)
    size = np.diff(starts)
    _, anchor, pieces = np.unique(key, return_inverse=True, return_counts=True)
    many = np.flatnonzero(pieces[anchor] > 1)
    count = size[many] - window + 1
    piece = np.repeat(many, count)
    part = np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count)
    suffix = starts[piece] + part
    # Only suffixes with one anchor and the same first bytes can agree; the others need no sorting.
    group = anchor[piece].astype(np.uint64)
    for k in range(HEAD):
        group = group * np.uint64(BASE) + data[suffix + k]
    group = mix(group)
    order = np.argsort(group, kind="stable")
    suffix, group = suffix[order], group[order]
    again = np.zeros(len(suffix) + 1, bool)
    again[1:-1] = group[1:] == group[:-1]
    again = again[1:] | again[:-1]
    suffix, group = suffix[again], group[again]
    if not len(suffix):
        return earlier
    suffix = Suffixes(data, window).sort(suffix, group)
    equal = np.ones(len(suffix) - 1, bool)
    for k in range(window):
        equal &= data[suffix[1:] + k] == data[suffix[:-1] + k]
    first = np.flatnonzero(np.concatenate([[True], ~equal]))
    owner = doc[np.searchsorted(starts, suffix, "right") - 1]
    least = np.repeat(np.minimum.reduceat(owner, first), np.diff(first, append=len(suffix)))
    earlier[suffix[owner > least]] = True
    return earlier


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW, wide_pieces: int = WIDE_PIECES) -> DataFrame:
    """Per document: doc_id, n_bytes, removed (spans of bytes) and kept (the remaining bytes)."""
    def result(text: str, marks: np.ndarray) -> dict:
        data = text.encode()
        edge = np.flatnonzero(np.diff(marks.astype(np.int8), prepend=0, append=0)).tolist()
        spans = [{"begin": a, "end": b} for a, b in zip(edge[::2], edge[1::2])]
        kept = np.frombuffer(data, np.uint8)[~marks].tobytes() if edge else data
        return {"n_bytes": len(data), "removed": spans, "kept": kept}

    how = Repeats(read_bytes, match_suffixes, window, ANCHOR)
    return mark_repeats(docs, how, result, "n_bytes long, removed array<struct<begin:int,end:int>>, kept binary",
                        wide_pieces)


def document_repeated_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without passages that earlier documents have."""
    found = remove_repeated_bytes(read_documents(spark, base_dir))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
