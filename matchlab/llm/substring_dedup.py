"""Word passages that an earlier document already has, found in compressed full-text indexes.

Pieces of text with common anchors form a shard. Each shard is indexed by its
Burrows-Wheeler transform, kept in a wavelet matrix of packed bits. Documents
are streamed against the index by backward search: word by word from the end of
a window, the interval of the index that starts with the words read so far
shrinks. A window is left as soon as nothing but itself remains in its
interval, for then its matching statistic stays below the window's length; the
intervals that last over the whole window are reported, with their earliest
document.

Words are separated by ASCII white space and compared as they are. Every word
that a reported window covers is removed from the later document. A null text
has no words.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlab.llm.corpus import read_documents
from matchlab.llm.repeats import WIDE_PIECES, Repeats, mark_repeats
from matchlab.llm.rolling import BYTE_VALUES, PrefixHash, mix, word_edges

WINDOW, ANCHOR = 13, 5

_WORD = np.ones(256, bool)
_WORD[[0x20, *range(0x09, 0x0E)]] = False


class WaveletMatrix:
    """A sequence of numbers below 2^bits that counts a symbol's occurrences before any place."""

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []
        for b in range(bits - 1, -1, -1):
            ones = (values >> b & 1).astype(bool)
            packed = np.packbits(np.append(ones, np.zeros(64 - len(ones) % 64, bool)), bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            zeros = len(ones) - int(before[-1])
            self.levels.append((b, packed, before, zeros))
            values = np.concatenate([values[~ones], values[ones]])
        self.first = self._follow(np.arange(1 << bits), np.zeros(1 << bits, np.int64))

    def _follow(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        for b, packed, before, zeros in self.levels:
            word = place >> 6
            low = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[word] + np.bitwise_count(packed[word] & low)
            place = np.where(symbol >> b & 1, zeros + ones, place - ones)
        return place

    def count(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        return self._follow(symbol, place) - self.first[symbol]


class FullTextIndex:
    """Backward search for patterns of up to ``depth`` symbols from 1; the text ends with a 0."""

    def __init__(self, text: np.ndarray, depth: int):
        rank, reach = text.astype(np.int64), 1
        while True:
            # Suffixes are ordered by twice as many symbols each time; ties keep the text's order.
            ahead = np.concatenate([rank[reach:], np.full(min(reach, len(rank)), -1)])
            pair = rank * (int(rank.max()) + 2) + ahead + 1
            self.places = np.argsort(pair, kind="stable")
            ordered = pair[self.places]
            rank = np.empty(len(text), np.int64)
            rank[self.places] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
            reach *= 2
            if reach >= depth:
                break
        symbols = int(text.max()) + 1
        self.matrix = WaveletMatrix(text[self.places - 1], max(1, (symbols - 1).bit_length()))
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols))])

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of the patterns with one more symbol in front."""
        start = self.smaller[symbol]
        return start + self.matrix.count(symbol, low), start + self.matrix.count(symbol, high)


def match_by_index(words: np.ndarray, starts: np.ndarray, key: np.ndarray, doc: np.ndarray, window: int) -> np.ndarray:
    """For each word, whether the window from it also occurs in a piece of an earlier document."""
    earlier = np.zeros(len(words), bool)
    _, anchor, pieces = np.unique(key, return_inverse=True, return_counts=True)
    many = np.flatnonzero(pieces[anchor] > 1)
    if not len(many):
        return earlier
    size = np.diff(starts)[many]
    piece = np.repeat(np.arange(len(many)), size)
    part = np.arange(len(piece)) - np.repeat(np.cumsum(size) - size, size)
    source = starts[many][piece] + part
    _, symbols = np.unique(words[source], return_inverse=True)
    # Pieces stand one after the other, each with a 0 behind it.
    place = np.arange(len(source)) + piece
    text = np.zeros(len(source) + len(many), np.int64)
    text[place] = symbols + 1
    owner = np.full(len(text), np.iinfo(np.int64).max)
    owner[place] = doc[many][piece]

    index = FullTextIndex(text, window)
    at = place[part <= size[piece] - window]
    low, high = np.zeros(len(at), np.int64), np.full(len(at), len(text))
    for k in range(window - 1, -1, -1):
        low, high = index.extend(text[at + k], low, high)
        shared = high - low > 1
        at, low, high = at[shared], low[shared], high[shared]
    if len(at):
        ordered = np.append(owner[index.places], np.iinfo(np.int64).max)
        interval, which = np.unique(low, return_inverse=True)
        end = np.empty(len(interval), np.int64)
        end[which] = high
        least = np.minimum.reduceat(ordered, np.stack([interval, end], 1).ravel())[::2]
        late = at[owner[at] > least[which]]
        earlier[source[np.searchsorted(place, late)]] = True
    return earlier


def read_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words as 64-bit hashes. Windows that differ would need equal hashes at every word."""
    start, end = word_edges(data, offsets, _WORD)
    hashes = mix(PrefixHash(BYTE_VALUES[data])(start, end)) if len(start) else np.empty(0, np.uint64)
    return hashes, hashes, np.searchsorted(start, offsets)


def remove_repeated_words(docs: DataFrame, window: int = WINDOW, wide_pieces: int = WIDE_PIECES) -> DataFrame:
    """Per document: doc_id, n_words, n_removed and kept (the remaining words, joined by spaces)."""
    def result(text: str, marks: np.ndarray) -> dict:
        words = text.encode().split()
        kept = compress(words, (~marks).tolist()) if marks.any() else words
        return {"n_words": len(words), "n_removed": int(marks.sum()), "kept": b" ".join(kept).decode()}

    how = Repeats(read_words, match_by_index, window, ANCHOR, np.uint64)
    return mark_repeats(docs, how, result, "n_words long, n_removed long, kept string", wide_pieces)


def document_repeated_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without word passages that earlier documents have."""
    found = remove_repeated_words(read_documents(spark, base_dir))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
