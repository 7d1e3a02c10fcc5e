"""Test items of a benchmark that leaked into documents, also as edited copies.

Word n-grams of the test items are looked up in every document. How often each
occurs is counted over the whole corpus first, and of those that occur, the
rarer ones of each item serve as seeds; they join passages of documents to items. Smith-Waterman
alignment of the item with the passage around its seeds then gives the share of
the item that the passage holds, whatever words were changed, added or left
out. A pair counts as a leak from ``LEAST_SCORE`` on.

Words are runs of letters and digits, with A-Z lower-cased, so that changed
punctuation and line breaks don't matter. Items of fewer words than a seed
match nothing: they would occur by chance. Null texts have no words, and items
without an id are left out.

Only the items are sent to the workers, in blocks of bounded size; every block
is looked up in all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlab.llm.corpus import read_documents, whole_text
from matchlab.llm.rolling import BYTE_VALUES, PrefixHash, mix, row_ranges, text_bytes, word_edges
from matchlab.session import table_path

SEED_WORDS = 3
#: Share of an item's n-grams that serve as seeds: the rarest of those that documents hold.
SEED_SHARE = 0.75
LEAST_SCORE = 0.5
MATCH, MISMATCH, GAP = 2, -1, -1
#: Bytes of item texts that are looked up at a time, about 2 MB of n-grams for each MB.
BLOCK_BYTES = 8 << 20
CHUNK = 1 << 20
#: Entries of the bitmap that tells most words apart from seeds at once.
FILTER_BITS = 22

_WORD = np.zeros(256, bool)
_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = BYTE_VALUES.copy()
_LOWER[0x41:0x5B] = BYTE_VALUES[0x61:0x7B]


def word_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Of stretches of rows: the first row, each word's row in the stretch, and its hash."""
    data, offsets = text_bytes(texts)
    for first, last in row_ranges(offsets, CHUNK):
        part, starts = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        if not len(part):
            continue
        start, end = word_edges(part, starts, _WORD)
        hashes = mix(PrefixHash(_LOWER[part])(start, end))
        yield first, np.searchsorted(starts, start, "right") - 1, hashes


def grams(rows: np.ndarray, hashes: np.ndarray, size: int = SEED_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of all stretches of ``size`` words within a row."""
    whole = np.flatnonzero(rows[size - 1:] == rows[:len(rows) - size + 1]) if len(rows) >= size else np.empty(0, int)
    return whole, mix(PrefixHash(hashes).grams(size)[whole])


@dataclass
class Items:
    """A block of test items: their words, and their n-grams sorted by hash."""

    ids: np.ndarray
    starts: np.ndarray
    words: np.ndarray
    keys: np.ndarray
    owner: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, ids: list[int], texts: list[str]) -> Items:
        rows, words = [np.empty(0, int)], [np.empty(0, np.uint64)]
        for first, row, hashes in word_hashes(pa.array(texts, pa.string())):
            rows.append(first + row)
            words.append(hashes)
        row, word = np.concatenate(rows), np.concatenate(words)
        starts = np.searchsorted(row, np.arange(len(ids) + 1))
        at, keys = grams(row, word)
        order = np.argsort(keys, kind="stable")
        at = at[order]
        return cls(np.array(ids), starts, word, keys[order], row[at], at - starts[row[at]])

    def only(self, kept: np.ndarray) -> Items:
        return Items(self.ids, self.starts, self.words, self.keys[kept], self.owner[kept], self.place[kept])

    def filter(self) -> np.ndarray:
        seen = np.zeros(1 << FILTER_BITS, bool)
        seen[self.keys >> np.uint64(64 - FILTER_BITS)] = True
        return seen

    def hits(self, keys: np.ndarray, seen: np.ndarray) -> np.ndarray:
        """Which of the n-grams are among the items' ones."""
        maybe = np.flatnonzero(seen[keys >> np.uint64(64 - FILTER_BITS)])
        if not len(self.keys) or not len(maybe):
            return maybe[:0]
        at = np.minimum(np.searchsorted(self.keys, keys[maybe]), len(self.keys) - 1)
        return maybe[self.keys[at] == keys[maybe]]


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int, int]:
    """Best local alignment: its score as a share of a full match, and the passage's words [start, end).

    One row of the Smith-Waterman table at a time; gaps within a row are a running maximum.
    """
    n = len(passage)
    steps = np.arange(n + 1)
    row, start = np.zeros(n + 1, int), steps.copy()
    best = (0, 0, 0)
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        down = row + GAP
        new, origin = np.maximum(down, 0), np.where(down > 0, start, steps)
        better = diagonal > new[1:]
        new[1:][better], origin[1:][better] = diagonal[better], start[:-1][better]
        level = new - GAP * steps
        lead = np.maximum.accumulate(level)
        source = np.maximum.accumulate(np.where(level == lead, steps, 0))
        row, start = lead + GAP * steps, origin[source]
        top = int(row.argmax())
        if row[top] > best[0]:
            best = (int(row[top]), int(start[top]), top)
    return best[0] / (MATCH * len(item)), best[1], best[2]


def count_grams(docs: DataFrame, items: Items) -> np.ndarray:
    """How often each n-gram of the items occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        seen, found = items.filter(), np.zeros(len(items.keys), np.int64)
        for batch in batches:
            for _, rows, hashes in word_hashes(batch.column(0)):
                _, keys = grams(rows, hashes)
                found += np.bincount(np.searchsorted(items.keys, keys[items.hits(keys, seen)]), minlength=len(found))
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], ["at", "n"])

    rows = (docs.select(whole_text().alias("text")).mapInArrow(count, "at long, n long")
            .groupBy("at").agg(F.sum("n").alias("n")).collect())
    found = np.zeros(len(items.keys), np.int64)
    for r in rows:
        found[r.at] = r.n
    return found[np.searchsorted(items.keys, items.keys)]


def rare_seeds(items: Items, counts: np.ndarray) -> Items:
    """Keep each item's rarest n-grams among those that occur; the others can't join anything."""
    items, counts = items.only(counts > 0), counts[counts > 0]
    order = np.lexsort((items.place, counts, items.owner))
    owner = items.owner[order]
    rank = np.arange(len(order)) - np.searchsorted(owner, owner)
    size = np.bincount(owner, minlength=len(items.ids))[owner]
    kept = np.zeros(len(order), bool)
    kept[order[rank < np.ceil(SEED_SHARE * size)]] = True
    return items.only(kept)


def passages(items: Items, keys: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(item, first word, last word) around seeds at words ``at`` of one document; near ones are joined."""
    first, last = np.searchsorted(items.keys, keys), np.searchsorted(items.keys, keys, "right")
    count = last - first
    seed = np.repeat(first, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    owner, begin = items.owner[seed], np.repeat(at, count) - items.place[seed]
    length = items.starts[owner + 1] - items.starts[owner]
    order = np.lexsort((begin, owner))
    owner, begin, length = owner[order], begin[order], length[order]
    new = (np.diff(owner, prepend=-1) != 0) | (np.diff(begin, prepend=0) > length // 2)
    edges = np.flatnonzero(new)
    for a, b in zip(edges, np.append(edges[1:], len(owner))):
        yield int(owner[a]), int(begin[a] - length[a] // 2), int(begin[b - 1] + length[a] + length[a] // 2)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Leaks: doc_id, item_id, score (share of the item) and the words [first_word, last_word) of the document."""
    spark = docs.sparkSession
    texts = benchmark.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"),
                                                          whole_text().alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, item_id long, score double, first_word long, last_word long"
    found = spark.createDataFrame([], schema)
    for k in range(blocks):
        rows = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        items = Items.of([r.item_id for r in rows], [r.text for r in rows])
        seeds = rare_seeds(items, count_grams(docs, items))
        found = found.unionByName(_find_block(docs, seeds, schema))
    return (found.groupBy("doc_id", "item_id").agg(F.max_by(F.struct("score", "first_word", "last_word"), "score").alias("best"))
            .select("doc_id", "item_id", "best.*"))


def _find_block(docs: DataFrame, items: Items, schema: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        seen = items.filter()
        for batch in batches:
            out = []
            for first, rows, hashes in word_hashes(batch.column(1)):
                at, keys = grams(rows, hashes)
                hit = items.hits(keys, seen)
                at, keys = at[hit], keys[hit]
                edges = np.flatnonzero(np.diff(rows[at], prepend=-1))
                for a, b in zip(edges, np.append(edges[1:], len(at))):
                    row = rows[at[a]]
                    begin, end = np.searchsorted(rows, [row, row + 1])
                    best: dict[int, tuple] = {}
                    for item, low, high in passages(items, keys[a:b], at[a:b] - begin):
                        low, high = max(0, low), min(end - begin, high)
                        words = items.words[items.starts[item]:items.starts[item + 1]]
                        score, start, stop = align(words, hashes[begin + low:begin + high])
                        if score >= LEAST_SCORE and (score, 0, 0) > best.get(item, (0, 0, 0)):
                            best[item] = (score, low + start, low + stop)
                    doc = batch.column(0)[int(first + row)].as_py()
                    out += [(doc, int(items.ids[item]), *found) for item, found in best.items()]
            columns = [list(c) for c in zip(*out)] or [[]] * 5
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "item_id", "score", "first_word", "last_word"])

    return docs.mapInArrow(find, schema)


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """All test items of ``benchmark`` found in ``documents``."""
    return find_leaks(read_documents(spark, base_dir), spark.read.parquet(table_path(base_dir, "benchmark")))
