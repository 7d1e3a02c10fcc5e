"""Passages that repeat across documents: which windows also start in an earlier document.

A window is a fixed number of consecutive symbols (bytes or words) of one
document. Comparing all windows would shuffle the corpus many times over, so
windows meet at anchors: the anchor of a window is the short stretch in it with
the least hash. Equal windows have equal anchors at equal places, neighbouring
windows mostly share theirs, and the windows of one anchor form one piece of
text. The work goes in these steps:

1. Documents are dealt to blocks of a few MB. Each block tells its anchors, each
   once, and anchors that occur in one document only are left.
2. Each block sends the pieces around the other anchors, equal pieces once, with
   the earliest document that has them.
3. Pieces with one anchor meet in one task, where a matcher finds the windows
   that also occur in an earlier document. An anchor with very many different
   pieces has them cut into single windows, which spread by their content. Each
   block sends such a window once or twice, however many documents have it, and
   the windows of all blocks are only compared with the earliest, in portions.
4. Each block applies the answers to its documents.

The text itself is shuffled once, by block. Whole documents that equal an earlier
one need none of this: they are found by their digests and told to their blocks,
so that large groups of copies cost a few bytes for each document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchlab.llm.corpus import whole_groups, whole_text, with_group
from matchlab.llm.rolling import BYTE_VALUES, PrefixHash, mix, row_ranges, text_bytes
from matchlab.session import new_run_dir

#: Text of a block, and text that is cut at a time.
BLOCK_BYTES, CHUNK = 4 << 20, 1 << 20
#: Bits of an anchor's hash that are shuffled. Anchors that fall together cost work, not correctness.
KEY_BITS = 48
#: Pieces with one anchor, over all blocks, before they are cut into single windows.
WIDE_PIECES = 20_000
LAST = (1 << 63) - 1
#: What a key stands for that is told to a block.
SHARED, WIDE, COPY = 0, 1, 2
#: Answers that aren't runs of windows in a piece: a whole copy, a single window that an earlier block's document has,
#: and a single window that is repeated in all documents of the block but the earliest.
WHOLE, EARLIER, WITHIN = -1, -2, -3


@dataclass
class Pieces:
    """Runs of windows with one anchor: anchor hash, content hash, first and last window start, row."""

    key: np.ndarray
    content: np.ndarray
    first: np.ndarray
    last: np.ndarray
    row: np.ndarray


def cut_pieces(values: np.ndarray, starts: np.ndarray, window: int, anchor: int) -> Pieces:
    """Cut rows of symbols into pieces; ``starts`` has the first symbol of each row and the end."""
    n = len(values) - window + 1
    if n <= 0:
        return Pieces(*(np.empty(0, np.uint64) for _ in range(2)), *(np.empty(0, np.int64) for _ in range(3)))
    sums = PrefixHash(values)
    hashes = mix(sums.grams(anchor))
    least = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
    width, covered = window - anchor + 1, 1
    while covered < width:
        step = min(covered, width - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.ones(n + 1, bool)
    inside[n] = False
    for edge in starts[1:-1].tolist():
        inside[max(0, edge - window + 1):edge] = False
    new = inside[:n].copy()
    new[1:] &= (at[1:] != at[:-1]) | ~inside[:n - 1]
    first = np.flatnonzero(new)
    end = inside[:n] & ~inside[1:]
    end[:-1] |= inside[:n - 1] & inside[1:n] & (at[1:] != at[:-1])
    last = np.flatnonzero(end)
    content = mix(sums(first, last + window) + (last - first).astype(np.uint64))
    return Pieces(hashes[at[first]], content, first, last, np.searchsorted(starts, first, "right") - 1)


@dataclass(frozen=True)
class Repeats:
    """What to compare: how to read symbols, the window and anchor lengths, and how to match pieces.

    ``read`` maps bytes and row offsets to symbols (uint8 or uint64), their
    hash values, and the first symbol of each row. ``match`` takes symbols, the
    first symbol of each piece, each piece's anchor and document, and tells for
    every symbol whether the window from it occurs in an earlier document.
    """

    read: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]
    match: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], np.ndarray]
    window: int
    anchor: int
    symbol: type = np.uint8

    def pieces(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, Pieces]]:
        """Of stretches of rows: the first row, symbols, first symbol of each row, and pieces."""
        data, offsets = text_bytes(texts)
        for first, last in row_ranges(offsets, CHUNK):
            symbols, values, starts = self.read(data[offsets[first]:offsets[last]],
                                                offsets[first:last + 1] - offsets[first])
            found = cut_pieces(values, starts, self.window, self.anchor)
            found.key = found.key >> np.uint64(64 - KEY_BITS)
            yield first, symbols, starts, found

    def anchors(self, docs: pa.Table, copies: pa.Table) -> pa.Table:
        """Each anchor of a block once, the number of its different pieces, and whether several documents have it."""
        docs, _ = _part(docs, copies.column("row"))
        ids = docs.column("doc").to_numpy()
        found = [(p.key, p.content, ids[first + p.row]) for first, _, _, p in self.pieces(docs.column("text"))]
        key, content, doc = ((np.concatenate(c) for c in zip(*found)) if found else
                             (np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, int)))
        order = np.lexsort((content, key))
        key, content, doc = key[order], content[order], doc[order]
        first, _ = _runs(key)
        new = np.ones(len(key), np.int64)
        new[1:] = (content[1:] != content[:-1]) | (key[1:] != key[:-1])
        pieces, least, most = ((f.reduceat(v, first) if len(first) else np.empty(0, np.int64))
                               for f, v in ((np.add, new), (np.minimum, doc), (np.maximum, doc)))
        block = docs.column("block")[0].as_py() if docs.num_rows else 0
        return pa.table({"key": key[first].view(np.int64), "block": np.full(len(first), block, np.int32),
                         "pieces": pieces, "several": least != most})

    def send(self, docs: pa.Table, shared: pa.Table) -> pa.Table:
        """The pieces of a block around shared anchors, equal ones once, with their earliest document."""
        kind, keys = (shared.column(c).to_numpy() for c in ("kind", "key"))
        docs, _ = _part(docs, pa.array(keys[kind == COPY]))
        keys = keys.view(np.uint64)
        wide, keys = np.sort(keys[kind == WIDE]), np.sort(keys[kind != COPY])
        if not docs.num_rows or not len(keys):
            return _PIECES.empty_table()
        ids = docs.column("doc").to_numpy()
        tables = []
        for first, symbols, _, p in self.pieces(docs.column("text")):
            doc = ids[first + p.row]
            pick = np.flatnonzero(_among(p.key, keys))
            order = pick[np.lexsort((doc[pick], p.content[pick]))]
            pick = order[_runs(p.content[order])[0]]
            key, content, doc = p.key[pick], p.content[pick], doc[pick]
            begin, count = p.first[pick], p.last[pick] - p.first[pick] + 1
            single = _among(key, wide)
            if single.any():
                piece = np.repeat(np.flatnonzero(single), count[single])
                at = begin[piece] + _counting(count[single])
                own = self.window_hashes(symbols)[at]
                outer, _ = _earliest_and_latest(own, doc[piece])
                own, at, piece = own[outer], at[outer], piece[outer]
                key = np.concatenate([key[~single], own | np.uint64(1 << 63)])
                content, doc = np.concatenate([content[~single], own]), np.concatenate([doc[~single], doc[piece]])
                begin = np.concatenate([begin[~single], at])
                count = np.concatenate([count[~single], np.ones(len(at), np.int64)])
            tables.append(pa.table([key.view(np.int64), content.view(np.int64), doc,
                                    _slices(symbols, begin, count + self.window - 1)],
                                   names=["key", "content", "doc", "piece"]))
        table = pa.concat_tables(tables).combine_chunks()
        key, content, doc = (table.column(c).to_numpy() for c in ("key", "content", "doc"))
        outer, latest = _earliest_and_latest(content, doc)
        needed = ~latest | (key[outer] < 0)
        table = table.take(pa.array(outer[needed])).append_column("latest", pa.array(latest[needed]))
        block = docs.column("block")[0].as_py()
        return table.append_column("block", pa.array(np.full(table.num_rows, block, np.int32))).cast(_PIECES)

    def window_hashes(self, symbols: np.ndarray) -> np.ndarray:
        """The hash of the window from each symbol."""
        return mix(PrefixHash(symbols.astype(np.uint64) + np.uint64(1)).grams(self.window))

    def answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For pieces sorted by anchor and document: runs [begin, end) of windows that an earlier document has.

        Single windows, whose keys are negative, need only the earliest one beside them, which stands first.
        """
        for table in whole_groups(batches, "key", 25_000, may_cut=lambda key: key < 0):
            key, content, doc, latest, block = (table.column(c).to_numpy() for c in
                                                ("key", "content", "doc", "latest", "block"))
            data, offsets = text_bytes(table.column("piece").combine_chunks().cast(pa.large_binary()))
            symbols = data.view(self.symbol)
            starts = offsets // symbols.itemsize
            order = np.lexsort((doc, content, key))
            same = np.zeros(len(order), bool)
            same[1:] = (key[order][1:] == key[order][:-1]) & (content[order][1:] == content[order][:-1])
            head = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))]
            same &= self._equal(symbols, starts, order, head)
            copy = order[same]
            own = np.sort(order[~same])
            size = np.diff(starts)
            part = np.repeat(starts[own], size[own]) + _counting(size[own])
            own_starts = np.concatenate([[0], np.cumsum(size[own])])
            earlier = self.match(symbols[part], own_starts, key[own], doc[own], self.window)
            edge = np.diff(np.concatenate([[0], earlier.astype(np.int8), [0]]))
            edge_begin, edge_end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
            piece = np.searchsorted(own_starts, edge_begin, "right") - 1
            rows = np.concatenate([copy, own[piece]])
            begin = np.concatenate([np.zeros(len(copy), np.int64), edge_begin - own_starts[piece]])
            end = np.concatenate([size[copy] - self.window + 1, edge_end - own_starts[piece]])
            # A copy is only repeated text if its document is later than the first one.
            late = np.ones(len(rows), bool)
            late[:len(copy)] = doc[copy] > doc[head[same]]
            rows, begin, end = rows[late], begin[late], end[late]
            begin = np.where(key[rows] < 0, np.where(latest[rows], WITHIN, EARLIER), begin)
            yield pa.RecordBatch.from_arrays(
                [pa.array(block[rows]), pa.array(content[rows]), pa.array(begin.astype(np.int32)),
                 pa.array(end.astype(np.int32))], ["block", "content", "begin", "end"])

    def _equal(self, symbols: np.ndarray, starts: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether pieces are the same symbol by symbol; their first and last windows cover them."""
        same = starts[a + 1] - starts[a] == starts[b + 1] - starts[b]
        for k in range(self.window):
            same &= symbols[starts[a] + k] == symbols[starts[b] + k]
            same &= symbols[starts[a + 1] - 1 - k] == symbols[starts[b + 1] - 1 - k]
        return same

    def repeated(self, docs: pa.Table, answers: pa.Table) -> Iterator[tuple[int | None, str, np.ndarray]]:
        """For each document of a block: its id, its text, and which of its symbols repeated windows cover."""
        copy = pc.equal(answers.column("begin"), WHOLE)
        docs, copies = _part(docs, answers.filter(copy).column("content"))
        data, offsets = text_bytes(copies.column("text"))
        for first, last in row_ranges(offsets, CHUNK):
            *_, starts = self.read(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
            for row, size in enumerate(np.diff(starts).tolist(), first):
                yield *_row(copies, row), np.full(size, size >= self.window)
        answers = answers.filter(pc.invert(copy))
        ids = docs.column("doc").to_numpy()
        cut = list(self.pieces(docs.column("text")))
        content = np.concatenate([p.content for *_, p in cut] or [np.empty(0, np.uint64)])
        doc = np.concatenate([ids[first + p.row] for first, _, _, p in cut] or [np.empty(0, np.int64)])
        order = np.lexsort((doc, content))
        first, last = _runs(content[order])
        least = np.empty(len(doc), np.int64)
        least[order] = np.repeat(doc[order][first], last - first + 1)
        single = pc.less(answers.column("begin"), WHOLE)
        alone = self._single_windows(cut, ids, answers.filter(single))
        answers = answers.filter(pc.invert(single))
        told = answers.column("content").to_numpy().view(np.uint64)
        by = np.argsort(told, kind="stable")
        told = told[by]
        begin, end = (answers.column(c).to_numpy()[by] for c in ("begin", "end"))
        done = 0
        for (row, symbols, starts, p), windows in zip(cut, alone):
            part = slice(done, done := done + len(p.key))
            copy = doc[part] > least[part]
            low, high = np.searchsorted(told, p.content), np.searchsorted(told, p.content, "right")
            count = np.where(copy, 0, high - low)
            piece = np.repeat(np.arange(len(count)), count)
            at = np.repeat(low, count) + _counting(count)
            opened = np.concatenate([p.first[copy], p.first[piece] + begin[at], windows])
            closed = np.concatenate([p.last[copy] + 1, p.first[piece] + end[at], windows + 1]) + self.window - 1
            n = len(symbols) + 1
            covered = np.cumsum(np.bincount(opened, minlength=n) - np.bincount(closed, minlength=n))[:-1] > 0
            for k in range(len(starts) - 1):
                yield *_row(docs, row + k), covered[starts[k]:starts[k + 1]]

    def _single_windows(self, cut: list, ids: np.ndarray, answers: pa.Table) -> list[np.ndarray]:
        """For each stretch of rows, the starts of repeated windows that were answered one by one."""
        if not answers.num_rows:
            return [np.empty(0, np.int64)] * len(cut)
        told, which = np.unique(answers.column("content").to_numpy().view(np.uint64), return_inverse=True)
        every = np.zeros(len(told), bool)
        every[which[answers.column("begin").to_numpy() == EARLIER]] = True
        # Most windows are ruled out by their first bits.
        first_bits = np.zeros(1 << 20, bool)
        first_bits[told >> np.uint64(44)] = True
        least, found = np.full(len(told), LAST), []
        for row, symbols, starts, _ in cut:
            own = self.window_hashes(symbols)
            at = np.flatnonzero(first_bits[own >> np.uint64(44)])
            at = at[_among(own[at], told)]
            inside = np.searchsorted(starts, at, "right") - 1
            fits = at + self.window <= starts[inside + 1]
            at, doc = at[fits], ids[row + inside[fits]]
            place = np.searchsorted(told, own[at])
            np.minimum.at(least, place, doc)
            found.append((at, doc, place))
        return [at[every[place] | (doc > least[place])] for at, doc, place in found]


_PIECES = pa.schema([("key", pa.int64()), ("content", pa.int64()), ("doc", pa.int64()), ("piece", pa.binary()),
                     ("latest", pa.bool_()), ("block", pa.int32())])


def read_bytes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every byte is a symbol."""
    return data, BYTE_VALUES[data], offsets


def _part(docs: pa.Table, copies: pa.Array) -> tuple[pa.Table, pa.Table]:
    """The documents of a block that aren't whole copies, and those that are."""
    copy = pc.is_in(docs.column("row"), copies)
    return docs.filter(pc.invert(copy)), docs.filter(copy)


def _row(docs: pa.Table, row: int) -> tuple[int | None, str]:
    return docs.column("doc_id")[row].as_py(), docs.column("text")[row].as_py()


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last places of each run of equal values."""
    if not len(values):
        return np.empty(0, int), np.empty(0, int)
    edge = np.flatnonzero(values[1:] != values[:-1])
    return np.concatenate([[0], edge + 1]), np.concatenate([edge, [len(values) - 1]])


def _earliest_and_latest(values: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value the place of its earliest document, and of its latest if that is another one; which are latest."""
    order = np.lexsort((doc, values))
    first, last = (order[edge] for edge in _runs(values[order]))
    last = last[doc[first] != doc[last]]
    return np.concatenate([first, last]), np.arange(len(first) + len(last)) >= len(first)


def _counting(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... within each of the counts, one after the other."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _slices(symbols: np.ndarray, begin: np.ndarray, size: np.ndarray) -> pa.Array:
    """Stretches of the symbols as a binary column."""
    data = symbols[np.repeat(begin, size) + _counting(size)]
    ends = np.concatenate([[0], np.cumsum(size)]).astype(np.int32) * symbols.itemsize
    return pa.Array.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def deal_to_blocks(docs: DataFrame, blocks: int) -> DataFrame:
    """Every row with its place in the order of documents (``doc``), its own hash (``row``) and its block.

    Rows are dealt by id and text, so that rows without an id, or with a common one, spread as well.
    """
    doc_id = F.col("doc_id").cast("long")
    return (docs.select(doc_id.alias("doc_id"), F.coalesce(doc_id, F.lit(LAST)).alias("doc"), whole_text().alias("text"))
            .withColumn("row", F.xxhash64("doc", "text"))
            .withColumn("block", F.pmod("row", F.lit(blocks)).cast("int")))


def whole_copies(dealt: DataFrame, n_rows: int) -> DataFrame:
    """Block and row of every document whose whole text an earlier one has, as a written table."""
    digests = dealt.select("block", "doc", "row", F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"))
    originals = digests.groupBy("digest").agg(F.min("doc").alias("first"), F.count(F.lit(1)).alias("group_size"))
    path = new_run_dir(dealt.sparkSession, "whole-copies")
    with_group(digests, originals, "digest", n_rows).where("doc > first").select("block", "row").write.parquet(path)
    return dealt.sparkSession.read.schema("block int, row long").parquet(path)


def mark_repeats(docs: DataFrame, how: Repeats, result: Callable[[str | None, np.ndarray], dict],
                 schema: str, wide_pieces: int = WIDE_PIECES) -> DataFrame:
    """Apply ``result`` to every text and the marks of its repeated symbols.

    ``result`` returns the columns of ``schema``; ``doc_id`` is put before them.
    Rows with one doc_id count as one document, and rows without one as later
    than all others.
    """
    size, n_rows = docs.agg(F.sum(F.octet_length("text")), F.count(F.lit(1))).first()
    dealt = deal_to_blocks(docs, (size or 0) // BLOCK_BYTES + 1)
    copies = whole_copies(dealt, n_rows)
    blocks = dealt.repartition("block").groupBy("block")
    key = Window.partitionBy("key")
    shared = (blocks.cogroup(copies.groupBy("block"))
              .applyInArrow(lambda docs, copies: how.anchors(docs, copies), "key long, block int, pieces long, several boolean")
              .select("key", "block", F.count(F.lit(1)).over(key).alias("n"), F.sum("pieces").over(key).alias("pieces"),
                      F.max("several").over(key).alias("several"))
              .where("n > 1 or several")
              .select("key", "block", F.when(F.col("pieces") > wide_pieces, WIDE).otherwise(SHARED).alias("kind")))
    told = shared.unionByName(copies.select(F.col("row").alias("key"), "block", F.lit(COPY).alias("kind")))
    sent = blocks.cogroup(told.groupBy("block")).applyInArrow(
        lambda docs, told: how.send(docs, told), "key long, content long, doc long, piece binary, latest boolean, block int")
    answers = (sent.repartition("key").sortWithinPartitions("key", "doc")
               .mapInArrow(how.answer, "block int, content long, begin int, end int")
               .unionByName(copies.select("block", F.col("row").alias("content"), F.lit(WHOLE).alias("begin"),
                                          F.lit(WHOLE).alias("end"))))

    columns = to_arrow_schema(StructType.fromDDL(f"doc_id long, {schema}"))

    def finish(docs: pa.Table, answers: pa.Table) -> pa.Table:
        rows = [{"doc_id": doc_id} | result(text, marks) for doc_id, text, marks in how.repeated(docs, answers)]
        return pa.Table.from_pylist(rows, columns)

    return blocks.cogroup(answers.groupBy("block")).applyInArrow(finish, f"doc_id long, {schema}")
