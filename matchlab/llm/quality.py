"""A quality score for documents, learned from labelled ones.

Words get vectors by random indexing: each word has a fixed sparse random
index vector, and a word's vector is the sum of the index vectors of all words
met beside it, over the whole corpus. Words share a table of a fixed number of
rows by their hash, so the table keeps its size however large the vocabulary
grows. A document is the mean of its words' vectors. A network with one hidden
layer, fitted on at most ``FIT_ROWS`` labelled documents, turns that mean into a
probability, and a temperature fitted on labelled rows apart from the others
calibrates it.

Only the text enters a score. Null and empty texts, which have no words, get
the score of the zero vector. Without labels of both kinds every score is the
share of label 1 among the labels, or 0.5 without any.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlab.llm.corpus import read_documents
from matchlab.llm.rolling import BYTE_VALUES, PrefixHash, mix, row_ranges, text_bytes
from matchlab.session import new_run_dir, table_path

#: Rows of the word table (2^15) and dimensions of a vector: 4 MB in all.
WORD_BITS, DIMENSIONS, NONZERO = 15, 32, 2
#: The row of the word table that stands for a repetition.
REPEATED = 0
#: Most labelled documents that the network is fitted on, chosen by the hash of their id.
FIT_ROWS = 20_000
HIDDEN, EPOCHS, BATCH, STEP, DECAY = 32, 60, 256, 0.01, 1e-4
CHUNK = 1 << 20
#: A task adds up at most about this many partial word tables.
MERGED = 32

_CLASS = np.full(256, 3, np.uint8)
_CLASS[:0x21] = 0
_CLASS[0x30:0x3A] = 2
_CLASS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1


def word_rows(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Of stretches of rows: the first row, each word's row in the text and in the word table.

    Words are runs of letters, of digits or of other marks. Letters that repeat
    one of the two words before them are read as the word "repeated".
    """
    data, offsets = text_bytes(texts)
    for first, last in row_ranges(offsets, CHUNK):
        part = data[offsets[first]:offsets[last]]
        if not len(part):
            continue
        kind = _CLASS[part]
        edge = np.ones(len(part) + 1, bool)
        edge[1:-1] = kind[1:] != kind[:-1]
        edge[offsets[first:last + 1] - offsets[first]] = True
        edges = np.flatnonzero(edge)
        start, end = edges[:-1], edges[1:]
        word = kind[start] > 0
        start, end = start[word], end[word]
        codes = mix(PrefixHash(BYTE_VALUES[part])(start, end)) >> np.uint64(64 - WORD_BITS)
        rows = np.searchsorted(offsets[first:last + 1] - offsets[first], start, "right") - 1
        again = np.zeros(len(codes), bool)
        for back in (1, 2):
            again[back:] |= (codes[back:] == codes[:-back]) & (rows[back:] == rows[:-back])
        codes[again & (kind[start] == 1)] = REPEATED
        yield first, rows, codes.astype(np.int64)


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the nonzero entries of every word's index vector."""
    rng = np.random.default_rng(11)
    shape = (1 << WORD_BITS, NONZERO)
    return rng.integers(0, DIMENSIONS, shape), rng.choice([-1.0, 1.0], shape)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The word table, summed over all documents and scaled to unit rows."""
    size = (1 << WORD_BITS) * DIMENSIONS

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, sign = index_vectors()
        total = np.zeros(size)
        for batch in batches:
            for _, rows, codes in word_rows(batch.column(0)):
                beside = rows[1:] == rows[:-1]
                left, right = codes[:-1][beside], codes[1:][beside]
                for word, context in ((left, right), (right, left), (codes, codes)):
                    for k in range(NONZERO):
                        total += np.bincount(word * DIMENSIONS + place[context, k], sign[context, k], size)
        yield pa.RecordBatch.from_pydict({"sums": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for part in batch.column(0):
                total += np.frombuffer(part.as_buffer(), np.float32)
        yield pa.RecordBatch.from_pydict({"sums": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    texts = docs.select("text")
    parts, left = texts.mapInArrow(gather, "sums binary"), texts.rdd.getNumPartitions()
    while left > 1:
        left = -(-left // MERGED)
        parts = parts.repartition(left).mapInArrow(merge, "sums binary")
    table = np.zeros(size)
    for row in parts.toLocalIterator():
        table += np.frombuffer(row.sums, np.float32)
    table = table.reshape(-1, DIMENSIONS)
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def document_vectors(docs: DataFrame, words: np.ndarray) -> DataFrame:
    """Per document: doc_id and the mean of its words' vectors, as float32 bytes."""
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.zeros((batch.num_rows, DIMENSIONS), np.float32)
            for first, rows, codes in word_rows(batch.column(1)):
                starts = np.flatnonzero(np.diff(rows, prepend=-1))
                if len(starts):
                    counts = np.diff(starts, append=len(rows))
                    sums[first + rows[starts]] = (
                        np.add.reduceat(shared.value[codes], starts, axis=0) / counts[:, None])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([v.tobytes() for v in sums], pa.binary())], ["doc_id", "vector"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(pool, "doc_id long, vector binary"))


@dataclass
class Network:
    """Standardised inputs, one hidden layer, and the temperature of its output."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh((x - self.centre) / self.scale @ w1 + b1) @ w2 + b2

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -50, 50)))


def fit_network(x: np.ndarray, y: np.ndarray) -> Network:
    """Fit by Adam on four fifths of the rows, then the temperature on the rest."""
    rng = np.random.default_rng(3)
    if not len(y) or y.min() == y.max():
        share = np.clip(y.mean() if len(y) else 0.5, 0.001, 0.999)
        flat = [np.zeros((DIMENSIONS, 1)), np.zeros(1), np.zeros(1), np.log(share / (1 - share))]
        return Network(np.zeros(DIMENSIONS), np.ones(DIMENSIONS), flat)
    order = rng.permutation(len(y))
    held, fitted = order[:len(y) // 5], order[len(y) // 5:]
    net = Network(x.mean(0), x.std(0) + 1e-6,
                  [rng.normal(0, DIMENSIONS ** -0.5, (DIMENSIONS, HIDDEN)), np.zeros(HIDDEN),
                   rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(())])
    first, second = ([np.zeros_like(w) for w in net.weights] for _ in range(2))
    z, step = (x - net.centre) / net.scale, 0
    for _ in range(max(EPOCHS, 1500 * BATCH // len(y))):
        for rows in np.array_split(rng.permutation(fitted), -(-len(fitted) // BATCH)):
            step += 1
            w1, b1, w2, b2 = net.weights
            hidden = np.tanh(z[rows] @ w1 + b1)
            error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2, -50, 50))) - y[rows]) / len(rows)
            back = error[:, None] * w2 * (1 - hidden ** 2)
            slopes = [z[rows].T @ back + DECAY * w1, back.sum(0), hidden.T @ error + DECAY * w2, error.sum()]
            for k, slope in enumerate(slopes):
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope ** 2
                net.weights[k] = net.weights[k] - STEP * (first[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    if len(held):
        logits, sign = net.logits(x[held]), np.where(y[held] >= 0.5, 1, -1)
        net.temperature = float(min(np.geomspace(0.5, 8, 60),
                                    key=lambda t: np.logaddexp(0, -sign * logits / t).mean()))
    return net


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept from learning: a third of all ids."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, held_out, score (0 to 1, higher is better) and predicted (0 or 1)."""
    spark = docs.sparkSession
    path = f"{new_run_dir(spark, 'quality')}/vectors"
    document_vectors(docs, word_vectors(docs)).write.parquet(path)
    vectors = spark.read.parquet(path)
    known = (labels.where("doc_id is not null and quality is not null").where(~held_out())
             .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("quality").cast("double").alias("quality")))
    rows = (vectors.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_ROWS)
            .select("vector", "quality").collect())
    x = np.frombuffer(b"".join(r.vector for r in rows), np.float32).reshape(-1, DIMENSIONS).astype(float)
    net = fit_network(x, np.array([r.quality for r in rows], float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.float32).reshape(-1, DIMENSIONS)
            scores = np.broadcast_to(net.scores(x).reshape(len(x), -1)[:, 0], len(x))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())],
                                             ["doc_id", "score"])

    return (vectors.mapInArrow(score, "doc_id long, score double")
            .select("doc_id", held_out().alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality score of every document, learned from the ``labels`` table."""
    return score_quality(read_documents(spark, base_dir), spark.read.parquet(table_path(base_dir, "labels")))
