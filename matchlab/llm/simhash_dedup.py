"""Near duplicates by SimHash fingerprints, compared in bit-sliced blocks.

A document's fingerprint has a bit set where more than half of its hashed word
shingles have it set. Two fingerprints link if they differ in at most
``distance`` bits. With the 64 bits in ``distance + 2`` bands, any two linked
fingerprints agree in two bands at least, so fingerprints meet only in the
buckets of their pairs of bands.

Within buckets the fingerprints are stored vertically: word b of a block holds
bit b of 64 fingerprints. One pass over the bit planes then updates 64
distances at once in carry-save counters, and blocks whose distances have all
passed the limit are left. Buckets give at most one link per fingerprint, and
equal fingerprints count as one, so large groups of copies stay small.

A null text counts as empty. Texts without words have fingerprint zero, and
texts with fewer words than a shingle have one shingle of all their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlab.llm.components import least_linked
from matchlab.llm.corpus import read_documents, whole_groups, whole_text
from matchlab.session import new_run_dir

SHINGLE_WORDS, DISTANCE, SEED = 3, 3, 42
#: Pairs of a fingerprint and a block that are compared at a time.
COMPARED = 1 << 18

#: For each byte, eight bytes that hold its bits, lowest first.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]


def bit_counts(hashes: np.ndarray) -> np.ndarray:
    """In how many of the 64-bit hashes each bit is set."""
    lanes = _SPREAD[hashes.view(np.uint8).reshape(-1, 8)]
    sums = np.add.reduceat(lanes, np.arange(0, len(lanes), 255), axis=0)
    return sums.view(np.uint8).reshape(len(sums), 64).sum(0, dtype=np.int64)


def fingerprint(text: str, shingle: int = SHINGLE_WORDS) -> int:
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    size = min(shingle, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], SEED) for a, b in zip(starts, ends[size - 1:].tolist())]
    bits = bit_counts(np.array(hashes, np.uint64)) * 2 > len(hashes)
    return int(np.packbits(bits, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Per document: doc_id and its fingerprint as a (signed) long."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(t, shingle) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))], ["doc_id", "mark"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
            .mapInArrow(compute, "doc_id long, mark long"))


def bands(distance: int) -> list[int]:
    """Masks of ``distance + 2`` bands; fingerprints within the distance agree in two of them."""
    edges = np.linspace(0, 64, distance + 3).astype(int)
    return [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:])]


def _roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of all pairs (a, b); every group is named by its least member."""
    while True:
        while True:
            up = root[root]
            if np.array_equal(up, root):
                break
            root[:] = up
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))


def link_buckets(bucket: np.ndarray, marks: np.ndarray, distance: int) -> np.ndarray:
    """Join rows of one bucket that differ in few bits; rows are sorted by bucket.

    Returns for each row the least row that it is joined to, directly or not.
    """
    n = len(marks)
    root = np.arange(n)
    first = np.flatnonzero(np.diff(bucket, prepend=bucket[0] ^ 1))
    size = np.diff(first, append=n)
    row_first, row_size = np.repeat(first, size), np.repeat(size, size)
    row_blocks = -(-row_size // 64)
    place = np.arange(n) - row_first
    blocks = np.concatenate([[0], np.cumsum(-(-size // 64))])
    row_block = np.repeat(blocks[:-1], size)
    block_first = np.flatnonzero(place % 64 == 0)
    slot = (place % 64).astype(np.uint64)
    planes = np.stack([np.add.reduceat((marks >> np.uint64(b) & np.uint64(1)) << slot, block_first)
                       for b in range(64)])
    filled = np.add.reduceat(np.uint64(1) << slot, block_first)

    many = np.flatnonzero(row_size > 1)
    ends = np.cumsum(row_blocks[many])
    done = 0
    while done < len(many):
        stop = max(done + 1, int(np.searchsorted(ends, (ends[done - 1] if done else 0) + COMPARED)))
        rows = many[done:stop]
        count = row_blocks[rows]
        row = np.repeat(rows, count)
        block = np.repeat(row_block[rows], count) + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        _compare(root, planes, filled, block_first, marks, row, block, distance)
        done = stop
    _roots(root, np.arange(n), root.copy())
    return root


def _compare(root, planes, filled, block_first, marks, row, block, distance) -> None:
    """Compare each row with the 64 fingerprints of its block and join what is near."""
    width = (distance + 1).bit_length()
    full, none = ~np.uint64(0), np.uint64(0)
    # Counters start so that they overflow exactly when a distance passes the limit.
    start = (1 << width) - 1 - distance
    sums = [np.full(len(row), full if start >> k & 1 else none) for k in range(width)]
    over = ~filled[block]
    for b in range(64):
        carry = planes[b, block] ^ (none - (marks[row] >> np.uint64(b) & np.uint64(1)))
        for k in range(width):
            sums[k], carry = sums[k] ^ carry, sums[k] & carry
        over |= carry
        if b % 8 == 7:
            open_ = over != full
            if not open_.all():
                row, block, over = row[open_], block[open_], over[open_]
                sums = [s[open_] for s in sums]
    near = ~over
    lowest = np.bitwise_count((near & (none - near)) - np.uint64(1)).astype(np.int64)
    if len(row):
        _roots(root, row, block_first[block] + lowest)
        # Rows of a block that is one group already need no further look.
        least, most = np.minimum.reduceat(root, block_first), np.maximum.reduceat(root, block_first)
        left = (least[block] != most[block]) & (near & (near - np.uint64(1)) != 0)
        row, block, near = row[left], block[left], near[left]
        for k in range(64):
            hit = (near >> np.uint64(k) & np.uint64(1)).astype(bool)
            if hit.any():
                _roots(root, row[hit], block_first[block[hit]] + k)


def near_links(marks: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (a, b) that join all fingerprints (column ``mark``, distinct) within the distance."""
    keys = []
    for k, pair in enumerate(combinations(bands(distance), 2)):
        mask = pair[0] | pair[1]
        keys.append(F.xxhash64(F.lit(k), F.col("mark").bitwiseAND(F.lit(mask - (mask >> 63 << 64)))))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "bucket"):
            bucket, values = (table.column(c).to_numpy() for c in ("bucket", "mark"))
            root = link_buckets(bucket, values.view(np.uint64), distance)
            joined = root != np.arange(len(root))
            yield pa.RecordBatch.from_arrays([pa.array(values[joined]), pa.array(values[root[joined]])], ["a", "b"])

    return (marks.select("mark", F.explode(F.array(*keys)).alias("bucket"))
            .repartition("bucket").sortWithinPartitions("bucket").mapInArrow(link, "a long, b long").distinct())


def near_copies(docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """Per document: doc_id, fingerprint (16 hexadecimal digits) and component_id.

    ``component_id`` is the least doc_id that a chain of links reaches, the
    document itself included.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "near-copies")
    fingerprints(docs, shingle).write.parquet(f"{run}/marks")
    marks = spark.read.parquet(f"{run}/marks")
    groups = marks.groupBy("mark").agg(F.min("doc_id").alias("least"))
    joined = least_linked(near_links(groups.select("mark"), distance))
    groups = groups.join(joined.select(F.col("a").alias("mark"), F.col("b").alias("head")), "mark", "left")
    groups = groups.withColumn("head", F.coalesce("head", "mark"))
    named = groups.groupBy("head").agg(F.min("least").alias("component_id"))
    components = groups.select("mark", "head").join(named, "head").select("mark", "component_id")
    return (marks.join(components, "mark")
            .select("doc_id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id"))


def document_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    return near_copies(read_documents(spark, base_dir))
