"""k-means over column blocks of the vectors, in exact whole numbers.

The vectors are cut into chunks of rows and blocks of columns; a cell holds one
chunk's rows of one block, and all cells of a task belong to the same block. A
task adds up squared distances within its columns and so needs only its own
slice of the centroids. The blocks' parts of a distance are added by chunk,
the nearest centroid is taken, and the choices go back to the cells, where each
block computes its own slice of the new centroids. Neither whole centroids nor
whole vectors meet in a task, so wide vectors and many centroids stay cheap.

Left out are rows whose vector is null, has another length than asked for, or
holds a null or non-finite entry, and vectors so long that their squared
distances could exceed a long (for 64 columns: an entry of 500,000 or more).
Rows with a null id are clustered as well. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlab.llm.vectors import finite_vectors, read_vectors
from matchlab.session import new_run_dir

DIMENSIONS, CLUSTERS, ROUNDS = 64, 40, 5
#: An entry x counts as the whole number floor(SCALE * x).
SCALE = 256
BLOCK_COLUMNS = 32
#: Distances held at a time: rows of a chunk times centroids.
CHUNK_DISTANCES = 1 << 18
#: Text before a row's id in the hash that picks the first centroids.
SEED = "2:"


def whole_vectors(vectors: DataFrame, width: int) -> DataFrame:
    """vec_id and the scaled vector as int32 bytes ``x``, without unusable rows."""
    limit = min(2 ** 31 - 1, int((2 ** 62 / width) ** 0.5 / 2))

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = finite_vectors(batch.column(1), width)
            x = np.floor(SCALE * found)
            fits = (np.abs(x) <= limit).all(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows[fits], pa.int64())),
                 pa.array([row.tobytes() for row in x[fits].astype(np.int32)], pa.binary())], ["vec_id", "x"])

    return vectors.select("vec_id", "embedding").mapInArrow(scale, "vec_id long, x binary")


def first_centroids(whole: DataFrame, clusters: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes; equal ids go by their vectors."""
    seed = F.sha2(F.concat(F.lit(SEED), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = whole.orderBy(seed, "x").limit(clusters).collect()
    return np.array([np.frombuffer(r.x, np.int32) for r in rows], np.int64)


def column_blocks(whole: DataFrame, width: int, chunk_rows: int) -> RDD:
    """((block, chunk), (ids, values)) for every cell; only block 0 carries the ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, batch.num_rows, chunk_rows):
                part = batch.slice(at, chunk_rows)
                x = np.frombuffer(b"".join(part.column(1).to_pylist()), np.int32).reshape(-1, width)
                cells = [x[:, c:c + BLOCK_COLUMNS] for c in range(0, width, BLOCK_COLUMNS)]
                ids = [part.column(0).to_pylist(), *[[]] * (len(cells) - 1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(len(cells)), pa.int32()), pa.array([chunk] * len(cells), pa.int64()),
                     pa.array(ids, pa.list_(pa.int64())), pa.array([c.tobytes() for c in cells], pa.binary())],
                    ["block", "chunk", "ids", "x"])
                chunk += 1

    rows = whole.mapInArrow(cut, "block int, chunk long, ids array<long>, x binary")
    return rows.rdd.map(lambda r: ((r.block, r.chunk), (r.ids, np.frombuffer(r.x, np.int32).reshape(
        -1, min(BLOCK_COLUMNS, width - r.block * BLOCK_COLUMNS)))))


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of every row to every centroid."""
    if x.shape[1] * (float(np.abs(x).max(initial=0)) + np.abs(centroids).max(initial=0)) ** 2 < 2 ** 53:
        a, b = x.astype(float), centroids.astype(float)
        return ((a ** 2).sum(1)[:, None] - 2 * a @ b.T + (b ** 2).sum(1)).astype(np.int64)
    return np.stack([((x - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def packed(distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's least distance, and the excess over it in the smallest type that holds all."""
    least = distances.min(axis=1)
    excess = distances - least[:, None]
    return least, excess.astype(np.min_scalar_type(excess.max(initial=0)))


def added(one: tuple, other: tuple) -> tuple[np.ndarray, np.ndarray]:
    """The packed sum of two packed parts of the same distances."""
    least, excess = packed(one[1].astype(np.int64) + other[1].astype(np.int64))
    return one[0] + other[0] + least, excess


def nearest(distances: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Per row the nearest centroid, the first of equally near ones, and the distance."""
    least, excess = distances
    at = excess.argmin(axis=1)
    return at.astype(np.int32), least + excess[np.arange(len(at)), at].astype(np.int64)


class Cells:
    """The cells of a table, dealt so that every partition holds cells of one block."""

    def __init__(self, whole: DataFrame, width: int, chunk_rows: int):
        cells = column_blocks(whole, width, chunk_rows)
        self.blocks, self.parts = -(-width // BLOCK_COLUMNS), cells.getNumPartitions()
        parts = self.parts

        def place(key: tuple[int, int]) -> int:
            block, chunk = key
            return block * parts + ((chunk >> 32) + (chunk & 0xFFFFFFFF)) % parts

        self.place, self.partitions = place, self.blocks * parts
        self.values = cells.partitionBy(self.partitions, place).persist(StorageLevel.MEMORY_AND_DISK)

    def assigned(self, slices: list) -> RDD:
        """(chunk, (nearest centroid, distance) per row), given each block's broadcast centroid slice."""
        return (self.values.map(lambda cell: (cell[0][1], packed(squared_distances(cell[1][1], slices[cell[0][0]].value))))
                .reduceByKey(added, self.parts).mapValues(nearest))

    def beside(self, assigned: RDD, blocks: Iterable[int]) -> RDD:
        """((block, chunk), (ids, values, nearest, distance)): the choices sent to the cells, which stay in place."""
        blocks = list(blocks)
        sent = (assigned.flatMap(lambda row: [((block, row[0]), row[1]) for block in blocks])
                .partitionBy(self.partitions, self.place))
        both = self.values.mapValues(lambda v: (0, v)).union(sent.mapValues(lambda v: (1, v)))
        return (both.groupByKey(self.partitions, self.place).mapValues(lambda v: sorted(v, key=lambda tagged: tagged[0]))
                .filter(lambda cell: len(cell[1]) == 2).mapValues(lambda v: (*v[0][1], *v[1][1])))

    def moved(self, slices: list) -> list[np.ndarray]:
        """Each block's slice of the new centroids: the floor of the mean; empty clusters stay."""
        spread = int(self.parts ** 0.5) + 1

        def sums(index: int, cells: Iterator) -> Iterator:
            total = None
            for (block, _), (_, x, cluster, _) in cells:
                old = slices[block].value
                member = np.zeros((len(old), len(x)))
                member[cluster, np.arange(len(x))] = 1
                # A chunk's sums stay far below 2^53, so doubles hold them exactly.
                part = np.hstack([member @ x, member.sum(axis=1)[:, None]]).astype(np.int64).astype(object)
                total = part if total is None else total + part
            if total is not None:
                yield (block, index % spread), total

        def step(item: tuple) -> tuple[int, np.ndarray]:
            block, total = item
            count, old = total[:, -1:], slices[block].value
            return block, np.where(count > 0, total[:, :-1] // np.maximum(count, 1), old).astype(np.int64)

        new = (self.beside(self.assigned(slices), range(self.blocks)).mapPartitionsWithIndex(sums)
               .reduceByKey(lambda a, b: a + b).map(lambda item: (item[0][0], item[1]))
               .reduceByKey(lambda a, b: a + b, self.blocks).map(step).collect())
        return [centroids for _, centroids in sorted(new, key=lambda item: item[0])]


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS,
                    width: int = DIMENSIONS) -> tuple[DataFrame, np.ndarray]:
    """The cluster and squared distance of every usable row (vec_id, embedding), and the centroids."""
    spark = vectors.sparkSession
    whole, schema = whole_vectors(vectors, width), "vec_id long, cluster int, distance long"
    centroids = first_centroids(whole, clusters)
    if not len(centroids):
        return spark.createDataFrame([], schema), centroids
    cells = Cells(whole, width, max(1, CHUNK_DISTANCES // len(centroids)))

    def shared(parts: list[np.ndarray]) -> list:
        return [spark.sparkContext.broadcast(part) for part in parts]

    slices = [centroids[:, c:c + BLOCK_COLUMNS] for c in range(0, width, BLOCK_COLUMNS)]
    for _ in range(rounds):
        slices = cells.moved(shared(slices))
    found = cells.beside(cells.assigned(shared(slices)), [0]).values().map(
        lambda v: (v[0], v[2].tolist(), v[3].tolist()))
    path = new_run_dir(spark, "clusters")
    (spark.createDataFrame(found, "vec_id array<long>, cluster array<int>, distance array<long>", verifySchema=False)
     .select(F.inline(F.arrays_zip("vec_id", "cluster", "distance"))).write.parquet(path))
    cells.values.unpersist()
    return spark.read.schema(schema).parquet(path), np.hstack(slices)


def cluster_report(vectors: DataFrame) -> DataFrame:
    """Per row: vec_id, cluster and distance, the distances summed by cluster and over all, and the centroid's digest."""
    spark = vectors.sparkSession
    rows, centroids = cluster_vectors(vectors)
    sums = {r.cluster: r.total for r in rows.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    inertia = sum(sums.values())
    about = spark.createDataFrame(
        [(k, int(total), int(inertia), hashlib.sha256(",".join(map(str, centroids[k].tolist())).encode()).hexdigest())
         for k, total in sums.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return rows.join(about, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                                              "centroid_sha256")


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``embeddings`` table in forty clusters after five rounds."""
    return cluster_report(read_vectors(spark, base_dir))
