"""Whitening of embeddings along their principal components.

The covariance of all distinct vectors is summed exactly, in integers. Its
eigenvectors come from spectral divide and conquer: the orthogonal polar factor
of the shifted matrix (QDWH: dynamically weighted Halley steps, each a QR
factorisation) tells the directions above the shift from those below it, and
both parts are split again until every component stands alone. The components
are then sent to all tasks, which project the rows.

Rows whose vector is null, empty, or holds a null or non-finite entry are left
out, as are vectors of another length than most distinct vectors have (of two
equally frequent lengths the larger counts). Repeated vectors count once in the
covariance, but every row is returned. Directions without variance have no
whitened value and are not returned; a table with fewer than two distinct
vectors gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlab.llm.vectors import finite_vectors, lengths, read_vectors
from matchlab.session import new_run_dir

#: An entry c counts as the whole number floor(SCALE * c).
SCALE = 64
COMPONENTS = 16
#: Directions with less than this share of the largest variance count as having none.
LEAST_VARIANCE = 1e-12
EPSILON = np.finfo(float).eps
ROWS = "vec_id long, component int, n long, deviation long, whitened double, explained double"


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix without an eigenvalue near 0."""
    x, low = a / np.linalg.norm(a), EPSILON
    eye = np.eye(len(a))
    for _ in range(30):
        gap = np.cbrt(4 * (1 - low ** 2) / low ** 4) if low < 1 else 0.0
        root = np.sqrt(1 + gap)
        up = root + np.sqrt(8 - 4 * gap + 8 * (2 - low ** 2) / (low ** 2 * root)) / 2
        mid = (up - 1) ** 2 / 4
        down = up + mid - 1
        q = np.linalg.qr(np.vstack([np.sqrt(down) * x, eye]))[0]
        stepped = mid / down * x + (up - mid / down) / np.sqrt(down) * q[:len(a)] @ q[len(a):].T
        stepped = (stepped + stepped.T) / 2
        moved, x = np.linalg.norm(stepped - x), stepped
        low = min(1.0, low * (up + mid * low ** 2) / (1 + down * low ** 2))
        if moved < 1e-14 * len(a) ** 0.5 or (low > 1 - 1e-15 and moved < 1e-8):
            break
    return x


def split_spectrum(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of the directions above and below about the mean eigenvalue."""
    n, rng = len(a), np.random.default_rng(len(a))
    spread = np.linalg.norm(a - np.trace(a) / n * np.eye(n)) / n
    shift = np.trace(a) / n
    while True:
        above = (polar_factor(a - shift * np.eye(n)) + np.eye(n)) / 2
        rank = round(np.trace(above))
        if 0 < rank < n and np.linalg.norm(above @ above - above) < 1e-10 * n:
            break
        # An eigenvalue lies on the shift: try beside it.
        shift = np.trace(a) / n + spread * rng.uniform(-0.5, 0.5)
    basis = np.linalg.qr(above @ rng.normal(size=(n, rank)))[0]
    basis = np.linalg.qr(above @ basis, mode="complete")[0]
    return basis[:, :rank], basis[:, rank:]


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and unit eigenvectors as columns."""
    smallest = EPSILON * np.linalg.norm(covariance)
    done, open_parts = [], [np.eye(len(covariance))]
    while open_parts:
        basis = open_parts.pop()
        part = basis.T @ covariance @ basis
        if np.linalg.norm(part - np.diag(np.diag(part))) <= smallest * len(part):
            done.append(basis)
        else:
            open_parts += [basis @ half for half in split_spectrum((part + part.T) / 2)]
    vectors = np.hstack(done)
    values = np.einsum("ij,ij->j", vectors, covariance @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def whole_numbers(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors fit into longs after scaling, and these as whole numbers."""
    scaled = np.floor(SCALE * vectors)
    fits = (np.abs(scaled) < 2.0 ** 62).all(axis=1)
    return fits, scaled[fits].astype(np.int64)


def exact_products(z: np.ndarray) -> np.ndarray:
    """Sums over the rows of the product of every two columns, as Python integers."""
    if not len(z) or float(np.abs(z).max()) ** 2 * len(z) < 2 ** 53:
        return (z.T.astype(float) @ z.astype(float)).astype(np.int64).astype(object)
    return z.T.astype(object) @ z.astype(object)


def distinct_vectors(vectors: DataFrame, path: str) -> tuple[DataFrame, int]:
    """The distinct whole-number vectors (as int64 bytes ``z``), written to ``path``, and their length."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width in np.unique(lengths(batch.column(0))):
                if width:
                    z = whole_numbers(finite_vectors(batch.column(0), int(width))[1])[1]
                    yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in z], pa.binary())], ["z"])

    vectors.select("embedding").mapInArrow(encode, "z binary").distinct().write.parquet(path)
    found = vectors.sparkSession.read.schema("z binary").parquet(path)
    most = (found.groupBy(F.octet_length("z").alias("bytes")).count()
            .orderBy(F.desc("count"), F.desc("bytes")).first())
    return (found.where(F.octet_length("z") == most.bytes), most.bytes // 8) if most else (found, 0)


def _sum_products(fit: DataFrame, width: int, values, kind: str) -> np.ndarray:
    """Sum of ``values(z)`` over all rows: square matrices, added up cell by cell."""
    across, down = np.triu_indices(width)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            z = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int64).reshape(batch.num_rows, -1)
            total = total + values(z)
        if np.ndim(total):
            cells = total[across, down].tolist()
            cells = pa.array(map(Decimal, cells), pa.decimal128(38, 0)) if kind != "double" else pa.array(cells)
            yield pa.RecordBatch.from_arrays([pa.array(across, pa.int32()), pa.array(down, pa.int32()), cells],
                                             ["a", "b", "total"])

    sums = np.zeros((width, width), object)
    for row in fit.mapInArrow(multiply, f"a int, b int, total {kind}").groupBy("a", "b").agg(
            F.sum("total").alias("total")).collect():
        sums[row.a, row.b] = sums[row.b, row.a] = int(row.total) if kind != "double" else row.total
    return sums


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every usable row (vec_id, embedding) along each of the first ``components`` components.

    Returns vec_id, component (from 1, by falling variance), n (distinct
    vectors), deviation (squared distance from the mean, times n squared;
    exact, null beyond a long), whitened, explained (the component's share of
    the variance) and identity_error (how far the covariance of the whitened
    vectors is from the identity).
    """
    spark = vectors.sparkSession
    fit, width = distinct_vectors(vectors, new_run_dir(spark, "whitening"))
    # With a leading 1 in every vector, the products hold the count and the sums as well.
    sums = _sum_products(fit, width + 1, lambda z: exact_products(np.insert(z, 0, 1, axis=1)), "decimal(38,0)")
    n, total = sums[0, 0], sums[0, 1:]
    if n < 2:
        return spark.createDataFrame([], f"{ROWS}, identity_error double")
    covariance = ((n * sums[1:, 1:] - np.outer(total, total)) / (n * n)).astype(float)
    variances, axes = principal_components(covariance)
    kept = int((variances[:components] > LEAST_VARIANCE * variances[0]).sum())
    scaled_axes = axes[:, :kept] / np.sqrt(variances[:kept])
    explained = variances[:kept] / np.trace(covariance)
    mean = (total / n).astype(float)

    def project(z: np.ndarray) -> np.ndarray:
        return (z - mean) @ scaled_axes

    def squares(z: np.ndarray) -> np.ndarray:
        return project(z).T @ project(z)

    error = float(np.abs(_sum_products(fit, kept, squares, "double").astype(float) / n - np.eye(kept)).max())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, found = finite_vectors(batch.column(1), width)
            fits, z = whole_numbers(found)
            ids = batch.column(0).take(pa.array(np.repeat(places[fits], kept)))
            if float(np.abs(z).max(initial=0)) * n + float(max(map(abs, total))) < (2 ** 62 / width) ** 0.5:
                deviation = ((n * z - total.astype(np.int64)) ** 2).sum(axis=1).tolist()
            else:
                exact = ((n * z.astype(object) - total) ** 2).sum(axis=1)
                deviation = [d if d < 2 ** 63 else None for d in exact]
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(np.tile(np.arange(1, kept + 1), len(z)), pa.int32()),
                 pa.array(np.full(len(ids), n), pa.int64()),
                 pa.array(deviation, pa.int64()).take(pa.array(np.repeat(np.arange(len(z)), kept))),
                 pa.array(project(z).ravel(), pa.float64()), pa.array(np.tile(explained, len(z)), pa.float64())],
                ["vec_id", "component", "n", "deviation", "whitened", "explained"])

    return (vectors.select("vec_id", "embedding").mapInArrow(rows, ROWS)
            .withColumn("identity_error", F.lit(error)))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``embeddings`` table along its first sixteen principal components."""
    return whiten(read_vectors(spark, base_dir))
