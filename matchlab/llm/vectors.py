"""Reading embedding columns as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlab.session import table_path


def read_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """``vec_id`` and ``embedding`` of the ``embeddings`` table, as long and doubles."""
    return spark.read.parquet(table_path(base_dir, "embeddings")).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))


def lengths(column: pa.Array) -> np.ndarray:
    """Number of entries of each vector, 0 for null."""
    return pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)


def finite_vectors(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the vectors that have exactly ``width`` finite entries, and these vectors as rows."""
    rows = np.flatnonzero(lengths(column) == width)
    # A null entry becomes NaN here.
    flat = pc.list_flatten(column.take(pa.array(rows, pa.int64()))).to_numpy(zero_copy_only=False)
    vectors = flat.astype(np.float64).reshape(-1, width)
    finite = np.isfinite(vectors).all(axis=1)
    return rows[finite], vectors[finite]
