"""Reading a corpus and handing whole groups of rows to vectorised code."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlab.session import table_path

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Groups with at least one row in so many are joined by broadcast: there can't be more of them than this.
LARGE_GROUPS = 1000


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``documents`` table of a folder of Parquet tables."""
    return spark.read.parquet(table_path(base_dir, "documents"))


def whole_text(name: str = "text") -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is."""
    return F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())


def with_group(rows: DataFrame, groups: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Join each of ``n_rows`` rows with its group, which has its ``group_size``; members of large groups aren't shuffled."""
    large = F.col("group_size") * LARGE_GROUPS >= n_rows
    common = groups.where(large)
    return rows.join(F.broadcast(common), key).unionByName(
        rows.join(F.broadcast(common.select(key)), key, "left_anti").join(groups.where(~large), key))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = 200_000,
                 may_cut: Callable[[int], bool] = lambda key: False) -> Iterator[pa.Table]:
    """Regroup sorted Arrow batches so that no run of equal keys is cut.

    ``batches`` must be sorted by ``key``. Each table holds one or more whole
    groups and about ``rows`` rows, more only if a single group is larger. Larger
    groups whose key ``may_cut`` allows are cut; every part after the first
    begins with the group's first row once more.
    """
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        size += batch.num_rows
        if size < rows:
            continue
        last = batch.column(key)[batch.num_rows - 1]
        first = held[0].column(key)[0]
        if last == first:
            if may_cut(first.as_py()):
                table = pa.Table.from_batches(held)
                yield table
                held, size = table.slice(0, 1).to_batches(), 1
            continue
        table = pa.Table.from_batches(held)
        cut = pc.index(table.column(key), last).as_py()
        yield table.slice(0, cut)
        held = table.slice(cut).combine_chunks().to_batches()
        size = table.num_rows - cut
    if held:
        yield pa.Table.from_batches(held)
