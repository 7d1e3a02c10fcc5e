"""Parquet tables that grow by whole batches, and keyed stores built on them.

A batch is written to a folder of its own and becomes part of the table when an
empty record with its name appears. Creating one empty file is a single step on
local disks, HDFS and object stores alike, so readers see all of a batch or
nothing of it. A failed attempt leaves a folder without a record, which nobody
reads. A caller that may be replayed names its batch: the second attempt finds
the record and changes nothing.

Tables can be sorted by a ``part``, a number that a row's key determines, such
as its day or the beginning of its hash. Work that touches few parts then reads
only these from the Parquet files, by their statistics.

Tables of very many small batches would be slow to read, so whenever
``MERGE_AFTER`` of them have come together, the writer also stores their rows in
common files. A second record of each batch names these files, and one last record
makes readers use them for all of the batches at once. The batches' own folders
stay for readers that have begun with them.

One writer per table at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns that batches have besides the table's own.
BATCH, PART = "batch", "part"
# Batches in folders of their own before their rows are written together.
MERGE_AFTER = 64
# What the records of merged batches begin with after the batch's name; it sorts before all other attempts.
MERGED = "-"
# Parts looked up at a time are given to the reader as at most so many ranges.
MOST_RANGES = 24
# Beyond so many different parts, everything between the first and the last is read.
MOST_PARTS = 10_000


def hash_part(*columns: str) -> Column:
    """The first 16 bits of the columns' hash: spreads keys without an order of their own."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 48)


def part_ranges(parts: list[int]) -> list[tuple[int, int]]:
    """Few ranges that hold all of the sorted ``parts``, cut at the widest gaps."""
    gaps = sorted(range(1, len(parts)), key=lambda i: parts[i - 1] - parts[i])[:MOST_RANGES - 1]
    cuts = [0, *sorted(i for i in gaps if parts[i] - parts[i - 1] > 1), len(parts)]
    return [(parts[a], parts[b - 1]) for a, b in zip(cuts, cuts[1:]) if a < b]


def batch_name(batch: str | int | None) -> str | None:
    """Numbers name the batches of a stream and keep their order as text."""
    return f"{batch:012d}" if isinstance(batch, int) else batch


class BatchTable:
    """Rows of ``schema`` in named batches under ``folder``, optionally sorted by ``part``."""

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType | str, part: Column | None = None):
        self.spark, self.folder, self.part = spark, folder.rstrip("/"), part
        self.schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def _path(self, *names: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join([self.folder, *names]))
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _names(self, folder: str) -> list[str]:
        path, fs = self._path(folder)
        return sorted(f.getPath().getName() for f in fs.listStatus(path)) if fs.exists(path) else []

    def _records(self) -> list[tuple[str, str]]:
        """(batch, attempt) of every record that counts, in order."""
        # Merges come first: one that is listed has all of its batches' records.
        merges = set(self._names("merges"))
        records = [(batch, attempt) for batch, _, attempt in (name.rpartition(".") for name in self._names("records"))]
        return [(batch, attempt) for batch, attempt in records if not attempt.startswith(MERGED) or attempt in merges]

    def _record(self, *names: str) -> None:
        record, fs = self._path(*names)
        fs.create(record, False).close()

    def _folder(self, batch: str, attempt: str) -> str:
        return f"{self.folder}/merged/{attempt}" if attempt.startswith(MERGED) else f"{self.folder}/data/{BATCH}={batch}/{attempt}"

    def batches(self) -> dict[str, str]:
        """The folder of every batch that is part of the table, by name."""
        # Of two attempts that finished at once, all readers take the same one.
        return {batch: self._folder(batch, attempt) for batch, attempt in reversed(self._records())}

    def replaced(self) -> list[str]:
        """Folders that new readers no longer use, because their rows were merged or another attempt counts."""
        used = set(self.batches().values())
        return [folder for record in self._records() if (folder := self._folder(*record)) not in used]

    def ranged(self, rows: DataFrame) -> DataFrame:
        """``rows`` with their part, shuffled into ranges of parts: grouping them by part and more moves no row again."""
        return rows.withColumn(PART, self.part).repartitionByRange(PART)

    def _write(self, rows: DataFrame, folder: str, order: str | None, ranged: bool = False) -> None:
        if order:
            rows = (rows if ranged else rows.repartitionByRange(order)).sortWithinPartitions(order)
        rows.write.parquet(folder)

    def _merge(self) -> None:
        """Write the rows of all batches that have folders of their own together."""
        own = self._own(self.batches())
        attempt = MERGED + uuid.uuid4().hex
        rows = self._scan(list(own.values()), merged=False)
        self._write(rows, f"{self.folder}/merged/{attempt}", BATCH if self.part is None else PART)
        for batch in own:
            self._record("records", f"{batch}.{attempt}")
        self._record("merges", attempt)

    def _own(self, batches: dict[str, str]) -> dict[str, str]:
        return {batch: path for batch, path in batches.items() if path.startswith(f"{self.folder}/data/")}

    def add(self, rows: DataFrame, batch: str | int | None = None, ranged: bool = False) -> DataFrame:
        """Add ``rows`` as one batch, unless it is there already; return the batch as stored.

        ``ranged`` rows come from :meth:`ranged` and still have their part.
        """
        batch, held = batch_name(batch) or uuid.uuid4().hex, self.batches()
        if batch not in held:
            attempt = uuid.uuid4().hex
            part = [] if self.part is None else [F.col(PART) if ranged else self.part.alias(PART)]
            self._write(rows.select(*self.schema.fieldNames(), *part), self._folder(batch, attempt),
                        None if self.part is None else PART, ranged)
            # The new batch keeps its own folder, as its writer reads it next.
            if len(self._own(held)) >= MERGE_AFTER:
                self._merge()
            self._record("records", f"{batch}.{attempt}")
        return self.read(only=batch).drop(BATCH)

    def _scan(self, paths: list[str], merged: bool) -> DataFrame:
        """The stored rows of some folders, with their batch and part."""
        stored = T.StructType([*self.schema.fields, T.StructField(BATCH, T.StringType())]
                              + [T.StructField(PART, T.LongType())] * (self.part is not None))
        reader = self.spark.read.schema(stored)
        return (reader if merged else reader.option("basePath", f"{self.folder}/data")).parquet(*paths)

    def read(self, but: str | int | None = None, only: str | int | None = None,
             parts: list[tuple[int, int]] | None = None) -> DataFrame:
        """The table's rows with the name of their ``batch``.

        ``but`` leaves one batch out, ``only`` takes a single one, and ``parts``
        are the ranges of parts to read.
        """
        but, only = batch_name(but), batch_name(only)
        wanted = {batch: path for batch, path in self.batches().items() if batch != but and only in (None, batch)}
        own = self._own(wanted)
        fields = [*self.schema.fields, T.StructField(BATCH, T.StringType())]
        scans = [self._scan(list(own.values()), merged=False)] if own else []
        if merged := sorted(set(wanted.values()) - set(own.values())):
            rows = self._scan(merged, merged=True)
            scans.append(rows.where(F.col(BATCH) == only) if only else rows.where(F.col(BATCH) != but) if but else rows)
        if not scans:
            return self.spark.createDataFrame([], T.StructType(fields))
        rows = scans[0] if len(scans) == 1 else scans[0].unionByName(scans[1])
        if parts is not None:
            touched = F.lit(False)
            for first, last in parts:
                touched = touched | F.col(PART).between(first, last)
            rows = rows.where(touched)
        return rows.select(*[f.name for f in fields])

    def touched(self, rows: DataFrame) -> list[tuple[int, int]]:
        """Ranges that hold the parts of all ``rows``."""
        parts = [r[0] for r in rows.select(self.part).distinct().limit(MOST_PARTS + 1).collect()]
        if len(parts) > MOST_PARTS:
            parts = list(rows.agg(F.min(self.part), F.max(self.part)).first())
        return part_ranges(sorted(parts))


class AppendStore:
    """A table with one row per key: a read-only base snapshot and appended batches.

    An append leaves out rows whose key is held already. The keys of the base
    are written once, sorted by part, so that later appends read only the parts
    that they touch.
    """

    def __init__(self, spark: SparkSession, schema: T.StructType, key: str, folder: str, base_path: str | None = None):
        self.spark, self.schema, self.key, self.base_path = spark, schema, key, base_path
        numeric = isinstance(schema[key].dataType, T.IntegralType)
        # Neighbouring numbers arrive together; other keys have no such order.
        part = F.coalesce(F.shiftright(F.col(key).cast("long"), 16), F.lit(-1)) if numeric else hash_part(key)
        self.rows = BatchTable(spark, f"{folder.rstrip('/')}/rows", schema, part)
        self.base_keys = BatchTable(spark, f"{folder.rstrip('/')}/base-keys", T.StructType([schema[key]]), part)

    def base(self) -> DataFrame:
        """The rows of the base snapshot."""
        if not self.base_path:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.base_path)

    def appended(self) -> DataFrame:
        """The rows of all batches."""
        return self.rows.read().drop(BATCH)

    def read(self) -> DataFrame:
        """Every row of the base snapshot and of all batches."""
        return self.base().unionByName(self.appended())

    def append(self, rows: DataFrame, batch: str | None = None) -> DataFrame:
        """Append the rows whose key is new (null equals null); return exactly what was appended.

        ``batch`` names the append, so that repeating it changes nothing and
        returns the same rows. ``rows`` hold each key once.
        """
        if batch in self.rows.batches():
            return self.rows.read(only=batch).drop(BATCH)
        if self.base_path and not self.base_keys.batches():
            self.base_keys.add(self.base().select(self.key).distinct(), "base")
        incoming = rows.select(*self.schema.fieldNames()).persist()
        try:
            parts, name = self.rows.touched(incoming), F.col(self.key).alias("_held")
            held = self.rows.read(parts=parts).select(name).unionByName(self.base_keys.read(parts=parts).select(name))
            return self.rows.add(incoming.join(held, incoming[self.key].eqNullSafe(held["_held"]), "left_anti"), batch)
        finally:
            incoming.unpersist()
