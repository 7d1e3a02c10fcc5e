"""Raw file readers and record writers.

CSV input is read as text with its header and then cast column by column by
name, so a file whose columns come in another order, or with extra columns,
still lands in the declared types; extra columns pass through as text.
JSON output keeps nulls as explicit ``null`` members.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlab.functions.values import nan_to_null
from matchlab.sources.tables import SCHEMAS


def read_csv_by_name(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a CSV file with a header and cast its known columns by name.

    Values that do not parse as the declared type become null (``try_cast``);
    columns the schema does not know are kept as text after the known ones.
    """
    raw = spark.read.option("header", True).csv(path)
    schema = SCHEMAS[name]
    known = [f for f in schema.fields if f.name in raw.columns]
    typed = [F.col(f.name).try_cast(f.dataType).alias(f.name) for f in known]
    extra = [c for c in raw.columns if c not in schema.fieldNames()]
    return raw.select(*typed, *extra)


def doubles_without_nan(df: DataFrame) -> list[Column]:
    """Every column of ``df`` with NaN in double columns turned into null."""
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            out.append(nan_to_null(f.name).alias(f.name))
        else:
            out.append(F.col(f.name))
    return out


def json_text(df: DataFrame, columns: list[str] | None = None) -> Column:
    """A JSON object per row with one member per column and explicit nulls."""
    cols = columns or df.columns
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})


def write_json_records(df: DataFrame, path: str) -> None:
    """Write ``df`` as newline-delimited JSON objects with explicit nulls.

    Fails if ``path`` exists: a writer never replaces data it did not make.
    """
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the written table."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet and continue from the written table.

    Cuts the lineage of a plan that several later steps read: they scan the
    columnar copy (with column pruning) instead of recomputing the plan, and
    a lost executor costs a re-read, not a recomputation.
    """
    return write_parquet(df, path)
