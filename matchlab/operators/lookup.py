"""Point lookups used by the service's read paths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(df: DataFrame, key: str, value) -> DataFrame:
    """Rows whose ``key`` equals ``value`` exactly; a None value finds null keys.

    The comparison is a plain column predicate, so it is pushed into the
    Parquet scan when ``df`` is read from storage.
    """
    return df.where(F.col(key).eqNullSafe(F.lit(value)))
