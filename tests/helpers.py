"""Shared helpers: run SQL in DuckDB over the stored tables and compare results."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("teams", "games", "accounts", "signups", "matchups", "predictions")


def data_dir(scale: str) -> str:
    """Folder of one scale's tables, under the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every stored table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    rows = rel.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if hasattr(v, "isoformat") and hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def normalized(rows) -> list[tuple]:
    """Rows as sorted tuples with NaN as null and doubles rounded."""
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, sql: str, base_dir: str) -> None:
    """The Spark result and the DuckDB result hold the same multiset of rows."""
    cols, expected = duckdb_rows(sql, base_dir)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = normalized(spark_df.collect())
    want = normalized(expected)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
