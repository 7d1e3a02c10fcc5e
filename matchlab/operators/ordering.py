"""Order-based operators that stay parallel when one key holds most rows.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task. With
a hot key (an unknown-opponent placeholder, a scripted client, a franchise
with a long history at large scale) that task holds a third of the table.
The operators here split such keys instead:

* :func:`with_position` numbers rows within a key. Rows are first numbered
  within (key, split), where ``split`` is a coarse prefix of the order such as
  the game date; a small table of row counts per (key, split) then gives each
  split group the number of rows that come before it. All values are
  deterministic functions of the data, so recomputation after a lost
  executor yields the same numbers.
* :func:`rolling_mean` gives ordinary keys one window partition each and
  sends only hot keys (more rows than a limit) down a split path: their
  numbered rows are cut into fixed-size buckets and the last ``n`` rows of
  every bucket are copied into the next one as a halo, so a bounded window
  frame sees its predecessors while no task holds more than one bucket.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per bucket in the rolling windows: the most rows of one key a window
# task holds at a time.
BUCKET_ROWS = 1 << 16
# Keys with more rows than this are split across tasks in the rolling windows.
HOT_KEY_ROWS = 1 << 20


# Ids per numbering block: unique ids make each block at most this many rows.
ID_BLOCK = 1 << 16


def id_block(c: str = "game_id") -> Column:
    """A coarse, order-preserving block of a unique id, for ``split`` columns."""
    return F.floor(F.col(c) / F.lit(ID_BLOCK))


def _cols(cs) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def _null_safe_on(left: DataFrame, right: DataFrame, names: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b,
                  [left[n].eqNullSafe(right[n]) for n in names])


def with_position(df: DataFrame, order: Sequence, keys: Sequence[str] = (),
                  split: Sequence[str] = (), split_descending: bool | Sequence[bool] = False,
                  name: str = "position", start: int = 1) -> DataFrame:
    """Add ``name``: the row's place within ``keys`` when sorted by ``order``.

    ``order`` must make rows unique within a key (end it with an id).
    ``split`` names columns of ``df`` whose sort (descending when
    ``split_descending``, one flag for all or one per column) agrees with
    ``order``: sorting by ``split`` and then
    ``order`` gives the same sequence as ``order`` alone. Typically it is the
    leading order column or a coarser form of it. Each (key, split) group is
    numbered by one task, so ``split`` should make groups small. Offsets are
    added up per value of the first split column and then within it, so one
    task sees the values of that column, not all groups. Positions start at
    ``start``; null keys form their own group.
    """
    keys, split = list(keys), list(split)
    order_cols = _cols(order)
    groups = [*keys, *split]
    if groups:
        local_w = Window.partitionBy(*groups).orderBy(*order_cols)
    else:
        local_w = Window.orderBy(*order_cols)
    local = df.withColumn("_local", F.row_number().over(local_w))
    if not split:
        pos = (F.col("_local") + F.lit(start - 1)).cast("bigint")
        return local.select(*[F.col(c) for c in df.columns], pos.alias(name))
    counts = df.groupBy(*groups).agg(F.count(F.lit(1)).alias("_rows"))
    flags = [split_descending] * len(split) if isinstance(split_descending, bool) \
        else list(split_descending)
    split_order = [F.col(c).desc() if d else F.col(c).asc() for c, d in zip(split, flags)]

    def rows_before(within: Sequence[str], by: Sequence[Column]) -> Column:
        w = (Window.partitionBy(*within) if within else Window).orderBy(*by) \
            .rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("_rows").over(w), F.lit(0))

    lead = [*keys, split[0]]
    offsets = (counts.groupBy(*lead).agg(F.sum("_rows").alias("_rows"))
               .select(*lead, rows_before(keys, split_order[:1]).alias("_offset")))
    if len(split) > 1:
        inner = counts.select(*groups, rows_before(lead, split_order[1:]).alias("_inner"))
        offsets = (inner.join(offsets, _null_safe_on(inner, offsets, lead))
                   .select(*[inner[c] for c in groups],
                           (F.col("_offset") + F.col("_inner")).alias("_offset")))
    on = _null_safe_on(local, offsets, groups)
    joined = local.join(offsets, on, "inner")
    out_cols = [local[c] for c in df.columns]
    pos = (joined["_offset"] + joined["_local"] + F.lit(start - 1)).cast("bigint")
    return joined.select(*out_cols, pos.alias(name))


def sorted_with_position(df: DataFrame, order: Sequence, name: str = "position") -> tuple[DataFrame, DataFrame]:
    """``df`` sorted by ``order`` with each row's place from 1, and the cached rows behind it.

    ``order`` must make rows unique. Rows are shuffled once, into ranges; a
    row's place is its place in its range plus the sizes of the ranges before
    it. Partitions follow the order, so files written from the result do too.
    Unpersist the cached rows when the result has been used.
    """
    placed = df.orderBy(*_cols(order)).withColumn("_place", F.monotonically_increasing_id())
    placed = placed.persist(StorageLevel.DISK_ONLY)
    # The upper bits of a place number its partition.
    sizes = placed.groupBy(F.shiftright("_place", 33).alias("_range")).count().orderBy("_range").collect()
    starts, before = [], 0
    for r in sizes:
        starts.append((r["_range"], before - (r["_range"] << 33) + 1))
        before += r["count"]
    starts = F.broadcast(df.sparkSession.createDataFrame(starts, "_range long, _start long"))
    numbered = placed.join(starts, F.shiftright("_place", 33) == F.col("_range"))
    return numbered.select(*df.columns, (F.col("_place") + F.col("_start")).alias(name)), placed


def hot_keys(df: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """Keys holding more than ``limit`` rows (at most rows / ``limit`` of them)."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.where(F.col("_rows") > F.lit(limit)).select(*keys)


def rolling_mean(df: DataFrame, keys: Sequence[str], order: Sequence,
                 values: dict[str, Column | str], n: int = 5,
                 include_current: bool = True, split: Sequence[str] = (),
                 hot_key_rows: int = HOT_KEY_ROWS,
                 bucket_rows: int = BUCKET_ROWS, hot: list | None = None) -> DataFrame:
    """Mean of each value over a key's last ``n`` rows in ``order``.

    With ``include_current`` the frame is the row and up to ``n - 1`` earlier
    rows of its key; without it, up to ``n`` earlier rows only. ``values`` maps
    each output column to the expression averaged. Nulls take a slot in the
    frame but are not averaged; an all-null frame gives null. Rows with a null
    key are averaged as one group; callers that want them excluded filter
    first. The result keeps every input column plus the output columns.

    Keys with at most ``hot_key_rows`` rows use one window partition each.
    Keys above it (found by one partially aggregated count; there can be at
    most rows / ``hot_key_rows`` of them, so the list is collected and
    broadcast, and the split path is planned only when it is not empty) are
    numbered with :func:`with_position` (``split`` is passed on) and cut into
    buckets of ``bucket_rows`` rows, each carrying the previous bucket's last
    ``n`` rows as a halo; no task then holds more than one bucket of a key.
    """
    keys = list(keys)
    value_exprs = {k: (F.col(v) if isinstance(v, str) else v) for k, v in values.items()}
    staged = df.select("*", *[e.alias(f"_v_{k}") for k, e in value_exprs.items()])
    lo, hi = (-(n - 1), 0) if include_current else (-n, -1)
    w = Window.partitionBy(*keys).orderBy(*_cols(order)).rowsBetween(lo, hi)
    outputs = [F.avg(f"_v_{k}").over(w).alias(k) for k in value_exprs]
    # At most rows / hot_key_rows keys: a bounded list, collected to pick the plan.
    # Callers that know the key counts already (from a cheaper input) pass ``hot``.
    hot_rows = hot if hot is not None else hot_keys(staged, keys, hot_key_rows).collect()
    if not hot_rows:
        return staged.select(*[F.col(c) for c in df.columns], *outputs)
    hot = F.broadcast(df.sparkSession.createDataFrame(hot_rows, staged.select(*keys).schema))
    on = _null_safe_on(staged, hot, keys)
    normal = staged.join(hot, on, "left_anti")
    heavy = staged.join(hot, on, "left_semi")
    plain = normal.select(*[F.col(c) for c in df.columns], *outputs)

    seq = with_position(heavy, order, keys, split=split, name="_seq", start=0)
    bucket = F.floor(F.col("_seq") / F.lit(bucket_rows))
    own = seq.withColumn("_bucket", bucket).withColumn("_halo", F.lit(False))
    carry_cols = [*keys, "_seq", *[f"_v_{k}" for k in value_exprs]]
    halo = (seq.where(F.col("_seq") % F.lit(bucket_rows) >= F.lit(bucket_rows - n))
               .select(*carry_cols)
               .withColumn("_bucket", bucket + F.lit(1))
               .withColumn("_halo", F.lit(True)))
    framed = own.unionByName(halo, allowMissingColumns=True)
    hw = Window.partitionBy(*keys, "_bucket").orderBy("_seq").rowsBetween(lo, hi)
    split_out = (framed.select(*[F.col(c) for c in df.columns], F.col("_halo"),
                               *[F.avg(f"_v_{k}").over(hw).alias(k) for k in value_exprs])
                 .where(~F.col("_halo")).drop("_halo"))
    return plain.unionByName(split_out)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   carry: Sequence[str]) -> DataFrame:
    """For each key, the ``carry`` columns of its row that is last in ``order``.

    A grouped max over a struct whose leading fields are the order columns:
    partial aggregation keeps one row per key per task before the shuffle, so
    a hot key costs no more than any other.
    """
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_c_{c}") for c in carry])
    agg = df.groupBy(*keys).agg(F.max(packed).alias("_last"))
    return agg.select(*keys, *[F.col(f"_last._c_{c}").alias(c) for c in carry])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  carry: Sequence[str]) -> DataFrame:
    """For each key, the ``carry`` columns of its row that is first in ``order``."""
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_c_{c}") for c in carry])
    agg = df.groupBy(*keys).agg(F.min(packed).alias("_first"))
    return agg.select(*keys, *[F.col(f"_first._c_{c}").alias(c) for c in carry])


def preview(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order``: a distributed top-n, not a full sort."""
    return df.orderBy(*order).limit(n)
