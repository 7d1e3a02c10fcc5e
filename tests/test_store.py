import os

import pytest
from pyspark.sql import functions as F

from matchlab.sources.store import MOST_RANGES, AppendStore, BatchTable, part_ranges
from matchlab.sources.tables import ACCOUNTS_SCHEMA


def ids(df):
    return sorted(r.id for r in df.collect())


def test_a_failed_batch_is_never_visible_and_a_repeated_one_changes_nothing(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "t"), "id long")
    assert ids(table.read()) == []
    failing = spark.range(100).repartition(4).select(
        F.when(F.col("id") == 77, F.raise_error("made up")).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made up"):
        table.add(failing, "a")
    assert ids(table.read()) == [] and os.listdir(tmp_path / "t" / "data")
    assert ids(table.add(spark.range(3), "a")) == [0, 1, 2]
    assert ids(table.add(spark.range(9), "a")) == ids(table.read()) == [0, 1, 2]
    assert ids(table.add(spark.range(5, 6), 12)) == ids(table.read(but="a")) == ids(table.read(only=12)) == [5]


def test_of_two_attempts_that_finish_at_once_one_counts(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "t"), "id long")
    table.add(spark.range(3), "a")
    spark.range(3).write.parquet(str(tmp_path / "t/data/batch=a/second"))
    (tmp_path / "t/records/a.second").touch()
    assert ids(table.read()) == [0, 1, 2]


@pytest.mark.parametrize("part", [None, "id"])
def test_many_batches_are_merged_and_read_once(spark, tmp_path, monkeypatch, part):
    monkeypatch.setattr("matchlab.sources.store.MERGE_AFTER", 3)
    table = BatchTable(spark, str(tmp_path / "t"), "id long", part and F.col(part))
    for n in range(8):
        assert ids(table.add(spark.range(10 * n, 10 * n + n), n)) == list(range(10 * n, 10 * n + n))
    every = [10 * n + k for n in range(8) for k in range(n)]
    assert ids(table.read()) == every and len(set(table.batches().values())) == 4 and len(table.replaced()) == 6
    assert ids(table.read(only=1)) == ids(table.add(spark.range(99), 1)) == [10]
    assert ids(table.read(but=2)) == [i for i in every if i // 10 != 2] and ids(table.read(only=0)) == []
    assert {(r.batch, r.id // 10) for r in table.read().collect()} == {(f"{n:012d}", n) for n in range(1, 8)}
    if part is not None:
        assert ids(table.read(parts=[(20, 30), (70, 70)])) == [20, 21, 30, 70]


def test_a_merge_that_stops_anywhere_loses_and_repeats_nothing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("matchlab.sources.store.MERGE_AFTER", 3)
    table = BatchTable(spark, str(tmp_path / "t"), "id long")
    for n in range(3):
        table.add(spark.range(n, n + 1), n)
    record = table._record
    for written in range(4):
        left = [None] * written

        def stop(*names):
            if not left:
                raise OSError("made up")
            left.pop()
            record(*names)

        monkeypatch.setattr(table, "_record", stop)
        with pytest.raises(OSError):
            table.add(spark.range(3, 4), 3)
        assert ids(table.read()) == [0, 1, 2] and ids(table.read(but=0)) == [1, 2] and table.replaced() == []
    monkeypatch.setattr(table, "_record", record)
    for n in range(3, 9):
        table.add(spark.range(n, n + 1), n)
    assert ids(table.read()) == list(range(9))


def test_ranges_hold_all_parts_and_leave_the_widest_gaps():
    assert part_ranges([]) == [] and part_ranges([4]) == [(4, 4)] and part_ranges([1, 2, 3]) == [(1, 3)]
    assert part_ranges([1, 2, 50, 51, 90]) == [(1, 2), (50, 51), (90, 90)]
    parts = [n * n for n in range(100)]
    ranges = part_ranges(parts)
    assert len(ranges) == MOST_RANGES and all(any(a <= p <= b for a, b in ranges) for p in parts)


def test_appends_read_only_the_parts_they_touch(spark, tmp_path):
    base = str(tmp_path / "accounts")
    spark.range(5000).selectExpr("id", "concat('name', id) AS username").write.parquet(base)
    store = AppendStore(spark, ACCOUNTS_SCHEMA, "username", str(tmp_path / "store"), base)
    rows = spark.createDataFrame([(9001, "name17"), (9002, "someone"), (9003, None)], ACCOUNTS_SCHEMA)
    assert ids(store.append(rows)) == [9002, 9003] and ids(store.append(rows)) == []
    touched = store.rows.touched(rows)
    beside = store.base_keys.read(parts=touched)
    assert beside.count() < 20 and "name17" in [r.username for r in beside.collect()]
    plan = beside._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(part" in plan.split("PushedFilters")[1]
