"""The split paths give the same answers as single-partition windows."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from matchlab.functions.values import mdy_date
from matchlab.operators.ordering import first_per_key, latest_per_key, rolling_mean, \
    with_position
from tests.helpers import normalized


def _dated(spark, base):
    g = spark.read.parquet(f"{base}/games.parquet")
    return (g.select("game_id", "team_home", "score_home", "score_away",
                     mdy_date("schedule_date").alias("d"))
            .where(F.col("d").isNotNull()))


def test_position_matches_row_number(spark, odd_dir):
    df = _dated(spark, odd_dir)
    got = with_position(df, ["d", "game_id"], ["team_home"], split=["d"])
    w = Window.partitionBy("team_home").orderBy("d", "game_id")
    want = df.withColumn("position", F.row_number().over(w).cast("bigint"))
    assert normalized(got.collect()) == normalized(want.collect())


def test_position_with_id_blocks(spark, odd_dir):
    df = _dated(spark, odd_dir).withColumn("blk", F.floor(F.col("game_id") / 7))
    got = with_position(df, [F.col("d").desc(), F.col("game_id")], split=["d", "blk"],
                        split_descending=[True, False])
    w = Window.orderBy(F.col("d").desc(), F.col("game_id"))
    want = df.withColumn("position", F.row_number().over(w).cast("bigint"))
    assert normalized(got.collect()) == normalized(want.collect())


def test_global_position_descending(spark, odd_dir):
    df = _dated(spark, odd_dir)
    got = with_position(df, [F.col("d").desc(), F.col("game_id")], split=["d"],
                        split_descending=True)
    rows = sorted(got.collect(), key=lambda r: r.position)
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.d, -r.game_id) for r in rows]
    assert keys == sorted(keys, reverse=True)


def test_rolling_split_path_matches_window(spark, odd_dir):
    df = _dated(spark, odd_dir)
    stats = {"f_home": "score_home", "f_diff": F.col("score_home") - F.col("score_away")}
    for include_current in (True, False):
        lo, hi = (-4, 0) if include_current else (-5, -1)
        w = Window.partitionBy("team_home").orderBy("d", "game_id").rowsBetween(lo, hi)
        want = df.select("*", F.avg("score_home").over(w).alias("f_home"),
                         F.avg(F.col("score_home") - F.col("score_away")).over(w).alias("f_diff"))
        # Every key is hot and buckets are tiny, so halos cross many buckets.
        got = rolling_mean(df, ["team_home"], ["d", "game_id"], stats, n=5,
                           include_current=include_current, split=["d"],
                           hot_key_rows=3, bucket_rows=7)
        assert normalized(got.collect()) == normalized(want.collect())


def test_first_and_latest_per_key(spark, odd_dir):
    df = _dated(spark, odd_dir)
    last = {r.team_home: r.game_id for r in
            latest_per_key(df, ["team_home"], ["d", "game_id"], ["game_id"]).collect()}
    first = {r.team_home: r.game_id for r in
             first_per_key(df, ["team_home"], ["d", "game_id"], ["game_id"]).collect()}
    rows = df.collect()
    for team in list(last)[:50]:
        mine = sorted((r.d, r.game_id) for r in rows if r.team_home == team)
        assert last[team] == mine[-1][1] and first[team] == mine[0][1]
