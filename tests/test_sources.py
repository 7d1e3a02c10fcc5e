import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from matchlab.functions.values import line_value, mdy_date, mdy_date_strict, mdy_problem
from matchlab.operators.lookup import lookup
from matchlab.operators.ordering import preview
from matchlab.plans import accounts as A
from matchlab.sources.files import read_csv_by_name
from tests.helpers import normalized


def test_csv_binds_by_header_name(spark, small_dir, tmp_path):
    games = spark.read.parquet(f"{small_dir}/games.parquet").limit(200)
    shuffled = list(reversed(games.columns))
    (games.select(*shuffled, F.lit("x").alias("extra_col"))
     .write.option("header", True).csv(str(tmp_path / "g")))
    back = read_csv_by_name(spark, str(tmp_path / "g"), "games")
    assert back.columns[-1] == "extra_col"
    assert back.schema["score_home"].dataType.simpleString() == "int"
    cols = [c for c in games.columns if c not in ("spread_favorite", "weather_temperature",
                                                  "weather_wind_mph", "weather_humidity",
                                                  "over_under_line", "schedule_date",
                                                  "weather_detail", "schedule_week",
                                                  "team_favorite_id", "stadium")]
    assert normalized(back.select(*cols).collect()) == normalized(games.select(*cols).collect())


def test_date_and_line_edge_cases(spark):
    rows = spark.createDataFrame(
        [("9/2/2020",), ("09/02/2020",), ("2/30/2020",), ("9/2/66",), ("2020-09-02",),
         ("9/2/2020 ",), (None,), ("13/1/2020",)], "d string")
    got = {r.d: (r.v, r.p) for r in rows.select(
        "d", mdy_date("d").alias("v"), mdy_problem("d").alias("p")).collect()}
    assert str(got["9/2/2020"][0]) == "2020-09-02" and got["09/02/2020"][1] is None
    assert got["2/30/2020"] == (None, "not a calendar day")
    assert got["13/1/2020"] == (None, "not a calendar day")
    assert got["9/2/66"][1] == got["2020-09-02"][1] == got["9/2/2020 "][1] == "bad format"
    assert got[None] == (None, "missing")
    lines = spark.createDataFrame([(x,) for x in ["", " ", " 45 ", "NA", "NaN", "45d", "pk",
                                                  "-3.5", None]], "l string")
    vals = {r.l: r.v for r in lines.select("l", line_value("l").alias("v")).collect()}
    assert vals[" 45 "] == 45.0 and vals["-3.5"] == -3.5
    assert all(vals[k] is None for k in ["", " ", "NA", "NaN", "45d", "pk", None])


def test_strict_dates_fail_on_bad_text(spark):
    ok = spark.createDataFrame([("9/2/2020",), (None,)], "d string")
    assert ok.select(mdy_date_strict("d")).count() == 2
    bad = spark.createDataFrame([("2/30/2020",)], "d string")
    with pytest.raises(PySparkException):
        bad.select(mdy_date_strict("d")).collect()


def test_lookup_and_preview(spark, small_dir):
    games = spark.read.parquet(f"{small_dir}/games.parquet")
    first = preview(games, ["game_id"], 5).collect()
    assert [r.game_id for r in first] == sorted(r.game_id for r in games.select("game_id").collect())[:5]
    hit = lookup(games, "game_id", first[0].game_id).collect()
    assert len(hit) == 1
    accounts = spark.read.parquet(f"{small_dir}/accounts.parquet")
    assert lookup(accounts, "username", None).count() == accounts.where("username IS NULL").count()


def test_history_for_some_clients(spark, small_dir, tmp_path):
    some = A.prediction_history(spark, small_dir, json_dir=str(tmp_path / "j"), client_ids=[2, 5, 10**12])
    assert {r.client_id for r in some.collect()} <= {2, 5}
