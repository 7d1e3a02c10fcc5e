"""Feature jobs: medians, gaps, rolling form, splits and the training tables."""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlab.functions.split import is_test_row, split_digest
from matchlab.functions.values import line_is_missing, line_value, mdy_date, nan_to_null
from matchlab.operators import features as X
from matchlab.operators.ordering import id_block, rolling_mean
from matchlab.session import new_run_dir, run_scope
from matchlab.sources.files import write_parquet
from matchlab.sources.tables import read_named


def _games(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_named(spark, base_dir, "games")


def _games_teams(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_named(spark, base_dir, "games"), read_named(spark, base_dir, "teams")


# ------------------------------------------------------------------ SQL parts

# Shared SQL text: games with a readable date, NaN as null, numeric line.
KEPT_GAMES_CTES = """
k0 AS (
  SELECT *, CAST(try_strptime(schedule_date, '%m/%d/%Y') AS DATE) AS game_date,
         CASE WHEN over_under_line IS NULL OR over_under_line IN ('', 'NA', 'NaN') THEN NULL
              WHEN regexp_full_match(trim(over_under_line, ' '), '[+-]?[0-9]+(\\.[0-9]+)?')
              THEN CAST(trim(over_under_line, ' ') AS DOUBLE) END AS line_num,
         over_under_line IS NULL OR over_under_line IN ('', 'NA', 'NaN') AS line_missing,
         CASE WHEN isnan(spread_favorite) THEN NULL ELSE spread_favorite END AS sp,
         CASE WHEN isnan(weather_temperature) THEN NULL ELSE weather_temperature END AS wt,
         CASE WHEN isnan(weather_wind_mph) THEN NULL ELSE weather_wind_mph END AS ww,
         CASE WHEN isnan(weather_humidity) THEN NULL ELSE weather_humidity END AS wh
  FROM games WHERE regexp_full_match(schedule_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')),
k AS (SELECT * FROM k0 WHERE game_date IS NOT NULL),
m AS (SELECT median(sp) AS sp, median(wt) AS wt, median(ww) AS ww, median(wh) AS wh FROM k),
f AS (
  SELECT k.game_id, k.game_date, k.team_home, k.team_away, k.score_home, k.score_away,
         coalesce(k.sp, m.sp) AS spread_favorite, k.line_num, k.line_missing,
         coalesce(k.wt, m.wt) AS weather_temperature, coalesce(k.ww, m.ww) AS weather_wind_mph,
         coalesce(k.wh, m.wh) AS weather_humidity, CAST(k.stadium_neutral AS INTEGER) AS stadium_neutral
  FROM k, m),
j AS (
  SELECT f.*, h.team_id AS home_code, h.row_id AS home_row, a.team_id AS away_code,
         a.row_id AS away_row
  FROM f
  LEFT JOIN (SELECT * FROM teams WHERE team_name IS NOT NULL) h ON h.team_name = f.team_home
  LEFT JOIN (SELECT * FROM teams WHERE team_name IS NOT NULL) a ON a.team_name = f.team_away)
"""

BASE8_CTES = "WITH " + KEPT_GAMES_CTES + """,
b AS (
  SELECT *, CASE WHEN line_missing THEN 45.0 ELSE line_num END AS over_under_line,
         coalesce(home_code, 'nan') AS hc, coalesce(away_code, 'nan') AS ac FROM j),
e AS (
  SELECT *, CAST(dense_rank() OVER (ORDER BY hc) - 1 AS INTEGER) AS team_home_id,
         CAST(dense_rank() OVER (ORDER BY ac) - 1 AS INTEGER) AS team_away_id FROM b)
"""

BASE8_SELECT = """game_id, team_home_id, team_away_id, spread_favorite, over_under_line,
       weather_temperature, weather_wind_mph, weather_humidity, stadium_neutral,
       CAST(CASE WHEN score_home - score_away > 0 THEN 1 ELSE 0 END AS INTEGER) AS label"""

FORM12_CTES = "WITH " + KEPT_GAMES_CTES + """,
r AS (
  SELECT *, coalesce(line_num, 45.0) AS over_under_line,
    CASE WHEN home_code IS NOT NULL THEN avg(score_home) OVER hw END AS hsh,
    CASE WHEN home_code IS NOT NULL THEN avg(score_away) OVER hw END AS hsa,
    CASE WHEN away_code IS NOT NULL THEN avg(score_home) OVER aw END AS ash,
    CASE WHEN away_code IS NOT NULL THEN avg(score_away) OVER aw END AS asa
  FROM j
  WINDOW hw AS (PARTITION BY home_code ORDER BY game_date, game_id, home_row, away_row
                ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         aw AS (PARTITION BY away_code ORDER BY game_date, game_id, home_row, away_row
                ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)),
u AS (
  SELECT *, coalesce(hsh, 0.0) AS team_home_id_last5_score_home,
         coalesce(hsa, 0.0) AS team_home_id_last5_score_away,
         coalesce(ash, 0.0) AS team_away_id_last5_score_home,
         coalesce(asa, 0.0) AS team_away_id_last5_score_away,
         CAST(coalesce(score_home, 0) > coalesce(score_away, 0) AS INTEGER) AS label,
         CAST(dense_rank() OVER (ORDER BY coalesce(home_code, '0')) - 1 AS INTEGER) AS team_home_id,
         CAST(dense_rank() OVER (ORDER BY coalesce(away_code, '0')) - 1 AS INTEGER) AS team_away_id
  FROM r)
"""

FORM12_SELECT = """game_id, team_home_id, team_away_id, spread_favorite, over_under_line,
       weather_temperature, weather_wind_mph, weather_humidity, stadium_neutral,
       team_home_id_last5_score_home, team_home_id_last5_score_away,
       team_away_id_last5_score_home, team_away_id_last5_score_away, label"""


# ----------------------------------------------------------------- medians

def feature_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact medians of the numeric game features used to fill gaps."""
    return X.exact_medians(X.numeric_features(_games(spark, base_dir)))


FEATURE_MEDIANS_SQL = """
WITH v AS (
  SELECT 'spread_favorite' AS feature, CASE WHEN isnan(spread_favorite) THEN NULL ELSE spread_favorite END AS value FROM games
  UNION ALL SELECT 'weather_temperature', CASE WHEN isnan(weather_temperature) THEN NULL ELSE weather_temperature END FROM games
  UNION ALL SELECT 'weather_wind_mph', CASE WHEN isnan(weather_wind_mph) THEN NULL ELSE weather_wind_mph END FROM games
  UNION ALL SELECT 'weather_humidity', CASE WHEN isnan(weather_humidity) THEN NULL ELSE weather_humidity END FROM games
  UNION ALL SELECT 'over_under_line',
    CASE WHEN over_under_line IS NULL OR over_under_line IN ('', 'NA', 'NaN') THEN NULL
         WHEN regexp_full_match(trim(over_under_line, ' '), '[+-]?[0-9]+(\\.[0-9]+)?')
         THEN CAST(trim(over_under_line, ' ') AS DOUBLE) END FROM games)
SELECT feature, count(value) AS non_null, median(value) AS median FROM v GROUP BY feature
"""


def feature_medians_approx(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate medians with a rank error of at most n / ``accuracy``."""
    return X.approx_medians(X.numeric_features(_games(spark, base_dir)), accuracy)


def feature_null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per base feature before and after median and constant filling."""
    g = _games(spark, base_dir)
    aggs = []
    for c in X.MEDIAN_FILLED:
        aggs += [F.count_if(nan_to_null(c).isNull()).alias(f"{c}__b"),
                 F.count(nan_to_null(c)).alias(f"{c}__n")]
    line = F.col("over_under_line")
    aggs += [F.count_if(line_value(line).isNull()).alias("ou__b"),
             F.count_if(~line_is_missing(line) & line_value(line).isNull()).alias("ou__a"),
             F.count_if(F.col("team_favorite_id").isNull()).alias("fav__b")]
    one = g.agg(*aggs)
    entries = []
    for c in X.MEDIAN_FILLED:
        after = F.when(F.col(f"{c}__n") > 0, F.lit(0)).otherwise(F.col(f"{c}__b"))
        entries.append(F.struct(F.lit(c).alias("feature"), F.col(f"{c}__b").alias("missing_before"),
                                after.cast("bigint").alias("missing_after")))
    entries.append(F.struct(F.lit("over_under_line").alias("feature"),
                            F.col("ou__b").alias("missing_before"),
                            F.col("ou__a").alias("missing_after")))
    entries.append(F.struct(F.lit("team_favorite_id").alias("feature"),
                            F.col("fav__b").alias("missing_before"),
                            F.lit(0).cast("bigint").alias("missing_after")))
    return one.select(F.inline(F.array(*entries)))


FEATURE_NULL_COUNTS_SQL = """
WITH n AS (
  SELECT 'spread_favorite' AS feature, spread_favorite IS NULL OR isnan(spread_favorite) AS miss FROM games
  UNION ALL SELECT 'weather_temperature', weather_temperature IS NULL OR isnan(weather_temperature) FROM games
  UNION ALL SELECT 'weather_wind_mph', weather_wind_mph IS NULL OR isnan(weather_wind_mph) FROM games
  UNION ALL SELECT 'weather_humidity', weather_humidity IS NULL OR isnan(weather_humidity) FROM games)
SELECT feature, count(*) FILTER (WHERE miss) AS missing_before,
       CASE WHEN count(*) FILTER (WHERE NOT miss) > 0 THEN 0 ELSE count(*) FILTER (WHERE miss) END AS missing_after
FROM n GROUP BY feature
UNION ALL
SELECT 'over_under_line',
       count(*) FILTER (WHERE over_under_line IS NULL OR over_under_line IN ('', 'NA', 'NaN')
                OR NOT regexp_full_match(trim(over_under_line, ' '), '[+-]?[0-9]+(\\.[0-9]+)?')),
       count(*) FILTER (WHERE NOT (over_under_line IS NULL OR over_under_line IN ('', 'NA', 'NaN'))
                AND NOT regexp_full_match(trim(over_under_line, ' '), '[+-]?[0-9]+(\\.[0-9]+)?'))
FROM games
UNION ALL
SELECT 'team_favorite_id', count(*) FILTER (WHERE team_favorite_id IS NULL), 0 FROM games
"""


# ------------------------------------------------------------ rolling form

def _dated(games: DataFrame) -> DataFrame:
    return (games.select("game_id", "team_home", "team_away", "score_home", "score_away",
                         mdy_date("schedule_date").alias("_date"),
                         id_block("game_id").alias("_block"))
            .where(F.col("_date").isNotNull()))


def _side_form(games: DataFrame, team: str) -> DataFrame:
    stats = {"form_score_home": "score_home", "form_score_away": "score_away",
             "form_point_differential": F.col("score_home") - F.col("score_away")}
    rolled = rolling_mean(_dated(games), [team], ["_date", "game_id"], stats,
                          n=X.FORM_GAMES, split=["_date", "_block"])
    return rolled.select("game_id", team, *stats)


def home_form_rolling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per game, the host's mean scores over its last five home games, this one included."""
    return _side_form(_games(spark, base_dir), "team_home")


def away_form_rolling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per game, the visitor's host-view mean scores over its last five away games."""
    return _side_form(_games(spark, base_dir), "team_away")


def _side_form_sql(team: str) -> str:
    return f"""
WITH d AS (
  SELECT * FROM games
  WHERE regexp_full_match(schedule_date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
    AND try_strptime(schedule_date, '%m/%d/%Y') IS NOT NULL)
SELECT game_id, {team},
       avg(score_home) OVER w AS form_score_home,
       avg(score_away) OVER w AS form_score_away,
       avg(score_home - score_away) OVER w AS form_point_differential
FROM d
WINDOW w AS (PARTITION BY {team} ORDER BY CAST(strptime(schedule_date, '%m/%d/%Y') AS DATE), game_id
             ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""


HOME_FORM_ROLLING_SQL = _side_form_sql("team_home")
AWAY_FORM_ROLLING_SQL = _side_form_sql("team_away")


def rolling_form_prior_games(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leak-free form: each side's means over its five previous games on that side."""
    dated = _dated(_games(spark, base_dir))
    home = rolling_mean(dated, ["team_home"], ["_date", "game_id"],
                        {"home_prior_score_home": "score_home",
                         "home_prior_score_away": "score_away"},
                        n=X.FORM_GAMES, include_current=False, split=["_date", "_block"])
    both = rolling_mean(home, ["team_away"], ["_date", "game_id"],
                        {"away_prior_score_home": "score_home",
                         "away_prior_score_away": "score_away"},
                        n=X.FORM_GAMES, include_current=False, split=["_date", "_block"])
    return both.select("game_id", "home_prior_score_home", "home_prior_score_away",
                       "away_prior_score_home", "away_prior_score_away")


ROLLING_FORM_PRIOR_GAMES_SQL = """
WITH d AS (
  SELECT *, CAST(try_strptime(schedule_date, '%m/%d/%Y') AS DATE) AS dt FROM games
  WHERE regexp_full_match(schedule_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}'))
SELECT game_id,
       avg(score_home) OVER hw AS home_prior_score_home,
       avg(score_away) OVER hw AS home_prior_score_away,
       avg(score_home) OVER aw AS away_prior_score_home,
       avg(score_away) OVER aw AS away_prior_score_away
FROM d WHERE dt IS NOT NULL
WINDOW hw AS (PARTITION BY team_home ORDER BY dt, game_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
       aw AS (PARTITION BY team_away ORDER BY dt, game_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
"""


# ------------------------------------------------------------------ splits

def train_test_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every game's side of the seeded 80/20 hash split."""
    return _games(spark, base_dir).select("game_id", is_test_row("game_id").alias("is_test"))


TRAIN_TEST_ASSIGNMENT_SQL = """
SELECT game_id,
       CAST(('0x' || substr(md5('42:' || CAST(game_id AS VARCHAR)), 1, 8)) AS UBIGINT)
         < 858993459.2 AS is_test
FROM games
"""

# Hex digits of the digest used to bucket games for the exact split.
EXACT_SPLIT_PREFIX = 4


def exact_split(games: DataFrame, share: float = 0.2) -> DataFrame:
    """(game_id, is_test) with exactly ceil(share * n) test games, smallest digests first.

    Games are bucketed by the leading hex digits of their digest. Per-bucket
    counts (one small row per bucket) decide how many games each bucket gives
    to the test side; games are then ranked only inside their own bucket.
    """
    d = (games.select("game_id", split_digest("game_id").alias("_d"))
         .withColumn("_b", F.substring("_d", 1, EXACT_SPLIT_PREFIX)))
    counts = d.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("_n").over(Window.partitionBy())
    wanted = F.ceil(total.cast("decimal(38,0)") * F.lit(Decimal(str(share))))
    take = counts.select(
        "_b", F.greatest(F.lit(0), F.least(
            F.col("_n"), wanted - F.coalesce(F.sum("_n").over(before), F.lit(0))))
        .alias("_take"))
    ranked = d.withColumn(
        "_r", F.row_number().over(Window.partitionBy("_b").orderBy("_d", "game_id")))
    # One row per digest prefix: at most 16^EXACT_SPLIT_PREFIX rows.
    joined = ranked.join(F.broadcast(take), "_b")
    return joined.select("game_id", (F.col("_r") <= F.col("_take")).alias("is_test"))


def train_test_assignment_exact(spark: SparkSession, base_dir: str,
                                share: float = 0.2) -> DataFrame:
    """Every game's side of the exact ceil(0.2 n) hash split."""
    return exact_split(_games(spark, base_dir), share)


TRAIN_TEST_ASSIGNMENT_EXACT_SQL = """
WITH d AS (SELECT game_id, md5('42:' || CAST(game_id AS VARCHAR)) AS h FROM games),
r AS (SELECT game_id, row_number() OVER (ORDER BY h, game_id) AS rn, count(*) OVER () AS n FROM d)
SELECT game_id, rn <= ceil(0.2 * n) AS is_test FROM r
"""


# ---------------------------------------------------------- training tables

def _published(spark: SparkSession, name: str, build: Callable[[DataFrame, DataFrame], DataFrame],
               base_dir: str) -> DataFrame:
    """The training table as written; the job's intermediate tables are gone afterwards."""
    target = new_run_dir(spark, name)
    with run_scope(spark):
        return write_parquet(build(*_games_teams(spark, base_dir)), target)


def training_table_base8(spark: SparkSession, base_dir: str) -> DataFrame:
    """First pass: cleaned, joined and encoded base features with the label."""
    return _published(spark, "training_table_base8", X.training_base8, base_dir)


TRAINING_TABLE_BASE8_SQL = BASE8_CTES + "SELECT " + BASE8_SELECT + " FROM e"


def training_table_base8_line_filled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Second pass: the first pass with missing lines set to the line median."""
    return _published(spark, "training_table_base8_line_filled", X.training_base8_line_filled, base_dir)


TRAINING_TABLE_BASE8_LINE_FILLED_SQL = BASE8_CTES + """,
lm AS (SELECT median(over_under_line) AS med FROM e)
SELECT game_id, team_home_id, team_away_id, spread_favorite,
       coalesce(over_under_line, lm.med) AS over_under_line,
       weather_temperature, weather_wind_mph, weather_humidity, stadium_neutral,
       CAST(CASE WHEN score_home - score_away > 0 THEN 1 ELSE 0 END AS INTEGER) AS label
FROM e, lm
"""


def training_table_form14(spark: SparkSession, base_dir: str) -> DataFrame:
    """Third pass: base features plus rolling score and differential form."""
    return _published(spark, "training_table_form14", X.training_form14, base_dir)


def training_table_form12(spark: SparkSession, base_dir: str) -> DataFrame:
    """The table the match model trains on: base features plus rolling form."""
    return _published(spark, "training_table_form12", lambda *tables: X.training_form12(*tables)[0], base_dir)


TRAINING_TABLE_FORM12_SQL = FORM12_CTES + "SELECT " + FORM12_SELECT + " FROM u"


def team_code_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The code of every category value of the team, favourite and stadium columns."""
    games, teams = _games_teams(spark, base_dir)
    joined = X.with_team_ids(X.kept_games(games), teams)
    return X.code_values(joined, {
        "team_home_id": F.coalesce(F.col("team_home_id"), F.lit(X.NO_CODE_FIRST_PASSES)),
        "team_away_id": F.coalesce(F.col("team_away_id"), F.lit(X.NO_CODE_FIRST_PASSES)),
        "team_favorite_id": F.coalesce(F.col("team_favorite_id"), F.lit("Unknown")),
        "stadium": F.col("stadium"),
    })


TEAM_CODE_VOCABULARY_SQL = "WITH " + KEPT_GAMES_CTES + """,
jj AS (
  SELECT j.*, g.team_favorite_id, g.stadium FROM j JOIN games g USING (game_id)),
v AS (
  SELECT DISTINCT 'team_home_id' AS category, coalesce(home_code, 'nan') AS value FROM jj
  UNION SELECT DISTINCT 'team_away_id', coalesce(away_code, 'nan') FROM jj
  UNION SELECT DISTINCT 'team_favorite_id', coalesce(team_favorite_id, 'Unknown') FROM jj
  UNION SELECT DISTINCT 'stadium', stadium FROM jj)
SELECT category, value,
       CAST(row_number() OVER (PARTITION BY category ORDER BY value) - 1 AS INTEGER) AS code
FROM v
"""


def latest_form_per_team(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each code's form from its latest game on each side."""
    return X.latest_form(*_games_teams(spark, base_dir))


LATEST_FORM_PER_TEAM_SQL = FORM12_CTES + """,
lh AS (
  SELECT home_code AS team_id, 'home' AS side, game_id AS last_game_id,
         team_home_id_last5_score_home AS form_for, team_home_id_last5_score_away AS form_against,
         row_number() OVER (PARTITION BY home_code
                            ORDER BY game_date DESC, game_id DESC, home_row DESC, away_row DESC) AS rk
  FROM u WHERE home_code IS NOT NULL),
la AS (
  SELECT away_code AS team_id, 'away' AS side, game_id AS last_game_id,
         team_away_id_last5_score_home AS form_for, team_away_id_last5_score_away AS form_against,
         row_number() OVER (PARTITION BY away_code
                            ORDER BY game_date DESC, game_id DESC, home_row DESC, away_row DESC) AS rk
  FROM u WHERE away_code IS NOT NULL)
SELECT team_id, side, last_game_id, form_for, form_against FROM lh WHERE rk = 1
UNION ALL
SELECT team_id, side, last_game_id, form_for, form_against FROM la WHERE rk = 1
"""


def scaling_stats(train: DataFrame, features: list[str]) -> DataFrame:
    """(feature_index, feature, mean, scale): mean and population deviation (1 if 0)."""
    aggs = []
    for c in features:
        aggs += [F.avg(c).alias(f"{c}__m"), F.stddev_pop(c).alias(f"{c}__s")]
    one = train.agg(*aggs)
    entries = [F.struct(F.lit(i).alias("feature_index"), F.lit(c).alias("feature"),
                        F.col(f"{c}__m").alias("mean"),
                        F.when(F.col(f"{c}__s") == 0, F.lit(1.0))
                         .otherwise(F.col(f"{c}__s")).alias("scale"))
               for i, c in enumerate(features)]
    return one.select(F.inline(F.array(*entries)))


def feature_scaling_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training mean and population deviation of each form12 feature."""
    table, _, _ = X.training_form12(*_games_teams(spark, base_dir))
    train = table.where(~is_test_row("game_id"))
    return scaling_stats(train, X.FORM12)


FEATURE_SCALING_STATS_SQL = FORM12_CTES + """,
t AS (SELECT * FROM u
      WHERE NOT CAST(('0x' || substr(md5('42:' || CAST(game_id AS VARCHAR)), 1, 8)) AS UBIGINT)
            < 858993459.2),
s AS (
  SELECT 0 AS feature_index, 'team_home_id' AS feature, avg(team_home_id) AS mean, stddev_pop(team_home_id) AS sd FROM t
  UNION ALL SELECT 1, 'team_away_id', avg(team_away_id), stddev_pop(team_away_id) FROM t
  UNION ALL SELECT 2, 'spread_favorite', avg(spread_favorite), stddev_pop(spread_favorite) FROM t
  UNION ALL SELECT 3, 'over_under_line', avg(over_under_line), stddev_pop(over_under_line) FROM t
  UNION ALL SELECT 4, 'weather_temperature', avg(weather_temperature), stddev_pop(weather_temperature) FROM t
  UNION ALL SELECT 5, 'weather_wind_mph', avg(weather_wind_mph), stddev_pop(weather_wind_mph) FROM t
  UNION ALL SELECT 6, 'weather_humidity', avg(weather_humidity), stddev_pop(weather_humidity) FROM t
  UNION ALL SELECT 7, 'stadium_neutral', avg(stadium_neutral), stddev_pop(stadium_neutral) FROM t
  UNION ALL SELECT 8, 'team_home_id_last5_score_home', avg(team_home_id_last5_score_home), stddev_pop(team_home_id_last5_score_home) FROM t
  UNION ALL SELECT 9, 'team_home_id_last5_score_away', avg(team_home_id_last5_score_away), stddev_pop(team_home_id_last5_score_away) FROM t
  UNION ALL SELECT 10, 'team_away_id_last5_score_home', avg(team_away_id_last5_score_home), stddev_pop(team_away_id_last5_score_home) FROM t
  UNION ALL SELECT 11, 'team_away_id_last5_score_away', avg(team_away_id_last5_score_away), stddev_pop(team_away_id_last5_score_away) FROM t)
SELECT CAST(feature_index AS INTEGER) AS feature_index, feature, mean,
       CASE WHEN sd = 0 THEN 1.0 ELSE sd END AS scale FROM s
"""
