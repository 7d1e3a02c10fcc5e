"""Win and record jobs over the games table.

Each job reads the tables it needs from a folder (``base_dir``) and returns a
lazy DataFrame. The ``*_SQL`` constants state the same result as plain SQL over
tables registered under their own names; the test-suite runs them in DuckDB
and compares.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlab.functions.values import is_played, point_differential, result_class, \
    home_win_label, season_period
from matchlab.operators import wins as W
from matchlab.sources.tables import read_named

# Team pair used when a two-team history is asked for without names.
DEFAULT_TEAMS = ("Branaford Hawks", "Coraford Otters")


def _games(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_named(spark, base_dir, "games")


# ---------------------------------------------------------------- side rows

def team_game_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each game once per side, from that side's point of view."""
    return W.side_rows(_games(spark, base_dir))


TEAM_GAME_ROWS_SQL = """
SELECT game_id, 'home' AS side, team_home AS team, schedule_season AS season,
       score_home AS scored, score_away AS conceded,
       coalesce(score_home > score_away, false) AS won
FROM games
UNION ALL
SELECT game_id, 'away', team_away, schedule_season, score_away, score_home,
       coalesce(score_away > score_home, false)
FROM games
"""


def season_wins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Games and wins per exact team name and season."""
    return W.season_wins(_games(spark, base_dir))


SEASON_WINS_SQL = """
WITH s AS (
  SELECT team_home AS team, schedule_season AS season, score_home > score_away AS won FROM games
  UNION ALL
  SELECT team_away, schedule_season, score_away > score_home FROM games)
SELECT team, season, count(*) AS games, count(*) FILTER (WHERE coalesce(won, false)) AS wins
FROM s GROUP BY team, season
"""


def period_wins(spark: SparkSession, base_dir: str, width: int = 5) -> DataFrame:
    """Wins per exact team name and five-season period, for every team."""
    return W.period_wins(_games(spark, base_dir), width)


PERIOD_WINS_SQL = """
WITH s AS (
  SELECT team_home AS team, schedule_season AS season, score_home > score_away AS won FROM games
  UNION ALL
  SELECT team_away, schedule_season, score_away > score_home FROM games)
SELECT team, CAST(floor(season / 5) * 5 AS INTEGER) AS period,
       count(*) FILTER (WHERE coalesce(won, false)) AS wins
FROM s GROUP BY 1, 2
"""


# ------------------------------------------------------------ two-team views

def season_wins_pivot(spark: SparkSession, base_dir: str,
                      team_one: str = DEFAULT_TEAMS[0],
                      team_two: str = DEFAULT_TEAMS[1]) -> DataFrame:
    """Season-by-team wins of two named teams over the seasons either played."""
    games = W.games_involving(_games(spark, base_dir), [team_one, team_two])
    per = (W.side_rows(games).where(F.col("team").isin(team_one, team_two))
           .groupBy("season")
           .agg(F.count_if(F.col("won") & (F.col("team") == team_one)).alias("team_one_wins"),
                F.count_if(F.col("won") & (F.col("team") == team_two)).alias("team_two_wins")))
    return per.select("season", "team_one_wins", "team_two_wins")


SEASON_WINS_PIVOT_SQL = """
WITH s AS (
  SELECT team_home AS team, schedule_season AS season, score_home > score_away AS won FROM games
  UNION ALL
  SELECT team_away, schedule_season, score_away > score_home FROM games)
SELECT season,
       count(*) FILTER (WHERE team = 'Branaford Hawks' AND coalesce(won, false)) AS team_one_wins,
       count(*) FILTER (WHERE team = 'Coraford Otters' AND coalesce(won, false)) AS team_two_wins
FROM s WHERE team IN ('Branaford Hawks', 'Coraford Otters')
GROUP BY season
"""


def win_history_frame(games: DataFrame, team_one: str, team_two: str,
                      width: int = 5) -> DataFrame:
    """(period, team_one_wins, team_two_wins) for two exact names."""
    involved = W.games_involving(games, [team_one, team_two])
    sides = (W.side_rows(involved).where(F.col("team").isin(team_one, team_two))
             .withColumn("period", season_period("season", width)))
    return (sides.groupBy("period")
            .agg(F.count_if(F.col("won") & (F.col("team") == team_one)).alias("team_one_wins"),
                 F.count_if(F.col("won") & (F.col("team") == team_two)).alias("team_two_wins")))


def win_history(spark: SparkSession, base_dir: str,
                team_one: str = DEFAULT_TEAMS[0], team_two: str = DEFAULT_TEAMS[1],
                width: int = 5) -> DataFrame:
    """Wins per five-season period for two named teams."""
    return win_history_frame(_games(spark, base_dir), team_one, team_two, width)


WIN_HISTORY_SQL = """
WITH s AS (
  SELECT team_home AS team, schedule_season AS season, score_home > score_away AS won FROM games
  UNION ALL
  SELECT team_away, schedule_season, score_away > score_home FROM games)
SELECT CAST(floor(season / 5) * 5 AS INTEGER) AS period,
       count(*) FILTER (WHERE team = 'Branaford Hawks' AND coalesce(won, false)) AS team_one_wins,
       count(*) FILTER (WHERE team = 'Coraford Otters' AND coalesce(won, false)) AS team_two_wins
FROM s WHERE team IN ('Branaford Hawks', 'Coraford Otters')
GROUP BY 1
"""


def games_involving_teams(spark: SparkSession, base_dir: str,
                          names: Sequence[str] = DEFAULT_TEAMS) -> DataFrame:
    """Games in which either side is one of the listed names."""
    g = W.games_involving(_games(spark, base_dir), names)
    return g.select("game_id", "schedule_season", "team_home", "score_home",
                    "team_away", "score_away")


GAMES_INVOLVING_TEAMS_SQL = """
SELECT game_id, schedule_season, team_home, score_home, team_away, score_away
FROM games
WHERE team_home IN ('Branaford Hawks', 'Coraford Otters')
   OR team_away IN ('Branaford Hawks', 'Coraford Otters')
"""


def win_history_for_requests(spark: SparkSession, base_dir: str, width: int = 5) -> DataFrame:
    """Two-team win history for every distinct named pair among the requests."""
    matchups = read_named(spark, base_dir, "matchups")
    pairs = (matchups.where(F.col("home_team_name").isNotNull()
                            & F.col("away_team_name").isNotNull())
             .select("home_team_name", "away_team_name").distinct())
    wins = W.period_wins(_games(spark, base_dir), width)
    return W.pair_history(pairs, wins, "home_team_name", "away_team_name", "period",
                          "home_side_wins", "away_side_wins")


WIN_HISTORY_FOR_REQUESTS_SQL = """
WITH s AS (
  SELECT team_home AS team, schedule_season AS season, score_home > score_away AS won FROM games
  UNION ALL
  SELECT team_away, schedule_season, score_away > score_home FROM games),
w AS (
  SELECT team, CAST(floor(season / 5) * 5 AS INTEGER) AS period,
         count(*) FILTER (WHERE coalesce(won, false)) AS wins
  FROM s GROUP BY 1, 2),
p AS (
  SELECT DISTINCT home_team_name, away_team_name FROM matchups
  WHERE home_team_name IS NOT NULL AND away_team_name IS NOT NULL),
u AS (
  SELECT p.home_team_name, p.away_team_name, w.period FROM p JOIN w ON w.team = p.home_team_name
  UNION
  SELECT p.home_team_name, p.away_team_name, w.period FROM p JOIN w ON w.team = p.away_team_name)
SELECT u.home_team_name, u.away_team_name, u.period,
       coalesce(w1.wins, 0) AS home_side_wins, coalesce(w2.wins, 0) AS away_side_wins
FROM u
LEFT JOIN w w1 ON w1.team = u.home_team_name AND w1.period = u.period
LEFT JOIN w w2 ON w2.team = u.away_team_name AND w2.period = u.period
"""


# ---------------------------------------------------------------- franchises

def _franchise_sides(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Side rows mapped to every distinct non-empty code that carries the name."""
    codes = (teams.where(F.col("team_name").isNotNull() & F.col("team_id").isNotNull()
                         & (F.col("team_id") != ""))
             .select(F.col("team_name").alias("team"), "team_id").distinct())
    return W.side_rows(games).join(codes, "team")


def franchise_season_wins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Season records per franchise code, merging former and current names."""
    games, teams = _games(spark, base_dir), read_named(spark, base_dir, "teams")
    # The code table is distinct per (name, code), so a side maps to a code once.
    sides = _franchise_sides(games, teams)
    played = F.col("scored").isNotNull() & F.col("conceded").isNotNull()
    return (sides.groupBy("team_id", "season")
            .agg(F.count(F.lit(1)).alias("games"),
                 F.count_if(played & (F.col("scored") > F.col("conceded"))).alias("wins"),
                 F.count_if(played & (F.col("scored") < F.col("conceded"))).alias("losses"),
                 F.count_if(played & (F.col("scored") == F.col("conceded"))).alias("ties")))


FRANCHISE_SEASON_WINS_SQL = """
WITH c AS (
  SELECT DISTINCT team_name, team_id FROM teams
  WHERE team_name IS NOT NULL AND team_id IS NOT NULL AND team_id <> ''),
s AS (
  SELECT game_id, 'home' AS side, team_home AS team, schedule_season AS season,
         score_home AS scored, score_away AS conceded FROM games
  UNION ALL
  SELECT game_id, 'away', team_away, schedule_season, score_away, score_home FROM games),
f AS (SELECT s.game_id, s.side, c.team_id, s.season, s.scored, s.conceded
      FROM s JOIN c ON c.team_name = s.team)
SELECT team_id, season, count(*) AS games,
       count(*) FILTER (WHERE scored > conceded) AS wins,
       count(*) FILTER (WHERE scored < conceded) AS losses,
       count(*) FILTER (WHERE scored = conceded) AS ties
FROM f GROUP BY team_id, season
"""


def franchise_win_history_for_requests(spark: SparkSession, base_dir: str,
                                       width: int = 5) -> DataFrame:
    """Two-team win history per requested code pair over every name of a franchise."""
    games, teams = _games(spark, base_dir), read_named(spark, base_dir, "teams")
    matchups = read_named(spark, base_dir, "matchups")
    known = (teams.where(F.col("team_id").isNotNull() & (F.col("team_id") != ""))
             .select(F.col("team_id").alias("_code")).distinct())
    pairs = (matchups.where(F.col("home_team").isNotNull() & F.col("away_team").isNotNull())
             .select("home_team", "away_team").distinct()
             .join(known, F.col("home_team") == F.col("_code"), "left_semi")
             .join(known, F.col("away_team") == F.col("_code"), "left_semi"))
    sides = (_franchise_sides(games, teams)
             .withColumn("period", season_period("season", width)))
    wins = (sides.groupBy(F.col("team_id").alias("team"), "period")
            .agg(F.count_if(F.col("won")).alias("wins")))
    return W.pair_history(pairs, wins, "home_team", "away_team", "period",
                          "home_code_wins", "away_code_wins")


FRANCHISE_WIN_HISTORY_FOR_REQUESTS_SQL = """
WITH c AS (
  SELECT DISTINCT team_name, team_id FROM teams
  WHERE team_name IS NOT NULL AND team_id IS NOT NULL AND team_id <> ''),
s AS (
  SELECT game_id, 'home' AS side, team_home AS team, schedule_season AS season,
         coalesce(score_home > score_away, false) AS won FROM games
  UNION ALL
  SELECT game_id, 'away', team_away, schedule_season,
         coalesce(score_away > score_home, false) FROM games),
f AS (SELECT s.game_id, s.side, c.team_id, s.season, s.won
      FROM s JOIN c ON c.team_name = s.team),
w AS (SELECT team_id AS team, CAST(floor(season / 5) * 5 AS INTEGER) AS period,
             count(*) FILTER (WHERE won) AS wins FROM f GROUP BY 1, 2),
p AS (
  SELECT DISTINCT home_team, away_team FROM matchups
  WHERE home_team IN (SELECT team_id FROM teams WHERE team_id <> '')
    AND away_team IN (SELECT team_id FROM teams WHERE team_id <> '')),
u AS (
  SELECT p.home_team, p.away_team, w.period FROM p JOIN w ON w.team = p.home_team
  UNION
  SELECT p.home_team, p.away_team, w.period FROM p JOIN w ON w.team = p.away_team)
SELECT u.home_team, u.away_team, u.period,
       coalesce(w1.wins, 0) AS home_code_wins, coalesce(w2.wins, 0) AS away_code_wins
FROM u
LEFT JOIN w w1 ON w1.team = u.home_team AND w1.period = u.period
LEFT JOIN w w2 ON w2.team = u.away_team AND w2.period = u.period
"""


# ------------------------------------------------------------ played records

def season_standings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Played, won, lost, tied and points per team name and season."""
    sides = W.side_rows(_games(spark, base_dir).where(is_played()))
    s, c = F.col("scored"), F.col("conceded")
    return (sides.groupBy("team", "season")
            .agg(F.count(F.lit(1)).alias("played"),
                 F.count_if(s > c).alias("wins"),
                 F.count_if(s < c).alias("losses"),
                 F.count_if(s == c).alias("ties"),
                 F.sum(s).cast("bigint").alias("points_for"),
                 F.sum(c).cast("bigint").alias("points_against")))


SEASON_STANDINGS_SQL = """
WITH s AS (
  SELECT team_home AS team, schedule_season AS season, score_home AS sc, score_away AS co
  FROM games WHERE score_home IS NOT NULL AND score_away IS NOT NULL
  UNION ALL
  SELECT team_away, schedule_season, score_away, score_home
  FROM games WHERE score_home IS NOT NULL AND score_away IS NOT NULL)
SELECT team, season, count(*) AS played, count(*) FILTER (WHERE sc > co) AS wins,
       count(*) FILTER (WHERE sc < co) AS losses, count(*) FILTER (WHERE sc = co) AS ties,
       CAST(sum(sc) AS BIGINT) AS points_for, CAST(sum(co) AS BIGINT) AS points_against
FROM s GROUP BY team, season
"""


def head_to_head_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-time record of every pair of names that met in a played game."""
    g = _games(spark, base_dir).where(is_played() & (F.col("team_home") != F.col("team_away")))
    home_is_a = F.col("team_home") < F.col("team_away")
    a_score = F.when(home_is_a, F.col("score_home")).otherwise(F.col("score_away"))
    b_score = F.when(home_is_a, F.col("score_away")).otherwise(F.col("score_home"))
    keyed = g.select(
        F.least("team_home", "team_away").alias("team_a"),
        F.greatest("team_home", "team_away").alias("team_b"),
        a_score.alias("a"), b_score.alias("b"), home_is_a.alias("a_home"))
    return (keyed.groupBy("team_a", "team_b")
            .agg(F.count(F.lit(1)).alias("played"),
                 F.count_if(F.col("a") > F.col("b")).alias("team_a_wins"),
                 F.count_if(F.col("a") < F.col("b")).alias("team_b_wins"),
                 F.count_if(F.col("a") == F.col("b")).alias("ties"),
                 F.count_if(F.col("a_home")).alias("team_a_home_games")))


HEAD_TO_HEAD_RECORDS_SQL = """
WITH g AS (
  SELECT * FROM games
  WHERE score_home IS NOT NULL AND score_away IS NOT NULL AND team_home <> team_away),
k AS (
  SELECT least(team_home, team_away) AS team_a, greatest(team_home, team_away) AS team_b,
         CASE WHEN team_home < team_away THEN score_home ELSE score_away END AS a,
         CASE WHEN team_home < team_away THEN score_away ELSE score_home END AS b,
         team_home < team_away AS a_home
  FROM g)
SELECT team_a, team_b, count(*) AS played, count(*) FILTER (WHERE a > b) AS team_a_wins,
       count(*) FILTER (WHERE a < b) AS team_b_wins, count(*) FILTER (WHERE a = b) AS ties,
       count(*) FILTER (WHERE a_home) AS team_a_home_games
FROM k GROUP BY team_a, team_b
"""


def home_win_rate_by_season(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of played games won by the home side, per season."""
    g = _games(spark, base_dir).where(is_played())
    h, a = F.col("score_home"), F.col("score_away")
    return (g.groupBy(F.col("schedule_season").alias("season"))
            .agg(F.count(F.lit(1)).alias("played"),
                 F.count_if(h > a).alias("home_wins"),
                 F.count_if(h < a).alias("away_wins"),
                 F.count_if(h == a).alias("ties"))
            .withColumn("home_win_rate", F.col("home_wins") / F.col("played")))


HOME_WIN_RATE_BY_SEASON_SQL = """
SELECT schedule_season AS season, count(*) AS played,
       count(*) FILTER (WHERE score_home > score_away) AS home_wins,
       count(*) FILTER (WHERE score_home < score_away) AS away_wins,
       count(*) FILTER (WHERE score_home = score_away) AS ties,
       count(*) FILTER (WHERE score_home > score_away) / count(*) AS home_win_rate
FROM games WHERE score_home IS NOT NULL AND score_away IS NOT NULL
GROUP BY schedule_season
"""


def game_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Point differential, home-win label and result class per game."""
    g = _games(spark, base_dir)
    return g.select("game_id", point_differential().cast("int").alias("point_differential"),
                    home_win_label().alias("label"), result_class().alias("result"))


GAME_OUTCOMES_SQL = """
SELECT game_id, CAST(score_home - score_away AS INTEGER) AS point_differential,
       CAST(CASE WHEN score_home - score_away > 0 THEN 1 ELSE 0 END AS INTEGER) AS label,
       CASE WHEN score_home IS NULL OR score_away IS NULL THEN 'unplayed'
            WHEN score_home > score_away THEN 'home'
            WHEN score_home < score_away THEN 'away' ELSE 'tie' END AS result
FROM games
"""
