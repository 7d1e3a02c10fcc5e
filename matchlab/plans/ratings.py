"""Strength before each game, and what it says about titles and bets.

Ratings and form are brought forward day by day within a league, so that a
game's values hold only what was known before its day. They feed the chances
to finish first and a season-by-season test of bets against the point spread.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlab.functions.values import is_played, mdy_date, nan_to_null
from matchlab.operators.leagues import leagues
from matchlab.plans.seasons import real_games
from matchlab.session import new_run_dir
from matchlab.sources.files import materialize, write_parquet
from matchlab.sources.tables import read_tables

#: Rating of a code without results, points that a game moves at most, and the rating
#: difference at which one side is ten times as likely to win.
FIRST_RATING, STEP, TENFOLD = 1500.0, 20.0, 400.0
#: How much of the form a new game replaces.
FORM_SHARE = 0.2
STRENGTH = ["home_rating", "away_rating", "home_form", "away_form"]


def dated_games(spark: SparkSession, base_dir: str) -> DataFrame:
    """Real games with a readable day: one row per game between two different codes."""
    games, teams = read_tables(spark, base_dir, "games", "teams")
    return (real_games(games, teams, ["schedule_playoff", "stadium_neutral"])
            .withColumn("game_date", mdy_date("schedule_date")).where("game_date is not null"))


def bring_forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add both sides' strength to games that are sorted by league and day.

    A day's results count from the next day on. Only the current league's codes
    are held, whatever the number of games.
    """
    known: dict[str, tuple[float, float]] = {}
    results: list[tuple[str, float, float]] = []
    today = None
    for batch in batches:
        out = []
        columns = [batch.column(c).to_pylist() for c in ("league", "game_date", "home_id", "away_id", "margin")]
        for league, day, home, away, margin in zip(*columns):
            if (league, day) != today:
                for code, change, own_margin in results:
                    rating, form = known.get(code, (FIRST_RATING, 0.0))
                    known[code] = rating + change, form + FORM_SHARE * (own_margin - form)
                results.clear()
                if today and league != today[0]:
                    known.clear()
                today = league, day
            (one, one_form), (other, other_form) = (known.get(code, (FIRST_RATING, 0.0)) for code in (home, away))
            out.append((one, other, one_form, other_form))
            if margin is not None:
                expected = 1 / (1 + 10 ** ((other - one) / TENFOLD))
                change = STEP * ((margin > 0) + 0.5 * (margin == 0) - expected)
                results += [(home, change, margin), (away, -change, -margin)]
        values = np.array(out, float).reshape(-1, len(STRENGTH)).T
        yield pa.RecordBatch.from_arrays([batch.column("game_id"), *map(pa.array, values)], ["game_id", *STRENGTH])


def rated_games(games: DataFrame) -> DataFrame:
    """``games`` (one row per game, see :func:`dated_games`) with both sides' rating and form before the day.

    Form is a mean of point margins that favours recent games. Leagues are
    rated side by side; one league is a single pass in order of days.
    """
    games = materialize(games, new_run_dir(games.sparkSession, "dated_games"))
    named = leagues(games.select("home_id", "away_id")).withColumnRenamed("team_id", "home_id")
    ordered = (games.join(named, "home_id")
               .select("league", "game_date", "game_id", "home_id", "away_id",
                       (F.col("score_home") - F.col("score_away")).alias("margin"))
               .repartition("league").sortWithinPartitions("league", "game_date", "game_id"))
    strength = ordered.mapInArrow(bring_forward, "game_id long, " + ", ".join(f"{c} double" for c in STRENGTH))
    return games.join(strength, "game_id")


def pregame_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both sides' rating before every game, played or not, by all results of earlier days."""
    return rated_games(dated_games(spark, base_dir)).select(
        "game_id", "game_date", "home_id", "away_id", "home_rating", "away_rating")


# ------------------------------------------------------------ first place

#: Simulated seasons per league; a chance is then off by 0.0025 on average at most.
SEASONS = 40_000
#: Results simulated at a time.
BLOCK_RESULTS = 1 << 22


def win_chance() -> Column:
    """The home side's chance to win, by the ratings before the game."""
    return 1 / (1 + F.pow(F.lit(10.0), (F.col("away_rating") - F.col("home_rating")) / TENFOLD))


def league_chances(key: tuple, games: pd.DataFrame) -> pd.DataFrame:
    """One league's table: open games (``won`` is null) are played out again and again."""
    codes, sides = np.unique(games[["home_id", "away_id"]].to_numpy(str), return_inverse=True)
    sides = sides.reshape(-1, 2)
    won, chance = games["won"].to_numpy(float), games["chance"].to_numpy(float)
    still_open = np.isnan(won)
    wins = np.bincount(sides[won > 0, 0], minlength=len(codes)) + np.bincount(sides[won < 0, 1], minlength=len(codes))
    home, away = sides[still_open].T
    chance = chance[still_open]
    expected = np.bincount(home, chance, len(codes)) + np.bincount(away, 1 - chance, len(codes))
    rng, first = np.random.default_rng(20), np.zeros(len(codes))
    block = max(1, min(SEASONS, BLOCK_RESULTS // (len(home) + len(codes))))
    done = 0
    while done < SEASONS:
        n = min(block, SEASONS - done)
        winner = np.where(rng.random((n, len(home))) < chance, home, away) + np.arange(n)[:, None] * len(codes)
        total = wins + np.bincount(winner.ravel(), minlength=n * len(codes)).reshape(n, -1)
        top = total == total.max(axis=1, keepdims=True)
        first += (top / top.sum(axis=1, keepdims=True)).sum(axis=0)
        done += n
    return pd.DataFrame({"season": games["season"].iloc[0], "team_id": codes, "wins": wins,
                         "remaining": np.bincount(np.r_[home, away], minlength=len(codes)),
                         "expected_wins": wins + expected, "first_place_chance": first / SEASONS})


def first_place_chances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each franchise's chance to have the most wins of its league in the latest regular season.

    Open games are decided one by one by the ratings before them. Codes that
    share first place share its chance.
    """
    games = rated_games(dated_games(spark, base_dir)).where("not schedule_playoff")
    latest = games.agg(F.max("season")).first()[0]
    h, a = F.col("score_home"), F.col("score_away")
    season = materialize(
        games.where(F.col("season") == F.lit(latest)).where(is_played() | h.isNull() & a.isNull())
        .select("season", "home_id", "away_id", F.sign(h - a).alias("won"), win_chance().alias("chance")),
        new_run_dir(spark, "latest_season"))
    named = leagues(season).withColumnRenamed("team_id", "home_id")
    return season.join(named, "home_id").groupBy("league").applyInPandas(
        league_chances, """season int, team_id string, wins long, remaining long, expected_wins double,
                           first_place_chance double""")


# ------------------------------------------------------------ spread bets

#: Inputs of the expected margin beyond the spread.
BET_INPUTS = ["one", "handicap", "rating_lead", "form_lead", "neutral", "total_line"]
#: Keeps weights small while there are few games.
RIDGE = 10.0


def bets(games: DataFrame) -> DataFrame:
    """A pick per played game with a handicap, each season's by a model of earlier seasons.

    The model is a linear fit of how far the home side beats the spread. Its
    sums of products are added up per season in one pass; a season's weights
    come from the sums of the seasons before it, missing total lines from their mean.
    """
    spread, favourite, line = nan_to_null("spread_favorite"), F.col("team_favorite_id"), F.col("over_under_line")
    handicap = (F.when(favourite == F.col("home_id"), spread).when(favourite == F.col("away_id"), -spread)
                .when((favourite == "PICK") & spread.isNotNull(), 0.0))
    rows = games.where(is_played()).select(
        "game_id", "season", handicap.alias("handicap"), F.lit(1.0).alias("one"),
        ((F.col("home_rating") - F.col("away_rating")) / 100).alias("rating_lead"),
        ((F.col("home_form") - F.col("away_form")) / 10).alias("form_lead"),
        F.coalesce(F.col("stadium_neutral").cast("double"), F.lit(0.0)).alias("neutral"),
        ((nan_to_null(line.try_cast("double")) - 40) / 10).alias("total_line"),
        (F.col("score_home") + handicap - F.col("score_away")).cast("double").alias("edge")).where("handicap is not null")
    rows = materialize(rows, new_run_dir(games.sparkSession, "bets"))

    columns = [*BET_INPUTS, "edge"]
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    # A missing line adds nothing here; its mean is put in when the sums are used.
    known = {c: F.coalesce(F.col(c), F.lit(0.0)) for c in columns}
    missing = F.col("total_line").isNull().cast("double")
    sums = rows.groupBy("season").agg(
        *[F.sum(known[a] * known[b]).alias(f"{a}*{b}") for a, b in pairs],
        *[F.sum(missing * known[c]).alias(f"missing*{c}") for c in columns]).orderBy("season").collect()
    weights, total = [], None
    for season in sums:
        if total is not None:
            mean = total["one*total_line"] / max(total["one*one"] - total["missing*one"], 1)
            weights.append((season["season"], float(mean), solve(total, mean)))
        total = {k: v + (total[k] if total else 0) for k, v in season.asDict().items() if k != "season"}
    fitted = games.sparkSession.createDataFrame(weights, "season int, mean_line double, weights array<double>")
    expected = sum((F.coalesce(F.col(c), F.col("mean_line")) * F.col("weights")[i] for i, c in enumerate(BET_INPUTS)), F.lit(0.0))
    home = expected > 0
    result = (F.when(F.col("edge") == 0, "pushed").when((F.col("edge") > 0) == home, "won").otherwise("lost"))
    return rows.join(fitted, "season").select("game_id", "season", "handicap",
                                              F.when(home, "home").otherwise("away").alias("pick"), result.alias("result"))


def solve(total: dict[str, float], mean_line: float) -> list[float]:
    """Weights of the inputs, from sums of products in which missing lines count as 0."""
    columns = [*BET_INPUTS, "edge"]
    products = np.array([[total.get(f"{a}*{b}", total.get(f"{b}*{a}")) for b in columns] for a in columns], float)
    filled, line = np.array([total[f"missing*{c}"] for c in columns]) * mean_line, columns.index("total_line")
    products[line] += filled
    products[:, line] += filled
    products[line, line] += total["missing*one"] * mean_line ** 2
    n = len(BET_INPUTS)
    return np.linalg.solve(products[:n, :n] + RIDGE * np.eye(n), products[:n, n]).tolist()


def spread_bet_backtest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bets against the point spread, season by season, by what was known before each game.

    Writes the bets and, per season, how many were won, lost and pushed.
    """
    target = out_dir or new_run_dir(spark, "spread_bets")
    placed = write_parquet(bets(rated_games(dated_games(spark, base_dir))), os.path.join(target, "bets"))
    won, lost = F.count_if(F.col("result") == "won"), F.count_if(F.col("result") == "lost")
    write_parquet(placed.groupBy("season").agg(
        won.alias("won"), lost.alias("lost"), F.count_if(F.col("result") == "pushed").alias("pushed"),
        (won / F.nullif(won + lost, F.lit(0))).alias("share_won")), os.path.join(target, "report"))
    return placed
