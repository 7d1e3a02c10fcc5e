from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from matchlab.operators.leagues import leagues
from matchlab.plans import ratings as R


def plain_ratings(games):
    """Ratings before each game's day, all leagues in one pass over the days."""
    rating, out, days = defaultdict(lambda: 1500.0), {}, defaultdict(list)
    for game in games:
        days[game[1]].append(game)
    for day in sorted(days):
        change = defaultdict(float)
        for game_id, _, home, away, sh, sa in days[day]:
            out[game_id] = (day, home, away, rating[home], rating[away])
            if sh is not None and sa is not None:
                step = 20 * ((sh > sa) + (sh == sa) / 2 - 1 / (1 + 10 ** ((rating[away] - rating[home]) / 400)))
                change[home] += step
                change[away] -= step
        for code, c in change.items():
            rating[code] += c
    return out


def test_leagues_are_linked_by_chains(spark):
    pairs = [(f"a{n:03}", f"a{n + 1:03}") for n in range(60)] + [("z", "b"), ("b", "y"), ("c", "c"), (None, "b")]
    got = dict(map(tuple, leagues(spark.createDataFrame(pairs, "home_id string, away_id string")).collect()))
    assert got == {**{f"a{n:03}": "a000" for n in range(61)}, "z": "b", "b": "b", "y": "b", "c": "c"}
    assert leagues(spark.createDataFrame([], "home_id string, away_id string")).count() == 0


def test_first_place_of_a_small_league(spark, monkeypatch):
    # Made-up league: A has two wins, B and C one each; A and B meet once more, C can't reach A if A wins.
    games = [("A", "B", 1.0, 0.5), ("A", "C", 1.0, 0.5), ("B", "C", 1.0, 0.5), ("C", "B", 1.0, 0.5), ("B", "A", None, 0.75),
             ("D", "A", -1.0, 0.5)]
    rows = spark.createDataFrame([(2024, *g) for g in games], "season int, home_id string, away_id string, won double, chance double")
    got = {r.team_id: r for r in R.league_chances((), rows.toPandas()).itertuples()}
    assert [(c, got[c].wins, got[c].remaining, got[c].expected_wins) for c in "ABCD"] == [
        ("A", 3, 1, 3.25), ("B", 1, 1, 1.75), ("C", 1, 0, 1.0), ("D", 0, 0, 0.0)]
    assert got["A"].first_place_chance == 1 and got["B"].first_place_chance == 0
    level = spark.createDataFrame([(2024, "A", "B", 1.0, 0.5), (2024, "B", "A", None, 0.75)], rows.schema).toPandas()
    monkeypatch.setattr(R, "BLOCK_RESULTS", 1000)
    chance = R.league_chances((), level).set_index("team_id").first_place_chance
    assert chance["A"] == pytest.approx(0.25 + 0.375, abs=0.02) and chance.sum() == pytest.approx(1)


def test_first_place_chances_follow_their_laws(spark, small_dir):
    rows = R.first_place_chances(spark, small_dir).collect()
    assert len({r.team_id for r in rows}) == len(rows) > 0 and len({r.season for r in rows}) == 1
    named = {r.team_id: r.league for r in leagues(R.dated_games(spark, small_dir)).collect()}
    by_league = defaultdict(list)
    for r in rows:
        by_league[named[r.team_id]].append(r)
    for table in by_league.values():
        assert sum(r.first_place_chance for r in table) == pytest.approx(1)
        lead = max(r.wins for r in table)
        assert all(r.first_place_chance == 0 for r in table if r.wins + r.remaining < lead)
        assert sum(r.expected_wins - r.wins for r in table) == pytest.approx(sum(r.remaining for r in table) / 2)


def test_bets_use_only_what_was_known(spark, small_dir, tmp_path):
    placed = {r.game_id: r for r in R.spread_bet_backtest(spark, small_dir, str(tmp_path)).collect()}
    games = R.dated_games(spark, small_dir)
    facts = {r.game_id: r for r in games.where("score_home is not null and score_away is not null").collect()}
    with_spread = [r for r in facts.values() if r.spread_favorite is not None and r.spread_favorite == r.spread_favorite
                   and r.team_favorite_id in (r.home_id, r.away_id, "PICK")]
    first = min(r.season for r in with_spread)
    assert placed.keys() == {r.game_id for r in with_spread if r.season > first}
    for r in placed.values():
        edge = facts[r.game_id].score_home + r.handicap - facts[r.game_id].score_away
        assert r.result == ("pushed" if edge == 0 else "won" if (edge > 0) == (r.pick == "home") else "lost")
    report = spark.read.parquet(str(tmp_path / "report")).collect()
    assert sum(r.won + r.lost + r.pushed for r in report) == len(placed)

    season = 2010
    day = sorted(r.game_date for r in facts.values() if r.season == season)[40]
    later = (F.col("season") > season) | ((F.col("season") == season) & (F.col("game_date") >= F.lit(day)))
    changed = games.withColumn("score_home", F.when(later & F.col("score_home").isNotNull(), 99).otherwise(F.col("score_home")))
    again = {r.game_id: r.pick for r in R.bets(R.rated_games(changed)).collect()}
    same = [g for g, r in placed.items() if r.season < season or r.season == season and facts[g].game_date <= day]
    assert len(same) > 50 and all(placed[g].pick == again[g] for g in same) and isinstance(day, date)
