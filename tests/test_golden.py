"""A hand-worked case: five directory rows, nine games, every rule checked by value."""

import pytest

from matchlab.plans import catalog as C
from matchlab.plans import features as P
from matchlab.plans import records as R
from matchlab.sources.tables import GAMES_SCHEMA, TEAMS_SCHEMA

# Made-up directory: a former name, a current name of the same code, a row
# without a code, and no row at all for 'Delta'.
TEAMS = [(1, "Old Alpha", "AAA"), (2, "Alpha", "AAA"), (3, "Beta", "BBB"),
         (4, "Gamma", "CCC"), (5, "Nameless", None)]
# Made-up games: (id, date, season, home, score home, score away, away, spread, line).
GAMES = [
    (1, "9/12/1999", 1999, "Old Alpha", 20, 10, "Beta", -3.0, "40"),
    (2, "1/2/2000", 1999, "Alpha", 10, 10, "Gamma", None, None),
    (3, "09/10/2000", 2000, "Alpha", 30, 7, "Beta", -7.0, " "),
    (4, "9/10/2000", 2000, "Gamma", 14, 21, "Delta", -1.0, "38.5"),
    (5, "9/9/2001", 2001, "Alpha", 0, 3, "Gamma", -2.0, "42"),
    (6, "9/12/2004", 2004, "Alpha", 40, 20, "Beta", None, "50"),
    (7, "9/11/2005", 2005, "Beta", 17, 24, "Alpha", -5.0, "44"),
    (8, "9/18/2005", 2005, "Alpha", 25, 28, "Beta", -6.0, "47"),
    (9, "9/13/2015", 2015, "Alpha", None, None, "Gamma", None, None),
]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    d = tmp_path_factory.mktemp("golden")
    teams = [(r, n, n, c, None, "AFC", "", "AFC", "") for r, n, c in TEAMS]
    spark.createDataFrame(teams, TEAMS_SCHEMA).write.parquet(str(d / "teams.parquet"))
    games = [(g, dt, s, "1", False, h, sh, sa, a, "AAA", sp, line, "Field", False,
              60.0, 5.0, 50.0, None) for g, dt, s, h, sh, sa, a, sp, line in GAMES]
    spark.createDataFrame(games, GAMES_SCHEMA).write.parquet(str(d / "games.parquet"))
    spark.createDataFrame([(1, 7, "AAA", "BBB", "Alpha", "Beta",
                            __import__("datetime").datetime(2025, 9, 1),
                            __import__("datetime").datetime(2025, 9, 1))],
                          "request_id bigint, client_id bigint, home_team string, "
                          "away_team string, home_team_name string, away_team_name string, "
                          "requested_at timestamp, received_at timestamp") \
        .write.parquet(str(d / "matchups.parquet"))
    return str(d)


def test_directory(spark, base):
    rows = sorted(C.team_directory(spark, base, json_dir=f"{base}/dir_json").collect(),
                  key=lambda r: r.rank)
    assert [r.row_id for r in rows] == [1, 3, 4]
    assert rows[0].team_name == "Old Alpha" and rows[0].team_division is None


def test_feed_order(spark, base):
    rows = sorted(C.game_feed(spark, base, json_dir=f"{base}/feed_json").collect(),
                  key=lambda r: r.position)
    assert [r.game_id for r in rows] == [9, 8, 7, 6, 5, 3, 4, 2, 1]


def test_base_passes(spark, base):
    first = {r.game_id: r for r in P.training_table_base8(spark, base).collect()}
    assert len(first) == 9
    assert [first[g].spread_favorite for g in (2, 6, 9)] == [-4.0, -4.0, -4.0]
    assert first[2].over_under_line == 45.0 and first[9].over_under_line == 45.0
    assert first[3].over_under_line is None
    assert [first[g].label for g in range(1, 10)] == [1, 0, 1, 0, 0, 1, 0, 0, 0]
    # Away codes: AAA 0, BBB 1, CCC 2, no franchise ('nan') 3.
    assert [first[g].team_away_id for g in (7, 1, 2, 4)] == [0, 1, 2, 3]
    second = {r.game_id: r for r in P.training_table_base8_line_filled(spark, base).collect()}
    assert second[3].over_under_line == 44.5


def test_form_passes(spark, base):
    form12 = {r.game_id: r for r in P.training_table_form12(spark, base).collect()}
    assert [form12[g].team_home_id_last5_score_home for g in (1, 2, 3, 5, 6, 8, 9)] == \
        [20, 15, 20, 15, 20, 21, 23.75]
    assert form12[3].over_under_line == 45.0
    assert form12[4].team_away_id_last5_score_away == 0.0
    # Away codes with '0' for no franchise: '0' 0, AAA 1, BBB 2, CCC 3.
    assert [form12[g].team_away_id for g in (4, 7, 1, 2)] == [0, 1, 2, 3]
    form14 = {r.game_id: r for r in P.training_table_form14(spark, base).collect()}
    assert form14[4].team_away_id_last5_score_away == 21
    assert form14[3].over_under_line == 0.0


def test_five_season_wins(spark, base):
    rows = sorted(tuple(r) for r in R.win_history(spark, base, "Alpha", "Beta").collect())
    assert rows == [(1995, 0, 0), (2000, 2, 0), (2005, 1, 1), (2015, 0, 0)]
