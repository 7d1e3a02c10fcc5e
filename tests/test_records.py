import pytest
from matchlab.plans import records as R
from tests.helpers import assert_same_rows

CASES = [
    (R.team_game_rows, R.TEAM_GAME_ROWS_SQL),
    (R.season_wins, R.SEASON_WINS_SQL),
    (R.period_wins, R.PERIOD_WINS_SQL),
    (R.season_wins_pivot, R.SEASON_WINS_PIVOT_SQL),
    (R.win_history, R.WIN_HISTORY_SQL),
    (R.games_involving_teams, R.GAMES_INVOLVING_TEAMS_SQL),
    (R.win_history_for_requests, R.WIN_HISTORY_FOR_REQUESTS_SQL),
    (R.franchise_season_wins, R.FRANCHISE_SEASON_WINS_SQL),
    (R.franchise_win_history_for_requests, R.FRANCHISE_WIN_HISTORY_FOR_REQUESTS_SQL),
    (R.season_standings, R.SEASON_STANDINGS_SQL),
    (R.head_to_head_records, R.HEAD_TO_HEAD_RECORDS_SQL),
    (R.home_win_rate_by_season, R.HOME_WIN_RATE_BY_SEASON_SQL),
    (R.game_outcomes, R.GAME_OUTCOMES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    import os
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(job(spark, base), sql, base)
