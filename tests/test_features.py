import os

import pytest

from matchlab.plans import features as P
from tests.helpers import assert_same_rows

CASES = [
    (P.feature_medians, P.FEATURE_MEDIANS_SQL),
    (P.feature_null_counts, P.FEATURE_NULL_COUNTS_SQL),
    (P.home_form_rolling, P.HOME_FORM_ROLLING_SQL),
    (P.away_form_rolling, P.AWAY_FORM_ROLLING_SQL),
    (P.rolling_form_prior_games, P.ROLLING_FORM_PRIOR_GAMES_SQL),
    (P.train_test_assignment, P.TRAIN_TEST_ASSIGNMENT_SQL),
    (P.train_test_assignment_exact, P.TRAIN_TEST_ASSIGNMENT_EXACT_SQL),
    (P.training_table_base8, P.TRAINING_TABLE_BASE8_SQL),
    (P.training_table_base8_line_filled, P.TRAINING_TABLE_BASE8_LINE_FILLED_SQL),
    (P.training_table_form12, P.TRAINING_TABLE_FORM12_SQL),
    (P.team_code_vocabulary, P.TEAM_CODE_VOCABULARY_SQL),
    (P.latest_form_per_team, P.LATEST_FORM_PER_TEAM_SQL),
    (P.feature_scaling_stats, P.FEATURE_SCALING_STATS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(job(spark, base), sql, base)


def test_approx_medians_rank_error(spark, small_dir):
    from matchlab.operators import features as X
    approx = {r.feature: r for r in P.feature_medians_approx(spark, small_dir).collect()}
    exact = {r.feature: r for r in P.feature_medians(spark, small_dir).collect()}
    assert approx.keys() == exact.keys()
    games = spark.read.parquet(f"{small_dir}/games.parquet")
    values = {}
    for r in X.numeric_features(games).where("value IS NOT NULL").collect():
        values.setdefault(r.feature, []).append(r.value)
    for name, row in approx.items():
        assert row.non_null == exact[name].non_null == len(values[name])
        ordered = sorted(values[name])
        n = len(ordered)
        # Some rank holding the approximate median lies within 0.01 n of n / 2.
        lo = min(i for i, v in enumerate(ordered) if v == row.median)
        hi = max(i for i, v in enumerate(ordered) if v == row.median)
        assert lo - 0.01 * n <= n / 2 <= hi + 1 + 0.01 * n


def test_form14_consistent(spark, small_dir):
    from matchlab.operators import features as X
    form14 = P.training_table_form14(spark, small_dir)
    assert form14.columns == ["game_id"] + X.FORM14 + ["label"]
    base = P.training_table_base8(spark, small_dir)
    assert form14.count() == base.count()
    bad = form14.join(base.select("game_id", base.label.alias("b_label")).distinct(), "game_id") \
        .where("label <> b_label").count()
    assert bad == 0
    nulls = form14.where(" OR ".join(f"{c} IS NULL" for c in X.FORM14)).count()
    assert nulls == 0


def test_split_share(spark, small_dir):
    rows = P.train_test_assignment(spark, small_dir).collect()
    share = sum(r.is_test for r in rows) / len(rows)
    assert 0.18 < share < 0.22
