import numpy as np
import pandas as pd
import pytest

from matchlab.plans import catalog as C
from tests.helpers import assert_same_rows

# Boosting rounds: the laws below hold for any fit.
FEW_ROUNDS = 3


@pytest.mark.parametrize("job, sql", [(C.curated_games, C.CURATED_GAMES_SQL),
                                      ])
def test_jobs_match_their_sql(spark, small_dir, odd_dir, job, sql):
    for base in (small_dir, odd_dir):
        assert_same_rows(job(spark, base), sql, base)


def test_curated_quarantine_and_strict_dates(spark, odd_dir, tmp_path):
    out = C.curated_games(spark, odd_dir, str(tmp_path / "out"))
    left_out = spark.read.parquet(str(tmp_path / "out/quarantine"))
    assert out.groupBy("game_date", "home_id", "away_id").count().where("count > 1").isEmpty()
    assert left_out.where("reason is null").isEmpty() and not left_out.isEmpty()
    assert out.join(left_out, "game_id").isEmpty()
    with pytest.raises(Exception, match="date|day"):
        C.curated_games(spark, odd_dir, str(tmp_path / "strict"), strict=True)
