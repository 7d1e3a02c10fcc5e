import hashlib
import os
import threading
from datetime import datetime

import pytest
from matchlab.plans import features, training as T
from matchlab.sources.tables import SCHEMAS

# Boosting rounds for the law tests below: the laws hold for any fit.
FEW_ROUNDS = 10


def test_presets_are_fitted_side_by_side(spark, small_dir, monkeypatch):
    scored = spark.createDataFrame([(1, 1), (0, 1)], "label int, prediction int")
    all_begun = threading.Barrier(len(T.PRESETS))

    def fit(games, teams, preset, rounds):
        all_begun.wait(timeout=20)
        return T.PresetRun(None, None, scored)

    monkeypatch.setattr(T, "run_preset", fit)
    assert [r.preset for r in T.compare_model_presets(spark, small_dir).collect()] == T.PRESETS


@pytest.fixture(scope="module")
def state(spark, small_dir):
    return T.match_state(spark, small_dir, rounds=FEW_ROUNDS)


def test_release_fits(spark, small_dir):
    games = spark.read.parquet(f"{small_dir}/games.parquet")
    teams = spark.read.parquet(f"{small_dir}/teams.parquet")
    first = T.run_preset(games, teams, "boosted_form12", rounds=2)
    assert T.run_preset(games, teams, "boosted_form12", rounds=2) is first
    T.release_fits()
    assert T.run_preset(games, teams, "boosted_form12", rounds=2) is not first


@pytest.fixture(scope="module")
def few_games():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("job, table", [
    (T.train_forest_base8, "base8"), (T.train_forest_base8_line_filled, "base8_line_filled"),
    (T.train_boosted_form14, "form14"), (T.train_boosted_form12, "form12"),
    (T.train_boosted_form12_prior_games, "form12")], ids=lambda x: getattr(x, "__name__", ""))
def test_presets_are_judged_on_the_hashed_fifth(spark, few_games, job, table):
    report = {r["class"]: r for r in job(spark, few_games, rounds=2).collect()}
    rows = getattr(features, f"training_table_{table}")(spark, few_games)
    if job is T.train_forest_base8:
        rows = rows.where("over_under_line is not null")
    held = [r.label for r in rows.select("game_id", "label").collect()
            if int(hashlib.md5(f"42:{r.game_id}".encode()).hexdigest()[:8], 16) < 2 ** 32 / 5]
    assert (report["0"].support, report["1"].support) == (held.count(0), held.count(1))
    assert report["macro avg"].support == len(held) > 300


def test_all_presets_side_by_side(spark, few_games):
    rows = {r.preset: r for r in T.compare_model_presets(spark, few_games, rounds=2).collect()}
    assert list(rows) == T.PRESETS
    for preset, r in rows.items():
        report = T.evaluate(spark, few_games, preset, rounds=2).where("class = 'macro avg'").first()
        assert (r.test_rows, r.accuracy, r.macro_f1) == (report.support, report.accuracy, report.f1)


def test_a_small_forest_beats_the_majority_class(spark, small_dir):
    report = {r["class"]: r for r in T.train_forest_base8(spark, small_dir, rounds=10).collect()}
    majority = max(report["0"].support, report["1"].support) / report["macro avg"].support
    assert report["0"].accuracy > majority


@pytest.fixture
def small_service(spark, tmp_path):
    """Made-up tables: the Reds (RED) host the Blues (BLU), once called the Navies, in two periods."""
    day = datetime(2025, 3, 1)
    games = [(n, f"9/{n}/{2001 if n < 5 else 2006}", 2001 if n < 5 else 2006, "Reds", "Blues", 20 + n, 24) for n in range(1, 11)]
    games.append((11, "10/1/2006", 2006, "Blues", "Reds", 3, 30))
    tables = {
        "teams": [(1, "Reds", None, "RED"), (2, "Blues", None, "BLU"), (3, "Navies", None, "BLU")],
        "games": [(i, d, s, "1", False, h, sh, sa, a, "RED", -3.0, "40", "Park", False, 60.0, 5.0, 50.0)
                  for i, d, s, h, a, sh, sa in games],
        "accounts": [(7, "ann")],
        "matchups": [(1, 7, "RED", "BLU", "Reds", "Blues", day, day), (1, 7, "RED", "BLU", "Reds", "Blues", day, day),
                     (2, 8, "RED", "BLU", "Reds", "Blues", day, day), (3, 7, "red", "BLU", "Reds", "Blues", day, day),
                     (4, 7, "RED", "BLU", None, "Nobody", day, day), (5, 7, "XXX", None, "Greens", "Navies", day, day)],
        "predictions": [(4, 7, "Reds", "Blues", "RED", None, "01/01/2025")]}
    for name, rows in tables.items():
        width = len(SCHEMAS[name])
        spark.createDataFrame([r + (None,) * (width - len(r)) for r in rows], SCHEMAS[name]).write.parquet(
            str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)
