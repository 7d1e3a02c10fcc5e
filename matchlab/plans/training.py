"""Training and evaluation of the home-win classifiers.

Five presets share one hash split (md5 of '42:<game_id>'; one fifth of the
hash range is the test side):

* ``forest_base8`` - random forest on the first-pass base features; rows whose
  line is still missing are left out;
* ``forest_base8_line_filled`` - the same on the second pass (median lines);
* ``boosted_form14`` - boosted trees on base features plus score and
  differential form;
* ``boosted_form12`` - boosted trees on base features plus score form: the
  model that match predictions use;
* ``boosted_form12_prior_games`` - the leak-free variant whose form comes only
  from earlier games.

The form of the form12 and form14 presets includes the game itself, whose
score also defines the label, so their test accuracy overstates forecasting
skill; the prior-games preset measures it honestly.

Fitted form12 states are kept per input in this process and saved under the
work folder, so one fit serves every scoring job of a run.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlab.functions.split import is_test_row
from matchlab.functions.values import home_win_label, is_played
from matchlab.operators import features as X
from matchlab.operators.metrics import class_report
from matchlab.operators.models import FittedModel, FittedState, fit, new_boosted, new_forest
from matchlab.session import new_run_dir
from matchlab.sources.tables import read_named

PRESETS = ["forest_base8", "forest_base8_line_filled", "boosted_form14", "boosted_form12",
           "boosted_form12_prior_games"]


@dataclass
class PresetRun:
    """A preset's table, fitted model and test-side predictions."""
    table: DataFrame
    fitted: FittedModel
    scored: DataFrame


def preset_table(games: DataFrame, teams: DataFrame, preset: str) -> tuple[DataFrame, list[str]]:
    """The training rows and feature list of ``preset``."""
    if preset == "forest_base8":
        t = X.training_base8(games, teams).where(F.col("over_under_line").isNotNull())
        return t, X.BASE8
    if preset == "forest_base8_line_filled":
        return X.training_base8_line_filled(games, teams), X.BASE8
    if preset == "boosted_form14":
        return X.training_form14(games, teams), X.FORM14
    if preset == "boosted_form12":
        return X.training_form12(games, teams)[0], X.FORM12
    if preset == "boosted_form12_prior_games":
        return X.training_form12(games, teams, include_current=False)[0], X.FORM12
    raise ValueError(f"unknown preset {preset!r}")


def estimator_for(preset: str, rounds: int | None = None):
    """The preset's estimator; ``rounds`` replaces its number of trees."""
    new = new_forest if preset.startswith("forest") else new_boosted
    return new() if rounds is None else new(rounds)


_RUNS: dict[tuple, PresetRun] = {}


def _input_key(games: DataFrame, teams: DataFrame) -> tuple:
    """The session and the input files with size and age: a changed file gives a new fit."""
    files = [tuple(r) for table in (games, teams) for r in table.select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct().collect()]
    return (games.sparkSession.sparkContext.applicationId, *sorted(files))


def run_preset(games: DataFrame, teams: DataFrame, preset: str,
               rounds: int | None = None) -> PresetRun:
    """Fit ``preset`` on the training side and score its test side (cached per input)."""
    key = (_input_key(games, teams), preset, rounds)
    if key not in _RUNS:
        table, feats = preset_table(games, teams, preset)
        table = table.persist()
        fitted = fit(table, feats, estimator_for(preset, rounds), ~is_test_row("game_id"))
        scored = fitted.score(table.where(is_test_row("game_id")))
        _RUNS[key] = PresetRun(table, fitted, scored)
    return _RUNS[key]


def release_fits() -> None:
    """Forget cached fits and free their cached training tables."""
    for run in _RUNS.values():
        run.table.unpersist()
    _RUNS.clear()
    _STATES.clear()


def evaluate(spark: SparkSession, base_dir: str, preset: str, rounds: int | None = None) -> DataFrame:
    """The test-side report of ``preset``."""
    games, teams = read_named(spark, base_dir, "games"), read_named(spark, base_dir, "teams")
    return class_report(run_preset(games, teams, preset, rounds).scored)


def train_forest_base8(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       rounds: int | None = None) -> DataFrame:
    """Fit and evaluate the 100-tree forest on first-pass base features; saves the fit."""
    games, teams = read_named(spark, base_dir, "games"), read_named(spark, base_dir, "teams")
    run = run_preset(games, teams, "forest_base8", rounds)
    target = out_dir or new_run_dir(spark, "forest_base8")
    spark.createDataFrame(
        [(i, f, m, s) for i, (f, m, s) in enumerate(run.fitted.scaling)],
        "feature_index int, feature string, mean double, scale double") \
        .write.mode("errorifexists").parquet(os.path.join(target, "scaling"))
    run.fitted.model.save(spark, os.path.join(target, "model"))
    return class_report(run.scored)


def train_forest_base8_line_filled(spark: SparkSession, base_dir: str, rounds: int | None = None) -> DataFrame:
    """Fit and evaluate the forest on base features with median-filled lines."""
    return evaluate(spark, base_dir, "forest_base8_line_filled", rounds)


def train_boosted_form14(spark: SparkSession, base_dir: str, rounds: int | None = None) -> DataFrame:
    """Fit and evaluate boosted trees on base plus score and differential form."""
    return evaluate(spark, base_dir, "boosted_form14", rounds)


def train_boosted_form12_prior_games(spark: SparkSession, base_dir: str, rounds: int | None = None) -> DataFrame:
    """Fit and evaluate the leak-free boosted model (form from earlier games only)."""
    return evaluate(spark, base_dir, "boosted_form12_prior_games", rounds)


# -------------------------------------------------------- the match model

_STATES: dict[tuple, str] = {}


def fit_match_state(games: DataFrame, teams: DataFrame, rounds: int | None = None) -> FittedState:
    """Fit the form12 model with its codes, scaling and latest form (unsaved)."""
    run = run_preset(games, teams, "boosted_form12", rounds)
    return FittedState(run.fitted, X.form12_vocabulary(games, teams), X.latest_form(games, teams))


def match_state(spark: SparkSession, base_dir: str, rounds: int | None = None,
                state_dir: str | None = None) -> FittedState:
    """The saved form12 state for the tables in ``base_dir``: fit and save once, then load."""
    games, teams = read_named(spark, base_dir, "games"), read_named(spark, base_dir, "teams")
    key = (_input_key(games, teams), rounds)
    path = state_dir or _STATES.get(key)
    if path is None or not _saved(spark, path):
        path = path or new_run_dir(spark, "match_model")
        fit_match_state(games, teams, rounds).save(path)
        _STATES[key] = path
    return FittedState.load(spark, path)


def _saved(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(os.path.join(path, "scaling")).inputFiles()
        return True
    except Exception:
        return False


def train_boosted_form12(spark: SparkSession, base_dir: str, rounds: int | None = None) -> DataFrame:
    """Fit and evaluate the match model; its state is saved for scoring."""
    match_state(spark, base_dir, rounds)
    return evaluate(spark, base_dir, "boosted_form12", rounds)


def compare_model_presets(spark: SparkSession, base_dir: str, rounds: int | None = None) -> DataFrame:
    """Test rows, accuracy and macro F1 of every preset on the shared split."""
    games, teams = read_named(spark, base_dir, "games"), read_named(spark, base_dir, "teams")
    # A fit is a long row of short jobs, which leave cores idle; side by side they fill them.
    fitted = inheritable_thread_target(spark)(lambda preset: run_preset(games, teams, preset, rounds))
    with ThreadPoolExecutor(len(PRESETS)) as pool:
        runs = list(pool.map(fitted, PRESETS))
    parts = []
    for preset, run in zip(PRESETS, runs):
        parts.append(class_report(run.scored).where(F.col("class") == "macro avg").select(
            F.lit(preset).alias("preset"), F.col("support").alias("test_rows"),
            "accuracy", F.col("f1").alias("macro_f1")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------ baseline rule

def favourite_rule_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report of the rule 'the home side wins when it is the betting favourite'."""
    games, teams = read_named(spark, base_dir, "games"), read_named(spark, base_dir, "teams")
    pairs = (
        teams.where(F.col("team_name").isNotNull() & F.col("team_id").isNotNull())
        .select(F.col("team_name").alias("_n"), F.col("team_id").alias("_c"),
                F.lit(1).alias("_fav")).distinct())
    g = games.where(is_played())
    on = (g["team_home"] == pairs["_n"]) & (g["team_favorite_id"] == pairs["_c"])
    scored = g.join(pairs, on, "left").select(
        home_win_label().alias("label"), F.coalesce("_fav", F.lit(0)).alias("prediction"))
    return class_report(scored)


FAVOURITE_RULE_REPORT_SQL = """
WITH g AS (
  SELECT CASE WHEN score_home > score_away THEN 1 ELSE 0 END AS y,
         CASE WHEN EXISTS (SELECT 1 FROM teams t WHERE t.team_name = games.team_home
                           AND t.team_id = games.team_favorite_id) THEN 1 ELSE 0 END AS p
  FROM games WHERE score_home IS NOT NULL AND score_away IS NOT NULL),
c AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE y = 1 AND p = 1) AS tp1, count(*) FILTER (WHERE y = 0 AND p = 0) AS tp0,
         count(*) FILTER (WHERE y = 0 AND p = 1) AS fp1, count(*) FILTER (WHERE y = 1 AND p = 0) AS fp0,
         count(*) FILTER (WHERE y = 1) AS s1, count(*) FILTER (WHERE y = 0) AS s0 FROM g),
m AS (
  SELECT *, CASE WHEN tp0 + fp0 = 0 THEN 0 ELSE tp0 / (tp0 + fp0) END AS p0,
         CASE WHEN s0 = 0 THEN 0 ELSE tp0 / s0 END AS r0,
         CASE WHEN tp1 + fp1 = 0 THEN 0 ELSE tp1 / (tp1 + fp1) END AS p1,
         CASE WHEN s1 = 0 THEN 0 ELSE tp1 / s1 END AS r1,
         CASE WHEN n = 0 THEN 0 ELSE (tp0 + tp1) / n END AS acc FROM c),
f AS (
  SELECT *, CASE WHEN p0 + r0 = 0 THEN 0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
         CASE WHEN p1 + r1 = 0 THEN 0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1 FROM m)
SELECT '0' AS class, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support, acc AS accuracy FROM f
UNION ALL SELECT '1', p1, r1, f1, s1, acc FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n, acc FROM f
UNION ALL SELECT 'weighted avg',
  CASE WHEN n = 0 THEN 0 ELSE (p0 * s0 + p1 * s1) / n END,
  CASE WHEN n = 0 THEN 0 ELSE (r0 * s0 + r1 * s1) / n END,
  CASE WHEN n = 0 THEN 0 ELSE (f0 * s0 + f1 * s1) / n END, n, acc FROM f
"""
