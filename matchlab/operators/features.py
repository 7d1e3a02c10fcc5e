"""Feature preparation for the home-win models.

The training table is built in the same steps for every preset:

1. keep games with a readable M/D/YYYY date, NaN as null;
2. fill spread and weather gaps with exact column medians;
3. read the over/under text as a number (preset rules for the rest);
4. resolve both sides' names to franchise codes with a left join
   (a name on several directory rows repeats the game);
5. optionally add rolling five-game form per code and side;
6. number each side's codes in code-point order.

Medians are exact: a grouped percentile whose buffer holds one entry per
distinct value, which suits these few-valued columns. The approximate variant
uses ``percentile_approx`` with a bounded rank error for any cardinality.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlab.functions.values import (
    DEFAULT_LINE, home_win_label, line_is_missing, line_value, mdy_date, mdy_date_strict,
    nan_to_null)
from matchlab.operators.ordering import HOT_KEY_ROWS, hot_keys, id_block, rolling_mean
from matchlab.session import new_run_dir
from matchlab.sources.files import materialize

# Numeric columns filled with their median before training.
MEDIAN_FILLED = ["spread_favorite", "weather_temperature", "weather_wind_mph",
                 "weather_humidity"]
# The eight base features, in model order.
BASE8 = ["team_home_id", "team_away_id", "spread_favorite", "over_under_line",
         "weather_temperature", "weather_wind_mph", "weather_humidity", "stadium_neutral"]
# Rolling form columns of the form12 preset, in model order.
FORM4 = ["team_home_id_last5_score_home", "team_home_id_last5_score_away",
         "team_away_id_last5_score_home", "team_away_id_last5_score_away"]
FORM12 = BASE8 + FORM4
# Rolling form columns of the form14 preset, in model order.
FORM6 = ["team_home_id_last5_score_home", "team_home_id_last5_score_away",
         "team_home_id_last5_point_differential", "team_away_id_last5_score_home",
         "team_away_id_last5_score_away", "team_away_id_last5_point_differential"]
FORM14 = BASE8 + FORM6
# Games in a rolling form window.
FORM_GAMES = 5
# Code text standing for "no franchise" in the first passes and in form12.
NO_CODE_FIRST_PASSES = "nan"
NO_CODE_FORM12 = "0"


def numeric_features(games: DataFrame) -> DataFrame:
    """(feature, value) rows of the median-filled columns and the line value."""
    entries = [F.struct(F.lit(c).alias("feature"), nan_to_null(c).alias("value"))
               for c in MEDIAN_FILLED]
    entries.append(F.struct(F.lit("over_under_line").alias("feature"),
                            line_value("over_under_line").alias("value")))
    return games.select(F.inline(F.array(*entries)))


def exact_medians(values: DataFrame) -> DataFrame:
    """(feature, non_null, median) from (feature, value) rows, nulls skipped."""
    return (values.groupBy("feature")
            .agg(F.count("value").alias("non_null"), F.median("value").alias("median")))


def approx_medians(values: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """(feature, non_null, median) with a rank error of at most n / ``accuracy``."""
    return (values.groupBy("feature")
            .agg(F.count("value").alias("non_null"),
                 F.percentile_approx("value", 0.5, accuracy).alias("median")))


def kept_games(games: DataFrame, strict: bool = False) -> DataFrame:
    """Games with a valid M/D/YYYY date (``game_date``) and NaN doubles as null.

    Rows whose date is not a readable day are left out; with ``strict`` such a
    row fails the job instead (a null date still just drops the row).
    """
    cols = []
    for c in games.columns:
        cols.append(nan_to_null(c).alias(c) if c in MEDIAN_FILLED else F.col(c))
    parse = mdy_date_strict if strict else mdy_date
    return (games.select(*cols, parse("schedule_date").alias("game_date"))
            .where(F.col("game_date").isNotNull()))


def fill_medians(kept: DataFrame, columns: Sequence[str] = tuple(MEDIAN_FILLED),
                 fit_on: Column | None = None) -> DataFrame:
    """Fill each column's nulls with its exact median over ``kept``, or over its ``fit_on`` rows.

    The medians are one aggregate row, computed by one job and applied as
    literals; a column without values keeps its nulls.
    """
    stats = (kept if fit_on is None else kept.where(fit_on)).agg(*[F.median(c).alias(c) for c in columns]).first()
    out = [F.coalesce(F.col(c), F.lit(stats[c]).cast("double")).alias(c)
           if c in columns and stats[c] is not None else F.col(c)
           for c in kept.columns]
    return kept.select(*out)


def line_first_pass() -> Column:
    """Line for the first passes: missing tokens give 45, other text its number or null."""
    c = F.col("over_under_line")
    return F.when(line_is_missing(c), F.lit(DEFAULT_LINE)).otherwise(line_value(c))


def line_form12() -> Column:
    """Line for form12: anything that is not a number gives 45."""
    return F.coalesce(line_value("over_under_line"), F.lit(DEFAULT_LINE))


def with_team_ids(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Left-join both sides' names to directory codes, keeping directory order.

    Adds ``team_home_id``/``team_away_id`` and the matched directory rows'
    ``_home_row``/``_away_row``, which order repeated copies of one game.
    """
    lookup = (
        teams.where(F.col("team_name").isNotNull()).select("team_name", "team_id", "row_id"))
    home = lookup.select(F.col("team_name").alias("_hn"), F.col("team_id").alias("team_home_id"),
                         F.col("row_id").alias("_home_row"))
    away = lookup.select(F.col("team_name").alias("_an"), F.col("team_id").alias("team_away_id"),
                         F.col("row_id").alias("_away_row"))
    out = games.join(home, games["team_home"] == home["_hn"], "left").drop("_hn")
    return out.join(away, out["team_away"] == away["_an"], "left").drop("_an")


# Order of rows within one code's rolling window.
FORM_ORDER = ["game_date", "game_id", "_home_row", "_away_row"]


def add_code_form(df: DataFrame, stats: dict[str, str], include_current: bool = True,
                  stage: bool = True) -> DataFrame:
    """Rolling means per code and side, named ``<side id>_last5_<stat>``.

    ``stats`` maps a stat name to the column averaged; rows whose code is null
    get null form. With ``stage`` the input is first written as a Parquet
    table in the shared work folder, so the per-side steps (and their hot-key
    checks) scan that copy instead of recomputing the cleaning and joins;
    callers whose input already reads such a copy pass ``stage=False``.
    """
    out = materialize(df, new_run_dir(df.sparkSession, "form_input")) if stage else df
    sides = ("team_home_id", "team_away_id")
    # Key counts come from the input itself, not from the first side's output.
    hot = {side: hot_keys(out.where(F.col(side).isNotNull()), [side], HOT_KEY_ROWS).collect()
           for side in sides}
    for side in sides:
        names = {f"{side}_last5_{s}": c for s, c in stats.items()}
        has_code = out.where(F.col(side).isNotNull()).withColumn("_block", id_block("game_id"))
        no_code = out.where(F.col(side).isNull()).select(
            "*", *[F.lit(None).cast("double").alias(n) for n in names])
        rolled = rolling_mean(has_code, [side], FORM_ORDER, names, n=FORM_GAMES,
                              include_current=include_current, split=["game_date", "_block"],
                              hot=hot[side])
        out = rolled.drop("_block").unionByName(no_code)
    return out


def code_values(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """(category, value, code): each category's distinct texts numbered from 0.

    Codes follow code-point order. The distinct values of a category are
    bounded by the directory and venue lists, not by the games, so one window
    partition per category numbers them.
    """
    entries = F.array(*[F.struct(F.lit(cat).alias("category"), expr.alias("value"))
                        for cat, expr in columns.items()])
    values = df.select(F.inline(entries)).distinct()
    w = Window.partitionBy("category").orderBy("value")
    return values.select("category", "value",
                         (F.row_number().over(w) - 1).cast("int").alias("code"))


def encode_sides(df: DataFrame, null_token: str, suffix: str | None = None,
                 fit_on: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Number both side codes per side; nulls read as ``null_token``.

    Without ``suffix`` the code columns are replaced by their numbers; with
    it, the numbers are added as ``<side id><suffix>`` next to the codes.
    With ``fit_on`` only those rows' codes are numbered; others get -1.
    Returns (table, vocabulary).
    """
    texts = {"team_home_id": F.coalesce(F.col("team_home_id"), F.lit(null_token)),
             "team_away_id": F.coalesce(F.col("team_away_id"), F.lit(null_token))}
    vocab = materialize(code_values(df if fit_on is None else df.where(fit_on), texts),
                        new_run_dir(df.sparkSession, "code_values"))
    out = df
    for side, text in texts.items():
        v = vocab.where(F.col("category") == side).select(
            F.col("value").alias("_v"), F.col("code").alias(f"_{side}_code"))
        out = out.join(v, text == F.col("_v"), "left").drop("_v")
        if fit_on is not None:
            out = out.fillna(-1, [f"_{side}_code"])
    if suffix is None:
        cols = [F.col(f"_{c}_code").alias(c) if c in texts else F.col(c) for c in df.columns]
    else:
        cols = [F.col(c) for c in df.columns] + \
            [F.col(f"_{c}_code").alias(f"{c}{suffix}") for c in texts]
    return out.select(*cols), vocab


def base_table(games: DataFrame, teams: DataFrame) -> DataFrame:
    """First-pass rows before encoding: filled base features, ids and label."""
    kept = fill_medians(kept_games(games))
    joined = with_team_ids(kept.withColumn("over_under_line", line_first_pass()), teams)
    return joined.withColumn("stadium_neutral", F.col("stadium_neutral").cast("int")) \
        .withColumn("label", home_win_label())


BASE_COLUMNS = ["game_id"] + BASE8 + ["label"]


def training_base8(games: DataFrame, teams: DataFrame) -> DataFrame:
    """First pass: base features and label, codes numbered with 'nan' for none."""
    encoded, _ = encode_sides(base_table(games, teams), NO_CODE_FIRST_PASSES)
    return encoded.select(*BASE_COLUMNS)


def training_base8_line_filled(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Second pass: the first pass with remaining line gaps set to the line median."""
    first = training_base8(games, teams)
    return fill_medians(first, ["over_under_line"])


def training_form14(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Third pass: base features plus rolling score and differential form by code.

    The rolling groups are the encoded codes, so unmatched names form one
    group; remaining nulls (lines that are not numbers, empty windows) are 0.
    """
    base = base_table(games, teams)
    encoded, _ = encode_sides(base, NO_CODE_FIRST_PASSES)
    stats = {"score_home": "score_home", "score_away": "score_away",
             "point_differential": F.col("score_home") - F.col("score_away")}
    ordered = encoded.select(*BASE_COLUMNS, "game_date", "_home_row", "_away_row",
                             "score_home", "score_away")
    formed = add_code_form(ordered, stats)
    zero = [F.coalesce(F.col(c), F.lit(0)).alias(c) for c in FORM14]
    return formed.select("game_id", *zero, "label")


# What the form12 steps need of a joined game row.
FORM12_INPUT = [*BASE8, *FORM_ORDER, "schedule_season", "score_home", "score_away"]


def form12_rows(games: DataFrame, teams: DataFrame, include_current: bool = True,
                fit_on: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """form12 rows with codes, their numbers (``*_num``), dates, form and label.

    Form is the mean of the scores over the code's last five games on that
    side (with the game itself unless ``include_current`` is false); nulls use
    a slot but are not averaged; no values or no code give 0. Null scores are
    then 0 and the label compares the filled scores. Codes are numbered before
    the rolling step, from the cheap joined table. Medians and code numbers come
    from all rows, or from the ``fit_on`` rows. Returns (rows, vocabulary).
    """
    kept = fill_medians(kept_games(games), fit_on=fit_on)
    joined = with_team_ids(kept.withColumn("over_under_line", line_form12()), teams)
    # Written once; numbering, hot-key checks and both windows read this copy.
    base = materialize(joined.select(*FORM12_INPUT), new_run_dir(games.sparkSession, "form_input"))
    numbered, vocab = encode_sides(base, NO_CODE_FORM12, suffix="_num", fit_on=fit_on)
    stats = {"score_home": "score_home", "score_away": "score_away"}
    formed = add_code_form(numbered, stats, include_current=include_current, stage=False)
    filled = formed.select(
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) if c in FORM4 else F.col(c)
          for c in formed.columns])
    filled = (filled.withColumn("score_home", F.coalesce("score_home", F.lit(0)))
                    .withColumn("score_away", F.coalesce("score_away", F.lit(0))))
    rows = (filled.withColumn("stadium_neutral", F.col("stadium_neutral").cast("int"))
                  .withColumn("label", (F.col("score_home") > F.col("score_away")).cast("int")))
    return rows, vocab


FORM12_COLUMNS = ["game_id"] + FORM12 + ["label"]


def training_form12(games: DataFrame, teams: DataFrame,
                    include_current: bool = True) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The form12 table, its code vocabulary and its rows with unnumbered codes."""
    rows, vocab = form12_rows(games, teams, include_current)
    table = rows.select(*[F.col(f"{c}_num").alias(c) if c in ("team_home_id", "team_away_id")
                          else F.col(c) for c in FORM12_COLUMNS])
    return table, vocab, rows


def latest_form(games: DataFrame, teams: DataFrame, n: int = FORM_GAMES) -> DataFrame:
    """(team_id, side, last_game_id, form_for, form_against) per code and side.

    The latest form12 row of a code on a side averages that row and the code's
    four earlier rows there, i.e. its five latest rows. So this keeps the
    ``n`` latest rows per (code, side) with a ``row_number() <= n`` filter,
    which Spark plans as a partial top-n before the shuffle (a hot key sends
    at most ``n`` rows per task), and averages them. The latest row may be
    an unplayed game; nulls are skipped and no values give 0.
    """
    kept = kept_games(games).select("game_id", "game_date", "team_home", "team_away",
                                    "score_home", "score_away")
    joined = with_team_ids(kept, teams)
    sides = F.array(F.struct(F.col("team_home_id").alias("team_id"), F.lit("home").alias("side")),
                    F.struct(F.col("team_away_id").alias("team_id"), F.lit("away").alias("side")))
    rows = (joined.select(*FORM_ORDER, "score_home", "score_away", F.inline(sides))
            .where(F.col("team_id").isNotNull()))
    newest = Window.partitionBy("team_id", "side").orderBy(
        *[F.col(c).desc() for c in FORM_ORDER])
    top = rows.withColumn("_k", F.row_number().over(newest)).where(F.col("_k") <= n)
    agg = top.groupBy("team_id", "side").agg(
        F.max(F.struct(*[F.col(c) for c in FORM_ORDER])).alias("_last"),
        F.avg("score_home").alias("_for"), F.avg("score_away").alias("_against"))
    return agg.select("team_id", "side", F.col("_last.game_id").alias("last_game_id"),
                      F.coalesce("_for", F.lit(0.0)).alias("form_for"),
                      F.coalesce("_against", F.lit(0.0)).alias("form_against"))


def form12_vocabulary(games: DataFrame, teams: DataFrame) -> DataFrame:
    """The form12 code numbers of each side, from validly dated, joined games."""
    joined = with_team_ids(kept_games(games).select("team_home", "team_away"), teams)
    return code_values(joined, {
        "team_home_id": F.coalesce(F.col("team_home_id"), F.lit(NO_CODE_FORM12)),
        "team_away_id": F.coalesce(F.col("team_away_id"), F.lit(NO_CODE_FORM12))})
