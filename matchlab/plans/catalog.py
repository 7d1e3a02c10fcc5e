"""Loading, checking and publishing the team directory and the games table.

Jobs that the service runs before anything else: typed ingest with a
quarantine for unreadable dates, the team directory, the newest-first game
feed, JSON exports, data-quality audits and the merge of corrected game rows.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlab.functions.values import (
    empty_to_null, is_played, line_is_missing, line_value, mdy_date, mdy_problem,
    nan_to_null, mdy_date_strict)
from matchlab.operators import wins as W
from matchlab.operators.dimension import first_code_per_name, name_to_codes, with_side_codes
from matchlab.operators.ordering import first_per_key, id_block, sorted_with_position, with_position
from matchlab.session import new_run_dir, table_path
from matchlab.sources.files import doubles_without_nan, json_text, read_csv_by_name, write_json_records, write_parquet
from matchlab.sources.store import BATCH, PART, BatchTable
from matchlab.sources.tables import GAMES_SCHEMA, TEAMS_SCHEMA, read_all_columns, read_named


# ------------------------------------------------------------------ ingest

def typed_teams(teams: DataFrame) -> DataFrame:
    """Team rows in declared types with exactly empty text turned into null."""
    out = []
    for f in TEAMS_SCHEMA.fields:
        c = F.col(f.name).cast(f.dataType)
        if isinstance(f.dataType, T.StringType):
            c = empty_to_null(c)
        out.append(c.alias(f.name))
    return teams.select(*out)


def ingest_teams(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the raw team directory into a typed table, empty text as null."""
    teams = read_named(spark, base_dir, "teams")
    target = out_dir or os.path.join(new_run_dir(spark, "ingest_teams"), "teams")
    return write_parquet(typed_teams(teams), target)


INGEST_TEAMS_SQL = """
SELECT row_id, nullif(team_name, '') AS team_name, nullif(team_name_short, '') AS team_name_short,
       nullif(team_id, '') AS team_id, nullif(team_id_pfr, '') AS team_id_pfr,
       nullif(team_conference, '') AS team_conference, nullif(team_division, '') AS team_division,
       nullif(team_conference_pre2002, '') AS team_conference_pre2002,
       nullif(team_division_pre2002, '') AS team_division_pre2002
FROM teams
"""


# Column order of the typed games table.
TYPED_GAME_COLUMNS = [
    "game_id", "game_date", "schedule_date", "schedule_season", "schedule_week",
    "schedule_playoff", "team_home", "team_away", "score_home", "score_away",
    "team_favorite_id", "spread_favorite", "over_under_line", "over_under_value", "stadium",
    "stadium_neutral", "weather_temperature", "weather_wind_mph", "weather_humidity",
    "weather_detail"]


def typed_games(games: DataFrame) -> DataFrame:
    """Games with the parsed date and line value; NaN doubles as null.

    Known columns come first in the typed order; columns the schema does not
    know are passed through after them.
    """
    cleaned = games.select(*doubles_without_nan(games))
    derived = {"game_date": mdy_date("schedule_date"),
               "over_under_value": line_value("over_under_line")}
    cols = [derived[c].alias(c) if c in derived else F.col(c) for c in TYPED_GAME_COLUMNS]
    extra = [c for c in cleaned.columns if c not in TYPED_GAME_COLUMNS]
    return cleaned.select(*cols, *extra)


def split_by_date(games: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with a valid M/D/YYYY date, quarantined rows with a reason)."""
    problem = mdy_problem("schedule_date")
    good = typed_games(games.where(problem.isNull()))
    bad = games.where(problem.isNotNull()).withColumn("reason", problem)
    return good, bad


def ingest_games(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                 strict: bool = False) -> DataFrame:
    """Load game rows into a typed table; invalid-date rows go to a quarantine.

    Writes ``games`` and ``quarantine`` under ``out_dir`` and returns the
    written typed table. Columns that the schema doesn't know pass through; a
    missing one is an error. With ``strict`` an invalid date fails the job.
    """
    games = read_all_columns(spark, table_path(base_dir, "games"), "games")
    target = out_dir or new_run_dir(spark, "ingest_games")
    if strict:
        return write_parquet(typed_games(games).withColumn("game_date", mdy_date_strict("schedule_date")),
                             os.path.join(target, "games"))
    good, bad = split_by_date(games)
    write_parquet(bad, os.path.join(target, "quarantine"))
    return write_parquet(good, os.path.join(target, "games"))


def ingest_games_csv(spark: SparkSession, csv_path: str, out_dir: str) -> DataFrame:
    """Load a games CSV file or folder (header row, any column order) like ``ingest_games``.

    Columns bind by header name and are cast to the declared types; columns
    the schema does not know pass through as text.
    """
    good, bad = split_by_date(read_csv_by_name(spark, csv_path, "games"))
    write_parquet(bad, os.path.join(out_dir, "quarantine"))
    return write_parquet(good, os.path.join(out_dir, "games"))


def ingest_teams_csv(spark: SparkSession, csv_path: str, out_dir: str,
                     first_row_id: int = 1) -> DataFrame:
    """Load a team directory CSV into the typed table, numbering rows in file order.

    A CSV has no row ids, so ``row_id`` is assigned from the file order:
    ``first_row_id`` for the first data row. The order comes from reading the
    file's lines in sequence, which holds for one file per directory.
    """
    raw = spark.read.option("header", True).csv(csv_path)
    # Increasing ids whose high bits are the input split: numbering runs per
    # split, and splits are offset by the row counts of the earlier ones.
    numbered = (raw.withColumn("row_id", F.monotonically_increasing_id())
                .withColumn("_split", F.shiftright(F.col("row_id"), 33)))
    ordered = with_position(numbered, ["row_id"], split=["_split"], name="_pos",
                            start=first_row_id).drop("_split")
    typed = typed_teams(ordered.drop("row_id").withColumnRenamed("_pos", "row_id"))
    return write_parquet(typed, os.path.join(out_dir, "teams"))


INGEST_GAMES_SQL = """
SELECT game_id, CAST(strptime(schedule_date, '%m/%d/%Y') AS DATE) AS game_date, schedule_date,
       schedule_season, schedule_week, schedule_playoff, team_home, team_away, score_home,
       score_away, team_favorite_id,
       CASE WHEN isnan(spread_favorite) THEN NULL ELSE spread_favorite END AS spread_favorite,
       over_under_line,
       CASE WHEN over_under_line IS NULL OR over_under_line IN ('', 'NA', 'NaN') THEN NULL
            WHEN regexp_full_match(trim(over_under_line, ' '), '[+-]?[0-9]+(\\.[0-9]+)?')
            THEN CAST(trim(over_under_line, ' ') AS DOUBLE) END AS over_under_value,
       stadium, stadium_neutral,
       CASE WHEN isnan(weather_temperature) THEN NULL ELSE weather_temperature END AS weather_temperature,
       CASE WHEN isnan(weather_wind_mph) THEN NULL ELSE weather_wind_mph END AS weather_wind_mph,
       CASE WHEN isnan(weather_humidity) THEN NULL ELSE weather_humidity END AS weather_humidity,
       weather_detail
FROM games
WHERE regexp_full_match(schedule_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
  AND try_strptime(schedule_date, '%m/%d/%Y') IS NOT NULL
"""


def invalid_schedule_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Games whose schedule date is not a readable month/day/year day, with why."""
    games = read_named(spark, base_dir, "games")
    problem = mdy_problem("schedule_date")
    return (games.where(problem.isNotNull())
            .select("game_id", "schedule_date", problem.alias("reason")))


INVALID_SCHEDULE_DATES_SQL = """
SELECT game_id, schedule_date,
       CASE WHEN schedule_date IS NULL THEN 'missing'
            WHEN NOT regexp_full_match(schedule_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN 'bad format'
            ELSE 'not a calendar day' END AS reason
FROM games
WHERE schedule_date IS NULL
   OR NOT regexp_full_match(schedule_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
   OR try_strptime(schedule_date, '%m/%d/%Y') IS NULL
"""


# --------------------------------------------------------------- directory

# Directory rows numbered together when ranking by file order.
ROW_BLOCK = 4096


def directory_rows(teams: DataFrame, allowed: Sequence[str] | None = None) -> DataFrame:
    """First row in file order of each franchise code, then the allow-list."""
    typed = typed_teams(teams).where(F.col("team_id").isNotNull())
    carry = [c for c in TEAMS_SCHEMA.fieldNames() if c != "team_id"]
    firsts = first_per_key(typed, ["team_id"], ["row_id"], carry)
    if allowed is not None:
        firsts = firsts.where(F.col("team_id").isin(list(allowed)))
    blocks = firsts.withColumn("_block", F.floor(F.col("row_id") / F.lit(ROW_BLOCK)))
    ranked = with_position(blocks, ["row_id"], split=["_block"], name="rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"),
                         *TEAMS_SCHEMA.fieldNames())


def team_directory(spark: SparkSession, base_dir: str,
                   allowed: Sequence[str] | None = None,
                   json_dir: str | None = None) -> DataFrame:
    """One directory row per allowed franchise code, also written as JSON."""
    rows = directory_rows(read_named(spark, base_dir, "teams"), allowed)
    target = json_dir or os.path.join(new_run_dir(spark, "team_directory"), "json")
    write_json_records(rows.orderBy("rank"), target)
    return rows


def directory_by_code(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first directory row of every requested franchise code; unknown codes have nulls."""
    requests = read_named(spark, base_dir, "matchups")
    codes = (requests.select(F.explode(F.array("home_team", "away_team")).alias("code"))
             .where(F.col("code").isNotNull()).distinct())
    rest = [c for c in TEAMS_SCHEMA.fieldNames() if c not in ("row_id", "team_id")]
    rows = (typed_teams(read_named(spark, base_dir, "teams")).where(F.col("team_id").isNotNull())
            .groupBy(F.col("team_id").alias("_code")).agg(F.min(F.struct("row_id", *rest)).alias("_row")))
    return codes.join(rows, codes["code"] == rows["_code"], "left").select("code", "_row.row_id", *[f"_row.{c}" for c in rest])


DIRECTORY_BY_CODE_SQL = """
WITH c AS (SELECT home_team AS code FROM matchups UNION SELECT away_team FROM matchups),
t AS (SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY row_id) AS k FROM teams WHERE team_id <> '')
SELECT code, row_id, nullif(team_name, '') AS team_name, nullif(team_name_short, '') AS team_name_short,
       nullif(team_id_pfr, '') AS team_id_pfr, nullif(team_conference, '') AS team_conference,
       nullif(team_division, '') AS team_division,
       nullif(team_conference_pre2002, '') AS team_conference_pre2002,
       nullif(team_division_pre2002, '') AS team_division_pre2002
FROM c LEFT JOIN t ON t.team_id = c.code AND t.k = 1 WHERE code IS NOT NULL
"""


TEAM_DIRECTORY_SQL = """
WITH t AS (
  SELECT row_id, nullif(team_name, '') AS team_name, nullif(team_name_short, '') AS team_name_short,
         nullif(team_id, '') AS team_id, nullif(team_id_pfr, '') AS team_id_pfr,
         nullif(team_conference, '') AS team_conference, nullif(team_division, '') AS team_division,
         nullif(team_conference_pre2002, '') AS team_conference_pre2002,
         nullif(team_division_pre2002, '') AS team_division_pre2002
  FROM teams),
f AS (
  SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY row_id) AS k
  FROM t WHERE team_id IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY row_id) AS INTEGER) AS rank, row_id, team_name,
       team_name_short, team_id, team_id_pfr, team_conference, team_division,
       team_conference_pre2002, team_division_pre2002
FROM f WHERE k = 1
"""


def franchise_canonical_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per franchise code: the directory's name and every name it has carried."""
    teams = read_named(spark, base_dir, "teams").where(
        F.col("team_id").isNotNull() & (F.col("team_id") != ""))
    canonical = first_per_key(teams, ["team_id"], ["row_id"], ["team_name"]) \
        .withColumnRenamed("team_name", "canonical_name")
    name_first = (teams.where(F.col("team_name").isNotNull())
                  .groupBy("team_id", "team_name").agg(F.min("row_id").alias("_first")))
    names = (name_first.groupBy("team_id")
             .agg(F.array_sort(F.collect_list(F.struct("_first", "team_name"))).alias("_n"))
             .select("team_id", F.col("_n.team_name").alias("names")))
    out = canonical.join(names, "team_id", "left")
    names_col = F.coalesce(F.col("names"), F.array().cast("array<string>"))
    return out.select("team_id", "canonical_name", names_col.alias("names"),
                      F.size(names_col).cast("int").alias("name_count"))


FRANCHISE_CANONICAL_NAMES_SQL = """
WITH t AS (SELECT * FROM teams WHERE team_id IS NOT NULL AND team_id <> ''),
c AS (SELECT team_id, (list(team_name ORDER BY row_id))[1] AS canonical_name FROM t GROUP BY team_id),
n AS (SELECT team_id, team_name, min(row_id) AS f FROM t WHERE team_name IS NOT NULL
      GROUP BY team_id, team_name),
l AS (SELECT team_id, list(team_name ORDER BY f) AS names FROM n GROUP BY team_id)
SELECT c.team_id, c.canonical_name, coalesce(l.names, []) AS names,
       CAST(len(coalesce(l.names, [])) AS INTEGER) AS name_count
FROM c LEFT JOIN l USING (team_id)
"""


# ------------------------------------------------------------------- feed

FEED_COLUMNS = [f.name for f in GAMES_SCHEMA.fields]


def feed_rows(games: DataFrame) -> DataFrame:
    """Validly dated games, newest first, NaN and empty text as null."""
    dated = games.withColumn("_date", mdy_date("schedule_date")).where(F.col("_date").isNotNull())
    cleaned = []
    for f in GAMES_SCHEMA.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DoubleType):
            c = nan_to_null(c)
        elif isinstance(f.dataType, T.StringType):
            c = empty_to_null(c)
        cleaned.append(c.alias(f.name))
    return dated.select(*cleaned, "_date")


def game_feed(spark: SparkSession, base_dir: str, json_dir: str | None = None) -> DataFrame:
    """All validly dated games, newest first; also published as JSON objects in that order.

    The games are sorted once, for their positions, the table and the JSON files.
    """
    run = new_run_dir(spark, "game_feed")
    feed, cached = sorted_with_position(feed_rows(read_named(spark, base_dir, "games")),
                                        [F.col("_date").desc(), F.col("game_id")])
    feed = feed.select("position", *FEED_COLUMNS)
    try:
        write_json_records(feed, json_dir or os.path.join(run, "json"))
        return write_parquet(feed, os.path.join(run, "rows"))
    finally:
        cached.unpersist()


GAME_FEED_SQL = """
WITH g AS (
  SELECT *, try_strptime(schedule_date, '%m/%d/%Y') AS d FROM games
  WHERE regexp_full_match(schedule_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}'))
SELECT row_number() OVER (ORDER BY d DESC, game_id) AS position, game_id,
       nullif(schedule_date, '') AS schedule_date, schedule_season,
       nullif(schedule_week, '') AS schedule_week, schedule_playoff,
       nullif(team_home, '') AS team_home, score_home, score_away,
       nullif(team_away, '') AS team_away, nullif(team_favorite_id, '') AS team_favorite_id,
       CASE WHEN isnan(spread_favorite) THEN NULL ELSE spread_favorite END AS spread_favorite,
       nullif(over_under_line, '') AS over_under_line, nullif(stadium, '') AS stadium,
       stadium_neutral,
       CASE WHEN isnan(weather_temperature) THEN NULL ELSE weather_temperature END AS weather_temperature,
       CASE WHEN isnan(weather_wind_mph) THEN NULL ELSE weather_wind_mph END AS weather_wind_mph,
       CASE WHEN isnan(weather_humidity) THEN NULL ELSE weather_humidity END AS weather_humidity,
       nullif(weather_detail, '') AS weather_detail
FROM g WHERE d IS NOT NULL
"""


def games_json_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every game as one JSON object with explicit nulls; written as NDJSON."""
    games = read_named(spark, base_dir, "games")
    cleaned = games.select(*doubles_without_nan(games))
    out = cleaned.select("game_id", json_text(cleaned).alias("json"))
    target = out_dir or os.path.join(new_run_dir(spark, "games_json_export"), "json")
    out.select("json").write.mode("errorifexists").text(target)
    return out


def table_preview(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` games in file order (smallest ids), values as stored."""
    games = read_named(spark, base_dir, "games")
    return (games.select("game_id", "schedule_date", "schedule_season", "team_home",
                         "score_home", "score_away", "team_away")
            .orderBy("game_id").limit(n))


TABLE_PREVIEW_SQL = """
SELECT game_id, schedule_date, schedule_season, team_home, score_home, score_away, team_away
FROM games ORDER BY game_id LIMIT 5
"""


def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per column of teams and games: stored type, non-null count, row count."""
    parts = []
    for name in ("teams", "games"):
        df = spark.read.parquet(table_path(base_dir, name))
        counts = []
        for f in df.schema.fields:
            c = F.col(f.name)
            if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
                counts.append(F.count_if(c.isNotNull() & ~F.isnan(c)).alias(f.name))
            else:
                counts.append(F.count(c).alias(f.name))
        one = df.agg(F.count(F.lit(1)).alias("_total"), *counts)
        entries = F.array(*[
            F.struct(F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.col(f.name).cast("bigint").alias("non_null"))
            for f in df.schema.fields])
        parts.append(one.select(F.lit(name).alias("table_name"), F.inline(entries),
                                F.col("_total").alias("total_rows")))
    return parts[0].unionByName(parts[1])


# --------------------------------------------------------------- audits

def line_value_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each distinct raw over/under text is read."""
    games = read_named(spark, base_dir, "games")
    counted = games.groupBy("over_under_line").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("over_under_line", "rows",
                          line_is_missing("over_under_line").alias("missing"),
                          line_value("over_under_line").alias("value"))


LINE_VALUE_AUDIT_SQL = """
SELECT over_under_line, count(*) AS rows,
       over_under_line IS NULL OR over_under_line IN ('', 'NA', 'NaN') AS missing,
       CASE WHEN over_under_line IS NULL OR over_under_line IN ('', 'NA', 'NaN') THEN NULL
            WHEN regexp_full_match(trim(over_under_line, ' '), '[+-]?[0-9]+(\\.[0-9]+)?')
            THEN CAST(trim(over_under_line, ' ') AS DOUBLE) END AS value
FROM games GROUP BY over_under_line
"""


def unknown_team_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names used by games that match no directory name, with their usage."""
    games, teams = read_named(spark, base_dir, "games"), read_named(spark, base_dir, "teams")
    names = (teams.where(F.col("team_name").isNotNull())
             .select(F.col("team_name").alias("team")).distinct())
    sides = W.side_rows(games).join(names, "team", "left_anti")
    return (sides.groupBy(F.col("team").alias("team_name"))
            .agg(F.count_if(F.col("side") == "home").alias("home_games"),
                 F.count_if(F.col("side") == "away").alias("away_games"),
                 F.min("season").alias("first_season"),
                 F.max("season").alias("last_season")))


UNKNOWN_TEAM_NAMES_SQL = """
WITH s AS (
  SELECT team_home AS team, 'home' AS side, schedule_season AS season FROM games
  UNION ALL
  SELECT team_away, 'away', schedule_season FROM games)
SELECT team AS team_name, count(*) FILTER (WHERE side = 'home') AS home_games,
       count(*) FILTER (WHERE side = 'away') AS away_games, min(season) AS first_season,
       max(season) AS last_season
FROM s WHERE team NOT IN (SELECT team_name FROM teams WHERE team_name IS NOT NULL)
GROUP BY team
"""


def games_with_team_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Games with both sides resolved from name to franchise code (left joins)."""
    games, teams = read_named(spark, base_dir, "games"), read_named(spark, base_dir, "teams")
    coded = with_side_codes(games.select("game_id", "team_home", "team_away"),
                            name_to_codes(teams))
    return coded.select("game_id", "team_home", "team_away", "team_home_id", "team_away_id")


GAMES_WITH_TEAM_CODES_SQL = """
SELECT g.game_id, g.team_home, g.team_away, h.team_id AS team_home_id, a.team_id AS team_away_id
FROM games g
LEFT JOIN teams h ON h.team_name = g.team_home
LEFT JOIN teams a ON a.team_name = g.team_away
"""


def upcoming_games(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validly dated games without results, in date order, with franchise codes."""
    games, teams = read_named(spark, base_dir, "games"), read_named(spark, base_dir, "teams")
    open_games = (games.where(F.col("score_home").isNull() & F.col("score_away").isNull())
                  .select("game_id", mdy_date("schedule_date").alias("game_date"),
                          "team_home", "team_away")
                  .where(F.col("game_date").isNotNull()))
    coded = with_side_codes(open_games, first_code_per_name(teams))
    blocked = coded.withColumn("_block", id_block("game_id"))
    ranked = with_position(blocked, ["game_date", "game_id"], split=["game_date", "_block"])
    return ranked.select("position", "game_id", "game_date", "team_home", "team_away",
                         "team_home_id", "team_away_id")


UPCOMING_GAMES_SQL = """
WITH f AS (
  SELECT team_name, nullif((list(team_id ORDER BY row_id))[1], '') AS team_id
  FROM teams WHERE team_name IS NOT NULL GROUP BY team_name),
g AS (
  SELECT game_id, CAST(try_strptime(schedule_date, '%m/%d/%Y') AS DATE) AS game_date, team_home, team_away
  FROM games
  WHERE score_home IS NULL AND score_away IS NULL
    AND regexp_full_match(schedule_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}'))
SELECT row_number() OVER (ORDER BY game_date, game_id) AS position, g.game_id, g.game_date,
       g.team_home, g.team_away, h.team_id AS team_home_id, a.team_id AS team_away_id
FROM g LEFT JOIN f h ON h.team_name = g.team_home LEFT JOIN f a ON a.team_name = g.team_away
WHERE g.game_date IS NOT NULL
"""


# --------------------------------------------------------- repeated games

NATURAL_KEY = ["schedule_date", "team_home", "team_away"]


def duplicate_games(spark: SparkSession, base_dir: str) -> DataFrame:
    """Natural game keys held by several rows, and whether their scores disagree."""
    games = read_named(spark, base_dir, "games").where(F.col("schedule_date").isNotNull())

    def differs(c: str):
        v = F.col(c)
        some_null = (F.count(v) > 0) & (F.count(v) < F.count(F.lit(1)))
        return some_null | (F.min(v) != F.max(v))

    agg = games.groupBy(*NATURAL_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("game_id").alias("first_game_id"),
        F.max("game_id").alias("last_game_id"),
        (F.coalesce(differs("score_home"), F.lit(False))
         | F.coalesce(differs("score_away"), F.lit(False))).alias("conflicting"))
    return agg.where(F.col("copies") >= 2)


DUPLICATE_GAMES_SQL = """
SELECT schedule_date, team_home, team_away, count(*) AS copies,
       min(game_id) AS first_game_id, max(game_id) AS last_game_id,
       (count(score_home) > 0 AND count(score_home) < count(*))
         OR (count(score_away) > 0 AND count(score_away) < count(*))
         OR coalesce(min(score_home) <> max(score_home), false)
         OR coalesce(min(score_away) <> max(score_away), false) AS conflicting
FROM games WHERE schedule_date IS NOT NULL
GROUP BY schedule_date, team_home, team_away HAVING count(*) >= 2
"""

UPSERT_COLUMNS = ["game_id", "schedule_date", "schedule_season", "team_home", "team_away",
                  "score_home", "score_away"]


def merge_game_copies(games: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One current row per natural key: the latest copy, with filled-in scores.

    ``carry`` names further columns to take from the latest copy.

    The latest row (largest game_id) wins; a null score takes the value of the
    latest copy where it is known. Rows without a date are kept as they are.
    Applying the merge to its own output changes nothing.
    """
    cols = [*UPSERT_COLUMNS, *carry]
    keyed = games.select(*cols).where(F.col("schedule_date").isNotNull())
    rest = [c for c in cols if c not in NATURAL_KEY]
    latest = F.max(F.struct("game_id", *[F.col(c).alias(f"_{c}") for c in rest]))
    merged = keyed.groupBy(*NATURAL_KEY).agg(
        latest.alias("_last"),
        F.max_by("score_home", F.when(F.col("score_home").isNotNull(), F.col("game_id")))
         .alias("_sh"),
        F.max_by("score_away", F.when(F.col("score_away").isNotNull(), F.col("game_id")))
         .alias("_sa"))
    merged = merged.select(
        F.col("_last.game_id").alias("game_id"), "schedule_date",
        F.col("_last._schedule_season").alias("schedule_season"), "team_home", "team_away",
        F.coalesce("_last._score_home", "_sh").alias("score_home"),
        F.coalesce("_last._score_away", "_sa").alias("score_away"),
        *[F.col(f"_last._{c}").alias(c) for c in carry])
    undated = games.select(*cols).where(F.col("schedule_date").isNull())
    return merged.select(*cols).unionByName(undated)


# A stored game keeps the ids of the rows that its scores came from: merging deliveries one
# after another then gives the same as merging all rows at once, in any order.
STORED_GAMES = """game_id long, schedule_date string, schedule_season int, team_home string, team_away string,
    score_home int, score_away int, home_from long, away_from long"""


def stored_games(spark: SparkSession, folder: str) -> BatchTable:
    """The table of games that deliveries are merged into, sorted by day."""
    day = F.coalesce(F.unix_date(mdy_date("schedule_date")), F.lit(-1)).cast("long")
    return BatchTable(spark, folder, STORED_GAMES, day)


# Rows that agree in these are one game; a row without a date is a game of its own.
GAME_KEY = [*NATURAL_KEY, "undated"]


def _with_game_key(rows: DataFrame) -> DataFrame:
    return rows.withColumn("undated", F.when(F.col("schedule_date").isNull(), F.col("game_id")))


def game_state(rows: Column | None = None) -> Column:
    """What a game's ``rows`` (all by default) say: the latest row, and each score from the latest row that has one.

    Null if there are no such rows.
    """
    def of(value: Column) -> Column:
        return value if rows is None else F.when(rows, value)

    last, sources = F.max(of(F.struct("game_id", "schedule_season"))), {c: of(F.col(c)) for c in ("home_from", "away_from")}
    return F.when(last.isNotNull(), F.struct(
        last["game_id"].alias("game_id"), last["schedule_season"].alias("schedule_season"),
        F.max_by("score_home", sources["home_from"]).alias("score_home"),
        F.max_by("score_away", sources["away_from"]).alias("score_away"),
        *[F.max(source).alias(c) for c, source in sources.items()]))


def fold_games(rows: DataFrame) -> DataFrame:
    """One row per game, as all of its rows leave it."""
    return _with_game_key(rows).groupBy(*GAME_KEY).agg(game_state().alias("now")).select(*NATURAL_KEY, "now.*")


def current_games(table: BatchTable, but: str | None = None) -> DataFrame:
    """One row per stored game, as all deliveries (without the batch ``but``) leave it."""
    rows = table.read(but)
    # A single delivery holds each game once.
    return (fold_games(rows) if len(table.batches().keys() - {but}) > 1 else rows).select(*UPSERT_COLUMNS)


def deliver_games(table: BatchTable, games: DataFrame, batch: str | None = None) -> DataFrame:
    """Merge new and corrected game rows into the stored table; return the stored rows that changed.

    Only days that the delivery touches are read, and only games that it adds or
    changes are written. A repeated delivery changes nothing.
    """
    rows = games.select(
        *UPSERT_COLUMNS, F.when(F.col("score_home").isNotNull(), F.col("game_id")).alias("home_from"),
        F.when(F.col("score_away").isNotNull(), F.col("game_id")).alias("away_from"), F.lit(False).alias("held"))
    if table.batches():
        held = table.read(but=batch, parts=table.touched(rows)).drop(BATCH)
        rows = held.withColumn("held", F.lit(True)).unionByName(rows)
    # Rows move once, to where they are stored: there each game is merged and compared with what was held.
    merged = (_with_game_key(table.ranged(rows)).groupBy(PART, *GAME_KEY)
              .agg(game_state().alias("now"), game_state(F.col("held")).alias("before"))
              .where(F.col("before").isNull() | (F.col("now") != F.col("before"))))
    return table.add(merged.select(PART, *NATURAL_KEY, "now.*"), batch, ranged=True)


def game_changes(table: BatchTable, batch: str) -> DataFrame:
    """Every stored game with what the delivery ``batch`` did: added, corrected or unchanged."""
    # Dealt out before they are grouped: a row is smaller than the two states that it begins.
    states = (_with_game_key(table.read()).repartition(*GAME_KEY).groupBy(*GAME_KEY)
              .agg(game_state().alias("now"), game_state(F.col(BATCH) != batch).alias("before")))
    now, before = (F.struct(*[F.col(f"{state}.{c}") for c in ("schedule_season", "score_home", "score_away")])
                   for state in ("now", "before"))
    change = F.when(F.col("before").isNull(), "added").when(now != before, "corrected").otherwise("unchanged")
    return states.select(*NATURAL_KEY, "now.*", change.alias("change")).select(*UPSERT_COLUMNS, "change")


def games_upsert_corrections(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge later copies of each game into one current row of the stored table.

    The table in ``out_dir`` may hold games of earlier runs; corrections are merged into them.
    """
    table = stored_games(spark, out_dir or new_run_dir(spark, "games_upsert"))
    deliver_games(table, read_named(spark, base_dir, "games"))
    return current_games(table)


GAMES_UPSERT_CORRECTIONS_SQL = """
WITH k AS (
  SELECT schedule_date, team_home, team_away, max(game_id) AS game_id,
         arg_max(score_home, game_id) FILTER (WHERE score_home IS NOT NULL) AS sh,
         arg_max(score_away, game_id) FILTER (WHERE score_away IS NOT NULL) AS sa
  FROM games WHERE schedule_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT g.game_id, g.schedule_date, g.schedule_season, g.team_home, g.team_away,
       coalesce(g.score_home, k.sh) AS score_home, coalesce(g.score_away, k.sa) AS score_away
FROM k JOIN games g ON g.game_id = k.game_id
UNION ALL
SELECT game_id, schedule_date, schedule_season, team_home, team_away, score_home, score_away
FROM games WHERE schedule_date IS NULL
"""


# ---------------------------------------------------------- curated games

def curate_games(games: DataFrame, teams: DataFrame, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """(one typed row per real game, game rows left out with a reason).

    Names match the directory whatever their case and outer spaces. Rows with
    one date and pair of codes are one game: the latest row stays, and each
    score is the latest one known. With ``strict``, text that isn't a
    M/D/YYYY day fails the job.
    """
    def plain(name: str) -> Column:
        return F.lower(F.trim(name))

    codes = first_code_per_name(teams.where("team_id != ''").withColumn("team_name", plain("team_name")))
    staged = games.select(
        "game_id", "schedule_date", F.col("team_home").alias("home_name"), F.col("team_away").alias("away_name"),
        (mdy_date_strict if strict else mdy_date)("schedule_date").alias("game_date"),
        plain("team_home").alias("team_home"), plain("team_away").alias("team_away"),
        F.col("schedule_season").alias("season"), "score_home", "score_away",
        nan_to_null("spread_favorite").alias("spread_favorite"),
        line_value("over_under_line").alias("over_under_value"))
    coded = with_side_codes(staged, codes, "home_id", "away_id")
    reason = (F.when(F.col("game_date").isNull(), mdy_problem("schedule_date"))
              .when(F.col("home_id").isNull(), "unknown home team")
              .when(F.col("away_id").isNull(), "unknown away team"))
    left_out = (coded.withColumn("reason", reason).where("reason is not null")
                .select("game_id", "schedule_date", F.col("home_name").alias("team_home"),
                        F.col("away_name").alias("team_away"), "reason"))
    known = {c: F.max_by(c, F.when(F.col(c).isNotNull(), F.col("game_id"))) for c in ("score_home", "score_away")}
    merged = (coded.where(reason.isNull()).groupBy("game_date", "home_id", "away_id")
              .agg(F.max(F.struct("game_id", "season", "spread_favorite", "over_under_value")).alias("last"),
                   *[latest.alias(c) for c, latest in known.items()]))
    return merged.select("last.game_id", "game_date", "last.season", "home_id", "away_id", "score_home",
                         "score_away", "last.spread_favorite", "last.over_under_value"), left_out


def curated_games(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                  strict: bool = False) -> DataFrame:
    """One typed row per real game, both sides resolved; writes it and a quarantine."""
    games, left_out = curate_games(read_named(spark, base_dir, "games"), read_named(spark, base_dir, "teams"), strict)
    target = out_dir or new_run_dir(spark, "curated_games")
    write_parquet(left_out, os.path.join(target, "quarantine"))
    return write_parquet(games, os.path.join(target, "games"))


CURATED_GAMES_SQL = """
WITH t AS (SELECT lower(trim(team_name, ' ')) AS name, arg_min(team_id, row_id) AS code FROM teams
           WHERE team_id <> '' AND team_name IS NOT NULL GROUP BY 1),
g AS (
  SELECT games.*, CAST(try_strptime(schedule_date, '%m/%d/%Y') AS DATE) AS day, h.code AS home_id, a.code AS away_id
  FROM games JOIN t h ON h.name = lower(trim(team_home, ' ')) JOIN t a ON a.name = lower(trim(team_away, ' '))
  WHERE regexp_full_match(schedule_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')),
k AS (
  SELECT max(game_id) AS game_id, arg_max(score_home, game_id) FILTER (WHERE score_home IS NOT NULL) AS sh,
         arg_max(score_away, game_id) FILTER (WHERE score_away IS NOT NULL) AS sa
  FROM g WHERE day IS NOT NULL GROUP BY day, home_id, away_id)
SELECT game_id, day AS game_date, schedule_season AS season, home_id, away_id, sh AS score_home, sa AS score_away,
       CASE WHEN NOT isnan(spread_favorite) THEN spread_favorite END AS spread_favorite,
       CASE WHEN regexp_full_match(trim(over_under_line, ' '), '[+-]?[0-9]+(\\.[0-9]+)?')
            THEN CAST(trim(over_under_line, ' ') AS DOUBLE) END AS over_under_value
FROM k JOIN g USING (game_id)
"""


# ------------------------------------------------------------- summaries

def season_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per season: games, played, unplayed, ties, home win rate, points, missing lines."""
    g = read_named(spark, base_dir, "games")
    h, a = F.col("score_home"), F.col("score_away")
    played = is_played()
    return (g.groupBy(F.col("schedule_season").alias("season"))
            .agg(F.count(F.lit(1)).alias("games"),
                 F.count_if(played).alias("played"),
                 F.count_if(h.isNull() & a.isNull()).alias("unplayed"),
                 F.count_if(played & (h == a)).alias("ties"),
                 (F.count_if(played & (h > a)) / F.nullif(F.count_if(played), F.lit(0)))
                 .alias("home_win_rate"),
                 F.avg(F.when(played, h + a)).alias("avg_total_points"),
                 F.count_if(line_value("over_under_line").isNull()).alias("missing_line")))


SEASON_SUMMARY_SQL = """
SELECT schedule_season AS season, count(*) AS games,
       count(*) FILTER (WHERE score_home IS NOT NULL AND score_away IS NOT NULL) AS played,
       count(*) FILTER (WHERE score_home IS NULL AND score_away IS NULL) AS unplayed,
       count(*) FILTER (WHERE score_home = score_away) AS ties,
       count(*) FILTER (WHERE score_home > score_away)
         / nullif(count(*) FILTER (WHERE score_home IS NOT NULL AND score_away IS NOT NULL), 0) AS home_win_rate,
       avg(score_home + score_away) AS avg_total_points,
       count(*) FILTER (WHERE over_under_line IS NULL OR over_under_line IN ('', 'NA', 'NaN')
                OR NOT regexp_full_match(trim(over_under_line, ' '), '[+-]?[0-9]+(\\.[0-9]+)?'))
         AS missing_line
FROM games GROUP BY schedule_season
"""
