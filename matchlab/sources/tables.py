"""Declared schemas and readers for the service's stored tables.

Every table is read with a declared schema, so Parquet binds columns by name.
A retyped column fails at the scan; a missing one reads as null, except through
``read_all_columns``, which ingest jobs use to refuse such files.
Only the columns a query selects reach the reader (column pruning), and
filters on them are pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from matchlab.session import table_path

TEAMS_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("team_name", T.StringType()),
    T.StructField("team_name_short", T.StringType()),
    T.StructField("team_id", T.StringType()),
    T.StructField("team_id_pfr", T.StringType()),
    T.StructField("team_conference", T.StringType()),
    T.StructField("team_division", T.StringType()),
    T.StructField("team_conference_pre2002", T.StringType()),
    T.StructField("team_division_pre2002", T.StringType()),
])

GAMES_SCHEMA = T.StructType([
    T.StructField("game_id", T.LongType()),
    T.StructField("schedule_date", T.StringType()),
    T.StructField("schedule_season", T.IntegerType()),
    T.StructField("schedule_week", T.StringType()),
    T.StructField("schedule_playoff", T.BooleanType()),
    T.StructField("team_home", T.StringType()),
    T.StructField("score_home", T.IntegerType()),
    T.StructField("score_away", T.IntegerType()),
    T.StructField("team_away", T.StringType()),
    T.StructField("team_favorite_id", T.StringType()),
    T.StructField("spread_favorite", T.DoubleType()),
    T.StructField("over_under_line", T.StringType()),
    T.StructField("stadium", T.StringType()),
    T.StructField("stadium_neutral", T.BooleanType()),
    T.StructField("weather_temperature", T.DoubleType()),
    T.StructField("weather_wind_mph", T.DoubleType()),
    T.StructField("weather_humidity", T.DoubleType()),
    T.StructField("weather_detail", T.StringType()),
])

ACCOUNTS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("username", T.StringType()),
])

SIGNUPS_SCHEMA = T.StructType([
    T.StructField("signup_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("submitted_at", T.TimestampType()),
])

MATCHUPS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("home_team", T.StringType()),
    T.StructField("away_team", T.StringType()),
    T.StructField("home_team_name", T.StringType()),
    T.StructField("away_team_name", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

PREDICTIONS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("home_team", T.StringType()),
    T.StructField("away_team", T.StringType()),
    T.StructField("winner", T.StringType()),
    T.StructField("loser", T.StringType()),
    T.StructField("date", T.StringType()),
])

SCHEMAS = {
    "teams": TEAMS_SCHEMA,
    "games": GAMES_SCHEMA,
    "accounts": ACCOUNTS_SCHEMA,
    "signups": SIGNUPS_SCHEMA,
    "matchups": MATCHUPS_SCHEMA,
    "predictions": PREDICTIONS_SCHEMA,
}


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read stored table ``name`` from the Parquet file or folder ``path``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_all_columns(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read table ``name`` with its declared types, keeping columns the schema doesn't know.

    A declared column that the file lacks is an error instead of a column of nulls.
    """
    stored = spark.read.parquet(path)
    schema = SCHEMAS[name]
    if missing := [c for c in schema.fieldNames() if c not in stored.columns]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    extra = [c for c in stored.columns if c not in schema.fieldNames()]
    return stored.select(*[stored[f.name].cast(f.dataType).alias(f.name) for f in schema.fields], *extra)


def read_named(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return read_table(spark, table_path(base_dir, name), name)


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables of one folder, in the order named."""
    return [read_named(spark, base_dir, n) for n in names]
