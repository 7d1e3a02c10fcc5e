"""Client accounts, prediction requests and the stored prediction history.

Names and codes compare exactly (case, blanks and Unicode form count). Tables
that the service changes (accounts, prediction history) are kept as
append-only stores: the given table is the base snapshot and new rows go to
batches, so a replay of the same input appends nothing.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlab.functions.values import dmy_date, is_played, mdy_date, utc_day
from matchlab.operators.dimension import first_code_per_name
from matchlab.session import new_run_dir, table_path
from matchlab.sources.files import write_json_records, write_parquet
from matchlab.sources.store import AppendStore
from matchlab.sources.tables import ACCOUNTS_SCHEMA, MATCHUPS_SCHEMA, read_named

# Columns of the history listing, in listing order.
HISTORY_COLUMNS = ["client_id", "id", "date", "home_team", "away_team", "winner", "loser"]


def distinct_requests(matchups: DataFrame) -> DataFrame:
    """One row per request id: redelivered copies are identical, keep one."""
    return matchups.dropDuplicates(["request_id"])


def account_ids(accounts: DataFrame) -> DataFrame:
    """Distinct account ids (they grow with the data: the join strategy is left to
    adaptive execution, which broadcasts them only when the measured size is small)."""
    return accounts.select(F.col("id").alias("_acct")).distinct()


def of_known_clients(df: DataFrame, accounts: DataFrame, column: str = "client_id") -> DataFrame:
    """Rows whose ``column`` is an account id (null never is)."""
    ids = account_ids(accounts)
    return df.join(ids, df[column] == ids["_acct"], "left_semi")


# ----------------------------------------------------------------- accounts

def account_lookup(spark: SparkSession, base_dir: str, store: AppendStore | None = None) -> DataFrame:
    """Each signed-up name and the account a login with that name reaches.

    With ``store``, accounts registered in it are found as well.
    """
    signups = read_named(spark, base_dir, "signups")
    accounts = store.read() if store else read_named(spark, base_dir, "accounts")
    names = signups.where(F.col("username").isNotNull()).select("username").distinct()
    held = (accounts.where(F.col("username").isNotNull()).groupBy("username")
            .agg(F.min("id").alias("account_id"), F.count(F.lit(1)).alias("matches")))
    out = names.join(held, "username", "left")
    return out.select("username", "account_id",
                      F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"))


ACCOUNT_LOOKUP_SQL = """
WITH n AS (SELECT DISTINCT username FROM signups WHERE username IS NOT NULL),
h AS (SELECT username, min(id) AS account_id, count(*) AS matches FROM accounts
      WHERE username IS NOT NULL GROUP BY username)
SELECT n.username, h.account_id, coalesce(h.matches, 0) AS matches
FROM n LEFT JOIN h USING (username)
"""


def shared_usernames(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names held by several accounts, with all their ids."""
    accounts = read_named(spark, base_dir, "accounts")
    return (accounts.where(F.col("username").isNotNull()).groupBy("username")
            .agg(F.count(F.lit(1)).alias("accounts"), F.min("id").alias("first_id"),
                 F.array_sort(F.collect_list("id")).alias("ids"))
            .where(F.col("accounts") >= 2))


SHARED_USERNAMES_SQL = """
SELECT username, count(*) AS accounts, min(id) AS first_id, list(id ORDER BY id) AS ids
FROM accounts WHERE username IS NOT NULL GROUP BY username HAVING count(*) >= 2
"""


def first_signups(signups: DataFrame) -> DataFrame:
    """One account (id, username) per distinct sign-up name, with the smallest sign-up id of the name."""
    return signups.groupBy("username").agg(F.min("signup_id").alias("id")).select("id", "username")


def accounts_store(spark: SparkSession, base_path: str | None, folder: str) -> AppendStore:
    """Accounts keyed by username: a name is registered at most once."""
    return AppendStore(spark, ACCOUNTS_SCHEMA, "username", folder, base_path)


def register_signups(store: AppendStore, signups: DataFrame) -> DataFrame:
    """Append accounts for sign-up names that no account has; a replay appends nothing.

    Names compare exactly, and null equals null, so a null name is created only
    when no account has one.
    """
    return store.append(first_signups(signups))


def register_accounts(spark: SparkSession, base_dir: str,
                      batches_dir: str | None = None) -> DataFrame:
    """Create and append accounts for sign-up names not yet registered."""
    store = accounts_store(spark, table_path(base_dir, "accounts"),
                           batches_dir or new_run_dir(spark, "accounts"))
    return register_signups(store, read_named(spark, base_dir, "signups"))


REGISTER_ACCOUNTS_SQL = """
WITH f AS (SELECT username, min(signup_id) AS id FROM signups GROUP BY username)
SELECT id, username FROM f
WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.username IS NOT DISTINCT FROM f.username)
"""


def login_after_signup(spark: SparkSession, base_dir: str,
                       batches_dir: str | None = None) -> DataFrame:
    """Register the sign-ups, then the account that a login with each sign-up's name reaches.

    New accounts are appended to the store in ``batches_dir``, where later runs
    find them. Their ids follow the largest id in use.
    """
    signups = read_named(spark, base_dir, "signups")
    store = accounts_store(spark, table_path(base_dir, "accounts"),
                           batches_dir or new_run_dir(spark, "accounts"))
    shift = ((store.read().agg(F.max("id")).first()[0] or 0) + 1
             - (signups.agg(F.min("signup_id")).first()[0] or 0))
    created = store.append(first_signups(signups).withColumn("id", F.col("id") + F.lit(shift)))
    reached = (store.read().groupBy(F.col("username").alias("_name"))
               .agg(F.min("id").alias("account_id")))
    made = created.select((F.col("id") - F.lit(shift)).alias("_made"))
    return (signups.join(reached, signups["username"].eqNullSafe(reached["_name"]))
            .join(made, F.col("signup_id") == F.col("_made"), "left")
            .select("signup_id", "username", F.col("_made").isNotNull().alias("created"), "account_id"))


LOGIN_AFTER_SIGNUP_SQL = """
WITH old AS (SELECT username, min(id) AS id FROM accounts GROUP BY username),
f AS (SELECT username, min(signup_id) AS first_id FROM signups GROUP BY username),
n AS (SELECT f.username, f.first_id, f.first_id - (SELECT min(signup_id) FROM signups)
             + (SELECT max(id) FROM accounts) + 1 AS id
      FROM f WHERE NOT EXISTS (SELECT 1 FROM old WHERE old.username IS NOT DISTINCT FROM f.username))
SELECT s.signup_id, s.username, coalesce(s.signup_id = n.first_id, false) AS created,
       coalesce(old.id, n.id) AS account_id
FROM signups s LEFT JOIN old ON old.username IS NOT DISTINCT FROM s.username
LEFT JOIN n ON n.username IS NOT DISTINCT FROM s.username
"""


def null_name_accounts(accounts: DataFrame) -> DataFrame:
    """Default purge selection: accounts without a username."""
    return accounts.where(F.col("username").isNull()).select("id")


def purge(accounts: DataFrame, predictions: DataFrame,
          deleted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accounts, predictions) without the deleted ids and their history."""
    gone = deleted.select(F.col("id").alias("_gone")).distinct()
    kept_accounts = accounts.join(gone, accounts["id"] == gone["_gone"], "left_anti")
    kept_history = predictions.join(gone, predictions["client_id"] == gone["_gone"], "left_anti")
    return kept_accounts, kept_history


def purge_accounts(spark: SparkSession, base_dir: str, ids: Sequence[int] | None = None,
                   out_dir: str | None = None) -> DataFrame:
    """Delete accounts with their history; rewrite both tables; return remaining accounts."""
    accounts = read_named(spark, base_dir, "accounts")
    predictions = read_named(spark, base_dir, "predictions")
    deleted = null_name_accounts(accounts) if ids is None else \
        spark.createDataFrame([(int(i),) for i in ids], "id bigint")
    kept_accounts, kept_history = purge(accounts, predictions, deleted)
    target = out_dir or new_run_dir(spark, "purge_accounts")
    write_parquet(kept_history, os.path.join(target, "predictions"))
    return write_parquet(kept_accounts, os.path.join(target, "accounts"))


PURGE_ACCOUNTS_SQL = "SELECT id, username FROM accounts WHERE username IS NOT NULL"


def purge_account_history(spark: SparkSession, base_dir: str,
                          ids: Sequence[int] | None = None) -> DataFrame:
    """The prediction history left after deleting the chosen accounts."""
    accounts = read_named(spark, base_dir, "accounts")
    predictions = read_named(spark, base_dir, "predictions")
    deleted = null_name_accounts(accounts) if ids is None else \
        spark.createDataFrame([(int(i),) for i in ids], "id bigint")
    _, kept_history = purge(accounts, predictions, deleted)
    return kept_history


PURGE_ACCOUNT_HISTORY_SQL = """
SELECT * FROM predictions p
WHERE p.client_id IS NULL
   OR p.client_id NOT IN (SELECT id FROM accounts WHERE username IS NULL)
"""


# ---------------------------------------------------------------- requests

def known_client_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests whose client exists, one row per request."""
    matchups, accounts = read_named(spark, base_dir, "matchups"), read_named(spark, base_dir, "accounts")
    return of_known_clients(distinct_requests(matchups), accounts) \
        .select(*MATCHUPS_SCHEMA.fieldNames())


KNOWN_CLIENT_REQUESTS_SQL = """
SELECT DISTINCT * FROM matchups WHERE client_id IN (SELECT id FROM accounts)
"""


def client_request_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per client and month, with distinct pairs and late arrivals."""
    m = distinct_requests(read_named(spark, base_dir, "matchups"))
    late = F.col("received_at") > F.col("requested_at") + F.expr("INTERVAL 1 HOUR")
    return (m.groupBy("client_id", F.trunc(utc_day("requested_at"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_distinct(F.struct("home_team", "away_team")).alias("distinct_pairs"),
                 F.count_if(late).alias("late_requests")))


CLIENT_REQUEST_ACTIVITY_SQL = """
WITH m AS (SELECT DISTINCT * FROM matchups)
SELECT client_id, CAST(date_trunc('month', requested_at) AS DATE) AS month, count(*) AS requests,
       count(DISTINCT (home_team, away_team)) AS distinct_pairs,
       count(*) FILTER (WHERE received_at > requested_at + INTERVAL 1 HOUR) AS late_requests
FROM m GROUP BY 1, 2
"""


def popular_matchups_top20(spark: SparkSession, base_dir: str, top: int = 20) -> DataFrame:
    """The most requested home/away code pairs, ranked."""
    m = distinct_requests(read_named(spark, base_dir, "matchups")).where(
        F.col("home_team").isNotNull() & F.col("away_team").isNotNull())
    per = (m.groupBy("home_team", "away_team")
           .agg(F.count(F.lit(1)).alias("requests"),
                F.count_distinct("client_id").alias("clients")))
    best = per.orderBy(F.col("requests").desc(), "home_team", "away_team").limit(top)
    w = Window.orderBy(F.col("requests").desc(), "home_team", "away_team")
    return best.select(F.row_number().over(w).cast("int").alias("rank"),
                       "home_team", "away_team", "requests", "clients")


MOST_REQUESTED_PAIRS_SQL = """
WITH m AS (SELECT DISTINCT * FROM matchups WHERE home_team IS NOT NULL AND away_team IS NOT NULL),
p AS (SELECT home_team, away_team, count(*) AS requests, count(DISTINCT client_id) AS clients
      FROM m GROUP BY 1, 2),
r AS (SELECT CAST(row_number() OVER (ORDER BY requests DESC, home_team, away_team) AS INTEGER) AS rank,
             home_team, away_team, requests, clients FROM p)
SELECT * FROM r WHERE rank <= 20
"""


# ------------------------------------------------------------------ history

def orphan_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored predictions whose owner is missing, with the reason."""
    p, accounts = read_named(spark, base_dir, "predictions"), read_named(spark, base_dir, "accounts")
    ids = account_ids(accounts)
    orphans = p.join(ids, p["client_id"] == ids["_acct"], "left_anti")
    reason = F.when(F.col("client_id").isNull(), F.lit("no client")).otherwise(F.lit("unknown client"))
    return orphans.select("id", "client_id", "home_team", "away_team", reason.alias("reason"))


ORPHAN_PREDICTIONS_SQL = """
SELECT id, client_id, home_team, away_team,
       CASE WHEN client_id IS NULL THEN 'no client' ELSE 'unknown client' END AS reason
FROM predictions WHERE client_id IS NULL OR client_id NOT IN (SELECT id FROM accounts)
"""


def prediction_history(spark: SparkSession, base_dir: str, json_dir: str | None = None,
                       client_ids: Sequence[int] | None = None,
                       store: AppendStore | None = None) -> DataFrame:
    """Stored prediction rows of existing accounts (all, or ``client_ids``); also as JSON.

    An account without predictions, or an id that is not an account, has no rows.
    With ``store``, the predictions recorded in it are listed as well.
    """
    accounts = read_named(spark, base_dir, "accounts")
    p = store.read() if store else read_named(spark, base_dir, "predictions")
    if client_ids is not None:
        p = p.where(F.col("client_id").isin([int(i) for i in client_ids]))
    rows = of_known_clients(p, accounts).select(*HISTORY_COLUMNS)
    target = json_dir or os.path.join(new_run_dir(spark, "prediction_history"), "json")
    write_json_records(rows, target)
    return rows


PREDICTION_HISTORY_SQL = """
SELECT client_id, id, date, home_team, away_team, winner, loser
FROM predictions WHERE client_id IN (SELECT id FROM accounts)
"""


#: The account listed when none is named.
DEFAULT_CLIENT = 989560464998401


def client_history_lookup(spark: SparkSession, base_dir: str, client_id: int = DEFAULT_CLIENT,
                          store: AppendStore | None = None) -> DataFrame:
    """One account's stored predictions; none if no account has the id.

    With ``store``, the predictions recorded in it are listed as well. The id
    filter reaches both scans.
    """
    accounts = read_named(spark, base_dir, "accounts").where(F.col("id") == client_id)
    p = store.read() if store else read_named(spark, base_dir, "predictions")
    return (of_known_clients(p.where(F.col("client_id") == client_id), accounts)
            .select("id", "date", "home_team", "away_team", "winner", "loser"))


CLIENT_HISTORY_LOOKUP_SQL = """
SELECT id, date, home_team, away_team, winner, loser FROM predictions
WHERE client_id = 989560464998401 AND client_id IN (SELECT id FROM accounts)
"""


def client_prediction_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: stored predictions, distinct pairs, first and last day."""
    p, accounts = read_named(spark, base_dir, "predictions"), read_named(spark, base_dir, "accounts")
    owned = of_known_clients(p, accounts).withColumn("_day", dmy_date("date"))
    return (owned.groupBy("client_id")
            .agg(F.count(F.lit(1)).alias("predictions"),
                 F.count_distinct(F.struct("home_team", "away_team")).alias("pairs"),
                 F.min("_day").alias("first_day"), F.max("_day").alias("last_day")))


CLIENT_PREDICTION_SUMMARY_SQL = """
WITH p AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                 THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS d
  FROM predictions WHERE client_id IN (SELECT id FROM accounts))
SELECT client_id, count(*) AS predictions, count(DISTINCT (home_team, away_team)) AS pairs,
       min(d) AS first_day, max(d) AS last_day
FROM p GROUP BY client_id
"""


def _home_pick_flags(predictions: DataFrame, teams: DataFrame) -> DataFrame:
    pairs = (
        teams.where(F.col("team_name").isNotNull() & F.col("team_id").isNotNull())
        .select(F.col("team_name").alias("_n"), F.col("team_id").alias("_c"), F.lit(True).alias("_h"))
        .distinct())
    on = (predictions["home_team"] == pairs["_n"]) & (predictions["winner"] == pairs["_c"])
    return predictions.join(pairs, on, "left").withColumn("_home", F.coalesce("_h", F.lit(False)))


def prediction_home_pick_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly share of stored predictions that pick the home side."""
    p, teams = read_named(spark, base_dir, "predictions"), read_named(spark, base_dir, "teams")
    dated = (p.withColumn("_day", dmy_date("date"))
             .where(F.col("_day").isNotNull() & F.col("winner").isNotNull()))
    flagged = _home_pick_flags(dated, teams)
    return (flagged.groupBy(F.trunc("_day", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("predictions"),
                 F.count_if("_home").alias("home_picks"))
            .withColumn("home_pick_rate", F.col("home_picks") / F.col("predictions")))


PREDICTION_HOME_PICK_RATE_SQL = """
WITH p AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                 THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS d
  FROM predictions),
q AS (
  SELECT d, EXISTS (SELECT 1 FROM teams t WHERE t.team_name = p.home_team AND t.team_id = p.winner) AS h
  FROM p WHERE d IS NOT NULL AND winner IS NOT NULL)
SELECT CAST(date_trunc('month', d) AS DATE) AS month, count(*) AS predictions,
       count(*) FILTER (WHERE h) AS home_picks, count(*) FILTER (WHERE h) / count(*) AS home_pick_rate
FROM q GROUP BY 1
"""


def next_game_after(predictions: DataFrame, games: DataFrame) -> DataFrame:
    """For each (home, away, day) key, the first played game on or after the day.

    Work is over distinct days only: the earliest game per pair and day, and
    the distinct prediction days per pair, meet in one window per pair whose
    rows are bounded by the calendar, however many predictions or games a
    pair has. Returns (home_team, away_team, _day, game_id, winner_name).
    """
    g = (games.where(is_played())
         .withColumn("_gd", mdy_date("schedule_date")).where(F.col("_gd").isNotNull()))
    winner_name = (F.when(F.col("score_home") > F.col("score_away"), F.col("team_home"))
                   .when(F.col("score_home") < F.col("score_away"), F.col("team_away")))
    game_days = (g.groupBy(F.col("team_home").alias("home_team"),
                           F.col("team_away").alias("away_team"), F.col("_gd").alias("_day"))
                 .agg(F.min(F.struct(F.col("game_id").alias("game_id"),
                                     winner_name.alias("winner_name"))).alias("_g")))
    asked = predictions.select("home_team", "away_team", "_day").distinct() \
        .withColumn("_g", F.lit(None).cast(game_days.schema["_g"].dataType))
    days = game_days.unionByName(asked).groupBy("home_team", "away_team", "_day") \
        .agg(F.first("_g", ignorenulls=True).alias("_g"))
    ahead = (Window.partitionBy("home_team", "away_team").orderBy("_day")
             .rowsBetween(Window.currentRow, Window.unboundedFollowing))
    nxt = days.withColumn("_next", F.first("_g", ignorenulls=True).over(ahead))
    return nxt.select("home_team", "away_team", "_day", F.col("_next.game_id").alias("game_id"),
                      F.col("_next.winner_name").alias("winner_name"))


def prediction_realized_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored predictions checked against the next played game of the same pair."""
    p = read_named(spark, base_dir, "predictions")
    games, teams = read_named(spark, base_dir, "games"), read_named(spark, base_dir, "teams")
    dated = (p.withColumn("_day", dmy_date("date"))
             .where(F.col("_day").isNotNull() & F.col("winner").isNotNull()))
    nxt = next_game_after(dated, games)
    matched = dated.join(nxt, ["home_team", "away_team", "_day"], "left")
    firsts = (teams.where(F.col("team_name").isNotNull())
              .groupBy(F.col("team_name").alias("_wn"))
              .agg(F.min(F.struct("row_id", "team_id")).alias("_t")))
    coded = matched.join(firsts, matched["winner_name"] == F.col("_wn"), "left")
    actual = F.col("_t.team_id")
    correct = F.when(F.col("game_id").isNotNull() & F.col("winner_name").isNotNull(),
                     F.col("winner") == actual)
    return coded.select("id", "game_id", actual.alias("actual_winner"), correct.alias("correct"))


PREDICTION_REALIZED_ACCURACY_SQL = """
WITH p AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                 THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS d
  FROM predictions),
g AS (
  SELECT *, CAST(try_strptime(schedule_date, '%m/%d/%Y') AS DATE) AS gd,
         CASE WHEN score_home > score_away THEN team_home
              WHEN score_home < score_away THEN team_away END AS wn
  FROM games
  WHERE score_home IS NOT NULL AND score_away IS NOT NULL
    AND regexp_full_match(schedule_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')),
c AS (
  SELECT p.id, p.winner, g.game_id, g.wn,
         row_number() OVER (PARTITION BY p.id ORDER BY g.gd, g.game_id) AS rk
  FROM p LEFT JOIN g ON g.team_home = p.home_team AND g.team_away = p.away_team
                     AND g.gd IS NOT NULL AND g.gd >= p.d
  WHERE p.d IS NOT NULL AND p.winner IS NOT NULL),
t AS (SELECT team_name, (list(team_id ORDER BY row_id))[1] AS code FROM teams
      WHERE team_name IS NOT NULL GROUP BY team_name)
SELECT c.id, c.game_id, t.code AS actual_winner,
       CASE WHEN c.game_id IS NULL OR c.wn IS NULL THEN NULL
            ELSE c.winner = t.code END AS correct
FROM c LEFT JOIN t ON t.team_name = c.wn WHERE c.rk = 1
"""


# ---------------------------------------------------------- missing losers

def with_losers(predictions: DataFrame, teams: DataFrame) -> DataFrame:
    """``predictions`` with the other side's code as the loser where none is stored; ``filled`` marks these rows.

    Both sides must have different codes, one of which is the winner. A second
    pass over the result fills nothing.
    """
    codes = first_code_per_name(teams)
    home = codes.select(F.col("team_name").alias("home_team"), F.col("team_id").alias("_home"))
    away = codes.select(F.col("team_name").alias("away_team"), F.col("team_id").alias("_away"))
    other = F.when(F.col("winner") == F.col("_home"), F.col("_away")).when(F.col("winner") == F.col("_away"), F.col("_home"))
    found = F.when(F.col("loser").isNull() & (F.col("_home") != F.col("_away")), other)
    coded = predictions.join(home, "home_team", "left").join(away, "away_team", "left").withColumn("_found", found)
    return coded.select(*[F.coalesce("loser", "_found").alias(c) if c == "loser" else F.col(c) for c in predictions.columns],
                        F.col("_found").isNotNull().alias("filled"))


def backfill_losers(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite the stored history with the losers that older rows lack."""
    predictions, teams = read_named(spark, base_dir, "predictions"), read_named(spark, base_dir, "teams")
    return write_parquet(with_losers(predictions, teams), out_dir or new_run_dir(spark, "history_with_losers"))


BACKFILL_LOSERS_SQL = """
WITH c AS (SELECT team_name, nullif(arg_min(coalesce(team_id, ''), row_id), '') AS code
           FROM teams WHERE team_name IS NOT NULL GROUP BY 1),
p AS (
  SELECT p.*, CASE WHEN loser IS NULL AND h.code <> a.code
                   THEN CASE winner WHEN h.code THEN a.code WHEN a.code THEN h.code END END AS found
  FROM predictions p LEFT JOIN c h ON h.team_name = home_team LEFT JOIN c a ON a.team_name = away_team)
SELECT id, client_id, home_team, away_team, winner, coalesce(loser, found) AS loser, date, found IS NOT NULL AS filled
FROM p
"""
