import json
import os

import duckdb
import pytest

from matchlab.plans import catalog as C
from tests.helpers import assert_same_rows, normalized

CASES = [
    (C.ingest_teams, C.INGEST_TEAMS_SQL),
    (C.ingest_games, C.INGEST_GAMES_SQL),
    (C.invalid_schedule_dates, C.INVALID_SCHEDULE_DATES_SQL),
    (C.team_directory, C.TEAM_DIRECTORY_SQL),
    (C.franchise_canonical_names, C.FRANCHISE_CANONICAL_NAMES_SQL),
    (C.game_feed, C.GAME_FEED_SQL),
    (C.table_preview, C.TABLE_PREVIEW_SQL),
    (C.line_value_audit, C.LINE_VALUE_AUDIT_SQL),
    (C.unknown_team_names, C.UNKNOWN_TEAM_NAMES_SQL),
    (C.games_with_team_codes, C.GAMES_WITH_TEAM_CODES_SQL),
    (C.upcoming_games, C.UPCOMING_GAMES_SQL),
    (C.duplicate_games, C.DUPLICATE_GAMES_SQL),
    (C.games_upsert_corrections, C.GAMES_UPSERT_CORRECTIONS_SQL),
    (C.season_summary, C.SEASON_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(job(spark, base), sql, base)


def test_games_json_export_round_trip(spark, small_dir, tmp_path):
    out = C.games_json_export(spark, small_dir, out_dir=str(tmp_path / "json"))
    rows = {r.game_id: json.loads(r.json) for r in out.collect()}
    stored = duckdb.sql(
        f"SELECT * FROM read_parquet('{small_dir}/games.parquet')").fetchall()
    cols = duckdb.sql(
        f"DESCRIBE SELECT * FROM read_parquet('{small_dir}/games.parquet')").fetchall()
    names = [c[0] for c in cols]
    assert len(rows) == len(stored)
    for rec in stored:
        obj = rows[rec[0]]
        assert sorted(obj) == sorted(names)
        for n, v in zip(names, rec):
            if isinstance(v, float) and v != v:
                v = None
            assert obj[n] == v, (n, obj[n], v)
    lines = [ln for p in (tmp_path / "json").glob("part-*") for ln in p.read_text().splitlines()]
    assert len(lines) == len(stored)


def test_table_profile_counts(spark, odd_dir):
    prof = {(r.table_name, r.column_name): r for r in C.table_profile(spark, odd_dir).collect()}
    con = duckdb.connect()
    for t in ("teams", "games"):
        path = f"{odd_dir}/{t}.parquet"
        total = con.sql(f"SELECT count(*) FROM read_parquet('{path}')").fetchall()[0][0]
        for name, typ, *_ in con.sql(f"DESCRIBE SELECT * FROM read_parquet('{path}')").fetchall():
            cond = f"{name} IS NOT NULL" + (f" AND NOT isnan({name})" if typ == "DOUBLE" else "")
            nn = con.sql(f"SELECT count_if({cond}) FROM read_parquet('{path}')").fetchall()[0][0]
            r = prof[(t, name)]
            assert r.non_null == nn and r.total_rows == total
            assert r.data_type == {"BIGINT": "bigint", "INTEGER": "int", "VARCHAR": "string",
                                   "DOUBLE": "double", "BOOLEAN": "boolean"}[typ]


def test_upsert_is_idempotent(spark, odd_dir, tmp_path):
    once = C.games_upsert_corrections(spark, odd_dir, out_dir=str(tmp_path / "a"))
    twice = C.merge_game_copies(once)
    assert normalized(once.collect()) == normalized(twice.collect())
    keyed = once.where("schedule_date IS NOT NULL")
    assert keyed.count() == keyed.select(*C.NATURAL_KEY).distinct().count()


def test_directory_allow_list(spark, small_dir):
    all_rows = C.directory_rows(spark.read.parquet(f"{small_dir}/teams.parquet"))
    codes = [r.team_id for r in all_rows.orderBy("rank").limit(3).collect()]
    some = C.directory_rows(spark.read.parquet(f"{small_dir}/teams.parquet"), codes)
    assert [r.team_id for r in some.orderBy("rank").collect()] == codes
    assert [r.rank for r in some.orderBy("rank").collect()] == [1, 2, 3]


def test_games_csv_ingest_matches_parquet(spark, small_dir, tmp_path):
    games = spark.read.parquet(f"{small_dir}/games.parquet")
    shuffled = list(reversed(games.columns))
    games.select(*shuffled).write.option("header", True).csv(str(tmp_path / "csv"))
    from_csv = C.ingest_games_csv(spark, str(tmp_path / "csv"), str(tmp_path / "out"))
    from_parquet = C.ingest_games(spark, small_dir, out_dir=str(tmp_path / "pq"))
    # Text columns may turn empty text into null through CSV; compare the rest.
    cols = ["game_id", "game_date", "schedule_season", "schedule_playoff", "score_home",
            "score_away", "spread_favorite", "over_under_value", "stadium_neutral",
            "weather_temperature", "weather_wind_mph", "weather_humidity"]
    assert normalized(from_csv.select(*cols).collect()) == \
        normalized(from_parquet.select(*cols).collect())


def test_teams_csv_ingest_keeps_file_order(spark, small_dir, tmp_path):
    teams = spark.read.parquet(f"{small_dir}/teams.parquet").orderBy("row_id")
    teams.drop("row_id").coalesce(1).write.option("header", True).csv(str(tmp_path / "csv"))
    got = C.ingest_teams_csv(spark, str(tmp_path / "csv"), str(tmp_path / "out"))
    want = teams.collect()
    rows = sorted(got.collect(), key=lambda r: r.row_id)
    assert [r.row_id for r in rows] == list(range(1, len(want) + 1))
    assert [r.team_name for r in rows] == [r.team_name or None for r in want]


def test_ingest_passes_unknown_columns_and_refuses_missing_ones(spark, odd_dir, tmp_path):
    games = spark.read.parquet(f"{odd_dir}/games.parquet")
    games.selectExpr("*", "game_id as referee").write.parquet(str(tmp_path / "more" / "games.parquet"))
    out = C.ingest_games(spark, str(tmp_path / "more"))
    assert out.count() and out.where("not referee <=> game_id").isEmpty()
    games.drop("stadium").write.parquet(str(tmp_path / "less" / "games.parquet"))
    with pytest.raises(ValueError, match="stadium"):
        C.ingest_games(spark, str(tmp_path / "less"))
    with pytest.raises(Exception, match="not a"):
        C.ingest_games(spark, odd_dir, strict=True)


def test_merge_can_run_again_into_the_same_place(spark, odd_dir, tmp_path):
    once = sorted(C.games_upsert_corrections(spark, odd_dir, str(tmp_path / "t")).collect(), key=str)
    assert sorted(C.games_upsert_corrections(spark, odd_dir, str(tmp_path / "t")).collect(), key=str) == once


def test_deliveries_in_any_order_give_what_one_delivery_gives(spark, odd_dir, tmp_path):
    games = spark.read.parquet(f"{odd_dir}/games.parquet")
    want = normalized(C.games_upsert_corrections(spark, odd_dir).collect())
    parts = [games.where(f"pmod(xxhash64(game_id), 3) = {k}") for k in range(3)]
    for order in ((0, 1, 2), (2, 0, 1)):
        table = C.stored_games(spark, str(tmp_path / str(order[0])))
        for k in order:
            C.deliver_games(table, parts[k])
        assert C.deliver_games(table, parts[0]).isEmpty()
        assert normalized(C.current_games(table).collect()) == want


def test_corrections_are_merged_into_the_stored_table(spark, tmp_path):
    # Made-up games: the second delivery brings a score, a new game and an older row that changes nothing.
    from matchlab.sources.tables import GAMES_SCHEMA
    row = lambda i, day, score: (i, day, 2024, "1", False, "A", score, score, "B") + (None,) * 9
    table = C.stored_games(spark, str(tmp_path / "t"))
    C.deliver_games(table, spark.createDataFrame([row(5, "9/1/2024", None), row(6, "9/8/2024", 7), row(7, None, 1)],
                                                 GAMES_SCHEMA), "one")
    second = [row(8, "9/1/2024", 20), row(2, "9/8/2024", 9), row(9, "9/15/2024", None)]
    C.deliver_games(table, spark.createDataFrame(second, GAMES_SCHEMA), "two")
    got = {r.game_id: (r.score_home, r.change) for r in C.game_changes(table, "two").collect()}
    assert got == {8: (20, "corrected"), 6: (7, "unchanged"), 7: (1, "unchanged"), 9: (None, "added")}


def test_changes_are_found_with_one_shuffle(spark, tmp_path):
    # Made-up games: the stored table needs no second shuffle to compare its games with those before the delivery.
    games = spark.range(4).selectExpr(
        "id game_id", "'9/1/2024' schedule_date", "2024 schedule_season", "string(id % 3) team_home", "'B' team_away",
        "int(id) score_home", "int(id) score_away")
    table = C.stored_games(spark, str(tmp_path / "t"))
    C.deliver_games(table, games.where("game_id < 2"), "one")
    C.deliver_games(table, games.where("game_id >= 2"), "two")
    changes = C.game_changes(table, "two")
    assert changes._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert {r.game_id: r.change for r in changes.collect()} == {3: "corrected", 1: "unchanged", 2: "added"}


def test_feed_files_follow_the_feed(spark, small_dir, tmp_path):
    feed = C.game_feed(spark, small_dir, json_dir=str(tmp_path / "json"))
    lines = [json.loads(line) for part in sorted((tmp_path / "json").glob("part-*")) for line in open(part)]
    assert [r["position"] for r in lines] == list(range(1, feed.count() + 1))
