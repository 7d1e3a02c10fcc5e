import os

import pytest

from matchlab.plans import accounts as A
from tests.helpers import assert_same_rows, normalized

CASES = [
    (A.account_lookup, A.ACCOUNT_LOOKUP_SQL),
    (A.shared_usernames, A.SHARED_USERNAMES_SQL),
    (A.register_accounts, A.REGISTER_ACCOUNTS_SQL),
    (A.purge_accounts, A.PURGE_ACCOUNTS_SQL),
    (A.purge_account_history, A.PURGE_ACCOUNT_HISTORY_SQL),
    (A.known_client_requests, A.KNOWN_CLIENT_REQUESTS_SQL),
    (A.client_request_activity, A.CLIENT_REQUEST_ACTIVITY_SQL),
    (A.popular_matchups_top20, A.MOST_REQUESTED_PAIRS_SQL),
    (A.orphan_predictions, A.ORPHAN_PREDICTIONS_SQL),
    (A.prediction_history, A.PREDICTION_HISTORY_SQL),
    (A.client_prediction_summary, A.CLIENT_PREDICTION_SUMMARY_SQL),
    (A.prediction_home_pick_rate, A.PREDICTION_HOME_PICK_RATE_SQL),
    (A.prediction_realized_accuracy, A.PREDICTION_REALIZED_ACCURACY_SQL),
    (A.backfill_losers, A.BACKFILL_LOSERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(job(spark, base), sql, base)


def test_register_replay_appends_nothing(spark, odd_dir, tmp_path):
    store = A.accounts_store(spark, f"{odd_dir}/accounts.parquet", str(tmp_path / "batches"))
    signups = spark.read.parquet(f"{odd_dir}/signups.parquet")
    first = A.register_signups(store, signups)
    assert first.count() > 0
    again = A.register_signups(store, signups)
    assert again.count() == 0
    names = [r.username for r in store.read().collect()]
    assert len(store.read().collect()) == len(names)


def test_register_small_cases(spark, tmp_path):
    # Made-up sign-ups: a name already held, a repeat within the batch,
    # a case variant, and null names.
    base = str(tmp_path / "accounts")
    spark.createDataFrame([(1, "ana"), (2, None)], "id bigint, username string").write.parquet(base)
    signups = spark.createDataFrame(
        [(10, "ana"), (11, "bo"), (12, "bo"), (13, "Bo"), (14, None), (15, " bo")],
        "signup_id bigint, username string")
    out = normalized(A.register_signups(A.accounts_store(spark, base, str(tmp_path / "new")), signups).collect())
    assert out == normalized([(11, "bo"), (13, "Bo"), (15, " bo")])


def test_purge_explicit_ids(spark, small_dir, tmp_path):
    ids = [r.id for r in spark.read.parquet(f"{small_dir}/accounts.parquet").limit(3).collect()]
    kept = A.purge_accounts(spark, small_dir, ids=ids, out_dir=str(tmp_path / "p"))
    assert not set(ids) & {r.id for r in kept.collect()}
    history = spark.read.parquet(str(tmp_path / "p" / "predictions"))
    assert history.where(history.client_id.isin(ids)).count() == 0


def test_named_batches_are_appended_once(spark, tmp_path):
    from matchlab.sources.store import AppendStore
    from matchlab.sources.tables import ACCOUNTS_SCHEMA
    store = AppendStore(spark, ACCOUNTS_SCHEMA, "id", str(tmp_path / "batches"))
    rows = lambda *ids: spark.createDataFrame([(i, f"n{i}") for i in ids], ACCOUNTS_SCHEMA)
    assert sorted(r.id for r in store.append(rows(1, 2), "a").collect()) == [1, 2]
    assert [r.id for r in store.append(rows(2, 3), "b").collect()] == [3]
    assert sorted(r.id for r in store.append(rows(1, 2), "a").collect()) == [1, 2]
    assert store.append(rows(1, 3)).count() == 0
    assert sorted(r.id for r in store.read().collect()) == [1, 2, 3]


def test_a_second_pass_fills_no_losers(spark, small_dir):
    teams = spark.read.parquet(f"{small_dir}/teams.parquet")
    once = A.backfill_losers(spark, small_dir)
    assert not once.where("filled").isEmpty()
    assert A.with_losers(once.drop("filled"), teams).where("filled").isEmpty()
