import pytest

from matchlab.plans import accounts as A
from matchlab.plans import catalog as C
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("job, sql", [
    (A.login_after_signup, A.LOGIN_AFTER_SIGNUP_SQL), (A.client_history_lookup, A.CLIENT_HISTORY_LOOKUP_SQL),
    (C.directory_by_code, C.DIRECTORY_BY_CODE_SQL)])
def test_jobs_match_their_sql(spark, small_dir, odd_dir, job, sql):
    for base in (small_dir, odd_dir):
        assert_same_rows(job(spark, base), sql, base)


def test_second_login_run_creates_nothing(spark, odd_dir, tmp_path):
    first, again = (A.login_after_signup(spark, odd_dir, str(tmp_path)).collect() for _ in range(2))
    assert any(r.created for r in first) and not any(r.created for r in again)
    assert {r.signup_id: r.account_id for r in first} == {r.signup_id: r.account_id for r in again}
