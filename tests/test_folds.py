import random
from datetime import datetime, timedelta
from functools import partial

import pytest

from enrolspark import schema
from enrolspark.operators import folds
from enrolspark.plans import security as S

from . import brute


@pytest.mark.parametrize("where", ["root", "odd"])
def test_form_quota(spark, request, where):
    d = request.getfixturevalue(where)
    want = brute.form_quota(d)
    got = S.form_rate_limit(spark, d).collect()
    assert len(got) == len(want)
    for r in got:
        ws, hit, b = want[r.seq]
        assert (int(r.window_start.timestamp() * 1000), r.hit, r.blocked) == (ws, hit, b)


@pytest.mark.parametrize("where", ["root", "odd"])
def test_login_outcomes(spark, request, where):
    d = request.getfixturevalue(where)
    want = brute.login_outcomes(d)
    got = S.login_outcomes(spark, d).collect()
    assert len(got) == len(want)
    for r in got:
        w = want[r.seq]
        assert (r.outcome, r.minutes_left) == (w["outcome"], w["minutes_left"]), (r, w)
        if r.outcome not in ("throttled", "invalid", "locked"):
            assert r.admin_id == w["admin_id"]


@pytest.mark.parametrize("slice_rows, most", [(100_000, 1), (400, 6)])
def test_dense_logins_need_few_rounds(spark, tmp_path, monkeypatch, slice_rows, most):
    """Many attempts decide the next one here, through shared addresses and usernames. All are made up for the test."""
    rng, start = random.Random(5), datetime(2024, 3, 1)
    staff = [tuple({"id": i, "username": f"user_{i}", "is_active": True}.get(f.name) for f in schema.STAFF_ACCOUNTS) for i in range(3)]
    attempts = [tuple({"seq": i, "ts": start + timedelta(seconds=4 * i), "ip": f"10.0.0.{rng.randrange(12)}",
                       "username": f"user_{rng.randrange(3)}", "password_len": 9, "password_ok": rng.random() < 0.6}.get(f.name)
                      for f in schema.LOGIN_ATTEMPTS) for i in range(2000)]
    for name, rows in ("staff_accounts", staff), ("login_attempts", attempts):
        spark.createDataFrame(rows, schema.TABLES[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    rounds, quota_fold = [], folds.quota_fold
    monkeypatch.setattr(folds, "quota_fold", lambda *a, **k: rounds.append(1) or quota_fold(*a, **k))
    monkeypatch.setattr(folds, "likely_logins", partial(folds.likely_logins, slice_rows=slice_rows))
    got = {r.seq: (r.outcome, r.minutes_left) for r in S.login_outcomes(spark, str(tmp_path)).collect()}
    assert got == {k: (w["outcome"], w["minutes_left"]) for k, w in brute.login_outcomes(str(tmp_path)).items()}
    assert len(rounds) <= most


@pytest.mark.parametrize("where", ["root", "odd"])
def test_code_decisions(spark, request, where):
    d = request.getfixturevalue(where)
    want = brute.code_decisions(d)
    iss = S.code_issuance(spark, d).collect()
    ver = S.code_verification(spark, d).collect()
    assert len(iss) + len(ver) == len(want)
    for r in iss:
        assert (r.outcome, r.seconds_left) == want[r.seq], r
    for r in ver:
        assert r.outcome == want[r.seq][0], r
