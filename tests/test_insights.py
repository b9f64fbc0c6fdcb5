"""Cohorts, visits, seats, sessions and the intake funnel."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from enrolspark.operators.insights import guessed_logins
from enrolspark.plans import insights as P
from enrolspark.plans import intake, security
from enrolspark.sources.tables import distinct_seq, read_table

from .compare import assert_same
from .conftest import duck


@pytest.mark.parametrize("where", ["root", "odd"])
@pytest.mark.parametrize(("job", "sql"), [(P.course_cohorts, P.COURSE_COHORTS_SQL), (P.site_visits, P.SITE_VISITS_SQL),
                                          (P.fill_open_classes, P.FILL_OPEN_CLASSES_SQL), (P.fee_balances, P.FEE_BALANCES_SQL)])
def test_jobs_equal_sql(spark, request, where, job, sql):
    d = request.getfixturevalue(where)
    assert_same(job(spark, d), duck(d), sql)


def test_sessions_hold_all_accepted_requests(spark, odd):
    got = P.staff_sessions(spark, odd).collect()
    issues = distinct_seq(read_table(spark, odd, "account_events")).filter("kind = 'token_issue'").collect()
    accepted = {r.seq for r in security.audit_token_use(spark, odd).filter("verdict = 'accepted'").collect()}
    used, ips = Counter(), {}
    for r in distinct_seq(read_table(spark, odd, "request_log")).collect():
        if r.seq in accepted:
            issue = max((i for i in issues if i.token_id == r.token_id and i.ts <= r.ts), key=lambda i: (i.ts, i.seq))
            used[issue.seq] += 1
            ips.setdefault(issue.seq, []).append(r.ip)
    assert len(got) == len(issues) and sum(used.values()) == len(accepted) > 0
    for r in got:
        mine = ips.get(r.issue_seq, [])
        assert (r.requests, r.addresses, r.foreign_requests) == (len(mine), len({*mine} - {None}), sum(ip != r.ip for ip in mine))


def test_funnel_adds_up(spark, odd):
    got = P.daily_intake_funnel(spark, odd)
    t = got.agg(*(F.sum(c).alias(c) for c in got.columns[1:])).first()
    out = intake.run_intake(spark, odd)
    assert t.posts == distinct_seq(read_table(spark, odd, "form_posts")).count()
    assert t.accepted == t.registrations + t.consultations == out["receipts"].filter("status = 200").count()
    assert t.new_customers == out["customers"].count() - read_table(spark, odd, "customers").count() > 0


def test_guessed_logins_equal_one_at_a_time(spark, root):
    """Made-up logins of two accounts over some days, with equal times."""
    rng = random.Random(5)
    start = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    rows = [(i, start + dt.timedelta(minutes=rng.randrange(0, 6000, 30)), f"10.0.0.{rng.randrange(6)}", rng.choice([1, 1, 2]),
             rng.choices(["wrong_pw", "success", "locked"], [8, 1, 2])[0]) for i in range(600)]
    failed, seen, want = {}, set(), []
    for seq, ts, ip, who, outcome in sorted(rows, key=lambda r: (r[1], r[0])):
        if outcome == "wrong_pw":
            failed.setdefault(who, []).append((ts, ip))
        elif outcome == "success":
            run = failed.pop(who, [])
            if len(run) >= 5:
                ips = {x for _, x in run}
                want.append((seq, ts.replace(tzinfo=None), who, ip, len(run), run[0][0].replace(tzinfo=None), len(ips), ip in ips, (who, ip) in seen))
            seen.add((who, ip))
    logins = spark.createDataFrame(rows, "seq long, ts timestamp, ip string, admin_id long, outcome string")
    got = guessed_logins(logins).withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("ts", "first_failure_at")})
    assert sorted(map(tuple, got.collect())) == sorted(want) and len(want) > 10
    assert P.guessed_logins(spark, root).columns == got.columns
