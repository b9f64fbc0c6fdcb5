import pytest

from enrolspark.plans import checks as CK

from .compare import assert_same
from .conftest import duck

CASES = [
    (CK.filter_oversized_bodies, CK.FILTER_OVERSIZED_BODIES_SQL, False),
    (CK.normalize_emails, CK.NORMALIZE_EMAILS_SQL, False),
    (CK.audit_origins, CK.AUDIT_ORIGINS_SQL, False),
    (CK.daily_unique_visitors, CK.DAILY_UNIQUE_VISITORS_SQL, False),
    (CK.heavy_hitter_addresses, CK.HEAVY_HITTER_ADDRESSES_SQL, False),
    (CK.customer_registration_history, CK.CUSTOMER_REGISTRATION_HISTORY_SQL, True),
    (CK.export_registration_report_json, CK.EXPORT_REGISTRATION_REPORT_JSON_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["root", "odd"])
def test_matches_sql(spark, request, job, sql, ordered, where):
    d = request.getfixturevalue(where)
    assert_same(job(spark, d), duck(d), sql, ordered=ordered)


def test_validation_outcomes(spark, root):
    reg = CK.validate_registration_forms(spark, root)
    got = {(r.status, r.field, r.reason) for r in reg.collect()}
    assert (200, None, None) in got
    assert (400, "phone", "format") in got
    assert (400, "full_name", "length") in got
    assert any(s == 500 for s, _, _ in got)
    keys = reg.select("seq").distinct().count()
    assert keys == reg.count()


def test_account_event_validation(spark, root):
    rows = CK.validate_account_events(spark, root).collect()
    srcs = {r.source for r in rows}
    assert "login" in srcs and "code_verify" in srcs
    assert all(r.valid == (r.field is None) for r in rows)
    assert all(r.valid for r in rows if r.source in ("token_issue", "logout"))


def test_resolve_courses(spark, root):
    rows = CK.resolve_courses(spark, root).collect()
    assert rows and any(r.course_id is None for r in rows)


def test_customer_lookup_statuses(spark, root):
    rows = CK.customer_lookup(spark, root).collect()
    st = {r.status for r in rows}
    assert st <= {200, 400, 404} and 200 in st
    assert all((r.id is not None) == (r.status == 200) for r in rows)


def test_latest_command_per_target(spark, root):
    rows = CK.latest_command_per_target(spark, root).collect()
    keys = [(r.action, r.target) for r in rows]
    assert len(keys) == len(set(keys)) and rows
    assert all(len(r.admin_note) <= 500 for r in rows)
