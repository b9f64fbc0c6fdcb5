"""Jobs that change tables, on small made-up rows with results written by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from enrolspark import schema as S
from enrolspark.operators import accounts as A
from enrolspark.operators import intake as I
from enrolspark.plans.checks import resolve_course_ids

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def table(spark, name, rows):
    """Rows given as dictionaries; columns that they leave out are null."""
    fields = S.TABLES[name]
    return spark.createDataFrame([tuple(r.get(f) for f in fields.fieldNames()) for r in rows], fields)


@pytest.fixture(scope="module")
def db(spark):
    people = [{"id": i, "full_name": f"P{i}", "phone": f"09000000{i:02d}"} for i in range(1, 6)]
    regs = [{"id": 10 * c + k, "customer_id": c, "admin_status": "new"} for c, k in [(1, 1), (1, 2), (2, 1), (3, 1), (9, 1)]]
    asks = [{"id": 1, "customer_id": 1}, {"id": 3, "customer_id": 3}, {"id": 9, "customer_id": 9}]
    pays = [{"id": 1, "customer_id": 1, "registration_id": 11}, {"id": 2, "customer_id": 2, "registration_id": 11},
            {"id": 3, "customer_id": 2, "registration_id": 21}, {"id": 4, "customer_id": 4, "registration_id": 21}]
    tables = {"customers": people, "registrations": regs, "consultations": asks, "payments": pays,
              "courses": [{"id": 7, "course_code": "B2"}], "course_classes": [{"id": 5, "course_id": 7}]}
    return {n: table(spark, n, rows) for n, rows in tables.items()}


def commands(spark, action, rows):
    """Commands one second apart: (target id, body)."""
    return table(spark, "admin_commands", [
        {"seq": i, "ts": START + dt.timedelta(seconds=i), "token_id": "t", "action": action[i] if isinstance(action, list) else action,
         "target_id": target, "body": body} for i, (target, body) in enumerate(rows)])


@pytest.fixture(scope="module")
def tokens(spark):
    return table(spark, "account_events", [{"seq": 1, "ts": START, "kind": "token_issue", "token_id": "t", "admin_id": 1, "purpose": "admin"}])


def receipts(df, *columns):
    return [tuple(r[c] for c in columns) for r in sorted(df.collect(), key=lambda r: r.seq)]


def contact(name, phone, email=""):
    return f'{{"full_name":{name},"phone":"{phone}","email":"{email}"}}'


def test_intake_merges_by_phone(spark, db):
    body = lambda name, phone, more="": f'{{"full_name":"{name}","phone":"{phone}"{more}}}'
    posts = [("register", body("New One", "0977777777", ',"course_id":"7"')), ("consult", body("New Two", "0977777777", ',"course_code":"B2"')),
             ("register", body("Old", "0900000004", ',"course_id":999')), ("register", body("Bad", "12")),
             ("register", body("Odd", "0900000005", ',"source":"tv"'))]
    rows = table(spark, "form_posts", [{"seq": i + 1, "ts": START + dt.timedelta(seconds=i), "ip": "ip", "route": f"/api/customers/{r}",
                                        "content_type": "application/json", "body": b} for i, (r, b) in enumerate(posts)])
    out = I.ingest(db, rows, rows.select("seq", F.lit(False).alias("blocked")), resolve_course_ids)
    assert receipts(out["receipts"], "status", "reason", "customer_id", "record_id") == [
        (200, None, 6, 92), (200, None, 6, 11), (500, "bad_reference", 4, None), (400, "format", None, None), (500, "bad_source", None, None)]
    people = {r.id: (r.full_name, r.source) for r in out["customers"].collect()}
    assert people[6] == ("New Two", "website") and people[4] == ("Old", "website") and people[5] == ("P5", None)


def test_resets_take_freed_names(spark):
    accounts = table(spark, "staff_accounts", [{"id": 1, "username": "ann"}, {"id": 2, "username": "Bob"}])
    resets = spark.createDataFrame([(i, START, i, a, n, "accepted", f"h{i}") for i, (a, n) in enumerate([(1, "bob "), (2, "cy"), (1, "BOB")])],
                                   "seq long, ts timestamp, ts_ms long, admin_id long, new_username string, outcome string, password_hash string")
    after, decided = A.apply_resets(accounts, resets)
    assert receipts(decided, "status") == [(409,), (200,), (200,)]
    assert {r.id: (r.username, r.password_hash) for r in after.collect()} == {1: ("BOB", "h2"), 2: ("cy", "h1")}
