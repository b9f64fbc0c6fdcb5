"""Loads under constraints, and copies that name nobody."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from enrolspark import schema as S
from enrolspark.operators import integrity as K
from enrolspark.operators.clean_load import LOAD_ORDER, load_clean
from enrolspark.operators.pseudonyms import CUSTOMER_IDS, pseudonymise
from enrolspark.plans import snapshots as P
from enrolspark.sources.tables import load_db

from .ci import ci_equal


def load_one_by_one(db):
    """Reasons by (table, id), from loading one row after another."""
    bad = {(r.table_name, r.row_id) for r in K.check_domains(db).collect()}
    ids, reasons = {t: set() for t in LOAD_ORDER}, {}
    for t in LOAD_ORDER:
        unique = [c for n, c in K.UNIQUE_TEXT_KEYS if n == t]
        held = {c: {} for c in unique}
        for r in sorted(db[t].collect(), key=lambda r: r.id):
            if (t, r.id) in bad:
                reasons[t, r.id] = "domain"
            elif any(r[c] is not None and any(ci_equal(v, r[c]) for v in held[c].get(len(r[c].rstrip(" ")), [])) for c in unique):
                reasons[t, r.id] = "duplicate"
            elif any(r[c] is not None and r[c] not in ids[p] for n, c, p in K.FOREIGN_KEYS if n == t):
                reasons[t, r.id] = "reference"
            else:
                ids[t].add(r.id)
                for c in unique:
                    if r[c] is not None:
                        held[c].setdefault(len(r[c].rstrip(" ")), []).append(r[c])
    return reasons


def damaged(db):
    """The tables with made-up faults: shared keys in chains, unknown values and missing parents."""
    k = F.col("id") % 20
    db = dict(db)
    db["courses"] = db["courses"].withColumn("slug", F.concat(F.lit("s"), F.floor((F.col("id") + 1) / 2))).withColumn(
        "course_code", F.concat(F.lit("C"), F.floor(F.col("id") / 2)))
    db["customers"] = db["customers"].filter("id % 50 <> 7").withColumn(
        "phone", F.when(k == 3, "0900000003").when(k == 4, "0900000003 ").otherwise(F.col("phone"))).withColumn(
        "status", F.when(F.col("id") % 40 == 3, "unknown").otherwise(F.col("status")))
    return db


@pytest.mark.parametrize(("where", "change"), [("odd", dict), ("odd", damaged)])
def test_clean_load_equals_row_by_row(spark, request, where, change):
    db = change(load_db(spark, request.getfixturevalue(where), S.SNAPSHOT_TABLES))
    loaded, refused = load_clean(db)
    got = {(t, r.id): r.reason for t, rows in refused.items() for r in rows.select("id", "reason").collect()}
    assert got == load_one_by_one(db)
    for t in LOAD_ORDER:
        assert loaded[t].count() + refused[t].count() == db[t].count()
    for check in (K.check_domains, K.check_unique, K.check_references):
        assert check(loaded).isEmpty()


def test_clean_load_job(spark, odd):
    assert P.load_clean_snapshot(spark, odd).columns == ["table_name", "row_id", "reason"]


@pytest.mark.parametrize("where", ["root", "odd"])
def test_pseudonyms_keep_relations(spark, request, where):
    db = load_db(spark, request.getfixturevalue(where), CUSTOMER_IDS)
    copy, again, other = (pseudonymise(db, key) for key in ("a", "a", "b"))
    was, now = ({t: sorted(rows[t].collect(), key=lambda r: (r.created_at, r.updated_at, r.id if t != "customers" else 0)) for t in rows} for rows in (db, copy))
    people = copy["customers"]
    assert sorted(map(str, people.collect())) == sorted(map(str, again["customers"].collect()))
    assert people.select("id").intersect(other["customers"].select("id")).count() < people.count()
    # Rows of the other tables keep their own ids, which gives the stand-in of each customer id.
    ids = {}
    for t in ("registrations", "consultations", "payments"):
        copies = {r.id: r for r in now[t]}
        assert len(copies) == len(was[t])
        for r in was[t]:
            assert ids.setdefault(r.customer_id, copies[r.id].customer_id) == copies[r.id].customer_id
    originals = {c: {r[c] for r in was["customers"]} - {None} for c in ("id", "full_name", "phone", "email")}
    assert len(set(ids.values())) == len(ids) and not set(ids.values()) & (originals["id"] | set(ids))
    copies = {r.id: r for r in now["customers"]}
    stand_ins = {c: {} for c in originals}
    for r in was["customers"]:
        if r.id in ids:
            mine = copies[ids[r.id]]
            assert (mine.created_at, mine.status, mine.address, mine.notes) == (r.created_at, r.status, None, None)
            assert mine.date_of_birth == (r.date_of_birth and r.date_of_birth.replace(month=1, day=1))
            for c in stand_ins:
                assert stand_ins[c].setdefault(r[c], mine[c]) == mine[c] and (mine[c] is None) == (r[c] is None)
    for c, values in originals.items():
        new = Counter(r[c] for r in now["customers"] if r[c] is not None)
        assert sorted(new.values()) == sorted(Counter(r[c] for r in was["customers"] if r[c] is not None).values())
        assert not set(new) & values
    assert all(re.fullmatch(r"(0|\+84)[0-9]{8,10}", r.phone) for r in now["customers"])
    assert all(re.fullmatch(r"[^@\s]+@[^@\s]+\.[^@\s]+", r.email) for r in now["customers"] if r.email)
