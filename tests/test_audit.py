import os

import pyarrow.parquet as pq

from enrolspark.plans import audit as AU

from . import brute
from .compare import assert_same
from .conftest import duck, sf_dir


def test_remap_matches_sql(spark):
    d = sf_dir("0.1")
    assert_same(AU.remap_duplicate_customers(spark, d), duck(d), AU.REMAP_DUPLICATE_CUSTOMERS_SQL)


def _components(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for r in rows:
        p = brute.trim(r["phone"])
        if p is not None and p.startswith("+84"):
            p = "0" + p[3:]
        keys = [("p", p)] if p is not None else []
        if r["email"] is not None and brute.trim(r["email"]).lower() != "":
            keys.append(("e", brute.trim(r["email"]).lower()))
        for k in keys:
            if k in by_key:
                parent[find(r["id"])] = find(by_key[k])
            else:
                by_key[k] = r["id"]
    groups = {}
    for r in rows:
        groups.setdefault(find(r["id"]), []).append(r["id"])
    return {i: (min(g), len(g)) for g in groups.values() if len(g) > 1 for i in g}


def test_duplicate_groups_match_union_find(spark):
    d = sf_dir("0.1")
    want = _components(pq.read_table(os.path.join(d, "customers.parquet")).to_pylist())
    got = {r.customer_id: (r.group_id, r.group_size)
           for r in AU.customer_duplicate_groups(spark, d).collect()}
    assert got == want and got


def test_security_events_unique_keys(spark, root):
    rows = AU.security_event_rows(spark, root).collect()
    keys = [(r.source_table, r.seq, r.event) for r in rows]
    assert len(keys) == len(set(keys))
    assert {"CORS_BLOCKED", "LOGIN_FAIL", "LOGIN_SUCCESS"} <= {r.event for r in rows}


def test_suspicious_addresses_hot_ip(spark, root):
    rows = {r.ip: r for r in AU.suspicious_addresses(spark, root).collect()}
    assert "203.0.113.77" in rows and rows["203.0.113.77"].requests > 0
