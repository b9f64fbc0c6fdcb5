"""Quota windows of hot keys: several tasks give the answer of one."""

import random

import pytest
from pyspark.sql import functions as F

from enrolspark.operators import folds
from enrolspark.operators.windows import window_starts

from .compare import spark_rows

WINDOW = 1000


@pytest.fixture(scope="module")
def hits(spark):
    rng = random.Random(5)
    rows = []
    for key, n, span in (("hot", 4000, 60_000), ("dense", 3000, 3000), ("rare", 300, 3_000_000), ("calm", 20, 9000)):
        rows += [(key, rng.randrange(span), rng.random() < 0.3) for _ in range(n)]
    rows.append((None, 5, False))
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "seq long, ip string, ts_ms long, refund boolean").repartition(4)


def test_windows_open_as_in_one_pass(hits):
    want, at = {}, {}
    for r in sorted(hits.filter("ip is not null").collect(), key=lambda r: r.ts_ms):
        if r.ts_ms >= at.get(r.ip, -WINDOW) + WINDOW:
            at[r.ip] = r.ts_ms
        want[r.seq] = at[r.ip]
    got = window_starts(hits.filter("ip is not null"), "ip", WINDOW)
    assert {r.seq: r.window_start_ms for r in got.collect()} == want


@pytest.mark.parametrize("refund", [None, "refund"])
def test_hot_keys_are_counted_alike(hits, refund):
    split = folds.quota_fold(hits, "ip", WINDOW, 20, refund, hot_rows=100)
    whole = folds.quota_fold(hits, "ip", WINDOW, 20, refund)
    assert sorted(spark_rows(split)) == sorted(spark_rows(whole))
    assert split.filter(F.col("blocked")).count() > 0
