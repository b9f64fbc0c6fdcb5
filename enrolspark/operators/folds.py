"""Ordered per-key state machines (quotas, lockouts, one-time codes).

Each rule's decision depends on the decisions before it for the same key, so
it is a fold, not a window aggregate. The fold runs distributed:

1. rows are narrowed to the few columns the rule reads (key, ms time, seq,
   flags) before the shuffle;
2. ``repartition(key)`` puts each key in one partition, and
   ``sortWithinPartitions(key, ts, seq)`` orders it (an external sort, so a
   hot key spills instead of failing);
3. ``mapInPandas`` streams each partition's Arrow batches through the rule,
   carrying O(1) state for the current key only. No group is ever loaded
   whole into memory, on an executor or on the driver.

The step functions are plain Python over one row and are shared by the batch
jobs and by the streaming jobs, which carry the state of each key from batch to
batch, so both give the same answers.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.time import slice_cuts, slice_number
from ..session import ship_package
from .windows import window_starts

MINUTE_MS = 60_000
#: A key with more rows than this is split over several tasks where its rule allows it.
HOT_ROWS = 5_000_000
#: About so many logins are replayed together by one task.
SLICE_ROWS = 100_000


def _true(v) -> bool:
    """Truth of a nullable flag coming out of Arrow (None and NaN are false)."""
    return v is not None and v == v and bool(v)


def keyed_fold(df: DataFrame, key: str, make_state: Callable[[], object],
               step: Callable[[object, dict], dict], out_schema: StructType | str,
               order: tuple[str, ...] = ("ts_ms", "seq"), start: DataFrame | None = None) -> DataFrame:
    """Apply ``step(state, row) -> output dict`` to every row, per key, in order.

    ``start`` has the state of keys that have one already: the key and the state's attributes.
    """
    carried = list(start.columns[1:]) if start is not None else []
    if start is not None:
        first = start.toDF(key, *(f"_{c}" for c in carried)).withColumns({c: F.lit(-1).cast("long") for c in order})
        df = df.unionByName(first.withColumn("_start", F.lit(True)), allowMissingColumns=True)
    cols = [c for c in df.columns]
    out_fields = (out_schema.fieldNames() if isinstance(out_schema, StructType)
                  else [f.strip().split(" ")[0] for f in out_schema.split(",")])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cur, state = object(), None
        for pdf in batches:
            out = []
            for values in zip(*(pdf[c].tolist() for c in cols)):
                r = dict(zip(cols, values))
                k = r[key]
                if k != cur:
                    cur, state = k, make_state()
                if carried and _true(r["_start"]):
                    for c in carried:
                        v = r[f"_{c}"]
                        setattr(state, c, None if v is None or v != v else v if isinstance(v, str) else int(v))
                    continue
                out.append(step(state, r))
            yield pd.DataFrame(out, columns=out_fields)

    ship_package(df.sparkSession)
    return (df.repartition(key).sortWithinPartitions(key, *order)
            .mapInPandas(run, out_schema))


class QuotaState:
    """A fixed window that opens at a key's first hit and again at its first
    hit at or after the window's end; every hit counts, blocked ones too."""

    __slots__ = ("start", "count")

    def __init__(self):
        self.start = None
        self.count = 0


def quota_step(window_ms: int, limit: int, refund_col: str | None = None):
    """Step of a per-key quota; optional refund of the hit when ``refund_col`` is true."""

    def step(s: QuotaState, r: dict) -> dict:
        t = int(r["ts_ms"])
        if s.start is None or t >= s.start + window_ms:
            s.start, s.count = t, 0
        s.count += 1
        hit = s.count
        blocked = s.count > limit
        if refund_col is not None and _true(r.get(refund_col)) and not blocked:
            s.count -= 1
        return {"seq": r["seq"], "window_start_ms": s.start, "hit": hit,
                "count_after": s.count, "blocked": blocked}

    return step


QUOTA_SCHEMA = "seq long, window_start_ms long, hit int, count_after int, blocked boolean"


def quota_fold(df: DataFrame, key: str, window_ms: int, limit: int,
               refund_col: str | None = None, start: DataFrame | None = None,
               hot_rows: int = HOT_ROWS) -> DataFrame:
    """Per-key fixed-window quota over rows with ``key``, ``ts_ms``, ``seq``.

    Keys with more than ``hot_rows`` rows are cut into their windows, which different tasks count.
    """
    cols = [key, "ts_ms", "seq"] + ([refund_col] if refund_col else [])
    df, step = df.select(*cols), quota_step(window_ms, limit, refund_col)
    hot = df.filter(F.col(key).isNotNull()).groupBy(key).count().filter(F.col("count") > hot_rows).select(key)
    if start is not None or hot.isEmpty():
        return keyed_fold(df, key, QuotaState, step, QUOTA_SCHEMA, start=start)
    calm = keyed_fold(df.join(hot, key, "left_anti"), key, QuotaState, step, QUOTA_SCHEMA)
    busy = window_starts(df.join(hot, key, "left_semi"), key, window_ms)
    busy = busy.withColumn(key, F.concat_ws(" ", "window_start_ms", F.col(key).cast("string"))).drop("window_start_ms")
    return calm.unionByName(keyed_fold(busy, key, QuotaState, step, QUOTA_SCHEMA))


class LockState:
    """Failed logins of one username and the end of its current lock."""

    __slots__ = ("failures", "locked_until")

    def __init__(self):
        self.failures = 0
        self.locked_until = None


LOCK_FAILURES = 5
LOCK_MS = 15 * MINUTE_MS


def lock_step(s: LockState, r: dict) -> dict:
    """One attempt that reached the lock check; ``result`` is its lookup outcome."""
    t = int(r["ts_ms"])
    if s.locked_until is not None and t < s.locked_until:
        left = math.ceil((s.locked_until - t) / MINUTE_MS)
        return {"seq": r["seq"], "locked": True, "minutes_left": left,
                "failures_after": s.failures, "lock_started": False}
    started = False
    res = r["result"]
    if res in ("not_found", "wrong_pw"):
        s.failures += 1
        if s.failures >= LOCK_FAILURES:
            s.locked_until, s.failures, started = t + LOCK_MS, 0, True
    elif res == "success":
        s.failures, s.locked_until = 0, None
    return {"seq": r["seq"], "locked": False, "minutes_left": None,
            "failures_after": s.failures, "lock_started": started}


LOCK_SCHEMA = "seq long, locked boolean, minutes_left int, failures_after int, lock_started boolean"


def lock_fold(df: DataFrame, start: DataFrame | None = None) -> DataFrame:
    """Lockouts over attempts with ``user``, ``ts_ms``, ``seq`` and ``result``."""
    return keyed_fold(df.select("user", "ts_ms", "seq", "result"), "user", LockState, lock_step,
                      LOCK_SCHEMA, start=start)


class LoginState:
    """Quotas of addresses and locks of usernames, side by side."""

    __slots__ = ("ips", "users")

    def __init__(self):
        self.ips = defaultdict(QuotaState)
        self.users = defaultdict(LockState)


def login_step(window_ms: int, limit: int):
    """Step over the attempts of all addresses and usernames: whether each succeeds, which gives its hit back."""
    quota = quota_step(window_ms, limit)

    def step(s: LoginState, r: dict) -> dict:
        ip = s.ips[r["ip"]]
        refund = (not quota(ip, r)["blocked"] and _true(r["valid"])
                  and not lock_step(s.users[r["user"]], r)["locked"] and r["result"] == "success")
        ip.count -= refund
        return {"seq": r["seq"], "refund": refund, "own": r["own"]}

    return step


def likely_logins(df: DataFrame, window_ms: int, limit: int, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Which attempts succeed (``seq``, ``refund``), but for some that depend on much earlier ones.

    Rows with ``ip``, ``user``, ``ts_ms``, ``seq``, ``valid`` and ``result`` are cut into slices of time.
    Each is replayed in order by one task, which starts with the slice before to know its quotas and locks.
    """
    df = df.select("ip", "user", "ts_ms", "seq", "valid", "result")
    part = slice_number(slice_cuts(df, slice_rows))
    df = df.withColumn("own", F.explode(F.array(F.lit(True), F.lit(False)))).withColumn(
        "slice", part + F.when(F.col("own"), 0).otherwise(1))
    return keyed_fold(df, "slice", LoginState, login_step(window_ms, limit),
                      "seq long, refund boolean, own boolean").filter("own").drop("own")


class CodeState:
    """The live one-time code of an email key, if any."""

    __slots__ = ("code", "issued")

    def __init__(self):
        self.code = None
        self.issued = None


CODE_TTL_MS = 10 * MINUTE_MS
CODE_EVICT_MS = 15 * MINUTE_MS
RESEND_MS = 60_000


def code_step(s: CodeState, r: dict) -> dict:
    """One code request or check that passed the quota and validation."""
    t = int(r["ts_ms"])
    if s.issued is not None and t >= s.issued + CODE_EVICT_MS:
        s.code = s.issued = None
    out = {"seq": r["seq"], "outcome": None, "status": None, "seconds_left": None}
    if r["kind"] == "code_request":
        if s.issued is not None and t - s.issued < RESEND_MS:
            out.update(outcome="wait", status=429,
                       seconds_left=math.ceil((RESEND_MS - (t - s.issued)) / 1000))
        elif not _true(r["has_account"]):
            out.update(outcome="no_account", status=200)
        elif not _true(r["send_ok"]):
            out.update(outcome="send_failed", status=500)
            s.code = s.issued = None
        else:
            out.update(outcome="issued", status=200)
            s.code, s.issued = r["code"], t
    else:
        if s.issued is None:
            out.update(outcome="no_code", status=400)
        elif t > s.issued + CODE_TTL_MS:
            out.update(outcome="expired", status=400)
            s.code = s.issued = None
        elif r["code"] != s.code:
            out.update(outcome="mismatch", status=400)
        else:
            out.update(outcome="verified", status=200)
            s.code = s.issued = None
    return out


CODE_SCHEMA = "seq long, outcome string, status int, seconds_left int"


def code_fold(df: DataFrame, start: DataFrame | None = None) -> DataFrame:
    """One-time codes over rows with ``email_key``, ``ts_ms``, ``seq``, ``kind``,
    ``code``, ``send_ok`` and ``has_account``."""
    cols = ["email_key", "ts_ms", "seq", "kind", "code", "send_ok", "has_account"]
    return keyed_fold(df.select(*cols), "email_key", CodeState, code_step, CODE_SCHEMA, start=start)
