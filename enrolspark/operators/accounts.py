"""Staff account activity: logins, one-time codes, bearer tokens and resets.

Login outcomes couple two folds: the per-address quota refunds successful
logins, while success depends on the per-username lock, whose state depends on
which attempts the quota let through. Both are computed as a fixpoint: guess
the successful attempts, run both folds, re-derive the successes, repeat until
nothing changes. Any fixpoint equals the one-at-a-time answer (the first
attempt where two answers differ would see identical earlier state), and each
round settles at least the next attempt in time order, so the loop ends. The
denser the attempts are, the longer are the chains in which one decides the
next. So the guess comes from a replay of slices of time, which follows these
chains at once, and in practice one or two rounds are left. Every round is
checkpointed to the shared folder so lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import text as T
from ..session import ensure_checkpoint
from . import folds
from .claims import resolve_claims
from .traffic import OPEN_ADMIN_ROUTES, base_path
from .validation import account_event_rules, first_failure, login_rules

LOGIN_WINDOW_MS = 15 * folds.MINUTE_MS
LOGIN_LIMIT = 10
CODE_WINDOW_MS = 10 * folds.MINUTE_MS
CODE_LIMIT = 5
TOKEN_TTL_S = 7 * 24 * 3600
RESET_TOKEN_TTL_S = 300

LOGIN_STATUS = {"throttled": 429, "invalid": 400, "locked": 429, "not_found": 401,
                "inactive": 403, "wrong_pw": 401, "success": 200}


def _status(outcome: Column, table: dict[str, int]) -> Column:
    out = F.lit(None).cast("int")
    for k, v in table.items():
        out = F.when(outcome == k, F.lit(v)).otherwise(out)
    return out


def staff_by_username(staff: DataFrame) -> DataFrame:
    """Staff keyed by username ignoring case, accents and trailing spaces.

    The staff table is a fixed, small catalogue, so it is broadcast.
    """
    return F.broadcast(staff.groupBy(T.ci_key(F.col("username")).alias("k"))
                       .agg(F.min(F.struct("id", "is_active")).alias("acct")))


def _prepared_attempts(attempts: DataFrame, staff: DataFrame) -> DataFrame:
    a = attempts.select("seq", "ip", "ts", F.unix_millis("ts").alias("ts_ms"),
                        T.trim_ws(F.col("username")).alias("user"),
                        first_failure(login_rules()).isNull().alias("valid"),
                        F.coalesce(F.col("password_ok"), F.lit(False)).alias("pw_ok"))
    a = a.withColumn("k", T.ci_key(F.col("user")))
    a = a.join(staff_by_username(staff), "k", "left").drop("k")
    result = (F.when(F.col("acct").isNull(), F.lit("not_found"))
              .when(~F.col("acct.is_active"), F.lit("inactive"))
              .when(~F.col("pw_ok"), F.lit("wrong_pw")).otherwise(F.lit("success")))
    return a.select("seq", "ip", "ts", "ts_ms", "user", "valid",
                    F.col("acct.id").alias("admin_id"), result.alias("result"))


def login_outcomes(attempts: DataFrame, staff: DataFrame, ips: DataFrame | None = None,
                   users: DataFrame | None = None) -> DataFrame:
    """Every attempt labelled as the login route answers it, with fold details.

    ``ips`` and ``users`` carry on from earlier attempts (see ``quota_state`` and ``lock_state``).

    ``attempts`` holds each seq once. Columns: seq, ip, ts, username (trimmed),
    outcome, status, minutes_left, admin_id, window_start, count_after,
    blocked, reached_lock, locked, failures_after, lock_started.
    """
    spark = attempts.sparkSession
    ensure_checkpoint(spark)
    a = _prepared_attempts(attempts, staff).checkpoint()
    guess = folds.likely_logins(a, LOGIN_WINDOW_MS, LOGIN_LIMIT).checkpoint()
    while True:  # every round settles at least one more row in order
        q = folds.quota_fold(a.join(guess, "seq"), "ip", LOGIN_WINDOW_MS, LOGIN_LIMIT, "refund", ips)
        reach = a.join(q.select("seq", "blocked"), "seq").filter(~F.col("blocked") & F.col("valid"))
        lk = folds.lock_fold(reach, users)
        out = (a.join(q, "seq").join(lk, "seq", "left")
               .withColumn("outcome",
                           F.when(F.col("blocked"), F.lit("throttled"))
                           .when(~F.col("valid"), F.lit("invalid"))
                           .when(F.coalesce(F.col("locked"), F.lit(False)), F.lit("locked"))
                           .otherwise(F.col("result")))).checkpoint()
        new = out.select("seq", (F.col("outcome") == "success").alias("refund"))
        changed = new.join(guess.withColumnRenamed("refund", "old"), "seq") \
            .filter(F.col("refund") != F.col("old")).limit(1).count()
        guess = new
        if changed == 0:
            break
    return out.select(
        "seq", "ip", "ts", F.col("user").alias("username"), "outcome",
        _status(F.col("outcome"), LOGIN_STATUS).alias("status"),
        F.when(F.col("outcome") == "locked", F.col("minutes_left")).alias("minutes_left"),
        "admin_id", F.timestamp_millis("window_start_ms").alias("window_start"),
        "count_after", "blocked",
        (~F.col("blocked") & F.col("valid")).alias("reached_lock"),
        F.coalesce(F.col("locked"), F.lit(False)).alias("locked"), "failures_after",
        F.coalesce(F.col("lock_started"), F.lit(False)).alias("lock_started"))


def quota_state(judged: DataFrame, window_ms: int, mark: int, before: DataFrame) -> DataFrame:
    """Open quota windows per address (``ip``, ``start``, ``count``) after ``judged``, which has
    ``ip``, ``ts``, ``seq``, ``window_start`` and ``count_after``."""
    rows = judged.select("ip", F.struct("ts", "seq", F.unix_millis("window_start").alias("start"),
                                        F.col("count_after").cast("long").alias("count")).alias("s"))
    old = before.select("ip", F.struct(F.timestamp_millis(F.lit(0)).alias("ts"), F.lit(-1).cast("long").alias("seq"),
                                       "start", "count").alias("s"))
    last = rows.unionByName(old).groupBy("ip").agg(F.max("s").alias("s")).select("ip", "s.start", "s.count")
    return last.filter(F.col("start") > mark - window_ms)


def lock_state(judged: DataFrame, mark: int, before: DataFrame) -> DataFrame:
    """Failures and locks per username (``user``, ``failures``, ``locked_until``) after ``judged``.

    Failures never time out; only a finished lock without any is forgotten.
    """
    until = F.when(F.col("lock_started"), F.unix_millis("ts") + folds.LOCK_MS)
    rows = judged.filter("reached_lock").select(
        F.col("username").alias("user"), F.struct("ts", "seq", F.col("failures_after").cast("long").alias("n")).alias("s"), until.alias("until"))
    old = before.select("user", F.struct(F.timestamp_millis(F.lit(0)).alias("ts"), F.lit(-1).cast("long").alias("seq"),
                                         F.col("failures").alias("n")).alias("s"), F.col("locked_until").alias("until"))
    last = rows.unionByName(old).groupBy("user").agg(F.max("s").alias("s"), F.max("until").alias("locked_until"))
    return last.select("user", F.col("s.n").alias("failures"), "locked_until").filter(
        (F.col("failures") > 0) | (F.col("locked_until") > mark))


def code_quota(events: DataFrame, ips: DataFrame | None = None) -> DataFrame:
    """Per-address quota shared by code requests and checks (5 per 10 minutes)."""
    e = (events.filter(F.col("kind").isin("code_request", "code_verify"))
         .select("seq", "ip", "kind", "ts", F.unix_millis("ts").alias("ts_ms")))
    q = folds.quota_fold(e, "ip", CODE_WINDOW_MS, CODE_LIMIT, start=ips)
    return e.join(q, "seq").select("seq", "ip", "kind", "ts",
                                   F.timestamp_millis("window_start_ms").alias("window_start"),
                                   "hit", "blocked")


def email_key(email: Column) -> Column:
    """Key of an address for codes: normalised, trimmed and lower-cased."""
    return F.lower(T.trim_ws(T.normalize_email(T.trim_ws(email))))


def live_codes(events: DataFrame, decided: DataFrame, mark: int, before: DataFrame) -> DataFrame:
    """Codes that can still be used (``email_key``, ``code``, ``issued``) after ``decided``."""
    rows = decided.filter(F.col("outcome").isin("issued", "verified", "expired", "send_failed")).join(
        events.select("seq", "code"), "seq").select("email_key", F.struct(
            F.unix_millis("ts").alias("issued"), "seq", F.when(F.col("outcome") == "issued", F.col("code")).alias("code")).alias("s"))
    old = before.select("email_key", F.struct("issued", F.lit(-1).cast("long").alias("seq"), "code").alias("s"))
    last = rows.unionByName(old).groupBy("email_key").agg(F.max("s").alias("s")).select("email_key", "s.code", "s.issued")
    return last.filter(F.col("code").isNotNull() & (F.col("issued") > mark - folds.CODE_EVICT_MS))


def code_decisions(events: DataFrame, staff: DataFrame, ips: DataFrame | None = None,
                   codes: DataFrame | None = None) -> DataFrame:
    """Outcome of every code request and check (one fold sees both kinds).

    ``ips`` and ``codes`` carry on from earlier events (see ``quota_state`` and ``live_codes``).

    ``events`` holds each seq once. Columns: seq, kind, ts, ip, email_key,
    outcome, status, seconds_left.
    """
    quota = code_quota(events, ips).select("seq", "blocked")
    e = (events.filter(F.col("kind").isin("code_request", "code_verify"))
         .join(quota, "seq")
         .select("seq", "kind", "ts", "ip", F.unix_millis("ts").alias("ts_ms"), "email",
                 "code", "send_ok", "blocked",
                 account_event_rules().alias("f")))
    e = e.withColumn("email_key", F.when(F.col("f").isNull(), email_key(F.col("email"))))
    accounts = F.broadcast(staff.filter(F.col("is_active"))
                           .select(F.lower(F.col("email")).alias("email_key"))
                           .filter(F.col("email_key").isNotNull()).dropDuplicates()
                           .withColumn("has_account", F.lit(True)))
    e = e.join(accounts, "email_key", "left")
    live = (e.filter(~F.col("blocked") & F.col("f").isNull())
            .withColumn("code", F.when(F.col("kind") == "code_verify", T.trim_ws(F.col("code")))
                        .otherwise(F.col("code")))
            .withColumn("has_account", F.coalesce(F.col("has_account"), F.lit(False))))
    decided = folds.code_fold(live, codes)
    out = e.join(decided.withColumnRenamed("status", "f_status"), "seq", "left")
    outcome = (F.when(F.col("blocked"), F.lit("throttled"))
               .when(F.col("f").isNotNull(), F.lit("invalid")).otherwise(F.col("outcome")))
    status = (F.when(F.col("blocked"), F.lit(429))
              .when(F.col("f").isNotNull(), F.lit(400)).otherwise(F.col("f_status")))
    return out.select("seq", "kind", "ts", "ip", "email_key", outcome.alias("outcome"),
                      status.cast("int").alias("status"),
                      F.when(outcome == "wait", F.col("seconds_left")).alias("seconds_left"))


def issue_intervals(events: DataFrame) -> DataFrame:
    """Each token issue with the instant the next issue of that token replaces it.

    A token is issued only a few times, so the window per token id is small.
    """
    iss = (events.filter(F.col("kind") == "token_issue")
           .select("token_id", "purpose", "admin_id", F.col("seq").alias("issue_seq"),
                   F.unix_millis("ts").alias("issue_ms")))
    w = Window.partitionBy("token_id").orderBy("issue_ms", "issue_seq")
    return iss.withColumn("next_ms", F.lead("issue_ms").over(w)) \
        .withColumn("next_seq", F.lead("issue_seq").over(w))


def latest_issue(rows: DataFrame, intervals: DataFrame) -> DataFrame:
    """Attach to each row (token_id, ts_ms) the latest issue at or before it."""
    iv = intervals.alias("iv")
    r = rows.alias("r")
    cond = ((F.col("r.token_id") == F.col("iv.token_id"))
            & (F.col("iv.issue_ms") <= F.col("r.ts_ms"))
            & (F.col("iv.next_ms").isNull() | (F.col("r.ts_ms") < F.col("iv.next_ms"))))
    return r.join(iv, cond, "left").select("r.*", "iv.issue_ms", "iv.issue_seq", "iv.purpose", "iv.admin_id")


def _expired(ts_ms: Column, issue_ms: Column, ttl_s: int) -> Column:
    return F.floor(ts_ms / 1000) >= F.floor(issue_ms / 1000) + F.lit(ttl_s)


def token_revocations(events: DataFrame, intervals: DataFrame) -> DataFrame:
    """Per token, the instant of its first accepted logout.

    A logout is accepted when its token was validly issued and not expired and
    no earlier logout was accepted; so the first logout that passes the issue
    check revokes the token from then on.
    """
    lo = (events.filter(F.col("kind") == "logout")
          .filter(F.col("token_id").isNotNull() & (F.col("token_id") != ""))
          .select("seq", "token_id", F.unix_millis("ts").alias("ts_ms")))
    lo = latest_issue(lo, intervals)
    ok = F.col("issue_ms").isNotNull() & ~_expired(F.col("ts_ms"), F.col("issue_ms"), TOKEN_TTL_S)
    return lo.filter(ok).groupBy("token_id").agg(F.min("ts_ms").alias("revoked_ms"))


def judge_tokens(rows: DataFrame, events: DataFrame) -> DataFrame:
    """Verdict for rows with (seq, token_id, ts): missing, revoked, invalid,
    expired or accepted, with the issue's purpose and admin id."""
    iv = issue_intervals(events)
    rev = token_revocations(events, iv)
    r = rows.withColumn("ts_ms", F.unix_millis("ts"))
    r = latest_issue(r, iv).join(rev, "token_id", "left")
    verdict = (F.when(F.col("token_id").isNull() | (F.col("token_id") == ""), F.lit("missing"))
               .when(F.col("revoked_ms") < F.col("ts_ms"), F.lit("revoked"))
               .when(F.col("issue_ms").isNull(), F.lit("invalid"))
               .when(_expired(F.col("ts_ms"), F.col("issue_ms"), TOKEN_TTL_S), F.lit("expired"))
               .otherwise(F.lit("accepted")))
    return r.withColumn("verdict", verdict)


def admin_requests(requests: DataFrame) -> DataFrame:
    """Logged requests to admin routes that need a bearer token."""
    p = base_path(F.col("path"))
    return requests.filter(F.col("path").startswith("/api/admin/") & ~p.isin(*OPEN_ADMIN_ROUTES))


def audit_token_use(requests: DataFrame, events: DataFrame) -> DataFrame:
    j = judge_tokens(admin_requests(requests).select("seq", "token_id", "ts"), events)
    return j.select("seq", "token_id", "verdict", "purpose")


def reset_outcomes(events: DataFrame) -> DataFrame:
    """Each password reset judged: invalid, bad_token, wrong_purpose or accepted."""
    rs = (events.filter(F.col("kind") == "password_reset")
          .select("seq", "ts", "ip", "token_id", "new_username", "password_hash",
                  F.unix_millis("ts").alias("ts_ms"), account_event_rules().alias("f")))
    rs = latest_issue(rs, issue_intervals(events))
    outcome = (F.when(F.col("f").isNotNull(), F.lit("invalid"))
               .when(F.col("issue_ms").isNull()
                     | _expired(F.col("ts_ms"), F.col("issue_ms"), RESET_TOKEN_TTL_S),
                     F.lit("bad_token"))
               .when(F.coalesce(F.col("purpose") != "reset_password", F.lit(True)),
                     F.lit("wrong_purpose"))
               .otherwise(F.lit("accepted")))
    status = _status(outcome, {"invalid": 400, "bad_token": 401, "wrong_purpose": 401,
                               "accepted": 200})
    return rs.select("seq", "ts", "ts_ms", "ip", "token_id", "new_username", "password_hash",
                     outcome.alias("outcome"), status.alias("status"),
                     F.when(outcome == "accepted", F.col("admin_id")).alias("admin_id"))


def apply_resets(staff: DataFrame, resets: DataFrame) -> tuple:
    """Apply accepted resets in (ts, seq) order; a name held by another account
    at that moment refuses the reset (409). Returns (staff after, decisions).
    """
    acc = (resets.filter(F.col("outcome") == "accepted")
           .select("seq", "ts", "ts_ms", F.col("admin_id").alias("row"),
                   T.trim_ws(F.col("new_username")).alias("value"), "password_hash",
                   F.lit(True).alias("eligible")))
    holders = staff.select(F.col("id").alias("row"), F.col("username").alias("value"))
    done = (resolve_claims(holders, acc, T.ci_key)
            .withColumnsRenamed({"row": "acct", "value": "name"}).withColumn("pos", F.struct("ts_ms", "seq")))
    last = (done.filter("ok").groupBy("acct")
            .agg(F.max(F.struct("pos", "name", "password_hash", "ts")).alias("l")))
    s = staff.join(last, staff.id == last.acct, "left")
    after = s.select(
        "id", F.coalesce(F.col("l.name"), F.col("username")).alias("username"),
        F.coalesce(F.col("l.password_hash"), F.col("password_hash")).alias("password_hash"),
        "full_name", "phone", "email", "role", "is_active", "last_login", "created_at",
        F.coalesce(F.col("l.ts"), F.col("updated_at")).alias("updated_at"))
    decisions = done.select("seq", "ts", "acct", "name",
                            F.when(F.col("ok"), F.lit(200)).otherwise(F.lit(409)).alias("status"))
    return after, decisions
