"""Quota, login, code and token jobs over the logs under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import accounts as A
from ..operators import folds
from ..operators.events import reset_events
from ..operators.traffic import base_path, origin_refused
from ..session import new_output_dir
from ..sources import sinks
from ..sources.tables import distinct_seq, read_table

FORM_WINDOW_MS = 60 * folds.MINUTE_MS
FORM_LIMIT = 20
GLOBAL_WINDOW_MS = 15 * folds.MINUTE_MS
GLOBAL_LIMIT = 200


def _log(spark, root, name):
    return distinct_seq(read_table(spark, root, name))


def form_quota(posts: DataFrame) -> DataFrame:
    """Per-address quota of 20 posts per hour, shared by both form routes."""
    p = posts.select("seq", "ip", F.unix_millis("ts").alias("ts_ms"))
    q = folds.quota_fold(p, "ip", FORM_WINDOW_MS, FORM_LIMIT)
    return p.join(q, "seq").select("seq", "ip",
                                   F.timestamp_millis("window_start_ms").alias("window_start"),
                                   "hit", "blocked")


def global_quota(requests: DataFrame) -> DataFrame:
    """Global per-address quota (200 per 15 minutes) over the request log.

    Health checks and requests refused by the origin check are not counted.
    """
    counted = (base_path(F.col("path")) != "/health") & ~origin_refused(F.col("origin"))
    r = requests.select("seq", "ip", F.unix_millis("ts").alias("ts_ms"),
                        counted.alias("counted"))
    q = folds.quota_fold(r.filter("counted"), "ip", GLOBAL_WINDOW_MS, GLOBAL_LIMIT)
    j = r.join(q, "seq", "left")
    return j.select("seq", "ip", "counted",
                    F.timestamp_millis("window_start_ms").alias("window_start"), "hit",
                    F.coalesce(F.col("blocked"), F.lit(False)).alias("blocked"))


def form_rate_limit(spark: SparkSession, root: str) -> DataFrame:
    return form_quota(_log(spark, root, "form_posts"))


def rate_limit_requests(spark: SparkSession, root: str) -> DataFrame:
    return global_quota(_log(spark, root, "request_log"))


def code_rate_limit(spark: SparkSession, root: str) -> DataFrame:
    return A.code_quota(_log(spark, root, "account_events")).select(
        "seq", "ip", "kind", "window_start", "hit", "blocked")


def _logins(spark, root):
    return A.login_outcomes(_log(spark, root, "login_attempts"),
                            read_table(spark, root, "staff_accounts"))


def login_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return _logins(spark, root).select("seq", "ip", "username", "outcome", "status",
                                       "minutes_left", "admin_id")


def failed_login_limit(spark: SparkSession, root: str) -> DataFrame:
    return _logins(spark, root).select("seq", "ip", "window_start", "count_after", "blocked")


def account_lockouts(spark: SparkSession, root: str) -> DataFrame:
    lo = _logins(spark, root).filter("reached_lock")
    return lo.select("seq", "username", "locked",
                     F.when(F.col("locked"), F.col("minutes_left")).alias("minutes_left"),
                     "failures_after", "lock_started")


def code_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every code request and check."""
    return A.code_decisions(_log(spark, root, "account_events"),
                            read_table(spark, root, "staff_accounts"))


def code_issuance(spark: SparkSession, root: str) -> DataFrame:
    return (code_decisions(spark, root).filter(F.col("kind") == "code_request")
            .select("seq", "email_key", "outcome", "status", "seconds_left"))


def code_verification(spark: SparkSession, root: str) -> DataFrame:
    return (code_decisions(spark, root).filter(F.col("kind") == "code_verify")
            .select("seq", "email_key", "outcome", "status"))


def audit_token_use(spark: SparkSession, root: str) -> DataFrame:
    return A.audit_token_use(_log(spark, root, "request_log"),
                             _log(spark, root, "account_events"))


def audit_resets(spark: SparkSession, root: str) -> DataFrame:
    return A.reset_outcomes(_log(spark, root, "account_events")).select(
        "seq", "token_id", "outcome", "status", "admin_id")


def update_staff_accounts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Staff accounts after all password resets; publishes them with an event for each reset."""
    resets = A.reset_outcomes(_log(spark, root, "account_events"))
    after, decided = A.apply_resets(read_table(spark, root, "staff_accounts"), resets)
    sinks.publish_tables(spark, {"staff_accounts": after, "security_events": reset_events(decided, resets)},
                         out_dir or new_output_dir(spark, "staff-accounts"))
    return after
