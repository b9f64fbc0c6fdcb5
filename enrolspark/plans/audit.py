"""Audit and repair jobs: security trail, abuse summary, customer de-duplication."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import accounts as A
from ..operators import events as E
from ..operators import mutations as M
from ..operators import repair as RP
from ..operators.traffic import origin_refused
from ..session import new_output_dir
from ..sources import sinks
from ..sources.tables import distinct_seq, load_db, read_table
from .security import form_quota, global_quota

# Reference SQL over the same tables, as plain views, for checking the jobs.
REMAP_DUPLICATE_CUSTOMERS_SQL = """
WITH g AS (SELECT phone, min(id) AS new_id FROM customers GROUP BY phone HAVING count(*) > 1),
m AS (SELECT c.id AS old_id, g.new_id FROM customers c JOIN g USING (phone)
      WHERE c.id <> g.new_id)
SELECT old_id, new_id,
  (SELECT count(*) FROM registrations r WHERE r.customer_id = m.old_id) AS registrations_moved,
  (SELECT count(*) FROM consultations q WHERE q.customer_id = m.old_id) AS consultations_moved,
  (SELECT count(*) FROM payments p WHERE p.customer_id = m.old_id) AS payments_moved
FROM m
"""


def _log(spark, root, name):
    return distinct_seq(read_table(spark, root, name))


def security_event_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every security event derived from the logs and staff commands."""
    requests = _log(spark, root, "request_log")
    events = _log(spark, root, "account_events")
    staff = read_table(spark, root, "staff_accounts")
    parts = [E.refused_events(requests),
             E.login_events(A.login_outcomes(_log(spark, root, "login_attempts"), staff)),
             E.logout_events(events, events), E.code_events(A.code_decisions(events, staff))]
    resets = A.reset_outcomes(events)
    _, decided = A.apply_resets(staff, resets)
    parts.append(E.reset_events(decided, resets))
    erased = M.judge_erasures(read_table(spark, root, "customers"), _log(spark, root, "admin_commands"), events)
    parts.append(E.erasure_events(erased))
    return reduce(lambda a, b: a.unionByName(b), parts)


def security_events(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Append events that the event table lacks; returns the whole trail of these logs."""
    rows = security_event_rows(spark, root).checkpoint()
    sinks.append_new(spark, rows, out_dir or new_output_dir(spark, "security-events"), E.EVENT_KEY)
    return rows


def suspicious_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Per-address abuse counts across every request source; addresses with any."""
    requests = _log(spark, root, "request_log")
    staff = read_table(spark, root, "staff_accounts")
    z = F.lit(0).cast("long")
    one = F.lit(1).cast("long")
    cols = ["requests", "throttled_requests", "refused_origins", "forms_throttled",
            "login_failures", "codes_throttled"]

    def tagged(df, col, cond=None):
        d = df if cond is None else df.filter(cond)
        return d.select("ip", *[(one if c == col else z).alias(c) for c in cols])

    rl = global_quota(requests)
    logins = A.login_outcomes(_log(spark, root, "login_attempts"), staff)
    parts = [
        tagged(requests, "requests"),
        tagged(rl, "throttled_requests", F.col("blocked")),
        tagged(requests, "refused_origins", origin_refused(F.col("origin"))),
        tagged(form_quota(_log(spark, root, "form_posts")), "forms_throttled", F.col("blocked")),
        tagged(logins, "login_failures",
               F.col("outcome").isin("throttled", "locked", "not_found", "wrong_pw")),
        tagged(A.code_quota(_log(spark, root, "account_events")), "codes_throttled",
               F.col("blocked")),
    ]
    u = reduce(lambda a, b: a.unionByName(b), parts)
    g = u.groupBy("ip").agg(*[F.sum(c).alias(c) for c in cols])
    return g.filter(reduce(lambda a, b: a | b, [F.col(c) > 0 for c in cols]))


def remap_duplicate_customers(spark: SparkSession, root: str,
                              out_dir: str | None = None) -> DataFrame:
    """Fold repeated phones into the oldest id; publish the repaired snapshot."""
    db = load_db(spark, root, ("customers",) + RP.CHILD_TABLES)
    out, report = RP.remap_duplicate_customers(db)
    report = report.checkpoint()
    sinks.publish_tables(spark, {k: out[k] for k in ("customers",) + RP.CHILD_TABLES},
                         out_dir or new_output_dir(spark, "customers-remapped"))
    return report


def customer_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    return RP.customer_duplicate_groups(read_table(spark, root, "customers"))
