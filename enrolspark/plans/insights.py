"""Cohort, visit, session, seat and funnel jobs over the tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import insights as O
from ..operators.accounts import login_outcomes
from ..sources.tables import distinct_seq, read_table
from .intake import run_intake

# Reference SQL over the same tables, as plain views, for checking the jobs.
COURSE_COHORTS_SQL = """
WITH paid AS (SELECT registration_id AS id, sum(amount) AS paid FROM payments
              WHERE payment_status = 'completed' GROUP BY registration_id)
SELECT CAST(date_trunc('month', r.created_at) AS DATE) AS month, coalesce(r.course_id, k.course_id) AS course_id,
  any_value(c.course_code) AS course_code, count(*) AS registrations,
  count(*) FILTER (r.admin_status IN ('new', 'contacted', 'in_progress')) AS pending,
  count(*) FILTER (r.admin_status IN ('enrolled', 'completed')) AS won,
  count(*) FILTER (r.admin_status = 'rejected') AS lost,
  CAST(coalesce(sum(p.paid), 0) AS DECIMAL(20, 2)) AS paid_total
FROM registrations r LEFT JOIN course_classes k ON k.id = r.course_class_id
LEFT JOIN courses c ON c.id = coalesce(r.course_id, k.course_id) LEFT JOIN paid p ON p.id = r.id
GROUP BY 1, 2
"""
SITE_VISITS_SQL = """
WITH q AS (SELECT DISTINCT ON (seq) *, split_part(path, '?', 1) AS p FROM request_log),
g AS (SELECT *, coalesce(ts - lag(ts) OVER w >= INTERVAL 30 MINUTE, false) AS pause FROM q WINDOW w AS (PARTITION BY ip ORDER BY ts, seq)),
v AS (SELECT *, count(*) FILTER (pause) OVER (PARTITION BY ip ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS visit FROM g)
SELECT ip, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS requests,
  coalesce(bool_or(method = 'GET' AND p = '/api/courses'), false) AS courses_viewed,
  coalesce(bool_or(method = 'GET' AND p = '/api/course-classes'), false) AS classes_viewed,
  coalesce(bool_or(method = 'POST' AND p IN ('/api/customers/register', '/api/customers/consult')
                   AND status BETWEEN 200 AND 299), false) AS form_sent
FROM v GROUP BY ip, visit
"""
FILL_OPEN_CLASSES_SQL = """
WITH f AS (SELECT r.*, row_number() OVER (PARTITION BY course_id, customer_id ORDER BY created_at, id) AS k FROM registrations r
           WHERE registration_type = 'register' AND admin_status IN ('new', 'contacted', 'in_progress')
             AND course_id IS NOT NULL AND course_class_id IS NULL AND customer_id IN (SELECT id FROM customers)),
q AS (SELECT id, customer_id, course_id, row_number() OVER (PARTITION BY course_id ORDER BY created_at, id) AS position FROM f WHERE k = 1),
s AS (SELECT id, course_id, capacity - enrolled AS free, sum(capacity - enrolled) OVER (
        PARTITION BY course_id ORDER BY start_date NULLS LAST, id ROWS UNBOUNDED PRECEDING) AS last
      FROM course_classes WHERE status = 'open' AND capacity > enrolled)
SELECT q.id AS registration_id, q.customer_id, q.course_id, q.position, s.id AS course_class_id
FROM q LEFT JOIN s ON s.course_id = q.course_id AND q.position > s.last - s.free AND q.position <= s.last
"""
FEE_BALANCES_SQL = """
WITH b AS (SELECT r.customer_id AS id, count(*) AS billed, count(*) FILTER (c.price IS NULL) AS unpriced, sum(c.price) AS due
           FROM registrations r LEFT JOIN course_classes k ON k.id = r.course_class_id LEFT JOIN courses c ON c.id = coalesce(r.course_id, k.course_id)
           WHERE registration_type = 'register' AND admin_status IN ('enrolled', 'completed') GROUP BY 1),
p AS (SELECT coalesce(r.customer_id, p.customer_id) AS id, sum(amount) AS paid FROM payments p LEFT JOIN registrations r ON r.id = p.registration_id
      WHERE payment_status = 'completed' GROUP BY 1)
SELECT c.id AS customer_id, full_name, phone, coalesce(billed, 0) AS billed, coalesce(unpriced, 0) AS unpriced,
  CAST(coalesce(due, 0) AS DECIMAL(20, 2)) AS due, CAST(coalesce(paid, 0) AS DECIMAL(20, 2)) AS paid,
  CAST(coalesce(due, 0) - coalesce(paid, 0) AS DECIMAL(20, 2)) AS balance
FROM customers c LEFT JOIN b USING (id) LEFT JOIN p USING (id) WHERE b.id IS NOT NULL OR p.id IS NOT NULL
"""


def _log(spark, root, name):
    return distinct_seq(read_table(spark, root, name))


def course_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return O.course_cohorts(*(read_table(spark, root, n) for n in ("registrations", "course_classes", "courses", "payments")))


def site_visits(spark: SparkSession, root: str) -> DataFrame:
    return O.site_visits(_log(spark, root, "request_log"))


def staff_sessions(spark: SparkSession, root: str) -> DataFrame:
    return O.staff_sessions(_log(spark, root, "account_events"), _log(spark, root, "request_log"), read_table(spark, root, "staff_accounts"))


def fill_open_classes(spark: SparkSession, root: str) -> DataFrame:
    return O.fill_open_classes(*(read_table(spark, root, n) for n in ("registrations", "customers", "course_classes")))


def daily_intake_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Daily funnel of the public forms; both routes share one customer merge."""
    out = run_intake(spark, root)
    known = read_table(spark, root, "customers").select("id")
    return O.daily_intake_funnel(out["receipts"], out["customers"].join(known, "id", "left_anti"))


def fee_balances(spark: SparkSession, root: str) -> DataFrame:
    return O.fee_balances(*(read_table(spark, root, n) for n in ("customers", "registrations", "course_classes", "courses", "payments")))


def guessed_logins(spark: SparkSession, root: str) -> DataFrame:
    return O.guessed_logins(login_outcomes(_log(spark, root, "login_attempts"), read_table(spark, root, "staff_accounts")))
