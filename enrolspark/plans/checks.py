"""Form, account-event and request-log checks over the tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text as T
from ..functions.ids import whole_number
from ..operators import commands as C
from ..operators import traffic as TR
from ..operators import validation as V
from ..session import new_output_dir
from ..sources import forms as FM
from ..sources import sinks
from ..sources.tables import distinct_seq, read_table
from .listings import REGISTRATION_REPORT_SQL, registration_report

# Reference SQL over the same tables, as plain views, for checking the jobs.
FILTER_OVERSIZED_BODIES_SQL = """
SELECT DISTINCT seq, ip, route, octet_length(encode(body)) AS body_bytes
FROM form_posts WHERE octet_length(encode(body)) > 100 * 1024
"""

NORMALIZE_EMAILS_SQL = r"""
WITH e AS (
  SELECT id AS customer_id, email,
         regexp_full_match(email, '[^@\s\x{A0}\x{3000}\x{FEFF}]+@[^@\s\x{A0}\x{3000}\x{FEFF}]*\.[^@\s\x{A0}\x{3000}\x{FEFF}]*') AS valid,
         lower(email) AS low
  FROM customers WHERE email IS NOT NULL),
p AS (SELECT *, split_part(low, '@', 1) AS loc, split_part(low, '@', 2) AS dom FROM e)
SELECT customer_id, email, valid,
  CASE WHEN NOT valid THEN NULL
       WHEN dom IN ('gmail.com', 'googlemail.com')
         THEN replace(split_part(loc, '+', 1), '.', '') || '@gmail.com'
       WHEN dom IN ('outlook.com', 'hotmail.com', 'live.com', 'icloud.com', 'me.com')
         THEN split_part(loc, '+', 1) || '@' || dom
       WHEN dom = 'yahoo.com' THEN split_part(loc, '-', 1) || '@' || dom
       ELSE low END AS normalized
FROM p
"""

AUDIT_ORIGINS_SQL = """
SELECT DISTINCT seq, ip, origin,
       COALESCE(origin NOT IN ('https://hocvien-banglai.example',
                               'https://www.hocvien-banglai.example'), true) AS refused
FROM request_log
"""

DAILY_UNIQUE_VISITORS_SQL = """
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, CAST(count(DISTINCT ip) AS DOUBLE) AS visitors
FROM request_log GROUP BY 1
"""

HEAVY_HITTER_ADDRESSES_SQL = """
WITH d AS (SELECT DISTINCT seq, ip FROM request_log),
c AS (SELECT ip, count(*) AS n FROM d GROUP BY ip)
SELECT ip, CAST(n AS DOUBLE) AS est_requests FROM c
WHERE n >= 0.01 * (SELECT count(*) FROM d)
"""

CUSTOMER_REGISTRATION_HISTORY_SQL = """
WITH ids AS (
  SELECT DISTINCT TRY_CAST(ltrim(m, '0') AS BIGINT) AS customer_id FROM (
    SELECT regexp_extract(path, '^/api/customers/([^/?]*)/registrations(\\?.*)?$', 1) AS m
    FROM request_log
    WHERE regexp_full_match(path, '/api/customers/[^/?]*/registrations(\\?.*)?')) t
  WHERE regexp_full_match(m, '[0-9]+') AND length(ltrim(m, '0')) BETWEEN 1 AND 10
    AND TRY_CAST(ltrim(m, '0') AS BIGINT) BETWEEN 1 AND 2147483647)
SELECT r.id, r.customer_id, r.course_id, r.course_class_id, r.registration_type, r.note,
       r.admin_status, r.admin_note, r.created_at, r.updated_at
FROM registrations r WHERE r.customer_id IN (SELECT customer_id FROM ids)
ORDER BY r.customer_id, r.created_at DESC, r.id DESC
"""

EXPORT_REGISTRATION_REPORT_JSON_SQL = REGISTRATION_REPORT_SQL.replace("LIMIT 1000", "")


def _posts(spark, root):
    return distinct_seq(read_table(spark, root, "form_posts"))


def parse_json_forms(spark: SparkSession, root: str) -> DataFrame:
    return FM.parse_json_forms(_posts(spark, root))


def parse_urlencoded_forms(spark: SparkSession, root: str) -> DataFrame:
    return FM.parse_urlencoded_forms(_posts(spark, root))


def filter_oversized_bodies(spark: SparkSession, root: str, max_kb: int = 100) -> DataFrame:
    return FM.filter_oversized(_posts(spark, root), max_kb)


def validate_registration_forms(spark: SparkSession, root: str) -> DataFrame:
    return V.validate_registration_forms(FM.parse_forms(_posts(spark, root)))


def validate_consultation_forms(spark: SparkSession, root: str) -> DataFrame:
    return V.validate_consultation_forms(FM.parse_forms(_posts(spark, root)))


def resolve_course_ids(parsed: DataFrame, courses: DataFrame) -> DataFrame:
    """Course of each parsed consult form: by id, else by code, else null.

    A present, non-empty, non-zero ``course_id`` decides alone (null when it is
    not a whole number); otherwise ``course_code`` is matched ignoring case,
    accents and trailing spaces against the small, fixed course catalogue.
    """
    cid = F.col("course_id")
    num = whole_number(cid)
    by_id = cid.isNotNull() & (cid != "") & ~F.coalesce(num == 0, F.lit(False))
    codes = (courses.select(T.ci_key(F.col("course_code")).alias("k"), "id")
             .groupBy("k").agg(F.min("id").alias("code_id")))
    df = parsed.withColumn("k", T.ci_key(F.col("course_code")))
    j = df.join(F.broadcast(codes), "k", "left")
    return j.drop("k").withColumn(
        "resolved_course_id", F.when(by_id, num).otherwise(F.col("code_id"))).drop("code_id")


def resolve_courses(spark: SparkSession, root: str) -> DataFrame:
    parsed = FM.parse_forms(_posts(spark, root))
    consult = parsed.filter((F.col("route") == FM.CONSULT_ROUTE) & F.col("kind").isNotNull()
                            & F.col("ok"))
    out = resolve_course_ids(consult, read_table(spark, root, "courses"))
    return out.select("seq", F.col("resolved_course_id").alias("course_id"))


def normalize_emails(spark: SparkSession, root: str) -> DataFrame:
    c = read_table(spark, root, "customers").filter(F.col("email").isNotNull())
    valid = F.coalesce(T.is_email(F.col("email")), F.lit(False))
    return c.select(F.col("id").alias("customer_id"), "email", valid.alias("valid"),
                    F.when(valid, T.normalize_email(F.col("email"))).alias("normalized"))


def validate_account_events(spark: SparkSession, root: str) -> DataFrame:
    return V.validate_account_events(distinct_seq(read_table(spark, root, "login_attempts")),
                                     distinct_seq(read_table(spark, root, "account_events")))


def audit_origins(spark: SparkSession, root: str) -> DataFrame:
    return TR.audit_origins(distinct_seq(read_table(spark, root, "request_log")))


def customer_lookup(spark: SparkSession, root: str) -> DataFrame:
    return TR.customer_lookup(distinct_seq(read_table(spark, root, "request_log")),
                              read_table(spark, root, "customers"))


def customer_registration_history(spark: SparkSession, root: str) -> DataFrame:
    return TR.customer_registration_history(read_table(spark, root, "request_log"),
                                            read_table(spark, root, "registrations"))


def daily_unique_visitors(spark: SparkSession, root: str) -> DataFrame:
    return TR.daily_unique_visitors(read_table(spark, root, "request_log"))


def heavy_hitter_addresses(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    return TR.heavy_hitter_addresses(distinct_seq(read_table(spark, root, "request_log")), share)


def latest_command_per_target(spark: SparkSession, root: str) -> DataFrame:
    return C.latest_command_per_target(distinct_seq(read_table(spark, root, "admin_commands")))


def export_registration_report_json(spark: SparkSession, root: str,
                                    out_dir: str | None = None) -> DataFrame:
    """Write the whole report as JSON lines (nulls kept) and read it back."""
    rep = registration_report(spark, root, limit=None)
    path = out_dir or new_output_dir(spark, "registration-report-json")
    sinks.export_json(rep, path)
    return sinks.read_json_export(spark, path, rep.schema)
