"""Validation jobs: split rows into passing ones and rejects with the first failure.

A rule is ``(field, reason, failed)`` where ``failed`` is a boolean column; a
null test counts as failed. ``first_failure`` keeps only the first failing
rule of each row, in the given order, as the route validators report it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import text as T
from ..schema import CUSTOMER_SOURCES
from ..sources.forms import CONSULT_ROUTE, REGISTER_ROUTE

Rule = tuple[str, str, Column]

DEFAULT_TOPIC = "Tư vấn khóa học"


def first_failure(rules: list[Rule]) -> Column:
    """Struct(field, reason) of the first failing rule, or null when all pass."""
    return F.coalesce(*[
        F.when(F.coalesce(failed, F.lit(True)),
               F.struct(F.lit(f).alias("field"), F.lit(r).alias("reason")))
        for f, r, failed in rules],
        F.lit(None).cast("struct<field:string,reason:string>"))


def _required(field: str, c: Column) -> Rule:
    return (field, "missing", c.isNull() | (c == F.lit("")))


def name_rules(field: str = "full_name") -> list[Rule]:
    n = T.trim_ws(F.col(field))
    return [_required(field, n), (field, "length", (F.length(n) < 2) | (F.length(n) > 120))]


def phone_rules(field: str = "phone") -> list[Rule]:
    p = T.trim_ws(F.col(field))
    return [_required(field, p), (field, "format", ~p.rlike(T.PHONE_PATTERN))]


def optional_email_rules(field: str = "email") -> list[Rule]:
    e = F.col(field)
    return [(field, "format", ~T.is_blank(e) & ~F.coalesce(T.is_email(e), F.lit(False)))]


def max_len_rule(field: str, n: int) -> Rule:
    c = F.col(field)
    return (field, "length", c.isNotNull() & (F.length(c) > n))


def registration_form_rules() -> list[Rule]:
    return name_rules() + phone_rules() + optional_email_rules() + [max_len_rule("note", 500)]


def consultation_form_rules() -> list[Rule]:
    return (name_rules() + phone_rules() + optional_email_rules()
            + [max_len_rule("topic", 150), max_len_rule("message", 2000)])


def clean_form(df: DataFrame) -> DataFrame:
    """Cleaned values of a parsed form, as the intake stores them."""
    email = F.col("email")
    email_ok = ~T.is_blank(email) & F.coalesce(T.is_email(email), F.lit(False))
    src = F.coalesce(F.nullif(F.col("source"), F.lit("")), F.lit("website"))
    topic = T.trim_ws(T.html_escape(F.col("topic")))
    return df.select(
        "*",
        T.html_escape(T.trim_ws(F.col("full_name"))).alias("c_full_name"),
        T.trim_ws(F.col("phone")).alias("c_phone"),
        F.when(email_ok, T.normalize_email(email)).alias("c_email"),
        F.lower(src).alias("c_source"),
        F.lower(src).isin(*CUSTOMER_SOURCES).alias("source_ok"),
        F.coalesce(T.html_escape(F.col("note")), F.lit("")).alias("c_note"),
        F.coalesce(F.nullif(topic, F.lit("")), F.lit(DEFAULT_TOPIC)).alias("c_topic"),
        F.coalesce(T.html_escape(F.col("message")), F.lit("")).alias("c_message"))


def validate_forms(parsed: DataFrame, consult: bool) -> DataFrame:
    """Status, field and reason for parsed forms of one route, plus cleaned values.

    Parse failures keep their reason (400 for a repeated key, else 500); rule
    failures are 400; a passing form whose escaped text outgrows its column is
    500 'column_overflow'; everything else 200.
    """
    rules = consultation_form_rules() if consult else registration_form_rules()
    df = clean_form(parsed).withColumn("_f", first_failure(rules))
    if consult:
        over = (F.when(F.length("c_full_name") > 120, F.lit("full_name"))
                .when(F.length(T.html_escape(F.col("topic"))) > 150, F.lit("topic")))
    else:
        over = (F.when(F.length("c_full_name") > 120, F.lit("full_name"))
                .when(F.length("c_note") > 500, F.lit("note")))
    parse_fail = F.col("reason").isNotNull()
    status = (F.when(parse_fail & (F.col("reason") == "repeated_key"), F.lit(400))
              .when(parse_fail, F.lit(500))
              .when(F.col("_f").isNotNull(), F.lit(400))
              .when(over.isNotNull(), F.lit(500))
              .otherwise(F.lit(200)))
    field = (F.when(parse_fail, F.lit(None).cast("string"))
             .when(F.col("_f").isNotNull(), F.col("_f.field")).otherwise(over))
    reason = (F.when(parse_fail, F.col("reason"))
              .when(F.col("_f").isNotNull(), F.col("_f.reason"))
              .when(over.isNotNull(), F.lit("column_overflow")))
    return (df.withColumn("v_status", status).withColumn("v_field", field)
            .withColumn("v_reason", reason).drop("_f"))


def validate_registration_forms(parsed: DataFrame) -> DataFrame:
    out = validate_forms(parsed.filter(F.col("route") == REGISTER_ROUTE), consult=False)
    return out.select("seq", F.col("v_status").alias("status"), F.col("v_field").alias("field"),
                      F.col("v_reason").alias("reason"))


def validate_consultation_forms(parsed: DataFrame) -> DataFrame:
    out = validate_forms(parsed.filter(F.col("route") == CONSULT_ROUTE), consult=True)
    return out.select("seq", F.col("v_status").alias("status"), F.col("v_field").alias("field"),
                      F.col("v_reason").alias("reason"))


def username_rules(field: str) -> list[Rule]:
    u = T.trim_ws(F.col(field))
    return [_required(field, u), (field, "length", (F.length(u) < 3) | (F.length(u) > 50)),
            (field, "format", ~u.rlike(T.USERNAME_PATTERN))]


def _len_between(field: str, lo: int, hi: int) -> list[Rule]:
    c = F.col(field)
    return [(field, "missing", c.isNull()), (field, "length", (c < lo) | (c > hi))]


def _email_required() -> list[Rule]:
    e = T.trim_ws(F.col("email"))
    return [_required("email", e), ("email", "format", ~T.is_email(e))]


def login_rules() -> list[Rule]:
    return username_rules("username") + _len_between("password_len", 4, 100)


def account_event_rules() -> Column:
    """First failure of an account event, by kind; token events always pass."""
    code = T.trim_ws(F.col("code"))
    by_kind = {
        "code_request": _email_required(),
        "code_verify": _email_required() + [_required("code", code),
                                            ("code", "format", ~code.rlike(T.CODE_PATTERN))],
        "password_reset": (username_rules("new_username") + _len_between("password_len", 6, 100)
                           + [_required("token_id", F.col("token_id"))]),
    }
    out = F.lit(None).cast("struct<field:string,reason:string>")
    for kind, rules in by_kind.items():
        out = F.when(F.col("kind") == kind, first_failure(rules)).otherwise(out)
    return out


def validate_account_events(logins: DataFrame, events: DataFrame) -> DataFrame:
    """One row per (source, seq): valid, first failing field and reason."""
    a = logins.select(F.lit("login").alias("source"), "seq",
                      first_failure(login_rules()).alias("f"))
    b = events.select(F.col("kind").alias("source"), "seq", account_event_rules().alias("f"))
    return (a.unionByName(b)
            .select("source", "seq", F.col("f").isNull().alias("valid"),
                    F.col("f.field").alias("field"), F.col("f.reason").alias("reason")))
