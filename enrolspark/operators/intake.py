"""Public form intake: quota, parsing, validation, customer merge and new rows.

Both form routes share one customer merge and one address quota, so the
intake always evaluates the posts of both routes together and each route's
job reports its own posts.

Customer merge (by trimmed phone, exact text): a phone already in the snapshot
keeps its smallest id; the group's last form (by ts, seq) gives name, email and
source. A new phone gets a new row. New ids are the table's largest id plus
the seq of the post that created the row, which is unique, deterministic,
larger than every snapshot id, and needs no global numbering pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ids import whole_number
from ..sources.forms import CONSULT_ROUTE, REGISTER_ROUTE, parse_forms
from .validation import validate_forms


def max_id(df: DataFrame) -> int:
    """The largest id of a table, 0 if it is empty."""
    v = df.agg(F.max("id")).first()[0]
    return int(v or 0)


def evaluate_posts(posts: DataFrame, quota: DataFrame) -> DataFrame:
    """Every post with quota, parse and validation outcome and cleaned values.

    ``quota`` holds (seq, blocked) from the shared form quota.
    """
    parsed = parse_forms(posts).join(quota.select("seq", "blocked"), "seq")
    reg = validate_forms(parsed.filter(F.col("route") == REGISTER_ROUTE), consult=False)
    con = validate_forms(parsed.filter(F.col("route") == CONSULT_ROUTE), consult=True)
    df = reg.unionByName(con)
    status = F.when(F.col("blocked"), F.lit(429)).otherwise(F.col("v_status"))
    field = F.when(~F.col("blocked"), F.col("v_field"))
    reason = F.when(F.col("blocked"), F.lit("rate_limited")).otherwise(F.col("v_reason"))
    merged_ok = (~F.col("blocked")) & (F.col("v_status") == 200) & F.col("source_ok")
    return (df.withColumn("status", status).withColumn("field", field)
            .withColumn("reason", reason).withColumn("merge", merged_ok))


def merge_customers(customers: DataFrame, forms: DataFrame,
                    base: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Upsert customers from accepted forms; returns (customers after, phone ids).

    ``forms``: accepted forms with seq, ts, c_phone, c_full_name, c_email,
    c_source. The phone map has (c_phone, customer_id) for every form phone.
    """
    g = (forms.groupBy("c_phone")
         .agg(F.max(F.struct("ts", "seq", "c_full_name", "c_email", "c_source")).alias("last"),
              F.min(F.struct("ts", "seq")).alias("first")))
    snap = (customers.select(F.col("phone").alias("c_phone"), "id")
            .join(g.select("c_phone"), "c_phone", "left_semi")
            .groupBy("c_phone").agg(F.min("id").alias("match_id")))
    base = max_id(customers) if base is None else base
    g = g.join(snap, "c_phone", "left").withColumn(
        "customer_id", F.coalesce(F.col("match_id"), F.lit(base) + F.col("first.seq")))
    upd = g.filter(F.col("match_id").isNotNull())
    t = customers.join(upd, customers.id == upd.match_id, "left")
    hit = F.col("last").isNotNull()
    repl = {"full_name": "last.c_full_name", "email": "last.c_email",
            "source": "last.c_source", "updated_at": "last.ts"}
    updated = t.select(*[F.when(hit, F.col(repl[x])).otherwise(F.col(x)).alias(x)
                         if x in repl else F.col(x) for x in customers.columns])
    new = g.filter(F.col("match_id").isNull()).select(
        F.col("customer_id").alias("id"), F.col("last.c_full_name").alias("full_name"),
        F.col("c_phone").alias("phone"), F.col("last.c_email").alias("email"),
        F.lit(None).cast("date").alias("date_of_birth"), F.lit(None).cast("string").alias("gender"),
        F.lit(None).cast("string").alias("address"), F.col("last.c_source").alias("source"),
        F.lit("prospect").alias("status"), F.lit(None).cast("string").alias("notes"),
        F.col("first.ts").alias("created_at"), F.col("last.ts").alias("updated_at"))
    return updated.unionByName(new), g.select("c_phone", "customer_id")


def _ref_id(raw):
    """A form id field: null when empty, null or zero; -1 when not a whole number."""
    n = whole_number(raw)
    absent = raw.isNull() | (raw == "") | F.coalesce(n == 0, F.lit(False))
    return F.when(absent, F.lit(None).cast("long")).when(n.isNull(), F.lit(-1)).otherwise(n)


def ingest(db: dict[str, DataFrame], posts: DataFrame, quota: DataFrame, resolve_courses,
           bases: dict[str, int] | None = None) -> dict[str, DataFrame]:
    """Run the intake of both routes over ``posts`` (each seq once).

    ``resolve_courses(parsed_consult_forms, courses)`` adds ``resolved_course_id``.
    New ids count from ``bases``, by default the largest id of each table. Returns
    customers, registrations and consultations after the intake and the receipts
    (seq, route, status, field, reason, customer_id, record_id).
    """
    bases = bases or {n: max_id(db[n]) for n in ("customers", "registrations", "consultations")}
    ev = evaluate_posts(posts, quota).checkpoint()
    accepted = ev.filter("merge")
    customers, phone_ids = merge_customers(db["customers"], accepted, bases["customers"])
    phone_ids = phone_ids.checkpoint()
    ev = ev.join(phone_ids, "c_phone", "left").withColumn(
        "customer_id", F.when(F.col("merge"), F.col("customer_id")))
    return {"customers": customers, **add_records(db, ev, resolve_courses, bases)}


def add_records(db: dict[str, DataFrame], ev: DataFrame, resolve_courses, bases: dict[str, int]) -> dict[str, DataFrame]:
    """Registrations and consultations with those of the evaluated forms ``ev``, and the receipts.

    ``ev`` names the customer of each merged form in ``customer_id``.
    """
    reg = ev.filter(F.col("route") == REGISTER_ROUTE)
    reg = reg.withColumn("r_course", _ref_id(F.col("course_id"))) \
        .withColumn("r_class", _ref_id(F.col("course_class_id")))
    course_ids = db["courses"].select(F.col("id").alias("r_course"),
                                      F.lit(True).alias("course_ok"))
    class_ids = db["course_classes"].select(F.col("id").alias("r_class"),
                                            F.lit(True).alias("class_ok")).dropDuplicates()
    reg = reg.join(F.broadcast(course_ids), "r_course", "left").join(class_ids, "r_class", "left")
    bad_ref = ((F.col("r_course").isNotNull() & F.col("course_ok").isNull())
               | (F.col("r_class").isNotNull() & F.col("class_ok").isNull()))
    reg_base = bases["registrations"]
    reg = reg.withColumn("ref_bad", F.col("merge") & bad_ref).withColumn(
        "ref_field", F.when(F.col("r_course").isNotNull() & F.col("course_ok").isNull(),
                            F.lit("course_id")).otherwise(F.lit("course_class_id")))
    reg_new = reg.filter(F.col("merge") & ~F.col("ref_bad")).select(
        (F.lit(reg_base) + F.col("seq")).alias("id"), "customer_id",
        F.col("r_course").alias("course_id"), F.col("r_class").alias("course_class_id"),
        F.lit("register").alias("registration_type"), F.col("c_note").alias("note"),
        F.lit("new").alias("admin_status"), F.lit(None).cast("string").alias("admin_note"),
        F.lit(None).cast("timestamp").alias("contacted_at"),
        F.lit(None).cast("long").alias("contacted_by"), F.col("ts").alias("created_at"),
        F.col("ts").alias("updated_at"))

    con = ev.filter(F.col("route") == CONSULT_ROUTE)
    con = resolve_courses(con, db["courses"])
    con = con.join(F.broadcast(db["courses"].select(F.col("id").alias("resolved_course_id"),
                                                    F.lit(True).alias("course_ok"))),
                   "resolved_course_id", "left")
    con = con.withColumn("ref_bad", F.col("merge") & F.col("resolved_course_id").isNotNull()
                         & F.col("course_ok").isNull()).withColumn("ref_field", F.lit("course_id"))
    con_base = bases["consultations"]
    con_new = con.filter(F.col("merge") & ~F.col("ref_bad")).select(
        (F.lit(con_base) + F.col("seq")).alias("id"), "customer_id",
        F.col("resolved_course_id").alias("course_id"), F.col("c_topic").alias("topic"),
        F.col("c_message").alias("message"), F.lit(None).cast("long").alias("consultant_id"),
        F.lit(None).cast("timestamp_ntz").alias("consultation_date"),
        F.lit(None).cast("string").alias("consultation_notes"),
        F.lit("new").alias("admin_status"), F.lit("").alias("admin_note"),
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"))

    def receipts(df, base):
        status = (F.when(F.col("status") != 200, F.col("status"))
                  .when(~F.col("source_ok"), F.lit(500))
                  .when(F.col("ref_bad"), F.lit(500)).otherwise(F.lit(200)))
        reason = (F.when(F.col("status") != 200, F.col("reason"))
                  .when(~F.col("source_ok"), F.lit("bad_source"))
                  .when(F.col("ref_bad"), F.lit("bad_reference")))
        field = (F.when(F.col("status") != 200, F.col("field"))
                 .when(~F.col("source_ok"), F.lit("source"))
                 .when(F.col("ref_bad"), F.col("ref_field")))
        rec = F.when(F.col("merge") & ~F.col("ref_bad"), F.lit(base) + F.col("seq"))
        return df.select("seq", "ts", "route", status.cast("int").alias("status"),
                         field.alias("field"), reason.alias("reason"), "customer_id",
                         rec.alias("record_id"))

    out_reg = receipts(reg, reg_base)
    out_con = receipts(con, con_base)
    return {"registrations": db["registrations"].unionByName(reg_new),
            "consultations": db["consultations"].unionByName(con_new),
            "receipts": out_reg.unionByName(out_con)}
