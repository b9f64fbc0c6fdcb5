"""Form intake jobs over the posts and snapshot under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import utc_day
from ..operators import intake as I
from ..session import new_output_dir
from ..sources import sinks
from ..sources.forms import CONSULT_ROUTE, REGISTER_ROUTE
from ..sources.tables import distinct_seq, load_db, read_table
from .checks import resolve_course_ids
from .security import form_quota

INTAKE_TABLES = ("customers", "registrations", "consultations", "courses", "course_classes")


def run_intake(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Both routes together: shared quota, shared customer merge, new rows."""
    posts = distinct_seq(read_table(spark, root, "form_posts"))
    quota = form_quota(posts).select("seq", "blocked")
    return I.ingest(load_db(spark, root, INTAKE_TABLES), posts, quota, resolve_course_ids)


def _publish(spark, out, names, out_dir, label):
    receipts = out["receipts"].checkpoint()
    sinks.publish_tables(spark, {n: out[n] for n in names} | {"receipts": receipts},
                         out_dir or new_output_dir(spark, label))
    return receipts


def ingest_registration_forms(spark: SparkSession, root: str,
                              out_dir: str | None = None) -> DataFrame:
    """Sign-up forms to customer upserts and registrations; one receipt per post."""
    out = run_intake(spark, root)
    r = _publish(spark, out, ("customers", "registrations"), out_dir, "registration-intake")
    return (r.filter(F.col("route") == REGISTER_ROUTE)
            .select("seq", "status", "field", "reason", "customer_id",
                    F.col("record_id").alias("registration_id")))


def ingest_consultation_forms(spark: SparkSession, root: str,
                              out_dir: str | None = None) -> DataFrame:
    """Advice requests to customer upserts and consultations; one receipt per post."""
    out = run_intake(spark, root)
    r = _publish(spark, out, ("customers", "consultations"), out_dir, "consultation-intake")
    return (r.filter(F.col("route") == CONSULT_ROUTE)
            .select("seq", "status", "field", "reason", "customer_id",
                    F.col("record_id").alias("consultation_id")))


def upsert_customers(spark: SparkSession, root: str) -> DataFrame:
    """The customer table after merging the accepted forms of both routes."""
    return run_intake(spark, root)["customers"]


def intake_rejection_summary(spark: SparkSession, root: str) -> DataFrame:
    """Form outcomes per UTC day, route, status and reason."""
    r = run_intake(spark, root)["receipts"]
    return (r.groupBy(utc_day(F.col("ts")).alias("day"), "route", "status", "reason")
            .agg(F.count("*").alias("forms")))
