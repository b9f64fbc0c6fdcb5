"""Jobs over public forms and staff commands in one order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema as S
from ..operators.intake import evaluate_posts
from ..operators.replay import replay
from ..session import ensure_checkpoint, new_output_dir
from ..sources import sinks
from ..sources.tables import distinct_seq, load_db, read_table
from .checks import resolve_course_ids
from .security import form_quota


def run_replay(spark: SparkSession, root: str) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
    """Tables after all forms and commands, receipts, and versions of the customers."""
    ensure_checkpoint(spark)
    posts, commands, events = (distinct_seq(read_table(spark, root, n)) for n in ("form_posts", "admin_commands", "account_events"))
    forms = evaluate_posts(posts, form_quota(posts).select("seq", "blocked"))
    return replay(load_db(spark, root, S.SNAPSHOT_TABLES), forms, commands, events, resolve_course_ids)


def replay_back_office(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Customers left after all forms and commands, with the number of rows that name each.

    Publishes the four tables and a receipt for each form and command together.
    """
    after, receipts, _ = run_replay(spark, root)
    out_dir = sinks.publish_tables(spark, {**after, "receipts": receipts}, out_dir or new_output_dir(spark, "back-office"))
    after = sinks.read_published(spark, out_dir, after)
    people = after["customers"].select("id", "full_name", "phone", "email", "source", "created_at")
    for n in ("registrations", "consultations", "payments"):
        people = people.join(after[n].groupBy(F.col("customer_id").alias("id")).agg(F.count("*").alias(n)), "id", "left")
    return people.fillna(0, ["registrations", "consultations", "payments"])


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each customer's contacts, and the form or command that began it."""
    return run_replay(spark, root)[2]
