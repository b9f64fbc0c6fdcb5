"""Per-customer aggregates: activity counts, orphans, the 360 profile.

Child tables are aggregated by ``customer_id`` before they meet the customer
table, so every shuffle carries at most one partial row per customer and task,
and a customer owning a large share of rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _activity(registrations: DataFrame, consultations: DataFrame,
              payments: DataFrame | None = None, with_last: bool = False) -> DataFrame:
    """One row per customer_id of the child tables, from a single aggregation."""
    z = F.lit(0).cast("long")
    money = F.lit(None).cast("decimal(10,2)")
    no_last = F.lit(None).cast("struct<created_at:timestamp,id:bigint,admin_status:string>")
    parts = [registrations.select(
        "customer_id", F.lit(1).cast("long").alias("r"), z.alias("q"), money.alias("paid"),
        F.struct("created_at", "id", "admin_status").alias("last") if with_last
        else no_last.alias("last")),
        consultations.select("customer_id", z.alias("r"), F.lit(1).cast("long").alias("q"),
                             money.alias("paid"), no_last.alias("last"))]
    if payments is not None:
        parts.append(payments.select(
            "customer_id", z.alias("r"), z.alias("q"),
            F.when(F.col("payment_status") == "completed", F.col("amount")).alias("paid"),
            no_last.alias("last")))
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    aggs = [F.sum("r").alias("registrations"), F.sum("q").alias("consultations")]
    if payments is not None:
        aggs.append(F.sum("paid").alias("paid_total"))
    if with_last:
        aggs.append(F.max("last").alias("last"))
    return u.groupBy("customer_id").agg(*aggs)


def customer_activity_counts(customers: DataFrame, registrations: DataFrame,
                             consultations: DataFrame) -> DataFrame:
    """Registrations and consultations per customer, zeros included."""
    act = _activity(registrations, consultations)
    c = customers.select(F.col("id").alias("customer_id"))
    return (c.join(act, "customer_id", "left")
            .select("customer_id",
                    F.coalesce("registrations", F.lit(0)).cast("long").alias("registrations"),
                    F.coalesce("consultations", F.lit(0)).cast("long").alias("consultations")))


def orphaned_customers(customers: DataFrame, registrations: DataFrame,
                       consultations: DataFrame) -> DataFrame:
    """Customers named by no registration and no consultation."""
    owners = (registrations.select("customer_id")
              .unionByName(consultations.select("customer_id")))
    return (customers.join(owners, customers.id == owners.customer_id, "left_anti")
            .select("id", "full_name", "phone", "created_at"))


def customer_360(customers: DataFrame, registrations: DataFrame, consultations: DataFrame,
                 payments: DataFrame) -> DataFrame:
    """Contacts, counts, latest registration and completed payments per customer."""
    act = _activity(registrations, consultations, payments, with_last=True)
    c = customers.select(F.col("id").alias("customer_id"), "full_name", "phone", "email",
                         "source", "created_at")
    j = c.join(act, "customer_id", "left")
    return j.select(
        "customer_id", "full_name", "phone", "email", "source", "created_at",
        F.coalesce("registrations", F.lit(0)).cast("long").alias("registrations"),
        F.coalesce("consultations", F.lit(0)).cast("long").alias("consultations"),
        F.col("last.id").alias("last_registration_id"),
        F.col("last.admin_status").alias("last_status"),
        F.coalesce(F.col("paid_total"), F.lit(0)).cast("decimal(20,2)").alias("paid_total"))
