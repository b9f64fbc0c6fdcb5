"""Customer de-duplication: repair the phone key and group likely duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as T
from .components import connected_components

CHILD_TABLES = ("registrations", "consultations", "payments")


def remap_duplicate_customers(db: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Fold customers sharing one exact phone into the smallest id.

    Returns the new tables and one row per mapped id with the moved child counts.
    """
    c = db["customers"]
    groups = (c.groupBy("phone").agg(F.min("id").alias("new_id"), F.count("*").alias("n"))
              .filter(F.col("n") > 1))
    mapping = (c.join(groups, "phone").filter(F.col("id") != F.col("new_id"))
               .select(F.col("id").alias("old_id"), "new_id"))
    out = dict(db)
    out["customers"] = c.join(mapping, c.id == mapping.old_id, "left_anti")
    report = mapping
    for t in CHILD_TABLES:
        child = db[t]
        moved = (child.join(mapping, child.customer_id == mapping.old_id, "left_semi")
                 .groupBy(F.col("customer_id").alias("old_id"))
                 .agg(F.count("*").alias(f"{t}_moved")))
        report = report.join(moved, "old_id", "left")
        j = child.join(mapping, child.customer_id == mapping.old_id, "left")
        out[t] = j.select(*[F.coalesce(F.col("new_id"), F.col("customer_id")).alias(x)
                            if x == "customer_id" else child[x] for x in child.columns])
    report = report.select("old_id", "new_id", *[
        F.coalesce(F.col(f"{t}_moved"), F.lit(0)).cast("long").alias(f"{t}_moved")
        for t in CHILD_TABLES])
    return out, report


def phone_key(phone):
    p = T.trim_ws(phone)
    return F.when(p.startswith("+84"), F.concat(F.lit("0"), p.substr(4, 1 << 30))).otherwise(p)


def email_key(email):
    return F.lower(T.trim_ws(email))


def customer_duplicate_groups(customers: DataFrame) -> DataFrame:
    """Connected components of customers linked by equal phone or email keys.

    Links are not expanded into pairs: every customer is linked to the smallest id that holds
    the same key. The rounds grow with the logarithm of the longest chain of links.
    """
    members = (customers.select("id", F.concat(F.lit("p:"), phone_key(F.col("phone"))).alias("key"))
               .unionByName(customers.filter(F.col("email").isNotNull()
                                             & (email_key(F.col("email")) != ""))
                            .select("id", F.concat(F.lit("e:"),
                                                   email_key(F.col("email"))).alias("key")))
               .filter(F.col("key").isNotNull()))
    # Keys with a single member link nobody.
    first = members.groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("most"))
    links = members.join(first.filter("least < most"), "key").select("id", "least")
    labels = connected_components(customers.sparkSession, links).select(
        F.col("node").alias("id"), F.col("component").alias("label"))
    sizes = labels.groupBy("label").agg(F.count("*").alias("group_size"))
    return (labels.join(sizes, "label").filter(F.col("group_size") >= 2)
            .select(F.col("id").alias("customer_id"), F.col("label").alias("group_id"),
                    "group_size"))
