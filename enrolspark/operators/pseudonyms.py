"""Copies of the customer tables that name nobody but keep every relation between their rows."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint

#: Tables and their columns that name a customer.
CUSTOMER_IDS = {"customers": "id", "registrations": "customer_id", "consultations": "customer_id", "payments": "customer_id"}
#: Free text, which can name anyone, and references to bank transfers.
ERASED = ("address", "notes", "note", "admin_note", "topic", "message", "consultation_notes", "transaction_code")
PHONES = 10 ** 10


def _digest(value: Column, kind: str, key: str) -> Column:
    return F.sha2(F.concat(F.lit(f"{key}\n{kind}\n"), value.cast("string")), 256)


def _offset(kind: str, key: str, below: int) -> int:
    return int(hashlib.sha256(f"{key}\n{kind} offset".encode()).hexdigest(), 16) % below


def _numbered(values: DataFrame, kind: str, key: str) -> DataFrame:
    """Distinct values with numbers from 0 without gaps, in an order that only the key tells.

    Values are numbered within 65,536 parts of equal size, which start where the ones before end.
    """
    v = values.withColumn("digest", _digest(F.col("value"), kind, key)).withColumn("part", F.substring("digest", 1, 4))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = v.groupBy("part").agg(F.count("*").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("part").orderBy("digest")) - 1
    return v.withColumn("place", place).join(starts, "part").select("value", (F.col("start") + F.col("place")).alias("number"))


def _phones(originals: DataFrame, key: str) -> DataFrame:
    """A number of eleven digits for each phone, none of which is an original."""
    originals = originals.checkpoint()
    n = originals.count()
    spare = n + originals.filter(F.col("value").rlike("^0[0-9]{10}$")).count()
    if spare > PHONES:
        raise ValueError(f"{n} phones need more stand-ins than there are numbers of eleven digits")
    number = (F.col("id") + _offset("phone", key, PHONES)) % PHONES
    free = originals.sparkSession.range(spare).select(F.concat(F.lit("0"), F.lpad(number.cast("string"), 10, "0")).alias("value"))
    free = _numbered(free.join(originals, "value", "left_anti"), "free phone", key)
    return _numbered(originals, "phone", key).join(free.withColumnRenamed("value", "phone_"), "number").select(F.col("value").alias("phone"), "phone_")


def pseudonymise(db: dict[str, DataFrame], key: str) -> dict[str, DataFrame]:
    """The four tables with stand-ins for customer ids, names, phones and emails.

    Equal originals have equal stand-ins, different ones different ones, in all tables alike; nulls stay.
    No stand-in id, phone or email is an original. The same tables and ``key`` give the same copy. Only
    the year of birth is kept, and no free text.
    """
    people = db["customers"]
    ensure_checkpoint(people.sparkSession)
    ids = None
    for t, c in CUSTOMER_IDS.items():
        part = db[t].select(F.col(c).alias("value")).filter("value is not null")
        ids = part if ids is None else ids.unionByName(part)
    ids = ids.distinct().checkpoint()
    first = (ids.agg(F.max("value")).first()[0] or 0) + 1 + _offset("id", key, 1 << 31)
    ids = _numbered(ids, "id", key).select("value", (F.col("number") + first).alias("id_")).checkpoint()
    phones = _phones(people.select(F.col("phone").alias("value")).filter("value is not null").distinct(), key)
    # A domain that no original has.
    used = people.agg(F.max(F.regexp_extract("email", r"@people(\d{1,9})\.example$", 1).try_cast("int"))).first()[0] or 0
    stand_ins = {"full_name": F.concat(F.lit("Person "), _digest(F.col("full_name"), "name", key)), "phone": F.col("phone_"),
                 "email": F.concat(F.substring(_digest(F.col("email"), "email", key), 1, 50), F.lit(f"@people{used + 1}.example")),
                 "date_of_birth": F.trunc("date_of_birth", "year")}
    out = {}
    for t, c in CUSTOMER_IDS.items():
        rows = db[t].join(ids.withColumnRenamed("value", c), c, "left")
        new = {c: F.col("id_")}
        if t == "customers":
            rows, new = rows.join(phones, "phone", "left"), new | stand_ins
        new |= {x: F.lit(None).cast(db[t].schema[x].dataType) for x in ERASED if x in db[t].columns}
        out[t] = rows.select(*(new.get(x, F.col(x)).alias(x) for x in db[t].columns))
    return out
