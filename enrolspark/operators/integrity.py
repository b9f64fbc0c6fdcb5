"""Integrity jobs: the checks a database enforces on each write, run over snapshots.

Each check scans every table once and reports violations as rows. Counts are
aggregated before any join, so a hot parent key adds one partial row per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schema as S
from ..functions.ids import path_id
from ..functions.text import ci_key

# Unique keys besides the primary keys; text keys compare ignoring case,
# accents and trailing spaces.
UNIQUE_TEXT_KEYS = [("customers", "phone"), ("courses", "course_code"), ("courses", "slug"),
                    ("course_classes", "class_code"), ("staff_accounts", "username"),
                    ("staff_accounts", "email")]

# Foreign keys (child table, column, parent table); each names the parent's id.
FOREIGN_KEYS = [("course_classes", "course_id", "courses"),
                ("course_classes", "teacher_id", "staff_accounts"),
                ("registrations", "customer_id", "customers"),
                ("registrations", "course_id", "courses"),
                ("registrations", "course_class_id", "course_classes"),
                ("registrations", "contacted_by", "staff_accounts"),
                ("consultations", "customer_id", "customers"),
                ("consultations", "course_id", "courses"),
                ("consultations", "consultant_id", "staff_accounts"),
                ("payments", "customer_id", "customers"),
                ("payments", "registration_id", "registrations")]

# Keys with no delete action, which refuse a parent delete while children exist.
RESTRICTING_KEYS = [("customers", "registrations", "customer_id"),
                    ("customers", "consultations", "customer_id"),
                    ("customers", "payments", "customer_id"),
                    ("courses", "course_classes", "course_id")]

NOT_NULL = {
    "customers": ["id", "full_name", "phone", "source", "status", "created_at", "updated_at"],
    "registrations": ["id", "customer_id", "registration_type", "admin_status", "created_at",
                      "updated_at"],
    "consultations": ["id", "customer_id", "admin_status", "created_at", "updated_at"],
    "payments": ["id", "customer_id", "amount", "payment_method", "payment_status",
                 "created_at", "updated_at"],
    "course_classes": ["id", "course_id", "class_code", "class_name", "capacity", "enrolled",
                       "status", "created_at", "updated_at"],
    "courses": ["id", "course_code", "course_name", "slug", "is_active", "created_at",
                "updated_at"],
    "staff_accounts": ["id", "username", "password_hash", "full_name", "role", "is_active",
                       "created_at", "updated_at"],
}

ENUMS = {
    "customers": {"gender": S.GENDERS, "source": S.CUSTOMER_SOURCES,
                  "status": S.CUSTOMER_STATUSES},
    "registrations": {"registration_type": S.REGISTRATION_TYPES,
                      "admin_status": S.REGISTRATION_STATUSES},
    "consultations": {"admin_status": S.CONSULTATION_STATUSES},
    "payments": {"payment_method": S.PAYMENT_METHODS, "payment_status": S.PAYMENT_STATUSES},
    "course_classes": {"status": S.CLASS_STATUSES},
    "staff_accounts": {"role": S.STAFF_ROLES},
}

MAX_LENGTH = {
    "customers": {"full_name": 120, "phone": 20, "email": 120, "address": 255},
    "registrations": {"note": 500, "admin_note": 500},
    "consultations": {"topic": 150, "admin_note": 500},
    "payments": {"transaction_code": 100, "notes": 500},
    "course_classes": {"class_code": 50, "class_name": 150, "schedule_note": 200},
    "courses": {"course_code": 30, "course_name": 150, "slug": 180},
    "staff_accounts": {"username": 50, "password_hash": 255, "full_name": 120, "phone": 20,
                       "email": 120},
}

NOT_NEGATIVE = {
    "customers": ["id"],
    "registrations": ["id", "customer_id", "course_id", "course_class_id", "contacted_by"],
    "consultations": ["id", "customer_id", "course_id", "consultant_id"],
    "payments": ["id", "customer_id", "registration_id"],
    "course_classes": ["id", "course_id", "capacity", "enrolled", "teacher_id"],
    "courses": ["id", "duration_days", "theory_hours", "practice_hours"],
    "staff_accounts": ["id"],
}

DECIMAL_10_2 = {"payments": ["amount"], "courses": ["price"]}


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), dfs)


def check_unique(db: dict[str, DataFrame]) -> DataFrame:
    """Values of primary and unique keys held by more than one row."""
    out = []
    for t in S.SNAPSHOT_TABLES:
        g = (db[t].filter(F.col("id").isNotNull()).groupBy("id").count()
             .filter(F.col("count") > 1))
        out.append(g.select(F.lit(t).alias("table_name"), F.lit("id").alias("column_name"),
                            F.col("id").cast("string").alias("value"),
                            F.col("count").alias("rows")))
    for t, c in UNIQUE_TEXT_KEYS:
        g = (db[t].filter(F.col(c).isNotNull())
             .groupBy(ci_key(F.col(c)).alias("k"))
             .agg(F.min(c).alias("value"), F.count("*").alias("rows"))
             .filter(F.col("rows") > 1))
        out.append(g.select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                            "value", "rows"))
    return _union(out)


def check_references(db: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-null foreign key names no parent row."""
    out = []
    for child, col, parent in FOREIGN_KEYS:
        kids = db[child].filter(F.col(col).isNotNull()).select(
            F.lit(child).alias("table_name"), F.col("id").alias("child_id"),
            F.lit(col).alias("column_name"), F.col(col).alias("value"))
        ids = db[parent].select(F.col("id").alias("value"))
        out.append(kids.join(ids, "value", "left_anti")
                   .select("table_name", "child_id", "column_name", "value"))
    return _union(out)


def _domain_checks(table: str) -> list[Column]:
    checks = []

    def v(col, rule, bad):
        checks.append(F.when(bad, F.struct(F.lit(col).alias("column_name"),
                                           F.lit(rule).alias("rule"))))

    for c in NOT_NULL.get(table, []):
        v(c, "null", F.col(c).isNull())
    for c, dom in ENUMS.get(table, {}).items():
        v(c, "enum", F.col(c).isNotNull() & ~F.col(c).isin(*dom))
    for c, n in MAX_LENGTH.get(table, {}).items():
        v(c, "length", F.col(c).isNotNull() & (F.length(c) > n))
    for c in NOT_NEGATIVE.get(table, []):
        v(c, "negative", F.col(c).isNotNull() & (F.col(c) < 0))
    for c in DECIMAL_10_2.get(table, []):
        v(c, "range", F.col(c).isNotNull() & (F.abs(F.col(c)) >= F.lit(100000000)))
    return checks


def breaks_domain(table: str) -> Column:
    """True for rows of which ``check_domains`` lists a value."""
    return F.coalesce(*_domain_checks(table)).isNotNull()


def check_domains(db: dict[str, DataFrame]) -> DataFrame:
    """Not-null, enumeration, length, sign and decimal-range violations.

    One scan per table: every rule becomes a nullable struct, the non-null ones
    are exploded into rows.
    """
    out = []
    for t in S.SNAPSHOT_TABLES:
        bad = F.explode(F.array_compact(F.array(*_domain_checks(t))))
        out.append(db[t].select(F.lit(t).alias("table_name"), F.col("id").alias("row_id"),
                                bad.alias("v"))
                   .select("table_name", "row_id", "v.column_name", "v.rule"))
    return _union(out)


def _is_one_value(c: Column) -> Column:
    """Nothing follows the first JSON value: wrapped in a list or an object, it is their only part."""
    keys = F.json_object_keys(F.concat(F.lit('{"v":'), c, F.lit("}")))
    return (F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1) & (
        F.array_join(keys, ",") == "v")


def is_json_object(c: Column) -> Column:
    """True when the text is exactly one JSON object (repeated keys allowed).

    ``json_object_keys`` accepts any top-level object, repeated keys included;
    the strict parser rules out lenient syntax such as single quotes, but it
    refuses repeated keys, so those objects are let through by the key count.
    """
    keys = F.json_object_keys(c)
    alone = _is_one_value(c)
    repeated = F.size(keys) != F.size(F.array_distinct(keys))
    return F.coalesce(keys.isNotNull() & alone & (F.try_parse_json(c).isNotNull() | repeated),
                      F.lit(False))


def is_strict_json_object(c: Column) -> Column:
    """Exactly one JSON object with no repeated key."""
    v = F.try_parse_json(c)
    return F.coalesce(F.json_object_keys(c).isNotNull() & _is_one_value(c) & v.isNotNull(), F.lit(False))


def check_command_bodies(commands: DataFrame) -> DataFrame:
    """Staff command bodies that are neither null nor one valid JSON object."""
    return (commands.filter(F.col("body").isNotNull() & ~is_strict_json_object(F.col("body")))
            .select("seq", "action"))


def validate_path_ids(commands: DataFrame) -> DataFrame:
    """Raw path ids checked: ASCII digits only, value 1 to 2,147,483,647."""
    t = path_id(F.col("target_id"))
    return commands.select("seq", "target_id", t.isNotNull().alias("valid"),
                           t.alias("target"))


def target_table(action: Column) -> Column:
    """Which snapshot table a staff action names."""
    return (F.when(action.startswith("customer_"), F.lit("customers"))
            .when(action.startswith("registration_"), F.lit("registrations"))
            .when(action.startswith("consultation_"), F.lit("consultations")))


def split_existing_targets(commands: DataFrame, customers: DataFrame,
                           registrations: DataFrame, consultations: DataFrame) -> DataFrame:
    """Commands with a valid path id, flagged by whether their target row exists."""
    cmd = (commands.select("seq", "action", path_id(F.col("target_id")).alias("target"))
           .filter(F.col("target").isNotNull())
           .withColumn("tbl", target_table(F.col("action"))))
    ids = _union([df.select(F.lit(n).alias("tbl"), F.col("id").alias("target"),
                            F.lit(True).alias("hit"))
                  for n, df in (("customers", customers), ("registrations", registrations),
                                ("consultations", consultations))])
    ids = ids.dropDuplicates(["tbl", "target"])
    return (cmd.join(ids, ["tbl", "target"], "left")
            .select("seq", "action", "target",
                    F.coalesce("hit", F.lit(False)).alias("exists")))


def blocked_deletes(db: dict[str, DataFrame]) -> DataFrame:
    """Existing parents with children on a restricting key, and how many."""
    out = []
    for parent, child, col in RESTRICTING_KEYS:
        counts = (db[child].filter(F.col(col).isNotNull())
                  .groupBy(F.col(col).alias("parent_id")).count())
        ids = db[parent].select(F.col("id").alias("parent_id")).dropDuplicates()
        out.append(counts.join(ids, "parent_id", "inner").select(
            F.lit(parent).alias("parent_table"), "parent_id", F.lit(child).alias("child_table"),
            F.col("count").alias("children")))
    return _union(out)
