"""Whole-snapshot jobs: what changed between two snapshots, and deletions along the references."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint

COMPARED_TABLES = ("customers", "registrations", "consultations", "payments")
#: Columns that name a row of a catalogue table, by catalogue table.
REFERENCES = {
    "course_classes": [("registrations", "course_class_id")],
    "courses": [("registrations", "course_id"), ("consultations", "course_id")],
    "staff_accounts": [("registrations", "contacted_by"), ("consultations", "consultant_id"), ("course_classes", "teacher_id")]}


def _paired(before: DataFrame, after: DataFrame) -> tuple[DataFrame, Column]:
    """Rows of both snapshots side by side, and the names of the columns that differ."""
    side = lambda t, name: t.select("id", F.struct(*t.columns).alias(name))
    both = side(before, "b").join(side(after, "a"), "id", "full")
    names = sorted(set(before.columns) - {"id", "updated_at"})
    # Two nulls are equal.
    differs = F.filter(F.array(*(F.when(~F.col(f"b.{n}").eqNullSafe(F.col(f"a.{n}")), n) for n in names)), lambda n: n.isNotNull())
    return both, differs


def snapshot_changes(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """One row for each inserted, updated or deleted row of the tables in ``before``.

    ``changed_columns`` has the columns that differ, in alphabetical order, for updated rows only.
    A new ``updated_at`` alone is no change.
    """
    def of(name: str) -> DataFrame:
        both, differs = _paired(before[name], after[name])
        change = (F.when(F.col("b").isNull(), "inserted").when(F.col("a").isNull(), "deleted")
                  .when(F.size(differs) > 0, "updated"))
        return both.select(F.lit(name).alias("table_name"), F.col("id").alias("row_id"), change.alias("change"),
                           F.when(F.col("a").isNotNull() & F.col("b").isNotNull(), differs).alias("changed_columns")
                           ).filter("change is not null")

    return reduce(DataFrame.unionByName, map(of, before))


def stamp_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """``after``, where rows that do not differ keep the ``updated_at`` of ``before``."""
    both, differs = _paired(before, after)
    same = F.col("b").isNotNull() & (F.size(differs) == 0)
    stamp = F.when(same, F.col("b.updated_at")).otherwise(F.col("a.updated_at"))
    return both.filter("a is not null").select(
        *(stamp.alias(c) if c == "updated_at" else F.col(f"a.{c}").alias(c) for c in after.columns))


def retired_rows(db: dict[str, DataFrame]) -> DataFrame:
    """Closed classes, inactive courses and inactive staff accounts."""
    rules = {"course_classes": F.col("status") == "closed", "courses": ~F.col("is_active"), "staff_accounts": ~F.col("is_active")}
    return reduce(DataFrame.unionByName, (db[t].filter(rule).select(F.lit(t).alias("table_name"), F.col("id").alias("row_id"))
                                          for t, rule in rules.items()))


def delete_catalogue_rows(db: dict[str, DataFrame], listed: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete the listed catalogue rows (table_name, row_id) and set references to them to null.

    Classes go first. A course that a remaining class names is refused and stays. Returns the five
    tables and a receipt for each listed row that exists: ``outcome``, ``blocking_classes`` (remaining
    classes that name a refused course) and ``references_cleared``.
    """
    ensure_checkpoint(listed.sparkSession)
    exists = reduce(DataFrame.unionByName, (db[t].select(F.lit(t).alias("table_name"), F.col("id").alias("row_id")) for t in REFERENCES))
    listed = exists.join(listed.distinct(), ["table_name", "row_id"], "left_semi")
    of = lambda rows, t: rows.filter(F.col("table_name") == t)
    remaining = db["course_classes"].join(of(listed, "course_classes"), F.col("id") == F.col("row_id"), "left_anti")
    blocking = (remaining.groupBy(F.col("course_id").alias("row_id")).agg(F.count("*").alias("blocking_classes"))
                .withColumn("table_name", F.lit("courses")))
    listed = listed.join(blocking, ["table_name", "row_id"], "left").checkpoint()
    gone = listed.filter("blocking_classes is null")
    out = {t: db[t].join(of(gone, t).select(F.col("row_id").alias("id")), "id", "left_anti") for t in REFERENCES}
    out |= {t: db[t] for t in ("registrations", "consultations")}
    cleared = []
    for named, places in REFERENCES.items():
        dead = of(gone, named).select(F.col("row_id").alias("_dead"))
        for table, column in places:
            rows = out[table]
            cleared.append(rows.join(dead, F.col(column) == F.col("_dead"), "left_semi").groupBy(F.col(column).alias("row_id")).agg(
                F.count("*").alias("n")).withColumn("table_name", F.lit(named)))
            out[table] = rows.join(dead, F.col(column) == F.col("_dead"), "left").withColumn(
                column, F.when(F.col("_dead").isNull(), F.col(column))).drop("_dead")
    cleared = reduce(DataFrame.unionByName, cleared).groupBy("table_name", "row_id").agg(F.sum("n").alias("n"))
    receipts = listed.join(cleared, ["table_name", "row_id"], "left").select(
        "table_name", "row_id", F.when(F.col("blocking_classes").isNull(), "deleted").otherwise("refused").alias("outcome"),
        F.coalesce("blocking_classes", F.lit(0)).cast("long").alias("blocking_classes"),
        F.coalesce("n", F.lit(0)).cast("long").alias("references_cleared"))
    return {t: rows.select(*db[t].columns) for t, rows in out.items()}, receipts
