"""Who changed or deleted which row: one entry for each row that a staff command wrote or removed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from . import command_log as C

EDITS = ("customer_update", "consultation_update")
#: Columns that commands set, with the commands' values. Status changes set the last two of a consultation.
CONTACT = {"full_name": "n_name", "phone": "n_phone", "email": "n_email"}
NOTE = {"admin_status": "n_status", "admin_note": "n_note"}
REQUEST = {"course_id": "n_course", "topic": "n_topic", "message": "n_message", **NOTE}


def _updates(table: str, rows: DataFrame, done: DataFrame, values: dict[str, str]) -> DataFrame:
    """What each of the commands ``done`` on ``row`` changed, by comparing the row before and after it."""
    start = F.struct(F.lit(-(1 << 62)).alias("ts_ms"), F.lit(0).cast("long").alias("seq"))
    named = rows.join(done.select(F.col("row").alias("id")), "id", "left_semi")
    log = (named.select(F.col("id").alias("row"), start.alias("pos"), F.lit("start").alias("action"), *values)
           .unionByName(done.select("row", "pos", "action", *(F.col(v).alias(k) for k, v in values.items()))))
    turns = Window.partitionBy("row").orderBy("pos")
    sets = {k: F.lit(True) if k in NOTE else F.col("action") != "consultation_status" for k in values}
    log = log.withColumns({k: F.last(F.when(sets[k], F.struct(k)), ignorenulls=True).over(turns)[k] for k in values})
    log = log.withColumn("was", F.lag(F.struct(*values)).over(turns))
    changed = F.array_compact(F.array(*(F.when(~F.col(k).eqNullSafe(F.col(f"was.{k}")), F.lit(k)) for k in sorted(values))))
    return log.filter("was is not null").select(
        "pos", F.lit(table).alias("entity_type"), F.col("row").alias("entity_id"), F.lit("updated").alias("change"), changed.alias("changed_columns"))


def _authors(done: DataFrame, commands: DataFrame, events: DataFrame) -> DataFrame:
    """Commands with the staff account that their token was last issued to. A token has few issues."""
    issues = events.filter("kind = 'token_issue'").select("token_id", F.col("ts").alias("at"), F.col("seq").alias("issue"), "admin_id")
    found = (commands.select("seq", "ts", "token_id").join(issues, "token_id").filter("at <= ts")
             .groupBy("seq").agg(F.max_by("admin_id", F.struct("at", "issue")).alias("admin_user_id")))
    return done.select("seq", "pos", F.col("ts").alias("created_at"), "action").join(found, "seq", "left")


def staff_changes(db: dict[str, DataFrame], commands: DataFrame, events: DataFrame) -> DataFrame:
    """One row for each command and row that it changed or deleted, all commands applied in one order.

    ``changed_columns`` names the columns that got another value: none if a command wrote what was there,
    null for deleted rows. Commands on rows that do not exist have no entry.
    """
    c = C.checked_log(db, commands, events)
    ends, dropped = (x.checkpoint() for x in C.row_ends(c, db))
    done = C.judge_log(c, db, ends, dropped)[0].filter("status = 200")
    gone = C.last_moments(ends).withColumnRenamed("owner", "customer_id")

    # When each row goes: with its customer, or a registration by itself before that.
    own = dropped.select(F.col("target").alias("id"), "at")
    removed = {n: db[n].select("id", "customer_id").join(gone, "customer_id") for n in ("consultations", "payments")}
    removed["customers"] = db["customers"].select("id").join(gone, F.col("id") == F.col("customer_id"))
    removed["registrations"] = (db["registrations"].select("id", "customer_id").join(gone, "customer_id", "left").join(own, "id", "left")
                                .withColumn("end", F.coalesce("at", "end")).filter("end is not null"))
    removed = {n: t.select("id", "end") for n, t in removed.items()}
    deleted = [t.select(F.col("end").alias("pos"), F.lit(n).alias("entity_type"), F.col("id").alias("entity_id"), F.lit("deleted").alias("change"),
                        F.lit(None).cast("array<string>").alias("changed_columns")) for n, t in removed.items()]

    def alive(name: str, by: str, *actions: str) -> DataFrame:
        named = done.filter(F.col("action").isin(*actions)).withColumn("row", F.col(by))
        named = named.join(db[name].select(F.col("id").alias("row")), "row", "left_semi")
        return named.join(removed[name].select(F.col("id").alias("row"), F.col("end").alias("_end")), "row", "left").filter("_end is null or pos < _end")

    updated = [_updates("customers", db["customers"], alive("customers", "owner", *EDITS), CONTACT),
               _updates("registrations", db["registrations"], alive("registrations", "target", "registration_status"), NOTE),
               _updates("consultations", db["consultations"], alive("consultations", "target", "consultation_update", "consultation_status"), REQUEST)]
    unlinked = (db["payments"].select("id", "registration_id")
                .join(removed["registrations"].select(F.col("id").alias("registration_id"), F.col("end").alias("pos")), "registration_id")
                .join(removed["payments"], "id", "left").filter("end is null or pos < end")
                .select("pos", F.lit("payments").alias("entity_type"), F.col("id").alias("entity_id"), F.lit("updated").alias("change"),
                        F.array(F.lit("registration_id")).alias("changed_columns")))
    entries = reduce(DataFrame.unionByName, [*deleted, *updated, unlinked])
    return entries.join(_authors(done, commands, events), "pos").select(
        "seq", "created_at", "action", "admin_user_id", "entity_type", "entity_id", "change", "changed_columns")
