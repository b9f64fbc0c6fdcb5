"""Public forms and staff commands applied together, in one order.

A form updates the customer who holds its phone at that moment, or adds one. Staff commands name rows
of the snapshot only. So a customer that a form adds keeps its phone for good, and whether a form adds
one is a claim on the phone like those of staff edits: it succeeds if no customer of the snapshot holds
the phone then. Phones that no command can move need no such claim.

Forms also keep customers from going with their last registration. That is settled by repetition, where
each round settles at least the next such customer in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint
from . import command_log as C
from .intake import add_records

# Puts a form before all commands of the same moment.
_FORMS_FIRST = 1 << 61
_NEVER = (1 << 62, 0)
CONTACTS = ("customer_update", "consultation_update")
#: Columns that name rows of a table, whether these exist or not.
NAMED_BY = {"customers": [("customers", "id"), ("registrations", "customer_id"), ("consultations", "customer_id"), ("payments", "customer_id")],
            "registrations": [("registrations", "id"), ("payments", "registration_id")], "consultations": [("consultations", "id")]}


def _position(ts_ms: int, seq: int):
    return F.struct(F.lit(ts_ms).cast("long").alias("ts_ms"), F.lit(seq).cast("long").alias("seq"))


def _free_ids(db: dict[str, DataFrame], c: DataFrame) -> dict[str, int]:
    """For each table, an id that no row and no command reaches."""
    top = c.agg(F.max("target")).first()[0] or 0
    return {t: max(top, *(db[n].agg(F.max(col)).first()[0] or 0 for n, col in places)) for t, places in NAMED_BY.items()}


def _holders_at(forms: DataFrame, holders: DataFrame, edits: DataFrame, gone: DataFrame) -> DataFrame:
    """``owner`` of the phone of each form: the smallest id among the snapshot's customers holding it then.

    ``edits``: (row, value, pos) of successful edits. Several customers can hold one phone only since the start,
    because edits take free phones only. So the holder is the smallest of those who still have to leave
    or, if there is none, the last one to take the phone.
    """
    held = holders.select("row", "value", _position(-_NEVER[0], 0).alias("pos")).unionByName(edits.join(holders.select("row"), "row", "left_semi"))
    turns = Window.partitionBy("row").orderBy("pos")
    held = held.withColumn("until", F.lead("pos").over(turns)).join(gone, F.col("row") == F.col("owner"), "left").select(
        "row", "value", "pos", F.coalesce("until", "end", _position(*_NEVER)).alias("until"))
    held = held.join(forms.select(F.col("c_phone").alias("value")).distinct(), "value", "left_semi")
    first = F.col("pos.ts_ms") == -_NEVER[0]
    events = (held.filter(first).select("value", F.col("until").alias("pos"), F.col("row").alias("leaves"))
              .unionByName(held.filter(~first).select("value", "pos", F.struct("row", "until").alias("takes")), allowMissingColumns=True)
              .unionByName(forms.select(F.col("c_phone").alias("value"), "pos", F.col("seq").alias("form")), allowMissingColumns=True))
    by_phone = Window.partitionBy("value")
    later = by_phone.orderBy(F.desc("pos")).rowsBetween(Window.unboundedPreceding, 0)
    earlier = by_phone.orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    found = events.select("form", "pos", F.min("leaves").over(later).alias("old"), F.last("takes", ignorenulls=True).over(earlier).alias("new"))
    return found.filter("form is not null").select(
        F.col("form").alias("seq"), F.coalesce("old", F.when(F.col("new.until") > F.col("pos"), F.col("new.row"))).alias("owner"))


def replay(db: dict[str, DataFrame], forms: DataFrame, commands: DataFrame, events: DataFrame,
           resolve_courses) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
    """Apply evaluated forms (see ``intake.evaluate_posts``) and staff commands by time, forms first at equal times.

    Returns customers, registrations, consultations and payments as they are at the end; a receipt for
    each form and command (``origin``, ``seq``, ``status``, ``reason``); and all versions of the customers'
    contacts (see ``_versions``).
    """
    ensure_checkpoint(commands.sparkSession)
    c = C.checked_log(db, commands, events)
    bases = _free_ids(db, c)
    forms = forms.checkpoint()
    adds = add_records(db, forms.withColumn("customer_id", F.lit(None).cast("long")), resolve_courses, bases)["receipts"]
    merged = forms.filter("merge").join(adds.select("seq", (F.col("status") == 200).alias("adds")), "seq").select(
        "seq", "ts", F.struct(F.unix_millis("ts").alias("ts_ms"), (F.col("seq") - _FORMS_FIRST).alias("seq")).alias("pos"),
        "adds", "c_phone", "c_full_name", "c_email", "c_source")
    holders = db["customers"].select(F.col("id").alias("row"), F.col("phone").alias("value"))

    # Phones that can change hands: those asked for by edits, and those of customers that edits or deletions reach.
    open_ = c.filter(F.col("status").isNull())
    moving = open_.filter(F.col("action").isin(*CONTACTS, *C.DELETES)).select(F.col("owner").alias("row"))
    moving = (holders.join(moving, "row", "left_semi").select("value")
              .unionByName(open_.filter(F.col("action").isin(*CONTACTS)).select(F.col("n_phone").alias("value"))).distinct()
              .select(F.col("value").alias("c_phone"), F.lit(True).alias("moving")))
    phones = merged.groupBy("c_phone").agg((F.min("seq") + bases["customers"]).alias("new_id"))
    known = (holders.join(phones.select(F.col("c_phone").alias("value")), "value", "left_semi")
             .groupBy(F.col("value").alias("c_phone")).agg(F.min("row").alias("held_by")))
    phones = phones.join(known, "c_phone", "left").join(moving, "c_phone", "left")
    merged = merged.join(phones, "c_phone").checkpoint()
    settled, disputed = merged.filter("moving is null"), merged.filter("moving")
    others = (disputed.select(F.col("new_id").alias("row"), F.concat(F.lit("none "), "c_phone").alias("value")).distinct(),
              disputed.select("pos.seq", "pos.ts_ms", F.col("new_id").alias("row"), F.col("c_phone").alias("value"), F.lit(True).alias("eligible")))

    kept = None
    last_lost = C.row_ends(c, db)[0].filter("orphaned is not null").select("owner", "orphaned").checkpoint()
    while True:  # every round settles at least one more customer in order
        ends, dropped = (x.checkpoint() for x in C.row_ends(c, db, kept))
        judged, claims = C.judge_log(c, db, ends, dropped, others)
        edits = judged.filter((F.col("status") == 200) & F.col("action").isin(*CONTACTS))
        held = _holders_at(disputed, holders, edits.select(F.col("owner").alias("row"), F.col("n_phone").alias("value"), "pos"), C.last_moments(ends))
        free = claims.filter("ok").select(F.col("seq").alias("_seq"), "ok")
        new = disputed.join(free, F.col("pos.seq") == F.col("_seq"), "left").join(held, "seq").withColumn(
            "customer_id", F.when(F.col("ok"), F.col("new_id")).otherwise(F.col("owner")))
        placed = settled.withColumn("customer_id", F.coalesce("held_by", "new_id")).unionByName(new.select(*settled.columns, "customer_id")).checkpoint()
        found = (placed.filter("adds").join(last_lost, F.col("customer_id") == F.col("owner")).filter("pos < orphaned")
                 .select("owner").distinct().checkpoint())
        before = found.limit(0) if kept is None else kept
        if found.exceptAll(before).isEmpty() and before.exceptAll(found).isEmpty():
            break
        kept = found

    out = add_records(db, forms.join(placed.select("seq", "customer_id"), "seq", "left"), resolve_courses, bases)
    receipts = out["receipts"].select(F.lit("form_posts").alias("origin"), "seq", "status", "reason").unionByName(
        judged.select(F.lit("admin_commands").alias("origin"), "seq", "status", "reason"))
    after = C.tables_after(db | {n: out[n] for n in ("registrations", "consultations")}, judged.filter("status = 200"), ends, dropped)
    after["customers"] = _with_forms(after["customers"], placed, edits)
    return after, receipts, _versions(db["customers"], placed, edits, C.last_moments(ends), judged)


def _with_forms(customers: DataFrame, placed: DataFrame, edits: DataFrame) -> DataFrame:
    """Customers with what the forms say, and those that forms add."""
    forms = placed.select("customer_id", "pos", "ts", F.col("c_full_name").alias("n_name"), F.col("c_email").alias("n_email"), "c_source")
    both = forms.drop("c_source").unionByName(edits.select(F.col("owner").alias("customer_id"), "pos", "ts", "n_name", "n_email"))
    old = C.updated(customers, forms, "customer_id", {"source": "c_source"})
    old = C.updated(old, both, "customer_id", {"full_name": "n_name", "email": "n_email"})
    new = placed.filter("customer_id = new_id").groupBy("new_id", "c_phone").agg(
        F.min(F.struct("pos", "ts")).alias("first"), F.max(F.struct("pos", "ts", "c_full_name", "c_email", "c_source")).alias("last"))
    values = {"id": F.col("new_id"), "full_name": F.col("last.c_full_name"), "phone": F.col("c_phone"), "email": F.col("last.c_email"),
              "source": F.col("last.c_source"), "status": F.lit("prospect"), "created_at": F.col("first.ts"), "updated_at": F.col("last.ts")}
    return old.unionByName(new.select(*(values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in old.schema)))


def _versions(customers: DataFrame, placed: DataFrame, edits: DataFrame, gone: DataFrame, judged: DataFrame) -> DataFrame:
    """Each state of a customer's name, phone, email and source, with what began it and how long it held.

    Inputs that change none of the four begin no version. ``valid_from`` is null for the state at the start,
    ``valid_to`` for the present one.
    """
    values = ("full_name", "phone", "email", "source")
    start = customers.select(F.lit("customers").alias("origin"), F.col("id").alias("origin_id"), F.col("id").alias("customer_id"),
                             _position(-_NEVER[0], 0).alias("pos"), F.lit(None).cast("timestamp").alias("valid_from"), *values)
    forms = placed.select(F.lit("form_posts").alias("origin"), F.col("seq").alias("origin_id"), "customer_id", "pos", F.col("ts").alias("valid_from"),
                          F.col("c_full_name").alias("full_name"), F.col("c_phone").alias("phone"), F.col("c_email").alias("email"), F.col("c_source").alias("source"))
    staff = edits.join(customers.select(F.col("id").alias("owner")), "owner", "left_semi").select(
        F.lit("admin_commands").alias("origin"), F.col("seq").alias("origin_id"), F.col("owner").alias("customer_id"), "pos", F.col("ts").alias("valid_from"),
        F.col("n_name").alias("full_name"), F.col("n_phone").alias("phone"), F.col("n_email").alias("email"), F.lit(None).cast("string").alias("source"))
    turns = Window.partitionBy("customer_id").orderBy("pos")
    # Edits leave the source as it was. A source can be null, so it is carried along in a struct.
    source = F.last(F.when(F.col("origin") != "admin_commands", F.struct("source")), ignorenulls=True).over(turns)["source"]
    rows = start.unionByName(forms).unionByName(staff).withColumn("source", source).withColumn("state", F.struct(*values))
    rows = rows.withColumn("was", F.lag("state").over(turns)).filter(F.col("was").isNull() | ~F.col("was").eqNullSafe(F.col("state")))
    removed = gone.join(judged.select(F.col("pos").alias("end"), F.col("ts").alias("removed_at")), "end").select(F.col("owner").alias("customer_id"), "removed_at")
    return rows.withColumn("next", F.lead("valid_from").over(turns)).join(removed, "customer_id", "left").select(
        "origin", "origin_id", "customer_id", *values, "valid_from", F.coalesce("next", "removed_at").alias("valid_to"))
