"""Load tables under their declared constraints: rows that break one are set apart, with all that depends on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import ci_key
from ..session import ensure_checkpoint
from .integrity import FOREIGN_KEYS, UNIQUE_TEXT_KEYS, breaks_domain

#: Parents come before the tables that name them.
LOAD_ORDER = ("staff_accounts", "courses", "course_classes", "customers", "registrations", "consultations", "payments")


def _first_of_each_key(keys: DataFrame) -> DataFrame:
    """Ids that load if rows come by id and each is refused that shares a key with a loaded one.

    ``keys``: a row for each id and key value that it holds. A round loads the rows that come first
    for all their keys and refuses those that share a key with them. With one key per table, one round
    settles all; with more, every round settles at least the first row left.
    """
    left, loaded = keys, keys.select("id").limit(0)
    while not left.isEmpty():
        first = left.groupBy("key").agg(F.min("id").alias("first"))
        ranked = left.join(first, "key").groupBy("id").agg(F.max(F.col("id") - F.col("first")).alias("behind"))
        found = ranked.filter("behind = 0").select("id").checkpoint()
        loaded = loaded.unionByName(found)
        taken = left.join(found, "id", "left_semi").select("key")
        settled = left.join(taken, "key", "left_semi").select("id")
        left = left.join(settled, "id", "left_anti").checkpoint()
    return loaded


def load_clean(db: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Split each table into the rows that load and those that do not, with a ``reason``.

    Rows load by ascending id, parents first. The first of these that holds keeps a row out: ``domain``
    (a value outside its declared domain), ``duplicate`` (a loaded row has the same unique key) and
    ``reference`` (it names a row that is not loaded). Rows kept out hold no key. Ids are unique.
    """
    ensure_checkpoint(db["customers"].sparkSession)
    loaded, refused = {}, {}
    for t in LOAD_ORDER:
        rows = db[t].filter(~breaks_domain(t))
        dangling = rows.select("id").limit(0)
        for child, column, parent in FOREIGN_KEYS:
            if child == t:
                ids = loaded[parent].select(F.col("id").alias(column))
                dangling = dangling.unionByName(rows.filter(F.col(column).isNotNull()).join(ids, column, "left_anti").select("id"))
        dangling = dangling.distinct().withColumn("dangling", F.lit(True)).checkpoint()
        reasons = dangling.select("id", F.lit("reference").alias("reason"))
        columns = [c for name, c in UNIQUE_TEXT_KEYS if name == t]
        if columns:
            held = F.explode(F.array(*(F.struct(F.lit(c).alias("column"), ci_key(F.col(c)).alias("value")) for c in columns)))
            keys = (rows.select("id", held.alias("key")).filter("key.value is not null").join(dangling, "id", "left").checkpoint())
            fit = keys.filter("dangling is null").select("id", "key")
            owners = _first_of_each_key(fit)
            owners = fit.join(owners, "id", "left_semi").select("key", F.col("id").alias("owner"))
            copies = keys.join(owners, "key").filter("owner < id").select("id").distinct()
            reasons = copies.withColumn("copy", F.lit(True)).join(dangling, "id", "full").select(
                "id", F.when(F.col("copy"), "duplicate").otherwise("reference").alias("reason"))
        reasons = reasons.checkpoint()
        loaded[t] = rows.join(reasons, "id", "left_anti").select(*db[t].columns)
        refused[t] = db[t].filter(breaks_domain(t)).withColumn("reason", F.lit("domain")).unionByName(rows.join(reasons, "id"))
    return loaded, refused
