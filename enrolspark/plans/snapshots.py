"""Jobs over whole snapshots: their differences, and retired catalogue rows."""

from __future__ import annotations

from functools import reduce
from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import snapshots as O
from ..operators.clean_load import load_clean
from ..operators.pseudonyms import CUSTOMER_IDS, pseudonymise
from ..schema import SNAPSHOT_TABLES
from ..session import new_output_dir
from ..sources import sinks
from ..sources.tables import load_db
from .staff import apply_admin_commands


def snapshot_changes(spark: SparkSession, root: str, after_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Rows that differ between the tables and a later snapshot.

    ``after_dir`` is a published snapshot; by default, the one that all staff commands lead to. Also
    publishes the later tables, with ``updated_at`` advanced on changed rows only.
    """
    if after_dir is None:
        after_dir = new_output_dir(spark, "commands-applied")
        apply_admin_commands(spark, root, after_dir)
    before = load_db(spark, root, O.COMPARED_TABLES)
    after = sinks.read_published(spark, after_dir, O.COMPARED_TABLES)
    sinks.publish_tables(spark, {n: O.stamp_changes(before[n], after[n]) for n in before},
                         out_dir or new_output_dir(spark, "snapshot-stamped"))
    return O.snapshot_changes(before, after)


def retire_catalogue_rows(spark: SparkSession, root: str, listed: DataFrame | None = None, out_dir: str | None = None) -> DataFrame:
    """Delete listed classes, courses and staff accounts, by default all retired ones."""
    db = load_db(spark, root, SNAPSHOT_TABLES)
    out, receipts = O.delete_catalogue_rows(db, O.retired_rows(db) if listed is None else listed)
    receipts = receipts.checkpoint()
    sinks.publish_tables(spark, out, out_dir or new_output_dir(spark, "catalogue-retired"))
    return receipts


def load_clean_snapshot(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Publish the rows that satisfy all constraints; return those kept out, with the reason.

    Rows kept out are published with all their columns as ``<table>_refused``.
    """
    loaded, refused = load_clean(load_db(spark, root, SNAPSHOT_TABLES))
    out_dir = out_dir or new_output_dir(spark, "snapshot-clean")
    sinks.publish_tables(spark, loaded | {f"{t}_refused": rows for t, rows in refused.items()}, out_dir)
    refused = sinks.read_published(spark, out_dir, [f"{t}_refused" for t in refused])
    return reduce(DataFrame.unionByName, (rows.select(F.lit(t.removesuffix("_refused")).alias("table_name"), F.col("id").alias("row_id"), "reason")
                                          for t, rows in refused.items()))


def pseudonymise_snapshot(spark: SparkSession, root: str, key: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Publish copies of the customer tables that name nobody; return the customers.

    Keep ``key`` secret: whoever has it can test guesses. Without one, a new one is drawn and forgotten.
    """
    out_dir = out_dir or new_output_dir(spark, "snapshot-pseudonyms")
    sinks.publish_tables(spark, pseudonymise(load_db(spark, root, CUSTOMER_IDS), key or token_hex(32)), out_dir)
    return sinks.read_published(spark, out_dir, ["customers"])["customers"]
