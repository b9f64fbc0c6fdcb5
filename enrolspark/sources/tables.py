"""Typed scans of the snapshot tables and the raw logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table with its declared schema (no inference)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def load_db(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    """Map table name to a typed scan, for the operators that take ``db``."""
    return {n: read_table(spark, root, n) for n in names}


def distinct_seq(log: DataFrame) -> DataFrame:
    """Each arrival once: exact re-deliveries share their ``seq``.

    Copies are byte-identical, so keeping any one row per ``seq`` is exact.
    The aggregate runs partial-then-final, so repeated rows are dropped before
    the shuffle.
    """
    return log.dropDuplicates(["seq"])


def with_ms(log: DataFrame, col: str = "ts", name: str = "ts_ms") -> DataFrame:
    """Whole-millisecond event time as a long, the clock of the folds."""
    return log.withColumn(name, F.unix_millis(F.col(col)))
