"""Sinks: JSON exports that keep nulls, and all-or-nothing table publishing."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

ISO_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"
DONE_MARKER = "_PUBLISHED"


def export_json(df: DataFrame, path: str) -> None:
    """JSON lines with every column present (explicit nulls), ISO-8601 UTC times."""
    (df.write.mode("errorifexists")
     .option("ignoreNullFields", "false")
     .option("timestampFormat", ISO_UTC)
     .option("timeZone", "UTC")
     .json(path))


def read_json_export(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).option("timestampFormat", ISO_UTC).option(
        "timeZone", "UTC").json(path)


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], path: str) -> str:
    """Write every table of one snapshot under ``path``, then a completion marker.

    ``read_published`` takes a snapshot only when the marker exists, so a job that
    fails midway publishes nothing: all tables become visible together or none.
    """
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{path}/{name}.parquet")
    spark.createDataFrame([(sorted(tables),)], "tables array<string>") \
        .coalesce(1).write.mode("errorifexists").json(f"{path}/{DONE_MARKER}")
    return path


def append_new(spark: SparkSession, rows: DataFrame, path: str, key: list[str]) -> None:
    """Append the rows whose key the table does not hold yet, so that a repeated run adds none."""
    try:
        rows = rows.join(spark.read.parquet(path).select(*key), key, "left_anti")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
    rows.write.mode("append").parquet(path)


def read_published(spark: SparkSession, path: str, names) -> dict[str, DataFrame]:
    """Tables of a published snapshot; an error if it is not complete."""
    try:
        marker = spark.read.schema("tables array<string>").json(f"{path}/{DONE_MARKER}").first()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        marker = None
    missing = set(names) - set(marker.tables if marker else [])
    if missing:
        raise ValueError(f"{path} has no complete snapshot of {', '.join(sorted(missing))}")
    return {n: spark.read.parquet(f"{path}/{n}.parquet") for n in names}
