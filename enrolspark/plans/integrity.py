"""Integrity jobs over the snapshot tables and staff commands under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schema as S
from ..operators import integrity as K
from ..sources.tables import distinct_seq, load_db, read_table

_PATH_ID_OK = """regexp_full_match(target_id, '[0-9]+')
    AND length(ltrim(target_id, '0')) BETWEEN 1 AND 10
    AND TRY_CAST(ltrim(target_id, '0') AS BIGINT) BETWEEN 1 AND 2147483647"""

# Reference SQL over the same tables, as plain views, for checking the jobs.
CHECK_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{child}' AS table_name, c.id AS child_id, '{col}' AS column_name,
       c.{col} AS value
FROM {child} c WHERE c.{col} IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.id = c.{col})"""
    for child, col, parent in K.FOREIGN_KEYS)

BLOCKED_DELETES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{parent}' AS parent_table, p.id AS parent_id, '{child}' AS child_table,
       count(*) AS children
FROM (SELECT DISTINCT id FROM {parent}) p JOIN {child} c ON c.{col} = p.id
GROUP BY p.id"""
    for parent, child, col in K.RESTRICTING_KEYS)

VALIDATE_PATH_IDS_SQL = f"""
SELECT DISTINCT seq, target_id,
       COALESCE({_PATH_ID_OK}, false) AS valid,
       CASE WHEN {_PATH_ID_OK} THEN TRY_CAST(ltrim(target_id, '0') AS BIGINT) END AS target
FROM admin_commands
"""

SPLIT_EXISTING_TARGETS_SQL = f"""
WITH c AS (
  SELECT DISTINCT seq, action, TRY_CAST(ltrim(target_id, '0') AS BIGINT) AS target
  FROM admin_commands WHERE {_PATH_ID_OK})
SELECT seq, action, target,
  CASE WHEN action LIKE 'customer\\_%' ESCAPE '\\'
            THEN EXISTS (SELECT 1 FROM customers t WHERE t.id = c.target)
       WHEN action LIKE 'registration\\_%' ESCAPE '\\'
            THEN EXISTS (SELECT 1 FROM registrations t WHERE t.id = c.target)
       WHEN action LIKE 'consultation\\_%' ESCAPE '\\'
            THEN EXISTS (SELECT 1 FROM consultations t WHERE t.id = c.target)
       ELSE false END AS "exists"
FROM c
"""


def _db(spark, root):
    return load_db(spark, root, S.SNAPSHOT_TABLES)


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return K.check_unique(_db(spark, root))


def check_references(spark: SparkSession, root: str) -> DataFrame:
    return K.check_references(_db(spark, root))


def check_domains(spark: SparkSession, root: str) -> DataFrame:
    return K.check_domains(_db(spark, root))


def blocked_deletes(spark: SparkSession, root: str) -> DataFrame:
    return K.blocked_deletes(_db(spark, root))


def check_command_bodies(spark: SparkSession, root: str) -> DataFrame:
    return K.check_command_bodies(distinct_seq(read_table(spark, root, "admin_commands")))


def validate_path_ids(spark: SparkSession, root: str) -> DataFrame:
    return K.validate_path_ids(distinct_seq(read_table(spark, root, "admin_commands")))


def split_existing_targets(spark: SparkSession, root: str) -> DataFrame:
    t = lambda n: read_table(spark, root, n)
    return K.split_existing_targets(distinct_seq(t("admin_commands")), t("customers"),
                                    t("registrations"), t("consultations"))
