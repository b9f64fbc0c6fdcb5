"""Prepare a document table for training: filter, de-duplicate, decontaminate, mix and shard.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame. ``run`` writes what a
stage returns as Parquet in the shared folder and reads it again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrolspark.llm.decontaminate import remove_overlaps
from enrolspark.llm.ngram_join import drop_near_copies
from enrolspark.llm.quality_rules import apply_rules, learn_cutoffs
from enrolspark.llm.sampling import keep_rows
from enrolspark.llm.shard_table import assign_shards
from enrolspark.llm.source_mix import cyclic_weights, mix_sources
from enrolspark.session import new_output_dir
from enrolspark.sources.tables import table_path


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    good = spark.read.parquet(table_path(root, "labels")).where("quality = 1")
    judged = apply_rules(docs, learn_cutoffs(docs, good))
    return keep_rows(judged, F.col("kept")).select(docs.columns)


def near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(spark, docs)


def decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts."""
    return remove_overlaps(spark, docs, spark.read.parquet(table_path(root, "benchmark")))


def mixing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take documents, some more than once, so that sources come near their target weights."""
    return mix_sources(spark, docs, cyclic_weights(docs))


def sharding(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the shard of every document."""
    return assign_shards(spark, docs)


STAGES = [("quality rules", quality_rules), ("n-gram Jaccard join", near_copies),
          ("benchmark decontamination", decontamination), ("mixing sources to target weights", mixing),
          ("sharding", sharding)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages in turn over the ``documents`` table in ``root``."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES:
        path = new_output_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
