"""Connected components of a large undirected graph, in a logarithmic number of rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint


def _signature(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(20,0)"))).first()
    return row[0], row[1]


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``edges`` has two columns of one orderable type. The result has ``node`` and
    ``component``; nodes without an edge to another node are not in it. Null ends and
    self-links are ignored, and repeated links count once.

    Each round rewires the graph with two joins: first every node's larger neighbours are
    hung on its smallest neighbour, then its smaller ones. Distances shrink by a factor in
    every round, so a chain of n links settles after about log(n) rounds. The links of a hub
    are never gathered: minima are pre-aggregated and joined back, which adaptive execution
    can split. Rounds are cut with ``checkpoint()`` in the shared folder.
    """
    ensure_checkpoint(spark)
    a, b = (F.col(c) for c in edges.columns[:2])
    links = (edges.where(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
             .distinct().checkpoint())
    before = _signature(links)
    while before[0]:
        ends = links.select(F.col("hi").alias("node"), F.col("lo").alias("other")).union(
            links.select("lo", "hi"))
        least = ends.groupBy("node").agg(F.min("other").alias("m")).select(
            "node", F.least("node", "m").alias("m"))
        links = (links.join(least, links.lo == least.node)
                 .select("hi", F.col("m").alias("lo")).distinct())
        links = links.checkpoint()
        least = links.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("m"))
        links = (links.join(least, links.hi == least.node)
                 .select(F.explode(F.array(F.struct(F.col("hi"), F.col("m").alias("lo")),
                                           F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo"))))
                         .alias("e"))
                 .select("e.hi", "e.lo").where("hi <> lo").distinct().checkpoint())
        after = _signature(links)
        if after == before:
            break
        before = after
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        links.select("lo", "lo").distinct())
