"""Mix sources to target weights by weighted fair queueing.

Every source deals out its shuffled documents at a speed proportional to its weight, again from
the start when it runs out. A document's virtual finish time is the number of words that its
source has dealt by then, divided by the weight. The mix holds what is finished when all sources
together have dealt the budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint

EPOCHS = 3
#: Documents of a source are ordered in hashed buckets of about this size.
BUCKET = 2000
#: Sources up to this number are broadcast; more are joined by a shuffle.
FEW_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Number of words between white space; null has none."""
    words = F.array_remove(F.split(text.cast("string"), r"[\x20\x09-\x0D]+", -1), "")
    return F.coalesce(F.size(words), F.lit(0)).cast("long")


def source_targets(spark: SparkSession, sources: DataFrame, budget: int | None = None,
                   epochs: int = EPOCHS) -> DataFrame:
    """Add ``target``, the words to take, to a table of ``source``, ``source_size`` and ``weight``.

    The budget, by default the size of all sources, is shared out by weight. No source gives more
    than ``epochs`` times its size; what is over goes to the others by weight, until none is above.
    """
    ensure_checkpoint(spark)
    sources = sources.checkpoint()
    most = epochs * F.col("source_size")
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0
    speed, before = 0.0, None
    while True:  # sources at their limit only become more, so this ends
        full = F.col("weight") * speed >= most
        n, taken, weight = sources.agg(
            F.sum(full.cast("long")), F.sum(F.when(full, most).otherwise(0)),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        if n == before or not weight:
            break
        before, speed = n, (budget - taken) / weight
    return sources.withColumn("target", F.when(full, most).otherwise(F.col("weight") * speed).cast("double"))


def schedule(spark: SparkSession, docs: DataFrame, weights: DataFrame, budget: int | None = None,
             epochs: int = EPOCHS, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``docs`` with ``_size``, ``_source_size``, ``_target``, ``_weight``, ``_dealt`` and ``_copies``.

    ``weights`` has a ``source`` (null is one too) and its positive ``weight``; documents of other
    sources are left out. ``_dealt`` counts the source's words up to and with the document. A copy
    is in the mix if at least half of it is dealt in time, so that a source misses its target by
    half a document at most. The order depends on the rows' contents only.
    """
    buckets = max(1, docs.count() // BUCKET)
    rows = docs.withColumns({"_size": word_count(F.col(text_col)),
                             "_order": F.xxhash64(*(F.col(f"`{c}`") for c in docs.columns))})
    rows = rows.withColumn("_bucket", F.pmod("_order", F.lit(buckets)))
    dealt = rows.groupBy(F.col(source_col).alias("source"), "_bucket").agg(F.sum("_size").alias("size"))
    dealt = dealt.checkpoint()
    sizes = dealt.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.select(F.col("source").alias("_s"), F.col("weight").cast("double"))
    targets = source_targets(spark, sizes.join(weights, F.col("source").eqNullSafe(F.col("_s")))
                             .drop("_s"), budget, epochs).checkpoint()
    few = F.broadcast if targets.count() <= FEW_SOURCES else (lambda t: t)
    before = F.sum("size").over(Window.partitionBy("source").orderBy("_bucket")) - F.col("size")
    starts = dealt.withColumn("_before", before).join(
        few(targets.withColumnRenamed("source", "_s")), F.col("source").eqNullSafe(F.col("_s"))).select(
        F.col("source").alias("_s"), F.col("_bucket").alias("_b"), "_before",
        F.col("source_size").alias("_source_size"), F.col("target").alias("_target"),
        F.col("weight").alias("_weight"))
    within = Window.partitionBy(source_col, "_bucket").orderBy("_order").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = rows.join(starts, F.col(source_col).eqNullSafe(F.col("_s")) & (F.col("_bucket") == F.col("_b")))
    placed = placed.withColumn("_dealt", F.col("_before") + F.sum("_size").over(within))
    in_time = F.transform(F.sequence(F.lit(0), F.lit(epochs - 1)), lambda e: (
        e * F.col("_source_size") + F.col("_dealt") - F.col("_size") / 2 < F.col("_target")).cast("int"))
    return placed.withColumn("_copies", F.aggregate(in_time, F.lit(0), lambda a, b: a + b)).drop(
        "_s", "_b", "_before", "_order", "_bucket")


def mix_sources(spark: SparkSession, docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """The mix itself, a row per copy in the order of virtual finish times; columns stay as they are."""
    planned = schedule(spark, docs, weights, **options)
    copies = planned.where("_copies > 0").withColumn("_epoch", F.explode(F.sequence(F.lit(1), "_copies")))
    finish = ((F.col("_epoch") - 1) * F.col("_source_size") + F.col("_dealt")) / F.col("_weight")
    return copies.orderBy(finish).select(*(F.col(f"`{c}`") for c in docs.columns))


def cyclic_weights(docs: DataFrame, source_col: str = "source", cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ... ``cycle``, and again, for the sources in code-point order, null last."""
    sources = docs.select(F.col(source_col).alias("source")).distinct()
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", (rank - 1) % cycle + 1)
