"""Place documents in shards by a lookup table that shards fill in turns.

Every shard prefers the slots of a prime-sized table in an order of its own. The shards take
turns, and each claims its next free slot. All shards so get the same number of slots, give or
take one, and few slots change hands when a shard is added or removed.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A prime number, far above the number of shards.
SLOTS = 65_537
SHARDS = 64


def fill_table(names: list[str], slots: int = SLOTS) -> list[int]:
    """The index of the shard that owns each slot."""
    if not 0 < len(names) <= slots:
        raise ValueError(f"the number of shards must be from 1 to {slots}")
    at, step = [], []
    for name in names:
        h = hashlib.sha256(name.encode()).digest()
        at.append(int.from_bytes(h[:8]) % slots)
        step.append(int.from_bytes(h[8:16]) % (slots - 1) + 1)
    owner, free = [-1] * slots, slots
    while free:
        for i in range(min(len(names), free)):
            while owner[at[i]] >= 0:
                at[i] = (at[i] + step[i]) % slots
            owner[at[i]] = i
            free -= 1
    return owner


def assign_shards(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id",
                  names: list[str] | None = None, slots: int = SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` (a name's index) to every row; the table of ``slots`` rows is broadcast.

    Rows with equal ids share a shard. Rows without an id are spread by their other columns. A
    column that is called ``slot`` or ``shard`` already is replaced.
    """
    owner = fill_table(names or [f"shard-{i:05d}" for i in range(SHARDS)], slots)
    table = spark.createDataFrame(list(enumerate(owner)), "_slot long, _shard int")
    docs = docs.drop("slot", "shard")
    key = F.when(F.col(id_col).isNull(), F.xxhash64(*(F.col(f"`{c}`") for c in docs.columns))
                 ).otherwise(F.xxhash64(F.col(id_col)))
    placed = docs.withColumn("slot", F.pmod(key, F.lit(slots)))
    return placed.join(F.broadcast(table), F.col("slot") == F.col("_slot")).select(
        *(F.col(f"`{c}`") for c in docs.columns), "slot", F.col("_shard").alias("shard"))
