"""Pick rows: bounded samples for fitting small models, and filters on costly conditions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PARTS = 1 << 30


def bounded_sample(rows: DataFrame, key: str | list[str], limit: int) -> DataFrame:
    """About ``limit`` rows at most, picked by the hash of ``key``: the same ones in every run.

    All rows are returned if there are no more than ``limit``. Rows with equal keys are picked
    together. Where ids can be null or repeated, the key needs the text as well.
    """
    total = rows.count()
    if total <= limit:
        return rows
    return rows.where(F.pmod(F.xxhash64(*([key] if isinstance(key, str) else key)), F.lit(_PARTS)) < int(_PARTS * limit / total))


def keep_rows(rows: DataFrame, condition: Column) -> DataFrame:
    """``where`` for conditions on columns that are costly to compute.

    Spark moves a plain filter below the columns that it reads, and computes them again for
    each mention. It can't move one below a generator.
    """
    flag = F.explode_outer(F.when(condition, F.array(F.lit(True))))
    return rows.select("*", flag.alias("_keep")).where("_keep").drop("_keep")
