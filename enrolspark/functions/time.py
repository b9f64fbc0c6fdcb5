"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def slice_cuts(rows: DataFrame, size: int) -> list[int]:
    """Times that cut ``rows``, by their ``ts_ms``, into slices of about ``size`` rows; none for fewer rows."""
    parts = -(-rows.count() // size)
    return [int(x) for x in rows.approxQuantile("ts_ms", [i / parts for i in range(1, parts)], 0.1 / parts)] if parts > 1 else []


def slice_number(cuts: list[int]) -> Column:
    """The slice, counted from 0, that the time ``ts_ms`` of a row is in."""
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda x: x < F.col("ts_ms"))) if cuts else F.lit(0)
