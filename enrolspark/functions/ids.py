"""Checks of raw numeric text: path ids and form ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import trim_ws

MAX_PATH_ID = 2147483647


def path_id(c: Column) -> Column:
    """The id in a raw path segment, or null when it is not valid.

    Valid: ASCII digits only (no sign, point, exponent or space), value from 1
    to 2,147,483,647; leading zeros are allowed ('007' is 7).
    """
    digits = F.regexp_replace(c, r"^0+", "")
    ok = c.rlike(r"^[0-9]+\z") & (F.length(digits) >= 1) & (F.length(digits) <= 10)
    v = F.when(ok, digits.cast("long"))
    return F.when((v >= 1) & (v <= MAX_PATH_ID), v)


def number(c: Column) -> Column:
    """Numeric value of decimal text, trimmed of all white space, else null.

    The cast alone would also take type suffixes, as in '7d'.
    """
    t = trim_ws(c)
    return F.when(t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"), t.try_cast("double"))


def whole_number(c: Column) -> Column:
    """Numeric value of trimmed text that reads as a whole number, else null.

    '1e2' gives 100 and ' 7 ' gives 7; '1.5', 'abc' and '' give null. Text is
    read as a double first, as a loosely typed form value is, then checked to
    be integral and within the long range.
    """
    d = number(c)
    ok = d.isNotNull() & (d == F.floor(d)) & (F.abs(d) < F.lit(9.2e18))
    return F.when(ok, d.cast("long"))
