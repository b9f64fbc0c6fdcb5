"""Fixed quota windows of keys with very many hits, worked out by several tasks.

A window opens at a key's first hit and again at its first hit at or after the window's end, so
where windows open depends on all hits before. A key's time is therefore cut into slices. For every
hit that could open the first window of a slice, a task finds the last window that opens in the slice.
Chaining these short summaries gives each slice its start, and then all slices place their hits in
parallel. Hits at the same millisecond count as one here, so the clock bounds the size of a slice.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Windows in a slice.
SLICE = 4
NONE = -(1 << 62)


def last_openings(times: np.ndarray, window_ms: int) -> np.ndarray:
    """For each of the sorted times, the last window that opens in the array if one opens there."""
    following = np.append(np.searchsorted(times, times + window_ms), len(times))
    last = np.where(following[:-1] == len(times), np.arange(len(times)), following[:-1])
    while True:  # every round doubles the number of windows passed over
        new = last[last]
        if (new == last).all():
            return times[last]
        last = new


def summarise(times: np.ndarray, begin: int, window_ms: int) -> tuple[np.ndarray, np.ndarray]:
    """Hits that can open the first window of the slice from ``begin`` on, and the last window then.

    Neighbours with the same last window are merged into the latest of them.
    """
    can = times[: np.searchsorted(times, begin + window_ms) + 1]
    last = last_openings(times, window_ms)[: len(can)]
    keep = np.append(last[1:] != last[:-1], True)
    return can[keep], last[keep]


def openings(times: np.ndarray, before: int, window_ms: int) -> np.ndarray:
    """The window of each time, where ``before`` is the last one that opened earlier."""
    out, at = np.full(len(times), before), int(np.searchsorted(times, before + window_ms))
    while at < len(times):
        end = int(np.searchsorted(times, times[at] + window_ms))
        out[at:end] = times[at]
        at = end
    return out


def window_starts(hits: DataFrame, key: str, window_ms: int) -> DataFrame:
    """Add ``window_start_ms`` to hits with ``key`` (never null) and ``ts_ms``."""
    kind = hits.schema[key].dataType.simpleString()
    times = hits.select(F.col(key).alias("k"), "ts_ms", F.expr(f"ts_ms div {SLICE * window_ms}").alias("slice")).distinct()

    def summary(group: pd.DataFrame) -> pd.DataFrame:
        entry, last = summarise(np.sort(group["ts_ms"].to_numpy()), int(group["slice"].iloc[0]) * SLICE * window_ms, window_ms)
        return pd.DataFrame({"k": group["k"].iloc[0], "slice": group["slice"].iloc[0], "entry": entry, "last": last})

    def chain(group: pd.DataFrame) -> pd.DataFrame:
        before, out = NONE, []
        for s, rows in group.sort_values(["slice", "entry"]).groupby("slice"):
            out.append((group["k"].iloc[0], s, before))
            at = int(np.searchsorted(rows["entry"].to_numpy(), before + window_ms))
            before = before if at == len(rows) else int(rows["last"].iloc[at])
        return pd.DataFrame(out, columns=["k", "slice", "before"])

    def place(group: pd.DataFrame) -> pd.DataFrame:
        t = np.sort(group["ts_ms"].to_numpy())
        return pd.DataFrame({"k": group["k"].iloc[0], "ts_ms": t, "start": openings(t, int(group["before"].iloc[0]), window_ms)})

    begins = times.groupBy("k", "slice").applyInPandas(summary, f"k {kind}, slice long, entry long, last long") \
        .groupBy("k").applyInPandas(chain, f"k {kind}, slice long, before long")
    placed = times.join(begins, ["k", "slice"]).groupBy("k", "slice").applyInPandas(place, f"k {kind}, ts_ms long, start long")
    return hits.join(placed.select(F.col("k").alias(key), "ts_ms", F.col("start").alias("window_start_ms")), [key, "ts_ms"])
