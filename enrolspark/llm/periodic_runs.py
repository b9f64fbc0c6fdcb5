"""Find stretches of words that repeat with a period, such as ``a b c a b c a b``.

A square is a passage followed at once by its copy. Squares with periods of 2b to 4b words are
caught by the completed blocks of b words: the first half of such a square holds one of them. For
every word that follows, the suffix of b words that it completes is compared with the two blocks
that lie 2b to 4b words back. Equal ones are extended to both sides, and squares that touch merge
into one run. Block sizes double, so every word takes part in two comparisons for each size.

numpy makes the comparisons of one block size for all words of a batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from .words import Words, mix, scan, slices

#: Runs of fewer words than this are left out.
MIN_LENGTH = 12

_U = np.uint64


def _double(codes: np.ndarray, size: int) -> np.ndarray:
    """Codes of all stretches of ``2 * size`` words from those of ``size`` words."""
    out = codes * _U(0xD6E8FEB86659FD93)
    out ^= out >> _U(32)
    out[:-size] += codes[size:]
    out *= _U(0xFF51AFD7ED558CCD)
    out ^= out >> _U(29)
    return out


def _caught(codes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``size`` words that occur again, as places and distances."""
    blocks, found = codes[::size], []
    if size == 4:  # the shortest periods: stretches of twelve words hold a block of four in any case
        for p in (1, 2, 3):
            again = codes[p::size]
            at = np.flatnonzero(blocks[:len(again)] == again)
            found.append((at * size, np.full(len(at), p)))
    rows = len(codes) // size
    later = codes[:rows * size].reshape(rows, size)
    for back in (2, 3):
        block, shift = np.nonzero(later[back:] == blocks[:max(rows - back, 0), None])
        found.append((block * size, back * size + shift))
    start, period = (np.concatenate(x) for x in zip(*found))
    return start, period


def find_runs(codes: np.ndarray, longest: int, min_length: int = MIN_LENGTH) -> np.ndarray:
    """All runs as rows (start, length, period), by start and period.

    A run has ``min_length`` words and two periods at least, its period is the smallest one, and
    no neighbouring word extends it. ``codes`` are the words' hashes; ``longest`` is the length of
    the longest text among them. Texts are kept apart by codes that occur once.
    """
    if min_length < 12:
        raise ValueError("runs of under 12 words are not supported")
    top = 1 << max(2, longest.bit_length())
    n = -(-(len(codes) + 1) // top) * top if len(codes) > top else top
    padded = np.zeros(n, np.uint64)
    padded[:len(codes)] = codes
    padded[len(codes):] = mix(np.arange(1, n - len(codes) + 1, dtype=np.uint64) * _U(2))
    levels, size, runs = [padded], 1, []
    while 4 * size <= max(longest, 8):
        levels.append(_double(levels[-1], size))
        size *= 2
        start, period = _caught(levels[-1], size)
        order = np.lexsort((start, period))
        start, period = start[order], period[order]
        # Blocks that follow each other belong to one run: only its ends need a closer look.
        new = np.ones(len(start) + 1, bool)
        new[1:-1] = (np.diff(period) != 0) | (np.diff(start) != size)
        first, end, period = start[new[:-1]], start[new[1:]] + size, period[new[:-1]]
        for k in range(len(levels) - 2, -1, -1):
            step, code = 1 << k, levels[k]
            before = np.maximum(first - step, 0)
            first = np.where((first >= step) & (code[before] == code[before + period]), before, first)
            end = np.where(code[end] == code[end + period], end + step, end)
        length = end + period - first
        keep = length >= np.maximum(min_length, 2 * period)
        runs.append(np.stack([first, length, period], 1)[keep])
    found = np.concatenate(runs) if runs else np.empty((0, 3), np.int64)
    # A multiple of a run's period catches the same stretch again; the smallest comes first.
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    same = np.zeros(len(found), bool)
    same[1:] = (found[1:, :2] == found[:-1, :2]).all(1)
    found = found[~same]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _join(words: Words, keep: np.ndarray) -> pa.Array:
    """Texts of the kept words, joined by one space."""
    size = np.where(keep, words.end - words.start, 0)
    edges = np.zeros(len(words.data) + 1, np.int8)
    edges[words.start[keep]] += 1
    edges[words.end[keep]] -= 1
    data = words.data[np.cumsum(edges[:-1], dtype=np.int8).astype(bool)]
    kept = np.flatnonzero(keep)
    doc = words.doc[kept]
    inner = np.flatnonzero(doc[1:] == doc[:-1])  # kept words that another one of the text follows
    data = np.insert(data, np.cumsum(size[kept])[inner], 0x20)
    texts = len(words.first) - 1
    length = np.bincount(words.doc, size, texts) + np.bincount(doc[inner], minlength=texts)
    offsets = np.concatenate([[0], np.cumsum(length.astype(np.int64))])
    return pa.LargeStringArray.from_buffers(texts, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data)))


def collapse(texts: pa.Array, min_length: int = MIN_LENGTH) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Runs of every text, the texts without repeats, and their numbers of words."""
    words = scan(texts, lower=False)
    n = len(words.first) - 1
    # One code that occurs nowhere else stands after each text.
    codes = np.insert(words.hash, words.first[1:], mix(np.arange(n, dtype=np.uint64) * _U(2) + _U(1)))
    size = np.diff(words.first)
    runs = find_runs(codes, int(size.max(initial=0)), min_length)
    origin = words.first[:-1] + np.arange(n)
    doc = np.searchsorted(origin, runs[:, 0], "right") - 1
    # Everything after a run's first period goes.
    at = runs[:, 0] - doc
    drop = np.zeros(len(words.hash) + 1, np.int64)
    np.add.at(drop, at + runs[:, 2], 1)
    np.add.at(drop, at + runs[:, 1], -1)
    fields = [pa.array(x) for x in (runs[:, 0] - origin[doc], runs[:, 1], runs[:, 2])]
    lists = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(doc, np.arange(n + 1)), pa.int32()),
        pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
    return lists, _join(words, np.cumsum(drop[:-1]) == 0), size


def periodic_runs(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_length: int = MIN_LENGTH) -> DataFrame:
    """Periodic runs of every document, and its text without the repeats.

    Returns a row for each row of ``docs``, repeated ones included: the id as it is (null stays
    null), ``n_words``, ``runs`` as structs of ``start`` (word number from 0), ``length`` and
    ``period``, and ``collapsed``: all words but those after the first period of a run, joined by
    one space. Words are what white space separates. Null texts and texts without words have no
    runs and an empty ``collapsed``. Other columns are neither read nor returned.
    """
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                runs, collapsed, size = collapse(part["text"], min_length)
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array(size, pa.int64()), runs, collapsed.cast(pa.string())],
                    ["id", "n_words", "runs", "collapsed"])

    return rows.mapInArrow(find, f"id {kind}, n_words long, runs array<struct<start: long, length: long, "
                                 "period: long>>, collapsed string").withColumnRenamed("id", id_col)
