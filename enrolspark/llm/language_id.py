"""Tell the language of texts with Bloom filters whose slots hold a bit for every language.

The filters of all languages lie side by side: a slot is a mask with one bit for each language. An
n-gram's masks, combined with AND, name all languages that contain it. Each language's hits in a
text are counted, corrected for its filter's false positives, and the language with most of them
wins. N-grams are stretches of bytes of the letters, with one space between words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from .words import LOWER, NON_WORD, mix, slices

#: Bytes in an n-gram.
SIZE = 4
#: A language contains an n-gram that makes up this share of its n-grams at least, which bounds
#: their number, and that is not this many times as frequent in another language.
LEAST_SHARE, RIVAL = 1 / 50_000, 8
#: Hash functions of a filter, and slots for each n-gram in it.
HASHES, ROOM = 2, 8
UNKNOWN = "und"

_U = np.uint64
#: Bytes that stand between words: digits count as such here.
_BREAK = NON_WORD.copy()
_BREAK[0x30:0x3A] = True


class Filters(NamedTuple):
    """Filters of all languages, in blocks of 64 languages."""

    languages: list[str]
    #: (block, slot): a bit for each language.
    masks: np.ndarray
    #: Chance of each language that an n-gram that it lacks is found all the same.
    false: np.ndarray


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all n-grams, and the number of the text that each is from."""
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    off = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + n + 1]
    raw = texts.buffers()[2]
    data = (np.frombuffer(raw, np.uint8) if raw else np.empty(0, np.uint8))[off[0]: off[-1]]
    # A space before every text and one after the last; of several in a row one is left.
    data = np.append(np.insert(LOWER[data], off[:-1] - off[0], 0x20), np.uint8(0x20))
    doc = np.append(np.repeat(np.arange(n), np.diff(off) + 1), n)
    space = _BREAK[data]
    data[space] = 0x20
    keep = ~space
    keep[1:] |= ~space[:-1]
    keep[:1] = True
    data, doc, space = data[keep].astype(np.uint64), doc[keep], space[keep]
    if len(data) < SIZE:
        return data[:0], doc[:0]
    n = len(data) - SIZE + 1
    code, inner = np.zeros(n, np.uint64), np.zeros(n, bool)
    for k in range(SIZE):
        code = (code << _U(8)) | data[k:n + k]
        if 0 < k < SIZE - 1:
            inner |= space[k:n + k]
    # Only the first and the last byte can be a space. The first can stem from the text before.
    return code[~inner], doc[1:n + 1][~inner]


def _slots(codes: np.ndarray, size: int) -> list[np.ndarray]:
    code = mix(codes)
    return [((code >> _U(32 * k)) & _U(size - 1)).astype(np.int64) for k in range(HASHES)]


def build_filters(codes: np.ndarray, language: np.ndarray, languages: list[str]) -> Filters:
    """Filters from pairs of an n-gram and the number of a language that contains it."""
    most = int(np.bincount(language, minlength=1).max(initial=1))
    size = 1 << (ROOM * most).bit_length()
    masks = np.zeros((-(-len(languages) // 64), size), np.uint64)
    for at in _slots(codes, size):
        np.bitwise_or.at(masks, (language // 64, at), _U(1) << (language % 64).astype(np.uint64))
    full = np.array([(masks[k // 64] >> _U(k % 64) & _U(1)).mean() for k in range(len(languages))])
    return Filters(languages, masks, full ** HASHES)


def predict(filters: Filters, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Number of the likeliest language of each text, and its part of all languages' hits."""
    codes, doc = ngrams(texts)
    total = np.maximum(np.bincount(doc, minlength=len(texts)), 1)
    slots = _slots(codes, filters.masks.shape[1])
    hits = np.empty((len(filters.languages), len(texts)))
    for block, masks in enumerate(filters.masks):
        found = masks[slots[0]]
        for at in slots[1:]:
            found &= masks[at]
        for k in range(64 * block, min(64 * block + 64, len(hits))):
            hits[k] = np.bincount(doc[(found >> _U(k % 64) & _U(1)).astype(bool)], minlength=len(texts))
    false = filters.false[:, None]
    share = np.clip((hits / total - false) / (1 - false + 1e-12), 0, 1)
    best = share.argmax(0)
    return best, share.max(0) / np.maximum(share.sum(0), 1e-12)


def fit_languages(spark: SparkSession, docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Filters:
    """Learn the filters from all rows that have a text and a language.

    Tasks count the n-grams of their rows. The driver program receives n-grams that make up at
    least ``LEAST_SHARE`` of a language, so their number is bounded, however many texts there are.
    """
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    rows = docs.select(F.col(f"`{lang_col}`").cast("string").alias("lang"),
                       F.col(f"`{text_col}`").cast("string").alias("text")).where("lang is not null and text is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: dict[str, int] = {}
        held: dict[int, tuple[np.ndarray, np.ndarray]] = {}

        def flush():
            for k, name in enumerate(names):
                if k in held:
                    codes, counts = held.pop(k)
                    for a in range(0, len(codes), 100_000):
                        part = codes[a: a + 100_000].astype(np.int64)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([name] * len(part)), pa.array(part), pa.array(counts[a: a + 100_000])],
                            ["lang", "code", "count"])

        for batch in batches:
            for part in slices(batch, "text"):
                codes, doc = ngrams(part["text"])
                of = np.array([names.setdefault(x, len(names)) for x in part["lang"].to_pylist()])[doc]
                for k in np.unique(of).tolist():
                    new, counts = np.unique(codes[of == k], return_counts=True)
                    if k in held:
                        new, back = np.unique(np.concatenate([held[k][0], new]), return_inverse=True)
                        counts = np.bincount(back, np.concatenate([held[k][1], counts])).astype(np.int64)
                    held[k] = new, counts
                if sum(len(x) for x, _ in held.values()) > 2_000_000:
                    yield from flush()
        yield from flush()

    counts = rows.mapInArrow(count, "lang string, code long, count long").groupBy("lang", "code").agg(
        F.sum("count").alias("count"))
    counts = counts.checkpoint()
    total = {r.lang: r.total for r in counts.groupBy("lang").agg(F.sum("count").alias("total")).collect()}
    languages = sorted(total, key=lambda x: (-total[x], x))  # the most frequent one wins ties
    if not languages:
        return Filters([], np.zeros((0, 1), np.uint64), np.zeros(0))
    totals = spark.createDataFrame([(x, k, total[x]) for k, x in enumerate(languages)], "lang string, k int, total long")
    shares = counts.join(F.broadcast(totals), "lang").select("code", "k", (F.col("count") / F.col("total")).alias("share"))
    known = shares.where(F.col("share") >= LEAST_SHARE).groupBy("code").agg(
        F.max("share").alias("most"), F.collect_list(F.struct("k", "share")).alias("by"))
    found = known.select("code", F.explode(F.filter("by", lambda x: x["share"] * RIVAL >= F.col("most"))).alias("x"))
    pairs = found.select("code", F.col("x.k").alias("k")).toArrow()
    return build_filters(pairs["code"].to_numpy().astype(np.uint64), pairs["k"].to_numpy().astype(np.int64), languages)


def identify_languages(spark: SparkSession, docs: DataFrame, filters: Filters, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """The language of every document, from the whole text.

    Returns a row for each row of ``docs``, repeated ones included: the id as it is, ``lang_pred``
    and ``score`` from 0 to 1. Texts that are null or hold no letter, and all texts if nothing was
    learned, get ``und`` and 0. A text with letters but no known n-gram gets the most frequent
    language and 0. Other columns are neither read nor returned.
    """
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    text = F.col(f"`{text_col}`").cast("string")
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.when(text.rlike(r"\p{L}"), text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    shared = spark.sparkContext.broadcast(filters)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = shared.value
        names = np.array([*filters.languages, UNKNOWN], object)
        for batch in batches:
            for part in slices(batch, "text"):
                known = part["text"].is_valid().to_numpy(zero_copy_only=False)
                if filters.languages:
                    best, score = predict(filters, part["text"])
                else:
                    best, score, known = np.zeros(len(known), int), np.zeros(len(known)), known & False
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array(names[np.where(known, best, -1)], pa.string()),
                     pa.array(np.where(known, score, 0.0))], ["id", "lang_pred", "score"])

    return rows.mapInArrow(identify, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)
