"""Join documents whose sets of word n-grams have a Jaccard similarity over a threshold.

Candidates are pruned the Bayesian way: two documents' MinHash values are compared a few at a
time, and the pair is dropped as soon as the posterior probability that its similarity reaches
the threshold falls below a tolerance. What is left is verified exactly on the n-gram sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import ensure_checkpoint, ship_package
from .words import Words, mix, scan, slices

SHINGLE = 5
THRESHOLD = 0.8
#: 25 bands of 5 values: a pair at similarity 0.8 shares none with probability 5e-5.
BANDS, ROWS = 25, 5
HASHES = BANDS * ROWS
#: MinHash values seen before each pruning decision, and the posterior below which a pair goes.
STEPS, TOLERANCE = (25, 50, 125), 1e-7
#: A group of possible copies is compared in blocks of about so many documents or characters.
BLOCK_DOCS, BLOCK_CHARS = 2000, 16_000_000

_U = np.uint64
_MULTIPLY = (mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | _U(1)).astype(np.uint32)
_ADD = mix(np.arange(1001, HASHES + 1001, dtype=np.uint64)).astype(np.uint32)


def shingles(words: Words, n: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-word shingles of each text, and the index of each text's first one.

    A text of fewer than n words, but not none, has one shingle: all of its words.
    """
    counts = np.diff(words.first)
    h, size = words.hash, len(words.hash)
    code = np.zeros(size, np.uint64)
    for k in range(min(n, size)):
        code[: size - k] = mix(code[: size - k] + h[k:] + _U(k + 1))
    keep = np.ones(size, bool)
    for k in range(1, n):  # a window must end within its own text
        keep[words.first[1:][counts >= k] - k] = False
    for d in np.flatnonzero((counts > 0) & (counts < n)):
        a, b = words.first[d], words.first[d + 1]
        whole = np.zeros(1, np.uint64)
        for x in h[a:b]:
            whole = mix(whole * _U(3) + x)
        keep[a], code[a] = True, whole[0]
    return code[keep], np.concatenate([[0], np.cumsum(keep)])[words.first]


def minhashes(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """MinHash signatures, one row per text; texts without shingles get zeros."""
    out = np.zeros((len(first) - 1, HASHES), np.uint32)
    some = np.flatnonzero(np.diff(first))
    if len(some):
        low = (codes >> _U(32)).astype(np.uint32)
        for k in range(HASHES):
            out[some, k] = np.minimum.reduceat(low * _MULTIPLY[k] + _ADD[k], first[some])
    return out


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text by its band keys: null if it has no words."""
    for batch in batches:
        for part in slices(batch, "text"):
            codes, first = shingles(scan(part["text"]))
            sig = minhashes(codes, first).astype(np.uint64)
            keys = np.zeros((len(sig), BANDS), np.uint64)
            for r in range(ROWS):
                keys = mix(keys + sig[:, r::ROWS] + np.arange(1, BANDS + 1, dtype=np.uint64))
            none = np.diff(first) == 0
            offsets = pa.array(np.arange(len(sig) + 1, dtype=np.int32) * BANDS,
                               mask=np.append(none, False))
            bands = pa.ListArray.from_arrays(offsets, pa.array(keys.view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays([part["key"], part["id"], part["chars"], bands],
                                             ["key", "id", "chars", "bands"])


def least_matches(seen: int, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> int:
    """Fewest equal values among ``seen`` that keep a pair.

    With a uniform prior, the similarity after m of n equal values follows Beta(m+1, n-m+1);
    its tail over the threshold equals P(Binomial(n+1, threshold) <= m).
    """
    total = 0.0
    for m in range(seen + 1):
        total += comb(seen + 1, m) * threshold ** m * (1 - threshold) ** (seen + 1 - m)
        if total >= tolerance:
            return m
    return seen


def _links(left: np.ndarray, right: np.ndarray, codes: np.ndarray, first: np.ndarray,
           same: bool, threshold: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each document of ``left``, the documents of ``right`` that are similar enough."""
    sig = minhashes(codes, first)
    need = [(n, least_matches(n, threshold)) for n in STEPS]
    doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
    pairs = np.unique(np.stack([codes, doc.astype(np.uint64)], 1), axis=0)
    size = np.bincount(pairs[:, 1].astype(np.int64), minlength=len(first) - 1)
    _, term, often = np.unique(pairs[:, 0], return_inverse=True, return_counts=True)
    shared = often[term] > 1  # an n-gram of one document can't be common to two
    place = (np.cumsum(often > 1) - 1)[term[shared]]
    width = int((often > 1).sum()) // 64 + 1
    bits = np.zeros((len(first) - 1, width), np.uint64)
    np.bitwise_or.at(bits, (pairs[shared, 1].astype(np.int64), place // 64),
                     _U(1) << (place % 64).astype(np.uint64))
    for i, a in enumerate(left):
        others = right[i + 1:] if same else right
        equal, seen = np.zeros(len(others), np.int32), 0
        for n, least in need:
            equal = equal + (sig[others, seen:n] == sig[a, seen:n]).sum(1)
            others, equal, seen = others[equal >= least], equal[equal >= least], n
        both = np.bitwise_count(bits[others] & bits[a]).sum(1).astype(np.int64)
        yield a, others[both >= threshold * (size[a] + size[others] - both) - 1e-9]


def _compare(threshold: float):
    """Compare the documents of one pair of blocks; a row per document with its links' sums."""
    def compare(group: pa.Table) -> pa.Table:
        parts = [p for b in group.to_batches() for p in slices(b, "text", 8 << 20)]
        sets = [shingles(scan(p["text"])) for p in parts]
        codes = np.concatenate([c for c, _ in sets])
        first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(f) for _, f in sets]))])
        node, copies, block = (group[c].to_numpy() for c in ("node", "copies", "block"))
        left, right = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
        same = group["a"][0].as_py() == group["b"][0].as_py()
        root, texts, docs = node.copy(), np.zeros(len(node), np.int64), np.zeros(len(node), np.int64)
        if same or block.min() != block.max():
            for a, found in _links(left, right, codes, first, same, threshold):
                texts[a] += len(found)
                docs[a] += copies[found].sum()
                texts[found] += 1
                docs[found] += copies[a]
                roots = np.unique(root[np.append(found, a)])
                if len(roots) > 1:
                    root[np.isin(root, roots)] = roots[0]
        return pa.table({"node": node, "root": root, "texts": texts, "docs": docs})
    return compare


def text_classes(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """One row per different text: ``key``, ``class_id``, ``first_id``, ``copies`` and link counts.

    ``key`` is ``md5(text)``. ``class_id`` is the smallest id among all documents that are
    connected by links. ``text_links`` counts the different texts over the threshold, and
    ``links`` the documents that hold them or are copies. Texts without words and null texts
    are not in the result.

    Texts that share a band of MinHash values form rough groups. Each group is compared in
    blocks of bounded size, and a task returns sums and a spanning set of links, never pairs.
    The cost is thus linear except inside a group of different near copies, where every two
    are compared once.
    """
    ensure_checkpoint(spark)
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    text = F.col(text_col).cast("string")
    rows = docs.select(F.md5(text).alias("key"), F.col(id_col).cast("long").alias("id"),
                       F.length(text).cast("long").alias("chars"), text.alias("text")
                       ).where("text is not null")
    signed = rows.mapInArrow(_sign, "key string, id long, chars long, bands array<long>")
    texts = (signed.where("bands is not null").groupBy("key")
             .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"),
                  F.first("chars").alias("chars"), F.first("bands").alias("bands"))
             .withColumn("node", F.monotonically_increasing_id()).checkpoint())
    keys = texts.select("node", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.min("node").alias("least"), F.max("node").alias("most")
                                      ).where("least < most").select("band", "least")
    rough = connected_components(spark, keys.join(shared, "band").select("node", "least"))

    sized = rough.join(texts.select("key", "node", "copies", "chars"), "node").checkpoint()
    blocks = sized.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("chars") / BLOCK_CHARS)).alias("blocks"))
    placed = (sized.join(blocks, "component")
              .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
              .select("key", "node", "copies", "component", "block",
                      F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
              .select("key", "node", "copies", "component", "block",
                      F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b")))
    bodies = rows.select("key", "text").join(
        sized.select("key"), "key", "left_semi").dropDuplicates(["key"])
    found = (placed.join(bodies, "key").groupBy("component", "a", "b")
             .applyInArrow(_compare(threshold), "node long, root long, texts long, docs long")
             .checkpoint())
    merged = connected_components(spark, found.select("node", "root"))
    sums = found.groupBy("node").agg(F.sum("texts").alias("text_links"), F.sum("docs").alias("docs"))
    labelled = (texts.drop("bands", "chars").join(sums, "node", "left").join(merged, "node", "left")
                .withColumn("component", F.coalesce("component", "node")))
    least = labelled.groupBy("component").agg(F.min("first_id").alias("class_id"))
    return labelled.join(least, "component").select(
        "key", "class_id", "first_id", "copies",
        F.coalesce("text_links", F.lit(0)).alias("text_links"),
        (F.coalesce("docs", F.lit(0)) + F.col("copies") - 1).alias("links"))


def ngram_join(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id",
               text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Class and number of links of every document: ``id_col``, ``class_id``, ``links``, ``text_links``.

    One row per input row. Documents without words (null, empty or white space) link to
    nothing and are their own class. Repeated ids are treated as separate documents.
    """
    classes = text_classes(spark, docs, id_col, text_col, threshold)
    rows = docs.select(F.col(id_col), F.md5(F.col(text_col).cast("string")).alias("key"))
    zero = F.lit(0).cast("long")
    return rows.join(classes, "key", "left").select(
        F.col(id_col), F.coalesce("class_id", F.col(id_col).cast("long")).alias("class_id"),
        F.coalesce("links", zero).alias("links"), F.coalesce("text_links", zero).alias("text_links"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Keep one document of each class, the one with the smallest id; columns stay as they are.

    Documents without words are copies of one another only if their texts are equal; one of
    each such text stays.
    """
    classes = text_classes(spark, docs, id_col, text_col, threshold)
    extra = classes.where("first_id is distinct from class_id").select(F.col("key").alias("__gone"))
    row = F.struct(F.col(id_col).cast("long").alias("__id"), *(F.col(f"`{c}`") for c in docs.columns))
    # Equal texts are reduced before the shuffle, so that a hot text stays small.
    one = docs.groupBy(F.md5(F.coalesce(F.col(text_col).cast("string"), F.lit(""))).alias("__key")
                       ).agg(F.min(row).alias("__row"))
    return one.join(extra, one["__key"] == extra["__gone"], "left_anti").select(
        *(F.col("__row").getField(c).alias(c) for c in docs.columns))
