"""Score text quality from trusted good documents and unlabelled web text.

Positive-unlabelled learning: a small network minimises the non-negative unbiased risk, which
needs good examples, a sample of all text and the share of good documents in it (the class
prior). Rejected documents only serve to estimate that share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from .sampling import bounded_sample
from .words import scan, slices

#: Labelled good documents and unlabelled documents that the model is fitted on, at most.
POSITIVES, UNLABELLED = 20_000, 20_000
HIDDEN, STEPS, BATCH, RATE = 24, 3000, 512, 5e-3

_GROUPS = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "#*$%&", "|", "<>{}[]=_/\\~^", "!?", ".", ",;:",
           "\n", " \t\r", "aeiou"]
_CLASS = np.full(256, len(_GROUPS), np.int64)
for _i, _chars in enumerate(_GROUPS):
    _CLASS[[*_chars.encode()]] = _i
_CLASS[0x80:] = len(_GROUPS) + 1
_CLASSES = len(_GROUPS) + 2
FEATURES = _CLASSES + 6


def features(texts: pa.Array) -> np.ndarray:
    """Style of each text: shares of kinds of characters, word lengths and repeats. No words."""
    words = scan(texts, lower=False)
    n = len(words.offsets) - 1
    owner = np.repeat(np.arange(n) * _CLASSES, np.diff(words.offsets))
    size = np.maximum(np.diff(words.offsets), 1)
    shares = np.bincount(owner + _CLASS[words.data], minlength=n * _CLASSES).reshape(n, _CLASSES) / size[:, None]
    count = np.diff(words.first)
    some = np.maximum(count, 1)
    again = np.zeros(len(words.hash), bool)
    again[1:] = (words.hash[1:] == words.hash[:-1]) & (words.doc[1:] == words.doc[:-1])
    order = np.lexsort((words.hash, words.doc))
    h, d = words.hash[order], words.doc[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (d[1:] != d[:-1])
    length = words.end - words.start
    by_doc = lambda w: np.bincount(words.doc, w, n) / some
    # Long texts repeat more words, so distinct words are set against the square root of their number.
    return np.column_stack([
        np.sqrt(shares), np.log1p(count), np.log1p(size), by_doc(length), by_doc((length > 12).astype(float)),
        by_doc(again.astype(float)), np.log1p(np.bincount(d[new], minlength=n)) - np.log1p(count)])


def _forward(w: list[np.ndarray], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    h = np.tanh(x @ w[0] + w[1])
    return h, h @ w[2] + w[3]


def fit(good: np.ndarray, any_: np.ndarray, prior: float, seed: int = 0) -> dict:
    """Fit the network with the non-negative risk and the logistic loss.

    risk = prior * E[loss(good, +)] + max(0, E[loss(any, -)] - prior * E[loss(good, -)]).
    Where the second part gets negative, its gradient is turned round, which undoes overfitting.
    """
    rng = np.random.default_rng(seed)
    mean, spread = any_.mean(0), any_.std(0) + 1e-3
    good, any_ = (good - mean) / spread, (any_ - mean) / spread
    w = [rng.normal(0, FEATURES ** -0.5, (FEATURES, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(())]
    m, v = [np.zeros_like(x) for x in w], [np.zeros_like(x) for x in w]
    for t in range(1, STEPS + 1):
        p, u = good[rng.integers(len(good), size=BATCH)], any_[rng.integers(len(any_), size=BATCH)]
        x = np.clip(np.concatenate([p, u]), -8, 8)
        h, z = _forward(w, x)
        s = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        minus = np.logaddexp(0, z)  # loss of calling a document bad
        negative = minus[BATCH:].mean() - prior * minus[:BATCH].mean()
        up = np.concatenate([prior * (s[:BATCH] - 1), np.zeros(BATCH)]) / BATCH
        down = np.concatenate([-prior * s[:BATCH], s[BATCH:]]) / BATCH
        g = up + down if negative >= 0 else -down
        gh = np.outer(g, w[2]) * (1 - h * h)
        for i, grad in enumerate([x.T @ gh + 1e-4 * w[0], gh.sum(0), h.T @ g + 1e-4 * w[2], g.sum()]):
            m[i] = 0.9 * m[i] + 0.1 * grad
            v[i] = 0.999 * v[i] + 0.001 * grad ** 2
            w[i] = w[i] - RATE * (1 - t / STEPS) * (m[i] / (1 - 0.9 ** t)) / (np.sqrt(v[i] / (1 - 0.999 ** t)) + 1e-8)
    return {"w": w, "mean": mean, "spread": spread}


def predict(model: dict, x: np.ndarray) -> np.ndarray:
    z = _forward(model["w"], np.clip((x - model["mean"]) / model["spread"], -8, 8))[1]
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            x = pa.FixedSizeListArray.from_arrays(pa.array(features(part["text"]).ravel()), FEATURES)
            yield pa.RecordBatch.from_arrays([x.cast(pa.list_(pa.float64()))], ["x"])


def _collect(rows: DataFrame) -> np.ndarray:
    found = rows.mapInArrow(_describe, "x array<double>").collect()
    return np.array([r.x for r in found], float).reshape(-1, FEATURES)


def fit_quality_model(spark: SparkSession, docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text") -> dict | None:
    """Fit on ``docs`` with ``labels`` (``id_col`` and ``quality`` 1 or 0); None without a good one.

    The ids only serve to pick a bounded sample and to find its texts.
    """
    ship_package(spark)
    texts = docs.select(id_col, F.col(text_col).cast("string").alias("text")).where(F.col(id_col).isNotNull())
    labels = labels.where("quality in (0, 1)").select(id_col, "quality").dropDuplicates([id_col])
    good_ids = bounded_sample(labels.where("quality = 1").select(id_col), id_col, POSITIVES)
    prior = labels.agg(F.avg("quality")).first()[0]
    if not prior:
        return None
    good = _collect(texts.join(F.broadcast(good_ids), id_col, "left_semi").select("text"))
    sample = _collect(bounded_sample(texts, id_col, UNLABELLED).select("text"))
    return fit(good, sample, min(float(prior), 0.999)) if len(good) else None


def score_quality(spark: SparkSession, docs: DataFrame, model: dict | None, text_col: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1; higher is better. Null texts score as empty ones; 0.5 without a model."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    docs = docs.withColumns({text_col: F.col(text_col).cast("string"), "score": F.lit(0.5)})
    if model is None:
        return docs
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                found = pa.array(predict(shared.value, features(part[text_col])))
                yield pa.RecordBatch.from_arrays(
                    [found if n == "score" else part.column(i) for i, n in enumerate(part.schema.names)],
                    part.schema.names)

    return docs.mapInArrow(score, docs.schema)
