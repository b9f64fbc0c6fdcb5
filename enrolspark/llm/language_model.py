"""Score texts with a language model: word frequencies mixed with causal self-attention.

A word's probability is the mean of two estimates. One is its smoothed frequency in all training
texts. The other comes from a small attention network that reads subword ids, so that it also
knows words that no training text has, and their context. The network predicts the class of the
next subword; within a class, subwords keep their relative frequency. These frequencies, and the
neighbours by which subwords form classes and get their embeddings, are counted in all training
texts. The network's weights are fitted on all of them too: each task goes on from the same weights
with its own texts, and the mean of the tasks' weights is where the next round starts.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import ensure_checkpoint, new_output_dir, ship_package
from .words import Words, scan, slices

#: The most frequent words, so many at most, are broadcast with their counts; those of all others
#: come by a join.
FREQUENT = 200_000
WIDTH, HIDDEN, CLASSES = 16, 32, 64
#: Subwords in a window and new ones in each: every one is scored once, with context before it.
WINDOW, STRIDE = 48, 32
#: Windows in a step of the fit, and its first step size, which falls as a task takes more steps.
BATCH, RATE = 16, 5e-3
#: The first round learns from one in so many texts, and the second from all others.
FIRST = 16
#: A small corpus is read again until the network has seen about so many subwords, but not more often than this.
PLACES, REPEATS = 5_000_000, 4
FILE = "word_bpe_49k.json"
#: Neighbours of subwords are counted in so many groups on each side.
GROUPS = 32
#: Stands for the end of a text among the words' hashes.
END = np.int64(-1)
#: How the tokenizer cuts words before it looks for subwords, and the same for words of plain characters.
CUTS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
PLAIN, PIECES = re.compile(r"[!-&(-;=-@\[-~]+"), re.compile(r"[a-z]+|[0-9]|[^a-z0-9]+")


class Subwords:
    """Subword ids of words. Those of recent words are kept, sorted by the words' hashes."""

    def __init__(self, text: str):
        self.tokenizer = Tokenizer.from_str(text)
        self.size = self.tokenizer.get_vocab_size()
        self.end = self.size - 1
        #: Pieces of plain words repeat much more often than the words, so that each is encoded once.
        self.cuts = json.dumps(CUTS) in text
        #: Nothing needs to be normalised or cut in such pieces.
        self.bare = Tokenizer(self.tokenizer.model)
        self._forget()

    def _forget(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.start, self.count = np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids = np.empty(0, np.int32)
        self.pieces: dict[str, tuple[int, ...]] = {}

    def _learn(self, keys: np.ndarray, texts: list[str]) -> None:
        cut = [PIECES.findall(t) if self.cuts and PLAIN.fullmatch(t) else [t] for t in texts]
        unknown = {p for pieces in cut for p in pieces} - self.pieces.keys()
        plain = {p for p in unknown if self.cuts and PLAIN.fullmatch(p)}
        for tokenizer, new in (self.bare, list(plain)), (self.tokenizer, list(unknown - plain)):
            found = tokenizer.encode(new, is_pretokenized=True, add_special_tokens=False)
            ends = np.cumsum(np.bincount(np.array(found.word_ids, np.int64), minlength=len(new))).tolist()
            ids = found.ids
            self.pieces.update((p, tuple(ids[a:b])) for p, a, b in zip(new, [0, *ends], ends))
        each = [[i for p in pieces for i in self.pieces[p]] for pieces in cut]
        count = np.fromiter(map(len, each), np.int64, len(each))
        empty = np.flatnonzero(count == 0)
        ids = np.insert(np.fromiter(chain.from_iterable(each), np.int32), np.cumsum(count)[empty], self.end - 1)
        count[empty] = 1
        start = len(self.ids) + np.cumsum(count) - count
        at = np.searchsorted(self.keys, keys)
        self.keys, self.start, self.count = (np.insert(old, at, new) for old, new in (
            (self.keys, keys), (self.start, start), (self.count, count)))
        self.ids = np.concatenate([self.ids, ids])

    def of(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each word has."""
        unique, first, back = np.unique(words.hash, return_index=True, return_inverse=True)
        if len(self.ids) > 4_000_000:
            self._forget()
        new = np.flatnonzero(~np.isin(unique, self.keys, assume_unique=True))
        if len(new):
            raw = words.data.tobytes()
            self._learn(unique[new], [raw[a:b].decode() for a, b in zip(
                words.start[first[new]].tolist(), words.end[first[new]].tolist())])
        at = np.searchsorted(self.keys, unique)[back]
        start, count = self.start[at], self.count[at]
        shift = np.repeat(start - (np.cumsum(count) - count), count)
        return self.ids[shift + np.arange(len(shift))], count


def sequences(subwords: Subwords, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts' ids, each with an end before and after; where texts start; sizes of the words."""
    ids, count = subwords.of(words)
    per_text = np.bincount(words.doc, count, len(words.first) - 1).astype(np.int64)
    cuts = np.cumsum(per_text) - per_text
    ids = np.insert(ids, np.concatenate([cuts, cuts + per_text]), subwords.end)
    return ids, np.concatenate([[0], np.cumsum(per_text + 2)]), count


def _encode(shared):
    """Adds ``codes``: all ids of a text, with an end before and after. The first id of each word is inverted."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = Subwords(shared.value)
        for batch in batches:
            for part in slices(batch, "text"):
                words = scan(part["text"])
                ids, first, count = sequences(subwords, words)
                begins = np.cumsum(count) - count + 2 * words.doc + 1
                ids[begins] = ~ids[begins]
                codes = pa.Array.from_buffers(pa.binary(), len(part), [
                    None, pa.py_buffer((first * 4).astype(np.int32)), pa.py_buffer(ids.astype(np.int32))])
                yield part.append_column("codes", codes)
    return encode


def _decode(codes: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What ``sequences`` returned for these texts."""
    cuts = np.frombuffer(codes.buffers()[1], np.int32)[codes.offset: codes.offset + len(codes) + 1] // 4
    ids = np.frombuffer(codes.buffers()[2], np.int32, cuts[-1])[cuts[0]:]
    first = (cuts - cuts[0]).astype(np.int64)
    inner = np.ones(len(ids), bool)
    inner[first[:-1]] = inner[first[1:] - 1] = False
    begins = np.flatnonzero(ids[inner] < 0)
    return ids ^ (ids >> 31), first, np.diff(begins, append=len(ids) - 2 * len(codes))


def neighbours(ids: np.ndarray) -> np.ndarray:
    """A cell for each subword and group of subwords beside it, for all places of a row of ids."""
    before, after = ids[:-1].astype(np.int64), ids[1:].astype(np.int64)
    return np.concatenate([after * 2 * GROUPS + before * 7 % GROUPS, before * 2 * GROUPS + GROUPS + after * 7 % GROUPS])


def _classes(near: np.ndarray, seen: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Group subwords that have like neighbours, by k-means."""
    centres = near[rng.choice(len(near), CLASSES, p=seen / seen.sum())]
    for _ in range(8):
        own = np.argmax(near @ centres.T - (centres ** 2).sum(1) / 2, 1)
        total = np.zeros_like(centres)
        np.add.at(total, own, near * seen[:, None])
        weight = np.bincount(own, seen, CLASSES)
        centres = np.where(weight[:, None] > 0, total / np.maximum(weight, 1e-9)[:, None], centres).astype(np.float32)
    return own


def _times(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    """``x @ w`` as one product of matrices, which is faster than one for each window."""
    return (x.reshape(-1, x.shape[2]) @ w).reshape(*x.shape[:2], -1)


def _attend(w: dict, ids: np.ndarray, skip: int = 0, short: np.ndarray | None = None):
    """What the network knows at each place of (window, place) ids from the places before.

    The first ``skip`` places only give context; the windows ``short`` have none there. Keys come
    before queries in the weights, and a column of ones beside the values adds these up.
    """
    x = w["embed"][ids] + w["place"]
    q = _times(x[:, skip:], w["q"] * np.float32(WIDTH ** -0.5))
    k, v = _times(x, w["k"]), np.ones((*ids.shape, WIDTH + 1), np.float32)
    v[:, :, :WIDTH] = _times(x, w["v"])
    s = k @ q.transpose(0, 2, 1)
    np.exp(np.clip(s, -30, 30, out=s), out=s)
    s *= _MASK[:, skip:]
    if short is not None:
        s[short, :skip] = 0
    a = s.transpose(0, 2, 1) @ v
    total = a[:, :, WIDTH:]
    a = a[:, :, :WIDTH] / total
    return x[:, skip:] + _times(a, w["o"]), (x, q, k, v, s, a, total)


def _predict(w: dict, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Scores of the next class, a column for each row of ``y``, their exponentials with the sums of
    these, and the hidden layer."""
    h = np.maximum(w["w1"].T @ y.T + w["b1"][:, None], 0)
    z = w["w2"].T @ h
    z += w["b2"][:, None]
    z -= z.max(0)
    e = np.exp(z)
    return z, e, e.sum(0), h


_MASK = np.triu(np.ones((WINDOW, WINDOW), np.float32))
#: Weights that are fitted; embeddings come from the subwords' neighbours.
_SHAPES = {"place": (WINDOW, WIDTH), "q": (WIDTH, WIDTH), "k": (WIDTH, WIDTH), "v": (WIDTH, WIDTH), "o": (WIDTH, WIDTH),
           "w1": (WIDTH, HIDDEN), "b1": (HIDDEN,), "w2": (HIDDEN, CLASSES), "b2": (CLASSES,)}


def _named(flat: np.ndarray) -> dict:
    """Views of the weights, which lie in one row."""
    ends = np.cumsum([np.prod(shape) for shape in _SHAPES.values()])
    return {n: part.reshape(shape) for (n, shape), part in zip(_SHAPES.items(), np.split(flat, ends[:-1]))}


def _gradient(w: dict, ids: np.ndarray, following: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Gradient of the mean loss in windows, by the classes that follow each place, where ``known``."""
    y, (x, q, k, v, s, a, total) = _attend(w, ids)
    flat = lambda m, d: m.reshape(-1, m.shape[2]).T @ d.reshape(-1, d.shape[2])
    rows = y.reshape(-1, WIDTH)
    _, dz, sums, h = _predict(w, rows)
    dz /= sums
    dz[following.ravel(), np.arange(len(rows))] -= 1
    dz *= known.ravel() / np.float32(known.sum())
    dh = w["w2"] @ dz
    dh *= h > 0
    dy = (w["w1"] @ dh).T.reshape(y.shape)
    da = np.empty((*ids.shape, WIDTH + 1), np.float32)
    da[:, :, :WIDTH] = _times(dy, w["o"].T) / total
    da[:, :, WIDTH] = -(a * da[:, :, :WIDTH]).sum(2)
    ds = v @ da.transpose(0, 2, 1)
    ds *= s
    scale = np.float32(WIDTH ** -0.5)
    dq, dk, dv = ds.transpose(0, 2, 1) @ k * scale, ds @ q, s @ da[:, :, :WIDTH]
    place = dy.sum(0) + dq.sum(0) @ w["q"].T + dk.sum(0) @ w["k"].T + dv.sum(0) @ w["v"].T
    found = {"place": place, "q": flat(x, dq), "k": flat(x, dk), "v": flat(x, dv), "o": flat(a, dy),
             "w1": (dh @ rows).T, "b1": dh.sum(1), "w2": h @ dz.T, "b2": dz.sum(1)}
    return np.concatenate([found[n].ravel() for n in _SHAPES])


def start(near: np.ndarray, seed: int = 0) -> dict:
    """A network before its fit.

    ``near`` has a row for each subword, with the sizes of its cells (see ``neighbours``) in all texts.
    """
    rng = np.random.default_rng(seed)
    counts = near[:, :GROUPS].sum(1, dtype=np.float64) + 0.5
    near = np.sqrt(near / np.maximum(near.sum(1, keepdims=True), 1)).astype(np.float32)
    seen = counts - 0.5 if near.any() else counts
    own = _classes(near, seen, rng)
    inside = np.log(counts / np.bincount(own, counts, CLASSES)[own])
    # Main components of the neighbours, all with the same spread.
    near = near - np.average(near, 0, seen).astype(np.float32)
    size, axes = np.linalg.eigh((near * (seen / seen.sum())[:, None]).T @ near)
    embed = near @ axes[:, -WIDTH:] / np.sqrt(np.maximum(size[-WIDTH:], 1e-6))
    weights = np.concatenate([(rng.normal(0, s[0] ** -0.5, s) * (len(s) > 1)).ravel() for s in _SHAPES.values()])
    return {"embed": np.clip(embed, -4, 4).astype(np.float32), "own": own, "inside": inside.astype(np.float32),
            "weights": weights.astype(np.float32), "steps": 0}


def fit(ids: np.ndarray, near: np.ndarray | None = None, model: dict | None = None) -> dict:
    """Fit the network on every place of a long row of subword ids; goes on from ``model``, if given."""
    model = dict(model or start(near))
    flat = model["weights"].copy()
    w = {"embed": model["embed"], **_named(flat)}
    m, v = model.get("moments", (np.zeros_like(flat), np.zeros_like(flat)))
    t, last = model["steps"], len(ids) - 1
    begins = np.random.default_rng(t).permutation(np.arange(0, last, WINDOW))
    for a in range(0, len(begins), BATCH):
        t += 1
        at = begins[a: a + BATCH, None] + np.arange(WINDOW)
        g = _gradient(w, ids[np.minimum(at, last)], model["own"][ids[np.minimum(at + 1, last)]], at < last)
        m = 0.9 * m + 0.1 * g
        v = 0.99 * v + 0.01 * g * g
        flat -= np.float32(RATE / (1 + t / 200) ** 0.5) * (m / np.float32(1 - 0.9 ** t)) / (np.sqrt(v / np.float32(1 - 0.99 ** t)) + np.float32(1e-8))
    return model | {"weights": flat, "moments": (m, v), "steps": t}


def subword_scores(model: dict, ids: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Natural log-probability of every id from those before it in its text; 0 for the first.

    Windows overlap: each scores its last ``STRIDE`` places, and those before them give context.
    """
    out = np.zeros(len(ids), np.float32)
    size = np.diff(first) - 1  # places that have a next id
    windows = -(-size // STRIDE)
    text = np.repeat(np.arange(len(size)), windows)
    number = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
    start, end = first[text] + number * STRIDE, first[text] + size[text]
    skip, last = WINDOW - STRIDE, len(ids) - 1
    w = {"embed": model["embed"], **_named(model["weights"])}
    for a in range(0, len(start), 16):
        s, e = start[a: a + 16, None], end[a: a + 16, None]
        window = ids[np.clip(s + np.arange(-skip, STRIDE), 0, last)]
        y, _ = _attend(w, window, skip, np.flatnonzero(number[a: a + 16] == 0))
        z, _, sums, _ = _predict(w, y.reshape(-1, WIDTH))
        at = (s + np.arange(1, STRIDE + 1)).ravel()
        following = ids[np.minimum(at, last)]
        found = z[model["own"][following], np.arange(len(at))] - np.log(sums) + model["inside"][following]
        mine = at <= np.repeat(e, STRIDE)
        out[at[mine]] = found[mine]
    return out


def _count(shared):
    """Counts of words by hash, and of the cells of subwords, added up over a few million words at a time.

    Texts without ``codes`` are encoded first.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = Subwords(shared.value)
        near = np.zeros(subwords.size * 2 * GROUPS, np.int64)
        kept: list[np.ndarray] = []

        def added():
            h, n = np.unique(np.concatenate(kept), return_counts=True)
            kept.clear()
            return _counts(False, h, n)

        for batch in batches:
            for part in slices(batch, "text"):
                words = scan(part["text"])
                kept += [words.hash.view(np.int64), np.full(len(part), END)]
                ids, first, _ = _decode(part["codes"]) if "codes" in part.schema.names else sequences(subwords, words)
                cells = neighbours(ids)
                # The end of a text is no neighbour of the start of the next.
                inner = np.ones(len(ids) - 1, bool)
                inner[first[1:-1] - 1] = False
                near += np.bincount(cells[np.concatenate([inner, inner])], minlength=len(near))
                if sum(map(len, kept)) > 8_000_000:
                    yield added()
        if kept:
            yield added()
        cells = np.flatnonzero(near)
        yield _counts(True, cells, near[cells])
    return count


def _counts(subword: bool, keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), subword)), pa.array(keys), pa.array(n)], ["subword", "word", "count"])


def _frequent(counts: DataFrame, limit: int) -> DataFrame:
    """The most frequent words, ``limit`` at most.

    Words are cut off by their level on a logarithmic scale, so that only the sizes of a few
    hundred levels reach the driver program and not the candidates of every partition.
    """
    level = F.floor(F.log2("count") * 8)
    least, room = None, limit
    for row in sorted(counts.groupBy(level.alias("level")).agg(F.count("*").alias("n")).collect(), reverse=True):
        if row.n > room:
            break
        least, room = row.level, room - row.n
    return counts.where(level >= least if least is not None else F.lit(False))


def _fit_part(shared):
    """Weights fitted on the texts of one task, each times the number of places that they come from."""
    def fit_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, n = shared.value, 0
        for batch in batches:
            for part in slices(batch, "codes", 4 << 20):
                ids = _decode(part["codes"])[0]
                model, n = fit(ids, model=model), n + len(ids)
        if n:
            size = len(model["weights"])
            yield pa.RecordBatch.from_arrays([
                pa.array(np.arange(size)), pa.array(model["weights"].astype(np.float64) * n), pa.array(np.full(size, n)),
                pa.array(np.full(size, model["steps"]))], ["place", "total", "n", "steps"])
    return fit_part


def _fit_all(spark: SparkSession, learnt: DataFrame, near: np.ndarray) -> dict:
    """Fit the network on all texts, by tasks side by side, whose weights are averaged after each round."""
    model = start(near)
    places = int(near[:, :GROUPS].sum(dtype=np.float64))
    for _ in range(min(max(PLACES // max(places, 1), 1), REPEATS)):
        for texts in learnt.where("early"), learnt.where("not early"):
            shared = spark.sparkContext.broadcast(model)
            found = texts.select("codes").mapInArrow(_fit_part(shared), "place long, total double, n long, steps long").groupBy(
                "place").agg((F.sum("total") / F.sum("n")).alias("weight"), F.max("steps").alias("steps")).toPandas()
            shared.unpersist()
            if len(found):
                model = model | {"weights": found.sort_values("place")["weight"].to_numpy(np.float32), "steps": int(found["steps"].max())}
    return model


def _score(shared, total: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, common, counts = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                words = scan(part["text"])
                n = len(part)
                ids, first, size = _decode(part["codes"])
                each = subword_scores(model, ids, first)
                ends = each[first[1:] - 1]
                inner = np.ones(len(ids), bool)
                inner[first[:-1]] = inner[first[1:] - 1] = False
                sums = np.concatenate([[0], np.cumsum(each[inner], dtype=np.float64)])
                stop = np.cumsum(size)
                attention = np.concatenate([sums[stop] - sums[stop - size], ends]) / np.log(10)
                h = np.concatenate([words.hash.view(np.int64), np.full(n, END)])
                doc = np.concatenate([words.doc, np.arange(n)])
                at = np.minimum(np.searchsorted(common, h), len(common) - 1)
                hit = common[at] == h
                p = (counts[at[hit]] + 1) / total
                rare, rare_doc = ~hit, doc[~hit]
                order = np.argsort(rare_doc, kind="stable")
                cuts = np.searchsorted(rare_doc[order], np.arange(n + 1)).astype(np.int32)
                rest = pa.StructArray.from_arrays([pa.array(h[rare][order]), pa.array(attention[rare][order])], ["word", "log"])
                yield pa.RecordBatch.from_arrays([
                    *(part[c] for c in ("id", "held_out")), pa.array(np.diff(words.first) + 1),
                    pa.array(np.bincount(doc[hit], minlength=n)), pa.array(np.bincount(doc[hit], np.log10(p), n)),
                    pa.array(np.bincount(doc[hit], np.log10((p + 10 ** attention[hit]) / 2), n)),
                    pa.ListArray.from_arrays(pa.array(cuts), rest)],
                    ["id", "held_out", "n_tokens", "n_known", "base_score", "score", "rest"])
    return score


def score_texts(spark: SparkSession, docs: DataFrame, held_out: Column, id_col: str = "doc_id",
                text_col: str = "text", tokenizer: str | None = None) -> DataFrame:
    """Log10 probabilities of all texts, learnt from those that aren't held out.

    One row per input row: ``id_col``, ``held_out``, ``n_tokens`` (words and an end), ``n_known``
    (of these in training texts), ``train_tokens``, ``base_score`` (by add-one frequencies alone)
    and ``score``. A null text is an empty one. ``tokenizer`` is the path of a tokenizer file on
    the machine of the driver program, by default in the folder that TOKENIZER_DIR names.
    """
    ensure_checkpoint(spark)
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], FILE), encoding="utf-8") as f:
        rules = f.read()
    shared = spark.sparkContext.broadcast(rules)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), held_out.alias("held_out"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    early = F.pmod(F.xxhash64("id", "text"), F.lit(FIRST)) == 0
    path = new_output_dir(spark, "subwords")
    rows.withColumn("early", early).mapInArrow(_encode(shared), (
        "id long, held_out boolean, text string, early boolean, codes binary")).write.option("compression", "zstd").parquet(path)
    rows = spark.read.parquet(path)
    learnt = rows.where(~F.col("held_out"))
    found = learnt.select("text", "codes").mapInArrow(_count(shared), "subword boolean, word long, count long").groupBy(
        "subword", "word").agg(F.sum("count").alias("count")).checkpoint()
    counts = found.where("not subword").select("word", "count")
    seen, kinds = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    total = seen + kinds + 1
    common = _frequent(counts, FREQUENT).toPandas().sort_values("word")
    # There are no more cells than the vocabulary has subwords, times the groups.
    cells = found.where("subword").select("word", "count").toPandas()
    near = np.zeros((Tokenizer.from_str(rules).get_vocab_size(), 2 * GROUPS), np.float32)
    near.flat[cells["word"].to_numpy(np.int64)] = cells["count"]
    del cells
    shared = spark.sparkContext.broadcast((
        _fit_all(spark, learnt, near), np.append(common["word"].to_numpy(np.int64), np.iinfo(np.int64).max),
        np.append(common["count"].to_numpy(np.int64), 0)))
    part = rows.mapInArrow(_score(shared, total), (
        "id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, "
        "rest array<struct<word:long, log:double>>")).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    p = (F.coalesce("count", F.lit(0)) + 1) / F.lit(float(total))
    rare = part.select("row", F.explode("rest").alias("x")).select("row", "x.word", "x.log").join(
        counts, "word", "left").groupBy("row").agg(
        F.count("count").alias("k"), F.sum(F.log10(p)).alias("b"), F.sum(F.log10((p + F.pow(F.lit(10.0), "log")) / 2)).alias("s"))
    zero = F.lit(0)
    return part.drop("rest").join(rare, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens", (F.col("n_known") + F.coalesce("k", zero)).alias("n_known"),
        F.lit(seen).cast("long").alias("train_tokens"), (F.col("base_score") + F.coalesce("b", zero)).alias("base_score"),
        (F.col("score") + F.coalesce("s", zero)).alias("score"))
