"""Find and remove passages of test items in training documents.

The items' words form a generalised suffix automaton. Training words stream through it, and at
each word it knows the longest suffix read so far that occurs in an item. Words of stretches in
which no two neighbours follow each other in any item skip the automaton; numpy finds these for
a whole batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from .words import NON_WORD, mix, scan, slices

WINDOW = 10
#: Characters of test items in one automaton; a larger item set is searched in several passes.
ITEM_CHARS = 8_000_000
#: Spans of so many words go in any case, shorter ones if spans cover more than this share.
MAX_SPAN, MAX_COVERAGE = 10, 0.1

_U = np.uint64
_TABLE = _U((1 << 24) - 1)


class ItemAutomaton:
    """Suffix automaton of several word sequences, with the items behind its windows."""

    def __init__(self, items: list[tuple[str | None, np.ndarray]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        seqs = [(name, h.tolist()) for name, h in items if len(h)]
        for _, seq in seqs:
            last = 0
            for w in seq:
                last = self._add(last, w)
        #: Per state, the items with a full window there, and those that end there whole.
        self.full: dict[int, set] = {}
        self.short: dict[int, list[tuple[int, str | None]]] = {}
        for name, seq in seqs:
            state = size = 0
            for w in seq:
                state, size = self.step(state, size, w)
                if size >= window:
                    self.full.setdefault(self.suffix(state, window), set()).add(name)
            if len(seq) < window:
                self.short.setdefault(self.suffix(state, len(seq)), []).append((len(seq), name))
        # The nearest suffix state, itself included, at which a short item ends.
        self.ends = [-1] * len(self.link)
        for s in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.ends[s] = s if s in self.short else self.ends[self.link[s]]
        self.least = min((min(window, len(q)) for _, q in seqs), default=window)
        self.pairs = np.zeros(int(_TABLE) + 1, bool)
        for _, seq in seqs:
            h = np.array(seq, np.uint64)
            self.pairs[mix(h[:-1] * _U(3) + h[1:]) & _TABLE] = True
        self.single = np.array(sorted({q[0] for _, q in seqs if len(q) == 1}), np.uint64)

    def _new(self, length: int, link: int, following: dict) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, state: int, w: int) -> int:
        """The state of the longest string that reads ``w`` after ``state``, on its own."""
        to = self.next[state][w]
        if self.length[to] == self.length[state] + 1:
            return to
        copy = self._new(self.length[state] + 1, self.link[to], dict(self.next[to]))
        self.link[to] = copy
        while state >= 0 and self.next[state].get(w) == to:
            self.next[state][w] = copy
            state = self.link[state]
        return copy

    def _add(self, last: int, w: int) -> int:
        if w in self.next[last]:
            return self._split(last, w)
        new = self._new(self.length[last] + 1, 0, {})
        while last >= 0 and w not in self.next[last]:
            self.next[last][w] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, w)
        return new

    def step(self, state: int, size: int, w: int) -> tuple[int, int]:
        """Read a word; the state and length of the longest suffix that occurs in an item."""
        while state and w not in self.next[state]:
            state = self.link[state]
            size = self.length[state]
        to = self.next[state].get(w)
        return (0, 0) if to is None else (to, size + 1)

    def suffix(self, state: int, size: int) -> int:
        """The state that holds the suffix of ``size`` words of a longer match."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def runs(self, h: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Stretches (start, end) of words that may hold a window."""
        if not len(h) or len(self.link) == 1:
            return np.empty((0, 2), np.int64)
        joined = np.zeros(len(h), bool)
        joined[1:] = self.pairs[mix(h[:-1] * _U(3) + h[1:]) & _TABLE]
        joined[first[first < len(h)]] = False
        start = np.flatnonzero(~joined)
        size = np.diff(np.append(start, len(h)))
        keep = size >= max(2, self.least)
        if len(self.single):
            keep |= (size > 1) | np.isin(h[start], self.single)
        return np.stack([start[keep], start[keep] + size[keep]], 1)

    def find(self, words: list[int]) -> tuple[list[tuple[int, int]], set]:
        """Spans of words inside windows, in order and merged where they overlap, and the items."""
        spans: list[tuple[int, int]] = []
        items: set = set()
        state = size = 0
        for i, w in enumerate(words):
            state, size = self.step(state, size, w)
            hit = 0
            if size >= self.window:
                hit = size
                items |= self.full.get(self.suffix(state, self.window), set())
            end = self.ends[state]
            while end > 0:
                for n, name in self.short[end]:
                    if n <= size:
                        hit = max(hit, n)
                        items.add(name)
                end = self.ends[self.link[end]]
            if hit:
                a = i + 1 - hit
                while spans and spans[-1][1] > a:
                    a = min(a, spans.pop()[0])
                spans.append((a, i + 1))
        return spans, items


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a < out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _search(shared, text_col: str):
    """Add what one automaton finds to the columns ``_words``, ``_spans`` and ``_items``."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        for batch in batches:
            for part in slices(batch, text_col):
                words = scan(part[text_col], NON_WORD)
                spans = [[(s["a"], s["b"]) for s in x] for x in part["_spans"].to_pylist()]
                items = [set(x) for x in part["_items"].to_pylist()]
                for a, b in automaton.runs(words.hash, words.first).tolist():
                    found, names = automaton.find(words.hash[a:b].tolist())
                    if found:
                        d = int(words.doc[a])
                        shift = a - int(words.first[d])
                        spans[d] += [(x + shift, y + shift) for x, y in found]
                        items[d] |= names - {None}
                spans = [[{"a": a, "b": b} for a, b in _merged(s)] for s in spans]
                new = {"_words": pa.array(np.diff(words.first), pa.int64()),
                       "_spans": pa.array(spans, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))),
                       "_items": pa.array([sorted(x) for x in items], pa.list_(pa.string()))}
                yield pa.RecordBatch.from_arrays(
                    [new.get(n, part.column(i)) for i, n in enumerate(part.schema.names)],
                    part.schema.names)
    return search


def _cut(text_col: str):
    """Cut the spans in ``_spans`` out of the text; the white space around them stays."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch[text_col].to_pylist()
            spans = batch["_spans"].to_pylist()
            for i in [i for i, s in enumerate(spans) if s]:
                words, raw = scan(pa.array([texts[i]]), NON_WORD), texts[i].encode()
                at, kept = 0, []
                for s in spans[i]:
                    kept.append(raw[at: words.start[s["a"]]])
                    at = int(words.end[s["b"] - 1])
                texts[i] = b"".join([*kept, raw[at:]]).decode()
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.string()) if n == text_col else batch.column(i)
                 for i, n in enumerate(batch.schema.names)], batch.schema.names)
    return cut


def find_overlaps(spark: SparkSession, docs: DataFrame, items: DataFrame, text_col: str = "text",
                  item_id: str = "item_id", item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with ``_words`` (how many), ``_spans`` (word ranges) and ``_items`` (ids as text).

    Words are runs of letters, digits and non-ASCII characters with A-Z in lower case. A span
    holds the words inside occurrences of ``window`` consecutive words of an item, or of all the
    words of a shorter item. Null texts have no words; items without an id count for spans only.
    The items are searched in blocks of bounded size, so their number has no limit.
    """
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    items = items.select(F.col(item_id).cast("string").alias("id"),
                         F.col(item_text).cast("string").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // ITEM_CHARS + 1
    out = docs.withColumns({
        text_col: F.col(text_col).cast("string"), "_words": F.lit(0).cast("long"),
        "_spans": F.expr("cast(array() as array<struct<a: long, b: long>>)"),
        "_items": F.expr("cast(array() as array<string>)")})
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k).collect()
        words = scan(pa.array([r.text for r in rows], pa.string()), NON_WORD)
        automaton = ItemAutomaton([(r.id, words.hash[words.first[i]: words.first[i + 1]])
                                   for i, r in enumerate(rows)], window)
        out = out.mapInArrow(_search(spark.sparkContext.broadcast(automaton), text_col), out.schema)
    return out


def remove_overlaps(spark: SparkSession, docs: DataFrame, items: DataFrame, text_col: str = "text",
                    max_span: int = MAX_SPAN, max_coverage: float = MAX_COVERAGE, **names) -> DataFrame:
    """Cut passages of test items out of the documents; columns stay as they are.

    Spans of at least ``max_span`` words are cut, and shorter ones too where all spans together
    cover more than ``max_coverage`` of a document. A document of which no word is left is
    dropped. All other documents, also those without words, pass unchanged.
    """
    found = find_overlaps(spark, docs, items, text_col, **names)
    hit = F.aggregate("_spans", F.lit(0).cast("long"), lambda s, x: s + x["b"] - x["a"])
    over = hit > max_coverage * F.col("_words")
    found = found.withColumn("_spans", F.filter(
        "_spans", lambda s: over | (s["b"] - s["a"] >= max_span)))
    found = found.where((hit < F.col("_words")) | (F.size("_spans") == 0))
    return found.mapInArrow(_cut(text_col), found.schema).select(*(F.col(f"`{c}`") for c in docs.columns))
