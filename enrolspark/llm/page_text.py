"""Extract the main text of web pages with a recurrent labeller of their blocks.

A page is a sequence of text blocks. A bidirectional LSTM reads each block's tag path and its
hashed words, and tells from the whole page whether the block belongs to the article. It learns
from pages whose markup names its parts, with these names varied and more parts put in.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from .sampling import bounded_sample
from .words import slices

#: Pages that the labeller is fitted on, at most.
PAGES = 2_000
#: Characters of the longest page that is fitted on; all lengths are labelled.
LARGEST = 200_000
PATH, WORDS, HIDDEN = 192, 32, 16
SIZE = PATH + WORDS + 4
STEPS, BATCH, LONGEST, RATE = 400, 32, 40, 1e-2

SKIPPED = {"script", "style", "head", "template", "noscript", "svg", "select", "textarea", "iframe", "object"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt",
          "u", "var", "wbr"}
#: Names of page parts that aren't the article, as tags, classes or ids.
OTHER_PARTS = ["nav", "header", "footer", "aside", "form", "menu", "sidebar", "ad", "ads", "advert", "banner", "promo",
               "sponsored", "cookie", "notice", "consent", "alert", "popup", "newsletter", "subscribe", "comment",
               "comments", "reply", "respond", "share", "social", "related", "breadcrumb", "breadcrumbs", "login",
               "search", "widget", "toolbar", "copyright", "dialog"]
MAIN_PARTS = ["article", "main", "content", "post", "entry", "story", "body-text", "article-body"]

#: Ways in which an article's blocks are marked up besides plain paragraphs.
LEAVES = [("ul", "li"), ("ol", "li"), ("h",), ("blockquote", "p"), ("table", "tr", "td"), ("pre",), ("section", "p")]


class Block(NamedTuple):
    #: Tag names, classes and ids from the page's root down.
    path: tuple[str, ...]
    text: str
    #: Share of characters inside links.
    linked: float


#: Elements that need no end tag, by the tag that ends them.
ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"),
            "tr": ("td", "th", "tr"), "option": ("option",)}
#: A block's path has its innermost elements, so many at most.
DEPTH = 64


class _Blocks(HTMLParser):
    """Splits a page at its block-level tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.skipped = self.links = self.linked = 0
        self.parts: list[str] = []
        self.blocks: list[Block] = []

    def flush(self):
        text = " ".join("".join(self.parts).split())
        if text:
            path = tuple(n for _, names in self.open[-DEPTH:] for n in names)
            self.blocks.append(Block(path, text, min(1.0, self.linked / len(text))))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if tag in INLINE:
            if tag == "br":
                self.parts.append(" ")
            self.links += tag == "a"
            return
        self.flush()
        if tag in VOID:
            return
        while self.open and self.open[-1][0] in ENDED_BY.get(tag, ()) + ("p",):
            self.open.pop()
        names = [w for k, v in attrs if k in ("class", "id", "role") and v for w in re.findall("[a-z]+", v.lower())]
        self.open.append((tag, (tag, *names)))
        self.skipped += tag in SKIPPED

    def handle_endtag(self, tag):
        if tag in INLINE:
            self.links -= tag == "a" and self.links > 0
            return
        self.flush()
        if any(t == tag for t, _ in self.open):
            while True:
                last = self.open.pop()[0]
                self.skipped -= last in SKIPPED
                if last == tag:
                    break

    def handle_data(self, data):
        if not self.skipped:
            self.parts.append(data)
            if self.links:
                self.linked += len(data.strip())


def blocks(html: str | None) -> list[Block]:
    """Text blocks of a page in order, with character references decoded and single spaces."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.blocks


def word_shares(text: str) -> np.ndarray:
    """Share of the text's words in each hashed group."""
    groups = [crc32(w.encode()) % WORDS for w in text.split()]
    return np.bincount(groups, minlength=WORDS) / len(groups)


def encode(page: list[Block], known: dict[str, np.ndarray] | None = None) -> np.ndarray:
    """One row per block: hashed path, hashed words, length, links and place in the page.

    ``known`` may hold the word shares of all texts, for pages that are encoded many times.
    """
    x = np.zeros((len(page), SIZE), np.float32)
    for i, b in enumerate(page):
        x[i, [crc32(n.encode()) % PATH for n in b.path]] = 1
        x[i, PATH: PATH + WORDS] = known[b.text] if known else word_shares(b.text)
        x[i, -4:] = np.log1p(len(b.text)) / 8, b.linked, b.text[-1] in ".!?\"'", i / len(page)
    return x


def _lstm(x: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states over time for (time, page, feature) inputs, and what the gradient needs."""
    t, n, _ = x.shape
    h = c = np.zeros((n, HIDDEN), np.float32)
    inputs = x @ w[: SIZE] + w[-1]
    out, saved = np.empty((t, n, HIDDEN), np.float32), []
    for k in range(t):
        z = inputs[k] + h @ w[SIZE: -1]
        i, f, o = (1 / (1 + np.exp(-z[:, j * HIDDEN: (j + 1) * HIDDEN])) for j in range(3))
        g = np.tanh(z[:, 3 * HIDDEN:])
        saved.append((i, f, o, g, c, h))
        c = f * c + i * g
        h = o * np.tanh(c)
        out[k] = h
    return out, [*saved, c]


def _lstm_gradient(x: np.ndarray, w: np.ndarray, saved: list, dout: np.ndarray) -> np.ndarray:
    dw, c = np.zeros_like(w), saved[-1]
    dh, dc = np.zeros_like(c), np.zeros_like(c)
    for k in range(len(x) - 1, -1, -1):
        i, f, o, g, before, h = saved[k]
        dh = dh + dout[k]
        t = np.tanh(c)
        dc = dc + dh * o * (1 - t * t)
        dz = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * t * o * (1 - o),
                             dc * i * (1 - g * g)], 1)
        dw[:SIZE] += x[k].T @ dz
        dw[SIZE:-1] += h.T @ dz
        dw[-1] += dz.sum(0)
        dh, dc, c = dz @ w[SIZE:-1].T, dc * f, before
    return dw


def _flip(x: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Turn each page's own blocks round; padding stays at the end."""
    k = np.arange(len(x))[:, None]
    return x[np.where(k < size, size - 1 - k, k), np.arange(x.shape[1])]


def _score(model: list[np.ndarray], x: np.ndarray, size: np.ndarray):
    a, sa = _lstm(x, model[0])
    y = _flip(x, size)
    b, sb = _lstm(y, model[1])
    h = np.concatenate([a, _flip(b, size)], 2)
    return h @ model[2][:-1] + model[2][-1], (h, sa, y, sb)


def _pad(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    size = np.array([len(p) for p in pages])
    x = np.zeros((size.max(), len(pages), SIZE), np.float32)
    for i, p in enumerate(pages):
        x[: len(p), i] = p
    return x, size


def _teach(page: list[Block], rng: np.random.Generator, spare: list[Block]) -> tuple[list[Block], list[int]]:
    """A page with known labels, its parts renamed and other parts put in at random places."""
    main = str(rng.choice(MAIN_PARTS))
    rename = rng.random() < 0.6
    out = []
    for b in page:
        other = any(n in OTHER_PARTS for n in b.path)
        path = b.path
        if rename:
            names = tuple(rng.choice(OTHER_PARTS, 1)) if other else tuple(main.split("-"))
            path = tuple(n for n in path if n not in OTHER_PARTS and n not in MAIN_PARTS)
            path = path[:2] + ("div", *names) + path[2:]
        if not other and rng.random() < 0.2:
            path = path[:-1] + LEAVES[rng.integers(len(LEAVES))]
        out.append((b._replace(path=path), int(not other)))
    for _ in range(rng.integers(0, 5)):
        at = int(rng.integers(0, len(out) + 1))
        inside = out[at - 1][0].path[:-1] if at and rng.random() < 0.7 else ("html", "body")
        part = (*inside, *rng.choice([("div",), ("section",), ("ul",)]), str(rng.choice(OTHER_PARTS)),
                str(rng.choice(["p", "li", "div", "h", "button"])))
        for _ in range(rng.integers(1, 4)):
            out.insert(at, (spare[rng.integers(len(spare))]._replace(path=part, linked=rng.random() * rng.integers(2)), 0))
    start = int(rng.integers(0, max(1, len(out) - LONGEST)))
    out = out[start: start + LONGEST]
    return [b for b, _ in out], [y for _, y in out]


def fit(pages: list[list[Block]], seed: int = 0) -> list[np.ndarray] | None:
    """Train the labeller on pages whose markup names its parts; None without any."""
    pages = [p for p in pages if any(n in MAIN_PARTS for b in p for n in b.path)]
    if not pages:
        return None
    rng = np.random.default_rng(seed)
    spare = [b for p in pages for b in p]
    known = {b.text: word_shares(b.text) for b in spare}
    model = [rng.normal(0, 0.1, s).astype(np.float32) for s in
             [(SIZE + HIDDEN + 1, 4 * HIDDEN), (SIZE + HIDDEN + 1, 4 * HIDDEN), (2 * HIDDEN + 1,)]]
    m, v = [np.zeros_like(x) for x in model], [np.zeros_like(x) for x in model]
    for t in range(1, STEPS + 1):
        taught = [_teach(pages[i], rng, spare) for i in rng.integers(len(pages), size=BATCH)]
        x, size = _pad([encode(p, known) for p, _ in taught])
        y = np.zeros(x.shape[:2], np.float32)
        for i, (_, labels) in enumerate(taught):
            y[: len(labels), i] = labels
        z, (h, sa, back, sb) = _score(model, x, size)
        dz = (1 / (1 + np.exp(-z)) - y) * (np.arange(len(x))[:, None] < size) / size.sum()
        dh = dz[:, :, None] * model[2][:-1]
        grads = [_lstm_gradient(x, model[0], sa, dh[:, :, :HIDDEN]),
                 _lstm_gradient(back, model[1], sb, _flip(dh[:, :, HIDDEN:], size)),
                 np.append(np.einsum("tn,tnh->h", dz, h), dz.sum()).astype(np.float32)]
        for i, g in enumerate(grads):
            m[i] = 0.9 * m[i] + 0.1 * g
            v[i] = 0.99 * v[i] + 0.01 * g * g
            model[i] = model[i] - RATE * (1 - t / STEPS) * (m[i] / (1 - 0.9 ** t)) / (np.sqrt(v[i] / (1 - 0.99 ** t)) + 1e-8)
    return model


def label(model: list[np.ndarray], pages: list[list[Block]]) -> list[np.ndarray]:
    """For each page, which of its blocks belong to the article."""
    found: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
    order = sorted((i for i, p in enumerate(pages) if p), key=lambda i: len(pages[i]))
    for k in range(0, len(order), 64):  # pages of like length, to pad little
        x, size = _pad([encode(pages[i]) for i in order[k: k + 64]])
        z, _ = _score(model, x, size)
        for j, i in enumerate(order[k: k + 64]):
            found[i] = z[: size[j], j] > 0
    return found


def fit_page_labeller(spark: SparkSession, pages: DataFrame, id_col: str = "page_id",
                      html_col: str = "html") -> list[np.ndarray] | None:
    """Fit on a bounded sample of the pages."""
    usual = pages.select(id_col, html_col).where(F.length(html_col) <= LARGEST)
    return fit([blocks(r[html_col]) for r in bounded_sample(usual, [id_col, html_col], PAGES).collect()])


def extract_text(spark: SparkSession, pages: DataFrame, model: list[np.ndarray] | None,
                 html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Replace ``html_col`` by ``text_col``: the article's blocks, a line each.

    Null and empty pages have an empty text. Without a model all blocks are taken.
    """
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    pages = pages.withColumn(html_col, F.col(html_col).cast("string"))
    schema = pages.withColumnRenamed(html_col, text_col).schema
    shared = spark.sparkContext.broadcast(model)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, html_col):
                found = [blocks(h) for h in part[html_col].to_pylist()]
                keep = label(shared.value, found) if shared.value else [np.ones(len(p), bool) for p in found]
                texts = ["\n".join(b.text for b, k in zip(p, ks) if k) for p, ks in zip(found, keep)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(texts, pa.string()) if n == html_col else part.column(i)
                     for i, n in enumerate(part.schema.names)], schema.names)

    return pages.mapInArrow(extract, schema)
