"""Align the tokens that two tokenizers make of the same texts.

Places at which tokens of both end together cut a text into groups. What a range of bytes adds is
a fragment: an open group, closed groups, and another open group, written as
``a1,a2|b1;a3|b2;a4|``. Two fragments join by merging the open groups where they meet. Joining is
associative, so the parts of a very long text are tokenized by different tasks, and their
fragments are joined as a tree.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import ship_package
from .words import slices

#: Texts of more bytes than this are dealt out in parts of about this size.
PART = 1 << 16
#: Fragments that one task joins at a time.
FAN = 8
#: How byte-level vocabularies split text before they merge bytes.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A fragment without tokens.
EMPTY = "|"


def _byte_letters() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte, and the byte."""
    shown = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Tokens(NamedTuple):
    """Tokens of several texts in a row."""

    ids: np.ndarray
    text: np.ndarray
    #: Byte offsets in all texts taken together.
    end: np.ndarray


class TokenizerPair:
    """A byte-level vocabulary (a ``tokenizers`` file, A) and a sentencepiece model (B)."""

    def __init__(self, vocabulary: str, model: bytes):
        spec = json.loads(vocabulary)
        special = {t["content"] for t in spec["added_tokens"]}
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        joined = ["".join(m.split(" ") if isinstance(m, str) else m) for m in spec["model"]["merges"]]
        order = [spec["model"]["vocab"][t] for t in joined]
        if order != sorted(order):
            raise ValueError("the vocabulary's ids don't follow the order of its merges")
        self.a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.vocabulary = vocabulary
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        #: Whether both can start anew at a space between words.
        self.splits = not any("▁" in p.lstrip("▁") for p in pieces)
        by_id = {i: t for t, i in ranks.items()}
        self.bytes_a = pa.array([by_id.get(i, b"") for i in range(max(by_id) + 1)], pa.large_binary())
        self.bytes_b = pa.array([bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                                 for i, p in enumerate(pieces)], pa.large_binary())
        names = [str(i) for i in range(max(len(self.bytes_a), len(pieces)))]
        #: What fragments consist of: ids, ids after a comma, and the two marks.
        self.signs = pa.array([*names, *("," + n for n in names), "|", ";"], pa.large_string())
        self.names = len(names)

    def _encode_a(self, text: str) -> np.ndarray:
        try:
            return self.a.encode_to_numpy(text, disallowed_special=()) if text else np.empty(0, np.uint32)
        except ValueError:  # white space that is too long for its pattern; the other library is slower
            whole = Tokenizer.from_str(self.vocabulary)
            whole.encode_special_tokens = True
            return np.array(whole.encode(text, add_special_tokens=False).ids, np.uint32)

    def encode(self, texts: list[str]) -> tuple[Tokens, Tokens, np.ndarray]:
        """Tokens of texts that start with a space, and which texts both give back unchanged."""
        raw = [t.encode() for t in texts]
        size = np.array([len(t) for t in raw], np.int64)
        lists_a = [self._encode_a(t) for t in texts]
        lists_b = [np.array(x, np.uint32) for x in self.b.encode([t[1:] for t in texts], num_threads=1)]
        same, found = size > 0, []
        for lists, table in ((lists_a, self.bytes_a), (lists_b, self.bytes_b)):
            count = np.array([len(x) for x in lists], np.int64)
            ids = np.concatenate([*lists, np.empty(0, np.uint32)]).astype(np.int64)
            text = np.repeat(np.arange(len(texts)), count)
            data = pc.take(table, pa.array(ids))
            offsets = np.frombuffer(data.buffers()[1], np.int64)[:len(ids) + 1]
            out = memoryview(data.buffers()[2] or b"").cast("B")
            edge = offsets[np.concatenate([[0], np.cumsum(count)])]
            same &= np.array([out[a:b] == t for a, b, t in zip(edge, edge[1:], raw)], bool)
            found.append((ids, text, np.diff(offsets)))
        tokens = []
        for ids, text, length in found:
            keep = same[text]
            ids, text, length = ids[keep], text[keep], length[keep]
            tokens.append(Tokens(ids, text, np.cumsum(length)))
        return *tokens, same


def _first_of_runs(groups: np.ndarray) -> np.ndarray:
    new = np.ones(len(groups), bool)
    new[1:] = groups[1:] != groups[:-1]
    return new


def fragments(pair: TokenizerPair, texts: list[str], low: np.ndarray, high: np.ndarray) -> dict[str, pa.Array]:
    """A fragment for each text, of the tokens that end after byte ``low`` and up to ``high``.

    ``links`` has a pair of ids, as ``a << 32 | b``, for each place where two tokens end together.
    """
    a, b, same = pair.encode(texts)
    n = len(texts)
    size = np.where(same, [len(t.encode()) for t in texts], 0)
    start = np.cumsum(size) - size
    a, b = (Tokens(*(x[keep] for x in t)) for t in (a, b) for keep in [
        (t.end > (start + low)[t.text]) & (t.end <= (start + high)[t.text])])
    ends = np.zeros(int(size.sum()) + 1, bool)
    ends[a.end] = True
    met = ends[b.end]
    common = b.end[met]
    ends[:] = False
    ends[common] = True
    links = a.ids[ends[a.end]] << 32 | b.ids[met]
    links_of = np.bincount(b.text[met], minlength=n)
    # Every text has one more group than common ends: the open one behind them.
    group_a, group_b = (np.searchsorted(common, t.end) + t.text for t in (a, b))
    groups = len(common) + n
    in_a, in_b = np.bincount(group_a, minlength=groups), np.bincount(group_b, minlength=groups)
    base = np.cumsum(in_a + in_b + 2) - (in_a + in_b + 2)
    signs = np.empty(len(a.ids) + len(b.ids) + 2 * groups, np.int64)
    for t, group, before in ((a, group_a, np.cumsum(in_b + 2) - (in_b + 2)),
                             (b, group_b, np.cumsum(in_a + 2) - 1)):
        signs[np.arange(len(group)) + before[group]] = t.ids + np.where(_first_of_runs(group), 0, pair.names)
    signs[base + in_a] = 2 * pair.names
    signs[base + in_a + in_b + 1] = 2 * pair.names + 1
    written = pc.take(pair.signs, pa.array(signs))
    offsets = np.frombuffer(written.buffers()[1], np.int64)
    last = np.cumsum(links_of + 1) - 1
    edge = np.concatenate([[0], offsets[(base + in_a + in_b + 2)[last]]])
    data = written.buffers()[2].to_pybytes()
    return {
        "same": pa.array(same), "n_a": pa.array(np.bincount(a.text, minlength=n)),
        "n_b": pa.array(np.bincount(b.text, minlength=n)),
        "groups": pa.array([data[i:j - 1].decode() for i, j in zip(edge, edge[1:])], pa.string()),
        "links": pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(links_of)]), pa.int32()), pa.array(links))}


def join_fragments(left: str, right: str) -> str:
    """The fragment of two neighbouring ranges; ``EMPTY`` changes nothing."""
    body, tail = left[:left.rfind(";") + 1], left[left.rfind(";") + 1:]
    head, closed, rest = right.partition(";")
    both = [",".join(filter(None, x)) for x in zip(tail.split("|"), head.split("|"))]
    return f"{body}{both[0]}|{both[1]}{closed}{rest}"


def cut_text(text: bytes, size: int = PART) -> list[tuple[int, int, int, int]]:
    """Ranges of about ``size`` bytes, and the passage that gives all tokens ending in each.

    Rows are (start and end of the passage, start and end of the range in it). Passages start and
    end at single spaces between words, where both tokenizers start anew. A stretch without such
    spaces is not cut.
    """
    data = np.frombuffer(text, np.uint8)
    letter = ((data | 0x20) >= 0x61) & ((data | 0x20) <= 0x7A)
    free = np.flatnonzero((data[1:-1] == 0x20) & (data[:-2] > 0x20) & (data[:-2] < 0x7F) & letter[2:]) + 1
    free = np.concatenate([[0], free, [len(data)]])
    bounds = [0]
    for x in range(size, len(data), size):
        if free[np.searchsorted(free, x, "right") - 1] > bounds[-1]:
            bounds.append(x)
    out = []
    for a, b in zip(bounds, [*bounds[1:], len(data)]):
        first, last = int(free[np.searchsorted(free, a, "right") - 1]), int(free[np.searchsorted(free, b)])
        out.append((first, last, a - first, b - first))
    return out


FRAGMENT = "same boolean, n_a long, n_b long, groups string, links array<long>"


def _encode(shared, keys: list[str]):
    """Fragments of the texts of ``text``, within ``low`` and ``high`` where these are given."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenizerPair(*shared.value)
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                texts = [t or "" for t in part["text"].to_pylist()]
                ranged = "low" in part.schema.names
                low = part["low"].to_numpy() if ranged else np.zeros(len(texts), np.int64)
                high = part["high"].to_numpy() if ranged else np.full(len(texts), 1 << 40)
                found = fragments(pair, texts, low, high)
                yield pa.RecordBatch.from_arrays([*(part[k] for k in keys), *found.values()], [*keys, *found])
    return encode


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            text = batch["text"][i].as_py().encode()
            for k, (a, b, low, high) in enumerate(cut_text(text)):
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(i, 1), batch["row"].slice(i, 1), pa.array([k]), pa.array([text[a:b].decode()]),
                     pa.array([low]), pa.array([high])], ["id", "row", "part", "text", "low", "high"])


def _join(group: pa.Table) -> pa.Table:
    group = group.sort_by("part")
    rows = group.to_pydict()
    return pa.table([group["id"].slice(0, 1), group["row"].slice(0, 1), pa.array([rows["part"][0] // FAN]),
                     pa.array([all(rows["same"])]), pa.array([sum(rows["n_a"])]), pa.array([sum(rows["n_b"])]),
                     pa.array([reduce(join_fragments, rows["groups"])]),
                     pa.array([[x for part in rows["links"] for x in part]], pa.list_(pa.int64()))], group.schema.names)


def align_tokens(spark: SparkSession, docs: DataFrame, vocabulary: str, model: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Token groups of every text, with a space before it.

    ``vocabulary`` is the path of a byte-level vocabulary (A), ``model`` that of a sentencepiece
    model (B). Returns a row for each row of ``docs``, repeated ones included: the id as it is,
    ``n_a`` and ``n_b`` (tokens), ``groups`` as ``a1,a2|b1;a3|b2,b3``, and ``links``, a pair of ids
    as ``a << 32 | b`` for each place where tokens of both end. Texts that are null or empty, or that
    one tokenizer does not give back unchanged, have no tokens. Special tokens in texts are plain
    text. Other columns are neither read nor returned.
    """
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    with open(vocabulary, encoding="utf-8") as f, open(model, "rb") as g:
        files = f.read(), g.read()
    splits = TokenizerPair(*files).splits
    shared = spark.sparkContext.broadcast(files)
    text = F.col(f"`{text_col}`").cast("string")
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.when(text != "", F.concat(F.lit(" "), text)).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    longest = rows.agg(F.max(size)).first()[0] or 0
    long = (size > PART) & F.lit(splits)
    found = rows.where(~long).mapInArrow(_encode(shared, ["id"]), f"id {kind}, {FRAGMENT}")
    if splits and longest > PART:
        keys = f"id {kind}, row long, part long"
        parts = rows.where(long).withColumn("row", F.monotonically_increasing_id()).mapInArrow(
            _cut, f"{keys}, text string, low long, high long")
        joined = parts.repartition("row", "part").mapInArrow(
            _encode(shared, ["id", "row", "part"]), f"{keys}, {FRAGMENT}")
        left = -(-longest // PART)
        while left > 1:
            joined = joined.groupBy("row", F.expr(f"part div {FAN}")).applyInArrow(_join, f"{keys}, {FRAGMENT}")
            left = -(-left // FAN)
        found = found.unionByName(joined.drop("row", "part"))
    # The last group of a whole text is closed; what follows it is empty.
    whole = F.when(F.col("same"), F.expr("left(groups, length(groups) - 2)")).otherwise("")
    none = F.lit(0).cast("long")
    return found.select(
        F.col("id").alias(id_col), F.when(F.col("same"), F.col("n_a")).otherwise(none).alias("n_a"),
        F.when(F.col("same"), F.col("n_b")).otherwise(none).alias("n_b"), whole.alias("groups"),
        F.when(F.col("same"), F.col("links")).otherwise(F.array().cast("array<long>")).alias("links"))


def weigh_links(spark: SparkSession, aligned: DataFrame) -> DataFrame:
    """Replace ``links`` by their number ``n_links``, by how many of them are the most frequent
    link of their B token in all rows (``n_best``, with ties), and by the sum of the links'
    frequencies (``count_sum``).

    ``aligned`` is read twice and should be a written table. One of two linked tokens ends with the
    other, so the vocabularies bound how many different links there are; tasks get them all.
    """
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").count()
    found = counts.toArrow().combine_chunks().sort_by("link")
    link, count = found["link"].to_numpy(), found["count"].to_numpy()
    most = np.zeros(int((link & 0xFFFFFFFF).max(initial=0)) + 1, np.int64)
    np.maximum.at(most, link & 0xFFFFFFFF, count)
    shared = spark.sparkContext.broadcast((link, count, count == most[link & 0xFFFFFFFF]))
    names = [c for c in aligned.columns if c != "links"]
    schema = aligned.select(*names).withColumns({c: F.lit(0).cast("long") for c in ("n_links", "n_best", "count_sum")}).schema

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link, count, best = shared.value
        for batch in batches:
            lists = batch["links"]
            size = pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False)
            at = np.searchsorted(link, lists.flatten().to_numpy())
            edge = np.concatenate([[0], np.cumsum(size)])
            sums = [np.diff(np.concatenate([[0], np.cumsum(x[at], dtype=np.int64)])[edge]) for x in (best, count)]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in names), pa.array(size, pa.int64()), *map(pa.array, sums)], schema.names)

    return aligned.mapInArrow(weigh, schema)
