"""Token alignment, language identification and periodic runs, against brute force."""

import os
import random
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from enrolspark.llm import token_alignment as align
from enrolspark.llm.language_id import build_filters, fit_languages, identify_languages
from enrolspark.llm.periodic_runs import collapse, periodic_runs

VOCABULARY, MODEL = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
SCHEMA = "doc_id long, text string, lang string, runs string"
ODD = [(1, None, "en", "x"), (2, "", None, "x"), (2, "", None, "x"), (None, "one two", "en", None),
       (3, " \t\n ", "en", "y"), (4, "word " * 30_000, "en", "y"), (5, "12 34", "en", "y")]


def runs_of(words, least=12):
    """All maximal stretches with a period, by comparing every word with every later one."""
    found = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(least, 2 * p):
                found.setdefault((i, j + p - i), p)
            i = j + 1
    return sorted(((a, n, p) for (a, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    rng = random.Random(0)
    for _ in range(150):
        texts = [None, ""]
        for _ in range(rng.randint(1, 8)):
            words = rng.choices(["a", "b", "é", "D"][:rng.randint(1, 4)], k=rng.choice([1, 5, 12, 40, 150]))
            if rng.random() < 0.5:
                a, p = rng.randrange(len(words)), rng.randint(1, 40)
                words = [words[a + (i - a) % p] if i >= a else w for i, w in enumerate(words)]
            texts.append(rng.choice(["", "\n"]) + rng.choice([" ", " \t"]).join(words))
        runs, collapsed, size = collapse(pa.array(texts))
        for text, found, short, n in zip(texts, runs.to_pylist(), collapsed.to_pylist(), size):
            words = (text or "").split()
            want = runs_of(words)
            gone = {i for a, length, p in want for i in range(a + p, a + length)}
            assert [(r["start"], r["length"], r["period"]) for r in found] == want and n == len(words)
            assert short == " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.fixture(scope="module")
def pair():
    with open(VOCABULARY, encoding="utf-8") as f, open(MODEL, "rb") as g:
        return align.TokenizerPair(f.read(), g.read())


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(VOCABULARY)
    tokenizer.encode_special_tokens = True
    return tokenizer


def groups_of(pair, plain, text):
    """Groups and links by comparing the ends of all tokens; none if a tokenizer changes the text."""
    sides = []
    for ids, table in ((plain.encode(" " + text, add_special_tokens=False).ids, pair.bytes_a), (pair.b.encode(text), pair.bytes_b)):
        parts = [table[i].as_py() for i in ids]
        if b"".join(parts) != (" " + text).encode() or not text:
            return "", []
        sides.append(list(zip(np.cumsum([len(p) for p in parts]).tolist(), ids)))
    out, links, last = [], [], 0
    for end in sorted(dict(sides[0]).keys() & dict(sides[1]).keys()):
        out.append("|".join(",".join(str(i) for e, i in side if last < e <= end) for side in sides))
        links.append(dict(sides[0])[end] << 32 | dict(sides[1])[end])
        last = end
    return ";".join(out), links


TEXTS = ["", "a", "  ", " a  b ", "\n\n x", "a▁b", "<|endoftext|> </s> <0x0A>", "\0", "日本語 テスト", "😀👍🏽 é é ﬁ ①", "x\x85z \x1c q",
         "Some plain words, don't they? 123456 apples " * 5, "لعر بية", "x" * 500, " " * 300]


def test_groups_equal_brute_force_whole_and_in_parts(pair, plain):
    rng = random.Random(1)
    for text in TEXTS:
        want, links = groups_of(pair, plain, text)
        for size in (6, 25, 10 ** 6):
            raw = (" " + text).encode()
            cuts = align.cut_text(raw, size)
            found = align.fragments(pair, [raw[a:b].decode() for a, b, _, _ in cuts] if text else [""],
                                    np.array([c[2] for c in cuts]), np.array([c[3] for c in cuts]))
            if not all(found["same"].to_pylist()):
                assert want == ""
                continue
            parts = found["groups"].to_pylist()
            assert sum(found["links"].to_pylist(), []) == links
            assert reduce(align.join_fragments, parts, align.EMPTY) == want + ";|"
            while len(parts) > 1:  # any other order of joining gives the same
                i = rng.randrange(len(parts) - 1)
                parts[i:i + 2] = [align.join_fragments(parts[i], parts[i + 1])]
            assert parts == [want + ";|"]


def test_long_white_space_is_tokenized(pair):
    assert align.fragments(pair, [" " * 300_000 + "x"], np.zeros(1, int), np.full(1, 1 << 40))["same"].to_pylist() == [True]


def test_long_texts_are_aligned_in_parts(spark, pair, plain, monkeypatch):
    rows = [(i, t) for i, t in enumerate([*TEXTS, TEXTS[11] * 4, None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    monkeypatch.setattr(align, "PART", 40)
    found = align.align_tokens(spark, docs, VOCABULARY, MODEL).checkpoint()
    want = {i: groups_of(pair, plain, t or "") for i, t in rows}
    assert {r.doc_id: (r.groups, r.links) for r in found.collect()} == want
    count = Counter(x for _, links in want.values() for x in links)
    most = Counter()
    for x, n in count.items():
        most[x & 0xFFFFFFFF] = max(n, most[x & 0xFFFFFFFF])
    assert {r.doc_id: (r.n_links, r.n_best, r.count_sum) for r in align.weigh_links(spark, found).collect()} == {
        i: (len(x), sum(count[y] == most[y & 0xFFFFFFFF] for y in x), sum(count[y] for y in x)) for i, (_, x) in want.items()}


def test_languages_of_unseen_texts(spark):
    rng = random.Random(4)
    words = {"aa": "the and with from that this there where".split(), "bb": "und der die mit von dass hier wo".split(),
             "cc": "это как что где там они был для".split()}
    rows = [(i, " ".join(rng.choices(words[x], k=20)), x, None) for i in range(300) for x in words]
    docs = spark.createDataFrame(rows, SCHEMA)
    filters = fit_languages(spark, docs.where("doc_id % 3 = 0"))
    got = identify_languages(spark, docs.where("doc_id % 3 > 0").withColumn("doc_id", F.col("lang")), filters)
    assert got.where("doc_id = lang_pred and score between 0.5 and 1").count() == 600


def test_filters_hold_more_than_64_languages():
    codes = np.arange(7000, dtype=np.uint64)
    filters = build_filters(codes, (codes // 100).astype(np.int64), [str(k) for k in range(70)])
    assert filters.masks.shape[0] == 2 and (filters.false < 0.1).all()


def test_odd_and_empty_tables(spark):
    docs = spark.createDataFrame(ODD, SCHEMA)
    filters = fit_languages(spark, docs)
    got = sorted((r.doc_id or 0, r.lang_pred) for r in identify_languages(spark, docs, filters).collect())
    assert got == [(0, "en"), (1, "und"), (2, "und"), (2, "und"), (3, "und"), (4, "en"), (5, "und")]
    runs = {r.doc_id: (r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(spark, docs).collect()}
    assert runs == {1: (0, [], ""), 2: (0, [], ""), None: (2, [], "one two"), 3: (0, [], ""), 5: (2, [], "12 34"),
                    4: (30_000, [(0, 30_000, 1)], "word")}
    assert periodic_runs(spark, docs).count() == len(ODD)
    none = docs.limit(0)
    assert identify_languages(spark, docs, fit_languages(spark, none)).where("lang_pred = 'und' and score = 0").count() == len(ODD)
    assert identify_languages(spark, none, filters).count() == periodic_runs(spark, none).count() == 0
    assert align.weigh_links(spark, align.align_tokens(spark, none, VOCABULARY, MODEL)).count() == 0
    assert align.align_tokens(spark, docs, VOCABULARY, MODEL).count() == len(ODD)
