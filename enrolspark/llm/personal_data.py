"""Find e-mail addresses, IP addresses, card numbers and phone numbers in texts.

Strict patterns find the base spans. Looser patterns add candidates, on which several labelers
vote: format, gazetteer, context and checksum. Expectation-maximisation estimates from the votes
alone how reliable each labeler is, and the resulting probabilities train a span classifier that
decides on the candidates. Votes are counted over all documents; only the counts, a few hundred
numbers, leave Spark.
"""

from __future__ import annotations

from functools import reduce
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
# Possessive repeats keep the JVM's stack flat on long inputs. A match may start where the last one
# ended or at the start of a run: later starts in a run can't succeed where its first one fails.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_AT, _DOT = r"\x20?[\[({]at[\])}]\x20?", r"(?:\.|\x20?[\[({]dot[\])}]\x20?)"
LOOSE = {
    "email": rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++{_AT}[A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])",
    "card": r"(?<![0-9])[0-9]{4}[\x20.-][0-9]{4}[\x20.-][0-9]{4}[\x20.-][0-9]{4}(?![0-9])",
    "phone": r"(?<![0-9+])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[.-][0-9]{4}(?![0-9])",
}
#: Endings, first digits and ranges in common use.
GAZETTEER = {
    "email": r"(?i)\b(com|org|net|edu|gov|info|io|de|fr|es|uk|eu|ch|at)$",
    "ip": r"^(?!0|127\.|255\.)",
    "card": r"^(4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "phone": r"^(\+[1-9]|\(?[2-9])",
}
#: Words that announce personal data, in English, German, French and Spanish.
CONTEXT = {
    "email": r"(?i)\b(e-?mail|mail|contact|kontakt|correo|courriel|write to)\b",
    "ip": r"(?i)\b(ip|ipv6|host|server|address|adresse|login from)\b",
    "card": r"(?i)\b(card|visa|mastercard|amex|credit|karte|carte|tarjeta)\b",
    "phone": r"(?i)\b(phone|tel|call|mobile|fax|telefon|anruf|téléphone|teléfono|llame)\b",
}
LABELERS = ("format", "gazetteer", "context", "checksum", "free")
#: Probability from which a candidate becomes a span.
ACCEPT = 0.9


def _matches(text: Column, pattern: str) -> Column:
    """Matches of a pattern as structs of ``a``, ``b`` (code points, end exclusive) and ``m``."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<a:int,b:int,m:string>>").alias("out"))

    def place(s, x):
        a = s["at"] + F.length(x["gap"])
        b = a + F.length(x["m"])
        return F.struct(b.alias("at"), F.array_append(s["out"], F.struct(
            a.alias("a"), b.alias("b"), x["m"].alias("m"))).alias("out"))

    pieces = F.filter(F.zip_with(gaps, found, lambda g, m: F.struct(g.alias("gap"), m.alias("m"))),
                      lambda x: x["m"].isNotNull())
    return F.aggregate(pieces, start, place, lambda s: s["out"])


def _digits(m: Column) -> Column:
    return F.regexp_replace(m, "[^0-9]", "")


def _valid(kind: str, m: Column) -> Column:
    """The checksum labeler, which all base spans must pass."""
    if kind == "ip":
        return m.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(\.|$)){4}$") | m.contains(":")
    if kind == "card":
        return F.length(_digits(m)).between(13, 19) & F.call_function("luhn_check", _digits(m))
    if kind == "phone":
        return F.length(_digits(m)).between(9, 15)
    return F.lit(True)


def _of_kind(text: Column, k: int) -> Column:
    """Base spans and candidates of one kind, with the labelers' votes."""
    kind = KINDS[k]

    def votes(x, base):
        left = F.substring(text, F.greatest(x["a"] - 29, F.lit(1)), F.least(x["a"], F.lit(30)))
        around = F.concat(F.when(x["a"] > 0, F.substring(text, x["a"], F.lit(1))).otherwise(""),
                          F.substring(text, x["b"] + 1, F.lit(1)))
        return F.struct(
            F.lit(k).alias("kind"), x["a"].alias("a"), x["b"].alias("b"), F.lit(base).alias("base"),
            F.lit(base).alias("format"), x["m"].rlike(GAZETTEER[kind]).alias("gazetteer"),
            left.rlike(CONTEXT[kind]).alias("context"), _valid(kind, x["m"]).alias("checksum"),
            (~around.rlike("[A-Za-z0-9]")).alias("free"))

    def with_loose(base):
        loose = F.filter(_matches(text, LOOSE[kind]), lambda x: ~F.exists(
            base, lambda y: (y["a"] < x["b"]) & (x["a"] < y["b"])))
        return F.concat(F.transform(base, lambda x: votes(x, True)), F.transform(loose, lambda x: votes(x, False)))

    base = F.filter(_matches(text, BASE[kind]), lambda x: _valid(kind, x["m"]))
    # transform() over an array of one element names a value that is used several times.
    return F.flatten(F.transform(F.array(base), with_loose))


def _with_candidates(docs: DataFrame, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.withColumn("_text", text).withColumn("_found", F.when(
        F.col("_text").rlike(r"[0-9@]|[\[({]at[\])}]"), F.sort_array(F.concat(
            *(_of_kind(F.col("_text"), k) for k in range(len(KINDS))))))).drop("_text")


def estimate(cells: dict[tuple, int], rounds: int = 50) -> dict[tuple, float]:
    """Probability of each vote pattern to be right, by expectation-maximisation.

    ``cells`` counts candidates by (base, votes...). Labelers are taken to err independently.
    Base spans are known to be right, which anchors the two classes.
    """
    n = len(LABELERS)
    p = {c: 1.0 if c[0] else (sum(c[1:]) / n) ** 2 for c in cells}
    for _ in range(rounds):
        yes = sum(w * p[c] for c, w in cells.items())
        no = sum(cells.values()) - yes
        rate = [[(sum(w * q(c) for c, w in cells.items() if c[i + 1]) + 1) / (total + 2)
                 for q, total in ((lambda c: p[c], yes), (lambda c: 1 - p[c], no))] for i in range(n)]
        for c in cells:
            if not c[0]:
                odds = log((yes + 1) / (no + 1))
                for i in range(n):
                    a, b = rate[i] if c[i + 1] else (1 - rate[i][0], 1 - rate[i][1])
                    odds += log(a / b)
                p[c] = 1 / (1 + exp(-max(-50.0, min(50.0, odds))))
    return p


def train(cells: dict[tuple, int], steps: int = 500) -> list[float]:
    """Weights of a logistic span classifier: a constant, then one for each labeler but format.

    It learns from the estimated probabilities. It doesn't see the format vote, which only base
    spans get, so that it can recognise looser spellings.
    """
    target = estimate(cells)
    total = sum(cells.values()) or 1
    w = [0.0] * len(LABELERS)
    for _ in range(steps):
        slope = [0.01 * x for x in w]
        for c, count in cells.items():
            x = (1, *c[2:])
            z = sum(a * b for a, b in zip(w, x))
            miss = (1 / (1 + exp(-max(-50.0, min(50.0, z)))) - target[c]) * count / total
            slope = [s + miss * b for s, b in zip(slope, x)]
        w = [a - b for a, b in zip(w, slope)]
    return w


def learn_labelers(docs: DataFrame, text_col: str = "text") -> dict[int, list[float]]:
    """Classifier weights of each kind, from the votes in all documents."""
    votes = ("base", *LABELERS)
    # One text per candidate and an outer explode keep Spark from finding the spans once per field.
    found = _with_candidates(docs.select(text_col), text_col).select(F.explode_outer(F.transform(
        "_found", lambda x: F.concat(x["kind"].cast("string"), *(
            F.when(x[v], "1").otherwise("0") for v in votes)))).alias("cell"))
    cells: dict[int, dict[tuple, int]] = {}
    for r in found.groupBy("cell").count().where("cell is not null").collect():
        cells.setdefault(int(r["cell"][0]), {})[tuple(map(int, r["cell"][1:]))] = r["count"]
    return {k: train(c) for k, c in cells.items()}


def find_personal_data(docs: DataFrame, weights: dict[int, list[float]], text_col: str = "text",
                       accept: float = ACCEPT) -> DataFrame:
    """Add ``_spans``: structs of ``kind`` (index in KINDS), ``a``, ``b`` and ``base``, in order.

    Positions are code points, the end exclusive. All base spans are kept; candidates need a
    probability of ``accept``. A text without any, or a null one, has an empty array.
    """
    def accepted(x):
        tests = [(x["kind"] == k) & (reduce(lambda a, b: a + b, (
            F.lit(v) * x[name].cast("int") for v, name in zip(w[1:], LABELERS[1:])), F.lit(w[0]))
            >= log(accept / (1 - accept))) for k, w in weights.items()]
        return reduce(lambda a, b: a | b, tests, x["base"])

    spans = F.transform(F.filter("_found", accepted), lambda x: F.struct(x["kind"], x["a"], x["b"], x["base"]))
    return _with_candidates(docs, text_col).withColumn("_spans", F.coalesce(
        spans, F.array().cast("array<struct<kind:int,a:int,b:int,base:boolean>>"))).drop("_found")


def count_kind(spans: Column, k: int) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda x: x["kind"] == k)).cast("long")


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.get(names, x["kind"]), x["a"], x["b"])), ",")
