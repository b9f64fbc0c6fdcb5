"""Quality rules whose cutoffs have a proven limit on how many good documents they reject.

Each rule rejects documents with a high share of something, such as symbols or repeated
passages. Cutoffs are picked per language on documents that people marked as good. A cutoff
counts as safe if the exact binomial test refutes that it rejects more than the allowed share.
"""

from __future__ import annotations

from math import exp, lgamma, log, log1p

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
#: Share of good documents that all rules together may reject, and the error of that promise.
MAX_REJECTED, ERROR = 0.02, 0.05
#: Rules and the share, in whole per cent, that each one looks at.
RULES = {
    "symbols": "100 * n_symbols div greatest(word_chars, 1)",
    "capitals": "100 * n_capitals div greatest(word_chars, 1)",
    "exclamations": "100 * n_exclamations div greatest(word_chars, 1)",
    "repeats": "100 * n_repeat_words div greatest(n_words, 1)",
    "duplicate_lines": "100 * n_dup_lines div greatest(n_lines, 1)",
}


def _count(text: Column, chars: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, chars, ""))).cast("long")


def _repeated(words: Column, windows: Column) -> Column:
    """Words in windows that occur at least twice."""
    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def twins(s):
        return F.filter(s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"]))

    def covered(at):
        return F.aggregate(F.transform(at, lambda x, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW)))), F.lit(0), lambda a, b: a + b)

    # transform() over an array of one element names a value that is used several times.
    found = F.transform(F.array(pairs), lambda s: F.sort_array(F.transform(
        F.coalesce(twins(s), F.array()), lambda x: x["i"])))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
        F.transform(found, covered)[0]).cast("long")


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts that the rules use; a null text has none of anything.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_capitals``, ``n_exclamations``, ``n_lines``
    (those with a word), ``n_dup_lines`` (equal to an earlier one) and ``n_repeat_words`` (words
    in windows of five words that the text holds at least twice).
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    docs = docs.withColumns({
        "_words": F.array_remove(F.split(text, f"{SPACE}+", -1), ""),
        "_lines": F.filter(F.split(text, "\n", -1), lambda x: x.rlike(WORD))})
    docs = docs.withColumn("_windows", F.when(F.size("_words") >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size("_words") - WINDOW),
        lambda i: F.xxhash64(*(F.get("_words", i + k) for k in range(WINDOW))))).otherwise(F.array().cast("array<long>")))
    return docs.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": _count(text, SYMBOLS),
        "n_capitals": _count(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        "n_exclamations": _count(text, "!"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": _repeated(F.col("_words"), F.col("_windows")),
    }).drop("_words", "_lines", "_windows")


def at_most(k: int, n: int, p: float) -> float:
    """Probability of at most k successes in n trials."""
    return sum(exp(lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1) + i * log(p) + (n - i) * log1p(-p))
               for i in range(k + 1))


def safe_cutoff(counts: dict[int, int], n: int, allowed: float, error: float) -> int | None:
    """The lowest share, in per cent, from which on a rule may reject.

    ``counts`` has the good documents by share. Cutoffs are tested from the loosest down, and
    the first that fails ends the search, so that trying many costs no further correction.
    """
    best, rejected = None, sum(v for k, v in counts.items() if k > 100)
    for cutoff in range(100, 0, -1):
        rejected += counts.get(cutoff, 0)
        if rejected > allowed * n or at_most(rejected, n, allowed) > error:
            break
        best = cutoff
    return best


def learn_cutoffs(docs: DataFrame, good: DataFrame, id_col: str = "doc_id", stratum: str = "lang",
                  text_col: str = "text", max_rejected: float = MAX_REJECTED,
                  error: float = ERROR) -> dict[str, dict[str, int]]:
    """``cutoffs_from_counts`` for documents that are not measured yet."""
    rows = docs.select(id_col, stratum, text_col).join(good.select(id_col), id_col, "left_semi")
    return _cutoffs(measure(rows, text_col), stratum, max_rejected, error)


def cutoffs_from_counts(measured: DataFrame, good: DataFrame, id_col: str = "doc_id", stratum: str = "lang",
                        max_rejected: float = MAX_REJECTED, error: float = ERROR) -> dict[str, dict[str, int]]:
    """Cutoffs by stratum and rule, from all documents whose ids are in ``good``.

    ``measured`` has the counts of ``measure``. ``max_rejected`` is shared out among the rules, and
    ``error`` among all rules and strata (Bonferroni). Strata with too few good documents for any
    promise get no cutoffs, and neither do documents without a stratum.
    """
    return _cutoffs(measured.join(good.select(id_col), id_col, "left_semi"), stratum, max_rejected, error)


def _cutoffs(measured: DataFrame, stratum: str, max_rejected: float, error: float) -> dict[str, dict[str, int]]:
    shares = measured.select(
        F.col(stratum).cast("string").alias("stratum"),
        F.explode(F.map_from_arrays(F.array(*map(F.lit, RULES)),
                                    F.array(*map(F.expr, RULES.values())))).alias("rule", "share"))
    # Fewer than this many good documents can't refute anything, whatever they look like.
    allowed = max_rejected / len(RULES)
    least = int(log(error) / log1p(-allowed))
    counts: dict[str, dict[str, dict[int, int]]] = {}
    grouped = shares.where("stratum is not null").groupBy("stratum", "rule", "share").count()
    enough = grouped.groupBy("stratum", "rule").agg(
        F.sum("count").alias("n"), F.map_from_entries(F.collect_list(F.struct("share", "count"))).alias("c")
    ).where(F.col("n") >= least)
    for r in enough.collect():
        counts.setdefault(r.stratum, {})[r.rule] = r.c
    each = error / max(1, len(RULES) * len(counts))
    return {s: {rule: cut for rule, c in rules.items()
                if (cut := safe_cutoff(c, sum(c.values()), allowed, each))}
            for s, rules in counts.items()}


def judge(measured: DataFrame, cutoffs: dict[str, dict[str, int]], stratum: str = "lang") -> DataFrame:
    """Add ``base_failed`` and ``kept`` to documents with the counts of ``measure``.

    ``base_failed`` marks documents of under ten words, or with over 20% of words in repeated
    windows. Others are kept unless a share reaches the cutoff of its rule and stratum.
    """
    rejected = F.lit(False)
    for name, rules in sorted(cutoffs.items()):
        for rule, cut in sorted(rules.items()):
            rejected = rejected | (F.col(stratum).eqNullSafe(name) & (F.expr(RULES[rule]) >= cut))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & ~rejected)


def apply_rules(docs: DataFrame, cutoffs: dict[str, dict[str, int]], stratum: str = "lang",
                text_col: str = "text") -> DataFrame:
    """``measure`` and ``judge`` in one go."""
    return judge(measure(docs, text_col), cutoffs, stratum)
