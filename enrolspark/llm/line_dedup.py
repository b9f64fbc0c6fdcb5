"""Remove fuzzy repeats of lines across all documents.

Two lines are fuzzy copies if few enough words must be edited to turn one normalised line into
the other. Only lines that share a sampled run of three words are compared. Each line samples the
runs with the smallest hashes, so that lines with many runs in common pick some of the same ones.
Of each connected group of copies one occurrence stays.

Texts are read again where they are needed, instead of being stored or moved with their lines. That
is only for pairs whose numbers of words and parities (see ``_parities``) leave room for a copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import drop_shuffles, ensure_checkpoint, new_output_dir
from .sampling import keep_rows

SIMILARITY = 0.8
#: Words in a run, and the runs that a line samples. A line with no more runs than that samples all
#: of them, and then no copy with a similarity of 0.8 is missed.
RUN, SAMPLED = 3, 12
#: Scripts without spaces between words: Thai, Lao, Burmese, Khmer, kana and ideographs. Their
#: characters count as words.
UNSPACED = (r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u31F0-\u31FF\u3400-\u4DBF\u4E00-\u9FFF"
            r"\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{3FFFF}]")
#: Up to so many line ids are broadcast to pick their texts; more are joined by a shuffle.
FEW_LINES = 1_000_000
#: The last bits of a line's id hold its number of words, up to this one.
MOST_WORDS = 1023


def words_of(line: Column) -> Column:
    """Words in lower case; all but letters and digits separates them. Ends can be empty strings."""
    low = F.lower(line)
    # These characters have three bytes at least, like quotes and dashes, which the range leaves out.
    # The tests are quick, and false for most lines.
    wide = (F.octet_length(line) > F.length(line) + 1) & line.rlike(r"[\u0E00-\u1FFF\u3040-\x{10FFFF}]")
    spaced = F.when(wide, F.regexp_replace(low, UNSPACED, " $0 ")).otherwise(low)
    return F.split(spaced, r"[^\p{L}\p{N}]+")


def _hashes(line: Column) -> Column:
    """Hashes of the words of a line."""
    # An empty string's hash is the same everywhere.
    return F.array_remove(F.transform(words_of(line), lambda w: F.xxhash64(w)), F.xxhash64(F.lit("")))


def _sampled_runs(h: str) -> Column:
    """The smallest hashes of runs of three words, from a column with the words' hashes."""
    n = F.size(h)
    runs = F.transform(F.slice(h, 1, F.greatest(n - (RUN - 1), F.lit(0))), lambda x, i: F.xxhash64(x, *(F.get(h, i + k) for k in range(1, RUN))))
    # An edit in the middle of four or five words leaves no run of three, but both ends.
    ends = F.xxhash64(F.get(h, F.lit(0)), F.get(h, F.lit(1)), F.get(h, n - 2), F.get(h, n - 1))
    return F.when(n >= RUN, F.slice(F.sort_array(F.array_distinct(
        F.when(n.isin(4, 5), F.array_append(runs, ends)).otherwise(runs))), 1, SAMPLED))


def _parities(h: str) -> tuple[Column, Column]:
    """Bits for 128 groups of words: whether the line has an odd number of words of each.

    A replaced word changes two of these bits at most, an inserted or removed one changes one.
    """
    zero = F.lit(0).cast("long")
    bit = lambda which, x: F.call_function("shiftleft", which, x.bitwiseAND(F.lit(63)).cast("int"))
    upper = lambda x: F.shiftrightunsigned(x, 63)
    return (F.aggregate(h, zero, lambda a, x: a.bitwiseXOR(bit(upper(x), x))),
            F.aggregate(h, zero, lambda a, x: a.bitwiseXOR(bit(1 - upper(x), x))))


def _may_be_copies(a: str, b: str, threshold: float) -> Column:
    """Whether lines can be similar enough, by the numbers of words in their ids and by parities."""
    x, y = (F.col(f"{t}.line").bitwiseAND(F.lit(MOST_WORDS)) for t in (a, b))
    most = F.floor(F.greatest(x, y) * (1 - threshold) + 1e-9)
    differ = sum(F.bit_count(F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}"))) for c in ("odd", "even"))
    return (F.greatest(x, y) == MOST_WORDS) | ((F.abs(x - y) <= most) & (differ <= 2 * most - F.abs(x - y)))


def _letters(hashes: Column) -> Column:
    """A text with one character for each word, so that an edit distance counts words.

    The characters are a million code points above the basic plane, picked by hash: ten bits of it
    for each half of a surrogate pair.
    """
    pair = lambda h: F.hex(h.bitwiseAND(F.lit(0x03FF03FF)).bitwiseOR(F.lit(0xD800DC00)))
    return F.decode(F.unhex(F.array_join(F.transform(hashes, pair), "")), "UTF-16BE")


def _rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """All lines of all texts. ``of`` tells texts apart whose ids are equal or null."""
    text = F.col(text_col).cast("string")
    return docs.select(F.col(id_col).alias("doc"), F.xxhash64(text).alias("of"), F.posexplode(
        F.split(text, "\n", -1)).alias("pos", "text"))


def _links(spark: SparkSession, rows: DataFrame, pairs: DataFrame, threshold: float) -> DataFrame:
    """Those pairs of lines ``a``, ``b`` whose texts are similar enough. Both have ``line`` and ``raw``."""
    pairs = _stored(spark, "pairs", pairs.select(*(F.struct(f"{t}.line", f"{t}.raw").alias(t) for t in "ab")).distinct())
    ids = pairs.select(F.explode(F.array("a", "b")).alias("x")).select("x.*").distinct().checkpoint()
    few = F.broadcast if ids.count() <= FEW_LINES else (lambda t: t)
    found = _stored(spark, "words", rows.select(F.xxhash64("text").alias("raw"), "text").join(few(ids), "raw").groupBy("line").agg(
        F.min("text").alias("text")).select("line", _letters(_hashes(F.col("text"))).alias("words")))
    both = pairs.select(F.col("a.line").alias("a"), F.col("b.line").alias("b")).join(
        found.select(F.col("line").alias("a"), F.col("words").alias("x")), "a").join(
        found.select(F.col("line").alias("b"), F.col("words").alias("y")), "b")
    most = f"cast(floor(greatest(length(x), length(y)) * {1 - threshold} + 1e-9) as int)"
    return both.where(F.expr(f"levenshtein(x, y, {most}) >= 0")).select("a", "b").checkpoint()


def _placed(spark: SparkSession, docs: DataFrame, id_col: str, text_col: str, threshold: float) -> DataFrame:
    """``line_groups`` with ``of``, which tells texts apart whose ids are equal or null."""
    ensure_checkpoint(spark)
    with drop_shuffles(spark):
        lines, labels = _labelled(spark, _rows(docs, id_col, text_col), threshold)
    group = Window.partitionBy("group")
    place = F.struct("doc", "pos", "of")
    return lines.select("doc", "of", "pos", "line").join(labels, "line", "left").withColumn(
        "group", F.coalesce("group", "line")).withColumn("first", place.eqNullSafe(F.min(place).over(group)))


def _labelled(spark: SparkSession, rows: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """All lines with their ids, and the groups of those that have fuzzy copies."""
    hashed = keep_rows(rows.select("doc", "of", "pos", F.xxhash64("text").alias("raw"), _hashes(F.col("text")).alias("h")),
                       F.size("h") > 0)
    odd, even = _parities("h")
    line = F.xxhash64("h").bitwiseAND(F.lit(~MOST_WORDS)).bitwiseOR(F.least(F.size("h"), F.lit(MOST_WORDS)).cast("long"))
    lines = _stored(spark, "lines", hashed.select(
        "doc", "of", "pos", "raw", line.alias("line"), odd.alias("odd"), even.alias("even"), _sampled_runs("h").alias("runs")))

    # Copies of one line are in all of its groups, and a window needs no second shuffle to find these.
    same = Window.partitionBy("key")
    shared = _stored(spark, "shared-runs", lines.select("line", F.explode("runs").alias("key")).withColumns({"m": F.min("line").over(same), "most": F.max("line").over(same)}).where(
        "m < most").select("key", "line", "m"))
    # One way to write each line is enough: all have the same words.
    marks = _stored(spark, "different-lines", lines.groupBy("line").agg(*(F.min(c).alias(c) for c in ("raw", "odd", "even"))))
    pairs = shared.where("line <> m").select("m", "line").distinct().alias("p").join(
        marks.alias("a"), F.col("p.m") == F.col("a.line")).join(marks.alias("b"), F.col("p.line") == F.col("b.line"))
    links = _links(spark, rows, pairs.where(_may_be_copies("a", "b", threshold)), threshold)
    labels = connected_components(spark, links)

    labelled = shared.select("key", "line").distinct().join(labels.withColumnRenamed("node", "line"), "line", "left").withColumn(
        "component", F.coalesce("component", "line"))
    mixed = labelled.withColumns({"x": F.min("component").over(same), "y": F.max("component").over(same),
                                  "size": F.count("*").over(same)}).where("x < y and size > 2")
    rest = _stored(spark, "open-runs", mixed.select("key", "line", "component").join(marks, "line"))
    more = rest.alias("a").join(rest.alias("b"), (F.col("a.key") == F.col("b.key")) & (F.col("a.line") < F.col("b.line")) & (
        F.col("a.component") != F.col("b.component")) & _may_be_copies("a", "b", threshold))
    links = links.union(_links(spark, rows, more, threshold))
    return lines, connected_components(spark, links).select(F.col("node").alias("line"), F.col("component").alias("group"))


def _stored(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    path = new_output_dir(spark, name)
    rows.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def line_groups(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                threshold: float = SIMILARITY) -> DataFrame:
    """Every line with a letter or digit: ``doc``, ``pos``, ``line``, ``group``, ``first``.

    ``pos`` counts the lines of a text from 0, ``line`` stands for the normalised text, and
    ``group`` for the connected group of fuzzy copies. ``first`` marks the occurrence to keep, the
    one with the smallest ``doc`` and ``pos``. Null texts have no lines.

    The lines that share a run are first compared with one of them only. What that leaves
    unconnected is compared in full, so that no group is split and few pairs are produced.
    """
    return _placed(spark, docs, id_col, text_col, threshold).select("doc", "pos", "line", "group", "first")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        gone_col: str | None = None, threshold: float = SIMILARITY) -> DataFrame:
    """``docs`` without the lines that are fuzzy copies of an earlier one; columns stay as they are.

    ``gone_col`` names a further column for the number of lines removed. Rows with the same id and
    the same text count as one document. A document that loses all its lines keeps an empty text.
    """
    gone = _placed(spark, docs, id_col, text_col, threshold).where("not first").groupBy(
        F.col("doc").alias("_doc"), F.col("of").alias("_of")).agg(F.collect_set("pos").alias("_gone"))
    text = F.col(text_col).cast("string")
    kept = F.filter(F.split(text, "\n", -1), lambda x, i: ~F.array_contains("_gone", i))
    found = docs.join(gone, F.col(id_col).eqNullSafe(F.col("_doc")) & (F.xxhash64(text) == F.col("_of")), "left")
    if gone_col:
        found = found.withColumn(gone_col, F.coalesce(F.array_size("_gone"), F.lit(0)).cast("long"))
    return found.withColumn(text_col, F.when(F.col("_gone").isNull(), F.col(text_col)).otherwise(
        F.array_join(kept, "\n"))).drop("_doc", "_of", "_gone")
