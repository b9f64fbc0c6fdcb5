"""Corpus jobs over the tables of a folder: ``job(spark, root)`` returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint, new_output_dir
from ..sources.tables import table_path
from .decontaminate import find_overlaps
from .language_id import fit_languages, identify_languages
from .language_model import score_texts
from .line_dedup import drop_repeated_lines
from .ngram_join import ngram_join
from .page_text import extract_text, fit_page_labeller
from .periodic_runs import periodic_runs
from .personal_data import KINDS, count_kind, find_personal_data, learn_labelers, span_text
from .quality_model import fit_quality_model, score_quality
from .quality_rules import cutoffs_from_counts, judge, measure
from .shard_table import assign_shards
from .source_mix import cyclic_weights, schedule
from .token_alignment import align_tokens, weigh_links


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def near_copy_classes(spark: SparkSession, root: str) -> DataFrame:
    """Class of near copies and number of links of every document."""
    return ngram_join(spark, _read(spark, root, "documents").select("doc_id", "text"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and of which items."""
    found = find_overlaps(spark, _read(spark, root, "documents").select("doc_id", "text"),
                          _read(spark, root, "benchmark"))
    hit = F.aggregate("_spans", F.lit(0).cast("long"), lambda s, x: s + x["b"] - x["a"])
    return found.select(
        "doc_id", F.col("_words").alias("n_words"), hit.alias("n_hit"),
        F.size("_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("_items")), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts of every document and whether the rules keep it."""
    docs = _read(spark, root, "documents").select("doc_id", "lang", "text")
    good = _read(spark, root, "labels").where("quality = 1")
    ensure_checkpoint(spark)
    # Texts are measured once; cutoffs and verdicts need the counts alone.
    measured = measure(docs).drop("text").checkpoint()
    return judge(measured, cutoffs_from_counts(measured, good)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by kind and the positions."""
    docs = _read(spark, root, "documents").select("doc_id", "text")
    found = find_personal_data(docs, learn_labelers(docs)).drop("text")
    found = found.withColumn("_base", F.filter("_spans", lambda x: x["base"]))
    return found.select(
        "doc_id",
        *(count_kind(F.col("_base"), k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)),
        F.sha2(span_text(F.col("_base")), 256).alias("base_sha256"), span_text(F.col("_spans")).alias("spans"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the weighted mix of all sources takes."""
    docs = _read(spark, root, "documents").select("doc_id", "source", "text")
    return schedule(spark, docs, cyclic_weights(docs)).select(
        "doc_id", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"), (F.col("_size") * F.col("_copies")).alias("taken"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Table slot and shard of every document."""
    return assign_shards(spark, _read(spark, root, "documents").select("doc_id"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line, fuzzily or not.

    ``n_lines`` counts the lines with a letter or digit before, and ``n_repeated`` those removed.
    """
    docs = _read(spark, root, "documents").select("doc_id", "text")
    lines = F.filter(F.split("text", "\n", -1), lambda x: x.rlike(r"[\p{L}\p{N}]"))
    n_lines = F.coalesce(F.array_size(lines), F.lit(0)).cast("long")
    return drop_repeated_lines(spark, docs.withColumn("n_lines", n_lines), gone_col="n_repeated").select(
        "doc_id", "n_lines", "n_repeated", "text")


def _remainder(parts: int):
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a third of the ids is held out from learning."""
    docs = _read(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(_remainder(3) == 1, F.lit(False))
    model = fit_quality_model(spark, docs.where(~held_out), _read(spark, root, "labels").where(~held_out))
    return score_quality(spark, docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    pages = _read(spark, root, "pages").select("page_id", "url", "html")
    return extract_text(spark, pages, fit_page_labeller(spark, pages)).withColumn(
        "n_chars", F.length("text").cast("long"))


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under a model that learns from six sevenths of the ids."""
    docs = _read(spark, root, "documents").select("doc_id", "text")
    return score_texts(spark, docs, F.coalesce(_remainder(7) == 2, F.lit(False)))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a third of the ids is held out from learning."""
    docs = _read(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(_remainder(3) == 1, F.lit(False))
    return identify_languages(spark, docs, fit_languages(spark, docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def run_digests(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Per document: number of periodic runs, the longest one, and digests of all runs and of the
    text without repeats."""
    found = periodic_runs(spark, docs)
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    found = found.withColumn("_best", best)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_best.start")).alias("start"),
        F.col("_best.length").alias("length"), (-F.col("_best.period")).alias("period"),
        F.expr("1000 * _best.length div -_best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def aligned_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Per document: tokens of a byte-level and a piece vocabulary, groups of tokens that cover the
    same bytes, and how usual its links are in all documents.

    ``tokenizers`` is the folder of the two vocabulary files, ``TOKENIZER_DIR`` by default.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    found = align_tokens(spark, _read(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                         os.path.join(folder, "piece_bpe_32k.model"))
    path = new_output_dir(spark, "token-groups")
    found.select(
        F.col("doc_id").cast("long").alias("doc_id"), "n_a", "n_b", F.size("links").cast("long").alias("n_groups"),
        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"), "links",
    ).write.option("compression", "zstd").parquet(path)
    return weigh_links(spark, spark.read.parquet(path)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
