"""Corpus operators on small made-up rows, against brute force or known answers."""

import glob
import itertools
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from enrolspark.llm import language_model, line_dedup, page_text, personal_data, quality_model, queries, source_mix
from enrolspark.llm.decontaminate import find_overlaps, remove_overlaps
from enrolspark.llm.line_dedup import drop_repeated_lines, line_groups
from enrolspark.llm.ngram_join import drop_near_copies, least_matches, ngram_join
from enrolspark.llm.quality_rules import RULES, apply_rules, at_most, learn_cutoffs, safe_cutoff
from enrolspark.llm.shard_table import assign_shards, fill_table
from enrolspark.llm.words import scan
from enrolspark.session import drop_shuffles

SCHEMA = "doc_id long, text string, lang string, source string, slot string"
ODD = [(1, None, "en", "a", "x"), (2, "", None, None, "x"), (2, "", None, None, "x"), (None, "one two", "en", "a", None),
       (3, " \t\n ", "en", "b", "y"), (4, "word " * 30_000, "en", "b", "y")]


def made_up(seed, n=60):
    """Random texts with exact and near copies."""
    rng = random.Random(seed)
    texts = [" ".join(rng.choice("abcdefghijklmnopqrstuvwxyz") * 2 for _ in range(rng.randint(1, 60))) for _ in range(n)]
    for t in texts[:20]:
        words = t.split()
        words[rng.randrange(len(words))] = "new"
        texts += [t, " ".join(words)]
    return [(i, t, "en", "s", None) for i, t in enumerate(texts)]


def test_words_are_those_of_a_regular_expression():
    texts = ["Hello  wörld x", "", None, " a b\ta\n", "Ab", "x"]
    words = scan(pa.array(texts))
    want = [w for t in texts for w in re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())]
    assert [bytes(words.data[a:b]).decode() for a, b in zip(words.start, words.end)] == want
    assert len(set(words.hash.tolist())) == len(set(want))


def test_join_finds_all_links_and_classes(spark):
    rows = made_up(1)
    sets = {i: {tuple(t.split()[k: k + 5]) for k in range(max(1, len(t.split()) - 4))} for i, t, *_ in rows}
    links, group = dict.fromkeys(sets, 0), {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a], links[b] = links[a] + 1, links[b] + 1
            x, y = sorted((group[a], group[b]))
            group = {i: x if g == y else g for i, g in group.items()}
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: (r.class_id, r.links) for r in ngram_join(spark, docs).collect()}
    assert got == {i: (group[i], links[i]) for i in sets}
    kept = drop_near_copies(spark, docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_pruning_keeps_likely_pairs():
    assert least_matches(125) < 0.8 * 125 * 0.8 and least_matches(25) < least_matches(125)


def test_overlaps_with_items(spark):
    items = spark.createDataFrame([(1, "a b c d e f g h i j k l"), (2, "x y"), (None, "m n o"), (5, None)],
                                  "item_id long, text string")
    docs = spark.createDataFrame([(1, "Q, b c d e f g h i j k! z", "en", "s", None), (2, "b c d e x-Y e", "en", "s", None),
                                  (3, "m n", "en", "s", None), (4, "x y", "en", "s", None)], SCHEMA)
    got = {r.doc_id: ([(s.a, s.b) for s in r._spans], r._items) for r in find_overlaps(spark, docs, items).collect()}
    assert got == {1: ([(1, 11)], ["1"]), 2: ([(4, 6)], ["2"]), 3: ([], []), 4: ([(0, 2)], ["2"])}
    left = {r.doc_id: r.text for r in remove_overlaps(spark, docs, items).collect()}
    assert left == {1: "Q, ! z", 2: "b c d e  e", 3: "m n"}


def test_fuzzy_lines_keep_their_first_occurrence(spark):
    line = " ".join(f"w{i}" for i in range(200))
    docs = spark.createDataFrame([(1, f"{line}\nonly here and nowhere", "en", "s", None),
                                  (2, f"x\n{line.upper()}!\nanother line of words", "en", "s", None)], SCHEMA)
    got = {r.doc_id: r.text for r in drop_repeated_lines(spark, docs).collect()}
    assert got == {1: f"{line}\nonly here and nowhere", 2: "x\nanother line of words"}


def test_repeated_lines_are_taken_out_of_the_texts(spark, tmp_path):
    line = " ".join(f"w{i}" for i in range(20))
    rows = [(1, f"{line}\n--\nRead more"), (2, f"{line} end\nread more!\nonly here"), (3, None), (4, "READ MORE"),
            (None, "one more text"), (None, "another text\none more text"), (5, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = Counter(tuple(r) for r in queries.repeated_lines(spark, str(tmp_path)).collect())
    assert got == Counter([
        (1, 2, 0, f"{line}\n--\nRead more"), (2, 3, 2, "only here"), (3, 0, 0, None), (4, 1, 1, ""),
        (None, 1, 0, "one more text"), (None, 2, 1, "another text"), (5, 0, 0, "")])


def test_lines_that_share_their_first_words_are_told_apart(spark):
    # Made-up lines that share their first words, and are no copies but for the last two.
    start = "all rights reserved by"
    texts = [f"{start} " + " ".join(f"n{i}x{k}" for k in range(8)) for i in range(300)]
    texts.append(texts[-1].replace("n299x7", "other"))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.doc for r in line_groups(spark, docs).where("not first").collect()] == [300]


def edits(a, b):
    """Words to insert, remove or replace to turn one list into the other."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_edited_lines_are_found_like_by_brute_force(spark):
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(10 ** 6)}"
    lines = []
    for n in (4, 5, 6, 10, 20, 50, 100):
        for share in (0.01, 0.05, 0.1, 0.2, 0.25):
            line = [word() for _ in range(n)]
            copy = list(line)
            for i in rng.sample(range(n), max(1, int(n * share))):
                copy[i] = rng.choice([word(), f"{word()} {copy[i]}", ""])
            lines += [line, " ".join(copy).split()]
    group = list(range(len(lines)))
    for i, j in itertools.combinations(group[:], 2):
        longest = max(len(lines[i]), len(lines[j]))
        if abs(len(lines[i]) - len(lines[j])) <= longest // 5 and edits(lines[i], lines[j]) <= longest // 5:
            group = [group[i] if g == group[j] else g for g in group]
    assert len(lines) > len(set(group)) + 20
    docs = spark.createDataFrame([(i, " ".join(t), "en", "s", None) for i, t in enumerate(lines)], SCHEMA)
    got = {r.doc for r in line_groups(spark, docs).where("first").collect()}
    assert got == {group.index(g) for g in set(group)}


def test_only_possible_copies_have_their_texts_read(spark):
    line = [f"w{i}" for i in range(60)]
    others = {"replaced": line[:48] + [f"x{i}" for i in range(12)], "removed": line[12:], "unlike": line[:30] + [f"x{i}" for i in range(30)]}
    def marked(rows):
        odd, even = line_dedup._parities("h")
        return spark.createDataFrame(rows, "name string, text string").withColumn("h", line_dedup._hashes(F.col("text"))).select(
            "name", F.size("h").cast("long").alias("line"), odd.alias("odd"), even.alias("even"))
    pairs = marked([("line", " ".join(line))]).alias("a").crossJoin(marked([(k, " ".join(v)) for k, v in others.items()]).alias("b"))
    assert {r.name for r in pairs.where(line_dedup._may_be_copies("a", "b", 0.8)).select("b.name").collect()} == {"replaced", "removed"}


def test_shuffle_files_go_with_their_step(spark, tmp_path):
    folder = os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir", None) or "/tmp"
    files = lambda: set(glob.glob(f"{folder}/blockmgr-*/*/shuffle_*.data"))
    before = files()
    with drop_shuffles(spark):
        spark.range(1000).groupBy(F.col("id") % 7).count().write.parquet(str(tmp_path / "counts"))
    for _ in range(50):  # Spark deletes them in the background
        if files() <= before:
            break
        time.sleep(0.2)
    assert files() <= before
    assert spark.read.parquet(str(tmp_path / "counts")).count() == 7


def test_short_lines_and_lines_without_spaces_are_compared(spark):
    texts = ["Read more\n7\n--\n", "read more!\n7\nRead less", "今日は天気がとても良いです。", "今日は天気がとても良いでは"]
    docs = spark.createDataFrame([(i, t, "en", "s", None) for i, t in enumerate(texts)], SCHEMA)
    got = {(r.doc, r.pos): r.first for r in line_groups(spark, docs).collect()}
    assert got == {(0, 0): True, (0, 1): True, (1, 0): False, (1, 1): False, (1, 2): True, (2, 0): True, (3, 0): False}


def test_shards_share_slots_evenly_and_few_move():
    names = [f"s{i}" for i in range(10)]
    table, smaller = fill_table(names, 10_007), fill_table(names[:-1], 10_007)
    assert np.ptp(np.bincount(table)) <= 1
    assert np.mean([a != b for a, b in zip(table, smaller)]) < 0.25
    with pytest.raises(ValueError):
        fill_table([])


def test_mix_reaches_its_targets(spark):
    rows = [(i, "w " * (1 + i % 7), "en", "abc"[min(i % 10, 2)], None) for i in range(3000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = source_mix.schedule(spark, docs, source_mix.cyclic_weights(docs)).groupBy("source", "_target", "_source_size").agg(
        F.sum(F.col("_size") * F.col("_copies")).alias("taken")).collect()
    total = sum(r._source_size for r in got)
    assert abs(sum(r._target for r in got) - total) < 1e-6 * total
    assert all(abs(r.taken - r._target) <= 7 and r._target <= 3 * r._source_size + 1e-6 for r in got)


def test_personal_data(spark):
    text = "😀 a@b.c_d@e.fg, 10.0.0.300 10.0.0.3 or 4111 1111 1111 1111 or +1 212 555 1234"  # made up
    found = personal_data.find_personal_data(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string"), {})
    got = {r.doc_id: [(personal_data.KINDS[s.kind], text[s.a: s.b]) for s in r._spans] for r in found.collect()}
    assert got == {2: [], 1: [("email", "a@b.c"), ("email", "_d@e.fg"), ("ip", "10.0.0.3"),
                              ("card", "4111 1111 1111 1111"), ("phone", "+1 212 555 1234")]}


def test_cutoffs_are_safe_and_need_enough_documents():
    assert safe_cutoff({0: 5000}, 5000, 0.004, 0.001) == 1
    assert safe_cutoff({0: 4900, 50: 100}, 5000, 0.004, 0.001) == 51
    assert safe_cutoff({0: 100}, 100, 0.004, 0.001) is None
    assert abs(at_most(1, 3, 0.5) - 0.5) < 1e-9


def test_cutoffs_learn_from_all_good_documents(spark):
    docs = spark.range(80_000).selectExpr("id doc_id", "if(id % 40 = 0, 'rare', 'common') lang", "'plain words' text")
    assert learn_cutoffs(docs, docs) == {lang: dict.fromkeys(RULES, 1) for lang in ("rare", "common")}


def test_classifier_learns_style_without_bad_examples():
    rng = random.Random(2)
    good = [" ".join(rng.choice(["some", "plain", "words", "here"]) for _ in range(50)) + "." for _ in range(300)]
    bad = [t.upper().replace(" ", "!! ") for t in good]
    x, y = quality_model.features(pa.array(good)), quality_model.features(pa.array(bad))
    model = quality_model.fit(x[:150], np.concatenate([x[150:], y[:100]]), 0.6)
    assert (quality_model.predict(model, x) > 0.5).mean() > 0.95 and (quality_model.predict(model, y) < 0.5).mean() > 0.95


def test_pages_without_ids_are_sampled_like_others(spark, monkeypatch):
    monkeypatch.setattr(page_text, "PAGES", 100)
    monkeypatch.setattr(page_text, "fit", len)
    for page_id in ("null", "7L"):
        pages = spark.range(5000).selectExpr(f"cast({page_id} as long) page_id", "concat('<p>', id) html")
        assert 50 < page_text.fit_page_labeller(spark, pages) < 200


def test_page_blocks():
    html = "<body><nav><a href=x>Menu</a></nav><article><h1>A &amp; b</h1><script>no</script><p>One\n two<br><p>Three</article>"
    got = [(b.text, "article" in b.path) for b in page_text.blocks(html)]
    assert got == [("Menu", False), ("A & b", True), ("One two", True), ("Three", True)]
    assert page_text.blocks(None) == []


def test_elements_without_end_tags_do_not_nest():
    for tag, html in (("li", "<ul>" + "<li>x" * 100_000), ("td", "<table>" + "<tr><td>x<td>y" * 50_000)):
        found = page_text.blocks(html)
        assert len(found) == 100_000 and {b.path.count(tag) for b in found} == {1}
    assert max(len(b.path) for b in page_text.blocks("<div>x" * 20_000)) == page_text.DEPTH


def test_all_words_of_a_block_count():
    long, other = (page_text.Block(("p",), "same " * 100 + end, 0.0) for end in ("one two.", "six ten."))
    assert (page_text.encode([long]) != page_text.encode([other])).any()


def test_windows_score_every_subword_once():
    rng = np.random.default_rng(0)
    ids = rng.integers(0, 50, 400)
    cells = np.bincount(language_model.neighbours(ids), minlength=100 * 2 * language_model.GROUPS)
    model = language_model.fit(ids, cells.reshape(100, -1))
    first = np.array([0, 2, 150, 400])
    scores = language_model.subword_scores(model, ids, first)
    assert (scores[first[:-1]] == 0).all() and (np.delete(scores, first[:-1]) < 0).all()


def test_frequent_words_keep_to_their_limit(spark):
    counts = spark.createDataFrame([(i, 1 if i < 50 else i) for i in range(60)], "word long, count long")
    words = lambda limit: {r.word for r in language_model._frequent(counts, limit).collect()}
    assert words(20) == set(range(50, 60)) and words(60) == set(range(60))
    assert len(words(5)) <= 5 and words(0) == set()


def test_odd_and_empty_tables(spark):
    docs = spark.createDataFrame(ODD, SCHEMA)
    items = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    good = spark.createDataFrame([(1,), (None,)], "doc_id long")
    for rows in (docs, docs.limit(0)):
        n = rows.count()
        assert ngram_join(spark, rows).count() == n
        assert find_overlaps(spark, rows, items).count() == n
        assert assign_shards(spark, rows).count() == n
        assert apply_rules(rows, learn_cutoffs(rows, good)).count() == n
        assert quality_model.score_quality(spark, rows, None).count() == n
        assert source_mix.schedule(spark, rows, source_mix.cyclic_weights(rows)).count() == n


def test_subwords_are_counted_in_all_texts(spark):
    """Neighbours within each text, its ends included, and none across texts."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], language_model.FILE), encoding="utf-8") as f:
        rules = f.read()
    texts = ["one two three one", "", "two", "one " * 300, None]
    rows = spark.createDataFrame([(t or "",) for t in texts], "text string").repartition(3)
    found = rows.mapInArrow(language_model._count(spark.sparkContext.broadcast(rules)), "subword boolean, word long, count long")
    got = {r.word: r.n for r in found.where("subword").groupBy("word").agg(F.sum("count").alias("n")).collect()}
    subwords, want = language_model.Subwords(rules), Counter()
    for t in texts:
        part = pa.array([t or ""])
        ids = language_model.sequences(subwords, scan(part))[0].tolist()
        for a, b in zip(ids, ids[1:]):
            want[b * 2 * language_model.GROUPS + a * 7 % language_model.GROUPS] += 1
            want[(a * 2 + 1) * language_model.GROUPS + b * 7 % language_model.GROUPS] += 1
    assert got == want


def test_network_learns_from_all_places_of_all_texts(spark):
    """A long text counts in full, and each place of the texts is seen once in a round."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], language_model.FILE), encoding="utf-8") as f:
        rules = f.read()
    texts = ["one two three", "", "It's 12 o'clock, Zoë! <|endoftext|> \x01", "one two " * 15_000, "été-x9"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    coded = rows.mapInArrow(language_model._encode(spark.sparkContext.broadcast(rules)), "text string, codes binary").collect()
    tokenizer, places = language_model.Subwords(rules).tokenizer, 0
    for r in coded:
        got, first, sizes = language_model._decode(pa.array([r.codes], pa.binary()))
        want = tokenizer.encode(r.text.lower().split(" "), is_pretokenized=True, add_special_tokens=False).ids
        if "\x01" not in r.text:
            assert got[1:-1].tolist() == want
        assert sizes.sum() == len(got) - 2 and first.tolist() == [0, len(got)]
        places += len(got)
    model = language_model.start(np.ones((49_408, 2 * language_model.GROUPS), np.float32))
    found = spark.createDataFrame(coded, "text string, codes binary").repartition(2).mapInArrow(
        language_model._fit_part(spark.sparkContext.broadcast(model)), "place long, total double, n long, steps long")
    assert found.where("place = 0").agg(F.sum("n")).first()[0] == places > 30_000
