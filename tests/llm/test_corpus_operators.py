"""Quality rules, near-duplicates, benchmark passages, mixing, shards and grades on made-up documents."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tabkit.llm.decontaminate import benchmark_overlaps
from tabkit.llm.grading import fit_ratings, grade_documents
from tabkit.llm.mixing import mix_sources
from tabkit.llm.near_duplicates import near_duplicate_classes, similarity
from tabkit.llm.quality import judge, measure_text
from tabkit.llm.sharding import assign_shards, fill_table

DOCS = "doc_id long, text string, lang string, source string, n long"


def words(n, seed, vocabulary=10**7):
    """Made-up words."""
    random.seed(seed)
    return [f"w{random.randrange(vocabulary)}" for _ in range(n)]


def counted(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(found[n:n + 8]) for n in range(len(found) - 7)]
    counts = Counter(windows)
    repeated = {n + k for n, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated), len(lines))


def test_counts_equal_a_plain_count():
    random.seed(1)
    pieces = ["a", "b#", "é<>", " ", "  ", "\n", "\t", "\x0b", " ", " ", "a b c d e f g h ", "x y\n", "\r\n"]
    texts = [None, "", " \n ", "a" * 3_000_000, "a b " * 700_000]
    texts += ["".join(random.choices(pieces, k=random.randint(1, 60))) for _ in range(500)]
    for text in texts:
        assert measure_text(text) == counted(text)


def test_verdicts_follow_each_group(spark):
    rows = [(n, " ".join(words(60, n)), "en", "a", n) for n in range(150)]
    rows += [(200, " ".join(w + "###" for w in words(60, 5)), "en", "a", 1), (201, "too short", None, None, 1),
             (202, "again and again " * 40, "en", "a", 1), (None, None, "en", None, 1), (0, *rows[0][1:])]
    found = judge(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id for r in found if not r.kept} == {200, 201, 202, None}
    assert {r.doc_id for r in found if r.base_failed} == {201, 202, None}
    assert judge(spark.createDataFrame([], DOCS)).count() == 0


def test_near_duplicates_share_a_class(spark):
    texts = {n: words(100, n) for n in range(60)}
    texts[3] = texts[1][:98] + ["new", "end"]
    texts[5] = ["first"] + texts[3][1:]
    texts[7] = texts[8]
    texts[9] = texts[10][:50] + words(50, 99)
    rows = [(n, " ".join(t), "en", "a", n) for n, t in texts.items()]
    rows += [(70, "", "", "", 0), (71, "", "", "", 0), (72, None, "", "", 0), (73, None, "", "", 0), (None, "x", "", "", 0), rows[4]]
    assert similarity(rows[1][1], rows[3][1]) >= 0.8 > similarity(rows[9][1], rows[10][1])
    found = near_duplicate_classes(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == len(rows)
    moved = {r.doc_id: r.class_id for r in found if r.doc_id != r.class_id}
    assert moved == {3: 1, 5: 1, 8: 7, 71: 70}
    assert near_duplicate_classes(spark.createDataFrame([], DOCS)).count() == 0


def test_crowd_of_variants_joins_only_what_brute_force_joins(spark):
    base, texts = words(120, 7), []
    for n in range(150):  # variants of one made-up text, some near each other, some not
        text = base.copy()
        random.seed(n)
        for k in random.sample(range(120), random.randint(1, 6)):
            text[k] = f"v{n}-{k}"
        texts.append(" ".join(text))
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if root[a] != root[b] and similarity(texts[a], texts[b]) >= 0.8:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    assert 1 < len(set(root)) < len(texts)
    found = near_duplicate_classes(spark.createDataFrame([(n, t, "en", "a", n) for n, t in enumerate(texts)], DOCS))
    classes = {r.doc_id: r.class_id for r in found.collect()}
    assert classes == dict(enumerate(root))


def test_benchmark_passages_with_changed_words(spark):
    items = {n: words(30, 1000 + n) for n in range(20)}
    changed = items[4].copy()
    changed[7], changed[19] = "other", "words"
    texts = {n: words(200, n) for n in range(30)}
    texts[2][50:50], texts[9][0:0] = changed, [w.upper() + "," for w in items[6]]
    texts[11] = items[8][:8] + texts[11]
    docs = [(n, " ".join(t), "en", "a", n) for n, t in texts.items()] + [(50, None, "", "", 0), (None, "x", "", "", 0), (51, "", "", "", 0)]
    bench = spark.createDataFrame([(n, " ".join(t)) for n, t in items.items()] + [(None, "x"), (30, None)], "item_id long, text string")
    found = benchmark_overlaps(spark.createDataFrame(docs, DOCS), bench)
    assert sorted((r.doc_id, r.item_id, r.start_word, r.n_equal) for r in found.collect()) == [(2, 4, 50, 28), (9, 6, 0, 30)]
    assert benchmark_overlaps(spark.createDataFrame(docs, DOCS), bench.where("false")).count() == 0


def test_mix_meets_weights_and_passes_shortages_to_siblings(spark):
    rows, sizes = [], {"a": 400, "b": 20, "c": 180, None: 40}
    for source, size in sizes.items():
        rows += [(len(rows) + n, "one two three four five", "en", source, n) for n in range(size)]
    rows += [(9000, None, "en", "a", 0), (None, "one", "en", "b", 0)]
    docs = spark.createDataFrame(rows, DOCS)
    side = F.when(F.col("source").isin("a", "b"), "left").otherwise("right")
    levels = {"side": side, "source": F.col("source")}
    mixed = mix_sources(docs, levels, {"side": {"left": 1.0, "right": 1.0}}, budget_share=0.5, seed=3)
    taken = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum("n_tokens").alias("n")).collect()}
    # Half of 3,201 tokens: 800 a side; b has only 101 and a makes up for it, as c does for the null source.
    assert taken["b"] == 101 and abs(taken["a"] - 699) <= 5
    assert taken[None] == 200 and abs(taken["c"] - 600) <= 5
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mix_sources(
        docs.repartition(7), levels, {"side": {"left": 1.0, "right": 1.0}}, budget_share=0.5, seed=3).collect()))
    assert mix_sources(docs.where("false"), levels, {}, budget_share=0.5).count() == 0


def test_every_shard_gets_its_share_and_few_rows_move(spark):
    names = [f"s{n}" for n in range(7)]
    owners = Counter(fill_table(names, 1009))
    assert max(owners.values()) - min(owners.values()) <= 1
    docs = spark.range(20_000).withColumnRenamed("id", "doc_id").withColumn("shard", F.lit("old"))
    before = {r.doc_id: r.shard for r in assign_shards(docs, names).collect()}
    after = {r.doc_id: r.shard for r in assign_shards(docs, names[:-1]).collect()}
    assert len(before) == 20_000 and max(Counter(before.values()).values()) < 1.1 * 20_000 / 7
    assert sum(before[n] != after[n] for n in before if before[n] != "s6") < 0.1 * 20_000
    with pytest.raises(ValueError):
        fill_table(names, 1000)


def test_grades_of_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    grade = F.when(F.col("toxic") == 1, 0).otherwise(1 + F.col("quality"))
    held_out = F.col("doc_id") % 4 == 0
    model = fit_ratings(docs, labels.where(~held_out), grade)
    assert (model.thresholds[1:] > model.thresholds[:-1]).all()
    judged = grade_documents(docs.where(held_out), model, wanted=2).join(labels, "doc_id").withColumn("grade", grade)
    right = {r.good: r.share for r in judged.groupBy((F.col("grade") == 2).alias("good")).agg(
        F.avg((F.col("kept") == (F.col("grade") == 2)).cast("int")).alias("share")).collect()}
    assert right[True] > 0.97 and right[False] > 0.7
    odd = spark.createDataFrame([(None, None, "", "", 0), (1, "", "", "", 0)], DOCS)
    assert grade_documents(odd, model, wanted=2).count() == 2
