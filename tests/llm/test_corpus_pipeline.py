"""Stages of the corpus pipeline on made-up rows with null and repeated ids."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from corpus_pipeline import drop_benchmark_leaks, drop_near_duplicates, keep_quality, run

DOCS = "doc_id long, text string, lang string, source string"


def words(n, seed):
    """Made-up words."""
    random.seed(seed)
    return " ".join(f"w{random.randrange(10**7)}" for _ in range(n))


def test_rows_with_null_and_repeated_ids_are_judged(spark, tmp_path):
    good, other, near = words(100, 1), words(100, 2), words(100, 2) + " end"
    leak = words(30, 3)
    rows = [(1, good), (1, good), (2, other), (2, near), (None, good), (None, "too short"), (4, "too short"),
            (4, words(100, 4)), (None, words(50, 5) + " " + leak), (5, words(100, 6))]
    docs = spark.createDataFrame([(*row, "en", "a") for row in rows], DOCS)
    passed = keep_quality(spark, docs, "")
    assert sorted(r.text for r in passed.collect()) == sorted(text for _, text in rows if text != "too short")
    single = [r.text for r in drop_near_duplicates(spark, passed, "").collect()]
    assert len(single) == 5 and single.count(good) == 1 and (other in single) != (near in single)
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert sorted(r.text for r in drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()) == sorted(
        text for _, text in rows if leak not in text)


def test_all_stages_keep_columns_named_like_their_helpers(spark, tmp_path):
    random.seed(3)
    texts = [" ".join(f"w{random.randrange(10**6)}" for _ in range(60)) for _ in range(40)]
    names = ["content", "key", "row", "odd_id", "epoch", "n_tokens", "full_epochs", "range_start", "last_fit", "left", "a.b"]
    docs = spark.createDataFrame([(n, t, "en", "src1", len(t or "")) for n, t in enumerate(texts + texts[:5] + [None, ""])],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.select("*", *(F.concat(F.lit(f"{name} of "), "doc_id").alias(name) for name in names))
    folder = str(tmp_path / "in")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, texts[7])], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    found = run(spark, folder)
    assert found.columns == [*docs.columns, "shard"]
    rows = found.collect()
    assert 25 <= len(rows) < 40  # the mix takes 80 % of the tokens
    assert all(row[name] == f"{name} of {row.doc_id}" for row in rows for name in names)
    assert {row.doc_id for row in rows} <= set(range(40)) - {7}
