"""Key-hash splits and samples: determinism and agreement with brute force."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from tabkit.operators import split


def h(seed, key):
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16)


def test_hash_split_matches_python_md5_and_ignores_partitioning(spark):
    df = spark.range(0, 3000).withColumnRenamed("id", "cell_id")
    a = {r.cell_id: (r.bucket, r.side) for r in split.hash_split(df.repartition(1)).collect()}
    b = {r.cell_id: (r.bucket, r.side) for r in split.hash_split(df.repartition(7)).collect()}
    assert a == b
    for k in (0, 1, 17, 2999):
        bucket = h(200, k) % 100
        assert a[k] == (bucket, "train" if bucket < 80 else "test")


def test_stratified_split_matches_brute_force(spark):
    # Skewed classes: one holds most rows, one a single row, one two rows.
    rows = [(i, 1) for i in range(5000)] + [(5000 + i, 2) for i in range(37)] + [(9000, 3)] + [(9001, 4), (9002, 4)]
    df = spark.createDataFrame(rows, "cell_id long, cover_type int").repartition(5)
    got = {r.cell_id: r.side for r in split.stratified_hash_split(df).collect()}
    assert len(got) == len(rows)
    want = {}
    by_class = {}
    for cid, c in rows:
        by_class.setdefault(c, []).append(cid)
    for c, ids in by_class.items():
        ids.sort(key=lambda x: (h(200, x), x))
        n_train = int(0.8 * len(ids) + 0.5)
        for i, cid in enumerate(ids):
            want[cid] = "train" if i < n_train else "test"
    assert got == want


def test_bernoulli_sample_is_reproducible_and_near_rate(spark):
    df = spark.range(0, 200_000).withColumnRenamed("id", "cell_id")
    a = split.bernoulli_sample(df.repartition(3), 0.01, seed=42).select("cell_id")
    b = split.bernoulli_sample(df.repartition(11), 0.01, seed=42).select("cell_id")
    ids_a = {r.cell_id for r in a.collect()}
    assert ids_a == {r.cell_id for r in b.collect()}
    n = 200_000
    assert abs(len(ids_a) - 0.01 * n) <= 5 * (0.01 * 0.99 * n) ** 0.5 + 1
    other = {r.cell_id for r in split.bernoulli_sample(df, 0.01, seed=43).collect()}
    assert other != ids_a


def test_sample_n_is_top_n_by_hash(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "cell_id").withColumn("v", F.lit(1))
    got = [r.cell_id for r in split.sample_n(df.repartition(4), 100, seed=7).collect()]
    want = sorted(range(5000), key=lambda x: (h(7, x), x))[:100]
    assert sorted(got) == sorted(want)
    assert split.sample_n(df.limit(10), 100, seed=7).count() == 10
