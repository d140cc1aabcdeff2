"""Fingerprints: order, insertion and deletion of paragraphs, likeness against a plain count, odd rows."""

from __future__ import annotations

import random
from hashlib import sha256

from pyspark.sql import functions as F

from tabkit.llm.fingerprints import DIGEST_LANES, fingerprints, likeness, with_paragraphs, without_paragraphs, written


def paragraphs(n, seed, length=30):
    """Made-up paragraphs."""
    random.seed(seed)
    return [" ".join(f"w{random.randrange(5000)}" for _ in range(length)) for _ in range(n)]


def prints(spark, texts):
    docs = spark.createDataFrame([*enumerate(texts)], "id long, text string")
    return {r.id: r.fingerprint for r in fingerprints(docs, ["id"]).collect()}


def test_paragraphs_add_up_in_any_order(spark):
    parts = paragraphs(12, 1)
    texts = ["\n".join(parts), "\n".join(reversed(parts)), "\n".join(parts[:-1]), parts[-1], "\n".join(parts + parts[:1])]
    found = prints(spark, texts)
    assert found[0] == found[1]
    assert len({tuple(v) for v in found.values()}) == 4
    lanes = [sum(int(sha256(p.encode()).hexdigest()[8 * k:8 * k + 8], 16) for p in parts) % 2**32
             for k in range(DIGEST_LANES)]
    assert found[0][:DIGEST_LANES] == lanes
    row = spark.createDataFrame([(found[0], found[2], found[3])], "a array<long>, b array<long>, c array<long>")
    a, b, c = (F.col(name) for name in "abc")
    assert row.select(with_paragraphs(b, c) == a, without_paragraphs(a, c) == b).first() == (True, True)
    assert len(row.select(written(a)).first()[0]) == 8 * len(found[0])


def test_likeness_follows_the_shared_runs(spark):
    texts, expected = [], []
    for seed in range(40):
        parts, shared = paragraphs(40, seed), seed % 5 * 10
        texts += ["\n".join(parts), "\n".join(parts[:shared] + paragraphs(40 - shared, 1000 + seed))]
        expected.append(shared / 40)
    found = prints(spark, texts)
    pairs = spark.createDataFrame([(n, found[2 * n], found[2 * n + 1]) for n in range(40)],
                                  "n int, a array<long>, b array<long>")
    for n, value in pairs.select("n", likeness(F.col("a"), F.col("b"))).collect():
        assert abs(value - expected[n]) < 0.4 and (value == 1 or expected[n] < 1)
    mean = pairs.select((F.avg(likeness(F.col("a"), F.col("b"))))).first()[0]
    assert abs(mean - sum(expected) / 40) < 0.06


def test_odd_rows(spark):
    rows = [(None, None, 1), (1, "", 1), (1, "", 1), (2, "a", None), (3, "a b\n\n", 1), (4, "x " * 300_000, 1), (5, "  ", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keys long")
    found = fingerprints(docs, ["doc_id", "keys"]).collect()
    assert {(r.doc_id, r["keys"]) for r in found} == {(doc_id, key) for doc_id, _, key in rows}
    by_id = {r.doc_id: r.fingerprint for r in found}
    assert len(found) == len(rows) and by_id[None] == by_id[1] != by_id[5]
    assert fingerprints(docs.limit(0), ["doc_id"]).count() == 0
