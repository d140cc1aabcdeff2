"""Consecutive-pair counting checked against a brute-force pass over made-up rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tabkit.operators import audit
from tabkit.operators.audit import consecutive_pairs, transition_counts


def _brute(rows):
    by_key = defaultdict(list)
    for k, t, b, v in rows:
        by_key[k].append((t, b, v))
    pairs, cells = Counter(), defaultdict(set)
    for k, obs in by_key.items():
        # Spark's ascending order puts nulls first.
        obs.sort(key=lambda o: tuple((x is not None, x) for x in o))
        for (_, _, a), (_, _, b) in zip(obs, obs[1:]):
            pairs[(a, b)] += 1
            cells[(a, b)].add(k)
    return {p: (n, len(cells[p])) for p, n in pairs.items()}


def test_hot_key_split_over_partitions_matches_brute_force(spark):
    # Small inputs would be merged into one partition; keep the range
    # partitions apart so the hot cell really spans several of them.
    conf = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(conf)
    spark.conf.set(conf, "false")
    try:
        _check_hot_key(spark)
    finally:
        spark.conf.set(conf, before)


def _check_hot_key(spark):
    rng = random.Random(5)
    rows = set()
    # Made-up observations: cell 1 holds about half of all rows, so it spans
    # several range partitions; the rest are small cells, some with one row.
    for i in range(3000):
        rows.add((1, rng.randrange(400), rng.choice([None, 1, 2, 3]), rng.randrange(1, 8)))
    for k in range(2, 700):
        for _ in range(rng.randrange(1, 6)):
            rows.add((k, rng.randrange(50), rng.choice([None, 7, 8]), rng.randrange(1, 8)))
    rows = sorted(rows, key=lambda r: tuple((x is not None, x) for x in r))
    df = spark.createDataFrame(
        rows, "cell_id long, observed_at int, batch_id int, cover_type int").repartition(5)
    pairs = consecutive_pairs(df, "cell_id", ["observed_at", "batch_id", "cover_type"], "cover_type")
    hot_segments = (df.repartitionByRange("cell_id", "observed_at", "batch_id", "cover_type")
                    .rdd.mapPartitions(lambda it: [any(r.cell_id == 1 for r in it)]).sum())
    assert hot_segments > 1
    got = {(r.from_type, r.to_type): (r.transitions, r.cells)
           for r in transition_counts(pairs).collect()}
    assert got == _brute(rows)
    keys = len({r[0] for r in rows})
    assert sum(n for n, _ in got.values()) == len(rows) - keys


def test_late_observations_shuffle_digests_instead_of_whole_rows(spark):
    raw = spark.createDataFrame([(1, "2020-01-01 00:00:00", 5), (1, "2020-01-01 00:00:00", 5), (1, "2020-01-01 00:00:00", None)],
                                "batch_id long, observed_at string, slope int").withColumn("observed_at", F.to_timestamp("observed_at"))
    batches = spark.createDataFrame([(1, "2020-01-04 00:00:00")], "batch_id long, survey_date string").withColumn(
        "survey_date", F.to_timestamp("survey_date"))
    found = audit.late_observations(raw, batches)
    assert [tuple(r) for r in found.collect()] == [(1, 2, 2, 3)]
    aggregates = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate" in line]
    assert aggregates and not any("slope" in line for line in aggregates)


def test_row_multiplicity_keeps_only_the_columns_asked_for(spark):
    raw = spark.createDataFrame([(1, 5, "a"), (1, 5, "a"), (1, None, "a"), (2, 5, "a")], "batch_id long, slope int, tile string")
    found = audit.row_multiplicity(raw, ["batch_id"])
    assert found.columns == ["batch_id", "_n"]
    assert sorted(map(tuple, found.collect())) == [(1, 1), (1, 2), (2, 1)]
