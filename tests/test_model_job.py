"""The batch job end to end on the smallest folder: result tables, saved models, laws, restart."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from tabkit.operators import features as FT
from tabkit.plans import model_job as MJ
from tabkit.plans.common import labelled_current


@pytest.fixture(scope="module")
def job(spark):
    folder = sf_dir("sf0.001")
    output = os.path.join(tempfile.mkdtemp(prefix="tabkit-job-"), "out")
    MJ.run_cover_model_job(spark, folder, output, seed=200)
    return folder, output


def test_scorecard_shape_and_ranges(spark, job):
    _, output = job
    card = {(r.feature_set, r.measure): r.value for r in MJ.read_table(spark, output, "scorecard").collect()}
    assert len(card) == 9
    for fs in ("unscaled", "scaled", "pca"):
        for m in ("train_f1", "test_f1"):
            assert 0.0 <= card[(fs, m)] <= 1.0
        assert card[(fs, "fit_minutes")] > 0


def test_fit_report_counts_iterations_up_to_the_cap(spark, job):
    _, output = job
    fits = MJ.read_table(spark, output, "fits").collect()
    assert sorted(r.feature_set for r in fits) == ["pca", "scaled", "unscaled"]
    for r in fits:
        assert 1 <= r.iterations <= 500 and r.fit_minutes > 0
        assert r.reached_max_iter == (r.iterations >= 500)


def test_confusion_table_has_zero_cells_and_a_short_plan(spark):
    counts = spark.createDataFrame([("pca", "test", 1, 2, 5)], MJ.CONFUSION_SCHEMA).where("rows > 0")
    table = MJ.confusion_table(counts, ["scaled", "pca"])
    rows = {tuple(r)[:4]: r.rows for r in table.collect()}
    assert len(rows) == table.count() == 2 * 2 * 49
    assert {cell for cell, n in rows.items() if n} == {("pca", "test", 1, 2)} and rows["pca", "test", 1, 2] == 5
    assert len(table._jdf.queryExecution().optimizedPlan().toString().splitlines()) < 5


def test_confusion_counts_cover_every_row(spark, job):
    folder, output = job
    conf = MJ.read_table(spark, output, "confusion")
    cells = labelled_current(spark, folder).count()
    totals = conf.groupBy("feature_set").agg(F.sum("rows").alias("n")).collect()
    assert {r.feature_set for r in totals} == {"unscaled", "scaled", "pca"}
    assert all(r.n == cells for r in totals)
    assert conf.groupBy("feature_set", "side").count().where("count != 49").count() == 0


def test_coefficients_are_centred_over_classes(spark, job):
    _, output = job
    coef = MJ.read_table(spark, output, "coefficients")
    sums = coef.groupBy("feature_set", "term").agg(F.sum("coefficient").alias("s"),
                                                   F.max(F.abs("coefficient")).alias("m")).collect()
    for r in sums:
        assert abs(r.s) <= 1e-6 * max(1.0, r.m), r
    terms = {r.term for r in coef.where("feature_set = 'unscaled'").collect()}
    assert terms == set(FT.MODEL_FEATURES) | {"intercept"}


def test_variance_and_loadings(spark, job):
    _, output = job
    var = [r.pct_var for r in MJ.read_table(spark, output, "explained_variance").orderBy("pc").collect()]
    assert len(var) == 10 and all(a >= b for a, b in zip(var, var[1:])) and sum(var) <= 1 + 1e-12
    rows = MJ.read_table(spark, output, "loadings").collect()
    idx = {f: i for i, f in enumerate(FT.MODEL_FEATURES)}
    m = np.zeros((len(FT.MODEL_FEATURES), 10))
    for r in rows:
        m[idx[r.feature], r.pc - 1] = r.loading
    assert np.allclose(m.T @ m, np.eye(10), atol=1e-9)
    for j in range(10):
        assert m[np.abs(m[:, j]).argmax(), j] > 0


def test_saved_scoring_model_scores_unlabelled_cells(spark, job):
    folder, output = job
    from tabkit.plans.common import code_list, current
    scoring, labels = MJ.load_scoring(spark, output)
    cells = current(spark, folder).where(F.col("cover_type").isNull())
    preds = MJ.score_cells(cells, scoring, labels, code_list(spark, folder, "cover_classes"))
    again = MJ.score_cells(cells, scoring, labels, code_list(spark, folder, "cover_classes"))
    a = sorted(map(tuple, preds.collect()))
    assert a == sorted(map(tuple, again.collect()))
    assert len(a) == cells.count()
    for _, cls, p, name in a:
        assert 1 <= cls <= 7 and 1 / 7 - 1e-12 <= p <= 1.0 and name is not None


def test_restart_reproduces_every_non_timing_table(spark, job):
    folder, output = job
    before = {n: sorted(map(tuple, MJ.read_table(spark, output, n).collect())) for n in MJ.TABLES}
    MJ.run_cover_model_job(spark, folder, output, seed=200)
    for n in MJ.TABLES:
        after = sorted(map(tuple, MJ.read_table(spark, output, n).collect()))
        if n == "scorecard":
            after = [r for r in after if r[1] != "fit_minutes"]
            want = [r for r in before[n] if r[1] != "fit_minutes"]
        elif n == "fits":
            after = [(r[0],) + tuple(r[2:]) for r in after]
            want = [(r[0],) + tuple(r[2:]) for r in before[n]]
        else:
            want = before[n]
        assert after == want, n


def test_job_on_headerless_cover_file(spark):
    from tabkit.operators import clean
    from tabkit.sources.csv import read_cover_csv
    from tabkit.sources.schemas import RAW_FIELDS

    base = tempfile.mkdtemp(prefix="tabkit-csvjob-")
    src = os.path.join(base, "cover.csv")
    rows = (spark.read.parquet(os.path.join(sf_dir("sf0.001"), "cover_cells.parquet"))
            .select(*RAW_FIELDS).where(F.col("cover_type").isNotNull()).limit(300))
    # Made-up odd lines: two wilderness areas set, the elevation sentinel, no label.
    terrain = [2500, 10, 5, 100, 10, 500, 200, 220, 150, 600]
    soil = [1] + [0] * 39
    odd = [terrain + [1, 1, 0, 0] + soil + [2],
           [-9999] + terrain[1:] + [1, 0, 0, 0] + soil + [2],
           terrain + [1, 0, 0, 0] + soil + [None]]
    odd_df = spark.createDataFrame(odd, ", ".join(f"{c} int" for c in RAW_FIELDS))
    rows.unionByName(odd_df).coalesce(2).write.option("header", False).csv(src)
    # Made-up broken lines: a letter in a dummy column, a field too few; and a header, which is no fault.
    good = [*map(str, terrain + [1, 0, 0, 0] + soil + [2])]
    broken = [",".join(good[:11] + ["x"] + good[12:]), ",".join(good[:-1])]
    spark.createDataFrame([(",".join(RAW_FIELDS),), *((line,) for line in broken)], "line string").coalesce(1).write.mode(
        "append").text(src)

    raw, rejected = read_cover_csv(spark, src)
    empty = rows.unionByName(odd_df).where(" or ".join(f"{c} is null" for c in RAW_FIELDS)).count()
    assert raw.count() + empty == 303 and rejected.count() == empty + 2
    assert raw.columns[:4] == ["cell_id", "batch_id", "tile", "observed_at"]
    assert raw.select("cell_id").distinct().count() == raw.count()
    usable = clean.labelled(clean.valid_rows(raw)).count()
    assert 0 < usable <= 300
    assert clean.labelled(clean.valid_rows(odd_df.withColumn("cell_id", F.lit(0)))).count() == 0

    output = os.path.join(base, "out")
    card = MJ.run_cover_model_job_csv(spark, src, output, seed=200, max_iter=20).collect()
    assert len(card) == 9
    kept = {r.line for r in spark.read.parquet(os.path.join(output, "rejected_lines")).collect()}
    assert set(broken) <= kept and len(kept) <= empty + 2
    conf = MJ.read_table(spark, output, "confusion")
    totals = conf.groupBy("feature_set").agg(F.sum("rows").alias("n")).collect()
    assert len(totals) == 3 and all(r.n == usable for r in totals)
