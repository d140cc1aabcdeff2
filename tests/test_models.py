"""Model operators on small made-up data: optimality, keyed parameters, PCA identities."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import functions as F

from tabkit.operators import features as FT
from tabkit.operators import models as M


@pytest.fixture(scope="module")
def noisy(spark):
    # Made-up, overlapping three-class data: the unpenalised fit has a finite optimum.
    rng = np.random.default_rng(3)
    n = 3000
    y = rng.integers(1, 4, n)
    x1 = rng.normal(y * 0.8, 1.0)
    x2 = rng.normal(-y * 0.5, 1.0)
    rows = [(int(i), int(c), float(a), float(b)) for i, (c, a, b) in enumerate(zip(y, x1, x2))]
    df = spark.createDataFrame(rows, "cell_id long, cover_type int, x1 double, x2 double")
    return VectorAssembler(inputCols=["x1", "x2"], outputCol="f").transform(df)


def test_unpenalised_fit_meets_first_order_conditions(spark, noisy):
    indexer = M.label_indexer().fit(noisy)
    data = indexer.transform(noisy)
    model = M.logistic("f").fit(data)
    labels = M.class_labels(indexer)
    check = M.first_order_check(model.transform(data), labels, ["x1", "x2"]).collect()
    for r in check:
        assert math.isclose(r.model, r.data, rel_tol=1e-4, abs_tol=1e-6), r
    coef = M.coefficient_table(spark, model, labels, ["x1", "x2"])
    sums = coef.groupBy("term").agg(F.sum("coefficient").alias("s")).collect()
    for r in sums:
        assert abs(r.s) < 1e-6, r
    assert coef.count() == 3 * 3


def test_class_probabilities_order_and_ties(spark):
    from pyspark.ml.linalg import Vectors
    df = spark.createDataFrame([(Vectors.dense([0.5, 0.5]),), (Vectors.dense([0.2, 0.8]),)], ["probability"])
    # Model index 0 is class 10, index 1 is class 2 (text order '10' < '2').
    out = M.with_class_probabilities(df, [10, 2], classes=[2, 10]).collect()
    assert out[0].probabilities == [0.5, 0.5] and out[0].predicted_type == 2
    assert out[1].probabilities == [0.8, 0.2] and out[1].predicted_type == 2


def test_label_index_uses_text_order(spark):
    df = spark.createDataFrame([(c,) for c in [1, 2, 10, 11, 3, 10]], "cover_type int")
    labels = M.class_labels(M.label_indexer().fit(df))
    assert labels == [1, 10, 11, 2, 3]


def test_pca_two_features_closed_form_and_signs(spark):
    rng = np.random.default_rng(5)
    a = rng.normal(0, 2.0, 500)
    b = 0.6 * a + rng.normal(0, 1.0, 500)
    df = spark.createDataFrame([(float(x), float(y)) for x, y in zip(a, b)], "a double, b double")
    vec = VectorAssembler(inputCols=["a", "b"], outputCol="v").transform(df)
    model = PCA(k=2, inputCol="v", outputCol="p").fit(vec)
    c = np.cov(np.vstack([a, b]))
    va, vc, cov = c[0, 0], c[1, 1], c[0, 1]
    l1 = ((va + vc) + math.sqrt((va - vc) ** 2 + 4 * cov ** 2)) / 2
    assert model.explainedVariance[0] == pytest.approx(l1 / (va + vc), rel=1e-9)
    pc = model.pc.toArray()
    assert np.allclose(pc.T @ pc, np.eye(2), atol=1e-12)
    signs = FT.component_signs(model)
    for j, s in enumerate(signs):
        col = pc[:, j] * s
        assert col[np.abs(col).argmax()] > 0


def test_feature_covariance_matches_numpy(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(3000, 250, 400)
    y = x * 0.01 + rng.normal(0, 1, 400)
    df = spark.createDataFrame([(float(p), float(q)) for p, q in zip(x, y)], "x double, y double")
    cov = {(r.feature_a, r.feature_b): r.covariance for r in FT.feature_covariance(df, ["x", "y"]).collect()}
    c = np.cov(np.vstack([x, y]))
    assert cov[("x", "x")] == pytest.approx(c[0, 0], rel=1e-10)
    assert cov[("x", "y")] == pytest.approx(c[0, 1], rel=1e-10)
    assert len(cov) == 3


def test_fit_rows_are_coalesced_by_size_without_losing_rows(spark):
    df = spark.range(0, 4000, 1, 8)
    small = M.sized_for_fits(df, 4000, 59)
    assert small.rdd.getNumPartitions() == 1
    assert sorted(r.id for r in small.collect()) == list(range(4000))
    # 64 MB per partition of 59-wide vectors is about 131,000 rows; claiming
    # half a million rows asks for four partitions.
    assert M.sized_for_fits(df, 500_000, 59).rdd.getNumPartitions() == 4
    assert M.sized_for_fits(df, 10 ** 9, 59).rdd.getNumPartitions() == 8


def test_joint_fits_equal_single_fits(spark, noisy):
    from tabkit.operators.joint_fits import confusion_by_model, fit_jointly, training_blocks

    indexer = M.label_indexer().fit(noisy)
    data = indexer.transform(noisy)
    points = [(0.0, 0.0), (0.01, 0.0), (0.01, 0.5), (0.05, 1.0)]
    blocks = training_blocks(data, "f", M.LABEL)
    weights = fit_jointly(blocks, 3, points, max_iter=500)
    counts = confusion_by_model(blocks, weights)
    for (reg, mix), joint, table in zip(points, weights, counts):
        model = M.logistic("f", reg, mix).fit(data)
        single = model.coefficientMatrix.toArray()
        # Only differences between classes are determined where nothing but the fit sets the level.
        centred = joint[:, 1:] if reg else joint[:, 1:] - joint[:, 1:].mean(axis=0)
        assert np.allclose(centred, single, atol=5e-3), (reg, mix, centred, single)
        hits = model.transform(data).where("prediction = label").count()
        assert abs(int(np.trace(table[:3])) - hits) <= 6 and table.sum() == 3000 and table[3].sum() == 0


def test_blocks_are_returned_after_all_rows_are_read():
    import pyarrow as pa

    from tabkit.operators.joint_fits import pack_rows

    read = []

    def batches():
        for start in range(0, 9000, 3000):
            read.append(start)
            yield pa.RecordBatch.from_pydict({"x": pa.array([[float(i), 0.0] for i in range(start, start + 3000)]),
                                              "y": pa.array([1] * 3000, pa.int32()), "weight": pa.array([1.0] * 3000)})

    blocks = pack_rows(batches())
    first = next(blocks)
    assert read == [0, 3000, 6000]
    x = [np.frombuffer(block["x"][0].as_py()).reshape(-1, 2) for block in (first, *blocks)]
    assert np.concatenate(x)[:, 1].tolist() == list(range(9000))


def test_unpenalised_fit_reaches_the_optimum_of_hard_features(spark):
    # Made-up rows: large correlated features, and a dummy (d) that no row of class 3 has.
    rng = np.random.default_rng(4)
    n = 4000
    y = rng.integers(1, 4, n)
    height = rng.normal(2000 + 150 * y, 300)
    slope = rng.gamma(2.0, 5.0, n)
    d = (rng.random(n) < 0.2) & (y != 3)
    rows = [(int(c), *map(float, x)) for c, *x in zip(y, height, slope, height * slope, d, 1 + y % 2)]
    names = ["height", "slope", "product", "d"]
    df = spark.createDataFrame(rows, "cover_type int, height double, slope double, product double, d double, w double")
    indexer = M.label_indexer().fit(df)
    data = VectorAssembler(inputCols=names, outputCol="f").transform(indexer.transform(df)).repartition(3)
    fit = M.fit_unpenalised(data, "f")
    assert fit.iterations < 40
    assert np.abs(fit.model.coefficientMatrix.toArray().sum(axis=0)).max() < 1e-6
    check = M.first_order_check(fit.model.transform(data), M.class_labels(indexer), names).collect()
    assert len(check) == 15
    for r in check:
        assert math.isclose(r.model, r.data, rel_tol=1e-4, abs_tol=1e-6), r
    same = M.first_order_check_vector(data, fit.model, M.class_labels(indexer), "f", names).collect()
    assert np.allclose([(r.model, r.data) for r in check], [(r.model, r.data) for r in same])

    # A row of weight 2 counts as two rows.
    weighted = M.fit_unpenalised(data, "f", weight_col="w").model.coefficientMatrix.toArray()
    twice = M.fit_unpenalised(data.unionByName(data.where("w = 2")), "f").model.coefficientMatrix.toArray()
    assert np.allclose(weighted, twice, atol=1e-4)
