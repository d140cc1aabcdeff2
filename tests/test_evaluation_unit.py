"""Evaluators on hand-built prediction rows with hand-computed results."""

from __future__ import annotations

import math

import pytest

from tabkit.operators import evaluate as E


def _pairs(spark, rows):
    return spark.createDataFrame(rows, "actual int, predicted int")


def test_confusion_keeps_zero_cells_and_unseen_predictions(spark):
    # Class 3 is predicted but never actual; class 2 is actual but never predicted.
    pairs = _pairs(spark, [(1, 1), (1, 1), (1, 3), (2, 1), (2, 3)])
    classes = spark.createDataFrame([(1,), (2,)], "cover_code int")
    m = E.confusion_matrix(E.confusion_counts(pairs), classes)
    cells = {(r.actual, r.predicted): r.rows for r in m.collect()}
    assert len(cells) == 9
    assert cells[(1, 1)] == 2 and cells[(1, 3)] == 1 and cells[(2, 1)] == 1 and cells[(2, 3)] == 1
    assert cells[(3, 3)] == 0 and cells[(2, 2)] == 0
    assert sum(cells.values()) == 5


def test_precision_recall_f1_with_zero_division(spark):
    pairs = _pairs(spark, [(1, 1), (1, 1), (1, 3), (2, 1), (2, 3)])
    m = E.per_class_metrics(E.confusion_matrix(E.confusion_counts(pairs)))
    got = {r.cover_type: r for r in m.collect()}
    # class 1: tp 2, support 3, predicted 3
    assert got[1].precision == pytest.approx(2 / 3) and got[1].recall == pytest.approx(2 / 3)
    assert got[1].f1 == pytest.approx(2 / 3)
    # class 2: never predicted -> precision 0, recall 0, f1 0
    assert got[2].precision == 0.0 and got[2].recall == 0.0 and got[2].f1 == 0.0
    # class 3: never actual -> support 0, recall 0
    assert got[3].support == 0 and got[3].recall == 0.0 and got[3].f1 == 0.0
    wf1 = E.weighted_f1(m).first().weighted_f1
    assert wf1 == pytest.approx((3 * 2 / 3 + 2 * 0.0) / 5)
    acc = E.accuracy_macro_f1(m).first()
    assert acc.evaluated == 5 and acc.accuracy == pytest.approx(2 / 5)
    # macro F1 averages classes with support only (1 and 2)
    assert acc.macro_f1 == pytest.approx((2 / 3 + 0.0) / 2)


def test_empty_evaluation_gives_zeros(spark):
    pairs = _pairs(spark, [])
    m = E.per_class_metrics(E.confusion_matrix(E.confusion_counts(pairs)))
    assert E.weighted_f1(m).first().weighted_f1 == 0.0
    acc = E.accuracy_macro_f1(m).first()
    assert acc.evaluated == 0 and acc.accuracy == 0.0 and acc.macro_f1 == 0.0


def test_weighted_f1_matches_sklearn_style_formula(spark):
    rows = [(a, p) for a, p, n in [(1, 1, 50), (1, 2, 10), (2, 2, 30), (2, 1, 5), (3, 3, 4), (3, 1, 1)]
            for _ in range(n)]
    pairs = _pairs(spark, rows)
    wf1 = E.f1_from_predictions(pairs, "actual", "predicted").first().weighted_f1
    # brute force in Python
    classes = {1, 2, 3}
    total = 0.0
    for k in classes:
        tp = sum(1 for a, p in rows if a == k and p == k)
        sup = sum(1 for a, _ in rows if a == k)
        pred = sum(1 for _, p in rows if p == k)
        prec = tp / pred if pred else 0.0
        rec = tp / sup if sup else 0.0
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        total += sup * f1
    assert math.isclose(wf1, total / len(rows), rel_tol=1e-12)


def test_f1_by_group(spark):
    rows = spark.createDataFrame([(1, 1, 1), (1, 1, 2), (2, 1, 1), (2, 2, 2)], "g int, actual int, predicted int")
    out = {r.g: r for r in E.weighted_f1_by_group(E.confusion_counts(rows, by=["g"]), "g").collect()}
    assert out[1].evaluated == 2 and out[1].accuracy == pytest.approx(0.5)
    assert out[2].accuracy == pytest.approx(1.0) and out[2].weighted_f1 == pytest.approx(1.0)


def test_weighted_f1_of_a_published_confusion_matrix(spark):
    # Published counts of a logistic model on 116,419 held-out cells; actual class by row, predicted class by column.
    counts = [(29847, 11834, 13, 0, 3, 14, 793), (10312, 45624, 542, 1, 32, 326, 38), (0, 686, 5668, 111, 16, 636, 0),
              (0, 1, 231, 244, 0, 74, 0), (12, 1725, 41, 0, 61, 17, 0), (0, 800, 1641, 15, 9, 975, 0),
              (1674, 31, 0, 0, 0, 0, 2372)]
    rows = [(a, p, n) for a, line in enumerate(counts, 1) for p, n in enumerate(line, 1)]
    confusion = spark.createDataFrame(rows, "actual int, predicted int, rows bigint")
    found = E.weighted_f1(E.per_class_metrics(confusion)).first()["weighted_f1"]
    assert found == pytest.approx(0.719773, abs=1e-6)
