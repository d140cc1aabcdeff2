"""Evaluation queries over the stand-in elevation-band predictor.

The evaluated rows are the test side of labelled current cells; the predicted
class comes from elevation bands, so these queries check the evaluators
themselves without a model. The model job reuses the same operators on model
predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.operators import evaluate as E
from tabkit.plans.common import EVALUATED_SQL, code_list, evaluated, with_ctes

CLASS_COLUMNS = [1, 2, 3, 4, 5, 6, 7]


def evaluation_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """(label, prediction) pairs as zero-based doubles, the layout evaluators consume."""
    ev = evaluated(spark, folder)
    return ev.select("cell_id", "actual", "predicted",
                     (F.col("actual") - 1).cast("double").alias("label"),
                     (F.col("predicted") - 1).cast("double").alias("prediction"))


def _matrix(spark, folder):
    counts = E.confusion_counts(evaluated(spark, folder))
    return E.confusion_matrix(counts, code_list(spark, folder, "cover_classes"))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every (actual, predicted) class pair, zero cells included."""
    return _matrix(spark, folder)


def confusion_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts with one row per actual class code and one column per predicted class."""
    classes = code_list(spark, folder, "cover_classes")
    return E.confusion_wide(_matrix(spark, folder), CLASS_COLUMNS, classes)


def precision_recall_by_class(spark: SparkSession, folder: str) -> DataFrame:
    m = E.per_class_metrics(_matrix(spark, folder))
    return m.select("cover_type", "support", "predicted_n", "precision", "recall", "f1")


def weighted_f1(spark: SparkSession, folder: str) -> DataFrame:
    return E.weighted_f1(E.per_class_metrics(_matrix(spark, folder)))


def accuracy_macro_f1(spark: SparkSession, folder: str) -> DataFrame:
    return E.accuracy_macro_f1(E.per_class_metrics(_matrix(spark, folder)))


def f1_by_wilderness(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and weighted F1 of the predictor within each wilderness area."""
    counts = E.confusion_counts(evaluated(spark, folder), by=["wilderness_area"])
    per_area = E.weighted_f1_by_group(counts, "wilderness_area") \
        .withColumnRenamed("wilderness_area", "area_no")
    areas = code_list(spark, folder, "wilderness_areas")
    out = areas.join(per_area, "area_no", "left")
    return out.select("area_no", "area_name",
                      F.coalesce(F.col("evaluated"), F.lit(0)).cast("bigint").alias("evaluated"),
                      F.coalesce(F.col("accuracy"), F.lit(0.0)).alias("accuracy"),
                      F.coalesce(F.col("weighted_f1"), F.lit(0.0)).alias("weighted_f1"))


# ------------------------------------------------------------ reference SQL

_COUNTS = "SELECT actual, predicted, count(*) AS n FROM ev GROUP BY actual, predicted"
_CODES = ("SELECT cover_code AS code FROM cover_classes UNION SELECT actual FROM ev "
          "UNION SELECT predicted FROM ev")

EVALUATION_PAIRS_SQL = with_ctes(
    "SELECT cell_id, actual, predicted, CAST(actual - 1 AS DOUBLE) AS label, "
    "CAST(predicted - 1 AS DOUBLE) AS prediction FROM ev", ev=EVALUATED_SQL)

CONFUSION_MATRIX_SQL = with_ctes(
    "SELECT a.code AS actual, p.code AS predicted, CAST(coalesce(c.n, 0) AS BIGINT) AS rows "
    "FROM codes a CROSS JOIN codes p LEFT JOIN counts c ON c.actual = a.code AND c.predicted = p.code",
    ev=EVALUATED_SQL, counts=_COUNTS, codes=_CODES)

CONFUSION_WIDE_SQL = with_ctes(
    "SELECT k.cover_code AS actual, "
    + ", ".join(f"CAST(count(*) FILTER (WHERE ev.predicted = {c}) AS BIGINT) AS \"{c}\""
                for c in CLASS_COLUMNS)
    + " FROM cover_classes k LEFT JOIN ev ON ev.actual = k.cover_code GROUP BY k.cover_code",
    ev=EVALUATED_SQL)

_PER_CLASS = with_ctes(
    """SELECT code AS cover_type, support, predicted_n, tp,
    CASE WHEN predicted_n > 0 THEN tp / predicted_n ELSE 0 END AS precision,
    CASE WHEN support > 0 THEN tp / support ELSE 0 END AS recall
    FROM (SELECT k.code,
      CAST((SELECT count(*) FROM ev WHERE actual = k.code) AS BIGINT) AS support,
      CAST((SELECT count(*) FROM ev WHERE predicted = k.code) AS BIGINT) AS predicted_n,
      CAST((SELECT count(*) FROM ev WHERE actual = k.code AND predicted = k.code) AS BIGINT) AS tp
      FROM codes k)""",
    ev=EVALUATED_SQL, codes=_CODES)

_WITH_F1 = ("SELECT *, CASE WHEN precision + recall > 0 "
            "THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1 FROM per_class")

PRECISION_RECALL_BY_CLASS_SQL = with_ctes(
    "SELECT cover_type, support, predicted_n, CAST(precision AS DOUBLE) AS precision, "
    "CAST(recall AS DOUBLE) AS recall, CAST(f1 AS DOUBLE) AS f1 FROM m",
    per_class=_PER_CLASS, m=_WITH_F1)

WEIGHTED_F1_SQL = with_ctes(
    "SELECT CAST(CASE WHEN sum(support) > 0 THEN sum(support * f1) / sum(support) ELSE 0 END "
    "AS DOUBLE) AS weighted_f1 FROM m", per_class=_PER_CLASS, m=_WITH_F1)

ACCURACY_MACRO_F1_SQL = with_ctes(
    "SELECT CAST(coalesce(sum(support), 0) AS BIGINT) AS evaluated, "
    "CAST(CASE WHEN sum(support) > 0 THEN sum(tp) / sum(support) ELSE 0 END AS DOUBLE) AS accuracy, "
    "CAST(coalesce(avg(f1) FILTER (WHERE support > 0), 0) AS DOUBLE) AS macro_f1 FROM m",
    per_class=_PER_CLASS, m=_WITH_F1)
