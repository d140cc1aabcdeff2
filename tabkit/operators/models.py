"""Multinomial logistic models: fitting, keyed parameter tables, scoring.

Fits without a penalty use Newton's method (:mod:`tabkit.operators.newton_fits`),
penalised ones ``pyspark.ml.classification.LogisticRegression``. Either way an
iteration is a Spark job that adds up derivatives on the executors, and both
give a ``LogisticRegressionModel``. Parameters leave the model as long keyed
tables ``(cover_type, term, coefficient)`` so that nothing depends on row order.
"""

from __future__ import annotations

import math
import time
import uuid
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.common import _py2java
from pyspark.ml.feature import StringIndexer, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.operators import newton_fits as NF
from tabkit.operators.joint_fits import training_blocks

LABEL = "label"
CLASSES = [1, 2, 3, 4, 5, 6, 7]
INTERCEPT = "intercept"
# Target size of one partition of cached training vectors when many fits run at once.
FIT_PARTITION_BYTES = 64 * 1024 * 1024


def label_indexer(label_col: str = "cover_type") -> StringIndexer:
    """Class label -> index 0.. in ascending text order of the label."""
    return StringIndexer(inputCol=label_col, outputCol=LABEL, stringOrderType="alphabetAsc")


def logistic(features_col: str, reg_param: float = 0.0, elastic_net: float = 0.0,
             max_iter: int = 500) -> LogisticRegression:
    """Softmax model with intercept, no internal standardisation of the penalty.

    Fits without a penalty go on to a tighter tolerance, as their optimum is flat.
    """
    return LogisticRegression(featuresCol=features_col, labelCol=LABEL, family="multinomial",
                              maxIter=max_iter, regParam=reg_param, elasticNetParam=elastic_net,
                              standardization=False, fitIntercept=True, tol=1e-6 if reg_param > 0 else 1e-13)


@dataclass
class TimedFit:
    model: LogisticRegressionModel
    minutes: float
    iterations: int = 0


def fit_unpenalised(train: DataFrame, features_col: str, max_iter: int = 500, weight_col: str | None = None) -> TimedFit:
    """Softmax model with intercept and without a penalty, with the wall-clock minutes of the fit and its iterations."""
    start = time.perf_counter()
    blocks = training_blocks(train, features_col, LABEL, weight_col).persist(StorageLevel.MEMORY_AND_DISK)
    classes = 1 + int(train.agg(F.max(LABEL)).first()[0])
    weights, iterations = NF.fit_unpenalised(blocks, classes, max_iter)
    blocks.unpersist()
    model = model_of(train.sparkSession, weights).setFeaturesCol(features_col)
    return TimedFit(model, (time.perf_counter() - start) / 60.0, iterations)


def model_of(spark: SparkSession, weights: np.ndarray) -> LogisticRegressionModel:
    """Spark's logistic model with the given coefficients (classes x (intercept, features))."""
    classes, columns = weights.shape
    matrix = DenseMatrix(classes, columns - 1, weights[:, 1:].ravel(order="F"))
    sc = spark.sparkContext
    return LogisticRegressionModel(JavaWrapper._new_java_obj(
        "org.apache.spark.ml.classification.LogisticRegressionModel", f"LogisticRegression_{uuid.uuid4().hex[:12]}",
        _py2java(sc, matrix), _py2java(sc, DenseVector(weights[:, 0])), classes, True))


def sized_for_fits(rows: DataFrame, row_count: int, n_features: int,
                   target_bytes: int = FIT_PARTITION_BYTES) -> DataFrame:
    """Rows coalesced to about ``target_bytes`` of dense vectors per partition.

    A fit's iteration is one Spark job over every partition of its input. When
    many fits run at once, small inputs are best held in few partitions so
    each iteration is one short task and the fits overlap on the cores; large
    inputs keep one partition per ``target_bytes`` and spread over the
    cluster. Coalescing never shuffles and keeps the row order.
    """
    width = 8 * (n_features + 2)
    wanted = max(1, math.ceil(row_count * width / target_bytes))
    current = rows.rdd.getNumPartitions()
    return rows.coalesce(wanted) if wanted < current else rows


def class_labels(indexer: StringIndexerModel) -> list[int]:
    """Class label of each model index."""
    return [int(x) for x in indexer.labels]


def coefficient_table(spark: SparkSession, model: LogisticRegressionModel, labels: list[int],
                      terms: list[str], signs: list[float] | None = None) -> DataFrame:
    """Long table (cover_type, term, coefficient) with an 'intercept' term per class.

    ``signs`` flips the coefficient of each feature, used when the features
    the caller reports (canonically signed components) are the model's
    inputs multiplied by those signs.
    """
    coef = model.coefficientMatrix.toArray()
    icpt = model.interceptVector.toArray()
    signs = signs or [1.0] * len(terms)
    rows = []
    for k, label in enumerate(labels):
        rows.append((label, INTERCEPT, float(icpt[k])))
        for j, term in enumerate(terms):
            rows.append((label, term, float(coef[k, j]) * signs[j]))
    return spark.createDataFrame(rows, "cover_type int, term string, coefficient double")


def with_class_probabilities(scored: DataFrame, labels: list[int], classes=CLASSES) -> DataFrame:
    """Adds ``probabilities`` (one per class in class order) and ``predicted_type``.

    The predicted class is the first class with the largest probability, so
    ties go to the smaller class.
    """
    return _class_probabilities(scored, vector_to_array(F.col("probability")), labels, classes)


def with_class_probability_array(scored: DataFrame, array_col: str, labels: list[int],
                                 classes=CLASSES) -> DataFrame:
    """:func:`with_class_probabilities` for probabilities already held as an array column."""
    return _class_probabilities(scored, F.col(array_col), labels, classes)


def _class_probabilities(scored: DataFrame, arr, labels: list[int], classes) -> DataFrame:
    pos = {label: i for i, label in enumerate(labels)}
    probs = F.array(*[F.element_at(arr, pos[c] + 1) if c in pos else F.lit(0.0) for c in classes])
    out = scored.withColumn("probabilities", probs)
    best = F.array_position(F.col("probabilities"), F.array_max(F.col("probabilities")))
    class_arr = F.array(*[F.lit(c) for c in classes])
    return out.withColumn("predicted_type", F.element_at(class_arr, best.cast("int")).cast("int"))


def first_order_check(scored: DataFrame, labels: list[int], features: list[str]) -> DataFrame:
    """Optimality check of an unpenalised softmax fit over its training rows.

    Per class k: mean predicted probability against the class share, and per
    feature j the sum of p_k * x_j against the sum of x_j over rows of class
    k. Both pairs are equal at the optimum.
    """
    arr = vector_to_array(F.col("probability"))
    aggs = []
    for k, label in enumerate(labels):
        p = F.element_at(arr, k + 1)
        y = (F.col(LABEL) == F.lit(float(k))).cast("double")
        aggs += [F.avg(p).alias(f"p{k}"), F.avg(y).alias(f"y{k}")]
        for j, f in enumerate(features):
            aggs += [F.sum(p * F.col(f)).alias(f"px{k}_{j}"), F.sum(y * F.col(f)).alias(f"yx{k}_{j}")]
    wide = scored.agg(*aggs)
    items = []
    for k, label in enumerate(labels):
        items.append(F.struct(F.lit(label).alias("cover_type"), F.lit("share").alias("term"),
                              F.col(f"p{k}").alias("model"), F.col(f"y{k}").alias("data")))
        for j, f in enumerate(features):
            items.append(F.struct(F.lit(label).alias("cover_type"), F.lit(f).alias("term"),
                                  F.col(f"px{k}_{j}").alias("model"), F.col(f"yx{k}_{j}").alias("data")))
    return wide.select(F.explode(F.array(*items)).alias("r")).select("r.*")


def first_order_check_vector(rows: DataFrame, model: LogisticRegressionModel, labels: list[int], vector_col: str,
                             terms: list[str]) -> DataFrame:
    """:func:`first_order_check` of a model for features held in one vector column.

    Term 'share' compares the mean predicted probability of a class with
    its share of the rows; every feature term compares sum(p_k * x_j) with
    the sum of x_j over rows of class k.
    """
    weights = np.hstack((model.interceptVector.toArray()[:, None], model.coefficientMatrix.toArray()))
    sums = NF.first_order_sums(training_blocks(rows, vector_col, LABEL), weights)
    sums[:, :, 0] /= sums[1, :, 0].sum()
    found = [(label, term, float(sums[0, k, j]), float(sums[1, k, j]))
             for k, label in enumerate(labels) for j, term in enumerate(["share", *terms])]
    return rows.sparkSession.createDataFrame(found, "cover_type int, term string, model double, data double")
