"""Evaluation of class predictions: confusion counts and the metrics derived from them.

Scoring rows are reduced once to (actual, predicted) counts with a partial
aggregate; every metric (precision, recall, F1, weighted F1, accuracy) is
then computed from at most k*k count rows, never from the scored rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabkit.operators.dims import grid


def confusion_counts(pairs: DataFrame, actual: str = "actual", predicted: str = "predicted",
                     by: list[str] | None = None) -> DataFrame:
    """Non-zero confusion cells ``(by..., actual, predicted, rows)``."""
    by = by or []
    return pairs.groupBy(*by, F.col(actual).alias("actual"), F.col(predicted).alias("predicted")) \
        .agg(F.count(F.lit(1)).alias("rows"))


def class_codes(counts: DataFrame, classes: DataFrame | None = None) -> DataFrame:
    """Union of the code list with every actual and predicted class seen."""
    seen = counts.select(F.col("actual").alias("code")).unionByName(
        counts.select(F.col("predicted").alias("code")))
    if classes is not None:
        seen = seen.unionByName(classes.select(F.col("cover_code").alias("code")))
    return seen.where(F.col("code").isNotNull()).distinct()


def confusion_matrix(counts: DataFrame, classes: DataFrame | None = None) -> DataFrame:
    """Every (actual, predicted) pair of the class set with its count (0 when none).

    The class set is the code list plus labels and predictions, which come
    from a fixed class domain, so the grid is bounded by construction.
    """
    codes = class_codes(counts, classes)
    g = grid(codes.select(F.col("code").alias("actual")),
             codes.select(F.col("code").alias("predicted")))
    return (g.join(counts, ["actual", "predicted"], "left").fillna(0, ["rows"])
            .select(F.col("actual").cast("int"), F.col("predicted").cast("int"),
                    F.col("rows").cast("bigint")))


def confusion_wide(matrix: DataFrame, class_list: list[int], actual_codes: DataFrame) -> DataFrame:
    """Wide layout: one row per actual code, one count column per predicted class.

    The pivot values are given, so Spark runs no extra job to find them.
    """
    wide = (matrix.groupBy("actual").pivot("predicted", class_list).agg(F.sum("rows")))
    out = actual_codes.select(F.col("cover_code").alias("actual")).join(wide, "actual", "left")
    return out.select(F.col("actual").cast("int"),
                      *[F.coalesce(F.col(str(c)), F.lit(0)).cast("bigint").alias(str(c))
                        for c in class_list])


def _ratio(num, den):
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def per_class_metrics(matrix: DataFrame, by: list[str] | None = None) -> DataFrame:
    """support, predicted_n, tp, precision, recall and F1 per class (0 where undefined)."""
    by = by or []
    as_actual = matrix.groupBy(*by, F.col("actual").alias("cover_type")).agg(
        F.sum("rows").alias("support"),
        F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("rows")).otherwise(0)).alias("tp"))
    as_pred = matrix.groupBy(*by, F.col("predicted").alias("cover_type")).agg(
        F.sum("rows").alias("predicted_n"))
    joined = as_actual.join(as_pred, by + ["cover_type"], "full").fillna(0, ["support", "tp", "predicted_n"])
    p = _ratio(F.col("tp"), F.col("predicted_n"))
    r = _ratio(F.col("tp"), F.col("support"))
    return joined.select(
        *by, F.col("cover_type").cast("int"),
        F.col("support").cast("bigint"), F.col("predicted_n").cast("bigint"),
        F.col("tp").cast("bigint"), p.alias("precision"), r.alias("recall"),
        _ratio(2 * p * r, p + r).alias("f1"))


def weighted_f1(metrics: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Support-weighted mean F1 (0 when nothing was evaluated)."""
    by = by or []
    agg = metrics.groupBy(*by).agg(F.sum(F.col("support") * F.col("f1")).alias("_w"),
                                   F.sum("support").alias("_n"))
    return agg.select(*by, _ratio(F.col("_w"), F.col("_n")).alias("weighted_f1"))


def accuracy_macro_f1(metrics: DataFrame) -> DataFrame:
    """Evaluated count, accuracy and macro F1 over classes with support."""
    return metrics.agg(
        F.coalesce(F.sum("support"), F.lit(0)).cast("bigint").alias("evaluated"),
        _ratio(F.sum("tp"), F.sum("support")).alias("accuracy"),
        F.coalesce(F.avg(F.when(F.col("support") > 0, F.col("f1"))), F.lit(0.0)).alias("macro_f1"),
    )


def weighted_f1_by_group(counts: DataFrame, group: str) -> DataFrame:
    """Per group: evaluated rows, accuracy and weighted F1 from grouped confusion counts."""
    metrics = per_class_metrics(counts, by=[group])
    return metrics.groupBy(group).agg(
        F.sum("support").alias("evaluated"),
        _ratio(F.sum("tp"), F.sum("support")).alias("accuracy"),
        _ratio(F.sum(F.col("support") * F.col("f1")), F.sum("support")).alias("weighted_f1"))


def f1_from_predictions(pairs: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Weighted F1 straight from scored rows (one aggregation, then k*k rows)."""
    return weighted_f1(per_class_metrics(confusion_counts(pairs, actual, predicted)))


def rank_rows(df: DataFrame, value: str, tie: str) -> DataFrame:
    """Row number by descending value (ties by ``tie``) over a small table."""
    return df.withColumn("rank", F.row_number().over(Window.orderBy(F.col(value).desc(), F.col(tie))))
