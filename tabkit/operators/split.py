"""Reproducible splits and samples keyed by a hash of the row key.

A key-hash split is a pure projection: it needs no shuffle, does not depend
on partitioning or row order, and any SQL engine with md5 reproduces it.
``random_split`` keeps Spark's seeded ``randomSplit`` for parity runs only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabkit.functions import expressions as X

TRAIN, TEST = "train", "test"


def with_bucket(df: DataFrame, key: str = "cell_id", seed: int = 200,
                buckets: int = 100, name: str = "bucket") -> DataFrame:
    return df.withColumn(name, X.hash_bucket(key, seed, buckets))


def hash_split(df: DataFrame, key: str = "cell_id", seed: int = 200,
               train_pct: int = 80) -> DataFrame:
    """Adds ``bucket`` (0-99) and ``side`` ('train' when bucket < train_pct)."""
    b = X.hash_bucket(key, seed, 100)
    return df.withColumn("bucket", b).withColumn(
        "side", F.when(F.col("bucket") < train_pct, F.lit(TRAIN)).otherwise(F.lit(TEST)))


def train_part(df: DataFrame, key: str = "cell_id", seed: int = 200,
               train_pct: int = 80) -> DataFrame:
    return df.where(X.hash_bucket(key, seed, 100) < train_pct)


def test_part(df: DataFrame, key: str = "cell_id", seed: int = 200,
              train_pct: int = 80) -> DataFrame:
    return df.where(X.hash_bucket(key, seed, 100) >= train_pct)


def bucket_range(df: DataFrame, low: int, high: int, key: str = "cell_id",
                 seed: int = 200) -> DataFrame:
    """Rows whose hash bucket lies in [low, high]."""
    return df.where(X.hash_bucket(key, seed, 100).between(low, high))


# Number of coarse hash ranges used to locate each class's split point.
_COARSE_BITS = 16


def stratified_hash_split(df: DataFrame, label: str = "cover_type", key: str = "cell_id",
                          seed: int = 200, train_share: float = 0.8) -> DataFrame:
    """Per label, the round(share * n) rows with the smallest (hash, key) go to train.

    A plain window per label would put a whole class into one task. Instead
    the split point is found from a histogram of the top hash bits per label
    (a small partial aggregate); only rows in the one boundary range of each
    label are ranked exactly. Rows below the boundary range are train, rows
    above it test. Halves round up.
    """
    shift = 32 - _COARSE_BITS
    h = X.hash_value(key, seed)
    rows = df.withColumn("_h", h).withColumn("_hi", F.shiftright(F.col("_h"), shift))

    hist = rows.groupBy(label, "_hi").agg(F.count(F.lit(1)).alias("_c"))
    w_lab = Window.partitionBy(label)
    w_cum = w_lab.orderBy("_hi").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    target = F.floor(F.sum("_c").over(w_lab) * F.lit(train_share) + F.lit(0.5))
    hist = (hist.withColumn("_target", target)
            .withColumn("_cum", F.sum("_c").over(w_cum))
            .withColumn("_before", F.col("_cum") - F.col("_c")))
    # Boundary range of a label: the range holding its target-th row
    # (or none when the target is 0 or all rows).
    boundary = (hist.where((F.col("_before") < F.col("_target")) & (F.col("_cum") >= F.col("_target")))
                .select(label, F.col("_hi").alias("_bhi"),
                        (F.col("_target") - F.col("_before")).alias("_need")))
    totals = hist.groupBy(label).agg(F.max("_target").alias("_t"))
    marks = totals.join(boundary, label, "left")

    tagged = rows.join(F.broadcast(marks), label, "left")
    in_boundary = tagged.where(F.col("_hi") == F.col("_bhi"))
    ranked = in_boundary.withColumn(
        "_r", F.row_number().over(Window.partitionBy(label).orderBy("_h", key)))
    edge = ranked.select(key, label, F.when(F.col("_r") <= F.col("_need"), TRAIN)
                         .otherwise(TEST).alias("side"))
    rest = tagged.where(F.col("_bhi").isNull() | (F.col("_hi") != F.col("_bhi"))).select(
        key, label,
        F.when(F.col("_t") == 0, TEST)
        .when(F.col("_bhi").isNull(), TRAIN)
        .when(F.col("_hi") < F.col("_bhi"), TRAIN)
        .otherwise(TEST).alias("side"))
    return rest.unionByName(edge)


def bernoulli_sample(df: DataFrame, fraction: float, seed: int = 42,
                     key: str = "cell_id") -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The coin of a row is a hash of (seed, key), so the same seed on the same
    input keeps the same rows under any partitioning.
    """
    return df.where(X.unit_hash(key, seed) < F.lit(fraction))


def sample_n(df: DataFrame, n: int, seed: int = 7, key: str = "cell_id") -> DataFrame:
    """Exactly min(n, rows) rows: the smallest by (md5 hash of seed:key, key).

    Planned as a top-k (``TakeOrderedAndProject``): each partition keeps its n
    best rows, so no full sort of the input happens.
    """
    return (df.withColumn("_h", X.hash_value(key, seed))
            .orderBy("_h", key).limit(n).drop("_h"))


def random_split(df: DataFrame, seed: int = 200, weights=(0.8, 0.2)) -> DataFrame:
    """Spark's seeded ``randomSplit``, with a ``side`` column, for parity runs.

    Its result depends on the input partitioning; prefer :func:`hash_split`.
    """
    train, test = df.randomSplit(list(weights), seed=seed)
    return (train.withColumn("side", F.lit(TRAIN))
            .unionByName(test.withColumn("side", F.lit(TEST))))
