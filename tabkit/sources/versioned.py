"""Keyed tables stored as versioned Parquet folders, for idempotent upserts.

A table at ``path`` holds data folders ``path/v000001``, ``path/v000002`` ...
and a small Parquet log ``path/_versions`` naming the committed ones. A writer
first writes the new data folder completely, then appends one row to the log;
readers take the highest committed version. A job that dies before the log
append leaves no visible change, and re-running a merge whose result is a
pure function of (current table, increment) gives the same table again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _log(path: str) -> str:
    return path.rstrip("/") + "/_versions"


def _data(path: str, version: int) -> str:
    return path.rstrip("/") + f"/v{version:06d}"


def latest_version(spark: SparkSession, path: str) -> int | None:
    try:
        row = spark.read.parquet(_log(path)).agg(F.max("version")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return None if row is None or row[0] is None else int(row[0])


def read_latest(spark: SparkSession, path: str) -> DataFrame | None:
    """Current contents of the table, or None when nothing was committed yet."""
    v = latest_version(spark, path)
    return None if v is None else spark.read.parquet(_data(path, v))


def commit(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the next version of the table and return it read back."""
    spark = df.sparkSession
    v = (latest_version(spark, path) or 0) + 1
    target = _data(path, v)
    df.write.mode("overwrite").parquet(target)
    spark.createDataFrame([(v,)], "version int").write.mode("append").parquet(_log(path))
    return spark.read.parquet(target)
