"""Shared fixtures: a local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["cover_cells", "survey_batches", "cover_lines", "cover_classes", "wilderness_areas",
          "soil_types", "climatic_zones", "geologic_zones"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str = "sf0.01") -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="tabkit-test-ckpt-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tabkit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", ckpt)
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck():
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con


def register_views(con, folder: str) -> None:
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE OR REPLACE VIEW {t} AS SELECT * FROM read_parquet('{path}')")


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_rows, duck_rows, digits: int = 6, rel: float = 1e-9):
    """Multiset equality with doubles compared to ``digits`` decimals or relative ``rel``."""
    assert len(spark_rows) == len(duck_rows), (len(spark_rows), len(duck_rows))
    def key(r):
        return tuple((x is None, str(_norm(x, 3))) for x in r)

    a = sorted(spark_rows, key=key)
    b = sorted(duck_rows, key=key)
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (ra, rb)
                    continue
                x, y = float(x), float(y)
                assert math.isclose(x, y, rel_tol=rel, abs_tol=10 ** -digits), (ra, rb)
            else:
                assert _norm(x, digits) == _norm(y, digits), (ra, rb)
