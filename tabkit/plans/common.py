"""Shared inputs of the queries: raw tables, current cells, the evaluated rows.

SQL fragments at the bottom state the same inputs for a second SQL engine
(DuckDB, over views named like the tables); the query modules build their
reference SQL from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.functions import expressions as X
from tabkit.operators import clean, split
from tabkit.sources.schemas import SOIL, TERRAIN, WILDERNESS
from tabkit.sources.tables import read_table

SPLIT_SEED = 200


def raw_cells(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cover_cells")


def batches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "survey_batches")


def code_list(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def current(spark: SparkSession, folder: str) -> DataFrame:
    """Current cells: per cell its latest valid observation."""
    return clean.current_cells(raw_cells(spark, folder))


def labelled_current(spark: SparkSession, folder: str) -> DataFrame:
    return clean.labelled(current(spark, folder))


def evaluated(spark: SparkSession, folder: str) -> DataFrame:
    """Test side of labelled current cells with actual and stand-in predicted class."""
    cells = split.test_part(labelled_current(spark, folder), seed=SPLIT_SEED)
    return cells.select("cell_id", "wilderness_area", F.col("cover_type").alias("actual"),
                        X.elevation_band_class("elevation").alias("predicted"))


# ------------------------------------------------------------ SQL fragments

def _ones(cols):
    return " + ".join(f"(CASE WHEN {c} = 1 THEN 1 ELSE 0 END)" for c in cols)


def _level(cols):
    return "CASE " + " ".join(f"WHEN {c} = 1 THEN {i + 1}" for i, c in enumerate(cols)) + " END"


VALID_ROW_SQL = (
    " AND ".join(f"{c} IS NOT NULL" for c in TERRAIN)
    + " AND elevation <> -9999"
    + f" AND ({_ones(WILDERNESS)}) = 1"
    + f" AND ({_ones(SOIL)}) = 1"
    + " AND (cover_type IS NULL OR cover_type BETWEEN 1 AND 7)"
)

_TIE_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in
                     ["tile"] + TERRAIN + ["wilderness_area", "soil_type", "cover_type"])

# Current cells: latest valid observation per cell, groups un-dummied.
CURRENT_CELLS_SQL = f"""
SELECT {", ".join(["cell_id", "batch_id", "tile", "observed_at"] + TERRAIN)},
       wilderness_area, soil_type, cover_type
FROM (
  SELECT *, row_number() OVER (PARTITION BY cell_id
         ORDER BY observed_at DESC NULLS LAST, batch_id DESC NULLS LAST, {_TIE_SQL}) AS rn
  FROM (
    SELECT cell_id, batch_id, upper(trim(tile)) AS tile, observed_at, {", ".join(TERRAIN)},
           CAST({_level(WILDERNESS)} AS INTEGER) AS wilderness_area,
           CAST({_level(SOIL)} AS INTEGER) AS soil_type, cover_type
    FROM cover_cells WHERE {VALID_ROW_SQL}
  )
) WHERE rn = 1
"""

# Hash bucket of the split, seed 200.
BUCKET_SQL = "CAST(('0x' || substr(md5('200:' || CAST(cell_id AS VARCHAR)), 1, 8))::BIGINT % 100 AS INTEGER)"

ELEVATION_CLASS_SQL = """CASE WHEN elevation < 2350 THEN 4 WHEN elevation < 2550 THEN 3
  WHEN elevation < 2650 THEN 6 WHEN elevation < 2850 THEN 5 WHEN elevation < 3050 THEN 2
  WHEN elevation < 3250 THEN 1 ELSE 7 END"""

EVALUATED_SQL = f"""
SELECT cell_id, wilderness_area, cover_type AS actual, {ELEVATION_CLASS_SQL} AS predicted
FROM ({CURRENT_CELLS_SQL}) WHERE cover_type IS NOT NULL AND {BUCKET_SQL} >= 80
"""


def with_ctes(body: str, **ctes: str) -> str:
    """Prefix ``body`` with named common table expressions."""
    parts = ",\n".join(f"{name} AS ({sql})" for name, sql in ctes.items())
    return f"WITH {parts}\n{body}"
