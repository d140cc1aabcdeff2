"""Audit queries over the raw tables: repeats, re-surveys, reconciliation, lateness, spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabkit.operators import audit
from tabkit.plans.common import VALID_ROW_SQL, batches, raw_cells, with_ctes
from tabkit.sources.schemas import RAW_FIELDS


def duplicate_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Cells with more than one raw row: copies, distinct rows, time range, label change."""
    return audit.duplicate_cells(raw_cells(spark, folder))


def batch_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Declared rows of each manifest against rows loaded for its batch."""
    return audit.batch_reconciliation(raw_cells(spark, folder), batches(spark, folder))


def late_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Batches that arrived more than 30 days after their survey."""
    return audit.late_batches(batches(spark, folder))


def late_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch: rows observed more than a day before the survey date and the worst lateness."""
    return audit.late_observations(raw_cells(spark, folder), batches(spark, folder))


def tile_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw tile spellings per normalised tile."""
    return audit.tile_spellings(raw_cells(spark, folder))


def resurvey_class_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Class changes between consecutive valid observations of each cell."""
    return audit.class_transitions(raw_cells(spark, folder))


# ------------------------------------------------------------ reference SQL

_ALL = ", ".join(["cell_id", "batch_id", "tile", "observed_at"] + RAW_FIELDS)

DUPLICATE_CELLS_SQL = with_ctes(
    "SELECT cell_id, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows, "
    "min(observed_at) AS first_observed, max(observed_at) AS last_observed, "
    "count(DISTINCT cover_type) > 1 AS label_changed FROM d GROUP BY cell_id HAVING sum(n) > 1",
    d=f"SELECT {_ALL}, count(*) AS n FROM cover_cells GROUP BY ALL")

BATCH_RECONCILIATION_SQL = with_ctes(
    "SELECT coalesce(m.batch_id, l.batch_id) AS batch_id, m.declared_rows, "
    "CAST(coalesce(l.loaded, 0) AS BIGINT) AS loaded_rows, CAST(coalesce(l.dist, 0) AS BIGINT) AS distinct_rows, "
    "CASE WHEN m.batch_id IS NULL THEN 'no_manifest' WHEN m.declared_rows IS NULL THEN 'not_declared' "
    "WHEN m.declared_rows = coalesce(l.dist, 0) THEN 'match' ELSE 'mismatch' END AS status "
    "FROM m FULL OUTER JOIN l ON l.batch_id = m.batch_id",
    m="SELECT DISTINCT batch_id, declared_rows FROM (SELECT DISTINCT * FROM survey_batches)",
    l=f"SELECT batch_id, sum(n) AS loaded, count(*) AS dist FROM "
      f"(SELECT {_ALL}, count(*) AS n FROM cover_cells GROUP BY ALL) GROUP BY batch_id")

LATE_BATCHES_SQL = """SELECT batch_id, crew_code, upper(trim(tile)) AS tile,
  CAST(floor((epoch_us(received_at) - epoch_us(survey_date)) / 86400000000) AS INTEGER) AS lag_days
FROM (SELECT DISTINCT * FROM survey_batches)
WHERE epoch_us(received_at) - epoch_us(survey_date) > 30 * 86400000000"""

LATE_OBSERVATIONS_SQL = with_ctes(
    "SELECT r.batch_id, CAST(count(*) AS BIGINT) AS rows, "
    "CAST(count(*) FILTER (WHERE epoch_us(m.survey_date) - epoch_us(r.observed_at) > 86400000000) AS BIGINT) AS late_rows, "
    "CAST(floor(max(epoch_us(m.survey_date) - epoch_us(r.observed_at)) "
    "FILTER (WHERE epoch_us(m.survey_date) - epoch_us(r.observed_at) > 86400000000) / 86400000000) AS INTEGER) "
    "AS max_late_days FROM r JOIN m ON m.batch_id = r.batch_id GROUP BY r.batch_id",
    r="SELECT DISTINCT * FROM cover_cells",
    m="SELECT DISTINCT batch_id, survey_date FROM (SELECT DISTINCT * FROM survey_batches)")

TILE_SPELLINGS_SQL = """SELECT upper(trim(tile)) AS tile, CAST(count(DISTINCT tile) AS INTEGER) AS spellings,
  CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE tile = upper(trim(tile))) AS BIGINT) AS canonical_rows
FROM cover_cells WHERE tile IS NOT NULL GROUP BY 1"""

RESURVEY_CLASS_TRANSITIONS_SQL = with_ctes(
    "SELECT from_type, cover_type AS to_type, CAST(count(*) AS BIGINT) AS transitions, "
    "CAST(count(DISTINCT cell_id) AS BIGINT) AS cells FROM p WHERE from_type IS NOT NULL GROUP BY 1, 2",
    o=f"SELECT DISTINCT cell_id, observed_at, batch_id, cover_type FROM cover_cells WHERE {VALID_ROW_SQL} "
      "AND observed_at IS NOT NULL AND cover_type IS NOT NULL",
    p="SELECT cell_id, cover_type, lag(cover_type) OVER (PARTITION BY cell_id "
      "ORDER BY observed_at, batch_id, cover_type) AS from_type FROM o")
