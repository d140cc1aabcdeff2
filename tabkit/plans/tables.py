"""Jobs that build the clean tables: current cells, quality gate, manifests, ingest.

Each job reads the raw tables of a folder with declared schemas, writes its
outputs (clean table, quarantine, reports) under a fresh folder of the
session's shared work area, and returns the written result read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.operators import clean, profile, upsert
from tabkit.plans.common import CURRENT_CELLS_SQL, _ones, batches, raw_cells, with_ctes
from tabkit.session import fresh_dir
from tabkit.sources import lines as L
from tabkit.sources.schemas import RAW_FIELDS, SOIL, TERRAIN, WILDERNESS
from tabkit.sources.tables import read_table

DEFAULT_AS_OF = "2025-06-30 00:00:00+00:00"
LINES_PER_TASK = 1_000_000


def _sub(base: str, name: str) -> str:
    return base.rstrip("/") + "/" + name


def cover_clean_table(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Upsert the raw cell table into the clean per-cell table; invalid rows go to quarantine.

    ``target`` is the folder holding ``cells`` and ``quarantine``; a fresh one
    under the work area by default. Re-running on the same input leaves the
    table unchanged.
    """
    target = target or fresh_dir(spark, "clean-cells")
    return upsert.upsert_clean_cells(raw_cells(spark, folder), _sub(target, "cells"),
                                     _sub(target, "quarantine"))


def cover_quality_gate(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Rows failing each validation rule; failing rows are written with their issue names."""
    raw = raw_cells(spark, folder)
    target = target or fresh_dir(spark, "quality-gate")
    clean.issue_rows(raw).write.mode("overwrite").parquet(_sub(target, "quarantine"))
    return clean.quality_counts(raw)


def manifest_clean(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Upsert batch manifests into a clean table keyed by batch_id."""
    target = target or fresh_dir(spark, "manifests")
    return upsert.upsert_manifests(batches(spark, folder), target)


def cells_as_of(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Current-cell table as it stood at ``as_of`` (UTC), from batches arrived by then."""
    return clean.cells_as_of(raw_cells(spark, folder), batches(spark, folder), as_of)


def cover_csv_ingest(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Parse raw batch-file lines into typed rows; bad lines go to quarantine.

    Typed rows are written to ``<target>/rows``, rejected lines to
    ``<target>/quarantine``, each in a folder per source file, so that reading
    a file again replaces its rows. Both folders of a file also hold one row
    without a ``line_no``: it makes the write replace what an earlier run left
    there even when the file has no more lines of that kind. Skip it when reading.
    """
    target = target or fresh_dir(spark, "csv-ingest")
    lines = read_table(spark, folder, "cover_lines")
    classified = L.classify_lines(lines)
    typed = L.typed_rows(classified)
    files = lines.select("source_file").distinct()
    for rows, name in ((L.rejected_lines(classified), "quarantine"), (typed, "rows")):
        task = F.floor(F.col("line_no") / LINES_PER_TASK)  # a long file is written by several tasks
        (rows.unionByName(files, allowMissingColumns=True).repartition("source_file", task)
         .write.partitionBy("source_file").mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").parquet(_sub(target, name)))
    written = spark.read.schema(typed.schema).parquet(_sub(target, "rows"))
    return written.where(F.col("line_no").isNotNull()).select(*typed.columns)


def ingest_rejects_by_file(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Per raw file: line counts by kind against the manifest's declared rows.

    Writes the report and the rejected lines under ``target``.
    """
    target = target or fresh_dir(spark, "ingest-report")
    classified = L.classify_lines(read_table(spark, folder, "cover_lines"))
    manifests = clean.distinct_manifests(batches(spark, folder))
    report = L.file_report(classified, manifests)
    L.rejected_lines(classified).write.mode("overwrite").parquet(_sub(target, "quarantine"))
    report.write.mode("overwrite").parquet(_sub(target, "report"))
    return spark.read.parquet(_sub(target, "report"))


def missing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Null count of every column of the raw cell table."""
    return profile.missing_counts(raw_cells(spark, folder))


# ------------------------------------------------------------ reference SQL

COVER_CLEAN_TABLE_SQL = CURRENT_CELLS_SQL

CELLS_AS_OF_SQL = CURRENT_CELLS_SQL.replace(
    "FROM cover_cells WHERE",
    "FROM cover_cells WHERE batch_id IN (SELECT batch_id FROM survey_batches "
    f"WHERE received_at <= TIMESTAMPTZ '{DEFAULT_AS_OF}') AND")

_OTHER_TERRAIN = [c for c in TERRAIN if c != "elevation"]

COVER_QUALITY_GATE_SQL = with_ctes(
    "SELECT issue, CAST(n AS BIGINT) AS rows FROM (VALUES "
    "('exact_repeat', (SELECT count(*) FROM cover_cells) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cover_cells))), "
    "('null_label', (SELECT count(*) FROM c WHERE cover_type IS NULL)), "
    "('bad_label', (SELECT count(*) FROM c WHERE cover_type IS NOT NULL AND cover_type NOT BETWEEN 1 AND 7)), "
    "('no_elevation', (SELECT count(*) FROM c WHERE elevation IS NULL OR elevation = -9999)), "
    "('null_measure', (SELECT count(*) FROM c WHERE "
    + " OR ".join(f"{x} IS NULL" for x in _OTHER_TERRAIN) + ")), "
    "('wilderness_none', (SELECT count(*) FROM c WHERE w = 0)), "
    "('wilderness_multi', (SELECT count(*) FROM c WHERE w > 1)), "
    "('soil_none', (SELECT count(*) FROM c WHERE s = 0)), "
    "('soil_multi', (SELECT count(*) FROM c WHERE s > 1)), "
    "('null_tile', (SELECT count(*) FROM c WHERE tile IS NULL)), "
    "('null_observed_at', (SELECT count(*) FROM c WHERE observed_at IS NULL))"
    ") AS t(issue, n)",
    c=f"SELECT *, {_ones(WILDERNESS)} AS w, {_ones(SOIL)} AS s FROM cover_cells")

MANIFEST_CLEAN_SQL = """
SELECT batch_id, upper(trim(tile)) AS tile, lower(trim(crew_code)) AS crew_code, survey_date,
       received_at, source_file, declared_rows,
       CAST(floor((epoch_us(received_at) - epoch_us(survey_date)) / 86400000000) AS INTEGER) AS lag_days,
       floor((epoch_us(received_at) - epoch_us(survey_date)) / 86400000000) > 30 AS late
FROM (SELECT *, row_number() OVER (PARTITION BY batch_id
        ORDER BY received_at DESC, source_file DESC, survey_date DESC, tile, crew_code,
                 declared_rows) AS rn
      FROM survey_batches) WHERE rn = 1
"""

MISSING_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) - count({c}) AS BIGINT) AS nulls, "
    f"CAST(count(*) AS BIGINT) AS rows FROM cover_cells"
    for c in ["cell_id", "batch_id", "tile", "observed_at"] + RAW_FIELDS)

_BOM = chr(0xFEFF)
_CR = chr(13)
_CLASSIFIED_LINES_SQL = f"""
SELECT source_file, line_no, line, fields,
  CASE WHEN regexp_matches(txt, '^ *$') THEN 'blank'
       WHEN lower(trim(string_split(txt, ',')[1])) = 'elevation' THEN 'header'
       WHEN len(fields) = 55 AND list_bool_and(list_transform(fields,
            lambda x: regexp_matches(x, '^-?[0-9]+$') AND TRY_CAST(x AS INTEGER) IS NOT NULL)) THEN 'good'
       ELSE 'bad' END AS kind
FROM (SELECT *, list_transform(string_split(txt, ','), lambda x: trim(x)) AS fields
      FROM (SELECT *, regexp_replace(regexp_replace(line, '^{_BOM}', ''), '{_CR}$', '') AS txt
            FROM cover_lines))
"""

COVER_CSV_INGEST_SQL = with_ctes(
    "SELECT source_file, line_no, "
    + ", ".join(f"CAST(fields[{i + 1}] AS INTEGER) AS {c}" for i, c in enumerate(RAW_FIELDS))
    + " FROM k WHERE kind = 'good'", k=_CLASSIFIED_LINES_SQL)

INGEST_REJECTS_BY_FILE_SQL = with_ctes(
    """SELECT f.source_file, f.lines, f.header_lines, f.blank_lines, f.good_lines, f.bad_lines,
       m.declared_rows,
       CASE WHEN m.declared_rows IS NULL THEN 'not_declared'
            WHEN m.declared_rows = f.good_lines + f.bad_lines THEN 'match' ELSE 'mismatch' END AS status
    FROM f LEFT JOIN m ON m.source_file = f.source_file""",
    k=_CLASSIFIED_LINES_SQL,
    f="""SELECT source_file, CAST(count(*) AS BIGINT) AS lines,
         CAST(count(*) FILTER (WHERE kind = 'header') AS BIGINT) AS header_lines,
         CAST(count(*) FILTER (WHERE kind = 'blank') AS BIGINT) AS blank_lines,
         CAST(count(*) FILTER (WHERE kind = 'good') AS BIGINT) AS good_lines,
         CAST(count(*) FILTER (WHERE kind = 'bad') AS BIGINT) AS bad_lines
         FROM k GROUP BY source_file""",
    m="SELECT source_file, max(declared_rows) AS declared_rows "
      "FROM (SELECT DISTINCT * FROM survey_batches) GROUP BY source_file")

