"""Upserts of keyed tables: newer observation wins, repeats change nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabkit.operators import clean
from tabkit.sources import versioned
from tabkit.sources.schemas import CLEAN_COLUMNS


def merge_clean_cells(current: DataFrame | None, raw_increment: DataFrame) -> DataFrame:
    """Clean table after applying a raw increment to the current clean table.

    Valid increment rows are projected to the clean layout and merged with
    the existing rows by the same latest-observation rule, so applying the
    same increment twice, or increments in any order, gives the same table.
    """
    fresh = clean.to_clean_columns(clean.valid_rows(raw_increment))
    rows = fresh if current is None else current.select(*CLEAN_COLUMNS).unionByName(fresh)
    return clean.latest_per_key(rows, "cell_id", clean.newest_first()).select(*CLEAN_COLUMNS)


def upsert_clean_cells(raw_increment: DataFrame, table_path: str,
                       quarantine_path: str | None = None) -> DataFrame:
    """Apply a raw increment to the clean cell table at ``table_path``; returns the new table.

    Invalid rows go with their reasons to the versioned table at
    ``quarantine_path``; those that it holds already are not added again.
    """
    spark = raw_increment.sparkSession
    if quarantine_path:
        rejected, held = clean.quarantine(raw_increment), versioned.read_latest(spark, quarantine_path)
        if held is not None:
            rejected = held.unionByName(rejected.exceptAll(held.select(*rejected.columns)))
        versioned.commit(rejected, quarantine_path)
    merged = merge_clean_cells(versioned.read_latest(spark, table_path), raw_increment)
    return versioned.commit(merged, table_path)


def merge_manifests(current: DataFrame | None, batches_increment: DataFrame) -> DataFrame:
    """Manifest table after applying new manifest rows (latest arrival wins per batch)."""
    incoming = batches_increment.drop("note")
    if current is not None:
        restored = current.select("batch_id", "tile", "crew_code", "survey_date", "received_at",
                                  "source_file", "declared_rows")
        incoming = restored.unionByName(incoming.select(*restored.columns))
    return clean.clean_manifests(incoming)


def upsert_manifests(batches_increment: DataFrame, table_path: str) -> DataFrame:
    spark = batches_increment.sparkSession
    merged = merge_manifests(versioned.read_latest(spark, table_path), batches_increment)
    return versioned.commit(merged, table_path)
