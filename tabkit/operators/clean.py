"""Cleaning: validation, quarantine and the current-cell table.

The raw cell table holds exact repeats (a batch loaded twice), re-surveys of
the same cell in later batches, and rows that break the data rules. The
clean table keeps, per cell, its latest valid observation.

Scale notes. The latest-row pick is a ``row_number() = 1`` filter over a
window partitioned by ``cell_id``; Spark plans it with a partial
``WindowGroupLimit`` before the shuffle, so every map task forwards at most
one row per cell and per partition. A cell with a huge number of rows
therefore costs no more shuffle than one row per map partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabkit.functions import expressions as X
from tabkit.sources.schemas import CLEAN_COLUMNS, TERRAIN

# Ordering of one cell's rows, newest first: latest observed_at (null is the
# oldest), then the largest batch; the remaining clean columns only make the
# pick deterministic among otherwise tied rows. The same order is the
# ordering of ``struct(*RECENCY_FIELDS)``, whose maximum is the newest row;
# streaming upserts keep that maximum as per-cell state.
RECENCY_FIELDS = ["observed_at", "batch_id", "tile"] + TERRAIN + ["wilderness_area", "soil_type",
                                                                   "cover_type"]


def newest_first():
    return [F.col(c).desc_nulls_last() for c in RECENCY_FIELDS]


def recency_struct():
    """Struct whose maximum over a cell's clean rows is the cell's current row."""
    return F.struct(*RECENCY_FIELDS)


def valid_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that pass every rule of the clean table."""
    return raw.where(X.is_valid())


def quarantine(raw: DataFrame) -> DataFrame:
    """Raw rows that break a rule, with the array of broken rule names."""
    return raw.withColumn("issues", X.invalid_reasons()).where(F.size("issues") > 0)


def to_clean_columns(rows: DataFrame) -> DataFrame:
    """Project valid raw rows onto the clean layout (groups un-dummied, tile normalised)."""
    return rows.select(
        "cell_id", "batch_id",
        X.normalize_tile("tile").alias("tile"),
        "observed_at",
        *TERRAIN,
        X.wilderness_level().alias("wilderness_area"),
        X.soil_level().alias("soil_type"),
        "cover_type",
    )


def latest_per_key(rows: DataFrame, key: str, order) -> DataFrame:
    """One row per key: the first under ``order`` (a list of sort columns)."""
    w = Window.partitionBy(key).orderBy(*order)
    return rows.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def current_cells(raw: DataFrame) -> DataFrame:
    """Per cell_id its latest valid observation, in the clean layout.

    Exact repeats collapse because only one row per cell survives; the pick is
    deterministic, so re-running on the same input gives the same table.
    Valid rows are projected to the 17 clean columns before the shuffle (the
    dummy groups of a valid row are fully described by their levels).
    """
    projected = to_clean_columns(valid_rows(raw))
    return latest_per_key(projected, "cell_id", newest_first()).select(*CLEAN_COLUMNS)


def labelled(cells: DataFrame) -> DataFrame:
    """Current cells with a cover class."""
    return cells.where(F.col("cover_type").isNotNull())


def unlabelled(cells: DataFrame) -> DataFrame:
    return cells.where(F.col("cover_type").isNull())


def distinct_manifests(batches: DataFrame) -> DataFrame:
    """Batch manifests with exact repeated rows removed."""
    return batches.dropDuplicates()


def clean_manifests(batches: DataFrame) -> DataFrame:
    """One manifest per batch_id with normalised tile/crew and arrival lag.

    Among differing rows of one batch the latest ``received_at`` wins, then the
    greatest ``source_file``; remaining columns break ties deterministically.
    """
    order = [F.col("received_at").desc_nulls_last(), F.col("source_file").desc_nulls_last(),
             F.col("survey_date").desc_nulls_last(), F.col("tile").asc_nulls_first(),
             F.col("crew_code").asc_nulls_first(), F.col("declared_rows").asc_nulls_first()]
    latest = latest_per_key(batches.drop("note"), "batch_id", order)
    lag = X.whole_days_between("received_at", "survey_date")
    return latest.select(
        "batch_id",
        F.upper(X.strip("tile")).alias("tile"),
        X.normalize_crew("crew_code").alias("crew_code"),
        "survey_date", "received_at", "source_file", "declared_rows",
        lag.alias("lag_days"),
        (lag > 30).alias("late"),
    )


def cells_as_of(raw: DataFrame, batches: DataFrame, as_of) -> DataFrame:
    """Current-cell table rebuilt from rows whose batch manifest had arrived by ``as_of``.

    Rows of batches without a manifest never count. The manifest side is a
    semi join on batch_id; Spark broadcasts it only when its measured size is
    under the broadcast threshold and shuffles otherwise.
    """
    arrived = (distinct_manifests(batches)
               .where(F.col("received_at") <= F.lit(as_of).cast("timestamp"))
               .select("batch_id"))
    counted = raw.join(arrived, "batch_id", "left_semi")
    return current_cells(counted)


# Issues of the quality report, in report order.
QUALITY_ISSUES = ["exact_repeat", "null_label", "bad_label", "no_elevation", "null_measure",
                  "wilderness_none", "wilderness_multi", "soil_none", "soil_multi",
                  "null_tile", "null_observed_at"]


def quality_counts(raw: DataFrame) -> DataFrame:
    """Rows failing each validation rule (repeats included), plus the exact-repeat count.

    The rules are counted in one scan. Repeats are all rows less the distinct
    row digests, so only digests are shuffled, not the wide rows.
    """
    rules = X.issue_rules()
    names = [n for n in QUALITY_ISSUES if n != "exact_repeat"]
    totals = raw.agg(F.count(F.lit(1)).alias("total"), *[F.count_if(rules[n]).alias(n) for n in names])
    distinct = raw.select(X.row_digest(raw).alias("digest")).distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    stacked = totals.crossJoin(distinct).select(F.explode(F.array(  # one row each
        F.struct(F.lit("exact_repeat").alias("issue"), (F.col("total") - F.col("distinct_rows")).alias("rows")),
        *[F.struct(F.lit(n).alias("issue"), F.col(n).alias("rows")) for n in names],
    )).alias("r"))
    return stacked.select("r.issue", F.col("r.rows").cast("bigint").alias("rows"))


def issue_rows(raw: DataFrame) -> DataFrame:
    """Quarantine rows for the quality report: each raw row with every validation issue it has.

    Each further copy of a repeated row has a row of its own with the issue ``exact_repeat``.
    """
    rules = X.issue_rules()
    names = [n for n in QUALITY_ISSUES if n != "exact_repeat"]
    flagged = raw.withColumn(
        "issues",
        F.filter(F.array(*[F.when(rules[n], F.lit(n)) for n in names]), lambda x: x.isNotNull()),
    )
    digests = raw.withColumn("_digest", X.row_digest(raw))
    repeated = digests.groupBy("_digest").agg(F.count(F.lit(1)).alias("_copies")).where("_copies > 1")
    one_each = digests.join(repeated, "_digest").dropDuplicates(["_digest"])
    copies = one_each.withColumn("_copy", F.explode(F.sequence(F.lit(2), F.col("_copies")))).select(
        *raw.columns, F.array(F.lit("exact_repeat")).alias("issues"))
    return flagged.where(F.size("issues") > 0).unionByName(copies)
