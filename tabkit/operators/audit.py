"""Audits of the raw tables: repeats, re-surveys, late rows, manifests, tile spellings.

Exact repeats are handled by grouping on a digest of the whole row with a
count, which collapses copies map-side before the shuffle; later steps work on
the distinct rows and their multiplicity. Besides the digest only the columns
that a query needs are shuffled and held in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabkit.functions import expressions as X
from tabkit.operators.clean import distinct_manifests, valid_rows

DAY_MICROS = X.MICROS_PER_DAY


def row_multiplicity(raw: DataFrame, keep: list[str], name: str = "_n") -> DataFrame:
    """The ``keep`` columns of the distinct rows, with the number of copies of each row."""
    return (raw.select(*keep, X.row_digest(raw).alias("_digest")).groupBy(*keep, "_digest")
            .agg(F.count(F.lit(1)).alias(name)).drop("_digest"))


def duplicate_cells(raw: DataFrame) -> DataFrame:
    """Cells with more than one raw row: copies, distinct rows, time range, label change."""
    per_row = row_multiplicity(raw, ["cell_id", "observed_at", "cover_type"])
    per_cell = per_row.groupBy("cell_id").agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.min("observed_at").alias("first_observed"),
        F.max("observed_at").alias("last_observed"),
        (F.count_distinct("cover_type") > 1).alias("label_changed"),
    )
    return per_cell.where(F.col("rows") > 1).select(
        "cell_id", F.col("rows").cast("bigint"), F.col("distinct_rows").cast("bigint"),
        "first_observed", "last_observed", "label_changed")


def batch_reconciliation(raw: DataFrame, batches: DataFrame) -> DataFrame:
    """Declared row count of each manifest against rows loaded for its batch."""
    loaded = row_multiplicity(raw, ["batch_id"]).groupBy("batch_id").agg(
        F.sum("_n").alias("loaded_rows"), F.count(F.lit(1)).alias("distinct_rows"))
    manifests = distinct_manifests(batches).select("batch_id", "declared_rows",
                                                   F.lit(True).alias("_has_manifest"))
    joined = manifests.join(loaded, "batch_id", "full")
    status = (F.when(F.col("_has_manifest").isNull(), "no_manifest")
              .when(F.col("declared_rows").isNull(), "not_declared")
              .when(F.col("declared_rows") == F.coalesce(F.col("distinct_rows"), F.lit(0)), "match")
              .otherwise("mismatch"))
    return joined.select(
        "batch_id", F.col("declared_rows").cast("int"),
        F.coalesce(F.col("loaded_rows"), F.lit(0)).cast("bigint").alias("loaded_rows"),
        F.coalesce(F.col("distinct_rows"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        status.alias("status"))


def late_batches(batches: DataFrame, max_days: int = 30) -> DataFrame:
    """Manifests that arrived more than ``max_days`` after their survey date."""
    m = distinct_manifests(batches)
    lag_micros = F.unix_micros("received_at") - F.unix_micros("survey_date")
    return m.where(lag_micros > F.lit(max_days * DAY_MICROS)).select(
        "batch_id", "crew_code", X.normalize_tile("tile").alias("tile"),
        X.whole_days_between("received_at", "survey_date").alias("lag_days"))


def late_observations(raw: DataFrame, batches: DataFrame, slack_seconds: int = 86_400) -> DataFrame:
    """Per batch: distinct rows, rows observed more than the slack before the survey date,
    and the worst lateness in whole days."""
    rows = row_multiplicity(raw, ["batch_id", "observed_at"])
    dates = distinct_manifests(batches).select("batch_id", "survey_date").distinct()
    joined = rows.join(dates, "batch_id", "inner")
    early = F.unix_micros("survey_date") - F.unix_micros("observed_at")
    is_late = F.col("observed_at").isNotNull() & (early > F.lit(slack_seconds * 1_000_000))
    per_batch = joined.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_late).alias("late_rows"),
        F.max(F.when(is_late, early)).alias("_worst"))
    return per_batch.select(
        "batch_id", F.col("rows").cast("bigint"), F.col("late_rows").cast("bigint"),
        F.floor(F.col("_worst") / F.lit(DAY_MICROS)).cast("int").alias("max_late_days"))


def tile_spellings(raw: DataFrame) -> DataFrame:
    """Raw tile texts per normalised tile, with row counts and rows already canonical."""
    per_text = raw.where(F.col("tile").isNotNull()).groupBy("tile").agg(F.count(F.lit(1)).alias("_c"))
    norm = F.upper(X.strip("tile"))
    return per_text.groupBy(norm.alias("norm")).agg(
        F.count(F.lit(1)).cast("int").alias("spellings"),
        F.sum("_c").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("tile") == norm, F.col("_c")).otherwise(0)).cast("bigint").alias("canonical_rows"),
    ).withColumnRenamed("norm", "tile")


def class_transitions(raw: DataFrame) -> DataFrame:
    """Counts of cover-class changes between consecutive valid observations of a cell.

    Observations are the distinct (observed_at, batch_id, cover_type) of a
    cell's valid, dated, labelled rows; each consecutive pair is a transition.
    """
    obs = (valid_rows(raw)
           .where(F.col("observed_at").isNotNull() & F.col("cover_type").isNotNull())
           .select("cell_id", "observed_at", "batch_id", "cover_type").distinct())
    return transition_counts(consecutive_pairs(
        obs, "cell_id", ["observed_at", "batch_id", "cover_type"], "cover_type"))


def consecutive_pairs(df: DataFrame, key: str, order: list[str], value: str) -> DataFrame:
    """(key, from_type, to_type) for each consecutive pair of rows of a key in ``order``.

    A window partitioned by ``key`` alone would put a key holding a large
    share of the rows into one task. Instead the rows are range-partitioned
    on (key, order), which splits such a key over several partitions, and
    the window runs per (key, partition) segment. The pairs that straddle two
    segments join the last row of one segment to the first row of the next;
    those are found from the segment ends only (at most two rows per key and
    partition), so no window group is larger than one range partition.
    """
    keys = [key, *order]
    seg = (df.repartitionByRange(*keys)
           .withColumn("_seg", F.spark_partition_id()))
    w = Window.partitionBy(key, "_seg").orderBy(*order)
    # First and last rows are marked by lag/lead of a constant, so every branch
    # below reads the same window over one shared shuffle.
    marked = (seg.withColumn("_prev", F.lag(value).over(w))
              .withColumn("_first", F.lag(F.lit(1)).over(w).isNull())
              .withColumn("_last", F.lead(F.lit(1)).over(w).isNull()))
    inner = (marked.where(~F.col("_first"))
             .select(key, F.col("_prev").alias("from_type"), F.col(value).alias("to_type")))
    # Segment ends: the first row (kind 0) and last row (kind 1) of each segment.
    kinds = F.filter(F.array(F.when(F.col("_first"), F.lit(0)), F.when(F.col("_last"), F.lit(1))),
                     lambda k: k.isNotNull())
    ends = marked.where(F.col("_first") | F.col("_last")).select(
        key, "_seg", F.explode(kinds).alias("_kind"), F.col(value).alias("_v"))
    w_end = Window.partitionBy(key).orderBy("_seg", "_kind")
    across = (ends.withColumn("_pk", F.lag("_kind").over(w_end))
              .withColumn("_pv", F.lag("_v").over(w_end))
              .where((F.col("_kind") == 0) & (F.col("_pk") == 1))
              .select(key, F.col("_pv").alias("from_type"), F.col("_v").alias("to_type")))
    return inner.unionByName(across)


def transition_counts(pairs: DataFrame, key: str = "cell_id") -> DataFrame:
    """Per (from_type, to_type): number of pairs and of distinct keys having one."""
    return pairs.groupBy("from_type", "to_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("transitions"),
        F.count_distinct(key).cast("bigint").alias("cells"))
