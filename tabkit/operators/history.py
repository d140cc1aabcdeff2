"""Cover-class history of each cell, as periods in which the class stayed the same.

A cell may hold a large share of all observations, so no step gathers the rows
of a cell. The observations are dealt in ranges of (cell, order); a window over
the part of a cell that lies in one range marks where the class changes, and a
range passes on only what its neighbours need: its first and last class, and
how many changes and rows it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabkit.operators.clean import valid_rows


def labelled_observations(raw: DataFrame) -> DataFrame:
    """Distinct (cell_id, observed_at, batch_id, cover_type) of valid, dated, labelled rows."""
    return (valid_rows(raw).where(F.col("observed_at").isNotNull() & F.col("cover_type").isNotNull())
            .select("cell_id", "observed_at", "batch_id", "cover_type").distinct())


def class_periods(observations: DataFrame) -> DataFrame:
    """Longest runs of consecutive observations of a cell with the same class.

    Columns cell_id, period_no (from 1), cover_type, valid_from, valid_to (null
    for a cell's last period), observations. ``observations`` are the rows of
    :func:`labelled_observations`, without repeats.
    """
    order = ["observed_at", "batch_id", "cover_type"]
    ranged = observations.repartitionByRange("cell_id", *order).withColumn("range", F.spark_partition_id())
    part = Window.partitionBy("cell_id", "range").orderBy(*order)
    change = F.coalesce((F.col("cover_type") != F.lag("cover_type").over(part)).cast("int"), F.lit(0))
    # Runs inside a range, numbered from 0: one row each, however many observations they hold.
    runs = (ranged.withColumn("change", change).withColumn("run", F.sum("change").over(part))
            .groupBy("cell_id", "range", "run")
            .agg(F.first("cover_type").alias("cover_type"), F.min("observed_at").alias("valid_from"),
                 F.count("*").alias("observations")))
    # Ranges of a cell: a range's first run continues the last one before it when the class is the same.
    cell = Window.partitionBy("cell_id").orderBy("range")
    ends = runs.groupBy("cell_id", "range").agg(
        F.min_by("cover_type", "run").alias("first_type"), F.max_by("cover_type", "run").alias("last_type"),
        F.max("run").alias("changes"))
    joined = F.coalesce(F.col("first_type") == F.lag("last_type").over(cell), F.lit(False))
    offsets = (ends.withColumn("starts", F.when(joined, 0).otherwise(1))
               .withColumn("offset", F.sum(F.col("changes") + F.col("starts")).over(cell) - F.col("changes"))
               .select("cell_id", "range", "offset"))
    periods = (runs.join(offsets, ["cell_id", "range"])
               .groupBy("cell_id", (F.col("offset") + F.col("run")).cast("int").alias("period_no"))
               .agg(F.first("cover_type").alias("cover_type"), F.min("valid_from").alias("valid_from"),
                    F.sum("observations").alias("observations")))
    # The start of a period is the end of the one before it.
    starts = periods.select("cell_id", (F.col("period_no") - 1).alias("period_no"), F.col("valid_from").alias("valid_to"))
    return periods.join(starts, ["cell_id", "period_no"], "left").select(
        "cell_id", "period_no", "cover_type", "valid_from", "valid_to", "observations")
