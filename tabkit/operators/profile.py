"""Profiling: class mixes, summary statistics, correlations, histograms.

Every operator here is one or two aggregations. Wide statistics are computed
as many aggregate expressions in one pass and then turned into long rows with
``explode`` over an array of structs, so a table is scanned once whatever the
number of columns. Results keyed by a code list are completed with zero rows
for codes that have no data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabkit.functions import expressions as X
from tabkit.operators.dims import grid
from tabkit.sources.schemas import TERRAIN

# Histogram bin widths of the terrain columns (metres, degrees, shade index).
HISTOGRAM_WIDTHS = {
    "elevation": 100,
    "aspect": 30,
    "slope": 5,
    "horizontal_distance_to_hydrology": 250,
    "vertical_distance_to_hydrology": 250,
    "horizontal_distance_to_roadways": 250,
    "horizontal_distance_to_fire_points": 250,
    "hillshade_9am": 16,
    "hillshade_noon": 16,
    "hillshade_3pm": 16,
}


def _long(df: DataFrame, keys: Sequence[str], items: list, alias: str = "_r") -> DataFrame:
    """Explode an array of per-feature structs into long rows."""
    return df.select(*keys, F.explode(F.array(*items)).alias(alias)).select(*keys, f"{alias}.*")


def _share(part, whole):
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def class_distribution(cells: DataFrame, classes: DataFrame, label: str = "cover_type") -> DataFrame:
    """Cells per class in code-list order; classes without cells count 0."""
    counts = cells.groupBy(F.col(label).alias("cover_code")).agg(F.count(F.lit(1)).alias("cells"))
    # Total over every counted cell, including codes missing from the list,
    # as a scalar subquery (one value, evaluated once).
    total = counts.agg(F.sum("cells")).scalar()
    base = classes.join(counts, "cover_code", "left").fillna(0, ["cells"])
    return base.select(
        "cover_code", "cover_name", F.col("cells").cast("bigint").alias("cells"),
        _share(F.col("cells"), F.coalesce(total, F.lit(0))).alias("share"),
    ).orderBy("cover_code")


def class_trend_by_year(cells: DataFrame, classes: DataFrame) -> DataFrame:
    """Class mix per UTC calendar year of observation, with zero cells kept."""
    dated = cells.where(F.col("observed_at").isNotNull())
    counts = dated.groupBy(X.utc_year("observed_at").alias("year"),
                           F.col("cover_type").alias("cover_code")).agg(F.count(F.lit(1)).alias("cells"))
    years = counts.select("year").distinct()
    year_totals = counts.groupBy("year").agg(F.sum("cells").alias("_total"))
    g = grid(years, classes.select("cover_code"))
    out = (g.join(counts, ["year", "cover_code"], "left").fillna(0, ["cells"])
           .join(year_totals, "year"))
    return out.select(
        F.col("year").cast("int"), "cover_code", F.col("cells").cast("bigint"),
        _share(F.col("cells"), F.col("_total")).alias("share"))


def numeric_summary(cells: DataFrame, columns: Sequence[str] = TERRAIN) -> DataFrame:
    """n, mean, sample stddev, min and max of each column, one row per column."""
    aggs = []
    for c in columns:
        aggs += [F.count(c).alias(f"{c}__n"), F.avg(c).alias(f"{c}__mean"),
                 F.stddev_samp(c).alias(f"{c}__sd"), F.min(c).alias(f"{c}__min"),
                 F.max(c).alias(f"{c}__max")]
    wide = cells.agg(*aggs)
    items = [F.struct(F.lit(c).alias("feature"), F.col(f"{c}__n").cast("bigint").alias("n"),
                      F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__sd").alias("stddev"),
                      F.col(f"{c}__min").cast("int").alias("min_value"),
                      F.col(f"{c}__max").cast("int").alias("max_value")) for c in columns]
    return _long(wide, [], items)


def numeric_summary_by_class(cells: DataFrame, columns: Sequence[str] = TERRAIN,
                             label: str = "cover_type") -> DataFrame:
    """Per class and column: cells, mean and sample stddev."""
    aggs = [F.count(F.lit(1)).alias("cells")]
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_samp(c).alias(f"{c}__sd")]
    wide = cells.groupBy(label).agg(*aggs)
    items = [F.struct(F.lit(c).alias("feature"), F.col(f"{c}__mean").alias("mean"),
                      F.col(f"{c}__sd").alias("stddev")) for c in columns]
    out = _long(wide, [label, "cells"], items)
    return out.select(label, "feature", F.col("cells").cast("bigint"), "mean", "stddev")


def missing_counts(raw: DataFrame) -> DataFrame:
    """Null count of every column, with the total row count."""
    wide = raw.agg(F.count(F.lit(1)).alias("_rows"),
                   *[F.count_if(F.col(c).isNull()).alias(f"_{i}") for i, c in enumerate(raw.columns)])
    items = [F.struct(F.lit(c).alias("column_name"),
                      F.coalesce(F.col(f"_{i}"), F.lit(0)).cast("bigint").alias("nulls"))
             for i, c in enumerate(raw.columns)]
    return _long(wide, ["_rows"], items).select("column_name", "nulls",
                                                F.col("_rows").cast("bigint").alias("rows"))


def pairwise_correlation(cells: DataFrame, columns: Sequence[str] = TERRAIN, label: str = "cover_type",
                         totals: Mapping[str, Column] | None = None) -> DataFrame:
    """Pearson correlation of every column pair (a before b) within each class.

    Null when a column is constant within the class (its values differ by less
    than 1e-9) or the class has fewer than two rows. The columns hold no nulls
    in valid cells. ``totals`` names further aggregates of the class to return.
    """
    totals = totals or {}
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    wide = cells.groupBy(label).agg(
        *[value.alias(name) for name, value in totals.items()],
        *[F.when(F.max(c) - F.min(c) >= 1e-9, F.stddev_pop(c)).alias(f"_dev_{c}") for c in columns],
        *[F.covar_pop(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"_{i}")
          for i, (a, b) in enumerate(pairs)])
    items = []
    for i, (a, b) in enumerate(pairs):
        v = F.col(f"_{i}") / F.nullif(F.col(f"_dev_{a}") * F.col(f"_dev_{b}"), F.lit(0.0))
        items.append(F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"),
                              F.when(v.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), v))).alias("corr")))
    return _long(wide, [label, *totals], items)


def histogram_by_class(cells: DataFrame, widths: dict[str, int] = HISTOGRAM_WIDTHS,
                       label: str = "cover_type") -> DataFrame:
    """Cell counts per class, column and fixed-width bin (bins start at multiples of the width).

    Bins are computed first and unpivoted after, so the Expand feeds a partial
    aggregate in the same stage and only bin counts are shuffled.
    """
    binned = cells.select(label, *[
        (F.floor(F.col(c) / F.lit(w)) * F.lit(w)).cast("int").alias(c) for c, w in widths.items()])
    long = binned.unpivot([label], list(widths), "feature", "bin_start")
    return (long.where(F.col("bin_start").isNotNull())
            .groupBy(label, "feature", "bin_start").agg(F.count(F.lit(1)).alias("cells")))


def approx_quantiles(cells: DataFrame, columns: Sequence[str] = TERRAIN,
                     probs: Sequence[float] = (0.25, 0.5, 0.75), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per column (rank error about 1/accuracy of the rows).

    ``percentile_approx`` keeps a bounded sketch per partition and merges them,
    so the cost does not grow with the size of any group.
    """
    wide = cells.agg(*[F.percentile_approx(c, list(probs), accuracy).alias(c) for c in columns])
    items = [F.struct(F.lit(c).alias("feature"),
                      F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("q"),
                                   F.col(c).alias("value")).alias("qv")) for c in columns]
    long = _long(wide, [], items).select("feature", F.explode("qv").alias("x"))
    return long.select("feature", F.col("x.q").alias("q"), F.col("x.value").cast("int").alias("value"))


def approx_distinct_by(raw: DataFrame, group: str | object, value: str, rsd: float = 0.01,
                       name: str = "cells") -> DataFrame:
    """HyperLogLog++ distinct count of ``value`` per group (relative std error ``rsd``)."""
    return raw.groupBy(group).agg(F.approx_count_distinct(value, rsd).cast("bigint").alias(name))


def tile_class_mix(cells: DataFrame) -> DataFrame:
    """Per tile: cells, dominant class (ties to the smaller code), its share, class count.

    Counts per (tile, class) are pre-aggregated map-side, so a tile holding a
    large part of all rows costs one partial count per task.
    """
    counts = (cells.where(F.col("tile").isNotNull())
              .groupBy("tile", "cover_type").agg(F.count(F.lit(1)).alias("_c")))
    per_tile = counts.groupBy("tile").agg(
        F.sum("_c").alias("cells"),
        F.max(F.struct(F.col("_c"), (-F.col("cover_type")).alias("_neg"))).alias("_top"),
        F.count(F.lit(1)).alias("classes"),
    )
    return per_tile.select(
        "tile", F.col("cells").cast("bigint"),
        (-F.col("_top._neg")).cast("int").alias("dominant_type"),
        (F.col("_top._c") / F.col("cells")).alias("dominant_share"),
        F.col("classes").cast("int"))


def wilderness_class_crosstab(cells: DataFrame, areas: DataFrame, classes: DataFrame) -> DataFrame:
    """Cells per (wilderness area, class) for every pair of codes, with area shares."""
    counts = cells.groupBy(F.col("wilderness_area").alias("area_no"),
                           F.col("cover_type").alias("cover_code")).agg(F.count(F.lit(1)).alias("cells"))
    g = grid(areas.select("area_no", "area_name"), classes.select("cover_code", "cover_name"))
    # Totals include classes that the code list doesn't name.
    totals = counts.groupBy("area_no").agg(F.sum("cells").alias("_total"))
    full = (g.join(counts, ["area_no", "cover_code"], "left").fillna(0, ["cells"])
            .join(totals, "area_no", "left").fillna(0, ["_total"]))
    return full.select("area_no", "area_name", "cover_code", "cover_name",
                       F.col("cells").cast("bigint"),
                       _share(F.col("cells"), F.col("_total")).alias("share_of_area"))


def zone_class_mix(cells: DataFrame, soil_types: DataFrame, zones: DataFrame,
                   classes: DataFrame) -> DataFrame:
    """Cells per (climatic zone, class); the zone is the first digit of the soil's land-unit code."""
    soil_zone = soil_types.select(F.col("soil_no").alias("soil_type"),
                                  F.substring("elu_code", 1, 1).cast("int").alias("zone_digit"))
    counts = (cells.join(soil_zone, "soil_type", "inner")
              .groupBy("zone_digit", F.col("cover_type").alias("cover_code"))
              .agg(F.count(F.lit(1)).alias("cells")))
    g = grid(zones.select("zone_digit", "zone_name"), classes.select("cover_code"))
    return (g.join(counts, ["zone_digit", "cover_code"], "left").fillna(0, ["cells"])
            .select("zone_digit", "zone_name", "cover_code", F.col("cells").cast("bigint")))


def split_class_balance(cells_with_side: DataFrame, classes: DataFrame) -> DataFrame:
    """Cells and shares per (side, class) for both sides and every class code."""
    counts = cells_with_side.groupBy("side", F.col("cover_type").alias("cover_code")).agg(
        F.count(F.lit(1)).alias("cells"))
    side_totals = counts.groupBy("side").agg(F.sum("cells").alias("_total"))
    sides = cells_with_side.sparkSession.createDataFrame([("train",), ("test",)], "side string")
    g = grid(sides, classes.select("cover_code"))
    full = (g.join(counts, ["side", "cover_code"], "left").fillna(0, ["cells"])
            .join(side_totals, "side", "left"))
    return full.select("side", "cover_code", F.col("cells").cast("bigint"),
                       _share(F.col("cells"), F.coalesce(F.col("_total"), F.lit(0))).alias("share"))
