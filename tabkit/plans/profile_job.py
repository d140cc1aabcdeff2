"""The exploratory profiling job: the data behind the exploratory charts, built on Spark.

Steps: attach class, area and soil names to current cells (groups are
already un-dummied by cleaning), derive cyclic aspect and interaction
columns, draw the reproducible 1,000-cell sample, count classes in code-list
order, and compute per-class correlations, histograms and the scree data.
Every output is an aggregate or a bounded sample; the per-cell derived table
is written as Parquet, the small ones as single CSV files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.functions import expressions as X
from tabkit.operators import features, profile, split
from tabkit.plans import preprocessing
from tabkit.plans.common import CURRENT_CELLS_SQL, code_list, current, labelled_current, with_ctes
from tabkit.session import fresh_dir
from tabkit.sources.csv import write_single_csv
from tabkit.sources.schemas import TERRAIN

#: Terrain measures as the models use them: the aspect as a cosine, and products of measures that act together.
TRANSFORMED = [*(c for c in TERRAIN if c != "aspect"), "cos_aspect", "slope:cos_aspect", "hillshade_9am:hillshade_noon",
               "hillshade_9am:hillshade_3pm", "hillshade_noon:hillshade_3pm"]


def named_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Current cells with class, wilderness-area and soil names and derived columns."""
    cells = current(spark, folder)
    classes = code_list(spark, folder, "cover_classes").withColumnRenamed("cover_code", "cover_type")
    areas = code_list(spark, folder, "wilderness_areas").withColumnRenamed("area_no", "wilderness_area")
    soils = code_list(spark, folder, "soil_types").select(
        F.col("soil_no").alias("soil_type"), "elu_code", "soil_desc")
    cos_a, sin_a = X.cyclic("aspect")
    return (cells.join(classes, "cover_type", "left").join(areas, "wilderness_area", "left")
            .join(soils, "soil_type", "left")
            .withColumn("cos_aspect", cos_a).withColumn("sin_aspect", sin_a)
            .withColumn("slope:cos_aspect", F.col("slope") * cos_a)
            .withColumn("hillshade_9am:hillshade_3pm", X.product("hillshade_9am", "hillshade_3pm"))
            .withColumn("hillshade_noon:hillshade_3pm", X.product("hillshade_noon", "hillshade_3pm")))


def run_exploratory_job(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write every exploratory output under ``output``; returns (output, rows) per table."""
    named = named_cells(spark, source)
    labelled = named.where(F.col("cover_type").isNotNull())
    small = {
        "class_distribution": profile.class_distribution(labelled, code_list(spark, source, "cover_classes")),
        "sample": split.sample_n(labelled.select("cell_id", "cover_type", "cover_name", *TERRAIN), 1000, seed=7),
        "pairwise_correlation": profile.pairwise_correlation(labelled),
        "histogram_by_class": profile.histogram_by_class(labelled),
        "scree": preprocessing.cumulative_variance(spark, source),
    }
    named.write.mode("overwrite").parquet(output.rstrip("/") + "/named_cells")
    rows = [("named_cells", spark.read.parquet(output.rstrip("/") + "/named_cells").count())]
    for name, df in small.items():
        path = output.rstrip("/") + f"/{name}"
        write_single_csv(df, path, mode="overwrite")
        rows.append((name, spark.read.option("header", True).csv(path).count()))
    return spark.createDataFrame(rows, "output string, rows bigint")


def exploratory_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_exploratory_job(spark, folder, fresh_dir(spark, "exploratory"))


def transformed_profile_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Correlation of every pair of transformed terrain columns within each class, with the class's cells.

    Shows which derived columns tell the models something new. The 1,000
    sampled cells behind the pair plots go to ``pair_plot_sample`` in
    ``output`` (a fresh folder by default), with the same columns and the
    class name.
    """
    output = output or fresh_dir(spark, "transformed-profile")
    cells = features.feature_table(labelled_current(spark, folder)).select("cell_id", "cover_type", *TRANSFORMED)
    classes = code_list(spark, folder, "cover_classes").withColumnRenamed("cover_code", "cover_type")
    sample = split.sample_n(cells, 1000, seed=7).join(classes, "cover_type", "left")
    write_single_csv(sample.select("cell_id", "cover_type", "cover_name", *TRANSFORMED),
                     output.rstrip("/") + "/pair_plot_sample", mode="overwrite")
    found = profile.pairwise_correlation(cells, TRANSFORMED, totals={"cells": F.count("*")})
    return found.select("cover_type", "feature_a", "feature_b", "cells", "corr")


# ------------------------------------------------------------ reference SQL

_VALUES = {name: " * ".join("cos(radians(aspect))" if part == "cos_aspect" else f"CAST({part} AS DOUBLE)"
                            for part in name.split(":")) for name in TRANSFORMED}

TRANSFORMED_PROFILE_JOB_SQL = with_ctes(
    " UNION ALL ".join(
        f"SELECT cover_type, '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS cells, "
        f"""CASE WHEN max("{a}") - min("{a}") >= 1e-9 AND max("{b}") - min("{b}") >= 1e-9 """
        f"""THEN corr("{a}", "{b}") END AS corr FROM transformed GROUP BY cover_type"""
        for i, a in enumerate(TRANSFORMED) for b in TRANSFORMED[i + 1:]),
    transformed="SELECT cover_type, " + ", ".join(f'{value} AS "{name}"' for name, value in _VALUES.items())
    + f" FROM ({CURRENT_CELLS_SQL}) WHERE cover_type IS NOT NULL")
