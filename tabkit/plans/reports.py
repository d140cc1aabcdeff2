"""Exploratory and profiling queries over the current cells and the raw table.

Lookups attach code-list names, dummy groups are turned back into levels,
and class mixes, summaries, correlations, histograms and sketches are
computed on Spark; only aggregated rows leave the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabkit.functions import expressions as X
from tabkit.operators import profile, split
from tabkit.plans.common import (BUCKET_SQL, CURRENT_CELLS_SQL, _level, code_list, current,
                                 labelled_current, raw_cells, with_ctes)
from tabkit.session import fresh_dir
from tabkit.sources.csv import read_with_header, write_single_csv
from tabkit.sources.schemas import SOIL, TERRAIN, WILDERNESS


# ------------------------------------------------------------ lookups and encodings

def lookup_class_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row with the class name of its code (null for unknown or missing codes)."""
    classes = code_list(spark, folder, "cover_classes")
    raw = raw_cells(spark, folder).select("cell_id", "observed_at", "cover_type")
    return raw.join(classes, raw.cover_type == classes.cover_code, "left").select(
        "cell_id", "observed_at", "cover_type", "cover_name")


def wilderness_undummy(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row's wilderness area number and name from its four dummy columns."""
    areas = code_list(spark, folder, "wilderness_areas")
    raw = raw_cells(spark, folder).select("cell_id", "observed_at",
                                          X.wilderness_level().alias("area_no"))
    return raw.join(areas, "area_no", "left").select(
        "cell_id", "observed_at", "area_no", "area_name", F.col("area_no").isNull().alias("flagged"))


def soil_undummy(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row's soil number and land-unit code from its forty dummy columns."""
    soils = code_list(spark, folder, "soil_types").select("soil_no", "elu_code")
    raw = raw_cells(spark, folder).select("cell_id", "observed_at", X.soil_level().alias("soil_no"))
    return raw.join(soils, "soil_no", "left").select(
        "cell_id", "observed_at", "soil_no", "elu_code", F.col("soil_no").isNull().alias("flagged"))


def soil_zone_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Climatic and geologic zone of each soil type from the digits of its land-unit code."""
    soils = code_list(spark, folder, "soil_types")
    clim = code_list(spark, folder, "climatic_zones").select(
        F.col("zone_digit").alias("climatic_digit"), F.col("zone_name").alias("climatic_zone"))
    geo = code_list(spark, folder, "geologic_zones").select(
        F.col("zone_digit").alias("geologic_digit"), F.col("zone_name").alias("geologic_zone"))
    digits = soils.select("soil_no", "elu_code",
                          F.substring("elu_code", 1, 1).cast("int").alias("climatic_digit"),
                          F.substring("elu_code", 2, 1).cast("int").alias("geologic_digit"))
    return (digits.join(clim, "climatic_digit", "left").join(geo, "geologic_digit", "left")
            .select("soil_no", "elu_code", "climatic_digit", "geologic_digit",
                    "climatic_zone", "geologic_zone"))


def cyclic_aspect_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Cosine and sine of each current cell's aspect (period 360 degrees)."""
    cos_a, sin_a = X.cyclic("aspect", 360.0)
    return current(spark, folder).select("cell_id", "aspect", cos_a.alias("cos_aspect"),
                                         sin_a.alias("sin_aspect"))


def area_dummies_drop_reference(spark: SparkSession, folder: str) -> DataFrame:
    """Wilderness area as dummies for areas 2-4; area 1 is the reference level (all zero)."""
    cells = current(spark, folder)
    return cells.select("cell_id", "wilderness_area",
                        *[X.dummy("wilderness_area", k).alias(f"wilderness_area_{k}") for k in (2, 3, 4)])


def label_index(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-based index of each present class label in ascending text order, with its count."""
    counts = labelled_current(spark, folder).groupBy("cover_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"))
    # The class list is tiny (one row per label), so a global window is fine.
    w = Window.orderBy(F.col("cover_type").cast("string"))
    return counts.select("cover_type", (F.row_number().over(w) - 1).cast("double").alias("label_index"),
                         "rows")


# ------------------------------------------------------------ class mixes

def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled current cells per class, in code-list order, zero classes kept."""
    return profile.class_distribution(labelled_current(spark, folder),
                                      code_list(spark, folder, "cover_classes"))


def class_trend_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return profile.class_trend_by_year(labelled_current(spark, folder),
                                       code_list(spark, folder, "cover_classes"))


def wilderness_class_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    return profile.wilderness_class_crosstab(labelled_current(spark, folder),
                                             code_list(spark, folder, "wilderness_areas"),
                                             code_list(spark, folder, "cover_classes"))


def soil_zone_class_mix(spark: SparkSession, folder: str) -> DataFrame:
    return profile.zone_class_mix(labelled_current(spark, folder),
                                  code_list(spark, folder, "soil_types"),
                                  code_list(spark, folder, "climatic_zones"),
                                  code_list(spark, folder, "cover_classes"))


def tile_class_mix(spark: SparkSession, folder: str) -> DataFrame:
    return profile.tile_class_mix(labelled_current(spark, folder))


def split_class_balance(spark: SparkSession, folder: str) -> DataFrame:
    sided = split.hash_split(labelled_current(spark, folder))
    return profile.split_class_balance(sided, code_list(spark, folder, "cover_classes"))


# ------------------------------------------------------------ summaries

def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profile.numeric_summary(current(spark, folder))


def numeric_summary_by_class(spark: SparkSession, folder: str) -> DataFrame:
    return profile.numeric_summary_by_class(labelled_current(spark, folder))


def pairwise_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return profile.pairwise_correlation(labelled_current(spark, folder))


def histogram_by_class(spark: SparkSession, folder: str) -> DataFrame:
    return profile.histogram_by_class(labelled_current(spark, folder))


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return profile.approx_quantiles(current(spark, folder))


def approx_distinct_cells_by_tile(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct cells per normalised tile over all raw rows."""
    raw = raw_cells(spark, folder).where(F.col("tile").isNotNull())
    return profile.approx_distinct_by(raw, X.normalize_tile("tile").alias("tile"), "cell_id")


# ------------------------------------------------------------ splits and samples

def hash_split(spark: SparkSession, folder: str) -> DataFrame:
    """Deterministic 80/20 split of labelled current cells by md5 of '200:<cell_id>'."""
    return split.hash_split(labelled_current(spark, folder).select("cell_id")) \
        .select("cell_id", "bucket", "side")


def stratified_hash_split(spark: SparkSession, folder: str) -> DataFrame:
    return split.stratified_hash_split(labelled_current(spark, folder).select("cell_id", "cover_type"))


def sample_n(spark: SparkSession, folder: str) -> DataFrame:
    """Reproducible sample of 1,000 labelled current cells (seed 7)."""
    cells = labelled_current(spark, folder).select("cell_id", "cover_type", *TERRAIN)
    return split.sample_n(cells, 1000, seed=7)


def bernoulli_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Each current cell kept with probability 1 % by a seeded hash coin."""
    return split.bernoulli_sample(current(spark, folder).select("cell_id", "cover_type"), 0.01, seed=42)


def random_split_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Spark's seeded randomSplit of labelled current cells, for parity runs."""
    cells = labelled_current(spark, folder).select("cell_id", "cover_type")
    return split.random_split(cells, seed=200)


# ------------------------------------------------------------ reference SQL

_CUR = CURRENT_CELLS_SQL
_LAB = f"SELECT * FROM ({CURRENT_CELLS_SQL}) WHERE cover_type IS NOT NULL"

LOOKUP_CLASS_NAMES_SQL = """SELECT c.cell_id, c.observed_at, c.cover_type, k.cover_name
FROM cover_cells c LEFT JOIN cover_classes k ON k.cover_code = c.cover_type"""

_W_ONES = " + ".join(f"(CASE WHEN {c} = 1 THEN 1 ELSE 0 END)" for c in WILDERNESS)
_S_ONES = " + ".join(f"(CASE WHEN {c} = 1 THEN 1 ELSE 0 END)" for c in SOIL)

WILDERNESS_UNDUMMY_SQL = f"""SELECT u.cell_id, u.observed_at, u.area_no, a.area_name, u.area_no IS NULL AS flagged
FROM (SELECT cell_id, observed_at, CASE WHEN ({_W_ONES}) = 1 THEN CAST({_level(WILDERNESS)} AS INTEGER) END AS area_no
      FROM cover_cells) u LEFT JOIN wilderness_areas a ON a.area_no = u.area_no"""

SOIL_UNDUMMY_SQL = f"""SELECT u.cell_id, u.observed_at, u.soil_no, s.elu_code, u.soil_no IS NULL AS flagged
FROM (SELECT cell_id, observed_at, CASE WHEN ({_S_ONES}) = 1 THEN CAST({_level(SOIL)} AS INTEGER) END AS soil_no
      FROM cover_cells) u LEFT JOIN soil_types s ON s.soil_no = u.soil_no"""

SOIL_ZONE_DECODE_SQL = """SELECT s.soil_no, s.elu_code, CAST(substr(s.elu_code, 1, 1) AS INTEGER) AS climatic_digit,
  CAST(substr(s.elu_code, 2, 1) AS INTEGER) AS geologic_digit, c.zone_name AS climatic_zone, g.zone_name AS geologic_zone
FROM soil_types s LEFT JOIN climatic_zones c ON c.zone_digit = CAST(substr(s.elu_code, 1, 1) AS INTEGER)
LEFT JOIN geologic_zones g ON g.zone_digit = CAST(substr(s.elu_code, 2, 1) AS INTEGER)"""

CYCLIC_ASPECT_ENCODE_SQL = with_ctes(
    "SELECT cell_id, aspect, cos(radians(aspect)) AS cos_aspect, sin(radians(aspect)) AS sin_aspect FROM cur",
    cur=_CUR)

AREA_DUMMIES_DROP_REFERENCE_SQL = with_ctes(
    "SELECT cell_id, wilderness_area, "
    + ", ".join(f"CASE WHEN wilderness_area = {k} THEN 1 ELSE 0 END AS wilderness_area_{k}" for k in (2, 3, 4))
    + " FROM cur", cur=_CUR)

LABEL_INDEX_SQL = with_ctes(
    "SELECT cover_type, CAST(row_number() OVER (ORDER BY CAST(cover_type AS VARCHAR)) - 1 AS DOUBLE) AS label_index, "
    "CAST(count(*) AS BIGINT) AS rows FROM lab GROUP BY cover_type", lab=_LAB)

CLASS_DISTRIBUTION_SQL = with_ctes(
    "SELECT k.cover_code, k.cover_name, CAST(count(l.cell_id) AS BIGINT) AS cells, "
    "CASE WHEN (SELECT count(*) FROM lab) > 0 THEN count(l.cell_id) / (SELECT count(*) FROM lab) ELSE 0 END AS share "
    "FROM cover_classes k LEFT JOIN lab l ON l.cover_type = k.cover_code GROUP BY k.cover_code, k.cover_name",
    lab=_LAB)

_YEAR = "year(date '1970-01-01' + CAST(floor(epoch_us(observed_at) / 86400000000) AS INTEGER))"

CLASS_TREND_BY_YEAR_SQL = with_ctes(
    "SELECT y.year, k.cover_code, CAST(coalesce(c.n, 0) AS BIGINT) AS cells, "
    "coalesce(c.n, 0) / y.total AS share FROM years y CROSS JOIN cover_classes k "
    "LEFT JOIN counts c ON c.year = y.year AND c.cover_type = k.cover_code",
    lab=_LAB,
    counts=f"SELECT CAST({_YEAR} AS INTEGER) AS year, cover_type, count(*) AS n FROM lab "
           "WHERE observed_at IS NOT NULL GROUP BY 1, 2",
    years="SELECT year, sum(n) AS total FROM counts GROUP BY year")

WILDERNESS_CLASS_CROSSTAB_SQL = with_ctes(
    "SELECT a.area_no, a.area_name, k.cover_code, k.cover_name, CAST(coalesce(c.n, 0) AS BIGINT) AS cells, "
    "CASE WHEN sum(coalesce(c.n, 0)) OVER (PARTITION BY a.area_no) > 0 "
    "THEN coalesce(c.n, 0) / sum(coalesce(c.n, 0)) OVER (PARTITION BY a.area_no) ELSE 0 END AS share_of_area "
    "FROM wilderness_areas a CROSS JOIN cover_classes k "
    "LEFT JOIN counts c ON c.wilderness_area = a.area_no AND c.cover_type = k.cover_code",
    lab=_LAB, counts="SELECT wilderness_area, cover_type, count(*) AS n FROM lab GROUP BY 1, 2")

SOIL_ZONE_CLASS_MIX_SQL = with_ctes(
    "SELECT z.zone_digit, z.zone_name, k.cover_code, CAST(coalesce(c.n, 0) AS BIGINT) AS cells "
    "FROM climatic_zones z CROSS JOIN cover_classes k "
    "LEFT JOIN counts c ON c.zone = z.zone_digit AND c.cover_type = k.cover_code",
    lab=_LAB,
    counts="SELECT CAST(substr(s.elu_code, 1, 1) AS INTEGER) AS zone, l.cover_type, count(*) AS n "
           "FROM lab l JOIN soil_types s ON s.soil_no = l.soil_type GROUP BY 1, 2")

TILE_CLASS_MIX_SQL = with_ctes(
    "SELECT tile, CAST(sum(n) AS BIGINT) AS cells, "
    "CAST(arg_max(cover_type, n * 100 - cover_type) AS INTEGER) AS dominant_type, "
    "max(n) / sum(n) AS dominant_share, CAST(count(*) AS INTEGER) AS classes FROM counts GROUP BY tile",
    lab=_LAB,
    counts="SELECT tile, cover_type, count(*) AS n FROM lab WHERE tile IS NOT NULL GROUP BY 1, 2")

SPLIT_CLASS_BALANCE_SQL = with_ctes(
    "SELECT s.side, k.cover_code, CAST(coalesce(c.n, 0) AS BIGINT) AS cells, "
    "CASE WHEN sum(coalesce(c.n, 0)) OVER (PARTITION BY s.side) > 0 "
    "THEN coalesce(c.n, 0) / sum(coalesce(c.n, 0)) OVER (PARTITION BY s.side) ELSE 0 END AS share "
    "FROM (VALUES ('train'), ('test')) s(side) CROSS JOIN cover_classes k "
    "LEFT JOIN counts c ON c.side = s.side AND c.cover_type = k.cover_code",
    lab=_LAB,
    counts=f"SELECT CASE WHEN {BUCKET_SQL} < 80 THEN 'train' ELSE 'test' END AS side, cover_type, count(*) AS n "
           "FROM lab GROUP BY 1, 2")

NUMERIC_SUMMARY_SQL = with_ctes(" UNION ALL ".join(
    f"SELECT '{c}' AS feature, CAST(count({c}) AS BIGINT) AS n, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"min({c}) AS min_value, max({c}) AS max_value FROM cur" for c in TERRAIN), cur=_CUR)

NUMERIC_SUMMARY_BY_CLASS_SQL = with_ctes(" UNION ALL ".join(
    f"SELECT cover_type, '{c}' AS feature, CAST(count(*) AS BIGINT) AS cells, avg({c}) AS mean, "
    f"stddev_samp({c}) AS stddev FROM lab GROUP BY cover_type" for c in TERRAIN), lab=_LAB)

_PAIRS = [(a, b) for i, a in enumerate(TERRAIN) for b in TERRAIN[i + 1:]]

PAIRWISE_CORRELATION_SQL = with_ctes(" UNION ALL ".join(
    f"SELECT cover_type, '{a}' AS feature_a, '{b}' AS feature_b, "
    f"CASE WHEN isnan(corr({a}, {b})) THEN NULL ELSE corr({a}, {b}) END AS corr FROM lab GROUP BY cover_type"
    for a, b in _PAIRS), lab=_LAB)

HISTOGRAM_BY_CLASS_SQL = with_ctes(" UNION ALL ".join(
    f"SELECT cover_type, '{c}' AS feature, CAST(floor({c} / {w}) * {w} AS INTEGER) AS bin_start, "
    f"CAST(count(*) AS BIGINT) AS cells FROM lab GROUP BY 1, 3"
    for c, w in profile.HISTOGRAM_WIDTHS.items()), lab=_LAB)

HASH_SPLIT_SQL = with_ctes(
    f"SELECT cell_id, {BUCKET_SQL} AS bucket, CASE WHEN {BUCKET_SQL} < 80 THEN 'train' ELSE 'test' END AS side "
    "FROM lab", lab=_LAB)

_H200 = "('0x' || substr(md5('200:' || CAST(cell_id AS VARCHAR)), 1, 8))::BIGINT"

STRATIFIED_HASH_SPLIT_SQL = with_ctes(
    "SELECT cell_id, cover_type, CASE WHEN rk <= floor(0.8 * n + 0.5) THEN 'train' ELSE 'test' END AS side FROM ("
    f"SELECT cell_id, cover_type, row_number() OVER (PARTITION BY cover_type ORDER BY {_H200}, cell_id) AS rk, "
    "count(*) OVER (PARTITION BY cover_type) AS n FROM lab)", lab=_LAB)

SAMPLE_N_SQL = with_ctes(
    f"SELECT cell_id, cover_type, {', '.join(TERRAIN)} FROM lab "
    "ORDER BY ('0x' || substr(md5('7:' || CAST(cell_id AS VARCHAR)), 1, 8))::BIGINT, cell_id LIMIT 1000",
    lab=_LAB)


# ------------------------------------------------------------ CSV sink

CLASS_DISTRIBUTION_SCHEMA = "cover_code int, cover_name string, cells bigint, share double"


def csv_sink_roundtrip(spark: SparkSession, folder: str, target: str | None = None,
                       mode: str = "errorifexists") -> DataFrame:
    """Write the class distribution as one CSV file with header into a new folder, read it back.

    Writing into an existing folder fails unless ``mode`` is 'overwrite'.
    """
    target = target or fresh_dir(spark, "class-distribution-csv")
    write_single_csv(class_distribution(spark, folder), target, mode=mode)
    schema = spark.createDataFrame([], CLASS_DISTRIBUTION_SCHEMA).schema
    return read_with_header(spark, target, schema)


CSV_SINK_ROUNDTRIP_SQL = CLASS_DISTRIBUTION_SQL
