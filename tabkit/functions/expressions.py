"""Column expressions shared by the operators.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation on the executors; none needs Python at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabkit.sources.schemas import SOIL, TERRAIN, WILDERNESS

MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- text keys

def strip(c: str | Column) -> Column:
    """Text without leading and trailing white space of any kind (spaces, tabs, line breaks)."""
    return F.regexp_replace(col(c), r"^\s+|\s+\z", "")


def normalize_tile(c: str | Column) -> Column:
    """Map-tile code with surrounding spaces removed, upper-cased; null stays null."""
    return F.upper(F.trim(col(c)))


def normalize_crew(c: str | Column) -> Column:
    """Crew code without surrounding white space, lower-cased; null stays null."""
    return F.lower(strip(c))


# ---------------------------------------------------------------- hashing

def row_digest(df: DataFrame) -> Column:
    """SHA-256 of all values of a row, nulls marked and instants taken as such, whatever the session's time zone."""
    parts = [F.unix_micros(c) if kind == "timestamp" else F.col(c) for c, kind in df.dtypes]
    return F.unhex(F.sha2(F.concat_ws("\u0001", *(F.coalesce(p.cast("string"), F.lit("\u0002")) for p in parts)), 256))


def hash_value(key: str | Column, seed: int | str) -> Column:
    """Unsigned 32-bit value of the first 8 hex digits of md5('<seed>:<key>').

    A pure function of (seed, key): the same row lands in the same bucket
    whatever the partitioning or row order, and any SQL engine with md5
    computes the same number.
    """
    text = F.concat(F.lit(f"{seed}:"), col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def hash_bucket(key: str | Column, seed: int | str, buckets: int = 100) -> Column:
    """Bucket 0..buckets-1 of :func:`hash_value`."""
    return (hash_value(key, seed) % F.lit(buckets)).cast("int")


def unit_hash(key: str | Column, seed: int) -> Column:
    """Uniform number in [0, 1) derived from (seed, key) by xxhash64."""
    h = F.xxhash64(F.lit(seed), col(key))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


# ---------------------------------------------------------------- dummy groups

def ones_in_group(cols: Sequence[str]) -> Column:
    """Number of columns of a dummy group that hold 1.

    One term per column would make Java methods too long for the JVM to compile, which run several times slower.
    """
    return F.size(F.filter(F.array(*cols), lambda value: value == 1))


def group_level(cols: Sequence[str]) -> Column:
    """1-based position of the only 1 in a dummy group; null for zero or several 1s."""
    return F.when(ones_in_group(cols) == 1, F.array_position(F.array(*cols), 1)).cast("int")


def wilderness_level() -> Column:
    return group_level(WILDERNESS)


def soil_level() -> Column:
    return group_level(SOIL)


def dummy(c: str | Column, level: int) -> Column:
    """0/1 indicator of ``c == level`` (0 for null)."""
    return F.when(col(c) == F.lit(level), 1).otherwise(0).cast("int")


# ---------------------------------------------------------------- validation

# Validation rules of a raw cell row, each a boolean column that is true when
# the row has the issue. Their names appear in quarantine and quality reports.
def issue_rules() -> dict[str, Column]:
    other_terrain = [c for c in TERRAIN if c != "elevation"]
    any_null = F.lit(False)
    for c in other_terrain:
        any_null = any_null | F.col(c).isNull()
    w = ones_in_group(WILDERNESS)
    s = ones_in_group(SOIL)
    return {
        "null_label": F.col("cover_type").isNull(),
        "bad_label": F.col("cover_type").isNotNull() & ~F.col("cover_type").between(1, 7),
        "no_elevation": F.col("elevation").isNull() | (F.col("elevation") == -9999),
        "null_measure": any_null,
        "wilderness_none": w == 0,
        "wilderness_multi": w > 1,
        "soil_none": s == 0,
        "soil_multi": s > 1,
        "null_tile": F.col("tile").isNull(),
        "null_observed_at": F.col("observed_at").isNull(),
    }


# Rules that make a row invalid for the clean table (a null label or tile or
# time does not).
INVALIDATING = ["bad_label", "no_elevation", "null_measure", "wilderness_none",
                "wilderness_multi", "soil_none", "soil_multi"]


def is_valid() -> Column:
    """True when a raw cell row passes every rule of the clean table."""
    terrain_present = F.lit(True)
    for c in TERRAIN:
        terrain_present = terrain_present & F.col(c).isNotNull()
    return (
        terrain_present
        & (F.col("elevation") != -9999)
        & (ones_in_group(WILDERNESS) == 1)
        & (ones_in_group(SOIL) == 1)
        & (F.col("cover_type").isNull() | F.col("cover_type").between(1, 7))
    )


def invalid_reasons() -> Column:
    """Array of the names of the invalidating rules a row breaks."""
    rules = issue_rules()
    return F.filter(
        F.array(*[F.when(rules[n], F.lit(n)) for n in INVALIDATING]),
        lambda x: x.isNotNull(),
    )


# ---------------------------------------------------------------- time

def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    micros = F.unix_micros(col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_year(ts: str | Column) -> Column:
    return F.year(utc_day(ts))


def whole_days_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole days of ``later - earlier``, rounded down."""
    diff = F.unix_micros(col(later)) - F.unix_micros(col(earlier))
    return F.floor(diff / F.lit(MICROS_PER_DAY)).cast("int")


# ---------------------------------------------------------------- predictor

# Elevation bands of the stand-in rule predictor: (upper bound, class).
ELEVATION_BANDS = [(2350, 4), (2550, 3), (2650, 6), (2850, 5), (3050, 2), (3250, 1)]
ELEVATION_ABOVE_BANDS = 7


def elevation_band_class(c: str | Column = "elevation") -> Column:
    """Stand-in class predictor from elevation bands, used to exercise the evaluators."""
    e = col(c)
    out = None
    for bound, cls in ELEVATION_BANDS:
        out = F.when(e < bound, cls) if out is None else out.when(e < bound, cls)
    return out.otherwise(ELEVATION_ABOVE_BANDS).cast("int")


# ---------------------------------------------------------------- features

def cyclic(c: str | Column, period: float = 360.0) -> tuple[Column, Column]:
    """(cos, sin) of an angle-like value with the given period."""
    angle = col(c).cast("double") * F.lit(2.0 * 3.141592653589793 / period) \
        if period != 360.0 else F.radians(col(c).cast("double"))
    return F.cos(angle), F.sin(angle)


def product(a: str | Column, b: str | Column) -> Column:
    """Interaction term a*b computed in double precision (no int overflow)."""
    return col(a).cast("double") * col(b).cast("double")
