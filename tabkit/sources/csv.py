"""Comma-separated sources and sinks.

Scans always take a declared schema (no inference pass). The single-file
sink is meant for small result tables only: it coalesces to one partition,
so it must never be used for row-level output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabkit.sources.lines import parse_lines
from tabkit.sources.schemas import COVER_CELLS, RAW_FIELDS


def read_headerless(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Headerless CSV bound by position to the declared schema."""
    return spark.read.schema(schema).option("header", False).option("sep", sep).csv(path)


def read_with_header(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV with a header line, read with a declared schema (header names are not trusted)."""
    return (spark.read.schema(schema).option("header", True).option("escape", '"')
            .option("mode", "FAILFAST").csv(path))


def positional_names(df: DataFrame, names: list[str]) -> DataFrame:
    """Bind names to all columns by position; the arity must match."""
    if len(names) != len(df.columns):
        raise ValueError(f"expected {len(df.columns)} names, got {len(names)}")
    return df.toDF(*names)


def read_cover_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(cell rows, rejected lines) of headerless 55-integer cover file(s).

    The rules are those of :mod:`tabkit.sources.lines`: header and blank lines
    are skipped, and a line with a wrong number of fields or a value that is no
    integer is rejected whole. Cell rows have the ``cover_cells`` layout. The
    files carry no cell key, so each line is its own cell: ``cell_id``, and the
    ``line_no`` of a rejected line, is Spark's monotonically increasing id,
    which is fixed by the file splits of the scan. Callers that need the ids
    to stay put write the rows out once (the model job does). Batch, tile and
    observation time are null.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("source_file"), F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"))
    rows, rejected = parse_lines(lines)
    extra = {f.name: F.lit(None).cast(f.dataType) for f in COVER_CELLS.fields if f.name not in RAW_FIELDS}
    extra["cell_id"] = F.col("line_no")
    return rows.withColumns(extra).select(*COVER_CELLS.fieldNames()), rejected


def write_single_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a small table as exactly one CSV data file with a header line.

    ``mode`` is a Spark save mode; the default fails when ``path`` exists.
    Values with commas or quotes are quoted; doubles keep full precision.
    """
    (df.coalesce(1).write.mode(mode).option("header", True).option("escape", '"')
     .option("quoteAll", False).csv(path))
