"""Parsing raw lines of headerless comma-separated batch files.

Each line is classified as blank, header, good or bad with built-in string
and array expressions (no Python per row). Good lines are bound by position
to the 55 integer fields of the cell layout; bad lines keep their file, line
number and raw text for the quarantine.

Rules: one leading byte-order mark and one trailing carriage return are
dropped; an empty or all-space line is blank; a line whose first field,
trimmed, is ``elevation`` in any case is a header; a good line has exactly
55 comma-separated fields, each (after trimming spaces) an optional minus
sign and decimal digits within the 32-bit range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabkit.sources.schemas import RAW_FIELDS

KIND_BLANK, KIND_HEADER, KIND_GOOD, KIND_BAD = "blank", "header", "good", "bad"
_INT_TOKEN = r"^-?[0-9]+\z"


def _clean_text(line: Column) -> Column:
    no_bom = F.regexp_replace(line, "^\\x{FEFF}", "")
    return F.regexp_replace(no_bom, "\r\\z", "")


def fields_of(line: Column) -> Column:
    """Trimmed tokens of a line."""
    return F.transform(F.split(_clean_text(line), ",", -1), lambda t: F.trim(t))


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds ``_fields`` (trimmed tokens) and ``kind`` to raw lines."""
    text = _clean_text(F.col(line_col))
    tokens = fields_of(F.col(line_col))
    all_ints = F.forall(tokens, lambda t: t.rlike(_INT_TOKEN) & t.try_cast("int").isNotNull())
    kind = (F.when(text.rlike("^ *\\z"), KIND_BLANK)
            .when(F.lower(F.trim(F.element_at(F.split(text, ",", -1), 1))) == "elevation", KIND_HEADER)
            .when((F.size(tokens) == len(RAW_FIELDS)) & all_ints, KIND_GOOD)
            .otherwise(KIND_BAD))
    return lines.withColumn("_fields", tokens).withColumn("kind", kind)


def typed_rows(classified: DataFrame) -> DataFrame:
    """Good lines as typed rows: source_file, line_no and the 55 integer fields."""
    good = classified.where(F.col("kind") == KIND_GOOD)
    # Spark may evaluate a later filter on these columns before the one on kind, so bad tokens must not fail.
    return good.select("source_file", "line_no", *[
        F.get("_fields", F.lit(i)).try_cast("int").alias(name) for i, name in enumerate(RAW_FIELDS)])


def rejected_lines(classified: DataFrame, line_col: str = "line") -> DataFrame:
    """Bad lines with their file, line number and raw text."""
    return classified.where(F.col("kind") == KIND_BAD).select("source_file", "line_no", line_col)


def parse_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows, rejected lines) of raw batch-file lines."""
    classified = classify_lines(lines)
    return typed_rows(classified), rejected_lines(classified)


def file_report(classified: DataFrame, manifests: DataFrame) -> DataFrame:
    """Per source file: line counts by kind and the manifest's declared rows.

    status is 'not_declared' without a declared count, 'match' when it equals
    the file's data lines (good plus bad), else 'mismatch'.
    """
    per_file = classified.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count_if(F.col("kind") == k).alias(f"{k}_lines")
          for k in (KIND_HEADER, KIND_BLANK, KIND_GOOD, KIND_BAD)])
    declared = manifests.groupBy("source_file").agg(F.max("declared_rows").alias("declared_rows"))
    joined = per_file.join(declared, "source_file", "left")
    data_lines = F.col("good_lines") + F.col("bad_lines")
    status = (F.when(F.col("declared_rows").isNull(), "not_declared")
              .when(F.col("declared_rows") == data_lines, "match").otherwise("mismatch"))
    return joined.select(
        "source_file", F.col("lines").cast("bigint"),
        *[F.col(f"{k}_lines").cast("bigint") for k in (KIND_HEADER, KIND_BLANK, KIND_GOOD, KIND_BAD)],
        F.col("declared_rows").cast("int"), status.alias("status"))
