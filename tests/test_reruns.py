"""Repeated runs, changed inputs, and the odd rows that reports must survive."""

from __future__ import annotations

import math

from conftest import rows_of, sf_dir
from pyspark.sql import functions as F

from tabkit.functions import expressions as X
from tabkit.operators import clean, profile
from tabkit.operators.dims import grid
from tabkit.plans import tables
from tabkit.sources.tables import read_table


def test_second_run_adds_nothing(spark, tmp_path):
    folder = sf_dir("sf0.001")
    for job in (tables.cover_csv_ingest, tables.cover_clean_table):
        target = str(tmp_path / job.__name__)
        first = rows_of(job(spark, folder, target))
        assert sorted(rows_of(job(spark, folder, target)), key=str) == sorted(first, key=str)
    from tabkit.sources import versioned
    quarantine = versioned.read_latest(spark, str(tmp_path / "cover_clean_table" / "quarantine"))
    assert quarantine.count() == clean.quarantine(read_table(spark, folder, "cover_cells")).count()


def test_correlation_of_constant_columns(spark):
    rows = [(1, n, 2 * n, 5) for n in range(4)] + [(2, 1, 1, 1)]
    cells = spark.createDataFrame(rows, "cover_type int, a int, b int, c int")
    found = {(r.cover_type, r.feature_a, r.feature_b): r["corr"]
             for r in profile.pairwise_correlation(cells, ["a", "b", "c"]).collect()}
    assert math.isclose(found.pop((1, "a", "b")), 1.0)
    assert len(found) == 5 and set(found.values()) == {None}


def test_grid_of_a_long_code_list(spark):
    codes, sides = spark.range(150_000), spark.range(2).withColumnRenamed("id", "side")
    assert grid(codes, sides).count() == 300_000


def test_area_shares_count_unlisted_classes(spark):
    cells = spark.createDataFrame([(1, 1), (1, 9), (1, 9), (1, 1)], "wilderness_area int, cover_type int")
    areas = spark.createDataFrame([(1, "x")], "area_no int, area_name string")
    classes = spark.createDataFrame([(1, "y")], "cover_code int, cover_name string")
    assert [r.share_of_area for r in profile.wilderness_class_crosstab(cells, areas, classes).collect()] == [0.5]


def test_white_space_and_time_zone(spark):
    text = spark.createDataFrame([("\t K07-1\n ",)], "c string").select(X.strip("c")).first()[0]
    assert text == "K07-1"
    folder, zone = sf_dir("sf0.001"), spark.conf.get("spark.sql.session.timeZone")
    want = tables.cells_as_of(spark, folder).count()
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert tables.cells_as_of(spark, folder).count() == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_repeated_rows_are_quarantined(spark):
    raw = read_table(spark, sf_dir("sf0.001"), "cover_cells")
    copies = clean.issue_rows(raw).where(F.array_contains("issues", "exact_repeat")).count()
    assert copies == raw.count() - raw.distinct().count() > 0


def test_mended_files_leave_no_old_lines(spark, tmp_path):
    good, target = ",".join(["1"] * 55), str(tmp_path / "out")

    def ingest(name, lines):
        folder = tmp_path / name
        spark.createDataFrame([("f.csv", n, line) for n, line in enumerate(lines, 1)] + [("g.csv", 1, good)],
                              "source_file string, line_no long, line string").write.parquet(
                                  str(folder / "cover_lines.parquet"))
        rows = tables.cover_csv_ingest(spark, str(folder), target)
        bad = spark.read.parquet(f"{target}/quarantine").where("line_no is not null")
        return rows.where("source_file = 'f.csv'").count(), bad.count()

    assert ingest("first", [good, "made up, broken"]) == (1, 1)
    assert ingest("mended", [good, good]) == (2, 0)
    assert ingest("broken", ["made up, broken"]) == (0, 1)
