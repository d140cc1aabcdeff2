"""Cleaning rules, latest-row pick and idempotent upserts on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import re
import tempfile

from tabkit.operators import clean, upsert
from tabkit.sources.schemas import COVER_CELLS, SOIL, TERRAIN, WILDERNESS

T0 = dt.datetime(2024, 6, 1, 12, 0, 0)


def cell(cell_id, batch_id, observed_at=T0, tile="K07-114", elevation=3000, cover_type=2,
         area=1, soil=3, extra_area=None, extra_soil=None, hillshade_3pm=140):
    terrain = {c: 10 for c in TERRAIN}
    terrain["elevation"] = elevation
    terrain["hillshade_3pm"] = hillshade_3pm
    w = {c: 0 for c in WILDERNESS}
    s = {c: 0 for c in SOIL}
    if area:
        w[f"wilderness_area_{area}"] = 1
    if extra_area:
        w[f"wilderness_area_{extra_area}"] = 1
    if soil:
        s[f"soil_type_{soil}"] = 1
    if extra_soil:
        s[f"soil_type_{extra_soil}"] = 1
    row = {"cell_id": cell_id, "batch_id": batch_id, "tile": tile, "observed_at": observed_at,
           **terrain, **w, **s, "cover_type": cover_type}
    return tuple(row[f.name] for f in COVER_CELLS.fields)


def raw(spark, rows):
    return spark.createDataFrame(rows, COVER_CELLS)


def test_latest_valid_row_wins_with_odd_rows(spark):
    rows = [
        cell(1, 10, T0, cover_type=1),
        cell(1, 11, T0 + dt.timedelta(days=3), cover_type=2, tile=" k07-114  "),  # newer, padded tile
        cell(1, 12, T0 + dt.timedelta(days=9), elevation=-9999),                 # newer but invalid
        cell(2, 10, None, cover_type=3),                                          # null time is oldest
        cell(2, 9, T0, cover_type=4),
        cell(3, 10, T0, cover_type=5),
        cell(3, 10, T0, cover_type=5),                                            # exact repeat
        cell(4, 10, T0, area=None),                                               # no wilderness area
        cell(5, 10, T0, extra_soil=7),                                            # two soil types
        cell(6, 10, T0, cover_type=0),                                            # label outside 1-7
        cell(7, 10, T0, cover_type=None, hillshade_3pm=None),                     # null measure
        cell(8, 10, T0, cover_type=None),                                         # unlabelled, valid
        cell(9, 5, T0, cover_type=1), cell(9, 6, T0, cover_type=6),               # tie on time: larger batch
    ]
    cur = {r.cell_id: r for r in clean.current_cells(raw(spark, rows)).collect()}
    assert set(cur) == {1, 2, 3, 8, 9}
    assert cur[1].cover_type == 2 and cur[1].batch_id == 11 and cur[1].tile == "K07-114"
    assert cur[2].cover_type == 4
    assert cur[3].wilderness_area == 1 and cur[3].soil_type == 3
    assert cur[8].cover_type is None
    assert cur[9].batch_id == 6


def test_quality_counts_count_each_issue(spark):
    rows = [cell(1, 1), cell(1, 1), cell(2, 1, cover_type=None, tile=None), cell(3, 1, area=None),
            cell(4, 1, extra_area=2), cell(5, 1, elevation=-9999, observed_at=None)]
    counts = {r.issue: r.rows for r in clean.quality_counts(raw(spark, rows)).collect()}
    assert counts["exact_repeat"] == 1
    assert counts["null_label"] == 1 and counts["null_tile"] == 1
    assert counts["wilderness_none"] == 1 and counts["wilderness_multi"] == 1
    assert counts["no_elevation"] == 1 and counts["null_observed_at"] == 1
    assert counts["soil_none"] == 0 and counts["bad_label"] == 0
    assert len(counts) == 11


def test_quarantine_names_reasons(spark):
    rows = [cell(1, 1, elevation=-9999, extra_soil=9), cell(2, 1)]
    q = clean.quarantine(raw(spark, rows)).collect()
    assert len(q) == 1 and sorted(q[0].issues) == ["no_elevation", "soil_multi"]


def test_upserts_are_idempotent_and_order_free(spark):
    a = [cell(1, 1, T0, cover_type=1), cell(2, 1, T0, cover_type=2)]
    b = [cell(1, 2, T0 + dt.timedelta(days=1), cover_type=3), cell(2, 0, T0 - dt.timedelta(days=1), cover_type=4)]
    base = tempfile.mkdtemp(prefix="tabkit-upsert-")
    upsert.upsert_clean_cells(raw(spark, a), base + "/one")
    upsert.upsert_clean_cells(raw(spark, b), base + "/one")
    once = sorted(map(tuple, upsert.upsert_clean_cells(raw(spark, b), base + "/one").collect()))
    upsert.upsert_clean_cells(raw(spark, b), base + "/two")
    other = sorted(map(tuple, upsert.upsert_clean_cells(raw(spark, a), base + "/two").collect()))
    whole = sorted(map(tuple, clean.current_cells(raw(spark, a + b)).collect()))
    assert once == other == whole
    got = {r[0]: r for r in whole}
    assert got[1][-1] == 3 and got[2][-1] == 2


def test_cells_as_of_counts_only_arrived_batches(spark):
    rows = [cell(1, 1, T0, cover_type=1), cell(1, 2, T0 + dt.timedelta(days=5), cover_type=2),
            cell(2, 3, T0, cover_type=3)]
    batches = spark.createDataFrame(
        [(1, "K", None, T0, T0 + dt.timedelta(days=1), "a", 1, None),
         (2, "K", None, T0, T0 + dt.timedelta(days=30), "b", 1, None),
         (2, "K", None, T0, T0 + dt.timedelta(days=30), "b", 1, None)],
        "batch_id bigint, tile string, crew_code string, survey_date timestamp, received_at timestamp, "
        "source_file string, declared_rows int, note string")
    early = {r.cell_id: r.cover_type for r in clean.cells_as_of(raw(spark, rows), batches, T0 + dt.timedelta(days=2)).collect()}
    late = {r.cell_id: r.cover_type for r in clean.cells_as_of(raw(spark, rows), batches, T0 + dt.timedelta(days=99)).collect()}
    assert early == {1: 1}
    assert late == {1: 2}


def test_cleaning_is_compiled_in_methods_that_the_jvm_optimises(spark, capsys):
    """The JVM interprets methods of over 8,000 bytes for good, which makes every row several times slower."""
    clean.to_clean_columns(clean.valid_rows(raw(spark, [cell(1, 1)]))).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert max(sizes, default=0) < 8000
