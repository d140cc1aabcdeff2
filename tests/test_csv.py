"""Single-file CSV sink and declared-schema scans."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from tabkit.sources import csv as C


def test_single_file_with_header_round_trip(spark):
    rows = [(1, 'Fir, "silver"', 10, 0.1 + 0.2), (2, "Pine", 0, 1 / 3)]
    df = spark.createDataFrame(rows, "cover_code int, cover_name string, cells bigint, share double")
    path = os.path.join(tempfile.mkdtemp(prefix="tabkit-csv-"), "out")
    C.write_single_csv(df, path)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(path, files[0])) as fh:
        assert fh.readline().strip() == "cover_code,cover_name,cells,share"
    back = C.read_with_header(spark, path, df.schema).orderBy("cover_code").collect()
    assert [tuple(r) for r in back] == rows
    with pytest.raises(AnalysisException):
        C.write_single_csv(df, path)
    C.write_single_csv(df, path, mode="overwrite")


def test_headerless_scan_with_positional_names(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="tabkit-csv-"), "raw.csv")
    with open(path, "w") as fh:
        fh.write("1,2,3\n4,5,6\n")
    df = spark.read.csv(path, schema="a int, b int, c int")
    named = C.positional_names(df, ["x", "y", "z"])
    assert named.columns == ["x", "y", "z"] and named.count() == 2
    with pytest.raises(ValueError):
        C.positional_names(df, ["x", "y"])
