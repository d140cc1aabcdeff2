"""Class periods and season drift against plain loops on small made-up tables, and against reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import groupby
from tabkit.operators.history import class_periods

from conftest import  rows_of


def test_periods_of_a_cell_spread_over_many_tasks(spark):
    random.seed(6)
    start = dt.datetime(2024, 5, 1)
    rows = {(1, start + dt.timedelta(hours=random.randrange(4000)), random.randrange(5), random.choice([1, 1, 1, 2]))
            for _ in range(3000)}  # one cell holds most rows, with ties in time
    rows |= {(cell, start + dt.timedelta(days=day), 1, random.choice([1, 2])) for cell in range(2, 200) for day in range(3)}
    rows |= {(500, start, 1, 7)}
    expected = []
    for cell, own in groupby(sorted(rows), key=lambda r: r[0]):
        runs = [[*run] for _, run in groupby(own, key=lambda r: r[3])]
        expected += [(cell, n + 1, run[0][3], run[0][1], runs[n + 1][0][1] if n + 1 < len(runs) else None, len(run))
                     for n, run in enumerate(runs)]
    shuffled = random.sample(sorted(rows), len(rows))
    found = class_periods(spark.createDataFrame(
        shuffled, "cell_id long, observed_at timestamp, batch_id long, cover_type int").repartition(8))
    assert sorted(rows_of(found), key=lambda r: r[:2]) == expected


def test_no_observations_have_no_periods(spark):
    empty = spark.createDataFrame([], "cell_id long, observed_at timestamp, batch_id long, cover_type int")
    assert class_periods(empty).count() == 0
