"""Physical plans: pushdown, pruning, partial aggregation, broadcast of code lists, no Python."""

from __future__ import annotations

import pytest

from conftest import sf_dir
from tabkit.plans import audits, common, evaluation, reports, tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return sf_dir("sf0.001")


def test_current_cells_limit_window_before_shuffle_and_push_filters(spark, folder):
    df = common.current(spark, folder)
    text = plan_text(df)
    assert text.count("WindowGroupLimit") >= 1
    scan = df._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(elevation)" in scan


def test_code_list_join_is_broadcast(spark, folder):
    text = plan_text(reports.lookup_class_names(spark, folder))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text


def test_scan_prunes_columns(spark, folder):
    raw_only = audits.tile_spellings(spark, folder)
    scan = plan_text(raw_only)
    assert "soil_type_1" not in scan


def test_aggregates_are_partial_before_shuffle(spark, folder):
    text = plan_text(reports.approx_distinct_cells_by_tile(spark, folder))
    assert "partial_approx_count_distinct" in text
    text = plan_text(evaluation.confusion_matrix(spark, folder))
    assert "partial_count" in text


def test_no_python_in_query_plans(spark, folder):
    for df in (evaluation.weighted_f1(spark, folder), tables.cover_quality_gate(spark, folder),
               reports.pairwise_correlation(spark, folder), reports.stratified_hash_split(spark, folder)):
        text = plan_text(df)
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text and "PythonUDF" not in text
