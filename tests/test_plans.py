"""Plan shape: the pivots shuffle once, joins against the lookup are broadcast after the
aggregation, filters reach the scan, and no Python runs per row in the star builds."""

from __future__ import annotations

import re
from datetime import date, datetime

from skyledger.plans.star import airline_fact, annual_fact, monthly_fact
from skyledger.sources.staging import read_extracts


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_monthly_fact_plan(spark, data_root):
    ex = read_extracts(spark, f"{data_root}/sf0.01")
    plan = _plan(monthly_fact(ex.monthly, ex.airports))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "ReadSchema: struct<ref_date:string,geo:string,screened_traffic:string,value:string>" in plan


def test_filters_reach_the_scan(spark, data_root):
    ex = read_extracts(spark, f"{data_root}/sf0.01")
    annual = _plan(annual_fact(ex.annual, ex.airports))
    assert "PushedFilters: [IsNotNull(ref_date), GreaterThanOrEqual(ref_date,2019), LessThanOrEqual(ref_date,2024)" in annual
    airline = _plan(airline_fact(ex.airline))
    assert "EqualTo(geo,Canada)" in airline


def test_release_views_combine_before_shuffling(spark, data_root):
    from skyledger.operators.releases import latest_versions, repeated_cells, revisions

    ex = read_extracts(spark, f"{data_root}/sf0.01")
    for df in (repeated_cells(ex.monthly), revisions(ex.monthly), latest_versions(ex.monthly)):
        plan = _plan(df)
        deepest = plan.rfind("Exchange hashpartitioning")
        assert "partial_" in plan[deepest:], plan  # map-side combining under the first shuffle


def _shuffles_cell_numbers(df) -> bool:
    shuffles = [s for s in re.findall(r"hashpartitioning\((.*?)\)", _plan(df)) if "screening_point#" in s]
    return bool(shuffles) and all(re.search(r"screening_point#\d+L", s) for s in shuffles)  # L: a long


def test_latest_versions_shuffle_numbers_instead_of_texts(spark, data_root):
    from skyledger.operators.releases import latest_versions

    ex = read_extracts(spark, f"{data_root}/sf0.001")
    assert _shuffles_cell_numbers(latest_versions(ex.monthly))


def test_repeated_cells_shuffle_numbers_instead_of_texts(spark, data_root):
    from skyledger.operators.releases import repeated_cells

    ex = read_extracts(spark, f"{data_root}/sf0.001")
    assert _shuffles_cell_numbers(repeated_cells(ex.monthly))


def test_revisions_shuffle_numbers_instead_of_texts(spark, data_root):
    from skyledger.operators.releases import revisions

    ex = read_extracts(spark, f"{data_root}/sf0.001")
    assert _shuffles_cell_numbers(revisions(ex.monthly))


def test_changes_shuffle_numbers_instead_of_texts(spark, data_root):
    from skyledger.operators.releases import changes_since

    ex = read_extracts(spark, f"{data_root}/sf0.001")
    assert _shuffles_cell_numbers(changes_since(ex.monthly, datetime(2025, 1, 1)))


def test_vintages_shuffle_numbers_instead_of_texts(spark, data_root):
    from skyledger.plans.vintages import recovery_vintages

    ex = read_extracts(spark, f"{data_root}/sf0.001")
    assert _shuffles_cell_numbers(recovery_vintages(ex.monthly, ex.airports, [date(2024, 1, 1), date(2025, 1, 1)]))
