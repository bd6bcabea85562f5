"""Physical plans: pushed filters, pruned columns, no Python in the hot path,
no nested-loop joins, and rate lookups broadcast."""

from __future__ import annotations

from shopledger.plans.warehouse import Warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_plan_has_no_python_and_no_nested_loops(spark, sf001):
    plan = _plan(Warehouse(spark, sf001).mart)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan
    assert "BroadcastExchange" in plan


def test_filters_reach_the_scan(spark, sf001):
    rows = Warehouse(spark, sf001).landed("refunds").where("_source_file = 'x'")
    pushed = [line for line in _plan(rows).splitlines() if "PushedFilters" in line][0]
    assert "EqualTo(_source_file,x)" in pushed
