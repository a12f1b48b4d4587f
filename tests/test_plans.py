"""Physical plan checks: one shuffle per report, pushdown, pruning, no Python."""

from __future__ import annotations

import re

import pytest

from tripworks.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _children(node):
    if node.nodeName() == "AdaptiveSparkPlan":
        return [node.executedPlan()]
    kids = node.children()
    return [kids.apply(i) for i in range(kids.size())]


def _scans(node, marker: str) -> bool:
    if node.nodeName().startswith("Scan") and marker in node.toString():
        return True
    return any(_scans(c, marker) for c in _children(node))


def _shuffles_over(node, marker: str) -> int:
    """Hash exchanges whose input includes a scan reading column ``marker``."""
    own = int(node.toString().startswith("Exchange hashpartitioning") and _scans(node, marker))
    return own + sum(_shuffles_over(c, marker) for c in _children(node))


def _trip_shuffles(spark, df) -> int:
    return _shuffles_over(df._jdf.queryExecution().executedPlan(), "tpep_pickup_datetime")


def _formatted(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", ["demand_by_hour", "revenue_by_zone", "od_zone_matrix", "driver_summary",
                                  "avg_duration_by_zone", "airport_vs_average"])
def test_reports_shuffle_only_partial_aggregates(spark, tiny_dir, name):
    df = getattr(jobs, name)(spark, tiny_dir)
    plan = _plan(df)
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert _trip_shuffles(spark, df) == 1


def test_scan_is_pruned_and_filtered(spark, tiny_dir):
    text = _formatted(jobs.demand_by_hour(spark, tiny_dir))
    read_schema = re.search(r"ReadSchema: (struct<[^\n]*tpep_pickup[^\n]*>)", text).group(1)
    assert "tip_amount" not in read_schema and "total_amount" not in read_schema
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(fare_amount,0\.0\)", text)


def test_report_set_uses_one_aggregation(spark, tiny_dir):
    from tripworks.operators import reports
    from tripworks.plans import flows

    partials = reports.report_partials(flows.gold(spark, tiny_dir))
    assert "Expand" in _plan(partials)
    assert _trip_shuffles(spark, partials) == 1
