"""Physical-plan checks: relational jobs stay in the JVM, filters and pruning reach the scan."""

from __future__ import annotations

import pytest

from shoplane.plans import events, history, signals, stored

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "FlatMapCoGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [events.funnel_from_events, events.session_table, events.session_snapshots, stored.overview_kpis,
     stored.discount_decisions, stored.discount_replay, history.normalize_history, history.correlation_matrix,
     signals.traffic_attribution, signals.cart_totals],
)
def test_no_python_in_relational_jobs(spark, small_root, job):
    plan = _plan(job(spark, small_root))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_report_reads_only_needed_columns(spark, small_root):
    plan = _plan(stored.channel_conversion(spark, small_root))
    assert "ReadSchema: struct<brand_id:string,traffic_source:string,converted:boolean>" in plan


def _windows(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "Window [" in line]
