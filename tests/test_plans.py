"""Physical plan properties that matter at scale, and plan independence of results."""

from __future__ import annotations

import pytest

from simbill import reports

from compare import rows_from_spark

CORE = [
    "top_sim", "count_3g_events", "duplicate_groups", "duplicate_summary", "total_cost", "cost_breakdown",
    "daily_usage", "rated_usage", "usage_with_plan", "dedup_total_cost", "unrated_usage", "asof_cost_by_currency",
    "fk_audit", "pk_audit", "plan_overlaps", "profile_overlaps", "plan_gaps", "merged_plan_intervals",
    "usage_by_tech", "top_sims_per_day", "sim_activity_summary", "restated_daily_usage", "usage_by_feed",
    "sims_without_usage", "daily_usage_spikes", "usage_percentiles_by_tech",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _unpartitioned_windows(plan: str) -> list[str]:
    """Window operators whose spec starts with an ordering or frame, i.e. has no partition keys."""
    bad = []
    for line in plan.splitlines():
        if "windowspecdefinition(" not in line:
            continue
        for spec in line.split("windowspecdefinition(")[1:]:
            first = spec.split(", ")[0]
            if " ASC" in first or " DESC" in first or first.startswith("specifiedwindowframe"):
                bad.append(line.strip()[:200])
    return bad


@pytest.mark.parametrize("name", CORE)
def test_plan_has_no_nested_loops_python_or_global_windows(spark, sf001, name):
    plan = _plan(getattr(reports, name)(spark, sf001))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert _unpartitioned_windows(plan) == []


def test_window_check_catches_a_global_window(spark, sf001):
    plan = _plan(reports.top_sims(spark, sf001))  # ranks at most ten rows in one task, by design
    assert _unpartitioned_windows(plan)


def test_pricing_pushes_filters_and_never_shuffles_usage_when_dimensions_are_small(spark, sf001):
    plan = _plan(reports.total_cost(spark, sf001))
    scan = [ln for ln in plan.splitlines() if "usage_events.parquet" in ln]
    assert scan and "PushedFilters: [IsNotNull(pid), IsNotNull(evt_dttm)]" in scan[0]
    assert "Exchange hashpartitioning" not in plan
    assert plan.count("BroadcastHashJoin") == 1  # the dimensions are joined and written before


@pytest.mark.parametrize(
    "name", ["total_cost", "cost_breakdown", "dedup_usage", "usage_percentiles_by_tech", "top_sims_per_day", "unrated_usage", "plan_overlaps"]
)
def test_results_do_not_depend_on_partitions_or_broadcasting(spark, sf001, name):
    def run():
        rows = rows_from_spark(getattr(reports, name)(spark, sf001))
        return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows), key=repr)

    base = run()
    keys = ("spark.sql.shuffle.partitions", "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")
    old = {k: spark.conf.get(k) for k in keys}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        other = run()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert base == other
