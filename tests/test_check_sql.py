"""Each job against the DuckDB SQL that states its result, on two data folders."""

from __future__ import annotations

import pytest

from simbill import check_sql, reports
from simbill.plans import refresh
from simbill.streaming import usage_stream

from compare import assert_same_rows, duck

JOBS = {
    "top_sim": reports.top_sim,
    "top_sims": reports.top_sims,
    "usage_by_sim": reports.usage_by_sim,
    "count_3g_events": reports.count_3g_events,
    "duplicate_groups": reports.duplicate_groups,
    "duplicate_summary": reports.duplicate_summary,
    "duplicate_conflicts": reports.duplicate_conflicts,
    "dedup_usage": reports.dedup_usage,
    "daily_usage": reports.daily_usage,
    "hourly_usage": reports.hourly_usage,
    "daily_usage_by_tech": reports.daily_usage_by_tech,
    "usage_by_tech": reports.usage_by_tech,
    "usage_by_apn": reports.usage_by_apn,
    "usage_by_network": reports.usage_by_network,
    "tech_spellings": reports.tech_spellings,
    "active_sims_per_day": reports.active_sims_per_day,
    "sim_activity_summary": reports.sim_activity_summary,
    "monthly_sim_usage": reports.monthly_sim_usage,
    "load_latency_by_day": reports.load_latency_by_day,
    "top_sims_per_day": reports.top_sims_per_day,
    "daily_usage_spikes": reports.daily_usage_spikes,
    "usage_by_feed": reports.usage_by_feed,
    "usage_percentiles_by_tech": reports.usage_percentiles_by_tech,
    "restated_daily_usage": reports.restated_daily_usage,
    "exact_duplicate_rows": reports.exact_duplicate_rows,
    "quarantine_usage": reports.quarantine_usage,
    "usage_with_profile": reports.usage_with_profile,
    "usage_with_plan": reports.usage_with_plan,
    "rated_usage": reports.rated_usage,
    "total_cost": reports.total_cost,
    "cost_breakdown": reports.cost_breakdown,
    "cost_by_day": reports.cost_by_day,
    "cost_by_sim": reports.cost_by_sim,
    "cost_by_bundle": reports.cost_by_bundle,
    "monthly_cost_by_currency": reports.monthly_cost_by_currency,
    "expired_rate_charges": reports.expired_rate_charges,
    "dedup_total_cost": reports.dedup_total_cost,
    "rated_fanout_histogram": reports.rated_fanout_histogram,
    "unrated_usage": reports.unrated_usage,
    "asof_cost_by_currency": reports.asof_cost_by_currency,
    "sid_profile_mismatch": reports.sid_profile_mismatch,
    "usage_outside_installation": reports.usage_outside_installation,
    "plan_overlaps": reports.plan_overlaps,
    "profile_overlaps": reports.profile_overlaps,
    "plan_gaps": reports.plan_gaps,
    "merged_plan_intervals": reports.merged_plan_intervals,
    "spend_limit_alerts": reports.spend_limit_alerts,
    "publish_reports": reports.publish_reports,
    "rebill_after_corrections": reports.rebill_after_corrections,
    "repair_usage_profiles": reports.repair_usage_profiles,
    "roaming_stays": reports.roaming_stays,
    "sim_cohort_retention": reports.sim_cohort_retention,
    "resolve_plan_history": reports.resolve_plan_history,
    "bundle_transitions": reports.bundle_transitions,
    "plan_change_reasons": reports.plan_change_reasons,
    "plans_as_of": reports.plans_as_of,
    "sims_without_usage": reports.sims_without_usage,
    "inverted_windows": reports.inverted_windows,
    "rate_rule_conflicts": reports.rate_rule_conflicts,
    "pk_audit": reports.pk_audit,
    "fk_audit": reports.fk_audit,
    "merge_plan_updates": reports.merge_plan_updates,
    "load_rate_card": reports.load_rate_card,
    "load_plan_history": reports.load_plan_history,
    "load_profiles": reports.load_profiles,
    "load_all_tables": reports.load_all_tables,
    "clustered_usage_write": reports.clustered_usage_write,
    "clustered_dimension_write": reports.clustered_dimension_write,
    "stream_daily_usage": usage_stream.stream_daily_usage_report,
    "stream_dedup_usage": usage_stream.stream_dedup_usage_report,
    "stream_hourly_heavy_sims": usage_stream.stream_hourly_heavy_sims_report,
    "stream_rated_cost_by_day": usage_stream.stream_rated_cost_by_day_report,
}

assert refresh  # the refresh run is covered in test_loads


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, request, folder, name):
    landing = request.getfixturevalue(folder)
    con = duck(landing)
    assert_same_rows(JOBS[name](spark, landing), con, getattr(check_sql, name.upper()), f"{name}@{folder}")
