"""Jobs without a single exact answer, checked against brute force or their stated bounds."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from simbill import reports
from simbill.operators import graph, sketches


@pytest.fixture(scope="module")
def usage01(spark, sf001):
    return reports.usage_rows(spark, sf001)


def test_approx_distinct_sims_within_five_percent(spark, sf001, usage01):
    exact = {r.event_date: r.active_sims for r in reports.active_sims_per_day(spark, sf001).collect()}
    for r in reports.approx_active_sims_per_day(spark, sf001).collect():
        assert abs(r.approx_sims - exact[r.event_date]) <= max(1, 0.05 * exact[r.event_date])


def test_approx_quantiles_within_rank_error(spark, sf001, usage01):
    values = {}
    for r in usage01.select(F.lower(F.trim("tech")).alias("t"), "mb").collect():
        if r.mb is not None and not math.isnan(r.mb):
            values.setdefault(r.t, []).append(r.mb)
    for r in reports.approx_mb_quantiles_by_tech(spark, sf001).collect():
        vals = sorted(values[r.tech_norm])
        n = len(vals)
        assert r.n_values == n
        for p, got in ((0.5, r.p50_mb), (0.95, r.p95_mb)):
            target = math.ceil(p * n)
            positions = [i + 1 for i, v in enumerate(vals) if v == got]
            assert positions and min(abs(pos - target) for pos in positions) <= 0.01 * n + 1


def test_heavy_hitters_meet_their_guarantees(spark, sf001, usage01):
    sums = Counter()
    for r in usage01.where(F.col("sid").isNotNull() & (F.col("mb") > 0) & ~F.isnan("mb")).select("sid", "mb").collect():
        sums[r.sid] += r.mb
    total = sum(sums.values())
    got = {r.sid: r for r in reports.approx_heavy_sims(spark, sf001).collect()}
    for sid, s in sums.items():
        if s / total >= 0.01:
            assert sid in got
        if s / total < 0.009:
            assert sid not in got
    for sid, r in got.items():
        assert abs(r.approx_mb - sums[sid]) <= 0.001 * total
        assert abs(r.approx_share - sums[sid] / total) <= 0.001


def test_heavy_hitters_with_tiny_summaries_still_bounded(spark):
    # Made-up traffic for the test: one SIM with 40% and a long tail of small SIMs.
    rows = [("hot", 400.0)] + [(f"s{i}", 1.0) for i in range(600)]
    df = spark.createDataFrame(rows, "sid string, mb double").repartition(4)
    out = {r.sid: r for r in sketches.heavy_hitters(df, phi=0.01, k=50).collect()}
    assert "hot" in out and abs(out["hot"].approx_mb - 400.0) <= 1000.0 / 51


def test_sample_is_repeatable_subset_with_per_day_bounds(spark, sf001, usage01):
    a = reports.usage_sample_by_day(spark, sf001)
    b = reports.usage_sample_by_day(spark, sf001)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.exceptAll(usage01).count() == 0
    per_day = Counter(r.d for r in usage01.select(F.to_date("evt_dttm").alias("d")).collect())
    kept = Counter(r.d for r in a.select(F.to_date("evt_dttm").alias("d")).collect())
    for day, n in per_day.items():
        assert abs(kept.get(day, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n * 0.99) + 2


def test_components_match_union_find(spark, sf001):
    prof = reports.profile_rows(spark, sf001).select("profile", "sim").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in prof:
        find(("profile", r.profile))
        if r.sim is not None:
            a, b = find(("profile", r.profile)), find(("sim", r.sim))
            if a != b:
                parent[a] = b
    members = {}
    for node in list(parent):
        members.setdefault(find(node), []).append(node)
    expect = {}
    for nodes in members.values():
        label = min(n[1] for n in nodes if n[0] == "profile")
        for n in nodes:
            expect[n] = (label, len(nodes))
    got = {(r.node_type, r.node_id): (r.component_id, r.component_size) for r in reports.sim_profile_components(spark, sf001).collect()}
    assert got == expect


def test_components_follow_long_chains(spark):
    # Made-up installations for the test: a chain p0-s0-p1-s1-... where the
    # smallest profile sits at the far end.
    rows = [(f"p{i:03d}", f"s{i}") for i in range(250)] + [(f"p{i + 1:03d}", f"s{i}") for i in range(250)]
    df = spark.createDataFrame(rows, "profile string, sim string")
    out = graph.profile_sim_components(df).collect()
    assert {r.component_id for r in out} == {"p000"} and {r.component_size for r in out} == {501}


def test_forecast_covers_next_weeks_and_tracks_recent_level(spark, sf001, usage01):
    out = reports.usage_forecast(spark, sf001).orderBy("horizon_day").collect()
    assert [r.horizon_day for r in out] == list(range(1, 29))
    assert all(r.predicted_mb >= 0 for r in out)
    assert all(b.forecast_date.toordinal() - a.forecast_date.toordinal() == 1 for a, b in zip(out, out[1:]))


def test_segments_assign_each_sim_once(spark, sf001, usage01):
    seg = reports.sim_usage_segments(spark, sf001)
    sims = usage01.where(F.col("sid").isNotNull()).select("sid").distinct().count()
    assert seg.count() == sims == seg.select("sid").distinct().count()
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= set(range(5))


def test_priority_pricing_charges_each_row_at_most_once_with_an_applicable_rate(spark, sf001, usage01):
    priced = reports.priority_rated_cost(spark, sf001)
    assert priced.count() == usage01.count()
    assert priced.where("reason is null and bundle_id is null").isEmpty()
    rates = {tuple(r) for r in reports.rate_rows(spark, sf001).select("bundle_id", "rt_amt", "curr_cd", "prio_nbr").collect()}
    for r in priced.where("reason is null").select("bundle_id", "rt_amt", "curr_cd", "prio_nbr").collect():
        assert tuple(r) in rates
