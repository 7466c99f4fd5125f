"""The monthly bill, alerts, risk of silence and the export with pseudonyms."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from simbill import reports
from simbill.operators import duplicates, rating
from simbill.operators.pseudonyms import pseudonym

from compare import rows_from_spark, same

EPOCH = datetime(1970, 1, 1)


def plain_price(u, profiles, plans, rates):
    """SIM, bundle and rate row of one usage row, by plain search."""
    t = u.evt_dttm
    far = lambda x: (x is None, x)
    held = [p for p in profiles if p.profile == u.pid and p.sim is not None]
    covers = lambda p: t is not None and p.start_ts is not None and p.start_ts <= t and (p.end_ts is None or t <= p.end_ts)
    start = lambda p: -(p.start_ts - EPOCH).total_seconds() if p.start_ts else float("inf")
    if not held:
        return None, None, None
    sim = min(held, key=lambda p: (not covers(p), start(p), p.sim)).sim
    live = [h for h in plans if h.asset_id == sim and t is not None and h.eff_dttm is not None and h.eff_dttm <= t and (h.x_dttm is None or t < h.x_dttm)]
    if not live:
        return sim, None, None
    bundle = min(live, key=lambda h: (-(h.eff_dttm - EPOCH).total_seconds(), h.upd_dttm is None, -(h.upd_dttm - EPOCH).total_seconds() if h.upd_dttm else 0, h.bundle_id)).bundle_id
    day, norm = t.date(), lambda x: None if x is None else x.strip().lower()
    fits = [
        r for r in rates if r.bundle_id == bundle and (r.tech_cd is None or norm(r.tech_cd) == norm(u.tech)) and (r.cc1 is None or r.cc1 == u.cc1)
        and (r.cc2 is None or r.cc2 == u.cc2) and (r.beg_dttm is None or r.beg_dttm <= day) and (r.end_dttm is None or day <= r.end_dttm)
    ]
    given = lambda r: -sum(x is not None for x in (r.tech_cd, r.cc1, r.cc2))
    best = min(fits, key=lambda r: (*far(r.prio_nbr), given(r), r.beg_dttm is None, -r.beg_dttm.toordinal() if r.beg_dttm else 0, *far(r.rt_amt), r.curr_cd or ""), default=None)
    return sim, bundle, best


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_each_row_is_priced_like_a_plain_search_would(spark, request, folder):
    landing = request.getfixturevalue(folder)
    usage = reports.usage_rows(spark, landing)
    dims = [x.collect() for x in reports._dims(spark, landing)]
    by_pid, by_sim = {}, {}
    for p in dims[0]:
        by_pid.setdefault(p.profile, []).append(p)
    for h in dims[1]:
        by_sim.setdefault(h.asset_id, []).append(h)
    want = []
    for u in usage.collect():
        held = by_pid.get(u.pid, [])
        sim, bundle, rate = plain_price(u, held, [h for s in {p.sim for p in held} for h in by_sim.get(s, [])], dims[2])
        want.append((u.sid, u.pid, u.evt_dttm, repr(u.mb), u.tech, sim, bundle, *((rate.prio_nbr, rate.rt_amt) if rate else (None, None))))
    got = [(r.sid, r.pid, r.evt_dttm, repr(r.mb), r.tech, r.sim, r.bundle_id, r.prio_nbr, r.rt_amt) for r in rating.priority_rated_usage(usage, *reports._dims(spark, landing)).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, want))


def test_invoice_has_every_session_once_and_ignores_repeated_rows(spark, sf0001):
    usage, dims = reports.usage_rows(spark, sf0001), reports._dims(spark, sf0001)
    lines = rows_from_spark(rating.invoice_lines(rating.invoice_sessions(usage, *dims)))
    assert sum(r[5] for r in lines) == duplicates.deduplicate(usage).count()
    assert all((r[4] == "billed") == (r[7] is not None) for r in lines) and {"billed", "no_sim", "no_plan"} <= {r[4] for r in lines}
    twice = rows_from_spark(rating.invoice_lines(rating.invoice_sessions(usage.union(usage), *(d.union(d) for d in dims))))
    assert all(same(x, y) for a, b in zip(sorted(lines, key=repr), sorted(twice, key=repr)) for x, y in zip(a[:6], b[:6]))
    stored = reports.monthly_invoice_run(spark, sf0001)
    assert stored.columns == ["month", "sim", "bundle_id", "curr_cd", "status", "n_sessions", "total_mb", "amount"] and stored.count() == len(lines)


def test_export_keeps_all_but_the_ids(spark, sf0001):
    usage = reports.usage_rows(spark, sf0001)
    key = b"made up for the test"
    export = reports.shareable_usage_export(spark, sf0001, key)
    rest = [c for c in usage.columns if c not in ("sid", "pid")]
    assert export.columns == usage.columns and export.select(rest).exceptAll(usage.select(rest)).isEmpty() and export.count() == usage.count()
    assert export.select("sid").distinct().count() == usage.select("sid").distinct().count()
    ids = spark.createDataFrame([("1",), ("01",), ("1 ",), (None,), ("1",)], "id string")
    made = lambda kind, key: [r[0] for r in ids.select(pseudonym(F.col("id"), kind, key)).collect()]
    names = made("sim", key)
    assert names[0] == names[4] and names[3] is None and len(set(names)) == 4
    assert not set(names[:3]) & {*made("profile", key), *made("sim", b"another")} and names == made("sim", key)
    assert key.decode() not in export._jdf.queryExecution().toString()


def test_alerts_keep_running_sums_and_read_priced_usage_once(spark, tmp_path):
    costs = [(0, 30.0), (10, -5.0), (20, 26.0), (20, 1.0), (30, -10.0), (90, 1.0)]  # passes 50 at minute 20, ends below it
    rows = [("a", datetime(2025, 9, 1, minute // 60, minute % 60), "EUR", cost) for minute, cost in costs]
    spark.createDataFrame(rows, "sim string, evt_dttm timestamp_ntz, curr_cd string, cost double").write.parquet(str(tmp_path / "rated"))
    alerts = rating.spend_limit_alerts(spark.read.parquet(str(tmp_path / "rated")))
    assert [(r.crossed_at, r.spend_then, r.month_spend) for r in alerts.collect()] == [(datetime(2025, 9, 1, 0, 20), 52.0, 43.0)]
    assert not [f for f in alerts.inputFiles() if str(tmp_path) in f]
