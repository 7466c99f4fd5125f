"""Disjoint segments of overlapping windows, with values worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from simbill.operators.segments import resolved_plans, segments

PLANS = "asset_id string, bundle_id long, eff_dttm timestamp_ntz, x_dttm timestamp_ntz, upd_dttm timestamp_ntz"


def day(n: int | None) -> dt.datetime | None:
    return None if n is None else dt.datetime(2025, 9, 1) + dt.timedelta(days=n)


def plans(spark, rows):
    return spark.createDataFrame([(a, b, day(s), day(e) if e != "never" else dt.datetime(2100, 1, 1), day(u)) for a, b, s, e, u in rows], PLANS)


def test_windows_are_cut_where_one_starts_or_ends(spark):
    rows = plans(spark, [("a", 1, 0, 10, 0), ("a", 2, 3, 5, 0), ("a", 3, 5, None, 0), ("a", 4, 20, 21, 0), ("b", 1, 0, 1, 0), ("b", 1, 4, 5, 0)])
    cut = segments(rows, "asset_id", "eff_dttm", "x_dttm", F.sort_array(F.collect_list("bundle_id")).alias("held"))
    got = {(r.asset_id, r.segment_start, r.segment_end): r.held for r in cut.collect()}
    assert got == {
        ("a", day(0), day(3)): [1], ("a", day(3), day(5)): [1, 2], ("a", day(5), day(10)): [1, 3], ("a", day(10), day(20)): [3],
        ("a", day(20), day(21)): [3, 4], ("a", day(21), None): [3], ("b", day(0), day(1)): [1], ("b", day(4), day(5)): [1],
    }


def test_one_bundle_at_a_time_and_an_earlier_version_returns(spark):
    rows = [
        ("a", 1, 0, 30, 0), ("a", 2, 10, 20, 0),  # 2 within 1, which returns
        ("b", 1, 0, 10, 0), ("b", 1, 10, "never", 0), ("b", 1, 5, 7, 0),  # one bundle throughout
        ("c", 5, 0, 10, None), ("c", 6, 0, 10, 1), ("c", 4, 0, 10, 1),  # latest update, then smallest bundle
        ("d", 1, 5, 5, 0), ("d", 1, 9, 4, 0), ("d", 1, None, 4, 0),  # never open
        ("e", 1, 0, 2, 0), ("e", 1, 3, 4, 0), ("e", 1, 3, 4, 0),  # a gap, and a repeated row
    ]
    once = resolved_plans(plans(spark, rows))
    got = sorted((r.asset_id, r.bundle_id, r.eff_dttm, r.x_dttm) for r in once.where("x_dttm is not null").collect())
    assert got == [
        ("a", 1, day(0), day(10)), ("a", 1, day(20), day(30)), ("a", 2, day(10), day(20)), ("c", 4, day(0), day(10)), ("e", 1, day(0), day(2)), ("e", 1, day(3), day(4)),
    ]
    assert [tuple(r) for r in once.where("x_dttm is null").collect()] == [("b", 1, day(0), None)]
    again = resolved_plans(once.withColumn("upd_dttm", F.lit(None).cast("timestamp_ntz")))
    assert sorted(map(repr, again.collect())) == sorted(map(repr, once.collect()))
