"""Stays, numbered lines, repaired profiles, compared bills and retention, with values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from simbill.operators import lines, rating, stays, usage


def at(hours: float) -> dt.datetime:
    return dt.datetime(2025, 9, 1) + dt.timedelta(hours=hours)


USAGE = "sid string, pid string, evt_dttm timestamp_ntz, mb double, cc1 string"


def test_stays_go_on_over_hours_and_end_with_another_country(spark):
    rows = [("a", h, cc, mb) for h, cc, mb in [
        (0.1, "DE", 1.0), (0.2, "DE", None), (5.0, "DE", 2.0),  # a pause of hours
        (5.1, "FR", float("nan")), (5.2, "DE", 4.0), (5.3, "FR", 8.0),  # there and back within the hour
        (6.0, "FR", 16.0), (7.5, "DE", 0.5), (7.5, "AT", 0.25), (7.5, "DE", 0.5),  # one instant: by country code
    ]]
    rows += [("b", 9.0, "DE", 1.0), (None, 1.0, "DE", 1.0), ("a", None, "DE", 1.0), ("a", 5.15, None, 1.0)]
    found = stays.roaming_stays(spark.createDataFrame([(s, None, None if h is None else at(h), mb, cc) for s, h, cc, mb in rows], USAGE))
    assert sorted((r.sid, r.stay_start, r.stay_end, r.cc1, r.n_events, r.total_mb) for r in found.collect()) == sorted([
        ("a", at(0.1), at(5.0), "DE", 3, 3.0), ("a", at(5.1), at(5.1), "FR", 1, 0.0), ("a", at(5.2), at(5.2), "DE", 1, 4.0),
        ("a", at(5.3), at(6.0), "FR", 2, 24.0), ("a", at(7.5), at(7.5), "AT", 1, 0.25), ("a", at(7.5), at(7.5), "DE", 2, 1.0), ("b", at(9.0), at(9.0), "DE", 1, 1.0),
    ])


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_lines_are_numbered_without_gaps(spark, partitions):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    rows = spark.createDataFrame([(float(k % 50), k) for k in range(500)] + [(None, -1), (float("nan"), -2)], "cost double, key long").repartition(5)
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        got = lines.numbered(rows, F.col("cost").desc_nulls_last(), F.col("key").asc()).orderBy("line").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert [r.line for r in got] == list(range(1, 503))
    assert got[0].key == -2 and got[-1].key == -1  # NaN above every number, NULL last
    assert [(r.cost, r.key) for r in got[1:-1]] == sorted(((float(k % 50), k) for k in range(500)), key=lambda x: (-x[0], x[1]))


def test_missing_profiles_are_found_through_the_sim(spark):
    installed = [("p1", "s1", 0, 10), ("p1", "s1", 0, 10), ("p2", "s1", 10, None), ("p3", "s1", 20, 30), ("p4", "s2", None, None), ("p5", None, 0, None), ("p6", "s2", 5, 5)]
    profiles = spark.createDataFrame([(p, s, None if b is None else at(b), None if e is None else at(e)) for p, s, b, e in installed], "profile string, sim string, start_ts timestamp_ntz, end_ts timestamp_ntz")
    cases = [
        ("s1", "p9", 5, "p1", "recovered"), ("s1", None, 10, "p2", "recovered"), ("s1", None, 25, None, "ambiguous"), ("s1", "p3", 1, "p3", "delivered"),
        ("s2", "x", 5, "x", "unresolved"), ("s3", None, 5, None, "unresolved"), (None, "x", 5, "x", "unresolved"), ("s1", "x", None, "x", "unresolved"), ("s1", "p5", 5, "p5", "delivered"),
    ]
    rows = spark.createDataFrame([(s, p, None if t is None else at(t), float(k), "DE") for k, (s, p, t, *_) in enumerate(cases * 2)], USAGE)
    got = rating.repaired_usage(rows, profiles).orderBy("mb").collect()
    assert [(r.pid, r.pid_status) for r in got] == [x[3:] for x in cases * 2]
    assert [r.delivered_pid for r in got] == [x[1] for x in cases * 2]


def test_bills_are_compared_by_sim_month_and_currency(spark):
    schema = "sim string, evt_dttm timestamp_ntz, curr_cd string, cost double"
    first = spark.createDataFrame([("a", at(0), "EUR", 1.0), ("a", at(0), "EUR", None), ("a", at(0), None, 2.0), ("b", at(0), "EUR", None)], schema)
    corrected = spark.createDataFrame([("a", at(1), "EUR", 4.0), ("a", at(24 * 40), "EUR", 8.0), ("a", at(0), None, 3.0)], schema)
    got = {(r.sim, r.month.month, r.curr_cd): tuple(r)[3:] for r in rating.compared_bills(first, corrected).collect()}
    assert got == {
        ("a", 9, "EUR"): (2, 1.0, 1, 4.0), ("a", 9, None): (1, 2.0, 1, 3.0), ("b", 9, "EUR"): (1, None, 0, None), ("a", 10, "EUR"): (0, None, 1, 8.0),
    }


def test_retention_counts_sims_from_their_first_month_on(spark):
    plans = spark.createDataFrame([("a", at(0)), ("a", at(0)), ("a", at(999)), ("b", at(1)), ("c", None), ("d", at(24 * 35))], "asset_id string, eff_dttm timestamp_ntz")
    seen = [("a", 2, 1.0), ("a", 24 * 31, None), ("b", 3, float("nan")), ("c", 3, 1.0), ("d", 3, 1.0), ("x", 3, 1.0), ("a", -48, 1.0)]
    rows = spark.createDataFrame([(s, None, at(t), mb, None) for s, t, mb in seen], USAGE)
    got = sorted((r.cohort_month.month, r.usage_month.month, *tuple(r)[2:]) for r in usage.cohort_retention(plans, rows).collect())
    assert got == [(9, 9, 2, 2, 1.0, 1.0), (9, 10, 2, 1, 0.5, 0.0)]


def test_usage_of_a_busy_sim_with_known_profiles_is_spread(spark):
    names = ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")
    old = {x: spark.conf.get(x) for x in names}
    usage_rows = spark.range(4000).select(
        F.concat(F.lit("busy"), F.col("id") % 1).alias("sid"), F.concat(F.lit("p"), F.col("id") % 500).alias("pid"), (F.lit(at(0)).cast("timestamp_ntz") + F.make_dt_interval(secs=F.col("id"))).alias("evt_dttm"),
        F.lit(1.0).alias("mb"), F.lit("DE").alias("cc1"),
    )
    profiles = spark.range(500).select(F.concat(F.lit("p"), "id").alias("profile"), F.lit("busy0").alias("sim"), F.lit(at(0)).cast("timestamp_ntz").alias("start_ts"), F.lit(None).cast("timestamp_ntz").alias("end_ts"))
    try:
        spark.conf.set(names[0], "false")
        spark.conf.set(names[1], "-1")
        sizes = [r["count"] for r in rating.repaired_usage(usage_rows, profiles).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in old.items():
            spark.conf.set(name, value)
    assert sum(sizes) == 4000 and max(sizes) < 1000
