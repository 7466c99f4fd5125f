"""The rules of the analyses on a few rows whose results were worked out by hand.

Among the rows: a repeated session, an event where one plan ends and the next starts,
two rate rows for one bundle, an open-ended plan, and missing keys, times and amounts.
"""

from __future__ import annotations

import datetime as dt

import pytest

from simbill.operators import duplicates, plan_history, rating, usage


def jan(day: int | None, time: str = "00:00:00") -> dt.datetime | None:
    return None if day is None else dt.datetime.fromisoformat(f"2024-01-{day:02d} {time}")


USAGE = [
    ("101", "1", jan(5, "10:00:00"), 10.0, "3g"), ("101", "1", jan(5, "10:00:00"), 10.0, "3G"), ("101", "1", jan(10), 8.0, "4g"),
    ("102", "2", jan(5, "23:59:59.999999"), 6.0, "4g"), ("103", "3", jan(6), 28.0, " 3g"), ("104", "4", jan(6, "12:00:00"), 2.0, "5g"),
    ("105", None, jan(7), None, "3g"), ("105", None, jan(7), None, None), ("106", "9", None, 1.0, "2g"),
]
PROFILES = [("1", "101", jan(1), jan(31)), ("2", "102", jan(20), jan(31)), ("3", "103", jan(1), None), ("4", "104", jan(1), jan(31)), ("5", None, jan(1), jan(31))]
PLANS = [("101", 1, 1, 10), ("101", 2, 10, 31), ("102", 3, 1, 31), ("103", 1, 1, None), ("104", 4, 1, 31), ("104", 9, 5, 6)]
RATES = [(1, 0.5, "USD"), (2, 0.25, "EUR"), (3, 1.0, "USD"), (3, 2.0, "USD"), (4, None, "GBP")]


@pytest.fixture(scope="module")
def tables(spark):
    return (
        spark.createDataFrame(USAGE, "sid string, pid string, evt_dttm timestamp_ntz, mb double, tech string"),
        spark.createDataFrame(PROFILES, "profile string, sim string, start_ts timestamp_ntz, end_ts timestamp_ntz"),
        spark.createDataFrame([(a, b, jan(s), jan(e), None) for a, b, s, e in PLANS], "asset_id string, bundle_id long, eff_dttm timestamp_ntz, x_dttm timestamp_ntz, upd_dttm timestamp_ntz"),
        spark.createDataFrame(RATES, "bundle_id long, rt_amt double, curr_cd string"),
    )


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def test_every_plan_and_rate_row_in_force_is_charged(tables):
    rated = rating.rated_usage(*tables)
    assert rated.count() == 7 and rows(rating.total_cost(rated)) == [(34.0,)]
    assert rows(rating.cost_breakdown(rated)) == [  # highest cost first, then by technology; NULL last
        ("USD", "4g", 3, 20.0, 22.0), ("USD", "3G", 1, 10.0, 5.0), ("USD", "3g", 1, 10.0, 5.0), ("EUR", "4g", 1, 8.0, 2.0), ("GBP", "5g", 1, 2.0, None),
    ]


def test_segments_explain_the_same_charges(tables):
    assert sorted(rows(rating.rated_fanout_histogram(*tables))) == [(0, 4), (1, 3), (2, 2)]
    assert sorted(rows(rating.unrated_usage(*tables))) == [("no_plan", 1, 28.0), ("null_pid", 2, None), ("unknown_pid", 1, 1.0)]
    # One version at a time: the event on the boundary belongs to the later plan, and the open-ended plan counts.
    assert sorted(rows(rating.asof_cost_by_currency(*tables))) == [("EUR", 1, 2.0), ("GBP", 1, None), ("USD", 5, 42.0)]


def test_usage_reports_and_their_order(tables):
    events = tables[0]
    assert rows(usage.top_sim(events)) == [("101", 28.0)]
    assert rows(usage.count_tech_events(events, "3g")) == [(3,)]
    assert rows(usage.daily_usage(events)) == [(jan(5).date(), 26.0), (jan(6).date(), 30.0), (jan(7).date(), 0.0), (jan(10).date(), 8.0)]
    more = events.union(events.where("sid = '101' and tech = '3g'"))
    assert rows(duplicates.duplicate_groups(more)) == [("101", jan(5, "10:00:00"), 10.0, 3), ("105", jan(7), None, 2)]
    assert rows(duplicates.duplicate_summary(events)) == [(2, 2)] and duplicates.deduplicate(events, ["pid", "tech"]).count() == 7


def test_nothing_to_report_without_usage(tables):
    none, dims = tables[0].limit(0), tables[1:]
    assert rows(rating.total_cost(rating.rated_usage(none, *dims))) == [(None,)]
    assert rows(usage.count_tech_events(none, "3g")) == [(0,)] and rows(duplicates.duplicate_summary(none)) == [(None, 0)]
    assert all(x.isEmpty() for x in (usage.top_sim(none), usage.daily_usage(none), rating.rated_fanout_histogram(none, *dims)))


def test_touching_and_overlapping_plans_are_told_apart(tables):
    assert sorted(r.kind for r in plan_history.plan_overlaps(tables[2]).collect()) == ["overlap", "touch"]
