"""Decoding of epoch nanoseconds, id keys and calendar buckets."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from simbill.functions import as_key, hour_start, ns_to_date, ns_to_timestamp, tech_norm

CASES = [
    (1704067199999999999, dt.datetime(2023, 12, 31, 23, 59, 59, 999999)),
    (1704067200123457000, dt.datetime(2024, 1, 1, 0, 0, 0, 123457)),
    (1704067200123457999, dt.datetime(2024, 1, 1, 0, 0, 0, 123457)),
    (-1, dt.datetime(1969, 12, 31, 23, 59, 59, 999999)),
    (0, dt.datetime(1970, 1, 1)),
    (None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_ns_decode_floors_and_ignores_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(n,) for n, _ in CASES], "n long")
        got = [r.ts for r in df.select(ns_to_timestamp(F.col("n")).alias("ts")).collect()]
        assert got == [ts for _, ts in CASES]
        days = [r.d for r in df.select(ns_to_date(F.col("n")).alias("d")).collect()]
        assert days == [None if ts is None else ts.date() for _, ts in CASES]
        hours = df.select(hour_start(ns_to_timestamp(F.col("n"))).alias("h")).collect()
        assert hours[0].h == dt.datetime(2023, 12, 31, 23) and hours[3].h == dt.datetime(1969, 12, 31, 23)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_whole_float_ids_become_plain_text(spark):
    df = spark.createDataFrame([(12345678.0,), (None,)], "x double")
    got = [r.k for r in df.select(as_key(F.col("x"), T.DoubleType(), "x").alias("k")).collect()]
    assert got == ["12345678", None]


def test_fractional_id_fails_naming_column(spark):
    df = spark.createDataFrame([(1.5,)], "x double")
    with pytest.raises(Exception, match="asset_id"):
        df.select(as_key(F.col("x"), T.DoubleType(), "sim_card_plan_history.asset_id")).collect()


def test_integer_and_text_ids(spark):
    df = spark.createDataFrame([(8999000000000000120, "0123 ")], "i long, s string")
    row = df.select(as_key(F.col("i"), T.LongType(), "i").alias("a"), as_key(F.col("s"), T.StringType(), "s").alias("b")).first()
    assert row.a == "8999000000000000120" and row.b == "0123 "


def test_tech_norm_merges_spellings_only_by_case_and_spaces(spark):
    df = spark.createDataFrame([("3g",), ("3G",), (" 3g",), ("3g ",), ("unknown",), (None,)], "t string")
    got = [r.n for r in df.select(tech_norm(F.col("t")).alias("n")).collect()]
    assert got == ["3g", "3g", "3g", "3g", "unknown", None]
