"""Overlapping validity windows as disjoint segments of time.

A key's windows are cut wherever one of them starts or ends. Between two cuts nothing
changes, so each instant belongs to one segment, which says what holds there. Windows
are half-open: the start belongs to them, the end does not, and a NULL end never comes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from simbill.functions import epoch_ntz


def beginning() -> Column:
    """An instant before all others."""
    return F.to_timestamp_ntz(F.lit("0001-01-01 00:00:00"))


def segments(windows: DataFrame, key: str, start: str, end: str, *measures: Column) -> DataFrame:
    """``key``, segment_start, segment_end and the measures over the windows that hold there.

    Stretches without a window are left out. Everything is grouped by the key, so
    the windows are shuffled once.
    """
    cuts = windows.select(key, F.explode(F.array(start, end)).alias("segment_start")).where(F.col("segment_start").isNotNull()).distinct()
    following = F.lead("segment_start").over(Window.partitionBy(key).orderBy("segment_start"))
    cuts = cuts.withColumn("segment_end", following).withColumnRenamed(key, "_key")
    holds = (F.col(start) <= F.col("segment_start")) & (F.col(end).isNull() | (F.col("segment_start") < F.col(end)))
    held = cuts.join(windows, (F.col("_key") == F.col(key)) & holds)
    return held.groupBy(key, "segment_start", "segment_end").agg(*measures)


def plans_in_force(plans: DataFrame) -> DataFrame:
    """asset_id, segment_start, segment_end and bundle_id of the one version in force.

    Of the versions open at an instant, the one that started last counts, then the one
    updated last (NULL before all others), then the smallest bundle.
    """
    valid = plans.where(F.col("eff_dttm").isNotNull() & (F.col("x_dttm").isNull() | (F.col("eff_dttm") < F.col("x_dttm"))))
    versions = valid.select("asset_id", "bundle_id", "eff_dttm", "x_dttm", "upd_dttm").distinct()
    updated = F.timestamp_diff("MICROSECOND", epoch_ntz(), "upd_dttm")
    best = F.max(F.struct("eff_dttm", updated.alias("updated"), (-F.col("bundle_id")).alias("bundle")))
    cut = segments(versions, "asset_id", "eff_dttm", "x_dttm", best.alias("_best"))
    return cut.select("asset_id", "segment_start", "segment_end", (-F.col("_best.bundle")).alias("bundle_id"))


def resolved_plans(plans: DataFrame, no_end: str = "2100-01-01 00:00:00") -> DataFrame:
    """The plan history without overlaps: asset_id, bundle_id, eff_dttm and x_dttm.

    One row for each unbroken stretch of time in which a SIM has the same bundle in
    force. When a version ends within a longer one that began before it, the longer
    one is in force again. ``no_end`` is an end that means none, like NULL.
    """
    ended = plans.withColumn("x_dttm", F.nullif("x_dttm", F.to_timestamp_ntz(F.lit(no_end))))
    order = Window.partitionBy("asset_id").orderBy("segment_start")
    goes_on = (F.lag("segment_end").over(order) == F.col("segment_start")) & (F.lag("bundle_id").over(order) == F.col("bundle_id"))
    marked = plans_in_force(ended).withColumn("_new", F.when(goes_on, 0).otherwise(1))
    numbered = marked.withColumn("_stretch", F.sum("_new").over(order))
    whole = numbered.groupBy("asset_id", "_stretch", "bundle_id").agg(F.min("segment_start").alias("eff_dttm"), F.max(F.struct(F.col("segment_end").isNull(), "segment_end"))["segment_end"].alias("x_dttm"))
    return whole.select("asset_id", "bundle_id", "eff_dttm", "x_dttm")
