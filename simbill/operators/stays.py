"""Stays of SIMs in one country after another, from their usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simbill.functions import clean_sum, hour_start


def _joined(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Rows of the same country that follow each other within the keys, as one row each.

    ``last`` numbers the runs of each key backwards from 1, ``first`` forwards.
    """
    line = Window.partitionBy(*keys).orderBy(*order)
    marked = rows.withColumn("_new", F.when(F.lag("cc1").over(line) == F.col("cc1"), 0).otherwise(1))
    runs = marked.withColumn("first", F.sum("_new").over(line)).groupBy(*keys, "first", "cc1")
    return runs.agg(F.min("stay_start").alias("stay_start"), F.max("stay_end").alias("stay_end"), F.sum("n_events").alias("n_events"), F.sum("total_mb").alias("total_mb"))


def roaming_stays(usage: DataFrame) -> DataFrame:
    """One row per stay: sid, cc1, stay_start, stay_end, n_events and total_mb.

    A stay lasts while a SIM's usage, by time and then country code, names the same
    country; a pause doesn't end it. Usage without SIM, time or country is left out.

    Runs are found within each hour of a SIM first, so that a SIM with very much usage
    is spread over many tasks. Only an hour's first and last run can go on in another
    hour, which leaves at most two rows an hour to be joined for each SIM.
    """
    known = usage.where(F.col("sid").isNotNull() & F.col("evt_dttm").isNotNull() & F.col("cc1").isNotNull())
    moments = known.groupBy("sid", "evt_dttm", "cc1").agg(F.count("*").alias("n_events"), clean_sum(F.col("mb")).alias("total_mb"))
    timed = moments.select("sid", hour_start(F.col("evt_dttm")).alias("hour"), "cc1", F.col("evt_dttm").alias("stay_start"), F.col("evt_dttm").alias("stay_end"), "n_events", "total_mb")
    runs = _joined(timed, ["sid", "hour"], ["stay_start", "cc1"]).withColumn("_last", F.max("first").over(Window.partitionBy("sid", "hour")))
    at_edge = (F.col("first") == 1) | (F.col("first") == F.col("_last"))
    # A run between two others of its hour is complete; it keeps the edges around it apart.
    line = Window.partitionBy("sid").orderBy("hour", "first")
    edges = runs.where(at_edge)
    follows = (F.lag("cc1").over(line) == F.col("cc1")) & (F.lag("hour").over(line) != F.col("hour"))
    numbered = edges.withColumn("_new", F.when(follows, 0).otherwise(1)).withColumn("_stay", F.sum("_new").over(line))
    stays = numbered.groupBy("sid", "_stay", "cc1").agg(
        F.min("stay_start").alias("stay_start"), F.max("stay_end").alias("stay_end"), F.sum("n_events").alias("n_events"), F.sum("total_mb").alias("total_mb")
    )
    names = ["sid", "cc1", "stay_start", "stay_end", "n_events", "total_mb"]
    return stays.select(names).union(runs.where(~at_edge).select(names))
