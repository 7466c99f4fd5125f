"""Repeated usage sessions: reports and deduplication.

The natural session key is (SIM, event time floored to microseconds, MB),
with NULLs equal to each other, NaN equal to NaN and -0.0 equal to 0.0.

A single session can be re-delivered many times, so one key group may hold a
large share of all rows. Reports therefore count copies map-side first, and
deduplication drops all but one copy per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from simbill.functions import clean_sum, dedup_key_columns, mb_key, n_distinct

KEY = ("sid", "evt_dttm", "mb")

# Tie-break order for picking the surviving copy of a session, after the
# earliest load time: each column ascending with NULL last.
SURVIVOR_ORDER = ("ld_dttm", "pid", "tech", "cc1", "cc2", "apn_nm", "src_nm")


def duplicate_groups(usage: DataFrame) -> DataFrame:
    """Sessions recorded more than once, with their repeat counts; most repeats first."""
    return (
        usage.groupBy(*dedup_key_columns())
        .agg(F.count("*").alias("duplicate_count"))
        .where(F.col("duplicate_count") > 1)
        .orderBy(F.col("duplicate_count").desc(), *dedup_key_columns())
    )


def duplicate_summary(usage: DataFrame) -> DataFrame:
    """Excess rows caused by repeats (NULL when none) and number of repeated sessions."""
    return duplicate_groups(usage).agg(
        F.sum(F.col("duplicate_count") - 1).alias("total_duplicate_rows"),
        F.count("*").alias("distinct_duplicate_groups"),
    )


def _null_as_value_distinct(col: str) -> Column:
    """Distinct values of ``col`` with NULL counted as one more value."""
    return n_distinct(F.col(col)) + F.max(F.when(F.col(col).isNull(), F.lit(1)).otherwise(F.lit(0)))


def duplicate_conflicts(usage: DataFrame) -> DataFrame:
    """Repeated sessions whose copies disagree on profile or technology."""
    return (
        usage.groupBy(*dedup_key_columns())
        .agg(
            F.count("*").alias("duplicate_count"),
            _null_as_value_distinct("pid").cast("long").alias("n_pid"),
            _null_as_value_distinct("tech").cast("long").alias("n_tech"),
        )
        .where((F.col("duplicate_count") > 1) & ((F.col("n_pid") > 1) | (F.col("n_tech") > 1)))
    )


def deduplicate(usage: DataFrame, order: Sequence[str] = SURVIVOR_ORDER) -> DataFrame:
    """One row per session: the earliest-loaded copy, ties broken by ``order``, each column ascending with NULL last.

    Spark keeps only the first row of each session and task before the shuffle
    (``WindowGroupLimit``), so a session with very many copies stays small.
    """
    rest = [c for c in usage.columns if c not in KEY and c not in order]
    first = Window.partitionBy(*KEY).orderBy(*[F.col(c).asc_nulls_last() for c in [*order, *rest]])
    ranked = usage.withColumn("mb", mb_key(F.col("mb"))).withColumn("_rank", F.row_number().over(first))
    return ranked.where("_rank = 1").drop("_rank")


def exact_duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Per raw table: distinct row values delivered more than once, and the excess rows.

    Whole raw rows are compared (NULL equals NULL, NaN equals NaN), grouped on
    every column with a map-side count.
    """
    parts = []
    for name, df in tables.items():
        counts = df.groupBy(*df.columns).agg(F.count("*").alias("_n")).where(F.col("_n") > 1)
        parts.append(
            counts.agg(
                F.count("*").alias("repeated_rows"),
                F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("excess_rows"),
            ).select(F.lit(name).alias("table_name"), "repeated_rows", "excess_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def usage_by_feed(usage: DataFrame) -> DataFrame:
    """Volume, re-sent rows and arrival window per mediation feed.

    A row is re-sent when an earlier-loaded row (strictly smaller load time,
    NULL load time counting as latest) carries the same session key. Copies are
    first counted per (key, load time, feed) -- identical re-deliveries collapse
    map-side -- and only those counts are ranked within a key.
    """
    key = dedup_key_columns()
    per_load = usage.groupBy(*key, "ld_dttm", "src_nm").agg(F.count("*").alias("_n"))
    first_load = F.min("ld_dttm").over(Window.partitionBy(*KEY))
    firsts = (
        per_load.withColumn("_first", first_load)
        .where(F.col("_first").isNull() | (F.col("ld_dttm") == F.col("_first")))
        .groupBy("src_nm")
        .agg(F.sum("_n").alias("_n_first"))
    )
    totals = usage.groupBy("src_nm").agg(
        F.count("*").alias("n_rows"),
        F.min("ld_dttm").alias("first_load"),
        F.max("ld_dttm").alias("last_load"),
        clean_sum(F.col("mb")).alias("total_mb"),
    )
    return totals.join(firsts, totals.src_nm.eqNullSafe(firsts.src_nm), "left").select(
        totals.src_nm,
        "n_rows",
        (F.col("n_rows") - F.coalesce(F.col("_n_first"), F.lit(0))).cast("long").alias("n_repeated"),
        "first_load",
        "last_load",
        "total_mb",
    )


__all__ = [
    "KEY",
    "SURVIVOR_ORDER",
    "deduplicate",
    "duplicate_conflicts",
    "duplicate_groups",
    "duplicate_summary",
    "exact_duplicate_rows",
    "usage_by_feed",
]
