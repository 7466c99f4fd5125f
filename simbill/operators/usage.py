"""Usage reports over typed usage rows.

Every report is a grouped aggregate with algebraic measures (count, sum, min,
max), so Spark runs a partial aggregate before the shuffle: a SIM holding a
large share of all rows is reduced to one row per input partition before it
crosses the network. Distinct counts go through Spark's two-level
distinct-aggregate rewrite, which pre-aggregates on (group, value) the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simbill.functions import (
    clean_sum,
    count_if,
    event_date,
    hour_start,
    is_tech,
    month_start,
    n_distinct,
    nan_sum,
    tech_norm,
)


def usage_by_sim(usage: DataFrame) -> DataFrame:
    """Total MB per SIM as recorded on each row; NULL SIMs form one group.

    SQL ``SUM``: NULL when a SIM has no MB value, NaN if any value is NaN.
    """
    return usage.groupBy("sid").agg(nan_sum(F.col("mb")).alias("total_mb"))


def _rank_order():
    # NaN sorts above every number in Spark, so descending puts it first;
    # NULL totals and NULL SIMs go last.
    return [F.col("total_mb").desc_nulls_last(), F.col("sid").asc_nulls_last()]


def top_sims(usage: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` heaviest SIMs with rank 1..n.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n followed by one
    merge of at most n rows per partition, never a full sort.
    """
    top = usage_by_sim(usage).orderBy(*_rank_order()).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*_rank_order())).cast("int").alias("rank"),
        "sid",
        "total_mb",
    )


def top_sim(usage: DataFrame) -> DataFrame:
    """The single heaviest SIM; ties go to the smallest SIM text."""
    return usage_by_sim(usage).orderBy(*_rank_order()).limit(1)


def count_tech_events(usage: DataFrame, tech: str = "3g") -> DataFrame:
    """Rows whose technology equals ``tech`` ignoring case (not trimmed); 0 when none."""
    return usage.agg(count_if(is_tech(F.col("tech"), tech)).alias(f"total_{tech.lower()}_events"))


def daily_usage(usage: DataFrame) -> DataFrame:
    """MB per UTC day of the event, in order of days: the series behind the daily chart.

    Rows without a time are dropped; NULL and NaN MB are skipped and an
    all-missing day totals 0.0.
    """
    return (
        usage.where(F.col("evt_dttm").isNotNull())
        .groupBy(event_date(F.col("evt_dttm")).alias("event_date"))
        .agg(clean_sum(F.col("mb")).alias("total_mb"))
        .orderBy("event_date")
    )


def hourly_usage(usage: DataFrame) -> DataFrame:
    """Events and MB per UTC hour of event time."""
    return (
        usage.where(F.col("evt_dttm").isNotNull())
        .groupBy(hour_start(F.col("evt_dttm")).alias("hour_start"))
        .agg(F.count("*").alias("n_events"), clean_sum(F.col("mb")).alias("total_mb"))
    )


def daily_usage_by_tech(usage: DataFrame) -> DataFrame:
    """Daily MB per spelling-merged technology."""
    return (
        usage.where(F.col("evt_dttm").isNotNull())
        .groupBy(event_date(F.col("evt_dttm")).alias("event_date"), tech_norm(F.col("tech")).alias("tech_norm"))
        .agg(F.count("*").alias("n_events"), clean_sum(F.col("mb")).alias("total_mb"))
    )


def usage_by_tech(usage: DataFrame) -> DataFrame:
    """Events, SIMs and MB per spelling-merged technology."""
    return usage.groupBy(tech_norm(F.col("tech")).alias("tech_norm")).agg(
        F.count("*").alias("n_events"),
        F.countDistinct("sid").alias("n_sims"),
        clean_sum(F.col("mb")).alias("total_mb"),
    )


def usage_by_apn(usage: DataFrame) -> DataFrame:
    """Events, SIMs and MB per access point name, compared exactly."""
    return usage.groupBy("apn_nm").agg(
        F.count("*").alias("n_events"),
        F.countDistinct("sid").alias("n_sims"),
        clean_sum(F.col("mb")).alias("total_mb"),
    )


def usage_by_network(usage: DataFrame) -> DataFrame:
    """Usage per serving network (country code, operator code)."""
    return usage.groupBy("cc1", "cc2").agg(
        F.count("*").alias("n_events"),
        F.countDistinct("sid").alias("n_sims"),
        clean_sum(F.col("mb")).alias("total_mb"),
        F.min("evt_dttm").alias("first_event"),
        F.max("evt_dttm").alias("last_event"),
    )


def tech_spellings(usage: DataFrame) -> DataFrame:
    """Each raw technology spelling, its row count and its cleaned value."""
    return usage.groupBy("tech").agg(F.count("*").alias("n_rows")).select(
        "tech", tech_norm(F.col("tech")).alias("normalized"), "n_rows"
    )


def active_sims_per_day(usage: DataFrame) -> DataFrame:
    """Exact distinct SIMs and events per UTC day."""
    return (
        usage.where(F.col("evt_dttm").isNotNull())
        .groupBy(event_date(F.col("evt_dttm")).alias("event_date"))
        .agg(F.countDistinct("sid").alias("active_sims"), F.count("*").alias("n_events"))
    )


def approx_active_sims_per_day(usage: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct SIMs per day estimated with HyperLogLog++ (relative std. error ``rsd``).

    Sketches are merged map-side, so no SIM id crosses the shuffle.
    """
    return (
        usage.where(F.col("evt_dttm").isNotNull())
        .groupBy(event_date(F.col("evt_dttm")).alias("event_date"))
        .agg(F.approx_count_distinct("sid", rsd).alias("approx_sims"), F.count("*").alias("n_events"))
    )


def sim_activity_summary(usage: DataFrame) -> DataFrame:
    """First/last event, active days, events, MB and profiles per SIM."""
    day = event_date(F.col("evt_dttm"))
    return (
        usage.where(F.col("sid").isNotNull())
        .groupBy("sid")
        .agg(
            F.min("evt_dttm").alias("first_event"),
            F.max("evt_dttm").alias("last_event"),
            F.count("*").alias("n_events"),
            n_distinct(day).alias("active_days"),
            clean_sum(F.col("mb")).alias("total_mb"),
            n_distinct(F.col("pid")).alias("n_profiles"),
        )
    )


def monthly_sim_usage(usage: DataFrame) -> DataFrame:
    """Per-SIM monthly statement: events, active days and MB."""
    return (
        usage.where(F.col("evt_dttm").isNotNull() & F.col("sid").isNotNull())
        .groupBy("sid", month_start(F.col("evt_dttm")).alias("month"))
        .agg(
            F.count("*").alias("n_events"),
            F.countDistinct(event_date(F.col("evt_dttm"))).alias("active_days"),
            clean_sum(F.col("mb")).alias("total_mb"),
        )
    )


def load_latency_by_day(usage: DataFrame) -> DataFrame:
    """Late, very late and clock-skewed rows per event day, by load time."""
    hour_us = 3_600 * 1_000_000
    latency_us = F.timestamp_diff("MICROSECOND", F.col("evt_dttm"), F.col("ld_dttm"))
    return (
        usage.where(F.col("evt_dttm").isNotNull() & F.col("ld_dttm").isNotNull())
        .select(event_date(F.col("evt_dttm")).alias("event_date"), latency_us.alias("latency_us"))
        .groupBy("event_date")
        .agg(
            F.count("*").alias("n_rows"),
            count_if(F.col("latency_us") > hour_us).alias("n_late_1h"),
            count_if(F.col("latency_us") > 24 * hour_us).alias("n_late_1d"),
            count_if(F.col("latency_us") < 0).alias("n_negative"),
            F.max("latency_us").alias("_max_us"),
        )
        .select(
            "event_date",
            "n_rows",
            "n_late_1h",
            "n_late_1d",
            "n_negative",
            # whole seconds, rounded down also for negative latencies
            F.call_function("div", F.col("_max_us") - F.pmod(F.col("_max_us"), F.lit(1_000_000)), F.lit(1_000_000)).alias(
                "max_latency_s"
            ),
        )
    )


def top_sims_per_day(usage: DataFrame, k: int = 3, buckets: int = 64) -> DataFrame:
    """The ``k`` heaviest SIMs of each UTC day.

    A day can hold every SIM of the fleet, so ranking a whole day in one window
    would put it in one task. The top ``k`` of a day is always inside the top
    ``k`` of some hash bucket of its SIMs, so a first window ranks within
    (day, bucket) and a second ranks the at most ``k * buckets`` survivors.
    """
    daily = (
        usage.where(F.col("evt_dttm").isNotNull() & F.col("sid").isNotNull())
        .groupBy(event_date(F.col("evt_dttm")).alias("event_date"), "sid")
        .agg(clean_sum(F.col("mb")).alias("day_mb"))
    )
    order = [F.col("day_mb").desc(), F.col("sid").asc()]
    bucket = F.pmod(F.xxhash64("sid"), F.lit(buckets))
    local = daily.withColumn("_b", bucket).withColumn(
        "_r", F.row_number().over(Window.partitionBy("event_date", "_b").orderBy(*order))
    )
    survivors = local.where(F.col("_r") <= k).drop("_b", "_r")
    ranked = survivors.withColumn("rank", F.row_number().over(Window.partitionBy("event_date").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        "event_date", F.col("rank").cast("int").alias("rank"), "sid", "day_mb"
    )


def daily_usage_spikes(usage: DataFrame, min_days: int = 7, n_std: float = 3.0) -> DataFrame:
    """SIM-days far above the SIM's own mean (more than ``n_std`` population std).

    Two aggregations: per (SIM, day), then mean and population deviation per
    SIM, joined back on the SIM.
    """
    daily = (
        usage.where(F.col("sid").isNotNull() & F.col("evt_dttm").isNotNull())
        .groupBy("sid", event_date(F.col("evt_dttm")).alias("event_date"))
        .agg(clean_sum(F.col("mb")).alias("day_mb"))
    )
    stats = (
        daily.groupBy("sid")
        .agg(
            F.count("*").alias("_days"),
            F.avg("day_mb").alias("mean_mb"),
            F.stddev_pop("day_mb").alias("std_mb"),
        )
        .where(F.col("_days") >= min_days)
        .drop("_days")
    )
    return (
        daily.join(stats, "sid")
        .where(F.col("day_mb") > F.col("mean_mb") + F.lit(n_std) * F.col("std_mb"))
        .select("sid", "event_date", "day_mb", "mean_mb", "std_mb")
    )


__all__ = [
    "active_sims_per_day",
    "approx_active_sims_per_day",
    "count_tech_events",
    "daily_usage",
    "daily_usage_by_tech",
    "daily_usage_spikes",
    "hourly_usage",
    "load_latency_by_day",
    "monthly_sim_usage",
    "sim_activity_summary",
    "tech_spellings",
    "top_sim",
    "top_sims",
    "top_sims_per_day",
    "usage_by_apn",
    "usage_by_network",
    "usage_by_sim",
    "usage_by_tech",
]


def cohort_retention(plans: DataFrame, usage: DataFrame) -> DataFrame:
    """How many SIMs of each activation month have usage in the months from then on.

    A SIM's cohort is the month in which its first plan version starts.
    """
    cohorts = plans.where(F.col("eff_dttm").isNotNull()).groupBy("asset_id").agg(month_start(F.min("eff_dttm")).alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_sims"))
    months = usage.where(F.col("evt_dttm").isNotNull()).groupBy("sid", month_start(F.col("evt_dttm")).alias("usage_month")).agg(clean_sum(F.col("mb")).alias("mb"))
    active = months.join(cohorts, (F.col("sid") == F.col("asset_id")) & (F.col("usage_month") >= F.col("cohort_month")))
    kept = active.groupBy("cohort_month", "usage_month").agg(F.count("*").alias("active_sims"), F.sum("mb").alias("total_mb")).join(sizes, "cohort_month")
    return kept.select("cohort_month", "usage_month", "cohort_sims", "active_sims", (F.col("active_sims") / F.col("cohort_sims")).alias("retention"), "total_mb")
