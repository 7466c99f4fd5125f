"""Pricing usage through profile, plan version in force and rate rows.

The pricing path is usage.pid -> profile.sim -> plan version (by SIM, with the
event inside [eff_dttm, x_dttm]) -> every rate row of the plan's bundle.
All joins are inner and every match is kept: repeated rows in any input
multiply, an event on a touching boundary or inside an overlap is charged
under both versions, and an open version (NULL end) prices nothing.

Physical design: the three dimensions are joined to each other first
(profile x plan on SIM, then x rate on bundle), giving per profile the
(bundle, window, rate) rows it can be charged under. Usage -- the only large
input -- is then joined once, on ``pid``, with the window test as a residual
condition. Usage therefore crosses at most one shuffle, and none when the
dimension side passes the broadcast size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from simbill.functions import clean_sum, epoch_ntz, event_date, hour_start, month_start, nan_sum, tech_norm, trimmed
from simbill.operators.duplicates import deduplicate
from simbill.operators.segments import beginning, plans_in_force, segments
from simbill.session import written_once

USAGE_OUT = ("sid", "pid", "evt_dttm", "mb", "tech")


def _profiles(profiles: DataFrame) -> DataFrame:
    return profiles.select(F.col("profile").alias("_p_pid"), F.col("sim"))


def _versions(plans: DataFrame) -> DataFrame:
    # Only closed windows can hold an event; rows with a NULL bound never match.
    return plans.where(F.col("eff_dttm").isNotNull() & F.col("x_dttm").isNotNull()).select(
        F.col("asset_id").alias("_h_sim"), "bundle_id", "eff_dttm", "x_dttm"
    )


def _rates(rates: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    cols = [F.col("bundle_id").alias("_r_bundle"), "rt_amt", "curr_cd"]
    cols += [F.col(c).alias(f"rate_{c}") for c in extra]
    return rates.select(*cols)


def profile_plans(profiles: DataFrame, plans: DataFrame) -> DataFrame:
    """Per profile row, every closed plan version of its SIM (dimension-side join)."""
    p = _profiles(profiles)
    h = _versions(plans)
    return p.join(h, p.sim == h._h_sim).drop("_h_sim")


def pricing_chain(profiles: DataFrame, plans: DataFrame, rates: DataFrame, rate_extra: tuple[str, ...] = ()) -> DataFrame:
    """Per profile row, every (plan version, rate row) it can be charged under.

    The rate card is joined on bundle; Spark broadcasts it by its estimated
    size (a rate card is small at any scale) and otherwise shuffles.
    """
    r = _rates(rates, rate_extra)
    chain = profile_plans(profiles, plans)
    return chain.join(r, chain.bundle_id == r._r_bundle).drop("_r_bundle")


def _dimension_side(chain: DataFrame) -> DataFrame:
    """The pre-joined dimensions, written once: their real size, not a product of estimates, decides how usage is joined."""
    return written_once(chain, "pricing-dimensions")


def _in_window(evt, eff, x):
    return (evt >= eff) & (evt <= x)


def usage_with_profile(usage: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each usage row paired with every profile row of its ``pid`` (dates ignored)."""
    p = _profiles(profiles)
    return usage.join(p, usage.pid == p._p_pid).select(*USAGE_OUT, "sim")


def usage_with_plan(usage: DataFrame, profiles: DataFrame, plans: DataFrame) -> DataFrame:
    """Each usage row with every plan version in force for its profile's SIM."""
    chain = _dimension_side(profile_plans(profiles, plans))
    joined = usage.join(
        chain, (usage.pid == chain._p_pid) & _in_window(usage.evt_dttm, chain.eff_dttm, chain.x_dttm)
    )
    return joined.select(*USAGE_OUT, "sim", "bundle_id", "eff_dttm", "x_dttm")


def rate_usage(
    usage: DataFrame,
    profiles: DataFrame,
    plans: DataFrame,
    rates: DataFrame,
    keep: tuple[str, ...] = USAGE_OUT,
    rate_extra: tuple[str, ...] = (),
) -> DataFrame:
    """Rated rows: usage x profile x plan version in force x rate row, with ``cost``."""
    chain = _dimension_side(pricing_chain(profiles, plans, rates, rate_extra))
    joined = usage.join(
        chain, (usage.pid == chain._p_pid) & _in_window(usage.evt_dttm, chain.eff_dttm, chain.x_dttm)
    )
    extra = [f"rate_{c}" for c in rate_extra]
    return joined.select(
        *keep, "sim", "bundle_id", "rt_amt", "curr_cd", *extra, (F.col("mb") * F.col("rt_amt")).alias("cost")
    )


def rated_usage(usage, profiles, plans, rates) -> DataFrame:
    return rate_usage(usage, profiles, plans, rates)


def total_cost(rated: DataFrame) -> DataFrame:
    """Sum of all charges, currencies added as they are; NULL when nothing is priced."""
    return rated.agg(nan_sum(F.col("cost")).alias("total_cost"))


def _cost_measures():
    return [
        F.count("*").alias("n_rated_rows"),
        nan_sum(F.col("mb")).alias("total_mb"),
        nan_sum(F.col("cost")).alias("total_cost"),
    ]


def cost_breakdown(rated: DataFrame) -> DataFrame:
    """Cost, rated rows and MB by currency and by the technology stored on the event; highest cost first."""
    return rated.groupBy("curr_cd", "tech").agg(
        F.count("*").alias("event_count"),
        nan_sum(F.col("mb")).alias("total_mb"),
        nan_sum(F.col("cost")).alias("total_cost"),
    ).orderBy(F.col("total_cost").desc_nulls_last(), "curr_cd", "tech")


def cost_by_day(rated: DataFrame) -> DataFrame:
    return rated.groupBy(event_date(F.col("evt_dttm")).alias("event_date"), "curr_cd").agg(*_cost_measures())


def cost_by_sim(rated: DataFrame) -> DataFrame:
    """Cost per SIM found through the profile (not the SIM recorded on the event)."""
    return rated.groupBy("sim", "curr_cd").agg(*_cost_measures())


def cost_by_bundle(rated: DataFrame) -> DataFrame:
    return rated.groupBy("bundle_id", "curr_cd").agg(
        F.count("*").alias("n_rated_rows"),
        F.countDistinct("sim").alias("n_sims"),
        nan_sum(F.col("mb")).alias("total_mb"),
        nan_sum(F.col("cost")).alias("total_cost"),
    )


def monthly_cost_by_currency(rated: DataFrame) -> DataFrame:
    """Monthly cost per currency code (trimmed, upper-cased), never added across currencies."""
    return rated.groupBy(
        month_start(F.col("evt_dttm")).alias("month"), F.upper(trimmed(F.col("curr_cd"))).alias("currency")
    ).agg(F.count("*").alias("n_rated_rows"), nan_sum(F.col("cost")).alias("total_cost"))


def expired_rate_charges(usage, profiles, plans, rates) -> DataFrame:
    """Charges under rate rows whose own validity dates do not cover the event day."""
    rated = rate_usage(usage, profiles, plans, rates, rate_extra=("beg_dttm", "end_dttm"))
    day = event_date(F.col("evt_dttm"))
    outside = (day < F.col("rate_beg_dttm")) | (day > F.col("rate_end_dttm"))
    return (
        rated.where(outside)
        .groupBy("bundle_id", "curr_cd")
        .agg(F.count("*").alias("n_rated_rows"), nan_sum(F.col("cost")).alias("total_cost"))
    )


def dedup_total_cost(usage, profiles, plans, rates) -> DataFrame:
    """Priced rows and total cost after removing repeated sessions."""
    rated = rate_usage(deduplicate(usage), profiles, plans, rates)
    return rated.agg(F.count("*").alias("n_rated_rows"), nan_sum(F.col("cost")).alias("total_cost"))


def _pricing_segments(profiles: DataFrame, plans: DataFrame, rates: DataFrame) -> DataFrame:
    """All of time for each profile id, cut where a plan version starts or has ended.

    n_versions and n_rated say how many plan versions and rate rows charge an event of
    the segment, n_sims how many rows of the profile name a SIM. An event has exactly
    one segment, so usage is joined once and needs no regrouping.
    """
    n_rates = rates.groupBy(F.col("bundle_id").alias("_rb")).agg(F.count("*").alias("_n_rates"))
    versions = profile_plans(profiles, plans).join(n_rates, F.col("bundle_id") == F.col("_rb"), "left")
    closed = versions.select("_p_pid", "eff_dttm", F.timestamp_add("MICROSECOND", F.lit(1), "x_dttm").alias("_end"), F.coalesce("_n_rates", F.lit(0)).alias("_n_rates"))
    counted = closed.where(F.col("eff_dttm") < F.col("_end")).groupBy("_p_pid", "eff_dttm", "_end").agg(F.count("*").alias("_n"), F.sum("_n_rates").alias("_r"))
    known = profiles.groupBy(F.col("profile").alias("_p_pid")).agg(F.count("sim").alias("n_sims"))
    always = known.select("_p_pid", beginning().alias("eff_dttm"), F.lit(None).cast("timestamp_ntz").alias("_end"), F.lit(0).alias("_n"), F.lit(0).alias("_r"), "n_sims")
    return written_once(
        segments(
            counted.withColumn("n_sims", F.lit(0)).unionByName(always), "_p_pid", "eff_dttm", "_end",
            F.sum("_n").alias("n_versions"), F.sum("_r").alias("n_rated"), F.max("n_sims").alias("n_sims"),
        ),
        "pricing-segments",
    )


def _in_segment(usage: DataFrame, cut: DataFrame, how: str) -> DataFrame:
    """Usage with the segment of its profile id and time; without a time, with the first one."""
    when = F.coalesce(usage.evt_dttm, beginning())
    return usage.join(cut, (usage.pid == cut._p_pid) & (when >= cut.segment_start) & (cut.segment_end.isNull() | (when < cut.segment_end)), how)


def rated_fanout_histogram(usage, profiles, plans, rates) -> DataFrame:
    """How many usage rows are charged 0, 1, 2, ... times."""
    found = _in_segment(usage, _pricing_segments(profiles, plans, rates), "left")
    times = F.when(F.col("evt_dttm").isNull(), F.lit(0)).otherwise(F.coalesce("n_rated", F.lit(0)))
    return found.groupBy(times.cast("long").alias("rated_rows_per_event")).agg(F.count("*").alias("n_events"))


def unrated_usage(usage, profiles, plans, rates) -> DataFrame:
    """Usage that no rate prices, by the first reason it fails."""
    found = _in_segment(usage, _pricing_segments(profiles, plans, rates), "left")
    reason = (
        F.when(F.col("pid").isNull(), "null_pid")
        .when(F.col("_p_pid").isNull(), "unknown_pid")
        .when(F.col("n_sims") == 0, "null_sim")
        .when(F.col("evt_dttm").isNull(), "null_time")
        .when(F.col("n_versions") == 0, "no_plan")
        .when(F.col("n_rated") == 0, "no_rate")
    )
    failed = found.select(reason.alias("reason"), "mb").where(F.col("reason").isNotNull())
    return failed.groupBy("reason").agg(F.count("*").alias("n_rows"), nan_sum(F.col("mb")).alias("total_mb"))


def asof_cost_by_currency(usage, profiles, plans, rates) -> DataFrame:
    """Cost per currency charging each (usage row, profile row) pair under one version.

    The version in force is the latest-starting one with eff <= t < end (open
    ends apply), then latest update, then smallest bundle. It changes only where
    a version starts or ends, so each SIM's time is cut there once.
    """
    p, r = _profiles(profiles), _rates(rates)
    chain = p.join(plans_in_force(plans), p.sim == F.col("asset_id")).join(r, F.col("bundle_id") == r._r_bundle)
    priced = _in_segment(usage, _dimension_side(chain.select("_p_pid", "segment_start", "segment_end", "rt_amt", "curr_cd")), "inner")
    return priced.where(F.col("evt_dttm").isNotNull()).groupBy("curr_cd").agg(
        F.count("*").alias("n_rated_rows"), nan_sum(F.col("mb") * F.col("rt_amt")).alias("total_cost")
    )


def _again(key: Column) -> Column:
    """The same text as an expression, so that grouping by it shuffles sums again and Spark may split a hot key in the join before."""
    return F.concat(key, F.lit(""))


def sid_profile_mismatch(usage: DataFrame, profiles: DataFrame) -> DataFrame:
    """Usage whose recorded SIM differs from the SIM its profile is installed on."""
    pairs = usage_with_profile(usage, profiles)
    disagree = F.col("sim").isNotNull() & (F.col("sid").isNull() | (F.col("sid") != F.col("sim")))
    return (
        pairs.where(disagree)
        .groupBy("sid", _again(F.col("pid")).alias("pid"), F.col("sim").alias("profile_sim"))
        .agg(F.count("*").alias("n_pairs"), nan_sum(F.col("mb")).alias("total_mb"))
    )


def usage_outside_installation(usage: DataFrame, profiles: DataFrame) -> DataFrame:
    """Profiles with usage at times when none of their installations was active."""
    held = profiles.where(F.col("start_ts").isNotNull()).select(
        F.col("profile").alias("_p_pid"), "start_ts", F.timestamp_add("MICROSECOND", F.lit(1), "end_ts").alias("_end"), F.lit(1).alias("_n")
    )
    always = profiles.select(F.col("profile").alias("_p_pid"), beginning().alias("start_ts"), F.lit(None).cast("timestamp_ntz").alias("_end"), F.lit(0).alias("_n"))
    windows = held.where(F.col("_end").isNull() | (F.col("start_ts") < F.col("_end"))).union(always).distinct()
    cut = written_once(segments(windows, "_p_pid", "start_ts", "_end", F.max("_n").alias("installed")), "installation-segments")
    found = _in_segment(usage.where(F.col("evt_dttm").isNotNull()), cut, "inner")
    outside = F.when(F.col("installed") == 0, F.col("evt_dttm"))
    return (
        found.groupBy(_again(F.col("pid")).alias("pid"))
        .agg(
            F.count(outside).alias("n_outside"),
            F.count("*").alias("n_usage"),
            F.min(outside).alias("first_outside"),
            F.max(outside).alias("last_outside"),
        )
        .where(F.col("n_outside") > 0)
    )


def repaired_usage(usage: DataFrame, profiles: DataFrame) -> DataFrame:
    """All usage rows, with the profile found through the SIM where the delivered one is missing or unknown.

    delivered_pid keeps what was delivered. pid_status is 'delivered' for a known
    profile, 'recovered' if exactly one profile was installed on the SIM at that time,
    'ambiguous' if there were several (pid stays), and 'unresolved' if there was none.
    """
    known = profiles.select(F.col("profile").alias("_known")).distinct()
    windows = profiles.where(F.col("sim").isNotNull() & F.col("start_ts").isNotNull() & (F.col("end_ts").isNull() | (F.col("start_ts") < F.col("end_ts"))))
    installed = segments(windows, "sim", "start_ts", "end_ts", F.min("profile").alias("_first"), F.max("profile").alias("_last"))
    named = usage.join(known, usage.pid == known._known, "left")
    when = F.col("evt_dttm")
    held = (when >= F.col("segment_start")) & (F.col("segment_end").isNull() | (when < F.col("segment_end")))
    # Rows that need no profile are dealt out by their time, so that no task gets all usage of a busy SIM.
    unknown = F.col("_known").isNull()
    places = written_once(installed.withColumn("_dealt", beginning()), "installed-profiles")
    sought = (F.when(unknown, F.col("sid")) == F.col("sim")) & (F.coalesce(F.when(~unknown, when), beginning()) == F.col("_dealt"))
    found = named.join(places, sought & held, "left")
    one = F.col("_first") == F.col("_last")
    status = F.when(F.col("_known").isNotNull(), "delivered").when(F.col("_first").isNull(), "unresolved").when(one, "recovered").otherwise("ambiguous")
    repaired = found.withColumns({"delivered_pid": F.col("pid"), "pid_status": status, "pid": F.when(one, F.col("_first")).otherwise(F.col("pid"))})
    return repaired.select(*usage.columns, "delivered_pid", "pid_status")


def compared_bills(first: DataFrame, corrected: DataFrame) -> DataFrame:
    """Rated rows and cost per SIM, month and currency in two states of the same bill.

    Every combination that either state has is there; NULL is a currency of its own.
    """
    both = first.withColumn("_first", F.lit(True)).unionByName(corrected.withColumn("_first", F.lit(False)))
    old = F.col("_first")
    return both.groupBy("sim", month_start(F.col("evt_dttm")).alias("month"), "curr_cd").agg(
        F.count(F.when(old, 1)).alias("first_rows"), nan_sum(F.when(old, F.col("cost"))).alias("first_cost"),
        F.count(F.when(~old, 1)).alias("corrected_rows"), nan_sum(F.when(~old, F.col("cost"))).alias("corrected_cost"),
    )


def _micros(ts):
    return F.timestamp_diff("MICROSECOND", epoch_ntz(), ts)


def _chosen_segments(profiles: DataFrame, plans: DataFrame) -> DataFrame:
    """All of time for each profile id, with the one SIM and bundle (NULL if none) that count there."""
    held = profiles.where(F.col("sim").isNotNull()).select("profile", "sim", "start_ts", "end_ts").distinct()
    rank = F.struct(F.lit(0).alias("elsewhen"), (-_micros(F.col("start_ts"))).alias("started"), "sim")
    covering = held.where(F.col("start_ts").isNotNull()).select("profile", F.col("start_ts").alias("_from"), F.timestamp_add("MICROSECOND", F.lit(1), "end_ts").alias("_to"), rank.alias("rank"))
    late = F.struct(F.lit(1).alias("elsewhen"), F.coalesce(-_micros(F.col("start_ts")), F.lit(2**62)).alias("started"), "sim")
    always = held.select("profile", beginning().alias("_from"), F.lit(None).cast("timestamp_ntz").alias("_to"), late.alias("rank"))
    windows = covering.where(F.col("_to").isNull() | (F.col("_from") < F.col("_to"))).union(always)
    installed = segments(windows, "profile", "_from", "_to", F.min("rank")["sim"].alias("sim")).toDF("_p_pid", "_start", "_end", "sim")
    # Every SIM also has a version without a bundle, which any real one replaces.
    none = held.select(F.col("sim").alias("asset_id"), beginning().alias("eff_dttm")).distinct()
    in_force = plans_in_force(plans.select("asset_id", "bundle_id", "eff_dttm", "x_dttm", "upd_dttm").unionByName(none, allowMissingColumns=True))
    overlap = (F.col("_end").isNull() | (F.col("segment_start") < F.col("_end"))) & (F.col("segment_end").isNull() | (F.col("_start") < F.col("segment_end")))
    both = installed.join(in_force, (F.col("sim") == F.col("asset_id")) & overlap)
    return both.select("_p_pid", "sim", "bundle_id", F.greatest("_start", "segment_start").alias("segment_start"), F.least("_end", "segment_end").alias("segment_end"))


def priority_rated_usage(usage, profiles, plans, rates) -> DataFrame:
    """Price each usage row once, under a single chosen installation, version and rate row.

    * Installation: among profile rows of the event's pid with a SIM, one whose
      window covers the event is preferred, then the latest start, then the
      smallest SIM.
    * Version: the SIM's one in force with half-open windows (eff <= t < end, open
      ends apply), latest start, then latest update, then smallest bundle.
    * Rate row of that bundle: it must apply to the event -- technology
      (trimmed, lower-cased; NULL means any), both network codes (NULL means
      any) and validity dates (NULL bound means open) -- and the lowest
      ``prio_nbr`` wins (NULL last), then the most specific row (most of
      technology, cc1, cc2 given), then the latest start date, then the
      lowest amount.

    Every usage row is returned once, and repeated profile, plan and rate rows change
    nothing. What stays without a rate has a ``reason``: ``no_sim``, ``no_plan`` or
    ``no_rate``. An event without a time has no plan.
    """
    chosen = written_once(_chosen_segments(profiles, plans), "chosen-segments")
    specific = F.col("tech_cd").isNotNull().cast("int") + F.col("cc1").isNotNull().cast("int") + F.col("cc2").isNotNull().cast("int")
    order = [F.col("prio_nbr").isNull(), F.col("prio_nbr"), -specific, F.col("beg_dttm").isNull(), -F.datediff("beg_dttm", F.lit("1970-01-01")), F.col("rt_amt").isNull(), F.col("rt_amt"), F.col("curr_cd")]
    ranked = F.struct(*(x.alias(f"by{k}") for k, x in enumerate(order)), "prio_nbr", "rt_amt", "curr_cd", tech_norm(F.col("tech_cd")).alias("tech"), "cc1", "cc2", "beg_dttm", "end_dttm")
    cards = rates.select("bundle_id", ranked.alias("rate")).distinct().groupBy(F.col("bundle_id").alias("_r_bundle")).agg(F.sort_array(F.collect_list("rate")).alias("_rates"))
    day, tech = event_date(F.col("evt_dttm")), tech_norm(F.col("tech"))

    def applies(rate: Column) -> Column:
        same = lambda name, value: rate[name].isNull() | F.coalesce(rate[name] == value, F.lit(False))
        return same("tech", tech) & same("cc1", F.col("cc1")) & same("cc2", F.col("cc2")) & (rate["beg_dttm"].isNull() | (day >= rate["beg_dttm"])) & (rate["end_dttm"].isNull() | (day <= rate["end_dttm"]))

    found = _in_segment(usage, chosen, "left").join(cards, F.col("bundle_id") == F.col("_r_bundle"), "left")
    priced = found.withColumn("_rate", F.get(F.filter("_rates", applies), F.lit(0)))
    reason = F.when(F.col("sim").isNull(), "no_sim").when(F.col("bundle_id").isNull(), "no_plan").when(F.col("_rate").isNull(), "no_rate")
    return priced.select(*USAGE_OUT, "sim", "bundle_id", "_rate.prio_nbr", "_rate.rt_amt", "_rate.curr_cd", reason.alias("reason"), (F.col("mb") * F.col("_rate.rt_amt")).alias("cost"))


def invoice_sessions(usage: DataFrame, profiles: DataFrame, plans: DataFrame, rates: DataFrame) -> DataFrame:
    """Every usage session once, with its price and status: billed, or the first reason why not."""
    priced = priority_rated_usage(repaired_usage(deduplicate(usage), profiles), profiles, plans, rates)
    amount = F.col("cost").isNotNull() & ~F.isnan("cost")
    return priced.withColumn("status", F.coalesce("reason", F.when(amount, "billed").otherwise("no_amount"))).drop("reason")


def invoice_lines(sessions: DataFrame) -> DataFrame:
    """Sessions, MB and amount per month, SIM, bundle, currency and status."""
    keys = [month_start(F.col("evt_dttm")).alias("month"), "sim", "bundle_id", "curr_cd", "status"]
    return sessions.groupBy(*keys).agg(
        F.count("*").alias("n_sessions"), clean_sum(F.col("mb")).alias("total_mb"), nan_sum(F.when(F.col("status") == "billed", F.col("cost"))).alias("amount")
    )


def spend_limit_alerts(rated: DataFrame, limit: float = 50) -> DataFrame:
    """When each SIM's spending within a month and currency first exceeds the limit.

    crossed_at is that moment, spend_then the sum up to and including it, and
    month_spend the whole month's sum. Hours are summed first, and instants only
    within their hour, so that no task gets all usage of a busy SIM.
    """
    group = ["sim", "month", "curr_cd"]
    moments = (
        rated.where(F.col("cost").isNotNull() & ~F.isnan("cost"))
        .groupBy("sim", month_start(F.col("evt_dttm")).alias("month"), "curr_cd", hour_start(F.col("evt_dttm")).alias("hour"), "evt_dttm")
        .agg(F.sum("cost").alias("cost"))
    )
    within = Window.partitionBy(*group, "hour").orderBy("evt_dttm")
    summed = moments.withColumn("_so_far", F.sum("cost").over(within)).withColumns({"_peak": F.max("_so_far").over(within), "_last": F.lead("evt_dttm").over(within).isNull()})
    running = written_once(summed.drop("cost"), "running-spend")
    peaks = running.where("_last").select(*group, "hour", F.col("_so_far").alias("_sum"), "_peak")
    hours = Window.partitionBy(*group).orderBy("hour")
    before = F.coalesce(F.sum("_sum").over(hours.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    crossed = peaks.withColumn("_before", before).withColumn("_all", F.sum("_sum").over(Window.partitionBy(*group))).where(F.col("_before") + F.col("_peak") > limit)
    first = crossed.groupBy(*group).agg(F.min(F.struct("hour", "_before", "_all")).alias("_first")).select(*(F.col(x).alias(f"_{x}") for x in group), "_first.*")
    same = (F.col("sim") == F.col("_sim")) & (F.col("month") == F.col("_month")) & F.col("curr_cd").eqNullSafe(F.col("_curr_cd"))
    at = running.join(first.withColumnRenamed("hour", "_hour"), same & (F.col("hour") == F.col("_hour"))).where(F.col("_before") + F.col("_so_far") > limit)
    best = at.groupBy(*group).agg(F.min(F.struct("evt_dttm", (F.col("_before") + F.col("_so_far")).alias("spend"), "_all")).alias("_at"))
    return best.select(*group, F.col("_at.evt_dttm").alias("crossed_at"), F.col("_at.spend").alias("spend_then"), F.col("_at._all").alias("month_spend"))


__all__ = [
    "asof_cost_by_currency",
    "compared_bills",
    "cost_breakdown",
    "cost_by_bundle",
    "cost_by_day",
    "cost_by_sim",
    "dedup_total_cost",
    "expired_rate_charges",
    "invoice_lines",
    "invoice_sessions",
    "monthly_cost_by_currency",
    "pricing_chain",
    "priority_rated_usage",
    "profile_plans",
    "rate_usage",
    "rated_fanout_histogram",
    "rated_usage",
    "repaired_usage",
    "sid_profile_mismatch",
    "spend_limit_alerts",
    "total_cost",
    "unrated_usage",
    "usage_outside_installation",
    "usage_with_plan",
    "usage_with_profile",
]
