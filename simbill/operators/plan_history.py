"""Validity-window analysis of plan history and profile installations.

Window functions run per SIM (or per profile) over *distinct* versions:
exact re-sent copies are first counted with a map-side aggregate, so a key
flooded with copies still reaches its window task as a handful of rows. The
copies are restored afterwards where a report lists every input row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from simbill.functions import epoch_ntz, month_start, trimmed

# Stand-in for an open end (NULL) when taking the latest end of earlier rows.
def open_end() -> Column:
    return F.to_timestamp_ntz(F.lit("9999-12-31 23:59:59.999999"))


def _ntz(value: dt.datetime | str) -> Column:
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.to_timestamp_ntz(F.lit(text))


def _valid_windows(df: DataFrame, start: str, end: str) -> DataFrame:
    """Drop rows without a start and rows whose end is before their start."""
    return df.where(F.col(start).isNotNull() & (F.col(end).isNull() | (F.col(end) >= F.col(start))))


def _flag_overlaps(df: DataFrame, key: str, start: str, end: str, tiebreak: Column) -> DataFrame:
    """Flag each row that starts at ('touch') or before ('overlap') an earlier row's end.

    ``df`` must hold distinct rows with a copy count ``_n``. The first copy of a
    row is judged against the latest end of all earlier distinct rows; every
    further copy also sees the first copy's own end, hence the second test.
    """
    order = [F.col(start).asc(), F.col(end).asc_nulls_last(), tiebreak]
    w = Window.partitionBy(key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    own_end = F.coalesce(F.col(end), open_end())
    prev = F.max(own_end).over(w)
    flagged = df.withColumn("_prev", prev).withColumn(
        "_prev_copy", F.greatest(F.coalesce(F.col("_prev"), own_end), own_end)
    )

    def kind(latest: Column) -> Column:
        return F.when(latest == F.col(start), F.lit("touch")).when(latest > F.col(start), F.lit("overlap"))

    first = flagged.select("*", kind(F.col("_prev")).alias("kind"), F.lit(1).alias("_times"))
    copies = flagged.where(F.col("_n") > 1).select(
        "*", kind(F.col("_prev_copy")).alias("kind"), (F.col("_n") - 1).alias("_times")
    )
    both = first.unionByName(copies).where(F.col("kind").isNotNull())
    # Restore repeated input rows: one output row per flagged copy.
    return both.withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_times").cast("int")))).drop(
        "_prev", "_prev_copy", "_times", "_i", "_n"
    )


def plan_overlaps(plans: DataFrame) -> DataFrame:
    """Plan versions of a SIM starting at or before the end of an earlier version."""
    distinct = _valid_windows(plans, "eff_dttm", "x_dttm").groupBy("asset_id", "eff_dttm", "x_dttm", "bundle_id").agg(
        F.count("*").alias("_n")
    )
    out = _flag_overlaps(distinct, "asset_id", "eff_dttm", "x_dttm", F.col("bundle_id").asc())
    return out.select("asset_id", "eff_dttm", "x_dttm", "bundle_id", "kind")


def profile_overlaps(profiles: DataFrame) -> DataFrame:
    """Installations of a profile starting at or before the end of an earlier one."""
    distinct = _valid_windows(profiles, "start_ts", "end_ts").groupBy("profile", "start_ts", "end_ts", "sim").agg(
        F.count("*").alias("_n")
    )
    out = _flag_overlaps(distinct, "profile", "start_ts", "end_ts", F.col("sim").asc_nulls_last())
    return out.select("profile", "sim", "start_ts", "end_ts", "kind")


def rate_rule_conflicts(rates: DataFrame) -> DataFrame:
    """Rate rows that make a priority-based price ambiguous.

    Rows of one bundle with the same technology (trimmed, lower-cased), network
    codes and priority compete for the same events; a row is flagged when its
    validity starts on ('touch') or before ('overlap') the end of an earlier
    such row. NULL validity bounds are open; inverted windows are skipped.
    """
    rules = rates.select(
        "bundle_id",
        F.lower(trimmed(F.col("tech_cd"))).alias("tech_cd"),
        "cc1",
        "cc2",
        "prio_nbr",
        F.coalesce(F.col("beg_dttm"), F.lit("0001-01-01").cast("date")).cast("timestamp_ntz").alias("_start"),
        F.col("end_dttm").cast("timestamp_ntz").alias("_end"),
        "beg_dttm",
        "end_dttm",
    ).where(F.col("_end").isNull() | (F.col("_end") >= F.col("_start")))
    rule = F.to_json(F.struct("bundle_id", "tech_cd", "cc1", "cc2", "prio_nbr")).alias("_rule")
    distinct = rules.groupBy(rule, "bundle_id", "tech_cd", "cc1", "cc2", "prio_nbr", "_start", "_end", "beg_dttm", "end_dttm").agg(
        F.count("*").alias("_n")
    )
    out = _flag_overlaps(distinct, "_rule", "_start", "_end", F.col("_start").asc())
    return out.select("bundle_id", "tech_cd", "cc1", "cc2", "prio_nbr", "beg_dttm", "end_dttm", "kind")


def plan_gaps(plans: DataFrame) -> DataFrame:
    """Stretches between a SIM's versions where no version is in force."""
    distinct = _valid_windows(plans, "eff_dttm", "x_dttm").select("asset_id", "eff_dttm", "x_dttm").distinct()
    w = (
        Window.partitionBy("asset_id")
        .orderBy(F.col("eff_dttm").asc(), F.col("x_dttm").asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    latest = F.max(F.coalesce(F.col("x_dttm"), open_end())).over(w)
    return (
        distinct.withColumn("_latest", latest)
        .where(F.col("_latest").isNotNull() & (F.col("eff_dttm") > F.col("_latest")))
        .select("asset_id", F.col("_latest").alias("gap_start"), F.col("eff_dttm").alias("gap_end"))
        .distinct()
    )


def merged_plan_intervals(plans: DataFrame) -> DataFrame:
    """Maximal continuous intervals of each SIM's versions on the same bundle."""
    distinct = _valid_windows(plans, "eff_dttm", "x_dttm").groupBy("asset_id", "bundle_id", "eff_dttm", "x_dttm").agg(
        F.count("*").alias("_n")
    )
    order = [F.col("eff_dttm").asc(), F.col("x_dttm").asc_nulls_last()]
    part = Window.partitionBy("asset_id", "bundle_id").orderBy(*order)
    prev_end = F.max(F.coalesce(F.col("x_dttm"), open_end())).over(part.rowsBetween(Window.unboundedPreceding, -1))
    starts = distinct.withColumn(
        "_new", F.when(prev_end.isNull() | (F.col("eff_dttm") > prev_end), F.lit(1)).otherwise(F.lit(0))
    )
    numbered = starts.withColumn("_grp", F.sum("_new").over(part.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("asset_id", "bundle_id", "_grp").agg(
        F.min("eff_dttm").alias("start_ts"),
        F.when(F.max(F.col("x_dttm").isNull().cast("int")) == 1, F.lit(None).cast("timestamp_ntz"))
        .otherwise(F.max("x_dttm"))
        .alias("end_ts"),
        F.sum("_n").alias("n_versions"),
    ).drop("_grp")


def bundle_transitions(plans: DataFrame) -> DataFrame:
    """Moves between bundles from one version to the next, per SIM."""
    raw_cols = ["asset_id", "bundle_id", "eff_dttm", "x_dttm", "why_cd", "upd_dttm"]
    versions = plans.where(F.col("eff_dttm").isNotNull()).select(*raw_cols).distinct()
    w = Window.partitionBy("asset_id").orderBy(
        F.col("eff_dttm").asc(), F.col("x_dttm").asc_nulls_last(), F.col("bundle_id").asc()
    )
    moves = versions.select("asset_id", F.lag("bundle_id").over(w).alias("from_bundle"), F.col("bundle_id").alias("to_bundle"))
    return (
        moves.where(F.col("from_bundle").isNotNull())
        .groupBy("from_bundle", "to_bundle")
        .agg(F.count("*").alias("n_transitions"), F.countDistinct("asset_id").alias("n_sims"))
    )


def plan_change_reasons(plans: DataFrame) -> DataFrame:
    """Monthly version counts per change reason, spelling variants merged."""
    return (
        plans.where(F.col("eff_dttm").isNotNull())
        .groupBy(month_start(F.col("eff_dttm")).alias("month"), F.lower(trimmed(F.col("why_cd"))).alias("reason"))
        .agg(F.count("*").alias("n_versions"), F.countDistinct("asset_id").alias("n_sims"))
    )


def plans_as_of(plans: DataFrame, as_of: dt.datetime | str = "2025-11-01 00:00:00") -> DataFrame:
    """Plan versions in force at ``as_of`` (eff <= t < end, open ends apply)."""
    t = _ntz(as_of)
    live = (
        plans.where(
            F.col("eff_dttm").isNotNull()
            & (F.col("eff_dttm") <= t)
            & (F.col("x_dttm").isNull() | (t < F.col("x_dttm")))
        )
        .select("asset_id", "bundle_id", "eff_dttm", "x_dttm")
        .distinct()
    )
    return live.withColumn("n_in_force", F.count("*").over(Window.partitionBy("asset_id")))


def sims_without_usage(
    plans: DataFrame,
    usage: DataFrame,
    period_start: dt.datetime | str = "2025-09-01 00:00:00",
    period_end: dt.datetime | str = "2025-12-01 00:00:00",
) -> DataFrame:
    """SIMs with a plan touching the period but no usage row at all."""
    ps, pe = _ntz(period_start), _ntz(period_end)
    touching = plans.where(
        F.col("eff_dttm").isNotNull() & (F.col("eff_dttm") < pe) & (F.col("x_dttm").isNull() | (F.col("x_dttm") >= ps))
    )
    per_sim = touching.groupBy("asset_id").agg(
        F.count("*").alias("n_versions"),
        F.max(F.struct(F.col("eff_dttm"), (-F.col("bundle_id")).alias("neg_bundle"))).alias("_last"),
    )
    # Distinct SIMs of the usage feed: a map-side distinct shrinks a hot SIM to
    # one row per partition before the anti join.
    used = usage.where(F.col("sid").isNotNull()).select(F.col("sid").alias("_sid")).distinct()
    return per_sim.join(used, per_sim.asset_id == used._sid, "left_anti").select(
        "asset_id", "n_versions", (-F.col("_last.neg_bundle")).alias("last_bundle_id")
    )


def inverted_windows(plans: DataFrame, profiles: DataFrame, rates: DataFrame) -> DataFrame:
    """Validity windows ending strictly before they start, in all three dimensions."""

    def inverted(df, table, key, start, end):
        return (
            df.where(F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(end) < F.col(start)))
            .select(
                F.lit(table).alias("table_name"),
                F.col(key).cast("string").alias("key_value"),
                F.col(start).cast("timestamp_ntz").alias("window_start"),
                F.col(end).cast("timestamp_ntz").alias("window_end"),
            )
        )

    rows = (
        inverted(plans, "sim_card_plan_history", "asset_id", "eff_dttm", "x_dttm")
        .unionByName(inverted(profiles, "profile_installation", "profile", "start_ts", "end_ts"))
        .unionByName(inverted(rates, "rate_card", "bundle_id", "beg_dttm", "end_dttm"))
    )
    return rows.groupBy("table_name", "key_value", "window_start", "window_end").agg(F.count("*").alias("n_rows"))


def merge_plan_updates(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert plan versions keyed by (SIM, version start); the newest update wins.

    Per key the surviving row has the greatest ``upd_dttm`` (NULL lowest); on a
    tie the update row wins, then the smallest bundle, then the earliest end
    (NULL last), then ``why_cd`` (NULL last). Rows without a start are never
    merged and pass through as delivered. The choice is one ``min`` over a
    struct of preference fields, pre-aggregated map-side.
    """
    cols = base.columns
    both = base.withColumn("_src", F.lit(0)).unionByName(updates.select(*cols).withColumn("_src", F.lit(1)))
    keyed = both.where(F.col("eff_dttm").isNotNull())
    loose = both.where(F.col("eff_dttm").isNull()).select(*cols)
    upd_us = F.timestamp_diff("MICROSECOND", epoch_ntz(), F.col("upd_dttm"))
    pref = F.struct(
        F.col("upd_dttm").isNull().alias("a"),
        (-upd_us).alias("b"),
        (-F.col("_src")).alias("c"),
        F.col("bundle_id").alias("d"),
        F.col("x_dttm").isNull().alias("e"),
        F.col("x_dttm").alias("f"),
        F.col("why_cd").isNull().alias("g"),
        F.col("why_cd").alias("h"),
        *[F.col(c).alias(f"_v_{c}") for c in cols if c not in ("asset_id", "eff_dttm")],
    )
    best = keyed.groupBy("asset_id", "eff_dttm").agg(F.min(pref).alias("_best"))
    merged = best.select(*[F.col(c) if c in ("asset_id", "eff_dttm") else F.col(f"_best._v_{c}").alias(c) for c in cols])
    return merged.unionByName(loose)
