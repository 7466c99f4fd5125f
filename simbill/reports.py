"""Runnable jobs: each takes a Spark session and a landing folder of raw feeds.

These are the entry points a scheduler calls. Each reads the raw Parquet
feeds it needs, converts them with the load rules (so results match what the
typed tables hold), runs one operator and returns its result DataFrame.
Jobs that store tables write under a fresh folder in the cluster's shared
working area (``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

import datetime as dt
from secrets import token_bytes

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simbill.operators import audits, conform, duplicates, graph, lines, models, plan_history, pseudonyms, quantiles, rating, segments, sketches, stays, usage
from simbill.functions import clean_sum, tech_norm
from simbill.plans import loads
from simbill.schemas import ALL_FEEDS, LATE_USAGE, PLAN_HISTORY, PLAN_UPDATES, PROFILES, RATE_CARD, USAGE
from simbill.session import new_work_dir
from simbill.sources import raw as raw_source
from simbill.sources.tables import TableStore

LOADED_AT = dt.datetime(2024, 2, 1)


# ---------------------------------------------------------------- inputs


def usage_rows(spark: SparkSession, landing: str, feed: str = USAGE, present: tuple[str, ...] = ()) -> DataFrame:
    """Typed usage rows; ``present`` drops rows whose raw field is NULL.

    The NULL test runs on the raw field, before conversion, so it is pushed to
    the Parquet scan.
    """
    raw = raw_source.read_raw(spark, landing, feed)
    for name in present:
        raw = raw.where(F.col(name).isNotNull())
    return conform.usage_rows(raw, table=feed)


# Rows that pricing can ever match: a profile id and an event time.
PRICEABLE = ("pid", "evt_dttm")


def profile_rows(spark: SparkSession, landing: str) -> DataFrame:
    return conform.profile_rows(raw_source.read_raw(spark, landing, PROFILES), LOADED_AT, strict=False)


def plan_rows(spark: SparkSession, landing: str, feed: str = PLAN_HISTORY) -> DataFrame:
    return conform.plan_rows(raw_source.read_raw(spark, landing, feed), LOADED_AT, strict=False, table=feed)


def rate_rows(spark: SparkSession, landing: str) -> DataFrame:
    return conform.rate_rows(raw_source.read_raw(spark, landing, RATE_CARD), LOADED_AT, strict=False)


def _dims(spark, landing):
    return profile_rows(spark, landing), plan_rows(spark, landing), rate_rows(spark, landing)


def _store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, new_work_dir(spark, label))


# ---------------------------------------------------------------- usage reports


def top_sim(spark, landing):
    return usage.top_sim(usage_rows(spark, landing))


def top_sims(spark, landing):
    return usage.top_sims(usage_rows(spark, landing), n=10)


def usage_by_sim(spark, landing):
    return usage.usage_by_sim(usage_rows(spark, landing))


def count_3g_events(spark, landing):
    return usage.count_tech_events(usage_rows(spark, landing), "3g")


def daily_usage(spark, landing):
    return usage.daily_usage(usage_rows(spark, landing))


def hourly_usage(spark, landing):
    return usage.hourly_usage(usage_rows(spark, landing))


def daily_usage_by_tech(spark, landing):
    return usage.daily_usage_by_tech(usage_rows(spark, landing))


def usage_by_tech(spark, landing):
    return usage.usage_by_tech(usage_rows(spark, landing))


def usage_by_apn(spark, landing):
    return usage.usage_by_apn(usage_rows(spark, landing))


def usage_by_network(spark, landing):
    return usage.usage_by_network(usage_rows(spark, landing))


def tech_spellings(spark, landing):
    return usage.tech_spellings(usage_rows(spark, landing))


def active_sims_per_day(spark, landing):
    return usage.active_sims_per_day(usage_rows(spark, landing))


def approx_active_sims_per_day(spark, landing):
    return usage.approx_active_sims_per_day(usage_rows(spark, landing))


def sim_activity_summary(spark, landing):
    return usage.sim_activity_summary(usage_rows(spark, landing))


def monthly_sim_usage(spark, landing):
    return usage.monthly_sim_usage(usage_rows(spark, landing))


def load_latency_by_day(spark, landing):
    return usage.load_latency_by_day(usage_rows(spark, landing))


def top_sims_per_day(spark, landing):
    return usage.top_sims_per_day(usage_rows(spark, landing), k=3)


def daily_usage_spikes(spark, landing):
    return usage.daily_usage_spikes(usage_rows(spark, landing))


def usage_by_feed(spark, landing):
    return duplicates.usage_by_feed(usage_rows(spark, landing))


def usage_percentiles_by_tech(spark, landing):
    u = usage_rows(spark, landing).withColumn("tech_norm", tech_norm(F.col("tech")))
    out = quantiles.exact_percentiles(u, "tech_norm", "mb", (0.5, 0.95))
    return out.select("tech_norm", "n_values", F.col("p50").alias("p50_mb"), F.col("p95").alias("p95_mb"), F.col("max_value").alias("max_mb"))


def approx_mb_quantiles_by_tech(spark, landing):
    u = usage_rows(spark, landing).withColumn("tech_norm", tech_norm(F.col("tech")))
    out = quantiles.approx_percentiles(u, "tech_norm", "mb", (0.5, 0.95), accuracy=10_000)
    return out.select("tech_norm", "n_values", F.col("p50").alias("p50_mb"), F.col("p95").alias("p95_mb"))


def approx_heavy_sims(spark, landing):
    return sketches.heavy_hitters(usage_rows(spark, landing), phi=0.01, k=2000)


def usage_sample_by_day(spark, landing, fraction: float = 0.01, seed: int = 20251201):
    """A repeatable Bernoulli sample: a hash of seed, file and row number keeps each row with ``fraction``, however files are split."""
    rows = raw_source.read_raw(spark, landing, USAGE)
    drawn = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_path", "_metadata.row_index"), F.lit(1 << 30))
    return conform.usage_rows(rows.where(drawn < int(fraction * (1 << 30))))


def usage_forecast(spark, landing):
    return models.usage_forecast(usage_rows(spark, landing))


def sim_usage_segments(spark, landing):
    return models.sim_usage_segments(usage_rows(spark, landing))


def restated_daily_usage(spark, landing):
    """Daily usage over both deliveries, each session counted once."""
    both = usage_rows(spark, landing).withColumn("_late", F.lit(False)).unionByName(
        usage_rows(spark, landing, LATE_USAGE).withColumn("_late", F.lit(True))
    )
    sessions = both.groupBy(*duplicates.dedup_key_columns()).agg(F.min("_late").alias("_only_late"))
    return (
        sessions.where(F.col("evt_dttm").isNotNull())
        .groupBy(F.to_date("evt_dttm").alias("event_date"))
        .agg(
            F.count("*").alias("n_events"),
            clean_sum(F.col("mb")).alias("total_mb"),
            clean_sum(F.when(F.col("_only_late"), F.col("mb"))).alias("late_mb"),
        )
    )


def roaming_stays(spark, landing):
    return stays.roaming_stays(usage_rows(spark, landing, present=("sid", "evt_dttm", "cc1")))


def sim_cohort_retention(spark, landing):
    return usage.cohort_retention(plan_rows(spark, landing), usage_rows(spark, landing, present=("sid", "evt_dttm")))


# ---------------------------------------------------------------- duplicates


def duplicate_groups(spark, landing):
    return duplicates.duplicate_groups(usage_rows(spark, landing))


def duplicate_summary(spark, landing):
    return duplicates.duplicate_summary(usage_rows(spark, landing))


def duplicate_conflicts(spark, landing):
    return duplicates.duplicate_conflicts(usage_rows(spark, landing))


def dedup_usage(spark, landing):
    """Deduplicate usage and store the result; returns the stored table."""
    store = _store(spark, "dedup_usage")
    store.write("usage_dedup", duplicates.deduplicate(usage_rows(spark, landing)))
    return store.read("usage_dedup")


def exact_duplicate_rows(spark, landing):
    feeds = {name: raw_source.read_raw(spark, landing, name) for name in ALL_FEEDS}
    return duplicates.exact_duplicate_rows(feeds)


# ---------------------------------------------------------------- pricing


def usage_with_profile(spark, landing):
    return rating.usage_with_profile(usage_rows(spark, landing, present=("pid",)), profile_rows(spark, landing))


def usage_with_plan(spark, landing):
    return rating.usage_with_plan(usage_rows(spark, landing, present=PRICEABLE), profile_rows(spark, landing), plan_rows(spark, landing))


def _rated(spark, landing):
    return rating.rated_usage(usage_rows(spark, landing, present=PRICEABLE), *_dims(spark, landing))


def rated_usage(spark, landing):
    return _rated(spark, landing)


def total_cost(spark, landing):
    return rating.total_cost(_rated(spark, landing))


def cost_breakdown(spark, landing):
    return rating.cost_breakdown(_rated(spark, landing))


def cost_by_day(spark, landing):
    return rating.cost_by_day(_rated(spark, landing))


def cost_by_sim(spark, landing):
    return rating.cost_by_sim(_rated(spark, landing))


def cost_by_bundle(spark, landing):
    return rating.cost_by_bundle(_rated(spark, landing))


def monthly_cost_by_currency(spark, landing):
    return rating.monthly_cost_by_currency(_rated(spark, landing))


def expired_rate_charges(spark, landing):
    return rating.expired_rate_charges(usage_rows(spark, landing, present=PRICEABLE), *_dims(spark, landing))


def dedup_total_cost(spark, landing):
    return rating.dedup_total_cost(usage_rows(spark, landing), *_dims(spark, landing))


def rated_fanout_histogram(spark, landing):
    return rating.rated_fanout_histogram(usage_rows(spark, landing), *_dims(spark, landing))


def unrated_usage(spark, landing):
    return rating.unrated_usage(usage_rows(spark, landing), *_dims(spark, landing))


def asof_cost_by_currency(spark, landing):
    return rating.asof_cost_by_currency(usage_rows(spark, landing, present=PRICEABLE), *_dims(spark, landing))


def rebill_after_corrections(spark, landing):
    """Cost per SIM, month and currency before and after the late usage and plan deliveries."""
    profiles, plans, rates = _dims(spark, landing)
    usage_then, late = usage_rows(spark, landing), usage_rows(spark, landing, LATE_USAGE)
    updates = plan_rows(spark, landing, PLAN_UPDATES)

    def bill(rows, changes):
        return rating.rated_usage(duplicates.deduplicate(rows), profiles, plan_history.merge_plan_updates(plans, changes), rates)

    return rating.compared_bills(bill(usage_then, updates.limit(0)), bill(usage_then.unionByName(late), updates))


def repair_usage_profiles(spark, landing):
    """Store usage with recovered profiles; returns the stored table."""
    store = _store(spark, "repair_usage_profiles")
    store.write("repaired_usage", rating.repaired_usage(usage_rows(spark, landing), profile_rows(spark, landing)))
    return store.read("repaired_usage")


def priority_rated_cost(spark, landing):
    return rating.priority_rated_usage(usage_rows(spark, landing), *_dims(spark, landing))


def monthly_invoice_run(spark, landing):
    """Store the invoice lines of every month, and the sessions left unbilled with the reason; returns the lines."""
    store = _store(spark, "monthly_invoice_run")
    store.write("sessions", rating.invoice_sessions(usage_rows(spark, landing), *_dims(spark, landing)))
    sessions = store.read("sessions")
    bill = [store.stage("invoice_lines", rating.invoice_lines(sessions)), store.stage("unbilled_sessions", sessions.where(F.col("status") != "billed"))]
    store.commit(bill)
    return store.read("invoice_lines")


def spend_limit_alerts(spark, landing, spend_limit: float = 50):
    return rating.spend_limit_alerts(_rated(spark, landing), spend_limit)


def silent_sim_risk(spark, landing):
    """Store each active SIM's risk to fall silent, and how accurate the risks were; returns the risks."""
    store = _store(spark, "silent_sim_risk")
    store.write("silence_risk", models.silence_risk(usage_rows(spark, landing, present=("sid", "evt_dttm"))))
    risks = store.read("silence_risk")
    store.write("silence_accuracy", models.silence_accuracy(risks))
    return risks.drop("base_risk")


def shareable_usage_export(spark, landing, key: bytes | None = None):
    """Store usage, profiles and plans with pseudonyms for SIMs and profiles; returns the exported usage.

    Exports made with the same key fit together. Without one a random key is used and forgotten.
    """
    key, store = key or token_bytes(32), _store(spark, "shareable_usage_export")
    hidden = lambda name, kind: pseudonyms.pseudonym(F.col(name), kind, key).alias(name)
    tables = {
        USAGE: usage_rows(spark, landing).withColumns({"sid": hidden("sid", "sim"), "pid": hidden("pid", "profile")}),
        PROFILES: profile_rows(spark, landing).drop("upd_dttm").withColumns({"sim": hidden("sim", "sim"), "profile": hidden("profile", "profile")}),
        PLAN_HISTORY: plan_rows(spark, landing).drop("crtd_dttm").withColumns({"asset_id": hidden("asset_id", "sim")}),
    }
    store.commit([store.stage(name, rows) for name, rows in tables.items()])
    return store.read(USAGE)


def sid_profile_mismatch(spark, landing):
    return rating.sid_profile_mismatch(usage_rows(spark, landing, present=("pid",)), profile_rows(spark, landing))


def usage_outside_installation(spark, landing):
    return rating.usage_outside_installation(usage_rows(spark, landing, present=PRICEABLE), profile_rows(spark, landing))


# ---------------------------------------------------------------- plan history and audits


def plan_overlaps(spark, landing):
    return plan_history.plan_overlaps(plan_rows(spark, landing))


def profile_overlaps(spark, landing):
    return plan_history.profile_overlaps(profile_rows(spark, landing))


def plan_gaps(spark, landing):
    return plan_history.plan_gaps(plan_rows(spark, landing))


def merged_plan_intervals(spark, landing):
    return plan_history.merged_plan_intervals(plan_rows(spark, landing))


def resolve_plan_history(spark, landing):
    """Store the plan history without overlaps; returns the stored table."""
    store = _store(spark, "resolve_plan_history")
    store.write("resolved_plan_history", segments.resolved_plans(plan_rows(spark, landing)))
    return store.read("resolved_plan_history")


def bundle_transitions(spark, landing):
    return plan_history.bundle_transitions(plan_rows(spark, landing))


def plan_change_reasons(spark, landing):
    return plan_history.plan_change_reasons(plan_rows(spark, landing))


def plans_as_of(spark, landing, as_of: str = "2025-11-01 00:00:00"):
    return plan_history.plans_as_of(plan_rows(spark, landing), as_of)


def sims_without_usage(spark, landing):
    return plan_history.sims_without_usage(plan_rows(spark, landing), usage_rows(spark, landing))


def rate_rule_conflicts(spark, landing):
    return plan_history.rate_rule_conflicts(rate_rows(spark, landing))


def inverted_windows(spark, landing):
    return plan_history.inverted_windows(plan_rows(spark, landing), profile_rows(spark, landing), rate_rows(spark, landing))


def sim_profile_components(spark, landing):
    return graph.profile_sim_components(profile_rows(spark, landing))


def pk_audit(spark, landing):
    return audits.pk_audit(rate_rows(spark, landing), plan_rows(spark, landing), profile_rows(spark, landing))


def fk_audit(spark, landing):
    return audits.fk_audit(usage_rows(spark, landing), *_dims(spark, landing))


def column_null_counts(spark, landing):
    feeds = {name: raw_source.read_raw(spark, landing, name) for name in ALL_FEEDS}
    return audits.column_null_counts(feeds)


# ---------------------------------------------------------------- landing, loads and stored tables


def landing_inventory(spark, landing):
    return raw_source.landing_inventory(spark, landing)


def validate_raw_schemas(spark, landing):
    return raw_source.validate_raw_schemas(spark, landing)


def _load_one(spark, landing, table, label):
    store = _store(spark, label)
    loads.load_table(spark, landing, store, table, LOADED_AT)
    return store.read(table)


def load_rate_card(spark, landing):
    return _load_one(spark, landing, RATE_CARD, "load_rate_card")


def load_plan_history(spark, landing):
    return _load_one(spark, landing, PLAN_HISTORY, "load_plan_history")


def load_profiles(spark, landing):
    return _load_one(spark, landing, PROFILES, "load_profiles")


def load_usage(spark, landing):
    return _load_one(spark, landing, USAGE, "load_usage")


def load_all_tables(spark, landing):
    return loads.load_all_tables(spark, landing, _store(spark, "load_all_tables"), LOADED_AT)


def restart_usage_load(spark, landing):
    """Run the usage load twice into one store, as a rerun after a stop does.

    Each run writes a fresh folder and commits only when complete, so the
    table holds one complete copy whatever happened to earlier attempts.
    """
    store = _store(spark, "restart_usage_load")
    loads.load_table(spark, landing, store, USAGE, LOADED_AT)
    loads.load_table(spark, landing, store, USAGE, LOADED_AT)
    return store.read(USAGE)


def append_late_batch(spark, landing):
    store = _store(spark, "append_late_batch")
    loads.load_table(spark, landing, store, USAGE, LOADED_AT)
    loads.append_usage_batch(spark, landing, store, LATE_USAGE, loaded_at=LOADED_AT)
    return loads.append_usage_batch(spark, landing, store, LATE_USAGE, loaded_at=LOADED_AT)


def compact_usage_table(spark, landing, deliveries: int = 50):
    """Take usage in as many small deliveries, merge their files and return the stored table."""
    store = _store(spark, "compact_usage_table")
    rows = raw_source.read_complete(spark, landing, USAGE)
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(deliveries))
    dealt = TableStore(spark, f"{store.root}/deliveries")
    dealt.write(USAGE, rows.withColumn("delivery", part), partition_by=["delivery"])
    arrived = dealt.read(USAGE)
    for k in range(deliveries):
        loads.append_usage_rows(store, arrived.where(F.col("delivery") == k).drop("delivery"), f"delivery-{k}", LOADED_AT)
    store.compact(USAGE)
    return store.read(USAGE)


def merge_plan_updates(spark, landing):
    store = _store(spark, "merge_plan_updates")
    loads.load_table(spark, landing, store, PLAN_HISTORY, LOADED_AT)
    return loads.apply_plan_updates(spark, landing, store, PLAN_UPDATES, loaded_at=LOADED_AT)


def quarantine_usage(spark, landing):
    _, bad = loads.quarantine_usage(spark, landing, _store(spark, "quarantine_usage"), LOADED_AT)
    return bad


def clustered_usage_write(spark, landing):
    store = _store(spark, "clustered_usage_write")
    typed = conform.usage_table(raw_source.read_raw(spark, landing, USAGE), LOADED_AT)
    written = loads.write_clustered_usage(store, typed)
    return written.groupBy("event_date").agg(F.count("*").alias("n_rows"))


def clustered_dimension_write(spark, landing):
    store = _store(spark, "clustered_dimension_write")
    counts = loads.write_clustered_dimensions(store, plan_rows(spark, landing), profile_rows(spark, landing), rate_rows(spark, landing))
    return spark.createDataFrame(sorted(counts.items()), "table_name string, n_rows long")


# ---------------------------------------------------------------- published reports

# Each report with the column its lines are about and those that tell them apart. Daily usage runs by day.
PUBLISHED = (
    (duplicate_groups, "duplicate_count", ("sid", "evt_dttm", "mb")),
    (cost_breakdown, "total_cost", ("curr_cd", "tech")),
    (daily_usage, "total_mb", ("event_date",)),
)


def publish_reports(spark, landing):
    """Store the duplicate, cost and daily usage reports as numbered lines; returns all three.

    Most repeats, highest cost and earliest day come first, and NULL comes last.
    """
    store, empty = _store(spark, "publish_reports"), "sid string, evt_dttm timestamp_ntz, mb double, curr_cd string, tech string, event_date date"
    every = spark.createDataFrame([], f"report string, line bigint, measure double, {empty}")
    for report, measure, keys in PUBLISHED:
        name, order = report.__name__, [F.col(x).asc_nulls_last() for x in keys]
        if report is not daily_usage:
            order = [F.col(measure).desc_nulls_last(), *order]
        rows = lines.numbered(report(spark, landing), *order)
        store.write(name, rows.select(F.lit(name).alias("report"), "line", F.col(measure).cast("double").alias("measure"), *keys).orderBy("line"))
        every = every.unionByName(store.read(name), allowMissingColumns=True)
    return every
