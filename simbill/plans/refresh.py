"""The runs that keep all tables and results up to date.

The full refresh checks the landing folder, loads, analyses and audits.
Order: landing inventory, raw schema validation, the four loads (parents
first), then the analyses and audits on the freshly loaded tables, each
result stored under its own name. Any missing feed, schema problem or failed
load stops the run before an analysis starts.

The nightly update takes in later deliveries and renews the results. All it writes
becomes visible in one commit at its end, so whatever stops it changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simbill.operators import audits, duplicates, plan_history, rating, usage
from simbill.plans import loads
from simbill.schemas import PLAN_HISTORY, PROFILES, RATE_CARD, USAGE
from simbill.session import new_work_dir
from simbill.sources.raw import validate_raw_schemas
from simbill.sources.tables import Commit, TableStore


RESULTS = (
    "top_sim", "count_3g_events", "duplicate_groups", "duplicate_summary", "total_cost", "cost_breakdown", "daily_usage",
    "pk_audit", "fk_audit", "plan_overlaps", "profile_overlaps",
)


def analyses(store: TableStore, staged: Iterable[Commit] = ()) -> dict[str, DataFrame]:
    """The standard analyses and audits over stored typed tables, by result name, as if ``staged`` writes were committed."""
    u, p, h, r = (store.read(t, staged) for t in (USAGE, PROFILES, PLAN_HISTORY, RATE_CARD))
    rated = rating.rated_usage(u, p, h, r)
    return {
        "top_sim": usage.top_sim(u),
        "count_3g_events": usage.count_tech_events(u, "3g"),
        "duplicate_groups": duplicates.duplicate_groups(u),
        "duplicate_summary": duplicates.duplicate_summary(u),
        "total_cost": rating.total_cost(rated),
        "cost_breakdown": rating.cost_breakdown(rated),
        "daily_usage": usage.daily_usage(u),
        "pk_audit": audits.pk_audit(r, h, p),
        "fk_audit": audits.fk_audit(u, p, h, r),
        "plan_overlaps": plan_history.plan_overlaps(h),
        "profile_overlaps": plan_history.profile_overlaps(p),
    }


def full_refresh_run(spark: SparkSession, landing: str, output: str, loaded_at=None) -> DataFrame:
    """Run everything; returns (result_name, n_rows) of each stored result."""
    loads.check_landing(spark, landing)
    problems = validate_raw_schemas(spark, landing).where(~F.col("status").isin("ok", "extra")).collect()
    if problems:
        detail = ", ".join(f"{p.table_name}.{p.field_name} {p.status}" for p in problems)
        raise loads.LoadError(f"raw schema check failed: {detail}")
    store = TableStore(spark, output)
    loads.load_all_tables(spark, landing, store, loaded_at)
    counts = []
    for name, result in analyses(store).items():
        counts.append((name, store.write(f"result_{name}", result).rows))
    return spark.createDataFrame(counts, "result_name string, n_rows long")


def full_refresh_report(spark: SparkSession, landing: str) -> DataFrame:
    """The full refresh run into a fresh folder of the shared working area."""
    return full_refresh_run(spark, landing, new_work_dir(spark, "full_refresh_run"), loaded_at=loads.default_loaded_at())


def nightly_update_run(spark: SparkSession, landing: str, store: TableStore, loaded_at=None) -> DataFrame:
    """Take in the late usage and the plan updates, then renew every stored result.

    ``store`` is what a full refresh leaves. Returns item, rows_before and rows_after
    of both tables and all results. Deliveries that the tables already have change
    nothing, and then no result is computed again.
    """
    staged = loads.stage_usage_batch(spark, landing, store, loaded_at=loaded_at) + loads.stage_plan_updates(spark, landing, store, loaded_at=loaded_at)
    if staged:
        staged += [store.stage(f"result_{name}", result) for name, result in analyses(store, staged).items()]
    items = {USAGE: USAGE, PLAN_HISTORY: PLAN_HISTORY} | {name: f"result_{name}" for name in RESULTS}
    counts = [(item, store.row_count(table), store.row_count(table, staged)) for item, table in items.items()]
    if staged:
        store.commit(staged)
    return spark.createDataFrame(counts, "item string, rows_before long, rows_after long")


def nightly_update_report(spark: SparkSession, landing: str) -> DataFrame:
    """A full refresh into a fresh folder, and the nightly update on top of it."""
    output = new_work_dir(spark, "nightly_update_run")
    full_refresh_run(spark, landing, output, loaded_at=loads.default_loaded_at())
    return nightly_update_run(spark, landing, TableStore(spark, output), loaded_at=loads.default_loaded_at())
