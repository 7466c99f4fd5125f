"""Load jobs: raw feeds in a landing folder -> typed tables in a table store.

Each load is one narrow scan-and-project stage followed by a write; nothing
shuffles. Loads are all-or-nothing: a NULL key, a missing field or a value
that cannot be cast stops the write with an error naming table and column,
and the table keeps its previous committed contents (see ``TableStore``).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simbill.functions import event_date
from simbill.operators import conform
from simbill.operators.audits import split_usage
from simbill.operators.plan_history import merge_plan_updates
from simbill.schemas import LATE_USAGE, LOAD_ORDER, PLAN_HISTORY, PLAN_UPDATES, PROFILES, RATE_CARD, USAGE
from simbill.sources.raw import landing_inventory, read_complete
from simbill.sources.tables import Commit, TableStore


class LoadError(RuntimeError):
    """A load or pre-load check failed; the message names table and column."""


@dataclass(frozen=True)
class LoadResult:
    table: str
    rows: int


def _typed(spark: SparkSession, landing: str, table: str, loaded_at, id_start: int = 1) -> DataFrame:
    try:
        raw = read_complete(spark, landing, table)
        if table == RATE_CARD:
            return conform.rate_rows(raw, loaded_at)
        if table == PLAN_HISTORY:
            return conform.plan_rows(raw, loaded_at)
        if table == PROFILES:
            return conform.profile_rows(raw, loaded_at)
        if table == USAGE:
            return conform.usage_table(raw, loaded_at, start=id_start)
    except (ValueError, TypeError) as err:
        raise LoadError(str(err)) from err
    raise ValueError(f"no load for {table}")


def _staged(store: TableStore, table: str, df: DataFrame, **kw) -> Commit:
    try:
        return store.stage(table, df, **kw)
    except Exception as err:
        raise LoadError(f"load of {table} failed: {_spark_message(err)}") from err


def _write(store: TableStore, table: str, df: DataFrame, **kw) -> Commit:
    commit = _staged(store, table, df, **kw)
    store.commit([commit])
    return commit


def _spark_message(err: Exception) -> str:
    text = str(err)
    for marker in ("NULL in required column", "is not a whole number", "value is not a number", "missing field", "reading Parquet column"):
        for line in text.splitlines():
            if marker in line:
                return line.strip()
    return text.splitlines()[0] if text else repr(err)


def load_table(spark: SparkSession, landing: str, store: TableStore, table: str, loaded_at=None) -> LoadResult:
    """Replace ``table`` with the typed rows of its raw feed; returns the written row count."""
    df = _typed(spark, landing, table, loaded_at)
    commit = _write(store, table, df, id_col="event_id" if table == USAGE else None)
    return LoadResult(table, commit.rows)


def check_landing(spark: SparkSession, landing: str, expected=LOAD_ORDER) -> None:
    """Stop before loading when an expected feed has no data file."""
    missing = [r.name for r in landing_inventory(spark, landing, expected).where(~F.col("present")).collect()]
    if missing:
        raise LoadError(f"missing feeds in {landing}: {', '.join(sorted(missing))}")


def load_all_tables(spark: SparkSession, landing: str, store: TableStore, loaded_at=None) -> DataFrame:
    """Check the landing folder, load the four tables parents first, report written row counts."""
    check_landing(spark, landing)
    counts = {t: load_table(spark, landing, store, t, loaded_at).rows for t in LOAD_ORDER}
    return spark.createDataFrame(
        [(counts[RATE_CARD], counts[PLAN_HISTORY], counts[PROFILES], counts[USAGE])],
        "rate_card_rows long, sim_plan_rows long, profile_rows long, usage_event_rows long",
    )


def _staged_usage(store: TableStore, raw: DataFrame, feed: str, batch: str, loaded_at) -> list[Commit]:
    rows = conform.usage_table(raw, loaded_at, start=(store.max_id(USAGE) or 0) + 1, table=feed)
    return [_staged(store, USAGE, rows, kind="append", batches=[batch], id_col="event_id")]


def stage_usage_batch(spark: SparkSession, landing: str, store: TableStore, feed: str = LATE_USAGE, batch: str | None = None, loaded_at=None) -> list[Commit]:
    """Write a later usage delivery with event ids above every stored id; nothing if the table has it."""
    name = batch or feed
    if name in store.batches(USAGE):
        return []
    try:
        return _staged_usage(store, read_complete(spark, landing, feed), feed, name, loaded_at)
    except (ValueError, TypeError) as err:
        raise LoadError(str(err)) from err


def append_usage_rows(store: TableStore, raw: DataFrame, batch: str, loaded_at=None) -> None:
    """Append raw usage rows as the delivery ``batch``, unless the table has it."""
    if batch not in store.batches(USAGE):
        store.commit(_staged_usage(store, raw, USAGE, batch, loaded_at))


def append_usage_batch(spark: SparkSession, landing: str, store: TableStore, feed: str = LATE_USAGE, batch: str | None = None, loaded_at=None) -> DataFrame:
    """Append a later usage delivery; running it again changes nothing."""
    if staged := stage_usage_batch(spark, landing, store, feed, batch, loaded_at):
        store.commit(staged)
    return store.read(USAGE)


def stage_plan_updates(spark: SparkSession, landing: str, store: TableStore, feed: str = PLAN_UPDATES, batch: str | None = None, loaded_at=None) -> list[Commit]:
    """Write the plan history merged with a delivery of plan versions; nothing if the table has it."""
    name, known = batch or feed, store.batches(PLAN_HISTORY)
    if name in known:
        return []
    try:
        updates = conform.plan_rows(read_complete(spark, landing, feed), loaded_at, table=feed)
    except (ValueError, TypeError) as err:
        raise LoadError(str(err)) from err
    return [_staged(store, PLAN_HISTORY, merge_plan_updates(store.read(PLAN_HISTORY), updates), batches=sorted(known | {name}))]


def apply_plan_updates(spark: SparkSession, landing: str, store: TableStore, feed: str = PLAN_UPDATES, batch: str | None = None, loaded_at=None) -> DataFrame:
    """Upsert a delivery of plan versions into the stored plan history.

    Running it again changes nothing; after a reload of the history it applies anew.
    """
    if staged := stage_plan_updates(spark, landing, store, feed, batch, loaded_at):
        store.commit(staged)
    return store.read(PLAN_HISTORY)


def quarantine_usage(spark: SparkSession, landing: str, store: TableStore, loaded_at=None) -> tuple[LoadResult, DataFrame]:
    """Load only usage rows fit to load; the others go to ``usage_quarantine`` with a reason."""
    rows = conform.usage_rows(read_complete(spark, landing, USAGE), strict=True)
    good, bad = split_usage(rows)
    stamp = conform.loaded_at_literal(loaded_at)
    typed = conform.with_event_id(good).select("*", stamp.alias("crtd_dttm"), stamp.alias("upd_dttm"))
    commit = _write(store, USAGE, typed, id_col="event_id")
    _write(store, "usage_quarantine", bad)
    return LoadResult(USAGE, commit.rows), store.read("usage_quarantine")


def write_clustered_usage(store: TableStore, usage: DataFrame, table: str = "usage_by_day") -> DataFrame:
    """Store usage partitioned by UTC event day, ordered by profile then time in each day.

    Rows are range-partitioned on (day, pid, time) so each task writes files
    covering a narrow slice; a day-filtered read then opens only that day's
    folder (partition pruning) and row-group statistics on ``pid`` skip most of
    the rest. Rows without a time land in the NULL-day partition.
    """
    laid = usage.withColumn("event_date", event_date(F.col("evt_dttm")))
    spread = laid.repartitionByRange("event_date", "pid", "evt_dttm")
    store.write(table, spread, partition_by=["event_date"], sort_within=["event_date", "pid", "evt_dttm"])
    return store.read(table)


def write_clustered_dimensions(store: TableStore, plans: DataFrame, profiles: DataFrame, rates: DataFrame) -> dict[str, int]:
    """Store the dimensions ordered for their lookups; returns rows read back per table."""
    layouts = {
        PLAN_HISTORY: (plans, ["asset_id", "eff_dttm"]),
        PROFILES: (profiles, ["sim", "start_ts"]),
        RATE_CARD: (rates, ["beg_dttm"]),
    }
    counts = {}
    for table, (df, keys) in layouts.items():
        ordered = df.repartitionByRange(*keys)
        counts[table] = store.write(table, ordered, sort_within=keys).rows
    return counts


def default_loaded_at() -> dt.datetime:
    """A fixed load stamp for repeatable runs: midnight UTC, 2024-02-01."""
    return dt.datetime(2024, 2, 1)
