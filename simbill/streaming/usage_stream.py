"""Structured Streaming over usage files as they land.

Usage files are read as a file stream with the raw schema; progress lives in
the query's checkpoint folder, so a restarted query resumes at the first
unprocessed file. Sinks are ``foreachBatch`` writers into a ``TableStore``
that record the micro-batch id with each commit: when Spark replays a batch
after a failure, a batch already committed is skipped, and a half-written one
is rewritten into a fresh folder. Each file's rows are therefore written
exactly once.

Jobs:

* ``ingest``: the typed usage table, event ids above every stored id.
* ``daily_usage``: running daily totals, rows loaded more than 48 hours after
  the event only counted as dropped.
* ``dedup``: each session (SIM, event time, MB) emitted once, at first arrival.
* ``hourly_heavy_sims``: SIM-hours whose MB exceeds a threshold.
* ``rated_cost_by_day``: daily cost per currency against static dimensions.

Each ``*_report`` function runs its job over everything currently in the
landing folder (``availableNow``) and returns the resulting table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from simbill.functions import clean_sum, dedup_key_columns, event_date, hour_start, nan_sum
from simbill.operators import conform, duplicates, rating
from simbill.schemas import LATE_USAGE, USAGE
from simbill.session import new_work_dir
from simbill.sources.raw import complete, with_absent_values
from simbill.sources.tables import TableStore

_SPARK_TYPES = {"integer": T.LongType(), "number": T.DoubleType(), "text": T.StringType()}


def raw_usage_schema() -> T.StructType:
    from simbill.schemas import RAW_FIELDS

    return T.StructType([T.StructField(n, _SPARK_TYPES[k]) for n, k in RAW_FIELDS[USAGE].items()])


def usage_file_stream(spark: SparkSession, landing: str, feeds=(USAGE, LATE_USAGE), max_files: int | None = None) -> DataFrame:
    """Raw usage rows of the named feeds as a stream of landing files.

    Every Parquet file or folder whose name starts with a feed's name belongs to it.
    A file that lacks a field stops the stream with an error that names both.
    """
    pattern = f"{landing.rstrip('/')}/{{{','.join(feeds)}}}*"
    schema = with_absent_values(raw_usage_schema(), raw_usage_schema().names)
    reader = spark.readStream.schema(schema).option("pathGlobFilter", "*.parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return complete(reader.parquet(pattern), USAGE)


def _run(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> None:
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _once(store: TableStore, table: str, batch_id: int, write: Callable[[], None]) -> None:
    """Apply a micro-batch's write unless that batch id is already committed."""
    if f"batch-{batch_id}" not in store.batches(table):
        write()


# ---------------------------------------------------------------- ingest


def ingest_sink(store: TableStore, table: str = USAGE):
    def sink(batch: DataFrame, batch_id: int) -> None:
        def write():
            start = (store.max_id(table) or 0) + 1
            rows = conform.usage_table(batch, loaded_at=None, start=start)
            kind = "append" if store.exists(table) else "replace"
            store.write(table, rows, kind=kind, batch=f"batch-{batch_id}", id_col="event_id")

        _once(store, table, batch_id, write)

    return sink


def stream_usage_ingest(spark: SparkSession, landing: str, store: TableStore, checkpoint: str) -> DataFrame:
    _run(usage_file_stream(spark, landing), ingest_sink(store), checkpoint)
    return store.read(USAGE)


# ---------------------------------------------------------------- daily totals


def daily_totals(rows: DataFrame, max_delay_hours: int = 48) -> DataFrame:
    """Per event day: MB and events of rows on time, and rows dropped as too late."""
    delay_us = F.timestamp_diff("MICROSECOND", F.col("evt_dttm"), F.col("ld_dttm"))
    late = F.col("ld_dttm").isNull() | (delay_us > F.lit(max_delay_hours * 3_600_000_000))
    return (
        rows.where(F.col("evt_dttm").isNotNull())
        .groupBy(event_date(F.col("evt_dttm")).alias("event_date"))
        .agg(
            clean_sum(F.when(~late, F.col("mb"))).alias("total_mb"),
            F.count(F.when(~late, F.lit(1))).alias("n_events"),
            F.count(F.when(late, F.lit(1))).alias("n_dropped_late"),
        )
    )


def snapshot_sink(store: TableStore, table: str):
    """Replace ``table`` with each complete-mode result."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        _once(store, table, batch_id, lambda: store.write(table, batch, batch=f"batch-{batch_id}"))

    return sink


def stream_daily_usage(spark: SparkSession, landing: str, store: TableStore, checkpoint: str) -> DataFrame:
    rows = conform.usage_rows(usage_file_stream(spark, landing))
    _run(daily_totals(rows), snapshot_sink(store, "stream_daily_usage"), checkpoint, mode="complete")
    return store.read("stream_daily_usage")


# ---------------------------------------------------------------- dedup


def dedup_sink(store: TableStore, table: str = "usage_sessions"):
    """Append sessions not seen before; within a batch keep the earliest-loaded copy.

    Earlier sessions are looked up only in the event days the batch touches
    (the output is partitioned by event day, so the lookup prunes the rest).
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        def write():
            rows = conform.usage_rows(batch)
            best = duplicates.deduplicate(rows).withColumn("event_date", event_date(F.col("evt_dttm")))
            if store.exists(table):
                days = [r.event_date for r in best.select("event_date").distinct().collect()]
                seen = store.read(table)
                seen = seen.where(F.col("event_date").isin(*[d for d in days if d is not None]) | (
                    F.col("event_date").isNull() if None in days else F.lit(False)
                ))
                key = dedup_key_columns()
                seen_keys = seen.select(*key).distinct()
                cond = [best[c].eqNullSafe(seen_keys[c]) for c in duplicates.KEY]
                best = best.join(seen_keys, cond, "left_anti")
            kind = "append" if store.exists(table) else "replace"
            store.write(table, best, kind=kind, batch=f"batch-{batch_id}", partition_by=["event_date"])

        _once(store, table, batch_id, write)

    return sink


def stream_dedup_usage(spark: SparkSession, landing: str, store: TableStore, checkpoint: str) -> DataFrame:
    _run(usage_file_stream(spark, landing), dedup_sink(store), checkpoint)
    return store.read("usage_sessions").drop("event_date")


# ---------------------------------------------------------------- hourly heavy SIMs


def hourly_sim_totals(rows: DataFrame) -> DataFrame:
    return (
        rows.where(F.col("sid").isNotNull() & F.col("evt_dttm").isNotNull())
        .groupBy("sid", hour_start(F.col("evt_dttm")).alias("window_start"))
        .agg(clean_sum(F.col("mb")).alias("window_mb"), F.count("*").alias("n_events"))
    )


def hourly_sums_sink(store: TableStore, table: str):
    """Append each batch's own totals; no state is kept between batches."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        _once(store, table, batch_id, lambda: store.write(table, hourly_sim_totals(conform.usage_rows(batch)), kind="append", batch=f"batch-{batch_id}"))

    return sink


def heavy_windows(sums: DataFrame, threshold_mb: float) -> DataFrame:
    """Totals per (SIM, hour) over all batches, above the threshold."""
    totals = sums.groupBy("sid", "window_start").agg(F.sum("window_mb").alias("window_mb"), F.sum("n_events").alias("n_events"))
    return totals.where(F.col("window_mb") > F.lit(threshold_mb))


def stream_hourly_heavy_sims(
    spark: SparkSession, landing: str, store: TableStore, checkpoint: str, threshold_mb: float = 500.0
) -> DataFrame:
    _run(usage_file_stream(spark, landing), hourly_sums_sink(store, "sim_hour_totals"), checkpoint)
    return heavy_windows(store.read("sim_hour_totals"), threshold_mb)


# ---------------------------------------------------------------- rated cost


def rated_cost_by_day(rows: DataFrame, profiles: DataFrame, plans: DataFrame, rates: DataFrame) -> DataFrame:
    rated = rating.rate_usage(rows, profiles, plans, rates)
    return rated.groupBy(event_date(F.col("evt_dttm")).alias("event_date"), "curr_cd").agg(
        F.count("*").alias("n_rated_rows"),
        nan_sum(F.col("mb")).alias("total_mb"),
        nan_sum(F.col("cost")).alias("total_cost"),
    )


def stream_rated_cost_by_day(
    spark: SparkSession, landing: str, store: TableStore, checkpoint: str, profiles: DataFrame, plans: DataFrame, rates: DataFrame
) -> DataFrame:
    rows = conform.usage_rows(usage_file_stream(spark, landing))
    _run(rated_cost_by_day(rows, profiles, plans, rates), snapshot_sink(store, "stream_cost_by_day"), checkpoint, mode="complete")
    return store.read("stream_cost_by_day")


# ---------------------------------------------------------------- runnable reports


def _work(spark: SparkSession, label: str) -> tuple[TableStore, str]:
    root = new_work_dir(spark, label)
    return TableStore(spark, f"{root}/tables"), f"{root}/checkpoint"


def stream_usage_ingest_report(spark: SparkSession, landing: str) -> DataFrame:
    store, cp = _work(spark, "stream_usage_ingest")
    return stream_usage_ingest(spark, landing, store, cp)


def stream_daily_usage_report(spark: SparkSession, landing: str) -> DataFrame:
    store, cp = _work(spark, "stream_daily_usage")
    return stream_daily_usage(spark, landing, store, cp)


def stream_dedup_usage_report(spark: SparkSession, landing: str) -> DataFrame:
    store, cp = _work(spark, "stream_dedup_usage")
    return stream_dedup_usage(spark, landing, store, cp)


def stream_hourly_heavy_sims_report(spark: SparkSession, landing: str) -> DataFrame:
    store, cp = _work(spark, "stream_hourly_heavy_sims")
    return stream_hourly_heavy_sims(spark, landing, store, cp, threshold_mb=500.0)


def stream_rated_cost_by_day_report(spark: SparkSession, landing: str) -> DataFrame:
    from simbill import reports

    store, cp = _work(spark, "stream_rated_cost_by_day")
    profiles, plans, rates = reports.profile_rows(spark, landing), reports.plan_rows(spark, landing), reports.rate_rows(spark, landing)
    return stream_rated_cost_by_day(spark, landing, store, cp, profiles, plans, rates)


__all__ = [
    "daily_totals",
    "stream_daily_usage",
    "stream_dedup_usage",
    "stream_hourly_heavy_sims",
    "stream_rated_cost_by_day",
    "stream_usage_ingest",
]
