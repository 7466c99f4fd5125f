"""Streaming jobs: resume after a stop, exactly-once output, batch equivalence."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from simbill import reports
from simbill.operators import duplicates
from simbill.schemas import LATE_USAGE, USAGE
from simbill.sources.tables import TableStore
from simbill.streaming import usage_stream


@pytest.fixture()
def arriving(tmp_path, sf0001):
    """A landing folder that receives the regular feed now and the late batch later."""
    root = tmp_path / "landing"
    root.mkdir()
    shutil.copyfile(f"{sf0001}/{USAGE}.parquet", root / f"{USAGE}.parquet")

    def land_late():
        shutil.copyfile(f"{sf0001}/{LATE_USAGE}.parquet", root / f"{LATE_USAGE}.parquet")

    return root, land_late


def test_ingest_resumes_without_loss_or_repeat(spark, arriving, tmp_path, sf0001):
    landing, land_late = arriving
    store, cp = TableStore(spark, str(tmp_path / "tables")), str(tmp_path / "cp")
    first = usage_stream.stream_usage_ingest(spark, str(landing), store, cp).count()
    land_late()
    out = usage_stream.stream_usage_ingest(spark, str(landing), store, cp)
    again = usage_stream.stream_usage_ingest(spark, str(landing), store, cp)
    both = reports.usage_rows(spark, sf0001).unionByName(reports.usage_rows(spark, sf0001, LATE_USAGE))
    assert first == reports.usage_rows(spark, sf0001).count()
    assert out.count() == again.count() == both.count()
    assert out.select("event_id").distinct().count() == out.count()
    cols = both.columns
    assert out.select(*cols).exceptAll(both).count() == 0 and both.exceptAll(out.select(*cols)).count() == 0


def test_replayed_batch_is_not_written_twice(spark, arriving, tmp_path):
    landing, _ = arriving
    store = TableStore(spark, str(tmp_path / "tables"))
    batch = spark.read.parquet(str(landing / f"{USAGE}.parquet"))
    sink = usage_stream.ingest_sink(store)
    sink(batch, 0)
    sink(batch, 0)  # Spark replays an uncommitted micro-batch with the same id
    assert store.read(USAGE).count() == batch.count()


def test_stream_dedup_emits_each_session_once_across_restarts(spark, arriving, tmp_path, sf0001):
    landing, land_late = arriving
    store, cp = TableStore(spark, str(tmp_path / "tables")), str(tmp_path / "cp")
    usage_stream.stream_dedup_usage(spark, str(landing), store, cp)
    land_late()
    out = usage_stream.stream_dedup_usage(spark, str(landing), store, cp)
    keys = out.select(*duplicates.dedup_key_columns())
    assert keys.count() == keys.distinct().count()
    both = reports.usage_rows(spark, sf0001).unionByName(reports.usage_rows(spark, sf0001, LATE_USAGE))
    assert out.count() == both.select(*duplicates.dedup_key_columns()).distinct().count()
    assert out.exceptAll(both).count() == 0


def test_stream_daily_totals_equal_batch_totals(spark, arriving, tmp_path, sf0001):
    landing, land_late = arriving
    store, cp = TableStore(spark, str(tmp_path / "tables")), str(tmp_path / "cp")
    usage_stream.stream_daily_usage(spark, str(landing), store, cp)
    land_late()
    out = usage_stream.stream_daily_usage(spark, str(landing), store, cp)
    both = reports.usage_rows(spark, sf0001).unionByName(reports.usage_rows(spark, sf0001, LATE_USAGE))
    batch = usage_stream.daily_totals(both)
    got = {r.event_date: (r.n_events, r.n_dropped_late, round(r.total_mb, 6)) for r in out.collect()}
    want = {r.event_date: (r.n_events, r.n_dropped_late, round(r.total_mb, 6)) for r in batch.collect()}
    assert got == want


def test_files_under_new_names_and_in_folders_are_streamed_once(spark, tmp_path, sf0001):
    landing = tmp_path / "landing"
    (landing / USAGE).mkdir(parents=True)
    store, cp = TableStore(spark, str(tmp_path / "tables")), str(tmp_path / "cp")
    shutil.copyfile(f"{sf0001}/{LATE_USAGE}.parquet", landing / USAGE / "part-0.parquet")
    one = usage_stream.stream_usage_ingest(spark, str(landing), store, cp).count()
    shutil.copyfile(f"{sf0001}/{LATE_USAGE}.parquet", landing / f"{USAGE}_2025-12-02.parquet")
    assert one > 0 and usage_stream.stream_usage_ingest(spark, str(landing), store, cp).count() == 2 * one
