"""Loads, the table store and the multi-step jobs built on them."""

from __future__ import annotations

import datetime as dt
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from simbill import reports
from simbill.plans import loads, refresh
from simbill.schemas import LATE_USAGE, PLAN_HISTORY, PLAN_UPDATES, RATE_CARD, USAGE
from simbill.sources.raw import landing_inventory, validate_raw_schemas
from simbill.sources.tables import TableStore

LOADED = dt.datetime(2024, 2, 1)
FEEDS = ("usage_events", "usage_late_batch", "profile_installation", "sim_card_plan_history", "plan_history_update", "rate_card")


@pytest.fixture()
def landing(tmp_path, sf0001):
    """A private copy of the smallest landing folder that a test may change."""
    root = tmp_path / "landing"
    root.mkdir()
    for t in FEEDS:
        shutil.copyfile(f"{sf0001}/{t}.parquet", root / f"{t}.parquet")
    return root


def _raw_count(path) -> int:
    return pq.ParquetFile(path).metadata.num_rows


def test_load_all_tables_counts_raw_rows_and_reruns_identically(spark, landing, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    first = loads.load_all_tables(spark, str(landing), store, LOADED).first()
    again = loads.load_all_tables(spark, str(landing), store, LOADED).first()
    assert first == again
    assert first.usage_event_rows == _raw_count(landing / "usage_events.parquet")
    assert first.rate_card_rows == _raw_count(landing / "rate_card.parquet")
    assert store.read(USAGE).count() == first.usage_event_rows


def test_null_key_fails_naming_column_and_keeps_previous_table(spark, landing, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    loads.load_table(spark, str(landing), store, RATE_CARD, LOADED)
    before = store.read(RATE_CARD).count()
    table = pq.read_table(landing / "rate_card.parquet")
    ids = table.column("bundle_id").to_pylist()
    ids[3] = None  # made-up defect for the test: a rate row without its key
    pq.write_table(table.set_column(0, "bundle_id", pa.array(ids, pa.int64())), landing / "rate_card.parquet")
    with pytest.raises(loads.LoadError, match="rate_card.bundle_id"):
        loads.load_table(spark, str(landing), store, RATE_CARD, LOADED)
    assert store.read(RATE_CARD).count() == before


def test_missing_field_and_junk_number_fail_naming_column(spark, landing, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    usage = pq.read_table(landing / "usage_events.parquet")
    pq.write_table(usage.drop(["ld_dttm"]), landing / "usage_events.parquet")
    with pytest.raises(loads.LoadError, match="ld_dttm"):
        loads.load_table(spark, str(landing), store, USAGE, LOADED)
    mb = [str(v) for v in usage.column("mb").to_pylist()]
    mb[0] = "lots"  # made-up defect for the test: text where MB is expected
    pq.write_table(usage.set_column(3, "mb", pa.array(mb, pa.string())), landing / "usage_events.parquet")
    with pytest.raises(loads.LoadError, match="mb"):
        loads.load_table(spark, str(landing), store, USAGE, LOADED)


def test_rerun_after_stopped_load_keeps_every_row_once(spark, landing, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    # A stopped attempt: data files written but never committed.
    partial = spark.read.parquet(str(landing / "usage_events.parquet")).limit(100)
    partial.write.parquet(f"{store.root}/{USAGE}/v-stopped-attempt")
    loads.load_table(spark, str(landing), store, USAGE, LOADED)
    table = store.read(USAGE)
    raw = reports.usage_rows(spark, str(landing))
    assert table.count() == raw.count()
    assert table.select("event_id").distinct().count() == table.count()
    cols = [c for c in raw.columns]
    assert table.select(*cols).exceptAll(raw).count() == 0 and raw.exceptAll(table.select(*cols)).count() == 0


def test_append_late_batch_is_idempotent_with_higher_ids(spark, landing, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    loads.load_table(spark, str(landing), store, USAGE, LOADED)
    base = store.read(USAGE)
    top = base.agg(F.max("event_id")).first()[0]
    n_base = base.count()
    loads.append_usage_batch(spark, str(landing), store, LATE_USAGE, loaded_at=LOADED)
    after = loads.append_usage_batch(spark, str(landing), store, LATE_USAGE, loaded_at=LOADED)
    n_late = _raw_count(landing / "usage_late_batch.parquet")
    assert after.count() == n_base + n_late
    assert after.select("event_id").distinct().count() == n_base + n_late
    assert after.where(F.col("event_id") > top).count() == n_late
    assert base.exceptAll(after.where(F.col("event_id") <= top)).count() == 0


def test_plan_update_rerun_changes_nothing(spark, landing, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    loads.load_table(spark, str(landing), store, PLAN_HISTORY, LOADED)
    once = loads.apply_plan_updates(spark, str(landing), store, PLAN_UPDATES, loaded_at=LOADED)
    twice = loads.apply_plan_updates(spark, str(landing), store, PLAN_UPDATES, loaded_at=LOADED)
    assert once.count() == twice.count()
    assert once.exceptAll(twice).count() == 0


def test_quarantine_splits_every_row_once(spark, landing, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    good, bad = loads.quarantine_usage(spark, str(landing), store, LOADED)
    assert good.rows + bad.count() == _raw_count(landing / "usage_events.parquet")
    assert store.read(USAGE).where(F.col("evt_dttm").isNull() | F.col("pid").isNull() | F.col("mb").isNull() | F.isnan("mb")).count() == 0


def test_landing_inventory_folder_datasets_and_missing_feeds(spark, landing):
    nested = landing / "usage_events"
    (nested / "day=1").mkdir(parents=True)
    shutil.move(str(landing / "usage_events.parquet"), nested / "day=1" / "part-0.parquet")
    (landing / "notes.txt").write_text("not a feed")
    (landing / "profile_installation.parquet").unlink()
    rows = {r.name: r for r in landing_inventory(spark, str(landing)).collect()}
    assert rows["usage_events"].present and rows["usage_events"].n_files == 1
    assert not rows["profile_installation"].present and rows["profile_installation"].bytes == 0
    assert rows["rate_card"].bytes == (landing / "rate_card.parquet").stat().st_size
    with pytest.raises(loads.LoadError, match="profile_installation"):
        loads.check_landing(spark, str(landing))
    store = TableStore(spark, str(landing.parent / "store"))
    expected = pq.ParquetFile(nested / "day=1" / "part-0.parquet").metadata.num_rows
    assert loads.load_table(spark, str(landing), store, USAGE, LOADED).rows == expected
    assert store.read(USAGE).count() == expected


def test_schema_check_flags_wrong_type_missing_and_extra(spark, landing):
    rates = pq.read_table(landing / "rate_card.parquet")
    changed = rates.set_column(0, "bundle_id", pa.array([str(v) for v in rates.column("bundle_id").to_pylist()]))
    changed = changed.drop(["prio_nbr"]).append_column("note", pa.array(["x"] * rates.num_rows))
    pq.write_table(changed, landing / "rate_card.parquet")
    status = {(r.table_name, r.field_name): r.status for r in validate_raw_schemas(spark, str(landing)).collect()}
    assert status[("rate_card", "bundle_id")] == "wrong_type"
    assert status[("rate_card", "prio_nbr")] == "missing"
    assert status[("rate_card", "note")] == "extra"
    assert status[("usage_events", "mb")] == "ok"


def test_clustered_usage_prunes_days(spark, landing, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    typed = reports.conform.usage_table(reports.raw_source.read_raw(spark, str(landing), USAGE), LOADED)
    written = loads.write_clustered_usage(store, typed)
    assert written.count() == typed.count()
    one_day = written.where(F.col("event_date") == F.lit(dt.date(2025, 10, 1)))
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "event_date" in plan
    assert one_day.count() == typed.where(F.to_date("evt_dttm") == F.lit(dt.date(2025, 10, 1))).count()


def test_full_refresh_stops_before_analysis_on_bad_schema(spark, landing, tmp_path):
    out = refresh.full_refresh_run(spark, str(landing), str(tmp_path / "ok"), LOADED)
    assert {r.result_name for r in out.collect()} == {
        "top_sim", "count_3g_events", "duplicate_groups", "duplicate_summary", "total_cost", "cost_breakdown",
        "daily_usage", "pk_audit", "fk_audit", "plan_overlaps", "profile_overlaps",
    }
    usage = pq.read_table(landing / "usage_events.parquet")
    pq.write_table(usage.drop(["tech"]), landing / "usage_events.parquet")
    with pytest.raises(loads.LoadError, match="tech"):
        refresh.full_refresh_run(spark, str(landing), str(tmp_path / "bad"), LOADED)
    assert not (tmp_path / "bad").exists()


def test_every_file_of_a_feed_needs_every_field(spark, landing, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    first = pq.read_table(landing / "usage_events.parquet")
    (landing / "usage_events.parquet").unlink()
    (landing / "usage_events").mkdir()
    pq.write_table(first, landing / "usage_events" / "a.parquet")
    pq.write_table(first.append_column("note", pa.array(["x"] * len(first))), landing / "usage_events" / "b.parquet")
    assert loads.load_table(spark, str(landing), store, USAGE, LOADED).rows == 2 * len(first)
    for name in ("tech", "sid", "mb"):
        pq.write_table(first.drop([name]), landing / "usage_events" / "b.parquet")
        with pytest.raises(loads.LoadError, match=f"usage_events: missing field {name} in .*b.parquet|usage_events: missing field {name}"):
            loads.load_table(spark, str(landing), store, USAGE, LOADED)
        status = {r.field_name: r.status for r in validate_raw_schemas(spark, str(landing), [USAGE]).collect()}
        assert [x for x, y in status.items() if y != "ok"] == [name] and status[name] == "missing"
    assert store.read(USAGE).count() == 2 * len(first)
    codes = pa.array(range(len(first)), pa.int64())  # made-up defect for the test: numbers where text is expected
    pq.write_table(first.set_column(6, "tech", codes).append_column("note", codes), landing / "usage_events" / "b.parquet")
    status = {r.field_name: (r.status, r.found_type) for r in validate_raw_schemas(spark, str(landing), [USAGE]).collect()}
    assert status["tech"] == ("wrong_type", "bigint") and status["mb"] == ("ok", "double")
    with pytest.raises(loads.LoadError, match="tech"):
        loads.load_table(spark, str(landing), store, USAGE, LOADED)


def test_numbers_load_only_if_nothing_is_lost(spark, landing, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    rates = pq.read_table(landing / "rate_card.parquet")
    ids = [float(x) for x in rates.column("bundle_id").to_pylist()]
    for value, fits in ((8.0, True), (7.9, False), (float("nan"), False), (1e19, False), (2.0**63, False)):
        changed = rates.set_column(0, "bundle_id", pa.array([value, *ids[1:]]))
        pq.write_table(changed, landing / "rate_card.parquet")
        if fits:
            loads.load_table(spark, str(landing), store, RATE_CARD, LOADED)
            assert store.read(RATE_CARD).where("bundle_id = 8").count() >= 1
        else:
            with pytest.raises(loads.LoadError, match="rate_card.bundle_id: value is not a whole number"):
                loads.load_table(spark, str(landing), store, RATE_CARD, LOADED)
