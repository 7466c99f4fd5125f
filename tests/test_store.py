"""The table store: changes of several tables at once, many deliveries, compaction, and the nightly run on top of it."""

from __future__ import annotations

import datetime as dt
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from simbill.plans import loads, refresh
from simbill.schemas import PLAN_HISTORY, USAGE
from simbill.sources.tables import TableStore

LOADED = dt.datetime(2024, 2, 1)
FEEDS = ("usage_events", "usage_late_batch", "profile_installation", "sim_card_plan_history", "plan_history_update", "rate_card")


@pytest.fixture()
def landing(tmp_path, sf0001):
    root = tmp_path / "landing"
    root.mkdir()
    for t in FEEDS:
        shutil.copyfile(f"{sf0001}/{t}.parquet", root / f"{t}.parquet")
    return root


def contents(store: TableStore) -> dict[str, list]:
    tables = [USAGE, PLAN_HISTORY, *(f"result_{x}" for x in refresh.RESULTS)]
    return {t: sorted(map(repr, store.read(t).collect())) for t in tables}


def test_many_appends_are_one_scan_and_merge_into_few_files(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    for k in range(12):
        store.write("t", spark.range(k * 10, k * 10 + 10).withColumnRenamed("id", "n"), "append", batch=f"b{k}", id_col="n")
    before = store.read("t")
    assert before.columns == ["n"] and before._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    store.write("other", spark.range(1))
    assert store.compact("t") is not None and store.compact("t") is None
    assert sorted(r.n for r in store.read("t").collect()) == list(range(120)) == sorted(r.n for r in before.collect())
    assert (store.batches("t"), store.max_id("t"), store.row_count("t")) == ({f"b{k}" for k in range(12)}, 119, 120)
    assert len(store.read("t").inputFiles()) == 1
    store.write("t", spark.range(5).withColumnRenamed("id", "n"), "append", batch="b12")
    assert store.read("t").count() == 125 and store.row_count("t") == 125
    store.write("t", spark.range(1).withColumnRenamed("id", "n"))
    assert store.read("t").count() == 1 and store.batches("t") == set()


def test_large_files_are_left_as_they_are(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    store.write("t", spark.range(200_000).repartition(1))
    for _ in range(3):
        store.write("t", spark.range(5).coalesce(1), "append")
    large = store.live_commits("t")[0]
    store.compact("t", small=100_000)
    assert [c.kind for c in store.live_commits("t")] == ["replace", "compact"] and store.live_commits("t")[0] == large
    assert store.read("t").count() == 200_015


def test_a_plan_update_applies_again_after_a_reload(spark, landing, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    loads.load_table(spark, str(landing), store, PLAN_HISTORY, LOADED)
    loaded = store.read(PLAN_HISTORY).count()
    updated = loads.apply_plan_updates(spark, str(landing), store, loaded_at=LOADED).collect()
    loads.load_table(spark, str(landing), store, PLAN_HISTORY, LOADED)
    assert store.read(PLAN_HISTORY).count() == loaded
    again = loads.apply_plan_updates(spark, str(landing), store, loaded_at=LOADED).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, updated)) and len(updated) != loaded


def test_nightly_run_changes_all_or_nothing(spark, landing, tmp_path, monkeypatch):
    output = str(tmp_path / "out")
    refresh.full_refresh_run(spark, str(landing), output, LOADED)
    store = TableStore(spark, output)
    before = contents(store)

    update = pq.read_table(landing / "plan_history_update.parquet")
    bundles = update.column("bundle_id").to_pylist()
    broken = pa.array([None, *bundles[1:]], pa.int64())  # made-up defect for the test: an update without its bundle
    pq.write_table(update.set_column(1, "bundle_id", broken), landing / "plan_history_update.parquet")
    with pytest.raises(loads.LoadError, match="plan_history_update.bundle_id"):
        refresh.nightly_update_run(spark, str(landing), store, LOADED)
    assert contents(store) == before
    pq.write_table(update, landing / "plan_history_update.parquet")

    with monkeypatch.context() as stopped:
        stopped.setattr(TableStore, "commit", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            refresh.nightly_update_run(spark, str(landing), store, LOADED)
    assert contents(store) == before

    counts = {r["item"]: (r.rows_before, r.rows_after) for r in refresh.nightly_update_run(spark, str(landing), store, LOADED).collect()}
    after = contents(store)
    assert len(counts) == 13 and counts[USAGE][1] == counts[USAGE][0] + pq.read_metadata(landing / "usage_late_batch.parquet").num_rows
    assert all(n == (len(before[t]), len(after[t])) for x, n in counts.items() for t in [x if x in before else f"result_{x}"])
    fresh = {f"result_{x}": sorted(map(repr, rows.collect())) for x, rows in refresh.analyses(store).items()}
    exact = [t for t in fresh if t not in ("result_total_cost", "result_cost_breakdown", "result_daily_usage", "result_top_sim")]  # no sums of fractions
    assert all(fresh[t] == after[t] for t in exact) and all(len(fresh[t]) == len(after[t]) for t in fresh)
    again = refresh.nightly_update_run(spark, str(landing), store, LOADED)
    assert again.where(F.col("rows_before") != F.col("rows_after")).count() == 0 and contents(store) == after
