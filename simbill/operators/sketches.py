"""Heavy hitters by weighted Misra-Gries summaries.

A SIM carrying at least a share ``phi`` of all traffic is found in a single
scan without shuffling one row per SIM: each partition keeps a summary of at
most ``k`` (SIM, weight) counters, summaries are merged, and a counter
underestimates its SIM's true sum by at most ``T / (k + 1)`` (T = total
weight). The per-partition step runs in pandas on Arrow batches; only the
summaries (``k`` rows per partition) cross the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simbill.session import ensure_checkpoint_dir

SUMMARY_SCHEMA = "sid string, weight double, total double"

# The per-partition step is shipped to the Python workers by value, so
# executors need pandas but not this package installed.
cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))


def _prune(counts: pd.Series, k: int) -> pd.Series:
    """Keep at most ``k`` counters: subtract the (k+1)-th largest weight from all."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    kept = counts - cut
    return kept[kept > 0]


def _summarise(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="float64")
        total = 0.0
        for pdf in batches:
            if pdf.empty:
                continue
            total += float(pdf["mb"].sum())
            batch = pdf.groupby("sid", sort=False)["mb"].sum()
            counters = _prune(counters.add(batch, fill_value=0.0), k)
        # The partition total travels on a row of its own (sid NULL).
        rows = pd.DataFrame({"sid": counters.index.astype(object), "weight": counters.values, "total": 0.0})
        yield pd.concat([rows, pd.DataFrame({"sid": [None], "weight": [0.0], "total": [total]})], ignore_index=True)

    return run


def heavy_hitters(usage: DataFrame, phi: float = 0.01, k: int = 2000) -> DataFrame:
    """SIMs whose share of positive MB is at least ``phi`` (approximately).

    Guarantees with error ``e = 1 / (k + 1)``: every SIM with share >= phi is
    reported; no SIM with share < phi - e is; ``approx_mb`` is within ``e * T``
    below the true sum. Counters are merged by SIM and pruned once more to the
    ``k`` largest, which keeps the same bound.
    """
    weights = usage.where(F.col("sid").isNotNull() & (F.col("mb") > 0) & ~F.isnan(F.col("mb"))).select("sid", "mb")
    summaries = weights.mapInPandas(_summarise(k), SUMMARY_SCHEMA)
    # Merged summaries are at most k rows per input partition; they are saved to
    # the checkpoint folder because three small actions read them.
    ensure_checkpoint_dir(usage.sparkSession)
    merged = summaries.groupBy("sid").agg(F.sum("weight").alias("weight"), F.sum("total").alias("total")).checkpoint()
    counters = merged.where(F.col("sid").isNotNull()).select("sid", "weight")
    # Two scalars: the total weight, and the (k+1)-th largest merged counter
    # (0 when there are at most k), which the final prune subtracts.
    total = merged.where(F.col("sid").isNull()).agg(F.sum("total").alias("t")).first().t or 0.0
    top = counters.orderBy(F.col("weight").desc()).limit(k + 1).agg(F.count("*").alias("n"), F.min("weight").alias("w")).first()
    cut = float(top.w) if top.n > k else 0.0
    err = 1.0 / (k + 1)
    return (
        counters.select("sid", (F.col("weight") - F.lit(cut)).alias("approx_mb"))
        .where((F.lit(total) > 0) & (F.col("approx_mb") >= F.lit((phi - err) * total)))
        .select("sid", "approx_mb", (F.col("approx_mb") / F.lit(total)).alias("approx_share"))
    )
