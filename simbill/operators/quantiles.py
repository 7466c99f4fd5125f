"""Exact and approximate percentiles per group.

Exact nearest-rank percentiles need each value's rank within its group. A
window ranked per group would sort a whole group in one task, and Spark's
``percentile`` aggregate keeps every distinct value of a group in one buffer;
a technology can hold a fifth of all usage, so neither scales. Instead the
values are counted and the counts range-partitioned on (group, value) across all
tasks. Running sums within each range, and a small table of per-(range, group)
sums for where a range starts, give the ranks of each value. Only values that hold
a wanted rank survive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simbill.session import ensure_checkpoint_dir


def _name(p: float) -> str:
    return f"p{round(p * 100):02d}"


def exact_percentiles(
    df: DataFrame, group: str, value: str, probs: Sequence[float] = (0.5, 0.95), partitions: int | None = None
) -> DataFrame:
    """Nearest-rank percentiles: the value at position ceil(p * n) of the sorted group.

    Returns ``group``, ``n_values``, one column ``pXX`` per probability and ``max_value``.
    NULL and NaN values are skipped.
    """
    vals = df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value))).select(F.col(group).alias("_g"), F.col(value).alias("_v"))
    counted = vals.groupBy("_g", "_v").agg(F.count("*").alias("_n"))  # a value that many rows share is one row from here on
    spread = counted.repartitionByRange(partitions, "_g", "_v") if partitions else counted.repartitionByRange("_g", "_v")
    # Read twice, so written once: both reads see the same ranges.
    ensure_checkpoint_dir(df.sparkSession)
    placed = spread.withColumn("_part", F.spark_partition_id()).checkpoint()
    runs = placed.groupBy("_part", "_g").agg(F.sum("_n").alias("_c"), F.max("_v").alias("_max"))
    before = Window.partitionBy("_g").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.select(
        "_part", "_g", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_offset")
    )
    totals = runs.groupBy("_g").agg(F.sum("_c").alias("n_values"), F.max("_max").alias("max_value"))
    wanted = totals.select(
        "_g",
        F.explode(
            F.array(*[F.struct(F.lit(_name(p)).alias("_p"), F.ceil(F.lit(p) * F.col("n_values")).cast("long").alias("_rank")) for p in probs])
        ).alias("_w"),
    ).select("_g", "_w._p", "_w._rank")
    # Group keys may be NULL (their own group), so every join on them is null-safe.
    # ``offsets`` and ``wanted`` hold one row per (partition, group) and per
    # (group, percentile); adaptive execution broadcasts them from their
    # measured size, so no extra pass is spent counting them first.
    off = offsets.withColumnRenamed("_g", "_og").withColumnRenamed("_part", "_op")
    upto = F.sum("_n").over(Window.partitionBy("_part", "_g").orderBy("_v"))
    ranked = placed.withColumn("_upto", upto).join(off, (F.col("_part") == off._op) & F.col("_g").eqNullSafe(off._og)).select(
        "_g", "_v", (F.col("_offset") + F.col("_upto")).alias("_last"), F.col("_n")
    )
    want = wanted.withColumnRenamed("_g", "_wg").withColumnRenamed("_rank", "_wrank")
    hits = ranked.join(want, ranked._g.eqNullSafe(want._wg) & (want._wrank <= ranked._last) & (want._wrank > ranked._last - ranked._n))
    picked = hits.groupBy("_g").pivot("_p", [_name(p) for p in probs]).agg(F.first("_v"))
    picked = picked.withColumnRenamed("_g", "_pg")
    out = totals.join(picked, totals._g.eqNullSafe(picked._pg)).drop("_pg")
    return out.withColumnRenamed("_g", group)


def approx_percentiles(df: DataFrame, group: str, value: str, probs: Sequence[float] = (0.5, 0.95), accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna percentiles per group (rank error about n / ``accuracy``).

    Sketches are built per partition and merged, so memory per group is
    bounded by ``accuracy`` regardless of group size.
    """
    vals = df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
    agg = vals.groupBy(group).agg(
        F.count("*").alias("n_values"), F.percentile_approx(value, list(probs), accuracy).alias("_q")
    )
    return agg.select(group, "n_values", *[F.col("_q")[i].alias(_name(p)) for i, p in enumerate(probs)])
