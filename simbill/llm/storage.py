"""Intermediate tables that several later steps read."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simbill.session import new_work_dir


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Write the rows once to the shared working folder and read them back.

    A lost executor then costs no recomputation, and Spark knows the table's
    size when it chooses how to join it.
    """
    path = new_work_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of each query that ends within this context, as later steps only read stored tables."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def sampled(rows: DataFrame, n: int) -> DataFrame:
    """Up to ``n`` distinct rows, chosen by a hash of their content; only hashes are sorted, and the same rows give the same sample."""
    key = F.xxhash64(*rows.columns)
    chosen = rows.select(key.alias("_chosen")).distinct().orderBy("_chosen").limit(n)  # n numbers, hence the broadcast
    return stored(rows.join(F.broadcast(chosen), key == F.col("_chosen")).drop("_chosen").distinct(), "sample")
