"""Line numbers over a sort that all tasks share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from simbill.session import written_once

#: ``monotonically_increasing_id`` counts a partition's rows in so many bits and has its number above them.
_ROW_BITS = 33


def numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """The rows with ``line``: 1, 2, 3 ... in the given order, without gaps.

    Each task numbers its own range of the sorted rows; one count for each task then
    says where its numbers start.
    """
    place = F.monotonically_increasing_id()
    spread = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", place)
    held = written_once(spread, "sorted-lines")
    part = F.shiftright("_place", _ROW_BITS)
    counts = held.groupBy(part.alias("_part")).agg(F.count("*").alias("_n")).withColumn("_all", F.lit(1))
    before = Window.partitionBy("_all").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    line = F.col("_start") + F.col("_place").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)) + 1
    return held.join(F.broadcast(starts), part == F.col("_part")).select(line.alias("line"), *rows.columns)  # one row a task
