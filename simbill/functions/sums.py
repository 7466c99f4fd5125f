"""Aggregate expressions with explicit NULL and NaN rules.

Two conventions recur in the reports:

* ``nan_sum``: SQL ``SUM`` -- NULLs skipped, NULL when nothing is summed, and a
  single NaN makes the total NaN.
* ``clean_sum``: the charting convention -- NULL and NaN skipped, 0.0 when
  nothing remains, so a total is never NULL or NaN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_sum(col: Column) -> Column:
    return F.sum(col)


def clean_sum(col: Column) -> Column:
    return F.coalesce(F.sum(F.when(~F.isnan(col), col)), F.lit(0.0))


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true, as a long that is 0 (never NULL) for no rows."""
    return F.count(F.when(cond, F.lit(1)))


def n_distinct(col: Column) -> Column:
    """Distinct non-NULL values, for groups that have few of them.

    The values are gathered in a set. Unlike two distinct counts in one aggregate,
    which copy every row, this lets Spark sum up before the shuffle.
    """
    return F.size(F.collect_set(col)).cast("long")
