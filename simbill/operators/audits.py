"""Data-quality audits: declared keys, references, missing values, bad rows.

The table definitions declare primary and foreign keys but nothing enforces
them; these jobs report where the data breaks them. Child tables are
pre-aggregated on the key before any join, so a key carried by a large share
of rows reaches the join as a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from simbill.schemas import PLAN_HISTORY, PROFILES, RATE_CARD, USAGE


def pk_audit(rates: DataFrame, plans: DataFrame, profiles: DataFrame) -> DataFrame:
    """Declared primary-key values held by more than one row, per dimension."""

    def repeated(df: DataFrame, table: str, key: str) -> DataFrame:
        return (
            df.where(F.col(key).isNotNull())
            .groupBy(F.col(key).cast("string").alias("key_value"))
            .agg(F.count("*").alias("n_rows"))
            .where(F.col("n_rows") > 1)
            .select(F.lit(table).alias("table_name"), "key_value", "n_rows")
        )

    return (
        repeated(rates, RATE_CARD, "bundle_id")
        .unionByName(repeated(plans, PLAN_HISTORY, "asset_id"))
        .unionByName(repeated(profiles, PROFILES, "profile"))
    )


def fk_violations(child: DataFrame, table: str, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows whose reference is NULL ('null') or matches no parent ('orphan')."""
    counted = child.groupBy(F.col(col).alias("_k")).agg(F.count("*").alias("n_rows"))
    keys = parent.where(F.col(parent_col).isNotNull()).select(F.col(parent_col).alias("_pk")).distinct()
    nulls = counted.where(F.col("_k").isNull()).select(
        F.lit(table).alias("table_name"), F.lit(None).cast("string").alias("key_value"), F.lit("null").alias("reason"), "n_rows"
    )
    orphans = (
        counted.where(F.col("_k").isNotNull())
        .join(keys, F.col("_k") == F.col("_pk"), "left_anti")
        .select(
            F.lit(table).alias("table_name"),
            F.col("_k").cast("string").alias("key_value"),
            F.lit("orphan").alias("reason"),
            "n_rows",
        )
    )
    return nulls.unionByName(orphans)


def fk_audit(usage: DataFrame, profiles: DataFrame, plans: DataFrame, rates: DataFrame) -> DataFrame:
    """Broken references along usage -> profile -> plan -> rate."""
    return (
        fk_violations(usage, USAGE, "pid", profiles, "profile")
        .unionByName(fk_violations(profiles, PROFILES, "sim", plans, "asset_id"))
        .unionByName(fk_violations(plans, PLAN_HISTORY, "bundle_id", rates, "bundle_id"))
    )


def column_null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing values per column of every raw feed, one scan per feed.

    NaN is counted apart from NULL, and only in floating columns.
    """
    parts = []
    for name, df in tables.items():
        measures = [F.count("*").alias("_rows")]
        for f in df.schema.fields:
            measures.append(F.count(F.when(F.col(f.name).isNull(), 1)).alias(f"n__{f.name}"))
            if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
                measures.append(F.count(F.when(F.isnan(F.col(f.name)), 1)).alias(f"x__{f.name}"))
            else:
                measures.append(F.lit(0).cast("long").alias(f"x__{f.name}"))
        wide = df.agg(*measures)
        stacked = F.explode(
            F.array(
                *[
                    F.struct(F.lit(f.name).alias("column_name"), F.col(f"n__{f.name}").alias("n_null"), F.col(f"x__{f.name}").alias("n_nan"))
                    for f in df.schema.fields
                ]
            )
        ).alias("_c")
        parts.append(
            wide.select(F.col("_rows").alias("n_rows"), stacked).select(
                F.lit(name).alias("table_name"), "_c.column_name", "n_rows", "_c.n_null", "_c.n_nan"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_reason():
    """First reason a typed usage row cannot be loaded, or NULL when it is fit."""
    return (
        F.when(F.col("evt_dttm").isNull(), "null_time")
        .when(F.col("pid").isNull(), "null_pid")
        .when(F.col("mb").isNull(), "null_mb")
        .when(F.isnan(F.col("mb")), "nan_mb")
    )


def split_usage(usage: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows, quarantined rows with ``reason``); together they are the input."""
    tagged = usage.withColumn("reason", quarantine_reason())
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return good, bad
