"""Join keys, required columns and value normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGRAL = (T.LongType, T.IntegerType, T.ShortType, T.ByteType)
_FRACTIONAL = (T.DoubleType, T.FloatType, T.DecimalType)


def as_key(col: Column, data_type: T.DataType, name: str) -> Column:
    """Turn an id into the text used as a join key.

    Integers become their decimal text; whole floats go through ``decimal(38,0)``
    so ``12345678.0`` gives ``'12345678'`` rather than ``'1.2345678E7'``; a
    fractional or non-finite float fails naming the column; text is kept
    exactly as delivered.
    """
    if isinstance(data_type, T.StringType):
        return col
    if isinstance(data_type, _INTEGRAL):
        return col.cast("string")
    if isinstance(data_type, _FRACTIONAL):
        as_double = col.cast("double")
        bad = col.isNotNull() & (F.isnan(as_double) | (as_double != F.floor(as_double)))
        whole = col.cast("decimal(38,0)").cast("string")
        return F.when(bad, F.raise_error(F.lit(f"column {name}: id is not a whole number"))).otherwise(whole)
    raise TypeError(f"column {name}: cannot use {data_type.simpleString()} as an id")


def required(col: Column, name: str, table: str | None = None) -> Column:
    """Fail the job with a message naming the column when a value is NULL."""
    where = f"{table}.{name}" if table else name
    return F.coalesce(col, F.raise_error(F.lit(f"NULL in required column {where}")))


def is_tech(tech: Column, value: str) -> Column:
    """Case-insensitive equality without trimming; NULL never matches."""
    return F.lower(tech) == F.lit(value.lower())


def trimmed(text: Column) -> Column:
    """Text without surrounding white space, of which ``trim`` alone only removes spaces."""
    return F.btrim(text, F.lit(" \t\n\x0b\f\r"))


def tech_norm(tech: Column) -> Column:
    """Spelling-merged technology: surrounding white space removed, lower-cased."""
    return F.lower(trimmed(tech))


def mb_key(mb: Column) -> Column:
    """MB as a grouping key: -0.0 folds into 0.0 (Spark already equates NaNs)."""
    return F.when(mb == F.lit(0.0), F.lit(0.0)).otherwise(mb)


def dedup_key_columns() -> list[Column]:
    """The natural session key of a usage row: SIM, event time and MB."""
    return [F.col("sid"), F.col("evt_dttm"), mb_key(F.col("mb")).alias("mb")]
