"""Raw feed rows -> typed rows.

One ``select`` per feed: pick each field by name, decode epoch nanoseconds,
turn ids into text keys, and (when ``strict``) fail on NULL keys or values
that cannot be cast, naming the column. No filter and no deduplication:
every raw row becomes exactly one typed row, so the conversions are narrow
transformations that never shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from simbill.functions import as_key, required, to_timestamp_ntz
from simbill.schemas import PLAN_HISTORY, PROFILES, RATE_CARD, RAW_FIELDS, USAGE
from simbill.sources.raw import check_fields


def _field(raw: DataFrame, table: str, name: str) -> tuple[Column, T.DataType]:
    return F.col(name), raw.schema[name].dataType


def _number(raw: DataFrame, table: str, name: str, target: str) -> Column:
    col, dtype = _field(raw, table, name)
    if isinstance(dtype, T.StringType):
        # Text that should hold a number: cast, but fail loudly on junk rather than
        # turning it into NULL.
        cast = col.try_cast(target)
        return F.when(col.isNotNull() & cast.isNull(), F.raise_error(F.lit(f"{table}.{name}: value is not a number"))).otherwise(cast)
    if isinstance(dtype, (T.FractionalType,)) and target == "long":
        whole = col.try_cast(target)  # NULL beyond 64 bits
        exact = F.coalesce(whole.cast(dtype) == col, F.lit(False)) & (F.abs(col.cast("double")) < 2.0**63)
        return F.when(col.isNotNull() & ~exact, F.raise_error(F.lit(f"{table}.{name}: value is not a whole number"))).otherwise(whole)
    if isinstance(dtype, T.NumericType):
        return col.cast(target)
    raise TypeError(f"{table}.{name}: cannot read {dtype.simpleString()} as {target}")


def _text(raw: DataFrame, table: str, name: str) -> Column:
    col, dtype = _field(raw, table, name)
    return col if isinstance(dtype, T.StringType) else col.cast("string")


def _time(raw: DataFrame, table: str, name: str) -> Column:
    col, dtype = _field(raw, table, name)
    if isinstance(dtype, T.StringType):
        return to_timestamp_ntz(_number(raw, table, name, "long"), T.LongType())
    try:
        return to_timestamp_ntz(col, dtype)
    except TypeError as err:
        raise TypeError(f"{table}.{name}: {err}") from None


def _key(raw: DataFrame, table: str, name: str) -> Column:
    col, dtype = _field(raw, table, name)
    return as_key(col, dtype, f"{table}.{name}")


def _need(col: Column, strict: bool, table: str, name: str) -> Column:
    return required(col, name, table) if strict else col


def loaded_at_literal(loaded_at: dt.datetime | str | None) -> Column:
    """The load time stamped into audit columns.

    A fixed value makes a load repeatable; ``None`` stamps the current UTC
    wall clock (independent of the session time zone).
    """
    if loaded_at is None:
        return F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
    text = loaded_at.isoformat(sep=" ") if isinstance(loaded_at, dt.datetime) else str(loaded_at)
    return F.to_timestamp_ntz(F.lit(text))


def usage_rows(raw: DataFrame, strict: bool = False, table: str = USAGE) -> DataFrame:
    """Typed usage columns without the surrogate id and audit stamps."""
    check_fields(raw, table, RAW_FIELDS[USAGE])
    return raw.select(
        _key(raw, table, "sid").alias("sid"),
        _key(raw, table, "pid").alias("pid"),
        _time(raw, table, "evt_dttm").alias("evt_dttm"),
        _number(raw, table, "mb", "double").alias("mb"),
        _text(raw, table, "cc1").alias("cc1"),
        _text(raw, table, "cc2").alias("cc2"),
        _text(raw, table, "tech").alias("tech"),
        _text(raw, table, "apn_nm").alias("apn_nm"),
        _text(raw, table, "src_nm").alias("src_nm"),
        _time(raw, table, "ld_dttm").alias("ld_dttm"),
    )


def with_event_id(rows: DataFrame, start: int | Column = 1) -> DataFrame:
    """Surrogate key, distinct even for identical rows.

    ``monotonically_increasing_id`` is unique and increasing but not
    consecutive; ``start`` lifts every id above ids already stored.
    """
    first = start if isinstance(start, Column) else F.lit(int(start))
    return rows.select((F.monotonically_increasing_id() + first).alias("event_id"), *rows.columns)


def usage_table(raw: DataFrame, loaded_at=None, start: int | Column = 1, table: str = USAGE) -> DataFrame:
    """Rows of the typed ``usage_events`` table."""
    stamp = loaded_at_literal(loaded_at)
    rows = with_event_id(usage_rows(raw, strict=True, table=table), start)
    return rows.select("*", stamp.alias("crtd_dttm"), stamp.alias("upd_dttm"))


def rate_rows(raw: DataFrame, loaded_at=None, strict: bool = True) -> DataFrame:
    """Rows of the typed ``rate_card`` table; validity bounds become UTC dates."""
    t = RATE_CARD
    check_fields(raw, t)
    stamp = loaded_at_literal(loaded_at)
    return raw.select(
        _need(_number(raw, t, "bundle_id", "long"), strict, t, "bundle_id").alias("bundle_id"),
        _text(raw, t, "cc1").alias("cc1"),
        _text(raw, t, "cc2").alias("cc2"),
        _text(raw, t, "tech_cd").alias("tech_cd"),
        F.to_date(_time(raw, t, "beg_dttm")).alias("beg_dttm"),
        F.to_date(_time(raw, t, "end_dttm")).alias("end_dttm"),
        _number(raw, t, "rt_amt", "double").alias("rt_amt"),
        _text(raw, t, "curr_cd").alias("curr_cd"),
        _number(raw, t, "prio_nbr", "long").alias("prio_nbr"),
        stamp.alias("crtd_dttm"),
        stamp.alias("upd_dttm"),
    )


def plan_rows(raw: DataFrame, loaded_at=None, strict: bool = True, table: str = PLAN_HISTORY) -> DataFrame:
    """Rows of the typed ``sim_card_plan_history`` table with text SIM keys."""
    t = table
    check_fields(raw, t, RAW_FIELDS[PLAN_HISTORY])
    stamp = loaded_at_literal(loaded_at)
    return raw.select(
        _need(_key(raw, t, "asset_id"), strict, t, "asset_id").alias("asset_id"),
        _need(_number(raw, t, "bundle_id", "long"), strict, t, "bundle_id").alias("bundle_id"),
        _time(raw, t, "eff_dttm").alias("eff_dttm"),
        _time(raw, t, "x_dttm").alias("x_dttm"),
        _text(raw, t, "why_cd").alias("why_cd"),
        _time(raw, t, "upd_dttm").alias("upd_dttm"),
        stamp.alias("crtd_dttm"),
    )


def profile_rows(raw: DataFrame, loaded_at=None, strict: bool = True) -> DataFrame:
    """Rows of the typed ``profile_installation`` table (fields renamed)."""
    t = PROFILES
    check_fields(raw, t)
    stamp = loaded_at_literal(loaded_at)
    return raw.select(
        _need(_key(raw, t, "pid"), strict, t, "pid").alias("profile"),
        _key(raw, t, "asset_id").alias("sim"),
        _time(raw, t, "beg_dttm").alias("start_ts"),
        _time(raw, t, "end_dttm").alias("end_ts"),
        _text(raw, t, "src_cd").alias("src"),
        _time(raw, t, "crt_dttm").alias("crtd_dttm"),
        stamp.alias("upd_dttm"),
    )
