"""Raw feed field lists and typed table layouts.

The four feeds land as Parquet with the field names below. Each load reads
exactly these fields by name, checks their kind, and writes a typed table.

Field kinds: ``integer`` is any signed integer up to 64 bits; ``number`` is an
integer or a float; ``text`` is a string; ``id`` is text or integer (it
becomes text either way).
"""

from __future__ import annotations

from pyspark.sql import types as T

RATE_CARD = "rate_card"
PLAN_HISTORY = "sim_card_plan_history"
PROFILES = "profile_installation"
USAGE = "usage_events"
LATE_USAGE = "usage_late_batch"
PLAN_UPDATES = "plan_history_update"

# Raw fields each load reads, in delivery order, with their expected kind.
RAW_FIELDS: dict[str, dict[str, str]] = {
    RATE_CARD: {
        "bundle_id": "integer",
        "cc1": "text",
        "cc2": "text",
        "tech_cd": "text",
        "beg_dttm": "integer",
        "end_dttm": "integer",
        "rt_amt": "number",
        "curr_cd": "text",
        "prio_nbr": "integer",
    },
    PLAN_HISTORY: {
        "asset_id": "integer",
        "bundle_id": "integer",
        "eff_dttm": "integer",
        "x_dttm": "integer",
        "why_cd": "text",
        "upd_dttm": "integer",
    },
    PROFILES: {
        "pid": "id",
        "asset_id": "id",
        "beg_dttm": "integer",
        "end_dttm": "integer",
        "src_cd": "text",
        "crt_dttm": "integer",
    },
    USAGE: {
        "sid": "integer",
        "pid": "integer",
        "evt_dttm": "integer",
        "mb": "number",
        "cc1": "text",
        "cc2": "text",
        "tech": "text",
        "apn_nm": "text",
        "src_nm": "text",
        "ld_dttm": "integer",
    },
}
RAW_FIELDS[LATE_USAGE] = RAW_FIELDS[USAGE]
RAW_FIELDS[PLAN_UPDATES] = RAW_FIELDS[PLAN_HISTORY]

# The four feeds a full load expects in the landing folder, parents first.
LOAD_ORDER = (RATE_CARD, PLAN_HISTORY, PROFILES, USAGE)

# Every raw feed the audits profile.
ALL_FEEDS = (USAGE, LATE_USAGE, PROFILES, PLAN_HISTORY, PLAN_UPDATES, RATE_CARD)

NTZ = T.TimestampNTZType()

RATE_CARD_SCHEMA = T.StructType(
    [
        T.StructField("bundle_id", T.LongType(), False),
        T.StructField("cc1", T.StringType()),
        T.StructField("cc2", T.StringType()),
        T.StructField("tech_cd", T.StringType()),
        T.StructField("beg_dttm", T.DateType()),
        T.StructField("end_dttm", T.DateType()),
        T.StructField("rt_amt", T.DoubleType()),
        T.StructField("curr_cd", T.StringType()),
        T.StructField("prio_nbr", T.LongType()),
        T.StructField("crtd_dttm", NTZ),
        T.StructField("upd_dttm", NTZ),
    ]
)

PLAN_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("asset_id", T.StringType(), False),
        T.StructField("bundle_id", T.LongType(), False),
        T.StructField("eff_dttm", NTZ),
        T.StructField("x_dttm", NTZ),
        T.StructField("why_cd", T.StringType()),
        T.StructField("upd_dttm", NTZ),
        T.StructField("crtd_dttm", NTZ),
    ]
)

PROFILES_SCHEMA = T.StructType(
    [
        T.StructField("profile", T.StringType(), False),
        T.StructField("sim", T.StringType()),
        T.StructField("start_ts", NTZ),
        T.StructField("end_ts", NTZ),
        T.StructField("src", T.StringType()),
        T.StructField("crtd_dttm", NTZ),
        T.StructField("upd_dttm", NTZ),
    ]
)

USAGE_COLUMNS = ["sid", "pid", "evt_dttm", "mb", "cc1", "cc2", "tech", "apn_nm", "src_nm", "ld_dttm"]

USAGE_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType(), False),
        T.StructField("sid", T.StringType()),
        T.StructField("pid", T.StringType()),
        T.StructField("evt_dttm", NTZ),
        T.StructField("mb", T.DoubleType()),
        T.StructField("cc1", T.StringType()),
        T.StructField("cc2", T.StringType()),
        T.StructField("tech", T.StringType()),
        T.StructField("apn_nm", T.StringType()),
        T.StructField("src_nm", T.StringType()),
        T.StructField("ld_dttm", NTZ),
        T.StructField("crtd_dttm", NTZ),
        T.StructField("upd_dttm", NTZ),
    ]
)

TABLE_SCHEMAS = {
    RATE_CARD: RATE_CARD_SCHEMA,
    PLAN_HISTORY: PLAN_HISTORY_SCHEMA,
    PROFILES: PROFILES_SCHEMA,
    USAGE: USAGE_SCHEMA,
}


def kind_accepts(kind: str, data_type: T.DataType) -> bool:
    """Whether a physical Parquet type satisfies a field kind."""
    integral = isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType))
    if kind == "integer":
        return integral
    if kind == "number":
        return integral or isinstance(data_type, (T.DoubleType, T.FloatType))
    if kind == "text":
        return isinstance(data_type, T.StringType)
    if kind == "id":
        return integral or isinstance(data_type, T.StringType)
    raise ValueError(f"unknown field kind {kind}")
