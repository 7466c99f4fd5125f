"""Column expressions shared by every job.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so it
stays inside whole-stage code generation; no Python runs per row.
"""

from simbill.functions.keys import (
    as_key,
    dedup_key_columns,
    is_tech,
    mb_key,
    required,
    tech_norm,
    trimmed,
)
from simbill.functions.time import (
    epoch_ntz,
    event_date,
    hour_start,
    month_start,
    ns_to_date,
    ns_to_micros,
    ns_to_timestamp,
    to_timestamp_ntz,
)
from simbill.functions.sums import clean_sum, count_if, n_distinct, nan_sum

__all__ = [
    "epoch_ntz",
    "as_key",
    "clean_sum",
    "count_if",
    "dedup_key_columns",
    "event_date",
    "hour_start",
    "is_tech",
    "mb_key",
    "n_distinct",
    "month_start",
    "nan_sum",
    "ns_to_date",
    "ns_to_micros",
    "ns_to_timestamp",
    "required",
    "tech_norm",
    "to_timestamp_ntz",
    "trimmed",
]
