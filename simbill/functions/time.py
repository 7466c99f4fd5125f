"""Decoding of epoch-nanosecond feeds and calendar bucketing.

Raw feeds carry times as ``long`` nanoseconds since the Unix epoch (UTC).
Loads floor them to whole microseconds and keep them as ``timestamp_ntz``
holding the UTC wall clock, so no result depends on the session time zone.

Integer arithmetic only: dividing a long with ``/`` goes through a double
and loses the last digits of a nanosecond epoch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NS_PER_US = 1000


def epoch_ntz() -> Column:
    """The Unix epoch as a wall clock.

    Adding microseconds to it never shifts with the session time zone, unlike
    ``timestamp_micros(...)`` cast to ``timestamp_ntz``.
    """
    return F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))


def ns_to_micros(ns: Column) -> Column:
    """Floor nanoseconds to whole microseconds, also below zero (-1 ns -> -1 us)."""
    floored = ns - F.pmod(ns, F.lit(_NS_PER_US))
    return F.call_function("div", floored, F.lit(_NS_PER_US))


def ns_to_timestamp(ns: Column) -> Column:
    """Epoch nanoseconds -> ``timestamp_ntz`` (UTC wall clock), NULL stays NULL."""
    return F.timestamp_add("MICROSECOND", ns_to_micros(ns), epoch_ntz())


def ns_to_date(ns: Column) -> Column:
    """Epoch nanoseconds -> UTC calendar date."""
    return F.to_date(ns_to_timestamp(ns))


def to_timestamp_ntz(col: Column, data_type: T.DataType) -> Column:
    """Decode a raw time column of any supported physical type.

    ``long`` holds nanoseconds; ``timestamp_ntz`` is already a wall clock; a
    zone-aware ``timestamp`` is turned into its UTC wall clock.
    """
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return ns_to_timestamp(col.cast("long"))
    if isinstance(data_type, T.TimestampNTZType):
        return col
    if isinstance(data_type, T.TimestampType):
        return F.timestamp_add("MICROSECOND", F.unix_micros(col), epoch_ntz())
    raise TypeError(f"cannot decode a time from {data_type.simpleString()}")


def event_date(ts: Column) -> Column:
    """UTC calendar day of a wall-clock timestamp."""
    return F.to_date(ts)


def hour_start(ts: Column) -> Column:
    """Truncate a wall-clock timestamp to its hour without consulting the time zone.

    ``date_trunc`` returns a zone-aware timestamp, so the hour is rebuilt from
    the date and the hour field instead.
    """
    return F.timestamp_add("HOUR", F.hour(ts), F.to_date(ts).cast("timestamp_ntz"))


def month_start(ts: Column) -> Column:
    """First day of the UTC calendar month."""
    return F.trunc(F.to_date(ts), "month")
