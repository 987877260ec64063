"""Event-time helpers.

Business dates are UTC+8 calendar dates. They are computed from the epoch so the
result does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUSINESS_OFFSET_MS = 8 * 3600 * 1000  # UTC+8
DAY_MS = 86400 * 1000


def business_day(ts: Column) -> Column:
    """Days since 1970-01-01 of the UTC+8 calendar date of ``ts``."""
    return F.floor((F.unix_millis(ts) + F.lit(BUSINESS_OFFSET_MS)) / F.lit(DAY_MS)).cast("int")


def day_text(day: Column) -> Column:
    return F.date_format(F.date_from_unix_date(day), "yyyy-MM-dd")


def business_date(ts: Column) -> Column:
    """UTC+8 date of ``ts`` as ``yyyy-MM-dd`` text."""
    return day_text(business_day(ts))


def business_midnight(day: Column) -> Column:
    """Instant of UTC+8 midnight starting business day number ``day``."""
    return F.timestamp_millis(day.cast("long") * F.lit(DAY_MS) - F.lit(BUSINESS_OFFSET_MS))


# Years 1 to 9999, beyond which an epoch number is no event time.
FIRST_SECOND, LAST_SECOND = -62135596800, 253402300799


def from_epoch_millis(ms: Column) -> Column:
    """Instant of an epoch number in milliseconds; null outside the years 1 to 9999."""
    ms = ms.cast("long")
    return F.when(ms.between(FIRST_SECOND * 1000, LAST_SECOND * 1000 + 999), F.timestamp_millis(ms))


def from_epoch_seconds(s: Column) -> Column:
    """Instant of an epoch number in seconds; null outside the years 1 to 9999."""
    s = s.cast("long")
    return F.when(s.between(FIRST_SECOND, LAST_SECOND), F.timestamp_seconds(s))


def parse_business_datetime(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text at UTC+8 to an instant; null when it does not parse."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +08:00")), F.lit("yyyy-MM-dd HH:mm:ss XXX"))


def window_start(ts: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``size_ms`` holding ``ts``."""
    ms = F.unix_millis(ts)
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(size_ms)))
