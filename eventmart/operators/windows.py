"""Window labelling for the summaries.

``"10s"``-style sizes are epoch-aligned tumbling windows ``[stt, edt)``; ``"day"``
is the UTC+8 calendar day. ``cur_date`` is always the UTC+8 date of ``stt``.
Grouping uses only ``stt``; ``edt`` and ``cur_date`` are added after the
aggregation, on the (much smaller) result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.functions.time import DAY_MS, business_date, business_day, business_midnight, window_start

TEN_SECONDS = "10s"
DAY = "day"


def size_ms(window: str) -> int:
    if window == DAY:
        return DAY_MS
    units = {"ms": 1, "s": 1000, "m": 60_000, "h": 3_600_000}
    for u in ("ms", "s", "m", "h"):
        if window.endswith(u) and window[: -len(u)].isdigit():
            return int(window[: -len(u)]) * units[u]
    raise ValueError(f"unknown window size {window!r}")


def window_stt(ts: Column, window: str) -> Column:
    if window == DAY:
        return business_midnight(business_day(ts))
    return window_start(ts, size_ms(window))


def finish_window(df: DataFrame, window: str) -> DataFrame:
    """Add ``edt`` and ``cur_date`` from ``stt`` and put the three first."""
    out = (df.withColumn("edt", F.timestamp_millis(F.unix_millis("stt") + F.lit(size_ms(window))))
             .withColumn("cur_date", business_date(F.col("stt"))))
    rest = [c for c in out.columns if c not in ("stt", "edt", "cur_date")]
    return out.select("stt", "edt", "cur_date", *rest)
