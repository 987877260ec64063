"""Daily-first and returning-user flags, as aggregations rather than per-key scans.

"First of the day" is the row with the smallest (ts, seq) among a key's rows of
one UTC+8 date. It is found with ``min(struct(ts, seq, ...))`` per (key, day),
which Spark aggregates partially on the map side, so a key holding a large
share of the rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.functions.time import DAY_MS, business_day, business_midnight, day_text


def daily_firsts(rows: DataFrame, keys: list[str], carry: list[str] = ()) -> DataFrame:
    """One row per (keys, UTC+8 day): the first row by (ts, seq).

    Columns: keys..., day (int day number), ts, seq, carry...
    """
    first = F.min(F.struct("ts", "seq", *carry)).alias("_f")
    agg = rows.groupBy(*keys, business_day(F.col("ts")).alias("day")).agg(first)
    return agg.select(*keys, "day", "_f.*")


def mark_daily_first(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``is_first`` to every row; the firsts are joined back by record id
    (``seq``), which is unique, so the join is evenly spread whatever the keys."""
    firsts = daily_firsts(rows, keys).select("seq", F.lit(True).alias("is_first"))
    return (rows.join(firsts, "seq", "left")
            .withColumn("is_first", F.coalesce(F.col("is_first"), F.lit(False))))


def device_daily_first(pages: DataFrame) -> DataFrame:
    m = mark_daily_first(pages.select("seq", "mid", "ts"), ["mid"])
    return m.select("seq", "mid", day_text(business_day(F.col("ts"))).alias("cur_date"), "ts", "is_first")


def login_events(pages: DataFrame) -> DataFrame:
    """Page views of logged-in users that start a visit or follow the login page."""
    return pages.filter(F.col("uid").isNotNull()
                        & (F.col("last_page_id").isNull() | (F.col("last_page_id") == "login")))


def login_flags(pages: DataFrame, away_days: int = 7) -> DataFrame:
    """Each user's first login of each day, flagged as returning when it comes more
    than ``away_days`` x 24 h after midnight of the user's previous login date.

    The lag runs over one row per (user, day), so a user's partition holds at most
    one row per calendar day.
    """
    firsts = daily_firsts(login_events(pages), ["uid"])
    prev = F.lag("day").over(Window.partitionBy("uid").orderBy("day"))
    limit_ms = F.unix_millis(business_midnight(prev)) + F.lit(away_days * DAY_MS)
    back = F.when(prev.isNotNull() & (F.unix_millis("ts") > limit_ms), 1).otherwise(0)
    return firsts.select("seq", "uid", day_text(F.col("day")).alias("cur_date"), "ts",
                         F.lit(1).alias("uu"), back.cast("int").alias("back"))


def user_daily_first(rows: DataFrame, key: str = "user_id") -> DataFrame:
    """Each key's first row of each day: key, cur_date, seq, ts."""
    f = daily_firsts(rows.filter(F.col(key).isNotNull()), [key])
    return f.select(key, day_text(F.col("day")).alias("cur_date"), "seq", "ts")
