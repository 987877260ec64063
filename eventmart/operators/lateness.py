"""Which records a streaming run would treat as late.

A stream's watermark before a record is the largest event time among records of
smaller ``seq``, minus a delay. Computing "max over all earlier records" with one
global ordered window would put every row in one task, so it is done in two
levels instead:

1. ``seq`` is cut into ranges of about equal size (approximate quantiles);
2. each range's maximum ``ts`` is aggregated; the prefix over ranges is a
   handful of numbers, one per range;
3. inside a range a window ordered by ``seq`` gives the running maximum.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_RANGE = 1_000_000
MIN_RANGES = 4


def max_before(rows: DataFrame, order_col: str = "seq", value_col: str = "ts",
               ranges: int | None = None) -> DataFrame:
    """Add ``prior_max``: the largest ``value_col`` among rows with a smaller ``order_col``."""
    if ranges is None:
        n = rows.count()
        ranges = max(MIN_RANGES, min(10_000, n // ROWS_PER_RANGE + 1))
    cuts = rows.approxQuantile(order_col, [i / ranges for i in range(1, ranges)], 0.0005) if ranges > 1 else []
    splits = [float("-inf")] + sorted(set(float(c) for c in cuts)) + [float("inf")]
    if len(splits) > 2:
        bucketed = Bucketizer(splits=splits, inputCol="_ord", outputCol="_b").transform(
            rows.withColumn("_ord", F.col(order_col).cast("double")))
        bucketed = bucketed.withColumn("_b", F.col("_b").cast("int")).drop("_ord")
    else:
        bucketed = rows.withColumn("_b", F.lit(0))
    per_range = {r["_b"]: r["m"] for r in
                 bucketed.groupBy("_b").agg(F.max(F.unix_micros(value_col)).alias("m")).collect()}
    prefix, running = [], None  # one value per range, so this list is bounded by `ranges`
    for b in range(len(splits) - 1):
        prefix.append(running)
        m = per_range.get(b)
        if m is not None:
            running = m if running is None else max(running, m)
    before = F.array(*[F.lit(p).cast("long") for p in prefix])[F.col("_b")]
    w = Window.partitionBy("_b").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    inside = F.max(F.unix_micros(value_col)).over(w)
    out = bucketed.withColumn("prior_max", F.timestamp_micros(F.greatest(before, inside)))
    return out.drop("_b")


def late_logs(kept: DataFrame, delay_ms: int = 3000, window_ms: int = 10_000,
              ranges: int | None = None) -> DataFrame:
    """Logs whose epoch-aligned window ends at or before the watermark."""
    m = max_before(kept.select("seq", "mid", "ts", "arrival_ts"), ranges=ranges)
    wm = F.timestamp_millis(F.unix_millis("prior_max") - F.lit(delay_ms))
    m = m.withColumn("watermark", wm)
    ms = F.unix_millis("ts")
    window_end = ms - F.pmod(ms, F.lit(window_ms)) + F.lit(window_ms)
    late = m.filter(F.col("watermark").isNotNull() & (window_end <= F.unix_millis("watermark")))
    return late.select("seq", "mid", "ts", "arrival_ts", "watermark",
                       (F.unix_millis("watermark") - F.unix_millis("ts")).alias("lateness"))


def late_changes(changes: DataFrame, delay_s: int = 5, ranges: int | None = None) -> DataFrame:
    """Changes whose ts is at or before the watermark (for the order joins and summaries)."""
    m = max_before(changes.select("seq", "tbl", "type", "ts", "arrival_ts"), ranges=ranges)
    m = m.withColumn("watermark", F.col("prior_max") - F.expr(f"make_dt_interval(0, 0, 0, {delay_s})"))
    late = m.filter(F.col("watermark").isNotNull() & (F.col("ts") <= F.col("watermark")))
    return late.select("seq", "tbl", "type", "ts", "arrival_ts", "watermark",
                       (F.unix_seconds("watermark") - F.unix_seconds("ts")).alias("lateness"))
