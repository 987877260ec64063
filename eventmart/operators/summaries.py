"""Windowed summaries (the DWS layer).

Every summary groups by the window start ``stt`` plus its keys, then labels the
result with ``edt`` and ``cur_date``. Unique counts use daily firsts
(``eventmart.operators.daily``), so a key counts once per day, in the window of
its first event; windows of one day add up to the day's uniques.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.functions.values import MONEY_SUM
from eventmart.operators.daily import daily_firsts
from eventmart.operators.joins import broadcast_if_small
from eventmart.operators.keywords import text_keywords
from eventmart.operators.windows import TEN_SECONDS, finish_window, window_stt

TRAFFIC_KEYS = ["vc", "ch", "ar", "is_new"]


def traffic_summary(pages: DataFrame, window: str = TEN_SECONDS) -> DataFrame:
    """Visitors, sessions, views and time on page per version, channel, area, new flag.

    Two pre-aggregated streams are unioned and summed: one row per page view
    (pv, sv, dur) and one row per device-day first view (uv).
    """
    firsts = daily_firsts(pages, ["mid"], TRAFFIC_KEYS)
    uv = firsts.select(window_stt(F.col("ts"), window).alias("stt"), *TRAFFIC_KEYS,
                       F.lit(1).cast("long").alias("uv"), F.lit(0).cast("long").alias("sv"),
                       F.lit(0).cast("long").alias("pv"), F.lit(0).cast("long").alias("dur"))
    pv = pages.select(window_stt(F.col("ts"), window).alias("stt"), *TRAFFIC_KEYS,
                      F.lit(0).cast("long").alias("uv"),
                      F.when(F.col("last_page_id").isNull(), 1).otherwise(0).cast("long").alias("sv"),
                      F.lit(1).cast("long").alias("pv"),
                      F.coalesce(F.col("during_time"), F.lit(0)).cast("long").alias("dur"))
    agg = (uv.unionByName(pv).groupBy("stt", *TRAFFIC_KEYS)
           .agg(F.sum("uv").alias("uv_ct"), F.sum("sv").alias("sv_ct"),
                F.sum("pv").alias("pv_ct"), F.sum("dur").alias("dur_sum")))
    return finish_window(agg, window)


def home_detail_summary(pages: DataFrame, window: str = TEN_SECONDS) -> DataFrame:
    """Daily-unique visitors of the home and product-detail pages, each page on its own."""
    hd = pages.filter(F.col("page_id").isin("home", "good_detail"))
    firsts = daily_firsts(hd, ["mid", "page_id"])
    agg = (firsts.groupBy(window_stt(F.col("ts"), window).alias("stt"))
           .agg(F.sum(F.when(F.col("page_id") == "home", 1).otherwise(0)).cast("long").alias("home_uv_ct"),
                F.sum(F.when(F.col("page_id") == "good_detail", 1).otherwise(0)).cast("long")
                .alias("good_detail_uv_ct")))
    return finish_window(agg, window)


def login_summary(flags: DataFrame, window: str = TEN_SECONDS) -> DataFrame:
    agg = (flags.filter(F.col("uu") == 1)
           .groupBy(window_stt(F.col("ts"), window).alias("stt"))
           .agg(F.count(F.lit(1)).alias("uu_ct"), F.sum("back").cast("long").alias("back_ct")))
    return finish_window(agg.select("stt", "uu_ct", "back_ct"), window)


def count_summary(rows: DataFrame, name: str, window: str = TEN_SECONDS) -> DataFrame:
    """Rows per window of ``ts`` (registrations, daily-first cart adds)."""
    agg = rows.groupBy(window_stt(F.col("ts"), window).alias("stt")).agg(F.count(F.lit(1)).alias(name))
    return finish_window(agg, window)


def keyword_summary(searches: DataFrame, words: DataFrame, window: str = TEN_SECONDS) -> DataFrame:
    """Searches per keyword per window.

    Searches are first counted per (window, text); only those counts meet the
    per-text keyword lists, so a popular text is one row per window, not one
    row per search, when the join shuffles.
    """
    per_text = (searches.groupBy(window_stt(F.col("ts"), window).alias("stt"), "item")
                .agg(F.count(F.lit(1)).alias("n")))
    kw = text_keywords(per_text.select("item"), words).select("item", "keywords")
    j = per_text.join(kw, "item", "left")
    agg = (j.select("stt", F.explode_outer("keywords").alias("keyword"), "n")
           .groupBy("stt", "keyword").agg(F.sum("n").alias("keyword_count")))
    return finish_window(agg, window)


def sku_amounts(lines: DataFrame, window: str = TEN_SECONDS) -> DataFrame:
    """Order amounts per SKU and window (stt, sku_id, four amounts)."""
    lines = lines.filter(F.col("sku_id").isNotNull())
    z = lambda c: F.coalesce(F.col(c), F.lit(0))
    return (lines.groupBy(window_stt(F.col("ts"), window).alias("stt"), "sku_id")
            .agg(F.sum(z("order_price") * z("sku_num")).cast(MONEY_SUM).alias("original_amount"),
                 F.sum(z("split_activity_amount")).cast(MONEY_SUM).alias("activity_reduce_amount"),
                 F.sum(z("split_coupon_amount")).cast(MONEY_SUM).alias("coupon_reduce_amount"),
                 F.sum(z("split_total_amount")).cast(MONEY_SUM).alias("order_amount")))


def sku_summary(lines: DataFrame, hierarchy: DataFrame, window: str = TEN_SECONDS) -> DataFrame:
    """Order amounts per SKU and window, enriched after aggregation."""
    enriched = sku_amounts(lines, window).join(hierarchy, "sku_id", "left")
    out = finish_window(enriched, window)
    return out.select("stt", "edt", "cur_date", "sku_id", "sku_name", "spu_id", "spu_name",
                      "trademark_id", "trademark_name", "category3_id", "category3_name",
                      "category2_id", "category2_name", "category1_id", "category1_name",
                      "original_amount", "activity_reduce_amount", "coupon_reduce_amount", "order_amount")


def province_amounts(lines: DataFrame, window: str = TEN_SECONDS) -> DataFrame:
    """Distinct orders and order amount per province and window."""
    lines = lines.filter(F.col("province_id").isNotNull())
    return (lines.groupBy(window_stt(F.col("ts"), window).alias("stt"), "province_id")
            .agg(F.count_distinct("order_id").alias("order_count"),
                 F.sum(F.coalesce(F.col("split_total_amount"), F.lit(0))).cast(MONEY_SUM).alias("order_amount")))


def province_summary(lines: DataFrame, provinces: DataFrame, window: str = TEN_SECONDS) -> DataFrame:
    """Distinct orders and order amount per province and window, with the name."""
    enriched = province_amounts(lines, window).join(broadcast_if_small(provinces), "province_id", "left")
    out = finish_window(enriched, window)
    return out.select("stt", "edt", "cur_date", "province_id", "province_name", "order_count", "order_amount")
