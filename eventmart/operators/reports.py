"""Daily reports that bring logs, orders and payments together.

Each source is counted by itself first; only those small counts are combined.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.functions.time import business_date
from eventmart.functions.values import MONEY_SUM, to_long


def digits_to_long(c: Column) -> Column:
    """An id written in ASCII digits, as a number; null for any other text."""
    return F.when(c.rlike(r"\A[0-9]+\z"), to_long(c))


def _combined(keys: list[str], measures: dict[str, str], parts: list[DataFrame]) -> DataFrame:
    """Add up counts of several sources by ``keys``; ``measures`` maps each column to its type."""
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.groupBy(*keys).agg(*[F.coalesce(F.sum(m), F.lit(0)).cast(t).alias(m) for m, t in measures.items()])


def sku_funnel(displays: DataFrame, pages: DataFrame, adds: DataFrame, lines: DataFrame, paid: DataFrame) -> DataFrame:
    """Per day and product: shown, opened, added to a cart, ordered and paid."""
    day = business_date(F.col("ts")).alias("cur_date")

    def count(rows, sku, *measures):
        rows = rows.select(day, sku.alias("sku_id"), *[c for c in ("order_id", "split_total_amount") if c in rows.columns])
        return rows.dropna(subset=["cur_date", "sku_id"]).groupBy("cur_date", "sku_id").agg(*measures)

    item, sku = digits_to_long(F.col("item")), F.col("sku_id")
    sold = lambda name: (F.count_distinct("order_id").alias(f"{name}_count"), F.sum("split_total_amount").alias(f"{name}_amount"))
    return _combined(["cur_date", "sku_id"], {
        "display_ct": "bigint", "detail_ct": "bigint", "cart_add_ct": "bigint", "order_count": "bigint", "order_amount": MONEY_SUM,
        "pay_count": "bigint", "pay_amount": MONEY_SUM}, [
        count(displays.filter("item_type = 'sku_id'"), item, F.count("*").alias("display_ct")),
        count(pages.filter("page_id = 'good_detail' and item_type = 'sku_id'"), item, F.count("*").alias("detail_ct")),
        count(adds, sku, F.count("*").alias("cart_add_ct")),
        count(lines, sku, *sold("order")), count(paid, sku, *sold("pay"))])


def register_retention(registrations: DataFrame, logins: DataFrame) -> DataFrame:
    """How many of each day's new users (id, ts) log in (uid, cur_date) on each later day."""
    users = registrations.groupBy("id").agg(F.min("ts").alias("ts")).select("id", business_date(F.col("ts")).alias("register_date"))
    size = users.groupBy("register_date").agg(F.count("*").alias("register_uu"))
    back = users.join(logins.select(F.col("uid").alias("id"), "cur_date").distinct(), "id")
    back = back.withColumn("day_n", F.datediff("cur_date", "register_date")).filter("day_n >= 0")
    found = back.groupBy("register_date", "day_n").agg(F.count("*").alias("login_uu"))
    return found.join(size, "register_date").select("register_date", "day_n", "register_uu", "login_uu",
                                                    (F.col("login_uu") / F.col("register_uu")).alias("retention"))


def app_quality(logs: DataFrame) -> DataFrame:
    """Launches, their loading time, page views and errors per app version and day, in one pass over usable logs."""
    has_start, has_error = F.col("start").isNotNull(), F.col("err").isNotNull()
    return logs.groupBy(business_date(F.col("ts")).alias("cur_date"), "vc").agg(
        F.count_distinct("mid").alias("mid_ct"), F.count_if(has_start).alias("start_ct"),
        F.avg(to_long(F.col("start")["loading_time"])).alias("loading_time_avg"), F.count_if(~has_start).alias("page_ct"),
        F.count_if(has_error).alias("err_ct"), F.count_distinct(F.when(has_error, F.col("mid"))).alias("err_mid_ct"))


def promotions(lines: DataFrame, paid: DataFrame, names: DataFrame) -> DataFrame:
    """What each activity and coupon cost and sold per day; ``names`` holds kind, promo_id and promo_name."""
    paid = paid.select("id", F.lit(True).alias("paid"))
    promo = lambda kind, key, cost: F.struct(F.lit(kind).alias("kind"), F.col(key).alias("promo_id"), F.col(cost).alias("reduced"))
    rows = lines.join(paid, "id", "left").select(
        business_date(F.col("ts")).alias("cur_date"), "order_id", "user_id", "paid", (F.col("order_price") * F.col("sku_num")).alias("original"),
        "split_total_amount", F.explode(F.array(promo("activity", "activity_id", "split_activity_amount"),
                                                promo("coupon", "coupon_id", "split_coupon_amount"))).alias("p"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM)
    sums = rows.filter("p.promo_id is not null").groupBy("cur_date", "p.kind", "p.promo_id").agg(
        F.count_distinct("order_id").alias("order_count"), F.count_distinct("user_id").alias("user_ct"),
        total("original").alias("original_amount"), total("p.reduced").alias("reduce_amount"), total("split_total_amount").alias("order_amount"),
        total(F.when(F.col("paid"), F.col("split_total_amount"))).alias("pay_amount"))
    return sums.join(names, ["kind", "promo_id"], "left").select(
        "cur_date", "kind", "promo_id", "promo_name", "order_count", "user_ct", "original_amount", "reduce_amount", "order_amount", "pay_amount")
