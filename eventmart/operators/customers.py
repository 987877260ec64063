"""What customers did: their profile, the outcome of their visits, and what they buy together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.functions.values import MONEY_SUM
from eventmart.operators.reports import digits_to_long

HOUR_MS = 3_600_000


def _money(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM)


def _number(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def user_profiles(registrations: DataFrame, logins: DataFrame, adds: DataFrame, lines: DataFrame, paid: DataFrame,
                  refunds: DataFrame, comments: DataFrame) -> DataFrame:
    """One row per user that any source names, with counts and sums over each source.

    Each source is summed up per user first, so only one row per user and source meets the
    others. Ids that logs and registrations send as text count by value.
    """
    def per_user(rows: DataFrame, user: Column, *measures: Column) -> DataFrame:
        return rows.withColumn("user_id", user).filter("user_id is not null").groupBy("user_id").agg(*measures)

    user = F.col("user_id")
    parts = [
        per_user(registrations, digits_to_long(F.col("id")), F.min("ts").alias("register_ts")),
        per_user(logins, digits_to_long(F.col("uid")), F.count_distinct("cur_date").alias("login_days"),
                 F.max("cur_date").alias("last_login_date")),
        per_user(adds, user, F.sum("sku_num").alias("cart_add_num")),
        per_user(lines, user, F.count_distinct("order_id").alias("order_count"), F.sum("split_total_amount").alias("order_amount"),
                 F.min("ts").alias("first_order_ts"), F.max("ts").alias("last_order_ts")),
        per_user(paid, user, F.sum("split_total_amount").alias("pay_amount")),
        per_user(refunds, user, F.sum("refund_amount").alias("refund_amount")),
        per_user(comments, user, F.count("*").alias("comment_ct"))]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.groupBy("user_id").agg(
        F.min("register_ts").alias("register_ts"), _number("login_days").alias("login_days"),
        F.max("last_login_date").alias("last_login_date"), _number("cart_add_num").alias("cart_add_num"),
        _number("order_count").alias("order_count"), _money("order_amount").alias("order_amount"),
        F.min("first_order_ts").alias("first_order_ts"), F.max("last_order_ts").alias("last_order_ts"),
        _money("pay_amount").alias("pay_amount"), _money("refund_amount").alias("refund_amount"),
        _number("comment_ct").alias("comment_ct"))


def order_visits(pages: DataFrame, orders: DataFrame) -> DataFrame:
    """The visit (mid, sid) in which each order (uid, ts, amount) was placed: that of its user's last page view until then.

    Orders without an earlier page view are left out. The views of one user are searched hour
    by hour; where an hour holds none before the order, the last view of an earlier hour
    counts. So no task has to sort all views of a very busy user.
    """
    views = pages.filter("uid is not null").select("uid", "ts", "seq", F.struct("mid", "sid").alias("visit"))
    rows = views.unionByName(orders.select("uid", "ts", "amount", F.lit(True).alias("is_order")), allowMissingColumns=True)
    rows = rows.withColumn("hour", F.floor(F.unix_millis("ts") / HOUR_MS))
    # A view at the very time of the order comes before it.
    within = Window.partitionBy("uid", "hour").orderBy("ts", F.col("is_order").asc_nulls_first(), "seq")
    placed = rows.withColumn("near", F.last("visit", True).over(within.rowsBetween(Window.unboundedPreceding, 0))).filter("is_order")
    hours = rows.groupBy("uid", "hour").agg(F.max(F.when(F.col("visit").isNotNull(), F.struct("ts", "seq", "visit"))).alias("last"))
    before = Window.partitionBy("uid").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("uid", "hour", F.last("last.visit", True).over(before).alias("earlier"))
    found = placed.join(hours, ["uid", "hour"]).select(F.coalesce("near", "earlier").alias("visit"), "amount")
    return found.filter("visit is not null").select("visit.mid", "visit.sid", "amount")


def visit_outcomes(pages: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per visit: channel, first and last page, pages seen, time spent, and the orders placed in it."""
    orders = lines.filter("order_id is not null").groupBy("order_id").agg(
        F.min(F.struct("ts", "id", "user_id")).alias("first"), _money("split_total_amount").alias("amount"))
    orders = orders.select(F.col("first.user_id").cast("string").alias("uid"), "first.ts", "amount").dropna(subset=["uid", "ts"])
    sold = order_visits(pages, orders).groupBy("mid", "sid").agg(F.count("*").alias("order_count"), F.sum("amount").alias("order_amount"))
    visits = pages.groupBy("mid", "sid").agg(
        F.min(F.struct("ts", "seq", "ch", "vc", "ar", "page_id")).alias("first"), F.max(F.struct("ts", "seq", "page_id")).alias("last"),
        F.count("*").alias("page_ct"), F.sum("during_time").alias("dur_sum"))
    both = visits.unionByName(sold, allowMissingColumns=True).groupBy("mid", "sid").agg(
        F.max("first").alias("first"), F.max("last").alias("last"),
        *[_number(c).alias(c) for c in ("page_ct", "dur_sum", "order_count")], _money("order_amount").alias("order_amount"))
    return both.select("mid", "sid", F.col("first.ts").alias("start_ts"), F.col("last.ts").alias("end_ts"), "first.ch", "first.vc",
                       "first.ar", F.col("first.page_id").alias("entry_page"), F.col("last.page_id").alias("exit_page"),
                       "page_ct", "dur_sum", "order_count", "order_amount")


def bought_together(baskets: DataFrame) -> DataFrame:
    """Pairs of products in the same order, and how much more often they meet than by chance (lift).

    ``baskets`` holds each order_id and sku_id once and is read several times, so pass a
    stored table. The pairs of an order are as many as the report needs: every pair counts.
    """
    orders = baskets.select("order_id").distinct().count()
    other = baskets.select("order_id", F.col("sku_id").alias("sku_b"))
    pairs = (baskets.withColumnRenamed("sku_id", "sku_a").join(other, "order_id").filter("sku_a < sku_b")
             .groupBy("sku_a", "sku_b").agg(F.count("*").alias("pair_orders")))
    sold = baskets.groupBy("sku_id").agg(F.count("*").alias("n"))
    held = lambda side: sold.select(F.col("sku_id").alias(f"sku_{side}"), F.col("n").alias(f"{side}_orders"))
    chance = F.col("a_orders").cast("double") * F.col("b_orders")
    return pairs.join(held("a"), "sku_a").join(held("b"), "sku_b").select(
        "sku_a", "sku_b", "pair_orders", "a_orders", "b_orders", (F.col("pair_orders") * F.lit(float(orders)) / chance).alias("lift"))
