"""What becomes of orders: cancellations, refunds, and the life of each order.

Inputs are clean change rows (``topic, seq, tbl, type, ts, data, old``) and the facts made
from them. Where several changes tell the same thing, the latest (ts, seq) counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.functions.values import MONEY_SUM, to_long
from eventmart.operators.daily import user_daily_first
from eventmart.operators.dims import lookup_code_as_of
from eventmart.operators.facts import D, _long, _money, _text, latest_per_key
from eventmart.operators.windows import TEN_SECONDS, finish_window, window_stt

NEW, PAID, CANCELLED, FINISHED = "1001", "1002", "1003", "1004"
REFUND_PAID = "1602"


def order_cancels(changes: DataFrame, lines: DataFrame) -> DataFrame:
    """The lines of every order that went from new to cancelled, however long after the order."""
    c = changes.filter((F.col("tbl") == "order_info") & (F.col("type") == "update")
                       & (F.col("old")["order_status"] == NEW) & (D("order_status") == CANCELLED))
    c = c.select(to_long(D("id")).alias("order_id"), "ts", "seq", D("operate_time").alias("cancel_time"))
    c = latest_per_key(c.filter(F.col("order_id").isNotNull()), "order_id").drop("seq")
    return lines.drop("ts").join(c, "order_id").select(
        "id", "order_id", "user_id", "province_id", "sku_id", "sku_name", "order_price", "sku_num", "create_time", "cancel_time",
        "split_total_amount", "split_activity_amount", "split_coupon_amount", "activity_id", "activity_rule_id", "coupon_id", "ts")


def refund_requests(changes: DataFrame, orders: DataFrame) -> DataFrame:
    """Every refund request with the province of its order; what happens to the request later changes nothing."""
    r = changes.filter((F.col("tbl") == "order_refund_info") & (F.col("type") == "insert"))
    r = r.select(_long("id"), _long("user_id"), _long("order_id"), _long("sku_id"), _text("refund_type"), _long("refund_num"),
                 _money("refund_amount"), _text("refund_reason_type"), _text("refund_reason_txt"), _text("create_time"), "ts", "seq")
    r = latest_per_key(r.filter(F.col("id").isNotNull()), "id")
    provinces = orders.select(F.col("id").alias("order_id"), "province_id")
    return r.join(provinces, "order_id", "left").select(
        "id", "user_id", "order_id", "sku_id", "province_id", "refund_type", "refund_num", "refund_amount", "refund_reason_type",
        "refund_reason_txt", "create_time", "ts")


def refund_payments(changes: DataFrame, requests: DataFrame, dic_versions: DataFrame) -> DataFrame:
    """Refund payments that reached the paid status, with their request and the payment type's name at that time."""
    p = changes.filter((F.col("tbl") == "refund_payment") & (F.col("type") == "update")
                       & F.col("old")["refund_status"].isNotNull() & (D("refund_status") == REFUND_PAID))
    p = p.select(_long("id"), _long("refund_id"), _long("order_id"), _long("sku_id"), D("payment_type").alias("payment_type_code"),
                 D("total_amount").try_cast("decimal(16,2)").alias("refund_amount"), _text("callback_time"), "ts", "seq")
    p = latest_per_key(p.filter(F.col("id").isNotNull()), "id")
    p = lookup_code_as_of(p, "payment_type_code", "ts", dic_versions, "payment_type_name", "left")
    r = requests.select(F.col("id").alias("refund_id"), "user_id", "province_id", "refund_type", "refund_reason_type", "refund_num")
    return p.join(r, "refund_id", "left").select(
        "id", "refund_id", "order_id", "sku_id", "user_id", "province_id", "payment_type_code", "payment_type_name", "refund_type",
        "refund_reason_type", "refund_num", "refund_amount", "callback_time", "ts")


def order_lifecycle(changes: DataFrame, refunds: DataFrame) -> DataFrame:
    """One row per order: its latest state, when it first reached each status, and what was refunded."""
    c = changes.filter((F.col("tbl") == "order_info") & ~F.col("type").eqNullSafe("delete"))
    c = c.select(_long("id"), _long("user_id"), _long("province_id"), _text("order_status"), _money("total_amount"), "ts", "seq")
    reached = lambda status: F.min(F.when(F.col("order_status") == status, F.col("ts")))
    state = ("user_id", "province_id", "order_status", "total_amount")
    orders = c.filter(F.col("id").isNotNull()).groupBy("id").agg(
        F.max_by(F.struct(*state), F.struct("ts", "seq")).alias("last"),
        reached(NEW).alias("order_ts"), reached(PAID).alias("pay_ts"), reached(CANCELLED).alias("cancel_ts"), reached(FINISHED).alias("finish_ts"))
    paid_back = refunds.groupBy(F.col("order_id").alias("id")).agg(F.sum("refund_amount").alias("refund_amount"))
    return orders.join(paid_back, "id", "left").select(
        "id", *[F.col(f"last.{c}").alias(c) for c in state], "order_ts", "pay_ts", "cancel_ts", "finish_ts",
        (F.unix_seconds("pay_ts") - F.unix_seconds("order_ts")).alias("pay_seconds"),
        F.coalesce("refund_amount", F.lit(0)).cast(MONEY_SUM).alias("refund_amount"))


def trade_window(lines: DataFrame, paid: DataFrame, window: str = TEN_SECONDS) -> DataFrame:
    """Distinct orders and daily-unique paying users per window."""
    stt = window_stt(F.col("ts"), window).alias("stt")
    none = F.lit(0).cast("long")
    orders = lines.filter(F.col("order_id").isNotNull()).select(stt, "order_id").distinct().select("stt", F.lit(1).alias("orders"), none.alias("payers"))
    # Lines paid at the same time lie in the same window, so any of them may stand for the user.
    payers = user_daily_first(paid.withColumn("seq", F.col("id"))).select(stt, none.alias("orders"), F.lit(1).alias("payers"))
    both = orders.unionAll(payers).groupBy("stt").agg(F.sum("orders").alias("order_count"), F.sum("payers").alias("pay_uu_ct"))
    return finish_window(both, window)
