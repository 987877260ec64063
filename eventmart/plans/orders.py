"""Jobs about the life of orders, refunds, and daily reports over logs and trade."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventmart.functions.values import to_long
from eventmart.operators import daily, dims, facts, logs, orders, reports
from eventmart.plans import trade
from eventmart.session import materialize
from eventmart.sources.topics import read_topic

def _order_facts(spark, root):
    """Order lines and paid lines, both stored, from one pass over the tables that make them."""
    changes = trade.stored_changes(spark, root, tables=trade.PAYMENT_TABLES)
    business = trade.business_changes(spark, root, changes)
    lines = materialize(facts.order_details(business), "order_lines")
    return lines, facts.paid_lines(facts.payment_successes(business), lines, trade.dictionary(spark, root, changes))


def dwd_trade_order_cancel(spark, root):
    changes = trade.order_changes(spark, root)
    return orders.order_cancels(changes, facts.order_details(changes))


def dwd_trade_refund(spark, root):
    changes = trade.clean_changes(spark, root, ("refund_changes",), ("order_refund_info",))
    return orders.refund_requests(changes, trade.order_info_current(spark, root))


def dwd_trade_refund_pay_success(spark, root):
    changes = trade.clean_changes(spark, root, ("refund_changes",), ("refund_payment",))
    return orders.refund_payments(changes, dwd_trade_refund(spark, root), trade.dictionary(spark, root))


def order_lifecycle(spark, root):
    return orders.order_lifecycle(trade.table_changes(spark, root, "order_info"), dwd_trade_refund_pay_success(spark, root))


def dws_trade_order_window(spark, root):
    return orders.trade_window(*_order_facts(spark, root))


def _logs(spark, root):
    return logs.kept_logs(read_topic(spark, root, "log_records"))


def app_quality_daily(spark, root):
    return reports.app_quality(_logs(spark, root))


def register_retention(spark, root):
    return reports.register_retention(trade.registrations(spark, root), daily.login_flags(logs.page_rows(_logs(spark, root))))


def sku_funnel_daily(spark, root):
    kept = materialize(_logs(spark, root).select("seq", "mid", "uid", "sid", "vc", "ch", "ar", "is_new", "ts", "start", "page", "displays"), "page_logs")
    return reports.sku_funnel(logs.display_rows(kept), logs.page_rows(kept), trade.dwd_cart_add(spark, root), *_order_facts(spark, root))


def promotion_daily(spark, root):
    current = dims.mirror_tables(trade.clean_changes(spark, root, ("dim_changes",), ("activity_info", "coupon_info")))
    names = current.select(F.regexp_replace("tbl", "_info$", "").alias("kind"), to_long(F.col("row_key")).alias("promo_id"),
                           F.coalesce(F.when(F.col("tbl") == "activity_info", F.col("data")["activity_name"]), F.col("data")["coupon_name"]).alias("promo_name"))
    return reports.promotions(*_order_facts(spark, root), names)
