"""Jobs about customers: profiles, visits and the orders they led to, products bought together."""

from __future__ import annotations

from eventmart.operators import customers, daily, facts, logs, orders
from eventmart.plans import trade
from eventmart.session import materialize
from eventmart.sources.topics import read_topic


def _pages(spark, root):
    """Page views; what these jobs use doesn't depend on the new-visitor flag, so it isn't repaired."""
    return logs.page_rows(logs.kept_logs(read_topic(spark, root, "log_records")))


def user_profile(spark, root):
    """Everything each user did so far; the business changes are decoded once for all its sources."""
    changes = trade.stored_changes(spark, root, tables=(*trade.PAYMENT_TABLES, "cart_info", "comment_info"))
    business, codes = trade.business_changes(spark, root, changes), trade.dictionary(spark, root, changes)
    lines = materialize(facts.order_details(business), "order_lines")
    refund_changes = trade.clean_changes(spark, root, ("refund_changes",), ("order_refund_info", "refund_payment"))
    requests = orders.refund_requests(refund_changes, facts.order_info_current(business))
    return customers.user_profiles(
        trade.registrations(spark, root), daily.login_flags(_pages(spark, root)), facts.cart_adds(business), lines,
        facts.paid_lines(facts.payment_successes(business), lines, codes), orders.refund_payments(refund_changes, requests, codes),
        facts.comments(business, codes))


def visit_outcomes(spark, root):
    pages = _pages(spark, root).select("seq", "mid", "sid", "uid", "ts", "ch", "vc", "ar", "page_id", "during_time")
    return customers.visit_outcomes(materialize(pages, "page_views"), trade.dwd_order_detail(spark, root))


def sku_bought_together(spark, root):
    lines = trade.dwd_order_detail(spark, root).select("order_id", "sku_id").dropna().distinct()
    return customers.bought_together(materialize(lines, "baskets"))
