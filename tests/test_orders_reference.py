"""Order-life jobs and daily reports against their reference SQL on the sample tables and the odd tables."""

import pytest

from eventmart.plans import orders, orders_sql

from .compare import assert_same

CASES = ["dwd_trade_order_cancel", "dwd_trade_refund", "dwd_trade_refund_pay_success", "order_lifecycle", "dws_trade_order_window",
         "app_quality_daily", "register_retention", "sku_funnel_daily", "promotion_daily"]


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name):
    root = request.getfixturevalue(which)
    result = getattr(orders, name)(spark, root)
    assert_same(result, root, getattr(orders_sql, f"{name.upper()}_SQL"))
    assert result.count()
