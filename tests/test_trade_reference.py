"""Change-topic jobs against their reference SQL on the sample tables and the odd tables."""

import pytest

from eventmart.plans import trade, trade_sql

from .compare import assert_same

CASES = [
    ("db_quarantine", trade.db_quarantine, trade_sql.DB_QUARANTINE_SQL),
    ("clean_db_changes", trade.clean_db_changes, trade_sql.CLEAN_DB_CHANGES_SQL),
    ("dwd_cart_add", trade.dwd_cart_add, trade_sql.DWD_CART_ADD_SQL),
    ("cart_user_daily_first", trade.cart_user_daily_first, trade_sql.CART_USER_DAILY_FIRST_SQL),
    ("dws_cart_uu", trade.dws_cart_uu, trade_sql.DWS_CART_UU_SQL),
    ("payment_success_changes", trade.payment_success_changes, trade_sql.PAYMENT_SUCCESS_CHANGES_SQL),
    ("order_line_inserts", trade.order_line_inserts, trade_sql.ORDER_LINE_INSERTS_SQL),
    ("dwd_order_detail", trade.dwd_order_detail, trade_sql.DWD_ORDER_DETAIL_SQL),
    ("order_detail_deltas", trade.order_detail_deltas, trade_sql.ORDER_DETAIL_DELTAS_SQL),
    ("order_info_current", trade.order_info_current, trade_sql.ORDER_INFO_CURRENT_SQL),
    ("cart_current", trade.cart_current, trade_sql.CART_CURRENT_SQL),
    ("late_change_rows", trade.late_change_rows, trade_sql.LATE_CHANGE_ROWS_SQL),
    ("dwd_comment", trade.dwd_comment, trade_sql.DWD_COMMENT_SQL),
    ("dwd_pay_success", trade.dwd_pay_success, trade_sql.DWD_PAY_SUCCESS_SQL),
    ("dwd_pay_success_literal", trade.dwd_pay_success_literal, trade_sql.DWD_PAY_SUCCESS_LITERAL_SQL),
    ("rule_snapshot", trade.rule_snapshot, trade_sql.RULE_SNAPSHOT_SQL),
    ("current_rules", trade.current_rules, trade_sql.CURRENT_RULES_SQL),
    ("dim_lifecycle", trade.dim_lifecycle, trade_sql.DIM_LIFECYCLE_SQL),
    ("dim_upsert", trade.dim_upsert, trade_sql.DIM_UPSERT_SQL),
    ("dim_sync", trade.dim_sync, trade_sql.DIM_SYNC_SQL),
    ("sku_hierarchy", trade.sku_hierarchy, trade_sql.SKU_HIERARCHY_SQL),
    ("dwd_base_db", trade.dwd_base_db, trade_sql.DWD_BASE_DB_SQL),
    ("dws_register", trade.dws_register, trade_sql.DWS_REGISTER_SQL),
    ("dws_sku_order", trade.dws_sku_order, trade_sql.DWS_SKU_ORDER_SQL),
    ("sku_order_daily", trade.sku_order_daily, trade_sql.SKU_ORDER_DAILY_SQL),
    ("dws_province_order", trade.dws_province_order, trade_sql.DWS_PROVINCE_ORDER_SQL),
    ("province_order_daily", trade.province_order_daily, trade_sql.PROVINCE_ORDER_DAILY_SQL),
    ("trade_reconcile", trade.trade_reconcile, trade_sql.TRADE_RECONCILE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)
