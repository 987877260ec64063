"""Physical plans of the batch jobs stay distributed and JVM-side."""

import pytest

from eventmart.plans import trade, traffic

JOBS = {
    **{n: getattr(traffic, n) for n in (
        "parse_log_topic", "log_quarantine", "clean_logs", "repair_is_new", "dwd_base_log", "log_pages",
        "log_displays", "log_actions", "segment_keywords", "device_daily_first", "login_flags", "dws_traffic",
        "traffic_daily", "dws_home_detail", "dws_login", "dws_keyword", "late_log_rows")},
    **{n: getattr(trade, n) for n in (
        "parse_db_topic", "clean_db_changes", "current_rules", "dim_lifecycle", "route_dims", "dim_upsert",
        "dim_sync", "sku_hierarchy", "dwd_base_db", "dwd_comment", "dwd_cart_add", "dwd_order_detail",
        "order_detail_deltas", "dwd_pay_success", "order_info_current", "cart_current", "dws_cart_uu",
        "dws_register", "dws_sku_order", "dws_province_order", "trade_reconcile", "late_change_rows")},
}

FORBIDDEN = {
    "CartesianProduct": "cross join",
    "BroadcastNestedLoopJoin": "join without an equality key",
    "BatchEvalPython": "row-at-a-time Python UDF",
    "SinglePartition": "everything in one task",
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_is_distributed(spark, tiny, name):
    plan = JOBS[name](spark, tiny)._jdf.queryExecution().executedPlan().toString()
    found = [why for op, why in FORBIDDEN.items() if op in plan]
    assert not found, (name, found)
