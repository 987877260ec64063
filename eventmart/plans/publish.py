"""Build the warehouse as durable tables.

``publish(spark, root, target, layers)`` runs the batch jobs over the topic
tables in ``root`` and writes each output under ``target``:

* ``logs``: quarantined records, parsed logs, and the five detail tables
  (start, err, page, display, action);
* ``changes``: quarantined change records, decoded changes partitioned by table,
  and the rule snapshot and rules in force;
* ``dims``: every dimension table, partitioned by ``sink_table``;
* ``facts``: comment, cart-add, order-line, paid-line facts and current orders and carts;
* ``summaries``: every window summary, partitioned by ``cur_date``.

Each run writes a new version folder (``target/<table>/v=<run id>``), so readers of
an older version are never disturbed and a failed run leaves no partial table
behind in a version readers use.

Command line: ``python -m eventmart.plans.publish ROOT TARGET [LAYER ...]``.
"""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession

from eventmart.plans import trade, traffic

LOG_DETAILS = ("start", "err", "page", "display", "action")


def _jobs(layer: str):
    if layer == "logs":
        return {"log_quarantine": (traffic.log_quarantine, None),
                "parsed_logs": (traffic.parse_log_topic, None),
                "dwd_traffic_start": (traffic.log_starts, None),
                "dwd_traffic_err": (traffic.log_errors, None),
                "dwd_traffic_page": (traffic.log_pages, None),
                "dwd_traffic_display": (traffic.log_displays, None),
                "dwd_traffic_action": (traffic.log_actions, None)}
    if layer == "changes":
        return {"db_quarantine": (trade.db_quarantine, None),
                "changes": (trade.parse_db_topic, "tbl"),
                "rule_snapshot": (trade.rule_snapshot, None),
                "rules": (trade.current_rules, None)}
    if layer == "dims":
        return {"dim": (trade.dim_sync, "sink_table")}
    if layer == "facts":
        return {"dwd_interaction_comment_info": (trade.dwd_comment, None),
                "dwd_trade_cart_add": (trade.dwd_cart_add, None),
                "dwd_trade_order_detail": (trade.dwd_order_detail, None),
                "dwd_trade_order_payment_success": (trade.dwd_pay_success, None),
                "dwd_base_db": (trade.dwd_base_db, "sink_table"),
                "order_info_current": (trade.order_info_current, None),
                "cart_current": (trade.cart_current, None)}
    if layer == "summaries":
        return {"dws_traffic_source_keyword_page_view_window": (traffic.dws_keyword, "cur_date"),
                "dws_traffic_vc_ch_ar_is_new_page_view_window": (traffic.dws_traffic, "cur_date"),
                "dws_traffic_home_detail_page_view_window": (traffic.dws_home_detail, "cur_date"),
                "dws_user_user_login_window": (traffic.dws_login, "cur_date"),
                "dws_user_user_register_window": (trade.dws_register, "cur_date"),
                "dws_trade_cart_add_uu_window": (trade.dws_cart_uu, "cur_date"),
                "dws_trade_sku_order_window": (trade.dws_sku_order, "cur_date"),
                "dws_trade_province_order_window": (trade.dws_province_order, "cur_date")}
    raise ValueError(f"unknown layer {layer!r}")


LAYERS = ("logs", "changes", "dims", "facts", "summaries")


def write_table(df: DataFrame, path: str, partition_by: str | None) -> None:
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)


def publish(spark: SparkSession, root: str, target: str, layers=LAYERS) -> dict[str, str]:
    """Write the chosen layers; returns table name -> folder of this run's version."""
    version = uuid.uuid4().hex[:12]
    out = {}
    for layer in layers:
        for name, (job, part) in _jobs(layer).items():
            path = f"{target.rstrip('/')}/{name}/v={version}"
            write_table(job(spark, root), path, part)
            out[name] = path
    return out


if __name__ == "__main__":
    from eventmart.session import build_session

    if len(sys.argv) < 3:
        raise SystemExit("usage: python -m eventmart.plans.publish ROOT TARGET [LAYER ...]")
    session = build_session()
    for table, folder in publish(session, sys.argv[1], sys.argv[2], sys.argv[3:] or LAYERS).items():
        print(table, folder)
