"""The whole warehouse in one run: every topic is decoded once, and shared layers are stored once.

``build`` writes all tables of a run below ``target/<version>/`` and lists the version as
finished only after the last table. ``read_built`` reads the newest finished version, so
readers never see half a table, a failed run changes nothing, and a repeated run replaces
the rows of the one before. Older versions stay until their owner deletes them.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.functions.time import business_date
from eventmart.operators import changes as C
from eventmart.operators import daily, dims, facts, logs, orders, summaries
from eventmart.operators.windows import TEN_SECONDS
from eventmart.plans import trade
from eventmart.session import materialize, new_run_dir
from eventmart.sources.topics import read_table, read_topic

TOPICS = (*trade.CHANGE_TOPICS, "refund_changes")
# Tables that hold the rows of many: each value of sink_table names one.
ROUTED = ("routed_facts", "dimensions")


def _log_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    kept = materialize(logs.kept_logs(read_topic(spark, root, "log_records")), "kept_logs")
    repaired = materialize(logs.repair_flags(kept), "repaired_logs")
    pages = logs.page_rows(repaired)
    words = read_table(spark, root, "segment_words").select("word")
    return {
        "log_starts": logs.start_rows(repaired), "log_pages": pages, "log_errors": logs.error_rows(repaired),
        "log_displays": logs.display_rows(repaired), "log_actions": logs.action_rows(repaired),
        "dws_keyword": summaries.keyword_summary(logs.search_queries(pages), words, TEN_SECONDS),
        "dws_traffic": summaries.traffic_summary(pages, TEN_SECONDS),
        "dws_home_detail": summaries.home_detail_summary(pages, TEN_SECONDS),
        "dws_login": summaries.login_summary(daily.login_flags(pages), TEN_SECONDS)}


def _trade_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    parsed = materialize(trade.parsed_changes(spark, root, TOPICS), "changes", partition_by=["topic", "tbl"])
    clean, feed = C.keep_clean(parsed), trade.rule_feed(spark, root)
    business, refunds = trade.business_changes(spark, root, clean), clean.filter("topic = 'refund_changes'")
    codes = trade.dictionary(spark, root, clean)
    lines = materialize(facts.order_details(business), "order_lines")
    paid = materialize(facts.paid_lines(facts.payment_successes(business), lines, codes), "paid_lines")
    adds = materialize(facts.cart_adds(business), "cart_adds")
    requests = materialize(orders.refund_requests(refunds, facts.order_info_current(business)), "refund_requests")
    routed = materialize(facts.route_facts(parsed.filter("topic = 'db_changes'"), feed), "routed_facts")
    current = trade.dim_tables(spark, root, stored=clean.filter(F.col("topic").isin(*trade.CHANGE_TOPICS)))
    return {
        "dwd_comment": facts.comments(business, codes), "dwd_cart_add": adds, "dwd_order_detail": lines, "dwd_pay_success": paid,
        "dwd_trade_order_cancel": orders.order_cancels(business, lines), "dwd_trade_refund": requests,
        "dwd_trade_refund_pay_success": orders.refund_payments(refunds, requests, codes),
        "dws_register": summaries.count_summary(facts.registrations(routed), "register_ct", TEN_SECONDS),
        "dws_cart_uu": summaries.count_summary(daily.user_daily_first(adds, "user_id"), "cart_add_uu_ct", TEN_SECONDS),
        "dws_sku_order": summaries.sku_summary(lines, dims.sku_hierarchy(current), TEN_SECONDS),
        "dws_province_order": summaries.province_summary(lines, dims.provinces(current), TEN_SECONDS),
        "dws_trade_order_window": orders.trade_window(lines, paid),
        "routed_facts": routed, "dimensions": current}


def _undecodable(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Records of every topic that can't be decoded. Rule records name their table elsewhere, so they may lack one here."""
    changes = C.db_quarantine(trade.change_records(spark, root, (*TOPICS, "rule_changes")))
    return {"quarantined_logs": logs.log_quarantine(read_topic(spark, root, "log_records")),
            "quarantined_changes": changes.filter("topic != 'rule_changes' or reason != 'no_table'")}


def build(spark: SparkSession, root: str, target: str) -> str:
    """Write every table of the warehouse; returns the new version."""
    version = uuid.uuid4().hex
    for make in (_undecodable, _log_tables, _trade_tables):
        for name, table in make(spark, root).items():
            by = "sink_table" if name in ROUTED else "cur_date" if "cur_date" in table.columns else None
            writer = table.write.mode("errorifexists")
            (writer.partitionBy(by) if by else writer).parquet(f"{target}/{version}/{name}")
    finished = spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("finished"))
    finished.write.mode("append").parquet(f"{target}/finished")
    return version


def read_built(spark: SparkSession, target: str, name: str) -> DataFrame:
    """Table ``name`` of the newest finished version."""
    newest = spark.read.parquet(f"{target}/finished").agg(F.max_by("version", "finished")).first()[0]
    return spark.read.parquet(f"{target}/{newest}/{name}")


TABLES = ("log_starts", "log_pages", "log_errors", "log_displays", "log_actions", "dwd_comment", "dwd_cart_add", "dwd_order_detail",
          "dwd_pay_success", "dwd_trade_order_cancel", "dwd_trade_refund", "dwd_trade_refund_pay_success", "dws_keyword", "dws_traffic",
          "dws_home_detail", "dws_login", "dws_register", "dws_cart_uu", "dws_sku_order", "dws_province_order",
          "dws_trade_order_window", *ROUTED)


def rows_per_day(spark: SparkSession, target: str) -> DataFrame:
    """How many rows each table received per day. Dimension rows, which are current states, have no day."""
    def count(name: str) -> DataFrame:
        table = read_built(spark, target, name)
        table_name = F.col("sink_table") if name in ROUTED else F.lit(name)
        day = F.col("cur_date") if "cur_date" in table.columns else business_date(F.col("ts")) if "ts" in table.columns else F.lit(None)
        return table.groupBy(table_name.alias("table_name"), day.cast("string").alias("cur_date")).count()

    counts = reduce(DataFrame.unionAll, [count(name) for name in TABLES])
    return counts.groupBy("table_name", "cur_date").agg(F.sum("count").alias("row_count"))


def warehouse_build(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Build the warehouse (in a new folder unless ``target`` is given) and report its rows per table and day."""
    target = target or new_run_dir(spark, "warehouse")
    build(spark, root, target)
    return rows_per_day(spark, target)
