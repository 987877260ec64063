"""Change-topic jobs: decoding, rules, dimensions, trade facts and sales summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.functions.time import business_date
from eventmart.functions.values import MONEY_SUM
from eventmart.operators import changes as C
from eventmart.operators import daily, dims, facts, history, summaries
from eventmart.operators import rules as R
from eventmart.operators.windows import DAY, TEN_SECONDS
from eventmart.session import materialize
from eventmart.sources.topics import read_topic

CHANGE_TOPICS = ("db_changes", "dim_changes")


def change_records(spark: SparkSession, root: str, topics=CHANGE_TOPICS) -> DataFrame:
    out = None
    for t in topics:
        df = read_topic(spark, root, t).withColumn("topic", F.lit(t))
        out = df if out is None else out.unionByName(df)
    return out


def parsed_changes(spark, root, topics=CHANGE_TOPICS, tables: tuple[str, ...] = ()) -> DataFrame:
    return C.parse_db_topic(change_records(spark, root, topics), tables)


def clean_changes(spark, root, topics=CHANGE_TOPICS, tables: tuple[str, ...] = ()) -> DataFrame:
    """Clean rows (with data and old maps) of the shop database, of ``tables`` only if given."""
    return C.keep_clean(parsed_changes(spark, root, topics, tables))


def stored_changes(spark, root, topics=CHANGE_TOPICS, tables: tuple[str, ...] = ()) -> DataFrame:
    """Clean changes decoded once per job and stored partitioned by topic and
    source table: dimension routing and every fact branch read only the
    partitions they need instead of parsing the topics again."""
    return materialize(clean_changes(spark, root, topics, tables), "clean_changes", partition_by=["topic", "tbl"])


def business_changes(spark, root, stored: DataFrame | None = None) -> DataFrame:
    """Clean business-database changes (from ``stored`` when given)."""
    stored = stored if stored is not None else stored_changes(spark, root, ("db_changes",))
    return stored.filter(F.col("topic") == "db_changes")


ORDER_TABLES = ("order_detail", "order_info", "order_detail_activity", "order_detail_coupon")
PAYMENT_TABLES = (*ORDER_TABLES, "payment_info", "base_dic")


def table_changes(spark, root, table: str) -> DataFrame:
    """Clean changes of one business table, read once and stored nowhere."""
    return clean_changes(spark, root, ("db_changes",), (table,))


def order_changes(spark, root) -> DataFrame:
    """Clean changes of the tables that make order lines, stored because each is read on its own."""
    return stored_changes(spark, root, ("db_changes",), ORDER_TABLES)


def rule_feed(spark, root) -> DataFrame:
    """The rule feed as it stands now; every call sees rules that were added meanwhile."""
    return R.rule_changes(read_topic(spark, root, "rule_changes"))


def dim_sources(feed: DataFrame, sinks: tuple[str, ...]) -> tuple[str, ...]:
    """The source tables that any rule ever named for dimensions ``sinks`` (a few names)."""
    named = feed.filter((F.col("kind") == "dim") & F.col("sink_table").isin(*sinks))
    return tuple(r[0] for r in named.select("source_table").distinct().collect())


def dim_tables(spark, root, store: bool = True, stored: DataFrame | None = None,
               sinks: tuple[str, ...] = ()) -> DataFrame:
    """Current dimension tables, of ``sinks`` only if given.

    Routing reads the stored clean changes of both topics; the routed rows are
    stored once (the merge reads them in two branches), and lookups read the
    result several times, so it is stored too unless ``store`` is false.
    """
    feed = rule_feed(spark, root)
    stored = stored if stored is not None else stored_changes(spark, root)
    routed = dims.route_to_dims(stored, feed)
    routed = materialize(routed.filter(F.col("sink_table").isin(*sinks)) if sinks else routed, "routed_dims")
    d = dims.merge_routed(routed, feed)
    return materialize(d, "dim_tables") if store else d


def dictionary(spark, root, stored: DataFrame | None = None) -> DataFrame:
    """History of the code dictionary (from the reference-table changes)."""
    src = stored.filter(F.col("topic") == "dim_changes") if stored is not None \
        else clean_changes(spark, root, ("dim_changes",))
    return dims.code_versions(src)


def parse_db_topic(spark, root):
    return parsed_changes(spark, root)


def db_quarantine(spark, root):
    return C.db_quarantine(change_records(spark, root))


def clean_db_changes(spark, root):
    return C.clean_db_changes(parsed_changes(spark, root))


def rule_snapshot(spark, root):
    return R.rule_snapshot(rule_feed(spark, root))


def current_rules(spark, root):
    return R.current_rules(rule_feed(spark, root))


def dim_lifecycle(spark, root):
    return R.dim_lifecycle(rule_feed(spark, root))


def route_dims(spark, root):
    return dims.route_to_dims(clean_changes(spark, root), rule_feed(spark, root))


def dim_upsert(spark, root):
    m = dims.mirror_tables(clean_changes(spark, root, ("dim_changes",)))
    return m.select("tbl", "row_key", "data")


def dim_history(spark, root):
    """Every version of every reference row, stored once as a table."""
    return materialize(history.row_history(history.typed_changes(change_records(spark, root, ("dim_changes",)))), "dim_history")


def dim_sync(spark, root):
    return dim_tables(spark, root, store=False)


def dim_table_view(spark, root, sink_table: str = "dim_base_province"):
    """One dimension table; only the source tables that its rules ever named are decoded and merged."""
    feed = rule_feed(spark, root)
    routed = dims.route_to_dims(clean_changes(spark, root, tables=dim_sources(feed, (sink_table,))), feed)
    return dims.table_view(dims.merge_routed(routed.filter(F.col("sink_table") == sink_table), feed), sink_table,
                           dims.dim_columns(feed, sink_table))


def sku_hierarchy(spark, root):
    return dims.sku_hierarchy(dim_tables(spark, root, sinks=dims.SKU_DIMS))


def dwd_base_db(spark, root):
    return facts.route_facts(parsed_changes(spark, root, ("db_changes",)), rule_feed(spark, root))


def dwd_comment(spark, root):
    stored = stored_changes(spark, root, tables=("comment_info", "base_dic"))
    return facts.comments(business_changes(spark, root, stored), dictionary(spark, root, stored))


def dwd_cart_add(spark, root):
    return facts.cart_adds(table_changes(spark, root, "cart_info"))


def order_line_inserts(spark, root):
    return facts.order_line_inserts(table_changes(spark, root, "order_detail"))


def dwd_order_detail(spark, root):
    return facts.order_details(order_changes(spark, root))


def order_detail_deltas(spark, root):
    v = facts.order_line_versions(order_changes(spark, root))
    return facts.amount_deltas(v)


def payment_success_changes(spark, root):
    return facts.payment_successes(table_changes(spark, root, "payment_info"))


def dwd_pay_success(spark, root, lower_s: int = -5, upper_s: int = 900):
    stored = stored_changes(spark, root, tables=PAYMENT_TABLES)
    ch = business_changes(spark, root, stored)
    return facts.paid_lines(facts.payment_successes(ch), facts.order_details(ch), dictionary(spark, root, stored),
                            lower_s, upper_s)


def dwd_pay_success_literal(spark, root):
    """Reversed payment window, 15 min before to 5 s after the line: shows how many
    paid lines such bounds would lose."""
    return dwd_pay_success(spark, root, -900, 5)


def order_info_current(spark, root):
    return facts.order_info_current(table_changes(spark, root, "order_info"))


def cart_current(spark, root):
    return facts.cart_current(table_changes(spark, root, "cart_info"))


def cart_user_daily_first(spark, root):
    return daily.user_daily_first(facts.cart_adds(table_changes(spark, root, "cart_info")), "user_id")


def dws_cart_uu(spark, root):
    firsts = daily.user_daily_first(facts.cart_adds(table_changes(spark, root, "cart_info")), "user_id")
    return summaries.count_summary(firsts, "cart_add_uu_ct", TEN_SECONDS)


def registrations(spark, root) -> DataFrame:
    """Registrations (seq, id, ts) among the routed facts."""
    return facts.registrations(facts.route_facts(parsed_changes(spark, root, ("db_changes",)), rule_feed(spark, root)))


def dws_register(spark, root):
    return summaries.count_summary(registrations(spark, root), "register_ct", TEN_SECONDS)


def _sales_changes(spark, root, sinks):
    """Stored changes of the tables that make order lines and dimensions ``sinks``."""
    return stored_changes(spark, root, tables=(*ORDER_TABLES, *dim_sources(rule_feed(spark, root), sinks)))


def _sku(spark, root, window):
    stored = _sales_changes(spark, root, dims.SKU_DIMS)
    lines = facts.order_details(business_changes(spark, root, stored))
    return summaries.sku_summary(lines, dims.sku_hierarchy(dim_tables(spark, root, stored=stored, sinks=dims.SKU_DIMS)), window)


def _province(spark, root, window):
    stored = _sales_changes(spark, root, ("dim_base_province",))
    lines = facts.order_details(business_changes(spark, root, stored))
    return summaries.province_summary(lines, dims.provinces(dim_tables(spark, root, stored=stored, sinks=("dim_base_province",))), window)


def dws_sku_order(spark, root):
    return _sku(spark, root, TEN_SECONDS)


def sku_order_daily(spark, root):
    return _sku(spark, root, DAY)


def dws_province_order(spark, root):
    return _province(spark, root, TEN_SECONDS)


def province_order_daily(spark, root):
    return _province(spark, root, DAY)


def trade_reconcile(spark, root):
    """Per UTC+8 day: line amounts against the SKU and province 10 s summaries."""
    lines = materialize(facts.order_details(order_changes(spark, root)), "order_lines")
    z = F.coalesce(F.col("split_total_amount"), F.lit(0))
    per_day = (lines.groupBy(business_date(F.col("ts")).alias("cur_date"))
               .agg(F.count(F.lit(1)).alias("line_count"), F.sum(z).cast(MONEY_SUM).alias("line_amount")))
    sku = (summaries.sku_amounts(lines, TEN_SECONDS)
           .groupBy(business_date(F.col("stt")).alias("cur_date")).agg(F.sum("order_amount").alias("sku_amount")))
    prov = (summaries.province_amounts(lines, TEN_SECONDS)
            .groupBy(business_date(F.col("stt")).alias("cur_date"))
            .agg(F.sum("order_amount").alias("province_amount")))
    out = per_day.join(sku, "cur_date", "left").join(prov, "cur_date", "left")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast(MONEY_SUM)
    return out.select("cur_date", "line_count", "line_amount", zero("sku_amount").alias("sku_amount"),
                      zero("province_amount").alias("province_amount"),
                      (F.col("line_amount") - zero("sku_amount")).cast(MONEY_SUM).alias("sku_gap"),
                      (F.col("line_amount") - zero("province_amount")).cast(MONEY_SUM).alias("province_gap"))


def late_change_rows(spark, root, delay_s: int = 5):
    from eventmart.operators.lateness import late_changes
    return late_changes(business_changes(spark, root), delay_s)
