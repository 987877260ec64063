"""Detail facts (DWD) cut out of the business-database changes, and the current
state of order and cart rows.

Inputs are clean change rows (``topic, seq, tbl, type, ts, data, old``). Ids are
64-bit integers, money is decimal(16,2); text values are passed through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.functions.time import parse_business_datetime
from eventmart.functions.values import MONEY, MONEY_SUM, to_long, to_money
from eventmart.operators import rules as R
from eventmart.operators.dims import lookup_code_as_of
from eventmart.operators.joins import broadcast_if_small


def D(name: str) -> F.Column:
    """Cell ``name`` of the changed row."""
    return F.col("data")[name]


def _long(name: str) -> F.Column:
    return to_long(D(name)).alias(name)


def _money(name: str) -> F.Column:
    return to_money(D(name)).alias(name)


def _text(name: str) -> F.Column:
    return D(name).alias(name)


def route_facts(changes: DataFrame, rule_feed: DataFrame) -> DataFrame:
    """Route changes to fact tables by the fact rule in force at their ts.

    A change matches on (table, type); only the rule's trimmed columns present
    in the row are kept. Output: sink_table, seq, ts, data.
    """
    versions = R.rule_versions(rule_feed.filter(F.col("kind") == "fact"))
    v = broadcast_if_small(versions.select("source_table", "source_type", "sink_table", "columns",
                                           "valid_from", "valid_to"), 100_000)
    cond = ((changes["tbl"] == v["source_table"]) & (changes["type"] == v["source_type"])
            & R.in_force(changes["ts"], v))
    j = changes.join(v, cond, "inner")
    return j.select("sink_table", "seq", "ts",
                    F.map_filter("data", lambda k, _: F.array_contains(F.col("columns"), k)).alias("data"))


def registrations(routed: DataFrame) -> DataFrame:
    """New accounts among routed facts (seq, id, ts); the event time is the account's creation."""
    r = routed.filter(F.col("sink_table") == "dwd_user_register").select(
        "seq", D("id").alias("id"), parse_business_datetime(D("create_time")).alias("ts"))
    return r.filter(F.col("id").isNotNull() & F.col("ts").isNotNull())


def comments(changes: DataFrame, dic_versions: DataFrame) -> DataFrame:
    """Inserted comments with the appraisal name in force at their ts; unknown codes drop."""
    c = changes.filter((F.col("tbl") == "comment_info") & (F.col("type") == "insert"))
    c = c.select("seq", "ts", _long("id"), _long("user_id"), _text("nick_name"), _long("sku_id"),
                 _long("spu_id"), _long("order_id"), D("appraise").alias("appraise_code"),
                 _text("comment_txt"), _text("create_time"))
    j = lookup_code_as_of(c, "appraise_code", "ts", dic_versions, "appraise_name", "inner")
    return j.select("seq", "id", "user_id", "nick_name", "sku_id", "spu_id", "order_id", "appraise_code",
                    "appraise_name", "comment_txt", "create_time", "ts")


def cart_adds(changes: DataFrame) -> DataFrame:
    """New cart rows and quantity increases, with the quantity added."""
    c = changes.filter(F.col("tbl") == "cart_info")
    new = to_long(D("sku_num"))
    old = to_long(F.col("old")["sku_num"])
    added = (F.when(F.col("type") == "insert", new)
             .when((F.col("type") == "update") & old.isNotNull() & (new > old), new - old))
    c = c.select("seq", _long("id"), _long("user_id"), _long("sku_id"), added.alias("sku_num"),
                 _text("source_type"), "ts")
    return c.filter(F.col("sku_num").isNotNull())


LINE_COLUMNS = ["id", "order_id", "sku_id", "sku_name", "order_price", "sku_num", "create_time", "source_type",
                "split_total_amount", "split_activity_amount", "split_coupon_amount"]


def order_line_inserts(changes: DataFrame) -> DataFrame:
    c = changes.filter((F.col("tbl") == "order_detail") & (F.col("type") == "insert"))
    return c.select("seq", _long("id"), _long("order_id"), _long("sku_id"), _text("sku_name"),
                    _money("order_price"), _long("sku_num"), _text("create_time"), _text("source_type"),
                    _money("split_total_amount"), _money("split_activity_amount"), _money("split_coupon_amount"),
                    "ts")


def _within(other_ts: str, bound_s: int) -> F.Column:
    lo = F.col("ts") - F.expr(f"INTERVAL {bound_s} SECONDS")
    hi = F.col("ts") + F.expr(f"INTERVAL {bound_s} SECONDS")
    return (F.col(other_ts) >= lo) & (F.col(other_ts) <= hi)


def order_line_versions(changes: DataFrame, bound_s: int = 5) -> DataFrame:
    """Every inserted line record joined to its order header (inner) and to any
    activity and coupon rows (left), all within +-``bound_s`` seconds; of several
    matches the latest (ts, seq) wins.

    The activity and coupon joins and the per-record pick all key on the line
    id, so after the header join the data is shuffled by line id once.
    """
    ins = changes.filter(F.col("type") == "insert")
    lines = order_line_inserts(ins)
    headers = ins.filter(F.col("tbl") == "order_info").select(
        F.col("seq").alias("h_seq"), F.col("ts").alias("h_ts"), to_long(D("id")).alias("h_id"),
        _long("user_id"), _long("province_id"))
    acts = ins.filter(F.col("tbl") == "order_detail_activity").select(
        F.col("seq").alias("a_seq"), F.col("ts").alias("a_ts"), to_long(D("order_detail_id")).alias("a_line"),
        _long("activity_id"), _long("activity_rule_id"))
    cps = ins.filter(F.col("tbl") == "order_detail_coupon").select(
        F.col("seq").alias("c_seq"), F.col("ts").alias("c_ts"), to_long(D("order_detail_id")).alias("c_line"),
        _long("coupon_id"))
    j = lines.join(headers, (F.col("order_id") == F.col("h_id")) & _within("h_ts", bound_s), "inner")
    j = j.join(acts, (F.col("id") == F.col("a_line")) & _within("a_ts", bound_s), "left")
    j = j.join(cps, (F.col("id") == F.col("c_line")) & _within("c_ts", bound_s), "left")
    line_cols = [c for c in lines.columns if c not in ("id", "seq")]
    g = j.groupBy("id", "seq").agg(
        F.first(F.struct(*line_cols)).alias("l"),
        F.max(F.struct("h_ts", "h_seq", "user_id", "province_id")).alias("h"),
        F.max(F.when(F.col("a_line").isNotNull(),
                     F.struct("a_ts", "a_seq", "activity_id", "activity_rule_id"))).alias("a"),
        F.max(F.when(F.col("c_line").isNotNull(), F.struct("c_ts", "c_seq", "coupon_id"))).alias("c"))
    return g.select("seq", "id", "l.order_id", "h.user_id", "h.province_id", "l.sku_id", "l.sku_name",
                    "l.order_price", "l.sku_num", "l.create_time", "l.split_total_amount",
                    "l.split_activity_amount", "l.split_coupon_amount", "a.activity_id", "a.activity_rule_id",
                    "c.coupon_id", "l.ts")


def latest_per_key(rows: DataFrame, key: str) -> DataFrame:
    """The latest (ts, seq) row per key: ``max_by`` aggregates partially per map task."""
    cols = [c for c in rows.columns if c != key]
    g = rows.groupBy(key).agg(F.max_by(F.struct(*cols), F.struct("ts", "seq")).alias("_r"))
    return g.select(key, *[F.col(f"_r.{c}").alias(c) for c in cols])


def order_details(changes: DataFrame, bound_s: int = 5) -> DataFrame:
    """Wide order lines, one row per line id (the latest matched version)."""
    v = latest_per_key(order_line_versions(changes, bound_s), "id")
    return v.select("id", "order_id", "user_id", "province_id", "sku_id", "sku_name", "order_price", "sku_num",
                    "create_time", "split_total_amount", "split_activity_amount", "split_coupon_amount",
                    "activity_id", "activity_rule_id", "coupon_id", "ts")


def amount_deltas(versions: DataFrame) -> DataFrame:
    """Per line id in (ts, seq) order, each measure minus the previous version's
    (the first minus 0), nulls as 0. The window holds one line's versions."""
    z = lambda c: F.coalesce(c, F.lit(0))
    m = versions.select(
        "id", "seq", "ts", "sku_id", "province_id", "order_id",
        (z(F.col("order_price")) * z(F.col("sku_num"))).cast(MONEY_SUM).alias("original_amount"),
        z(F.col("split_activity_amount")).cast(MONEY_SUM).alias("activity_reduce_amount"),
        z(F.col("split_coupon_amount")).cast(MONEY_SUM).alias("coupon_reduce_amount"),
        z(F.col("split_total_amount")).cast(MONEY_SUM).alias("order_amount"))
    w = Window.partitionBy("id").orderBy("ts", "seq")
    for c in ("original_amount", "activity_reduce_amount", "coupon_reduce_amount", "order_amount"):
        m = m.withColumn(c, (F.col(c) - F.coalesce(F.lag(c).over(w), F.lit(0))).cast(MONEY_SUM))
    return m


def payment_successes(changes: DataFrame, paid_status: str = "1602") -> DataFrame:
    """Payment updates that moved a non-null status to the paid status."""
    p = changes.filter((F.col("tbl") == "payment_info") & (F.col("type") == "update")
                       & F.col("old")["payment_status"].isNotNull() & (D("payment_status") == paid_status))
    return p.select("seq", _long("id"), _long("order_id"), _long("user_id"), _text("payment_type"),
                    _money("total_amount"), _text("callback_time"), "ts")


def paid_lines(payments: DataFrame, lines: DataFrame, dic_versions: DataFrame,
               lower_s: int = -5, upper_s: int = 900) -> DataFrame:
    """Successful payments joined to wide lines of their order when the payment
    ts lies in [line ts + lower_s, line ts + upper_s]; one row per line id, the
    latest payment (ts, seq) winning; payment type named as of the payment."""
    l = lines.select(F.col("id").alias("line_id"), F.col("order_id").alias("l_order_id"),
                     F.col("ts").alias("line_ts"), "sku_id", "province_id", "activity_id", "activity_rule_id",
                     "coupon_id", "sku_name", "order_price", "sku_num", "split_total_amount",
                     "split_activity_amount", "split_coupon_amount")
    cond = ((payments["order_id"] == l["l_order_id"])
            & (payments["ts"] >= l["line_ts"] + F.expr(f"make_dt_interval(0, 0, 0, {lower_s})"))
            & (payments["ts"] <= l["line_ts"] + F.expr(f"make_dt_interval(0, 0, 0, {upper_s})")))
    j = payments.join(l, cond, "inner")
    cols = [c for c in j.columns if c not in ("line_id", "id")]
    best = j.groupBy("line_id").agg(F.max_by(F.struct(*cols), F.struct("ts", "seq")).alias("_r"))
    best = best.select(F.col("line_id").alias("id"), "_r.*")
    named = lookup_code_as_of(best, "payment_type", "ts", dic_versions, "payment_type_name", "left")
    return named.select("id", "order_id", "user_id", F.col("payment_type").alias("payment_type_code"),
                        "payment_type_name", "callback_time", "sku_id", "province_id", "activity_id",
                        "activity_rule_id", "coupon_id", "sku_name", "order_price", "sku_num",
                        "split_total_amount", "split_activity_amount", "split_coupon_amount", "ts")


def current_rows(changes: DataFrame, table: str, columns: list) -> DataFrame:
    """Current state per row id: the latest (ts, seq) change wins; a delete removes it."""
    c = changes.filter(F.col("tbl") == table).withColumn("_id", to_long(D("id")))
    c = c.filter(F.col("_id").isNotNull())
    latest = latest_per_key(c.select("_id", "ts", "seq", "type", "data"), "_id")
    latest = latest.filter(F.col("type").isNull() | (F.col("type") != "delete"))
    return latest.select(F.col("_id").alias("id"), *columns, "ts", "seq")


def order_info_current(changes: DataFrame) -> DataFrame:
    return current_rows(changes, "order_info", [
        _long("user_id"), _long("province_id"), _text("order_status"), _money("total_amount"),
        _money("original_total_amount"), _money("activity_reduce_amount"), _money("coupon_reduce_amount"),
        _money("feight_fee"), _text("create_time"), _text("operate_time")])


def cart_current(changes: DataFrame) -> DataFrame:
    return current_rows(changes, "cart_info", [
        _long("user_id"), _long("sku_id"), _long("sku_num"), _text("is_checked"), _text("is_ordered"),
        _text("create_time"), _text("operate_time")])
