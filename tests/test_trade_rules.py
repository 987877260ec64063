"""Edge cases of the change layer on hand-written records (all made up for the tests)."""

from decimal import Decimal

from pyspark.sql import functions as F

from eventmart.operators import changes as C
from eventmart.operators import dims, facts, summaries
from eventmart.operators import rules as R

from .rows import change, topic, with_topic

T0 = 1714521600  # 2024-05-01 08:00:00 at UTC+8


def clean(spark, recs, name="db_changes"):
    return C.keep_clean(C.parse_db_topic(with_topic(topic(spark, recs), name)))


def test_clean_keeps_bootstrap_inserts_only(spark):
    recs = [change("base_dic", "bootstrap-start", {}, T0), change("base_dic", "bootstrap-insert", {"dic_code": "1"}, T0),
            change("base_dic", "bootstrap-complete", {}, T0), change("base_dic", "insert", {"dic_code": "2"}, T0, database="x"),
            change("base_dic", "update", {}, T0), {"database": "shop", "type": "insert", "data": {"a": 1}},
            change("base_dic", None, {"dic_code": "3"}, T0)]
    kept = sorted(r["seq"] for r in clean(spark, recs).collect())
    assert kept == [2, 7]
    q = {r["seq"]: r["reason"] for r in C.db_quarantine(with_topic(topic(spark, recs), "db_changes")).collect()}
    assert q == {6: "no_table"}


def test_cart_add_rules(spark):
    recs = [change("cart_info", "insert", {"id": 1, "user_id": 1, "sku_num": 2}, T0),
            change("cart_info", "update", {"id": 1, "sku_num": 5}, T0, old={"sku_num": 2}),
            change("cart_info", "update", {"id": 1, "sku_num": 1}, T0, old={"sku_num": 5}),
            change("cart_info", "update", {"id": 1, "sku_num": 9}, T0, old={"is_checked": "1"}),
            change("order_info", "update", {"id": 1, "sku_num": 9}, T0, old={"sku_num": 1})]
    got = {r["seq"]: r["sku_num"] for r in facts.cart_adds(clean(spark, recs)).collect()}
    assert got == {1: 2, 2: 3}


def test_payment_success_rules(spark):
    recs = [change("payment_info", "update", {"id": 1, "order_id": 1, "payment_status": "1602"}, T0,
                   old={"payment_status": "1601"}),
            change("payment_info", "insert", {"id": 2, "order_id": 2, "payment_status": "1602"}, T0),
            change("payment_info", "update", {"id": 1, "order_id": 1, "payment_status": "1602"}, T0,
                   old={"callback_time": None})]
    assert [r["seq"] for r in facts.payment_successes(clean(spark, recs)).collect()] == [1]


def test_dim_upsert_nulls_keep_and_delete_resets(spark):
    recs = [change("base_trademark", "insert", {"id": 1, "a": 1, "b": 2}, T0),
            change("base_trademark", "update", {"id": 1, "a": 3, "b": None}, T0 + 1)]
    m = dims.mirror_tables(clean(spark, recs, "dim_changes")).first()
    assert m["data"] == {"id": "1", "a": "3", "b": "2"}
    recs += [change("base_trademark", "delete", {"id": 1, "a": 3, "b": 2}, T0 + 2),
             change("base_trademark", "insert", {"id": 1, "a": 4}, T0 + 3)]
    m = dims.mirror_tables(clean(spark, recs, "dim_changes")).first()
    assert m["data"] == {"id": "1", "a": "4"}
    recs += [change("base_trademark", "delete", {"id": 1}, T0 + 4)]
    assert dims.mirror_tables(clean(spark, recs, "dim_changes")).count() == 0


def _rule(op, ts_ms, sink="dim_x", cols="id, name"):
    img = {"source_table": "base_x", "sink_table": sink, "sink_columns": cols, "sink_family": "info",
           "sink_row_key": "id"}
    return {"op": op, "before": img if op in ("u", "d") else None, "after": None if op == "d" else img,
            "source": {"table": "table_process_dim"}, "ts_ms": ts_ms}


def test_rule_lifecycle_resets_and_drops(spark):
    rules = R.rule_changes(topic(spark, [_rule("r", 0), _rule("u", (T0 + 10) * 1000), _rule("d", (T0 + 20) * 1000)]))
    data = [change("base_x", "insert", {"id": 1, "name": "a", "extra": "z"}, T0),
            change("base_x", "insert", {"id": 2, "name": "b"}, T0 + 15),
            change("base_x", "insert", {"id": 3, "name": "c"}, T0 + 25)]
    routed = dims.route_to_dims(clean(spark, data, "dim_changes"), rules)
    assert sorted(r["row_key"] for r in routed.collect()) == ["1", "2"]  # none after the delete
    assert routed.filter("row_key = '1'").first()["data"] == {"id": "1", "name": "a"}  # trimmed columns
    life = [(r["action"]) for r in R.dim_lifecycle(rules).orderBy("ts").collect()]
    assert life == ["create", "reset", "drop"]
    assert dims.sync_dims(clean(spark, data, "dim_changes"), rules).count() == 0  # rule deleted at the end
    rules2 = R.rule_changes(topic(spark, [_rule("r", 0), _rule("u", (T0 + 10) * 1000)]))
    left = dims.sync_dims(clean(spark, data, "dim_changes"), rules2)
    assert sorted(r["row_key"] for r in left.collect()) == ["2", "3"]  # emptied by the update


def test_order_joins_within_five_seconds(spark):
    recs = [change("order_info", "insert", {"id": 10, "user_id": 7, "province_id": 3}, T0),
            change("order_detail", "insert", {"id": 1, "order_id": 10, "sku_id": 5, "order_price": 10.5, "sku_num": 2,
                                              "split_total_amount": 21.0}, T0),
            change("order_detail", "insert", {"id": 2, "order_id": 10, "sku_id": 5}, T0),
            change("order_detail", "insert", {"id": 3, "order_id": 10, "sku_id": 5}, T0),
            change("order_detail", "insert", {"id": 4, "order_id": 99, "sku_id": 5}, T0),
            change("order_detail_coupon", "insert", {"order_detail_id": 2, "coupon_id": 8}, T0 + 2),
            change("order_detail_coupon", "insert", {"order_detail_id": 3, "coupon_id": 8}, T0 + 6)]
    rows = {r["id"]: r for r in facts.order_details(clean(spark, recs)).collect()}
    assert sorted(rows) == [1, 2, 3]  # line 4 has no header
    assert rows[1]["coupon_id"] is None and rows[1]["user_id"] == 7 and rows[1]["order_price"] == Decimal("10.50")
    assert rows[2]["coupon_id"] == 8 and rows[3]["coupon_id"] is None


def test_payment_window_bounds(spark):
    recs = [change("order_info", "insert", {"id": o, "user_id": 7, "province_id": 3}, T0) for o in (1, 2, 3, 4)]
    recs += [change("order_detail", "insert", {"id": o, "order_id": o, "sku_id": 5}, T0) for o in (1, 2, 3, 4)]
    for o, dt in ((1, -6), (2, -5), (3, 900), (4, 901)):
        recs.append(change("payment_info", "update", {"id": o, "order_id": o, "payment_status": "1602",
                                                      "payment_type": "1101"}, T0 + dt, old={"payment_status": "1601"}))
    ch = clean(spark, recs)
    dic = dims.code_versions(clean(spark, [change("base_dic", "insert", {"dic_code": "1101", "dic_name": "cash"},
                                                  T0 - 100)], "dim_changes"))
    got = facts.paid_lines(facts.payment_successes(ch), facts.order_details(ch), dic).collect()
    assert sorted(r["id"] for r in got) == [2, 3]
    assert all(r["payment_type_name"] == "cash" for r in got)


def test_dictionary_lookup_as_of_and_unknown_codes(spark):
    dic = dims.code_versions(clean(spark, [change("base_dic", "insert", {"dic_code": "1201", "dic_name": "good"}, T0),
                                           change("base_dic", "update", {"dic_code": "1201", "dic_name": "fine"}, T0 + 10)],
                                   "dim_changes"))
    recs = [change("comment_info", "insert", {"id": i, "appraise": code}, T0 + dt)
            for i, (code, dt) in enumerate((("1201", 5), ("1201", 20), ("1205", 20), ("1201", -5)))]
    names = {r["id"]: r["appraise_name"] for r in facts.comments(clean(spark, recs), dic).collect()}
    assert names == {0: "good", 1: "fine"}


def test_amount_deltas_and_distinct_orders(spark):
    v = spark.createDataFrame(
        [(1, s, t, 5, 3, 10, Decimal(a), 1, None, None, Decimal(a)) for s, t, a in
         ((1, "2024-05-01 00:00:01", "100"), (2, "2024-05-01 00:00:01", "100"), (3, "2024-05-01 00:00:02", "80"))],
        "id long, seq long, ts string, sku_id long, province_id long, order_id long, order_price decimal(16,2), "
        "sku_num long, split_activity_amount decimal(16,2), split_coupon_amount decimal(16,2), "
        "split_total_amount decimal(16,2)").withColumn("ts", F.to_timestamp("ts"))
    d = facts.amount_deltas(v).orderBy("seq").collect()
    assert [r["order_amount"] for r in d] == [Decimal("100.00"), Decimal("0.00"), Decimal("-20.00")]
    assert d[0]["coupon_reduce_amount"] == Decimal("0.00")
    lines = spark.createDataFrame([(1, 10, 3, Decimal("5.00")), (2, 10, 3, Decimal("7.00"))],
                                  "id long, order_id long, province_id long, split_total_amount decimal(16,2)")
    lines = lines.withColumn("ts", F.to_timestamp(F.lit("2024-05-01 00:00:01")))
    p = summaries.province_summary(lines, spark.createDataFrame([(3, "P")], "province_id long, province_name string"))
    r = p.first()
    assert (r["order_count"], r["order_amount"], r["province_name"]) == (1, Decimal("12.00"), "P")


def test_fact_routing_follows_rule_changes(spark):
    def fact_rule(op, ts_ms):
        img = {"source_table": "favor_info", "source_type": "insert", "sink_table": "dwd_favor",
               "sink_columns": "id, user_id"}
        return {"op": op, "before": img if op == "d" else None, "after": None if op == "d" else img,
                "source": {"table": "table_process_dwd"}, "ts_ms": ts_ms}
    rules = R.rule_changes(topic(spark, [fact_rule("c", (T0 + 10) * 1000)]))
    recs = [change("favor_info", "insert", {"id": 1, "user_id": 2, "sku_id": 3}, T0),
            change("favor_info", "insert", {"id": 2, "user_id": 2, "sku_id": 3}, T0 + 20)]
    routed = facts.route_facts(C.parse_db_topic(with_topic(topic(spark, recs), "db_changes")), rules).collect()
    assert [(r["seq"], r["data"]) for r in routed] == [(2, {"id": "2", "user_id": "2"})]


def test_event_times_out_of_range_are_null_and_exponents_read(spark):
    recs = [change("cart_info", "insert", {"id": 1}, ts) for ts in (99999999999999999, -99999999999999999, "soon", T0)]
    recs.append('{"database":"shop","table":"cart_info","type":"insert","ts":1.7145216E9,"data":{"id":1}}')
    got = {r["seq"]: r["ts"] for r in C.parse_db_topic(with_topic(topic(spark, recs), "db_changes")).collect()}
    assert [got[i] is None for i in range(1, 6)] == [True, True, True, False, False]
    assert got[5].year == 2024


def test_code_name_ends_with_its_deletion(spark):
    recs = [change("base_dic", "insert", {"dic_code": "1", "dic_name": "old"}, T0),
            change("base_dic", "delete", {"dic_code": "1", "dic_name": "old"}, T0 + 1),
            change("base_dic", "insert", {"dic_code": "1", "dic_name": None}, T0 + 2)]
    got = dims.code_versions(clean(spark, recs, "dim_changes")).orderBy("valid_from").collect()
    assert [r["name"] for r in got] == ["old", None]


def test_new_rules_are_seen_by_the_next_read(spark, tmp_path):
    from eventmart.plans.trade import rule_feed

    def rule(table):
        row = {"source_table": table, "sink_table": "dim_" + table, "sink_columns": "id", "sink_row_key": "id", "sink_family": "f"}
        return {"before": None, "after": row, "source": {"db": "c", "table": "table_process_dim"}, "op": "c", "ts_ms": 1}

    path = str(tmp_path / "rule_changes.parquet")
    topic(spark, [rule("a")]).write.parquet(path)
    assert rule_feed(spark, str(tmp_path)).count() == 1
    topic(spark, [rule("b")], 2).write.mode("append").parquet(path)
    assert rule_feed(spark, str(tmp_path)).count() == 2
