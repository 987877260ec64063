"""Edge cases of the log layer on hand-written records (all made up for the tests)."""

from pyspark.sql import functions as F

from eventmart.operators import daily, logs, summaries
from eventmart.operators.lateness import late_logs, max_before

from .rows import log, ms, topic


def test_clean_and_quarantine(spark):
    t = ms(2024, 5, 1, 10)
    recs = topic(spark, ['{"common":{"mid":"m1"', None, "[1,2]",
                         log(mid=None, ts=t, page={"page_id": "home"}),
                         log(ts=None, page={"page_id": "home"}),
                         log(ts=t),
                         log(mid="", ts=t, page={"page_id": "home"}),
                         log(ts=t, page={"page_id": "home"})])
    q = {r["seq"]: r["reason"] for r in logs.log_quarantine(recs).collect()}
    assert q == {1: "malformed", 2: "null", 3: "malformed"}
    c = {r["seq"]: (r["kept"], r["reason"]) for r in logs.clean_logs(recs).collect()}
    assert c == {4: (False, "no_mid"), 5: (False, "no_ts"), 6: (False, "no_page_or_start"),
                 7: (False, "no_mid"), 8: (True, None)}


def test_copies_count_once_and_resends_twice(spark):
    t = ms(2024, 5, 1, 10)
    rec = log(ts=t, page={"page_id": "home"})
    df = topic(spark, [rec, rec])
    df = df.unionByName(df.filter("seq = 1"))  # seq 1 delivered twice: one record
    assert logs.parse_log_topic(df).count() == 2


def test_split_start_with_page_and_error(spark):
    t = ms(2024, 5, 1, 10)
    recs = topic(spark, [log(ts=t, start={"entry": "icon"}, page={"page_id": "home"},
                             err={"error_code": 12, "msg": "boom\nline"}, displays=[{"item": "1"}])])
    kinds = sorted(r["kind"] for r in logs.split_logs(logs.repaired_logs(recs)).collect())
    assert kinds == ["err", "start"]
    e = logs.error_rows(logs.repaired_logs(recs)).first()
    assert e["is_start"] and e["page_id"] is None and e["error_code"] == 12 and e["msg"] == "boom\nline"


def test_displays_and_actions_keep_positions_and_times(spark):
    t = ms(2024, 5, 1, 10)
    recs = topic(spark, [log(ts=t, page={"page_id": "good_detail"},
                             displays=[{"item": "1", "pos_id": 3}, {"item": "2", "pos_id": "x"}],
                             actions=[{"action_id": "cart_add", "item": "1", "ts": t + 500}])])
    kept = logs.repaired_logs(recs)
    d = sorted((r["pos"], r["item"], r["pos_id"]) for r in logs.display_rows(kept).collect())
    assert d == [(0, "1", 3), (1, "2", None)]
    a = logs.action_rows(kept).first()
    assert a["pos"] == 0 and int(a["action_ts"].timestamp() * 1000) == t + 500
    assert int(a["ts"].timestamp() * 1000) == t


def _repaired(spark, recs, hot_rows=None):
    r = logs.repair_is_new(topic(spark, recs), hot_rows=hot_rows)
    return [x["is_new"] for x in r.orderBy("seq").collect()]


def test_repair_is_new_cases(spark):
    d1, d2 = ms(2024, 5, 1, 10), ms(2024, 5, 2, 10)
    a = [log("A", d1, {"page_id": "home"}, is_new="1"), log("A", d1 + 1000, {"page_id": "home"}, is_new="1"),
         log("A", d2, {"page_id": "home"}, is_new="1")]
    b = [log("B", d1, {"page_id": "home"}, is_new="0"), log("B", d2, {"page_id": "home"}, is_new="1")]
    c = [log("C", d1, {"page_id": "home"}, is_new="x"), log("C", d2, {"page_id": "home"}, is_new="1")]
    assert _repaired(spark, a) == ["1", "1", "0"]
    assert _repaired(spark, b) == ["0", "0"]
    assert _repaired(spark, c) == ["x", "1"]


def test_repair_hot_device_path_matches(spark):
    """Devices above the hot threshold go through the broadcast branch."""
    d1, d2 = ms(2024, 5, 1, 10), ms(2024, 5, 2, 10)
    recs = [log("A", d1 + i * 1000, {"page_id": "home"}, is_new="1") for i in range(5)]
    recs += [log("A", d2, {"page_id": "home"}, is_new="1"), log("B", d1, {"page_id": "home"}, is_new="0"),
             log("B", d2, {"page_id": "home"}, is_new="1")]
    assert _repaired(spark, recs, hot_rows=3) == _repaired(spark, recs) == ["1"] * 5 + ["0", "0", "0"]


def test_window_edges(spark):
    t0 = ms(2024, 5, 1, 10)
    recs = topic(spark, [log(ts=t0 + 9999, page={"page_id": "home"}), log("m2", t0 + 10000, {"page_id": "home"})])
    rows = summaries.traffic_summary(logs.page_rows(logs.repaired_logs(recs))).collect()
    assert sorted(int(r["stt"].timestamp() * 1000) - t0 for r in rows) == [0, 10000]
    assert all(int((r["edt"] - r["stt"]).total_seconds()) == 10 for r in rows)


def test_home_detail_pages_count_independently(spark):
    d1, d2 = ms(2024, 5, 1, 10), ms(2024, 5, 2, 10)
    recs = topic(spark, [log(ts=d1, page={"page_id": "home"}), log(ts=d1 + 1, page={"page_id": "good_detail"}),
                         log(ts=d1 + 2, page={"page_id": "home"}), log(ts=d2, page={"page_id": "home"})])
    rows = summaries.home_detail_summary(logs.page_rows(logs.repaired_logs(recs)), "day").orderBy("stt").collect()
    assert [(r["home_uv_ct"], r["good_detail_uv_ct"]) for r in rows] == [(1, 1), (1, 0)]


def test_returning_user_boundary(spark):
    first = ms(2024, 1, 1, 23)
    for later, expected in ((ms(2024, 1, 8, 0, 0, 0, 0), 0), (ms(2024, 1, 8, 0, 0, 0, 1), 1)):
        recs = topic(spark, [log(ts=first, page={"page_id": "home"}, uid="7"),
                             log(ts=later, page={"page_id": "home"}, uid="7")])
        flags = daily.login_flags(logs.page_rows(logs.repaired_logs(recs))).orderBy("ts").collect()
        assert [(f["uu"], f["back"]) for f in flags] == [(1, 0), (1, expected)]


def test_daily_first_business_date_is_utc_plus_8(spark):
    # 23:59:59 and 00:00:00 at UTC+8 fall on different business dates.
    recs = topic(spark, [log(ts=ms(2024, 5, 1, 23, 59, 59), page={"page_id": "home"}),
                         log(ts=ms(2024, 5, 2, 0, 0, 0), page={"page_id": "home"})])
    r = daily.device_daily_first(logs.page_rows(logs.repaired_logs(recs))).orderBy("seq").collect()
    assert [(x["cur_date"], x["is_first"]) for x in r] == [("2024-05-01", True), ("2024-05-02", True)]


def test_max_before_ranges_agree(spark):
    recs = [log(ts=ms(2024, 5, 1, 10) + ((i * 7919) % 50) * 1000, page={"page_id": "home"}) for i in range(60)]
    kept = logs.kept_logs(topic(spark, recs)).select("seq", "mid", "ts", "arrival_ts")
    one = {r["seq"]: r["prior_max"] for r in max_before(kept, ranges=1).collect()}
    many = {r["seq"]: r["prior_max"] for r in max_before(kept, ranges=7).collect()}
    assert one == many
    late = {r["seq"] for r in late_logs(kept, ranges=5).collect()}
    assert late == {r["seq"] for r in late_logs(kept, ranges=1).collect()}
    assert late  # the shuffled times produce late records
