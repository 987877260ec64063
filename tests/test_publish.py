"""Publishing layers as tables: a written table reads back as the job's result."""

from eventmart.plans import publish, trade, traffic


def test_round_trip(spark, tiny, tmp_path):
    out = publish.publish(spark, tiny, str(tmp_path / "wh"), ("dims", "summaries"))
    assert set(out) >= {"dim", "dws_trade_sku_order_window", "dws_traffic_vc_ch_ar_is_new_page_view_window"}
    back = spark.read.parquet(out["dws_traffic_vc_ch_ar_is_new_page_view_window"])
    want = traffic.dws_traffic(spark, tiny)
    cols = ["stt", "vc", "ch", "ar", "is_new", "uv_ct", "pv_ct", "dur_sum"]
    assert sorted(back.select(*cols).collect()) == sorted(want.select(*cols).collect())
    dims = spark.read.parquet(out["dim"])
    assert dims.count() == trade.dim_sync(spark, tiny).count()
    assert "sink_table" in dims.columns
