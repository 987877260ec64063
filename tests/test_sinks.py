"""Writing rows back out as topic records, routed by table, and enriching from a dimension."""

import json

from pyspark.sql import functions as F

from eventmart.operators import dims
from eventmart.sources.topics import write_routed, write_topic


def test_topic_round_trip(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a\\nb", None), (2, "x", 3.5)], "id long, txt string, amt double")
    write_topic(rows, str(tmp_path / "t"))
    back = sorted((json.loads(r["value"]) for r in spark.read.text(str(tmp_path / "t")).collect()),
                  key=lambda d: d["id"])
    assert back == [{"id": 1, "txt": "a\\nb"}, {"id": 2, "txt": "x", "amt": 3.5}]


def test_routed_rows_go_to_their_table_without_the_field(spark, tmp_path):
    rows = spark.createDataFrame([("dwd_a", 1), ("dwd_b", 2), ("dwd_a", 3)], "sink_table string, id long")
    write_routed(rows, str(tmp_path / "r"))
    a = [json.loads(r["value"]) for r in spark.read.text(str(tmp_path / "r" / "sink_table=dwd_a")).collect()]
    assert sorted(x["id"] for x in a) == [1, 3] and all("sink_table" not in x for x in a)


def test_enrich_keeps_misses(spark):
    d = spark.createDataFrame([("dim_base_province", "1", {"name": "P1"})],
                              "sink_table string, row_key string, data map<string,string>")
    rows = spark.createDataFrame([(1,), (2,)], "province_id long")
    got = {r["province_id"]: r["province_name"] for r in
           dims.enrich(rows, d, "dim_base_province", "province_id", {"name": "province_name"}).collect()}
    assert got == {1: "P1", 2: None}
