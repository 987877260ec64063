"""Versions of reference rows: what was in force at a time is what the changes up to then give."""

from pyspark.sql import functions as F

from eventmart.operators import dims, history
from eventmart.plans import trade
from eventmart.sources.topics import read_topic
from tests.rows import change, topic, with_topic


def rows(df):
    return sorted((r["tbl"], r["row_key"], sorted(r["data"].items())) for r in df.select("tbl", "row_key", "data").collect())


def test_each_moment_equals_the_tables_merged_up_to_it(spark, odd):
    found = trade.dim_history(spark, odd).cache()
    changes = trade.clean_changes(spark, odd, ("dim_changes",)).cache()
    assert rows(found.where("valid_to is null")) == rows(trade.dim_upsert(spark, odd))
    for moment in changes.selectExpr("explode(approx_percentile(unix_micros(ts), array(0.2, 0.6, 0.9))) us").collect():
        now = F.timestamp_micros(F.lit(moment[0]))
        then = found.where((F.col("valid_from").isNull() | (F.col("valid_from") <= now)) & (F.col("valid_to").isNull() | (F.col("valid_to") > now)))
        assert rows(then) == rows(dims.mirror_tables(changes.where(F.col("ts").isNull() | (F.col("ts") <= now))))


def test_versions_of_one_row(spark):
    """Made-up changes: a number written anew, a text that only looks like it, a delete and a return, a change without a time."""
    item = lambda ts, type_="update", **cells: change("sku_info", type_, {"id": 1, **cells}, ts)
    records = topic(spark, [item(10, "insert", price=5), item(20, price=5.0), item(30, price="5.0"), item(40, name="a"), item(40, name="b"),
                            item(50, "delete"), item(60, "insert", name="b"), item(60, "delete"), item(60, "insert", name="b"), item(70, name=None),
                            item(None, name="first"), change("sku_info", "insert", {"name": "no key"}, 80)])
    found = history.row_history(history.typed_changes(with_topic(records, "dim_changes")))
    got = [(r["f"], r["t"], r["data"]) for r in found.select(
        F.unix_seconds("valid_from").alias("f"), F.unix_seconds("valid_to").alias("t"), "data").orderBy("f").collect()]
    assert got == [
        (None, 10, {"id": "1", "name": "first"}), (10, 30, {"id": "1", "name": "first", "price": "5.0"}),
        (30, 40, {"id": "1", "name": "first", "price": "5.0"}), (40, 50, {"id": "1", "name": "b", "price": "5.0"}),
        (60, None, {"id": "1", "name": "b"})]


def test_no_changes(spark):
    assert history.row_history(history.typed_changes(with_topic(topic(spark, []), "dim_changes"))).count() == 0
