"""The skew-aware lookup returns exactly what a plain left join returns."""

from pyspark.sql import functions as F

from eventmart.operators.skew import keyed_lookup


def _plain(big, info, key):
    return big.join(info.drop("_rows"), key, "left")


def test_hot_and_cold_keys_match_plain_join(spark):
    # Key "a" holds most rows; "b" and "c" are hot too but only one key fits the broadcast cap.
    rows = [(i, "a") for i in range(50)] + [(100 + i, "b") for i in range(20)] + \
           [(200 + i, "c") for i in range(10)] + [(300, "d"), (301, None), (302, "z")]
    big = spark.createDataFrame(rows, "seq long, k string")
    info = (big.groupBy("k").agg(F.count(F.lit(1)).alias("_rows"), F.max("seq").alias("top"))
            .filter(F.col("k") != "z"))
    cols = ["seq", "k", "top"]
    want = sorted(_plain(big, info, "k").select(*cols).collect())
    for hot_rows, max_keys in ((5, 1), (5, 10), (1000, 10)):
        got = keyed_lookup(big, info, "k", "seq", hot_rows=hot_rows, max_hot_keys=max_keys)
        assert sorted(got.select(*cols).collect()) == want, (hot_rows, max_keys)
