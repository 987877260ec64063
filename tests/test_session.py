import time

from eventmart.session import materialize


def shuffle_files(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
    return {f for f in files.splitlines() if "shuffle_" in f}


def test_a_stored_table_leaves_no_shuffle_files(spark):
    before, source = shuffle_files(spark), spark.range(1000).selectExpr("id % 7 as k").groupBy("k").count()
    stored = materialize(source, "counts")
    until = time.time() + 10
    while (left := shuffle_files(spark) - before) and time.time() < until:
        time.sleep(0.2)
    assert not left
    assert stored.count() == source.count() == 7
