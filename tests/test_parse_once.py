"""Filters on parsed records use what was parsed, instead of parsing the text again."""

from pyspark.sql import functions as F

from eventmart.operators.changes import decode_envelopes, keep_clean
from eventmart.operators.facts import cart_adds
from eventmart.operators.logs import kept_logs
from eventmart.sources.topics import read_topic


def test_filters_parse_no_record_text(spark, tiny):
    changes = decode_envelopes(read_topic(spark, tiny, "db_changes").withColumn("topic", F.lit("db_changes")))
    for df in (cart_adds(keep_clean(changes.where("reason is null"))), kept_logs(read_topic(spark, tiny, "log_records"))):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        filters = [line for line in plan.splitlines() if line.lstrip(" :+-|").startswith("Filter ")]
        assert filters
        assert not [f for f in filters if "columnNameOfCorruptRecord" in f or ".data, Some" in f]
