"""Tables kept current batch by batch: any order of arrival gives what one batch over everything gives."""

import random

import pytest
from pyspark.sql import functions as F
from eventmart.sources.topics import publish_range, seq_ranges
from tests.rows import topic


def rows(df, columns=None):
    plain = lambda x: sorted(x.items()) if isinstance(x, dict) else x
    return sorted(str([plain(x) for x in r]) for r in df.select(*(columns or df.columns)).collect())


def test_a_replayed_range_is_spread_over_files_and_keeps_every_record(spark, tmp_path):
    records = spark.range(0, 300_000).selectExpr("id * 134217728 as seq", "timestamp_seconds(id) as arrival_ts", "sha2(string(id), 512) as value")
    ranges, target = seq_ranges(records, 3), str(tmp_path / "topic")
    assert len(ranges) == 3
    seen = 0
    for start, stop in ranges:
        publish_range(records, target, start, stop)
        now = spark.read.parquet(target)
        assert len(now.inputFiles()) > 1
        assert now.agg(F.max("seq")).first()[0] == (now.count() - 1) * 134217728
        assert now.count() - seen > 90_000
        seen = now.count()
    assert seen == 300_000
