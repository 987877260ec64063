"""Build small topic tables from made-up records for tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from eventmart.sources.topics import TOPIC_SCHEMA

BASE = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def topic(spark, values, start_seq: int = 1):
    """Records with increasing seq; dict values are serialised, str/None kept as is."""
    rows = []
    for i, v in enumerate(values):
        text = json.dumps(v, ensure_ascii=False) if isinstance(v, (dict, list)) else v
        rows.append((start_seq + i, BASE + dt.timedelta(seconds=i), text))
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def with_topic(df, name: str):
    return df.withColumn("topic", F.lit(name))


def ms(y, mo, d, h=0, mi=0, s=0, milli=0, offset_h=8):
    """Epoch milliseconds of a wall-clock time at UTC+``offset_h``."""
    t = dt.datetime(y, mo, d, h, mi, s, milli * 1000, tzinfo=dt.timezone(dt.timedelta(hours=offset_h)))
    return int(t.timestamp() * 1000)


def log(mid="m1", ts=None, page=None, start=None, err=None, displays=None, actions=None, **common):
    rec = {"common": {"mid": mid, **common}, "ts": ts}
    if mid is None:
        rec["common"].pop("mid")
    for k, v in (("page", page), ("start", start), ("err", err), ("displays", displays), ("actions", actions)):
        if v is not None:
            rec[k] = v
    if ts is None:
        rec.pop("ts")
    return rec


def change(table, type_, data, ts, old=None, database="shop"):
    rec = {"database": database, "table": table, "type": type_, "ts": ts, "data": data}
    if old is not None:
        rec["old"] = old
    return rec
