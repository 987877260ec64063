"""Routing rules from their change feed.

Rules arrive as change-data-capture envelopes ``{"before","after","source":{"table"},
"op","ts_ms"}``. Two kinds exist: dimension rules (``table_process_dim``, one per
``source_table``) and fact rules (``table_process_dwd``, one per
``(source_table, source_type)``). The feed is small and fixed in size.

Routing is as of the data's time: every rule change opens a validity interval
that the next change of the same key closes, and a change is routed by the
version whose interval holds its ``ts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmart.functions.time import from_epoch_millis
from eventmart.functions.values import json_map, to_long
from eventmart.sources.topics import distinct_records

RULE_ENVELOPE = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("before", "after", "source", "op", "ts_ms", "_corrupt")])
KIND_BY_SOURCE = {"table_process_dim": "dim", "table_process_dwd": "fact"}
RULE_FIELDS = ("source_table", "source_type", "sink_table", "sink_columns", "sink_row_key")
KEY = ["kind", "source_table", "source_type"]


def trim_columns(c) -> F.Column:
    """Comma list of names with the white space around each name removed."""
    return F.array_join(F.transform(F.split(c, ","), lambda x: F.trim(x)), ",")


def column_list(c) -> F.Column:
    return F.transform(F.split(c, ","), lambda x: F.trim(x))


def rule_changes(records: DataFrame) -> DataFrame:
    """One row per distinct rule change that parses: kind, op, ts, seq and the image's fields.

    The image is ``before`` for deletes, else ``after``. Dimension rules carry no
    source_type, fact rules no sink_row_key.
    """
    j = F.from_json("value", RULE_ENVELOPE, {"columnNameOfCorruptRecord": "_corrupt"})
    p = records.select("seq", j.alias("j")).filter(F.col("j").isNotNull() & F.col("j._corrupt").isNull())
    src = json_map(F.col("j.source"))
    kind = F.element_at(F.create_map(*[F.lit(x) for kv in KIND_BY_SOURCE.items() for x in kv]), src["table"])
    image = json_map(F.when(F.col("j.op") == "d", F.col("j.before")).otherwise(F.col("j.after")))
    p = p.select("seq", kind.alias("kind"), F.col("j.op").alias("op"),
                 from_epoch_millis(to_long(F.col("j.ts_ms"))).alias("ts"), image.alias("img"))
    p = p.filter(F.col("kind").isNotNull() & F.col("img").isNotNull())
    out = p.select(
        "kind", "op", "ts", "seq",
        F.col("img")["source_table"].alias("source_table"),
        F.when(F.col("kind") == "fact", F.col("img")["source_type"]).alias("source_type"),
        F.col("img")["sink_table"].alias("sink_table"),
        F.col("img")["sink_columns"].alias("sink_columns"),
        F.when(F.col("kind") == "dim", F.col("img")["sink_row_key"]).alias("sink_row_key"))
    return distinct_records(out)


def rule_snapshot(changes: DataFrame) -> DataFrame:
    """Rules as captured at start (op 'r'); the larger seq wins per rule key."""
    snap = changes.filter(F.col("op") == "r")
    latest = snap.groupBy(*KEY).agg(F.max_by(F.struct(*snap.columns), F.col("seq")).alias("r"))
    return latest.select(*[F.col(f"r.{c}").alias(c) for c in
                           ("kind", "source_table", "source_type", "sink_table", "sink_columns", "sink_row_key", "ts")])


def current_rules(changes: DataFrame) -> DataFrame:
    """Rules in force after all changes: per key the latest (ts, seq) change, unless a delete."""
    latest = changes.groupBy(*KEY).agg(F.max_by(F.struct(*changes.columns), F.struct("ts", "seq")).alias("r"))
    r = latest.select("r.*").filter(F.col("op") != "d")
    return r.select("kind", "source_table", "source_type", "sink_table",
                    trim_columns(F.col("sink_columns")).alias("sink_columns"), "sink_row_key", "op", "ts")


def rule_versions(changes: DataFrame) -> DataFrame:
    """Validity intervals of rule versions: ``[valid_from, valid_to)`` per key.

    Deleted versions are dropped after the interval is computed, so a delete
    closes the previous version and opens a gap. The window runs over the rule
    feed only, which is small and fixed.
    """
    w = Window.partitionBy(*KEY).orderBy("ts", "seq")
    v = changes.withColumn("valid_to", F.lead("ts").over(w)).withColumnRenamed("ts", "valid_from")
    v = v.filter(F.col("op") != "d")
    return v.withColumn("columns", column_list(F.col("sink_columns")))


def in_force(ts: F.Column, versions: DataFrame) -> F.Column:
    return (versions["valid_from"] <= ts) & (versions["valid_to"].isNull() | (ts < versions["valid_to"]))


def dim_lifecycle(changes: DataFrame) -> DataFrame:
    """Per dimension table: when its rule created ('r','c'), emptied ('u') or dropped ('d') it.

    An update that renames the sink table drops the old name and creates the new.
    """
    dims = changes.filter(F.col("kind") == "dim")
    w = Window.partitionBy("source_table").orderBy("ts", "seq")
    dims = dims.withColumn("prev_sink", F.lag("sink_table").over(w))
    renamed = (F.col("op") == "u") & F.col("prev_sink").isNotNull() & (F.col("prev_sink") != F.col("sink_table"))
    events = F.when(renamed, F.array(F.struct(F.col("prev_sink").alias("sink_table"), F.lit("drop").alias("action")),
                                     F.struct(F.col("sink_table").alias("sink_table"), F.lit("create").alias("action"))))
    action = (F.when(F.col("op").isin("r", "c"), "create").when(F.col("op") == "u", "reset")
              .when(F.col("op") == "d", "drop"))
    single = F.array(F.struct(F.col("sink_table").alias("sink_table"), action.alias("action")))
    out = dims.select("ts", "seq", F.explode(F.coalesce(events, single)).alias("e"))
    return out.select(F.col("e.sink_table").alias("sink_table"), "ts", "seq", F.col("e.action").alias("action"))
