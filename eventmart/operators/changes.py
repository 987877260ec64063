"""Business-database change envelopes: decode, quarantine, clean.

An envelope is ``{"database","table","type","ts" (epoch s),"data":{...},"old":{...}?}``.
``data`` and ``old`` stay open maps of column -> value text, so columns the jobs
do not know about survive untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmart.functions.time import from_epoch_seconds
from eventmart.functions.values import TEXT_MAP, json_map, parsed_once, to_epoch
from eventmart.sources.topics import distinct_records

_FIELDS = ("database", "table", "type", "ts", "data", "old", "_corrupt")
TEXT_ENVELOPE = T.StructType([T.StructField(c, T.StringType()) for c in _FIELDS])
CHANGE_ENVELOPE = T.StructType([T.StructField(c, T.MapType(T.StringType(), T.StringType()) if c in ("data", "old") else T.StringType())
                                for c in _FIELDS])

BOOTSTRAP_MARKERS = ("bootstrap-start", "bootstrap-complete")


def decode_envelopes(records: DataFrame) -> DataFrame:
    """Decode every record of one or more change topics (column ``topic``).

    Output: topic, seq, arrival_ts, value, reason ('null', 'malformed', 'no_table'
    or null when decoded), db, tbl, type, ts, data, old.

    One pass over the text gives the envelope and its rows. Only records that don't fit are
    parsed again: they are decoded all the same if just ``data`` or ``old`` is no object.
    """
    parse = lambda envelope, **more: F.from_json("value", envelope, {"columnNameOfCorruptRecord": "_corrupt", **more})
    # Cells that are NaN don't fit either: only the second way gives them as plain text.
    first = parse(CHANGE_ENVELOPE, allowNonNumericNumbers="false")
    p = records.select("topic", "seq", "arrival_ts", "value", parsed_once(first).alias("j"))
    text = parse(TEXT_ENVELOPE)
    rows = [json_map(text[c]).alias(c) if c in ("data", "old") else text[c].alias(c) for c in _FIELDS]
    p = p.withColumn("j", parsed_once(F.when(F.col("j._corrupt").isNotNull(), F.struct(*rows)).otherwise(F.col("j"))))
    reason = (F.when(F.col("value").isNull(), "null")
              .when(F.col("j").isNull() | F.col("j._corrupt").isNotNull(), "malformed")
              .when(F.col("j.table").isNull(), "no_table"))
    data = F.coalesce(F.col("j.data"), F.create_map().cast(TEXT_MAP))
    return p.select(
        "topic", "seq", "arrival_ts", "value", reason.alias("reason"),
        F.col("j.database").alias("db"), F.col("j.table").alias("tbl"), F.col("j.type").alias("type"),
        from_epoch_seconds(to_epoch(F.col("j.ts"))).alias("ts"),
        data.alias("data"), F.col("j.old").alias("old"))


def table_and_time(records: DataFrame) -> DataFrame:
    """Add each record's table (``tbl``) and event time (``ts``) without decoding the row that it carries."""
    head = parsed_once(F.from_json("value", "table string, ts string, _corrupt string", {"columnNameOfCorruptRecord": "_corrupt"}))
    p = records.withColumn("j", head).filter(F.col("j._corrupt").isNull() & F.col("j.table").isNotNull())
    return p.select(*records.columns, F.col("j.table").alias("tbl"), from_epoch_seconds(to_epoch(F.col("j.ts"))).alias("ts"))


def parse_db_topic(records: DataFrame, tables: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per distinct (topic, seq) envelope that has a table field, of ``tables`` only if given."""
    d = decode_envelopes(records).filter(F.col("reason").isNull())
    if tables:
        d = d.filter(F.col("tbl").isin(*tables))
    out = d.select("topic", "seq", "arrival_ts", "db", "tbl", "type", "ts", "data", "old")
    return distinct_records(out, ("topic", "seq"))


def db_quarantine(records: DataFrame) -> DataFrame:
    d = decode_envelopes(records).filter(F.col("reason").isNotNull())
    return distinct_records(d.select("topic", "seq", "arrival_ts", "value", "reason"), ("topic", "seq"))


def is_clean(database: str = "shop") -> Column:
    """Whether a change is one of ``database`` that carries a row; bootstrap markers
    don't, bootstrap inserts and changes without a type do."""
    return ((F.col("db") == database) & (F.size("data") > 0)
            & (F.col("type").isNull() | ~F.col("type").isin(*BOOTSTRAP_MARKERS)))


def keep_clean(changes: DataFrame, database: str = "shop") -> DataFrame:
    return changes.filter(is_clean(database))


def clean_db_changes(parsed: DataFrame, database: str = "shop") -> DataFrame:
    return keep_clean(parsed, database).select("topic", "seq", "tbl", "type", "ts")
