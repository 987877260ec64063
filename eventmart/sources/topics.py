"""Topic tables: read, de-duplicate, land and replay.

A topic table holds one row per delivered record: ``seq`` (arrival order on the
topic), ``arrival_ts`` and ``value`` (UTF-8 JSON text, possibly null or broken).
Delivery is at-least-once, so a record may appear several times as identical
rows with the same ``seq``; every job counts such copies once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.functions.time import business_date

TOPICS = ("log_records", "db_changes", "dim_changes", "rule_changes")
TOPIC_SCHEMA = "seq bigint, arrival_ts timestamp, value string"


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one Parquet table per name."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_topic(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of a topic table from its earliest record, under its declared schema."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(table_path(root, name))


def read_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Streaming read of a landed topic folder (files in arrival order)."""
    return (spark.readStream.schema(TOPIC_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(path))


def distinct_records(df: DataFrame, keys=("seq",)) -> DataFrame:
    """One row per record: copies of a delivery share ``seq`` and are identical.

    Run this after projecting to the needed columns, so the shuffle carries as
    little as possible; copies are already combined before it.
    """
    return df.dropDuplicates(list(keys))


def landed_topics(spark: SparkSession, root: str, topics=TOPICS) -> DataFrame:
    """Every distinct (topic, seq) record of the given topic tables, untouched."""
    out = None
    for name in topics:
        t = (read_topic(spark, root, name)
             .select(F.lit(name).alias("topic"), "seq", "arrival_ts",
                     business_date(F.col("arrival_ts")).alias("arrival_date"), "value"))
        out = t if out is None else out.unionByName(t)
    return distinct_records(out, ("topic", "seq"))


def land_topics(spark: SparkSession, root: str, target: str, topics=TOPICS) -> dict[str, str]:
    """Write one durable table per topic, partitioned by arrival date.

    Copies are removed, nothing is parsed or dropped; the folders can be replayed
    as streams or read for backfills. Returns topic -> folder.
    """
    out = {}
    for name in topics:
        path = f"{target.rstrip('/')}/{name}"
        (landed_topics(spark, root, (name,)).drop("topic")
         .write.mode("errorifexists").partitionBy("arrival_date").parquet(path))
        out[name] = path
    return out


def seq_ranges(source: DataFrame, batches: int) -> list[tuple[int | None, int | None]]:
    """Cut a topic table into at most ``batches`` contiguous seq ranges of about equal size.

    Returns (from, to) in seq order, ``to`` excluded; None is an open end.
    """
    cuts = source.approxQuantile("seq", [i / batches for i in range(1, batches)], 0.001) if batches > 1 else []
    bounds = [None, *sorted({int(c) for c in cuts}), None]
    return list(zip(bounds[:-1], bounds[1:]))


def publish_range(source: DataFrame, target: str, start: int | None, stop: int | None) -> None:
    """Add one seq range of a topic table to a stream folder, as files that tasks write and read side by side."""
    if start is not None:
        source = source.where(F.col("seq") >= start)
    if stop is not None:
        source = source.where(F.col("seq") < stop)
    source.select("seq", "arrival_ts", "value").repartition("seq").write.mode("append").parquet(target)


def as_topic_records(df: DataFrame, key: str | None = None, exclude=("sink_table",)) -> DataFrame:
    """Rows as topic records: ``value`` is the row as JSON text (``key`` optional).

    Routing fields listed in ``exclude`` stay as columns but are left out of the
    JSON, so a routed row is written to its table without naming it.
    """
    fields = [c for c in df.columns if c not in exclude]
    cols = [F.to_json(F.struct(*fields)).alias("value")]
    if key:
        cols.insert(0, F.col(key).cast("string").alias("key"))
    kept = [c for c in exclude if c in df.columns]
    return df.select(*kept, *cols)


def write_topic(df: DataFrame, path: str, key: str | None = None) -> None:
    """Append rows as JSON text records to a topic folder (one text line per row).

    A Kafka sink takes the same ``key``/``value`` columns with ``format("kafka")``.
    """
    as_topic_records(df, key).select("value").write.mode("append").text(path)


def write_routed(df: DataFrame, path: str) -> None:
    """Append routed rows, one topic folder per ``sink_table``, without that field."""
    as_topic_records(df).write.mode("append").partitionBy("sink_table").text(path)
