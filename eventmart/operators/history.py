"""Every version of every reference row, with the time for which it was valid."""

from __future__ import annotations

from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.functions.shipping import ship_by_value
from eventmart.functions.values import TEXT_MAP
from eventmart.operators import changes as C
from eventmart.operators.dims import dim_row_key
from eventmart.sources.topics import distinct_records

VERSION_TYPES = pa.schema([("tbl", pa.string()), ("row_key", pa.string()), ("began", pa.int64()), ("ended", pa.int64()),
                           ("data", pa.map_(pa.string(), pa.string()))])


def typed_changes(records: DataFrame) -> DataFrame:
    """Clean changes with ``numbers``, the columns whose value is a JSON number; ``data`` holds text alone."""
    cells = F.map_entries(F.from_json("value", "data map<string,variant>")["data"])
    is_number = lambda cell: F.schema_of_variant(cell["value"]).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    numbers = F.transform(F.filter(cells, is_number), lambda cell: cell["key"])
    decoded = C.decode_envelopes(records).where("reason is null").withColumn("numbers", F.coalesce(numbers, F.array().cast("array<string>")))
    return C.keep_clean(distinct_records(decoded.select("topic", "seq", "db", "tbl", "type", "ts", "data", "numbers"), ("topic", "seq")))


def _versions(batches):
    """Changes sorted by key and time -> versions. Only the current row of one key is held."""
    key = at = version = None  # version: when it began, its cells, what they are compared by
    row, exists = {}, False    # column -> (text, value to compare)
    done = []

    def settle():
        """Compare the row with the open version, once all changes of one time are applied."""
        nonlocal version
        values = {c: v for c, (_, v) in row.items()} if exists else None
        if version and version[2] != values:
            done.append((*key, version[0], at, version[1]))
            version = None
        if exists:  # equal numbers may be written anew, so the last text counts
            version = (version[0] if version else at, [(c, text) for c, (text, _) in row.items()], values)

    for batch in batches:
        for tbl, row_key, us, gone, data, numbers in zip(*(c.to_pylist() for c in batch.columns)):
            if key is not None and (key, at) != ((tbl, row_key), us):
                settle()
            if key != (tbl, row_key):
                if version:
                    done.append((*key, version[0], None, version[1]))
                key, version, row = (tbl, row_key), None, {}
            at, exists = us, not gone
            if gone:
                row = {}
            else:
                row.update((c, (text, Decimal(text) if c in numbers else text)) for c, text in data if text is not None)
        yield pa.RecordBatch.from_pylist([dict(zip(VERSION_TYPES.names, d)) for d in done], VERSION_TYPES)
        done = []
    if key is not None:
        settle()
        if version:
            done.append((*key, version[0], None, version[1]))
        yield pa.RecordBatch.from_pylist([dict(zip(VERSION_TYPES.names, d)) for d in done], VERSION_TYPES)


def row_history(changes: DataFrame) -> DataFrame:
    """One row per version: tbl, row_key, valid_from, valid_to (null while in force), data.

    After each time a row is what its changes up to then make of it: a delete removes it,
    other changes write their non-null cells. Times that leave it equal, numbers by value
    and texts exactly, start no version. Changes without a time come first. A key's changes
    pass through one task in order, which holds one row of them at a time.
    """
    keyed = changes.withColumn("row_key", dim_row_key(F.col("tbl"), F.col("data"))).where("row_key is not null")
    ordered = (keyed.select("tbl", "row_key", F.unix_micros("ts").alias("us"), "seq", F.col("type").eqNullSafe("delete").alias("gone"),
                            "data", "numbers")
               .repartition("tbl", "row_key").sortWithinPartitions("tbl", "row_key", "us", "seq").drop("seq"))
    found = ordered.mapInArrow(_versions, f"tbl string, row_key string, began bigint, ended bigint, data {TEXT_MAP}")
    return found.select("tbl", "row_key", F.timestamp_micros("began").alias("valid_from"), F.timestamp_micros("ended").alias("valid_to"), "data")


ship_by_value(__name__)
