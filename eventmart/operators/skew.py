"""Per-key lookups that stay balanced when one key holds a large share of the rows.

A plain shuffle join on a skewed key sends every row of the hot key to one task.
``keyed_lookup`` splits the keys instead:

* hot keys (more than ``hot_rows`` rows, at most ``max_hot_keys`` of them, so the
  set has a proven size bound) are joined through a broadcast of their info rows;
* all other keys use a shuffle join. Rows of hot keys take a null join key and a
  spread-out salt there, so they neither match nor pile up in one partition.

The info side must hold one row per key and a ``_rows`` count of big-side rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_HOT_ROWS = 2_000_000
DEFAULT_MAX_HOT_KEYS = 10_000
SALT_BUCKETS = 1024


def _conf_int(df: DataFrame, name: str, default: int) -> int:
    value = df.sparkSession.conf.get(name, None)
    return int(value) if value else default


def keyed_lookup(big: DataFrame, info: DataFrame, key: str, spread_col: str,
                 hot_rows: int | None = None, max_hot_keys: int | None = None) -> DataFrame:
    """Left-join ``info`` (one row per ``key``, with ``_rows``) onto ``big``.

    ``spread_col`` is a well-distributed column of ``big`` (e.g. a record id)
    used to salt rows of hot keys in the shuffle branch.
    """
    hot_rows = hot_rows or _conf_int(big, "eventmart.skew.hotKeyRows", DEFAULT_HOT_ROWS)
    max_hot_keys = max_hot_keys or _conf_int(big, "eventmart.skew.maxHotKeys", DEFAULT_MAX_HOT_KEYS)
    info_cols = [c for c in info.columns if c not in (key, "_rows")]
    hot = (info.filter(F.col("_rows") > hot_rows)
           .orderBy(F.col("_rows").desc(), F.col(key)).limit(max_hot_keys))
    hot_side = hot.select(F.col(key).alias("_hk"), *[F.col(c).alias(f"_h_{c}") for c in info_cols])
    marked = big.join(F.broadcast(hot_side), big[key] == hot_side["_hk"], "left")
    marked = marked.withColumn("_is_hot", F.col("_hk").isNotNull()).drop("_hk")
    marked = (marked
              .withColumn("_jk", F.when(F.col("_is_hot"), F.lit(None)).otherwise(F.col(key)))
              .withColumn("_salt", F.when(F.col("_is_hot"),
                                          F.pmod(F.xxhash64(F.col(spread_col)), F.lit(SALT_BUCKETS)))
                          .otherwise(F.lit(0).cast("long"))))
    cold_side = info.select(F.col(key).alias("_ck"), F.lit(0).cast("long").alias("_csalt"),
                            *[F.col(c).alias(f"_c_{c}") for c in info_cols])
    joined = marked.join(cold_side, (F.col("_jk") == F.col("_ck")) & (F.col("_salt") == F.col("_csalt")),
                         "left")
    out = joined
    for c in info_cols:
        out = out.withColumn(c, F.when(F.col("_is_hot"), F.col(f"_h_{c}")).otherwise(F.col(f"_c_{c}")))
    drop = ["_is_hot", "_jk", "_salt", "_ck", "_csalt"] + [f"_h_{c}" for c in info_cols] + \
        [f"_c_{c}" for c in info_cols]
    return out.drop(*drop)
