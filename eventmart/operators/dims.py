"""Dimension tables: routing by rule, upsert merge, rule lifecycle and lookups.

A dimension row is ``(sink_table, row_key, data map)``. The merge rule: a delete
removes the row; any other change writes its non-null cells, so a null never
overwrites an earlier value. All steps are aggregations keyed by the row key;
the one join back to the changes goes through the skew-aware lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.functions.values import TEXT_MAP, to_long
from eventmart.operators import rules as R
from eventmart.operators.joins import broadcast_if_small
from eventmart.operators.skew import keyed_lookup

# The rule feed is small; broadcast it only under this proven bound.
RULE_BROADCAST_ROWS = 100_000


def route_to_dims(changes: DataFrame, rule_feed: DataFrame) -> DataFrame:
    """Route clean changes to dimension tables by the rule in force at their ts.

    Output: sink_table, seq, topic, type, ts, row_key (read before projection;
    null keys excluded), data (only the rule's trimmed columns).
    """
    versions = R.rule_versions(rule_feed.filter(F.col("kind") == "dim"))
    v = broadcast_if_small(versions.select("source_table", "sink_table", "sink_row_key", "columns",
                                           "valid_from", "valid_to"), RULE_BROADCAST_ROWS)
    j = changes.join(v, (changes["tbl"] == v["source_table"]) & R.in_force(changes["ts"], v), "inner")
    j = j.withColumn("row_key", F.col("data")[F.col("sink_row_key")]).filter(F.col("row_key").isNotNull())
    return j.select("sink_table", "seq", "topic", "type", "ts", "row_key",
                    F.map_filter("data", lambda k, _: F.array_contains(F.col("columns"), k)).alias("data"))


def upsert_rows(changes: DataFrame, keys: list[str], after: F.Column | None = None) -> DataFrame:
    """Merge changes into one row per key.

    ``changes`` has keys..., type, ts, seq, data. Per key, in (ts, seq) order,
    only changes after the key's last delete count (and, if given, only those
    where ``after`` holds); when the last change is a delete the key has no row;
    each column takes its latest non-null value.
    """
    if after is not None:
        changes = changes.filter(after)
    order = F.struct("ts", "seq")
    info = (changes.withColumn("_k", F.struct(*keys))
            .groupBy("_k")
            .agg(F.max(F.when(F.col("type") == "delete", order)).alias("_last_del"),
                 F.max_by(F.col("type"), order).alias("_last_type"),
                 F.count(F.lit(1)).alias("_rows"))
            .filter(F.col("_last_type").isNull() | (F.col("_last_type") != "delete"))
            .withColumn("_live", F.lit(True)))
    live = keyed_lookup(changes.withColumn("_k", F.struct(*keys)), info, "_k", "seq")
    live = live.filter(F.col("_live").isNotNull()
                       & (F.col("_last_del").isNull() | (order > F.col("_last_del"))))
    cells = (live.select("_k", "ts", "seq", F.explode("data").alias("col", "val"))
             .filter(F.col("val").isNotNull())
             .groupBy("_k", "col").agg(F.max_by("val", F.struct("ts", "seq")).alias("val"))
             .groupBy("_k").agg(F.map_from_entries(F.collect_list(F.struct("col", "val"))).alias("data")))
    survivors = info.select("_k")
    out = survivors.join(cells, "_k", "left")
    return out.select(*[F.col(f"_k.{k}").alias(k) for k in keys],
                      F.coalesce(F.col("data"), F.create_map().cast(TEXT_MAP)).alias("data"))


def dim_row_key(tbl: F.Column, data: F.Column) -> F.Column:
    """Row key of a reference table: dic_code for the code dictionary, else id."""
    return F.when(tbl == "base_dic", data["dic_code"]).otherwise(data["id"])


def mirror_tables(clean_changes: DataFrame) -> DataFrame:
    """Every reference table mirrored from its changes, no rules applied."""
    c = clean_changes.withColumn("row_key", dim_row_key(F.col("tbl"), F.col("data")))
    c = c.filter(F.col("row_key").isNotNull())
    return upsert_rows(c, ["tbl", "row_key"])


def resets(rule_feed: DataFrame) -> DataFrame:
    """Latest time each sink table was emptied or dropped by its rule."""
    life = R.dim_lifecycle(rule_feed)
    return (life.filter(F.col("action").isin("reset", "drop"))
            .groupBy("sink_table").agg(F.max("ts").alias("_reset_ts")))


def sync_dims(clean_changes: DataFrame, rule_feed: DataFrame) -> DataFrame:
    """Current dimension tables: routed, projected, cut at the last reset, merged.

    Only tables whose rule is in force at the end are returned.
    """
    return merge_routed(route_to_dims(clean_changes, rule_feed), rule_feed)


def merge_routed(routed: DataFrame, rule_feed: DataFrame) -> DataFrame:
    """Merge routed dimension changes into current tables (see ``sync_dims``)."""
    cut = broadcast_if_small(resets(rule_feed), RULE_BROADCAST_ROWS)
    routed = routed.join(cut, "sink_table", "left")
    merged = upsert_rows(routed, ["sink_table", "row_key"],
                         after=F.col("_reset_ts").isNull() | (F.col("ts") >= F.col("_reset_ts")))
    live = R.current_rules(rule_feed).filter(F.col("kind") == "dim").select("sink_table").distinct()
    return merged.join(broadcast_if_small(live, RULE_BROADCAST_ROWS), "sink_table", "left_semi")


def table_view(dims: DataFrame, sink_table: str, columns: list[str]) -> DataFrame:
    """One dimension table as typed rows: row_key and one text column per name."""
    t = dims.filter(F.col("sink_table") == sink_table)
    return t.select("row_key", *[F.col("data")[c].alias(c) for c in columns])


def dim_columns(rule_feed: DataFrame, sink_table: str) -> list[str]:
    """Trimmed column names of the rule currently writing ``sink_table`` (a few names)."""
    cur = R.current_rules(rule_feed).filter((F.col("kind") == "dim") & (F.col("sink_table") == sink_table))
    row = cur.select("sink_columns").first()
    return [c for c in row["sink_columns"].split(",") if c] if row else []


def enrich(rows: DataFrame, dims: DataFrame, sink_table: str, key: str, columns: dict[str, str]) -> DataFrame:
    """Copy cells of dimension ``sink_table`` onto ``rows`` by ``rows[key]`` = row key.

    ``columns`` maps cell name -> output column. A miss keeps the row with nulls.
    The join is left to the planner, which broadcasts small dimensions at run time.
    """
    t = dims.filter(F.col("sink_table") == sink_table).select(
        F.col("row_key").alias("_dim_key"), *[F.col("data")[c].alias(a) for c, a in columns.items()])
    return rows.join(t, rows[key].cast("string") == t["_dim_key"], "left").drop("_dim_key")


def _dim(dims: DataFrame, name: str, cols: dict[str, str]) -> DataFrame:
    """Rows of dimension ``name``: ``cols`` maps cell name -> output column."""
    t = dims.filter(F.col("sink_table") == name)
    return t.select(to_long(F.col("row_key")).alias(f"_{name}_key"),
                    *[F.col("data")[c].alias(a) for c, a in cols.items()])


SKU_DIMS = ("dim_sku_info", "dim_spu_info", "dim_base_trademark", "dim_base_category3", "dim_base_category2",
            "dim_base_category1")


def sku_hierarchy(dims: DataFrame) -> DataFrame:
    """One row per SKU with product, brand and three category levels.

    A missing row or null id leaves that level and the levels it leads to null.
    All lookups are left joins on keys of small, slowly growing tables.
    """
    sku = _dim(dims, "dim_sku_info", {"sku_name": "sku_name", "spu_id": "spu_id_t", "tm_id": "tm_id_t",
                                      "category3_id": "c3_t"})
    sku = sku.select(F.col("_dim_sku_info_key").alias("sku_id"), "sku_name",
                     to_long(F.col("spu_id_t")).alias("spu_id"), to_long(F.col("tm_id_t")).alias("trademark_id"),
                     to_long(F.col("c3_t")).alias("category3_id"))
    spu = _dim(dims, "dim_spu_info", {"spu_name": "spu_name"})
    tm = _dim(dims, "dim_base_trademark", {"tm_name": "trademark_name"})
    c3 = _dim(dims, "dim_base_category3", {"name": "category3_name", "category2_id": "c2_t"})
    c2 = _dim(dims, "dim_base_category2", {"name": "category2_name", "category1_id": "c1_t"})
    c1 = _dim(dims, "dim_base_category1", {"name": "category1_name"})
    h = (sku.join(spu, sku["spu_id"] == spu["_dim_spu_info_key"], "left")
            .join(tm, F.col("trademark_id") == tm["_dim_base_trademark_key"], "left")
            .join(c3, F.col("category3_id") == c3["_dim_base_category3_key"], "left"))
    h = h.withColumn("category2_id", to_long(F.col("c2_t")))
    h = h.join(c2, F.col("category2_id") == c2["_dim_base_category2_key"], "left")
    h = h.withColumn("category1_id", to_long(F.col("c1_t")))
    h = h.join(c1, F.col("category1_id") == c1["_dim_base_category1_key"], "left")
    return h.select("sku_id", "sku_name", "spu_id", "spu_name", "trademark_id", "trademark_name",
                    "category3_id", "category3_name", "category2_id", "category2_name",
                    "category1_id", "category1_name")


def provinces(dims: DataFrame) -> DataFrame:
    p = _dim(dims, "dim_base_province", {"name": "province_name"})
    return p.select(F.col("_dim_base_province_key").alias("province_id"), "province_name")


def code_versions(clean_dim_changes: DataFrame, table: str = "base_dic", key: str = "dic_code",
                  field: str = "dic_name") -> DataFrame:
    """History of one field of a small code table: the value in force over
    ``[valid_from, valid_to)`` per code (deleted spans carry no row).

    The table is fixed in size (codes do not grow with the data), so the window
    over one code's changes stays small.
    """
    c = clean_dim_changes.filter(F.col("tbl") == table).select(
        F.col("data")[key].alias("code"), "type", "ts", "seq",
        # What a delete record holds is the life that ends, not the next one.
        F.when(~F.col("type").eqNullSafe("delete"), F.col("data")[field]).alias("val"))
    c = c.filter(F.col("code").isNotNull())
    w = Window.partitionBy("code").orderBy("ts", "seq")
    c = c.withColumn("_era", F.sum(F.when(F.col("type") == "delete", 1).otherwise(0)).over(w))
    upto = Window.partitionBy("code", "_era").orderBy("ts", "seq").rowsBetween(Window.unboundedPreceding, 0)
    c = c.withColumn("name", F.last("val", ignorenulls=True).over(upto))
    c = c.withColumn("valid_to", F.lead("ts").over(w))
    return c.filter(~F.col("type").eqNullSafe("delete")).select("code", "name", F.col("ts").alias("valid_from"), "valid_to")


def lookup_code_as_of(rows: DataFrame, code_col: str, ts_col: str, versions: DataFrame, name_col: str,
                      how: str) -> DataFrame:
    """Attach the code's name in force at each row's time (``how`` inner or left)."""
    v = broadcast_if_small(versions.select(F.col("code").alias("_code"), F.col("name").alias(name_col),
                                           "valid_from", "valid_to"))
    cond = ((rows[code_col] == v["_code"]) & (v["valid_from"] <= rows[ts_col])
            & (v["valid_to"].isNull() | (rows[ts_col] < v["valid_to"])))
    return rows.join(v, cond, how).drop("_code", "valid_from", "valid_to")
