"""Behaviour-log layer: parse, quarantine, clean, repair the new-visitor flag and
split each log into start, page, error, display and action detail records.

A log is ``{"common":{...}, "page":{...} | "start":{...}, "err":{...}?,
"displays":[...]?, "actions":[...]?, "ts": epoch-ms}``. Every field is read as
text first and typed with ``try_cast``, so odd values become nulls, not errors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmart.functions.time import business_day, from_epoch_millis
from eventmart.functions.values import json_map, json_map_array, parsed_once, to_epoch, to_long
from eventmart.operators.skew import keyed_lookup
from eventmart.sources.topics import distinct_records

# Top-level fields of a log, each kept as raw JSON text; `_corrupt` receives
# records that are not JSON objects.
LOG_ENVELOPE = T.StructType(
    [T.StructField(c, T.StringType()) for c in
     ("common", "page", "start", "err", "displays", "actions", "ts", "_corrupt")])

COMMON_FIELDS = ("mid", "uid", "sid", "vc", "ch", "ar", "is_new")
PAGE_FIELDS = ("page_id", "last_page_id", "item", "item_type")


def parse_envelopes(records: DataFrame) -> DataFrame:
    """Parse each distinct record once; ``ok`` tells whether it was a JSON object.

    Output: seq, arrival_ts, value, ok, common, page, start, err (maps or null),
    displays, actions (arrays of maps or null), ts_raw.
    """
    j = F.from_json("value", LOG_ENVELOPE, {"columnNameOfCorruptRecord": "_corrupt"})
    parsed = (records.select("seq", "arrival_ts", "value", parsed_once(j).alias("j"))
              .withColumn("common", parsed_once(json_map(F.col("j.common"))))
              .withColumn("page", parsed_once(json_map(F.col("j.page")))))
    return parsed.select(
        "seq", "arrival_ts", "value",
        (F.col("j").isNotNull() & F.col("j._corrupt").isNull()).alias("ok"),
        "common", "page",
        json_map(F.col("j.start")).alias("start"),
        json_map(F.col("j.err")).alias("err"),
        json_map_array(F.col("j.displays")).alias("displays"),
        json_map_array(F.col("j.actions")).alias("actions"),
        F.col("j.ts").alias("ts_raw"),
    )


def parse_log_topic(records: DataFrame) -> DataFrame:
    """One typed row per distinct record that is a JSON object."""
    env = parse_envelopes(records).filter("ok")
    out = env.select(
        "seq", "arrival_ts",
        *[F.col("common")[c].alias(c) for c in COMMON_FIELDS],
        *[F.col("page")[c].alias(c) for c in PAGE_FIELDS],
        to_long(F.col("page")["during_time"]).alias("during_time"),
        F.col("start").isNotNull().alias("has_start"),
        F.col("err").isNotNull().alias("has_err"),
        F.coalesce(F.size("displays"), F.lit(0)).cast("int").alias("n_displays"),
        F.coalesce(F.size("actions"), F.lit(0)).cast("int").alias("n_actions"),
        from_epoch_millis(to_epoch(F.col("ts_raw"))).alias("ts"),
    )
    # size() of a null array is -1 under legacy settings; clamp to 0.
    out = (out.withColumn("n_displays", F.greatest("n_displays", F.lit(0)))
              .withColumn("n_actions", F.greatest("n_actions", F.lit(0))))
    return distinct_records(out)


def log_quarantine(records: DataFrame) -> DataFrame:
    """Records that are null or not a JSON object, with the reason."""
    env = parse_envelopes(records).filter(~F.col("ok"))
    out = env.select("seq", "arrival_ts", "value",
                     F.when(F.col("value").isNull(), "null").otherwise("malformed").alias("reason"))
    return distinct_records(out)


def _clean_reason() -> F.Column:
    return (F.when(F.col("mid").isNull() | (F.col("mid") == ""), "no_mid")
            .when(F.col("ts").isNull(), "no_ts")
            .when(F.col("page").isNull() & F.col("start").isNull(), "no_page_or_start"))


def parsed_logs(records: DataFrame) -> DataFrame:
    """Distinct parsed logs with typed device fields and the parts kept as maps.

    Columns: seq, arrival_ts, mid, uid, sid, vc, ch, ar, is_new, ts, page, start,
    err, displays, actions, reason (null when the log is usable).
    """
    env = parse_envelopes(records).filter("ok")
    out = env.select(
        "seq", "arrival_ts",
        *[F.col("common")[c].alias(c) for c in COMMON_FIELDS],
        from_epoch_millis(to_epoch(F.col("ts_raw"))).alias("ts"),
        "page", "start", "err", "displays", "actions")
    out = out.withColumn("reason", _clean_reason())
    return distinct_records(out)


def clean_logs(records: DataFrame) -> DataFrame:
    """Usability verdict per parsed log: needs mid, ts and a page or start part."""
    p = parsed_logs(records)
    return p.select("seq", "mid", "ts", F.col("reason").isNull().alias("kept"), "reason")


def kept_logs(records: DataFrame) -> DataFrame:
    return parsed_logs(records).filter(F.col("reason").isNull()).drop("reason")


def first_visit_info(logs: DataFrame) -> DataFrame:
    """Per mid: the first log (by ts, seq) carrying a valid '1'/'0' flag, and the
    number of logs of the mid. The flag is folded into a number so the struct is
    fixed-width and Spark aggregates it in a hash table, combining map-side."""
    flag = F.when(F.col("is_new") == "1", 1).when(F.col("is_new") == "0", 0)
    first = F.min(F.when(flag.isNotNull(), F.struct("ts", "seq", flag.alias("flag"))))
    return (logs.groupBy("mid")
            .agg(first.alias("_fv"), F.count(F.lit(1)).alias("_rows"))
            .select("mid", "_rows",
                    F.col("_fv.ts").alias("_fv_ts"), F.col("_fv.seq").alias("_fv_seq"),
                    (business_day(F.col("_fv.ts")) - (1 - F.col("_fv.flag"))).alias("_fv_day")))


def repair_flags(logs: DataFrame, hot_rows: int | None = None) -> DataFrame:
    """Add ``is_new_in`` (as sent) and the repaired ``is_new``.

    Per mid, the first log with is_new '1' or '0' fixes the first-visit date (its
    UTC+8 date for '1', the day before for '0'); after it a '1' on any other date
    becomes '0'. Other values pass unchanged. Logs are matched to their device's
    info with a skew-aware lookup, since one device may send a large share.
    """
    info = first_visit_info(logs)
    joined = keyed_lookup(logs, info, "mid", "seq", hot_rows=hot_rows)
    after = (F.col("ts") > F.col("_fv_ts")) | ((F.col("ts") == F.col("_fv_ts")) & (F.col("seq") > F.col("_fv_seq")))
    fix = (F.col("is_new") == "1") & after & (business_day(F.col("ts")) != F.col("_fv_day"))
    return (joined.withColumn("is_new_in", F.col("is_new"))
            .withColumn("is_new", F.when(fix, F.lit("0")).otherwise(F.col("is_new")))
            .drop("_fv_ts", "_fv_seq", "_fv_day"))


def repair_is_new(records: DataFrame, hot_rows: int | None = None) -> DataFrame:
    r = repair_flags(kept_logs(records), hot_rows)
    return r.select("seq", "mid", "ts", "is_new_in", "is_new",
                    (~F.col("is_new").eqNullSafe(F.col("is_new_in"))).alias("changed"))


def repaired_logs(records: DataFrame, hot_rows: int | None = None) -> DataFrame:
    """Kept logs with repaired flags: the common input of every detail output."""
    return repair_flags(kept_logs(records), hot_rows)


def page_rows(logs: DataFrame) -> DataFrame:
    """Page logs (no start part) with the page fields typed."""
    p = logs.filter(F.col("start").isNull() & F.col("page").isNotNull())
    return p.select(
        "seq", "mid", "uid", "sid", "vc", "ch", "ar", "is_new",
        *[F.col("page")[c].alias(c) for c in PAGE_FIELDS],
        to_long(F.col("page")["during_time"]).alias("during_time"), "ts")


def start_rows(logs: DataFrame) -> DataFrame:
    s = logs.filter(F.col("start").isNotNull())
    return s.select(
        "seq", "mid", "uid", "vc", "ch", "ar", "is_new",
        F.col("start")["entry"].alias("entry"),
        *[to_long(F.col("start")[c]).alias(c) for c in
          ("loading_time", "open_ad_id", "open_ad_ms", "open_ad_skip_ms")],
        "ts")


def error_rows(logs: DataFrame) -> DataFrame:
    e = logs.filter(F.col("err").isNotNull())
    is_start = F.col("start").isNotNull()
    return e.select(
        "seq", "mid", "uid",
        F.when(~is_start, F.col("page")["page_id"]).alias("page_id"),
        is_start.alias("is_start"),
        to_long(F.col("err")["error_code"]).alias("error_code"),
        F.col("err")["msg"].alias("msg"), "ts")


def display_rows(logs: DataFrame) -> DataFrame:
    d = logs.filter(F.col("start").isNull() & F.col("page").isNotNull())
    d = d.select("seq", "mid", "uid", F.col("page")["page_id"].alias("page_id"), "ts",
                 F.posexplode("displays").alias("pos", "el"))
    return d.select("seq", F.col("pos").cast("int").alias("pos"), "mid", "uid", "page_id",
                    F.col("el")["item"].alias("item"), F.col("el")["item_type"].alias("item_type"),
                    to_long(F.col("el")["pos_id"]).alias("pos_id"),
                    to_long(F.col("el")["pos_seq"]).alias("pos_seq"), "ts")


def action_rows(logs: DataFrame) -> DataFrame:
    a = logs.filter(F.col("start").isNull() & F.col("page").isNotNull())
    a = a.select("seq", "mid", "uid", F.col("page")["page_id"].alias("page_id"), "ts",
                 F.posexplode("actions").alias("pos", "el"))
    return a.select("seq", F.col("pos").cast("int").alias("pos"), "mid", "uid", "page_id",
                    F.col("el")["action_id"].alias("action_id"),
                    F.col("el")["item"].alias("item"), F.col("el")["item_type"].alias("item_type"),
                    "ts", from_epoch_millis(to_long(F.col("el")["ts"])).alias("action_ts"))


def split_logs(logs: DataFrame) -> DataFrame:
    """All five detail kinds of repaired logs as one long table.

    Columns: kind, seq, pos, mid, ts, is_new, page_id, item, action_ts. One pass:
    each log yields an array of detail rows that is exploded in place.
    """
    null_ts = F.lit(None).cast("timestamp")
    is_start = F.col("start").isNotNull()
    is_page = ~is_start & F.col("page").isNotNull()
    page_id = F.col("page")["page_id"]
    page_item = F.col("page")["item"]

    def row(kind, pos, pid, item, ats):
        return F.struct(F.lit(kind).alias("kind"), pos.cast("int").alias("pos"), pid.alias("page_id"),
                        item.alias("item"), ats.alias("action_ts"))

    single = F.array_compact(F.array(
        F.when(is_start, row("start", F.lit(0), F.lit(None).cast("string"), page_item, null_ts)),
        F.when(is_page, row("page", F.lit(0), page_id, page_item, null_ts)),
        F.when(F.col("err").isNotNull(),
               row("err", F.lit(0), F.when(~is_start, page_id), page_item, null_ts)),
    ))
    displays = F.when(is_page, F.transform(
        F.coalesce(F.col("displays"), F.array().cast("array<map<string,string>>")),
        lambda el, i: row("display", i, page_id, el["item"], null_ts)))
    actions = F.when(is_page, F.transform(
        F.coalesce(F.col("actions"), F.array().cast("array<map<string,string>>")),
        lambda el, i: row("action", i, page_id, el["item"], from_epoch_millis(to_long(el["ts"])))))
    all_rows = F.concat(single, F.coalesce(displays, F.array()), F.coalesce(actions, F.array()))
    out = logs.select("seq", "mid", "ts", "is_new", F.explode(all_rows).alias("r"))
    return out.select(F.col("r.kind").alias("kind"), "seq", F.col("r.pos").alias("pos"), "mid", "ts",
                      "is_new", F.col("r.page_id").alias("page_id"), F.col("r.item").alias("item"),
                      F.col("r.action_ts").alias("action_ts"))


def search_queries(pages: DataFrame) -> DataFrame:
    """Search texts: pages reached from the search page that carry a keyword item."""
    s = pages.filter((F.col("last_page_id") == "search") & (F.col("item_type") == "keyword")
                     & F.col("item").isNotNull())
    return s.select("seq", "mid", "uid", "item", "ts")
