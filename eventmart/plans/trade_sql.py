"""Reference SQL (DuckDB dialect) for the change-topic jobs.

Written independently of the Spark code with plain joins and window functions,
over the topic tables registered as views under their names.
"""

def _as_instants(sql: str, columns: list[str]) -> str:
    """Return the query with the named UTC wall-clock columns as time-zone-aware instants."""
    repl = ", ".join(f"timezone('UTC', {c}) AS {c}" for c in columns)
    return f"SELECT * REPLACE ({repl}) FROM (\n{sql}\n)"




def _with(*ctes: str) -> str:
    """WITH clause from CTE fragments (each a comma-free list of definitions)."""
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


_CH = """
rec AS (
  SELECT 'db_changes' AS topic, seq, any_value(arrival_ts) AS arrival_ts, any_value(value) AS value
  FROM db_changes GROUP BY seq
  UNION ALL
  SELECT 'dim_changes' AS topic, seq, any_value(arrival_ts), any_value(value) FROM dim_changes GROUP BY seq
),
graded AS (
  SELECT *, CASE WHEN value IS NULL THEN 'null'
                 WHEN NOT json_valid(value) THEN 'malformed'
                 WHEN json_type(value::JSON) <> 'OBJECT' THEN 'malformed'
                 WHEN value::JSON->>'table' IS NULL THEN 'no_table' END AS reason
  FROM rec
),
env AS (
  SELECT topic, seq, arrival_ts, j->>'database' AS db, j->>'table' AS tbl, j->>'type' AS type,
         make_timestamp(TRY_CAST(j->>'ts' AS BIGINT) * 1000000) AS ts,
         CASE WHEN json_type(j->'data') = 'OBJECT' THEN j->'data' END AS data,
         CASE WHEN json_type(j->'old') = 'OBJECT' THEN j->'old' END AS old
  FROM (SELECT *, value::JSON AS j FROM graded WHERE reason IS NULL)
),
clean AS (
  SELECT * FROM env
  WHERE db = 'shop' AND data IS NOT NULL AND len(json_keys(data)) > 0
    AND (type IS NULL OR type NOT IN ('bootstrap-start', 'bootstrap-complete'))
),
biz AS (SELECT * FROM clean WHERE topic = 'db_changes')
"""
_CHANGES = _with(_CH)

DB_QUARANTINE_SQL = _CHANGES + """
SELECT topic, seq, arrival_ts, value, reason FROM graded WHERE reason IS NOT NULL
"""

CLEAN_DB_CHANGES_SQL = _CHANGES + """
SELECT topic, seq, tbl, type, ts FROM clean
"""

_CART = """
c AS (
  SELECT seq, ts, type, TRY_CAST(data->>'id' AS BIGINT) AS id, TRY_CAST(data->>'user_id' AS BIGINT) AS user_id,
         TRY_CAST(data->>'sku_id' AS BIGINT) AS sku_id, TRY_CAST(data->>'sku_num' AS BIGINT) AS new_n,
         TRY_CAST(old->>'sku_num' AS BIGINT) AS old_n, data->>'source_type' AS source_type
  FROM biz WHERE tbl = 'cart_info'
),
a AS (
  SELECT * FROM (
    SELECT seq, id, user_id, sku_id,
           CASE WHEN type = 'insert' THEN new_n
                WHEN type = 'update' AND old_n IS NOT NULL AND new_n > old_n THEN new_n - old_n END AS sku_num,
           source_type, ts
    FROM c)
  WHERE sku_num IS NOT NULL
),
f AS (
  SELECT user_id, strftime(ts + INTERVAL 8 HOUR, '%Y-%m-%d') AS cur_date, seq, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, CAST(ts + INTERVAL 8 HOUR AS DATE) ORDER BY ts, seq) AS rn
    FROM a WHERE user_id IS NOT NULL)
  WHERE rn = 1
)
"""

DWD_CART_ADD_SQL = _with(_CH, _CART) + "SELECT * FROM a"

CART_USER_DAILY_FIRST_SQL = _with(_CH, _CART) + "SELECT user_id, cur_date, seq, ts FROM f"

DWS_CART_UU_SQL = _with(_CH, _CART) + """
SELECT stt, stt + INTERVAL 10 SECOND AS edt, strftime(stt + INTERVAL 8 HOUR, '%Y-%m-%d') AS cur_date,
       count(*)::BIGINT AS cart_add_uu_ct
FROM (SELECT make_timestamp((epoch_ms(ts) // 10000) * 10000 * 1000) AS stt FROM f)
GROUP BY stt
"""

PAYMENT_SUCCESS_CHANGES_SQL = _CHANGES + """
SELECT seq, TRY_CAST(data->>'id' AS BIGINT) AS id, TRY_CAST(data->>'order_id' AS BIGINT) AS order_id,
       TRY_CAST(data->>'user_id' AS BIGINT) AS user_id, data->>'payment_type' AS payment_type,
       TRY_CAST(data->>'total_amount' AS DECIMAL(16,2)) AS total_amount, data->>'callback_time' AS callback_time, ts
FROM biz
WHERE tbl = 'payment_info' AND type = 'update' AND old->>'payment_status' IS NOT NULL
  AND data->>'payment_status' = '1602'
"""

_LN = """
ins AS (SELECT * FROM biz WHERE type = 'insert'),
lines AS (
  SELECT seq, TRY_CAST(data->>'id' AS BIGINT) AS id, TRY_CAST(data->>'order_id' AS BIGINT) AS order_id,
         TRY_CAST(data->>'sku_id' AS BIGINT) AS sku_id, data->>'sku_name' AS sku_name,
         TRY_CAST(data->>'order_price' AS DECIMAL(16,2)) AS order_price, TRY_CAST(data->>'sku_num' AS BIGINT) AS sku_num,
         data->>'create_time' AS create_time, data->>'source_type' AS source_type,
         TRY_CAST(data->>'split_total_amount' AS DECIMAL(16,2)) AS split_total_amount,
         TRY_CAST(data->>'split_activity_amount' AS DECIMAL(16,2)) AS split_activity_amount,
         TRY_CAST(data->>'split_coupon_amount' AS DECIMAL(16,2)) AS split_coupon_amount, ts
  FROM ins WHERE tbl = 'order_detail'
),
hdr AS (
  SELECT seq, ts, TRY_CAST(data->>'id' AS BIGINT) AS id, TRY_CAST(data->>'user_id' AS BIGINT) AS user_id,
         TRY_CAST(data->>'province_id' AS BIGINT) AS province_id
  FROM ins WHERE tbl = 'order_info'
),
act AS (
  SELECT seq, ts, TRY_CAST(data->>'order_detail_id' AS BIGINT) AS odid,
         TRY_CAST(data->>'activity_id' AS BIGINT) AS activity_id,
         TRY_CAST(data->>'activity_rule_id' AS BIGINT) AS activity_rule_id
  FROM ins WHERE tbl = 'order_detail_activity'
),
cpn AS (
  SELECT seq, ts, TRY_CAST(data->>'order_detail_id' AS BIGINT) AS odid,
         TRY_CAST(data->>'coupon_id' AS BIGINT) AS coupon_id
  FROM ins WHERE tbl = 'order_detail_coupon'
),
lh AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT l.*, h.user_id, h.province_id,
           row_number() OVER (PARTITION BY l.seq ORDER BY h.ts DESC, h.seq DESC) AS rn
    FROM lines l JOIN hdr h
      ON h.id = l.order_id AND h.ts BETWEEN l.ts - INTERVAL 5 SECOND AND l.ts + INTERVAL 5 SECOND)
  WHERE rn = 1
),
la AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT l.*, a.activity_id, a.activity_rule_id,
           row_number() OVER (PARTITION BY l.seq ORDER BY a.ts DESC NULLS LAST, a.seq DESC NULLS LAST) AS rn
    FROM lh l LEFT JOIN act a
      ON a.odid = l.id AND a.ts BETWEEN l.ts - INTERVAL 5 SECOND AND l.ts + INTERVAL 5 SECOND)
  WHERE rn = 1
),
versions AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT l.*, c.coupon_id,
           row_number() OVER (PARTITION BY l.seq ORDER BY c.ts DESC NULLS LAST, c.seq DESC NULLS LAST) AS rn
    FROM la l LEFT JOIN cpn c
      ON c.odid = l.id AND c.ts BETWEEN l.ts - INTERVAL 5 SECOND AND l.ts + INTERVAL 5 SECOND)
  WHERE rn = 1
),
detail AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts DESC, seq DESC) AS rn FROM versions)
  WHERE rn = 1
)
"""
_LINES = _with(_CH, _LN)

ORDER_LINE_INSERTS_SQL = _LINES + """
SELECT seq, id, order_id, sku_id, sku_name, order_price, sku_num, create_time, source_type,
       split_total_amount, split_activity_amount, split_coupon_amount, ts
FROM lines
"""

DWD_ORDER_DETAIL_SQL = _LINES + """
SELECT id, order_id, user_id, province_id, sku_id, sku_name, order_price, sku_num, create_time,
       split_total_amount, split_activity_amount, split_coupon_amount, activity_id, activity_rule_id, coupon_id, ts
FROM detail
"""

ORDER_DETAIL_DELTAS_SQL = _LINES + """,
m AS (
  SELECT id, seq, ts, sku_id, province_id, order_id,
         CAST(coalesce(order_price, 0) * coalesce(sku_num, 0) AS DECIMAL(26,2)) AS o,
         CAST(coalesce(split_activity_amount, 0) AS DECIMAL(26,2)) AS a,
         CAST(coalesce(split_coupon_amount, 0) AS DECIMAL(26,2)) AS c,
         CAST(coalesce(split_total_amount, 0) AS DECIMAL(26,2)) AS t
  FROM versions
)
SELECT id, seq, ts, sku_id, province_id, order_id,
       o - coalesce(lag(o) OVER w, 0) AS original_amount,
       a - coalesce(lag(a) OVER w, 0) AS activity_reduce_amount,
       c - coalesce(lag(c) OVER w, 0) AS coupon_reduce_amount,
       t - coalesce(lag(t) OVER w, 0) AS order_amount
FROM m WINDOW w AS (PARTITION BY id ORDER BY ts, seq)
"""

_CURRENT = _CHANGES + """,
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, TRY_CAST(data->>'id' AS BIGINT) AS rid,
           row_number() OVER (PARTITION BY TRY_CAST(data->>'id' AS BIGINT) ORDER BY ts DESC, seq DESC) AS rn
    FROM biz WHERE tbl = '{table}' AND TRY_CAST(data->>'id' AS BIGINT) IS NOT NULL)
  WHERE rn = 1 AND (type IS NULL OR type <> 'delete')
)
"""

ORDER_INFO_CURRENT_SQL = _CURRENT.replace("{table}", "order_info") + """
SELECT rid AS id, TRY_CAST(data->>'user_id' AS BIGINT) AS user_id, TRY_CAST(data->>'province_id' AS BIGINT) AS province_id,
       data->>'order_status' AS order_status,
       TRY_CAST(data->>'total_amount' AS DECIMAL(16,2)) AS total_amount,
       TRY_CAST(data->>'original_total_amount' AS DECIMAL(16,2)) AS original_total_amount,
       TRY_CAST(data->>'activity_reduce_amount' AS DECIMAL(16,2)) AS activity_reduce_amount,
       TRY_CAST(data->>'coupon_reduce_amount' AS DECIMAL(16,2)) AS coupon_reduce_amount,
       TRY_CAST(data->>'feight_fee' AS DECIMAL(16,2)) AS feight_fee,
       data->>'create_time' AS create_time, data->>'operate_time' AS operate_time, ts, seq
FROM cur
"""

CART_CURRENT_SQL = _CURRENT.replace("{table}", "cart_info") + """
SELECT rid AS id, TRY_CAST(data->>'user_id' AS BIGINT) AS user_id, TRY_CAST(data->>'sku_id' AS BIGINT) AS sku_id,
       TRY_CAST(data->>'sku_num' AS BIGINT) AS sku_num, data->>'is_checked' AS is_checked,
       data->>'is_ordered' AS is_ordered, data->>'create_time' AS create_time,
       data->>'operate_time' AS operate_time, ts, seq
FROM cur
"""

LATE_CHANGE_ROWS_SQL = _CHANGES + """,
wm AS (
  SELECT seq, tbl, type, ts, arrival_ts,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 5 SECOND AS watermark
  FROM biz
)
SELECT seq, tbl, type, ts, arrival_ts, watermark, (epoch(watermark) - epoch(ts))::BIGINT AS lateness
FROM wm WHERE watermark IS NOT NULL AND ts <= watermark
"""

_DC = """
dic_changes AS (
  SELECT data->>'dic_code' AS code, type, ts, seq, data->>'dic_name' AS val
  FROM clean WHERE topic = 'dim_changes' AND tbl = 'base_dic' AND data->>'dic_code' IS NOT NULL
),
dic_era AS (
  SELECT *, sum(CASE WHEN type = 'delete' THEN 1 ELSE 0 END) OVER (PARTITION BY code ORDER BY ts, seq) AS era,
         lead(ts) OVER (PARTITION BY code ORDER BY ts, seq) AS valid_to
  FROM dic_changes
),
dic AS (
  SELECT code, ts AS valid_from, valid_to,
         last_value(val IGNORE NULLS) OVER (PARTITION BY code, era ORDER BY ts, seq
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS name, type
  FROM dic_era
)
"""
_DIC = _with(_CH, _DC)

DWD_COMMENT_SQL = _DIC + """
SELECT c.seq, TRY_CAST(c.data->>'id' AS BIGINT) AS id, TRY_CAST(c.data->>'user_id' AS BIGINT) AS user_id,
       c.data->>'nick_name' AS nick_name, TRY_CAST(c.data->>'sku_id' AS BIGINT) AS sku_id,
       TRY_CAST(c.data->>'spu_id' AS BIGINT) AS spu_id, TRY_CAST(c.data->>'order_id' AS BIGINT) AS order_id,
       c.data->>'appraise' AS appraise_code, d.name AS appraise_name, c.data->>'comment_txt' AS comment_txt,
       c.data->>'create_time' AS create_time, c.ts
FROM biz c JOIN dic d
  ON d.code = c.data->>'appraise' AND d.type <> 'delete' AND d.valid_from <= c.ts
 AND (d.valid_to IS NULL OR c.ts < d.valid_to)
WHERE c.tbl = 'comment_info' AND c.type = 'insert'
"""

_PAID = _with(_CH, _LN, _DC) + """,
pay AS (
  SELECT seq, TRY_CAST(data->>'order_id' AS BIGINT) AS order_id, TRY_CAST(data->>'user_id' AS BIGINT) AS user_id,
         data->>'payment_type' AS payment_type, data->>'callback_time' AS callback_time, ts
  FROM biz
  WHERE tbl = 'payment_info' AND type = 'update' AND old->>'payment_status' IS NOT NULL
    AND data->>'payment_status' = '1602'
),
matched AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT l.id, p.order_id, p.user_id, p.payment_type, p.callback_time, l.sku_id, l.province_id, l.activity_id,
           l.activity_rule_id, l.coupon_id, l.sku_name, l.order_price, l.sku_num, l.split_total_amount,
           l.split_activity_amount, l.split_coupon_amount, p.ts,
           row_number() OVER (PARTITION BY l.id ORDER BY p.ts DESC, p.seq DESC) AS rn
    FROM pay p JOIN detail l
      ON p.order_id = l.order_id AND p.ts BETWEEN l.ts + INTERVAL ({lo}) SECOND AND l.ts + INTERVAL ({hi}) SECOND)
  WHERE rn = 1
)
SELECT m.id, m.order_id, m.user_id, m.payment_type AS payment_type_code, d.name AS payment_type_name,
       m.callback_time, m.sku_id, m.province_id, m.activity_id, m.activity_rule_id, m.coupon_id, m.sku_name,
       m.order_price, m.sku_num, m.split_total_amount, m.split_activity_amount, m.split_coupon_amount, m.ts
FROM matched m LEFT JOIN dic d
  ON d.code = m.payment_type AND d.type <> 'delete' AND d.valid_from <= m.ts
 AND (d.valid_to IS NULL OR m.ts < d.valid_to)
"""

DWD_PAY_SUCCESS_SQL = _PAID.replace("{lo}", "-5").replace("{hi}", "900")
DWD_PAY_SUCCESS_LITERAL_SQL = _PAID.replace("{lo}", "-900").replace("{hi}", "5")

_RULES = """
WITH rule_rec AS (
  SELECT seq, any_value(value) AS value FROM rule_changes GROUP BY seq
),
rule_obj AS (
  SELECT seq, value::JSON AS j FROM rule_rec
  WHERE CASE WHEN value IS NULL THEN false WHEN NOT json_valid(value) THEN false
             ELSE json_type(value::JSON) = 'OBJECT' END
),
feed AS (
  SELECT seq, CASE j->'source'->>'table' WHEN 'table_process_dim' THEN 'dim'
                                          WHEN 'table_process_dwd' THEN 'fact' END AS kind,
         j->>'op' AS op, make_timestamp(TRY_CAST(j->>'ts_ms' AS BIGINT) * 1000) AS ts,
         CASE WHEN j->>'op' = 'd' THEN j->'before' ELSE j->'after' END AS img
  FROM rule_obj
),
rules AS (
  SELECT seq, kind, op, ts, img->>'source_table' AS source_table,
         CASE WHEN kind = 'fact' THEN img->>'source_type' END AS source_type,
         img->>'sink_table' AS sink_table, img->>'sink_columns' AS sink_columns,
         CASE WHEN kind = 'dim' THEN img->>'sink_row_key' END AS sink_row_key
  FROM feed WHERE kind IS NOT NULL AND json_type(img) = 'OBJECT'
)
"""

RULE_SNAPSHOT_SQL = _RULES + """
SELECT kind, source_table, source_type, sink_table, sink_columns, sink_row_key, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY kind, source_table, source_type ORDER BY seq DESC) AS rn
  FROM rules WHERE op = 'r')
WHERE rn = 1
"""

CURRENT_RULES_SQL = _RULES + """
SELECT kind, source_table, source_type, sink_table,
       array_to_string(list_transform(string_split(sink_columns, ','), lambda x: trim(x)), ',') AS sink_columns,
       sink_row_key, op, ts
FROM (
  SELECT *, row_number() OVER (PARTITION BY kind, source_table, source_type ORDER BY ts DESC, seq DESC) AS rn
  FROM rules)
WHERE rn = 1 AND op <> 'd'
"""


# The rule feed as a CTE list (no WITH), for composition with the change CTEs.
_RL = _RULES.strip()[len("WITH"):]

_DIMS = """
dim_rules AS (
  SELECT *, lead(ts) OVER (PARTITION BY source_table ORDER BY ts, seq) AS valid_to,
         list_transform(string_split(sink_columns, ','), lambda x: trim(x)) AS cols
  FROM rules WHERE kind = 'dim'
),
routed AS (
  SELECT r.sink_table, c.seq, c.topic, c.type, c.ts, c.data->>r.sink_row_key AS row_key, c.data, r.cols
  FROM clean c JOIN dim_rules r
    ON c.tbl = r.source_table AND r.op <> 'd' AND r.ts <= c.ts AND (r.valid_to IS NULL OR c.ts < r.valid_to)
  WHERE c.data->>r.sink_row_key IS NOT NULL
),
life AS (
  SELECT sink_table, ts, seq, op,
         lag(sink_table) OVER (PARTITION BY source_table ORDER BY ts, seq) AS prev_sink
  FROM rules WHERE kind = 'dim'
),
resets AS (
  SELECT sink_table, max(ts) AS reset_ts FROM (
    SELECT sink_table, ts FROM life WHERE op = 'd' OR (op = 'u' AND (prev_sink IS NULL OR prev_sink = sink_table))
    UNION ALL
    SELECT prev_sink, ts FROM life WHERE op = 'u' AND prev_sink IS NOT NULL AND prev_sink <> sink_table)
  GROUP BY sink_table
),
after_reset AS (
  SELECT r.* FROM routed r LEFT JOIN resets x USING (sink_table)
  WHERE x.reset_ts IS NULL OR r.ts >= x.reset_ts
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY sink_table, row_key ORDER BY ts, seq) AS rn FROM after_reset
),
cut AS (
  SELECT sink_table, row_key, max(CASE WHEN type = 'delete' THEN rn END) AS del_rn, arg_max(type, rn) AS last_type
  FROM numbered GROUP BY sink_table, row_key
),
live_rows AS (
  SELECT n.* FROM numbered n JOIN cut c USING (sink_table, row_key)
  WHERE (c.last_type IS NULL OR c.last_type <> 'delete') AND (c.del_rn IS NULL OR n.rn > c.del_rn)
),
cells AS (
  SELECT l.sink_table, l.row_key, e.key AS col, arg_max(json_extract_string(e.value, '$'), l.rn) AS val
  FROM live_rows l, json_each(l.data) AS e
  WHERE json_type(e.value) <> 'NULL' AND list_contains(l.cols, e.key)
  GROUP BY ALL
),
current_dim AS (
  SELECT sink_table FROM (
    SELECT *, row_number() OVER (PARTITION BY source_table ORDER BY ts DESC, seq DESC) AS rn
    FROM rules WHERE kind = 'dim')
  WHERE rn = 1 AND op <> 'd'
),
dimtab AS (
  SELECT c.sink_table, c.row_key,
         coalesce(map_from_entries(list(struct_pack(k := x.col, v := x.val)) FILTER (WHERE x.col IS NOT NULL)),
                  MAP {}) AS data
  FROM (SELECT DISTINCT sink_table, row_key FROM live_rows) c
  LEFT JOIN cells x USING (sink_table, row_key)
  WHERE c.sink_table IN (SELECT sink_table FROM current_dim)
  GROUP BY c.sink_table, c.row_key
)
"""

DIM_SYNC_SQL = _with(_CH, _RL, _DIMS) + "SELECT sink_table, row_key, data FROM dimtab"

DIM_LIFECYCLE_SQL = _with(_RL, """
life AS (
  SELECT sink_table, ts, seq, op, lag(sink_table) OVER (PARTITION BY source_table ORDER BY ts, seq) AS prev_sink
  FROM rules WHERE kind = 'dim'
)""") + """
SELECT prev_sink AS sink_table, ts, seq, 'drop' AS action FROM life
WHERE op = 'u' AND prev_sink IS NOT NULL AND prev_sink <> sink_table
UNION ALL
SELECT sink_table, ts, seq,
       CASE WHEN op = 'u' AND prev_sink IS NOT NULL AND prev_sink <> sink_table THEN 'create'
            WHEN op IN ('r', 'c') THEN 'create' WHEN op = 'u' THEN 'reset' ELSE 'drop' END
FROM life
"""

_HIER = """
dim_cell AS (SELECT sink_table, TRY_CAST(row_key AS BIGINT) AS k, data FROM dimtab),
hier AS (
  SELECT s.k AS sku_id, s.data['sku_name'] AS sku_name, TRY_CAST(s.data['spu_id'] AS BIGINT) AS spu_id,
         p.data['spu_name'] AS spu_name, TRY_CAST(s.data['tm_id'] AS BIGINT) AS trademark_id,
         t.data['tm_name'] AS trademark_name, TRY_CAST(s.data['category3_id'] AS BIGINT) AS category3_id,
         c3.data['name'] AS category3_name, TRY_CAST(c3.data['category2_id'] AS BIGINT) AS category2_id,
         c2.data['name'] AS category2_name, TRY_CAST(c2.data['category1_id'] AS BIGINT) AS category1_id,
         c1.data['name'] AS category1_name
  FROM (SELECT * FROM dim_cell WHERE sink_table = 'dim_sku_info') s
  LEFT JOIN (SELECT * FROM dim_cell WHERE sink_table = 'dim_spu_info') p ON p.k = TRY_CAST(s.data['spu_id'] AS BIGINT)
  LEFT JOIN (SELECT * FROM dim_cell WHERE sink_table = 'dim_base_trademark') t ON t.k = TRY_CAST(s.data['tm_id'] AS BIGINT)
  LEFT JOIN (SELECT * FROM dim_cell WHERE sink_table = 'dim_base_category3') c3
         ON c3.k = TRY_CAST(s.data['category3_id'] AS BIGINT)
  LEFT JOIN (SELECT * FROM dim_cell WHERE sink_table = 'dim_base_category2') c2
         ON c2.k = TRY_CAST(c3.data['category2_id'] AS BIGINT)
  LEFT JOIN (SELECT * FROM dim_cell WHERE sink_table = 'dim_base_category1') c1
         ON c1.k = TRY_CAST(c2.data['category1_id'] AS BIGINT)
),
prov AS (SELECT k AS province_id, data['name'] AS province_name FROM dim_cell WHERE sink_table = 'dim_base_province')
"""

SKU_HIERARCHY_SQL = _with(_CH, _RL, _DIMS, _HIER) + "SELECT * FROM hier"

_SALES = """
sku_rows AS (
  SELECT {stt} AS stt, sku_id,
         sum(coalesce(order_price, 0) * coalesce(sku_num, 0))::DECIMAL(26,2) AS original_amount,
         sum(coalesce(split_activity_amount, 0))::DECIMAL(26,2) AS activity_reduce_amount,
         sum(coalesce(split_coupon_amount, 0))::DECIMAL(26,2) AS coupon_reduce_amount,
         sum(coalesce(split_total_amount, 0))::DECIMAL(26,2) AS order_amount
  FROM detail WHERE sku_id IS NOT NULL GROUP BY ALL
),
prov_rows AS (
  SELECT {stt} AS stt, province_id, count(DISTINCT order_id)::BIGINT AS order_count,
         sum(coalesce(split_total_amount, 0))::DECIMAL(26,2) AS order_amount
  FROM detail WHERE province_id IS NOT NULL GROUP BY ALL
)
"""
_STT10 = "make_timestamp((epoch_ms(ts) // 10000) * 10000 * 1000)"
_STTDAY = "CAST(CAST(ts + INTERVAL 8 HOUR AS DATE) AS TIMESTAMP) - INTERVAL 8 HOUR"


def _sku_sql(stt: str, size: str) -> str:
    return _with(_CH, _LN, _RL, _DIMS, _HIER, _SALES.replace("{stt}", stt)) + f"""
SELECT r.stt, r.stt + INTERVAL {size} AS edt, strftime(r.stt + INTERVAL 8 HOUR, '%Y-%m-%d') AS cur_date, r.sku_id,
       h.sku_name, h.spu_id, h.spu_name, h.trademark_id, h.trademark_name, h.category3_id, h.category3_name,
       h.category2_id, h.category2_name, h.category1_id, h.category1_name,
       r.original_amount, r.activity_reduce_amount, r.coupon_reduce_amount, r.order_amount
FROM sku_rows r LEFT JOIN hier h USING (sku_id)
"""


def _province_sql(stt: str, size: str) -> str:
    return _with(_CH, _LN, _RL, _DIMS, _HIER, _SALES.replace("{stt}", stt)) + f"""
SELECT r.stt, r.stt + INTERVAL {size} AS edt, strftime(r.stt + INTERVAL 8 HOUR, '%Y-%m-%d') AS cur_date,
       r.province_id, p.province_name, r.order_count, r.order_amount
FROM prov_rows r LEFT JOIN prov p USING (province_id)
"""


DWS_SKU_ORDER_SQL = _sku_sql(_STT10, "10 SECOND")
SKU_ORDER_DAILY_SQL = _sku_sql(_STTDAY, "1 DAY")
DWS_PROVINCE_ORDER_SQL = _province_sql(_STT10, "10 SECOND")
PROVINCE_ORDER_DAILY_SQL = _province_sql(_STTDAY, "1 DAY")

TRADE_RECONCILE_SQL = _with(_CH, _LN, _SALES.replace("{stt}", _STT10)) + """,
days AS (
  SELECT strftime(ts + INTERVAL 8 HOUR, '%Y-%m-%d') AS cur_date, count(*)::BIGINT AS line_count,
         sum(coalesce(split_total_amount, 0))::DECIMAL(26,2) AS line_amount
  FROM detail GROUP BY 1
),
sku AS (SELECT strftime(stt + INTERVAL 8 HOUR, '%Y-%m-%d') AS cur_date, sum(order_amount) AS a FROM sku_rows GROUP BY 1),
prv AS (SELECT strftime(stt + INTERVAL 8 HOUR, '%Y-%m-%d') AS cur_date, sum(order_amount) AS a FROM prov_rows GROUP BY 1)
SELECT d.cur_date, d.line_count, d.line_amount, coalesce(s.a, 0)::DECIMAL(26,2) AS sku_amount,
       coalesce(p.a, 0)::DECIMAL(26,2) AS province_amount,
       (d.line_amount - coalesce(s.a, 0))::DECIMAL(26,2) AS sku_gap,
       (d.line_amount - coalesce(p.a, 0))::DECIMAL(26,2) AS province_gap
FROM days d LEFT JOIN sku s USING (cur_date) LEFT JOIN prv p USING (cur_date)
"""

DIM_UPSERT_SQL = _with(_CH, """
dimc AS (
  SELECT tbl, CASE WHEN tbl = 'base_dic' THEN data->>'dic_code' ELSE data->>'id' END AS row_key, type, ts, seq, data
  FROM clean WHERE topic = 'dim_changes'
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY tbl, row_key ORDER BY ts, seq) AS rn FROM dimc WHERE row_key IS NOT NULL
),
cut AS (
  SELECT tbl, row_key, max(CASE WHEN type = 'delete' THEN rn END) AS del_rn, arg_max(type, rn) AS last_type
  FROM numbered GROUP BY tbl, row_key
),
live_rows AS (
  SELECT n.* FROM numbered n JOIN cut c USING (tbl, row_key)
  WHERE (c.last_type IS NULL OR c.last_type <> 'delete') AND (c.del_rn IS NULL OR n.rn > c.del_rn)
),
cells AS (
  SELECT l.tbl, l.row_key, e.key AS col, arg_max(json_extract_string(e.value, '$'), l.rn) AS val
  FROM live_rows l, json_each(l.data) AS e WHERE json_type(e.value) <> 'NULL' GROUP BY ALL
)""") + """
SELECT c.tbl, c.row_key,
       coalesce(map_from_entries(list(struct_pack(k := x.col, v := x.val)) FILTER (WHERE x.col IS NOT NULL)), MAP {}) AS data
FROM (SELECT DISTINCT tbl, row_key FROM live_rows) c LEFT JOIN cells x USING (tbl, row_key)
GROUP BY c.tbl, c.row_key
"""

DWD_BASE_DB_SQL = _with(_CH, _RL, """
fact_rules AS (
  SELECT *, lead(ts) OVER (PARTITION BY source_table, source_type ORDER BY ts, seq) AS valid_to,
         list_transform(string_split(sink_columns, ','), lambda x: trim(x)) AS cols
  FROM rules WHERE kind = 'fact'
)""") + """
SELECT r.sink_table, c.seq, c.ts,
       coalesce(map_from_entries(list_transform(
         list_filter(json_keys(c.data), lambda k: list_contains(r.cols, k)),
         lambda k: struct_pack(k := k, v := json_extract_string(c.data, '$."' || k || '"')))), MAP {}) AS data
FROM (SELECT * FROM env WHERE topic = 'db_changes' AND ts IS NOT NULL) c
JOIN fact_rules r
  ON c.tbl = r.source_table AND c.type = r.source_type AND r.op <> 'd' AND r.ts <= c.ts
 AND (r.valid_to IS NULL OR c.ts < r.valid_to)
"""

DWS_REGISTER_SQL = DWD_BASE_DB_SQL.replace("""SELECT r.sink_table, c.seq, c.ts,""", """, base_db AS (
SELECT r.sink_table, c.seq, c.ts,""", 1) + """)
SELECT stt, stt + INTERVAL 10 SECOND AS edt, strftime(stt + INTERVAL 8 HOUR, '%Y-%m-%d') AS cur_date,
       count(*)::BIGINT AS register_ct
FROM (
  SELECT make_timestamp((epoch_ms(ct) // 10000) * 10000 * 1000) AS stt FROM (
    SELECT data['id'] AS id, try_strptime(data['create_time'], '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR AS ct
    FROM base_db WHERE sink_table = 'dwd_user_register')
  WHERE id IS NOT NULL AND ct IS NOT NULL)
GROUP BY stt
"""


# Instants for every timestamp the queries compute (inputs' arrival_ts already is one).
CLEAN_DB_CHANGES_SQL = _as_instants(CLEAN_DB_CHANGES_SQL, ['ts'])
DWD_CART_ADD_SQL = _as_instants(DWD_CART_ADD_SQL, ['ts'])
CART_USER_DAILY_FIRST_SQL = _as_instants(CART_USER_DAILY_FIRST_SQL, ['ts'])
DWS_CART_UU_SQL = _as_instants(DWS_CART_UU_SQL, ['stt', 'edt'])
PAYMENT_SUCCESS_CHANGES_SQL = _as_instants(PAYMENT_SUCCESS_CHANGES_SQL, ['ts'])
ORDER_LINE_INSERTS_SQL = _as_instants(ORDER_LINE_INSERTS_SQL, ['ts'])
DWD_ORDER_DETAIL_SQL = _as_instants(DWD_ORDER_DETAIL_SQL, ['ts'])
ORDER_DETAIL_DELTAS_SQL = _as_instants(ORDER_DETAIL_DELTAS_SQL, ['ts'])
ORDER_INFO_CURRENT_SQL = _as_instants(ORDER_INFO_CURRENT_SQL, ['ts'])
CART_CURRENT_SQL = _as_instants(CART_CURRENT_SQL, ['ts'])
LATE_CHANGE_ROWS_SQL = _as_instants(LATE_CHANGE_ROWS_SQL, ['ts', 'watermark'])
DWD_COMMENT_SQL = _as_instants(DWD_COMMENT_SQL, ['ts'])
DWD_PAY_SUCCESS_SQL = _as_instants(DWD_PAY_SUCCESS_SQL, ['ts'])
DWD_PAY_SUCCESS_LITERAL_SQL = _as_instants(DWD_PAY_SUCCESS_LITERAL_SQL, ['ts'])
RULE_SNAPSHOT_SQL = _as_instants(RULE_SNAPSHOT_SQL, ['ts'])
CURRENT_RULES_SQL = _as_instants(CURRENT_RULES_SQL, ['ts'])
DWD_BASE_DB_SQL = _as_instants(DWD_BASE_DB_SQL, ['ts'])
DWS_REGISTER_SQL = _as_instants(DWS_REGISTER_SQL, ['stt', 'edt'])
DIM_LIFECYCLE_SQL = _as_instants(DIM_LIFECYCLE_SQL, ['ts'])
DWS_SKU_ORDER_SQL = _as_instants(DWS_SKU_ORDER_SQL, ['stt', 'edt'])
SKU_ORDER_DAILY_SQL = _as_instants(SKU_ORDER_DAILY_SQL, ['stt', 'edt'])
DWS_PROVINCE_ORDER_SQL = _as_instants(DWS_PROVINCE_ORDER_SQL, ['stt', 'edt'])
PROVINCE_ORDER_DAILY_SQL = _as_instants(PROVINCE_ORDER_DAILY_SQL, ['stt', 'edt'])
