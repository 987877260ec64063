"""Reference SQL (DuckDB dialect) for the jobs about the life of orders and for the daily reports."""

from eventmart.plans import trade_sql as t
from eventmart.plans import traffic_sql as l


def _named(**queries: str) -> str:
    return "WITH " + ",\n".join(f"{name} AS ({sql})" for name, sql in queries.items()) + "\n"


_DAY = "strftime(timezone('UTC', {}) + INTERVAL 8 HOUR, '%Y-%m-%d')"
_CLEAN = t._CHANGES + "SELECT * REPLACE (timezone('UTC', ts) AS ts) FROM biz"
_REFUND_CHANGES = _CLEAN.replace("db_changes", "refund_changes")
_LAST = "row_number() OVER (PARTITION BY {} ORDER BY ts DESC NULLS LAST, seq DESC) = 1"

DWD_TRADE_ORDER_CANCEL_SQL = _named(ch=_CLEAN, detail=t.DWD_ORDER_DETAIL_SQL) + """,
cancel AS (
  SELECT TRY_CAST(data->>'id' AS BIGINT) AS order_id, data->>'operate_time' AS cancel_time, ts FROM ch
  WHERE tbl = 'order_info' AND type = 'update' AND old->>'order_status' = '1001' AND data->>'order_status' = '1003'
  QUALIFY """ + _LAST.format("data->>'id'") + """
)
SELECT d.id, d.order_id, user_id, province_id, sku_id, sku_name, order_price, sku_num, create_time, cancel_time,
       split_total_amount, split_activity_amount, split_coupon_amount, activity_id, activity_rule_id, coupon_id, c.ts
FROM detail d JOIN cancel c ON c.order_id = d.order_id
"""

DWD_TRADE_REFUND_SQL = _named(rf=_REFUND_CHANGES, orders_now=t.ORDER_INFO_CURRENT_SQL) + """,
request AS (
  SELECT TRY_CAST(data->>'id' AS BIGINT) AS id, data, ts FROM rf
  WHERE tbl = 'order_refund_info' AND type = 'insert' AND data->>'id' IS NOT NULL
  QUALIFY """ + _LAST.format("data->>'id'") + """
)
SELECT r.id, TRY_CAST(data->>'user_id' AS BIGINT) AS user_id, TRY_CAST(data->>'order_id' AS BIGINT) AS order_id,
       TRY_CAST(data->>'sku_id' AS BIGINT) AS sku_id, o.province_id, data->>'refund_type' AS refund_type,
       TRY_CAST(data->>'refund_num' AS BIGINT) AS refund_num, TRY_CAST(data->>'refund_amount' AS DECIMAL(16,2)) AS refund_amount,
       data->>'refund_reason_type' AS refund_reason_type, data->>'refund_reason_txt' AS refund_reason_txt,
       data->>'create_time' AS create_time, r.ts
FROM request r LEFT JOIN orders_now o ON o.id = TRY_CAST(data->>'order_id' AS BIGINT)
"""

DWD_TRADE_REFUND_PAY_SUCCESS_SQL = _named(rf=_REFUND_CHANGES, refund=DWD_TRADE_REFUND_SQL, codes=t._DIC + "SELECT * FROM dic") + """,
pay AS (
  SELECT TRY_CAST(data->>'id' AS BIGINT) AS id, data, ts FROM rf
  WHERE tbl = 'refund_payment' AND type = 'update' AND old->>'refund_status' IS NOT NULL AND data->>'refund_status' = '1602'
    AND data->>'id' IS NOT NULL
  QUALIFY """ + _LAST.format("data->>'id'") + """
)
SELECT p.id, TRY_CAST(data->>'refund_id' AS BIGINT) AS refund_id, TRY_CAST(data->>'order_id' AS BIGINT) AS order_id,
       TRY_CAST(data->>'sku_id' AS BIGINT) AS sku_id, r.user_id, r.province_id, data->>'payment_type' AS payment_type_code,
       c.name AS payment_type_name, r.refund_type, r.refund_reason_type, r.refund_num,
       TRY_CAST(data->>'total_amount' AS DECIMAL(16,2)) AS refund_amount, data->>'callback_time' AS callback_time, p.ts
FROM pay p LEFT JOIN refund r ON r.id = TRY_CAST(data->>'refund_id' AS BIGINT)
LEFT JOIN codes c ON c.code = data->>'payment_type' AND c.type IS DISTINCT FROM 'delete'
  AND timezone('UTC', c.valid_from) <= p.ts AND (c.valid_to IS NULL OR p.ts < timezone('UTC', c.valid_to))
"""

ORDER_LIFECYCLE_SQL = _named(ch=_CLEAN, refunds=DWD_TRADE_REFUND_PAY_SUCCESS_SQL) + """,
o AS (
  SELECT TRY_CAST(data->>'id' AS BIGINT) AS id, data->>'order_status' AS status, data, ts,
         """ + _LAST.format("data->>'id'") + """ AS last
  FROM ch WHERE tbl = 'order_info' AND type IS DISTINCT FROM 'delete' AND data->>'id' IS NOT NULL
),
times AS (
  SELECT id, min(ts) FILTER (status = '1001') AS order_ts, min(ts) FILTER (status = '1002') AS pay_ts,
         min(ts) FILTER (status = '1003') AS cancel_ts, min(ts) FILTER (status = '1004') AS finish_ts
  FROM o GROUP BY id
),
back AS (SELECT order_id, sum(refund_amount) AS refund_amount FROM refunds GROUP BY order_id)
SELECT o.id, TRY_CAST(data->>'user_id' AS BIGINT) AS user_id, TRY_CAST(data->>'province_id' AS BIGINT) AS province_id,
       status AS order_status, TRY_CAST(data->>'total_amount' AS DECIMAL(16,2)) AS total_amount, order_ts, pay_ts, cancel_ts, finish_ts,
       (epoch(pay_ts) - epoch(order_ts))::BIGINT AS pay_seconds, coalesce(b.refund_amount, 0) AS refund_amount
FROM o JOIN times USING (id) LEFT JOIN back b ON b.order_id = o.id WHERE last
"""

_TRADE = _named(detail=t.DWD_ORDER_DETAIL_SQL, paid=t.DWD_PAY_SUCCESS_SQL)

DWS_TRADE_ORDER_WINDOW_SQL = _TRADE + """,
orders_in AS (SELECT epoch_ms(ts) // 10000 AS w, count(DISTINCT order_id) AS n FROM detail GROUP BY w),
first_pay AS (SELECT min(epoch_ms(ts)) // 10000 AS w FROM paid WHERE user_id IS NOT NULL GROUP BY user_id, """ + _DAY.format("ts") + """),
payers_in AS (SELECT w, count(*) AS n FROM first_pay GROUP BY w)
SELECT timezone('UTC', make_timestamp(w * 10000000)) AS stt, timezone('UTC', make_timestamp((w + 1) * 10000000)) AS edt,
       """ + _DAY.format("stt") + """ AS cur_date, coalesce(o.n, 0) AS order_count, coalesce(p.n, 0) AS pay_uu_ct
FROM orders_in o FULL JOIN payers_in p USING (w)
"""

APP_QUALITY_DAILY_SQL = l._LOGS + """
SELECT strftime(ts + INTERVAL 8 HOUR, '%Y-%m-%d') AS cur_date, vc, count(DISTINCT mid) AS mid_ct, count(*) FILTER (has_start) AS start_ct,
       avg(TRY_CAST(j->'start'->>'loading_time' AS BIGINT)) FILTER (has_start) AS loading_time_avg, count(*) FILTER (NOT has_start) AS page_ct,
       count(*) FILTER (has_err) AS err_ct, count(DISTINCT mid) FILTER (has_err) AS err_mid_ct
FROM repaired GROUP BY ALL
"""

# The rows that the registration summary counts: a user's id and the time of the registration.
_REGISTERED = t.DWD_BASE_DB_SQL
REGISTER_RETENTION_SQL = _named(routed=_REGISTERED, logins=l.LOGIN_FLAGS_SQL) + """,
users AS (
  SELECT id, CAST(min(ct) AS DATE) AS day FROM (
    SELECT data['id'] AS id, try_strptime(data['create_time'], '%Y-%m-%d %H:%M:%S') AS ct FROM routed WHERE sink_table = 'dwd_user_register')
  WHERE id IS NOT NULL AND ct IS NOT NULL GROUP BY id
),
sizes AS (SELECT day, count(*) AS register_uu FROM users GROUP BY day)
SELECT strftime(day, '%Y-%m-%d') AS register_date, date_diff('day', day, CAST(cur_date AS DATE))::INT AS day_n, register_uu,
       count(DISTINCT id) AS login_uu, count(DISTINCT id) / register_uu AS retention
FROM users JOIN logins ON uid = id JOIN sizes USING (day) WHERE CAST(cur_date AS DATE) >= day GROUP BY 1, 2, 3
"""

SKU_FUNNEL_DAILY_SQL = _named(detail=t.DWD_ORDER_DETAIL_SQL, paid=t.DWD_PAY_SUCCESS_SQL, shown=l.LOG_DISPLAYS_SQL, pages=l.LOG_PAGES_SQL,
                              adds=t.DWD_CART_ADD_SQL) + """,
counted AS (
  SELECT ts, TRY_CAST(item AS BIGINT) AS sku_id, 'display' AS what, NULL AS order_id, NULL AS amount FROM shown
  WHERE item_type = 'sku_id' AND regexp_full_match(item, '[0-9]+')
  UNION ALL SELECT ts, TRY_CAST(item AS BIGINT), 'detail', NULL, NULL FROM pages
  WHERE page_id = 'good_detail' AND item_type = 'sku_id' AND regexp_full_match(item, '[0-9]+')
  UNION ALL SELECT ts, sku_id, 'add', NULL, NULL FROM adds
  UNION ALL SELECT ts, sku_id, 'order', order_id, split_total_amount FROM detail
  UNION ALL SELECT ts, sku_id, 'pay', order_id, split_total_amount FROM paid
)
SELECT """ + _DAY.format("ts") + """ AS cur_date, sku_id, count(*) FILTER (what = 'display') AS display_ct,
       count(*) FILTER (what = 'detail') AS detail_ct, count(*) FILTER (what = 'add') AS cart_add_ct,
       count(DISTINCT order_id) FILTER (what = 'order') AS order_count, coalesce(sum(amount) FILTER (what = 'order'), 0) AS order_amount,
       count(DISTINCT order_id) FILTER (what = 'pay') AS pay_count, coalesce(sum(amount) FILTER (what = 'pay'), 0) AS pay_amount
FROM counted WHERE sku_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
"""

PROMOTION_DAILY_SQL = _named(detail=t.DWD_ORDER_DETAIL_SQL, paid=t.DWD_PAY_SUCCESS_SQL, dims=t.DIM_UPSERT_SQL) + """,
promo AS (
  SELECT *, 'activity' AS kind, activity_id AS promo_id, split_activity_amount AS reduced FROM detail WHERE activity_id IS NOT NULL
  UNION ALL SELECT *, 'coupon', coupon_id, split_coupon_amount FROM detail WHERE coupon_id IS NOT NULL
)
SELECT """ + _DAY.format("ts") + """ AS cur_date, kind, promo_id, data[kind || '_name'] AS promo_name, count(DISTINCT order_id) AS order_count,
       count(DISTINCT user_id) AS user_ct, coalesce(sum(order_price * sku_num), 0) AS original_amount, coalesce(sum(reduced), 0) AS reduce_amount,
       coalesce(sum(split_total_amount), 0) AS order_amount,
       coalesce(sum(split_total_amount) FILTER (id IN (SELECT id FROM paid)), 0) AS pay_amount
FROM promo LEFT JOIN dims ON tbl = kind || '_info' AND row_key = promo_id::VARCHAR GROUP BY ALL
"""
