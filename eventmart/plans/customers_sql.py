"""Reference SQL (DuckDB dialect) for the jobs about customers."""

from eventmart.plans import orders_sql as o
from eventmart.plans import trade_sql as t
from eventmart.plans import traffic_sql as l

USER_PROFILE_SQL = o._named(routed=t.DWD_BASE_DB_SQL, logins=l.LOGIN_FLAGS_SQL, adds=t.DWD_CART_ADD_SQL, detail=t.DWD_ORDER_DETAIL_SQL,
                            paid=t.DWD_PAY_SUCCESS_SQL, refunds=o.DWD_TRADE_REFUND_PAY_SUCCESS_SQL, remarks=t.DWD_COMMENT_SQL) + """,
registered AS (
  SELECT data['id'] AS id, try_strptime(data['create_time'], '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR AS made
  FROM routed WHERE sink_table = 'dwd_user_register'
),
r AS (SELECT TRY_CAST(id AS BIGINT) AS user_id, timezone('UTC', min(made)) AS register_ts FROM registered
      WHERE regexp_full_match(id, '[0-9]+') AND made IS NOT NULL GROUP BY 1),
g AS (SELECT TRY_CAST(uid AS BIGINT) AS user_id, count(DISTINCT cur_date) AS login_days, max(cur_date) AS last_login_date
      FROM logins WHERE regexp_full_match(uid, '[0-9]+') GROUP BY 1),
a AS (SELECT user_id, sum(sku_num)::BIGINT AS cart_add_num FROM adds GROUP BY 1),
d AS (SELECT user_id, count(DISTINCT order_id) AS order_count, sum(split_total_amount) AS order_amount, min(ts) AS first_order_ts,
             max(ts) AS last_order_ts FROM detail GROUP BY 1),
p AS (SELECT user_id, sum(split_total_amount) AS pay_amount FROM paid GROUP BY 1),
b AS (SELECT user_id, sum(refund_amount) AS refund_amount FROM refunds GROUP BY 1),
c AS (SELECT user_id, count(*) AS comment_ct FROM remarks GROUP BY 1),
users AS (SELECT user_id FROM r UNION SELECT user_id FROM g UNION SELECT user_id FROM a UNION SELECT user_id FROM d
          UNION SELECT user_id FROM p UNION SELECT user_id FROM b UNION SELECT user_id FROM c)
SELECT user_id, register_ts, coalesce(login_days, 0) AS login_days, last_login_date, coalesce(cart_add_num, 0) AS cart_add_num,
       coalesce(order_count, 0) AS order_count, coalesce(order_amount, 0) AS order_amount, first_order_ts, last_order_ts,
       coalesce(pay_amount, 0) AS pay_amount, coalesce(refund_amount, 0) AS refund_amount, coalesce(comment_ct, 0) AS comment_ct
FROM users LEFT JOIN r USING (user_id) LEFT JOIN g USING (user_id) LEFT JOIN a USING (user_id) LEFT JOIN d USING (user_id)
LEFT JOIN p USING (user_id) LEFT JOIN b USING (user_id) LEFT JOIN c USING (user_id) WHERE user_id IS NOT NULL
"""

VISIT_OUTCOMES_SQL = o._named(views=l.LOG_PAGES_SQL, detail=t.DWD_ORDER_DETAIL_SQL) + """,
bought AS (
  SELECT order_id, arg_min(user_id, (ts, id))::VARCHAR AS uid, min(ts) AS at, coalesce(sum(split_total_amount), 0) AS amount
  FROM detail GROUP BY order_id
),
placed AS (
  SELECT v.mid, v.sid, b.amount FROM bought b JOIN views v ON v.uid = b.uid AND v.ts <= b.at
  QUALIFY row_number() OVER (PARTITION BY b.order_id ORDER BY v.ts DESC, v.seq DESC) = 1
),
sold AS (SELECT mid, sid, count(*) AS n, sum(amount) AS amount FROM placed GROUP BY mid, sid),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY mid, sid ORDER BY ts, seq) AS up,
         row_number() OVER (PARTITION BY mid, sid ORDER BY ts DESC, seq DESC) AS down FROM views
),
visits AS (
  SELECT mid, sid, min(ts) AS start_ts, max(ts) AS end_ts, max(ch) FILTER (up = 1) AS ch, max(vc) FILTER (up = 1) AS vc,
         max(ar) FILTER (up = 1) AS ar, max(page_id) FILTER (up = 1) AS entry_page, max(page_id) FILTER (down = 1) AS exit_page,
         count(*) AS page_ct, coalesce(sum(during_time), 0)::BIGINT AS dur_sum
  FROM numbered GROUP BY mid, sid
)
SELECT v.*, coalesce(s.n, 0) AS order_count, coalesce(s.amount, 0) AS order_amount
FROM visits v LEFT JOIN sold s ON s.mid = v.mid AND s.sid IS NOT DISTINCT FROM v.sid
"""

SKU_BOUGHT_TOGETHER_SQL = o._named(detail=t.DWD_ORDER_DETAIL_SQL) + """,
held AS (SELECT DISTINCT order_id, sku_id FROM detail WHERE sku_id IS NOT NULL),
sold AS (SELECT sku_id, count(*) AS n FROM held GROUP BY sku_id)
SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS pair_orders, any_value(x.n) AS a_orders, any_value(y.n) AS b_orders,
       count(*) * (SELECT count(DISTINCT order_id) FROM held) / (any_value(x.n) * any_value(y.n)) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.sku_id < b.sku_id
JOIN sold x ON x.sku_id = a.sku_id JOIN sold y ON y.sku_id = b.sku_id GROUP BY 1, 2
"""
