"""Reference SQL (DuckDB dialect) for the behaviour-log jobs.

Each constant states what one job returns, written independently of the Spark
code with plain window functions, over the topic tables registered as views
under their names. Tests compare the Spark jobs with them.
"""

def _as_instants(sql: str, columns: list[str]) -> str:
    """Return the query with the named UTC wall-clock columns as time-zone-aware instants."""
    repl = ", ".join(f"timezone('UTC', {c}) AS {c}" for c in columns)
    return f"SELECT * REPLACE ({repl}) FROM (\n{sql}\n)"


# Distinct records, JSON objects only, typed fields; `kept` applies the usability rule.
_LOGS = """
WITH rec AS (
  SELECT seq, any_value(arrival_ts) AS arrival_ts, any_value(value) AS value
  FROM log_records GROUP BY seq
),
obj AS (
  SELECT seq, arrival_ts, value::JSON AS j FROM rec
  WHERE value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT'
),
parsed AS (
  SELECT seq, arrival_ts, j,
    CASE WHEN json_type(j->'common') = 'OBJECT' THEN j->'common' END AS common,
    CASE WHEN json_type(j->'page') = 'OBJECT' THEN j->'page' END AS page,
    coalesce(json_type(j->'start') = 'OBJECT', false) AS has_start,
    coalesce(json_type(j->'err') = 'OBJECT', false) AS has_err,
    CASE WHEN json_type(j->'displays') = 'ARRAY' THEN json_array_length(j->'displays') ELSE 0 END AS n_displays,
    CASE WHEN json_type(j->'actions') = 'ARRAY' THEN json_array_length(j->'actions') ELSE 0 END AS n_actions,
    make_timestamp(TRY_CAST(j->>'ts' AS BIGINT) * 1000) AS ts
  FROM obj
),
typed AS (
  SELECT seq, arrival_ts,
    common->>'mid' AS mid, common->>'uid' AS uid, common->>'sid' AS sid, common->>'vc' AS vc,
    common->>'ch' AS ch, common->>'ar' AS ar, common->>'is_new' AS is_new,
    page->>'page_id' AS page_id, page->>'last_page_id' AS last_page_id, page->>'item' AS item,
    page->>'item_type' AS item_type, TRY_CAST(page->>'during_time' AS BIGINT) AS during_time,
    has_start, has_err, n_displays::INT AS n_displays, n_actions::INT AS n_actions, ts,
    page IS NOT NULL AS has_page, j
  FROM parsed
),
verdict AS (
  SELECT *, CASE WHEN mid IS NULL OR mid = '' THEN 'no_mid'
                 WHEN ts IS NULL THEN 'no_ts'
                 WHEN NOT has_page AND NOT has_start THEN 'no_page_or_start' END AS reason
  FROM typed
),
kept AS (SELECT * FROM verdict WHERE reason IS NULL),
firstvalid AS (
  SELECT mid, ts AS fts, seq AS fseq,
         CAST(ts + INTERVAL 8 HOUR AS DATE) - CASE WHEN is_new = '0' THEN 1 ELSE 0 END AS fday
  FROM (SELECT mid, ts, seq, is_new,
               row_number() OVER (PARTITION BY mid ORDER BY ts, seq) AS rn
        FROM kept WHERE is_new IN ('1', '0'))
  WHERE rn = 1
),
repaired AS (
  SELECT k.* EXCLUDE (is_new), k.is_new AS is_new_in,
    CASE WHEN k.is_new = '1' AND f.mid IS NOT NULL
              AND (k.ts > f.fts OR (k.ts = f.fts AND k.seq > f.fseq))
              AND CAST(k.ts + INTERVAL 8 HOUR AS DATE) <> f.fday
         THEN '0' ELSE k.is_new END AS is_new
  FROM kept k LEFT JOIN firstvalid f USING (mid)
),
pages AS (
  SELECT seq, mid, uid, sid, vc, ch, ar, is_new, page_id, last_page_id, item, item_type, during_time, ts
  FROM repaired WHERE NOT has_start AND has_page
)
"""

PARSE_LOG_TOPIC_SQL = _LOGS + """
SELECT seq, arrival_ts, mid, uid, sid, vc, ch, ar, is_new, page_id, last_page_id, item, item_type,
       during_time, has_start, has_err, n_displays, n_actions, ts
FROM typed
"""

LOG_QUARANTINE_SQL = """
WITH rec AS (
  SELECT seq, any_value(arrival_ts) AS arrival_ts, any_value(value) AS value
  FROM log_records GROUP BY seq
)
SELECT seq, arrival_ts, value, CASE WHEN value IS NULL THEN 'null' ELSE 'malformed' END AS reason
FROM rec
WHERE value IS NULL OR NOT json_valid(value) OR json_type(value::JSON) <> 'OBJECT'
"""

CLEAN_LOGS_SQL = _LOGS + """
SELECT seq, mid, ts, reason IS NULL AS kept, reason FROM verdict
"""

REPAIR_IS_NEW_SQL = _LOGS + """
SELECT seq, mid, ts, is_new_in, is_new, is_new IS DISTINCT FROM is_new_in AS changed FROM repaired
"""

LOG_PAGES_SQL = _LOGS + """
SELECT * FROM pages
"""

LOG_STARTS_SQL = _LOGS + """
SELECT seq, mid, uid, vc, ch, ar, is_new, j->'start'->>'entry' AS entry,
       TRY_CAST(j->'start'->>'loading_time' AS BIGINT) AS loading_time,
       TRY_CAST(j->'start'->>'open_ad_id' AS BIGINT) AS open_ad_id,
       TRY_CAST(j->'start'->>'open_ad_ms' AS BIGINT) AS open_ad_ms,
       TRY_CAST(j->'start'->>'open_ad_skip_ms' AS BIGINT) AS open_ad_skip_ms, ts
FROM repaired WHERE has_start
"""

LOG_ERRORS_SQL = _LOGS + """
SELECT seq, mid, uid, CASE WHEN NOT has_start THEN page_id END AS page_id, has_start AS is_start,
       TRY_CAST(j->'err'->>'error_code' AS BIGINT) AS error_code, j->'err'->>'msg' AS msg, ts
FROM repaired WHERE has_err
"""

SEARCH_QUERIES_SQL = _LOGS + """
SELECT seq, mid, uid, item, ts FROM pages
WHERE last_page_id = 'search' AND item_type = 'keyword' AND item IS NOT NULL
"""

DEVICE_DAILY_FIRST_SQL = _LOGS + """
SELECT seq, mid, strftime(ts + INTERVAL 8 HOUR, '%Y-%m-%d') AS cur_date, ts,
       row_number() OVER (PARTITION BY mid, CAST(ts + INTERVAL 8 HOUR AS DATE) ORDER BY ts, seq) = 1 AS is_first
FROM pages
"""

_FIRSTS = """,
flagged AS (
  SELECT *, row_number() OVER (PARTITION BY mid, CAST(ts + INTERVAL 8 HOUR AS DATE) ORDER BY ts, seq) = 1 AS is_first,
         make_timestamp((epoch_ms(ts) // 10000) * 10000 * 1000) AS stt10,
         CAST(CAST(ts + INTERVAL 8 HOUR AS DATE) AS TIMESTAMP) - INTERVAL 8 HOUR AS sttday
  FROM pages
)
"""

DWS_TRAFFIC_SQL = _LOGS + _FIRSTS + """
SELECT stt10 AS stt, stt10 + INTERVAL 10 SECOND AS edt, strftime(stt10 + INTERVAL 8 HOUR, '%Y-%m-%d') AS cur_date,
       vc, ch, ar, is_new, sum(is_first::INT)::BIGINT AS uv_ct,
       sum(CASE WHEN last_page_id IS NULL THEN 1 ELSE 0 END)::BIGINT AS sv_ct, count(*)::BIGINT AS pv_ct,
       sum(coalesce(during_time, 0))::BIGINT AS dur_sum
FROM flagged GROUP BY stt10, vc, ch, ar, is_new
"""

TRAFFIC_DAILY_SQL = _LOGS + _FIRSTS + """
SELECT sttday AS stt, sttday + INTERVAL 1 DAY AS edt, strftime(sttday + INTERVAL 8 HOUR, '%Y-%m-%d') AS cur_date,
       vc, ch, ar, is_new, sum(is_first::INT)::BIGINT AS uv_ct,
       sum(CASE WHEN last_page_id IS NULL THEN 1 ELSE 0 END)::BIGINT AS sv_ct, count(*)::BIGINT AS pv_ct,
       sum(coalesce(during_time, 0))::BIGINT AS dur_sum
FROM flagged GROUP BY sttday, vc, ch, ar, is_new
"""

DWS_HOME_DETAIL_SQL = _LOGS + """,
firsts AS (
  SELECT * FROM (
    SELECT mid, page_id, ts,
           row_number() OVER (PARTITION BY mid, page_id, CAST(ts + INTERVAL 8 HOUR AS DATE) ORDER BY ts, seq) AS rn
    FROM pages WHERE page_id IN ('home', 'good_detail'))
  WHERE rn = 1
)
SELECT stt, stt + INTERVAL 10 SECOND AS edt, strftime(stt + INTERVAL 8 HOUR, '%Y-%m-%d') AS cur_date,
       sum(CASE WHEN page_id = 'home' THEN 1 ELSE 0 END)::BIGINT AS home_uv_ct,
       sum(CASE WHEN page_id = 'good_detail' THEN 1 ELSE 0 END)::BIGINT AS good_detail_uv_ct
FROM (SELECT *, make_timestamp((epoch_ms(ts) // 10000) * 10000 * 1000) AS stt FROM firsts)
GROUP BY stt
"""

_LOGINS = _LOGS + """,
logins AS (
  SELECT seq, uid, ts, CAST(ts + INTERVAL 8 HOUR AS DATE) AS d FROM pages
  WHERE uid IS NOT NULL AND (last_page_id IS NULL OR last_page_id = 'login')
),
daily AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY uid, d ORDER BY ts, seq) AS rn FROM logins) WHERE rn = 1
),
flags AS (
  SELECT seq, uid, strftime(d, '%Y-%m-%d') AS cur_date, ts, 1 AS uu,
         CASE WHEN lag(d) OVER (PARTITION BY uid ORDER BY d) IS NOT NULL
               AND ts > CAST(lag(d) OVER (PARTITION BY uid ORDER BY d) AS TIMESTAMP) - INTERVAL 8 HOUR + INTERVAL 7 DAY
              THEN 1 ELSE 0 END AS back
  FROM daily
)
"""

LOGIN_FLAGS_SQL = _LOGINS + """
SELECT * FROM flags
"""

DWS_LOGIN_SQL = _LOGINS + """
SELECT stt, stt + INTERVAL 10 SECOND AS edt, strftime(stt + INTERVAL 8 HOUR, '%Y-%m-%d') AS cur_date,
       count(*)::BIGINT AS uu_ct, sum(back)::BIGINT AS back_ct
FROM (SELECT *, make_timestamp((epoch_ms(ts) // 10000) * 10000 * 1000) AS stt FROM flags)
GROUP BY stt
"""

LATE_LOG_ROWS_SQL = _LOGS + """,
wm AS (
  SELECT seq, mid, ts, arrival_ts,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 3 SECOND AS watermark
  FROM kept
)
SELECT seq, mid, ts, arrival_ts, watermark, (epoch_ms(watermark) - epoch_ms(ts))::BIGINT AS lateness
FROM wm
WHERE watermark IS NOT NULL
  AND make_timestamp((epoch_ms(ts) // 10000) * 10000 * 1000) + INTERVAL 10 SECOND <= watermark
"""


_ELEMENTS = """,
elements AS (
  SELECT r.*, e.pos::INT AS pos, json_extract(r.j, '$.{part}[' || e.pos || ']') AS el
  FROM repaired r, unnest(range(json_array_length(r.j->'{part}')::BIGINT)) AS e(pos)
  WHERE NOT r.has_start AND r.has_page AND json_type(r.j->'{part}') = 'ARRAY'
)
"""

LOG_DISPLAYS_SQL = _LOGS + _ELEMENTS.replace("{part}", "displays") + """
SELECT seq, pos, mid, uid, page_id, el->>'item' AS item, el->>'item_type' AS item_type,
       TRY_CAST(el->>'pos_id' AS BIGINT) AS pos_id, TRY_CAST(el->>'pos_seq' AS BIGINT) AS pos_seq, ts
FROM elements
"""

LOG_ACTIONS_SQL = _LOGS + _ELEMENTS.replace("{part}", "actions") + """
SELECT seq, pos, mid, uid, page_id, el->>'action_id' AS action_id, el->>'item' AS item,
       el->>'item_type' AS item_type, ts, make_timestamp(TRY_CAST(el->>'ts' AS BIGINT) * 1000) AS action_ts
FROM elements
"""

DWD_BASE_LOG_SQL = _LOGS + _ELEMENTS.replace("elements", "displays_el").replace("{part}", "displays") \
    + _ELEMENTS.replace("elements", "actions_el").replace("{part}", "actions") + """
SELECT 'start' AS kind, seq, 0 AS pos, mid, ts, is_new, NULL AS page_id, item, NULL::TIMESTAMP AS action_ts
FROM repaired WHERE has_start
UNION ALL
SELECT 'page', seq, 0, mid, ts, is_new, page_id, item, NULL FROM repaired WHERE NOT has_start AND has_page
UNION ALL
SELECT 'err', seq, 0, mid, ts, is_new, CASE WHEN NOT has_start THEN page_id END, item, NULL
FROM repaired WHERE has_err
UNION ALL
SELECT 'display', seq, pos, mid, ts, is_new, page_id, el->>'item', NULL FROM displays_el
UNION ALL
SELECT 'action', seq, pos, mid, ts, is_new, page_id, el->>'item', make_timestamp(TRY_CAST(el->>'ts' AS BIGINT) * 1000)
FROM actions_el
"""


# Instants for every timestamp the queries compute (inputs' arrival_ts already is one).
PARSE_LOG_TOPIC_SQL = _as_instants(PARSE_LOG_TOPIC_SQL, ['ts'])
CLEAN_LOGS_SQL = _as_instants(CLEAN_LOGS_SQL, ['ts'])
REPAIR_IS_NEW_SQL = _as_instants(REPAIR_IS_NEW_SQL, ['ts'])
LOG_PAGES_SQL = _as_instants(LOG_PAGES_SQL, ['ts'])
LOG_STARTS_SQL = _as_instants(LOG_STARTS_SQL, ['ts'])
LOG_ERRORS_SQL = _as_instants(LOG_ERRORS_SQL, ['ts'])
SEARCH_QUERIES_SQL = _as_instants(SEARCH_QUERIES_SQL, ['ts'])
DEVICE_DAILY_FIRST_SQL = _as_instants(DEVICE_DAILY_FIRST_SQL, ['ts'])
DWS_TRAFFIC_SQL = _as_instants(DWS_TRAFFIC_SQL, ['stt', 'edt'])
TRAFFIC_DAILY_SQL = _as_instants(TRAFFIC_DAILY_SQL, ['stt', 'edt'])
DWS_HOME_DETAIL_SQL = _as_instants(DWS_HOME_DETAIL_SQL, ['stt', 'edt'])
LOGIN_FLAGS_SQL = _as_instants(LOGIN_FLAGS_SQL, ['ts'])
DWS_LOGIN_SQL = _as_instants(DWS_LOGIN_SQL, ['stt', 'edt'])
LATE_LOG_ROWS_SQL = _as_instants(LATE_LOG_ROWS_SQL, ['ts', 'watermark'])
LOG_DISPLAYS_SQL = _as_instants(LOG_DISPLAYS_SQL, ['ts'])
LOG_ACTIONS_SQL = _as_instants(LOG_ACTIONS_SQL, ['ts', 'action_ts'])
DWD_BASE_LOG_SQL = _as_instants(DWD_BASE_LOG_SQL, ['ts', 'action_ts'])
