"""Log jobs against their reference SQL on the sample tables and the odd tables."""

import pytest

from eventmart.plans import traffic, traffic_sql

from .compare import assert_same

CASES = [
    ("parse_log_topic", traffic.parse_log_topic, traffic_sql.PARSE_LOG_TOPIC_SQL),
    ("log_quarantine", traffic.log_quarantine, traffic_sql.LOG_QUARANTINE_SQL),
    ("clean_logs", traffic.clean_logs, traffic_sql.CLEAN_LOGS_SQL),
    ("repair_is_new", traffic.repair_is_new, traffic_sql.REPAIR_IS_NEW_SQL),
    ("log_pages", traffic.log_pages, traffic_sql.LOG_PAGES_SQL),
    ("log_starts", traffic.log_starts, traffic_sql.LOG_STARTS_SQL),
    ("log_errors", traffic.log_errors, traffic_sql.LOG_ERRORS_SQL),
    ("search_queries", traffic.search_queries, traffic_sql.SEARCH_QUERIES_SQL),
    ("device_daily_first", traffic.device_daily_first, traffic_sql.DEVICE_DAILY_FIRST_SQL),
    ("dws_traffic", traffic.dws_traffic, traffic_sql.DWS_TRAFFIC_SQL),
    ("traffic_daily", traffic.traffic_daily, traffic_sql.TRAFFIC_DAILY_SQL),
    ("dws_home_detail", traffic.dws_home_detail, traffic_sql.DWS_HOME_DETAIL_SQL),
    ("login_flags", traffic.login_flags, traffic_sql.LOGIN_FLAGS_SQL),
    ("dws_login", traffic.dws_login, traffic_sql.DWS_LOGIN_SQL),
    ("late_log_rows", traffic.late_log_rows, traffic_sql.LATE_LOG_ROWS_SQL),
    ("log_displays", traffic.log_displays, traffic_sql.LOG_DISPLAYS_SQL),
    ("log_actions", traffic.log_actions, traffic_sql.LOG_ACTIONS_SQL),
    ("dwd_base_log", traffic.dwd_base_log, traffic_sql.DWD_BASE_LOG_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)
