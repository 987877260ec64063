"""Behaviour-log jobs: log split, detail records and traffic summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventmart.operators import daily, keywords, logs, summaries
from eventmart.operators.windows import DAY, TEN_SECONDS
from eventmart.session import materialize
from eventmart.sources.topics import read_table, read_topic


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_topic(spark, root, "log_records")


def _kept(spark: SparkSession, root: str) -> DataFrame:
    """Usable logs, parsed and de-duplicated once and stored for the job."""
    return materialize(logs.kept_logs(_records(spark, root)), "kept_logs")


def _repaired(spark: SparkSession, root: str) -> DataFrame:
    """Usable logs with repaired flags: the input of every detail output."""
    return logs.repair_flags(_kept(spark, root))


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return logs.page_rows(_repaired(spark, root))


def _words(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "segment_words").select("word")


def parse_log_topic(spark, root):
    return logs.parse_log_topic(_records(spark, root))


def log_quarantine(spark, root):
    return logs.log_quarantine(_records(spark, root))


def clean_logs(spark, root):
    return logs.clean_logs(_records(spark, root))


def repair_is_new(spark, root):
    r = _repaired(spark, root)
    return r.select("seq", "mid", "ts", "is_new_in", "is_new",
                    (~r["is_new"].eqNullSafe(r["is_new_in"])).alias("changed"))


def dwd_base_log(spark, root):
    return logs.split_logs(_repaired(spark, root))


def log_pages(spark, root):
    return _pages(spark, root)


def log_starts(spark, root):
    return logs.start_rows(_repaired(spark, root))


def log_errors(spark, root):
    return logs.error_rows(_repaired(spark, root))


def log_displays(spark, root):
    return logs.display_rows(_repaired(spark, root))


def log_actions(spark, root):
    return logs.action_rows(_repaired(spark, root))


def search_queries(spark, root):
    return logs.search_queries(_pages(spark, root))


def segment_keywords(spark, root):
    return keywords.segment_keywords(logs.search_queries(_pages(spark, root)), _words(spark, root))


def device_daily_first(spark, root):
    return daily.device_daily_first(_pages(spark, root))


def login_flags(spark, root):
    return daily.login_flags(_pages(spark, root))


def dws_traffic(spark, root):
    return summaries.traffic_summary(_pages(spark, root), TEN_SECONDS)


def traffic_daily(spark, root):
    return summaries.traffic_summary(_pages(spark, root), DAY)


def dws_home_detail(spark, root):
    return summaries.home_detail_summary(_pages(spark, root), TEN_SECONDS)


def dws_login(spark, root):
    return summaries.login_summary(daily.login_flags(_pages(spark, root)), TEN_SECONDS)


def dws_keyword(spark, root):
    return summaries.keyword_summary(logs.search_queries(_pages(spark, root)), _words(spark, root), TEN_SECONDS)


def keyword_daily(spark, root):
    return summaries.keyword_summary(logs.search_queries(_pages(spark, root)), _words(spark, root), DAY)


def late_log_rows(spark, root, delay_ms: int = 3000):
    from eventmart.operators.lateness import late_logs
    return late_logs(_kept(spark, root), delay_ms)
