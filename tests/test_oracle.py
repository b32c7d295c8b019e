"""Every exact batch job against its DuckDB statement, on the sf0.01 tables and the odd tables."""

import os
from collections import Counter

import pytest

from forumpulse import duckdb_sql, runs
from tests.compare import compare, duckdb_for

EXACT = [
    "message_log_lines",
    "structure_access_log",
    "drop_malformed",
    "malformed_line_quarantine",
    "successful_requests",
    "split_requests",
    "normalize_log_times",
    "tag_section_ids",
    "tag_article_ids",
    "visit_facts",
    "section_visits",
    "article_visits",
    "content_visits",
    "parse_quality_counts",
    "file_visit_facts",
    "join_section_names",
    "join_article_titles",
    "tumbling_windows",
    "sliding_windows",
    "gapped_windows",
    "stamp_reports",
    "window_visit_counts",
    "section_counts",
    "article_counts",
    "client_counts",
    "top_k_per_window",
    "order_clients",
    "hot_sections",
    "hot_articles",
    "hot_articles_distinct_titles",
    "client_activity",
    "daily_forum_reports",
    "sliding_forum_reports",
    "reports_without_placeholder",
    "section_group_visits",
    "crawler_share",
    "hourly_failed_requests",
    "hot_articles_per_section",
    "client_sessions",
    "next_articles",
    "rising_articles",
    "section_activity",
    "watermark_delay_profile",
    "report_rollups",
    "readers_who_reply",
    "visitor_retention",
    "broken_links",
    "log_delivery_audit",
    "unusual_hours",
]

REPORTS = ["visit_facts", "parse_quality_counts", "daily_forum_reports", "order_clients", "file_visit_facts"]
REPORTS += ["report_rollups", "readers_who_reply", "visitor_retention", "broken_links", "log_delivery_audit", "unusual_hours"]


@pytest.fixture(scope="module")
def con01(sf01):
    return duckdb_for(sf01)


@pytest.mark.parametrize("name", EXACT)
def test_matches_duckdb(spark, sf01, con01, name):
    df = getattr(runs, f"{name}_job")(spark, sf01)
    ok, msg = compare(df, con01, getattr(duckdb_sql, f"{name.upper()}_SQL"))
    assert ok, msg


@pytest.mark.parametrize("name", REPORTS)
def test_odd_tables_match_duckdb(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    df = getattr(runs, f"{name}_job")(spark, odd)
    ok, msg = compare(df, duckdb_for(odd), getattr(duckdb_sql, f"{name.upper()}_SQL"))
    assert ok, msg


def test_sql_views_give_the_dataframe_reports(spark, sf01, con01):
    ok, msg = compare(runs.visits_sql_view_job(spark, sf01), con01, duckdb_sql.DAILY_FORUM_REPORTS_SQL)
    assert ok, msg


def test_client_sums_equal_fact_counts(spark, sf01):
    from pyspark.sql import functions as F

    clients = runs.client_activity_job(spark, sf01).groupBy("time").agg(F.sum("sum").alias("n"))
    facts = runs.tumbling_windows_job(spark, sf01).groupBy("window_end").count()
    assert clients.agg(F.sum("n")).first()[0] == facts.agg(F.sum("count")).first()[0]


def test_reports_do_not_depend_on_partitioning(spark, sf01):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    first = Counter(tuple(r) for r in runs.daily_forum_reports_job(spark, sf01).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = Counter(tuple(r) for r in runs.daily_forum_reports_job(spark, sf01).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert first == again


def test_no_window_ranks_more_than_k_rows(spark, sf01):
    from pyspark.sql import functions as F

    reports = runs.sliding_forum_reports_job(spark, sf01).where("report <> 'client_ip_access'")
    assert reports.groupBy("report", "time").count().agg(F.max("count")).first()[0] <= 10
