"""Physical plans: one line regex per row, pruned scans, no Python in the report path, bounded top-k."""

import os

import pytest

from forumpulse import runs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_line_regex_is_evaluated_once(spark, sf01):
    marker = "(?s)^.*?"
    for job in (runs.hot_sections_job, runs.visit_facts_job, runs.parse_quality_counts_job):
        optimized = job(spark, sf01)._jdf.queryExecution().optimizedPlan().toString()
        assert optimized.count(marker) == 1


def test_scan_reads_only_needed_columns(spark, sf01):
    import re

    plan = plan_text(runs.client_activity_job(spark, sf01))
    schemas = re.findall(r"log_messages\.parquet\][^\n]*ReadSchema: (struct<[^>]*>)", plan)
    assert schemas == ["struct<value:binary>"]


def test_success_filter_runs_in_the_scan(spark, sf01):
    plan = plan_text(runs.hot_sections_job(spark, sf01))
    scan = plan[plan.index("FileScan parquet [value"):]
    assert "DataFilters: [" in scan and 'instr(cast(value' in scan and '" 200 ) > 0)' in scan


def test_reports_run_without_python(spark, sf01):
    plan = plan_text(runs.daily_forum_reports_job(spark, sf01))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_top_k_limits_rows_before_the_shuffle(spark, sf01):
    plan = runs.hot_articles_job(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan or "AdaptiveSparkPlan" in plan
    optimized = runs.hot_articles_job(spark, sf01)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in optimized


def test_reports_share_one_aggregation(spark, sf01):
    df = runs.daily_forum_reports_job(spark, sf01)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "log_messages" not in plan


def test_parse_to_partial_aggregate_is_one_codegen_stage(spark, sf01):
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_text(runs.client_activity_job(spark, sf01))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)
    lines = [line for line in plan.splitlines() if "Generate inline" in line or "partial_count" in line]
    stages = {line.split("*(")[1].split(")")[0] for line in lines if "*(" in line}
    assert len(lines) >= 4 and all("*(" in line for line in lines) and len(stages) == 1


@pytest.fixture(scope="module")
def four_threads(spark, tmp_path_factory):
    """A folder with one made-up visit to each of four threads of one post."""
    folder = str(tmp_path_factory.mktemp("forum"))
    line = """'10.0.0.1 - - [02/Mar/2026:00:00:01 +0800] "GET /forum.php?tid=' || id || ' HTTP/1.1" 200 5 "-" "-"'"""
    spark.range(1, 5).selectExpr(
        "CAST(NULL AS BINARY) AS key", f"encode({line}, 'UTF-8') AS value", "'forum-access' AS topic", "0 AS partition",
        "id AS offset", "TIMESTAMP '2026-03-01 16:00:02' AS timestamp", "0 AS timestampType",
    ).write.parquet(f"{folder}/log_messages.parquet")
    spark.range(1, 5).selectExpr("id AS pid", "id AS tid", "'title' AS subject").write.parquet(f"{folder}/forum_posts.parquet")
    return folder


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (runs.approx_hot_articles_job, 4),
        (runs.article_counts_job, 4),
        (runs.hot_articles_job, 4),
        (runs.hot_articles_distinct_titles_job, 4),
        (runs.top_k_per_window_job, 3),
    ],
)
def test_titles_are_joined_without_the_driver(spark, four_threads, job, rows):
    """Counts and posts may outgrow the driver's memory, so neither is broadcast."""
    found = job(spark, four_threads)
    assert "BroadcastExchange" not in plan_text(found)
    assert [(r["subject"], r["sum"]) for r in found.collect()] == [("title", 1)] * rows
