"""The three reports as Spark SQL over temporary views, for analysts who query in SQL.

:func:`register_views` names a table of windowed visit facts ``window_visits`` and
the dimensions ``pre_forum_forum`` and ``pre_forum_post`` (the forum database's own
table names); the statements below then give the same rows as the DataFrame reports.
Inside ``foreachBatch`` pass the micro-batch's own session, so the views stay local
to that batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.operators.windows import window_time, with_window

FACTS_VIEW = "window_visits"
SECTIONS_VIEW = "pre_forum_forum"
POSTS_VIEW = "pre_forum_post"

# Ten most-visited sections per window; ids join as 64-bit integers and keep their text.
HOT_SECTIONS_SPARK_SQL = f"""
WITH visits AS (
  SELECT time, section_id, count(*) AS n FROM {FACTS_VIEW} WHERE section_id != '' GROUP BY time, section_id
),
titles AS (
  SELECT fid, name, count(*) AS weight FROM {SECTIONS_VIEW} GROUP BY fid, name
),
counted AS (
  SELECT v.time, v.section_id, t.name, v.n * t.weight AS sum
  FROM visits v
  JOIN titles t ON t.fid = IF(v.section_id RLIKE '^[0-9]+$', try_cast(v.section_id AS BIGINT), NULL)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY time ORDER BY sum DESC, section_id, name) AS position FROM counted
)
SELECT section_id, name, sum, time FROM ranked WHERE position <= 10
"""

# Ten most-visited articles per window; every post row of a thread counts.
HOT_ARTICLES_SPARK_SQL = f"""
WITH visits AS (
  SELECT time, article_id, count(*) AS n FROM {FACTS_VIEW} WHERE article_id != '' GROUP BY time, article_id
),
titles AS (
  SELECT tid, subject, count(*) AS weight FROM {POSTS_VIEW} GROUP BY tid, subject
),
counted AS (
  SELECT v.time, v.article_id, t.subject, v.n * t.weight AS sum
  FROM visits v
  JOIN titles t ON t.tid = IF(v.article_id RLIKE '^[0-9]+$', try_cast(v.article_id AS BIGINT), NULL)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY time ORDER BY sum DESC, article_id, subject) AS position FROM counted
)
SELECT article_id, subject, sum, time FROM ranked WHERE position <= 10
"""

# Content visits of every client per window (NULL addresses form one group).
CLIENT_ACTIVITY_SPARK_SQL = f"""
SELECT client_ip, count(*) AS sum, time
FROM {FACTS_VIEW}
WHERE section_id != '' OR article_id != ''
GROUP BY time, client_ip
"""


def register_views(
    spark: SparkSession, facts: DataFrame, sections: DataFrame, posts: DataFrame, length: str, slide: str | None = None
) -> None:
    """Register windowed facts (with a ``time`` column) and both dimensions as temporary views."""
    windowed = with_window(facts, length, slide).select(
        "client_ip", "visit_time", "section_id", "article_id", window_time().alias("time")
    )
    windowed.createOrReplaceTempView(FACTS_VIEW)
    sections.select("fid", "name").createOrReplaceTempView(SECTIONS_VIEW)
    posts.select("tid", "subject").createOrReplaceTempView(POSTS_VIEW)


def sql_reports(spark: SparkSession) -> DataFrame:
    """The three reports from the registered views, tagged (report, id, title, sum, time)."""
    sec = spark.sql(HOT_SECTIONS_SPARK_SQL).select(
        F.lit("hot_section").alias("report"), F.col("section_id").alias("id"), F.col("name").alias("title"), "sum", "time"
    )
    art = spark.sql(HOT_ARTICLES_SPARK_SQL).select(
        F.lit("hot_article").alias("report"), F.col("article_id").alias("id"), F.col("subject").alias("title"), "sum", "time"
    )
    cli = spark.sql(CLIENT_ACTIVITY_SPARK_SQL).select(
        F.lit("client_ip_access").alias("report"),
        F.col("client_ip").alias("id"),
        F.lit(None).cast("string").alias("title"),
        "sum",
        "time",
    )
    return sec.unionByName(art).unionByName(cli)
