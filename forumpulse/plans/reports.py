"""The three window reports: hot sections, hot articles and client activity.

All three come from one count table per window (:func:`window_item_counts`), so the
log is parsed and shuffled once. Counts are joined to the dimensions after counting:
a dimension is first reduced to (key, title, weight) rows, and a count times the
weight equals the number of joined rows, so repeated post rows still multiply a
visit as they would in a row-by-row join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.operators.counts import ARTICLE, CLIENT, SECTION, merged_counts, window_item_counts
from forumpulse.operators.joins import attach_titles, post_titles, title_weights
from forumpulse.operators.ranking import top_k_per_window
from forumpulse.operators.windows import overlaps, pane_length, window_time, with_window
from forumpulse.scratch import checkpointed

# Names of the report history tables, and the tag each report carries in a combined table.
HOT_SECTION = "hot_section"
HOT_ARTICLE = "hot_article"
CLIENT_IP_ACCESS = "client_ip_access"

REPORT_COLUMNS = ("report", "id", "title", "sum", "time")


@dataclass(frozen=True)
class ReportOptions:
    """How windows are cut and ranked.

    ``length``/``slide`` are Spark duration strings; ``slide=None`` means tumbling.
    ``distinct_titles`` counts a visit once per distinct (thread, subject) pair
    instead of once per post row.
    """

    length: str = "10 seconds"
    slide: str | None = None
    top_k: int = 10
    distinct_titles: bool = False


def _items(counts: DataFrame, kind: str, id_col: str) -> DataFrame:
    return counts.where(F.col("kind") == kind).select("window", F.col("item").alias(id_col), "sum")


def ranked(rows: DataFrame, id_col: str, title_col: str, k: int) -> DataFrame:
    """Top ``k`` per window by sum, then id, then title (code-point order), with ``time``."""
    order = [F.col("sum").desc(), F.col(id_col).asc(), F.col(title_col).asc()]
    top = top_k_per_window(rows.select("*", window_time().alias("time")), k, "time", order)
    return top.select(id_col, title_col, "sum", "time")


def section_counts_from(counts: DataFrame, sections: DataFrame) -> DataFrame:
    """(window, section_id, name, sum) for every window and section with joined visits."""
    return attach_titles(_items(counts, SECTION, "section_id"), "section_id", title_weights(sections, "fid", "name"), "name")


def article_counts_from(counts: DataFrame, posts: DataFrame, distinct_titles: bool = False) -> DataFrame:
    """(window, article_id, subject, sum) for every window and article with joined visits."""
    titles = post_titles(posts, distinct=distinct_titles)
    return attach_titles(_items(counts, ARTICLE, "article_id"), "article_id", titles, "subject")


def client_counts_from(counts: DataFrame) -> DataFrame:
    """(window, client_ip, sum) for every window and client with content visits."""
    return _items(counts, CLIENT, "client_ip")


def hot_sections_from(counts: DataFrame, sections: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-visited sections per window: (section_id, name, sum, time)."""
    return ranked(section_counts_from(counts, sections), "section_id", "name", k)


def hot_articles_from(counts: DataFrame, posts: DataFrame, k: int = 10, distinct_titles: bool = False) -> DataFrame:
    """The ``k`` most-visited articles per window: (article_id, subject, sum, time)."""
    return ranked(article_counts_from(counts, posts, distinct_titles), "article_id", "subject", k)


def hot_articles_per_section_from(counts: DataFrame, sections: DataFrame, posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-visited articles per window and section: (time, fid, name, article_id, subject, sum).

    An article belongs to the section of each joined post; ``name`` is NULL for sections that are gone.
    """
    placed = post_titles(posts.withColumn("place", F.struct("fid", "subject")), "place")
    joined = attach_titles(_items(counts, ARTICLE, "article_id"), "article_id", placed, "place")
    listed = joined.select(F.struct(window_time().alias("time"), "place.fid").alias("board"), "article_id", "place.subject", "sum")
    top = top_k_per_window(listed, k, "board", [F.col("sum").desc(), F.col("article_id").asc(), F.col("subject").asc()])
    top = top.select("board.time", "board.fid", "article_id", "subject", F.col("sum").cast("bigint").alias("sum"))
    return top.join(sections.select("fid", "name"), "fid", "left").select("time", "fid", "name", "article_id", "subject", "sum")


def client_activity_from(counts: DataFrame) -> DataFrame:
    """Every client's content visits per window: (client_ip, sum, time)."""
    return client_counts_from(counts).select("client_ip", "sum", window_time().alias("time"))


def tagged_reports_from(
    counts: DataFrame, sections: DataFrame, posts: DataFrame, k: int = 10, distinct_titles: bool = False
) -> DataFrame:
    """The three reports as one table (report, id, title, sum, time)."""
    sec = hot_sections_from(counts, sections, k).select(
        F.lit(HOT_SECTION).alias("report"), F.col("section_id").alias("id"), F.col("name").alias("title"), "sum", "time"
    )
    art = hot_articles_from(counts, posts, k, distinct_titles).select(
        F.lit(HOT_ARTICLE).alias("report"), F.col("article_id").alias("id"), F.col("subject").alias("title"), "sum", "time"
    )
    cli = client_activity_from(counts).select(
        F.lit(CLIENT_IP_ACCESS).alias("report"),
        F.col("client_ip").alias("id"),
        F.lit(None).cast("string").alias("title"),
        "sum",
        "time",
    )
    return sec.unionByName(art).unionByName(cli)


def window_counts(
    facts: DataFrame, options: ReportOptions, kinds: tuple[str, ...] = (SECTION, ARTICLE, CLIENT)
) -> DataFrame:
    """The shared (window, kind, item, sum) table for ``facts`` under ``options``.

    For overlapping windows, visits are counted once per pane, the longest stretch that no window
    begins or ends in, and the panes' counts are added up; no fact is copied for every window.
    """
    if overlaps(options.length, options.slide):
        panes = window_item_counts(with_window(facts, pane_length(options.length, options.slide)), kinds)
        return merged_counts(panes, options.length, options.slide)
    return window_item_counts(with_window(facts, options.length, options.slide), kinds)


def hot_sections(facts: DataFrame, sections: DataFrame, options: ReportOptions = ReportOptions()) -> DataFrame:
    """Per window, the ``top_k`` most-visited sections with their names."""
    return hot_sections_from(window_counts(facts, options, (SECTION,)), sections, options.top_k)


def hot_articles(facts: DataFrame, posts: DataFrame, options: ReportOptions = ReportOptions()) -> DataFrame:
    """Per window, the ``top_k`` most-visited articles with their titles."""
    counts = window_counts(facts, options, (ARTICLE,))
    return hot_articles_from(counts, posts, options.top_k, options.distinct_titles)


def client_activity(facts: DataFrame, options: ReportOptions = ReportOptions()) -> DataFrame:
    """Per window, the content-visit count of every client address (NULL is one group)."""
    return client_activity_from(window_counts(facts, options, (CLIENT,)))


def forum_reports(
    facts: DataFrame, sections: DataFrame, posts: DataFrame, options: ReportOptions = ReportOptions()
) -> DataFrame:
    """All three reports, tagged, from one pass over ``facts``.

    The shared count table is checkpointed to the session's checkpoint folder: each
    report filters it by kind, and Catalyst would push those filters below the
    aggregation, giving three plans that each parse the whole log again.
    """
    counts = checkpointed(window_counts(facts, options))
    return tagged_reports_from(counts, sections, posts, options.top_k, options.distinct_titles)
