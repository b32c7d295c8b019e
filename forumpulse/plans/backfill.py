"""Recompute window reports in batch from collected log lines and replace them in the history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.functions.logline import clean_line
from forumpulse.operators.counts import window_item_counts
from forumpulse.operators.facts import facts_from_lines
from forumpulse.operators.windows import window_time, with_window
from forumpulse.plans.reports import (
    CLIENT_IP_ACCESS,
    HOT_ARTICLE,
    HOT_SECTION,
    ReportOptions,
    client_activity_from,
    hot_articles_from,
    hot_sections_from,
    tagged_reports_from,
)
from forumpulse.scratch import checkpointed
from forumpulse.sinks.history import ReportHistory, new_version


def backfill_reports(
    lines: DataFrame,
    sections: DataFrame,
    posts: DataFrame,
    history: ReportHistory,
    options: ReportOptions = ReportOptions(),
) -> DataFrame:
    """Rebuild every window the ``lines`` cover and publish it to ``history``, replacing older rows.

    ``lines`` needs a ``line`` column (raw text; line breaks are removed as for
    messages). The window counts are checkpointed once, so the three reports and the
    list of covered windows are cut from the same stored counts. Returns the
    published rows as one tagged table (report, id, title, sum, time).
    """
    facts = facts_from_lines(lines.select(clean_line(F.col("line")).alias("line")))
    counts = checkpointed(window_item_counts(with_window(facts, options.length, options.slide)))
    reports = {
        HOT_SECTION: hot_sections_from(counts, sections, options.top_k),
        HOT_ARTICLE: hot_articles_from(counts, posts, options.top_k, options.distinct_titles),
        CLIENT_IP_ACCESS: client_activity_from(counts),
    }
    history.publish(reports, counts.select(window_time().alias("time")), new_version())
    return tagged_reports_from(counts, sections, posts, options.top_k, options.distinct_titles)
