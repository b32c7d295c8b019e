"""The continuous report job.

One streaming query counts visits per (window, kind, item) in append mode, so a
window's counts are emitted once, complete, when the watermark passes its end.
``foreachBatch`` then re-reads both dimensions, joins, ranks and replaces the
window's rows in the report history. Only counts are kept in state, never lines.

Two time bases are offered:

* ``event`` (default): windows over the logged time, with a watermark ``delay``;
  results can be replayed from the archive and equal the batch reports.
* ``arrival``: windows over the message arrival time, as a classic receive-time
  job does, so no line is ever late; every fact counts, even one whose logged time
  failed to parse.
"""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from forumpulse.functions.request import numeric_id
from forumpulse.operators.counts import ARTICLE, VISIT_COLUMNS, window_item_counts
from forumpulse.operators.facts import facts_from_lines, visit_facts
from forumpulse.operators.structure import structure_access_log
from forumpulse.operators.windows import window_time, with_window
from forumpulse.plans.reports import (
    CLIENT_IP_ACCESS,
    HOT_ARTICLE,
    HOT_SECTION,
    client_activity_from,
    hot_articles_from,
    hot_sections_from,
)
from forumpulse.sinks.history import ReportHistory, new_version

log = logging.getLogger(__name__)

DimensionLoader = Callable[[SparkSession], tuple[DataFrame, DataFrame]]

# Name of the per-batch metrics on facts: how many, and how many lack a logged time
# (those fall in no event-time window).
FACT_METRICS = "fact_metrics"

WINDOW_PREVIEW = "window_preview"


@dataclass(frozen=True)
class StreamOptions:
    """Window length and slide, watermark delay, ranking depth, time basis and trigger.

    ``trigger_interval=None`` processes what is available now and stops.
    ``parse_partitions`` round-robins incoming lines over that many tasks before
    parsing, for sources that deliver fewer partitions than there are cores (a
    Kafka source can use its ``minPartitions`` option instead).
    ``preview`` prints one visit and the leading section of every published window, and
    adds them to the history as table ``window_preview``.
    ``shuffle_partitions`` fixes the width of the window state (and of each batch's
    report joins) for this query only; it is recorded in the checkpoint at the first
    start and cannot change later.
    ``arrival_delay`` is the watermark delay of the arrival basis. Broker-stamped
    arrival times only grow, so the default of zero loses nothing; with producer
    time stamps, which can go backwards across producers, allow a few seconds.
    """

    length: str = "10 seconds"
    slide: str | None = None
    delay: str = "10 seconds"
    top_k: int = 10
    time_basis: str = "event"
    trigger_interval: str | None = "5 seconds"
    distinct_titles: bool = False
    parse_partitions: int | None = None
    preview: bool = False
    shuffle_partitions: int | None = None
    arrival_delay: str = "0 seconds"


def window_count_stream(lines: DataFrame, options: StreamOptions) -> DataFrame:
    """Streaming (window, kind, item, sum) counts of windows the watermark has closed.

    ``lines`` needs a ``line`` column, and an ``arrival`` timestamp for the arrival basis.
    """
    if options.parse_partitions:
        lines = lines.repartition(options.parse_partitions)
    if options.time_basis == "arrival":
        # Every line moves the clock, so lines that cannot become facts are not skipped here.
        timed = lines.withWatermark("arrival", options.arrival_delay)
        facts = visit_facts(structure_access_log(timed), ("arrival",))
        windowed = with_window(facts, options.length, options.slide, "arrival", keep_period=True)
    elif options.time_basis == "event":
        facts = facts_from_lines(lines).observe(
            FACT_METRICS,
            F.count(F.lit(1)).alias("facts"),
            F.count_if(F.col("event_ts").isNull()).alias("untimed_facts"),
        )
        facts = facts.withWatermark("event_ts", options.delay)
        windowed = with_window(facts, options.length, options.slide, "event_ts", keep_period=True)
    else:
        raise ValueError(f"unknown time basis {options.time_basis!r}")
    return window_item_counts(windowed, with_visit=options.preview)


def publish_reports(
    counts: DataFrame, batch_id: int, load_dimensions: DimensionLoader, history: ReportHistory, options: StreamOptions
) -> None:
    """Rank one micro-batch of closed-window counts and replace those windows in ``history``."""
    counts.persist()
    try:
        if counts.count() == 0:
            return
        sections, posts = load_dimensions(counts.sparkSession)
        visited = counts.where(F.col("kind") == ARTICLE).select(numeric_id(F.col("item")).alias("tid")).distinct()
        posts = posts.join(visited, "tid", "left_semi")
        reports = {
            HOT_SECTION: hot_sections_from(counts, sections, options.top_k),
            HOT_ARTICLE: hot_articles_from(counts, posts, options.top_k, options.distinct_titles),
            CLIENT_IP_ACCESS: client_activity_from(counts),
        }
        if options.preview:
            reports[WINDOW_PREVIEW] = window_previews(counts, reports[HOT_SECTION])
            print_previews(reports[WINDOW_PREVIEW])
        history.publish(reports, counts.select(window_time().alias("time")), new_version(batch_id))
    finally:
        counts.unpersist()


def window_previews(counts: DataFrame, hot_sections: DataFrame) -> DataFrame:
    """One row per window: one of its visits and its leading section (NULL where no known section was visited)."""
    visits = counts.groupBy("window").agg(F.min("visit").alias("visit")).select(window_time().alias("time"), "visit.*")
    first = F.min(F.struct((-F.col("sum")).alias("rank"), "section_id", "name")).alias("top")
    return visits.join(hot_sections.groupBy("time").agg(first), "time", "left").select(
        "time",
        *VISIT_COLUMNS,
        F.col("top.section_id").alias("top_section_id"),
        F.col("top.name").alias("top_name"),
        (-F.col("top.rank")).alias("top_sum"),
    )


def print_previews(previews: DataFrame) -> None:
    """Print the windows on the console, fetching one partition at a time."""
    for row in previews.toLocalIterator():
        print(
            f"{row.time}  visit {row.client_ip} {row.visit_time} section={row.section_id} article={row.article_id}"
            f"  top section {row.top_section_id} {row.top_name!r}: {row.top_sum}"
        )


def start_report_stream(
    lines: DataFrame,
    load_dimensions: DimensionLoader,
    history: ReportHistory,
    checkpoint: str,
    options: StreamOptions = StreamOptions(),
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the report job; offsets and window state are kept under ``checkpoint``."""
    counts = window_count_stream(lines, options)
    writer = (
        counts.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(partial(_publish, load_dimensions=load_dimensions, history=history, options=options))
    )
    if query_name:
        writer = writer.queryName(query_name)
    if options.trigger_interval:
        writer = writer.trigger(processingTime=options.trigger_interval)
    else:
        writer = writer.trigger(availableNow=True)
    return start_with_width(writer, counts.sparkSession, options.shuffle_partitions)


def start_with_width(writer, spark: SparkSession, shuffle_partitions: int | None) -> StreamingQuery:
    """Start a query whose cloned session uses ``shuffle_partitions``; the caller's session is unchanged."""
    if not shuffle_partitions:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(shuffle_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def _publish(
    counts: DataFrame, batch_id: int, load_dimensions: DimensionLoader, history: ReportHistory, options: StreamOptions
) -> None:
    publish_reports(counts, batch_id, load_dimensions, history, options)


class FactTotals(StreamingQueryListener):
    """Facts read, those without a logged time, and late counts, over all micro-batches since it was added.

    Register it with ``spark.streams.addListener`` before the stream starts. ``ended`` is set
    when a query has stopped and its last micro-batch is counted. Each micro-batch that
    discards rows behind the watermark is logged as a warning. Spark drops them after the first
    counting of a task, so one late count stands for all late visits of a window and item in that
    task; :func:`~forumpulse.streaming.late.late_facts` gives the facts themselves.
    """

    def __init__(self):
        self.facts = 0
        self.untimed_facts = 0
        self.late_counts = 0
        self.ended = threading.Event()

    def onQueryStarted(self, event) -> None:
        self.ended.clear()

    def onQueryProgress(self, event) -> None:
        observed = event.progress.observedMetrics.get(FACT_METRICS)
        if observed is not None:
            self.facts += observed["facts"]
            self.untimed_facts += observed["untimed_facts"]
        late = sum(operator.numRowsDroppedByWatermark for operator in event.progress.stateOperators)
        if late:
            self.late_counts += late
            log.warning("batch %s of %s: %s late counts discarded", event.progress.batchId, event.progress.name, late)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.ended.set()
