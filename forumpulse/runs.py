"""Ready-to-run jobs over a folder of forum tables.

Each function takes a Spark session and the folder holding the tables
(``log_messages``, ``log_files``, ``forum_sections``, ``forum_posts`` as Parquet) and
returns a DataFrame. ``log_messages`` is read as an archive of the log topic, so the
same code serves backfills and replays; the streaming jobs live in
:mod:`forumpulse.streaming.jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.functions.logline import clean_line
from forumpulse.operators import facts as fx
from forumpulse.operators.counts import ARTICLE, CLIENT, SECTION, window_item_counts
from forumpulse.operators.hierarchy import section_roots
from forumpulse.operators.joins import attach_titles, join_article_titles, join_section_names, title_weights
from forumpulse.operators.quality import parse_quality_counts as quality_counts
from forumpulse.operators.ranking import number_within_groups, top_k_per_window
from forumpulse.operators.structure import RECORD_FIELDS, drop_malformed, structure_access_log, successful_requests
from forumpulse.operators.windows import (
    gapped_windows,
    sliding_windows,
    stamp_reports,
    tumbling_windows,
    window_time,
    with_window,
)
from forumpulse.plans import approx, audience, delivery, requests, trends, visitors
from forumpulse.plans import reports as rp
from forumpulse.plans.rollups import CountStore, report_rollups
from forumpulse.plans.sql_views import register_views, sql_reports
from forumpulse.scratch import scratch_path
from forumpulse.sinks.history import REPORT_SCHEMAS, FolderReportHistory, ReportHistory, stored_reports
from forumpulse.sinks.tables import write_table
from forumpulse.sources.messages import TopicSettings, archived_messages, message_log_lines
from forumpulse.sources.spread import spread
from forumpulse.sources.tables import exact_file_glob, forum_posts, forum_sections, log_files, read_table, table_path
from forumpulse.streaming.jobs import StreamOptions, start_report_stream

LOG_TOPIC = TopicSettings(brokers="localhost:9092", topic="forum-access")
POSITION = ("partition", "offset")
FACT_COLUMNS = ("client_ip", "visit_time", "section_id", "article_id", "event_ts")


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message archive of the log topic (Parquet, message-queue layout), spread over the cores when small."""
    return spread(archived_messages(spark, table_path(data_dir, "log_messages")))


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """structure_access_log over the message archive, keeping partition, offset and arrival."""
    return structure_access_log(message_log_lines(messages(spark, data_dir)))


def facts(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = POSITION) -> DataFrame:
    """Visit facts of every message, carrying the ``keep`` columns (partition and offset by default)."""
    candidates = messages(spark, data_dir).where(fx.may_succeed(F.col("value").cast("string")))
    return fx.facts_from_lines(message_log_lines(candidates), keep, prefiltered=True)


def parsed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access records of the messages whose line parses."""
    return records(spark, data_dir).where(F.col("is_parsed"))


# Log structuring -------------------------------------------------------------------------


def message_log_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic messages as lines: (partition, offset, arrival, line)."""
    return message_log_lines(messages(spark, data_dir))


def structure_access_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message as a nine-field access record with ``is_parsed``."""
    return records(spark, data_dir).select(*POSITION, *RECORD_FIELDS, "is_parsed")


def split_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Method, URI and protocol of each parsed request with exactly three parts."""
    return fx.split_requests(parsed_records(spark, data_dir)).select(*POSITION, "request", "method", "uri", "protocol")


def normalize_log_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parsed record's time as ``event_ts`` and ``visit_time`` text."""
    return fx.normalize_log_times(parsed_records(spark, data_dir)).select(*POSITION, "time_raw", "event_ts", "visit_time")


def tag_section_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Section id of each parsed request's URI, or ''."""
    requests = fx.split_requests(parsed_records(spark, data_dir))
    return fx.tag_section_ids(requests).select(*POSITION, "uri", "section_id")


def tag_article_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article id of each parsed request's URI, or ''."""
    requests = fx.split_requests(parsed_records(spark, data_dir))
    return fx.tag_article_ids(requests).select(*POSITION, "uri", "article_id")


def visit_facts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One visit fact per successful request (placeholders included)."""
    return facts(spark, data_dir).select(*POSITION, *FACT_COLUMNS)


def drop_malformed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that parse, without the flag."""
    return drop_malformed(structure_access_log_job(spark, data_dir))


def successful_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed records with status '200'."""
    return successful_requests(records(spark, data_dir)).select(*POSITION, "client_ip", "time_raw", "request", "status")


def malformed_line_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose line does not parse, written to their own table and read back."""
    lines = message_log_lines(messages(spark, data_dir))
    flagged = structure_access_log(lines.withColumn("_line", F.col("line")), line_col="line")
    bad = flagged.where(~F.col("is_parsed")).select(*POSITION, "arrival", F.col("_line").alias("line"))
    return write_table(bad, "malformed_lines")


def parse_quality_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line, record and fact counts over the whole message archive, as one row."""
    return quality_counts(message_log_lines(messages(spark, data_dir)))


def file_visit_facts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit facts of every collected log-file line, written as a table and read back."""
    lines = spread(log_files(spark, data_dir)).select("file_path", "line_no", clean_line(F.col("line")).alias("line"))
    out = fx.facts_from_lines(lines, ("file_path", "line_no"))
    return write_table(out.select("file_path", "line_no", *FACT_COLUMNS), "file_visit_facts")


# Filters and joins -------------------------------------------------------------------------

VISIT_COLUMNS = (*POSITION, "client_ip", "section_id", "article_id", "event_ts")


def section_visits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts whose section id is not '' (placeholders, with id '0', included)."""
    return fx.section_visits(facts(spark, data_dir)).select(*VISIT_COLUMNS)


def article_visits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts whose article id is not '' (placeholders included)."""
    return fx.article_visits(facts(spark, data_dir)).select(*VISIT_COLUMNS)


def content_visits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts that carry a section id or an article id, each once."""
    return fx.content_visits(facts(spark, data_dir)).select(*VISIT_COLUMNS)


def join_section_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Section visits with the section name; visits to unknown sections drop out."""
    visits = fx.section_visits(facts(spark, data_dir))
    joined = join_section_names(visits, forum_sections(spark, data_dir))
    return joined.select(*POSITION, "client_ip", "section_id", "event_ts", "name")


def join_article_titles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article visits joined to every post of their thread, with pid and subject."""
    visits = fx.article_visits(facts(spark, data_dir))
    joined = join_article_titles(visits, forum_posts(spark, data_dir))
    return joined.select(*POSITION, "pid", "client_ip", "article_id", "event_ts", "subject")


# Windows -----------------------------------------------------------------------------------

WINDOW_COLUMNS = (*POSITION, "event_ts", "window_start", "window_end")


def tumbling_windows_job(spark: SparkSession, data_dir: str, length: str = "10 seconds") -> DataFrame:
    """The one fixed-length window holding each timed fact."""
    return tumbling_windows(facts(spark, data_dir), length).select(*WINDOW_COLUMNS)


def sliding_windows_job(
    spark: SparkSession, data_dir: str, length: str = "10 seconds", slide: str = "5 seconds"
) -> DataFrame:
    """Every overlapping window holding each timed fact."""
    return sliding_windows(facts(spark, data_dir), length, slide).select(*WINDOW_COLUMNS)


def gapped_windows_job(
    spark: SparkSession, data_dir: str, length: str = "5 seconds", slide: str = "10 seconds"
) -> DataFrame:
    """Facts in the last ``length`` of each ``slide`` period, with that window."""
    return gapped_windows(facts(spark, data_dir), length, slide).select(*WINDOW_COLUMNS)


def stamp_reports_job(spark: SparkSession, data_dir: str, length: str = "10 seconds") -> DataFrame:
    """Each window with facts, with the time text all its report rows carry."""
    return stamp_reports(with_window(facts(spark, data_dir), length))


# Counts and ranking ------------------------------------------------------------------------


def _counts(spark: SparkSession, data_dir: str, length: str, kinds: tuple[str, ...]) -> DataFrame:
    return window_item_counts(with_window(facts(spark, data_dir), length), kinds)


def window_visit_counts_job(spark: SparkSession, data_dir: str, length: str = "10 seconds") -> DataFrame:
    """Per window, visit counts by section id, article id and client, before any join."""
    counts = _counts(spark, data_dir, length, (SECTION, ARTICLE, CLIENT))
    return counts.select(window_time().alias("time"), "kind", "item", "sum")


def section_counts_job(spark: SparkSession, data_dir: str, length: str = "10 seconds") -> DataFrame:
    """Joined section visits per window, section id and name, unranked."""
    counts = _counts(spark, data_dir, length, (SECTION,))
    out = rp.section_counts_from(counts, forum_sections(spark, data_dir))
    return out.select(window_time().alias("time"), "section_id", "name", "sum")


def article_counts_job(spark: SparkSession, data_dir: str, length: str = "10 seconds") -> DataFrame:
    """Joined article visits per window, article id and subject, unranked; post rows multiply visits."""
    counts = _counts(spark, data_dir, length, (ARTICLE,))
    out = rp.article_counts_from(counts, forum_posts(spark, data_dir))
    return out.select(window_time().alias("time"), "article_id", "subject", "sum")


def client_counts_job(spark: SparkSession, data_dir: str, length: str = "10 seconds") -> DataFrame:
    """Content visits per window and client address (NULL is one group)."""
    counts = _counts(spark, data_dir, length, (CLIENT,))
    return rp.client_counts_from(counts).select(window_time().alias("time"), "client_ip", "sum")


def top_k_per_window_job(spark: SparkSession, data_dir: str, k: int = 3, length: str = "10 seconds") -> DataFrame:
    """The ``k`` highest article counts of each window, with their rank."""
    counts = article_counts_job(spark, data_dir, length)
    order = [F.col("sum").desc(), F.col("article_id").asc(), F.col("subject").asc()]
    top = top_k_per_window(counts, k, "time", order, rank_col="rank")
    return top.select("time", "article_id", "subject", "sum", F.col("rank").cast("int"))


def order_clients_job(spark: SparkSession, data_dir: str, length: str = "10 seconds") -> DataFrame:
    """Every window's clients numbered by visit count, highest first."""
    counts = client_counts_job(spark, data_dir, length)
    order = [F.col("sum").desc(), F.col("client_ip").asc_nulls_last()]
    numbered = number_within_groups(counts, "time", order, "position")
    return numbered.select("time", "client_ip", "sum", "position")


# Reports -----------------------------------------------------------------------------------


def _dims(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return forum_sections(spark, data_dir), forum_posts(spark, data_dir)


def hot_sections_job(spark: SparkSession, data_dir: str, length: str = "10 seconds") -> DataFrame:
    """Per window, the ten most-visited sections with their names."""
    opts = rp.ReportOptions(length=length)
    return rp.hot_sections(facts(spark, data_dir), forum_sections(spark, data_dir), opts)


def hot_articles_job(spark: SparkSession, data_dir: str, length: str = "10 seconds") -> DataFrame:
    """Per window, the ten most-visited articles with their titles, counting every post row."""
    opts = rp.ReportOptions(length=length)
    return rp.hot_articles(facts(spark, data_dir), forum_posts(spark, data_dir), opts)


def hot_articles_distinct_titles_job(spark: SparkSession, data_dir: str, length: str = "10 seconds") -> DataFrame:
    """Per window, the ten most-visited articles counting each distinct title once per visit."""
    opts = rp.ReportOptions(length=length, distinct_titles=True)
    return rp.hot_articles(facts(spark, data_dir), forum_posts(spark, data_dir), opts)


def client_activity_job(spark: SparkSession, data_dir: str, length: str = "10 seconds") -> DataFrame:
    """Per window, the content visits of every client address."""
    return rp.client_activity(facts(spark, data_dir), rp.ReportOptions(length=length))


def daily_forum_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three reports over one-day windows of the logged clock."""
    sections, posts = _dims(spark, data_dir)
    return rp.forum_reports(facts(spark, data_dir), sections, posts, rp.ReportOptions(length="1 day"))


def sliding_forum_reports_job(
    spark: SparkSession, data_dir: str, length: str = "10 seconds", slide: str = "5 seconds"
) -> DataFrame:
    """The three reports over overlapping windows; a fact counts in every window holding it."""
    sections, posts = _dims(spark, data_dir)
    return rp.forum_reports(facts(spark, data_dir), sections, posts, rp.ReportOptions(length=length, slide=slide))


def reports_without_placeholder_job(spark: SparkSession, data_dir: str, length: str = "10 seconds") -> DataFrame:
    """The three reports with placeholder facts removed first."""
    sections, posts = _dims(spark, data_dir)
    real = fx.without_placeholders(facts(spark, data_dir))
    return rp.forum_reports(real, sections, posts, rp.ReportOptions(length=length))


def approx_distinct_clients_job(spark: SparkSession, data_dir: str, length: str = "1 hour") -> DataFrame:
    """Estimated distinct client addresses per hour, with the exact fact count."""
    return approx.approx_distinct_clients(fx.content_visits(facts(spark, data_dir)), length)


def approx_hot_articles_job(spark: SparkSession, data_dir: str, length: str = "1 hour") -> DataFrame:
    """Hourly top ten articles from a bounded-memory frequent-items sketch."""
    visits = fx.article_visits(facts(spark, data_dir))
    return approx.approx_hot_articles(visits, forum_posts(spark, data_dir), length)


# Streams over the message archive ------------------------------------------------------------


def _cores(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def _replay_options(spark: SparkSession, **overrides) -> StreamOptions:
    """Drain the archive in one trigger, parsing and keeping window state on every core."""
    cores = _cores(spark)
    return StreamOptions(trigger_interval=None, parse_partitions=cores, shuffle_partitions=cores, **overrides)


def _parquet_dimensions(data_dir: str):
    def load(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        return forum_sections(spark, data_dir), forum_posts(spark, data_dir)

    return load


def replay_archive(spark: SparkSession, data_dir: str, options: StreamOptions) -> ReportHistory:
    """Replay the message archive through the report stream until it is drained; return the history."""
    stream = archived_messages(spark, exact_file_glob(table_path(data_dir, "log_messages")), streaming=True)
    history = FolderReportHistory(scratch_path(spark, "report-history"))
    query = start_report_stream(
        message_log_lines(stream), _parquet_dimensions(data_dir), history, scratch_path(spark, "stream-checkpoint"), options
    )
    query.awaitTermination()
    return history


def run_archive_stream(spark: SparkSession, data_dir: str, options: StreamOptions) -> DataFrame:
    """The three reports that the stream publishes over the message archive, tagged in one table."""
    return _reports_or_empty(spark, replay_archive(spark, data_dir, options))


def _reports_or_empty(spark: SparkSession, history: ReportHistory) -> DataFrame:
    out = stored_reports(history, spark)
    if out is None:
        return spark.createDataFrame([], "report STRING, id STRING, title STRING, sum BIGINT, time STRING")
    return out


def forum_traffic_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main job over the archived topic: event-time 10 s windows, 10 s watermark."""
    return run_archive_stream(spark, data_dir, _replay_options(spark))


def forum_traffic_sliding_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main job with 10 s windows every 5 s."""
    return run_archive_stream(spark, data_dir, _replay_options(spark, slide="5 seconds"))


def forum_traffic_arrival_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main job on arrival-time windows: no line is late, every fact counts."""
    return run_archive_stream(spark, data_dir, _replay_options(spark, time_basis="arrival"))


def window_preview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One visit and the leading section of each window, as the running stream shows its operator."""
    previews = replay_archive(spark, data_dir, _replay_options(spark, preview=True)).read(spark, "window_preview")
    return spark.createDataFrame([], REPORT_SCHEMAS["window_preview"]) if previews is None else previews


def kafka_log_source_job(spark: SparkSession, data_dir: str, settings: TopicSettings = LOG_TOPIC) -> DataFrame:
    """The messages of the topic that ``settings`` name, read as a stream from its archive and stored as received.

    With a live cluster the same settings give this stream from the brokers, through
    :func:`~forumpulse.sources.messages.kafka_messages`.
    """
    archive = exact_file_glob(table_path(data_dir, "log_messages"))
    stream = archived_messages(spark, archive, topic=settings.topic_name, streaming=True)
    target = scratch_path(spark, "topic-messages")
    query = (
        stream.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", scratch_path(spark, "topic-checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(stream.schema).parquet(target)


def visits_sql_view_job(spark: SparkSession, data_dir: str, length: str = "1 day") -> DataFrame:
    """The daily reports written in Spark SQL over temporary views of the facts and dimensions.

    The facts are stored first, so the three statements read them instead of parsing the log once each.
    """
    stored = write_table(facts(spark, data_dir, ()), "sql-facts")
    register_views(spark, stored, forum_sections(spark, data_dir), forum_posts(spark, data_dir), length)
    return sql_reports(spark)


def section_group_visits_job(spark: SparkSession, data_dir: str, length: str = "1 day") -> DataFrame:
    """Per window, section visits rolled up to each top-level section group: (time, group_id, group_name, sum).

    Visits to sections without a known top-level group stand under a NULL group, so sums add up.
    Section visits are counted per window and section id first, then joined to the
    section tree, so the roll-up touches one row per window and section.
    """
    counts = _counts(spark, data_dir, length, (SECTION,)).select("window", F.col("item").alias("section_id"), "sum")
    roots = section_roots(forum_sections(spark, data_dir))
    weights = title_weights(roots.withColumn("group", F.struct("root_fid", "root_name")), "fid", "group")
    rolled = attach_titles(counts, "section_id", weights, "group")
    return rolled.groupBy("window", "group").agg(F.sum("sum").alias("sum")).select(
        window_time().alias("time"),
        F.col("group.root_fid").alias("group_id"),
        F.col("group.root_name").alias("group_name"),
        F.col("sum").cast("bigint").alias("sum"),
    )


def crawler_share_job(spark: SparkSession, data_dir: str, length: str = "1 hour") -> DataFrame:
    """Per window, the busiest client address and its share of the window's content visits.

    A crawler-dominated window is one where a single address makes most visits; such
    windows distort the hot lists. Requests without content, which are booked to a placeholder
    address, don't count. Ties for the busiest address go to the smallest address (NULL last).
    Columns: time, top_client, top_visits, facts, share.
    """
    visits = with_window(fx.without_placeholders(facts(spark, data_dir)), length)
    counts = window_item_counts(visits, (CLIENT,)).withColumn("client_ip", F.col("item"))
    busiest = F.min(F.struct((-F.col("sum")).alias("n"), F.col("client_ip").isNull().alias("unknown"), "client_ip"))
    top = counts.groupBy("window").agg(busiest.alias("top"), F.sum("sum").alias("facts"))
    return top.select(
        window_time().alias("time"),
        F.col("top.client_ip").alias("top_client"),
        (-F.col("top.n")).alias("top_visits"),
        F.col("facts").cast("bigint").alias("facts"),
        F.round(-F.col("top.n") / F.col("facts"), 6).alias("share"),
    )


def hot_articles_per_section_job(spark: SparkSession, data_dir: str, length: str = "1 day") -> DataFrame:
    """Per window and section, the section's ten most-visited articles, for the owner of each board."""
    counts = _counts(spark, data_dir, length, (ARTICLE,))
    return rp.hot_articles_per_section_from(counts, forum_sections(spark, data_dir), forum_posts(spark, data_dir))


def client_sessions_job(spark: SparkSession, data_dir: str, gap: str = "30 minutes") -> DataFrame:
    """Each client's content visits grouped into sessions, to see who reads most and how much at a time."""
    return audience.client_sessions(facts(spark, data_dir), gap)


def next_articles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each article, the ten articles that most readers opened next, to link below it."""
    return audience.next_articles(facts(spark, data_dir), forum_posts(spark, data_dir))


def rising_articles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the ten articles whose visits grew most over the day before, to spot new topics."""
    return audience.rising_articles(facts(spark, data_dir), forum_posts(spark, data_dir))


def section_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and section, visits next to new threads and replies, to find boards that are read but silent."""
    return audience.section_activity(facts(spark, data_dir), *_dims(spark, data_dir))


def watermark_delay_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far facts lag behind the newest logged time, to choose the stream's watermark delay."""
    return audience.watermark_delay_profile(facts(spark, data_dir, ("arrival",)))


def hourly_failed_requests_job(spark: SparkSession, data_dir: str, length: str = "1 hour") -> DataFrame:
    """Per window and status class ('2xx' … '5xx'), parsed requests whose status is not 200.

    These are the requests the visit reports leave out (partial content, not-modified,
    missing pages, server errors). Requests whose logged time does not parse fall in
    no window. Columns: time, status_class, requests.
    """
    failed = fx.normalize_log_times(parsed_records(spark, data_dir).where(F.col("status") != "200"))
    status_class = F.concat(F.substring("status", 1, 1), F.lit("xx"))
    windowed = with_window(failed.select("event_ts", status_class.alias("status_class")), length)
    counts = windowed.groupBy("window", "status_class").agg(F.count(F.lit(1)).alias("requests"))
    return counts.select(window_time().alias("time"), "status_class", "requests")


# Stored summaries and comparisons over time ----------------------------------------------------


def report_rollups_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Hourly, daily and weekly reports from stored counts, after adding the messages not counted yet.

    ``store`` is the folder of the counts; runs that share one parse each message once.
    """
    counts = CountStore(store or scratch_path(spark, "visit-counts"))
    counts.extend(messages(spark, data_dir))
    return report_rollups(counts.counts(spark), *_dims(spark, data_dir))


def section_audience_overlap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated visitors of any two sections and those they share, from stored daily summaries."""
    summaries = visitors.visitor_summaries(facts(spark, data_dir), forum_sections(spark, data_dir))
    return visitors.audience_overlap(write_table(summaries, "section-visitors"))


def readers_who_reply_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per section, the share of readers who write in a thread within half an hour of viewing it."""
    return visitors.readers_who_reply(facts(spark, data_dir), forum_posts(spark, data_dir), read_table(spark, data_dir, "reply_log"))


def visitor_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the visitors first seen on each day, how many came back one day later, two days later and so on."""
    return visitors.visitor_retention(facts(spark, data_dir))


def section_response_sizes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour and section, the median and 99th percentile of response sizes, from stored mergeable summaries."""
    candidates = messages(spark, data_dir).where(fx.may_succeed(F.col("value").cast("string")))
    records = structure_access_log(message_log_lines(candidates))
    return requests.response_sizes(write_table(requests.size_summaries(records), "response-sizes"))


def broken_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links to missing pages with the page they stand on, to mend the most-followed first."""
    return requests.broken_links(records(spark, data_dir))


def search_arrivals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which search phrases bring readers to which articles."""
    candidates = messages(spark, data_dir).where(fx.may_succeed(F.col("value").cast("string")))
    return requests.search_arrivals(structure_access_log(message_log_lines(candidates)))


def log_delivery_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file, lines that never reached the topic and those that came too often; lost lines are written to a table."""
    counts = delivery.line_counts(log_files(spark, data_dir), archived_messages(spark, table_path(data_dir, "shipped_messages"), delivery.TOPIC))
    write_table(delivery.missing_lines(log_files(spark, data_dir), counts), "lines-to-resend")
    return delivery.delivery_audit(counts)


def unusual_hours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which a section, or the whole site, had far more or fewer visits than usual at that time of the week."""
    return trends.unusual_hours(read_table(spark, data_dir, "section_history"))


def traffic_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected hourly visits of every section for a week."""
    return trends.traffic_forecast(read_table(spark, data_dir, "section_history"))


def hot_now_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every full hour, the ten articles that are hot at that moment; visits fade with age."""
    return trends.hot_now(facts(spark, data_dir), forum_posts(spark, data_dir))
