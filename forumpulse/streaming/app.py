"""The continuous forum-traffic job, wired from one settings document.

Example settings (JSON)::

    {
      "topic": {"brokers": "kafka-1:9092,kafka-2:9092", "topic": "forum-access", "starting_offsets": "latest",
                "min_partitions": 64, "max_offsets_per_trigger": 5000000},
      "windows": {"length": "10 seconds", "slide": "10 seconds", "delay": "10 seconds",
                  "trigger": "5 seconds", "time_basis": "event", "shuffle_partitions": 64},
      "forum_db": {"url": "jdbc:mysql://db:3306/forum", "user": "reader", "password_env": "FORUM_DB_PASSWORD",
                   "ranges": 16},
      "report_db": {"url": "jdbc:mysql://db:3306/statistics", "user": "writer", "password_env": "STATS_DB_PASSWORD"},
      "checkpoint": "hdfs:///jobs/forum-traffic/checkpoint"
    }

Dimensions are re-read every micro-batch unless ``dimension_refresh_seconds`` asks for
a persisted copy refreshed at that interval. ``ranges`` is the number of parallel reads of the
post table; ``"preview": true`` in ``windows`` prints what each window holds. Passwords are
never written in the settings: ``password_env`` names an environment variable that holds it. A ``"archive"`` path in ``topic`` replays a Parquet archive of
the topic instead of subscribing to the brokers. Instead of ``report_db`` a ``report_folder`` keeps the report
history as Parquet. Run with ``python -m forumpulse.streaming.app settings.json``.
"""

from __future__ import annotations

import json
import logging
import os
import sys
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from forumpulse.settings import JdbcSettings
from forumpulse.sinks.history import FolderReportHistory, JdbcReportHistory
from forumpulse.sources import jdbc
from forumpulse.sources.messages import TopicSettings, archived_messages, kafka_messages, message_log_lines
from forumpulse.streaming.dimensions import RefreshingDimensions
from forumpulse.streaming.jobs import FactTotals, StreamOptions, start_report_stream

log = logging.getLogger(__name__)

# Column types of the report tables when the job creates them, so windows can be deleted by time.
# Ids are stored as logged, and a logged id may have any number of leading zeros.
REPORT_COLUMN_TYPES = {
    "hot_section": "section_id VARCHAR(4000), name VARCHAR(4000), time VARCHAR(19)",
    "hot_article": "article_id VARCHAR(4000), subject VARCHAR(4000), time VARCHAR(19)",
    "client_ip_access": "client_ip VARCHAR(255), time VARCHAR(19)",
    "window_preview": "time VARCHAR(19), client_ip VARCHAR(255), visit_time VARCHAR(19), section_id VARCHAR(4000), "
    "article_id VARCHAR(4000), top_section_id VARCHAR(4000), top_name VARCHAR(4000)",
}


@dataclass(frozen=True)
class ForumTrafficSettings:
    topic: TopicSettings
    options: StreamOptions
    forum_db: JdbcSettings
    checkpoint: str
    report_db: JdbcSettings | None = None
    report_folder: str | None = None
    dimension_refresh_seconds: float | None = None
    archive: str | None = None
    post_ranges: int = 8

    @staticmethod
    def from_mapping(doc: Mapping, environ: Mapping[str, str] = os.environ) -> ForumTrafficSettings:
        windows = doc.get("windows", {})
        length = windows.get("length", "10 seconds")
        slide = windows.get("slide", length)
        options = StreamOptions(
            length=length,
            slide=None if slide == length else slide,
            delay=windows.get("delay", "10 seconds"),
            trigger_interval=windows.get("trigger", "5 seconds") or None,
            time_basis=windows.get("time_basis", "event"),
            arrival_delay=windows.get("arrival_delay", "0 seconds"),
            top_k=int(windows.get("top_k", 10)),
            shuffle_partitions=windows.get("shuffle_partitions"),
            parse_partitions=windows.get("parse_partitions"),
            preview=windows.get("preview", False),
        )
        return ForumTrafficSettings(
            topic=TopicSettings(
                brokers=doc["topic"].get("brokers", ""),
                topic=doc["topic"]["topic"],
                starting_offsets=doc["topic"].get("starting_offsets", "earliest"),
                max_offsets_per_trigger=doc["topic"].get("max_offsets_per_trigger"),
                min_partitions=doc["topic"].get("min_partitions"),
            ),
            options=options,
            forum_db=_db(doc["forum_db"], environ),
            checkpoint=doc["checkpoint"],
            report_db=_db(doc["report_db"], environ) if "report_db" in doc else None,
            report_folder=doc.get("report_folder"),
            dimension_refresh_seconds=doc.get("dimension_refresh_seconds"),
            archive=doc["topic"].get("archive"),
            post_ranges=int(doc["forum_db"].get("ranges", 8)),
        )


def _db(entry: Mapping, environ: Mapping[str, str]) -> JdbcSettings:
    password = environ.get(entry["password_env"]) if "password_env" in entry else None
    return JdbcSettings(url=entry["url"], user=entry.get("user"), password=password, driver=entry.get("driver"))


def start_forum_traffic(spark: SparkSession, settings: ForumTrafficSettings, totals: FactTotals | None = None) -> StreamingQuery:
    """Subscribe to the log topic and publish the three reports per window.

    ``totals`` counts what the stream reads and what it discards as late; each late batch is also logged.
    """
    if settings.report_db is not None:
        history = JdbcReportHistory(settings.report_db, REPORT_COLUMN_TYPES)
    elif settings.report_folder:
        history = FolderReportHistory(settings.report_folder)
    else:
        raise ValueError("settings need report_db or report_folder")
    forum_db = settings.forum_db

    def dimensions(session: SparkSession):
        return jdbc.read_sections(session, forum_db), jdbc.read_posts(session, forum_db, num_partitions=settings.post_ranges)

    if settings.dimension_refresh_seconds:
        dimensions = RefreshingDimensions(dimensions, settings.dimension_refresh_seconds)

    log.info("starting forum traffic reports: topic=%s forum_db=%s", settings.topic.topic_name, forum_db)
    if settings.archive:
        messages = archived_messages(spark, settings.archive, topic=settings.topic.topic, streaming=True)
    else:
        messages = kafka_messages(spark, settings.topic)
    lines = message_log_lines(messages)
    spark.streams.addListener(totals or FactTotals())
    return start_report_stream(lines, dimensions, history, settings.checkpoint, settings.options, "forum_traffic")


def main(argv: list[str]) -> None:
    with open(argv[1]) as fh:
        settings = ForumTrafficSettings.from_mapping(json.load(fh))
    spark = SparkSession.builder.appName("forum_traffic").getOrCreate()
    start_forum_traffic(spark, settings).awaitTermination()


if __name__ == "__main__":
    main(sys.argv)
