"""The report stream: equal to batch on closed windows, restartable, and replacing retried windows."""

import os
import tempfile
import uuid
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from forumpulse import runs
from forumpulse.operators.windows import window_time, with_window
from forumpulse.plans import reports as rp
from forumpulse.sources.messages import archived_messages, message_log_lines
from forumpulse.sources.tables import forum_posts, forum_sections
from forumpulse.streaming.jobs import StreamOptions, start_report_stream


def split_archive(src, folder, parts):
    """Copy the message table into ``parts`` files in arrival order, older files first."""
    table = pq.read_table(src).sort_by("timestamp")
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        paths.append(path)
    return paths


def dims(data_dir):
    return lambda spark: (forum_sections(spark, data_dir), forum_posts(spark, data_dir))


def batch_reports(spark, data_dir, last_end):
    reports = rp.forum_reports(runs.facts(spark, data_dir), *dims(data_dir)(spark), rp.ReportOptions())
    return Counter(tuple(r) for r in reports.where(F.col("time") <= last_end).collect())


@pytest.fixture(scope="module")
def staged(sf001):
    incoming = tempfile.mkdtemp(prefix="forumpulse-incoming-")
    archive = tempfile.mkdtemp(prefix="forumpulse-archive-")
    parts = split_archive(os.path.join(sf001, "log_messages.parquet"), archive, 4)
    return incoming, archive, parts


def run_once(spark, source, data_dir, history, checkpoint, **opts):
    stream = message_log_lines(archived_messages(spark, source, streaming=True, max_files_per_trigger=1))
    query = start_report_stream(stream, dims(data_dir), history, checkpoint, StreamOptions(trigger_interval=None, **opts))
    query.awaitTermination()
    return query


def test_preview_shows_a_visit_and_the_leading_section_of_each_window(spark, sf001, capsys):
    rows = runs.window_preview_job(spark, sf001).collect()
    printed = capsys.readouterr().out
    visits = {}
    windowed = with_window(runs.facts(spark, sf001), "10 seconds")
    for r in windowed.select(window_time().alias("time"), "client_ip", "visit_time", "section_id", "article_id").collect():
        visits.setdefault(r.time, set()).add(tuple(r)[1:])
    last = max(r.time for r in rows)
    assert sorted(r.time for r in rows) == sorted(t for t in visits if t <= last)
    assert all(tuple(r)[1:5] in visits[r.time] for r in rows)
    first = {}
    for r in sorted(runs.hot_sections_job(spark, sf001).collect(), key=lambda r: (-r.sum, r.section_id, r.name)):
        first.setdefault(r.time, (r.section_id, r.name, r.sum))
    assert {r.time: tuple(r)[5:] for r in rows} == {r.time: first.get(r.time, (None, None, None)) for r in rows}
    assert all(r.time in printed for r in rows)


def test_arrival_stream_reports_every_fact_in_a_closed_window(spark, data_root):
    for name in ("sf0.001", "odd"):
        folder = os.path.join(data_root, name)
        latest = archived_messages(spark, os.path.join(folder, "log_messages.parquet")).where("value IS NOT NULL").agg(F.max("timestamp")).first()[0]
        end = F.window("arrival", "10 seconds")["end"]
        closed = runs.facts(spark, folder, keep=("arrival",)).where(end <= F.lit(latest)).count()
        reports = runs.forum_traffic_arrival_stream_job(spark, folder).where("report = 'client_ip_access'")
        assert reports.agg(F.sum("sum")).first()[0] == closed


def test_sliding_stream_equals_batch_on_closed_windows(spark, sf001):
    got = Counter(tuple(r) for r in runs.forum_traffic_sliding_stream_job(spark, sf001).collect())
    last = max(row[4] for row in got)
    batch = runs.sliding_forum_reports_job(spark, sf001).where(F.col("time") <= last)
    assert got == Counter(tuple(r) for r in batch.collect())


def test_refreshing_dimensions_reread_only_after_the_interval(spark):
    from forumpulse.streaming.dimensions import RefreshingDimensions

    reads = []
    now = [0.0]

    def load(session):
        reads.append(now[0])
        sections = session.createDataFrame([(len(reads), "s")], "fid BIGINT, name STRING")
        posts = session.createDataFrame([(1, "p")], "tid BIGINT, subject STRING")
        return sections, posts

    loader = RefreshingDimensions(load, refresh_seconds=60, clock=lambda: now[0])
    first = loader(spark)
    now[0] = 30.0
    assert loader(spark) is first and len(reads) == 1
    now[0] = 61.0
    second = loader(spark)
    assert second is not first and len(reads) == 2
    assert second[0].first().fid == 2
