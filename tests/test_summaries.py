"""Stored counts and summaries, and reports that are estimated or ranked without computing every score."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict
from urllib.parse import unquote_to_bytes

import pytest
from pyspark.sql import functions as F

from forumpulse import duckdb_sql, runs
from forumpulse.operators.counts import window_item_counts
from forumpulse.operators.windows import with_window
from forumpulse.plans import delivery, requests, trends, visitors
from forumpulse.plans.reports import ReportOptions, window_counts
from forumpulse.plans.rollups import CountStore, offset_ranges
from forumpulse.sources.tables import log_files, read_table
from tests.compare import duckdb_for


@pytest.fixture(scope="module")
def con01(sf01):
    return duckdb_for(sf01)


@pytest.mark.parametrize(("length", "slide"), [("30 seconds", "20 seconds"), ("1 minute", "10 seconds"), ("1 hour", "25 minutes")])
def test_panes_add_up_to_overlapping_windows(spark, sf001, length, slide):
    facts = runs.facts(spark, sf001).persist()
    counts = window_counts(facts, ReportOptions(length=length, slide=slide))
    direct = window_item_counts(with_window(facts, length, slide))
    assert counts.dtypes == direct.dtypes
    assert Counter(map(str, counts.collect())) == Counter(map(str, direct.collect()))


def totals(counts):
    rows = counts.groupBy("window", "kind", "item").agg(F.sum("sum").alias("n")).collect()
    return {(r.window.start, r.kind, r.item): r.n for r in rows}


def test_runs_count_every_message_once(spark, sf001, tmp_path):
    """Runs overlap, come out of order, leave gaps in the offsets, and one fails halfway."""
    messages = runs.messages(spark, sf001)
    whole = CountStore(str(tmp_path / "whole"))
    whole.extend(messages)
    store = CountStore(str(tmp_path / "parts"))
    store.extend(messages.where("offset % 3 = 1").union(messages.where("offset % 30 = 1")))
    offsets = tmp_path / "parts" / "offsets"
    store.extend(messages.where("offset % 3 = 0"))
    failed = max(offsets.glob("version=*"))
    failed.rename(tmp_path / "lost")
    assert totals(store.counts(spark)) != totals(whole.counts(spark))
    for part in (messages.where("offset % 3 < 2 AND partition < 5"), messages, messages):
        store.extend(part)
    assert totals(store.counts(spark)) == totals(whole.counts(spark))
    assert store.unread(messages).count() == 0


def test_no_task_orders_all_offsets(spark):
    """Offsets are ordered in many tasks; only the ranges found come together in one."""
    ids = spark.range(0, 3_000_000, 100_000)
    near = F.explode(F.array(*(F.col("id") + i for i in (0, 1, 2, 5)))).alias("offset")
    ranges = offset_ranges(ids.select(F.lit("log").alias("topic"), F.lit(0).alias("partition"), near))
    plan = ranges._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Exchange") < plan.index("Window")
    assert ranges.rdd.getNumPartitions() == 1
    found = {(r.block, r.first, r.last) for r in ranges.select("block", "first", "last").collect()}
    starts = range(0, 3_000_000, 100_000)
    assert found == {(n // 1_000_000, n + a, n + b) for n in starts for a, b in ((0, 2), (5, 5))}


def test_empty_store(spark, tmp_path):
    assert CountStore(str(tmp_path / "none")).counts(spark).count() == 0


def test_audience_overlap_is_within_its_error(spark, sf01, con01):
    exact = {r[:2]: r[2:] for r in con01.sql(duckdb_sql.SECTION_VISITORS_SQL).fetchall()}
    found = {tuple(r)[:2]: tuple(r)[2:] for r in runs.section_audience_overlap_job(spark, sf01).collect()}
    assert found.keys() == exact.keys()
    for pair, (a, b, total, shared) in exact.items():
        allowed = [math.ceil(0.05 * n) for n in (a, b, total, total)]
        assert all(abs(x - y) <= n for x, y, n in zip(found[pair], (a, b, total, shared), allowed))


def test_any_span_of_days_from_stored_summaries(spark):
    visit = lambda ip, fid, day: (ip, str(fid), "", dt.datetime(2026, 3, day, 12), False)
    rows = [visit(f"10.0.0.{i}", fid, day) for fid, day, ips in ((1, 1, range(9)), (1, 2, range(5, 20)), (2, 2, range(18, 30))) for i in ips]
    facts = spark.createDataFrame(rows, "client_ip string, section_id string, article_id string, event_ts timestamp, is_placeholder boolean")
    summaries = visitors.visitor_summaries(facts, spark.createDataFrame([(1,), (2,), (3,)], "fid long"))
    assert [tuple(r) for r in visitors.audience_overlap(summaries).collect()] == [(1, 2, 20, 12, 30, 2)]
    second = dt.date(2026, 3, 2)
    assert [tuple(r) for r in visitors.audience_overlap(summaries, second, second).collect()] == [(1, 2, 15, 12, 25, 2)]
    assert visitors.audience_overlap(summaries, last_day=dt.date(2026, 3, 1)).count() == 0


def in_rank(sizes, value, q):
    """Whether ``value`` stands within a hundredth of all places around ``q``."""
    n = len(sizes)
    low, high = max(1, math.floor((q - 0.01) * n)), min(n, math.ceil((q + 0.01) * n))
    return value in sizes[low - 1 : high]


def test_response_sizes_are_within_their_rank_error(spark, sf01, con01):
    exact = {r[:2]: [n for n in r[2] if n is not None] for r in con01.sql(duckdb_sql.RESPONSE_SIZES_SQL).fetchall()}
    found = {(r.time, r.section_id): r for r in runs.section_response_sizes_job(spark, sf01).collect()}
    assert found.keys() == {key for key, sizes in exact.items() if sizes}
    for key, row in found.items():
        assert row.responses == len(exact[key])
        assert in_rank(exact[key], row.median, 0.5) and in_rank(exact[key], row.p99, 0.99)


def test_merged_size_summaries_keep_their_error(spark, sf01, con01):
    whole = defaultdict(list)
    for time, section, sizes in con01.sql(duckdb_sql.RESPONSE_SIZES_SQL).fetchall():
        whole[section] += [n for n in sizes if n is not None]
    summaries = requests.size_summaries(runs.records(spark, sf01))
    for row in requests.response_sizes(summaries, "36500 days").collect():
        sizes = sorted(whole[row.section_id])
        assert row.responses == len(sizes) and in_rank(sizes, row.median, 0.5) and in_rank(sizes, row.p99, 0.99)


def test_hot_now_against_every_score(spark, sf01, con01):
    scores = defaultdict(list)
    for time, tid, score in con01.sql(duckdb_sql.ARTICLE_SCORES_SQL).fetchall():
        scores[time].append((score, tid))
    lists = defaultdict(list)
    for row in sorted(runs.hot_now_job(spark, sf01).collect(), key=lambda r: (r.time, r.rank)):
        lists[row.time].append(row)
    shown = {time for time, found in scores.items() if max(found)[0] > 6e-7}
    assert shown <= lists.keys() <= scores.keys()
    for time, rows in lists.items():
        best = sorted(((-round(score, 6), tid, score) for score, tid in scores[time]))[:10]
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
        assert all(abs(r.score + want[0]) < 2e-6 for r, want in zip(rows, best))
        known = {tid: score for score, tid in scores[time]}
        assert all(abs(known[r.tid] - r.score) < 1e-6 for r in rows)
        assert len(rows) == min(10, sum(score >= 5e-7 for score, _ in scores[time]))


def test_hot_now_over_years(spark):
    """An article read once fades away, however long the log is."""
    rows = [("1", dt.datetime(2020, 1, 1, 0, 30)), ("2", dt.datetime(2020, 1, 1, 6, 30)), ("1", dt.datetime(2026, 1, 1, 0, 0))]
    facts = spark.createDataFrame([("x", a, t, False) for a, t in rows], "client_ip string, article_id string, event_ts timestamp, is_placeholder boolean")
    posts = spark.createDataFrame([(1,), (2,)], "tid long")
    found = {(r.time, r.rank): (r.tid, r.score) for r in trends.hot_now(facts, posts).collect()}
    assert found["2020-01-01 01:00:00", 1] == (1, round(2 ** (-0.5 / 6), 6))
    assert found["2020-01-01 07:00:00", 1] == (2, round(2 ** (-0.5 / 6), 6))
    assert found["2020-01-01 07:00:00", 2] == (1, round(2 ** (-6.5 / 6), 6))
    assert found["2026-01-01 00:00:00", 1] == (1, 1.0)
    assert 240 < len(found) < 260


def test_forecast_beats_the_week_before(spark, data_root):
    history = read_table(spark, os.path.join(data_root, "sf0.1"), "section_history")
    actual = {(r.section_id, r["at"]): r.visits for r in trends.hourly_visits(history).collect()}
    errors = [0, 0]
    for row in trends.traffic_forecast(history).collect():
        at = int(row.hour.replace(tzinfo=dt.timezone.utc).timestamp()) // 3600
        visits = actual.get((row.section_id, at), 0)
        errors[0] += abs(row.forecast - visits)
        errors[1] += abs(actual.get((row.section_id, at - 168), 0) - visits)
    assert errors[0] <= 0.85 * errors[1]


def test_empty_history(spark):
    history = spark.createDataFrame([], "node string, section_id long, hour timestamp, visits long")
    assert trends.traffic_forecast(history).count() == trends.unusual_hours(history).count() == 0


def plain_phrase(referer):
    """The decoded search phrase of a referer, or None."""
    if "?" not in referer:
        return None
    given = [p[2:] for p in referer.split("?", 1)[1].split("#")[0].split("&") if p.startswith("q=")]
    hexadecimal = set("0123456789abcdefABCDEF")
    if not given or any(len(p) < 2 or not set(p[:2]) <= hexadecimal for p in given[0].split("%")[1:]):
        return None
    try:
        return unquote_to_bytes(given[0].replace("+", " ")).decode().strip(" ") or None
    except UnicodeDecodeError:
        return None


def test_search_phrases(spark, sf01):
    made_up = ["a+b%20", "%e4%bd%A0", "%zz", "100%", "%E4%BD", "", "+", "x%2", "%3Cb%3E&q=2", "a#b", "%F0%9F%99%82?", "é%C3%A9"]
    rows = [(f"https://s.example/?x=1&q={q}", "200", True, "GET /t?tid=07 HTTP/1.1") for q in made_up]
    rows += [("https://s.example/", "200", True, "GET /t?tid=7 HTTP/1.1"), ("https://s.example/?q=a", "404", True, "GET /t?tid=7 HTTP/1.1")]
    records = spark.createDataFrame(rows, "referer string, status string, is_parsed boolean, request string")
    found = Counter({(r.phrase, r.tid): r.visits for r in requests.search_arrivals(records).collect()})
    assert found == Counter((phrase, 7) for phrase in map(plain_phrase, (r[0] for r in rows[:-1])) if phrase)
    logged = runs.structure_access_log_job(spark, sf01).where("is_parsed AND status = '200'").select("referer", "request").collect()
    phrases = Counter(p for r in logged if len(r.request.rstrip(" ").split(" ")) == 3 and "tid=" in r.request.split(" ")[1] and (p := plain_phrase(r.referer)))
    listed = Counter()
    for row in runs.search_arrivals_job(spark, sf01).collect():
        listed[row.phrase] += row.visits
    assert listed == phrases


def test_lost_lines_are_written_to_be_sent_again(spark, sf01):
    files = log_files(spark, sf01)
    shipped = read_table(spark, sf01, "shipped_messages").where(F.col("topic") == delivery.TOPIC)
    counts = delivery.line_counts(files, shipped)
    again = delivery.missing_lines(files, counts)
    assert again.count() == delivery.delivery_audit(counts).agg(F.sum("missing")).first()[0] > 0
    resent = shipped.select("key", "value").union(again.select(F.col("file_path").cast("binary"), F.col("line").cast("binary")))
    assert delivery.delivery_audit(delivery.line_counts(files, resent)).agg(F.sum("missing")).first()[0] == 0


def test_only_the_named_topic_is_read(spark, sf001, tmp_path):
    messages = runs.messages(spark, sf001).limit(50)
    other = messages.withColumn("topic", F.lit("error-log"))
    messages.union(other).coalesce(1).write.parquet(str(tmp_path / "archive"))
    (next((tmp_path / "archive").glob("*.parquet"))).rename(tmp_path / "log_messages.parquet")
    found = runs.kafka_log_source_job(spark, str(tmp_path))
    assert found.count() == 50 and {r.topic for r in found.select("topic").distinct().collect()} == {runs.LOG_TOPIC.topic_name}
