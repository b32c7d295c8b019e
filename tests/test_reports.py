"""Joins, ranking and windows on small hand-built facts, with hand-worked expectations."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from forumpulse.operators.ranking import number_within_groups
from forumpulse.operators.windows import gapped_windows, sliding_windows, tumbling_windows
from forumpulse.plans import reports as rp

FACT_SCHEMA = "client_ip STRING, visit_time STRING, section_id STRING, article_id STRING, event_ts TIMESTAMP"
DAY = rp.ReportOptions(length="1 day")


def at(second):
    return dt.datetime(2024, 3, 5, 0, 0, second)


def facts(spark, rows):
    return spark.createDataFrame(rows, FACT_SCHEMA)


def test_post_rows_multiply_visits(spark):
    f = facts(spark, [("10.0.0.1", "x", "", "7", at(1))] * 3)
    posts = spark.createDataFrame([(7, "A"), (7, "A"), (7, "")], "tid BIGINT, subject STRING")
    got = {(r.article_id, r.subject, r.sum) for r in rp.hot_articles(f, posts, DAY).collect()}
    assert got == {("7", "A", 6), ("7", "", 3)}


def test_distinct_titles_count_each_visit_once_per_title(spark):
    f = facts(spark, [("10.0.0.1", "x", "", "7", at(1))] * 3)
    posts = spark.createDataFrame([(7, "A"), (7, "A"), (7, "")], "tid BIGINT, subject STRING")
    opts = rp.ReportOptions(length="1 day", distinct_titles=True)
    got = {(r.article_id, r.subject, r.sum) for r in rp.hot_articles(f, posts, opts).collect()}
    assert got == {("7", "A", 3), ("7", "", 3)}


def test_placeholder_section_zero_is_counted(spark):
    f = facts(spark, [("0.0.0.0", "0000-00-00 00:00:00", "0", "0", at(1))] * 2)
    sections = spark.createDataFrame([(0, "Root")], "fid BIGINT, name STRING")
    got = [(r.section_id, r.name, r.sum) for r in rp.hot_sections(f, sections, DAY).collect()]
    assert got == [("0", "Root", 2)]


def test_ties_break_by_id_text_then_unknown_ids_take_no_rank(spark):
    rows = [("10.0.0.1", "x", "", str(i), at(1)) for i in range(1, 13)]
    rows += [("10.0.0.2", "x", "", "999", at(2))] * 50
    f = facts(spark, rows)
    posts = spark.createDataFrame([(i, f"t{i}") for i in range(1, 13)], "tid BIGINT, subject STRING")
    got = [r.article_id for r in rp.hot_articles(f, posts, DAY).orderBy(F.col("sum").desc(), "article_id").collect()]
    assert got == ["1", "10", "11", "12", "2", "3", "4", "5", "6", "7"]
    total = sum(r.sum for r in rp.client_activity(f, DAY).collect())
    assert total == 62


def test_leading_zero_ids_join_but_stay_separate(spark):
    f = facts(spark, [("10.0.0.1", "x", "7", "", at(1)), ("10.0.0.1", "x", "007", "", at(2))])
    sections = spark.createDataFrame([(7, "Seven")], "fid BIGINT, name STRING")
    got = {(r.section_id, r.name, r.sum) for r in rp.hot_sections(f, sections, DAY).collect()}
    assert got == {("7", "Seven", 1), ("007", "Seven", 1)}


def test_overlong_and_empty_ids_match_nothing(spark):
    f = facts(spark, [("10.0.0.1", "x", "99999999999999999999", "", at(1))])
    sections = spark.createDataFrame([(-1, "x")], "fid BIGINT, name STRING")
    assert rp.hot_sections(f, sections, DAY).count() == 0


@pytest.fixture
def four_visits(spark):
    return facts(spark, [("10.0.0.1", "x", "", "1", dt.datetime(1970, 1, 1, 0, 0, s)) for s in (1, 6, 10, 14)])


def ends(df):
    return sorted(int(r.window_end.replace(tzinfo=dt.timezone.utc).timestamp()) for r in df.collect())


def test_tumbling_windows(four_visits):
    assert ends(tumbling_windows(four_visits, "10 seconds")) == [10, 10, 20, 20]


def test_sliding_windows(four_visits):
    got = ends(sliding_windows(four_visits, "10 seconds", "5 seconds"))
    assert {e: got.count(e) for e in set(got)} == {5: 1, 10: 2, 15: 3, 20: 2}


def test_gapped_windows(four_visits):
    rows = gapped_windows(four_visits, "5 seconds", "10 seconds").collect()
    assert len(rows) == 1 and rows[0].event_ts.second == 6 and rows[0].window_end.second == 10


def test_sliding_reports_count_each_fact_twice(spark, four_visits):
    opts = rp.ReportOptions(length="10 seconds", slide="5 seconds")
    assert sum(r.sum for r in rp.client_activity(four_visits, opts).collect()) == 8


def test_empty_input_gives_no_rows(spark):
    f = facts(spark, [])
    sections = spark.createDataFrame([(1, "a")], "fid BIGINT, name STRING")
    posts = spark.createDataFrame([(1, "a")], "tid BIGINT, subject STRING")
    assert rp.forum_reports(f, sections, posts).count() == 0


def test_facts_without_time_fall_in_no_window(spark):
    f = facts(spark, [("0.0.0.0", "0000-00-00 00:00:00", "0", "0", None)])
    assert rp.client_activity(f, DAY).count() == 0


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_numbering_spans_partitions(spark, coalesce):
    rows = [("w1", f"c{i:04d}", i % 7) for i in range(3000)] + [("w2", None, 5), ("w2", "a", 5)]
    df = spark.createDataFrame(rows, "time STRING, client_ip STRING, sum BIGINT")
    order = [F.col("sum").desc(), F.col("client_ip").asc_nulls_last()]
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    previous = spark.conf.get(key)
    spark.conf.set(key, coalesce)
    try:
        numbered = number_within_groups(df, "time", order)
        got = numbered.collect()
        parts = numbered.select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.set(key, previous)
    if coalesce == "false":
        assert parts > 1
    expected = {}
    for t in ("w1", "w2"):
        ranked = sorted((r for r in rows if r[0] == t), key=lambda r: (-r[2], r[1] is None, r[1] or ""))
        for pos, r in enumerate(ranked, start=1):
            expected[(r[0], r[1])] = pos
    assert {(r.time, r.client_ip): r.position for r in got} == expected


def test_section_roots_follow_parents_to_the_top(spark):
    from forumpulse.operators.hierarchy import section_roots

    rows = [
        (1, 0, "Group A"),
        (2, 1, "Forum"),
        (3, 2, "Sub"),
        (4, 0, "Group B"),
        (5, 99, "Orphan"),
        (6, 7, "Loop one"),
        (7, 6, "Loop two"),
        (8, 5, "Below the orphan"),
        *((i, i - 1, f"Level {i - 19}") for i in range(21, 32)),
        (20, 4, "Level 1"),
    ]
    sections = spark.createDataFrame(rows, "fid BIGINT, fup BIGINT, name STRING")
    got = {(r.fid, r.root_fid, r.root_name) for r in section_roots(sections).collect()}
    deep = {(i, 4, "Group B") for i in range(20, 32)}
    lost = {(i, None, None) for i in (5, 6, 7, 8)}
    assert got == {(1, 1, "Group A"), (2, 1, "Group A"), (3, 1, "Group A"), (4, 4, "Group B")} | deep | lost


def test_group_visits_add_up_to_section_visits(spark, sf01):
    from forumpulse import runs

    total = F.sum("sum")
    grouped = runs.section_group_visits_job(spark, sf01).agg(total).first()[0]
    assert grouped == runs.section_counts_job(spark, sf01).agg(total).first()[0]


def test_busiest_client_is_never_the_placeholder(spark, sf01):
    from forumpulse import runs

    shares = runs.crawler_share_job(spark, sf01)
    assert shares.where("top_client = '0.0.0.0'").isEmpty()
    assert shares.where("share <= 0 OR share > 1 OR top_visits > facts").isEmpty()


def test_hot_articles_of_a_section_rank_ties_and_keep_unknown_sections(spark):
    from forumpulse.operators.counts import ARTICLE

    f = facts(spark, [("10.0.0.1", "x", "", a, at(1)) for a in ("7", "7", "8", "9", "07")])
    posts = [(7, 1, "A"), (8, 1, "B"), (9, 2, "C"), (7, 1, "A")]
    posts = spark.createDataFrame(posts, "tid BIGINT, fid BIGINT, subject STRING")
    sections = spark.createDataFrame([(1, "News")], "fid BIGINT, name STRING")
    counts = rp.window_counts(f, DAY, (ARTICLE,))
    got = [tuple(r)[1:] for r in rp.hot_articles_per_section_from(counts, sections, posts, k=2).collect()]
    assert sorted(got) == [(1, "News", "07", "A", 2), (1, "News", "7", "A", 4), (2, None, "9", "C", 1)]
