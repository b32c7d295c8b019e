"""Sketch estimates against exact counts computed by DuckDB, within the promised error bounds."""

import collections
import math
import os

import pytest

from forumpulse import duckdb_sql, runs
from forumpulse.plans.approx import approx_hot_articles
from tests.compare import duckdb_for

HOURLY_ARTICLE_COUNTS_SQL = (
    duckdb_sql.MESSAGE_FACTS
    + ","
    + duckdb_sql._windowed(3600).strip("\n")
    + ","
    + duckdb_sql._hot_articles_body().strip("\n")
    + "\nSELECT time, article_id, subject, sum FROM art_counts"
)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_clients_within_five_percent(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = {r.time: (r.distinct_clients, r.facts) for r in runs.approx_distinct_clients_job(spark, d).collect()}
    want = {r[0]: (r[1], r[2]) for r in duckdb_for(d).sql(duckdb_sql.APPROX_DISTINCT_CLIENTS_SQL).fetchall()}
    assert got.keys() == want.keys()
    for time, (estimate, facts) in got.items():
        exact, exact_facts = want[time]
        assert facts == exact_facts
        assert abs(estimate - exact) <= math.ceil(0.05 * exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hot_article_estimates_within_bounds(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    exact = collections.defaultdict(dict)
    for time, article_id, subject, count in duckdb_for(d).sql(HOURLY_ARTICLE_COUNTS_SQL).fetchall():
        exact[time][(article_id, subject)] = count
    reported = collections.defaultdict(list)
    for r in runs.approx_hot_articles_job(spark, d).collect():
        reported[r.time].append(((r.article_id, r.subject), r.sum))
    assert set(reported) == set(exact)
    for time, counts in exact.items():
        n = sum(counts.values())
        tenth = sorted(counts.values(), reverse=True)[min(9, len(counts) - 1)]
        rows = reported[time]
        assert len(rows) == min(10, len(counts))
        for pair, estimate in rows:
            c = counts.get(pair, 0)
            assert c <= estimate <= c + 0.001 * n
            assert c >= tenth - 0.002 * n
        listed = {pair for pair, _ in rows}
        assert all(pair in listed for pair, c in counts.items() if c > tenth + 0.002 * n)


def test_evenly_spread_visits_still_fill_the_list(spark):
    visits = spark.range(60_000).selectExpr("CAST(id % 20000 AS STRING) AS article_id", "TIMESTAMP '2024-03-05 00:00:01' AS event_ts")
    posts = spark.range(20_000).selectExpr("id AS tid", "'title' AS subject")
    rows = approx_hot_articles(visits, posts).collect()
    assert len({r["article_id"] for r in rows}) == 10
    assert all(3 <= r["sum"] <= 63 for r in rows)
