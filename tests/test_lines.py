"""Hand-written access-log lines through structuring and fact building.

Every line below is made up for the test; each changes one part of a base line.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from forumpulse.operators.facts import split_requests, visit_facts
from forumpulse.operators.structure import structure_access_log

BASE = '10.0.0.1 - - [05/Mar/2024:10:00:01 +0800] "GET /f?tid=7 HTTP/1.1" 200 512 "-" "agent/1.0"'
BASE_FACT = ("10.0.0.1", "2024-03-05 10:00:01", "", "7")
PLACEHOLDER = ("0.0.0.0", "0000-00-00 00:00:00", "0", "0")
T0 = dt.datetime(2024, 3, 5, 10, 0, 1)


def variant(old, new):
    assert old in BASE
    return BASE.replace(old, new)


# (line, expected fact or None when dropped, expected event_ts)
CASES = {
    "base": (BASE, BASE_FACT, T0),
    "section": (variant("/f?tid=7", "/f?mod=forumdisplay&fid=3"), ("10.0.0.1", "2024-03-05 10:00:01", "3", ""), T0),
    "both ids": (
        variant("GET /f?tid=7", "POST /f?mod=forumdisplay&fid=3&tid=7"),
        ("10.0.0.1", "2024-03-05 10:00:01", "3", "7"),
        T0,
    ),
    "fid before mod": (variant("/f?tid=7", "/f?fid=3&mod=forumdisplay"), PLACEHOLDER, T0),
    "ptid": (variant("/f?tid=7", "/f?ptid=9&tid=7"), ("10.0.0.1", "2024-03-05 10:00:01", "", "9"), T0),
    "leading zeros": (variant("tid=7", "tid=007"), ("10.0.0.1", "2024-03-05 10:00:01", "", "007"), T0),
    "id only in referer": (variant('/f?tid=7 HTTP/1.1" 200 512 "-"', '/a.png HTTP/1.1" 200 512 "/f?tid=7"'), PLACEHOLDER, T0),
    "no protocol": (variant(" HTTP/1.1", ""), PLACEHOLDER, T0),
    "trailing space": (variant("HTTP/1.1", "HTTP/1.1 "), BASE_FACT, T0),
    "status 304": (variant(" 200 ", " 304 "), None, None),
    "size dash": (variant(" 512 ", " - "), BASE_FACT, T0),
    "no referer or agent": (BASE[: BASE.index(' "-"')], None, None),
    "host ::1": (variant("10.0.0.1", "::1"), (None, "2024-03-05 10:00:01", "", "7"), T0),
    "mapped ipv6": (variant("10.0.0.1", "::ffff:10.0.0.2"), ("10.0.0.2", "2024-03-05 10:00:01", "", "7"), T0),
    "other offset": (variant("+0800", "-0700"), BASE_FACT, T0),
    "no offset": (variant(" +0800]", "]"), PLACEHOLDER, None),
    "31 april": (variant("05/Mar", "31/Apr"), PLACEHOLDER, None),
    "bad month": (variant("Mar", "Xyz"), PLACEHOLDER, None),
    "lower-case month": (variant("Mar", "mar"), BASE_FACT, T0),
    "one-digit day": (variant("05/Mar", "5/Mar"), PLACEHOLDER, None),
    "extra field": (BASE + " 1234", BASE_FACT, T0),
    "overlong id": (
        variant("tid=7", "tid=99999999999999999999"),
        ("10.0.0.1", "2024-03-05 10:00:01", "", "99999999999999999999"),
        T0,
    ),
    "escaped quote in agent": (variant('"agent/1.0"', '"a\\"b"'), BASE_FACT, T0),
    "bare quote in request": (variant("/f?tid=7", '/f?tid=7"x'), None, None),
    "prefix junk": ("junk " + BASE, BASE_FACT, T0),
    "empty": ("", None, None),
    "null": (None, None, None),
}


@pytest.fixture(scope="module")
def results(spark):
    rows = [(name, line) for name, (line, _, _) in CASES.items()]
    lines = spark.createDataFrame(rows, "name STRING, line STRING")
    facts = visit_facts(structure_access_log(lines), ("name",)).collect()
    return {r["name"]: r for r in facts}


@pytest.mark.parametrize("name", list(CASES))
def test_line_case(results, name):
    _, expected, ts = CASES[name]
    if expected is None:
        assert name not in results
        return
    row = results[name]
    assert (row.client_ip, row.visit_time, row.section_id, row.article_id) == expected
    assert row.event_ts == ts


def test_record_fields_keep_escapes_and_brackets(spark):
    line = variant('"agent/1.0"', '"a\\"b"')
    rec = structure_access_log(spark.createDataFrame([(line,)], "line STRING")).first()
    assert rec.user_agent == 'a\\"b'
    assert rec.time_raw == "[05/Mar/2024:10:00:01 +0800]"
    assert rec.request == "GET /f?tid=7 HTTP/1.1"
    assert rec.ident == "-" and rec.remote_user == "-"
    assert rec.is_parsed


def test_unparsed_rows_have_null_fields(spark):
    recs = structure_access_log(spark.createDataFrame([("garbage",), (None,)], "line STRING")).collect()
    for rec in recs:
        assert rec.is_parsed is False
        assert all(rec[c] is None for c in ("client_ip", "time_raw", "request", "status", "user_agent"))


def test_split_requests_counts_empty_parts(spark):
    rows = [("GET  /a HTTP/1.1",), ("GET /a HTTP/1.1   ",), ("-",), ("GET /a",)]
    df = spark.createDataFrame(rows, "request STRING")
    got = [tuple(r) for r in split_requests(df).select("method", "uri", "protocol").collect()]
    assert got == [(None, None, None), ("GET", "/a", "HTTP/1.1"), (None, None, None), (None, None, None)]


def test_long_line_does_not_overflow_the_regex(spark):
    long_agent = "x" * 200_000 + '\\"' * 1000
    line = variant('"agent/1.0"', f'"{long_agent}"')
    rec = structure_access_log(spark.createDataFrame([(line,)], "line STRING")).first()
    assert rec.is_parsed and len(rec.user_agent) == len(long_agent)


def test_session_zone_does_not_move_times(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        line = variant("05/Mar/2024:10:00:01", "10/Mar/2024:02:30:00")
        fact = visit_facts(structure_access_log(spark.createDataFrame([(line,)], "line STRING")))
        row = fact.select("visit_time", F.unix_seconds("event_ts").alias("u")).first()
        assert row.visit_time == "2024-03-10 02:30:00"
        assert row.u == int(dt.datetime(2024, 3, 10, 2, 30, tzinfo=dt.timezone.utc).timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_success_prefilter_keeps_every_possible_fact(spark):
    from forumpulse.functions.logline import decode_message_value
    from forumpulse.operators.facts import facts_from_lines, may_succeed

    # Made-up messages: a line break inside the status mark, a plain success, and a 304.
    raw = [
        (1, bytearray(BASE.replace('" 200 ', '"\n 200 ').encode())),
        (2, bytearray(BASE.encode())),
        (3, bytearray(variant(" 200 ", " 304 ").encode())),
    ]
    df = spark.createDataFrame(raw, "id INT, value BINARY")
    kept = df.where(may_succeed(F.col("value").cast("string")))
    lines = kept.select("id", decode_message_value(F.col("value")).alias("line"))
    got = sorted(r.id for r in facts_from_lines(lines, ("id",), prefiltered=True).collect())
    full = df.select("id", decode_message_value(F.col("value")).alias("line"))
    assert got == sorted(r.id for r in visit_facts(structure_access_log(full), ("id",)).collect()) == [1, 2]
    assert sorted(r.id for r in kept.collect()) == [1, 2]


def test_long_lines_without_spaces_take_no_longer_than_their_length(spark):
    import time

    from forumpulse.functions.logline import split_line_fields

    # Made-up lines: a run of a million characters, alone and before a valid record.
    record = '1.2.3.4 - - [05/Mar/2024:00:00:01 +0800] "GET / HTTP/1.1" 200 5 "-" "agent"'
    lines = spark.createDataFrame([("x" * 1_000_000,), ("x" * 1_000_000 + " " + record,)], "line STRING")
    start = time.monotonic()
    sizes = [r[0] for r in lines.select(F.size(split_line_fields(F.col("line")))).collect()]
    assert sizes == [1, 9]
    assert time.monotonic() - start < 20
