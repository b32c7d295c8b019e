"""From access records to visit facts: request parts, times, content ids and the placeholder rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumpulse.functions.request import article_id, request_part, section_id
from forumpulse.functions.times import (
    APACHE_TIME_FORMAT,
    VISIT_TIME_FORMAT,
    bracketed_time_text,
    utc_clock_text,
    wall_clock_timestamp,
)
from forumpulse.operators.structure import structure_access_log, successful_requests

# The fact that stands for a successful request without a usable time or content id.
PLACEHOLDER_CLIENT_IP = "0.0.0.0"
PLACEHOLDER_VISIT_TIME = "0000-00-00 00:00:00"
PLACEHOLDER_ID = "0"


# Every line whose record has status 200 holds this text: the request's closing quote,
# a space, the status and a space. Lines without it cannot become facts.
SUCCESS_MARK = '" 200 '


def may_succeed(text: Column) -> Column:
    """False only for text that cannot hold a status-200 record, before or after cleaning.

    Text without CR or LF is unchanged by cleaning, so the mark decides; text with
    them is kept, since removing a line break could complete the mark.
    """
    return (F.instr(text, SUCCESS_MARK) > 0) | (F.instr(text, "\r") > 0) | (F.instr(text, "\n") > 0)


def facts_from_lines(
    lines: DataFrame, keep: tuple[str, ...] = (), line_col: str = "line", prefiltered: bool = False
) -> DataFrame:
    """Visit facts straight from cleaned lines, skipping the regex for lines that cannot succeed.

    The byte search for :data:`SUCCESS_MARK` is a necessary condition of a status-200
    record, so dropping lines without it changes no fact and spares the line regex
    for every other line. ``prefiltered`` says the caller already applied
    :func:`may_succeed` to the raw text, which is cheaper as it needs no cleaning.
    """
    possible = lines if prefiltered else lines.where(F.instr(F.col(line_col), SUCCESS_MARK) > 0)
    return visit_facts(structure_access_log(possible, line_col), keep)


def split_requests(records: DataFrame) -> DataFrame:
    """Add method, uri and protocol when the request splits into exactly three parts."""
    req = F.col("request")
    return records.select(
        "*",
        request_part(req, 0).alias("method"),
        request_part(req, 1).alias("uri"),
        request_part(req, 2).alias("protocol"),
    )


def normalize_log_times(
    records: DataFrame,
    in_fmt: str = APACHE_TIME_FORMAT,
    out_fmt: str = VISIT_TIME_FORMAT,
) -> DataFrame:
    """Add ``event_ts`` (logged wall clock on the UTC clock, offset ignored) and ``visit_time`` text."""
    ts = wall_clock_timestamp(bracketed_time_text(F.col("time_raw")), in_fmt)
    return records.withColumn("event_ts", ts).withColumn("visit_time", utc_clock_text(F.col("event_ts"), out_fmt))


def tag_section_ids(requests: DataFrame) -> DataFrame:
    """Add ``section_id``: digits after 'forumdisplay&fid=' in the URI, else ''."""
    return requests.withColumn("section_id", section_id(F.col("uri")))


def tag_article_ids(requests: DataFrame) -> DataFrame:
    """Add ``article_id``: digits after 'tid=' in the URI, else ''."""
    return requests.withColumn("article_id", article_id(F.col("uri")))


def is_placeholder(event_ts: Column, sec_id: Column, art_id: Column) -> Column:
    """True when a successful request has no time or neither content id."""
    return event_ts.isNull() | ((sec_id == "") & (art_id == ""))


def derive_facts(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The fact columns for every record, without filtering on status (see :func:`visit_facts`).

    Each step's columns come out of a one-row ``inline``, so later filters on the
    ids cannot be pushed into, and copy, the time and placeholder expressions.
    """
    carried = [F.col(c) for c in keep]
    uri = request_part(F.col("request"), 1)
    derived = records.select(
        *carried,
        F.inline(
            F.array(
                F.struct(
                    F.col("client_ip").alias("client_ip"),
                    wall_clock_timestamp(bracketed_time_text(F.col("time_raw"))).alias("event_ts"),
                    section_id(uri).alias("section_id"),
                    article_id(uri).alias("article_id"),
                )
            )
        ),
    )
    blank = is_placeholder(F.col("event_ts"), F.col("section_id"), F.col("article_id"))
    fields = F.struct(
        F.when(blank, F.lit(PLACEHOLDER_CLIENT_IP)).otherwise(F.col("client_ip")).alias("client_ip"),
        F.when(blank, F.lit(PLACEHOLDER_VISIT_TIME)).otherwise(utc_clock_text(F.col("event_ts"))).alias("visit_time"),
        F.when(blank, F.lit(PLACEHOLDER_ID)).otherwise(F.col("section_id")).alias("section_id"),
        F.when(blank, F.lit(PLACEHOLDER_ID)).otherwise(F.col("article_id")).alias("article_id"),
        F.col("event_ts").alias("event_ts"),
        blank.alias("is_placeholder"),
    )
    return derived.select(*carried, F.inline(F.array(fields)))


def visit_facts(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One fact per parsed, status-200 record: client_ip, visit_time, section_id, article_id, event_ts.

    A record without a time, or with neither content id, becomes the placeholder fact
    ('0.0.0.0', '0000-00-00 00:00:00', '0', '0') that still carries the parsed
    ``event_ts`` (NULL when the time failed), so it keeps its event-time window.
    ``keep`` names input columns (positions, arrival time) carried along in front.
    ``is_placeholder`` is added for callers that want to leave such facts out.
    """
    return derive_facts(successful_requests(records), keep)


def without_placeholders(facts: DataFrame) -> DataFrame:
    """Drop placeholder facts, so non-content traffic is not booked to 0.0.0.0 or id 0."""
    return facts.where(~F.col("is_placeholder"))


def section_visits(facts: DataFrame) -> DataFrame:
    """Facts that carry a section id (placeholders, with id '0', included)."""
    return facts.where(F.col("section_id") != "")


def article_visits(facts: DataFrame) -> DataFrame:
    """Facts that carry an article id (placeholders included)."""
    return facts.where(F.col("article_id") != "")


def content_visits(facts: DataFrame) -> DataFrame:
    """Facts that carry a section id or an article id, each fact once."""
    return facts.where((F.col("section_id") != "") | (F.col("article_id") != ""))
