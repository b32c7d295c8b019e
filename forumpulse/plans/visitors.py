"""Who visits which section, who comes back and who writes: reports on different visitors, by client address.

All take visit facts; placeholders and facts without an address are left out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumpulse.functions.request import numeric_id
from forumpulse.operators.facts import without_placeholders
from forumpulse.operators.windows import interval
from forumpulse.scratch import checkpointed

# Log2 of the entries that a summary of visitors keeps: estimates err by about 0.8 %, and few visitors are counted exactly.
SUMMARY_LG_ENTRIES = 14


def _named_visits(facts: DataFrame) -> DataFrame:
    return without_placeholders(facts).where(F.col("client_ip").isNotNull())


def visitor_summaries(facts: DataFrame, sections: DataFrame) -> DataFrame:
    """One mergeable summary of a section's visitors per day: (day, fid, visitors)."""
    visits = _named_visits(facts).select(F.to_date("event_ts").alias("day"), numeric_id(F.col("section_id")).alias("fid"), "client_ip")
    known = visits.join(sections.select("fid"), "fid", "left_semi")
    return known.groupBy("day", "fid").agg(F.theta_sketch_agg("client_ip", SUMMARY_LG_ENTRIES).alias("visitors"))


def audience_overlap(summaries: DataFrame, first_day: dt.date | None = None, last_day: dt.date | None = None) -> DataFrame:
    """Visitors of any two sections from ``first_day`` to ``last_day``, both included (all days by default).

    Columns: fid_a, fid_b, visitors_a, visitors_b, total (visitors of either) and shared (of both),
    all estimated from the stored summaries alone.
    """
    if first_day is not None:
        summaries = summaries.where(F.col("day") >= F.lit(first_day))
    if last_day is not None:
        summaries = summaries.where(F.col("day") <= F.lit(last_day))
    spans = checkpointed(summaries.groupBy("fid").agg(F.theta_union_agg("visitors", SUMMARY_LG_ENTRIES).alias("visitors")))
    a = spans.select(F.col("fid").alias("fid_a"), F.col("visitors").alias("a"))
    b = spans.select(F.col("fid").alias("fid_b"), F.col("visitors").alias("b"))

    def estimated(sketch: Column, name: str) -> Column:
        return F.round(F.theta_sketch_estimate(sketch)).cast("bigint").alias(name)

    # The report has a row for any two sections by definition; a forum has few of them.
    return a.join(b, F.col("fid_a") < F.col("fid_b")).select(
        "fid_a",
        "fid_b",
        estimated(F.col("a"), "visitors_a"),
        estimated(F.col("b"), "visitors_b"),
        estimated(F.theta_union("a", "b", SUMMARY_LG_ENTRIES), "total"),
        estimated(F.theta_intersection("a", "b"), "shared"),
    )


def readers_who_reply(
    facts: DataFrame, posts: DataFrame, replies: DataFrame, within: str = "30 minutes", clock_offset: str = "8 hours"
) -> DataFrame:
    """Per section, visitors of its threads and those who wrote in a thread soon after viewing it: (fid, readers, repliers, share).

    A reply answers a visit to the same thread from the same address if it was written at most
    ``within`` later. ``clock_offset`` moves post times to the clock that visits are logged on. Visits
    and replies meet by thread, address and stretch of time, so a busy address is spread over tasks.
    """
    tid = numeric_id(F.col("article_id")).alias("tid")
    visits = checkpointed(_named_visits(facts).select(tid, "client_ip", "event_ts").where("tid IS NOT NULL").distinct())
    stretch = interval(within)
    seconds = F.greatest(F.lit(1), F.unix_seconds(F.timestamp_seconds(F.lit(0)) + stretch))

    def stretch_of(ts: Column) -> Column:
        return F.floor(F.unix_seconds(ts) / seconds)

    written = F.timestamp_seconds("dateline") + interval(clock_offset)
    answers = replies.select(F.col("tid").alias("_tid"), F.col("useip").alias("_ip"), written.alias("_written"))
    # A visit lies in the stretch of its reply or in the one before.
    answers = answers.withColumn("_stretch", F.explode(F.array(stretch_of(F.col("_written")), stretch_of(F.col("_written")) - 1)))
    answered = visits.join(
        answers,
        (F.col("tid") == F.col("_tid"))
        & (F.col("client_ip") == F.col("_ip"))
        & (stretch_of(F.col("event_ts")) == F.col("_stretch"))
        & F.col("_written").between(F.col("event_ts"), F.col("event_ts") + stretch),
        "left_semi",
    )
    marked = visits.select("tid", "client_ip", F.lit(0).alias("replied")).unionByName(answered.select("tid", "client_ip", F.lit(1).alias("replied")))
    by_thread = marked.groupBy("tid", "client_ip").agg(F.max("replied").alias("replied"))
    homes = posts.select("tid", "fid").distinct()
    by_section = by_thread.join(homes, "tid").groupBy("fid", "client_ip").agg(F.max("replied").cast("bigint").alias("replied"))
    counted = by_section.groupBy("fid").agg(F.count(F.lit(1)).alias("readers"), F.sum("replied").alias("repliers"))
    return counted.select("fid", "readers", "repliers", (F.col("repliers") / F.col("readers")).alias("share"))


def visitor_retention(facts: DataFrame) -> DataFrame:
    """Of the visitors first seen on a day, how many visited again each day after: (first_day, days_later, visitors, share)."""
    days = checkpointed(_named_visits(facts).select("client_ip", F.to_date("event_ts").alias("day")).distinct())
    first = F.min("day").over(Window.partitionBy("client_ip"))
    seen = days.select(first.alias("first_day"), "day").select("first_day", F.date_diff("day", "first_day").alias("days_later"))
    seen = seen.groupBy("first_day", "days_later").agg(F.count(F.lit(1)).alias("visitors"))
    last = days.agg(F.max("day")).first()[0]
    new = seen.where("days_later = 0").select("first_day", F.col("visitors").alias("_new"))
    every = new.withColumn("days_later", F.explode(F.sequence(F.lit(0), F.date_diff(F.lit(last), "first_day"))))
    filled = every.join(seen, ["first_day", "days_later"], "left").withColumn("visitors", F.coalesce("visitors", F.lit(0)))
    return filled.select("first_day", "days_later", "visitors", (F.col("visitors") / F.col("_new")).alias("share"))
