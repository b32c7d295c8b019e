"""What is unusual, what comes next and what is hot: reports that compare visits over time."""

from __future__ import annotations

import datetime as dt
from math import log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumpulse.functions.request import numeric_id
from forumpulse.functions.times import utc_clock_text
from forumpulse.operators.facts import without_placeholders
from forumpulse.operators.ranking import top_k_per_window
from forumpulse.plans.audience import of_known_threads
from forumpulse.scratch import checkpointed

HOURS_A_WEEK = 168
FORECAST_WEEKS = 8
# A score is listed with so many decimals; one that rounds to zero is gone.
SCORE_DECIMALS = 6
# Weights are powers of two counted from the start of an era, which keeps them within a double's range.
HALF_LIVES_IN_ERA = 400
# After so many half-lives even a billion visits an hour have faded.
HALF_LIVES_TO_FADE = 60


def hourly_visits(history: DataFrame) -> DataFrame:
    """Visits per section and hour number over all nodes: (section_id, at, visits); repeated rows count once."""
    rows = history.where("visits >= 0").dropDuplicates(["node", "section_id", "hour"])
    return rows.groupBy("section_id", F.expr("unix_seconds(hour) div 3600").alias("at")).agg(F.sum("visits").alias("visits"))


def unusual_hours(history: DataFrame, threshold: float = 6) -> DataFrame:
    """Hours in which a section, or the site (section_id NULL), had far more or fewer visits than usual.

    Columns: section_id, hour, visits, expected, deviation. ``expected`` is the median of the same hour
    of all weeks, ``deviation`` the median distance from it. An hour is unusual if it differs by more than
    ``threshold`` times the deviation, the square root of ``expected`` or 1, whichever is greatest.
    Hours without rows count as zero, so outages are found.
    """
    known = checkpointed(hourly_visits(history))
    site = known.groupBy("at").agg(F.sum("visits").alias("visits")).select(F.lit(None).cast("bigint").alias("section_id"), "at", "visits")
    first, last = history.agg(*(F.expr(f"unix_seconds({f}(hour)) div 3600") for f in ("min", "max"))).first()
    series = known.select("section_id").unionByName(site.select("section_id")).distinct()
    hours = F.explode(F.sequence(F.lit(first).cast("bigint"), F.lit(last).cast("bigint")))
    hours = series.select(F.col("section_id").alias("_series"), hours.alias("_at"))
    same = F.col("_series").eqNullSafe(F.col("section_id")) & (F.col("_at") == F.col("at"))
    filled = hours.join(known.unionByName(site), same, "left").select(
        F.col("_series").alias("section_id"), F.col("_at").alias("at"), F.coalesce("visits", F.lit(0)).alias("visits")
    )
    peers = Window.partitionBy("section_id", F.col("at") % HOURS_A_WEEK)
    judged = filled.withColumn("expected", F.median("visits").over(peers))
    judged = judged.withColumn("_off", F.abs(F.col("visits") - F.col("expected")))
    judged = judged.withColumn("deviation", F.median("_off").over(peers))
    usual = threshold * F.greatest("deviation", F.sqrt("expected"), F.lit(1.0))
    return judged.where(F.col("_off") > usual).select(
        "section_id", F.timestamp_seconds(F.col("at") * 3600).alias("hour"), "visits", "expected", "deviation"
    )


def traffic_forecast(history: DataFrame, start: dt.datetime | None = None) -> DataFrame:
    """Expected visits of every section for each of the 168 hours from ``start`` on: (section_id, hour, forecast).

    The forecast is the median of the same hour of up to eight weeks before, which surges and outages
    hardly move. By default the last 168 hours of the history are forecast, to compare them with what happened.
    """
    oldest, newest = history.agg(*(F.expr(f"unix_seconds({f}(hour)) div 3600") for f in ("min", "max"))).first()
    if start is None:
        first = F.lit(newest).cast("bigint") - (HOURS_A_WEEK - 1)
    else:
        first = F.lit(int(start.replace(tzinfo=start.tzinfo or dt.timezone.utc).timestamp()) // 3600)
    before = hourly_visits(history).withColumn("_first", first).where("at < _first")
    sections = before.select("section_id", "_first").distinct()
    hours = F.explode(F.sequence(F.col("_first"), F.col("_first") + HOURS_A_WEEK - 1)).alias("hour")
    weeks = F.explode(F.sequence(F.lit(1), F.lit(FORECAST_WEEKS))).alias("_weeks")
    earlier = sections.select("section_id", hours).select("*", weeks).withColumn("at", F.col("hour") - F.col("_weeks") * HOURS_A_WEEK)
    # A history of less than a week has nothing to go by, and forecasts zero.
    earlier = earlier.where((F.col("at") >= F.lit(oldest)) | (F.col("_weeks") == 1))
    seen = earlier.join(before.select("section_id", "at", "visits"), ["section_id", "at"], "left")
    expected = seen.groupBy("section_id", "hour").agg(F.median(F.coalesce("visits", F.lit(0))).alias("forecast"))
    return expected.select("section_id", F.timestamp_seconds(F.col("hour") * 3600).alias("hour"), "forecast")


def hot_now(facts: DataFrame, posts: DataFrame, half_life_hours: float = 6, k: int = 10) -> DataFrame:
    """For every full hour, the ``k`` articles with the highest score: (time, rank, tid, score).

    A visit adds 1 to its article's score and loses half its weight every ``half_life_hours``.

    Between two visits all scores fade alike, so an article's weight, counted at a fixed moment,
    only changes in hours with visits. Each stretch of hours with one weight is cut into pieces that
    begin at a multiple of their length, a power of two. Only articles that can lead a piece are spread to its
    hours, so an article that is rarely read costs a few rows, not one for every hour.
    """
    visits = without_placeholders(facts).withColumn("tid", numeric_id(F.col("article_id"))).where("tid IS NOT NULL")
    visits = of_known_threads(visits, posts)
    # An hour's list holds the visits up to its start.
    seconds = F.unix_micros("event_ts") / 1e6
    list_of = F.ceil(seconds / 3600)
    faded = F.pow(F.lit(2.0), -(list_of * 3600 - seconds) / (3600 * half_life_hours))
    hourly = checkpointed(visits.groupBy("tid", list_of.alias("at")).agg(F.sum(faded).alias("added")))
    last = hourly.agg(F.max("at")).first()[0]
    if last is None:
        return hourly.select(F.lit("").alias("time"), F.lit(0).alias("rank"), "tid", F.lit(0.0).alias("score"))

    era_hours = int(HALF_LIVES_IN_ERA * half_life_hours) + 1
    fade_hours = int(HALF_LIVES_TO_FADE * half_life_hours) + 1
    era = F.floor(F.col("at") / era_hours)
    eras = F.when(F.col("at") % era_hours >= era_hours - fade_hours, F.array(era, era + 1)).otherwise(F.array(era))
    placed = hourly.select("tid", "at", "added", F.explode(eras).alias("era")).withColumn("_base", F.col("era") * era_hours)
    in_era = Window.partitionBy("tid", "era").orderBy("at")
    weight = F.sum(F.col("added") * F.pow(F.lit(2.0), (F.col("at") - F.col("_base")) / half_life_hours)).over(in_era)
    until = F.coalesce(F.lead("at").over(in_era), F.least(F.col("_base") + era_hours, F.lit(last + 1)))
    steps = placed.select("tid", "_base", F.greatest("at", "_base").alias("first"), until.alias("until"), weight.alias("weight"))
    # The score rounds to zero once it is under half of the last decimal.
    gone = F.col("_base") + F.floor(half_life_hours * (F.log2("weight") + log2(2 * 10**SCORE_DECIMALS))) + 1
    steps = steps.withColumn("until", F.least("until", gone)).where("first < until")

    powers = F.sequence(F.lit(0), F.lit(era_hours.bit_length()))
    pieces = F.flatten(F.transform(powers, lambda p: _pieces(F.col("first"), F.col("until"), p)))
    cut = steps.select("tid", "_base", "weight", F.inline(pieces)).withColumn("piece", F.struct("start", "size"))
    # Scores that are equal once rounded are listed by tid, so near the k-th weight all are kept.
    end = F.expr("start + shiftleft(1L, size) - 1")
    slack = F.pow(F.lit(2.0), (end - F.col("_base")) / half_life_hours) * 10.0**-SCORE_DECIMALS
    leaders = top_k_per_window(cut, k, "piece", [F.col("weight").desc(), F.col("tid").asc()])
    least = leaders.groupBy(F.col("piece").alias("_piece")).agg(F.min("weight").alias("_least"), F.count(F.lit(1)).alias("_n"))
    kept = cut.join(least, F.col("piece") == F.col("_piece")).where((F.col("_n") < k) | (F.col("weight") >= F.col("_least") - slack))

    scored = kept.select("tid", "_base", "weight", F.explode(F.sequence("start", end)).alias("at"))
    score = F.round(F.col("weight") * F.pow(F.lit(2.0), (F.col("_base") - F.col("at")) / half_life_hours), SCORE_DECIMALS)
    listed = scored.select(utc_clock_text(F.timestamp_seconds(F.col("at") * 3600)).alias("time"), "tid", score.alias("score")).where("score > 0")
    top = top_k_per_window(listed, k, "time", [F.col("score").desc(), F.col("tid").asc()], rank_col="rank")
    return top.select("time", F.col("rank").cast("int").alias("rank"), "tid", "score")


def _pieces(first: Column, until: Column, power: Column) -> Column:
    """The pieces of 2^power hours that a stretch is cut into: at most one at its beginning and one at its end.

    Whole pieces in between are covered by longer ones.
    """
    size = F.pow(F.lit(2.0), power).cast("bigint")
    low, high = F.ceil(first / size), F.floor(until / size)
    odd = [F.when((low < high) & (n % 2 == 1), F.struct((at * size).alias("start"), power.alias("size"))) for n, at in ((low, low), (high, high - 1))]
    return F.array_compact(F.array(*odd))
