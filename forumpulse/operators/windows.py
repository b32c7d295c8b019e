"""Event-time windows over visit facts.

Windows are aligned to 1970-01-01 00:00:00 UTC, start inclusive and end exclusive.
Durations are Spark interval strings such as ``"10 seconds"`` or ``"1 day"``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumpulse.functions.times import utc_clock_text


def interval(duration: str) -> Column:
    """A Spark day-time interval literal for a duration string."""
    return F.expr(f"INTERVAL {duration}")


def with_window(
    facts: DataFrame, length: str, slide: str | None = None, ts_col: str = "event_ts", keep_period: bool = False
) -> DataFrame:
    """Add a ``window`` struct per containing window; facts without a time are left out.

    With ``slide`` shorter than ``length`` a fact appears once per overlapping window.
    A ``slide`` longer than ``length`` keeps, of each slide period, only the last
    ``length`` (see :func:`gapped_windows`). Streams need the window to come straight
    from ``window()`` for the watermark to apply, so with ``keep_period`` such a
    window keeps the whole period's start; its end, which names the window in the
    reports, is the same.
    """
    timed = facts.where(F.col(ts_col).isNotNull())
    if slide is None or slide == length:
        return timed.select("*", F.window(ts_col, length).alias("window"))
    if _seconds(slide) < _seconds(length):
        return timed.select("*", F.window(ts_col, length, slide).alias("window"))
    kept = timed.select("*", F.window(ts_col, slide).alias("_period")).where(
        F.col(ts_col) >= F.col("_period.end") - interval(length)
    )
    if keep_period:
        return kept.withColumnRenamed("_period", "window")
    window = F.struct((F.col("_period.end") - interval(length)).alias("start"), F.col("_period.end").alias("end"))
    return kept.select(*[F.col(c) for c in kept.columns if c != "_period"], window.alias("window"))


def tumbling_windows(facts: DataFrame, length: str = "10 seconds", ts_col: str = "event_ts") -> DataFrame:
    """Each timed fact with the one fixed-length window that holds it."""
    return _flatten(with_window(facts, length, None, ts_col))


def sliding_windows(
    facts: DataFrame, length: str = "10 seconds", slide: str = "5 seconds", ts_col: str = "event_ts"
) -> DataFrame:
    """Each timed fact once per overlapping window that holds it (slide at most length)."""
    if _seconds(slide) > _seconds(length):
        raise ValueError("sliding windows need a slide no longer than the window")
    return _flatten(with_window(facts, length, slide, ts_col))


def gapped_windows(
    facts: DataFrame, length: str = "5 seconds", slide: str = "10 seconds", ts_col: str = "event_ts"
) -> DataFrame:
    """Windows ending every ``slide`` that cover only the last ``length`` before each end."""
    return _flatten(with_window(facts, length, slide, ts_col))


def pane_length(length: str, slide: str) -> str:
    """The longest duration that both ``length`` and ``slide`` are multiples of."""
    return f"{math.gcd(round(_seconds(length) * 1_000_000), round(_seconds(slide) * 1_000_000))} microseconds"


def overlaps(length: str, slide: str | None) -> bool:
    """True for windows that begin before the one before them ends."""
    return slide is not None and _seconds(slide) < _seconds(length)


def window_time(window: str = "window") -> Column:
    """The report time of a window: its end as 'yyyy-MM-dd HH:mm:ss' on the UTC clock."""
    return utc_clock_text(F.col(f"{window}.end"))


def stamp_reports(windowed: DataFrame) -> DataFrame:
    """One row per window: start, end and the time text all its report rows carry."""
    return (
        windowed.select("window")
        .distinct()
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            window_time().alias("time"),
        )
    )


def _flatten(windowed: DataFrame) -> DataFrame:
    kept = [F.col(c) for c in windowed.columns if c != "window"]
    return windowed.select(*kept, F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"))


_UNIT_SECONDS = {
    "microsecond": 1e-6,
    "millisecond": 1e-3,
    "second": 1,
    "minute": 60,
    "hour": 3600,
    "day": 86400,
    "week": 604800,
}


def _seconds(duration: str) -> float:
    """Length of a simple duration string such as '10 seconds' or '1 day'."""
    total = 0.0
    tokens = duration.split()
    for count, unit in zip(tokens[::2], tokens[1::2]):
        total += float(count) * _UNIT_SECONDS[unit.lower().rstrip("s")]
    return total
