"""Column expressions for access-log times and report time stamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Apache's time layout inside the brackets, and the layout of normalized time text.
APACHE_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss"
VISIT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def bracketed_time_text(time_raw: Column) -> Column:
    """Text after '[' up to the first space; NULL when the brackets hold no space."""
    inside = F.substring(time_raw, 2, 1 << 30)
    return F.when(F.instr(inside, " ") > 1, F.substring_index(inside, " ", 1))


def wall_clock_timestamp(text: Column, in_fmt: str = APACHE_TIME_FORMAT) -> Column:
    """Read logged wall-clock text as a TIMESTAMP on the UTC clock; NULL if it is not a real time.

    Spark's strict parser rejects one-digit days, impossible dates (31 Apr), second 60
    and unknown month names, and reads English month names in any letter case. The
    text gets an explicit '+0000' offset, so the result does not depend on the session
    time zone.
    """
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(in_fmt + " Z"))


def utc_clock_text(ts: Column, fmt: str = VISIT_TIME_FORMAT) -> Column:
    """Render a TIMESTAMP as wall-clock text on the UTC clock.

    The default 'yyyy-MM-dd HH:mm:ss' layout is built from the epoch seconds, so no
    session time zone (or its daylight-saving gaps) can shift it. Other layouts are
    rendered with ``date_format`` in the session zone, which should then be UTC.
    """
    if fmt != VISIT_TIME_FORMAT:
        return F.date_format(ts, fmt)
    seconds = F.unix_seconds(ts)
    days = F.floor(seconds / 86400)
    of_day = seconds - days * 86400

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    clock = F.concat_ws(":", two(F.floor(of_day / 3600)), two(F.floor(of_day / 60) % 60), two(of_day % 60))
    return F.when(ts.isNotNull(), F.concat(F.date_from_unix_date(days.cast("int")).cast("string"), F.lit(" "), clock))
