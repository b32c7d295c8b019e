"""Late facts: per window, what the report stream discarded behind its watermark.

The stream counts every fact under one client address, so the client report of a window
adds up to the facts it published. Facts that were read but are missing there came after
their window had closed. Comparing the two shows what a watermark delay really costs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.operators.windows import interval, window_time, with_window
from forumpulse.scratch import checkpointed


def late_facts(
    facts: DataFrame, clients: DataFrame, length: str = "10 seconds", slide: str | None = None, delay: str = "10 seconds"
) -> DataFrame:
    """Per closed window: (time, facts_read, facts_published, late_facts).

    ``facts`` are the facts of all lines that the stream has read to the end, ``clients`` the
    ``client_ip_access`` rows it published with the same ``length``, ``slide`` and ``delay``.
    A window is closed when it ends at or before the newest logged time minus the delay.
    """
    counted = with_window(facts, length, slide).groupBy("window")
    read = checkpointed(counted.agg(F.count(F.lit(1)).alias("facts_read"), F.max("event_ts").alias("newest")))
    newest = read.agg(F.max("newest")).first()[0]
    closed = read.where(F.col("window.end") <= F.lit(newest) - interval(delay)).select(window_time().alias("time"), "facts_read")
    published = clients.groupBy("time").agg(F.sum("sum").alias("facts_published"))
    both = closed.join(published, "time", "left").withColumn("facts_published", F.coalesce("facts_published", F.lit(0)))
    return both.withColumn("late_facts", F.col("facts_read") - F.col("facts_published"))
