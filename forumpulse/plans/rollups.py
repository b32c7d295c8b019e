"""Hourly, daily and weekly reports from stored counts, so that no message is parsed twice.

A :class:`CountStore` keeps visit counts of 10-second windows. Each run parses the messages that no
earlier run has counted and adds their counts; late visits simply add to windows that are stored
already. Reports over longer windows add the stored counts up and join the current names and titles.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumpulse.functions.logline import decode_message_value
from forumpulse.operators.counts import merged_counts, window_item_counts
from forumpulse.operators.facts import facts_from_lines, may_succeed
from forumpulse.operators.windows import interval, with_window
from forumpulse.plans.reports import tagged_reports_from
from forumpulse.scratch import checkpointed
from forumpulse.sinks.history import new_version

MESSAGE_KEY = ["topic", "partition", "offset"]
STORED_WINDOW = "10 seconds"
# Offsets are kept as ranges within blocks, so that a message is compared with the ranges of its block alone.
OFFSETS_IN_BLOCK = 1_000_000
COUNT_SCHEMA = "start TIMESTAMP, kind STRING, item STRING, sum BIGINT, version STRING"
RANGE_SCHEMA = "topic STRING, partition INT, block BIGINT, first BIGINT, last BIGINT, version STRING"
# Length of each span and where its windows start after 1970-01-01, a Thursday; weeks start on Monday.
SPANS = {"hour": ("1 hour", "0 seconds"), "day": ("1 day", "0 seconds"), "week": ("7 days", "4 days")}


class CountStore:
    """Counts under ``root``, one version per run, and the offsets that each run has counted.

    The offsets of a run are written last, in one file. Counts without them, as a failed run
    leaves behind, are ignored, and its messages are counted by the next run. One run may extend a
    store at a time.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _stored(self, spark: SparkSession, table: str, schema: str) -> DataFrame:
        try:
            return spark.read.schema(schema).parquet(f"{self.root}/{table}")
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], schema)

    def unread(self, messages: DataFrame) -> DataFrame:
        """The messages that no finished run has counted."""
        ranges = self._stored(messages.sparkSession, "offsets", RANGE_SCHEMA).drop("version")
        ranges = ranges.select(*[F.col(c).alias(f"_{c}") for c in ranges.columns])
        offset = F.col("offset")
        same_block = (
            (F.col("topic") == F.col("_topic"))
            & (F.col("partition") == F.col("_partition"))
            & (F.floor(offset / OFFSETS_IN_BLOCK) == F.col("_block"))
        )
        return messages.join(ranges, same_block & offset.between(F.col("_first"), F.col("_last")), "left_anti")

    def extend(self, messages: DataFrame) -> None:
        """Count the messages not counted yet; copies of a message with the same offset count once."""
        version = new_version()
        new = self.unread(messages)
        lines = new.where(may_succeed(F.col("value").cast("string"))).select(*MESSAGE_KEY, decode_message_value(F.col("value")).alias("line"))
        facts = facts_from_lines(lines, tuple(MESSAGE_KEY), prefiltered=True).dropDuplicates(MESSAGE_KEY)
        counts = window_item_counts(with_window(facts, STORED_WINDOW))
        counts.select(F.col("window.start").alias("start"), "kind", "item", "sum").write.parquet(f"{self.root}/counts/version={version}")
        offset_ranges(new).write.parquet(f"{self.root}/offsets/version={version}")

    def counts(self, spark: SparkSession) -> DataFrame:
        """Counts of all finished runs: (window, kind, item, sum), with a row per run that added to a window."""
        finished = self._stored(spark, "offsets", RANGE_SCHEMA).select("version").distinct()
        stored = self._stored(spark, "counts", COUNT_SCHEMA).join(finished, "version", "left_semi")
        window = F.struct("start", (F.col("start") + interval(STORED_WINDOW)).alias("end")).alias("window")
        return stored.select(window, "kind", "item", "sum")


def offset_ranges(messages: DataFrame) -> DataFrame:
    """The offsets of the messages as ranges without gaps: (topic, partition, block, first, last).

    Tasks find the ranges side by side; only the finished ranges come together, in one partition.
    """
    block = ["topic", "partition", "block"]
    at = messages.select("topic", "partition", "offset", F.floor(F.col("offset") / OFFSETS_IN_BLOCK).alias("block"))
    # Offsets of one range differ from their rank by the same number.
    rank = F.dense_rank().over(Window.partitionBy(*block).orderBy("offset"))
    ranges = at.withColumn("_range", F.col("offset") - rank).groupBy(*block, "_range")
    return ranges.agg(F.min("offset").alias("first"), F.max("offset").alias("last")).drop("_range").repartition(1)


def report_rollups(counts: DataFrame, sections: DataFrame, posts: DataFrame) -> DataFrame:
    """The three reports per hour, day and week: (span, report, id, title, sum, time).

    Each span adds up the counts of the one before it. The last window may be unfinished.
    """
    spans = []
    for span, (length, start) in SPANS.items():
        counts = checkpointed(merged_counts(counts, length, start=start))
        spans.append(tagged_reports_from(counts, sections, posts).select(F.lit(span).alias("span"), "*"))
    hours, days, weeks = spans
    return hours.unionByName(days).unionByName(weeks)
