"""Compare web servers' log files with the messages that a log shipper delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOPIC = "access-log"


def _distinct_lines(files: DataFrame) -> DataFrame:
    """Lines with their text as bytes; a file collected twice counts once."""
    return files.dropDuplicates(["file_path", "line_no"]).select("file_path", "line_no", "line", F.col("line").cast("binary").alias("text"))


def line_counts(files: DataFrame, messages: DataFrame) -> DataFrame:
    """How often each text stands in a file and was delivered for it: (file_path, text, lines, delivered).

    A message belongs to the file that its key names; others stand under a NULL path.
    """
    zero = F.lit(0).cast("bigint")
    lines = _distinct_lines(files).groupBy("file_path", "text").agg(F.count(F.lit(1)).alias("lines"))
    shipped = messages.groupBy(F.col("key").alias("_key"), F.col("value").alias("text")).agg(F.count(F.lit(1)).alias("delivered"))
    paths = files.select("file_path").distinct()
    shipped = shipped.join(paths, F.col("_key") == F.col("file_path").cast("binary"), "left")
    both = lines.select("file_path", "text", "lines", zero.alias("delivered")).unionByName(
        shipped.select("file_path", "text", zero.alias("lines"), "delivered")
    )
    return both.groupBy("file_path", "text").agg(F.sum("lines").alias("lines"), F.sum("delivered").alias("delivered"))


def delivery_audit(counts: DataFrame) -> DataFrame:
    """Per file: (file_path, lines, delivered, missing, surplus); empty messages count as delivered only."""
    comparable = F.col("text").isNotNull() & F.col("file_path").isNotNull()
    more = lambda a, b: F.sum(F.when(comparable, F.greatest(F.col(a) - F.col(b), F.lit(0))).otherwise(0))
    return counts.groupBy("file_path").agg(
        F.sum("lines").alias("lines"),
        F.sum("delivered").alias("delivered"),
        more("lines", "delivered").alias("missing"),
        more("delivered", "lines").alias("surplus"),
    )


def missing_lines(files: DataFrame, counts: DataFrame) -> DataFrame:
    """The lines to send again: (file_path, line_no, line). Of equal lines, the last ones count as lost."""
    short = counts.where("lines > delivered").select("file_path", "text", "delivered")
    order = Window.partitionBy("file_path", "text").orderBy("line_no")
    lost = _distinct_lines(files).join(short, ["file_path", "text"]).withColumn("_nth", F.row_number().over(order))
    return lost.where("_nth > delivered").select("file_path", "line_no", "line")
