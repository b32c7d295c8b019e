"""Spread a batch input over more tasks before CPU-heavy parsing, where the session asks for it."""

from __future__ import annotations

from pyspark.sql import DataFrame

PARSE_PARTITIONS = "spark.forumpulse.parsePartitions"


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the number of tasks that the session asks for.

    A Parquet file with a single row group is read by one task, however many cores there
    are, and parsing log lines is regex-bound. For such inputs, set
    ``spark.forumpulse.parsePartitions``; without it, and for streams, ``df`` stays as it is.
    """
    wanted = df.sparkSession.conf.get(PARSE_PARTITIONS, None)
    return df if df.isStreaming or not wanted else df.repartition(int(wanted))
