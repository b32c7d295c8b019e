"""Ranking within report windows: a bounded top-k, and a full numbering of every row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumpulse.scratch import checkpointed


def top_k_per_window(
    counts: DataFrame, k: int, group: str, order: Sequence[Column], rank_col: str | None = None
) -> DataFrame:
    """Keep the ``k`` first rows of each ``group`` by ``order``, ties decided by that order.

    ``row_number`` with a ``<= k`` filter plans as a window group limit: every map task
    keeps at most ``k`` rows per group before the shuffle, so a group's final task
    sees at most ``k`` rows per input partition however large the window is.
    """
    rank = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    ranked = counts.select("*", rank.alias("_rank")).where(F.col("_rank") <= k)
    extra = [F.col("_rank").alias(rank_col)] if rank_col else []
    return ranked.select(*[F.col(c) for c in counts.columns], *extra)


def number_within_groups(
    rows: DataFrame, group: str, order: Sequence[Column], position_col: str = "position"
) -> DataFrame:
    """Number every row 1, 2, … within its group by ``order``, with no group held by one task.

    The rows are range-partitioned on (group, order) and sorted within partitions, so
    a large group spreads over consecutive partitions; adaptive execution sizes the
    partitions from the data. In that layout ``monotonically_increasing_id`` grows by
    one per row inside a partition, so a row's position is its id minus the first id
    of its (partition, group), plus the group's rows in earlier partitions. The layout
    and ids are checkpointed to the session's checkpoint folder first, so the counts
    and the rows they are applied to are the same stored rows.
    """
    laid_out = checkpointed(
        rows.repartitionByRange(F.col(group), *order)
        .sortWithinPartitions(F.col(group), *order)
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_id"))
    )
    runs = laid_out.groupBy("_part", group).agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = runs.select(
        "_part", group, (F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1 - F.col("_first")).alias("_shift")
    )
    numbered = laid_out.join(shifts, ["_part", group], "inner")
    kept = [F.col(c) for c in rows.columns]
    return numbered.select(*kept, (F.col("_id") + F.col("_shift")).cast("int").alias(position_col))
