"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.scratch import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """For links (high, low) with high > low, the smallest node that each linked node reaches.

    Returns (node, root), one row for every node that has a smaller node in its component.
    Each step replaces links by links to smaller nodes; the number of steps grows with the
    logarithm of the longest chain. They end when every node has one link, to a node without
    smaller neighbours. At most one row of each test for that reaches the Spark driver.
    """
    links = checkpointed(links.distinct())
    while True:
        # Stored first, so that the join has two plain sides and Spark can split the links to one root over tasks.
        lowest = checkpointed(links.groupBy("high").agg(F.min("low").alias("least")))
        hooked = links.join(lowest.withColumnRenamed("high", "low"), "low", "left").select(
            "high", F.coalesce("least", "low").alias("low")
        )
        hooked = checkpointed(hooked.distinct())
        lowest = hooked.groupBy("high").agg(F.min("low").alias("least"))
        ends = F.explode(F.array("high", "low")).alias("high")
        after = hooked.join(lowest, "high").select(ends, F.col("least").alias("low")).where("high > low")
        after = checkpointed(after.distinct())
        roots = after.select(F.col("low").alias("high")).distinct()
        linked_root = after.join(roots, "high", "left_semi")
        two_roots = after.groupBy("high").count().where("count > 1")
        links = after
        if linked_root.isEmpty() and two_roots.isEmpty():
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
