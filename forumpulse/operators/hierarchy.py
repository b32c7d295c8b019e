"""The forum's section tree: map every section to the top-level group above it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.scratch import checkpointed


def section_roots(sections: DataFrame) -> DataFrame:
    """(fid, root_fid, root_name): each section with its top-level ancestor (``fup`` = 0).

    Every section gets a row. Root and name are NULL when the chain of parents leaves the
    table or runs in a circle. A top-level section is its own root. Each step doubles the
    number of levels climbed, so trees of any depth take few steps.
    """
    tops = sections.where("fup = 0").select("fid").distinct()
    parents = sections.groupBy("fid").agg(F.min("fup").alias("fup"))
    known = parents.select(F.col("fid").alias("above"))
    climbed = parents.select("fid", F.when(F.col("fup") == 0, F.col("fid")).otherwise(F.col("fup")).alias("above"))
    climbed = checkpointed(climbed.join(known, "above", "left_semi").select("fid", "above"))
    for _ in range(climbed.count().bit_length()):
        next_step = climbed.select(F.col("fid").alias("above"), F.col("above").alias("higher"))
        higher = checkpointed(climbed.join(next_step, "above").select("fid", F.col("higher").alias("above")))
        settled = higher.join(climbed, ["fid", "above"], "left_anti").isEmpty()
        climbed = higher
        if settled:
            break
    found = climbed.join(tops.select(F.col("fid").alias("above")), "above", "left_semi")
    names = sections.select(F.col("fid").alias("root_fid"), F.col("name").alias("root_name"))
    rooted = found.join(names, F.col("above") == F.col("root_fid")).select("fid", "root_fid", "root_name")
    return sections.select("fid").join(rooted, "fid", "left")
