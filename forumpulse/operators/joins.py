"""Attach section names and post subjects to visits.

Ids are grouped as the text written in the URI but matched to the dimensions as
64-bit integers, so '007' and '7' both find section 7 yet stay separate groups, and
ids that are not such an integer match nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.functions.request import numeric_id

# Copies of a thread's posts, over which its visits are spread.
THREAD_SALTS = 16


def join_section_names(visits: DataFrame, sections: DataFrame) -> DataFrame:
    """Inner join of ``section_id`` to ``fid``: adds ``name``; unknown sections drop out."""
    dim = sections.select(F.col("fid").alias("_fid"), F.col("name"))
    keyed = visits.select("*", numeric_id(F.col("section_id")).alias("_key"))
    joined = keyed.join(dim, F.col("_key") == F.col("_fid"), "inner")
    return joined.select(*visits.columns, "name")


def join_article_titles(visits: DataFrame, posts: DataFrame) -> DataFrame:
    """Inner join of ``article_id`` to ``tid``: one row per matching post, adding ``pid`` and ``subject``.

    A few hot threads draw much of the traffic, so their visits are dealt out over several tasks,
    each with its own copy of the posts' titles.
    """
    copies = F.explode(F.sequence(F.lit(0), F.lit(THREAD_SALTS - 1))).alias("_copy")
    dim = posts.select(F.col("tid").alias("_tid"), F.col("pid"), F.col("subject"), copies)
    salt = F.pmod(F.xxhash64(*visits.columns), F.lit(THREAD_SALTS)).cast("int").alias("_salt")
    keyed = visits.select("*", numeric_id(F.col("article_id")).alias("_key"), salt)
    joined = keyed.join(dim, (F.col("_key") == F.col("_tid")) & (F.col("_salt") == F.col("_copy")), "inner")
    return joined.select(*visits.columns, "pid", "subject")


def title_weights(dim: DataFrame, key: str, title: str, distinct: bool = False) -> DataFrame:
    """Rows of a dimension reduced to (key, title, weight).

    ``weight`` is how many rows carry that pair, so joining a count to it and
    multiplying gives the same totals as joining every row (a thread whose posts have
    subjects 'A', 'A' and '' weighs 2 under 'A' and 1 under ''). With ``distinct`` the
    weight is 1. Reducing first keeps a thread with many posts from skewing the join.
    """
    pairs = dim.select(F.col(key).alias("_dim_key"), F.col(title).alias("_title"))
    if distinct:
        return pairs.distinct().select("*", F.lit(1).cast("bigint").alias("_weight"))
    return pairs.groupBy("_dim_key", "_title").agg(F.count(F.lit(1)).alias("_weight"))


def post_titles(posts: DataFrame, title: str = "subject", distinct: bool = False) -> DataFrame:
    """:func:`title_weights` of every thread's posts, to be joined by sorting both sides.

    Spark takes a parsed log for far smaller than it is and would send all its counts through
    the driver to every executor. Neither they nor the posts of a large forum fit there.
    """
    return title_weights(posts, "tid", title, distinct).hint("merge")


def attach_titles(counts: DataFrame, id_col: str, weights: DataFrame, title_col: str) -> DataFrame:
    """Join (…, id, sum) counts to (key, title, weight); ``sum`` becomes sum × weight."""
    keyed = counts.select("*", numeric_id(F.col(id_col)).alias("_key"))
    joined = keyed.join(weights, F.col("_key") == F.col("_dim_key"), "inner")
    kept = [F.col(c) for c in counts.columns if c != "sum"]
    return joined.select(*kept, F.col("_title").alias(title_col), (F.col("sum") * F.col("_weight")).alias("sum"))
