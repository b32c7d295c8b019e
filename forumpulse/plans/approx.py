"""Bounded-memory estimates for traffic too large to count exactly.

Both estimates are Spark aggregates over mergeable sketches, so they combine
partially on each map task and merge after the shuffle, in batch and in streaming
state alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.functions.request import numeric_id
from forumpulse.operators.joins import THREAD_SALTS, attach_titles, post_titles
from forumpulse.operators.ranking import top_k_per_window
from forumpulse.operators.windows import window_time, with_window

# Log2 of the HLL sketch's register count: a relative error near 0.8% at large counts;
# small counts are kept as exact lists of hashed coupons.
DISTINCT_LG_K = 14

# Items tracked by the frequent-items sketch per window and class; its count error
# stays below about 3.5 / TRACKED_ITEMS of the rows it saw (under 0.05%). All tracked
# items are read back as candidates.
TRACKED_ITEMS = 8192

# Largest count, as a share of the rows it saw, of an item that the sketch dropped.
SKETCH_ERROR = 3.5 / TRACKED_ITEMS

# Articles kept per window and class besides the sketch, to fill a list where visits are
# spread so evenly that the sketch can name none; any k below this number is filled.
SPARE_ITEMS = 32


def approx_distinct_clients(visits: DataFrame, length: str = "1 hour") -> DataFrame:
    """Per window: estimated distinct non-NULL client addresses and the exact fact count."""
    per_window = with_window(visits, length).groupBy("window").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("client_ip", DISTINCT_LG_K)).alias("distinct_clients"),
        F.count(F.lit(1)).alias("facts"),
    )
    return per_window.select(window_time().alias("time"), "distinct_clients", "facts")


def approx_hot_articles(article_visits: DataFrame, posts: DataFrame, length: str = "1 hour", k: int = 10) -> DataFrame:
    """Per window, the ``k`` (article_id, subject) pairs with the highest estimated joined-row counts.

    A pair's count is its article's visits ``v`` times the number ``w`` of that
    thread's posts with that subject. Visits are joined only to per-thread totals
    (one row per thread, so no visit is multiplied; a hot thread's visits are dealt out over
    several tasks, and no visits pass through the driver), and articles are grouped into
    classes of threads of similar size (post counts within a factor of two). One
    frequent-items sketch per window and class estimates ``v`` from above with an
    error of at most ε times the class's visits; times ``w`` that is at most 2ε times
    the window's joined rows, so with ε under 0.0005 every estimate lies within 0.001
    of them. Articles the sketch drops have counts below that error, so no pair that
    clearly belongs in the top ``k`` is lost; a few of them, with that
    error as their count, fill places that would stay empty. Candidates are then expanded to
    (article_id, subject) pairs with exact post weights and ranked.
    """
    copies = F.explode(F.sequence(F.lit(0), F.lit(THREAD_SALTS - 1))).alias("_copy")
    totals = posts.groupBy(F.col("tid").alias("_tid")).agg(F.count(F.lit(1)).alias("_posts")).select("*", copies)
    salt = F.pmod(F.xxhash64(*article_visits.columns), F.lit(THREAD_SALTS)).cast("int").alias("_salt")
    keyed = article_visits.select("*", numeric_id(F.col("article_id")).alias("_key"), salt)
    same_thread = (F.col("_key") == F.col("_tid")) & (F.col("_salt") == F.col("_copy"))
    sized = keyed.join(totals.hint("merge"), same_thread, "inner").select(
        "event_ts", "article_id", F.floor(F.log2(F.col("_posts"))).cast("int").alias("_size_class")
    )
    sketch = F.expr(f"approx_top_k(article_id, {TRACKED_ITEMS}, {TRACKED_ITEMS})")
    group = F.pmod(F.xxhash64("article_id"), F.lit(SPARE_ITEMS))
    spare = F.array(*(F.min(F.when(group == i, F.col("article_id"))) for i in range(SPARE_ITEMS)))
    most = F.ceil(F.count(F.lit(1)) * SKETCH_ERROR).cast("bigint")
    per_class = with_window(sized, length).groupBy("window", "_size_class").agg(
        sketch.alias("top"), spare.alias("spare"), most.alias("most")
    )
    missed = F.array_except(F.array_compact("spare"), F.transform("top", lambda x: x["item"]))
    rare = F.transform(missed, lambda item: F.struct(item.alias("item"), F.col("most").alias("count")))
    candidates = per_class.select("window", F.inline(F.concat("top", rare))).select(
        "window", F.col("item").alias("article_id"), F.col("count").alias("visits")
    )
    pairs = attach_titles(candidates.withColumnRenamed("visits", "sum"), "article_id", post_titles(posts), "subject")
    order = [F.col("sum").desc(), F.col("article_id").asc(), F.col("subject").asc()]
    ranked = top_k_per_window(pairs.select("*", window_time().alias("time")), k, "time", order)
    return ranked.select("article_id", "subject", F.col("sum").cast("bigint").alias("sum"), "time")
