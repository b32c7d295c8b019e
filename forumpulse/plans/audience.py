"""Reports on how readers use the forum: sessions, next and rising articles, board activity, arrival lag.

All take visit facts. A client or the whole log is never ordered in one task: rows are
ordered within an hour (or a minute) of that client first, and only the few rows at the
edges of those blocks are compared across them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumpulse.functions.request import numeric_id
from forumpulse.operators.counts import ARTICLE, SECTION, window_item_counts
from forumpulse.operators.facts import without_placeholders
from forumpulse.operators.joins import THREAD_SALTS
from forumpulse.operators.ranking import top_k_per_window
from forumpulse.operators.windows import interval, window_time, with_window
from forumpulse.scratch import checkpointed


def _hour(ts: str) -> Column:
    return F.expr(f"unix_seconds({ts}) div 3600")


def _named_visits(facts: DataFrame) -> DataFrame:
    return without_placeholders(facts).where(F.col("client_ip").isNotNull())


def client_sessions(facts: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Each client's visits grouped into sessions: (client_ip, started, ended, visits, articles, sections).

    A visit belongs to the session of the visit before it if at most ``gap`` lies between
    them. ``articles`` and ``sections`` count different ids. Runs of visits are found within
    each hour of a client, then neighbouring runs are joined, so a crawler that never pauses
    is spread over as many tasks as it has hours.
    """

    def starts(at: str, previous_end: str, order: Window) -> Column:
        before = F.lag(previous_end).over(order)
        return F.when(before.isNull() | (F.col(at) > before + interval(gap)), F.col(at))

    in_hour = Window.partitionBy("client_ip", "_hour").orderBy("event_ts")
    visits = _named_visits(facts).withColumn("_hour", _hour("event_ts"))
    visits = visits.withColumn("_start", starts("event_ts", "event_ts", in_hour))
    visits = visits.withColumn("_run", F.max("_start").over(in_hour))
    read = checkpointed(
        visits.groupBy("client_ip", "_run", "article_id", "section_id").agg(
            F.count(F.lit(1)).alias("visits"), F.max("event_ts").alias("last")
        )
    )
    by_client = Window.partitionBy("client_ip").orderBy("_run")
    runs = read.groupBy("client_ip", "_run").agg(F.max("last").alias("_end"))
    runs = runs.withColumn("_start", starts("_run", "_end", by_client))
    runs = runs.select("client_ip", "_run", F.max("_start").over(by_client).alias("started"))
    return read.join(runs, ["client_ip", "_run"]).groupBy("client_ip", "started").agg(
        F.max("last").alias("ended"),
        F.sum("visits").alias("visits"),
        F.count_distinct(F.nullif("article_id", F.lit(""))).alias("articles"),
        F.count_distinct(F.nullif("section_id", F.lit(""))).alias("sections"),
    )


def of_known_threads(visits: DataFrame, posts: DataFrame) -> DataFrame:
    """Visits whose ``tid`` has at least one post."""
    salts = F.explode(F.sequence(F.lit(0), F.lit(THREAD_SALTS - 1)))
    threads = posts.select("tid").distinct().select("tid", salts.alias("_salt"))
    salted = visits.withColumn("_salt", F.pmod(F.hash("client_ip", "event_ts"), F.lit(THREAD_SALTS)))
    return salted.join(threads, ["tid", "_salt"], "left_semi").drop("_salt")


def next_articles(facts: DataFrame, posts: DataFrame, within: str = "30 minutes", k: int = 10) -> DataFrame:
    """Per article, the ``k`` articles that most readers opened next: (tid, rank, next_tid, readers).

    A reader counts once per pair of articles, however often they make that move, and only
    if at most ``within`` passes between the two visits. ``facts`` carry partition and
    offset, which order visits of the same second.
    """
    visits = _named_visits(facts).withColumn("tid", numeric_id(F.col("article_id"))).where(F.col("tid").isNotNull())
    visits = of_known_threads(visits, posts).withColumn("_hour", _hour("event_ts"))
    order = ("event_ts", "partition", "offset")
    in_hour = Window.partitionBy("client_ip", "_hour").orderBy(*order)
    following = F.lead(F.struct("event_ts", "tid"))
    steps = checkpointed(
        visits.select(
            "client_ip", *order, "tid", following.over(in_hour).alias("next"), (F.row_number().over(in_hour) == 1).alias("_first")
        )
    )
    # The visit after an hour's last one is the first of the client's next hour with visits.
    edges = steps.where(F.col("_first") | F.col("next").isNull()).withColumn("_last", F.col("next").isNull())
    edges = edges.withColumn("next", following.over(Window.partitionBy("client_ip").orderBy(*order))).where("_last")
    moves = steps.select("client_ip", "event_ts", "tid", "next").unionByName(edges.select("client_ip", "event_ts", "tid", "next"))
    moves = moves.where((F.col("next.tid") != F.col("tid")) & (F.col("next.event_ts") <= F.col("event_ts") + interval(within)))
    pairs = moves.select("client_ip", "tid", F.col("next.tid").alias("next_tid")).distinct()
    readers = pairs.groupBy("tid", "next_tid").agg(F.count(F.lit(1)).alias("readers"))
    top = top_k_per_window(readers, k, "tid", [F.col("readers").desc(), F.col("next_tid").asc()], rank_col="rank")
    return top.select("tid", F.col("rank").cast("int").alias("rank"), "next_tid", "readers")


def _daily_counts(facts: DataFrame) -> DataFrame:
    """Visits per day and numeric id: (window, kind, id, visits); ids that are no integer stand under NULL."""
    counts = window_item_counts(with_window(without_placeholders(facts), "1 day"), (SECTION, ARTICLE))
    by_id = counts.groupBy("window", "kind", numeric_id(F.col("item")).alias("id"))
    return checkpointed(by_id.agg(F.sum("sum").alias("visits")))


def rising_articles(facts: DataFrame, posts: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` articles whose visits grew most over the day before.

    Columns: time, rank, tid, subject, visits, before, rise. Days whose preceding day has no
    visits at all are left out, as everything would seem to rise. ``subject`` is the opening post's.
    """
    daily = _daily_counts(facts)
    followed = daily.select(F.col("window.end").alias("_start")).distinct()
    threads = posts.groupBy("tid").agg(F.expr("min_by(subject, pid) FILTER (WHERE is_first = 1)").alias("subject"))
    articles = daily.where(F.col("kind") == ARTICLE).select("window", F.col("id").alias("tid"), "visits").join(threads, "tid")
    by_thread = Window.partitionBy("tid").orderBy("window")
    day_before = F.lag("window.end").over(by_thread) == F.col("window.start")
    articles = articles.withColumn("before", F.when(day_before, F.lag("visits").over(by_thread)).otherwise(F.lit(0)))
    articles = articles.withColumn("rise", F.col("visits") - F.col("before")).where(F.col("rise") > 0)
    articles = articles.join(followed, F.col("window.start") == F.col("_start"), "left_semi")
    dated = articles.select(window_time().alias("time"), "tid", "subject", "visits", "before", "rise")
    top = top_k_per_window(dated, k, "time", [F.col("rise").desc(), F.col("tid").asc()], rank_col="rank")
    return top.select("time", F.col("rank").cast("int").alias("rank"), "tid", "subject", "visits", "before", "rise")


def section_activity(facts: DataFrame, sections: DataFrame, posts: DataFrame, clock_offset: str = "8 hours") -> DataFrame:
    """Per day with visits and per section: visits to it and its articles, new threads and replies.

    Columns: time, fid, name, section_visits, article_visits, new_threads, replies; 0 where
    nothing happened, so silent boards show up. ``clock_offset`` moves post times to the
    site's clock, on which visits are logged.
    """
    measures = ("section_visits", "article_visits", "new_threads", "replies")
    daily = _daily_counts(facts)
    visited = daily.where(F.col("kind") == SECTION).select("window", F.col("id").alias("fid"), F.col("visits").alias(measures[0]))
    homes = posts.select(F.col("tid").alias("id"), "fid").distinct()
    read = daily.where(F.col("kind") == ARTICLE).join(homes, "id").select("window", "fid", F.col("visits").alias(measures[1]))
    posted = posts.select(
        "fid",
        (F.timestamp_seconds("dateline") + interval(clock_offset)).alias("event_ts"),
        F.coalesce(F.col("is_first") == 1, F.lit(False)).alias("opens"),
    )
    written = with_window(posted, "1 day").groupBy("window", "fid").agg(
        F.count_if("opens").alias(measures[2]), F.count_if(~F.col("opens")).alias(measures[3])
    )
    happened = visited.unionByName(read, True).unionByName(written, True)
    totals = happened.groupBy("window", "fid").agg(*[F.sum(m).alias(m) for m in measures])
    # The report has a row for each day and section by definition.
    board_days = daily.select("window").distinct().crossJoin(sections.select("fid", "name"))
    filled = board_days.join(totals, ["window", "fid"], "left")
    return filled.select(window_time().alias("time"), "fid", "name", *[F.coalesce(m, F.lit(0)).alias(m) for m in measures])


def watermark_delay_profile(facts: DataFrame) -> DataFrame:
    """How far facts lag behind the newest logged time read so far: (lag_minutes, facts, share).

    ``share`` is the part of all facts that a watermark delay of ``lag_minutes`` + 1 minutes would
    keep. ``facts`` carry their arrival. The running maximum is taken within each minute of arrival
    and carried over from the minutes before, of which only one row each is ordered in one task.
    """
    timed = facts.where(F.col("event_ts").isNotNull())
    minute = F.expr("unix_seconds(arrival) div 60").alias("_minute")
    arrived = checkpointed(timed.groupBy(minute, "arrival", "event_ts").agg(F.count(F.lit(1)).alias("n")))
    earlier = Window.orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    newest = arrived.groupBy("_minute").agg(F.max("event_ts").alias("_max"))
    newest = newest.select("_minute", F.max("_max").over(earlier).alias("_before"))
    so_far = F.max("event_ts").over(Window.partitionBy("_minute").orderBy("arrival"))
    lagged = arrived.withColumn("_now", so_far).join(newest, "_minute")
    lagged = lagged.withColumn("_newest", F.greatest("_now", "_before"))
    lag_minutes = F.expr("(unix_seconds(_newest) - unix_seconds(event_ts)) div 60").alias("lag_minutes")
    counts = lagged.groupBy(lag_minutes).agg(F.sum("n").alias("facts"))
    everything = Window.partitionBy()
    up_to = F.sum("facts").over(Window.orderBy("lag_minutes"))
    return counts.select("lag_minutes", "facts", (up_to / F.sum("facts").over(everything)).alias("share"))
