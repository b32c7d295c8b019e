"""Reports on single requests: response sizes, links to missing pages and arrivals from searches.

All take access records as :func:`~forumpulse.operators.structure.structure_access_log` gives them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumpulse.functions.request import numeric_id
from forumpulse.operators.facts import normalize_log_times, split_requests, tag_article_ids, tag_section_ids
from forumpulse.operators.structure import successful_requests
from forumpulse.operators.windows import window_time, with_window

# Values kept per level of a size summary; a percentile's rank is then off by less than half a percent.
SUMMARY_VALUES = 800


def size_summaries(records: DataFrame, length: str = "1 hour") -> DataFrame:
    """Mergeable summaries of response sizes per window and section: (window, section_id, responses, sizes).

    A size of '-' counts as 0; other text that is no 64-bit number is left out.
    """
    size = F.when(F.col("bytes_sent") == "-", F.lit(0)).otherwise(numeric_id(F.col("bytes_sent")))
    found = tag_section_ids(split_requests(normalize_log_times(successful_requests(records)))).withColumn("size", size)
    sized = with_window(found.where("section_id != '' AND size IS NOT NULL").select("event_ts", "section_id", "size"), length)
    sketch = F.kll_sketch_agg_bigint("size", SUMMARY_VALUES)
    return sized.groupBy("window", "section_id").agg(F.count(F.lit(1)).alias("responses"), sketch.alias("sizes"))


def response_sizes(summaries: DataFrame, length: str | None = None) -> DataFrame:
    """Median and 99th percentile of response sizes: (time, section_id, responses, median, p99).

    ``length`` merges the stored summaries to longer windows first.
    """
    if length is not None:
        longer = F.window("window.start", length).alias("window")
        merged = F.kll_merge_agg_bigint("sizes", SUMMARY_VALUES).alias("sizes")
        summaries = summaries.select(longer, "section_id", "responses", "sizes").groupBy("window", "section_id").agg(F.sum("responses").alias("responses"), merged)
    quantile = lambda q: F.kll_sketch_get_quantile_bigint("sizes", F.lit(q))
    return summaries.select(window_time().alias("time"), "section_id", "responses", quantile(0.5).alias("median"), quantile(0.99).alias("p99"))


def broken_links(records: DataFrame) -> DataFrame:
    """Links that led to a missing page: (referer, uri, requests, clients, last_seen).

    Requests are counted per client first, so a link that everybody follows is spread over tasks.
    """
    missing = normalize_log_times(split_requests(records.where("is_parsed AND status = '404' AND referer NOT IN ('', '-')")))
    by_client = missing.where("uri IS NOT NULL").groupBy("referer", "uri", "client_ip").agg(
        F.count(F.lit(1)).alias("requests"), F.max("event_ts").alias("last_seen")
    )
    return by_client.groupBy("referer", "uri").agg(
        F.sum("requests").alias("requests"), F.count("client_ip").alias("clients"), F.max("last_seen").alias("last_seen")
    )


def percent_decoded(text: Column) -> Column:
    """Form-encoded text as plain text; NULL where '%' stands without two hexadecimal digits or the bytes are no UTF-8."""
    # After each '%' come the two digits of a byte; everything else stands for itself.
    parts = F.split(F.replace(text, F.lit("+"), F.lit(" ")), "%")
    coded = F.transform(F.slice(parts, 2, F.size(parts)), lambda p: F.concat(F.substring(p, 1, 2), F.hex(F.substring(p, 3, 1 << 30))))
    joined = F.unhex(F.concat(F.hex(F.element_at(parts, 1)), F.array_join(coded, "")))
    return F.when(~text.rlike("%(?![0-9A-Fa-f]{2})"), F.try_validate_utf8(joined.cast("string")))


def search_arrivals(records: DataFrame, parameter: str = "q") -> DataFrame:
    """Visits per search phrase and article: (phrase, tid, visits).

    The phrase is the value of the referer's first ``parameter``, decoded, without outer spaces.
    """
    found = tag_article_ids(split_requests(successful_requests(records)))
    referer, name = F.col("referer"), f"{parameter}="
    query = F.substring_index(F.substring(referer, F.instr(referer, "?") + F.lit(1), F.lit(1 << 30)), "#", 1)
    given = F.get(F.filter(F.split(query, "&"), lambda p: p.startswith(name)), 0)
    phrase = F.trim(percent_decoded(F.substring(given, len(name) + 1, 1 << 30)))
    arrived = found.where(F.instr(referer, "?") > 0).select(phrase.alias("phrase"), numeric_id(F.col("article_id")).alias("tid"))
    return arrived.where("phrase != '' AND tid IS NOT NULL").groupBy("phrase", "tid").agg(F.count(F.lit(1)).alias("visits"))
