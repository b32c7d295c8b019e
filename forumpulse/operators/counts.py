"""Window counts of visits: per section, per article, per client, before or after joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.operators.windows import window_time

# Kinds of items counted per window.
SECTION, ARTICLE, CLIENT = "section", "article", "client"
VISIT_COLUMNS = ("client_ip", "visit_time", "section_id", "article_id")


def count_per_window(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows per window and keys, as ``sum``."""
    return rows.groupBy("window", *keys).agg(F.count(F.lit(1)).alias("sum"))


def window_item_counts(
    windowed_facts: DataFrame, kinds: tuple[str, ...] = (SECTION, ARTICLE, CLIENT), with_visit: bool = False
) -> DataFrame:
    """One count table of a window's visits: (window, kind, item, sum).

    Each fact is unpivoted into up to three items: its section id if not '', its
    article id if not '', and its client address (NULL included) if it carries either
    id. All three reports then share this one aggregation and its single shuffle;
    partial aggregation absorbs hot keys such as a crawler address or id '0'.
    ``kinds`` limits the unpivot when only some reports are wanted. ``with_visit`` adds a
    ``visit`` column: for client items, one of the visits counted.
    """
    content = (F.col("section_id") != "") | (F.col("article_id") != "")
    choices = {
        SECTION: (F.col("section_id"), F.col("section_id") != ""),
        ARTICLE: (F.col("article_id"), F.col("article_id") != ""),
        CLIENT: (F.col("client_ip"), content),
    }
    items = F.array(
        *[
            F.struct(F.lit(kind).alias("kind"), choices[kind][0].alias("item"), choices[kind][1].alias("keep"))
            for kind in kinds
        ]
    )
    if not with_visit:
        unpivoted = windowed_facts.select("window", F.inline(items)).where(F.col("keep"))
        return count_per_window(unpivoted, "kind", "item")
    visit = F.struct(*VISIT_COLUMNS).alias("visit")
    unpivoted = windowed_facts.select("window", visit, F.inline(items)).where(F.col("keep"))
    return unpivoted.groupBy("window", "kind", "item").agg(
        F.count(F.lit(1)).alias("sum"), F.min(F.when(F.col("kind") == CLIENT, F.col("visit"))).alias("visit")
    )


def merged_counts(counts: DataFrame, length: str, slide: str | None = None, start: str = "0 seconds") -> DataFrame:
    """Counts of short windows added up to those of longer ones, which must begin and end where short ones do.

    ``start`` moves the windows, which otherwise are aligned to 1970-01-01.
    """
    longer = F.window("window.start", length, slide or length, start).alias("window")
    return counts.select(longer, "kind", "item", "sum").groupBy("window", "kind", "item").agg(F.sum("sum").alias("sum"))


def with_time(counts: DataFrame) -> DataFrame:
    """Replace the window struct with its report time text."""
    return counts.withColumn("time", window_time()).drop("window")
