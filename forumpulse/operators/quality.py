"""One-row counts that show how much of the log input turns into visit facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.operators.facts import PLACEHOLDER_CLIENT_IP, PLACEHOLDER_ID, derive_facts
from forumpulse.operators.structure import structure_access_log


def parse_quality_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Counts over a table of cleaned lines, in a single pass.

    lines, null_lines (NULL line), parsed, status_200, facts (the status-200 records),
    placeholder_facts ('0.0.0.0' with ids '0'), null_time_facts and null_ip_facts.
    Repeated lines count each time.
    """
    marked = lines.select(F.col(line_col).isNull().alias("_null_line"), F.col(line_col))
    records = structure_access_log(marked, line_col)
    ok = F.col("is_parsed") & (F.col("status") == "200")
    rows = derive_facts(records.withColumn("_ok", ok), ("_null_line", "is_parsed", "_ok"))
    placeholder = (
        (F.col("client_ip") == PLACEHOLDER_CLIENT_IP)
        & (F.col("section_id") == PLACEHOLDER_ID)
        & (F.col("article_id") == PLACEHOLDER_ID)
    )
    fact = F.col("_ok")
    return rows.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_null_line")).alias("null_lines"),
        F.count_if(F.col("is_parsed")).alias("parsed"),
        F.count_if(fact).alias("status_200"),
        F.count_if(fact).alias("facts"),
        F.count_if(fact & placeholder).alias("placeholder_facts"),
        F.count_if(fact & F.col("event_ts").isNull()).alias("null_time_facts"),
        F.count_if(fact & F.col("client_ip").isNull()).alias("null_ip_facts"),
    )
