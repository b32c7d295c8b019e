"""Structure raw log lines into access records, and split off the lines that do not parse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.functions.logline import RAW_FIELDS, client_address, split_line_fields

# Columns of an access record, after the caller's own columns.
RECORD_FIELDS = (
    "client_ip",
    "ident",
    "remote_user",
    "time_raw",
    "request",
    "status",
    "bytes_sent",
    "referer",
    "user_agent",
)


def structure_access_log(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the nine record fields and ``is_parsed`` to a table of cleaned lines.

    Every input row is kept. Rows whose line does not parse (NULL lines included) get
    ``is_parsed`` false and NULL fields. The line itself is dropped.

    The line regex is evaluated once per row: its split result goes through a
    one-element ``inline``, which keeps Catalyst from copying the regex into later
    filters and projections.
    """
    keep = [c for c in lines.columns if c != line_col]
    split = lines.select(*[F.col(c) for c in keep], split_line_fields(F.col(line_col)).alias("_parts"))
    parts = F.col("_parts")
    parsed = F.coalesce(F.size(parts) == len(RAW_FIELDS), F.lit(False))
    fields = [F.when(parsed, F.get(parts, i)).alias(name) for i, name in enumerate(RAW_FIELDS)]
    staged = split.select(
        *[F.col(c) for c in keep],
        F.inline(F.array(F.struct(*fields, parsed.alias("is_parsed")))),
    )
    return staged.select(
        *[F.col(c) for c in keep],
        client_address(F.col("host")).alias("client_ip"),
        *[F.col(c) for c in RECORD_FIELDS[1:]],
        F.col("is_parsed"),
    )


def drop_malformed(records: DataFrame) -> DataFrame:
    """Keep the records that parse; the flag column is dropped."""
    return records.where(F.col("is_parsed")).drop("is_parsed")


def successful_requests(records: DataFrame) -> DataFrame:
    """Keep parsed records whose status text is exactly '200'."""
    return records.where(F.col("is_parsed") & (F.col("status") == "200"))
