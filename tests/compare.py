"""Helpers that compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import os

import duckdb

TABLES = ("log_messages", "log_files", "forum_sections", "forum_posts", "shipped_messages", "section_history", "reply_log")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normal(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.replace(microsecond=value.microsecond)
    if isinstance(value, decimal.Decimal):
        return int(value) if value == int(value) else float(value)
    if isinstance(value, bytearray):
        return bytes(value)
    return value


def as_multiset(rows) -> collections.Counter:
    return collections.Counter(tuple(normal(v) for v in row) for row in rows)


def compare(spark_df, con, sql: str) -> tuple[bool, str]:
    """Compare as multisets of rows; the Spark columns must come in the SQL's order."""
    got = as_multiset(tuple(r) for r in spark_df.collect())
    want = as_multiset(con.sql(sql).fetchall())
    if got == want:
        return True, f"{sum(got.values())} rows equal"
    extra = list((got - want).items())[:5]
    missing = list((want - got).items())[:5]
    return False, f"spark={sum(got.values())} duckdb={sum(want.values())}\n  only spark: {extra}\n  only duckdb: {missing}"
