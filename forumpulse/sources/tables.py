"""Forum tables kept as Parquet in one folder: log_messages, log_files, forum_sections, forum_posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def exact_file_glob(path: str) -> str:
    """A glob matching exactly ``path``, so a file stream source can watch a single file."""
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def forum_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Sections (boards): fid, fup, type, name, status, displayorder."""
    return read_table(spark, folder, "forum_sections")


def forum_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts: pid, fid, tid, subject, … (tid repeats once per post of the thread)."""
    return read_table(spark, folder, "forum_posts")


def log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Collected log-file lines: file_path, line_no, line."""
    return read_table(spark, folder, "log_files")
