"""Rotated access-log files: a folder of text files, read in batch or as new files land."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _without_final_cr(value: Column) -> Column:
    return F.regexp_replace(value, "\r\\z", "")


def read_log_folder(spark: SparkSession, folder: str, with_path: bool = False) -> DataFrame:
    """Every line of every file under ``folder``, as ``line`` (a final CR removed).

    Lines are split at line feeds only, so a stray carriage return inside a line does
    not cut it in two. ``with_path`` adds the source file's path as ``file_path``.
    """
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    cols = [_without_final_cr(F.col("value")).alias("line")]
    if with_path:
        cols.append(F.col("_metadata.file_path").alias("file_path"))
    return raw.select(*cols)


def stream_log_folder(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None, with_path: bool = False
) -> DataFrame:
    """New files of ``folder`` as a stream of ``line`` rows; each file is read once."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.text(folder)
    cols = [_without_final_cr(F.col("value")).alias("line")]
    if with_path:
        cols.append(F.col("_metadata.file_path").alias("file_path"))
    return raw.select(*cols)
