"""Write a result as a Parquet table in the shared scratch folder and read it back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from forumpulse.scratch import scratch_path


def write_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` to ``path`` (a fresh folder under the checkpoint folder by default).

    An existing ``path`` is never replaced: the write fails instead. Returns the
    written table, read back, so later steps start from stored data rather than
    recomputing the lineage.
    """
    spark = df.sparkSession
    target = path or scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
