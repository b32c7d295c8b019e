"""From raw documents to packed training sequences, in five stages.

Low-quality documents go first, then lines that repeat earlier ones, then near-duplicate
documents (the one with the smallest id stays) and documents that hold benchmark passages. What
is left is tokenized and packed. Each stage's result is written as Parquet in the shared
checkpoint folder and read again by the next, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.llm.decontaminate import without_contaminated
from forumpulse.llm.lines import drop_repeated_lines
from forumpulse.llm.packing import pack_documents
from forumpulse.llm.quality import keep_good_documents
from forumpulse.llm.simhash import keep_one_per_component
from forumpulse.llm.text import read_table
from forumpulse.scratch import scratch_path


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts, trained on all labels."""
    return keep_good_documents(docs, read_table(spark, folder, "labels"))


def fresh_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that an earlier document or line already has."""
    shortened = drop_repeated_lines(docs)
    return shortened.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else shortened


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return keep_one_per_component(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return without_contaminated(docs, read_table(spark, folder, "benchmark"))


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of the documents, placed in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", fresh_lines),
    ("near-duplicate documents", distinct_documents),
    ("benchmark decontamination", clean_of_benchmarks),
    ("best-fit packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"corpus-stage-{number}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
