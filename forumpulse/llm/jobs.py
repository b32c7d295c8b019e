"""Ready-to-run corpus jobs over a folder of Parquet tables.

Each function takes a Spark session and the folder that holds ``documents`` (doc_id, text, lang,
source, n_chars) and, where a job needs them, ``benchmark`` (item_id, text) and ``labels``
(doc_id, quality), and returns a DataFrame with one row per document, finding or piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.llm.alignment import alignment_statistics
from forumpulse.llm.decontaminate import contaminated_passages
from forumpulse.llm.language import predict_languages, train_language_model
from forumpulse.llm.lines import drop_repeated_lines
from forumpulse.llm.packing import pack_documents
from forumpulse.llm.passages import without_repeated_passages
from forumpulse.llm.personal_data import ALWAYS, personal_data
from forumpulse.llm.quality import quality_scores, train_quality_model
from forumpulse.llm.simhash import near_duplicate_components
from forumpulse.llm.sketch import compare_with_edits
from forumpulse.llm.text import read_table


def held_out() -> Column:
    """True for the third of the documents (by a check sum of the id) that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of benchmark items found in documents, one row each, to see what leaked and where."""
    return contaminated_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")).drop("text_key")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces placed into as few 4096-token training sequences as possible."""
    packed = pack_documents(read_table(spark, folder, "documents"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled two thirds; the rest measures accuracy."""
    docs = read_table(spark, folder, "documents")
    model = train_language_model(docs.where(~held_out()))
    return predict_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labels of two thirds; the rest measures accuracy."""
    docs = read_table(spark, folder, "documents")
    model = train_quality_model(docs, read_table(spark, folder, "labels").where(~held_out()))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return quality_scores(docs, model).select("doc_id", held_out().alias("held_out"), "score", predicted)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the smallest id in its group of near-duplicates."""
    found = near_duplicate_components(read_table(spark, folder, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return found.select("doc_id", digits, "component_id")


def edited_document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, with their likeness, to judge how edits show."""
    return compare_with_edits(read_table(spark, folder, "documents"))


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document; the digest covers the four kinds always reported."""
    found = personal_data(read_table(spark, folder, "documents"))
    always = F.filter("spans", lambda s: s["kind"].isin(*ALWAYS))
    digest, spans = F.sha2(listed(always), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    return found.select("doc_id", *map(count_of, ALWAYS), digest, spans, F.col("spans.score").alias("scores"))


def count_of(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with lines taken out that repeat an earlier line up to one edited word."""
    return drop_repeated_lines(read_table(spark, folder, "documents"))


def tokenizer_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers cut every document, and how well each cut matches the corpus, to carry embeddings over."""
    aligned = alignment_statistics(read_table(spark, folder, "documents"), digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages that an earlier document has are taken out."""
    kept = without_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
