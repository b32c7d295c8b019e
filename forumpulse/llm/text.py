"""Helpers shared by the operators: row keys, Arrow batch mapping and word hashing."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.scratch import scratch_path

WORDS = re.compile(r"\w+")
CACHED_WORDS = 400_000
LONGEST_CACHED = 64
ROW = ["_row_id", "_row_key"]
SLICE_BYTES = 8_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_key() -> Column:
    """A 64-bit key of a row's text; with the document id it names the row, and rows alike in both are one document."""
    return F.xxhash64(F.coalesce("text", F.lit("")), F.col("text").isNull(), F.col("doc_id").isNull())


def with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns ``ROW``, which name each row and are never null."""
    return docs.withColumns(dict(zip(ROW, (F.coalesce(F.col("doc_id").cast("long"), F.lit(0)), text_key()), strict=True)))


def row_key_of(found: DataFrame) -> list[Column]:
    """The columns ``ROW`` of a table with doc_id and text_key."""
    return [F.coalesce(found["doc_id"], F.lit(0)).alias(ROW[0]), found["text_key"].alias(ROW[1])]


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a compressed table in the shared scratch folder and read again, which cuts its lineage."""
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_rows(df: DataFrame, rows_of: Callable[[pa.RecordBatch], dict[str, list]], schema: str) -> DataFrame:
    """Apply ``rows_of`` to Arrow batches of about 8 MB of ``df``; it returns the output columns of a batch."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(1, batch.num_rows * SLICE_BYTES // max(1, batch.nbytes))
            for start in range(0, batch.num_rows, step):
                columns = rows_of(batch.slice(start, step))
                yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)


class WordTable(dict):
    """Values of words, computed on first use and kept while the worker lives.

    At most ``limit`` words of up to 64 characters are kept; then the table starts anew.
    """

    def __init__(self, value: Callable[[str], object], limit: int = CACHED_WORDS):
        super().__init__()
        self.value, self.limit = value, limit

    def __missing__(self, word: str) -> object:
        if len(self) >= self.limit:
            self.clear()
        found = self.value(word)
        if len(word) <= LONGEST_CACHED:
            self[word] = found
        return found


def hash_of(word: str) -> int:
    return xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"))


def plain_hash(word: str) -> int:
    """A hash of the letters and digits of a word; zero for a word without any."""
    plain = "".join(WORDS.findall(word))
    return hash_of(plain) if plain else 0


HASHES, PLAIN_HASHES = WordTable(hash_of), WordTable(plain_hash)


def word_hashes(words: list[str]) -> np.ndarray:
    """One 64-bit hash per word."""
    return np.fromiter(map(HASHES.__getitem__, words), np.uint64, len(words))


def plain_word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash per space-separated word, regardless of case and punctuation; words of punctuation alone are left out."""
    words = (text or "").lower().split()
    hashes = np.fromiter(map(PLAIN_HASHES.__getitem__, words), np.uint64, len(words))
    return hashes[hashes != 0]


def groups_by_size(sizes: Iterable[int], limit: int) -> Iterator[slice]:
    """Cut a run of items into consecutive slices whose sizes add up to about ``limit``."""
    start, total, stop = 0, 0, 0
    for stop, size in enumerate(sizes, 1):
        total += size
        if total >= limit:
            yield slice(start, stop)
            start, total = stop, 0
    if start < stop:
        yield slice(start, stop)
