"""Best-fit packing of tokenized documents into training sequences of a fixed capacity.

How well documents pack depends on their lengths alone, and there are no more different
lengths than the capacity. So Spark counts the pieces of each length, the packing is planned
on those counts, and every piece then finds its place from its rank among pieces of its length.

The plan pairs large pieces (over a third of the capacity, of which no sequence holds more than
two) greedily, longest first, each with the longest partner that still fits. Smaller pieces
follow in falling length, each into the sequence whose gap it fills best.
"""

from __future__ import annotations

import os
import struct
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumpulse.llm.text import WordTable, map_rows, text_key
from forumpulse.scratch import checkpointed

CAPACITY = 4096
END_OF_DOCUMENT = 1
VOCABULARY = "word_bpe_49k.json"
PIECE_SCHEMA = "doc_id long, text_key long, piece int, start long, length long, ids_crc32 long"
RANKED_TOGETHER = 100_000
KEPT_WORDS = 800_000
LATIN_END = "\u0250"
#: Byte-level vocabularies write printable bytes as themselves and number the others from 256 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARACTERS = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in PRINTABLE)}


@lru_cache(maxsize=1)
def token_table(definition: str) -> WordTable:
    """The token ids of space-separated words, as little-endian 32-bit numbers, under a tokenizer definition."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)

    def ids(word: str) -> bytes:
        if word[-1:] in (".", ",") and word[-2:-1].lower().isalpha():
            return table[word[:-1]] + table[word[-1]]
        if word.isalpha() and max(word) < LATIN_END:
            # A plain word in Latin letters is one token sequence of the model; normalizing it is lower-casing.
            small = word.lower()
            if small != word:
                return table[small]
            found = [t.id for t in tokenizer.model.tokenize(word.encode().decode("latin-1").translate(BYTE_CHARACTERS))]
        else:
            found = tokenizer.encode(word, add_special_tokens=False).ids if word else []
        return struct.pack(f"<{len(found)}I", *found)

    table = WordTable(ids, KEPT_WORDS)
    return table


def token_ids(text: str | None, table: WordTable) -> bytes:
    """The ids of a whole text; the tokenizer never joins what a space or a line break parts."""
    return b"".join(map(table.__getitem__, (text or "").replace("\n", " ").split(" ")))


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, vocabulary: str | None = None) -> DataFrame:
    """Tokenized documents with the end mark, cut only where they exceed the capacity.

    ``vocabulary`` is the path of a tokenizer definition; by default the word-level vocabulary
    in the folder that TOKENIZER_DIR names. Its text is sent to the executors.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def rows(batch: pa.RecordBatch) -> dict[str, list]:
        table = token_table(definition.value)
        row, pieces, starts, lengths, sums = [], [], [], [], []
        for i, text in enumerate(batch.column("text").to_pylist()):
            ids = token_ids(text, table) + struct.pack("<I", END_OF_DOCUMENT)
            for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                part = ids[4 * start : 4 * (start + capacity)]
                row.append(i)
                pieces.append(piece)
                starts.append(start)
                lengths.append(len(part) // 4)
                sums.append(zlib.crc32(part))
        of = pa.array(row, pa.int64())
        ids, keys = batch.column("doc_id").take(of), batch.column("text_key").take(of)
        return {"doc_id": ids, "text_key": keys, "piece": pieces, "start": starts, "length": lengths, "ids_crc32": sums}

    return map_rows(docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), "text"), rows, PIECE_SCHEMA)


class PackingPlan:
    """Places for pieces in order of length: runs of equal lengths that fill sequences alike."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.sequences = capacity, 0
        self.gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.open: list[int] = []
        self.left = dict(counts)
        self.before = {}
        total = 0
        for length in sorted(counts):
            self.before[length] = total
            total += counts[length]
        self.runs: list[tuple[int, int, int, int, int]] = []
        large = sorted(n for n in counts if 3 * n > capacity)
        while large:
            self.pair(large)
        for length in sorted((n for n in counts if 3 * n <= capacity), reverse=True):
            self.fill(length)
        self.runs.sort()
        columns = np.array(self.runs, np.int64).reshape(-1, 5).T
        self.first, self.sequence, self.per_sequence, self.offset, self.length = columns

    def pair(self, large: list[int]) -> None:
        """Match the longest pieces left with the longest that fit beside them."""
        length = large[-1]
        at = bisect_left(large, self.capacity - length + 1) - 1
        if at >= 0 and large[at] == length and self.left[length] == 1:
            at -= 1
        partner = large[at] if at >= 0 else None
        if partner is None:
            bins = self.left[length]
        elif partner == length:
            bins = self.left[length] // 2
        else:
            bins = min(self.left[length], self.left[partner])
        self.place(length, bins, self.sequences, 1, 0)
        if partner is not None:
            self.place(partner, bins, self.sequences, 1, length)
        self.leave(self.capacity - length - (partner or 0), self.sequences, bins)
        self.sequences += bins
        for done in {length, partner or length}:
            if not self.left[done]:
                large.remove(done)

    def fill(self, length: int) -> None:
        """Put the pieces of one length into the tightest gaps, and the rest into new sequences."""
        while self.left[length]:
            at = bisect_left(self.open, length)
            if at == len(self.open):
                bins = -(-self.left[length] // (self.capacity // length))
                self.leave(self.capacity, self.sequences, bins)
                self.sequences += bins
                continue
            gap = self.open[at]
            start, bins = self.gaps[gap].pop()
            each = min(gap // length, self.left[length])
            used = min(bins, self.left[length] // each)
            self.place(length, used * each, start, each, self.capacity - gap)
            if used < bins:
                self.gaps[gap].append((start + used, bins - used))
            elif not self.gaps[gap]:
                del self.open[at]
            self.leave(gap - each * length, start, used)

    def place(self, length: int, pieces: int, sequence: int, each: int, offset: int) -> None:
        if pieces:
            self.runs.append((self.before[length], sequence, each, offset, length))
            self.before[length] += pieces
            self.left[length] -= pieces

    def leave(self, gap: int, sequence: int, bins: int) -> None:
        if gap and bins:
            if not self.gaps[gap]:
                insort(self.open, gap)
            self.gaps[gap].append((sequence, bins))

    def find(self, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces, given their ranks among all pieces in order of length."""
        run = np.searchsorted(self.first, rank, "right") - 1
        within = rank - self.first[run]
        each = self.per_sequence[run]
        return self.sequence[run] + within // each, self.offset[run] + within % each * self.length[run]


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the sequence and the offset of each; sequences are filled without gaps from 0.

    Ranks are counted in shares of each length, so no task holds all pieces of a common length.
    """
    pieces = checkpointed(pieces)
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = PackingPlan(counts, capacity)
    shares = 64 + sum(counts.values()) // RANKED_TOGETHER
    identity = ("doc_id", "text_key", "piece")
    dealt = pieces.withColumn("share", F.pmod(F.xxhash64(*identity), F.lit(shares)))
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("length", "share").count().withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0)))
    if not counts:
        return pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    among = F.row_number().over(Window.partitionBy("length", "share").orderBy(*identity)) - 1
    ranked = dealt.withColumn("among", among).join(starts.drop("count"), ["length", "share"])
    base = np.array([0, *np.cumsum([counts.get(n, 0) for n in range(capacity + 1)])], np.int64)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.find(rank.to_numpy(np.int64) + base[length.to_numpy(np.int64)])
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    placed = ranked.withColumn("place", place("length", F.col("before") + F.col("among")))
    return placed.select(*pieces.columns, "place.sequence_id", "place.offset")


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, vocabulary: str | None = None) -> DataFrame:
    """Every document's pieces with their places: doc_id, text_key, piece, start, length, ids_crc32, sequence_id, offset.

    A null or empty text is one piece that holds only the end mark. Repeated rows are packed as
    often as they occur. An empty table gives an empty result.
    """
    return pack(token_pieces(docs, capacity, vocabulary), capacity)
