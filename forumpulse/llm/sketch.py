"""Document fingerprints as invertible Bloom lookup tables over passage digests.

A text is cut into sentences and lines; each digest goes into three cells of a small table, which
hold a count, the XOR of the digests and the XOR of their check sums. Subtracting the tables of two
texts cancels what they share. Cells left with a single digest give it away, and taking it out of
its other cells uncovers more: peeling recovers exactly the digests that differ. When too many
differ for the table, both sides are sketched again in a table four times as large.

The tables of all pairs of a batch are built, subtracted and peeled together.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.llm.text import groups_by_size, text_key

PASSAGE = re.compile(r"[^.!?\n]{1,200}[.!?\n]*|[.!?\n]+")
TABLES = 3
CELLS = 12
GROWTH = 4
BATCH_CHARS = 3_000_000
BUCKETS_PER_PARTITION = 4
NO_ID = -(1 << 63)


def digests(text: str | None) -> np.ndarray:
    """The distinct digests of a text's passages: sentences and lines, cut after 200 characters."""
    found = {xxhash.xxh64_intdigest(p.strip().encode("utf-8", "surrogatepass")) for p in PASSAGE.findall(text or "")}
    return np.sort(np.fromiter(found, np.uint64, len(found)))


def mix(keys: np.ndarray, salt: int) -> np.ndarray:
    keys = (keys ^ np.uint64(salt * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(30))


class Sketches:
    """One table of cells for each owner, side by side."""

    def __init__(self, owners: int, cells: int):
        self.cells = cells
        self.count = np.zeros(owners * cells, np.int64)
        self.keys = np.zeros(owners * cells, np.uint64)
        self.checks = np.zeros(owners * cells, np.uint64)

    def put(self, owner: np.ndarray, keys: np.ndarray, times: np.ndarray | int) -> None:
        """Add (times 1) or take away (times -1) digests."""
        part = self.cells // TABLES
        check = mix(keys, TABLES)
        for table in range(TABLES):
            cell = owner * self.cells + table * part + (mix(keys, table) % np.uint64(part)).astype(np.int64)
            np.add.at(self.count, cell, times)
            np.bitwise_xor.at(self.keys, cell, keys)
            np.bitwise_xor.at(self.checks, cell, check)

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Take out every digest that can be recovered: owner, digest, side (1 or -1)."""
        found = []
        while True:
            single = np.flatnonzero(np.abs(self.count) == 1)
            single = single[self.checks[single] == mix(self.keys[single], TABLES)]
            if not len(single):
                break
            owner, keys, side = single // self.cells, self.keys[single], self.count[single]
            order = np.lexsort((keys, owner))
            owner, keys, side = owner[order], keys[order], side[order]
            new = np.r_[True, (owner[1:] != owner[:-1]) | (keys[1:] != keys[:-1])]
            found.append((owner[new], keys[new], side[new]))
            self.put(*found[-1][:2], -found[-1][2])
        empty = np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64)
        return tuple(np.concatenate(x) for x in zip(empty, *found, strict=True))

    def undecoded(self) -> np.ndarray:
        left = (self.count != 0) | (self.keys != 0) | (self.checks != 0)
        return np.flatnonzero(left.reshape(-1, self.cells).any(1))


def gather(sets: list[np.ndarray], chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    owner = np.repeat(np.arange(len(chosen)), [len(sets[i]) for i in chosen])
    return owner, np.concatenate([np.empty(0, np.uint64), *(sets[i] for i in chosen)])


def differing_digests(left: list[np.ndarray], right: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each pair of digest sets, the digests only the left one has and those only the right one has."""
    result = [(np.empty(0, np.uint64),) * 2] * len(left)
    waiting, cells = np.arange(len(left)), CELLS
    while len(waiting):
        sketches = Sketches(len(waiting), cells)
        sketches.put(*gather(left, waiting), 1)
        sketches.put(*gather(right, waiting), -1)
        owner, keys, side = sketches.peel()
        failed = sketches.undecoded()
        order = np.argsort(owner, kind="stable")
        keys, side = keys[order], side[order]
        ends = np.searchsorted(owner[order], np.arange(len(waiting) + 1))
        for k in np.setdiff1d(np.arange(len(waiting)), failed):
            own, sides = keys[ends[k] : ends[k + 1]], side[ends[k] : ends[k + 1]]
            result[waiting[k]] = own[sides == 1], own[sides == -1]
        waiting, cells = waiting[failed], cells * GROWTH
    return result


def likeness(left: list[np.ndarray], right: list[np.ndarray]) -> list[float]:
    """Shared digests over all digests of each pair, from what peeling recovers; two empty sets are alike."""
    scores = []
    for a, b, (only_a, only_b) in zip(left, right, differing_digests(left, right), strict=True):
        shared, apart = len(a) - len(only_a), len(only_a) + len(only_b)
        scores.append(shared / (shared + apart) if shared + apart else 1.0)
    return scores


def as_text(sets: list[np.ndarray]) -> list[str]:
    """The first table of each set as text: the number of digests, then counts, digests and checks of the cells."""
    sketches = Sketches(len(sets), CELLS)
    sketches.put(*gather(sets, np.arange(len(sets))), 1)
    cells = np.rec.fromarrays([sketches.count.astype("<u2"), sketches.keys.astype("<u8"), sketches.checks.astype("<u2")])
    size = CELLS * cells.dtype.itemsize
    raw = cells.tobytes()
    return [f"{len(s)}:{base64.b64encode(raw[i * size : (i + 1) * size]).decode()}" for i, s in enumerate(sets)]


def next_to_each_other(docs: DataFrame) -> DataFrame:
    """Rows dealt into buckets of neighbouring ids, in falling order of id; each bucket ends with its successor.

    Columns: bucket, guest, order_id, doc_id, text_key, text. The first row of the next bucket is
    repeated as a guest at the end of the one before it, and the very first row after the last.
    """
    spark = docs.sparkSession
    order_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    rows = docs.select(F.col("doc_id").cast("long"), order_id.alias("order_id"), "text", text_key().alias("text_key"))
    parts = BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(1, parts)]
    edges = rows.agg(F.percentile_approx("order_id", shares, 20 * parts)).first()[0]
    edges = np.unique(np.array(edges or [], np.int64))

    @F.pandas_udf("long")
    def bucket_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, ids.to_numpy(np.int64)))

    highest = rows.select("order_id", bucket_of("order_id").alias("bucket")).groupBy("bucket").agg(F.max("order_id").alias("top"))
    tops = sorted((row["bucket"], row["top"]) for row in highest.collect())
    hosts = {top: tops[(i + 1) % len(tops)][0] for i, (_, top) in enumerate(tops)}

    @F.pandas_udf("array<struct<bucket: long, guest: boolean>>")
    def seats(ids: pd.Series) -> pd.Series:
        own = np.searchsorted(edges, ids.to_numpy(np.int64))
        return pd.Series([[(b, False)] + ([(hosts[i], True)] if i in hosts else []) for i, b in zip(ids, own.tolist(), strict=True)])

    seated = rows.withColumn("seat", F.explode(seats("order_id"))).select("seat.*", "order_id", "doc_id", "text_key", "text")
    return seated.repartition("bucket").sortWithinPartitions("bucket", "guest", F.desc("order_id"), "text_key")


def edited(text: str, successor: str) -> str:
    """The text with its last third replaced by as much of the beginning of the next document."""
    cut = len(text) // 3
    return text[: len(text) - cut] + successor[:cut]


EDIT_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
    ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
])


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, an edited version of it and its successor, and say how alike they are.

    The successor is the document with the next smaller id (rows without an id come last; after
    the last row comes the first). A null text counts as empty. Columns: doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            rows = list(zip(*(batch.column(c).to_pylist() for c in ("bucket", "guest", "doc_id", "text")), strict=True))
            rows = [last, *rows] if last else rows
            last = rows[-1]
            # A row is complete once its successor is known; guests only serve as successors.
            pairs = [(a[2], a[3] or "", b[3] or "") for a, b in zip(rows, rows[1:], strict=False) if not a[1] and a[0] == b[0]]
            for part in groups_by_size((len(text) for _, text, _ in pairs), BATCH_CHARS):
                yield compared(pairs[part])

    return next_to_each_other(docs).select("bucket", "guest", "doc_id", "text").mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    )


def compared(pairs: list[tuple[int | None, str, str]]) -> pa.RecordBatch:
    edits = [edited(text, successor) for _, text, successor in pairs]
    own, changed, following = ([digests(t) for t in texts] for texts in ([p[1] for p in pairs], edits, [p[2] for p in pairs]))
    columns = [
        [p[0] for p in pairs],
        [len(p[1]) for p in pairs],
        [sha256(e.encode("utf-8", "surrogatepass")).hexdigest() for e in edits],
        as_text(own),
        as_text(changed),
        likeness(own, changed),
        likeness(own, following),
    ]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, EDIT_SCHEMA, strict=True)], schema=EDIT_SCHEMA)
