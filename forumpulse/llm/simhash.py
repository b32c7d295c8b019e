"""Near-duplicate documents by SimHash fingerprints and a Gray-ordered hierarchical index.

A fingerprint has 64 bits, each the majority of that bit over the hashes of a document's
word shingles. Documents whose fingerprints differ in few bits are linked; a component
is everything reachable over such links.

Finding links: at most three differing bits leave one of four 16-bit blocks equal, so each block
is a bucket key and no pair is missed. Buckets grow with the number of documents, and an index
searches them: fingerprints are sorted by Gray rank, which puts similar ones side by side. Runs of
neighbours become nodes that hold the bits their members share, runs of nodes become upper nodes,
up to one for the bucket. A search adds up the differences on the way down and leaves out every
node, with all below it, that exceeds the bound.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumpulse.llm.components import connected_components
from forumpulse.llm.text import ROW, map_rows, row_key_of, text_key, with_row_key
from forumpulse.scratch import checkpointed

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
HASHES_AT_ONCE = 1 << 17
RUN = 8
CROWDED_BUCKET = 32_768
PAIRS_AT_ONCE = 1 << 21


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text; a text without words has fingerprint zero."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    n = len(words) - shingle_words + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    ones = np.zeros(64, np.int64)
    for start in range(0, n, HASHES_AT_ONCE):
        size = min(HASHES_AT_ONCE, n - start)
        hashes = np.fromiter((xxhash.xxh64_intdigest(next(shingles), SEED) for _ in range(size)), "<u8", size)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_key, fingerprint as a signed long) of every row."""

    def rows(batch: pa.RecordBatch) -> dict[str, list]:
        found = np.array([simhash(t, shingle_words) for t in batch.column("text").to_pylist()], np.uint64)
        return {"doc_id": batch.column("doc_id"), "text_key": batch.column("text_key"), "fingerprint": found.view(np.int64)}

    source = docs.select(F.col("doc_id").cast("long"), "text", text_key().alias("text_key"))
    return map_rows(source, rows, "doc_id long, text_key long, fingerprint long")


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each 64-bit value in the reflected Gray sequence."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class Level(NamedTuple):
    """The nodes of one height in the index: where each begins and ends, and what its members share."""

    start: np.ndarray
    end: np.ndarray
    bits: np.ndarray
    mask: np.ndarray


class GrayIndex:
    """A tree of shared bit patterns over the fingerprints of each bucket, sorted by Gray rank."""

    def __init__(self, bucket: np.ndarray, fingerprint: np.ndarray):
        order = np.lexsort((gray_rank(fingerprint), bucket))
        bucket, self.items = bucket[order], fingerprint[order]
        n = len(order)
        first = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
        sizes = np.diff(np.r_[first, n])
        self.bucket_no = np.repeat(np.arange(len(first)), sizes)
        self.largest = int(sizes.max())
        place = np.arange(n) - first[self.bucket_no]
        self.levels, width = [], 1
        while width < self.largest or not self.levels:
            width *= RUN
            self.levels.append(self.level(np.flatnonzero(place % width == 0)))

    def level(self, start: np.ndarray) -> Level:
        every, some = np.bitwise_and.reduceat(self.items, start), np.bitwise_or.reduceat(self.items, start)
        return Level(start, np.r_[start[1:], len(self.items)], every, ~(every ^ some))

    def candidates(self, start: int, stop: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (i, j) with start <= i < stop and i < j that no node of the index rules out."""
        i = np.arange(start, stop)
        node = self.bucket_no[i]
        above = self.levels[-1]
        apart = np.bitwise_count((self.items[i] ^ above.bits[node]) & above.mask[node])
        for level in reversed(self.levels[:-1]):
            at, child = expand(np.arange(len(i)), *(np.searchsorted(level.start, edge[node]) for edge in (above.start, above.end)))
            later = level.end[child] > i[at] + 1
            at, child = at[later], child[later]
            added = level.mask[child] & ~above.mask[node[at]]
            apart = apart[at] + np.bitwise_count((self.items[i[at]] ^ level.bits[child]) & added)
            near = apart <= max_bits
            i, node, apart, above = i[at[near]], child[near], apart[near], level
        return expand(i, np.maximum(above.start[node], i + 1), np.maximum(above.end[node], i + 1))

    def later_matches(self, start: int, stop: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (i, j) with start <= i < stop, i < j, in one bucket and within ``max_bits``."""
        i, j = self.candidates(start, stop, max_bits)
        near = np.bitwise_count(self.items[i] ^ self.items[j]) <= max_bits
        return i[near], j[near]


def expand(keys: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key with every number of its range."""
    sizes = stops - starts
    offsets = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return np.repeat(keys, sizes), np.repeat(starts, sizes) + offsets


def join_labels(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Labels after linking the items i and j: the smallest item of each linked set.

    Whole sets are joined, by the items that label them, so links of earlier calls stay.
    """
    while (apart := labels[i] != labels[j]).any():
        i, j = i[apart], j[apart]
        np.minimum.at(labels, np.maximum(labels[i], labels[j]), np.minimum(labels[i], labels[j]))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def bucket_links(bucket: np.ndarray, fingerprint: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is linked inside each bucket: at most one per fingerprint, to the set's first."""
    if not len(bucket):
        return fingerprint, fingerprint
    index = GrayIndex(bucket, fingerprint)
    labels = np.arange(len(bucket))
    searches = max(1, PAIRS_AT_ONCE // index.largest)
    for start in range(0, len(bucket), searches):
        i, j = index.later_matches(start, min(start + searches, len(bucket)), max_bits)
        labels = join_labels(labels, i, j)
    linked = np.flatnonzero(labels != np.arange(len(labels)))
    return index.items[linked], index.items[labels[linked]]


def bucket_keys(fingerprint: Column) -> Column:
    """The four bucket keys of a fingerprint: the number of the block, then its 16 bits."""
    block = lambda k: F.shiftrightunsigned(fingerprint, 16 * k).bitwiseAND(0xFFFF)
    return F.array(*(F.lit(k << 16).cast("long") + block(k) for k in range(4)))


def crowded_parts(keyed: DataFrame, limit: int) -> DataFrame:
    """Give each row the part of its bucket in which it is compared.

    A bucket of more than ``limit`` fingerprints is dealt into shares, and every two shares
    are compared in a part of their own, so one bucket spreads over many tasks.
    """
    crowded = keyed.groupBy("bucket").count().where(F.col("count") > limit)
    crowded = crowded.select("bucket", F.ceil(2 * F.col("count") / limit).cast("int").alias("shares"))
    share = F.pmod(F.xxhash64("fingerprint"), F.col("shares")).cast("int")
    parts = F.transform(
        F.array_except(F.sequence(F.lit(0), F.col("shares") - 1), F.array(share)),
        lambda other: F.least(share, other) * F.col("shares") + F.greatest(share, other),
    )
    part = F.explode(F.when(F.col("shares").isNull(), F.array(F.lit(0))).otherwise(parts))
    return keyed.join(crowded, "bucket", "left").select("bucket", "fingerprint", part.alias("part"))


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS, crowded: int = CROWDED_BUCKET) -> DataFrame:
    """Links (high, low) between distinct fingerprints that connect all within ``max_bits`` (up to 3) of each other."""
    if not 0 <= max_bits <= 3:
        raise ValueError("bucket keys are exact for up to three differing bits")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, items = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            key = batch.column("group").to_numpy(zero_copy_only=False)
            bucket = np.r_[bucket, key]
            items = np.r_[items, batch.column("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)]
            if len(bucket):
                whole = np.searchsorted(bucket, bucket[-1])
                yield as_links(*bucket_links(bucket[:whole], items[:whole], max_bits))
                bucket, items = bucket[whole:], items[whole:]
        yield as_links(*bucket_links(bucket, items, max_bits))

    keyed = distinct.select("fingerprint", F.explode(bucket_keys(F.col("fingerprint"))).alias("bucket"))
    dealt = crowded_parts(keyed, crowded).select(F.xxhash64("bucket", "part").alias("group"), "fingerprint")
    dealt = dealt.repartition("group").sortWithinPartitions("group")
    return dealt.mapInArrow(run, "high long, low long").distinct()


def as_links(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    a, b = a.view(np.int64), b.view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], names=["high", "low"])


def near_duplicate_components(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, text_key, fingerprint, component_id, root) of every row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over fingerprints at most ``max_bits``
    apart, the document itself included. Null and empty texts have fingerprint zero and are
    linked like any other. Repeated rows appear as often as they occur. A row without an id
    takes part like any other; a component whose members all lack an id has a null id.
    ``root`` is the component's smallest fingerprint, which names it in any case.
    """
    marked = checkpointed(fingerprints(docs, shingle_words))
    distinct = checkpointed(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id", "root")
    return marked.join(named, "fingerprint").select("doc_id", "text_key", "fingerprint", "component_id", "root")


def keep_one_per_component(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each component: the one with the smallest id, of several the one with the smallest text key."""
    found = near_duplicate_components(docs, shingle_words, max_bits)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    kept = found.groupBy("root").agg(F.min(order).alias("kept"))
    kept = kept.select("kept.doc_id", "kept.text_key")
    keyed = with_row_key(docs).join(kept.select(row_key_of(kept)), ROW, "left_semi")
    return keyed.dropDuplicates(ROW).select(docs.columns)
