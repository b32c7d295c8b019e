"""Benchmark decontamination: documents that contain passages of test items, with replaced words tolerated.

Seeds are windows of eight words in which a fixed mask ignores two. Of any thirteen aligned
words with up to two replaced, at least one window still matches under one of the two masks,
so no overlap that the check accepts is missed. An item of fewer than thirteen words must match
as a whole: it is cut into two parts more than words may be replaced, so two parts always stay
intact, and each pair of parts is a mask. Every window of every document is hashed under the
masks that the test items need and joined with the items' hashes; around each hit the document is
laid beside the item and the overlap is verified word by word.

The benchmark is the stated query set: it is matched in blocks of a fixed number of words, each
sent to the executors, against all documents. Documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.llm.text import ROW, groups_by_size, map_rows, plain_word_hashes, row_key_of, text_key, with_row_key

MASKS = ((0, 1, 2, 3, 6, 7), (0, 1, 3, 5, 6, 7))
SPAN = 8
OVERLAP_WORDS = 13
SIMILARITY = 0.8
BLOCK_WORDS = 2_000_000
BATCH_WORDS = 1_000_000
TABLE_BITS = 22
FOUND_SCHEMA = "doc_id long, text_key long, item_id long, first_word long, n_words int, n_equal int"


def masks_for(size: int) -> tuple[int, tuple[tuple[int, ...], ...]]:
    """Window length and masks for items of ``size`` words; from ``OVERLAP_WORDS`` on they are the same."""
    if size >= OVERLAP_WORDS:
        return SPAN, MASKS
    replaced = size - ceil(SIMILARITY * size)
    parts = np.array_split(np.arange(size), replaced + 2)
    return size, tuple((*a.tolist(), *b.tolist()) for a, b in combinations(parts, 2))


def seeds(words: np.ndarray, size: int) -> list[np.ndarray]:
    """For each mask of items with ``size`` words, the hash of every window of a word sequence."""
    span, masks = masks_for(size)
    n = max(0, len(words) - span + 1)
    found = []
    with np.errstate(over="ignore"):
        for number, mask in enumerate(masks, 1):
            total = np.full(n, 100 * size + number, np.uint64)
            for place in mask:
                total = (total + words[place : place + n]) * np.uint64(0x9E3779B97F4A7C15)
                total ^= total >> np.uint64(29)
            found.append(total)
    return found


def inside_repetition(hashes: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
    """True for seeds ``at`` which more than an overlap of the same few words, over and over, stands on either side.

    The same words and the same surroundings are found at the ends of the repetition, so such seeds
    add no passages, but their pairs would grow with the product of two repetitions.
    """
    inside = np.zeros(len(at), bool)
    around = np.arange(-OVERLAP_WORDS, OVERLAP_WORDS + 1)
    for period in range(1, SPAN + 1):
        low, high = at - OVERLAP_WORDS - period, at + OVERLAP_WORDS
        near = np.flatnonzero((low >= 0) & (high < len(hashes)))
        near = near[hashes[at[near]] == hashes[at[near] - period]]
        near = near[owner[low[near]] == owner[high[near]]]
        for part in np.array_split(near, len(near) // 100_000 + 1):
            places = at[part, None] + around
            inside[part] |= (hashes[places] == hashes[places - period]).all(axis=1)
    return inside


class ItemSeeds:
    """The seeds of a block of test items, looked up by hash."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.ids = [i for i, _ in items]
        self.sizes = np.array([len(w) for _, w in items], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.words = np.concatenate([w for _, w in items])
        self.owner = np.repeat(np.arange(len(items)), self.sizes)
        left = (self.starts + self.sizes)[self.owner] - np.arange(len(self.words))
        seed_sizes = np.minimum(self.sizes, OVERLAP_WORDS)
        self.seed_sizes = np.unique(seed_sizes).tolist()
        hashes, places = [], []
        for size in self.seed_sizes:
            inside = np.flatnonzero((seed_sizes[self.owner] == size) & (left >= masks_for(size)[0]))
            for found in seeds(self.words, size):
                kept = inside[~inside_repetition(found, self.owner, inside)]
                hashes.append(found[kept])
                places.append(kept)
        hashes, places = np.concatenate(hashes), np.concatenate(places)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.places = hashes[order], places[order]
        self.present = np.zeros(1 << TABLE_BITS, bool)
        self.present[self.hashes >> np.uint64(64 - TABLE_BITS)] = True

    def hits(self, words: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (first word of the item in document words, item) of all equal seeds; ``document`` tells where words are from."""
        at, items = [], []
        for hashes in (h for size in self.seed_sizes for h in seeds(words, size)):
            likely = np.flatnonzero(self.present[hashes >> np.uint64(64 - TABLE_BITS)])
            likely = likely[~inside_repetition(hashes, document, likely)]
            first = np.searchsorted(self.hashes, hashes[likely], "left")
            count = np.searchsorted(self.hashes, hashes[likely], "right") - first
            entry = np.repeat(first, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            item = self.owner[self.places[entry]]
            at.append(np.repeat(likely, count) - (self.places[entry] - self.starts[item]))
            items.append(item)
        pairs = np.unique(np.stack([np.concatenate(at), np.concatenate(items)]), axis=1)
        return pairs[0], pairs[1]

    def overlap(self, document: np.ndarray, at: int, item: int) -> tuple[int, int, int] | None:
        """First word, length and equal words of the longest verified overlap with the item laid at ``at``."""
        size, start = self.sizes[item], self.starts[item]
        low, high = max(0, -at), min(size, len(document) - at)
        window = min(OVERLAP_WORDS, size)
        if high - low < window:
            return None
        equal = document[at + low : at + high] == self.words[start + low : start + high]
        total = np.r_[0, np.cumsum(equal)]
        good = np.flatnonzero(total[window:] - total[:-window] >= SIMILARITY * window)
        if not len(good):
            return None
        first, last = good[0], good[-1] + window
        return int(at + low + first), int(last - first), int(total[last] - total[first])


def blocks(benchmark: DataFrame, max_words: int) -> Iterator[list[tuple[int, np.ndarray]]]:
    """The items that have words, in blocks of about ``max_words`` words; one block is in memory at a time."""
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").distinct().toLocalIterator():
        words = plain_word_hashes(row["text"])
        if len(words):
            block.append((row["item_id"], words))
            size += len(words)
        if size >= max_words:
            yield block
            block, size = [], 0
    if block:
        yield block


def contaminated_passages(docs: DataFrame, benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row for each passage of a test item found in a document.

    Columns: doc_id, text_key, item_id, first_word and n_words of the passage in the document's
    words, n_equal of them equal. Case and punctuation don't count. A passage counts from thirteen words (or the whole item, if
    shorter) of which 80 % are equal in place, so items of up to four words match only verbatim.
    Null texts and items without words give no rows; an item that a document holds twice gives two.
    """
    source = docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), "text")
    found = []
    for block in blocks(benchmark, block_words):
        shared = docs.sparkSession.sparkContext.broadcast(ItemSeeds(block))
        found.append(map_rows(source, lambda batch, shared=shared: passages_in(batch, shared.value), FOUND_SCHEMA))
    return reduce(DataFrame.unionAll, found) if found else docs.sparkSession.createDataFrame([], FOUND_SCHEMA)


def passages_in(batch: pa.RecordBatch, items: ItemSeeds) -> dict[str, list]:
    texts = batch.column("text").to_pylist()
    rows, found = [], []
    for part in groups_by_size((len(t or "") // 5 + 1 for t in texts), BATCH_WORDS):
        words = [plain_word_hashes(t) for t in texts[part]]
        ends = np.cumsum([len(w) for w in words])
        everything = np.concatenate(words)
        at, item = items.hits(everything, np.repeat(np.arange(len(words)), [len(w) for w in words]))
        seen = set()
        for a, k in zip(at.tolist(), item.tolist(), strict=True):
            low, high = np.searchsorted(ends, [max(a, 0), min(a + items.sizes[k], len(everything)) - 1], "right")
            for doc in range(low, min(high, len(words) - 1) + 1):
                start = int(ends[doc]) - len(words[doc])
                overlap = items.overlap(everything[start : int(ends[doc])], a - start, k)
                if overlap and (doc, k, overlap[0]) not in seen:
                    seen.add((doc, k, overlap[0]))
                    rows.append(part.start + doc)
                    found.append((items.ids[k], *overlap))
    of = pa.array(rows, pa.int64())
    columns = list(zip(*found, strict=True)) or [[]] * 4
    names = ("item_id", "first_word", "n_words", "n_equal")
    return {"doc_id": batch.column("doc_id").take(of), "text_key": batch.column("text_key").take(of)} | dict(zip(names, columns, strict=True))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a passage of a test item."""
    found = contaminated_passages(docs, benchmark)
    return with_row_key(docs).join(found.select(row_key_of(found)).distinct(), ROW, "left_anti").select(docs.columns)
