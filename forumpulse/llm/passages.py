"""Repeated passages: words that an earlier document already has in the same sequence.

A window of consecutive words repeats if the same words also start somewhere in a document with a
smaller id. To find such windows, not all of them are compared. Positions whose remainder by a period
lies in a difference cover are anchors: whatever two positions equal passages start at, within one
period both reach an anchor at the same distance. So two equal windows always share the hash of a
shorter run of words that begins at an anchor in both documents. Only runs that occur in several
documents are followed up: the windows around them are compared as a whole.

Equal hashes meet by sorting. What one batch of documents already shows to be shared or repeated needs
no such meeting and is spread over all tasks, so of a passage that a third of all documents have,
one row a batch is compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumpulse.llm.text import WordTable, map_rows, stored, text_key

WINDOW = 13
#: Perfect difference covers by period: every difference modulo the period occurs between two members.
COVERS = {1: [0], 3: [0, 1], 7: [0, 1, 3], 13: [0, 1, 3, 9], 21: [0, 1, 4, 14, 16]}
MULTIPLIERS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
LAST = (1 << 63) - 1
#: Names a row and orders documents: the id, or the greatest number for none, and a key of the text.
ROW = ["doc", "text_key"]
#: Anchors are compared by so many bits, as short keys shuffle faster; a chance meeting costs a look at a few windows.
ANCHOR_BITS = 48
#: What a batch shows about a hash: nothing, or that it counts; settled rows need not be compared with others.
OPEN, KNOWN, SETTLED = range(3)
ANCHOR_SCHEMA = "anchor long, seen int, doc long"
WINDOW_SCHEMA = "first_half long, second_half int, place int, seen int, doc long, text_key long"
KEPT_SCHEMA = "doc_id long, n_words long, n_removed long, kept string"

WORD_HASHES = WordTable(xxhash.xxh64_intdigest)


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, parted by spaces and the control characters from tab to carriage return."""
    return (text or "").encode().split()


def run_hashes(hashes: np.ndarray, length: int, multiplier: np.uint64) -> np.ndarray:
    """One hash for each run of ``length`` consecutive word hashes."""
    n = max(0, len(hashes) - length + 1)
    mixed = np.zeros(n, np.uint64)
    with np.errstate(over="ignore"):
        for k in range(length):
            mixed = mixed * multiplier + hashes[k : k + n]
    return mixed.view(np.int64)


class Words:
    """The word hashes of a batch's texts in a row, with the text that each word is in and its place there."""

    def __init__(self, batch: pa.RecordBatch):
        split = [words_of(text) for text in batch.column("text").to_pylist()]
        sizes = np.array([len(words) for words in split], np.int64)
        self.starts = np.cumsum(sizes) - sizes
        self.hashes = np.fromiter(map(WORD_HASHES.__getitem__, chain.from_iterable(split)), np.uint64, sizes.sum())
        self.text = np.repeat(np.arange(len(split)), sizes)
        self.place = np.arange(len(self.hashes)) - np.repeat(self.starts, sizes)

    def whole(self, length: int) -> np.ndarray:
        """True where a run of ``length`` words ends in the text that it begins in."""
        n = max(0, len(self.hashes) - length + 1)
        return self.text[:n] == self.text[len(self.text) - n :]

    def anchors(self, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the anchors, and the hashes of the runs that begin there."""
        period, cover = cover_of(window)
        length = window - period + 1
        runs = run_hashes(self.hashes, length, MULTIPLIERS[0])
        at = np.flatnonzero(self.whole(length) & np.isin(self.place[: len(runs)] % period, cover))
        return at, runs[at] & ((1 << ANCHOR_BITS) - 1)


def cover_of(window: int) -> tuple[int, list[int]]:
    """The period and members of the cover that leaves runs of about half a window to be hashed."""
    period = max(p for p in COVERS if 2 * p <= window + 1)
    return period, COVERS[period]


def keyed(docs: DataFrame) -> DataFrame:
    """Texts with the columns ``ROW``."""
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc"), text_key().alias("text_key"), "doc_id", "text")


def changes(values: np.ndarray) -> np.ndarray:
    """True for the first value and for each that differs from the one before it."""
    return np.r_[True, values[1:] != values[:-1]][: len(values)]


def anchors(docs: DataFrame, window: int) -> DataFrame:
    """The different hashes at the anchors of each document; those that several documents of a batch have are known to be shared."""

    def rows(batch: pa.RecordBatch) -> dict[str, list]:
        words = Words(batch)
        at, anchor = words.anchors(window)
        order = np.lexsort((words.text[at], anchor))
        anchor, text = anchor[order], words.text[at][order]
        first = changes(anchor)
        once = first | changes(text)
        sharing = np.add.reduceat(once, np.flatnonzero(first)) if len(first) else np.zeros(0, int)
        seen = np.where(sharing[np.cumsum(first) - 1] > 1, np.where(first, KNOWN, SETTLED), OPEN)
        by_text = np.argsort(text[once], kind="stable")
        of = pa.array(text[once][by_text])
        return {"anchor": anchor[once][by_text], "seen": seen[once][by_text], "doc": batch.column("doc").take(of)}

    return map_rows(docs.select("doc", "text"), rows, ANCHOR_SCHEMA)


def dealt_by(*key: str) -> Column:
    """Brings rows with an equal key to one task; settled rows go to any."""
    return F.when(F.col("seen") == SETTLED, F.xxhash64("doc")).otherwise(F.xxhash64(*key))


def shared_anchors(docs: DataFrame, window: int) -> DataFrame:
    """The hashes of the anchors that each document shares with others: (doc, shared)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, met = [], False
        for batch in batches:
            # The last row of a batch is held back until the next row is known.
            rows = pa.Table.from_batches([*held, batch])
            anchor = rows.column("anchor").to_numpy()
            equal = anchor[1:] == anchor[:-1]
            shared = (rows.column("seen").to_numpy() != OPEN) | np.r_[met, equal] | np.r_[equal, False]
            met = bool(equal[-1]) if len(equal) else met
            shared[-1] = False
            yield from rows.filter(pa.array(shared)).select(["doc", "anchor"]).to_batches()
            held = rows.slice(len(rows) - 1).to_batches()
        for row in held:
            if met or row.column("seen")[0].as_py() != OPEN:
                yield row.select(["doc", "anchor"])

    met = anchors(docs, window).repartition(dealt_by("anchor")).sortWithinPartitions("anchor")
    found = met.mapInArrow(run, "doc long, anchor long").groupBy("doc").agg(F.collect_list("anchor").alias("shared"))
    return stored(found, "shared-anchors")


def windows_around(docs: DataFrame, window: int) -> DataFrame:
    """Hashes of the windows that hold a shared anchor within their first period; settled ones repeat a document of the batch."""
    period, _ = cover_of(window)

    def rows(batch: pa.RecordBatch) -> dict[str, list]:
        words = Words(batch)
        at, anchor = words.anchors(window)
        lists = batch.column("shared")
        owner = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
        # A text and a hash of its own list, as one number.
        wanted = np.unique(mixed(lists.flatten().to_numpy(), owner))
        at = at[np.isin(mixed(anchor, words.text[at]), wanted)]
        near = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(near, np.maximum(at - period + 1, 0), 1)
        np.add.at(near, at + 1, -1)
        whole = words.whole(window)
        found = np.flatnonzero(whole & (np.cumsum(near)[: len(whole)] > 0))
        first_half, second_half = (run_hashes(words.hashes, window, m)[found] for m in MULTIPLIERS)
        second_half = second_half >> 32
        text = words.text[found]
        doc = batch.column("doc").to_numpy()[text]
        order = np.lexsort((doc, second_half, first_half))
        settled = np.zeros(len(found), bool)
        settled[order] = doc[order] > first_of_run(changes(first_half[order]) | changes(second_half[order]), doc[order])
        of = pa.array(text)
        return {
            "first_half": np.where(settled, 0, first_half), "second_half": np.where(settled, 0, second_half),
            "place": words.place[found], "seen": np.where(settled, SETTLED, OPEN), "doc": doc,
            "text_key": batch.column("text_key").take(of),
        }

    # With the same columns as the final join, the two share one shuffle of the texts.
    return map_rows(docs.select(*ROW, "doc_id", "text", "shared"), rows, WINDOW_SCHEMA)


def mixed(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    return hashes ^ (text << ANCHOR_BITS)


def first_of_run(starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each value the one at the last start up to it."""
    return values[np.maximum.accumulate(np.where(starts, np.arange(len(values)), 0))] if len(values) else values


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """The windows of each document id whose words also start in an earlier document, by text and place: (doc, repeats)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, earliest = None, None
        for batch in batches:
            halves = [batch.column(name).to_numpy() for name in ("first_half", "second_half")]
            doc = batch.column("doc").to_numpy()
            starts = changes(halves[0]) | changes(halves[1])
            first = first_of_run(starts, doc).copy()
            if (halves[0][0], halves[1][0]) == key:
                first[np.cumsum(starts) == 1] = earliest
            key, earliest = (halves[0][-1], halves[1][-1]), first[-1]
            repeated = (batch.column("seen").to_numpy() == SETTLED) | (doc > first)
            yield batch.filter(pa.array(repeated)).select([*ROW, "place"])

    around = windows_around(docs.join(shared_anchors(docs, window), "doc"), window)
    met = around.repartition(dealt_by("first_half")).sortWithinPartitions("first_half", "second_half", "doc")
    return met.mapInArrow(run, "doc long, text_key long, place int").groupBy("doc").agg(F.collect_list(F.struct("text_key", "place")).alias("repeats"))


def without_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every document without the words that repeat an earlier document: (doc_id, n_words, n_removed, kept).

    A word goes if it lies in a window of ``window`` consecutive words whose sequence also starts in
    a document with a smaller id. Windows are judged on the documents as given, not on what is left.
    ``kept`` joins the other words by one space. Case and punctuation count. Null and empty texts
    have no words and an empty ``kept``. Documents without an id come after all others. Rows
    with the same id never remove words from each other; repeated rows have one result each.
    """
    texts = keyed(docs)

    def rows(batch: pa.RecordBatch) -> dict[str, list]:
        n_words, n_removed, kept = [], [], []
        for text, key, repeats in zip(*(batch.column(name) for name in ("text", "text_key", "repeats")), strict=True):
            words = words_of(text.as_py())
            n_words.append(len(words))
            if repeats.is_valid:
                edges = np.zeros(len(words) + 1, np.int64)
                own = repeats.values.field("text_key").to_numpy() == key.as_py()
                starts = repeats.values.field("place").to_numpy()[own]
                np.add.at(edges, starts, 1)
                np.add.at(edges, starts + window, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(edges)[:-1] == 0)]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words).decode())
        return {"doc_id": batch.column("doc_id"), "n_words": n_words, "n_removed": n_removed, "kept": kept}

    joined = texts.join(repeated_windows(texts, window), "doc", "left")
    return map_rows(joined.select("doc_id", "text_key", "text", "repeats"), rows, KEPT_SCHEMA)
