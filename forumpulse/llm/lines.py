"""Near-duplicate lines: of lines alike up to one edited word, only the earliest stays.

The edit unit is a word, so a replaced, added or missing word is one edit. A line's
deletion neighbourhood is the line itself and every line that results from leaving out one
word; two lines are one edit apart exactly when

* leaving out the word at the same place gives equal rests (a replaced word), or
* leaving out a word of one gives the other (an added or missing word).

Equal lines are settled first, on digests alone. One edit leaves the first or the last words of
a line as they were, so of the distinct lines only those that share either with another can have
a partner. They are read again, emit their neighbourhood as hashed keys and are joined on equal keys.
Each line of a key meets the key's earliest line, and for a missing word the shorter line
itself, never all others. The distance of every pair found is verified on the lines' words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumpulse.llm.text import ROW, map_rows, row_key_of, stored, text_key, with_row_key, word_hashes

MIN_WORDS = 3
MIN_WORDS_EDITED = 10
END_WORDS = (1, 2, 3, 5, 7, 10, 15, 22, 33, 50, 75, 112, 168, 252)
POSITION = ("doc_id", "text_key", "line_no")
LAST = (1 << 63) - 1
LINE_SCHEMA = "doc_id long, text_key long, line_no int, line_key binary, ends array<struct<key: long, length: int, tail: boolean>>"
CANDIDATE_SCHEMA = "doc_id long, line_no int, line_key binary, words string, whole long, first int, rests array<long>"


def earliest() -> Column:
    """Orders lines by document id (rows without an id last), then text, then place in the text."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), *POSITION)


def light_lines(docs: DataFrame, min_words: int, min_words_edited: int) -> DataFrame:
    """Digests of every line with ``min_words`` words or more, and of its ends where edits are looked for."""

    def rows(batch: pa.RecordBatch) -> dict[str, list]:
        row, line_no, keys, ends = [], [], [], []
        for i, text in enumerate(batch.column("text").to_pylist()):
            for k, line in enumerate((text or "").split("\n")):
                words = line.split()
                if len(words) >= min_words:
                    row.append(i)
                    line_no.append(k)
                    keys.append(xxhash.xxh3_128_digest(" ".join(words).encode("utf-8", "surrogatepass")))
                    ends.append(end_keys(words, min_words_edited) if len(words) >= min_words_edited else None)
        of = pa.array(row, pa.int64())
        ids, texts = batch.column("doc_id").take(of), batch.column("text_key").take(of)
        return {"doc_id": ids, "text_key": texts, "line_no": line_no, "line_key": keys, "ends": ends}

    return map_rows(docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), "text"), rows, LINE_SCHEMA)


def end_keys(words: list[str], shortest: int) -> list[dict[str, int]]:
    """Keys of the first and last words, up to half the line, with their number and side.

    Lines one edit apart have lengths n and n or n + 1; both take the end length of n, if lines of
    n words may be edited.
    """
    keys = []
    for length in {end_length(n) for n in (len(words), len(words) - 1) if n >= shortest}:
        for tail, end in ((False, words[:length]), (True, words[-length:])):
            key = xxhash.xxh64_intdigest(" ".join(end).encode("utf-8", "surrogatepass"), 2 * length + tail) - (1 << 63)
            keys.append({"key": key, "length": length, "tail": tail})
    return keys


def end_length(n: int) -> int:
    return max((k for k in END_WORDS if 2 * k <= n), default=0)


def deletion_keys(words: list[str], first: int, stop: int) -> tuple[int, int, np.ndarray]:
    """Hashed keys of a line's deletion neighbourhood.

    The key of the whole line, the first place left out, and for each word from ``first`` to
    ``stop`` the key of the line without it.
    """
    hashes = word_hashes(words)
    n = len(hashes)
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(n, 0x9E3779B97F4A7C15, np.uint64))
        before = np.r_[np.uint64(0), np.cumsum(hashes * powers, dtype=np.uint64)]
        moved = np.r_[np.uint64(0), np.cumsum(hashes[1:] * powers[:-1], dtype=np.uint64)]
        rests = (before[:n] + (moved[n - 1] - moved[:n]))[first:stop]
    return int(before[n].view(np.int64)), first, rests.view(np.int64)


def with_variants(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    """The words and the deletion neighbourhood of each candidate line, read from its document.

    Words that the line shares with a partner at its beginning or end are not the edited ones,
    so only those after ``shared_head`` or before ``shared_tail`` are left out in turn.
    """
    wanted = candidates.groupBy(*row_key_of(candidates)).agg(
        F.collect_list(F.struct("line_no", "line_key", "shared_head", "shared_tail")).alias("lines")
    )

    def rows(batch: pa.RecordBatch) -> dict[str, list]:
        found = {name: [] for name in ("line_no", "line_key", "words", "whole", "first", "rests")}
        row = []
        for i, (text, lines) in enumerate(zip(batch.column("text").to_pylist(), batch.column("lines").to_pylist(), strict=True)):
            split = (text or "").split("\n")
            for line in lines:
                words = split[line["line_no"]].split()
                head, tail = line["shared_head"], line["shared_tail"]
                first = 0 if head is None or tail is not None else head
                stop = len(words) if tail is None or head is not None else len(words) - tail
                row.append(i)
                keys = (line["line_no"], line["line_key"], " ".join(words), *deletion_keys(words, first, stop))
                for column, value in zip(found.values(), keys, strict=True):
                    column.append(value)
        return {"doc_id": batch.column("doc_id").take(pa.array(row, pa.int64()))} | found

    keyed = with_row_key(docs.select(F.col("doc_id").cast("long"), "text")).join(wanted, ROW)
    return map_rows(keyed.select("doc_id", "text", "lines"), rows, CANDIDATE_SCHEMA)


def one_edit_apart(a: Column, b: Column) -> Column:
    """True when two word arrays differ by one replaced, added or missing word."""
    shorter = F.least(F.size(a), F.size(b))
    same = F.zip_with(F.slice(a, 1, shorter), F.slice(b, 1, shorter), lambda x, y: x == y)
    at = F.array_position(same, False).cast("int")
    start = F.when(at == 0, shorter + 1).otherwise(at)
    rest_a = F.slice(a, start + F.when(F.size(a) >= F.size(b), 1).otherwise(0), F.size(a))
    rest_b = F.slice(b, start + F.when(F.size(b) >= F.size(a), 1).otherwise(0), F.size(b))
    return (F.abs(F.size(a) - F.size(b)) <= 1) & (rest_a == rest_b)


def edited_lines(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """(line_key) of the distinct lines that have an earlier line one edit away."""
    ends = lines.where("ends IS NOT NULL").select("line_key", earliest().alias("at"), F.explode("ends").alias("end"))
    ends = ends.select("line_key", "at", "end.*")
    shared = ends.groupBy("key").agg(F.min(F.xxhash64("line_key")).alias("a"), F.max(F.xxhash64("line_key")).alias("b"))
    partners = ends.join(shared.where("a < b").select("key"), "key", "left_semi").groupBy("line_key").agg(
        F.min("at").alias("at"),
        F.min(F.when(~F.col("tail"), F.col("length"))).alias("shared_head"),
        F.min(F.when(F.col("tail"), F.col("length"))).alias("shared_tail"),
    )
    candidates = stored(with_variants(partners.select("line_key", "at.*", "shared_head", "shared_tail"), docs), "edited-lines")

    # Lines are ordered by document and place; a line's own hash names it and settles ties.
    order = [F.coalesce("doc_id", F.lit(LAST)).alias("doc"), "line_no", F.xxhash64("line_key").alias("line")]
    whole = candidates.select(*order, F.col("whole").alias("variant"))
    rests = candidates.select(*order, F.explode("rests").alias("variant"))
    placed = candidates.select(*order, "first", F.posexplode("rests").alias("place", "rest"))
    placed = placed.select("doc", "line_no", "line", F.xxhash64("rest", F.col("first") + F.col("place")).alias("variant"))
    pairs = pairs_with(rests, whole).unionByName(pairs_with(placed, placed)).distinct()
    words = candidates.select(F.xxhash64("line_key").alias("line"), "line_key", F.split("words", " ").alias("words"))
    checked = (
        pairs.join(words.select(F.col("line").alias("later"), "line_key", F.col("words").alias("later_words")), "later")
        .join(words.select(F.col("line").alias("earlier"), F.col("words").alias("earlier_words")), "earlier")
    )
    return checked.where(one_edit_apart(F.col("later_words"), F.col("earlier_words"))).select("line_key").distinct()


def pairs_with(keyed: DataFrame, partners: DataFrame) -> DataFrame:
    """(later, earlier) for each row and the earliest partner with the same key, if that is another line."""
    first = partners.groupBy("variant").agg(F.min(F.struct("doc", "line_no", "line")).alias("partner"))
    own = F.struct("doc", "line_no", "line")
    found = keyed.join(first, "variant").where(F.col("partner.line") != F.col("line"))
    pair = F.array_sort(F.array(own, F.col("partner")))
    return found.select(pair[1]["line"].alias("later"), pair[0]["line"].alias("earlier"))


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, min_words_edited: int = MIN_WORDS_EDITED) -> DataFrame:
    """(doc_id, text_key, line_no) of every line that repeats an earlier one, exactly or up to one edited word."""
    if min_words_edited < 2 * END_WORDS[0]:
        raise ValueError(f"edits are found in lines of {2 * END_WORDS[0]} words or more")
    lines = stored(light_lines(docs, min_words, min_words_edited), "lines")
    edited = edited_lines(lines, docs).withColumn("edited", F.lit(True))
    counted = lines.groupBy("line_key").agg(F.min(earliest()).alias("first"), F.count("*").alias("n"))
    judged = counted.join(edited, "line_key", "left").where("edited OR n > 1").select("line_key", "first", "edited")
    # Stored first, so that the next join has two plain sides and Spark can split a very common line over tasks.
    judged = stored(judged, "repeated-lines")
    repeats = lines.join(judged, "line_key").where(F.col("edited").isNotNull() | (earliest() != F.col("first")))
    return repeats.select(*POSITION)


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, min_words_edited: int = MIN_WORDS_EDITED) -> DataFrame:
    """``docs`` with each repeated line taken out of its text; other columns and lines stay as they are.

    A line goes when an earlier line (by doc_id, then place; rows without an id come last) has
    the same words, or, for lines of ``min_words_edited`` words or more, all but one edited word.
    Lines with fewer than ``min_words`` words always stay: they repeat by chance. Case and
    punctuation count, spacing does not. Documents are never dropped: one whose lines all
    repeat keeps an empty text. A null text stays null. Rows alike in id and text are one
    document and keep the same lines.
    """
    repeats = repeated_lines(docs, min_words, min_words_edited)
    repeats = repeats.groupBy(*row_key_of(repeats)).agg(F.collect_set("line_no").alias("_repeated"))

    @F.pandas_udf("string")
    def without(texts, repeated):
        import pandas as pd

        kept = []
        for text, numbers in zip(texts, repeated, strict=True):
            gone = set() if numbers is None else set(numbers)
            kept.append(None if text is None else "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone))
        return pd.Series(kept, dtype=object)

    joined = with_row_key(docs).join(repeats, ROW, "left")
    touched = F.col("_repeated").isNotNull()
    shortened = without(F.when(touched, F.col("text")), F.col("_repeated"))
    return joined.withColumn("text", F.when(touched, shortened).otherwise(F.col("text"))).select(docs.columns)
