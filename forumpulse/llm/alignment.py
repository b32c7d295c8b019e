"""Alignment of two tokenizers over the same text, and how often their tokens meet in a corpus.

A text's tokens under either tokenizer are runs of its bytes. Where a token of both ends at the
same byte, the text can be cut; between two cuts lies a group of tokens that cover the same bytes.
Most groups hold one token of each side, in long stretches over which the places of the two tokens
differ by a constant shift. Such a stretch is found by comparing the two lists of ends at the
current shift, in blocks that double while they agree and halve once they don't. The group that
ends a stretch is walked token by token, which gives the next shift.

Two tokens are linked where their bytes overlap. The corpus count of a pair of token ids is the
number of links that hold it; the pair a token is most often linked in is its best translation.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumpulse.llm.text import WordTable, map_rows, stored

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
#: Splits a text into the words that byte-level pairs are merged in.
BYTE_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Byte-level vocabularies write these bytes as the characters of the same number, the others as those from 256 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
FIRST_PROBE = 4
SPACE_MARK = "▁"
#: A pair counts as frequent if it has more than one in so many of all links, so there are fewer frequent pairs than that.
FREQUENT_PAIRS = 500_000
GROUP_SCHEMA = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<struct<pair: long, n: int>>"


#: Groups of one token each, as text.
PAIR_TEXTS = WordTable(lambda pair: f"{pair[0]}|{pair[1]};")


class Side:
    """One tokenizer: ``encode`` gives a text's token ids, ``spelled`` the bytes of each id; ``exact`` ones cut any text's own bytes."""

    def __init__(self, encode: Callable[[str], list[int]], spelled: list[bytes], exact: bool = False):
        self.encode, self.spelled, self.exact = encode, spelled, exact
        self.lengths = [len(b) for b in spelled]

    def tokens(self, text: str, whole: bytes) -> tuple[list[int], list[int]] | None:
        """Ids and end bytes of the tokens, if their bytes make up ``whole``."""
        ids = self.encode(text)
        ends = list(accumulate(map(self.lengths.__getitem__, ids)))
        if ends[-1] != len(whole) or not self.exact and b"".join(map(self.spelled.__getitem__, ids)) != whole:
            return None
        return ids, ends


@lru_cache(maxsize=1)
def byte_side(definition: str) -> Side:
    """The side of a byte-level tokenizer; ids stand in the order of its merges, so they serve as ranks."""
    import tiktoken

    described = json.loads(definition)
    others = [b for b in range(256) if b not in PRINTABLE]
    byte_of = {chr(b): b for b in PRINTABLE} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {token["content"] for token in described["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in described["model"]["vocab"].items() if t not in special}
    spelled = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        spelled[i] = token
    encoding = tiktoken.Encoding("bytes", pat_str=BYTE_WORDS, mergeable_ranks=ranks, special_tokens={})
    return Side(encoding.encode_ordinary, spelled, exact=True)


@lru_cache(maxsize=1)
def piece_side(model: bytes) -> Side:
    """The side of a sentence-piece tokenizer, which puts a space before each text itself."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    spelled = [
        bytes([int(piece[1:-1], 16)]) if pieces.is_byte(i) else piece.replace(SPACE_MARK, " ").encode()
        for i, piece in enumerate(map(pieces.id_to_piece, range(pieces.vocab_size())))
    ]
    return Side(lambda text: pieces.encode(text[1:], num_threads=1), spelled)


def agreeing_run(a: list[int], b: list[int], i: int, j: int) -> int:
    """How many ends agree one to one from ``a[i]`` and ``b[j]`` on; the lists' last items must differ."""
    n, step = 0, FIRST_PROBE
    while a[i + n : i + n + step] == b[j + n : j + n + step]:
        n += step
        step *= 2
    while step > 1:
        step //= 2
        if a[i + n : i + n + step] == b[j + n : j + n + step]:
            n += step
    return n


def align(a: tuple[list[int], list[int]], b: tuple[list[int], list[int]]) -> tuple[list[tuple[int, int, int, int]], list[int], list[int]]:
    """Groups and links of two token lists (ids and end bytes) over the same bytes.

    A group (i, p, j, q) holds tokens i to p of the first and j to q of the second list, ends
    exclusive; a stretch of one-to-one groups is given as one entry with p - i = q - j, followed by
    the irregular group that ends it. Links are two lists of ids, side by side.
    """
    (ids_a, ends_a), (ids_b, ends_b) = a, b
    ends_a, ends_b = [*ends_a, -1], [*ends_b, -2]
    parts, linked_a, linked_b = [], [], []
    i = j = 0
    while True:
        n = agreeing_run(ends_a, ends_b, i, j)
        parts.append((i, i + n, j, j + n))
        linked_a += ids_a[i : i + n]
        linked_b += ids_b[j : j + n]
        i, j = i + n, j + n
        if i == len(ids_a):
            return parts, linked_a, linked_b
        p, q = i, j
        end_a, end_b = ends_a[p], ends_b[q]
        while end_a != end_b:
            linked_a.append(ids_a[p])
            linked_b.append(ids_b[q])
            if end_a < end_b:
                p += 1
                end_a = ends_a[p]
            else:
                q += 1
                end_b = ends_b[q]
        linked_a.append(ids_a[p])
        linked_b.append(ids_b[q])
        parts.append((i, p + 1, j, q + 1))
        i, j = p + 1, q + 1


def written_groups(parts: list[tuple[int, int, int, int]], ids_a: list[int], ids_b: list[int]) -> str:
    """The groups as text, such as ``15,7|3;8|11,12``; stretches and irregular groups alternate in ``parts``."""
    written = []
    for k, (i, p, j, q) in enumerate(parts):
        if k % 2:
            written.append(f"{','.join(map(str, ids_a[i:p]))}|{','.join(map(str, ids_b[j:q]))};")
        else:
            written += map(PAIR_TEXTS.__getitem__, zip(ids_a[i:p], ids_b[j:q], strict=True))
    return "".join(written)[:-1]


def text_alignments(docs: DataFrame, folder: str | None = None, digest: bool = False) -> DataFrame:
    """Token groups of every document under the two tokenizers of ``folder`` (by default the one TOKENIZER_DIR names).

    Columns: row (a number of the row), doc_id, n_a, n_b, n_groups, n_links, groups and pairs, the
    different pairs of linked ids (first id times 2^32, plus the second) with their number of links.
    ``groups`` is text, or with ``digest`` its SHA-256. A text that is null, empty or not spelled
    exactly by both tokenizers has zeros, empty groups and no pairs.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    context = docs.sparkSession.sparkContext
    with open(os.path.join(folder, BYTE_VOCABULARY), encoding="utf-8") as file:
        definition = context.broadcast(file.read())
    with open(os.path.join(folder, PIECE_VOCABULARY), "rb") as file:
        model = context.broadcast(file.read())

    def rows(batch: pa.RecordBatch) -> dict[str, list]:
        first, second = byte_side(definition.value), piece_side(model.value)
        found = {name: [] for name in ("n_a", "n_b", "n_groups", "n_links", "groups", "pairs")}
        for text in batch.column("text").to_pylist():
            spaced = " " + (text or "")
            whole = spaced.encode()
            a = first.tokens(spaced, whole) if text else None
            b = second.tokens(spaced, whole) if a else None
            if not b:
                values = (0, 0, 0, 0, "", [])
            else:
                parts, linked_a, linked_b = align(a, b)
                groups = written_groups(parts, a[0], b[0])
                pairs, n = np.unique((np.array(linked_a) << 32) + np.array(linked_b), return_counts=True)
                n_groups = len(a[0]) + len(b[0]) - len(linked_a)
                values = (
                    len(a[0]), len(b[0]), n_groups, len(linked_a),
                    hashlib.sha256(groups.encode()).hexdigest() if digest else groups,
                    pa.StructArray.from_arrays([pa.array(pairs), pa.array(n, pa.int32())], ["pair", "n"]),
                )
            for column, value in zip(found.values(), values, strict=True):
                column.append(value)
        return {"row": batch.column("row"), "doc_id": batch.column("doc_id")} | found | {"pairs": lists_of(found["pairs"])}

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    return map_rows(numbered, rows, GROUP_SCHEMA)


def lists_of(parts: list[pa.StructArray | list]) -> pa.ListArray:
    """One list for each item of ``parts``, without a Python object for each pair."""
    offsets = np.cumsum([0, *map(len, parts)])
    kept = [part for part in parts if len(part)]
    kind = pa.struct([("pair", pa.int64()), ("n", pa.int32())])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.concat_arrays(kept) if kept else pa.array([], kind))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, count, best) over all documents; best pairs have the highest count of their second id, ties included."""
    counts = aligned.select(F.inline("pairs")).groupBy("pair").agg(F.sum("n").alias("count"))
    # A second id meets no more partners than the first vocabulary has tokens.
    highest = F.max("count").over(Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF)))
    return counts.select("pair", "count", (F.col("count") == highest).alias("best"))


def alignment_statistics(docs: DataFrame, folder: str | None = None, digest: bool = False, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """The groups of every document, with ``n_best`` of its links in a best pair and ``count_sum``, their corpus counts' sum.

    Columns: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups (see :func:`text_alignments`).
    Rows that repeat a document count again and have a row each; an empty table gives no rows.

    Counts of frequent pairs, which are in most documents, are broadcast: there are fewer than
    ``frequent_pairs`` of them however large the corpus is. The many rare pairs are joined by shuffling
    their few links.
    """
    aligned = stored(text_alignments(docs, folder, digest), "alignments")
    counts = stored(pair_counts(aligned), "pair-counts")
    total = counts.agg(F.sum("count")).first()[0] or 0
    is_frequent = F.col("count") > total / frequent_pairs
    frequent = F.broadcast(counts.where(is_frequent))
    links = aligned.select("row", F.inline("pairs"))
    common = links.join(frequent, "pair")
    rare = links.join(frequent, "pair", "left_anti").join(counts.where(~is_frequent), "pair")

    def totals(found: DataFrame) -> DataFrame:
        best = F.sum(F.when(F.col("best"), F.col("n")).otherwise(0))
        return found.groupBy("row").agg(best.alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum"))

    both = totals(common).unionByName(totals(rare)).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("pairs").join(both, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups",
    )
