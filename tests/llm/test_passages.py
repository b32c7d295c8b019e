"""Repeated passages against a plain comparison of all windows."""

import random
import re

import pytest

from forumpulse.llm import jobs, passages
from tests.llm.conftest import as_docs, prose

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def plain_result(docs, window):
    """(doc_id, n_words, n_removed, kept) from the first document of every window."""
    order = lambda i: float("inf") if i is None else i
    split = [(i, WORDS.findall(text or "")) for i, text in docs]
    first = {}
    for i, words in split:
        for k in range(len(words) - window + 1):
            run = tuple(words[k : k + window])
            first[run] = min(first.get(run, float("inf")), order(i))
    for i, words in split:
        gone = set()
        for k in range(len(words) - window + 1):
            if first[tuple(words[k : k + window])] < order(i):
                gone.update(range(k, k + window))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        yield i, len(words), len(gone), kept


def ordered(rows):
    return sorted(map(tuple, rows), key=lambda r: (r[0] is None, r))


@pytest.mark.parametrize("window", [1, 5, 13, 14, 30])
def test_shared_runs_of_every_length_and_place(spark, window):
    draw = random.Random(window)
    source = prose(9, 400).split()
    docs = [(0, " ".join(source))]
    for i in range(1, 60):
        start, length = draw.randrange(300), draw.randint(max(1, window - 2), window + 4)
        lead = [f"w{i}x{k}" for k in range(draw.randrange(9))]
        docs.append((i, "\t".join([*lead, *source[start : start + length], f"end{i}"]) + "\n"))
    found = passages.without_repeated_passages(as_docs(spark, docs), window).collect()
    assert ordered(found) == ordered(plain_result(docs, window))


def test_few_words_and_odd_rows(spark, odd_texts):
    draw = random.Random(3)
    docs = [(i % 25, " ".join(draw.choices("ab", k=draw.randrange(60)))) for i in range(40)]
    docs += [(100 + (i or 0), text) if i is not None else (None, text) for i, text in odd_texts]
    docs += [(200, "a b \x1c " * 20), (201, "a b \x1c " * 20), (None, prose(2, 30))]
    found = passages.without_repeated_passages(as_docs(spark, docs)).collect()
    assert ordered(found) == ordered(plain_result(docs, 13))


def test_empty_table(spark):
    assert passages.without_repeated_passages(as_docs(spark, [])).collect() == []


def test_job_hashes_what_is_kept(spark, tmp_path):
    import hashlib

    docs = [(1, prose(1, 40)), (2, "new " + prose(1, 40) + " words é"), (3, None)]
    as_docs(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    found = jobs.documents_without_repeated_passages(spark, str(tmp_path)).collect()
    expected = [(i, n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, n, gone, kept in plain_result(docs, 13)]
    assert ordered(found) == ordered(expected)
