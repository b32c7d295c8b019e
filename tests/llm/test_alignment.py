"""Token alignment against the shared ends of both token lists, and corpus counts against a plain count."""

import os
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forumpulse.llm import alignment as al
from tests.llm.conftest import as_docs, prose

increasing = st.lists(st.integers(1, 3), min_size=1, max_size=40).map(lambda steps: list(accumulate(steps)))


def shared_end_groups(a, b):
    """Groups as (first token, last token + 1) of both lists, from the set of shared ends."""
    cuts = sorted(set(a) & set(b))
    starts = [0, *cuts]
    inside = lambda ends, lo, hi: [k for k, end in enumerate(ends) if lo < end <= hi]
    return [(inside(a, lo, hi), inside(b, lo, hi)) for lo, hi in zip(starts, cuts)]


@given(increasing, increasing)
def test_groups_and_links_of_any_two_cuts(a, b):
    last = max(a[-1], b[-1]) + 1
    a, b = [*a, last], [*b, last]
    parts, linked_a, linked_b = al.align((list(range(len(a))), a), (list(range(len(b))), b))
    found = []
    for k, (i, p, j, q) in enumerate(parts):
        found += [([i + n], [j + n]) for n in range(p - i)] if k % 2 == 0 else [(list(range(i, p)), list(range(j, q)))]
    assert found == shared_end_groups(a, b)
    start = lambda ends, k: ends[k - 1] if k else 0
    overlaps = [(i, j) for i in range(len(a)) for j in range(len(b)) if start(a, i) < b[j] and start(b, j) < a[i]]
    assert sorted(zip(linked_a, linked_b)) == sorted(overlaps)


TEXTS = [
    "The cat sat on the mat.", prose(5, 60, 4), prose(5, 60, 4), None, "", " ", "\n\n  x\t", "é漢字 🙂 \u0000 ...\r\n!!",
    "<|endoftext|> <s> </s> are plain text here", "a▁b is spelled otherwise", "Grüße aus Köln, 1234567 km", "x" * 5000, " " * 3000,
]


@pytest.fixture(scope="module")
def plain_tokens():
    """Ids and spelling of each text by the tokenizers' own libraries."""
    import sentencepiece

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, al.BYTE_VOCABULARY))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, al.PIECE_VOCABULARY))

    with open(os.path.join(folder, al.BYTE_VOCABULARY), encoding="utf-8") as file:
        spelled = al.byte_side(file.read()).spelled

    def tokens(text):
        a = first.encode(" " + text, add_special_tokens=False).ids
        pieces = second.encode(text, out_type=str)
        b = [bytes([int(p[3:5], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode() for p in pieces]
        return a, [spelled[i] for i in a], second.encode(text), b

    return tokens


@pytest.mark.parametrize("frequent_pairs", [1, 30, al.FREQUENT_PAIRS])
def test_statistics_equal_a_plain_count(spark, plain_tokens, frequent_pairs):
    per_doc, corpus = [], Counter()
    for text in TEXTS:
        ids_a, a, ids_b, b = plain_tokens(text or "")
        whole = (" " + (text or "")).encode()
        if not text or b"".join(a) != whole or b"".join(b) != whole:
            per_doc.append((0, 0, "", []))
            continue
        ends_a, ends_b = list(accumulate(map(len, a))), list(accumulate(map(len, b)))
        groups = shared_end_groups(ends_a, ends_b)
        listed = lambda ids, at: ",".join(str(ids[k]) for k in at)
        owner_a = [i for i, token in enumerate(a) for _ in token]
        owner_b = [j for j, token in enumerate(b) for _ in token]
        links = [(ids_a[i], ids_b[j]) for i, j in sorted(set(zip(owner_a, owner_b)))]
        corpus.update(links)
        per_doc.append((len(a), len(b), ";".join(f"{listed(ids_a, x)}|{listed(ids_b, y)}" for x, y in groups), links))
    best = defaultdict(int)
    for (_, second), n in corpus.items():
        best[second] = max(best[second], n)
    expected = [
        (i, n_a, n_b, groups.count("|"), len(links), sum(corpus[x] == best[x[1]] for x in links), sum(corpus[x] for x in links), groups)
        for i, (n_a, n_b, groups, links) in enumerate(per_doc)
    ]
    docs = as_docs(spark, list(enumerate(TEXTS)))
    assert sorted(map(tuple, al.alignment_statistics(docs, frequent_pairs=frequent_pairs).collect())) == expected
