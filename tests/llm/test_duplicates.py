"""Line dedup, SimHash groups and linked components against brute force."""

import random

import numpy as np
import pytest

from forumpulse.llm.components import connected_components
from forumpulse.llm.lines import drop_repeated_lines
from forumpulse.llm.simhash import (
    GrayIndex,
    bucket_links,
    fingerprint_links,
    join_labels,
    keep_one_per_component,
    near_duplicate_components,
    simhash,
)
from tests.llm.conftest import as_docs, prose


def word_distance(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def edited(line: str, draw: random.Random) -> str:
    words = line.split(" ")
    for _ in range(draw.choice((1, 1, 1, 2))):
        at = draw.randrange(len(words))
        words[at : at + draw.choice((0, 1))] = draw.choice(([], ["changed"]))
    return " ".join(words)


@pytest.mark.parametrize("shortest", [10, 5, 3])
def test_repeated_and_edited_lines_match_brute_force(spark, shortest):
    draw = random.Random(5)
    pool = [prose(100 + i, draw.randint(2, 26)) for i in range(12)]
    texts = [(i, "\n".join(draw.choice((str, lambda x: edited(x, draw)))(draw.choice(pool)) for _ in range(4))) for i in range(40)]
    got = {r["doc_id"]: r["text"] for r in drop_repeated_lines(as_docs(spark, texts), min_words_edited=shortest).collect()}
    before: list[list[str]] = []
    for doc_id, text in texts:
        kept = []
        for line in text.split("\n"):
            words = line.split()
            bound = lambda other, words=words: len(words) >= shortest and len(other) >= shortest
            repeats = any(words == o or bound(o) and word_distance(words, o) <= 1 for o in before)
            before.append(words)
            if len(words) < 3 or not repeats:
                kept.append(line)
        assert got[doc_id] == "\n".join(kept)


def test_links_connect_exactly_the_near_fingerprints(spark):
    draw = random.Random(9)
    values = {draw.getrandbits(64) for _ in range(40)}
    for value in list(values)[:20]:
        for _ in range(6):
            for bit in draw.sample(range(64), draw.randint(1, 4)):
                value ^= 1 << bit
            values.add(value)
    signed = sorted(np.array(list(values), np.uint64).view(np.int64).tolist())
    table = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    near = {(b, a) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    want = roots_of(near)
    # With three fingerprints to a share, every crowded bucket is split and compared in parts.
    for crowded in (4096, 3):
        got = {(r["high"], r["low"]) for r in fingerprint_links(table, crowded=crowded).collect()}
        assert roots_of(got) == want


def test_links_found_in_several_searches_stay_connected(monkeypatch):
    draw = random.Random(12)
    for _ in range(100):
        links = [draw.sample(range(30), 2) for _ in range(24)]
        labels = np.arange(30)
        for start in range(0, len(links), 3):
            labels = join_labels(labels, *np.array(links[start : start + 3]).T)
        want = roots_of({(max(link), min(link)) for link in links})
        assert labels.tolist() == [want.get(n, n) for n in range(30)]
    monkeypatch.setattr("forumpulse.llm.simhash.PAIRS_AT_ONCE", 360)
    for seed in (1, 142):
        draw = random.Random(seed)
        values = sorted({draw.getrandbits(16) for _ in range(120)})
        near = {(b, a) for a in values for b in values if a < b and (a ^ b).bit_count() <= 3}
        ends = bucket_links(np.zeros(len(values), np.int64), np.array(values, np.uint64), 3)
        assert roots_of({(max(link), min(link)) for link in zip(*(e.tolist() for e in ends), strict=True)}) == roots_of(near)


def test_index_skips_most_comparisons_in_a_crowded_bucket():
    draw = np.random.default_rng(4)
    values = draw.integers(0, 2**63, 6000, np.uint64) & ~np.uint64(0xFFFF)
    values = np.unique(np.r_[values, values[:500] ^ np.uint64(1 << 40 | 1 << 20), values[:200] ^ np.uint64(1 << 62)])
    index = GrayIndex(np.zeros(len(values), np.int64), values)
    i, j = index.candidates(0, len(values), 3)
    assert len(i) < 0.25 * len(values) * (len(values) - 1) / 2
    i, j = index.later_matches(0, len(values), 3)
    want = sum(int((np.bitwise_count(index.items[k] ^ index.items[k + 1 :]) <= 3).sum()) for k in range(len(values)))
    assert len(i) == want >= 700 and (i < j).all()


def roots_of(links: set[tuple[int, int]]) -> dict[int, int]:
    root = {n: n for link in links for n in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i + 1, i) for i in range(60)] + [(i, 100) for i in range(101, 140)]
    found = connected_components(spark.createDataFrame(links, "high long, low long"))
    assert {(r["node"], r["root"]) for r in found.collect()} == {(i, 0) for i in range(1, 61)} | {(i, 100) for i in range(101, 140)}


def test_components_of_zigzag_and_random_links(spark):
    draw = random.Random(3)
    graphs = [{(4, 3), (4, 1), (5, 3), (5, 2)}]
    for n in (12, 30, 60):
        pairs = [draw.sample(range(n), 2) for _ in range(n)]
        graphs.append({(max(p), min(p)) for p in pairs})
    for links in graphs:
        found = connected_components(spark.createDataFrame(sorted(links), "high long, low long"))
        want = sorted((n, r) for n, r in roots_of(links).items() if n != r)
        assert sorted((r["node"], r["root"]) for r in found.collect()) == want


def test_one_document_of_each_group_stays(spark):
    base = prose(6, 3000)
    copy = base.replace(" ", "  ").upper()
    texts = [(5, base), (4, copy), (9, prose(7, 50)), (8, None), (2, ""), (3, "\t")]
    groups = {r["doc_id"]: r["component_id"] for r in near_duplicate_components(as_docs(spark, texts)).collect()}
    assert groups == {5: 4, 4: 4, 9: 9, 8: 2, 2: 2, 3: 2}
    assert sorted(r["doc_id"] for r in keep_one_per_component(as_docs(spark, [*texts, (4, copy)])).collect()) == [2, 4, 9]
    assert simhash(" \n") == 0
