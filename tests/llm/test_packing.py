"""Packing: token ids equal the tokenizer's own, every piece has its place, and sequences are full."""

import os
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forumpulse.llm.packing import PackingPlan, pack_documents, token_ids, token_table
from tests.llm.conftest import as_docs, prose


with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
    DEFINITION = file.read()
TOKENIZER = Tokenizer.from_str(DEFINITION)


@settings(deadline=None, max_examples=300)
@given(st.text(st.one_of(st.characters(codec="utf-8"), st.sampled_from(" \n\t'.,sStTİßΣéÉ1"))))
@example("Aİ. abİ, Σ.")
def test_ids_equal_the_tokenizer_over_whole_texts(text):
    whole = TOKENIZER.encode(text, add_special_tokens=False).ids
    assert token_ids(text, token_table(DEFINITION)) == struct.pack(f"<{len(whole)}I", *whole)


@settings(deadline=None)
@given(st.integers(3, 40), st.lists(st.integers(1, 40), max_size=60))
def test_plan_fills_sequences_without_gaps(capacity, lengths):
    lengths = np.array(sorted(min(n, capacity) for n in lengths), np.int64)
    plan = PackingPlan(Counter(lengths.tolist()), capacity)
    check_places(zip(*plan.find(np.arange(len(lengths))), lengths, strict=True) if len(lengths) else [], capacity)
    assert plan.sequences <= 2 * -(-int(lengths.sum()) // capacity)


def check_places(places, capacity):
    sequences = defaultdict(list)
    for sequence, offset, length in places:
        sequences[sequence].append((offset, length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_documents_are_packed_whole(spark):
    texts = [(i, prose(i, 5 + 37 * i % 90)) for i in range(60)] + [(60, prose(60, 900)), (61, None)]
    rows = pack_documents(as_docs(spark, texts), capacity=128).collect()
    used = check_places([(r["sequence_id"], r["offset"], r["length"]) for r in rows], 128)
    assert used <= 1.1 * sum(r["length"] for r in rows) / 128 + 1
    pieces = {(r["doc_id"], r["piece"]): r for r in rows}
    for doc_id, text in texts:
        ids = [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 128)):
            part = ids[start : start + 128]
            row = pieces.pop((doc_id, piece))
            assert (row["start"], row["length"], row["ids_crc32"]) == (start, len(part), zlib.crc32(struct.pack(f"<{len(part)}I", *part)))
    assert not pieces
