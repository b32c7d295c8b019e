"""Language, quality, transcripts, secrets, sketches, personal data and benchmark overlaps on small made-up rows."""

import itertools
import math
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest

from forumpulse.llm import chat, language, secret_scan
from forumpulse.llm.decontaminate import ItemSeeds, contaminated_passages, passages_in
from forumpulse.llm.language import START, UNKNOWN, Pieces, predict_languages, train_language_model
from forumpulse.llm.personal_data import CARD, IP, emails, find_spans, passes_luhn
from forumpulse.llm.quality import keep_good_documents
from forumpulse.llm.sketch import compare_with_edits, differing_digests, edited
from forumpulse.llm.text import plain_word_hashes
from tests.llm.conftest import as_docs, prose


def test_forward_pass_sums_all_segmentations():
    pieces = Pieces()
    number = {name: i for i, name in enumerate(pieces.names)}
    probability = np.r_[np.random.default_rng(0).random(len(pieces.names)), UNKNOWN]
    words = ["the", "houses", "ñandú", "x", "漢a"]
    got = pieces.log_probability(words, probability[:, None])[:, 0]
    for word, value in zip(words, got, strict=True):
        text, total = START + word, 0.0
        for cuts in itertools.product((False, True), repeat=len(text) - 1):
            places = [0, *(i for i, cut in enumerate(cuts, 1) if cut), len(text)]
            parts = [text[a:b] for a, b in itertools.pairwise(places)]
            total += math.prod(probability[number[p]] if p in number else UNKNOWN * (len(p) == 1) for p in parts)
        assert value == pytest.approx(math.log(total))


def test_long_words_are_summed_whole(monkeypatch):
    """Sums on logarithms equal those on plain numbers, and words of any length have one."""
    pieces = Pieces()
    probability = np.random.default_rng(1).random((len(pieces.names) + 1, 2)) / 100
    words = ["houses", "watersportverein", "x", "the"]
    plain, counts = pieces.log_probability(words, probability), pieces.expected(words)
    monkeypatch.setattr(language, "LONGEST_WORD", 5)
    assert pieces.log_probability(words, probability) == pytest.approx(plain)
    collected = lambda found: sorted(zip(*(column.tolist() for column in found)))
    assert np.array(collected(pieces.expected(words))) == pytest.approx(np.array(collected(counts)))
    monkeypatch.undo()
    long, longer = pieces.log_probability(["haus" * 500, "haus" * 1000], probability)
    assert longer == pytest.approx(2 * long, rel=0.01)


def test_numerals_are_no_letters():
    assert [language.letter_runs(w) for w in ("½", "12", "½l²", "a1b", "①")] == [[], [], ["l"], ["a", "b"], []]


def test_languages_are_told_apart(spark):
    words = {"en": "the house and water with this that have from they", "de": "das haus und wasser mit dieser nicht haben von sie"}
    draw = random.Random(1)
    rows = [(i, " ".join(draw.choices(words[lang].split(), k=12)), lang) for i, lang in enumerate(["en", "de"] * 40)]
    docs = spark.createDataFrame([*rows, (100, "12 !?", None), (101, None, "en")], "doc_id long, text string, lang string")
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in predict_languages(docs, train_language_model(docs.where("doc_id < 40"))).collect()}
    assert all(found[i][0] == lang for i, _, lang in rows)
    assert found[100] == found[101] == ("und", 0.0)


def test_quality_finds_a_bad_stretch_in_a_long_text(spark):
    good = [(i, prose(i, 300, 5)) for i in range(80)]
    bad = [(100 + i, prose(i, 250, 5) + "\n" + "spam!! " * 300) for i in range(80)]
    labels = spark.createDataFrame([(i, int(i < 100)) for i, _ in good + bad if i % 3], "doc_id long, quality int")
    kept = {r["doc_id"] for r in keep_good_documents(as_docs(spark, good + bad), labels).collect()}
    assert len(kept ^ {i for i, _ in good}) <= 4


def test_transcripts_with_missing_labels_come_back(spark):
    # The chats and their speaker labels are made up for this test.
    styles = [("User: ", "Assistant: "), ("### Human:\n", "### Bot:\n"), ("[q] ", "[a] ")]
    draw, rows = random.Random(4), []
    for i in range(150):
        style, turns = draw.choice(styles), []
        for k in range(draw.randint(2, 7)):
            label = "\n" if draw.random() < 0.05 else style[k % 2]
            turns.append((("user", "assistant")[k % 2], label + prose(1000 * i + k, 12 + 30 * (k % 2), 1 + k % 2)))
        rows.append((i, turns))
    labelled = spark.createDataFrame(rows, "id long, turns array<struct<role: string, raw: string>>")
    model = chat.train_speaker_model(labelled.where("id < 100"))
    transcripts = labelled.selectExpr("id AS transcript_id", "concat_ws('\n', turns.raw) AS transcript")
    found = {r["transcript_id"]: r for r in chat.parse_transcripts(transcripts, model).collect()}
    right = sum(found[i]["roles"] == [role for role, _ in turns] for i, turns in rows[100:])
    assert right >= 45
    assert model.turns(None) == model.turns(" \n") == []
    assert chat.render([("user", "hi")]) == "<|user|>\nhi\n<|end|>\n"


def test_secret_filter_keeps_keys_and_drops_lookalikes(spark):
    # All keys are random strings made up for this test.
    draw = random.Random(8)
    key = lambda n: "".join(draw.choices("0123456789abcdefABCDEFxyzXYZ", k=n - 2)) + "a1"
    real = ["token = \"{}\"", "api_key: {}", "password={}"]
    other = ["commit {}", "see docs/example-page-{}.html", "request id {}"]
    rows = [(i, draw.choice(real if i % 2 else other).format(key(30)), "app.py", i % 2) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, is_secret int")
    model = secret_scan.train_secret_filter(table.where("doc_id < 300"))
    found = {r["doc_id"] for r in secret_scan.find_secrets(table.drop("is_secret"), model).collect()}
    assert found == {i for i, *_, secret in rows if secret}
    a, b = key(30), key(30)
    joined = spark.createDataFrame([(1, f'{{"id":7,"token":"{a}","password":"{b}"}}', "app.py"), (2, None, None)], "doc_id long, text string, source string")
    assert {r["candidate"] for r in secret_scan.find_secrets(joined, model).collect()} == {a, b}


def test_peeling_recovers_the_difference():
    draw = np.random.default_rng(2)
    left, right = [], []
    for shared, a, b in ((0, 0, 0), (5, 0, 0), (50, 1, 2), (400, 90, 0), (3, 200, 300)):
        keys = draw.integers(0, 2**63, shared + a + b, np.uint64)
        left.append(keys[: shared + a])
        right.append(np.r_[keys[:shared], keys[shared + a :]])
    for a, b, (only_a, only_b) in zip(left, right, differing_digests(left, right), strict=True):
        assert set(only_a) == set(a) - set(b)
        assert set(only_b) == set(b) - set(a)


def test_successors_follow_falling_ids(spark):
    texts = [(i, prose(i, 40, 4)) for i in random.Random(3).sample(range(-500, 500), 80)]
    found = {r["doc_id"]: r for r in compare_with_edits(as_docs(spark, texts)).collect()}
    ordered = sorted(texts, reverse=True)
    for (i, text), (_, successor) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        assert found[i]["n_chars"] == len(text)
        assert found[i]["near_edited"] > found[i]["near_next"] == 0
        assert len(edited(text, successor)) == len(text)
    alone = compare_with_edits(as_docs(spark, [(1, "only one")])).first()
    assert alone["near_next"] == 1.0


def test_personal_data_matches_the_plain_patterns():
    draw = random.Random(6)
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    plain_ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(3000):
        text = "".join(draw.choices("ab1.@-+ é", k=draw.randint(0, 40)))
        assert list(emails(text)) == [m.span() for m in plain.finditer(text)]
        assert [m.span() for m in IP.finditer(text)] == [m.span() for m in plain_ip.finditer(text)]
    assert CARD.search("a 4111 1111-1111 1111 b")[0] == "4111 1111-1111 1111"
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


def test_checksums_and_context_decide_on_added_kinds():
    # Published sample numbers, no real accounts.
    text = "IBAN DE89 3704 0044 0532 0130 00 or DE88 3704 0044 0532 0130 00. SSN: 078-05-1120, order 078-05-1120"
    spans = [(s.kind, text[s.start : s.end]) for s in find_spans(text) if s.kind in ("iban", "ssn")]
    assert spans == [("iban", "DE89 3704 0044 0532 0130 00"), ("ssn", "078-05-1120")]
    assert find_spans(None) == []
    kinds = lambda text: [s.kind for s in find_spans(text)]
    assert kinds("078-05-1120 is my SSN") == ["ssn"]
    assert kinds("078-05-1120, my SSN") == kinds("078-05-1120 is the order for my SSN") == []


def test_account_numbers_side_by_side_and_of_many_countries():
    # Published sample numbers, no real accounts; the first of the text has a wrong check digit.
    numbers = [
        "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "TR33 0006 1005 1978 6457 8413 26", "SA03 8000 0000 6080 1016 7519",
        "AE07 0331 2345 6789 0123 456", "UA21 3223 1300 0002 6007 2335 6600 1", "BR18 0036 0305 0000 1000 9795 493C 1", "RS35 2600 0560 1001 6113 79",
    ]
    for given in (numbers, [n.replace(" ", "") for n in numbers]):
        text = " ".join(["DE88 3704 0044 0532 0130 00", *given])
        assert [text[s.start : s.end] for s in find_spans(text) if s.kind == "iban"] == given


def test_benchmark_passages_with_replaced_words(spark):
    item = prose(50, 40).split(" ")
    changed = [w if i % 9 else "other" for i, w in enumerate(item)]
    texts = {
        1: " ".join([prose(51, 200), *item, prose(52, 80)]), 2: " ".join([*changed, prose(53, 30)]).upper(), 3: " ".join([prose(54, 90), *item[:13]]),
        4: prose(55, 300), 5: " ".join([prose(56, 50), *item[:10], prose(57, 50)]), 6: " ".join(w if i % 2 else "no" for i, w in enumerate(item)),
    }
    items = [(7, " ".join(item)), (8, "too short"), (9, prose(58, 40))]
    for block_words in (1000, 1):
        found = contaminated_passages(as_docs(spark, texts.items()), spark.createDataFrame(items, "item_id long, text string"), block_words)
        assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(1, 7), (2, 7), (3, 7)}


def test_items_of_every_length_match_with_all_placements_of_replaced_words():
    words = np.random.default_rng(7).integers(1, 2**63, 60, np.uint64)
    for size in range(1, 16):
        items = ItemSeeds([(1, words[20:30]), (2, words[40 : 40 + size])])
        window = min(size, 13)
        for replaced in range(4):
            for places in itertools.combinations(range(window), replaced):
                document = np.r_[words[:5], words[40 : 40 + window], words[5:10]]
                document[[5 + p for p in places]] = 0
                found = [items.overlap(document, at, k) for at, k in zip(*items.hits(document, np.zeros(len(document), int)), strict=True) if k == 1]
                assert any(found) == (window - replaced >= 0.8 * window), (size, places)


def test_repeated_words_in_item_and_text():
    """Two long repetitions meet in a few places, and what stands around and inside them is still found."""
    def batch(texts):
        return pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text_key": [0] * len(texts), "text": texts})

    items = ItemSeeds([(None, plain_word_hashes("no " * 400 + prose(1, 20))), (7, plain_word_hashes("ab cd " * 30))])
    texts = ["no " * 80_000, "x " + "no " * 13 + "y", "no no no " + prose(1, 20), "ab cd " * 5000, "no " * 12, "no no cd " * 50]
    began = time.perf_counter()
    found = passages_in(batch(texts), items)
    assert time.perf_counter() - began < 5
    assert set(zip(found["doc_id"].to_pylist(), found["item_id"])) == {(0, None), (1, None), (2, None), (3, 7)}


def test_secret_filter_without_labels_or_with_one_kind(spark):
    schema = "doc_id long, text string, source string, is_secret int"
    # The token is made up for this test.
    docs = as_docs(spark, [(1, 'token = "0123456789abcdef0123456789abcdef01234567"')])
    for findings in ([], [(1, "commit 89abcdef0123456789abcdef012345670123abcd", "a", 0)] * 3):
        model = secret_scan.train_secret_filter(spark.createDataFrame(findings, schema))
        assert secret_scan.find_secrets(docs, model).collect() == []
        assert secret_scan.find_secrets(as_docs(spark, []), model).collect() == []


def test_short_and_letter_only_secrets_are_candidates(spark):
    # All passwords and keys are made up for this test.
    texts = {
        1: "password=hunter2x", 2: 'the password is "Tr0ub4dor!3".', 3: "api_key: QRSTxyzKLMab", 4: '{"user":"ann","pwd":"abcdefgh"}', 5: "key QwErTyUiOpAsDfGhJk here",
        6: "no secrets in this text", 7: "a password and a token", 8: "database_admin_password='x1'", 9: "secret = %$7a", 10: "x" * 30_000 + "=abc", 11: "",
    }
    found = sorted((r["doc_id"], r["candidate"]) for r in secret_scan.candidates(as_docs(spark, texts.items())).collect())
    assert found == [
        (1, "hunter2x"), (2, "Tr0ub4dor!3"), (3, "QRSTxyzKLMab"), (4, "abcdefgh"), (5, "QwErTyUiOpAsDfGhJk"),
        (8, "database_admin_password="), (8, "x1"), (9, "%$7a"), (10, "x" * 30_000 + "="),
    ]


def test_secret_filter_judges_patterns_it_was_not_trained_on(spark):
    # All passwords and keys are made up for this test.
    draw = random.Random(21)
    word = lambda: draw.choice(("required", "missing", "stored", "expired", "different"))
    key = lambda: "".join(draw.choices("0123456789abcdefghXYZKLM", k=draw.choice((9, 14, 30)))) + "7q"
    learned = {1: ("password={}", "token: {}"), 0: ("commit {}", "password: {}", "see docs/{}-page-of-this-site.html")}
    unseen = {1: ('pwd = "{}"', "the secret is {}"), 0: ("checksum {}", "the token is {}")}
    def rows(patterns, start):
        made = []
        for i in range(start, start + 300):
            secret = i % 2
            pattern = draw.choice(patterns[secret])
            value = key() if secret or pattern.startswith(("commit", "checksum")) else word()
            made.append((i, pattern.format(value), "app.py", secret))
        return made

    table = spark.createDataFrame(rows(learned, 0) + rows(unseen, 300), "doc_id long, text string, source string, is_secret int")
    model = secret_scan.train_secret_filter(table.where("doc_id < 300"))
    found = {r["doc_id"] for r in secret_scan.find_secrets(table.where("doc_id >= 300").drop("is_secret"), model).collect()}
    wanted = {r["doc_id"] for r in table.where("doc_id >= 300 AND is_secret = 1").collect()}
    assert len(found ^ wanted) <= 15
