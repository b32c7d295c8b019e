"""Language identification with unigram pieces, summed over all segmentations.

A public subword vocabulary is fixed; each language has its own probabilities for the pieces.
A word can be cut into pieces in many ways, and its probability in a language is the sum over
all of them, which a forward pass over the word's characters gives. A text's score is the sum of
its words' log probabilities.

The piece probabilities come from expected counts: every training word is spread over its
segmentations (weighed by a start distribution that falls with the vocabulary's own order), and
Spark adds up the counts of each language.
"""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.llm.text import groups_by_size, map_rows, text_key

VOCABULARY = "piece_bpe_32k.model"
LETTERS = re.compile(r"[^\W\d_]+")
START = "▁"
#: Longer words are summed one by one on logarithms, as their probabilities are too small for plain numbers.
LONGEST_WORD = 40
UNKNOWN = 1e-7
SMOOTHING = 0.1
BATCH_CHARS = 4_000_000
KEPT_WORDS = 400_000
TABLE_BITS = 21
FACTOR = np.uint64(0x9E3779B97F4A7C15)
PREDICTION_SCHEMA = "doc_id long, text_key long, lang_pred string, score double"


def letter_runs(token: str) -> list[str]:
    """The runs of letters in a lower-cased token; other numerals than digits, such as ½, are no letters."""
    return [run for w in LETTERS.findall(token) for run in ([w] if w.isalpha() else "".join(c if c.isalpha() else " " for c in w).split())]


class Pieces:
    """The letter pieces of a vocabulary, lower-cased, found in words by the hashes of all their beginnings."""

    def __init__(self, path: str | None = None):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
        names = (model.id_to_piece(i).lower() for i in range(len(model)))
        self.names = list(dict.fromkeys(n for n in names if n.removeprefix(START).isalpha()))
        number = {name: i for i, name in enumerate(self.names)}
        beginnings = sorted({name[:k] for name in self.names for k in range(1, len(name) + 1)}, key=text_hash)
        self.hashes = np.array([text_hash(b) for b in beginnings], np.uint64)
        self.numbers = np.array([number.get(b, -1) for b in beginnings], np.int64)
        self.present = np.zeros(1 << TABLE_BITS, bool)
        self.present[self.hashes >> np.uint64(64 - TABLE_BITS)] = True
        start = 1 / (np.arange(len(self.names)) + 50.0)
        self.start = np.r_[start / start.sum(), UNKNOWN][:, None]

    def lattice(self, words: list[str]) -> np.ndarray:
        """Arcs of all words as columns word, first and end character, piece.

        A single character that is no piece has an arc of its own, with the number after the last piece.
        """
        codes = np.frombuffer("".join(START + w for w in words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        sizes = np.array([len(w) + 1 for w in words], np.int64)
        word = np.repeat(np.arange(len(words)), sizes)
        starts = np.cumsum(sizes) - sizes
        at, hashes, arcs = np.arange(len(codes)), np.zeros(len(codes), np.uint64), []
        length = 0
        while len(at):
            length += 1
            inside = at + length <= (starts + sizes)[word[at]]
            at = at[inside]
            hashes = (hashes[inside] + codes[at + length - 1]) * FACTOR
            known = np.flatnonzero(self.present[hashes >> np.uint64(64 - TABLE_BITS)])
            place = np.minimum(np.searchsorted(self.hashes, hashes[known]), len(self.hashes) - 1)
            same = self.hashes[place] == hashes[known]
            known, piece = known[same], self.numbers[place[same]]
            found, number = at[known[piece >= 0]], piece[piece >= 0]
            if length == 1:
                every = np.full(len(at), len(self.names))
                every[found] = number
                found, number = at, every
            first = found - starts[word[found]]
            arcs.append(np.stack([word[found], first, first + length, number]))
            at, hashes = at[known], hashes[known]
        return np.concatenate(arcs, axis=1) if arcs else np.empty((4, 0), np.int64)

    def forward(self, arcs: np.ndarray, n_words: int, probability: np.ndarray) -> np.ndarray:
        """Sums over the segmentations of each word's beginnings: [character, language, word]."""
        order = np.argsort(arcs[2].astype(np.int16), kind="stable")
        word, first, end, piece = arcs[:, order]
        stops = np.searchsorted(end, np.arange(LONGEST_WORD + 3))
        reach = np.zeros((LONGEST_WORD + 2, probability.shape[1], n_words))
        reach[0] = 1
        for at in range(1, int(end.max(initial=0)) + 1):
            part = slice(stops[at], stops[at + 1])
            for lang in range(probability.shape[1]):
                gain = reach[first[part], lang, word[part]] * probability[piece[part], lang]
                reach[at, lang] = np.bincount(word[part], gain, n_words)
        return reach

    def log_forward(self, arcs: np.ndarray, probability: np.ndarray) -> np.ndarray:
        """Logarithms of the sums over the segmentations of one word's beginnings: [character, language]."""
        _, first, end, piece = arcs[:, np.argsort(arcs[2], kind="stable")]
        stops = np.searchsorted(end, np.arange(end[-1] + 2))
        gain = np.log(probability)
        reach = np.zeros((end[-1] + 1, probability.shape[1]))
        for at in range(1, len(reach)):
            part = slice(stops[at], stops[at + 1])
            reach[at] = np.logaddexp.reduce(reach[first[part]] + gain[piece[part]], axis=0)
        return reach

    def log_probability(self, words: list[str], probability: np.ndarray) -> np.ndarray:
        """Log probability of each word in each language."""
        long = [i for i, w in enumerate(words) if len(w) > LONGEST_WORD]
        if long:
            found = np.empty((len(words), probability.shape[1]))
            found[long] = [self.log_forward(self.lattice([words[i]]), probability)[-1] for i in long]
            others = np.setdiff1d(np.arange(len(words)), long)
            found[others] = self.log_probability([words[i] for i in others], probability)
            return found
        reach = self.forward(self.lattice(words), len(words), probability)
        return np.log(reach[[len(w) + 1 for w in words], :, np.arange(len(words))] + 1e-300)

    def expected(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How often each piece is expected in each word under the start distribution: word, piece, count."""
        long = [i for i, w in enumerate(words) if len(w) > LONGEST_WORD]
        if long:
            others = np.setdiff1d(np.arange(len(words)), long)
            word, piece, share = self.expected([words[i] for i in others])
            parts = [(others[word], piece, share), *(self.expected_in_long(words[i], i) for i in long)]
            return tuple(map(np.concatenate, zip(*parts, strict=True)))
        arcs = self.lattice(words)
        word, first, end, piece = arcs
        lengths = np.array([len(w) + 1 for w in words])
        ahead = self.forward(arcs, len(words), self.start)[:, 0]
        turned = np.stack([word, lengths[word] - end, lengths[word] - first, piece])
        behind = self.forward(turned, len(words), self.start)[:, 0]
        share = ahead[first, word] * self.start[piece, 0] * behind[turned[1], word] / ahead[lengths[word], word]
        return word, piece, share


    def expected_in_long(self, word: str, number: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same for one long word, which stands under ``number``."""
        arcs = self.lattice([word])
        place, first, end, piece = arcs
        last = len(word) + 1
        ahead = self.log_forward(arcs, self.start)[:, 0]
        behind = self.log_forward(np.stack([place, last - end, last - first, piece]), self.start)[:, 0]
        share = np.exp(ahead[first] + np.log(self.start[piece, 0]) + behind[last - end] - ahead[last])
        return np.full(len(piece), number), piece, share


def text_hash(text: str) -> int:
    value = 0
    for character in text:
        value = (value + ord(character)) * int(FACTOR) & 0xFFFFFFFFFFFFFFFF
    return value


def piece_counts(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """(lang, piece, n): expected counts of each piece in the texts of each language."""
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shared.value
        total = defaultdict(lambda: np.zeros(len(pieces.names) + 1))
        waiting, size = defaultdict(Counter), 0
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
                waiting[lang].update((text or "").lower().split())
                size += len(text or "")
                if size > 8 * BATCH_CHARS:
                    spread(waiting, total, pieces)
                    waiting, size = defaultdict(Counter), 0
        spread(waiting, total, pieces)
        for lang, counts in total.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(counts[seen])], names=["lang", "piece", "n"])

    found = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text").mapInArrow(run, "lang string, piece long, n double")
    return found.groupBy("lang", "piece").agg(F.sum("n").alias("n"))


def spread(words_by_lang: dict[str, Counter], total: dict[str, np.ndarray], pieces: Pieces) -> None:
    """Add the expected piece counts of counted tokens."""
    for lang, tokens in words_by_lang.items():
        counter = Counter()
        for token, n in tokens.items():
            for run in (token,) if token.isalpha() else letter_runs(token):
                counter[run] += n
        words, times = list(counter), np.fromiter(counter.values(), float, len(counter))
        for start in range(0, len(words), 20_000):
            w, piece, share = pieces.expected(words[start : start + 20_000])
            total[lang] += np.bincount(piece, share * times[start + w], len(pieces.names) + 1)


class LanguageModel:
    """Piece probabilities by language, and the scores of the tokens met last."""

    def __init__(self, pieces: Pieces, langs: list[str], counts: np.ndarray):
        self.pieces, self.langs = pieces, langs
        counts = counts + SMOOTHING
        self.probability = np.vstack([counts / counts.sum(0), np.full(len(langs), UNKNOWN)])
        self.places: dict[str, int] = {}
        self.scores = np.empty((0, len(langs) + 1))

    def token_scores(self, tokens: list[str]) -> np.ndarray:
        """Log probability of each token in each language, then the number of its letter runs."""
        runs = [letter_runs(t) for t in tokens]
        owner = np.repeat(np.arange(len(tokens)), [len(r) for r in runs])
        words = list({w for r in runs for w in r})
        place = dict(zip(words, range(len(words)), strict=True))
        known = np.concatenate([np.empty((0, len(self.langs))), *(
            self.pieces.log_probability(words[i : i + 20_000], self.probability) for i in range(0, len(words), 20_000)
        )])
        known = np.hstack([known, np.ones((len(words), 1))])[[place[w] for r in runs for w in r]]
        return np.stack([np.bincount(owner, column, len(tokens)) for column in known.T], axis=1)

    def text_scores(self, texts: list[list[str]]) -> np.ndarray:
        """The sums of the token scores of each text, given by its tokens."""
        new = list({w for words in texts for w in words} - self.places.keys())
        if new and len(self.places) + len(new) > KEPT_WORDS:
            self.places, self.scores = {}, self.scores[:0]
            new = list({w for words in texts for w in words})
        if new:
            self.scores = np.concatenate([self.scores, self.token_scores(new)])
            self.places.update(zip(new, range(len(self.places), len(self.scores)), strict=True))
        total = np.zeros((len(texts), len(self.langs) + 1))
        for i, words in enumerate(texts):
            total[i] = self.scores[np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))].sum(0)
        return total


def train_language_model(docs: DataFrame, vocabulary: str | None = None) -> LanguageModel:
    """Learn from every text of ``docs`` whose ``lang`` is not null.

    ``vocabulary`` is the path of a sentence-piece model, by default the one in the folder that
    TOKENIZER_DIR names. Only piece counts reach the Spark driver: one row for each language and
    vocabulary piece.
    """
    pieces = Pieces(vocabulary)
    rows = piece_counts(docs, pieces).collect()
    langs = sorted({row["lang"] for row in rows})
    counts = np.zeros((len(pieces.names), len(langs)))
    for row in rows:
        if row["piece"] < len(pieces.names):
            counts[row["piece"], langs.index(row["lang"])] = row["n"]
    return LanguageModel(pieces, langs, counts)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, text_key, lang_pred, score) of every row; the score is the language's probability given the text.

    A null text and a text without letters get ``und`` and score 0, as does every text of a
    model that has learned no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batch: pa.RecordBatch) -> dict[str, list]:
        model, texts = shared.value, batch.column("text").to_pylist()
        langs, scores = [], []
        for part in groups_by_size((len(t or "") for t in texts), BATCH_CHARS):
            for total in model.text_scores([(t or "").lower().split() if model.langs else [] for t in texts[part]]):
                fit = total[:-1]
                best = int(fit.argmax()) if total[-1] else None
                langs.append("und" if best is None else model.langs[best])
                scores.append(0.0 if best is None else float(1 / np.exp(fit - fit[best]).sum()))
        return {"doc_id": batch.column("doc_id"), "text_key": batch.column("text_key"), "lang_pred": langs, "score": scores}

    return map_rows(docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), "text"), rows, PREDICTION_SCHEMA)
