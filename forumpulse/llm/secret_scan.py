"""Credentials in texts: long tokens and named values are candidates, and a random forest removes false findings.

Commit hashes, request ids, file names and placeholders look much like keys and tokens. The forest
judges each candidate by its length, the changes between letters and digits in it, the share
covered by dictionary words, the path of the file and the words around it. It is trained on
findings that someone has labelled. Everything runs as DataFrame expressions and Spark ML.
"""

from __future__ import annotations

import json
import os
from functools import cache

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StopWordsRemover, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VOCABULARY = "word_bpe_49k.json"
WORD_END = "</w>"
SHORTEST_WORD = 4
MIN_LENGTH = 16
TRAINING_FINDINGS = 20_000
TREES, DEPTH, SEED = 20, 6, 11
LEAD_CHARS = 16
#: Names of credentials, as they stand before a value.
NAME = "(?i:passw(?:or[dt]|d)|passphrase|pwd|secret|token|api[_-]?key|access[_-]?key|credentials?)"
#: A value of any length and, without a name, a long run of token characters.
VALUE = r"""[^\s"'`<>(){}\[\],;&]+"""
RUN = rf"[A-Za-z0-9+/_.\-]{{{MIN_LENGTH},}}={{0,2}}"
#: Up to sixteen characters of the word before a candidate, then the candidate: in any word, and in one that follows a name.
CANDIDATE = rf"""(.{{0,{LEAD_CHARS}}}?)((?<={NAME}["'`\])]{{0,2}}[:=]{{1,2}}["'`(]{{0,2}}){VALUE}|{RUN})"""
NAMED_CANDIDATE = rf"""(.{{0,{LEAD_CHARS}}}?)((?<=^["'`(]{{0,2}}){VALUE}|{RUN})"""
#: The words before a value that is named: a name, then a sign or "is".
NAMED = rf"""{NAME}["'`\])]{{0,2}} ?(?:[:=]+>?|\bis)$"""
#: Words near a candidate or in a path, by what they suggest.
NEAR = {
    "near_secret": "secret|token|passw|pwd|api.?key|credential|auth|bearer|private",
    "near_digest": "commit|sha|md5|checksum|digest|hash|etag|revision|uuid|guid|request|trace|build|version",
    "near_sample": "example|sample|dummy|placeholder|fake|your",
}
SAMPLE_PATH = "test|example|sample|fixture|mock|docs?(/|$)"
FEATURES = ("length", "turns", "digits", "capitals", "variety", "dictionary", "sample_path", *NEAR)


@cache
def dictionary(path: str | None = None) -> list[str]:
    """The whole words of four letters or more in a public tokenizer's vocabulary, ``word_bpe_49k.json`` in ``$TOKENIZER_DIR`` by default."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        pieces = json.load(file)["model"]["vocab"]
    words = (piece.removesuffix(WORD_END) for piece in pieces if piece.endswith(WORD_END))
    return sorted(w for w in words if len(w) >= SHORTEST_WORD and w.isascii() and w.isalpha())


def candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """(doc_id, word_no, candidate, before, after, path) of everything that could be a credential.

    That is a run of at least sixteen letters, digits and ``+/_.-``, and a value of any length and
    any characters after the name of a credential, as in ``password=`` or ``the token is``. word_no
    counts the space-separated words of the text from 0, and one word can hold several candidates.
    Null and empty texts have none; repeated rows have theirs as often as they occur.
    """
    words = F.split(F.translate("text", "\n\t\r", "   "), " ")
    place = F.col(path).cast("string") if path in docs.columns else F.lit(None).cast("string")
    split = docs.select("doc_id", words.alias("words"), place.alias("path"))

    def found(word: Column, i: Column) -> Column:
        at = lambda k: F.coalesce(F.get("words", i + k), F.lit(""))
        signed = F.endswith(at(-1), F.lit(":")) | F.endswith(at(-1), F.lit("=")) | F.endswith(at(-1), F.lit("=>")) | (at(-1) == "is")
        named = signed & F.concat_ws(" ", at(-2), at(-1)).rlike(NAMED)
        assigned = F.contains(word, F.lit("=")) | F.contains(word, F.lit(":"))
        before = F.concat_ws(" ", at(-3), at(-2), at(-1)).alias("before")
        hit = F.struct(i.alias("word_no"), word.alias("word"), named.alias("named"), before, at(1).alias("after"))
        return F.when((F.length(word) >= MIN_LENGTH) | assigned | named, hit)

    hits = split.select("doc_id", "path", F.explode(F.array_compact(F.transform("words", found))).alias("hit"))

    def part(group: int) -> Column:
        named, other = (F.regexp_extract_all("hit.word", F.lit(pattern), F.lit(group)) for pattern in (NAMED_CANDIDATE, CANDIDATE))
        return F.when(F.col("hit.named"), named).otherwise(other)

    tokens = hits.select("doc_id", "hit", "path", F.explode(F.arrays_zip(part(1).alias("lead"), part(2).alias("candidate"))).alias("token"))
    before = F.concat_ws(" ", "hit.before", "token.lead").alias("before")
    found_in = tokens.select("doc_id", "hit.word_no", "token.candidate", before, "hit.after", "path")
    return found_in.where(F.col("candidate").rlike("[0-9A-Za-z]"))


def with_features(found: DataFrame, words: list[str] | None = None) -> DataFrame:
    """The numbers by which the forest judges candidates; ``words`` is the dictionary, by default that of a public vocabulary."""
    token, size = F.col("candidate"), F.length("candidate")
    changes = F.regexp_count(token, F.lit("[0-9](?=[A-Za-z])")) + F.regexp_count(token, F.lit("[A-Za-z](?=[0-9])")) + F.regexp_count(token, F.lit("[a-z](?=[A-Z])"))
    parts = found.withColumn("parts", F.regexp_extract_all(token, F.lit("[A-Z]?[a-z]+|[A-Z]+"), F.lit(0)))
    rest = StopWordsRemover(inputCol="parts", outputCol="unknown", stopWords=words or dictionary()).transform(parts)
    letters = lambda name: F.length(F.concat_ws("", name))
    columns = {
        "length": size.cast("double"),
        "turns": changes / size,
        "digits": F.regexp_count(token, F.lit("[0-9]")) / size,
        "capitals": F.regexp_count(token, F.lit("[A-Z]")) / size,
        "variety": F.size(F.array_distinct(F.split(token, ""))) / F.least(size, F.lit(36)),
        "dictionary": (letters("parts") - letters("unknown")) / size,
        "sample_path": F.coalesce(F.lower("path").rlike(SAMPLE_PATH), F.lit(False)).cast("double"),
    }
    context = F.lower(F.concat_ws(" ", "before", "after"))
    return rest.withColumns(columns | {name: context.rlike(words).cast("double") for name, words in NEAR.items()}).drop("parts", "unknown")


def train_secret_filter(findings: DataFrame, path: str = "source", sample: int = TRAINING_FINDINGS) -> PipelineModel:
    """Fit the forest on labelled findings: rows with doc_id, text (the finding in its surroundings), path and is_secret (0 or 1).

    Up to ``sample`` findings are used, drawn by a hash of the text. Without any finding, no candidate
    is taken for a credential.
    """
    chosen = findings.where("is_secret IN (0, 1)").orderBy(F.xxhash64("text"), "text").limit(sample)
    labels = chosen.select("doc_id", "text", path, F.col("is_secret").cast("double").alias("is_secret"))
    numbered = labels.withColumn("doc_id", F.struct("doc_id", "is_secret"))
    rows = with_features(candidates(numbered, path)).withColumn("is_secret", F.col("doc_id.is_secret"))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    if rows.isEmpty():
        return PipelineModel([vectors])
    forest = RandomForestClassifier(featuresCol="features", labelCol="is_secret", numTrees=TREES, maxDepth=DEPTH, seed=SEED)
    return PipelineModel([vectors, forest.fit(vectors.transform(rows))])


def find_secrets(docs: DataFrame, model: PipelineModel, path: str = "source", threshold: float = 0.5) -> DataFrame:
    """(doc_id, word_no, candidate, score) of the candidates that the forest takes for credentials; none for an empty table."""
    judged = model.transform(with_features(candidates(docs, path)))
    # A forest that has only seen false findings knows no second class.
    score = F.coalesce(F.get(vector_to_array("probability"), 1), F.lit(0.0)) if "probability" in judged.columns else F.lit(0.0)
    scored = judged.withColumn("score", score)
    return scored.where(F.col("score") >= threshold).select("doc_id", "word_no", "candidate", "score")
