"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages and only the document carries a label. Every passage is encoded
as numbers: how often characters of one class follow those of another, and how concentrated its
short character sequences are (text that repeats itself has few distinct ones). A small network
embeds each passage, gated attention (a tanh layer times a sigmoid layer) weighs it, and the
weighted sum represents the document. Embedding, attention and classifier are learned together
from document labels, so one bad stretch inside a long document can decide its score.

Training uses a bounded sample of labelled documents; scoring reads every passage of every text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.llm.text import groups_by_size, map_rows, text_key

PASSAGE_BYTES = 1000
TRAINING_DOCUMENTS = 4000
BATCH_BYTES = 4_000_000
GRAMS = 256
HIDDEN, ATTENTION = 24, 12
EPOCHS, BATCH, RATE, DECAY = 40, 100, 0.01, 1e-4
CLASSES = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", " ", "\t\r\n", ".,;:", "!?", "|", "\"'`", "()[]{}<>", "#$%&*+-/=@\\^_~")
SCORE_SCHEMA = "doc_id long, text_key long, score double"


def class_table() -> np.ndarray:
    """The class of each byte: the listed ones, then bytes of non-ASCII characters, then control bytes."""
    table = np.full(256, len(CLASSES) + 1, np.int64)
    table[128:] = len(CLASSES)
    for number, members in enumerate(CLASSES):
        table[list(members.encode())] = number
    return table


CLASS_OF = class_table()
N_CLASSES = len(CLASSES) + 2
N_FEATURES = N_CLASSES * N_CLASSES + 3


def encode(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The features of all passages of the texts, and the number of passages of each text (one at least)."""
    raw = [(t or "").encode("utf-8", "surrogatepass") or b" " for t in texts]
    data = np.frombuffer(b"".join(raw), np.uint8)
    sizes = np.array([len(r) for r in raw], np.int64)
    passages = -(-sizes // PASSAGE_BYTES)
    starts = np.cumsum(sizes) - sizes
    number = np.arange(passages.sum()) - np.repeat(np.cumsum(passages) - passages, passages)
    first = np.repeat(starts, passages) + number * np.repeat(sizes, passages) // np.repeat(passages, passages)
    length = np.diff(np.r_[first, len(data)])
    passage = np.repeat(np.arange(len(first)), length)
    kind = CLASS_OF[data]
    cells = N_CLASSES * N_CLASSES
    pairs = passage * cells + kind * N_CLASSES + np.r_[kind[1:], 3]
    turns = np.bincount(pairs, minlength=len(first) * cells).reshape(-1, cells) / length[:, None]
    word = data.astype(np.uint32)
    for shift in (1, 2):
        word[:-shift] |= data[shift:].astype(np.uint32) << np.uint32(8 * shift)
    gram = (word * np.uint32(2654435761)) >> np.uint32(24)
    seen = np.bincount(passage * GRAMS + gram, minlength=len(first) * GRAMS).reshape(-1, GRAMS) / length[:, None]
    more = np.stack([np.log((seen**2).sum(1)), np.log(seen.max(1)), np.log(length)], axis=1)
    return np.hstack([np.sqrt(turns), more]).astype(np.float32), passages


class AttentionModel:
    """Passage embedding, gated attention and document classifier, trained with Adam."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.mean, self.spread = mean, spread
        shapes = {"embed": (len(mean), HIDDEN), "tilt": (HIDDEN, ATTENTION), "gate": (HIDDEN, ATTENTION), "weigh": (ATTENTION, 1), "judge": (HIDDEN, 1)}
        self.weights = {k: draw.normal(0, 1 / np.sqrt(s[0]), s).astype(np.float32) for k, s in shapes.items()}
        self.weights |= {"embed_bias": np.zeros(HIDDEN, np.float32), "judge_bias": np.zeros(1, np.float32)}

    def forward(self, features: np.ndarray, passages: np.ndarray) -> dict[str, np.ndarray]:
        w, first = self.weights, np.cumsum(passages) - passages
        x = np.clip((features - self.mean) / self.spread, -8, 8)
        h = np.tanh(x @ w["embed"] + w["embed_bias"])
        tilt, gate = np.tanh(h @ w["tilt"]), sigmoid(h @ w["gate"])
        energy = ((tilt * gate) @ w["weigh"])[:, 0]
        energy = np.exp(energy - np.repeat(np.maximum.reduceat(energy, first), passages))
        share = energy / np.repeat(np.add.reduceat(energy, first), passages)
        z = np.add.reduceat(h * share[:, None], first)
        return {"x": x, "h": h, "tilt": tilt, "gate": gate, "share": share, "z": z, "score": sigmoid(z @ w["judge"] + w["judge_bias"])[:, 0]}

    def gradients(self, features: np.ndarray, passages: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        w, f, first = self.weights, self.forward(features, passages), np.cumsum(passages) - passages
        wrong = ((f["score"] - label) / len(label))[:, None]
        dz = np.repeat(wrong @ w["judge"].T, passages, axis=0)
        pull = (dz * f["h"]).sum(1)
        energy = (f["share"] * (pull - np.repeat(np.add.reduceat(f["share"] * pull, first), passages)))[:, None]
        both = energy @ w["weigh"].T
        tilt = both * f["gate"] * (1 - f["tilt"] ** 2)
        gate = both * f["tilt"] * f["gate"] * (1 - f["gate"])
        h = (dz * f["share"][:, None] + tilt @ w["tilt"].T + gate @ w["gate"].T) * (1 - f["h"] ** 2)
        return {
            "embed": f["x"].T @ h, "embed_bias": h.sum(0), "tilt": f["h"].T @ tilt, "gate": f["h"].T @ gate,
            "weigh": (f["tilt"] * f["gate"]).T @ energy, "judge": f["z"].T @ wrong, "judge_bias": wrong.sum(0),
        }

    def train(self, bags: list[np.ndarray], labels: np.ndarray, seed: int = 7) -> None:
        draw, step = np.random.default_rng(seed), 0
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        for _ in range(EPOCHS):
            order = draw.permutation(len(bags))
            for chosen in np.array_split(order, max(1, len(order) // BATCH)):
                step += 1
                found = self.gradients(np.concatenate([bags[i] for i in chosen]), np.array([len(bags[i]) for i in chosen]), labels[chosen])
                for k, g in found.items():
                    g = g + DECAY * self.weights[k]
                    slow, square = moments[k]
                    slow += 0.1 * (g - slow)
                    square += 0.001 * (g * g - square)
                    self.weights[k] -= RATE * (slow / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def train_quality_model(docs: DataFrame, labels: DataFrame, sample: int = TRAINING_DOCUMENTS) -> AttentionModel:
    """Fit the model on up to ``sample`` labelled documents, each encoded whole.

    ``labels`` has doc_id and quality (0 or 1); rows without either are left out. The sample is
    drawn by a hash of the id. Without any labelled document, every score is one half.
    """
    usable = labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int").alias("quality")).where("doc_id IS NOT NULL AND quality IN (0, 1)")
    chosen = usable.groupBy("doc_id").agg(F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.select(F.col("doc_id").cast("long"), "text")

    def rows(batch: pa.RecordBatch) -> dict[str, list]:
        features, passages = encode(batch.column("text").to_pylist())
        bags = np.split(features, np.cumsum(passages)[:-1])
        return {"doc_id": batch.column("doc_id"), "quality": batch.column("quality"), "passages": [b.tobytes() for b in bags]}

    joined = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "text")
    found = map_rows(joined, rows, "doc_id long, quality int, passages binary").collect()
    found = list({row["doc_id"]: row for row in sorted(found, key=lambda r: (r["doc_id"], bytes(r["passages"])))}.values())
    bags = [np.frombuffer(row["passages"], np.float32).reshape(-1, N_FEATURES) for row in found]
    every = np.concatenate(bags) if bags else np.zeros((1, N_FEATURES), np.float32)
    model = AttentionModel(every.mean(0), every.std(0) + 0.01)
    if bags:
        model.train(bags, np.array([row["quality"] for row in found], np.float32))
    else:
        model.weights["judge"][:] = 0
    return model


def quality_scores(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """(doc_id, text_key, score) of every row: the likelihood, 0 to 1, that its label is 1.

    A null or empty text is one blank passage.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batch: pa.RecordBatch) -> dict[str, list]:
        texts, scores = batch.column("text").to_pylist(), []
        for part in groups_by_size((len(t or "") for t in texts), BATCH_BYTES):
            scores.append(shared.value.forward(*encode(texts[part]))["score"].astype(np.float64))
        return {"doc_id": batch.column("doc_id"), "text_key": batch.column("text_key"), "score": np.concatenate(scores)}

    return map_rows(docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), "text"), rows, SCORE_SCHEMA)


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows that a model trained on ``labels`` scores below ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(train_quality_model(docs, labels))

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        parts = groups_by_size((len(t or "") for t in texts), BATCH_BYTES)
        found = [shared.value.forward(*encode(list(texts[part])))["score"].astype(np.float64) for part in parts]
        return pd.Series(np.concatenate(found) if found else np.empty(0))

    return docs.where(score("text") >= threshold)
