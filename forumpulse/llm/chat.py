"""Chat transcripts as plain text, parsed into turns by a hidden Markov model.

Transcripts mark speakers in many ways ("User:", "### Assistant", "[bot]", "Q:") and leave marks
out. Each line is in one of six hidden states: a role (system, user, assistant), and whether the
line begins that role's turn. A state shows itself in the speaker label of a line, if it has one,
and in the line's form (after an empty line, its length, a question mark). Start, transition and
emission probabilities are counted from transcripts with known turns; Viterbi's algorithm then
finds the likeliest states of a whole transcript, which is written out as canonical turns.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.llm.text import map_rows

ROLES = ("system", "user", "assistant")
STATES = 2 * len(ROLES)
LABEL = re.compile(r"\s*(?:(?:#+\s*|\*\*)?(\w{1,20})(?:\*\*)?:(?:\*\*)?|<\|?(\w{1,20})\|?>|\[(\w{1,20})\]:?)\s*")
LABELS = 1024
FORMS = 16
SMOOTHING = 0.5
TURN_SCHEMA = "transcript_id long, roles array<string>, texts array<string>, chat string"


def label_of(line: str) -> tuple[int, int]:
    """The number of a line's speaker label (0 without one) and where the line's own text begins."""
    match = LABEL.match(line)
    if not match:
        return 0, 0
    name = next(filter(None, match.groups())).lower()
    return 1 + zlib.crc32(name.encode()) % (LABELS - 1), match.end()


def form_of(line: str, before: str | None) -> int:
    """A number for the form of a line: after an empty line, one of four lengths, ending in a question mark."""
    size = sum(len(line) > limit for limit in (0, 60, 240))
    return 8 * (before is not None and not before.strip()) + 2 * size + line.rstrip().endswith("?")


def evidence(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    labels = [label_of(line)[0] for line in lines]
    forms = [form_of(line, before) for line, before in zip(lines, [None, *lines], strict=False)]
    return np.array(labels), np.array(forms)


class SpeakerModel:
    """Log probabilities of states and of what they show; state 2 * role begins a turn, 2 * role + 1 goes on."""

    def __init__(self, counts: dict[tuple[str, int, int], float]):
        def table(kind: str, columns: int) -> np.ndarray:
            found = np.full((STATES, columns), SMOOTHING)
            for (name, row, column), n in counts.items():
                if name == kind:
                    found[row, column] += n
            return found

        starts, moves = table("start", 1)[:, 0], table("move", STATES)
        role, goes_on = np.arange(STATES) // 2, np.arange(STATES) % 2 == 1
        starts[goes_on] = 0
        moves[goes_on[None, :] & (role[:, None] != role[None, :])] = 0
        labels, forms = table("label", LABELS), table("form", FORMS)
        with np.errstate(divide="ignore"):
            self.start = np.log(starts / starts.sum())
            self.move, self.label, self.form = (np.log(t / t.sum(1, keepdims=True)) for t in (moves, labels, forms))
        #: Labels that stand at the beginning of turns more often than within them.
        self.speaker = labels[~goes_on].sum(0) > labels[goes_on].sum(0)

    def states(self, lines: list[str]) -> np.ndarray:
        """The likeliest states of all lines together."""
        labels, forms = evidence(lines)
        shown = self.label[:, labels] + self.form[:, forms]
        score, back = self.start + shown[:, 0], np.zeros((len(lines), STATES), np.int8)
        for i in range(1, len(lines)):
            ways = score[:, None] + self.move
            back[i] = ways.argmax(0)
            score = ways.max(0) + shown[:, i]
        path = np.empty(len(lines), np.int64)
        path[-1] = score.argmax()
        for i in range(len(lines) - 1, 0, -1):
            path[i - 1] = back[i, path[i]]
        return path

    def turns(self, transcript: str | None) -> list[tuple[str, str]]:
        """(role, text) of each turn, without speaker labels and outer empty lines; turns without text are left out."""
        if not (transcript or "").strip():
            return []
        lines = transcript.split("\n")
        turns: list[tuple[str, list[str]]] = []
        for line, state in zip(lines, self.states(lines), strict=True):
            if state % 2 == 0:
                label, text_start = label_of(line)
                turns.append((ROLES[state // 2], []))
                line = line[text_start:] if label and self.speaker[label] else line
            turns[-1][1].append(line)
        joined = [(role, "\n".join(part).strip()) for role, part in turns]
        return [turn for turn in joined if turn[1]]


def render(turns: list[tuple[str, str]]) -> str:
    """The canonical form of a chat: each turn as <|role|>, its text and <|end|>, each on lines of their own."""
    return "".join(f"<|{role}|>\n{text}\n<|end|>\n" for role, text in turns)


def train_speaker_model(labelled: DataFrame) -> SpeakerModel:
    """Count states and what they show in transcripts whose turns are known.

    ``labelled`` has one row per transcript with ``turns``, an array of (role, raw), where raw is
    the turn as written, speaker label included. Turns of other roles count as system turns. Only
    the counts reach the Spark driver, at most one row for each state and label.
    """

    def rows(batch: pa.RecordBatch) -> dict[str, list]:
        counts: dict[tuple[str, int, int], int] = {}

        def count(kind: str, row: int, column: int) -> None:
            counts[kind, row, column] = counts.get((kind, row, column), 0) + 1

        for turns in batch.column("turns").to_pylist():
            lines, states = [], []
            for turn in turns or []:
                part = (turn["raw"] or "").split("\n")
                role = ROLES.index(turn["role"]) if turn["role"] in ROLES else 0
                lines += part
                states += [2 * role] + [2 * role + 1] * (len(part) - 1)
            if lines:
                count("start", states[0], 0)
                for before, after in zip(states, states[1:], strict=False):
                    count("move", before, after)
                for state, label, form in zip(states, *evidence(lines), strict=True):
                    count("label", state, int(label))
                    count("form", state, int(form))
        kinds, states, columns = zip(*counts, strict=True) if counts else ((), (), ())
        return {"kind": list(kinds), "state": list(states), "shown": list(columns), "n": list(counts.values())}

    counts = map_rows(labelled.select("turns"), rows, "kind string, state int, shown int, n long")
    found = counts.groupBy("kind", "state", "shown").agg(F.sum("n").alias("n")).collect()
    return SpeakerModel({(r["kind"], r["state"], r["shown"]): r["n"] for r in found})


def parse_transcripts(transcripts: DataFrame, model: SpeakerModel) -> DataFrame:
    """(transcript_id, roles, texts, chat) of every row of ``transcripts`` (transcript_id, transcript).

    ``roles`` and ``texts`` list the turns, ``chat`` is their canonical form. A null or blank
    transcript has no turns and an empty chat.
    """
    shared = transcripts.sparkSession.sparkContext.broadcast(model)

    def rows(batch: pa.RecordBatch) -> dict[str, list]:
        found = [shared.value.turns(t) for t in batch.column("transcript").to_pylist()]
        return {
            "transcript_id": batch.column("transcript_id"),
            "roles": [[role for role, _ in turns] for turns in found],
            "texts": [[text for _, text in turns] for turns in found],
            "chat": [render(turns) for turns in found],
        }

    return map_rows(transcripts.select(F.col("transcript_id").cast("long"), "transcript"), rows, TURN_SCHEMA)
