import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, score double, component_id long, path string, features string"


def prose(seed: int, words: int, lines: int = 1) -> str:
    """Made-up prose with few repeated word sequences."""
    draw = random.Random(seed)
    syllables = ("an", "ber", "co", "da", "el", "fi", "gor", "ha", "in", "ja", "ku", "lo", "mi", "no")
    text = ["".join(draw.choice(syllables) for _ in range(draw.randint(1, 4))) for _ in range(words)]
    step = max(1, words // lines)
    return "\n".join(" ".join(text[i : i + step]) + "." for i in range(0, words, step))


def as_docs(spark, texts):
    """Documents (id, text), with further columns whose names the operators use themselves."""
    rows = [(i, t, "en", "a", None, "x", 1.0, 7, "p", "f") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def odd_texts():
    """Null and empty texts, a null id, repeated rows, one id with two texts, odd characters and a very long text."""
    again = prose(1, 40, 4)
    return [
        (1, None), (2, ""), (None, prose(2, 30)), (None, None), (3, again), (3, again), (3, prose(3, 30)), (4, again),
        (5, "  \t\n   "), (6, "é漢字 🙂 \u0000 ...\r\n!!"), (7, prose(4, 60_000, 500)), (-8, "x" * 30_000), (9, "7" * 30_000 + "@"),
    ]
