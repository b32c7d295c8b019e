"""Personal data in texts: patterns propose spans, checksums confirm them, context words score them.

E-mail addresses, IPv4 addresses, payment cards (Luhn) and international phone numbers are found
by fixed patterns and always reported when their own check passes. Account numbers (IBAN,
mod-97) and social security numbers are added when checksum or context words speak for them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.llm.text import map_rows, text_key

#: Kinds in the order in which spans of one start are listed. The first four are always reported.
KINDS = ("email", "ip", "card", "phone", "iban", "ssn")
ALWAYS = KINDS[:4]
MIN_SCORE = 0.5
CONTEXT_CHARS = 40

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: The country and check digits; what may follow is only looked at, so it can hold the next account number.
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?=((?: ?[A-Z0-9]){11,30}))")
SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

#: Length of an account number by country.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BI": 27, "BR": 29,
    "BY": 28, "CH": 21, "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DJ": 27, "DK": 18, "DO": 28, "EE": 20, "EG": 29,
    "ES": 24, "FI": 18, "FK": 18, "FO": 18, "FR": 27, "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28,
    "HN": 28, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IQ": 23, "IS": 26, "IT": 27, "JO": 30, "KW": 30, "KZ": 20,
    "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "LY": 25, "MC": 27, "MD": 24, "ME": 22, "MK": 19,
    "MN": 20, "MR": 27, "MT": 31, "MU": 30, "NI": 28, "NL": 18, "NO": 15, "OM": 23, "PK": 24, "PL": 28, "PS": 29,
    "PT": 25, "QA": 29, "RO": 24, "RS": 22, "RU": 33, "SA": 24, "SC": 31, "SD": 18, "SE": 24, "SI": 19, "SK": 24,
    "SM": 27, "SO": 23, "ST": 25, "SV": 28, "TL": 23, "TN": 24, "TR": 26, "UA": 29, "VA": 22, "VG": 24, "XK": 20,
    "YE": 30,
}
#: Score of a confirmed span without context.
BASE_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.7, "phone": 0.7, "iban": 0.8, "ssn": 0.3}
#: Words near a span that speak for its kind, and words that speak against any.
FOR = {
    "email": ("mail", "contact", "write"),
    "ip": ("ip", "host", "address", "login"),
    "card": ("card", "visa", "credit", "payment", "karte", "carte", "tarjeta"),
    "phone": ("phone", "call", "tel", "mobile", "fax", "telefon", "teléfono", "téléphone"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "ssn": ("ssn", "social", "security", "taxpayer"),
}
AGAINST = ("example", "sample", "test", "version", "order", "invoice", "serial")
WORD = re.compile(r"\w+")
CLAUSE_END = re.compile(r"[.,;!?\n]")


class Span(NamedTuple):
    """A finding; offsets count characters, the end is exclusive."""

    start: int
    kind: str
    end: int
    score: float


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def passes_mod97(account: str) -> bool:
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def small_number(digits: str) -> bool:
    value = digits.lstrip("0")
    return len(value) <= 3 and int(value or 0) <= 255


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of local@domain: from each domain, the local part reaches back to the last match or @ at most."""
    done = 0
    for match in DOMAIN.finditer(text):
        start = done + len(text[done : match.start()].rstrip(LOCAL_CHARS))
        found = start < match.start()
        done = match.end() if found else match.start() + 1
        if found:
            yield start, done


def ibans(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    for match in IBAN.finditer(text):
        if match.start() < done:
            continue
        length, end = IBAN_LENGTHS.get(match[0][:2]), match.start()
        for _ in range(length or 0):
            end += text[end : end + 1] == " "
            end += 1
        account = text[match.start() : end].replace(" ", "")
        if length and end <= match.end(1) and not text[end : end + 1].isalnum() and passes_mod97(account):
            done = end
            yield match.start(), end


def proposals(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans of each kind that pass its checksum or range check."""
    if "@" in text:
        yield from (("email", *span) for span in emails(text))
    if not re.search("[0-9]", text):
        return
    for m in IP.finditer(text):
        if all(map(small_number, m[0].split("."))):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                yield "card", *m.span()
    for m in PHONE.finditer(text):
        if 9 <= sum(c in "0123456789" for c in m[0]) <= 15:
            yield "phone", *m.span()
    yield from (("iban", *span) for span in ibans(text))
    yield from (("ssn", *m.span()) for m in SSN.finditer(text))


def context_score(text: str, kind: str, start: int, end: int) -> float:
    """The kind's own score, raised or lowered by the words shortly before the span and those after it in its clause."""
    after = CLAUSE_END.split(text[end : end + CONTEXT_CHARS], maxsplit=1)[0]
    words = WORD.findall(f"{text[max(0, start - CONTEXT_CHARS) : start]} {after}".lower())
    score = BASE_SCORE[kind] + 0.3 * any(w in FOR[kind] for w in words) - 0.3 * any(w in AGAINST for w in words)
    return min(1.0, max(0.0, score))


def find_spans(text: str | None) -> list[Span]:
    """All spans of a text by start, then kind."""
    text = text or ""
    spans = [Span(start, kind, end, context_score(text, kind, start, end)) for kind, start, end in proposals(text)]
    kept = [s for s in spans if s.kind in ALWAYS or s.score >= MIN_SCORE]
    return sorted(kept, key=lambda s: (s.start, KINDS.index(s.kind)))


def personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, spans) of every row; spans is an array of (start, kind, end, score), empty for a null text."""

    def rows(batch: pa.RecordBatch) -> dict[str, list]:
        spans = [[s._asdict() for s in find_spans(t)] for t in batch.column("text").to_pylist()]
        return {"doc_id": batch.column("doc_id"), "text_key": batch.column("text_key"), "spans": spans}

    source = docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), "text")
    return map_rows(source, rows, "doc_id long, text_key long, spans array<struct<start: long, kind: string, end: long, score: double>>")

