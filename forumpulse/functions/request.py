"""Column expressions over the request field: its three parts and the content ids in its URI."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Markers that precede a section (board) id and an article (thread) id in a forum URI.
SECTION_ID_MARKER = "forumdisplay&fid="
ARTICLE_ID_MARKER = "tid="


def request_parts(request: Column) -> Column:
    """Trailing spaces removed, then split at every single space (empty parts kept)."""
    return F.split(F.rtrim(request), " ")


def request_part(request: Column, index: int) -> Column:
    """Part ``index`` (0-based) of the request when it has exactly three parts, else NULL."""
    parts = request_parts(request)
    return F.when(F.size(parts) == 3, F.get(parts, index))


def id_after(uri: Column, marker: str) -> Column:
    """Digits right after the first ``marker`` in ``uri`` that is followed by a digit, else ''.

    A plain, case-sensitive substring match on the raw URI: 'ptid=9' gives '9' for
    'tid='. Leading zeros and overlong ids are kept as text; NULL URIs give ''.
    """
    pattern = _escape(marker) + "([0-9]+)"
    return F.coalesce(F.regexp_extract(uri, pattern, 1), F.lit(""))


def section_id(uri: Column) -> Column:
    return id_after(uri, SECTION_ID_MARKER)


def article_id(uri: Column) -> Column:
    return id_after(uri, ARTICLE_ID_MARKER)


def numeric_id(text: Column) -> Column:
    """Id text read as a 64-bit integer; NULL for empty, non-digit or overflowing text."""
    return F.when(text.rlike("^[0-9]+$"), text.try_cast("bigint"))


def _escape(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)
