"""Column expressions that read Apache *combined* access-log lines.

A line is read as nine fields separated by single spaces::

    host ident remote_user [time] "request" status size "referer" "user agent"

Anything may precede the host or follow the agent, and the leftmost reading wins.
The whole line is matched by one regular expression, evaluated once per row: the
nine groups are joined with line feeds (which a cleaned line never holds) and the
result is split, so a line that does not match splits into a single element.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator placed between the captured fields; cleaned lines contain no line feed.
FIELD_SEPARATOR = "\n"

# Field names, in the order of the line's capture groups.
RAW_FIELDS = (
    "host",
    "ident",
    "remote_user",
    "time_raw",
    "request",
    "status",
    "bytes_sent",
    "referer",
    "user_agent",
)

# A quoted field ends at the first double quote not preceded by a backslash; escapes
# stay as written. The body is written as runs of plain characters between escape
# sequences, with possessive quantifiers, so the JVM regex engine neither backtracks
# into an escaped quote nor recurses once per character on long fields.
QUOTED_FIELD = r'"([^"\\]*+(?:\\++(?:"|[^"\\])[^"\\]*+)*+)"'

# The combined-format line, for the JVM regex engine behind Spark's regexp functions.
# Every token is possessive: each is followed by a space or a bracket it cannot
# contain, so giving characters back could never help a match. A record starts only
# at the start of a token, which keeps the time proportional to the line's length.
LINE_PATTERN = (
    r"(?s)^.*?(?<!\S)(\S*+) (\S++) (\S++) (\[[^\]]++\]) "
    + QUOTED_FIELD
    + r" ([0-9]{3}) (\S++) "
    + QUOTED_FIELD
    + " "
    + QUOTED_FIELD
    + r".*$"
)

# Replacement joining the nine captured groups with the separator.
_JOINED_GROUPS = FIELD_SEPARATOR.join(f"${i}" for i in range(1, 10))

# A dotted quad (four runs of one to three digits, no range check) ending the host.
DOTTED_QUAD_AT_END = r"([0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3})$"


def clean_line(text: Column) -> Column:
    """Remove every carriage return and line feed, so a message is one line.

    Plain byte replacement: cheaper than a regex or ``translate`` on UTF-8 text.
    """
    return F.replace(F.replace(text, F.lit("\r"), F.lit("")), F.lit("\n"), F.lit(""))


def decode_message_value(value: Column) -> Column:
    """Decode a message's bytes as UTF-8 text and clean it to one line (NULL stays NULL)."""
    return clean_line(value.cast("string"))


def split_line_fields(line: Column) -> Column:
    """Array of the nine raw fields when the line parses, else a one-element array.

    NULL lines give NULL.
    """
    return F.split(F.regexp_replace(line, LINE_PATTERN, _JOINED_GROUPS), FIELD_SEPARATOR)


def client_address(host: Column) -> Column:
    """The dotted quad that ends the host token, else NULL (``::1``, names, empty)."""
    return F.nullif(F.regexp_extract(host, DOTTED_QUAD_AT_END, 1), F.lit(""))
