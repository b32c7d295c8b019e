"""Conversation repair against every possible edit of short conversations and a plain recursion for long ones."""

import hashlib
import random
import re
from functools import cache
from itertools import product

import pytest

from forumpulse.llm.turn_repair import repair_conversations

SOUND = re.compile("(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string, audit string, cost int, segment string"
NAMES = {"u": "user", "a": "assistant"}


def faults_of(rows):
    """(role, text, fault) of the rows in order, and the counts of their faults."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    seen, found = set(), []
    for _, role, text in rows:
        role, text = role or "", text or ""
        solid = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not solid else "duplicate" if (role, text) in seen else "" if solid[-1] in ".!?" else "truncated"
        seen.add((role, text))
        found.append((role, text, fault))
    turns = {turn for turn, _, _ in rows if turn is not None}
    counts = [max(turns) - min(turns) + 1 - len(turns) if turns else 0]
    counts += [sum(f == name for _, _, f in found) for name in ("blank", "duplicate", "truncated")]
    initials = [role[:1] for role, _, _ in found]
    return found, [*counts, sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))]


def row_edits(role, text, fault):
    """(cost, audit, initial, line) of every way to treat a row."""
    yield 4, "D", "", None
    if fault not in ("blank", "duplicate"):
        more = 3 if fault == "truncated" else 0
        yield more, "K", role[:1] or "?", f"{role}:{text}"
        for initial, name in NAMES.items():
            yield 3 + more, "R", initial, f"{name}:{text}"


def every_repair(rows):
    """The least (cost, audit, lines) over all edits, with up to two inserted turns at every place."""
    added = [tuple((3, "I", c, f"{NAMES[c]}:") for c in roles) for n in range(3) for roles in product("ua", repeat=n)]
    options = [[(e,) for e in row_edits(*row)] for row in rows]
    slots = [added]
    for option in options:
        slots += [option, added]
    best = None
    for chosen in product(*slots):
        edits = [e for part in chosen for e in part]
        if SOUND.fullmatch("".join(e[2] for e in edits)):
            found = sum(e[0] for e in edits), "".join(e[1] for e in edits), [e[3] for e in edits if e[3] is not None]
            best = min(best or found, found)
    return best


def plain_repair(rows):
    """The same by recursion over rows and the last role written."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    @cache
    def rest(i, last, inserted):
        options = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        if inserted < 3:
            role = follows[last][-1]
            cost, audit, lines = rest(i, role, inserted + 1)
            options.append((cost + 3, "I" + audit, (f"{NAMES[role]}:", *lines)))
        for cost, edit, initial, line in row_edits(*rows[i]) if i < len(rows) else ():
            if not initial or initial in follows[last]:
                more, audit, lines = rest(i + 1, initial or last, 0)
                options.append((cost + more, edit + audit, lines if line is None else (line, *lines)))
        return min(options, default=(10**9, "", ()))

    for i in reversed(range(len(rows))):
        for last in follows:
            rest(i, last, 0)
    cost, audit, lines = rest(0, "", 0)
    return cost, audit, list(lines)


def made_up_turns(draw, n):
    """Turns made up for the test, with all kinds of faults."""
    roles = ["user", "assistant", "system", "user", "assistant", "tool", "", None]
    texts = ["Yes.", "No!", "Why?\n", "cut off", "  \t", "", None, "Well. \x1c", "x.", "y.", "z."]
    return [(draw.choice([None, *range(9)]) if draw.random() < 0.1 else i, draw.choice(roles), draw.choice(texts)) for i in range(n)]


def distinct_within_turns(rows):
    """Rows without two that differ only in text, whose order is open."""
    return list({(turn, role or ""): (turn, role, text) for turn, role, text in rows}.values())


def results(spark, conversations, digest=False):
    rows = [(i, *row, "x", 1, "y") for i, part in conversations.items() for row in part]
    found = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5), digest).collect()
    assert len(found) == len({r["conv_id"] for r in found})
    return {r["conv_id"]: tuple(r)[1:] for r in found}


def expected(rows, repair):
    marked, counts = faults_of(rows)
    cost, audit, lines = repair(marked)
    return (*counts, cost, audit, "\n".join(lines))


def test_short_conversations_against_all_edits(spark):
    draw = random.Random(1)
    conversations = {i: distinct_within_turns(made_up_turns(draw, draw.randint(1, 2))) for i in range(120)}
    found = results(spark, conversations)
    assert found == {i: expected(rows, every_repair) for i, rows in conversations.items()}


@pytest.mark.parametrize("digest", [False, True])
def test_conversations_that_run_over_tasks(spark, digest):
    draw = random.Random(2)
    conversations = {i: distinct_within_turns(made_up_turns(draw, draw.choice([1, 3, 8, 300]))) for i in range(60)}
    conversations[None] = distinct_within_turns(made_up_turns(draw, 200))
    conversations[7] = [(i // 3, "user", "again.") for i in range(90)]
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = results(spark, conversations, digest)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
    wanted = {i: expected(rows, plain_repair) for i, rows in conversations.items()}
    if digest:
        wanted = {i: (*row[:-1], hashlib.sha256(row[-1].encode()).hexdigest()) for i, row in wanted.items()}
    assert found == wanted


def test_empty_table(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
