"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A sound conversation is empty, or an optional system turn and then pairs of a user and an assistant
turn. Four edits lead there: Keep a row (free), Rerole it to user or assistant (3), Delete it (4) and
Insert an empty turn (3). Blank and repeated rows must go; a cut-off row that stays costs 3 more. Of the
cheapest repairs, the one whose audit, the initials of its edits in order, comes first wins.

Costs are found from the end: for every place between two rows and every state (nothing written yet,
or the last role written) the least cost of the rest. The edits that keep to these costs are the arcs
of a graph whose nodes are place and state. Nodes are ranked by the audits that start at them, first
by one initial, then by two, four and so on: a rank of twice the length comes from the node's own rank
and that of the node reached by then, and the pointers to these nodes double likewise. The arc with
the least initial and then the least-ranked target begins a node's least audit, and the doubled
pointers give all its nodes at once. Arcs that leave a node differ in their initial, so a node has
one least audit of every length.

Rows are sorted over all tasks by conversation and turn. A conversation that lies in one task is
repaired there. One that runs over several is cut into segments; the costs between their ends, a few
numbers for each task, tell each segment the state it begins in and the costs that follow it.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.scratch import checkpointed

EDITS = "DIKR"
DELETE, INSERT, KEEP, REROLE = range(4)
DELETE_COST, INSERT_COST, REROLE_COST, CUT_OFF_COST = 4, 3, 3, 3
#: States: nothing written, then the last role written.
STATES = ("", "s", "u", "a")
WRITTEN_NEXT = (2, 2, 3, 2)
ROLE_OF_STATE = {2: "user", 3: "assistant"}
LEGAL_PAIRS = {"su", "ua", "au"}
SPACES = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
SOUND, BLANK, DUPLICATE, CUT_OFF = range(4)
#: Kinds of places: before a row (its initial and fault), at the end of a conversation, at the end of a segment.
LAST_END, INNER_END = 16, 17
UNREACHED = float("inf")
FINISHED = (0, 2 * INSERT_COST, INSERT_COST, 0)

ORDER = ("conv_id", "turn", "role", "twin")
COUNTS = "gaps long, blank long, duplicate long, truncated long, illegal long"
RESULT_SCHEMA = f"conv_id long, {COUNTS}, cost long, audit string, repaired string"


def edit_tables() -> tuple[np.ndarray, np.ndarray]:
    """Cost and resulting state of every edit, by kind of place, state and edit."""
    cost = np.full((18, 4, 4), UNREACHED)
    state = np.zeros((18, 4, 4), np.int64)
    for q in range(4):
        state[:, q] = (q, WRITTEN_NEXT[q], 0, WRITTEN_NEXT[q])
        cost[: LAST_END + 1, q, INSERT] = INSERT_COST
        for kind in range(LAST_END):
            initial, fault = divmod(kind, 4)
            cost[kind, q, DELETE] = DELETE_COST
            if fault in (BLANK, DUPLICATE):
                continue
            more = CUT_OFF_COST if fault == CUT_OFF else 0
            cost[kind, q, REROLE] = REROLE_COST + more
            if initial == WRITTEN_NEXT[q] or (initial == 1 and q == 0):
                cost[kind, q, KEEP], state[kind, q, KEEP] = more, initial
    return cost, state


COST, STATE = edit_tables()


@lru_cache(maxsize=10_000)
def relative_costs(kind: int, after: tuple[float, ...]) -> tuple[float, ...]:
    """Least costs from each state before a row, given those after it."""
    rows = (DELETE, KEEP, REROLE)
    costs = [min(COST[kind, q, e] + after[STATE[kind, q, e]] for e in rows) for q in range(4)]
    for _ in STATES:
        costs = [min(c, INSERT_COST + costs[WRITTEN_NEXT[q]]) for q, c in enumerate(costs)]
    return tuple(costs)


def least_costs(kinds: bytes, after: tuple[float, ...]) -> list[tuple[float, ...]]:
    """Least costs of the rest from every place and state; ``after`` are those behind the last row."""
    found = [after]
    for kind in reversed(kinds):
        # Differences between states are few, so counting from the least cost lets the cache serve nearly every row.
        least = min(after)
        after = tuple(c + least for c in relative_costs(kind, tuple(c - least for c in after)))
        found.append(after)
    return found[::-1]


def least_arcs(optimal: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The edit that begins each node's least audit (-1 at ends), and pointers 1, 2, 4, … edits ahead."""
    nodes = np.arange(len(optimal))
    ends = ~optimal.any(axis=1)
    first = optimal.argmax(axis=1)
    rank = np.where(ends, 0, first + 1)
    ahead = [np.where(ends, nodes, target[nodes, first])]
    while not ends[ahead[-1]].all():
        rank = np.unique(rank * (len(nodes) + 1) + rank[ahead[-1]], return_inverse=True)[1]
        ahead.append(ahead[-1][ahead[-1]])
    audits = np.where(optimal, np.arange(4) * len(nodes) + rank[target], 4 * len(nodes))
    return np.where(ends, -1, audits.argmin(axis=1)), ahead


class Paths(NamedTuple):
    """Cheapest repairs: cost and end state of each path, and the edits of all paths in order, with path, place and new state."""

    cost: np.ndarray
    end: np.ndarray
    path: np.ndarray
    place: np.ndarray
    edit: np.ndarray
    state: np.ndarray


def cheapest_paths(kinds: list[bytes], afters: list[tuple[float, ...] | None], begins: list[list[int]]) -> Paths:
    """Repairs of several row sequences at once, one path for each state in ``begins``.

    ``afters`` has the costs that follow a segment, or None where a conversation ends. ``place`` counts
    the rows of all sequences, and one place for the end of each.
    """
    costs = np.array([c for k, after in zip(kinds, afters) for c in least_costs(k, after or FINISHED)])
    ended = [k + bytes([INNER_END if after else LAST_END]) for k, after in zip(kinds, afters)]
    kind = np.frombuffer(b"".join(ended), np.uint8)
    place = np.arange(len(kind))[:, None, None] + (np.arange(4) != INSERT)
    target = np.minimum(place, len(kind) - 1) * 4 + STATE[kind]
    optimal = COST[kind] + costs.ravel()[target] == costs[:, :, None]
    optimal &= np.isfinite(costs)[:, :, None]
    edits, ahead = least_arcs(optimal.reshape(-1, 4), target.reshape(-1, 4))

    firsts = np.cumsum([0, *map(len, ended)])[:-1]
    node = np.array([4 * first + q for first, states in zip(firsts, begins) for q in states])
    cost, end = costs.ravel()[node], ahead[-1][node] % 4
    path, step = np.arange(len(node)), np.zeros(len(node), np.int64)
    for power in reversed(range(len(ahead))):
        reached = ahead[power][node]
        node, path, step = np.r_[node, reached], np.r_[path, path], np.r_[step, step + (1 << power)]
        inside = edits[node] >= 0
        node, path, step = node[inside], path[inside], step[inside]
    order = np.lexsort((step, path))
    node, path = node[order], path[order]
    edit = edits[node]
    return Paths(cost, end, path, node // 4, edit, target.reshape(-1, 4)[node, edit] % 4)


class Tally(NamedTuple):
    """Faults of a run of rows, and what is needed to join it to the next run."""

    blank: int
    duplicate: int
    truncated: int
    illegal: int
    turns: int
    first_turn: int | None
    last_turn: int | None
    first_role: str
    last_role: str

    def followed_by(self, other: Tally) -> Tally:
        if self.last_turn is None or other.first_turn is None:
            turns, ends = 0, (other if self.last_turn is None else self)[5:7]
        else:
            turns, ends = -(self.last_turn == other.first_turn), (self.first_turn, other.last_turn)
        illegal = self.last_role + other.first_role not in LEGAL_PAIRS
        summed = [a + b + c for a, b, c in zip(self[:5], other[:5], (0, 0, 0, illegal, turns), strict=True)]
        return Tally(*summed, *ends, self.first_role, other.last_role)

    def counts(self) -> dict[str, int]:
        """Faults, and the turn numbers missing between the least and the greatest."""
        gaps = 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.turns
        return {"gaps": gaps, "blank": self.blank, "duplicate": self.duplicate, "truncated": self.truncated, "illegal": self.illegal}


class Segment(NamedTuple):
    """The rows of one conversation that lie in one task, in order."""

    conv_id: int | None
    segment: int
    turns: list[int | None]
    roles: list[str]
    texts: list[str]
    faults: list[int]

    def kinds(self) -> bytes:
        """One byte a row: its role's initial, if it is one of the three, and its fault."""
        return bytes(4 * max(0, "?sua".find(role[:1] or "?")) + fault for role, fault in zip(self.roles, self.faults, strict=True))

    def tally(self) -> Tally:
        initials = [role[:1] for role in self.roles]
        illegal = sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:]))
        known = [turn for turn in self.turns if turn is not None]
        ends = (known[0], known[-1]) if known else (None, None)
        return Tally(*map(self.faults.count, (BLANK, DUPLICATE, CUT_OFF)), illegal, len(set(known)), *ends, initials[0], initials[-1])


def fault_of(text: str, repeated: bool) -> int:
    """The first fault of a row that applies."""
    solid = text.rstrip(SPACES)
    if not solid:
        return BLANK
    return DUPLICATE if repeated else SOUND if solid[-1] in SENTENCE_ENDS else CUT_OFF


def segments(batches: Iterable[pa.RecordBatch]) -> Iterator[list[Segment]]:
    """The sorted rows of a task as segments, those that end in the same batch together."""
    rows, last = [], None
    for batch in batches:
        found = []
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            conv_id, turn, role, twin, text, again, segment = row
            if rows and conv_id != rows[0][0]:
                found.append(rows)
                rows = []
            # Rows that are equal in turn, role and text stand side by side.
            again = again or (bool(rows) and last == (turn, role, twin))
            rows.append((conv_id, segment, turn, role, text, fault_of(text, again)))
            last = (turn, role, twin)
        if found:
            yield [as_segment(part) for part in found]
    if rows:
        yield [as_segment(rows)]


def as_segment(rows: list[tuple]) -> Segment:
    _, _, *columns = map(list, zip(*rows, strict=True))
    return Segment(rows[0][0], rows[0][1], *columns)


def written(parts: list[Segment], paths: Paths) -> list[tuple[str, str]]:
    """Audit and repaired lines of each segment's path."""
    roles = [role for part in parts for role in (*part.roles, "")]
    texts = [text for part in parts for text in (*part.texts, "")]
    audits, lines = [[] for _ in parts], [[] for _ in parts]
    for path, place, edit, state in zip(*(a.tolist() for a in paths[2:]), strict=True):
        audits[path].append(EDITS[edit])
        if edit != DELETE:
            role = roles[place] if edit == KEEP else ROLE_OF_STATE[state]
            lines[path].append(f"{role}:{'' if edit == INSERT else texts[place]}")
    return [("".join(audit), "\n".join(line)) for audit, line in zip(audits, lines, strict=True)]


def laid_out(turns: DataFrame) -> DataFrame:
    """All rows sorted over all tasks, with ``again`` for those whose role and text an earlier turn has."""
    text = {name: F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")}
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), text["role"].alias("role"), text["text"].alias("text"))
    rows = rows.withColumn("twin", F.xxhash64("role", "text"))
    at = F.struct(F.col("turn").isNotNull().alias("known"), F.col("turn").alias("turn"))
    repeated = rows.groupBy("conv_id", "twin").agg(F.min(at).alias("first"), F.max(at).alias("last")).where("first < last")
    repeated = repeated.select(F.col("conv_id").alias("_conv_id"), F.col("twin").alias("_twin"), "first")
    same = F.col("conv_id").eqNullSafe(F.col("_conv_id")) & (F.col("twin") == F.col("_twin"))
    again = F.coalesce(F.col("first") < at, F.lit(False)).alias("again")
    marked = rows.join(repeated, same, "left").select(*ORDER, "text", again)
    sorted_rows = marked.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
    return checkpointed(sorted_rows.select("*", F.spark_partition_id().alias("segment")))


def arrow_schema(schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    return to_arrow_schema(_parse_datatype_string(schema))


def map_segments(rows: DataFrame, results_of: Callable[[list[Segment]], list[dict]], schema: str) -> DataFrame:
    """Apply ``results_of`` to the segments of sorted rows."""
    arrow = arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts in segments(batches):
            yield pa.RecordBatch.from_pylist(results_of(parts), schema=arrow)

    return rows.mapInArrow(run, schema)


def repair_conversations(turns: DataFrame, digest: bool = False) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text) with its faults and its cheapest repair.

    Columns: conv_id; gaps, the turn numbers missing in between; blank, duplicate and truncated rows, each
    counted by its first fault; illegal, neighbouring roles that may not follow each other; cost and
    audit of the repair; repaired, its lines ``role:text``, or with ``digest`` their SHA-256.

    Rows are taken by turn, those without one first, and within a turn by role and then in a fixed
    order of their texts. Null roles and texts count as empty, so such texts are blank. Rows without a
    conv_id are one conversation. An empty table gives no rows.
    """
    rows = laid_out(turns)
    spread = rows.groupBy(F.col("conv_id").alias("_conv_id")).agg(F.min("segment").alias("a"), F.max("segment").alias("b"))
    # No more conversations run over several tasks than there are tasks.
    spread = F.broadcast(checkpointed(spread.where("a < b").select("_conv_id")))
    same = F.col("conv_id").eqNullSafe(F.col("_conv_id"))

    def finished(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest() if digest else text

    def repaired(parts: list[Segment]) -> list[dict]:
        paths = cheapest_paths([p.kinds() for p in parts], [None] * len(parts), [[0]] * len(parts))
        return [
            {"conv_id": p.conv_id, "cost": int(cost), "audit": audit, "repaired": finished(text)} | p.tally().counts()
            for p, cost, (audit, text) in zip(parts, paths.cost, written(parts, paths), strict=True)
        ]

    whole = map_segments(rows.join(spread, same, "left_anti"), repaired, RESULT_SCHEMA)
    return whole.unionByName(repair_in_segments(rows.join(spread, same, "left_semi"), digest))


def repair_in_segments(rows: DataFrame, digest: bool) -> DataFrame:
    """Repairs of conversations that run over several tasks."""

    def ways(parts: list[Segment]) -> list[dict]:
        """Least costs from each state before a segment to each state behind it."""
        only = [tuple(0 if q == end else UNREACHED for q in range(4)) for end in range(4)]
        costs = [[c for after in only for c in least_costs(p.kinds(), after)[0]] for p in parts]
        return [{"conv_id": p.conv_id, "segment": p.segment, "costs": c, "tally": p.tally()._asdict()} for p, c in zip(parts, costs)]

    tally = "blank long, duplicate long, truncated long, illegal long, turns long, first_turn long, last_turn long, first_role string, last_role string"
    tally = ", ".join(field.replace(" ", ": ", 1) for field in tally.split(", "))
    found = map_segments(rows, ways, f"conv_id long, segment int, costs array<double>, tally struct<{tally}>").collect()
    parts = defaultdict(list)
    for row in sorted(found, key=lambda r: r["segment"]):
        parts[row["conv_id"]].append(row)
    afters, totals = {}, {}
    for conv_id, cut in parts.items():
        after = None
        for row in reversed(cut):
            afters[conv_id, row["segment"]] = after
            following = after or FINISHED
            after = tuple(min(row["costs"][4 * end + q] + following[end] for end in range(4)) for q in range(4))
        tallies = [Tally(**row["tally"].asDict()) for row in cut]
        totals[conv_id] = reduce(Tally.followed_by, tallies).counts() | {"conv_id": conv_id, "cost": int(after[0])}

    def ends(parts: list[Segment]) -> list[dict]:
        """The state behind each segment for every state before it."""
        known = [afters[p.conv_id, p.segment] for p in parts]
        paths = cheapest_paths([p.kinds() for p in parts], known, [[0, 1, 2, 3]] * len(parts))
        return [{"conv_id": p.conv_id, "segment": p.segment, "ends": paths.end[4 * i : 4 * i + 4].tolist()} for i, p in enumerate(parts)]

    reached = map_segments(rows, ends, "conv_id long, segment int, ends array<int>").collect()
    begins, state = {}, defaultdict(int)
    for row in sorted(reached, key=lambda r: r["segment"]):
        begins[row["conv_id"], row["segment"]] = state[row["conv_id"]]
        state[row["conv_id"]] = row["ends"][state[row["conv_id"]]]

    def pieces(parts: list[Segment]) -> list[dict]:
        keys = [(p.conv_id, p.segment) for p in parts]
        paths = cheapest_paths([p.kinds() for p in parts], [afters[k] for k in keys], [[begins[k]] for k in keys])
        return [
            {"conv_id": k[0], "segment": k[1], "audit": audit, "repaired": text if set(audit) - {"D"} else None}
            for k, (audit, text) in zip(keys, written(parts, paths), strict=True)
        ]

    arrow = arrow_schema(RESULT_SCHEMA)

    def joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Audits and lines of each conversation's segments, which arrive in order."""
        current, audit, lines, state = None, [], [], None

        def result() -> pa.RecordBatch:
            text = state.hexdigest() if digest else "\n".join(lines)
            row = totals[current[0]] | {"audit": "".join(audit), "repaired": text}
            return pa.RecordBatch.from_pylist([{name: row[name] for name in arrow.names}], schema=arrow)

        for batch in batches:
            for conv_id, part, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "repaired")), strict=True):
                if current != (conv_id,):
                    if current:
                        yield result()
                    current, audit, lines, state, empty = (conv_id,), [], [], hashlib.sha256(), True
                audit.append(part)
                if text is not None:
                    if digest:
                        state.update(("" if empty else "\n").encode() + text.encode())
                    else:
                        lines.append(text)
                    empty = False
        if current:
            yield result()

    cut = map_segments(rows, pieces, "conv_id long, segment int, audit string, repaired string")
    # A hash of the whole text has to be taken in order, so one task reads a conversation's segments one by one.
    return cut.repartition("conv_id").sortWithinPartitions("conv_id", "segment").mapInArrow(joined, RESULT_SCHEMA)
