"""Repairing conversations whose turns are missing, doubled, cut off or out of order.

A sound conversation is an optional system turn and then pairs of a user's and an
assistant's turn. For every feasible length there is one such sequence of roles,
and a conversation is aligned to each of them with the Wagner-Fischer table. Cells
that cannot lead to less than the best cost so far are left out (Ukkonen's band).
Of equally cheap repairs, the one whose list of edits comes first by letter is taken.

Long conversations are aligned a few turns at a time. Since the roles alternate,
all that a block needs to know of those before it is the last role, so the best
repair up to each possible last role is carried on.
"""

from __future__ import annotations

import hashlib
import os.path
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

# Edits in the order that ties are broken in, and what they cost.
DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
TRUNCATED_COST = 3
ROLES = {"u": "user", "a": "assistant"}
# Turns that are aligned at once.
BLOCK = 16

EDITS = ("conv_id long, edit string, fault string, turn long, old_role string, role string, text string, cost long")


def _shift(rows: int, roles: int) -> int:
    """Least cost of matching so many turns with so many roles."""
    return COSTS[DELETE] * (rows - roles) if rows > roles else COSTS[INSERT] * (roles - rows)


def align(turns: str, roles: str, most: int) -> tuple[int, str] | None:
    """Cheapest edits, first by letter, that give ``turns`` these roles at a cost of ``most`` or less.

    A turn is the initial of its role (``s``, ``u``, ``a`` or another letter), in upper
    case if its text is truncated, or ``-`` if it has to be deleted.
    """
    n, m = len(turns), len(roles)
    never = most + 1
    left = [[never] * (m + 1) for _ in range(n + 1)]  # cost of what remains from turn i and role j on
    left[n][m] = 0

    def steps(i: int, j: int) -> Iterator[tuple[str, int, int, int]]:
        cut = TRUNCATED_COST if i < n and turns[i].isupper() else 0
        if i < n:
            yield DELETE, i + 1, j, COSTS[DELETE]
        if j < m and roles[j] in ROLES:
            yield INSERT, i, j + 1, COSTS[INSERT]
        if i < n and j < m and turns[i] != "-":
            if turns[i].lower() == roles[j]:
                yield KEEP, i + 1, j + 1, cut
            elif roles[j] in ROLES:
                yield REROLE, i + 1, j + 1, COSTS[REROLE] + cut

    for i in range(n, -1, -1):
        for j in range(m, -1, -1):
            if (i, j) != (n, m) and _shift(i, j) + _shift(n - i, m - j) <= most:
                left[i][j] = min((cost + left[a][b] for _, a, b, cost in steps(i, j)), default=never)
    if left[0][0] > most:
        return None
    i = j = 0
    edits = []
    while (i, j) != (n, m):
        edit, i, j = next((e, a, b) for e, a, b, cost in steps(i, j) if cost + left[a][b] == left[i][j])
        edits.append(edit)
    return left[0][0], "".join(edits)


@lru_cache(maxsize=1 << 16)
def alignments(turns: str, before: str) -> dict[str, tuple[int, str]]:
    """Cheapest edits of a block for each last role, given the last role before it (empty if none)."""
    best: dict[str, tuple[int, str]] = {}
    n = len(turns)
    starts = ["", "s"] if not before else [""]
    for roles in sorted(range(2 * n + 2), key=lambda size: abs(size - n)):
        for start in starts:
            if len(start) > roles:
                continue
            following = "au" if before == "u" else "ua"
            target = start + (following * (roles // 2 + 1))[:roles - len(start)]
            last = target[-1:] or before
            most = best[last][0] if last in best else COSTS[DELETE] * n + COSTS[INSERT] * roles
            found = align(turns, target, most) if _shift(n, roles) <= most else None
            if found:
                best[last] = min(found, best.get(last, found))
    return best


class Repair:
    """Repairs one conversation from its turns in order; edits are given out once they are certain."""

    def __init__(self, conv: int):
        self.conv = conv
        self.paths = {"": (0, "")}  # by last role: cost and edits that are not certain yet
        self.waiting: list[tuple] = []  # turns that these edits are about
        self.block: list[tuple] = []
        self.last = ""

    def add(self, row: tuple) -> list[tuple]:
        self.block.append(row)
        return self._advance() if len(self.block) == BLOCK else []

    def _advance(self) -> list[tuple]:
        codes = "".join(code for code, *_ in self.block)
        paths: dict[str, tuple[int, str]] = {}
        for before, (cost, edits) in self.paths.items():
            for last, (more, further) in alignments(codes, before).items():
                path = cost + more, edits + further
                paths[last] = min(path, paths.get(last, path))
        self.waiting += self.block
        self.block, self.paths = [], paths
        return self._settle(os.path.commonprefix([edits for _, edits in paths.values()]))

    def _settle(self, edits: str) -> list[tuple]:
        self.paths = {last: (cost, rest[len(edits):]) for last, (cost, rest) in self.paths.items()}
        found, at = [], 0
        for edit in edits:
            code, fault, turn, old, text = self.waiting[at] if edit != INSERT else ("", None, None, None, "")
            at += edit != INSERT
            role, cost = None, COSTS[edit]
            if edit != DELETE:
                self.last = code.lower() if edit == KEEP else "a" if self.last == "u" else "u"
                role = old if edit == KEEP else ROLES[self.last]
                cost += TRUNCATED_COST if code.isupper() else 0
            found.append((self.conv, edit, fault, turn, old, role, text, cost))
        self.waiting = self.waiting[at:]
        return found

    def close(self) -> list[tuple]:
        found = self._advance() if self.block else []
        cost, edits = min(self.paths[last] for last in ("", "a") if last in self.paths)
        return found + self._settle(edits)


def _rows(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string()}
    fields = [field.split() for field in schema.split(", ")]
    columns = zip(*rows) if rows else [[] for _ in fields]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)],
                                      [name for name, _ in fields])


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    repair = None
    for batch in batches:
        found = []
        for conv, fault, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if repair is None or repair.conv != conv:
                found += repair.close() if repair else []
                repair = Repair(conv)
            initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
            code = "-" if fault in ("blank", "duplicate") else initial.upper() if fault else initial
            found += repair.add((code, fault, turn, role, text))
        yield _rows(found, EDITS)
    if repair:
        yield _rows(repair.close(), EDITS)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that give each conversation a sound structure, in order.

    Needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Returns one row for each edit, a conversation's rows in a row: ``conv_id``,
    ``edit`` (K keep, R change the role, D delete, I insert an empty turn),
    ``fault`` (blank, duplicate, truncated or null), ``turn``, ``old_role``,
    ``role`` (null if deleted), ``text`` and ``cost``.

    A turn is blank without any character but white space, a duplicate if an
    earlier one has its role and text, and truncated if its text doesn't end in a
    full stop, question or exclamation mark. Blank turns and duplicates have to go.

    Turns are in ascending order, those without a number first; rows of one turn
    are in a fixed order that depends on role and text. Null roles and texts are
    empty. Rows without a ``conv_id`` are left out. One task reads a conversation
    as a sorted stream and holds only the turns whose edits aren't certain yet.
    """
    text = F.coalesce("text", F.lit(""))
    rows = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), text.alias("text")).repartition("conv_id")
    seen = F.row_number().over(W.partitionBy("conv_id", "role", "text").orderBy("turn"))
    ink = F.regexp_replace("text", r"[\x20\x09-\x0D]+\z", "")
    fault = (F.when(ink == "", "blank").when(F.col("seen") > 1, "duplicate")
             .when(~F.substring(ink, -1, 1).isin(".", "!", "?"), "truncated"))
    return (rows.withColumn("seen", seen).sortWithinPartitions("conv_id", "turn", F.xxhash64("role", "text"), "seen")
            .select("conv_id", fault.alias("fault"), "turn", "role", "text").mapInArrow(_repair, EDITS))


SUMMARIES = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
             "audit string, repaired_sha256 string")
_LEGAL = {("s", "u"), ("u", "a"), ("a", "u")}


class _Summary:
    def __init__(self, conv: int):
        self.conv, self.turns, self.ends = conv, 0, None
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.cost = 0
        self.role, self.edits, self.digest = None, [], hashlib.sha256()
        self.empty = True

    def add(self, edit, fault, turn, old, role, text, cost) -> None:
        self.edits.append(edit)
        self.cost += cost
        if fault:
            self.faults[fault] += 1
        if edit != INSERT:
            if turn is not None and (self.ends is None or turn != self.ends[1]):
                self.turns += 1
                self.ends = (turn if self.ends is None else self.ends[0], turn)
            self.illegal += self.role is not None and (self.role, old[:1]) not in _LEGAL
            self.role = old[:1]
        if edit != DELETE:
            self.digest.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
            self.empty = False

    def row(self) -> tuple:
        gaps = self.ends[1] - self.ends[0] + 1 - self.turns if self.ends else 0
        return (self.conv, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.edits), self.digest.hexdigest())


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    summary = None
    for batch in batches:
        done = []
        for conv, *edit in zip(*(c.to_pylist() for c in batch.columns)):
            if summary is None or summary.conv != conv:
                done += [summary.row()] if summary else []
                summary = _Summary(conv)
            summary.add(*edit)
        yield _rows(done, SUMMARIES)
    if summary:
        yield _rows([summary.row()], SUMMARIES)


def summarise_repairs(edits: DataFrame) -> DataFrame:
    """One row for each conversation, from the result of :func:`repair_conversations` as it comes.

    Returns ``gaps`` (missing turn numbers), how many turns had each fault,
    ``illegal`` (neighbours whose roles don't follow each other), ``cost``, ``audit``
    (the edits' letters) and a digest of the repaired turns.
    """
    return edits.mapInArrow(_summarise, SUMMARIES)
