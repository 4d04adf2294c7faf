"""Repair conversations whose turns are missing, blank, repeated, cut off or out of turn.

A repaired conversation is empty, or an optional system message and then
messages of user and assistant in pairs. The cheapest edits that lead there are
found row by row: for each of the few states a conversation can be in, the
best edits so far are kept as a string of letters (the audit). Audits share
their beginnings as linked nodes, so a row adds a few nodes and copies nothing.
Equally cheap audits are compared at their first difference, which hashes of
the beginnings find in logarithmic time; equal hashes are then verified.

Rows of a conversation are sorted by Spark and read as a stream. What lies
before the last node that all states share is settled and let go, so a long
conversation takes little memory. The audits are found from short rows first and
applied to the texts in a second pass, which holds one conversation's audit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filing_triage.llm.stage import BATCH_BYTES, stored

#: Letters of the edits in an audit, and what they cost.
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: Added for each row that is cut off and not deleted.
CUT_OFF = 5
#: Rows after which settled nodes are let go.
SETTLE_ROWS = 4096
_PRIME, _BASE = (1 << 61) - 1, 1_000_003

#: For each state the next one by the role's initial. State 0 has nothing yet, 1 a system
#: message, 2 an open user message, 3 whole pairs; 0 and 3 may end a conversation.
_NEXT = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
_LAST = (0, 3)
_ROLES = {"u": "user", "a": "assistant"}

#: The SHA-256 of no bytes, for conversations of which nothing is left.
EMPTY_DIGEST = hashlib.sha256().hexdigest()
_WHITE = r"\x20\x09-\x0D"
_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_KINDS = {pa.int64(): "long", pa.string(): "string"}
_REPAIRS = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in _COUNTS), ("audit", pa.string())])
_MESSAGES = pa.schema([("conv_id", pa.int64()), ("role", pa.string()), ("text", pa.string())])
_DIGESTS = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])


class Node:
    """An audit as its last letter, the audit before it and one farther back.

    The longer steps double like those of a binary number, so any beginning
    is found in logarithmic time and a node has a fixed size.
    """

    __slots__ = ("letter", "depth", "hash", "before", "jump")

    def __init__(self, before: Node | None = None, letter: str = ""):
        self.letter = letter
        self.depth = before.depth + 1 if before else 0
        self.hash = (before.hash * _BASE + ord(letter)) % _PRIME if before else 0
        self.before = before or self
        self.jump = self.before
        if before and 2 * before.jump.depth == before.depth + before.jump.jump.depth:
            self.jump = before.jump.jump

    def at(self, depth: int) -> Node:
        """The audit's beginning of so many letters."""
        node = self
        while node.depth > depth:
            node = node.jump if node.jump.depth >= depth else node.before
        return node


def less(a: Node, b: Node) -> bool:
    """Whether the first audit comes before the second in ASCII order."""
    depth = min(a.depth, b.depth)
    x, y = a.at(depth), b.at(depth)
    while x is not y:
        if x.jump.hash != y.jump.hash:
            x, y = x.jump, y.jump
        elif x.before.hash != y.before.hash:
            x, y = x.before, y.before
        else:
            break
    # What lies before x and y has equal hashes. Its letters are compared too, back to a shared node.
    p, q = x.before, y.before
    while p is not q:
        if p.letter != q.letter:
            x, y = p, q
        p, q = p.before, q.before
    return x.letter < y.letter if x.letter != y.letter else a.depth < b.depth


class Repair:
    """The cheapest audits of the rows read so far, by state."""

    def __init__(self) -> None:
        self.settled: list[str] = []
        self.rows = 0
        self.best: dict[int, tuple[int, Node]] = {0: (0, Node())}
        self._insert()

    @staticmethod
    def _offer(best: dict[int, tuple[int, Node]], state: int, cost: int, before: Node, letter: str) -> bool:
        if state in best and best[state][0] < cost:
            return False
        node = Node(before, letter)
        if state in best and best[state][0] == cost and not less(node, best[state][1]):
            return False
        best[state] = cost, node
        return True

    def _insert(self) -> None:
        """Add messages of user and assistant while that makes a state cheaper."""
        changed = True
        while changed:
            changed = False
            for state, (cost, node) in list(self.best.items()):
                for role in _ROLES:
                    if role in _NEXT[state]:
                        changed |= self._offer(self.best, _NEXT[state][role], cost + COSTS[INSERT], node, INSERT)

    def read(self, role: str, must_go: bool, cut_off: bool) -> None:
        best: dict[int, tuple[int, Node]] = {}
        for state, (cost, node) in self.best.items():
            self._offer(best, state, cost + COSTS[DELETE], node, DELETE)
            if must_go:
                continue
            stays = cost + (CUT_OFF if cut_off else 0)
            for initial, then in _NEXT[state].items():
                if role[:1] == initial:
                    self._offer(best, then, stays + COSTS[KEEP], node, KEEP)
                elif initial in _ROLES:
                    self._offer(best, then, stays + COSTS[REROLE], node, REROLE)
        self.best = best
        self._insert()
        self.rows += 1
        if self.rows % SETTLE_ROWS == 0:
            self._settle()

    def _settle(self) -> None:
        """Drop states that can't win any more, and store the letters that all others share."""
        # What can follow nothing or a system message can follow whole pairs too, for 2 more at most.
        done = self.best[3][0]
        self.best = {s: b for s, b in self.best.items() if s > 1 or b[0] <= done + COSTS[DELETE]}
        ends = [node for _, node in self.best.values()]
        depth = min(node.depth for node in ends)
        shared = ends[0].at(depth)
        while any(node.at(shared.depth) is not shared for node in ends):
            shared = shared.before
        self.settled.append(_letters(shared))
        copies = {shared: Node()}
        for state, (cost, node) in self.best.items():
            open_nodes = []
            while node not in copies:
                open_nodes.append(node)
                node = node.before
            for old in reversed(open_nodes):
                copies[old] = Node(copies[old.before], old.letter)
            self.best[state] = cost, copies[open_nodes[0] if open_nodes else node]

    def end(self) -> tuple[int, str]:
        """Cost and letters of the cheapest audit, the first in ASCII order of several."""
        cost, node = self.best[3]
        if 0 in self.best and (self.best[0][0] < cost or self.best[0][0] == cost and less(self.best[0][1], node)):
            cost, node = self.best[0]
        return cost, "".join(self.settled) + _letters(node)


def _letters(node: Node) -> str:
    out = []
    while node.depth:
        out.append(node.letter)
        node = node.before
    return "".join(reversed(out))


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[tuple]]]:
    """Each conversation's id and rows; a conversation may go on over many batches."""
    rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
    return groupby(rows, itemgetter(0))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in batches of bounded size; the last value of a row is a text."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + len(row[-1])
        if size > BATCH_BYTES:
            yield pa.record_batch(list(map(pa.array, zip(*held), schema.types)), schema=schema)
            held, size = [], 0
    if held:
        yield pa.record_batch(list(map(pa.array, zip(*held), schema.types)), schema=schema)


def _audit(rows: Iterator[tuple]) -> tuple:
    """What is wrong with a conversation's rows, in order, and the cheapest edits."""
    found, last, turn = Repair(), None, None
    first_turn, turns, counts, illegal = None, 0, dict.fromkeys(("blank", "duplicate", "truncated"), 0), 0
    for _, now, role, blank, again, cut_off in rows:
        if now is not None and now != turn:
            first_turn, turn, turns = now if first_turn is None else first_turn, now, turns + 1
        fault = "blank" if blank else "duplicate" if again else "truncated" if cut_off else None
        if fault:
            counts[fault] += 1
        initial = role[:1]
        illegal += last is not None and last + initial not in ("su", "ua", "au")
        last = initial
        found.read(role, blank or again, cut_off)
    gaps = turn - first_turn + 1 - turns if turns else 0
    return gaps, *counts.values(), illegal, *found.end()


def _apply(rows: Iterator[tuple]) -> Iterator[tuple[str, str]]:
    """Role and text of each message that a conversation's edits leave; its audit comes first."""
    audit = next(rows)[-1]
    state = 0
    for letter in audit:
        role, text = (None, "") if letter == INSERT else next(rows)[-2:]
        if letter == DELETE:
            continue
        if letter != KEEP:
            role = next(_ROLES[i] for i in _NEXT[state] if i in _ROLES)
        state = _NEXT[state][role[0]]
        yield role, text


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _batches(((i, *_audit(rows)) for i, rows in _conversations(batches)), _REPAIRS)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _batches(((i, *message) for i, rows in _conversations(batches) for message in _apply(rows)), _MESSAGES)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digests() -> Iterator[tuple[int, str]]:
        for conv_id, rows in _conversations(batches):
            digest = hashlib.sha256()
            for n, (_, role, text) in enumerate(rows):
                digest.update(f"{chr(10) if n else ''}{role}:{text}".encode())
            yield conv_id, digest.hexdigest()

    return _batches(digests(), _DIGESTS)


def _turns(turns: DataFrame) -> DataFrame:
    """The rows with all values filled in, and a digest by which rows of one turn are ordered."""
    return turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
    ).withColumn("digest", F.md5("text"))


def find_repairs(turns: DataFrame) -> DataFrame:
    """For each conversation, its faults and the cheapest edits that repair it.

    ``turns`` has conv_id, turn, role and text; a NULL role or text counts as
    one space. Rows are taken by turn, those without one first, and rows of
    one turn by role and a digest of the text. A row's first fault counts:
    blank, duplicate (role and text seen earlier) or truncated (it does not end
    a sentence). Returns conv_id, gaps (turns missing between the first and
    the last), blank, duplicate, truncated, illegal (neighbours whose roles
    may not follow each other), cost and audit: a letter per edit, K keep, R
    change the role, D delete, I insert an empty message.
    """
    rows = _turns(turns).select(
        "conv_id", "turn", "role", "digest", (~F.col("text").rlike(rf"[^{_WHITE}]")).alias("blank"),
        (~F.col("text").rlike(rf"[.!?][{_WHITE}]*\z")).alias("cut_off")).repartition("conv_id")
    by_turn = F.col("turn").asc_nulls_first()
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(by_turn)) > 1
    return (rows.withColumn("again", again)
            .sortWithinPartitions("conv_id", by_turn, "role", "digest", "again")
            .select("conv_id", "turn", "role", "blank", "again", "cut_off")
            .mapInArrow(_find, ", ".join(f"{f.name} {_KINDS[f.type]}" for f in _REPAIRS)))


def repair(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """Apply the edits that ``find_repairs`` found: (conv_id, role, text) of all messages that stay.

    A conversation's messages come together and in order. An inserted message
    has an empty text. ``repairs`` should be stored, since ``turns`` is read
    for it too.
    """
    audits = repairs.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                            F.col("audit").alias("text"), F.lit("").alias("digest"), F.lit(0).alias("part"))
    rows = audits.unionByName(_turns(turns).withColumn("part", F.lit(1))).repartition("conv_id")
    return (rows.sortWithinPartitions("conv_id", "part", F.col("turn").asc_nulls_first(), "role", "digest")
            .select("conv_id", "role", "text").mapInArrow(_repair, "conv_id long, role string, text string"))


def repair_digests(turns: DataFrame) -> DataFrame:
    """The rows of ``find_repairs`` with repaired_sha256, a digest of the repaired messages.

    It covers lines of ``role:text``; that of an empty conversation covers nothing.
    """
    repairs = stored(find_repairs(turns), "conversation_repairs")
    digests = repair(turns, repairs).mapInArrow(_digest, "conv_id long, repaired_sha256 string")
    return (repairs.join(digests.withColumnRenamed("conv_id", "_id"), F.col("conv_id").eqNullSafe(F.col("_id")), "left")
            .drop("_id").fillna({"repaired_sha256": EMPTY_DIGEST}))
