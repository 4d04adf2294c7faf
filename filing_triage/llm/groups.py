"""Ask which hashes of a group of documents also occur in other groups.

Documents are dealt to groups of about equal text by ranges of their id, so no
id of a group is larger than one of the next; documents of one id, or without
any, may fill several groups. A group sends each hash it has once, however often
its documents repeat it, sorted and packed into one value per range of
hashes; a text or passage that a third of all documents share therefore
costs one entry per group. The answer is one bit per hash, in the same order.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filing_triage.llm import stage
from filing_triage.llm import tokens as T

QUESTIONS = "part int, grp int, low long, high long, n long, keys binary, late binary, note binary"
ANSWERS = "grp int, part int, bits binary, below binary, note binary"
_LAST = (1 << 63) - 1
#: Bytes of text that count once when the borders of the groups are drawn.
_UNIT = 256
#: Bytes of text in a group, at most about: a task holds one group at a time.
GROUP_BYTES = 24 << 20


def id_order(doc_id: str) -> Column:
    """Ids in order; a missing one counts as the largest."""
    return F.coalesce(F.col(doc_id).cast("long"), F.lit(_LAST))


def number_of_groups(docs: DataFrame, text: str, per_partition: int = 2) -> int:
    """Enough groups for all shuffle partitions and for the size of the texts."""
    size = docs.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0
    return max(stage.groups(docs.sparkSession, per_partition), -(-size // GROUP_BYTES))


def in_groups(docs: DataFrame, doc_id: str, text: str, n: int) -> DataFrame:
    """(grp, id, text, doc) in ``n`` groups: ``doc`` holds the other columns, ``grp`` rises with the id.

    The borders are quantiles of the ids, in which each counts by the bytes of
    its text. An id that is several borders at once has as many groups, to
    which its documents are dealt by hash. Borders are searched in two steps,
    so a document costs about the square root of their number.
    """
    times = F.floor(F.octet_length(F.col(text)) / _UNIT + F.rand(7)).cast("int")
    found = (docs.where(F.col(text).isNotNull()).select(F.explode(F.array_repeat(id_order(doc_id), times)).alias("id"))
             .agg(F.percentile_approx("id", [i / n for i in range(1, n)], 20 * n)).first()[0]) or []
    borders = sorted(set(found))
    ends = F.array(*[F.lit(i) for i in [0, *np.searchsorted(np.sort(found), borders, side="right").tolist()]])
    width = max(1, int(len(borders) ** 0.5))
    rows = [borders[i:i + width] for i in range(0, len(borders), width)] or [[]]

    def passed(values: Column, ids: Column) -> Column:
        return F.size(F.filter(values, lambda v: v <= ids))

    heads = F.array(*[F.lit(r[0]).cast("long") for r in rows[1:]]).cast("array<long>")
    table = F.array(*[F.array(*[F.lit(v).cast("long") for v in r]).cast("array<long>") for r in rows])
    row = passed(heads, F.col("id"))
    at = row * width + passed(F.get(table, row), F.col("id"))
    border = F.get(F.array(*[F.lit(v).cast("long") for v in borders]).cast("array<long>"), F.col("at") - 1)
    before, end = F.get(ends, F.col("at") - 1), F.get(ends, F.col("at"))
    dealt = before + 1 + F.pmod(F.xxhash64("text", F.spark_partition_id()), end - before)
    others = [c for c in docs.columns if c != text]
    return (docs.select(id_order(doc_id).alias("id"), F.col(text).alias("text"),
                        F.struct(*[F.col(f"`{c}`") for c in others]).alias("doc"))
            .select("id", "text", "doc", at.alias("at"))
            .select(F.when(border == F.col("id"), dealt).otherwise(end).cast("int").alias("grp"), "id", "text", "doc"))


def ask(rows: pa.Table, keys: np.ndarray, parts: int, late: np.ndarray | None = None, note: bytes = b"") -> pa.Table:
    """A group's sorted distinct hashes as packed rows; ``note`` comes back with the answer.

    ``late`` tells which of them only documents of the group's largest id have.
    Hashes are stored as steps from one to the next, byte by byte in planes, of
    which the upper ones compress to almost nothing.
    """
    borders = np.arange(1, parts, dtype=T.U64) * T.U64((1 << 64) // parts)
    cuts = np.concatenate([[0], np.searchsorted(keys, borders), [len(keys)]])
    late = np.zeros(len(keys), bool) if late is None else late
    ids = pc.min_max(rows["id"])
    packed, marks = [], []
    for a, z in zip(cuts[:-1], cuts[1:]):
        steps = np.diff(keys[a:z], prepend=T.U64(0))
        planes = np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T)
        packed.append(pa.compress(planes, codec="zstd", asbytes=True))
        marks.append(np.packbits(late[a:z]).tobytes() if late[a:z].any() else b"")
    return pa.table({"part": pa.array(range(parts), pa.int32()),
                     "grp": pa.array([rows["grp"][0].as_py()] * parts, pa.int32()),
                     "low": pa.array([ids["min"].as_py()] * parts, pa.int64()),
                     "high": pa.array([ids["max"].as_py()] * parts, pa.int64()),
                     "n": pa.array(np.diff(cuts)), "keys": pa.array(packed, pa.binary()),
                     "late": pa.array(marks, pa.binary()),
                     "note": pa.array([note] + [b""] * (parts - 1), pa.binary())})


def answer(questions: DataFrame, earlier: bool) -> DataFrame:
    """For each hash, whether another group has it too, or (``earlier``) one before this group.

    With ``earlier``, ``below`` tells whether a group before has it under an id
    smaller than all of this group; it is empty where it equals ``bits``.
    """

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("grp")
        sizes = rows["n"].to_numpy()
        cuts = np.cumsum(sizes)
        keys = np.empty(cuts[-1], T.U64)
        for packed, end, n in zip(rows["keys"], cuts, sizes):
            planes = pa.decompress(packed.as_buffer(), 8 * int(n), codec="zstd")
            planes = np.frombuffer(planes, np.uint8).reshape(8, n)
            np.cumsum(np.ascontiguousarray(planes.T).view(T.U64).ravel(), out=keys[end - n:end])
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        same = np.zeros(len(keys) + 1, bool)
        same[1:-1] = keys[1:] == keys[:-1]
        found = np.empty(len(keys), bool)
        found[order] = same[:-1] if earlier else same[:-1] | same[1:]
        below = [b""] * len(sizes)
        lows, highs = rows["low"].to_numpy(), rows["high"].to_numpy()
        shared = np.flatnonzero(np.isin(lows[1:], highs[:-1])) + 1 if earlier else []
        if len(shared):
            late = np.concatenate([np.unpackbits(np.frombuffer(m.as_py(), np.uint8), count=int(n)).astype(bool)
                                   if len(m.as_py()) else np.zeros(n, bool) for m, n in zip(rows["late"], sizes)])
            # The first group that has a hash has it under the smallest id.
            first = order[np.flatnonzero(~same[:-1])]
            owner = np.searchsorted(cuts, first, side="right")
            string = np.empty(len(keys), np.int64)
            string[order] = np.cumsum(~same[:-1]) - 1
            for g in shared:
                own = slice(cuts[g] - sizes[g], cuts[g])
                at = string[own]
                equal = late[first[at]] & (highs[owner[at]] == lows[g])
                below[g] = np.packbits(found[own] & ~equal).tobytes()
        return pa.table({"grp": rows["grp"], "part": rows["part"],
                         "bits": pa.array([np.packbits(b).tobytes() for b in np.split(found, cuts[:-1])], pa.binary()),
                         "below": pa.array(below, pa.binary()),
                         "note": rows["note"]})

    return questions.groupBy("part").applyInArrow(compare, ANSWERS)


def read_answer(rows: pa.Table, keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The two kinds of bits of a group's answer, ``bits`` and ``below``, in the order of its hashes."""
    rows = rows.sort_by("part")
    borders = np.arange(1, parts, dtype=T.U64) * T.U64((1 << 64) // parts)
    cuts = np.concatenate([[0], np.searchsorted(keys, borders), [len(keys)]])
    bits = rows["bits"].to_pylist()
    below = [b or a for a, b in zip(bits, rows["below"].to_pylist())]
    bits, below = (np.concatenate([np.unpackbits(np.frombuffer(b, np.uint8), count=int(n)).astype(bool)
                                   for b, n in zip(packed, np.diff(cuts))]) for packed in (bits, below))
    return bits, below


def _pack_runs(places: np.ndarray) -> bytes:
    """Rising numbers as the begins and ends of their runs."""
    breaks = np.flatnonzero(np.diff(places) != 1)
    begins = places[np.concatenate([[0], breaks + 1])] if len(places) else places
    ends = places[np.concatenate([breaks, [len(places) - 1]])] if len(places) else places
    return np.stack([begins, ends + 1]).astype(np.int64).tobytes()


def _unpack_runs(packed: bytes) -> np.ndarray:
    begins, ends = np.frombuffer(packed, np.int64).reshape(2, -1)
    sizes = ends - begins
    return np.arange(sizes.sum()) + np.repeat(begins - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes)


class Texts(Protocol):
    """The texts of one group in order of id, seen as strings of a fixed length."""

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The start of every string, its anchor's place among all anchors, the anchors' hashes."""

    def distinct(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of the distinct strings that begin at ``starts``, sorted; which of them
        begins at each start; whether it also begins earlier in the group. Where documents
        of one id don't take from each other, also which strings only the group's largest
        id has, and which starts are in documents of its smallest id; else all False."""

    def without(self, starts: np.ndarray) -> pa.Table:
        """The result rows when the strings at ``starts`` are removed."""


def remove_earlier(docs: DataFrame, doc_id: str, text: str, read: Callable[[pa.Table], Texts],
                   result: str) -> DataFrame:
    """Remove from all texts the strings that begin earlier, in two exchanges of hashes.

    The first finds anchors that occur more than once. Only strings with such
    an anchor can repeat; the second exchange finds which of them an earlier
    group has. All three passes over the texts read one shuffle of them.
    """
    n = number_of_groups(docs, text)
    texts, parts = in_groups(docs, doc_id, text, n), n // 2

    def ask_anchors(rows: pa.Table) -> pa.Table:
        return ask(rows, np.unique(read(rows).anchors()[2]), parts)

    def ask_strings(rows: pa.Table, answers: pa.Table) -> pa.Table:
        own = read(rows)
        starts, places, hashes = own.anchors()
        keys, which, times = np.unique(hashes, return_inverse=True, return_counts=True)
        again = (read_answer(answers, keys, parts)[0] | (times > 1))[which]
        maybe = starts[again[places]]
        keys, _, _, late, _ = own.distinct(maybe)
        return ask(rows, keys, parts, late, _pack_runs(maybe))

    def remove(rows: pa.Table, answers: pa.Table) -> pa.Table:
        own = read(rows)
        maybe = _unpack_runs(b"".join(answers["note"].to_pylist()))
        keys, which, repeated, _, lowest = own.distinct(maybe)
        before, below = read_answer(answers, keys, parts)
        return own.without(maybe[repeated | np.where(lowest, below[which], before[which])])

    anchors = answer(texts.groupBy("grp").applyInArrow(ask_anchors, QUESTIONS), earlier=False)
    strings = answer(texts.groupBy("grp").cogroup(anchors.groupBy("grp"))
                     .applyInArrow(ask_strings, QUESTIONS), earlier=True)
    kinds = f"doc {texts.schema['doc'].dataType.simpleString()}, {result}"
    return texts.groupBy("grp").cogroup(strings.groupBy("grp")).applyInArrow(remove, kinds)
