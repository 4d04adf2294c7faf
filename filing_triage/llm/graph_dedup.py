"""Remove word sequences of 20 words or more that were already seen.

Every 20 consecutive words are an edge of a De Bruijn graph, from their first
19 words to their last 19. Of the 8-word grams inside an edge, the one with
the smallest hash is its anchor; edges in a row that share an anchor form a path.

1. Anchors that occur more than once are counted, and a filter made of them. Paths
   with another anchor hold no repeated edge and are never stored.
2. Each remaining path is one row: a hash of its edges and its coordinates, the
   document and the position of its first word. Copies of a path repeat as a
   whole: all but the one with the smallest coordinates are removed.
3. Where several different paths have one anchor, the graph branches. Only there are the
   paths, one of each kind, opened into their edges, which are compared in the same way.
4. The coordinates of all that is removed are joined with the texts.

All steps are aggregations and joins of short rows, so a task's memory doesn't
grow with the input, and a passage that very many documents share is combined
before each shuffle. Texts are read whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filing_triage.llm import tokens as T
from filing_triage.llm.groups import id_order
from filing_triage.llm.hash_filter import HashFilter, build_filter
from filing_triage.llm.stage import stored

#: Words in an edge: a repeat of as many words is removed.
EDGE_WORDS = 20
ANCHOR_WORDS = 8
_BLOCK = 1 << 20
#: Where a path or edge begins: its document's id, a hash that tells texts of one id apart (zero where
#: all ids differ), and its word.
_COORDINATES = "id long, text_hash long, position long"
_PLACE = ["id", "text_hash", "position"]
#: A path's beginning is told apart by a hash of its document, with the position in the upper bits.
_POSITION_BITS = 36


class _Paths(NamedTuple):
    """The paths of a block of texts, and the edges that they consist of."""

    text: np.ndarray
    position: np.ndarray
    n_edges: np.ndarray
    anchor: np.ndarray
    path: np.ndarray
    edges: np.ndarray


def _paths(block: T.Block) -> _Paths:
    starts, ends, firsts = T.words(block, T.SPACED)
    words = T.Spans(block.data).hashes(starts, ends)
    at = np.flatnonzero(T.whole_grams(firsts, EDGE_WORDS))
    edges = T.grams(words, EDGE_WORDS)[at]
    grams = T.grams(words, ANCHOR_WORDS)
    anchors = T.window_min(grams, EDGE_WORDS - ANCHOR_WORDS + 1)[at]
    new = np.ones(len(at), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (at[1:] != at[:-1] + 1)
    begins = np.flatnonzero(new)
    text = np.searchsorted(firsts, at[begins], side="right") - 1
    path = np.add.reduceat(T.mix(edges), begins) if len(begins) else edges
    return _Paths(text, at[begins] - firsts[text], np.diff(np.append(begins, len(at))), grams[anchors[begins]], path,
                  edges)


def _count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in T.blocks(batch.column(3), _BLOCK):
            anchors, n = np.unique(_paths(block).anchor, return_counts=True)
            yield pa.record_batch([pa.array(T.signed(anchors)), pa.array(n)], names=["hash", "n"])


def _read(known: HashFilter, opened: bool) -> Callable:
    """The paths whose anchor is known, or the edges of the paths whose beginning is."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hashes, marks = (batch.column(i).to_numpy() for i in range(3))
            for block in T.blocks(batch.column(3), _BLOCK):
                found = _paths(block)
                begin = marks[block.lo + found.text] ^ (found.position << _POSITION_BITS)
                keep = known.has(begin.view(T.U64) if opened else found.anchor)
                which = np.flatnonzero(keep)
                columns = [found.n_edges[which], T.signed(found.anchor[which]), T.signed(found.path[which])]
                names = ["n_edges", "anchor", "path"]
                step = np.zeros(len(which), np.int64)
                if opened:
                    n = found.n_edges[which]
                    step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                    which = np.repeat(which, n)
                    begins = np.cumsum(found.n_edges) - found.n_edges
                    columns, names = [T.signed(found.edges[begins[which] + step])], ["edge"]
                text = block.lo + found.text[which]
                yield pa.record_batch([pa.array(c) for c in (
                    ids[text], hashes[text], found.position[which] + step, *columns)], names=[*_PLACE, *names])

    return read


def find_repeats(texts: DataFrame) -> DataFrame:
    """(id, text_hash, position, n_edges): repeated edges in a row, of texts given as (id, text_hash, text)."""
    place = F.struct(*_PLACE)
    texts = texts.select("id", "text_hash", F.xxhash64("id", "text_hash").alias("mark"), "text")
    anchors = stored(texts.mapInArrow(_count_anchors, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
                     .where("n > 1").select("hash"), "repeated_anchors")
    paths = stored(texts.mapInArrow(_read(build_filter(anchors), False),
                                    f"{_COORDINATES}, n_edges long, anchor long, path long"), "repeated_paths")
    kinds = stored(paths.groupBy("anchor", "path").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first")),
                   "path_kinds")
    copies = (paths.drop("anchor").join(kinds.where("n > 1").select("path", "first"), "path")
              .where(place > F.col("first")).select(*_PLACE, "n_edges"))

    branching = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("anchor")
    begins = F.xxhash64("first.id", "first.text_hash").bitwiseXOR(F.shiftleft("first.position", _POSITION_BITS))
    marks = stored(kinds.join(branching, "anchor", "left_semi").select(begins.alias("hash")), "branching_paths")
    # Of each kind only the first path is opened, so no edge has very many rows here.
    edges = texts.mapInArrow(_read(build_filter(marks), True), f"{_COORDINATES}, edge long")
    nth = F.row_number().over(Window.partitionBy("edge").orderBy(*_PLACE))
    return copies.unionByName(edges.withColumn("nth", nth).where("nth > 1")
                              .select(*_PLACE, F.lit(1).cast("long").alias("n_edges")))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words that their repeated edges cover."""
    for batch in batches:
        for block in T.blocks(batch.column(1)):
            own = slice(block.lo, block.hi)
            starts, ends, firsts = T.words(block, T.SPACED)
            change = np.zeros(len(starts) + 1, np.int64)
            gone = batch.column(2)[own]
            text = np.repeat(np.arange(len(gone)), gone.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            spans = gone.flatten()
            begin = firsts[text] + spans.field("position").to_numpy(zero_copy_only=False)
            np.add.at(change, begin, 1)
            np.add.at(change, begin + spans.field("n_edges").to_numpy(zero_copy_only=False) + EDGE_WORDS - 1, -1)
            stays = np.cumsum(change[:-1]) == 0
            data, starts_, ends_ = block.data.tobytes(), starts.tolist(), ends.tolist()
            kept = [b" ".join([data[starts_[w]:ends_[w]] for w in (np.flatnonzero(stays[a:z]) + a).tolist()])
                    for a, z in zip(firsts[:-1], firsts[1:])]
            n_kept = np.diff(np.concatenate([[0], np.cumsum(stays)])[firsts])
            missing = batch.column(1)[own].is_null().to_pylist()
            yield pa.record_batch([
                batch.column(0)[own], pa.array(np.diff(firsts)), pa.array(np.diff(firsts) - n_kept),
                pa.array([None if m else k for k, m in zip(kept, missing)], pa.binary())],
                names=["doc", "n_words", "n_removed", "kept"])


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut out of each text every word inside a 20-word sequence that begins earlier.

    Earlier means in a document with a smaller ``doc_id`` or before it in the
    same document; a missing id counts as the largest, and texts with the same id
    are taken in an order of their own. Rows that are equal in id and text count
    as one: all keep the same. Sequences are judged on the texts as given.
    Returns one row per row of ``docs``: doc (its other columns), n_words,
    n_removed and kept (the remaining words, joined by single spaces). A NULL
    text has no words and stays NULL.
    """
    repeated = docs.groupBy(id_order(doc_id)).count().where("count > 1")
    text_hash = F.lit(0).cast("long") if repeated.isEmpty() else F.xxhash64(F.col(text))
    keys = [id_order(doc_id).alias("id"), text_hash.alias("text_hash")]
    gone = find_repeats(docs.select(*keys, F.col(text).alias("text"))).groupBy("id", "text_hash").agg(
        F.collect_list(F.struct("position", "n_edges")).alias("gone"))
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("doc")
    rows = docs.select(others, *keys, F.col(text).alias("text")).join(gone, ["id", "text_hash"], "left")
    kind = rows.schema["doc"].dataType.simpleString()
    return (rows.select("doc", "text", "gone")
            .mapInArrow(_cut, f"doc {kind}, n_words long, n_removed long, kept binary")
            .withColumn("kept", F.col("kept").cast("string")))


def kept_digests(docs: DataFrame) -> DataFrame:
    """What ``remove_repeats`` keeps of each document, as counts and a SHA-256."""
    found = remove_repeats(docs.select("doc_id", "text"))
    return found.select("doc.doc_id", "n_words", "n_removed",
                        F.sha2(F.coalesce("kept", F.lit("")), 256).alias("kept_sha256"))
