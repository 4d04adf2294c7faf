"""Remove passages of 50 bytes or more that an earlier document also has.

Suffixes are only sorted where a repeat is possible. Of the 32-byte grams in
a 50-byte string, the one with the smallest hash is its anchor; equal strings
have equal anchors, and about one byte in ten is an anchor. An exchange
of anchor hashes between groups of documents finds the anchors that occur
again. The suffixes that begin a string with such an anchor are sorted inside
each group: by two passes over eight bytes each, which set apart most of
them, and those that still agree by one hash of all 50 bytes, in place of
comparing long common prefixes byte by byte. A second exchange finds the
distinct strings that an earlier group has. Texts are read whole.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filing_triage.llm import groups
from filing_triage.llm import tokens as T

#: Bytes from which a repeat is removed.
LENGTH = 50
GRAM = 32
#: Anchor hashes are compared in their upper 44 bits; a chance match only costs work.
_COARSE = ~T.U64((1 << 20) - 1)


def sort_suffixes(data: np.ndarray, starts: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of suffixes in which equal strings of ``LENGTH`` bytes are together, each
    in order of place, and which suffixes in it begin another string."""
    letters = np.ndarray((max(0, len(data) - 7),), ">u8", data, strides=(1,))
    first = letters[starts].astype(T.U64)
    order = np.argsort(first, kind="stable")
    first = first[order]
    new = np.ones(len(order), bool)
    new[1:] = first[1:] != first[:-1]
    for key in (lambda at: letters[starts[at] + 8].astype(T.U64), lambda at: hashes[at]):
        tied = ~new
        tied[:-1] |= ~new[1:]
        at = np.flatnonzero(tied)
        run = np.cumsum(new)[at]
        values = key(order[at])
        again = np.lexsort((values, run))
        order[at] = order[at][again]
        values, run = values[again], run[again]
        new[at[1:]] = (values[1:] != values[:-1]) | (run[1:] != run[:-1])
    return order, new


class _ByteTexts:
    """Texts as strings of ``LENGTH`` bytes; see ``groups.Texts``."""

    def __init__(self, rows: pa.Table, whole_characters: bool = False):
        self.whole_characters = whole_characters
        self.rows = rows.sort_by([("id", "ascending"), ("text", "ascending")])
        self.blocks = list(T.blocks(self.rows["text"]))
        self.begins = np.cumsum([0] + [len(b.data) for b in self.blocks])
        self.data = np.concatenate([b.data for b in self.blocks])
        self.offsets = np.concatenate([[0]] + [b.offsets[1:] + at for b, at in zip(self.blocks, self.begins)])

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts, places, hashes, n = [], [], [], 0
        kind = np.int32 if len(self.data) < 1 << 31 else np.int64
        for block, begin in zip(self.blocks, self.begins):
            grams = T.Spans(block.data).every(GRAM)
            at = T.window_min(grams, LENGTH - GRAM + 1)
            inside = np.ones(len(at), bool)
            for end in block.offsets[1:-1]:
                inside[max(0, end - LENGTH + 1):end] = False
            own = np.flatnonzero(inside)
            at = at[own]
            new = np.ones(len(at), bool)
            new[1:] = at[1:] != at[:-1]
            starts.append((own + begin).astype(kind))
            places.append((np.cumsum(new) - 1 + n).astype(kind))
            hashes.append(grams[at[new]] & _COARSE)
            n += len(hashes[-1])
        return np.concatenate(starts), np.concatenate(places), np.concatenate(hashes)

    def distinct(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        hashes = np.empty(len(starts), T.U64)
        cuts = np.searchsorted(starts, self.begins)
        for block, begin, a, z in zip(self.blocks, self.begins, cuts[:-1], cuts[1:]):
            if z > a:
                hashes[a:z] = T.Spans(block.data).every(LENGTH)[starts[a:z] - begin]
        order, new = sort_suffixes(self.data, starts, hashes)
        ids = self.rows["id"].to_numpy()
        owner = ids[np.searchsorted(self.offsets, starts, side="right") - 1]
        firsts = order[new]
        string = np.cumsum(new) - 1
        repeated = np.empty(len(starts), bool)
        repeated[order] = owner[order] > owner[firsts][string]
        keys = hashes[firsts]
        by_key = np.argsort(keys)
        place = np.empty(len(keys), np.int64)
        place[by_key] = np.arange(len(keys))
        which = np.empty(len(starts), np.int64)
        which[order] = place[string]
        return keys[by_key], which, repeated, (owner[firsts] == ids[-1])[by_key], owner == ids[0]

    def without(self, starts: np.ndarray) -> pa.Table:
        n = len(self.data)
        change = np.zeros(n + 1, np.int32)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + LENGTH, -1)
        gone = np.cumsum(change[:n], dtype=np.int32) > 0
        if self.whole_characters and n:
            # A character stays unless all its bytes go; all but its first byte begin with the bits 10.
            character = np.cumsum((self.data & 0xC0) != 0x80)
            gone = (np.bincount(character, ~gone) == 0)[character]
        n_removed = self._by_text(gone)
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        borders = self.offsets[:-1][np.diff(self.offsets) > 0]
        begins[borders] = gone[borders]
        n_spans = self._by_text(begins)
        return pa.table({
            "doc": self.rows["doc"], "n_bytes": pa.array(np.diff(self.offsets)),
            "n_removed": pa.array(n_removed), "n_spans": pa.array(n_spans),
            "kept": T.texts_of(self.data[~gone], np.diff(self.offsets) - n_removed, self.rows["text"])})

    def _by_text(self, flags: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(flags), self.offsets))


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   whole_characters: bool = False) -> DataFrame:
    """Cut out of each text every byte inside a 50-byte string that an earlier document has.

    Earlier means a smaller ``doc_id``; a missing id counts as the largest, and
    rows with the same id never take from each other. Strings are judged on
    the texts as given, and matches never cross documents. Returns one row
    per row of ``docs``: doc (its other columns), n_bytes, n_removed, n_spans
    (longest removed runs) and kept (the remaining bytes, in which a
    character may be cut; with ``whole_characters``, one stays unless all its
    bytes go). A NULL text has no bytes and stays NULL.
    """
    return groups.remove_earlier(docs, doc_id, text, partial(_ByteTexts, whole_characters=whole_characters),
                                 "n_bytes long, n_removed long, n_spans long, kept binary")


def kept_digests(docs: DataFrame) -> DataFrame:
    """What ``remove_repeats`` keeps of each document, as counts and a SHA-256."""
    found = remove_repeats(docs.select("doc_id", "text"))
    return found.select("doc.doc_id", "n_bytes", "n_removed", "n_spans",
                        F.sha2(F.coalesce("kept", F.lit(b"")), 256).alias("kept_sha256"))
