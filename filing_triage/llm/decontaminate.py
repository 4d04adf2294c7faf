"""Find benchmark passages in documents by winnowed fingerprints.

A benchmark item is covered by its windows of ten consecutive words. Of the
six 5-word grams in a window, the one with the smallest hash is its
fingerprint. The choice depends on the window's words alone, so a window that
occurs in a document has the same fingerprint there, and every shared span
of ten words or more is found. An item with fewer words is one window and
its own fingerprint.

The items' fingerprints set bits in a filter, which grows with their number
up to a limit and is sent to the executors. Only document windows whose
fingerprint may be in it are joined with the items' windows; runs of
windows that match extend to the whole shared span. Windows that the same items
have, such as those of a template line, are joined with the items once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filing_triage.llm import tokens as T
from filing_triage.llm.hash_filter import build_filter
from filing_triage.llm.stage import stored

WINDOW_WORDS = 10
GRAM_WORDS = 5


def _windows(words: np.ndarray, firsts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, hash and fingerprint of every window of ``n`` words within one text."""
    starts = np.flatnonzero(T.whole_grams(firsts, n))
    keys = T.grams(words, n)[starts] ^ T.mix(np.full(1, n, T.U64))
    if n < WINDOW_WORDS:
        return starts, keys, keys
    grams = T.grams(words, GRAM_WORDS)
    return starts, keys, grams[T.window_min(grams, n - GRAM_WORDS + 1)[starts]]


def _words(block: T.Block) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, firsts = T.words(block, T.ALNUM)
    return T.Spans(block.data, T.FOLDED).hashes(starts, ends), firsts


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in T.blocks(batch.column(1)):
            words, firsts = _words(block)
            sizes = np.diff(firsts)
            for n in range(1, WINDOW_WORDS + 1):
                starts, keys, prints = _windows(words, firsts, n)
                item = T.owners(firsts)[starts]
                own = sizes[item] >= n if n == WINDOW_WORDS else sizes[item] == n
                item = item[own]
                yield pa.record_batch(
                    [batch.column(0).take(pa.array(item + block.lo)), pa.array(T.signed(keys[own])),
                     pa.array(T.signed(prints[own])),
                     pa.array(np.full(len(item), n, np.int32))],
                    names=["item_id", "key", "print", "n"])


def matching_windows(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """doc_id, n_words and the windows (start, n, key) whose fingerprint is in the filter."""
    known = docs.sparkSession.sparkContext.broadcast(build_filter(windows.select(F.col("print").alias("hash"))))
    lengths = sorted(r.n for r in windows.select("n").distinct().collect())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in T.blocks(batch.column(1)):
                words, firsts = _words(block)
                found = []
                for n in lengths:
                    starts, keys, prints = _windows(words, firsts, n)
                    hit = known.value.has(prints)
                    found.append((starts[hit], np.full(hit.sum(), n), T.signed(keys[hit])))
                starts, n, keys = (np.concatenate(x) if found else np.zeros(0, np.int64)
                                   for x in (zip(*found) if found else ((), (), ())))
                order = np.argsort(starts, kind="stable")
                starts, n, keys = starts[order], n[order], keys[order]
                doc = np.searchsorted(firsts, starts, side="right") - 1
                cuts = np.searchsorted(doc, np.arange(len(firsts)))
                yield pa.record_batch(
                    [batch.column(0).slice(block.lo, block.hi - block.lo), pa.array(np.diff(firsts)),
                     pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.StructArray.from_arrays(
                         [pa.array((starts - firsts[doc]).astype(np.int32)), pa.array(n.astype(np.int32)),
                          pa.array(keys)], ["start", "n", "key"]))],
                    names=["doc_id", "n_words", "windows"])

    return docs.mapInArrow(
        scan, "doc_id long, n_words long, windows array<struct<start: int, n: int, key: long>>")


def find_contamination(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """How much of each document is benchmark text.

    Words are runs of ASCII letters, digits and non-ASCII characters; A-Z
    count as a-z. Returns one row per row of ``docs``: doc_id, n_words, n_hit
    (words inside a matching window), n_items (items with such windows),
    items_sha256 (of their ids, sorted as strings and joined by commas) and
    contaminated. A NULL text has no words; an item without words matches
    nothing, and one without an id counts only for n_hit.
    """
    windows = stored(items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text"))
                     .mapInArrow(_item_windows, f"item_id {items.schema[item_id].dataType.simpleString()}, "
                                                "key long, print long, n int").distinct(), "benchmark_windows")
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    scanned = stored(matching_windows(texts, windows).withColumn("_row", F.monotonically_increasing_id()),
                     "decontamination_scan")
    # Windows with the same items form a set, for which its smallest window stands.
    owners = ["n_owners", "owners"]
    by_key = windows.select("key", F.xxhash64("item_id").alias("owner")).distinct().groupBy("key").agg(
        F.count(F.lit(1)).alias("n_owners"), F.sum(F.col("owner").cast("decimal(20,0)")).alias("owners"))
    sets = by_key.groupBy(*owners).agg(F.min("key").alias("set"))
    known = stored(by_key.join(sets, owners).select("key", "set"), "benchmark_sets")
    members = (windows.select(F.col("key").alias("set"), "item_id").distinct()
               .join(known.select("set").distinct(), "set", "left_semi"))
    hits = (scanned.select("_row", F.explode("windows").alias("w"))
            .select("_row", "w.start", (F.col("w.start") + F.col("w.n")).alias("end"), "w.key")
            .join(known, "key"))
    before = (Window.partitionBy("_row").orderBy("start", "end")
              .rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0)))
    covered = (hits.select("_row", "start", "end").distinct()
               .withColumn("fresh", F.greatest(fresh, F.lit(0)))
               .groupBy("_row").agg(F.sum("fresh").alias("n_hit")))
    matched = (hits.select("_row", "set").distinct().join(members, "set")
               .select("_row", "item_id").distinct().groupBy("_row")
               .agg(F.count("item_id").alias("n_items"),
                    F.array_sort(F.collect_list(F.col("item_id").cast("string"))).alias("ids")))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return (scanned.drop("windows").join(covered, "_row", "left").join(matched, "_row", "left")
            .select("doc_id", "n_words", n_hit.alias("n_hit"),
                    F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"),
                    F.sha2(F.coalesce(F.concat_ws(",", "ids"), F.lit("")), 256).alias("items_sha256"),
                    (n_hit > 0).alias("contaminated")))
