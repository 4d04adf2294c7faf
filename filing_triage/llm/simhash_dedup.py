"""Near-duplicate documents by fingerprints that differ in few bits.

1. Each text gets a fingerprint of 64 bits: a bit is set if more than half of
   the hashes of its word shingles have it.
2. A fingerprint is cut into segments and mapped to the number of bits set in
   each. The Manhattan distance of two such points is never above the number of
   bits in which the fingerprints differ.
3. Points within a distance of 2 have a grid point within 1 of both, so each
   goes to its own grid point and all next to it. Fingerprints that are alone
   in all their cells have no partner and go no further.
4. The rest are checked exactly, without comparing pairs: two fingerprints
   differ in at most 2 bits exactly if changing at most one bit in each can
   make them equal. Each cell stands for some of those changes, so only they
   are tried. At most 65 fingerprints can meet in one changed value.
5. Connected components of the links give each document its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filing_triage.llm import tokens as T
from filing_triage.llm.stage import stored
from filing_triage.operators.components import connected_components

SHINGLE_WORDS = 3
SEED = 42
#: Bits of a segment; its count takes three bits of a packed grid point.
SEGMENT = 4
_SEGMENTS = 64 // SEGMENT
#: Fingerprints held by a larger share of all documents than one in so many are joined
#: by broadcast; there are at most as many of them.
COMMON = 10_000
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
#: Hashes whose bits are counted at a time.
_SLICE = 1 << 16


def _spaced(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The words in lower case with one space after each, and where each begins."""
    sizes = ends - starts + 1
    begins = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(begins[-1]) + np.repeat(starts - begins[:-1], sizes)
    text = _FOLD[data[np.minimum(at, len(data) - 1)]] if len(starts) else data[:0].copy()
    text[begins[1:] - 1] = 32
    return text.tobytes(), begins


def fingerprints(block: T.Block, k: int = SHINGLE_WORDS) -> np.ndarray:
    """The fingerprint of each text; zero if it has no words."""
    starts, ends, firsts = T.words(block, T.SPACED)
    text, begins = _spaced(block.data, starts, ends)
    counts = np.diff(firsts)
    n = np.where(counts > 0, np.maximum(counts - k + 1, 1), 0)
    owner = np.repeat(np.arange(len(n)), n)
    first = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n) + firsts[:-1][owner]
    last = first + np.minimum(counts, k)[owner]
    ones = np.zeros((len(n), 64), np.int64)
    for a in range(0, len(owner), _SLICE):
        part = slice(a, a + _SLICE)
        hashes = np.array([xxhash.xxh64_intdigest(text[i:j], SEED) for i, j in
                           zip(begins[first[part]].tolist(), (begins[last[part]] - 1).tolist())], ">u8")
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        texts, at = np.unique(owner[part], return_index=True)
        ones[texts] += np.add.reduceat(bits, at, axis=0, dtype=np.int64)
    return np.packbits(2 * ones > n[:, None], axis=1).view(">u8").ravel().astype(T.U64)


def _fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in T.blocks(batch.column(1)):
            yield pa.record_batch([batch.column(0).slice(block.lo, block.hi - block.lo),
                                   pa.array(T.signed(fingerprints(block)))], names=["doc_id", "fp"])


def _point(fp: Column) -> Column:
    """The number of bits set in each segment, three bits each."""
    set_bits = [F.bit_count(F.shiftrightunsigned(fp, SEGMENT * s).bitwiseAND((1 << SEGMENT) - 1))
                for s in range(_SEGMENTS)]
    return sum((F.shiftleft(n.cast("long"), 3 * s) for s, n in enumerate(set_bits)), F.lit(0).cast("long"))


def _cells(point: Column) -> Column:
    """The cells of a grid point and of those next to it: which segment's count differs
    there, and the value of the bits whose change leads there."""

    def cell(where: Column, s: int, value: int) -> Column:
        return F.struct(where.alias("cell"), F.lit(s).alias("segment"), F.lit(value).alias("value"))

    cells = [cell(point, -1, 0)]
    for s in range(_SEGMENTS):
        step = F.lit(1 << 3 * s).cast("long")
        cells += [cell(point + step, s, 0), cell(point - step, s, 1)]
    return F.array(*cells)


def _links(prints: DataFrame) -> DataFrame:
    """(a, b): links that join all fingerprints differing in two bits or fewer."""
    dealt = (prints.select("fp", _point(F.col("fp")).alias("point"))
             .select("fp", F.explode(_cells(F.col("point"))).alias("_cell")).select("fp", "_cell.*"))
    crowded = dealt.groupBy("cell").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("cell")
    masks = F.array(*[F.expr(f"shiftleft(1L, segment * {SEGMENT} + {b})") for b in range(SEGMENT)])
    # A count rises by setting a bit that is 0 and falls by clearing one that is 1.
    changes = F.when(F.col("segment") < 0, F.array(F.lit(0).cast("long"))).otherwise(
        F.filter(masks, lambda m: (F.col("fp").bitwiseAND(m) != 0) == (F.col("value") == 1)))
    return (dealt.join(crowded, "cell", "left_semi")
            .select("fp", F.explode(changes).alias("_mask"))
            .groupBy(F.col("fp").bitwiseXOR(F.col("_mask")).alias("changed"))
            .agg(F.min("fp").alias("a"), F.collect_list("fp").alias("members"))
            .where(F.size("members") > 1)
            .select("a", F.explode("members").alias("b")).where("a != b").distinct())


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose fingerprints differ in two bits or fewer.

    Returns one row per row of ``docs``: doc_id, fingerprint (16 hexadecimal
    digits) and component_id (the smallest id of the group, its own if it is
    alone). A NULL or empty text has the fingerprint zero and is linked like
    any other. Rows with the same id count as one document with several texts.
    A row without an id links nothing and has no component_id.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    signed = stored(texts.mapInArrow(_fingerprint, "doc_id long, fp long"), "simhash_fingerprints")
    prints = stored(signed.where("doc_id is not null").groupBy("fp")
                    .agg(F.min("doc_id").alias("smallest"), F.count(F.lit(1)).alias("n")), "simhash_distinct")
    several = (signed.where("doc_id is not null").groupBy("doc_id").agg(F.min("fp").alias("a"), F.max("fp").alias("z"))
               .where("a != z").select("doc_id", "a").join(signed, "doc_id").select("a", F.col("fp").alias("b")))
    groups = connected_components(_links(prints).unionByName(several))

    placed = prints.join(groups.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp"))
    smallest = placed.groupBy("component").agg(F.min("smallest").alias("component_id"))
    found = stored(placed.join(smallest, "component").select("fp", "n", "component_id"), "simhash_groups")
    often = F.col("n") > max(1, signed.count() // COMMON)
    common, rare = found.where(often).drop("n"), found.where(~often).drop("n")
    joined = (signed.join(F.broadcast(common), "fp").unionByName(
        signed.join(F.broadcast(common), "fp", "left_anti").join(rare, "fp", "left")))
    return joined.select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
