"""Near-duplicate documents: similarity sketches, banding and exact checks.

1. Each text becomes the set of its distinct word shingles, and the set a
   sketch of ``COORDINATES`` values: in each round every shingle is hashed
   to one coordinate and offers it a value of that round, and the smallest
   offer stays. A text is done once all its coordinates are filled; after as
   many rounds as coordinates, each further round fills one coordinate that
   is still open, so every sketch fills. Two sets agree in a coordinate with
   the probability of their Jaccard similarity.
2. Documents with equal sets form a class, whose smallest id stands for it.
3. Class representatives with the same four coordinates in a band share a
   bucket. Buckets with the same members are compared once.
4. Inside a bucket, full shingle sets are compared and only links that join
   two groups are kept, so a bucket of n members gives fewer than n rows. A
   large bucket is dealt to blocks bounded in size, and every block also gets
   the bucket's representatives, a sample as large as a fraction of a block.
   They join the blocks' groups, so a bucket of near copies is one group by
   then. Only members outside its largest group are compared with all others,
   by pairs of blocks.
5. Connected components of the links give each document its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filing_triage.llm import tokens as T
from filing_triage.llm.stage import stored
from filing_triage.operators.components import connected_components

SHINGLE_WORDS = 5
#: Similarity from which two documents are linked, in hundredths.
SIMILARITY = 75
COORDINATES = 128
#: Coordinates in a band. A pair at the similarity limit shares none of the 32
#: bands with a probability of 5 in a million.
BAND = 4
#: Pairs whose sketches agree in a smaller share are not compared in full; a pair at
#: the similarity limit falls below it with a probability under one in a million.
LEAST_AGREEMENT = 0.55
#: Shingles of the members that one task compares at a time.
BLOCK_SHINGLES = 1 << 21

_SIGNATURES = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"


def shingle_sets(block: T.Block, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, sorted, and where each text's begin.

    A text with fewer words than ``k`` has its whole word sequence as its
    only shingle; one without words has none.
    """
    starts, ends, firsts = T.words(block, T.SPACED)
    words = T.Spans(block.data, T.FOLDED).hashes(starts, ends)
    shingles = T.grams(words, k)
    sets = []
    for a, z in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        if z - a >= k:
            sets.append(np.unique(shingles[a:z - k + 1]))
        elif z > a:
            sets.append(T.grams(words[a:z], z - a) ^ T.U64(z - a))
        else:
            sets.append(words[:0])
    sizes = np.array([len(s) for s in sets])
    return np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes)])


def sketches(items: np.ndarray, firsts: np.ndarray, t: int = COORDINATES) -> np.ndarray:
    """For each set, 16 bits of each of its ``t`` coordinates; ``t`` is a power of two."""
    n, owner = len(firsts) - 1, T.owners(firsts)
    top = T.U64(64 - (t.bit_length() - 1))
    empty = ~T.U64(0)
    best = np.full(n * t, empty, T.U64)
    for i in range(2 * t):
        if len(items) == 0:
            break
        h = T.mix(items ^ T.mix(np.full(1, i + 1, T.U64)))
        coordinate = (h >> top).astype(np.int64) if i < t else np.full(len(h), i - t)
        offer = (T.U64(i) << T.U64(55)) | ((h << T.U64(9)) >> T.U64(9))
        np.minimum.at(best, owner * t + coordinate, offer)
        going = (best.reshape(n, t) == empty).any(1)[owner]
        if not going.all():
            items, owner = items[going], owner[going]
    return (T.mix(best) >> T.U64(48)).astype(np.uint16).reshape(n, t)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in T.blocks(batch.column(1), 1 << 20):
            items, firsts = shingle_sets(block, SHINGLE_WORDS)
            bands = sketches(items, firsts).view(np.int64)
            sums = [np.concatenate([np.zeros(1, T.U64), np.cumsum(T.mix(items ^ T.U64(seed)))])
                    for seed in (0x5BD1E995, 0xC2B2AE35)]
            a, b = (T.signed(s[firsts[1:]] - s[firsts[:-1]]) for s in sums)
            yield pa.record_batch([
                batch.column(0).slice(block.lo, block.hi - block.lo),
                pa.array(np.diff(firsts)), pa.array(a), pa.array(b),
                pa.ListArray.from_arrays(
                    pa.array(np.arange(len(bands) + 1, dtype=np.int32) * bands.shape[1]),
                    pa.array(bands.ravel()))],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in T.blocks(batch.column(1), 1 << 20):
            items, firsts = shingle_sets(block, SHINGLE_WORDS)
            sketch = sketches(items, firsts)
            yield pa.record_batch([
                batch.column(0).slice(block.lo, block.hi - block.lo),
                pa.array([items[a:z].tobytes() for a, z in zip(firsts[:-1], firsts[1:])], pa.binary()),
                pa.array([s.tobytes() for s in sketch], pa.binary())],
                names=["doc_id", "shingles", "sketch"])


def similar(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Which of the sorted sets reach the similarity limit with the first."""
    sizes = np.array([len(s) for s in others])
    joined = np.concatenate(others)
    found = one[np.minimum(np.searchsorted(one, joined), len(one) - 1)] == joined
    common = np.add.reduceat(found.astype(np.int64), np.concatenate([[0], np.cumsum(sizes)[:-1]]))
    return 100 * common >= SIMILARITY * (len(one) + sizes - common)


def _link(key: tuple, members: pa.Table) -> pa.Table:
    """Links that join groups of a bucket's members. With two blocks, only members of
    different blocks are compared, and a pair only in the first band it shares."""
    band, first, second = key[0].as_py(), key[2].as_py(), key[3].as_py()
    members = members.sort_by("doc_id")
    ids = members["doc_id"].to_numpy()
    part = members["part"].to_numpy()
    sets = [np.frombuffer(s, T.U64) for s in members["shingles"].to_pylist()]
    sizes = np.array([len(s) for s in sets])
    sketch = np.stack([np.frombuffer(s, np.uint16) for s in members["sketch"].to_pylist()])
    bands = sketch.view(np.int64)
    group, links = np.arange(len(ids)), []
    for i in range(len(ids) - 1):
        rest = slice(i + 1, None)
        maybe = (group[rest] != group[i]) & (ids[rest] != ids[i])
        maybe &= (100 * sizes[rest] >= SIMILARITY * sizes[i]) & (100 * sizes[i] >= SIMILARITY * sizes[rest])
        if first != second:
            maybe &= part[rest] != part[i]
        at = np.flatnonzero(maybe) + i + 1
        at = at[(bands[at] == bands[i]).argmax(1) == band]
        at = at[(sketch[at] == sketch[i]).mean(1) >= LEAST_AGREEMENT]
        if len(at) == 0:
            continue
        for j in at[similar(sets[i], [sets[j] for j in at])]:
            if group[j] != group[i]:
                links.append((ids[i], ids[j]))
                group[group == group[j]] = group[i]
    return pa.table({"a": pa.array([x for x, _ in links], pa.int64()),
                     "b": pa.array([y for _, y in links], pa.int64())})


def _buckets(representatives: DataFrame) -> DataFrame:
    """(band, value, doc_id, n_shingles, parts) of buckets with two members or more; of
    buckets with the same members, the one of the first band."""
    rows = representatives.select("doc_id", "n_shingles", F.posexplode("bands").alias("band", "value"))
    shared = (rows.groupBy("band", "value")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("shingles"),
                   F.bit_xor(F.xxhash64("doc_id")).alias("members"))
              .where(F.col("n") > 1)
              .groupBy("n", "shingles", "members")
              .agg(F.min(F.struct("band", "value")).alias("first"))
              .select("first.band", "first.value",
                      F.ceil(F.col("shingles") / F.lit(BLOCK_SHINGLES // 2)).cast("int").alias("parts")))
    return rows.join(shared, ["band", "value"]).select("band", "value", "doc_id", "n_shingles", "parts")


_PAIR = ["band", "value", "first", "second"]


def within_blocks(members: DataFrame) -> DataFrame:
    """Each member of a bucket in its block, and the bucket's representatives in every block.

    A representative is any member whose hash is in the lowest share that
    gives about an eighth of a block.
    """
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    everywhere = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 40)) * 4 * F.col("parts") < (1 << 40)
    blocks = F.when(everywhere, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(part))
    return (members.select("band", "value", "doc_id", part.alias("part"), F.explode(blocks).alias("first"))
            .withColumn("second", F.col("first")))


def between_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The members of large buckets, dealt to pairs of blocks, that may still join two groups.

    ``groups`` (node, component) holds the links found so far. A bucket
    whose members are all in one group is done. In others, no two members
    of the largest group meet again.
    """
    bucket = ["band", "value"]
    grouped = (members.where("parts > 1").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
               .withColumn("component", F.coalesce("component", "doc_id")))
    sizes = (grouped.groupBy(*bucket, "component").agg(F.sum("n_shingles").alias("size"))
             .groupBy(*bucket).agg(F.max(F.struct("size", "component")).alias("largest"), F.sum("size").alias("all"))
             .where(F.col("largest.size") < F.col("all")))

    def blocks(size: Column) -> Column:
        return F.ceil(size / F.lit(BLOCK_SHINGLES // 2)).cast("int")

    open_ = sizes.select(*bucket, F.col("largest.component").alias("_largest"),
                         blocks(F.col("all") - F.col("largest.size")).alias("_others"),
                         blocks(F.col("largest.size")).alias("_blocks"))
    in_largest = F.col("component") == F.col("_largest")
    key = F.xxhash64("doc_id")
    part = F.when(in_largest, F.col("_others") + F.pmod(key, "_blocks")).otherwise(F.pmod(key, "_others")).cast("int")
    last = F.col("_others") + F.when(in_largest, 0).otherwise(F.col("_blocks")) - 1
    return (grouped.join(open_, bucket)
            .select(*bucket, "doc_id", part.alias("part"), F.explode(F.sequence(F.lit(0), last)).alias("_other"))
            .select(*bucket, "doc_id", "part", F.least("part", "_other").alias("first"),
                    F.greatest("part", "_other").alias("second")))


def _links(dealt: DataFrame, texts: DataFrame) -> DataFrame:
    """The links found by comparing the full sets of the members that meet in a block or pair of blocks."""
    # The members grow with the documents, so they are sorted and merged at every size.
    full = (texts.join(dealt.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi")
            .mapInArrow(_sets, "doc_id long, shingles binary, sketch binary"))
    return dealt.hint("merge").join(full, "doc_id").groupBy(*_PAIR).applyInArrow(_link, "a long, b long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of 0.75 or more.

    Returns one row per row of ``docs``: doc_id, n_shingles (size of the
    set), component_id (smallest id of the group, its own if it is alone) and
    kept (whether it is that smallest one). Documents without words are
    alone and kept. Rows with the same id count as one document with several
    texts and get the same component_id. A row without an id is linked with
    nothing, has no component_id and is kept.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    signed = stored(texts.mapInArrow(_sign, _SIGNATURES), "near_dedup_signatures")
    sets = ["n_shingles", "set_a", "set_b"]
    classes = (signed.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
               .groupBy(sets).agg(F.min("doc_id").alias("representative")))
    classes = stored(classes, "near_dedup_classes")

    first = classes.select(*sets, F.col("representative").alias("doc_id"))
    members = stored(_buckets(signed.join(first, ["doc_id", *sets], "left_semi").distinct()),
                     "near_dedup_buckets")
    links = stored(_links(within_blocks(members), texts), "near_dedup_links")
    if not members.where("parts > 1").isEmpty():
        rest = stored(between_groups(members, connected_components(links)), "near_dedup_rest")
        links = links.unionByName(_links(rest, texts))
    # A document that has several texts also links their classes.
    repeated = signed.groupBy("doc_id").count().where("count > 1")
    several = (signed.join(repeated, "doc_id", "left_semi").join(classes, sets)
               .select(F.col("representative").alias("a"), F.col("doc_id").alias("b")))
    groups = connected_components(links.unionByName(several))

    found = (signed.join(classes, sets, "left")
             .withColumn("node", F.coalesce("representative", "doc_id"))
             .join(groups, "node", "left"))
    component = F.when(F.col("doc_id").isNotNull(),
                       F.least(F.coalesce("component", "node"), "doc_id"))
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
