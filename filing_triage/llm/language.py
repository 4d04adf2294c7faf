"""Language identification with one filter for all languages.

Each language is known by its most frequent 4-byte grams. All of them sit in
one Bloom filter whose slots hold a bit per language instead of one bit, so a
single look-up (the AND of three slots) returns every language that has a
gram. A text's language is the one that has most of its grams, after the
share a language would reach by false positives alone is taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filing_triage.llm import tokens as T

#: Documents of a language to learn from, about; the choice follows a hash of the id.
LEARN_DOCS = 3000
#: Grams kept for a language.
GRAMS = 4000
#: Slots of the filter, a power of two.
SLOTS = 1 << 18
UNKNOWN = "und"

#: Lower-case letters and non-ASCII bytes stay; all else is a space.
_PLAIN = np.full(256, 32, np.uint8)
_PLAIN[97:123] = np.arange(97, 123)
_PLAIN[65:91] = np.arange(97, 123)
_PLAIN[128:] = np.arange(128, 256)


class Filter(NamedTuple):
    languages: list[str]
    #: Bits of languages by slot, in words of 64 languages.
    slots: np.ndarray
    #: By language, the share of foreign grams that the filter takes for its own.
    false: np.ndarray


def _grams(data: np.ndarray) -> np.ndarray:
    """The gram of 4 bytes at each place; all spaces past the end."""
    plain = np.concatenate([_PLAIN[data], np.full(3, 32, np.uint8)])
    return np.ndarray((len(data),), "<u4", plain, strides=(1,)).copy()


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    h = T.mix(grams.astype(T.U64))
    return [((h >> T.U64(20 * i)) & T.U64(SLOTS - 1)).astype(np.int64) for i in range(3)]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), object)
        for block in T.blocks(batch.column(1)):
            grams, own = _grams(block.data), langs[block.lo:block.hi]
            sizes = np.diff(block.offsets)
            for lang in set(own):
                found, times = np.unique(grams[np.repeat(own == lang, sizes)], return_counts=True)
                yield pa.record_batch([pa.array([lang] * len(found), pa.string()),
                                       pa.array(found.astype(np.int64)), pa.array(times)],
                                      names=["lang", "gram", "times"])


def learn_languages(labelled: DataFrame, doc_id: str, text: str, lang: str) -> Filter:
    """Build the filter from labelled texts; languages are ordered by how common they are."""
    labelled = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    docs = {r[0]: r[1] for r in labelled.groupBy(lang).count().orderBy(F.desc("count"), lang).collect()}
    if not docs:
        return Filter([], np.zeros((1, SLOTS), T.U64), np.zeros(0))
    share = F.create_map(*[F.lit(x) for k, n in docs.items() for x in (k, min(1.0, LEARN_DOCS / n))])
    chosen = F.pmod(F.xxhash64(doc_id), F.lit(1_000_000)) < 1_000_000 * F.try_element_at(share, F.col(lang))
    counts = (labelled.where(chosen).select(F.col(lang).cast("string"), F.col(text))
              .mapInArrow(_count, "lang string, gram long, times long")
              .groupBy("lang", "gram").agg(F.sum("times").alias("times")))
    first = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("times"), "gram"))
    best = counts.where(F.col("gram") != 0x20202020).withColumn("_n", first).where(F.col("_n") <= GRAMS).toPandas()
    languages = list(docs)
    slots = np.zeros((-(-len(languages) // 64), SLOTS), T.U64)
    for i, name in enumerate(languages):
        for at in _slots(best["gram"][best["lang"] == name].to_numpy(np.int64)):
            slots[i // 64, at] |= T.U64(1 << (i % 64))
    filled = np.array([((slots[i // 64] >> T.U64(i % 64)) & T.U64(1)).mean() for i in range(len(languages))])
    return Filter(languages, slots, filled ** 3)


def _no_letters(block: T.Block) -> np.ndarray:
    """Texts without any letter; only those without ASCII letters are looked at by character."""
    ascii_letter = (_PLAIN[block.data] != 32) & (block.data < 128)
    seen = np.concatenate([[0], np.cumsum(ascii_letter)])
    none = seen[block.offsets[1:]] == seen[block.offsets[:-1]]
    for i in np.flatnonzero(none):
        text = block.data[block.offsets[i]:block.offsets[i + 1]].tobytes().decode("utf-8", "replace")
        none[i] = not any(c.isalpha() for c in text)
    return none


def identify_languages(docs: DataFrame, known: Filter, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, lang_pred and score (0 to 1: the language's share of all languages' matches).

    A text that is NULL or has no letter is ``und`` with score 0. Where no language
    has any gram of a text, the most common one is given with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, slots, false = shared.value
        names = np.array([*languages, UNKNOWN], object)
        for batch in batches:
            for block in T.blocks(batch.column(1)):
                grams = _grams(block.data)
                places, real = _slots(grams), grams != 0x20202020
                total = np.concatenate([[0], np.cumsum(real)])
                n = total[block.offsets[1:]] - total[block.offsets[:-1]]
                rates = np.zeros((len(n), len(languages)))
                for word in range(len(slots)):
                    masks = slots[word][places[0]] & slots[word][places[1]] & slots[word][places[2]]
                    for i in range(64 * word, min(len(languages), 64 * word + 64)):
                        has = np.concatenate([[0], np.cumsum((masks >> T.U64(i % 64)) & T.U64(1) & real)])
                        hits = (has[block.offsets[1:]] - has[block.offsets[:-1]]).astype(float)
                        rates[:, i] = np.maximum(0, hits - n * false[i]) / (1 - false[i])
                unknown = _no_letters(block) | (len(languages) == 0)
                best = rates.argmax(1) if languages else np.zeros(len(n), int)
                top = rates.max(1, initial=0)
                score = np.where(unknown, 0, top / np.maximum(rates.sum(1), 1e-9))
                yield pa.record_batch([batch.column(0).slice(block.lo, block.hi - block.lo),
                                       pa.array(names[np.where(unknown, len(languages), best)], pa.string()),
                                       pa.array(np.clip(score, 0, 1))],
                                      names=["doc_id", "lang_pred", "score"])

    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(predict, "doc_id long, lang_pred string, score double"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Every fifth document by the CRC-32 of its id as text; a missing id is not held out."""
    crc = F.crc32(F.col(doc_id).cast("string").cast("binary"))
    return F.coalesce(F.pmod(crc, F.lit(5)) == 0, F.lit(False))
