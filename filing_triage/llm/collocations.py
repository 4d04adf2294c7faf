"""Phrases of two to four words that stand together more often than their parts suggest.

1. Phrases are counted by hash, the short ones first. Those seen often enough set a
   bit in a filter of bounded size. A longer phrase is only counted if both phrases
   that are one word shorter pass the filter, since it can't be more frequent.
2. Each task counts the phrases that pass in a trie over word ids: its few
   upper levels lead to hash tables, and a table that grows too large is split
   by the next word. When the trie is full, its largest tables leave as sorted
   runs. Spark merges the runs of all tasks, dealt by the first two words.
3. The frequent phrases are joined with the counts of their parts and of the
   longer phrases around them, and each language's best are ranked.

The filters only save work: when very many phrases are frequent they fill up and
let more through to the exact count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filing_triage.llm import tokens as T
from filing_triage.llm.hash_filter import HashFilter, build_filter
from filing_triage.llm.stage import groups, stored

#: Lengths of phrases that are counted by hash in one pass over the texts.
PASSES = ((1, 2), (3,), (4,))
WORDS = PASSES[-1][-1]
#: Occurrences from which a phrase is a candidate.
LEAST = 30
TOP = 2000
#: Percent of a phrase's occurrences from which a longer one around it replaces it.
WITHIN = 80
SCALE = 2_000_000
#: Marks that end a piece of text, besides line ends; a phrase never crosses them.
MARKS = b".,;:!?\n\v\f\r"
#: Phrases that a task's trie holds, phrases of a table that is split, and hashes counted at a time.
TRIE_SIZE, TABLE_SIZE, HASHES = 1_000_000, 20_000, 1 << 21

_WORD = np.ones(256, bool)
_WORD[list(MARKS + b" \t")] = False
_MARK = ~_WORD
_MARK[[9, 32]] = False
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


class _Words:
    """The words of a block, their hashes, and how many of them follow each other without a mark."""

    def __init__(self, block: T.Block):
        self.starts, self.ends, firsts = T.words(block, _WORD)
        self.data = _FOLD[block.data]
        self.hashes = T.Spans(block.data, T.FOLDED).hashes(self.starts, self.ends)
        marks = np.concatenate([[0], np.cumsum(_MARK[block.data])])
        self.joined = marks[self.starts[1:]] == marks[self.ends[:-1]]
        cuts = firsts[1:-1]
        self.joined[cuts[(cuts > 0) & (cuts < len(self.starts))] - 1] = False


def _phrases(words: _Words, filters: dict[int, HashFilter], lengths: tuple[int, ...]
             ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length, the places and hashes of phrases that may be frequent."""
    going = np.ones(len(words.hashes), bool)
    for n in range(1, lengths[-1] + 1):
        if n > 1:
            going = going[:-1] & going[1:]
        if n == 2:
            going &= words.joined
        places = np.flatnonzero(going)
        hashes = T.grams(words.hashes, n)[places]
        if n in filters:
            passed = filters[n].has(hashes)
            going[places[~passed]] = False
            places, hashes = places[passed], hashes[passed]
        if n in lengths:
            yield n, places, hashes


def _count_hashes(filters: dict[int, HashFilter], lengths: tuple[int, ...]) -> Callable:
    def counts(held: list[np.ndarray]) -> pa.RecordBatch:
        keys, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.record_batch([pa.array(T.signed(keys)), pa.array(n)], names=["hash", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for block in T.blocks(batch.column(0), 1 << 20):
                for _, _, hashes in _phrases(_Words(block), filters, lengths):
                    held.append(hashes)
                    size += len(hashes)
                if size > HASHES:
                    yield counts(held)
                    held, size = [], 0
        if size:
            yield counts(held)

    return count


def _frequent(texts: DataFrame, least: int) -> dict[int, HashFilter]:
    """For each length of phrases, a filter that all frequent ones pass."""
    filters: dict[int, HashFilter] = {}
    for lengths in PASSES:
        often = stored(texts.select("text").mapInArrow(_count_hashes(dict(filters), lengths), "hash long, n long")
                       .groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("hash"),
                       "frequent_hashes")
        filters |= dict.fromkeys(lengths, build_filter(often))
    return filters


class PhraseTrie:
    """Counts of phrases, each given as the four-byte ids of its words.

    ``tables`` maps the beginning of a phrase to a table of all phrases with
    it. A table above ``TABLE_SIZE`` is split by the next word, and its
    beginning becomes an inner node.
    """

    def __init__(self) -> None:
        self.tables: dict[bytes, dict[bytes, int]] = {}
        self.inner: set[bytes] = set()
        self.size = 0

    def add(self, phrase: bytes, n: int) -> None:
        begin = 4
        while phrase[:begin] in self.inner and begin < len(phrase):
            begin += 4
        table = self.tables.setdefault(phrase[:begin], {})
        if phrase in table:
            table[phrase] += n
            return
        table[phrase] = n
        self.size += 1
        if len(table) > TABLE_SIZE and begin < 4 * WORDS and phrase[:begin] not in self.inner:
            self.inner.add(phrase[:begin])
            for other, m in self.tables.pop(phrase[:begin]).items():
                self.tables.setdefault(other[:begin + 4], {})[other] = m

    def spill(self, keep: int) -> Iterator[tuple[bytes, int]]:
        """Take out the largest tables, each in order, until at most ``keep`` phrases are left."""
        for begin in sorted(self.tables, key=lambda b: len(self.tables[b]), reverse=True):
            if self.size <= keep:
                break
            table = self.tables.pop(begin)
            self.size -= len(table)
            yield from sorted(table.items())


def _number(words: _Words, text: bytes, places: np.ndarray, hashes: np.ndarray, ids: dict[bytes, int]) -> bytes:
    """Four-byte ids of a block's words; those that are not frequent have none."""
    _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    spans = zip(words.starts[places[first]].tolist(), words.ends[places[first]].tolist())
    numbers = np.zeros(len(words.hashes), ">u4")
    numbers[places] = np.array([ids.setdefault(text[a:z], len(ids)) for a, z in spans], ">u4")[which]
    return numbers.tobytes()


def _count_phrases(filters: dict[int, HashFilter]) -> Callable:
    """Counts, as sorted runs, of all phrases that may be frequent."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[str, PhraseTrie] = {}
        ids: dict[bytes, int] = {}

        def runs(keep: int) -> Iterator[pa.RecordBatch]:
            names = list(ids)
            for lang, trie in tries.items():
                found = list(trie.spill(keep))
                texts = [b" ".join([names[i] for i in np.frombuffer(p, ">u4").tolist()]) for p, _ in found]
                yield pa.record_batch([pa.array([lang] * len(found), pa.string()), pa.array(texts, pa.binary()),
                                       pa.array([n for _, n in found], pa.int64())], names=["lang", "phrase", "n"])

        for batch in batches:
            langs = batch.column(0)
            for lang in langs.unique().to_pylist():
                trie = tries.setdefault(lang, PhraseTrie())
                for block in T.blocks(batch.filter(pc.equal(langs, lang)).column(1), 1 << 20):
                    words = _Words(block)
                    yield pa.record_batch([pa.array([lang]), pa.array([b""]), pa.array([len(words.starts)])],
                                          names=["lang", "phrase", "n"])
                    for n, places, hashes in _phrases(words, filters, tuple(range(1, WORDS + 1))):
                        if n == 1:
                            keys = _number(words, words.data.tobytes(), places, hashes, ids)
                        _, first, times = np.unique(hashes, return_index=True, return_counts=True)
                        for at, m in zip((4 * places[first]).tolist(), times.tolist()):
                            trie.add(keys[at:at + 4 * n], m)
                if sum(t.size for t in tries.values()) > TRIE_SIZE:
                    yield from runs(TRIE_SIZE // 2 // len(tries))
                if len(ids) > TRIE_SIZE:
                    yield from runs(0)
                    ids.clear()
        yield from runs(0)

    return count


def count_phrases(docs: DataFrame, lang: str = "lang", text: str = "text", least: int = LEAST) -> DataFrame:
    """(lang, phrase, n): all phrases of up to four words with at least ``least`` occurrences.

    Words are in lower case and joined by single spaces. The row with an empty
    phrase has the number of all words of the language.
    """
    texts = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.col(text).alias("text"))
    count = _count_phrases(_frequent(texts, least))
    runs = (texts.mapInArrow(count, "lang string, phrase binary, n long")
            .select("lang", F.col("phrase").cast("string").alias("phrase"), "n")
            .withColumn("prefix", F.substring_index("phrase", " ", 2)))
    return (runs.repartition("lang", "prefix").groupBy("lang", "prefix", "phrase").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= least) | (F.col("phrase") == "")).drop("prefix"))


def _exact(count: str) -> Column:
    """A count whose products don't overflow."""
    return F.col(count).cast("decimal(20,0)")


def _scores(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Each phrase with its lowest-scoring cut: l and r are the counts of the two parts."""
    k, size = F.col("k"), F.size("words")
    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    halves = cuts.select("lang", "phrase", "a", "k", F.explode(F.array(
        F.struct(F.lit(True).alias("left"), F.array_join(F.slice("words", 1, k), " ").alias("part")),
        F.struct(F.lit(False).alias("left"), F.array_join(F.slice("words", k + 1, size - k), " ").alias("part")),
    )).alias("_half")).select("lang", "phrase", "a", "k", "_half.*")
    known = counts.select("lang", F.col("phrase").alias("part"), "n")
    scored = (halves.join(known, ["lang", "part"]).groupBy("lang", "phrase", "a", "k")
              .agg(F.max(F.when(F.col("left"), F.col("n"))).alias("l"),
                   F.max(F.when(~F.col("left"), F.col("n"))).alias("r"))
              .withColumn("whole", _exact("l") + _exact("r")).withColumn("scaled", _exact("a") * SCALE)
              .withColumn("score", F.expr("scaled div whole")))
    return (scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("_best"))
            .select("lang", "phrase", "a", "_best.l", "_best.r", "_best.score"))


def _replaced(phrases: DataFrame) -> DataFrame:
    """Phrases that mostly stand inside one longer phrase."""
    size = F.size("words")
    begins = phrases.where(size > 2).select("lang", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("at"))
    inner = begins.select("lang", "a", F.explode(F.transform(
        F.sequence(F.lit(2), F.least(size - F.col("at") + 1, size - 1)),
        lambda n: F.array_join(F.slice("words", F.col("at"), n), " "))).alias("phrase"))
    return (inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
            .join(phrases.select("lang", "phrase", "a"), ["lang", "phrase"])
            .where(100 * _exact("longer") >= WITHIN * _exact("a")).select("lang", "phrase"))


def find_collocations(docs: DataFrame, lang: str = "lang", text: str = "text", least: int = LEAST,
                      top: int = TOP) -> DataFrame:
    """Each language's best phrases of two to four words that occur at least ``least`` times.

    A phrase is scored at the cut into two parts that suits it least: its
    count over the mean of the parts' counts, in millionths. One that mostly stands
    inside a longer phrase is left to that. Returns lang, rank, phrase, a (its
    count), l and r (those of the parts), n (words of the language) and score;
    ties go to the larger count, then to the phrase in byte order. A NULL
    text has no words, and a NULL language counts as ``und``.
    """
    counts = stored(count_phrases(docs, lang, text, least), "phrase_counts")
    phrases = (counts.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
               .where(F.size("words") > 1))
    found = _scores(phrases, counts).join(_replaced(phrases), ["lang", "phrase"], "left_anti")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # Each part of a language gives its best first, so no task ranks all its phrases.
    part = F.pmod(F.xxhash64("phrase"), F.lit(groups(docs.sparkSession)))
    best = (found.withColumn("part", part)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
            .where(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
            .where(F.col("rank") <= top))
    sizes = counts.where("phrase = ''").select("lang", "n")
    return best.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
