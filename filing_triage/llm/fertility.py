"""Quality rules on how well a public tokenizer's vocabulary fits a text.

Ordinary text falls into long, varied tokens. Strings of symbols, shouted or
broken text fall into short ones, text in a broken encoding into single
bytes, and lists of the same words into few different ones. For each text the
rules measure characters per token, the share of tokens that are fragments of
a character, and the entropy of its tokens as a share of what its length
allows. A text is rejected if a measure lies outside the band that documents
of its language fill: the middle half of them, widened on either side by
``WIDTH`` times its own width. The bands come from all documents that pass
the base rules. The fewer documents a language has, the more its band leans
towards that of all documents in the same script, and that in turn towards
the band of all.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filing_triage.llm import tokens as T
from filing_triage.llm.stage import stored

WIDTH = 3.0
#: Documents as which the wider group counts when a band is drawn.
WIDER_DOCS = 100
#: Bands of more languages and scripts than this are joined by a shuffle.
BROADCAST_BANDS = 100_000
MIN_WORDS = 20
REPEAT_WORDS = 8
MAX_REPEATED_PERCENT = 30
MEASURES = ("chars_per_token", "fragment_share", "token_entropy")

#: How the vocabulary's makers split text before looking for tokens.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
#: Scripts by the first byte of their characters in UTF-8; a text has that of most of its letters.
SCRIPTS = {"latin": [(0x41, 0x5B), (0x61, 0x7B), (0xC3, 0xCA)], "greek": [(0xCD, 0xD0)], "cyrillic": [(0xD0, 0xD5)],
           "semitic": [(0xD6, 0xDD)], "indic": [(0xE0, 0xE2)], "east_asian": [(0xE3, 0xEE)], "other": [(0xEF, 0x100)]}
_SCRIPT = np.zeros((len(SCRIPTS), 256), bool)
for _row, _ranges in zip(_SCRIPT, SCRIPTS.values()):
    for _lo, _hi in _ranges:
        _row[_lo:_hi] = True
_COLUMNS = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
            "n_repeat_words": "long", "script": "string", **{m: "double" for m in MEASURES}}


@functools.lru_cache(maxsize=1)
def _encoding(ranks_file: bytes):
    """The tokenizer, and which of its tokens aren't whole characters."""
    import tiktoken

    ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks_file.splitlines() if line)}
    fragment = np.zeros(max(ranks.values()) + 1, bool)
    for token, rank in ranks.items():
        fragment[rank] = (token[0] & 0xC0) == 0x80 or token.decode("utf-8", "ignore").encode() != token
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), fragment


def _token_measures(text: str, encoding, fragment: np.ndarray) -> tuple[float, float, float]:
    tokens = np.array(encoding.encode_ordinary(text), np.int64)
    n = len(tokens)
    if n == 0:
        return 0.0, 0.0, 0.0
    times = np.bincount(tokens)
    times = times[times > 0] / n
    entropy = -(times * np.log2(times)).sum() / np.log2(n) if n > 1 else 1.0
    return len(text) / n, float(fragment[tokens].mean()), float(entropy)


def _repeated_lines(text: bytes) -> int:
    seen, repeats = set(), 0
    for line in text.split(b"\n"):
        if line in seen:
            repeats += 1
        elif line.strip(b" \t\n\v\f\r"):
            seen.add(line)
    return repeats


def _repeated_words(words: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Words of each text inside a window of ``REPEAT_WORDS`` words that it has twice or more."""
    starts = np.flatnonzero(T.whole_grams(firsts, REPEAT_WORDS))
    owner = T.owners(firsts)
    windows = T.mix(T.grams(words, REPEAT_WORDS)[starts] + T.mix(owner[starts].astype(T.U64)))
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    again = starts[times[which] > 1]
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, again, 1)
    np.add.at(change, again + REPEAT_WORDS, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(change[:-1]) > 0)])
    return covered[firsts[1:]] - covered[firsts[:-1]]


def measure_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc`` (all columns of ``docs`` but the text) and the measures of each text.

    ``ranks_path`` is a vocabulary file of lines ``base64-token rank``, read on
    the driver and sent to the executors; its size doesn't depend on the data.
    """
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, fragment = _encoding(ranks.value)
        for batch in batches:
            for block in T.blocks(batch.column(1)):
                starts, ends, firsts = T.words(block, T.SPACED)
                words = T.Spans(block.data).hashes(starts, ends)
                counts = [np.concatenate([[0], np.cumsum(x)]) for x in (
                    T.SPACED[block.data] & ((block.data & 0xC0) != 0x80), _SYMBOL[block.data])]
                chars, symbols = (c[block.offsets[1:]] - c[block.offsets[:-1]] for c in counts)
                letters = np.stack([np.diff(np.searchsorted(np.flatnonzero(s[block.data]), block.offsets))
                                    for s in _SCRIPT])
                script = np.array(list(SCRIPTS))[letters.argmax(0)]
                texts = [block.data[a:z].tobytes() for a, z in zip(block.offsets[:-1], block.offsets[1:])]
                tokens = [_token_measures(t.decode("utf-8", "replace"), encoding, fragment) for t in texts]
                yield pa.record_batch(
                    [batch.column(0).slice(block.lo, block.hi - block.lo), pa.array(np.diff(firsts)),
                     pa.array(chars), pa.array(symbols), pa.array([_repeated_lines(t) for t in texts], pa.int64()),
                     pa.array(_repeated_words(words, firsts)), pa.array(script, pa.string()), *[pa.array(m, pa.float64()) for m in zip(*tokens)]],
                    names=["doc", *_COLUMNS])

    kinds = ", ".join(f"{name} {kind}" for name, kind in _COLUMNS.items())
    return docs.mapInArrow(measure, f"doc {docs.schema['doc'].dataType.simpleString()}, {kinds}")


def _bands(sound: DataFrame) -> DataFrame:
    """(_group, _band): quartiles of the measures for each language and script."""
    sizes = F.count(F.lit(1)).alias("_n")
    quartiles = F.struct(*[F.percentile_approx(m, [0.25, 0.75], 1000).cast("array<double>").alias(m) for m in MEASURES])

    def blended(own: str, wider: str) -> Column:
        """The band of a group, in which the wider group counts as ``WIDER_DOCS`` documents."""
        return F.struct(*[F.transform(F.arrays_zip(F.col(own)[m].alias("a"), F.col(wider)[m].alias("b")), lambda q: (
            (q["a"] * F.col("_n") + q["b"] * WIDER_DOCS) / (F.col("_n") + WIDER_DOCS))).alias(m) for m in MEASURES])

    everyone = sound.agg(quartiles.alias("_all"))
    scripts = (sound.groupBy("script").agg(sizes, quartiles.alias("_own")).join(everyone)
               .select("script", blended("_own", "_all").alias("_wider")))
    groups = sound.groupBy(F.coalesce("language", F.lit("")).alias("language"), "script").agg(
        sizes, quartiles.alias("_own"))
    return stored(groups.join(scripts, "script").select(
        F.struct("language", "script").alias("_group"), blended("_own", "_wider").alias("_band")), "fertility_bands")


def judge_quality(docs: DataFrame, ranks_path: str, doc_id: str = "doc_id", text: str = "text",
                  language: str = "lang") -> DataFrame:
    """Measures and verdict of every row of ``docs``.

    Returns doc_id, the base counts (n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words), base_failed (under 20 words, or over 30% of
    them in repeated windows), kept and the tokenizer measures. A NULL or
    empty text has no words and fails. Documents without a language form a
    group of their own.
    """
    measured = stored(measure_texts(
        docs.select(F.struct(F.col(doc_id).alias("doc_id"), F.col(language).cast("string").alias("language"))
                    .alias("doc"), F.col(text).alias("text")), ranks_path)
        .select("doc.*", *_COLUMNS), "fertility_measures")
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    measured = measured.withColumn("base_failed", failed)

    bands = _bands(measured.where(~F.col("base_failed")))
    bands = F.broadcast(bands) if bands.count() <= BROADCAST_BANDS else bands

    def fits(m: str) -> Column:
        low, high = (F.coalesce(F.col("_band")[m][i], F.lit(0.0)) for i in (0, 1))
        # Bands of a measure that hardly varies keep a width of a fiftieth.
        slack = WIDTH * F.greatest(high - low, F.lit(0.02))
        return F.col(m).between(low - slack, high + slack)

    key = F.struct(F.coalesce("language", F.lit("")).alias("language"), "script")
    judged = measured.withColumn("_group", key).join(bands, "_group", "left")
    kept = ~F.col("base_failed")
    for m in MEASURES:
        kept = kept & fits(m)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", kept.alias("kept"), *MEASURES)
