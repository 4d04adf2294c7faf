"""Toxicity scores from gradient-boosted trees over a few dense features.

The lexicon is learned: of all words and word beginnings in labelled texts,
those that toxic texts use far more often than others. Features are its
density in a text, its density near second-person pronouns, and the rates of
capitals, exclamation and question marks, other punctuation and disguised
words (letters mixed with digits or symbols, or one letter drawn out). An
isotonic fit on labelled texts that the trees didn't see turns the trees'
scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filing_triage.llm import tokens as T
from filing_triage.llm.stage import stored

#: Labelled texts to learn from, about; the choice follows a hash of the id.
LEARN_DOCS = 60_000
#: Bytes of the word beginnings that are counted besides whole words.
STEMS = (4, 5, 6, 7, 8)
#: Entries of the lexicon, and how much evidence (log-likelihood ratio) each needs: with few
#: toxic texts, this share of what a word has that all of them and no others use.
LEXICON = 2000
LEAST_EVIDENCE, LEAST_SHARE = 30.0, 0.25
#: Words on either side of a pronoun that count as near it.
NEAR = 5
PRONOUNS = ("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos "
            "tú ti tus usted ustedes vosotros").split()
FEATURES = ("lexicon_density", "lexicon_hits", "lexicon_near_you", "capitals", "shouting", "punctuation",
            "disguised", "words")

_BYTE = {name: np.zeros(256, bool) for name in ("upper", "letter", "digit", "shout", "mark")}
_BYTE["upper"][65:91] = True
_BYTE["letter"][65:91] = _BYTE["letter"][97:123] = _BYTE["letter"][128:] = True
_BYTE["digit"][48:58] = True
_BYTE["shout"][list(b"!?")] = True
_BYTE["mark"][list(b"\"#$%&'()*+,-./:;<=>@[\\]^_`{|}~")] = True


class Toxicity(NamedTuple):
    lexicon: np.ndarray
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None


def _stems(spans: T.Spans, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Whole words and their beginnings: which words have one, and its hash."""
    everything = np.arange(len(starts))
    yield everything, spans.hashes(starts, ends) | T.U64(1)
    for n in STEMS:
        long = everything[ends - starts > n]
        yield long, spans.hashes(starts[long], starts[long] + n) & ~T.U64(1)


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts each stem occurs."""
    for batch in batches:
        toxic = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
        for block in T.blocks(batch.column(1)):
            starts, ends, firsts = T.words(block, T.ALNUM)
            spans, owner = T.Spans(block.data, T.FOLDED), T.owners(firsts)
            pairs = [np.stack([h, owner[at].astype(T.U64)]) for at, h in _stems(spans, starts, ends)]
            stems, texts = np.concatenate(pairs, axis=1)
            order = np.lexsort((texts, stems))
            stems, texts = stems[order], texts[order]
            new = np.ones(len(stems), bool)
            new[1:] = (stems[1:] != stems[:-1]) | (texts[1:] != texts[:-1])
            stems, label = stems[new], toxic[block.lo:block.hi][texts[new].astype(np.int64)]
            found, which = np.unique(stems, return_inverse=True)
            yield pa.record_batch([pa.array(T.signed(found)),
                                   pa.array(np.bincount(which, label, len(found)).astype(np.int64)),
                                   pa.array(np.bincount(which, 1 - label, len(found)).astype(np.int64))],
                                  names=["stem", "toxic", "other"])


def learn_lexicon(labelled: DataFrame) -> np.ndarray:
    """Sorted hashes of the stems that tell toxic texts (toxic, text) from others."""
    total = labelled.agg(F.count(F.lit(1)), F.sum("toxic")).first()
    if not total[0] or not total[1] or total[1] == total[0]:
        return np.zeros(0, T.U64)
    usual = total[1] / total[0]
    least = min(LEAST_EVIDENCE, LEAST_SHARE * 2 * total[1] * -np.log(usual))
    a, b = F.col("toxic"), F.col("other")

    def part(n, expected):
        return F.when(n > 0, n * F.log(n / ((a + b) * expected))).otherwise(0.0)

    counts = (labelled.select("toxic", "text").mapInArrow(_count_stems, "stem long, toxic long, other long")
              .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))
    evidence = 2 * (part(a, usual) + part(b, 1 - usual))
    rows = (counts.where(2 * a > a + b).withColumn("evidence", evidence).where(F.col("evidence") >= float(least))
            .orderBy(F.desc("evidence"), "stem").limit(LEXICON).toPandas())
    return np.sort(rows["stem"].to_numpy(np.int64).view(T.U64))


def _near(places: np.ndarray, n: int, firsts: np.ndarray) -> np.ndarray:
    """Words within ``NEAR`` words of the given ones; texts' borders are respected."""
    owner = T.owners(firsts)
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, np.maximum(places - NEAR, firsts[owner[places]]), 1)
    np.add.at(change, np.minimum(places + NEAR + 1, firsts[owner[places] + 1]), -1)
    return np.cumsum(change[:n]) > 0


def text_features(docs: DataFrame, lexicon: np.ndarray) -> DataFrame:
    """``doc`` and the features of each text (doc, text); all are 0 without words."""
    known = docs.sparkSession.sparkContext.broadcast(lexicon)
    you = "".join(PRONOUNS).encode()
    cuts = np.cumsum([0] + [len(p.encode()) for p in PRONOUNS])
    pronouns = T.Spans(np.frombuffer(you, np.uint8), T.FOLDED).hashes(cuts[:-1], cuts[1:])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in T.blocks(batch.column(1)):
                starts, ends, firsts = T.words(block, T.ALNUM)
                spans = T.Spans(block.data, T.FOLDED)
                hit = np.zeros(len(starts), bool)
                for at, h in _stems(spans, starts, ends):
                    if len(known.value):
                        place = np.minimum(np.searchsorted(known.value, h), len(known.value) - 1)
                        hit[at[known.value[place] == h]] = True
                said = np.flatnonzero(np.isin(spans.hashes(starts, ends), pronouns))
                near = hit & _near(said, len(starts), firsts)

                def share(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
                    total = np.concatenate([[0], np.cumsum(flags)])
                    return total[edges[1:]] - total[edges[:-1]]

                kinds = {k: v[block.data] for k, v in _BYTE.items()}
                letters = np.maximum(1, share(kinds["letter"], block.offsets))
                size = np.maximum(1, np.diff(block.offsets))
                words = np.diff(firsts)
                digits = np.concatenate([[0], np.cumsum(kinds["digit"])])
                alpha = np.concatenate([[0], np.cumsum(kinds["letter"])])
                drawn = np.zeros(len(block.data) + 1, np.int64)
                drawn[3:] = np.cumsum((block.data[2:] == block.data[1:-1]) & (block.data[1:-1] == block.data[:-2])
                                      & kinds["letter"][2:]) if len(block.data) > 2 else 0
                inner = np.maximum(starts, ends - 1)
                mixed = ((digits[inner] > digits[starts]) & (alpha[ends] > alpha[starts])) | (
                    drawn[ends] > drawn[np.minimum(starts + 2, ends)])
                n = np.maximum(1, words)
                hits = share(hit, firsts)
                yield pa.record_batch(
                    [batch.column(0).slice(block.lo, block.hi - block.lo)] + [pa.array(x.astype(float)) for x in (
                        hits / n, hits, share(near, firsts) / n, share(kinds["upper"], block.offsets) / letters,
                        share(kinds["shout"], block.offsets) / size, share(kinds["mark"], block.offsets) / size,
                        share(mixed, firsts) / n, np.log1p(words))], names=["doc", *FEATURES])

    kinds = ", ".join(f"{name} double" for name in FEATURES)
    return docs.select("doc", "text").mapInArrow(measure, f"doc {docs.schema['doc'].dataType.simpleString()}, {kinds}")


def _vectors(features: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(features)


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """About ``LEARN_DOCS`` documents (doc_id, text) with their label (doc_id, toxic).

    Ids are matched and chosen first, so that only the chosen texts are read
    on; the choice is bounded and can be sent to every executor. Where labels
    of one id differ, the highest counts.
    """
    known = (labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .join(docs.select("doc_id"), "doc_id", "left_semi"))
    known = stored(known, "toxicity_labels")
    return docs.select("doc_id", "text").join(F.broadcast(_chosen(known, "doc_id")), "doc_id")


def _chosen(rows: DataFrame, doc_id: str) -> DataFrame:
    """About ``LEARN_DOCS`` of the rows, by a hash of their id."""
    share = min(1.0, LEARN_DOCS / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(doc_id), F.lit(1_000_000)) < 1_000_000 * share)


def learn_toxicity(labelled: DataFrame, doc_id: str, text: str, toxic: str) -> Toxicity:
    """Learn from labelled texts (0 or 1), at most about ``LEARN_DOCS`` of them.

    Two halves each get their features from the lexicon of the other half, so
    the trees see the lexicon as it does on new texts. A fifth is kept for the
    calibration. Without texts of both labels every score is 0.
    """
    labelled = labelled.where(F.col(toxic).isin(0, 1) & F.col(text).isNotNull())
    rows = stored(_chosen(labelled, doc_id)
                  .select(F.col(toxic).cast("int").alias("toxic"), F.col(text).alias("text"),
                          F.pmod(F.xxhash64(F.lit("fold"), doc_id), F.lit(10)).cast("int").alias("fold")),
                  "toxicity_labelled")
    rows = rows.withColumn("doc", F.struct("toxic", "fold"))
    halves = [rows.where(F.col("fold") % 2 == i) for i in (0, 1)]
    seen = stored(text_features(halves[0], learn_lexicon(halves[1]))
                  .unionByName(text_features(halves[1], learn_lexicon(halves[0])))
                  .select("doc.*", *FEATURES), "toxicity_features")
    training, rest = (_vectors(seen.where(c)) for c in (F.col("fold") < 8, F.col("fold") >= 8))
    if training.select("toxic").distinct().count() < 2:
        return Toxicity(np.zeros(0, T.U64), None, None)
    trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=4, stepSize=0.2, seed=7).fit(training)
    scored = trees.transform(rest).select(F.col("toxic").cast("double"), _raw().alias("raw"))
    calibration = None
    if scored.select("toxic").distinct().count() == 2:
        calibration = IsotonicRegression(labelCol="toxic", featuresCol="raw").fit(scored)
    return Toxicity(learn_lexicon(rows), trees, calibration)


def _raw():
    return vector_to_array("probability")[1]


def score_toxicity(docs: DataFrame, model: Toxicity, text: str = "text") -> DataFrame:
    """Score every row of ``docs``.

    Returns doc (all its columns), score (probability of being toxic) and
    predicted (1 from a score of 0.5). Empty and NULL texts are scored like
    any text without toxic words.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(text).alias("text"))
    if model.trees is None:
        scored = rows.select("doc", F.lit(0.0).alias("score"))
    else:
        raw = model.trees.transform(_vectors(text_features(rows, model.lexicon))).withColumn("raw", _raw())
        if model.calibration is not None:
            fitted = model.calibration.setPredictionCol("fitted").transform(raw)
            # The isotonic steps decide; the trees' own score orders texts within a step.
            raw = fitted.withColumn("raw", 0.98 * F.col("fitted") + 0.02 * F.col("raw"))
        scored = raw.select("doc", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "raw")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
