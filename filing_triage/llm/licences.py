"""Find licence notices in documents and name their family.

Every line of a text is a paragraph. Notices are looked for in whole paragraphs
and in stretches of them, since one may stand in the middle of a long line: a
stretch is as long as most of its word triples are those of one family's
notices. A logistic regression over hashed word pairs and words gives each the
probability of every family or of none. It learns from pieces of the families'
notices and from paragraphs of the corpus, and a family is accepted from the
probability that nearly all unseen pieces of its notices reach. What looks like
a notice without reaching it is ``unknown``. An accepted family is confirmed by
comparison: the word triples must be those of the family's notices, and so must
the words that follow a licence's name. A stretch that names no licence must
hold a larger part of one notice than any family's notices hold of another's,
which is measured with each family held out in turn. So a relative of a known
licence is ``unknown`` rather than taken for it.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filing_triage.llm import tokens as T

#: The notices of common licence families, whole, by paragraph, and their usual short forms.
NOTICES = {
    "agpl": [
        "Licensed under the GNU Affero General Public License, version 3.", "SPDX-License-Identifier: AGPL-3.0-only",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, "
        "or (at your option) any later version.",
        "You should have received a copy of the GNU Affero General Public License along with this program. If not, "
        "see gnu.org/licenses"],
    "apache": [
        "SPDX-License-Identifier: Apache-2.0",
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. "
        "See the License for the specific language governing permissions and limitations under the License."],
    "bsd": [
        "SPDX-License-Identifier: BSD-3-Clause", "Licensed under the BSD 2-Clause License.",
        "Released under the BSD License.", "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission.",
        "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS AND ANY EXPRESS OR IMPLIED "
        "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
        "PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR "
        "ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED "
        "TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) "
        "HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING "
        "NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE "
        "POSSIBILITY OF SUCH DAMAGE."],
    "cc-by": [
        "SPDX-License-Identifier: CC-BY-4.0", "SPDX-License-Identifier: CC-BY-SA-4.0",
        "Licensed under CC BY 4.0.", "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License. To view a "
        "copy of this license, visit creativecommons.org/licenses/by-sa/4.0"],
    "cc-by-nc": [
        "SPDX-License-Identifier: CC-BY-NC-4.0",
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License. To view "
        "a copy of this license, visit creativecommons.org/licenses/by-nc/4.0"],
    "cc-by-nd": [
        "Licensed under CC BY-ND 4.0.", "SPDX-License-Identifier: CC-BY-ND-4.0",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License. To view "
        "a copy of this license, visit creativecommons.org/licenses/by-nd/4.0"],
    "cc0": [
        "Released under CC0 1.0.", "Licensed under CC0 1.0 Universal.", "SPDX-License-Identifier: CC0-1.0",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
        "this work under CC0 1.0 Universal."],
    "gpl": [
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, "
        "or (at your option) any later version.",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
        "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License "
        "for more details.",
        "You should have received a copy of the GNU General Public License along with this program. If not, see "
        "gnu.org/licenses"],
    "isc": [
        "Released under the ISC License.", "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "lgpl": [
        "Licensed under the GNU Lesser General Public License, version 3.", "SPDX-License-Identifier: LGPL-3.0-only",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, "
        "or (at your option) any later version.",
        "You should have received a copy of the GNU Lesser General Public License along with this library. If not, "
        "see gnu.org/licenses"],
    "mit": [
        "SPDX-License-Identifier: MIT",
        "Released under the MIT License.", "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
        "THE SOFTWARE IS PROVIDED AS IS, WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED "
        "TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT "
        "SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN "
        "ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR "
        "OTHER DEALINGS IN THE SOFTWARE."],
    "mpl": [
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at mozilla.org/MPL/2.0",
        "Licensed under the Mozilla Public License 2.0."],
}
NONE, UNKNOWN = "none", "unknown"
#: Hash places of the features, a power of two.
PLACES = 1 << 14
#: Documents whose paragraphs show what is no notice, about.
BACKGROUND_DOCS = 500
#: Pieces made of each notice.
PIECES = 60
#: Part of a paragraph's word triples that must be its family's.
CONFIRMED = 0.5
#: Known triples from which a stretch of a line is a notice without naming a licence.
LONG = 6
#: Words that name a family, and words that speak of a licence.
NAMES = "agpl apache attribution bsd cc cc0 commons creative gnu gpl isc lgpl mit mozilla mpl nc noncommercial"
LICENSED = "licence licenced license licensed"


class Licences(NamedTuple):
    families: list[str]
    weights: np.ndarray
    bias: np.ndarray
    accept: np.ndarray
    #: Sorted hashes of each family's word triples.
    triples: list[np.ndarray]
    #: The same with all numbers alike, to compare what follows a licence's name.
    named: list[np.ndarray]
    #: The word triples of each notice, by family, and what part of one a stretch without a name must exceed.
    notices: list[list[np.ndarray]]
    part: float


def _paragraphs(block: T.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, where each paragraph's words begin, and the text of each paragraph."""
    breaks = np.flatnonzero(block.data == 10)
    edges = np.unique(np.concatenate([block.offsets, breaks]))
    starts, ends, _ = T.words(block, T.ALNUM)
    firsts = np.searchsorted(starts, edges)
    text = np.searchsorted(block.offsets, edges[:-1], side="right") - 1
    return T.Spans(block.data, T.FOLDED).hashes(starts, ends), firsts, text


def _word_hashes(text: str) -> np.ndarray:
    return _paragraphs(next(T.blocks(pa.array([text]))))[0]


_NUMBERS = np.sort(_word_hashes(" ".join(map(str, range(100)))))


def _numbers_alike(words: np.ndarray) -> np.ndarray:
    return np.where(np.isin(words, _NUMBERS), _NUMBERS[0], words)


def _held_out_part(notices: list[list[np.ndarray]], nameless: list[list[bool]]) -> float:
    """The largest part of a family's notice that a notice of another family holds without any name.

    Each family in turn plays the licence that nobody has learned.
    """
    return max(float(np.isin(known, unseen).mean())
               for i, family in enumerate(notices) for unseen, free in zip(family, nameless[i]) if free
               for j, others in enumerate(notices) if i != j for known in others)


def _features(words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash place of each word and of each pair with the next word of the paragraph (or -1)."""
    single = (words & T.U64(PLACES - 1)).astype(np.int64)
    pairs = np.full(len(words), -1)
    within = T.whole_grams(firsts, 2)
    pairs[:len(within)] = np.where(within, (T.grams(words, 2) & T.U64(PLACES - 1)).astype(np.int64), -1)
    return single, pairs


def _vector(text: str) -> SparseVector:
    block = next(T.blocks(pa.array([text.replace("\n", " ")])))
    words, firsts, _ = _paragraphs(block)
    single, pairs = _features(words, firsts)
    places, times = np.unique(np.concatenate([single, pairs[pairs >= 0]]), return_counts=True)
    return SparseVector(PLACES, places, times / max(1.0, np.sqrt(len(words))))


def _pieces(notice: str, chance: random.Random) -> list[str]:
    words = notice.split()
    found = [notice]
    for _ in range(PIECES):
        n = chance.randint(min(4, len(words)), len(words))
        at = chance.randint(0, len(words) - n)
        found.append(" ".join(words[at:at + n]))
    return found


def background(docs: DataFrame, doc_id: str, text: str, n_lines: int) -> list[str]:
    """Up to ``n_lines`` different lines, whole and from anywhere in ``BACKGROUND_DOCS`` documents."""
    lines = (docs.where(F.col(text).isNotNull()).orderBy(F.xxhash64(doc_id), text).limit(BACKGROUND_DOCS)
             .select(F.explode(F.split(text, "\n")).alias("line")).distinct())
    return [r.line for r in lines.orderBy(F.xxhash64("line"), "line").limit(n_lines).collect()]


def learn_licences(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   background_lines: int = 10_000) -> Licences:
    """Train on pieces of the notices and on a sample of the corpus's paragraphs.

    ``background_lines`` bounds how many paragraphs show what is no notice;
    they are drawn by hash from all lines of the sampled documents.
    """
    spark, chance = docs.sparkSession, random.Random(11)
    families = [*NOTICES, NONE]
    lines = background(docs, doc_id, text, background_lines)
    telling = re.compile("licen[sc]e|redistribut|permission|warrant|liab", re.IGNORECASE)
    pieces = [(families.index(f), p) for f, notices in NOTICES.items() for n in notices for p in _pieces(n, chance)]
    pieces += [(len(families) - 1, x) for x in lines if not telling.search(x)]
    chance.shuffle(pieces)
    vectors = [(float(k), _vector(p)) for k, p in pieces if p.strip()]
    model = LogisticRegression(maxIter=60, regParam=1e-4, family="multinomial").fit(
        spark.createDataFrame(vectors[len(vectors) // 5:], ["label", "features"]))
    weights = np.zeros((PLACES, len(families)))
    weights[:, :model.numClasses] = model.coefficientMatrix.toArray().T
    bias = np.full(len(families), -50.0)
    bias[:model.numClasses] = model.interceptVector.toArray()
    reached: list[list[float]] = [[] for _ in families]
    for label, vector in vectors[:len(vectors) // 5]:
        logits = vector.values @ weights[vector.indices] + bias
        odds = np.exp(logits - logits.max())
        reached[int(label)].append(float((odds / odds.sum())[int(label)]))
    accept = np.array([min(0.9, max(0.5, np.quantile(r, 0.05))) if r else 0.5 for r in reached])
    words = [[_word_hashes(n) for n in notices] for notices in NOTICES.values()]
    notices = [[np.unique(T.grams(w, 3)) for w in family] for family in words]
    named = [np.unique(np.concatenate([T.grams(_numbers_alike(w), 3) for w in family])) for family in words]
    names = _word_hashes(NAMES)
    part = _held_out_part(notices, [[not np.isin(w, names).any() for w in family] for family in words])
    return Licences(families, weights.astype(np.float32), bias, accept,
                    [np.unique(np.concatenate(family)) for family in notices], named, notices, part)


def _stretches(hits: np.ndarray) -> list[tuple[int, int, int]]:
    """Where most places are hits: begin, end and hits of each such stretch, as long as can be.

    A hit counts 1 and any other place -1; a stretch is one of the greatest sum, then
    one of the greatest sum in what is left, and so on, found in one pass.
    """
    found: list[tuple[int, int, int, int, int]] = []
    for i, at in enumerate(hits.tolist()):
        before, begin, first = 2 * i - at, at, i
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][0] >= before:
                j = found[j][4]
            if j < 0 or found[j][1] >= 2 * i - at + 1:
                break
            before, _, begin, first, _ = found[j]
            del found[j:]
        found.append((before, 2 * i - at + 1, begin, first, j))
    firsts = [f[3] for f in found] + [len(hits)]
    return [(f[2], int(hits[z - 1]) + 1, z - a) for f, a, z in zip(found, firsts[:-1], firsts[1:])]


class _Reader:
    """Judges the paragraphs of blocks of texts."""

    def __init__(self, known: Licences):
        self.families, weights, self.bias, self.accept, self.triples, self.named, self.parts, self.part = known
        self.weights = np.concatenate([weights, np.zeros((1, len(self.families)), np.float32)])
        self.every = np.unique(np.concatenate(self.triples))
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[self.every & T.U64(0xFFFF)] = True
        self.names, self.licensed = (_word_hashes(w) for w in (NAMES, LICENSED))

    def _odds(self, sums: np.ndarray, n: np.ndarray) -> np.ndarray:
        logits = sums / np.sqrt(n)[:, None] + self.bias
        odds = np.exp(logits - logits.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True)

    def _confirmed(self, family: int, words: np.ndarray, a: int, z: int, grams: np.ndarray) -> bool:
        """Whether the words from ``a`` to ``z`` are the family's own, not a relative's.

        What follows each licence's name must follow it in the family's
        notices too, unless it is the word licence. Without a name, enough
        of one notice must be there.
        """
        at = a + np.flatnonzero(np.isin(words[a:z], self.names))
        if not len(at):
            return any(np.isin(notice, grams).mean() > self.part for notice in self.parts[family])
        at = at[at + 2 < len(words)]
        at = at[~np.isin(words[at + 1], self.licensed)]
        follows = T.grams(_numbers_alike(words[at[:, None] + np.arange(3)].ravel()), 3)[::3]
        return bool(np.isin(follows, self.named[family]).all())

    def _whole(self, words: np.ndarray, grams: np.ndarray, odds: np.ndarray) -> str | None:
        """The family of a paragraph that is a notice from begin to end."""
        best = int(odds[:-1].argmax())
        alike = [np.isin(grams, t).mean() if len(grams) else 0.0 for t in self.triples]
        if (odds[best] >= self.accept[best] and alike[best] >= CONFIRMED
                and self._confirmed(best, words, 0, len(words), grams)):
            return self.families[best]
        return UNKNOWN if max(alike) > 0 else None

    def _inside(self, words: np.ndarray, single: np.ndarray, pairs: np.ndarray, grams: np.ndarray,
                hits: np.ndarray) -> Iterator[tuple[str, float]]:
        """The notices in stretches of a paragraph whose known triples are at ``hits``.

        Where stretches overlap, the one with the most known triples is judged.
        """
        found = []
        for family, triples in enumerate(self.triples):
            for a, z, n in _stretches(hits[np.isin(grams[hits], triples)]):
                z += 2
                own = words[a:z]
                named, licensed = np.isin(own, self.names).any(), np.isin(own, self.licensed).any()
                if n >= LONG or named or licensed:
                    sums = self.weights[single[a:z]].sum(0) + self.weights[pairs[a:z - 1]].sum(0)
                    odds = self._odds(sums[None], np.array([z - a]))[0]
                    sure = (odds[family] >= self.accept[family] and (n >= LONG or named)
                            and self._confirmed(family, words, a, z, grams[a:z - 2]))
                    found.append((n, float(odds[family]), a, z, family if sure else None, float(odds[-1])))
        taken = np.zeros(len(words), bool)
        for _, score, a, z, family, none in sorted(found, key=lambda f: f[:4], reverse=True):
            if not taken[a:z].any():
                taken[a:z] = True
                if family is not None:
                    yield self.families[family], score
                elif none < 0.5:
                    yield UNKNOWN, score

    def notices(self, block: T.Block) -> list[dict[str, float]]:
        """The families found in each text, with the probability of the surest notice."""
        words, firsts, owner = _paragraphs(block)
        found: list[dict[str, float]] = [{} for _ in range(block.hi - block.lo)]
        full = np.flatnonzero(np.diff(firsts) > 0)
        if not len(full):
            return found
        single, pairs = _features(words, firsts)
        begins, n = firsts[full], np.diff(firsts)[full]
        odds = self._odds(np.add.reduceat(self.weights[single] + self.weights[pairs], begins, axis=0), n)
        grams = T.grams(words, 3)
        hits = np.flatnonzero(self.maybe[grams & T.U64(0xFFFF)] & T.whole_grams(firsts, 3))
        hits = hits[np.isin(grams[hits], self.every)]
        cuts = np.searchsorted(hits, np.append(begins, len(words)))
        telling = np.isin(words[hits[:, None] + np.arange(3)], np.concatenate([self.names, self.licensed])).any(1)
        told = np.diff(np.concatenate([[0], np.cumsum(telling)])[cuts])
        for i in np.flatnonzero((np.diff(cuts) >= LONG) | (told > 0) | (odds[:, -1] < 0.5)):
            a, z = begins[i], begins[i] + n[i]
            inside = hits[cuts[i]:cuts[i + 1]] - a
            names = list(self._inside(words[a:z], single[a:z], pairs[a:z], grams[a:max(a, z - 2)], inside))
            if all(name == UNKNOWN for name, _ in names) and odds[i, -1] < 0.5:
                name = self._whole(words[a:z], grams[a:max(a, z - 2)], odds[i])
                names = [(name, float(odds[i, :-1].max()))] if name else []
            own = found[owner[full[i]]]
            for name, score in names:
                own[name] = max(own.get(name, 0.0), score)
        return found


def find_licences(docs: DataFrame, known: Licences, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The licence notices of every row of ``docs``.

    Returns doc_id, licence (the family of its surest notice, ``unknown`` for a
    notice of no known family, else NULL), score (that notice's probability) and
    licences (all families found, sorted). NULL and empty texts have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader(shared.value)
        for batch in batches:
            for block in T.blocks(batch.column(1)):
                found = reader.notices(block)
                surest = [max(f, key=lambda k: (k != UNKNOWN, f[k], k)) if f else None for f in found]
                yield pa.record_batch(
                    [batch.column(0).slice(block.lo, block.hi - block.lo), pa.array(surest, pa.string()),
                     pa.array([f[k] if k else None for f, k in zip(found, surest)], pa.float64()),
                     pa.array([sorted(f) for f in found], pa.list_(pa.string()))],
                    names=["doc_id", "licence", "score", "licences"])

    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(scan, "doc_id long, licence string, score double, licences array<string>"))
