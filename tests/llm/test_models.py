"""Learned jobs: accuracy on texts held out from learning, and odd rows."""

from __future__ import annotations

import collections
import os
import random
import re

from pyspark.sql import functions as F

from filing_triage.llm import fertility, language, licences, queries, toxicity
from tests.llm import rows as R

ODD = [(1, None), (2, ""), (3, "123 !?"), (None, "the"), (5, "ж" * 40), (6, "word " * 50_000), (6, "word")]


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    got = queries.document_languages(spark, sf001).where("held_out").join(docs, "doc_id")
    assert got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    known = language.learn_languages(docs, "doc_id", "text", "lang")
    odd = {(r.doc_id, r.lang_pred) for r in language.identify_languages(R.documents(spark, ODD), known).collect()}
    assert {(1, "und"), (2, "und"), (3, "und")} <= odd and (5, "und") not in odd


def test_languages_without_examples(spark):
    known = language.learn_languages(R.documents(spark, []), "doc_id", "text", "lang")
    got = language.identify_languages(R.documents(spark, ODD), known).collect()
    assert {(r.lang_pred, r.score) for r in got} == {("und", 0.0)}


def test_toxicity_learns_a_lexicon(spark):
    # Invented insults among invented words.
    rows = [(i, " ".join(f"w{(i * j) % 97}" for j in range(1, 30)) + (" you snorfle!" if i % 4 == 0 else " ok."),
             int(i % 4 == 0)) for i in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(labelled, "doc_id", "text", "toxic")
    new = R.documents(spark, [(1, "w5 w6 SNORFLE w7"), (2, "w5 w6 w7"), *[(9, t) for _, t in ODD]])
    got = [(r.doc.doc_id, r.predicted) for r in toxicity.score_toxicity(new, model).collect()]
    assert got[0] == (1, 1) and {p for _, p in got[1:]} == {0} and len(got) == 2 + len(ODD)


def test_toxicity_without_labels(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(empty, "doc_id", "text", "toxic")
    assert {r.score for r in toxicity.score_toxicity(R.documents(spark, ODD), model).collect()} == {0.0}


def test_licence_notices(spark, sf001):
    known = licences.learn_licences(spark.read.parquet(f"{sf001}/documents.parquet"))
    texts = [(10, "Some prose.\nReleased under the MIT License.\nMore."), (11, "No notice here at all."),
             (12, "This program is free software: you can redistribute it and/or modify it under the terms of "
                  "the GNU General Public License"), *ODD]
    got = {r.doc_id: r.licence for r in licences.find_licences(R.documents(spark, texts), known).collect()}
    assert (got[10], got[11], got[12], got[1], got[2]) == ("mit", None, "gpl", None, None)


def test_licence_notices_inside_long_lines(spark, sf001):
    known = licences.learn_licences(spark.read.parquet(f"{sf001}/documents.parquet"))
    prose = "The river ran high that spring and nobody in the village had seen such a flood before. "
    grant = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
             'associated documentation files (the "Software"), to deal in the Software without restriction, including '
             "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
             "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to "
             "the following conditions:")
    texts = [(1, grant), (2, prose + "Released under the MIT License."), (3, prose * 50 + grant + prose * 50),
             (4, prose + "Released under the MIT License. " + prose + "Licensed under CC BY-NC 4.0. " + prose),
             (5, prose * 3 + "The talks are subject to the following conditions: nobody may shout."),
             (6, prose + "Licensed under the Snorfle Terms. " + prose)]
    got = {r.doc_id: r.licences for r in licences.find_licences(R.documents(spark, texts), known).collect()}
    assert got == {1: ["mit"], 2: ["mit"], 3: ["mit"], 4: ["cc-by-nc", "mit"], 5: [], 6: ["unknown"]}


def test_relatives_of_known_licences(spark, sf001):
    known = licences.learn_licences(spark.read.parquet(f"{sf001}/documents.parquet"))
    program = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
               "as published by the Free Software Foundation, either version 3 of the License.")
    cases = {
        program.format("Lesser General Public License"): "lgpl",
        program.format("Affero General Public License"): "agpl",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all "
        "copies.": "isc",
        "Licensed under CC BY-ND 4.0.": "cc-by-nd", "Released under CC0 1.0.": "cc0",
        "SPDX-License-Identifier: MIT": "mit", "SPDX-License-Identifier: Apache-2.0": "apache",
        "Licensed under CC BY 3.0.": "cc-by",
        # Licences without notices of their own here.
        program.format("Free Documentation License"): "unknown", "Licensed under CC BY-NC-ND 4.0.": "unknown",
        "SPDX-License-Identifier: EPL-2.0": "unknown",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International "
        "License.": "unknown"}
    prose = "The river ran high that spring and nobody had seen such a flood. "
    rows = [(i, lead + text) for i, (lead, text) in enumerate((lead, text) for lead in ("", prose) for text in cases)]
    got = {r.doc_id: r.licence for r in licences.find_licences(R.documents(spark, rows), known).collect()}
    assert {rows[i][1]: licence for i, licence in got.items()} == {
        lead + text: licence for lead in ("", prose) for text, licence in cases.items()}
    assert 0.2 < known.part < 0.6


def test_background_lines_come_from_whole_texts(spark):
    long = "word " * 1000
    docs = R.documents(spark, [(1, "\n".join([*(f"line {i}" for i in range(100)), long])), (2, None)])
    assert set(licences.background(docs, "doc_id", "text", 1000)) == {long, *(f"line {i}" for i in range(100))}
    some = licences.background(docs, "doc_id", "text", 30)
    assert len(some) == 30 and not set(some) <= {f"line {i}" for i in range(20)}


def test_quality_counts_and_verdicts(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    line = "the quick brown fox jumps over the lazy dog near a quiet river bank today "
    prose = [(100 + i, " ".join(sorted((line * 3).split(), key=lambda w: (len(w) * i % 11, w))))
             for i in range(150)]
    texts = [*prose, (7, "a# b\na# b\n \n\n<c>"), (8, "#$%&* " * 3 + " ".join(f"{i}#$*%" for i in range(60)))]
    got = {r.doc_id: r for r in fertility.judge_quality(R.documents(spark, texts + ODD), ranks).collect()}
    r = got[7]
    assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (5, 9, 4, 1, 0)
    assert r.base_failed and not r.kept and not got[8].kept and not got[1].kept
    assert fertility.judge_quality(R.documents(spark, []), ranks).collect() == []


def _base(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = R.SPACED.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = collections.Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if R.SPACED.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def test_quality_counts_match_brute_force(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    chance = random.Random(2)
    texts = [(i, "".join(chance.choice(["a", "bé", "c#", "<ж>"]) + chance.choice([" ", " ", "\n", "\t\n\n"])
                         for _ in range(chance.randint(0, 60)))) for i in range(200)]
    texts += [(300, "one two three four five six seven eight " * 3), (301, None), (302, "x\n \n \nx\ny")]
    got = {r.doc_id: r for r in fertility.judge_quality(R.documents(spark, texts), ranks).collect()}
    assert {i: tuple(r)[1:6] for i, r in got.items()} == {i: _base(t) for i, t in texts}
    assert all(r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words) for r in got.values())


def test_few_documents_lean_on_their_script(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    chance = random.Random(3)

    def prose(letters: str) -> str:
        words = ["".join(chance.choices(letters, k=chance.randint(2, 7))) for _ in range(40)]
        return " ".join(chance.choices(words, k=80))

    rows = [(i, prose("abcdefgh"), "en", "web") for i in range(300)]
    rows += [(1000 + i, prose("абвгдежз"), "ru", "web") for i in range(120)]
    rows += [(2000 + i, prose("абвгдежз"), "bg", "web") for i in range(3)]
    kept = [r.doc_id for r in fertility.judge_quality(R.documents(spark, rows), ranks).where("kept").collect()]
    assert len(kept) > 400 and {2000, 2001, 2002} <= set(kept)


def test_toxic_words_count_with_few_labels(spark):
    # Invented insults among invented words.
    rows = [(i, " ".join(f"w{(i * j) % 97}" for j in range(1, 30)) + (" you snorfle!" if i % 8 == 0 else " ok."),
             int(i % 8 == 0)) for i in range(64)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    hashes = toxicity.learn_lexicon(labelled)
    word = toxicity.T.Spans(toxicity.np.frombuffer(b"snorfle", "u1"), toxicity.T.FOLDED).hashes(
        toxicity.np.array([0]), toxicity.np.array([7])) | toxicity.T.U64(1)
    assert word[0] in hashes and len(hashes) < 40


def test_no_documents(spark):
    none = R.documents(spark, [])
    assert language.identify_languages(none, language.learn_languages(none, "doc_id", "text", "lang")).count() == 0
    assert toxicity.score_toxicity(none, toxicity.Toxicity(toxicity.np.zeros(0, "u8"), None, None)).count() == 0
    assert licences.find_licences(none, licences.learn_licences(R.documents(spark, [(1, "Some prose.")]))).count() == 0
