"""Each stage of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import random
import uuid

import pytest

import corpus_pipeline
from filing_triage.session import shared_folder

STAGES = dict(corpus_pipeline.STAGES)
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(seed: int, n: int = 60) -> str:
    chance = random.Random(seed)
    return " ".join("".join(chance.choices("abcdefghé", k=chance.randint(2, 8))) for _ in range(n))


def _documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], SCHEMA)


def test_toxic_documents_go(spark):
    # Invented insults among invented words.
    texts = {i: _prose(i) + (" you snorfle!" if i % 4 == 0 else ".") for i in range(300)}
    folder = f"{shared_folder(spark)}/tests/{uuid.uuid4().hex}"
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in texts], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    got = STAGES["toxicity"](spark, _documents(spark, [*texts.items(), (900, None), (901, "")]), folder)
    assert {r.doc_id for r in got.collect()} == {i for i in texts if i % 4} | {900, 901}


def test_one_text_of_each_group_stays_whatever_its_id(spark):
    a, b, c = _prose(1), _prose(2), _prose(3)
    rows = [(1, a), (2, b), (3, a), (3, b + " more"), (4, c), (4, c), (None, a), (None, _prose(4)), (5, None), (6, "")]
    got = STAGES["near_duplicates"](spark, _documents(spark, rows), "")
    assert got.schema == _documents(spark, []).schema
    kept = sorted(((r.doc_id, r.text) for r in got.collect()), key=str)
    assert kept == sorted([(1, a), (2, b), (4, c), (None, _prose(4)), (5, None), (6, "")], key=str)


def test_cut_passages_leave_whole_characters(spark):
    shared = "é" * 40
    rows = [(1, _prose(1) + shared), (2, "� kept è" + shared[:30] + "à"), (3, shared), (4, None)]
    got = {r.doc_id: r for r in STAGES["repeated_passages"](spark, _documents(spark, rows), "").collect()}
    assert {i: r.text for i, r in got.items()} == {1: rows[0][1], 2: "� kept èà", 4: None}
    assert got[2].n_chars == len("� kept èà")


def test_documents_with_benchmark_text_go(spark):
    folder = f"{shared_folder(spark)}/tests/{uuid.uuid4().hex}"
    spark.createDataFrame([(1, _prose(5, 12))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    rows = [(1, _prose(1)), (2, _prose(2) + "\n" + _prose(5, 12)), (3, None)]
    got = STAGES["benchmark_text"](spark, _documents(spark, rows), folder)
    assert {r.doc_id for r in got.collect()} == {1, 3}


def test_sources_are_mixed(spark):
    rows = [(i, "w " * 10) for i in range(100)]
    assert STAGES["source_mix"](spark, _documents(spark, rows), "").count() == 150


@pytest.mark.parametrize("stage", ["near_duplicates", "repeated_passages", "source_mix"])
def test_no_documents(spark, stage):
    assert STAGES[stage](spark, _documents(spark, []), "").collect() == []
