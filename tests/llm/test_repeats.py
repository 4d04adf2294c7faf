"""Near-duplicates, repeated passages and benchmark text against brute force."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from filing_triage.llm import decontaminate, graph_dedup, groups, near_dedup, suffix_dedup
from tests.llm import rows as R


def test_near_duplicates_match_all_pairs(spark):
    docs = R.odd_texts()
    got = near_dedup.near_duplicates(R.documents(spark, docs)).collect()
    want = R.near_groups(docs)
    assert len(got) == len(docs)
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == want
    assert all(r.kept == (r.doc_id is None or r.doc_id == r.component_id) for r in got)
    sizes = {i: len(R.shingles(t)) for i, t in docs if i is not None}
    assert {r.doc_id: r.n_shingles for r in got if r.doc_id is not None} == sizes


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 1500)
    docs = R.odd_texts(8)
    got = near_dedup.near_duplicates(R.documents(spark, docs)).collect()
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == R.near_groups(docs)


def test_rows_of_a_large_bucket_grow_with_its_size(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 2000)

    def rows(n: int, strays: int) -> tuple[int, int]:
        members = (spark.range(n).withColumnRenamed("id", "doc_id")
                   .selectExpr("0 AS band", "7L AS value", "doc_id", "100L AS n_shingles",
                               f"int(ceil({n} * 100 / 1000)) AS parts"))
        # All but the strays are one group after the first pass.
        groups = spark.range(1, n - strays).selectExpr("id AS node", "0L AS component")
        return (near_dedup.within_blocks(members).count(), near_dedup.between_groups(members, groups).count())

    small, large = rows(4000, 0), rows(16000, 0)
    assert small[0] < 1.5 * 4000 and large[0] < 1.5 * 16000 and small[1] == large[1] == 0
    # Five strays fill one block: it meets each block of the others once.
    small, large = rows(4000, 5), rows(16000, 5)
    assert small[1] < 1.6 * 4000 and large[1] < 1.6 * 16000


def test_rows_of_one_id_count_as_one_document(spark):
    a, b = "a b c d e f g h", "p q r s t u v w"
    got = near_dedup.near_duplicates(R.documents(spark, [(1, a), (2, b), (3, a), (3, b), (3, b)])).collect()
    assert {r.component_id for r in got} == {1} and len(got) == 5


def test_passages_match_brute_force(spark):
    docs = R.odd_texts()
    got = suffix_dedup.remove_repeats(R.documents(spark, docs)).collect()
    want = R.without_bytes(docs)
    assert len(got) == len(docs)
    assert {r.doc.doc_id: bytes(r.kept or b"") for r in got if r.doc.doc_id is not None} == want
    assert all(r.kept is None for r in got if r.doc.doc_id == 90)
    # Without an id a document comes last, so what others have goes from it.
    assert sorted(len(r.kept or b"") for r in got if r.doc.doc_id is None) == [0, 0]


def test_word_sequences_match_brute_force(spark):
    docs = R.odd_texts()
    got = graph_dedup.remove_repeats(R.documents(spark, docs)).collect()
    assert {r.doc.doc_id: r.kept or "" for r in got if r.doc.doc_id is not None} == R.without_words(docs)


def test_benchmark_text_matches_brute_force(spark):
    docs = R.odd_texts()
    long = next(t for i, t in docs if i == 50)
    template = long[:90]
    items = [(1, long[100:400]), (10, long[150:300]), (2, "one two"), (3, "one"), (4, None), (5, "..."), (2, "one two"),
             *[(100 + i, f"{template} item {i} of many") for i in range(40)], (None, long[100:400])]
    table = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.find_contamination(R.documents(spark, docs), table).collect()
    want = R.benchmark_hits(docs, items)
    assert len(got) == len(docs)
    for r in got:
        if r.doc_id is not None:
            n_hit, ids = want[r.doc_id]
            digest = hashlib.sha256(",".join(ids).encode()).hexdigest()
            assert (r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (n_hit, len(ids), digest, n_hit > 0)


def _uneven(n: int = 60) -> tuple[list[tuple[int | None, str]], list[str]]:
    """Rows of which a third has one id and a third none, one run of ids with long texts, and shared passages."""
    chance = random.Random(5)
    one, two, three = (" ".join(str(chance.random()) for _ in range(25)) for _ in range(3))
    own = [" ".join(str(chance.random()) for _ in range(30)) for _ in range(3 * n)]
    rows = [(i, own[i] * (20 if i < 6 else 1) + (one if i == 3 else "")) for i in range(n)]
    rows += [(1000, f"{own[n + i]}|{one}|{two}|") for i in range(n)]
    rows += [(None, f"{own[2 * n + i]}|{two}|{three}|") for i in range(n)]
    return rows, [one, two, three]


def test_groups_have_even_shares_of_the_text(spark):
    docs = R.documents(spark, _uneven()[0])
    sizes = [r.n for r in groups.in_groups(docs, "doc_id", "text", 16).groupBy("grp")
             .agg(F.sum(F.octet_length("text")).alias("n")).collect()]
    assert max(sizes) < 0.2 * sum(sizes)


def test_rows_of_one_id_in_several_groups(spark):
    rows, (one, two, three) = _uneven()
    got = suffix_dedup.remove_repeats(R.documents(spark, rows)).collect()
    assert len(got) == len(rows)
    kept = {i: [r.kept.decode() for r in got if r.doc.doc_id == i] for i in (3, 1000, None)}
    assert one in kept[3][0]
    assert all(two in k and one[:50] not in k for k in kept[1000]) and len(kept[1000]) == 60
    assert all(three in k and two[:50] not in k for k in kept[None]) and len(kept[None]) == 60
    words = [r.kept for r in graph_dedup.remove_repeats(R.documents(spark, rows)).collect()]
    inner = [" ".join(p.split()[1:-1]) for p in (one, two, three)]
    assert [sum(p in w for w in words) for p in inner] == [1, 1, 1]


def test_benchmark_without_rows(spark):
    items = spark.createDataFrame([(1, None)], "item_id long, text string")
    docs = R.documents(spark, [(1, "a b c"), (2, None)])
    assert [r.contaminated for r in decontaminate.find_contamination(docs, items).collect()] == [False, False]
    assert [r.n_items for r in decontaminate.find_contamination(docs, items.limit(0)).collect()] == [0, 0]
    assert decontaminate.find_contamination(docs.limit(0), items).collect() == []


@pytest.mark.parametrize("job", [near_dedup.near_duplicates, suffix_dedup.remove_repeats, graph_dedup.remove_repeats])
def test_empty_table(spark, job):
    assert job(R.documents(spark, [])).collect() == []
    assert len(job(R.documents(spark, [(None, None)])).collect()) == 1
